"""Geospatial queries on pickup and dropoff locations."""

from pyspark.sql import DataFrame, SparkSession

from cablake.plans import places, requests, zone_traffic
from cablake.queries.inputs import build_staged_trips
from cablake.sources.tables import read_table


def grid_pickups_and_dropoffs(spark: SparkSession, tables: str) -> DataFrame:
    """Count pickups and dropoffs by grid cell and time bin to show cab surpluses and shortages."""
    return places.cell_balance(build_staged_trips(spark, tables))


def top_destinations_per_cell(spark: SparkSession, tables: str) -> DataFrame:
    """Return each grid cell's five most frequent destinations, with their typical fare and duration."""
    return places.top_destinations(build_staged_trips(spark, tables))


def pickup_zone_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate the analyst metrics by pickup zone."""
    return places.zone_measures(
        build_staged_trips(spark, tables), _read_zones(spark, tables)
    )


def nearest_stand_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute usage metrics for each cab stand from the pickups within 250 metres."""
    return places.stand_usage(
        build_staged_trips(spark, tables), read_table(spark, tables, "cab_stands")
    )


def frequent_pickup_spots(spark: SparkSession, tables: str) -> DataFrame:
    """Return the locations that account for more than 0.1% of all pickups."""
    return places.frequent_spots(build_staged_trips(spark, tables))


def hotspot_regions(spark: SparkSession, tables: str) -> DataFrame:
    """Group adjacent high-demand locations into connected regions of arbitrary shape."""
    return places.hotspots(build_staged_trips(spark, tables))


def match_requests_to_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Match each fare request to the first subsequent trip with the same origin and destination."""
    fare_requests = read_table(spark, tables, "fare_requests")
    return requests.match_to_trips(fare_requests, build_staged_trips(spark, tables))


def borough_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate monthly traffic between boroughs."""
    return zone_traffic.flows_between_boroughs(
        _read_zone_trips(spark, tables), _read_zones(spark, tables)
    )


def route_fare_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Return trips whose fare exceeds twice the median for their zone pair."""
    return zone_traffic.overcharges(_read_zone_trips(spark, tables))


def zone_travel_times(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the shortest-path travel time for each zone pair connected by observed trips."""
    return zone_traffic.travel_times(
        _read_zone_trips(spark, tables), _read_zones(spark, tables)
    )


def _read_zone_trips(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "zone_trips")


def _read_zones(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "city_zones")
