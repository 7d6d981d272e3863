"""Zone-to-zone traffic analysis for the newer schema, which has zone IDs instead of coordinates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, try_divide

from cablake.functions.clock import seconds_between
from cablake.functions.values import finite_or_null, is_finite
from cablake.operators.cleaning import deduplicate
from cablake.operators.graphs import shortest_paths
from cablake.operators.joins import Lookup
from cablake.operators.ordered import exact_percentiles
from cablake.schemas import MONTH_COL
from cablake.sources.scratch import materialize

ROUTE_KEY = ("pickup_zone_id", "dropoff_zone_id")
# Minimum and maximum duration, in seconds, of trips used to compute edge weights between zones.
EDGE_SECONDS_RANGE = (60, 10_800)


def flows_between_boroughs(zone_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips, fares and miles by month and borough pair. Unknown boroughs are null.

    Trips are pre-aggregated by zone pair, so the borough lookups join one row per pair, not per trip.
    """
    fare = finite_or_null("fare_amount")
    miles = finite_or_null("trip_distance")
    route_totals = (
        deduplicate(zone_trips)
        .groupBy(MONTH_COL, *ROUTE_KEY)
        .agg(
            count("*").alias("route_trips"),
            F.sum(fare).alias("fare_sum"),
            count(fare).alias("fares"),
            F.sum(miles).alias("mile_sum"),
            count(miles).alias("distances"),
        )
    )
    boroughs = zones.select("zone_id", "borough")
    trip_count = F.sum("route_trips")
    origin_total = F.sum(trip_count).over(Window.partitionBy(MONTH_COL, "from_borough"))
    return (
        route_totals.join(
            boroughs.toDF("pickup_zone_id", "from_borough"), "pickup_zone_id", "left"
        )
        .join(boroughs.toDF("dropoff_zone_id", "to_borough"), "dropoff_zone_id", "left")
        .groupBy(MONTH_COL, "from_borough", "to_borough")
        .agg(
            trip_count.alias("trips"),
            try_divide(F.sum("fare_sum"), F.sum("fares")).alias("avg_fare"),
            try_divide(F.sum("mile_sum"), F.sum("distances")).alias("avg_miles"),
            (trip_count / origin_total).alias("origin_share"),
        )
    )


def overcharges(zone_trips: DataFrame, factor: float = 2) -> DataFrame:
    """Return trips whose fare exceeds ``factor`` times the median for their zone pair."""
    fare = col("fare_amount")
    trips = materialize(
        deduplicate(zone_trips)
        .dropna(subset=list(ROUTE_KEY))
        .filter(is_finite(fare) & (fare > 0))
        .select(*ROUTE_KEY, "vendor_code", "pickup_at", fare)
    )
    medians = exact_percentiles(
        trips, ROUTE_KEY, {"median_fare": ("fare_amount", 50)}, "route_trips"
    )
    return (
        Lookup(medians)
        .join_to(trips, ROUTE_KEY)
        .filter(fare > factor * col("median_fare"))
        .select(*trips.columns, "median_fare", "route_trips")
    )


def travel_times(zone_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the shortest-path and direct travel times for each connected zone pair.

    Each edge is weighted by the median duration of its trips. Zones without a polygon are
    placeholders rather than real locations, so they are excluded from the graph.
    """
    seconds = seconds_between("pickup_at", "dropoff_at")
    trip_durations = (
        deduplicate(zone_trips)
        .select(*ROUTE_KEY, seconds)
        .toDF("source", "target", "seconds")
        .filter(
            (col("source") != col("target"))
            & col("seconds").between(*EDGE_SECONDS_RANGE)
        )
    )
    vertices = zones.filter(isnotnull("ring")).select("zone_id")
    # An exact median is cheap here: Spark keeps a count per distinct value, and durations are bounded integers.
    median = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)").cast("long")
    edges = materialize(
        trip_durations.groupBy("source", "target")
        .agg(median.alias("cost"))
        .join(vertices.toDF("source"), "source", "left_semi")
        .join(vertices.toDF("target"), "target", "left_semi")
        .select("source", "target", "cost")
    )
    join_keys = ["from_zone_id", "to_zone_id"]
    paths = shortest_paths(edges).toDF(*join_keys, "best_seconds", "legs")
    return paths.join(edges.toDF(*join_keys, "direct_seconds"), join_keys, "left")
