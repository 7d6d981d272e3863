"""Pickup and dropoff location analytics: grid cells, zones, stands and hotspots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    shiftleft,
    struct,
    when,
)

from cablake.functions.geo import is_null_island, grid_cell
from cablake.functions.values import finite_or_null
from cablake.operators.enrichment import with_pickup_date, with_time_bin
from cablake.operators.graphs import connected_components
from cablake.operators.ordered import top_n_per_group
from cablake.operators.spatial import PolygonIndex, with_nearest_site
from cablake.plans.analyst import metric_aggs
from cablake.plans.staging import filter_plausible
from cablake.schemas import END_COLS, FARE_COL, START_COLS
from cablake.sources.scratch import materialize

# Grid resolutions in cells per degree: area cells are about 1 km across, spot cells about 100 m.
AREAS, SPOTS = 100, 1000
CELL_KEY = ("cell_x", "cell_y")


def cell_balance(staged: DataFrame) -> DataFrame:
    """Compute pickups, dropoffs and net inflow per area cell and pickup time bin."""
    endpoints = array(
        struct(*grid_cell(START_COLS, AREAS), lit(True).alias("is_pickup")),
        struct(*grid_cell(END_COLS, AREAS), lit(False).alias("is_pickup")),
    )
    is_pickup = col("is_pickup")
    pickups = count_if(is_pickup)
    dropoffs = count_if(~is_pickup)
    return (
        with_time_bin(staged)
        .select("time_bin", FARE_COL, inline(endpoints))
        .groupBy(*CELL_KEY, "time_bin")
        .agg(
            pickups.alias("pickups"),
            dropoffs.alias("dropoffs"),
            (dropoffs - pickups).alias("net_inflow"),
            avg(when(is_pickup, finite_or_null(FARE_COL))).alias("avg_fare"),
        )
    )


def top_destinations(staged: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` destination areas per origin area, by number of plausible trips."""
    origin = ("from_x", "from_y")
    destination = ("to_x", "to_y")
    cell_cols = [
        *grid_cell(START_COLS, AREAS, origin),
        *grid_cell(END_COLS, AREAS, destination),
    ]
    trip_count = F.count("*")
    # Window partitions are bounded: one row per destination area, and plausible ones are within 100 km.
    routes = (
        filter_plausible(staged)
        .select(*cell_cols, FARE_COL, "trip_duration")
        .groupBy(*origin, *destination)
        .agg(
            trip_count.alias("trips"),
            (trip_count / F.sum(trip_count).over(Window.partitionBy(*origin))).alias(
                "trip_share"
            ),
            avg(FARE_COL).alias("avg_fare"),
            avg("trip_duration").alias("avg_duration"),
        )
    )
    top_routes = top_n_per_group(
        routes, origin, [desc("trips"), *destination], count, "route_rank"
    )
    return top_routes.select(*origin, "route_rank", *routes.drop(*origin).columns)


def zone_measures(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate analyst metrics by pickup zone, grouping trips outside all zones under a null zone."""
    zoned_trips = PolygonIndex(zones, "zone_id").locate(staged, START_COLS, "zone_id")
    zone_names = zones.select("zone_id", "zone_name", "borough")
    return zone_names.join(
        zoned_trips.groupBy("zone_id").agg(*metric_aggs()), "zone_id", "right"
    )


def stand_usage(
    staged: DataFrame, stands: DataFrame, max_metres: float = 250
) -> DataFrame:
    """Summarize usage of every stand, assigning pickups to the nearest within ``max_metres``."""
    pickups = with_pickup_date(staged).select(*START_COLS, "pickup_date", FARE_COL)
    usage = (
        with_nearest_site(pickups, START_COLS, stands, "stand_id", max_metres)
        .groupBy("stand_id")
        .agg(
            F.count("*").alias("pickups"),
            count_distinct("pickup_date").alias("active_days"),
            avg("metres").alias("avg_metres"),
            avg(finite_or_null(FARE_COL)).alias("avg_fare"),
        )
    )
    all_stands = stands.select("stand_id", "stand_name").join(usage, "stand_id", "left")
    return all_stands.fillna(0, ["pickups", "active_days"])


def frequent_spots(staged: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find heavy hitters: spot cells with more than ``1 / one_in`` of all pickups.

    The grid bounds the number of cells, so counts are exact rather than estimated with a sketch.
    """
    cell_counts, total_pickups = _count_pickups_by_location(staged)
    return cell_counts.filter(col("pickups") * one_in > total_pickups).select(
        *CELL_KEY,
        col("pickups").alias("estimated_pickups"),
        lit(total_pickups).cast("long").alias("all_trips"),
    )


def hotspots(
    staged: DataFrame, one_in: int = 20_000, min_pickups: int = 2
) -> DataFrame:
    """Find dense spot cells and cluster adjacent ones into regions using connected components.

    A dense cell has at least ``min_pickups`` and at least ``1 / one_in`` of the pickups with a known
    location. This caps the number of dense cells at ``one_in``, regardless of trip volume.
    """

    def node_id(dx: int = 0, dy: int = 0) -> Column:
        return shiftleft(col("cell_x").cast("long") + dx, 32) + col("cell_y") + dy

    cell_counts, total_pickups = _count_pickups_by_location(
        staged.filter(~is_null_island(START_COLS))
    )
    pickups = col("pickups")
    dense_cells = cell_counts.filter(
        (pickups >= min_pickups) & (pickups * one_in >= total_pickups)
    )
    # Checking four of the eight neighbours yields each adjacent pair exactly once.
    neighbours = explode(
        array(node_id(0, 1), node_id(1, -1), node_id(1, 0), node_id(1, 1))
    )
    edges = dense_cells.select(
        node_id().alias("source"), neighbours.alias("target")
    ).join(dense_cells.select(node_id().alias("target")), "target", "left_semi")
    region_window = Window.partitionBy(coalesce("component", "node"))
    min_cell = F.min(struct(*CELL_KEY)).over(region_window)
    return (
        dense_cells.withColumn("node", node_id())
        .join(connected_components(edges), "node", "left")
        .select(
            *CELL_KEY,
            pickups,
            min_cell.cell_x.alias("region_x"),
            min_cell.cell_y.alias("region_y"),
            F.count("*").over(region_window).alias("region_cells"),
            F.sum(pickups).over(region_window).alias("region_pickups"),
        )
    )


def _count_pickups_by_location(trips: DataFrame) -> tuple[DataFrame, int]:
    cell_counts = materialize(
        trips.groupBy(grid_cell(START_COLS, SPOTS)).agg(F.count("*").alias("pickups"))
    )
    return cell_counts, cell_counts.agg(F.sum("pickups")).first()[0] or 0
