"""Match riders' fare estimate requests to subsequent trips."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from cablake.functions.clock import micros_between, time_slot
from cablake.functions.geo import has_valid_coordinates, is_within
from cablake.operators.grid import GlobeGrid
from cablake.operators.joins import Lookup, tiled_join
from cablake.schemas import COORDINATE_COLS, END_COLS, FARE_COL, PICKUP_COL, START_COLS
from cablake.sources.scratch import materialize

REQUEST_START_COLS = ("asked_start_lon", "asked_start_lat")
REQUEST_END_COLS = ("asked_end_lon", "asked_end_lat")
# Skew threshold: buckets with more requests or routes than this are split across tasks.
ROWS_PER_TASK = 2_000


def match_to_trips(
    requests: DataFrame,
    staged: DataFrame,
    max_wait: timedelta = timedelta(minutes=15),
    max_metres: float = 100,
) -> DataFrame:
    """Count the matching trips per request and select the earliest, breaking ties by lowest fare.

    A trip matches if it starts within ``max_wait`` after the request and both its endpoints are
    within ``max_metres`` of the request's. The join key is a bucket of start cell, end cell and time
    slot: each trip has one, and each request is exploded to the few within its range. Trips in
    other buckets are pruned. Requests join to one pickup index row per exact route rather than to
    every trip, and buckets skewed on either side are split across tasks.
    """
    grid = GlobeGrid(cell_metres=4 * max_metres)
    request_key = ["request_id", "requested_at"]
    requested_at = col("requested_at")
    deadline = requested_at + max_wait
    slots = sequence(time_slot(requested_at, max_wait), time_slot(deadline, max_wait))
    request_buckets = materialize(
        requests.filter(has_valid_coordinates(START_COLS, END_COLS))
        .select(*request_key, *COORDINATE_COLS)
        .toDF(*request_key, *REQUEST_START_COLS, *REQUEST_END_COLS)
        .distinct()
        .withColumn("deadline", deadline)
        .transform(grid.with_cells_within, REQUEST_START_COLS, max_metres, "start_cell")
        .transform(grid.with_cells_within, REQUEST_END_COLS, max_metres, "end_cell")
        .withColumn("slot", explode(slots))
        .withColumn("bucket", xxhash64("start_cell", "end_cell", "slot"))
        .drop("start_cell", "end_cell", "slot")
    )
    trip_bucket = xxhash64(
        grid.cell(START_COLS), grid.cell(END_COLS), time_slot(PICKUP_COL, max_wait)
    )
    trips = staged.select(
        *COORDINATE_COLS, PICKUP_COL, FARE_COL, trip_bucket.alias("bucket")
    )
    candidate_trips = Lookup(request_buckets.select("bucket").distinct()).join_to(
        trips, ["bucket"], "left_semi"
    )
    routes = materialize(_build_pickup_index(candidate_trips))

    pickups_in_range = F.filter(
        "timetable", lambda x: x[PICKUP_COL].between(requested_at, col("deadline"))
    )
    first_match = F.min("first")
    return (
        tiled_join(request_buckets, routes, "bucket", ROWS_PER_TASK)
        .filter(
            is_within(REQUEST_START_COLS, START_COLS, max_metres)
            & is_within(REQUEST_END_COLS, END_COLS, max_metres)
        )
        .withColumn("in_time", pickups_in_range)
        .select(
            *request_key,
            aggregate(
                "in_time.trips", lit(0).cast("long"), lambda acc, x: acc + x
            ).alias("trips"),
            array_min("in_time").alias("first"),
        )
        # Add a placeholder row per request to retain unmatched requests without an outer join.
        .unionByName(requests.select(request_key), allowMissingColumns=True)
        .groupBy(request_key)
        .agg(
            zeroifnull(F.sum("trips")).alias("candidates"),
            first_match[PICKUP_COL].alias(PICKUP_COL),
            first_match[FARE_COL].alias(FARE_COL),
            (micros_between(requested_at, first_match[PICKUP_COL]) / 1e6).alias(
                "wait_seconds"
            ),
        )
        .drop("requested_at")
    )


def _build_pickup_index(trips: DataFrame) -> DataFrame:
    """Collect pickup times per exact route and bucket, each with its lowest fare and trip count.

    Staged timestamps have second precision, so ``timetable`` holds at most one entry per second of
    its slot. Entries compare by time and then by fare, with null fares last.
    """
    entry = struct(PICKUP_COL, isnull(FARE_COL).alias("is_unpriced"), FARE_COL, "trips")
    return (
        trips.groupBy("bucket", *COORDINATE_COLS, PICKUP_COL)
        .agg(count("*").alias("trips"), F.min(FARE_COL).alias(FARE_COL))
        .groupBy("bucket", *COORDINATE_COLS)
        .agg(collect_list(entry).alias("timetable"))
    )
