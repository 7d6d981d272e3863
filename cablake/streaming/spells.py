"""Gap-based sessionization of pickups per zone."""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    month,
    sequence,
    when,
    year,
)

from cablake.functions.clock import date_of, time_slot
from cablake.operators.joins import BROADCAST_ROWS
from cablake.schemas import LONG, TIMESTAMP_NTZ, ZONE_TRIP_SCHEMA, build_schema
from cablake.sources.storage import Location
from cablake.streaming.repeats import StreamDeduplicator
from cablake.streaming.runtime import StreamJob
from cablake.streaming.sinks import TOMBSTONE_COL, UpsertTable

ZONE_COL = "pickup_zone_id"
SESSION_SCHEMA = build_schema(
    pickup_zone_id=LONG,
    first_pickup=TIMESTAMP_NTZ,
    last_pickup=TIMESTAMP_NTZ,
    trips=LONG,
)
# Maximum number of time range predicates (one per month in a batch) when scanning stored sessions.
MAX_RANGES = 64


def build_partial_sessions(trips: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pre-aggregate trips by zone and ``max_gap`` time bucket; each group lies in one session."""
    return (
        trips.groupBy(ZONE_COL, time_slot("pickup_at", max_gap))
        .agg(
            F.min("pickup_at").alias("first_pickup"),
            F.max("pickup_at").alias("last_pickup"),
            count("*").alias("trips"),
        )
        .select(SESSION_SCHEMA.names)
    )


def find_nearby_sessions(
    sessions: DataFrame, partial_sessions: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return the ``sessions`` within ``max_gap`` of a partial session in the same zone."""
    first_pickup = col("first_pickup")
    last_pickup = col("last_pickup")
    search_ranges = partial_sessions.select(
        ZONE_COL,
        (first_pickup - max_gap).alias("since"),
        (last_pickup + max_gap).alias("until"),
    )
    range_count, range_filter = _build_range_filter(search_ranges)
    if not range_count:
        return sessions.limit(0)

    def explode_by_day(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        return df.withColumn(
            "day", explode(sequence(date_of(start_col), date_of(end_col)))
        )

    sessions_by_day = explode_by_day(
        sessions.filter(range_filter), "first_pickup", "last_pickup"
    )
    ranges_by_day = explode_by_day(search_ranges, "since", "until").toDF(
        "zone", "since", "until", "date"
    )
    overlaps = (last_pickup >= col("since")) & (first_pickup <= col("until"))
    join_condition = (
        (col(ZONE_COL) == col("zone")) & (col("day") == col("date")) & overlaps
    )
    join_strategy = "broadcast" if range_count <= BROADCAST_ROWS else "merge"
    return sessions_by_day.join(
        ranges_by_day.hint(join_strategy), join_condition, "left_semi"
    ).drop("day")


def _build_range_filter(search_ranges: DataFrame) -> tuple[int, Column]:
    """Return the search range count and a pushdown filter that skips sessions far from all ranges.

    Each month gets its own predicate, so one outlier timestamp does not widen the scan by years.
    """
    extents = (
        search_ranges.rollup(year("since") * 12 + month("since"))
        .agg(
            count("*").alias("pieces"),
            F.min("since").cast("string").alias("start"),
            F.max("until").cast("string").alias("end"),
        )
        .orderBy(desc("pieces"))
        .take(MAX_RANGES + 2)
    )
    if not extents:
        return 0, lit(False)
    overall_extent, *monthly_extents = extents
    predicates = (
        (col("last_pickup") >= lit(extent.start).cast(TIMESTAMP_NTZ))
        & (col("first_pickup") <= lit(extent.end).cast(TIMESTAMP_NTZ))
        for extent in (
            monthly_extents if len(monthly_extents) <= MAX_RANGES else [overall_extent]
        )
    )
    return overall_extent.pieces, reduce(or_, predicates)


def compute_session_changes(
    sessions: DataFrame, partial_sessions: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return new and extended sessions, plus tombstones for stored sessions merged into another."""
    first_pickup = col("first_pickup")
    last_pickup = col("last_pickup")
    combined_df = partial_sessions.withColumn("is_new", lit(True)).unionByName(
        sessions.withColumn("is_new", lit(False))
    )

    # A stored session sorts before a new partial session with the same start, so it keeps its key.
    zone_window = Window.partitionBy(ZONE_COL).orderBy(first_pickup, "is_new")
    prev_max_end = F.max(last_pickup).over(
        zone_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy(ZONE_COL, "spell")
    return (
        combined_df.withColumn(
            TOMBSTONE_COL, coalesce(first_pickup <= prev_max_end + max_gap, lit(False))
        )
        .withColumn("spell", count_if(~col(TOMBSTONE_COL)).over(zone_window))
        .select(
            ZONE_COL,
            first_pickup,
            F.max(last_pickup).over(session_window).alias("last_pickup"),
            F.sum("trips").over(session_window).alias("trips"),
            TOMBSTONE_COL,
            when(col(TOMBSTONE_COL), ~col("is_new"))
            .otherwise(F.max("is_new").over(session_window))
            .alias("is_change"),
        )
        .filter("is_change")
        .drop("is_change")
    )


class ZoneSessionsStream(StreamJob):
    """Updates each zone's sessions as trips arrive, merging sessions that a late trip connects.

    Spark's session windows need a watermark to emit only changes, which would drop late trips.
    The output table serves as the state store instead, and each batch sorts only the sessions
    it affects.
    """

    input_schema = ZONE_TRIP_SCHEMA

    def __init__(self, location: Location, max_gap: timedelta = timedelta(minutes=30)):
        super().__init__(location)
        self._trips = StreamDeduplicator(
            location,
            date_of("pickup_at"),
            lambda trips: trips.dropna(subset=[ZONE_COL, "pickup_at"]),
        )
        self._table = UpsertTable(
            location,
            SESSION_SCHEMA,
            (ZONE_COL, "first_pickup"),
            file_order=("first_pickup",),
        )
        self._max_gap = max_gap

    def consume(self, batch_df: DataFrame, batch_id: int) -> None:
        def upsert_sessions(trips: DataFrame) -> None:
            partial_sessions = build_partial_sessions(trips, self._max_gap)
            # Sessions only grow, so if an old version passes the prefilter, the latest one does too.
            nearby_sessions = self._table.read(
                batch_id,
                lambda df: find_nearby_sessions(df, partial_sessions, self._max_gap),
            )
            self._table.upsert(
                compute_session_changes(
                    nearby_sessions, partial_sessions, self._max_gap
                ),
                batch_id,
            )

        self._trips.add(batch_df, batch_id, upsert_sessions)

    def read(self) -> DataFrame:
        return self._table.read()
