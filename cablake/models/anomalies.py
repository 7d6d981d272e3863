"""Unsupervised anomaly scoring for trips.

Each facet of a trip is a binned value conditioned on a context, such as fare given distance. As in
histogram-based outlier scores (HBOS), a facet's score is the log ratio of the context's largest bin
count to the count of the trip's bin. Nulls, NaN and extreme values are binned like any other value.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asinh,
    col,
    element_at,
    get,
    greatest,
    hour,
    inline,
    lit,
    log,
    rint,
    struct,
    transform,
    weekday,
    when,
    xxhash64,
)

from cablake.functions.clock import month_number, month_start
from cablake.functions.columns import array_literal
from cablake.functions.geo import grid_cell
from cablake.functions.values import finite_or_null
from cablake.operators.joins import Lookup
from cablake.plans.trip_quality import CHARGE_COLS
from cablake.schemas import END_COLS, FARE_COL, MONTH_COL, PICKUP_COL, START_COLS
from cablake.sources.scratch import materialize

DISTRICTS_PER_DEGREE = 10
# Each facet's binned feature, followed by the context features it is conditioned on.
FACETS = {
    "fare_for_distance": ("fare", "miles"),
    "duration_for_distance": ("minutes", "miles"),
    "distance_for_places": ("miles", "straight_km"),
    "total_for_charges": ("unexplained",),
    "tip_for_payment": ("tip", "fare", "payment"),
    "surcharge_for_time": ("surcharge", "hour_of_week"),
    "passengers": ("passengers",),
    "pickup_place": ("start",),
    "dropoff_place": ("end",),
    "delivery_delay": ("months_late",),
}


def score_trips(staged: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` and ``oddest_facet``, the name of the highest-scoring facet.

    The anomaly score is the L4 norm of the facet scores, so one severe anomaly outweighs several
    mildly uncommon values.
    """

    def hash_bins(features: tuple[str, ...]) -> Column:
        return xxhash64(lit(0), *(f"bin_{feature}" for feature in features))

    binned = materialize(_with_bins(staged))
    facet_structs = (
        struct(
            lit(facet).alias("facet"),
            hash_bins(features[1:]).alias("context"),
            hash_bins(features).alias("bin"),
        )
        for facet, features in FACETS.items()
    )
    facet_bins = binned.select(inline(array(*facet_structs)))
    bin_counts = facet_bins.groupBy(facet_bins.columns).count()
    max_count = F.max("count").over(Window.partitionBy("facet", "context"))
    facet_score = log(max_count / col("count")).alias("surprise")
    lookups = Lookup(bin_counts.select("facet", "bin", facet_score)).split_by(
        "facet", list(FACETS)
    )

    scored = binned
    for (facet, features), score_lookup in zip(FACETS.items(), lookups, strict=True):
        joined = score_lookup.join_to(
            scored.withColumn("bin", hash_bins(features)), ["bin"], "left"
        )
        scored = joined.withColumnRenamed("surprise", facet)
    max_score = greatest(*FACETS)
    max_position = array_position(array(*FACETS), max_score).cast("int")
    top_facet = element_at(array_literal(FACETS, "string"), max_position)
    return scored.select(
        *staged.columns,
        (sum(col(facet) ** 4 for facet in FACETS) ** 0.25).alias("anomaly_score"),
        when(max_score > 0, top_facet).alias("oddest_facet"),
    )


def _with_bins(staged: DataFrame) -> DataFrame:
    measures = {
        "fare": FARE_COL,
        "miles": "trip_distance",
        "minutes": "trip_duration",
        "straight_km": "haversine_distance",
        "unexplained": col("total_amt") - sum(map(col, CHARGE_COLS)),
        "tip": "tip_amt",
        "surcharge": "surcharge",
        "passengers": "passenger_count",
    }
    bins = {
        **{name: get("bands", idx) for idx, name in enumerate(measures)},
        "payment": col("payment_type"),
        "hour_of_week": weekday(PICKUP_COL) * 24 + hour(PICKUP_COL),
        "start": struct(grid_cell(START_COLS, DISTRICTS_PER_DEGREE)),
        "end": struct(grid_cell(END_COLS, DISTRICTS_PER_DEGREE)),
        "months_late": month_number(month_start(MONTH_COL)) - month_number(PICKUP_COL),
    }
    binned = staged.withColumn("bands", transform(array(*measures.values()), _band))
    # Hashing gives null a bin of its own.
    hashed_bins = {f"bin_{name}": F.hash(value) for name, value in bins.items()}
    return binned.withColumns(hashed_bins).drop("bands")


def _band(value: Column) -> Column:
    """Bin a value on an asinh scale: bins are narrow near zero, then widen by 40% each either way."""
    return rint(asinh(finite_or_null(value) * 2) * 3)
