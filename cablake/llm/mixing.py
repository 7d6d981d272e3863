"""Mix data sources to target weights using hash-threshold sampling.

Each source's target size is split into full epochs plus a remainder, which is filled with the
documents whose hash is below a threshold. To find the threshold, sizes are aggregated by source and
hash bucket, and only the bucket that crosses the budget is subdivided, until it contains a single
hash. Documents are never sorted or shuffled, and no Python runs on the executors. Mixes are nested:
with the same seed, a larger budget yields a superset of a smaller one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cablake.functions.columns import quoted
from cablake.llm.columns import unwrap_rows, wrap_rows
from cablake.llm.words import word_count
from cablake.operators.joins import Lookup
from cablake.operators.ordered import with_running_totals
from cablake.sources.scratch import materialize

SAMPLE_HASH_BITS = 60
BUCKET_BITS = 10


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    ``weights`` is either a mapping from source name to weight, where unlisted sources get 0, or a
    sequence cycled over the sources in code point order, nulls last. The total target size is
    ``budget`` times the size of all documents. Each source is capped at ``max_epochs`` times its
    own size, and any shortfall is redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    source_col: str = "source",
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` to every row.

    ``size`` defaults to the word count; null or negative sizes count as 0. ``copies`` is how often
    the row appears in the mix, and ``taken`` is ``size * copies``. Each source's total is within
    half a document of its ``target``. Null is treated as a regular source. Rows with equal
    ``keys``, including nulls, are counted separately but sampled together. Empty input produces an
    empty result, and existing columns with these names are overwritten.
    """
    planned = _with_copy_counts(docs, config, size, source_col, keys)
    result = planned.withColumn("taken", col("size") * col("copies"))
    return unwrap_rows(result, "size", "source_size", "target", "copies", "taken")


def build_mix(
    docs: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    source_col: str = "source",
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row unchanged, repeated according to its `plan_mix` copy count."""
    planned = _with_copy_counts(docs, config, size, source_col, keys)
    return unwrap_rows(planned.select("row", explode(array_repeat(lit(0), "copies"))))


def _with_copy_counts(
    docs: DataFrame,
    config: MixConfig,
    size: Column | None,
    source_col: str,
    keys: Sequence[str],
) -> DataFrame:
    name = col(quoted(source_col)).cast("string")
    key_hash = xxhash64(lit(config.seed), *map(quoted, keys))
    rows = wrap_rows(
        docs,
        source=struct(
            name.isNull().alias("is_null"), coalesce(name, lit("")).alias("name")
        ),
        size=greatest((word_count() if size is None else size).cast("long"), lit(0)),
        draw=shiftrightunsigned(key_hash, 64 - SAMPLE_HASH_BITS),
    )
    hashes = materialize(rows.drop("row"))
    quotas = _compute_quotas(hashes, config)
    plan = Lookup(quotas.join(_find_sampling_thresholds(hashes, quotas), "source"))
    copies = col("epochs") + (col("draw") < col("threshold")).cast("int")
    return plan.join_to(rows, ["source"]).withColumn("copies", copies)


def _compute_quotas(hashes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and a remainder (``left``)."""
    sizes = hashes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(_with_weights(sizes, config.weights))
    cap = col("source_size") * float(config.max_epochs)
    target = least(
        cap, col("weight") * _solve_share_per_weight(sources, cap, config.budget)
    )
    epochs = zeroifnull(floor(try_divide(target, "source_size"))).cast("int")
    remainder = target - epochs * col("source_size")
    return sources.withColumns({"target": target, "epochs": epochs, "left": remainder})


def _with_weights(sizes: DataFrame, weights: Mapping | Sequence[float]) -> DataFrame:
    if isinstance(weights, Mapping):
        name = when(~col("source.is_null"), col("source.name"))
        cases = (
            when(name.eqNullSafe(key), float(value)) for key, value in weights.items()
        )
        return sizes.withColumn("weight", coalesce(*cases, lit(0.0)))
    with_counter = sizes.withColumns({"all": lit(0), "one": lit(1)})
    weight_idx = (col("one_so_far") - 1) % len(weights)
    weight = lit([float(value) for value in weights])[weight_idx]
    ranked = with_running_totals(with_counter, ["all"], "source", ["one"])
    return ranked.select(*sizes.columns, weight.alias("weight"))


def _solve_share_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Increase the share per unit weight until the uncapped sources use the remaining budget."""
    share = 0.0
    while True:
        is_capped = cap <= col("weight") * share
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        (next_share,) = sources.agg(
            try_divide(remaining_budget, uncapped_weight)
        ).first()
        if next_share is None or next_share <= share:
            return share
        share = next_share


def _find_sampling_thresholds(hashes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the hash ``threshold`` per source that brings the sampled size closest to ``left``."""
    resolved = [quotas.filter("left <= 0").selectExpr("source", "0L AS threshold")]
    search_ranges = quotas.filter("left > 0").selectExpr(
        "source", "0L AS range", "left"
    )
    shift = SAMPLE_HASH_BITS
    while not search_ranges.isEmpty():
        boundaries = materialize(_find_boundary_buckets(hashes, search_ranges, shift))
        threshold = "lowest + CAST(2 * left > size AS long) AS threshold"
        resolved.append(
            boundaries.filter("lowest = highest").selectExpr("source", threshold)
        )
        search_ranges = boundaries.filter("lowest < highest").selectExpr(
            "source", "bucket AS range", "left"
        )
        shift -= BUCKET_BITS
    return reduce(DataFrame.unionByName, resolved)


def _find_boundary_buckets(
    hashes: DataFrame, search_ranges: DataFrame, shift: int
) -> DataFrame:
    """Split each hash range into buckets and return the one that crosses the remaining budget."""
    with_range = hashes.filter("size > 0").withColumn(
        "range", shiftright("draw", shift)
    )
    histogram = (
        Lookup(search_ranges)
        .join_to(with_range, ["source", "range"])
        .groupBy(
            "source", "left", shiftright("draw", shift - BUCKET_BITS).alias("bucket")
        )
        .agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
    with_remainder = histogram.withColumn(
        "left", col("left") - (cumulative_size - col("size"))
    )
    return with_remainder.filter("left >= 0 AND left < size")
