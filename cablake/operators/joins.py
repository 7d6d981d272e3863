"""Equi-joins that handle skewed join keys."""

import math
from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cablake.functions.columns import quoted
from cablake.sources.scratch import materialize, create_scratch_dir
from cablake.sources.tables import create_local_df

# A table is broadcast only if its stored size and row count are both within these thresholds.
BROADCAST_BYTES = 32 * 2**20
BROADCAST_ROWS = 1_000_000
# Salt only this many of the most frequent keys; any other has under 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 4096
# Key frequencies are estimated from a sample with about this many rows per full salt bucket.
SAMPLES_PER_SALT = 100


class Lookup:
    """A lookup table for enriching a much larger table.

    It is materialized once and measured. A small lookup is broadcast to avoid shuffling the large
    side; otherwise a shuffle join is used, with hot keys salted.
    """

    def __init__(self, rows: DataFrame, broadcast_rows: int = BROADCAST_ROWS):
        scratch_dir = create_scratch_dir(rows.sparkSession, "lookup")
        self.rows = materialize(rows, scratch_dir)
        self.is_small = (
            scratch_dir.size() <= BROADCAST_BYTES
            and self.rows.count() <= broadcast_rows
        )

    def split_by(self, column: str, values: Sequence) -> list["Lookup"]:
        """Return one lookup per given column value, each broadcast only if it is small enough."""
        subsets = [
            self.rows.filter(col(column) == value).drop(column) for value in values
        ]
        if not self.is_small:
            return list(map(Lookup, subsets))
        lookups = [copy(self) for _ in subsets]
        for lookup, subset in zip(lookups, subsets, strict=True):
            lookup.rows = subset
        return lookups

    def join_to(
        self, fact_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``fact_df`` with this table. Supports inner, left, semi and anti joins."""
        if self.is_small:
            return fact_df.join(broadcast(self.rows), list(join_keys), how)
        return salted_join(fact_df, self.rows, join_keys, how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = 1_000_000,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``left`` to reduce skew.

    Keys with more than about ``rows_per_salt`` rows are split into salt buckets of that size, and
    only those keys' rows in ``right`` are replicated to each bucket. The choice of salted keys
    affects load balance, never the result. Neither side is broadcast, because Spark underestimates
    the size of exploded or highly compressed data.
    """
    key_hash = xxhash64(*join_keys)
    if not (
        salt_counts := _get_hot_key_salt_counts(left.select(key_hash), rows_per_salt)
    ):
        return left.join(right.hint("merge"), list(join_keys), how)

    hot_keys_df = broadcast(
        create_local_df(left.sparkSession, salt_counts, "_key bigint, _salts bigint")
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.withColumn("_key", key_hash).join(hot_keys_df, "_key", "left")
        return joined_df.withColumn("_salt", salt).drop("_key", "_salts")

    # Equal keys produce the same hash only if their types match.
    right = right.withColumns(
        {key: col(key).cast(left.schema[key].dataType) for key in join_keys}
    )
    salted_left = add_salt(left, pmod(_content_hash(left), num_salts))
    replicated_right = add_salt(right, explode(sequence(lit(0), num_salts - 1)))
    return salted_left.join(
        replicated_right.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")


def tiled_join(
    left: DataFrame, right: DataFrame, join_key: str, rows_per_side: int
) -> DataFrame:
    """Run an inner join in tiles of at most about ``rows_per_side`` rows from each side.

    When a key exceeds that limit on either side, that side is split into salt buckets, and every
    left bucket is joined with every right bucket. Both inputs are read twice, so they should be
    materialized.
    """
    keys_df = left.select(join_key, lit(True).alias("is_left")).union(
        right.select(join_key, lit(False))
    )
    salt_counts = (
        ceil(count_if(side_filter) / rows_per_side).alias(name)
        for name, side_filter in (
            ("_lefts", col("is_left")),
            ("_rights", ~col("is_left")),
        )
    )
    hot_keys = Lookup(
        keys_df.groupBy(join_key).agg(*salt_counts).filter("_lefts * _rights > 1")
    )
    if hot_keys.rows.isEmpty():
        return left.join(right.hint("merge"), join_key)

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        joined_df = hot_keys.join_to(df, [join_key], "left").fillna(
            1, [salt_col, replica_col]
        )
        salted_df = joined_df.withColumn(
            salt_col, pmod(_content_hash(df), col(salt_col))
        )
        return salted_df.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )

    tile_cols = ["_lefts", "_rights"]
    tiled_right = assign_tiles(right, *reversed(tile_cols)).hint("merge")
    return (
        assign_tiles(left, *tile_cols)
        .join(tiled_right, [join_key, *tile_cols])
        .drop(*tile_cols)
    )


def _content_hash(rows: DataFrame) -> Column:
    """Hash all columns so that salt assignment is deterministic across task retries."""

    def to_hashable(name: str, dtype: str) -> Column:
        column = col(quoted(name))
        # Spark cannot hash maps or variants at any nesting depth.
        return (
            column.cast("string") if "map<" in dtype or "variant" in dtype else column
        )

    return xxhash64(*(to_hashable(name, dtype) for name, dtype in rows.dtypes))


def _get_hot_key_salt_counts(
    keys_df: DataFrame, rows_per_salt: int
) -> list[tuple[int, int]]:
    """Return (key, salt count) pairs for the most frequent keys that need more than one salt."""
    samples_per_salt = min(SAMPLES_PER_SALT, rows_per_salt)
    hot_keys = (
        keys_df.sample(samples_per_salt / rows_per_salt, seed=1)
        .toDF("key")
        .groupBy("key")
        .count()
        .filter(col("count") > samples_per_salt)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return [
        (key, min(math.ceil(count / samples_per_salt), MAX_SALTS))
        for key, count in hot_keys
    ]
