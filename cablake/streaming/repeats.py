"""Streaming deduplication whose cost scales with the batch size rather than the full history."""

from bisect import bisect_right
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit
from pyspark.sql.types import DoubleType, FloatType

from cablake.functions.columns import quoted
from cablake.operators.joins import BROADCAST_BYTES, BROADCAST_ROWS
from cablake.operators.row_marks import (
    ROW_ID_COL,
    supports_row_ids,
    filter_by_bitmap,
    build_row_bitmap,
    with_row_ids,
)
from cablake.schemas import LONG, STRING, build_schema
from cablake.session import default_settings, run_concurrently, get_shuffle_partitions
from cablake.sources.storage import Location
from cablake.sources.tables import create_empty_df, replace_table

# The two halves of a 128-bit row hash. The probability of any collision among a trillion rows
# is about one in 10**15.
FINGERPRINT_COLS = ["fingerprint_1", "fingerprint_2"]
FINGERPRINT_SCHEMA = build_schema(**dict.fromkeys(FINGERPRINT_COLS, LONG), day=STRING)
NULL_DAY_PARTITION = "none"
# Maximum batch size, in rows, whose bitmap can be broadcast at one bit per row.
BROADCAST_MARKS = 8 * BROADCAST_BYTES
# By default Spark launches one task per directory when listing files.
LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class StreamDeduplicator:
    """Emits the first occurrence of each distinct row in a stream, however late duplicates arrive.

    Row fingerprints are stored partitioned by ``day``. Duplicates have the same day, so a batch
    reads only the partitions for its own days. Whenever ``fan_in`` directories each cover the same
    number of batches, they are compacted into one, so the file count per day grows only
    logarithmically with the number of batches.

    For batches read from Parquet, only fingerprints and row IDs are shuffled. First occurrences are
    then reread from the source files, which must not change until the batch is published.

    ``convert`` must be row-wise and preserve extra columns. Rows it drops are not recorded as seen.
    """

    location: Location
    day: Column
    convert: Callable[[DataFrame], DataFrame] = lambda df: df
    fan_in: int = 8

    def add(
        self, batch_df: DataFrame, batch_id: int, publish: Callable[[DataFrame], object]
    ) -> None:
        """Call ``publish`` with the batch's new rows, converted. A retry publishes the same rows."""
        fingerprinted_df = _with_fingerprint(batch_df).withColumn(
            "day", coalesce(self.day.cast("string"), lit(NULL_DAY_PARTITION))
        )
        day_counts = dict(fingerprinted_df.groupBy("day").count().collect())
        prior_spans = self._spans(batch_id)
        new_df = self._unseen(
            fingerprinted_df,
            self._seen(fingerprinted_df, day_counts, prior_spans),
            sum(day_counts.values()),
        )

        span = self._spans(batch_id + 1)[-1]
        to_compact_df = self._read(
            self._folder(prior) for prior in prior_spans if prior.start in span
        )
        # Range partitioning writes one file for most days and splits skewed days across tasks.
        state_df = to_compact_df.union(
            new_df.select(to_compact_df.columns)
        ).repartitionByRange(
            get_shuffle_partitions(self.location.spark), "day", FINGERPRINT_COLS[0]
        )
        run_concurrently(
            self.location.spark,
            partial(state_df.write.parquet, self._folder(span).uri, "overwrite", "day"),
            partial(publish, new_df.drop(*to_compact_df.columns)),
        )

    def _seen(
        self, df: DataFrame, day_counts: dict[str, int], spans: list[range]
    ) -> DataFrame:
        """Return the fingerprints in ``spans`` that may match ``df``, given its row counts per day.

        The days with the fewest rows use a broadcast semi join, which returns at most one match per
        row. This avoids shuffling a whole day's stored fingerprints for a few late-arriving rows.
        """

        def read_fingerprints(days: list[str]) -> DataFrame:
            return self._read(
                day_dir for span in spans for day_dir in self._day_folders(span, days)
            )

        days = sorted(day_counts, key=day_counts.get)
        split_index = bisect_right(
            list(accumulate(map(day_counts.get, days))), BROADCAST_ROWS
        )
        small_days = days[:split_index]
        large_days = days[split_index:]
        lookup_keys_df = (
            df.filter(col("day").isin(small_days)) if large_days else df
        ).select(FINGERPRINT_COLS)
        matched_df = read_fingerprints(small_days).join(
            broadcast(lookup_keys_df), FINGERPRINT_COLS, "left_semi"
        )
        return (
            matched_df.unionByName(read_fingerprints(large_days))
            if large_days
            else broadcast(matched_df)
        )

    def _unseen(self, df: DataFrame, seen_df: DataFrame, row_count: int) -> DataFrame:
        """Return the deduplicated, converted rows not in ``seen_df``, readable without a shuffle."""
        # Both branches deduplicate map-side before the shuffle.
        if supports_row_ids(df):
            indexed_df = with_row_ids(df)
            first_ids_df = (
                self.convert(indexed_df)
                .groupBy(FINGERPRINT_COLS)
                .agg(F.min(ROW_ID_COL).alias(ROW_ID_COL))
            )
            new_ids_df = first_ids_df.join(seen_df, FINGERPRINT_COLS, "left_anti")
            bitmap_df = replace_table(
                self.location / "marks", build_row_bitmap(new_ids_df)
            )
            indexed_df = _normalize_negative_zeros(indexed_df)
            if row_count <= BROADCAST_MARKS:
                return self.convert(filter_by_bitmap(indexed_df, broadcast(bitmap_df)))
            new_df = filter_by_bitmap(self.convert(indexed_df), bitmap_df)
        else:
            new_df = self.convert(df.distinct()).join(
                seen_df, FINGERPRINT_COLS, "left_anti"
            )
        return replace_table(self.location / "newest", new_df)

    def _spans(self, num_batches: int) -> list[range]:
        """Return the batch ID range of each directory covering the first ``num_batches``, oldest first."""
        spans, width = [], 1
        while num_batches:
            if num_batches % (width * self.fan_in):
                spans.insert(0, range(num_batches - width, num_batches))
                num_batches -= width
            else:
                width *= self.fan_in
        return spans

    def _folder(self, span: range) -> Location:
        return self.location / "fingerprints" / f"batches={span[0]}to{span[-1]}"

    def _day_folders(self, span: range, days: Iterable[str]) -> list[Location]:
        return self._folder(span).matching(f"day={{{','.join(days)}}}")

    def _read(self, directories: Iterable[Location]) -> DataFrame:
        spark = self.location.spark
        root = self.location / "fingerprints"
        if not (paths := [directory.uri for directory in directories]):
            return create_empty_df(spark, FINGERPRINT_SCHEMA)
        reader = spark.read.schema(FINGERPRINT_SCHEMA).option("basePath", root.uri)
        with default_settings(
            spark, {LISTING_PARALLELISM_CONF: str(get_shuffle_partitions(spark))}
        ):
            return reader.parquet(*paths).select(FINGERPRINT_SCHEMA.names)


def _normalize_negative_zeros(df: DataFrame) -> DataFrame:
    """Normalize -0.0 to 0.0 as ``distinct`` does, so it does not matter which duplicate is kept."""
    float_cols = [
        f.name for f in df.schema if isinstance(f.dataType, FloatType | DoubleType)
    ]
    zero = lit(0).cast("float")
    return df.withColumns({name: col(quoted(name)) + zero for name in float_cols})


def _with_fingerprint(df: DataFrame) -> DataFrame:
    """Add fingerprint columns, which match for rows that ``distinct`` treats as equal."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_args = ", ".join(f"{name}, isnull({name})" for name in map(quoted, df.columns))
    hash_cols = {
        name: expr(f"xxhash64({seed}, {hash_args})")
        for seed, name in enumerate(FINGERPRINT_COLS)
    }
    return df.withColumns(hash_cols)
