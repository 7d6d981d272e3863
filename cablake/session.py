"""Spark session creation, temporary config overrides and concurrent job submission."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# About 1.5 million trips, which take roughly 400 MB in a task's hash table.
PARQUET_BYTES_PER_PARTITION = 64 * 2**20
# Above this limit, tracking shuffle blocks costs more than letting tasks spill.
MAX_PARTITIONS = 100_000
MAX_CONCURRENT_STEPS = 8
WRITE_SETTINGS = {
    # A task keeps one writer open per output partition, and only sorts if it exceeds this limit.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.sql.parquet.compression.codec": "zstd",
}


def get_session(
    app_name: str = "cablake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session.

    Master, memory and storage connectors are left to ``spark-submit`` or ``settings``. Results do
    not depend on the session's time zone or ANSI mode, so neither is set. The Spark UI is
    disabled unless enabled in ``settings``.
    """
    conf = {"spark.ui.enabled": "false", **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return int(spark.conf.get(INITIAL_PARTITIONS_CONF, default_partitions))


def sized_shuffle_partitions(
    spark: SparkSession, parquet_bytes: int, bytes_per_partition: int | None = None
) -> AbstractContextManager[None]:
    """Temporarily scale the initial shuffle partition count to the Parquet input size.

    AQE coalesces small partitions, but never splits the partitions of an aggregation.
    """
    num_partitions = min(
        parquet_bytes // (bytes_per_partition or PARQUET_BYTES_PER_PARTITION),
        MAX_PARTITIONS,
    )
    return default_settings(
        spark,
        {
            INITIAL_PARTITIONS_CONF: str(
                max(get_shuffle_partitions(spark), num_partitions)
            )
        },
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the context, delete shuffle files after each write instead of waiting for GC."""
    return default_settings(spark, {SHUFFLE_CLEANUP_CONF: "true"})


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all steps to finish before raising the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    for future in futures:
        future.result()
