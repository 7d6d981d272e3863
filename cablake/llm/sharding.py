"""Balanced, stable shard assignment using Maglev consistent hashing.

Each shard has its own permutation of the slots in a prime-sized lookup table. The table is filled
round-robin, with each shard taking the next free slot in its permutation (Eisenbud et al.,
"Maglev"). Slot counts therefore differ by at most one, and adding or removing a shard moves few
rows between the others. The table depends only on the parameters. It is broadcast, so assigning a
row takes one hash and one lookup inside the JVM, without a shuffle.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, xxhash64

from cablake.functions.columns import array_literal, quoted
from cablake.llm.columns import unique_column_name

TABLE_SIZE = 65_537
# Limits the broadcast to a few tens of megabytes.
MAX_TABLE_SIZE = 2**21


def build_lookup_table(
    shards: int | Sequence[int], size: int = TABLE_SIZE
) -> list[int]:
    """Return the shard id for each slot. ``shards`` is a shard count, or shard ids in any order."""
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not 2 <= size <= MAX_TABLE_SIZE or not _is_prime(size):
        raise ValueError(
            f"the table's size must be a prime up to {MAX_TABLE_SIZE}, not {size}"
        )
    if not 0 < len(shard_ids) <= size:
        raise ValueError(
            f"a table of {size} slots takes 1 to {size} shards, not {len(shard_ids)}"
        )
    permutations = {shard: _slot_permutation(shard, size) for shard in shard_ids}
    slot_to_shard: dict[int, int] = {}
    for shard in islice(cycle(shard_ids), size):
        slot_to_shard[
            next(slot for slot in permutations[shard] if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(size)]


def _is_prime(number: int) -> bool:
    return all(number % divisor for divisor in range(2, math.isqrt(number) + 1))


def _slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Return the slots in the shard's preference order. Any step covers all, as the size is prime."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % size
    step = int.from_bytes(digest[8:16]) % (size - 1) + 1
    return ((offset + i * step) % size for i in range(size))


def hash_slot(
    keys: Sequence[str] = ("doc_id",), table_size: int = TABLE_SIZE
) -> Column:
    """Hash the ``keys`` columns, cast to strings, to a slot in the lookup table."""
    hashed = xxhash64(*(col(quoted(key)).cast("string") for key in keys))
    return pmod(hashed, lit(table_size)).cast("int")


def assign_shards(
    df: DataFrame,
    shards: int | Sequence[int],
    keys: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, replacing existing columns of those names.

    Assignment depends only on the string values of ``keys``, so rows with equal keys, including
    null keys, go to the same shard. Add a second key to spread a skewed value. Balancing shards to
    within 1% requires 100 slots per shard. Empty input gives an empty result.
    """
    slot_to_shard = array_literal(build_lookup_table(shards, table_size), "int")
    join_key = unique_column_name(df, "entry")
    lookup = df.sparkSession.range(0, 1, 1, 1).select(
        posexplode(slot_to_shard).alias(join_key, "shard")
    )
    with_slots = df.withColumn("slot", hash_slot(keys, table_size)).drop("shard")
    return with_slots.join(
        broadcast(lookup), col("slot") == col(join_key), "left"
    ).drop(join_key)


def write_shards(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by shard.

    Spark splits large shards across tasks, so skew produces more files rather than a slower task.
    """
    writer = df.drop("slot").hint("rebalance", "shard").write.partitionBy("shard")
    writer.option("maxRecordsPerFile", rows_per_file).parquet(path)
