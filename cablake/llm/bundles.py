"""Compute corpus-wide frequencies for the fingerprints of each text.

Shuffling one row per fingerprint would move several times the size of the corpus. Instead, texts
are hash-partitioned once into bundles of a few megabytes. Each bundle pre-aggregates its
fingerprints, so a hot key is emitted only once per bundle, and sends one packed row (a packet) to
each bucket of the key space. Buckets respond with only the totals, in request order, and the
responses are cogrouped with the already partitioned bundles. As the corpus grows, bundles and
buckets increase in number rather than size, and `PacketRouter` keeps packets from getting too small.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cablake.llm.arrays import Ragged, find_runs
from cablake.llm.columns import hash_bucket, use_small_batches
from cablake.session import MAX_PARTITIONS, get_shuffle_partitions

BUNDLE_BYTES = 6 * 2**20
KEYS_PER_BUCKET = 2**21
# Above this many buckets, a bundle would send only a few keys to each bucket.
MAX_DIRECT_BUCKETS = 2**15
# A shuffle has one block per map/reduce task pair, so a large corpus needs larger tasks.
GROUPS_PER_TASK = 64
PACKET_SCHEMA = "bundle int, bucket int, keys binary, counts binary"
RESPONSE_SCHEMA = "bundle int, bucket int, counts binary"
# Most counts are small integers, which Spark's fast shuffle codec compresses poorly.
COUNT_CODEC = "zstd"

# Returns a bundle's fingerprints and their optional weights (1 by default).
KeyExtractor = Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None]]
# Takes a bundle and a lookup function that maps those same fingerprints to their responses.
BundleTransform = Callable[[pa.Table, Callable[[np.ndarray], np.ndarray]], pa.Table]
# Maps packets, grouped by bucket, to rows with `RESPONSE_SCHEMA`.
Responder = Callable[[GroupedData], DataFrame]


@dataclass(frozen=True)
class KeySpace:
    """The bucketing scheme for 64-bit fingerprints, and the key width used in the shuffle.

    With 32-bit keys, about one fingerprint in two thousand collides with another and shares its
    total. Totals are then upper bounds, and saturate at the uint32 maximum.
    """

    buckets: int
    dtype: type = np.uint32

    @classmethod
    def holding(
        cls, keys: int, min_buckets: int, dtype: type = np.uint32
    ) -> "KeySpace":
        return cls(max(min_buckets, keys // KEYS_PER_BUCKET), dtype)

    @property
    def first_leg(self) -> "KeySpace":
        """The first-hop key space: this one, or coarser regions if there are too many buckets."""
        if self.buckets <= MAX_DIRECT_BUCKETS:
            return self
        return KeySpace(math.isqrt(self.buckets), np.uint64)

    def narrowed(self, counts: np.ndarray) -> np.ndarray:
        return np.minimum(counts, float(np.iinfo(self.dtype).max)).astype(self.dtype)

    def bucket_of(self, fingerprints: np.ndarray) -> np.ndarray:
        return ((fingerprints >> 32) * self.buckets >> 32).astype(np.int32)

    def pack(
        self, bundle_id: int, fingerprints: np.ndarray, weights: np.ndarray | None
    ) -> pa.Table:
        """Count the fingerprints and build one packet per non-empty bucket."""
        if weights is None:
            keys, counts = np.unique(fingerprints, return_counts=True)
        else:
            keys, inverse = np.unique(fingerprints, return_inverse=True)
            counts = np.bincount(inverse, weights)
        bucket_ids = self.bucket_of(keys)
        starts, lengths = find_runs(bucket_ids)
        packets = {
            "bundle": np.full(len(starts), bundle_id, np.int32),
            "bucket": bucket_ids[starts],
            "keys": Ragged.of_lengths(keys.astype(self.dtype), lengths).to_binary(),
            "counts": _compress_counts(
                Ragged.of_lengths(self.narrowed(counts), lengths)
            ),
        }
        return pa.table(packets)

    def keys_in(self, packets: pa.Table) -> Ragged:
        packed = Ragged.of_bytes(packets["keys"])
        keys = packed.values.view(self.dtype)
        return Ragged(keys, packed.offsets // keys.itemsize)

    def tally(self, packets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a bucket's distinct keys, their totals and the inverse index of each input key."""
        keys, inverse = np.unique(self.keys_in(packets).values, return_inverse=True)
        return (
            keys,
            np.bincount(inverse, _decompress_counts(packets, self.dtype)),
            inverse,
        )

    def answer(self, packets: pa.Table, counts: np.ndarray) -> pa.Table:
        """Build one response per packet from ``counts``, which has one entry per requested key."""
        compressed = _compress_counts(Ragged(counts, self.keys_in(packets).offsets))
        return packets.select(["bundle", "bucket"]).append_column("counts", compressed)


def get_num_tasks(rows: DataFrame, num_groups: int) -> int:
    """Return the task count for ``num_groups`` bundles or buckets, processed serially per task."""
    target_tasks = max(
        get_shuffle_partitions(rows.sparkSession), num_groups // GROUPS_PER_TASK
    )
    return min(target_tasks, num_groups, MAX_PARTITIONS)


def group_evenly(rows: DataFrame, group_col: str, num_groups: int) -> GroupedData:
    """Group by a zero-based id column, distributing the groups evenly across partitions."""
    return rows.repartitionById(get_num_tasks(rows, num_groups), group_col).groupBy(
        group_col
    )


class PacketRouter:
    """Routes packets to their ``buckets``, and responses back to the senders.

    Input rows follow `PACKET_SCHEMA` and are packed by ``key_space.first_leg``. Packets addressed
    to regions pass through an intermediate relay stage. Each relay receives one region's packets
    from as many senders as there are regions (about one bundle's worth of keys), aggregates them
    and repacks them by bucket. Each group then sends and receives O(sqrt(buckets)) packets.
    Buckets see the same keys and totals with or without relays.
    """

    def __init__(self, packets_df: DataFrame, num_senders: int, key_space: KeySpace):
        self._regions = region_space = key_space.first_leg
        self._relays = None

        def repack_by_bucket(packets: pa.Table) -> pa.Table:
            keys, totals, _ = region_space.tally(packets)
            return key_space.pack(packets["relay"][0].as_py(), keys, totals)

        if region_space is not key_space:
            relays_per_region = num_senders // region_space.buckets + 1
            self._count = relays_per_region * region_space.buckets
            relay_id = (
                col("bucket") * relays_per_region + col("bundle") % relays_per_region
            )
            self._relays = group_evenly(
                packets_df.withColumn("relay", relay_id), "relay", self._count
            )
            packets_df = self._relays.applyInArrow(repack_by_bucket, PACKET_SCHEMA)
        self.buckets = group_evenly(packets_df, "bucket", key_space.buckets)

    def back(self, responses_df: DataFrame, dtype: type) -> DataFrame:
        """Route the buckets' responses back to the original senders."""
        region_space = self._regions

        def fan_out_responses(packets: pa.Table, responses: pa.Table) -> pa.Table:
            _, _, inverse = region_space.tally(packets)
            return region_space.answer(
                packets, _responses_in_key_order(responses, dtype)[inverse]
            )

        if self._relays is None:
            return responses_df
        cogrouped = self._relays.cogroup(
            group_evenly(responses_df, "bundle", self._count)
        )
        return cogrouped.applyInArrow(fan_out_responses, RESPONSE_SCHEMA)


class Bundles:
    """Rows of ``doc_id`` and binary ``text`` (``size`` bytes in total), bucketed by ``keys``."""

    def __init__(self, rows: DataFrame, size: int, keys: tuple[str, ...] = ("doc_id",)):
        use_small_batches(rows.sparkSession)
        self.size = size
        self.width = get_shuffle_partitions(rows.sparkSession)
        self.count = max(self.width, size // BUNDLE_BYTES)
        bundled_df = rows.withColumn("bundle", hash_bucket(self.count, *keys))
        self._groups = group_evenly(bundled_df, "bundle", self.count)

    def with_corpus_counts(
        self,
        extract_keys: KeyExtractor,
        key_space: KeySpace,
        transform: BundleTransform,
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``transform`` to each bundle with the corpus-wide counts of its extracted keys."""

        def sum_counts(packets: pa.Table) -> pa.Table:
            _, totals, inverse = key_space.tally(packets)
            return key_space.answer(packets, key_space.narrowed(totals)[inverse])

        def aggregate_buckets(buckets: GroupedData) -> DataFrame:
            return buckets.applyInArrow(sum_counts, RESPONSE_SCHEMA)

        return self.receive(
            self.ask(extract_keys, key_space, aggregate_buckets, key_space.dtype),
            key_space.dtype,
            transform,
            schema,
        )

    def ask(
        self,
        extract_keys: KeyExtractor,
        key_space: KeySpace,
        respond: Responder,
        dtype: type,
    ) -> DataFrame:
        """Return the buckets' responses to all bundles, with one ``dtype`` value per fingerprint."""
        router = self.send(extract_keys, key_space)
        return router.back(respond(router.buckets), dtype)

    def send(self, extract_keys: KeyExtractor, key_space: KeySpace) -> PacketRouter:
        """Pack each bundle's fingerprints and return the router that groups them by bucket."""
        first_hop_space = key_space.first_leg

        def pack_bundle(bundle: pa.Table) -> pa.Table:
            return first_hop_space.pack(
                bundle["bundle"][0].as_py(), *extract_keys(bundle)
            )

        return PacketRouter(
            self._groups.applyInArrow(pack_bundle, PACKET_SCHEMA), self.count, key_space
        )

    def receive(
        self,
        responses_df: DataFrame,
        dtype: type,
        transform: BundleTransform,
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup each bundle with its responses and apply ``transform``."""

        def transform_bundle(bundle: pa.Table, responses: pa.Table) -> pa.Table:
            counts = _responses_in_key_order(responses, dtype)
            return transform(
                bundle,
                lambda fingerprints: counts[
                    np.unique(fingerprints, return_inverse=True)[1]
                ],
            )

        return self._groups.cogroup(
            group_evenly(responses_df, "bundle", self.count)
        ).applyInArrow(transform_bundle, schema)


def _responses_in_key_order(responses: pa.Table, dtype: type) -> np.ndarray:
    """Return one sender's response values, aligned with its sorted distinct fingerprints."""
    return _decompress_counts(responses.sort_by("bucket"), dtype)


def _compress_counts(counts: Ragged) -> pa.Array:
    codec = pa.Codec(COUNT_CODEC)
    return pa.array([codec.compress(row, asbytes=True) for row in counts], pa.binary())


def _decompress_counts(packets: pa.Table, dtype: type) -> np.ndarray:
    """Decompress the counts of all packets or responses into one flat array."""
    frames = pa.py_buffer(Ragged.of_bytes(packets["counts"]).values)
    return np.frombuffer(pa.input_stream(frames, COUNT_CODEC).read(), dtype)
