"""Byte-level BPE encoding and decoding with a given rank file.

No shuffle is needed. The vocabulary is broadcast in the task closure, and each distinct pre-token
is merged once per chunk of texts, using the queue in `cablake.llm.rank_queue`.

All input rows are preserved, including duplicates. Null text is treated as empty and yields no
tokens, invalid UTF-8 is replaced with U+FFFD, and special tokens are encoded as ordinary text.
Output columns replace existing columns with the same names.
"""

import base64
import itertools
from array import array
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cablake.llm.arrays import Ragged
from cablake.llm.columns import LARGE_CHUNK_BYTES, text_bytes, with_arrow_columns
from cablake.llm.rank_queue import MergeTable, merge_pieces

# Pre-tokenisation pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# These limits cap the size of the broadcast vocabulary.
MAX_RANK_FILE_BYTES = 32 * 2**20
MAX_RANK = 2**21


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes by id, the merge table and the pre-tokenisation pattern."""

    tokens: pa.Array
    merges: MergeTable
    pattern: str

    @classmethod
    def of_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        if (
            len(id_to_token) < len(ranks)
            or min(id_to_token) < 0
            or max(id_to_token) > MAX_RANK
        ):
            raise ValueError(f"ranks must differ and lie between 0 and {MAX_RANK}")
        tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        return cls(tokens, MergeTable.of_ranks(ranks), pattern)

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a local file with one base64 token and its rank per line."""
        if Path(path).stat().st_size > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{path} is too large for a rank file")
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls.of_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each binary text as a row of token ids."""
        pretokens, pretoken_indices = self._split(texts)
        # A pre-token that is already in the vocabulary maps to one token and bypasses merging.
        direct_ids = pc.index_in(pretokens, self.tokens).fill_null(-1).to_numpy()
        merged = merge_pieces(
            Ragged.of_bytes(pretokens.filter(direct_ids < 0)), self.merges
        )
        vocab_ids = np.arange(len(self.tokens), dtype=np.int32)
        singletons = Ragged.of_lengths(vocab_ids, np.ones_like(vocab_ids))
        encodings = pa.concat_arrays([singletons.to_lists(), merged.to_lists()])
        encoding_indices = np.where(
            direct_ids < 0, len(singletons) + np.cumsum(direct_ids < 0) - 1, direct_ids
        )
        encoded = Ragged.of_lists(
            encodings.take(encoding_indices[pretoken_indices.values])
        )
        return Ragged(encoded.values, encoded.offsets[pretoken_indices.offsets])

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of ids to bytes, or to null if any id is null or out of vocabulary."""
        in_range = (ids.values >= 0) & (ids.values < len(self.tokens))
        safe_ids = np.where(in_range, ids.values, 0).astype(np.int32, copy=False)
        tokens = self.tokens.take(pa.array(safe_ids, mask=~in_range))
        token_lists = pa.ListArray.from_arrays(
            pa.array(ids.offsets, pa.int32()), tokens
        )
        return pc.binary_join(token_lists, pa.scalar(b""))

    def _split(self, texts: pa.Array) -> tuple[pa.Array, Ragged]:
        """Return the distinct pre-tokens and, for each text, a row of indices into them."""
        find_all = regex.compile(self.pattern).findall
        pretoken_to_index: dict[str, int] = defaultdict(itertools.count().__next__)
        indices, offsets = array("i"), [0]
        for text in texts.to_pylist():
            pretokens = find_all(text.decode(errors="replace"), concurrent=False)
            indices.extend(map(pretoken_to_index.__getitem__, pretokens))
            offsets.append(len(indices))
        return pa.array(list(pretoken_to_index), pa.binary()), Ragged(
            np.asarray(indices), np.array(offsets)
        )


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Tokenise ``text_col``, adding ``token_ids`` and ``n_tokens`` columns."""

    def encode_texts(texts: pa.Array) -> dict:
        ids = vocabulary.encode(texts)
        return {"token_ids": ids.to_lists(), "n_tokens": ids.lengths}

    schema = "token_ids array<int>, n_tokens long"
    return with_arrow_columns(
        docs_df, [text_bytes(text_col)], encode_texts, schema, LARGE_CHUNK_BYTES
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode the token ids in ``ids_col`` into a binary ``decoded`` column.

    The output is binary because a partial sequence may end mid-character. A null sequence decodes
    to empty bytes; one containing a null or unknown id decodes to null.
    """

    def decode_ids(sequences: pa.Array) -> dict:
        return {"decoded": vocabulary.decode(Ragged.of_lists(sequences))}

    return with_arrow_columns(df, [col(ids_col)], decode_ids, "decoded binary")


def round_trip(
    docs_df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, adding ``packed_ids``, ``n_tokens`` and ``decoded`` columns.

    The ids are packed as little-endian unsigned 32-bit integers, as training data loaders expect.
    """

    def encode_and_decode(texts: pa.Array) -> dict:
        ids = vocabulary.encode(texts)
        packed_ids = Ragged(ids.values.astype("<u4"), ids.offsets).to_binary()
        return {
            "packed_ids": packed_ids,
            "n_tokens": ids.lengths,
            "decoded": vocabulary.decode(ids),
        }

    schema = "packed_ids binary, n_tokens long, decoded binary"
    return with_arrow_columns(
        docs_df, [text_bytes(text_col)], encode_and_decode, schema, LARGE_CHUNK_BYTES
    )
