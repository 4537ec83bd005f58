"""Byte-level byte-pair encoding (BPE) and decoding with predefined merge ranks.

A regex pre-tokenizes each text into pieces. Within a piece, the adjacent tokens whose concatenated bytes have the
lowest rank are merged, leftmost first, until no adjacent pair has a rank. A segment tree over the byte
positions keeps that pair at its root, and each merge updates three leaves: the merged token, the absorbed
token and the previous active token. Encoding an n-byte piece therefore takes O(n log n) in the worst case.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping, Sequence
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm.arrays import list_lengths, lengths_to_offsets, concat_ranges
from staywise.llm.columns import broadcast, with_computed_columns
from staywise.llm.piece_cache import TOKEN_LIST_TYPE, PieceCache, concat_lists

# Matches contractions, runs of letters, digits or symbols with an optional leading space, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Tree nodes are packed as rank * 2^32 + position, so the minimum is the leftmost pair with the lowest rank.
_NO_RANK = 2**31 - 1
_POSITION_MASK = 2**32 - 1
_EMPTY = -1
# Below this many similarly sized pieces, NumPy's per-call overhead outweighs the benefit of vectorization.
_MIN_VECTORIZED_BATCH_SIZE = 16


class BytePairCodec:
    """BPE codec that encodes text to token ids (the ranks) and decodes ids to bytes. It has no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if missing_bytes := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"A byte-level vocabulary needs every single byte, but lacks {missing_bytes}"
            )
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._cache = PieceCache()
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        merges = {
            ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]]: rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._pair_ranks = np.array([*merges.values(), _NO_RANK])

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> BytePairCodec:
        """Load a codec from a rank file in which each line has a Base64 token, a space and its rank."""
        lines = spark.read.text(path, wholetext=True).first()[0].splitlines()
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(str.split, filter(None, lines))
            },
            pattern,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Texts must not be null."""
        pieces = list(map(self._pattern.findall, texts.to_pylist()))
        ids_by_piece = self._cache.look_up(
            list(chain.from_iterable(pieces)), self._encode_pieces
        )
        return concat_lists(ids_by_piece, lengths_to_offsets(list(map(len, pieces))))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it contains a null or out-of-vocabulary id."""
        flat_ids = ids.flatten().fill_null(_EMPTY).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(lengths_to_offsets(list_lengths(ids)), tokens), b""
        )

    def _encode_pieces(self, texts: Sequence[str]) -> pa.Array:
        """Encode pieces in batches grouped by segment tree height. Pieces already in the vocabulary need no tree."""
        pieces = [text.encode() for text in texts]
        heights = np.array(
            [
                0 if piece in self._ranks else max(len(piece).bit_length(), 1)
                for piece in pieces
            ]
        )
        encoded = []
        for height in np.flatnonzero(np.bincount(heights)).tolist():
            batch = [pieces[i] for i in np.flatnonzero(heights == height).tolist()]
            if height == 0:
                encoded.append(
                    pa.array([[self._ranks[piece]] for piece in batch], TOKEN_LIST_TYPE)
                )
            elif len(batch) < _MIN_VECTORIZED_BATCH_SIZE:
                encoded.append(pa.array(map(self._merge_alone, batch), TOKEN_LIST_TYPE))
            else:
                encoded.append(self._merge_side_by_side(batch, height))
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(heights, kind="stable"))
        )

    def _merge_side_by_side(self, pieces: Sequence[bytes], height: int) -> pa.Array:
        """Run vectorized BPE, one merge per unfinished piece per iteration. Each piece ends with an empty leaf."""
        ids = np.full(len(pieces) << height, _EMPTY)
        byte_positions = concat_ranges(
            np.arange(len(pieces)) << height, list(map(len, pieces))
        )
        ids[byte_positions] = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        positions = np.arange(len(ids))
        next_pos = np.roll(positions, -1)
        prev_pos = np.roll(positions, 1)

        def compute_leaves(pos: np.ndarray) -> np.ndarray:
            return (
                self._pair_ranks[
                    self._pairs.get_indexer(ids[pos] << 32 | ids[next_pos[pos]])
                ]
                << 32
                | pos
            )

        levels = [compute_leaves(positions)]
        for _ in range(height):
            levels.append(np.minimum(levels[-1][0::2], levels[-1][1::2]))

        while len(roots := levels[-1][levels[-1] >> 32 < _NO_RANK]):
            left = roots & _POSITION_MASK
            right = next_pos[left]
            ids[left], ids[right] = roots >> 32, _EMPTY
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            nodes = np.concatenate([prev_pos[left], left, right])
            levels[0][nodes] = compute_leaves(nodes)
            for children, parents in pairwise(levels):
                min_values = np.minimum(children[nodes], children[nodes ^ 1])
                nodes >>= 1
                parents[nodes] = min_values

        active = ids != _EMPTY
        return pa.ListArray.from_arrays(
            lengths_to_offsets(active.reshape(len(pieces), -1).sum(axis=1)),
            ids[active].astype("i4"),
        )

    def _merge_alone(self, piece: bytes) -> list[int]:
        """Run BPE on one piece with a list-backed segment tree. The token at ``pos`` spans ``pos:next_pos[pos]``."""
        size = len(piece)
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))

        def compute_leaf(pos: int) -> int:
            token_end = next_pos[pos]
            rank = (
                self._ranks.get(piece[pos : next_pos[token_end]], _NO_RANK)
                if pos < token_end < size
                else _NO_RANK
            )
            return rank << 32 | pos

        tree = [0] * size + [compute_leaf(pos) for pos in range(size)]
        for node in reversed(range(1, size)):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while size and tree[1] >> 32 < _NO_RANK:
            left = tree[1] & _POSITION_MASK
            right = next_pos[left]
            next_pos[left], next_pos[right] = next_pos[right], _EMPTY
            prev_pos[next_pos[left]] = left
            for pos in (max(prev_pos[left], 0), left, right):
                node = size + pos
                tree[node] = compute_leaf(pos)
                while node := node >> 1:
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return [
            self._ranks[piece[start:end]]
            for start, end in enumerate(next_pos)
            if end != _EMPTY
        ]


def with_token_ids(
    docs: DataFrame, codec: BytePairCodec, and_decoded: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns without a shuffle.

    Null or empty text yields no tokens, and long text is not truncated. Every row is preserved, including duplicates.
    Other columns pass through unchanged, including nulls, unless overwritten by an output of the same name.

    ``and_decoded`` also does the work of ``with_decoded_bytes``, avoiding a second Python worker per task.
    """
    codec_bc = broadcast(docs.sparkSession, codec)

    def encode(texts: pa.Array) -> dict:
        ids = codec_bc.value.encode(texts)
        decoded = {"decoded": codec_bc.value.decode(ids)} if and_decoded else {}
        return {"token_ids": ids, "n_tokens": list_lengths(ids), **decoded}

    schema = "token_ids array<int>, n_tokens long"
    return with_computed_columns(
        docs, encode, f"{schema}, decoded binary" if and_decoded else schema
    )


def with_decoded_bytes(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column: empty for a null list, and null if any id is null or unknown."""
    codec_bc = broadcast(df.sparkSession, codec)
    ids = F.col("token_ids").try_cast("array<int>")
    return with_computed_columns(
        df,
        lambda batch: {"decoded": codec_bc.value.decode(batch)},
        "decoded binary",
        [ids],
    )
