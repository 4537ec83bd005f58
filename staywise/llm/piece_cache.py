"""Cache token ids so that each distinct piece of text is encoded once. A few words make up most of a corpus."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from itertools import compress, count, repeat

import numpy as np
import pyarrow as pa

TOKEN_LIST_TYPE = pa.list_(pa.int32())

# Memory overhead of a dict entry and its key and value objects, excluding the piece's own bytes.
_ENTRY_BYTES = 120


def concat_lists(lists: pa.Array, offsets: np.ndarray | pa.Array) -> pa.Array:
    """Concatenate the lists between each pair of consecutive offsets into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


class PieceCache:
    """LFU cache of token ids by text piece. Evicts at least half of its entries when it exceeds ``max_bytes``."""

    def __init__(self, max_bytes: int = 80 * 2**20):
        self.max_bytes = max_bytes
        self._slots: dict[Hashable, int] = {}
        self._ids = pa.array([], TOKEN_LIST_TYPE)
        self._uses = np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self._slots)

    def look_up(
        self, pieces: Sequence[Hashable], encode_fn: Callable[[list], pa.Array]
    ) -> pa.Array:
        """Return a list of token ids for each piece, calling ``encode_fn`` to encode the distinct cache misses."""
        slots = np.fromiter(
            map(self._slots.get, pieces, repeat(-1)), np.int64, len(pieces)
        )
        miss_indices = np.flatnonzero(slots < 0)
        if misses := [pieces[index] for index in miss_indices.tolist()]:
            new_pieces = list(dict.fromkeys(misses))
            self._ids = pa.concat_arrays([self._ids, encode_fn(new_pieces)])
            self._uses = np.append(self._uses, np.zeros(len(new_pieces), np.int64))
            self._slots.update(zip(new_pieces, count(len(self._slots))))
            slots[miss_indices] = list(map(self._slots.get, misses))
        np.add.at(self._uses, slots, 1)

        token_ids = self._ids.take(slots)
        if len(self) * _ENTRY_BYTES + 2 * self._ids.nbytes > self.max_bytes:
            self._forget()
        return token_ids

    def _forget(self) -> None:
        keep_mask = self._uses > np.median(self._uses)
        self._slots = dict(zip(compress(self._slots, keep_mask.tolist()), count()))
        self._ids, self._uses = self._ids.filter(keep_mask), self._uses[keep_mask] // 2
