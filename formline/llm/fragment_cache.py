"""Cache the results of an expensive function on short strings, without allocating a Python object per string."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formline.llm.arrays import get_bytes_and_offsets, run_starts, splitmix64

# Masks that select the first 0 to 8 bytes of a little-endian 64-bit integer, indexed by byte count.
_LOW_BYTE_MASKS = np.array([2 ** (8 * length) - 1 for length in range(9)], np.uint64)


class FragmentCache:
    """A cache of binary values for the first `capacity` strings of at most `max_bytes`.

    There is no eviction, since frequent strings tend to appear early. Lookups search a sorted array of hashes and
    then compare the strings, so a hash collision only causes a cache miss.
    """

    def __init__(self, capacity: int = 2**20, max_bytes: int = 32):
        self.capacity = capacity
        self.max_bytes = max_bytes
        # Entry 0 is a sentinel that matches no string and has the maximum hash, so every search stays in bounds.
        self._strings = pa.nulls(1, pa.string())
        self._values = pa.array([b""])
        self._hashes = _LOW_BYTE_MASKS[-1:]
        self._entries = np.zeros(1, np.int32)

    def __len__(self) -> int:
        return len(self._entries) - 1

    def map(
        self, strings: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the value for each string, calling `compute` on cache misses. `strings` must not contain nulls."""
        data, offsets = get_bytes_and_offsets(strings)
        hashes = _sampled_hashes(data, offsets)
        hash_order = np.argsort(hashes)
        positions = np.empty(len(strings), np.int64)
        positions[hash_order] = np.searchsorted(self._hashes, hashes[hash_order])
        entries = self._entries[positions]
        is_hit = (
            pc.equal(self._strings.take(entries), strings)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        values = pc.replace_with_mask(
            self._values.take(entries), ~is_hit, compute(strings.filter(~is_hit))
        )

        is_new = (self._hashes[positions] != hashes) & (
            np.diff(offsets) <= self.max_bytes
        )
        new_rows = hash_order[is_new[hash_order]]
        new_rows = new_rows[run_starts(hashes[new_rows])][: self.capacity - len(self)]
        if len(new_rows):
            self._hashes = np.insert(
                self._hashes, positions[new_rows], hashes[new_rows]
            )
            self._entries = np.insert(
                self._entries,
                positions[new_rows],
                len(self._strings) + np.arange(len(new_rows)),
            )
            self._strings = pa.concat_arrays([self._strings, strings.take(new_rows)])
            self._values = pa.concat_arrays([self._values, values.take(new_rows)])
        return values


def _sampled_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each string's length and its first, middle and last eight bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    starts, lengths = offsets[:-1], np.diff(offsets)
    tail_offsets = np.maximum(lengths - 8, 0)
    masks = _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = lengths.astype(np.uint64)
    for sample_offset in (0, tail_offsets // 2, tail_offsets):
        hashes = splitmix64(hashes) + (windows[starts + sample_offset] & masks)
    return hashes
