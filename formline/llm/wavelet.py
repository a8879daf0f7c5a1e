"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015): a self-indexing sequence of ids stored as bit planes.

The first plane holds each id's most significant bit. The ids are then stably partitioned by that bit, zeros first, and
the next plane holds their next bit, and so on. Rank maps a position down the planes and select maps it back up.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from formline.llm.arrays import prefix_sums

# The rank directory stores one counter per block, a 12.5% space overhead.
_BLOCK_BITS = 512
_SELECTS_PER_BATCH = 2**14


class BitPlane:
    """A packed bit vector in little-endian bit order, with vectorized rank and select."""

    def __init__(self, packed: bytes, size: int):
        self.packed, self.size = packed, size

    @cached_property
    def _words(self) -> np.ndarray:
        padded = self.packed.ljust(
            (self.size // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, b"\0"
        )
        return np.frombuffer(padded, "<u8").reshape(-1, _BLOCK_BITS // 64)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return prefix_sums(np.bitwise_count(self._words).sum(axis=1))

    @property
    def zeros(self) -> int:
        """The number of 0 bits."""
        return self.size - int(self._ones_before[-1])

    def bits(self) -> np.ndarray:
        """Unpack the bits into a boolean array."""
        return np.unpackbits(
            np.frombuffer(self.packed, np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the 1 bits before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        mask_widths = np.clip(
            bit_offsets[:, None] - np.arange(0, _BLOCK_BITS, 64), 0, 64
        ).astype(np.uint64)
        masks = np.where(mask_widths == 64, ~np.uint64(0), (1 << mask_widths % 64) - 1)
        return self._ones_before[blocks] + np.bitwise_count(
            self._words[blocks] & masks
        ).sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        counts_before = (
            self._ones_before
            if bit
            else np.arange(len(self._ones_before)) * _BLOCK_BITS - self._ones_before
        )
        positions = np.empty(len(ranks), np.int64)
        for start in range(0, len(ranks), _SELECTS_PER_BATCH):
            batch = slice(start, start + _SELECTS_PER_BATCH)
            blocks = np.searchsorted(counts_before, ranks[batch], "right") - 1
            words = self._words[blocks] if bit else ~self._words[blocks]
            word_indices, ranks_in_word = _locate_ranks(
                np.bitwise_count(words), ranks[batch] - counts_before[blocks]
            )
            word_bytes = (
                words[np.arange(len(words)), word_indices].astype("<u8").view(np.uint8)
            )
            bit_offsets, _ = _locate_ranks(
                np.unpackbits(word_bytes, bitorder="little").reshape(-1, 64),
                ranks_in_word,
            )
            positions[batch] = blocks * _BLOCK_BITS + word_indices * 64 + bit_offsets
        return positions


class WaveletMatrix:
    """Supports access, count and occurrence queries in a few operations per plane, without decoding the sequence."""

    def __init__(self, planes: Sequence[bytes], size: int):
        self.planes = [BitPlane(packed, size) for packed in planes]
        self.size = size

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from unsigned `ids`, with one plane per bit of the largest id."""
        planes = []
        for shift in reversed(range(int(ids.max(initial=1)).bit_length())):
            bits = (ids & (1 << shift)) != 0
            planes.append(np.packbits(bits, bitorder="little").tobytes())
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return cls(planes, len(ids))

    def decode(self) -> np.ndarray:
        """Reconstruct the full sequence by inverting each plane's permutation."""
        ids = np.zeros(self.size, np.min_scalar_type(2 ** len(self.planes) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            restored_ids = np.empty_like(ids)
            zero_positions = np.flatnonzero(~bits)
            restored_ids[zero_positions], restored_ids[np.flatnonzero(bits)] = (
                ids[: len(zero_positions)],
                ids[len(zero_positions) :] | 1 << shift,
            )
            ids = restored_ids
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            ids = ids << 1 | bits
            positions = _descend(plane, positions, bits)
        return ids

    def count(
        self, ids: np.ndarray, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Count the occurrences of each id in the range `[start, stop)`."""
        starts, stops = self._bottom_range(
            ids, start, self.size if stop is None else stop
        )
        return stops - starts

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return all positions of `token_id` in ascending order."""
        (start,), (stop,) = self._bottom_range(np.array([token_id]), 0, self.size)
        positions = np.arange(start, stop)
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token_id >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _bottom_range(
        self, ids: np.ndarray, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        starts, stops = np.full(len(ids), start), np.where(
            ids >> len(self.planes), start, stop
        )
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            starts, stops = (
                _descend(plane, positions, ids >> shift & 1)
                for positions in (starts, stops)
            )
        return starts, stops


def _descend(plane: BitPlane, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
    ones_before = plane.rank(positions)
    return np.where(bits, plane.zeros + ones_before, positions - ones_before)


def _locate_ranks(
    counts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of `counts`, return the column containing the given rank and the relative rank within that column."""
    is_preceding = np.cumsum(counts, axis=1, dtype=np.int16) <= ranks[:, None]
    return is_preceding.sum(axis=1), ranks - (counts * is_preceding).sum(
        axis=1, dtype=np.int64
    )
