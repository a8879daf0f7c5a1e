"""Order MinHash (Marçais et al., 2019) over word shingles, with banded alignment to verify candidate pairs.

Two texts are similar if their word-level edit distance is a small enough fraction of the longer text's length.
Each shingle is labelled with its occurrence number, so repeats count. A signature combines the few labelled shingles
with the lowest values under one hash function, in text order, so reordering the same content changes the signatures.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formline.llm.arrays import (
    hash_strings,
    concat_ranges,
    run_starts,
    splitmix64,
    split_words,
    window_hashes,
)

_RANKS_PER_BATCH = 2**21
_FIRST_BAND, _BAND_GROWTH = 128, 4
_ROWS_PER_WINDOW = 256


@dataclass(frozen=True)
class OrderMinHash:
    """Near-duplicate detector with a configurable similarity threshold and number of signatures.

    Randomly scattered edits change the most shingles. With 10% of the words edited this way, a signature matches
    with probability 0.18, and all 64 miss for one pair in 200,000. At the 20% limit, the false negative rate is one
    pair in twelve.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    signatures: int = 64
    shingles_per_signature: int = 2

    def __post_init__(self):
        if (
            not 0 < self.similarity <= 1
            or min(self.shingle_words, self.signatures, self.shingles_per_signature) < 1
        ):
            raise ValueError(
                "similarity must be above 0 and at most 1, and the counts at least 1"
            )

    @cached_property
    def _seeds(self) -> np.ndarray:
        return splitmix64(np.arange(1, self.signatures + 1, dtype=np.uint64)) | 1

    def sketch(self, words: np.ndarray) -> np.ndarray:
        """Compute the signatures of one text. A text shorter than `shingle_words` is treated as a single shingle."""
        shingles = labelled_ngrams(words, min(self.shingle_words, len(words)))
        min_positions = np.empty(
            (min(self.shingles_per_signature, len(shingles)), self.signatures), np.int64
        )
        batch_size = max(_RANKS_PER_BATCH // len(shingles), 1)
        for start in range(0, self.signatures, batch_size):
            ranks = self._seeds[start : start + batch_size, None] * shingles
            for positions in min_positions[:, start : start + batch_size]:
                positions[:] = ranks.argmin(axis=1)
                ranks[np.arange(len(ranks)), positions] = np.iinfo(np.uint64).max
        signatures = self._seeds
        for selected in shingles[np.sort(min_positions, axis=0)]:
            signatures = splitmix64(signatures) + selected
        return signatures

    def budget(self, length: int | np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed when the longer text has `length` words."""
        return length - np.ceil(np.round(self.similarity * length, 6)).astype(np.int64)

    def least_shared(self, length: int | np.ndarray, width: int) -> np.ndarray:
        """Return a lower bound on the labelled n-grams that a text of `length` words shares with any near duplicate.

        An edit breaks at most `width` n-grams of `width` words, and an insertion one fewer. A longer duplicate is
        allowed more edits, but its extra words must be insertions, so the worst case has equal or maximum length.
        """
        insertions = (
            np.floor(np.round(length / self.similarity, 6)).astype(np.int64) - length
        )
        edits = np.round(
            (1 - self.similarity) * np.stack([length, length + insertions]) * width, 6
        )
        return (
            length
            - width
            + 1
            - np.maximum(edits[0], edits[1] - insertions).astype(np.int64)
        )

    def are_similar(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Check whether two texts are near duplicates. The band widens as needed, so close matches are cheapest."""
        max_edits = int(self.budget(max(len(first), len(second))))
        band = _FIRST_BAND
        max_band = (max_edits - abs(len(first) - len(second))) // 2
        first, second = _strip_common_suffix(
            *(words[::-1] for words in _strip_common_suffix(first, second))
        )
        while (
            max_band >= 0
            and banded_edit_distance(first, second, min(band, max_band), max_edits)
            > max_edits
        ):
            if band >= max_band:
                return False
            band *= _BAND_GROWTH
        return max_band >= 0

    def link(
        self,
        texts: list[np.ndarray],
        components: np.ndarray,
        anchors: np.ndarray,
        is_candidate: np.ndarray,
    ) -> list[tuple[int, int]]:
        """Return edges that connect `components` wherever one of the `anchors` and a candidate are near duplicates.

        A near duplicate can only lack a limited number of an anchor's words, so it must contain some of the rarest,
        which are counted with an inverted index. Only texts with enough overlap that are not yet connected to the
        anchor are aligned, so a cluster costs one alignment per member, and a passage shared by all texts costs none.
        """
        lengths = np.array([len(words) for words in texts])
        merged = components.copy()
        edges = []
        labelled = [label_occurrences(words) for words in texts]
        max_edits = self.budget(lengths)
        index = np.concatenate(labelled)
        order = np.argsort(index)
        index, postings = (
            index[order],
            np.repeat(np.arange(len(lengths)), lengths)[order],
        )
        for anchor in anchors:
            if (merged == merged[anchor]).all():
                break
            starts, stops = (
                index.searchsorted(np.sort(labelled[anchor]), side)
                for side in ("left", "right")
            )
            rarest = np.argsort(stops - starts)[: 3 * max_edits[anchor] // 2 + 1]
            overlap = np.bincount(
                postings[concat_ranges(starts[rarest], (stops - starts)[rarest])],
                minlength=len(lengths),
            )
            min_edits = np.maximum(len(rarest) - overlap, lengths[anchor] - lengths) + (
                lengths - lengths[anchor]
            ).clip(0)
            may_match = (
                is_candidate
                & (merged != merged[anchor])
                & (min_edits <= np.maximum(max_edits, max_edits[anchor]))
            )
            candidates = np.flatnonzero(may_match)
            for candidate in candidates[np.argsort(min_edits[candidates])]:
                if merged[candidate] != merged[anchor] and self.are_similar(
                    texts[anchor], texts[candidate]
                ):
                    edges.append((components[anchor], components[candidate]))
                    merged[merged == merged[candidate]] = merged[anchor]
        return edges


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return the word hashes of each lowercased text. A text with no words gets a single sentinel hash."""
    words = split_words(pc.utf8_lower(texts))
    hashes = hash_strings(words.vocabulary)[:, 0][words.codes]
    sentinel = np.zeros(1, np.uint64)
    return [
        hashes[start:stop] if stop > start else sentinel
        for start, stop in pairwise(words.bounds)
    ]


def labelled_ngrams(words: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of every n-gram of `width` words, labelled with its occurrence number."""
    return label_occurrences(window_hashes(words, width))


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle together with the count of its previous occurrences."""
    if run_starts(np.sort(shingles)).all():
        return splitmix64(shingles)
    order = np.argsort(shingles, kind="stable")
    positions = np.arange(len(shingles), dtype=np.uint64)
    occurrence_numbers = np.empty_like(positions)
    occurrence_numbers[order] = positions - np.maximum.accumulate(
        positions * run_starts(shingles[order])
    )
    return splitmix64(shingles + occurrence_numbers)


def banded_edit_distance(
    first: np.ndarray, second: np.ndarray, band: int, limit: float = inf
) -> int:
    """Compute the edit distance over alignments within roughly `band` of the DP matrix's corner diagonals.

    The result is exact if the true distance exceeds the length difference by at most `2 * band + 1`. Exits early with
    a value above `limit` once the result must exceed it. Each DP row is stored as bit vectors of its +1 and -1 deltas,
    `pv` and `mv` (Myers, 1999), over a column window that slides along the band; `left_score` is its leftmost value.
    """
    short, long = sorted((first, second), key=len)
    low = high = pv = mv = left_score = 0
    for start in range(0, len(short), _ROWS_PER_WINDOW):
        rows = short[start : start + _ROWS_PER_WINDOW]
        new_low = max(start - band, 0)
        new_high = min(start + len(rows) + band - len(short), 0) + len(long)
        pv |= (1 << new_high - low) - (1 << high - low)
        dropped_mask = (1 << new_low - low) - 1
        left_score += (
            (pv & dropped_mask).bit_count()
            - (mv & dropped_mask).bit_count()
            + len(rows)
        )
        pv = pv >> new_low - low
        mv = mv >> new_low - low
        low = new_low
        high = new_high

        window_mask = (1 << high - low) - 1
        matches = np.packbits(rows[:, None] == long[low:high], 1, "little")
        for packed in matches.view(f"V{matches.shape[1]}").ravel().tolist():
            match = int.from_bytes(packed, "little")
            diagonal_zero = (((match & pv) + pv) ^ pv) | match | mv
            ph = (mv | (diagonal_zero | pv) ^ window_mask) << 1 | 1
            pv = (
                (pv & diagonal_zero) << 1 | (diagonal_zero | ph) ^ window_mask
            ) & window_mask
            mv = ph & diagonal_zero & window_mask
        if left_score - mv.bit_count() > limit:
            break
    return left_score + pv.bit_count() - mv.bit_count()


def _strip_common_suffix(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Remove the common suffix of two word sequences, which does not affect their edit distance."""
    min_len = min(len(first), len(second))
    suffix_len = np.append(
        first[::-1][:min_len] != second[::-1][:min_len], True
    ).argmax()
    return first[: len(first) - suffix_len], second[: len(second) - suffix_len]
