"""Approximate substring matching within an edit distance, with no false negatives.

A pattern allowed k edits is split into k + 1 pieces, at least one of which must appear exactly in any match. An
Aho-Corasick automaton finds the pieces. The same pigeonhole argument holds for runs of consecutive pieces: some run
of a pieces contains an exact piece and has fewer than a edits (Navarro and Baeza-Yates, 1999). Each hit is therefore
verified first against its run, which fits in a machine word, and only then against the whole pattern.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, reduce
from itertools import chain, islice, pairwise
from math import ceil

import ahocorasick
import numpy as np

from formline.llm.arrays import batch_slices, prefix_sums, concat_ranges

_WORD_BITS = 64
# Runs are compared on code points modulo this size. Collisions can only add candidates, never drop a match.
_NGRAM_ALPHABET_SIZE = 128
_HITS_PER_BATCH = 2**14


def myers_distances(match_masks: Iterable, last_bit, length) -> Iterator:
    """For each text position, yield the minimum edit distance between the pattern and a substring ending there.

    Implements Myers's bit-parallel algorithm (1999). Each of `match_masks` has a bit set for every pattern position
    that equals the text character, and `last_bit` is the bit of the last position. Accepts Python integers for one
    pattern of any length, or unsigned 64-bit arrays for many short patterns at once.
    """
    all_bits = last_bit | (last_bit - 1)
    vert_pos, vert_neg, distance = all_bits, 0, length
    for mask in match_masks:
        diag_zero = (((mask & vert_pos) + vert_pos) ^ vert_pos) | mask | vert_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance = (
            distance + ((horiz_pos & last_bit) != 0) - ((horiz_neg & last_bit) != 0)
        )
        horiz_pos = horiz_pos << 1
        horiz_neg = horiz_neg << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & all_bits
        vert_neg = horiz_pos & diag_zero & all_bits
        yield distance


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`."""
    if pattern in text:
        return 0
    char_masks = defaultdict(int)
    for position, character in enumerate(pattern):
        char_masks[character] |= 1 << position
    distances = myers_distances(
        (char_masks[character] for character in text),
        1 << len(pattern) - 1,
        len(pattern),
    )
    return min(distances, default=len(pattern))


class PatternSet:
    """Non-empty patterns, each with an edit budget smaller than its length. The index is built lazily on first use."""

    def __init__(self, patterns: Sequence[str], budgets: Sequence[int]):
        self.patterns, self.budgets = patterns, budgets
        self.lengths = np.array([len(pattern) for pattern in patterns])

    @cached_property
    def _index(self) -> "_PieceIndex":
        return _PieceIndex(self.patterns, self.budgets)

    def search(self, texts: Sequence[str]) -> dict[tuple[int, int], int]:
        """Map (text index, pattern index) to edit distance for every match within the pattern's budget."""
        text_offsets = prefix_sums([len(text) for text in texts])
        matches = {}
        candidates = set()
        for pattern_ids, hits, offsets in self._index.promising_hits("".join(texts)):
            rows = np.searchsorted(text_offsets, hits, "right") - 1
            # Bucket hits by implied start position so that nearby ones are verified together.
            buckets = (hits - offsets - text_offsets[rows]) // self.lengths[pattern_ids]
            candidates.update(
                zip(rows.tolist(), pattern_ids.tolist(), buckets.tolist())
            )

        for row, pattern_id, bucket in candidates:
            pattern = self.patterns[pattern_id]
            budget = self.budgets[pattern_id]
            if best_distance := matches.get((row, pattern_id), budget + 1):
                window = texts[row][
                    max(bucket * len(pattern) - budget, 0) : (bucket + 2) * len(pattern)
                    + budget
                ]
                if (
                    distance := substring_edit_distance(pattern, window)
                ) < best_distance:
                    matches[row, pattern_id] = distance
        return matches


class _PieceIndex:
    def __init__(self, patterns: Sequence[str], budgets: Sequence[int]):
        postings = defaultdict(list)
        runs = []
        run_budgets = []
        for idx, (pattern, budget) in enumerate(zip(patterns, budgets)):
            pieces = list(
                pairwise(
                    len(pattern) * split // (budget + 1) for split in range(budget + 2)
                )
            )
            pieces_per_run = max(_WORD_BITS // ceil(len(pattern) / len(pieces)), 1)
            for run in np.array_split(pieces, ceil(len(pieces) / pieces_per_run)):
                for start, stop in run:
                    postings[pattern[start:stop]].append(
                        (idx, stop - 1, len(runs), stop - 1 - run[0, 0])
                    )
                runs.append(pattern[run[0, 0] : run[-1, 1]][:_WORD_BITS])
                run_budgets.append(len(run) - 1)

        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for idx, piece in enumerate(postings):
            self.automaton.add_word(piece, idx)
        self.automaton.make_automaton()
        self.use_counts = np.array(
            [len(posting_list) for posting_list in postings.values()]
        )
        self.first_use = prefix_sums(self.use_counts)
        self.uses = np.array(list(chain.from_iterable(postings.values())))

        self.run_lengths = np.array([len(run) for run in runs])
        self.run_budgets = np.array(run_budgets)
        self.run_matches = np.zeros(len(runs) * _NGRAM_ALPHABET_SIZE, np.uint64)
        slots = np.repeat(
            np.arange(len(runs)) * _NGRAM_ALPHABET_SIZE, self.run_lengths
        ) + _encode_symbols("".join(runs))
        bit_positions = concat_ranges(
            np.zeros(len(runs), int), self.run_lengths
        ).astype(np.uint64)
        np.bitwise_or.at(self.run_matches, slots, 1 << bit_positions)

    def promising_hits(
        self, text: str
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of hits whose run also matches: pattern ids and each piece's last index in text and pattern."""
        symbols = _encode_symbols(text)
        raw_hits = chain.from_iterable(self.automaton.iter(text))
        while len(
            batch := np.fromiter(
                islice(raw_hits, 2 * _HITS_PER_BATCH), np.int64
            ).reshape(-1, 2)
        ):
            for sub_batch in batch_slices(
                self.use_counts[batch[:, 1]], _HITS_PER_BATCH
            ):
                ends, piece_ids = batch[sub_batch].T
                hits = np.repeat(ends, self.use_counts[piece_ids])
                postings = self.uses[
                    concat_ranges(self.first_use[piece_ids], self.use_counts[piece_ids])
                ]
                pattern_ids, offsets, run_ids, offsets_in_run = postings.T
                is_candidate = self._run_matches_near(
                    symbols, run_ids, hits - offsets_in_run
                )
                yield pattern_ids[is_candidate], hits[is_candidate], offsets[
                    is_candidate
                ]

    def _run_matches_near(
        self, symbols: np.ndarray, run_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        lengths = self.run_lengths[run_ids]
        budgets = self.run_budgets[run_ids]
        mask_offsets = run_ids * _NGRAM_ALPHABET_SIZE
        min_starts = starts - budgets
        steps = range((lengths + 2 * budgets).max())
        masks = (
            self.run_matches.take(
                mask_offsets + symbols.take(min_starts + step, mode="clip")
            )
            for step in steps
        )
        distances = myers_distances(
            masks, 1 << (lengths - 1).astype(np.uint64), lengths.astype(np.int8)
        )
        return reduce(np.minimum, distances) <= budgets


def _encode_symbols(text: str) -> np.ndarray:
    return (
        np.frombuffer(text.encode("utf-32-le"), "<u4") & _NGRAM_ALPHABET_SIZE - 1
    ).astype(np.uint8)
