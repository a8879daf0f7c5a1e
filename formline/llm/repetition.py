"""Quality filters for within-document repetition, based on a word-level suffix array.

Suffixes that share a prefix form a longest common prefix (LCP) interval. The deepest interval containing a suffix
gives the longest repeat starting there. That repeat is maximal unless the one starting a word earlier contains it.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    span_coverage_mask,
    run_starts,
    split_words,
)
from formline.llm.frames import with_text_metrics

_METRICS_SCHEMA = """n_words long, word_chars long, n_repeat_words long, repeat_fraction double, longest_repeat long,
    repeat_spans array<struct<start: long, stop: long>>"""


def flag_repetition(
    docs: DataFrame,
    min_words: int = 5,
    max_fraction: float = 0.2,
    max_repeat_words: int = 200,
) -> DataFrame:
    """Measure passages of at least `min_words` words that repeat within a document, and apply two thresholds.

    Adds `n_words` and `word_chars`; `repeat_spans`, the union of all occurrences as half-open word ranges;
    `n_repeat_words` and `repeat_fraction`, the word count and the fraction of word characters in that union;
    `longest_repeat` in words; and `kept`, true if neither `max_fraction` nor `max_repeat_words` is exceeded.

    Occurrences may overlap, and the first one is included. Null or empty text has zero metrics and is kept. Each row
    is processed independently and in full, using memory proportional to its length, so ids and duplicate rows do
    not affect the result. Empty input returns an empty DataFrame.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    metrics_df = with_text_metrics(
        docs, partial(_compute_repetition_metrics, min_words=min_words), _METRICS_SCHEMA
    )
    within_limits = (F.col("repeat_fraction") <= max_fraction) & (
        F.col("longest_repeat") <= max_repeat_words
    )
    return metrics_df.withColumn("kept", within_limits)


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length of each suffix with the next. The last symbol must be unique.

    Uses prefix doubling, re-sorting only the suffixes that are still tied. The LCP array is then computed
    from the ranks of each step by binary lifting.
    """
    size = len(symbols)
    order = np.arange(size)
    slots = np.arange(size)
    keys = symbols
    rank, ranks_by_step = np.empty(size, np.int32), []
    while len(slots):
        key_order = np.argsort(keys)
        suffixes = order[slots][key_order]
        is_first = run_starts(keys[key_order])
        order[slots] = suffixes
        rank[suffixes] = np.maximum.accumulate(np.where(is_first, slots, 0))
        is_tied = ~(is_first & np.append(is_first[1:], True))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = (
            rank[suffixes].astype(np.int64) * size
            + rank[suffixes + 2 ** len(ranks_by_step)]
        )
        ranks_by_step.append(rank.copy())

    left, right = order[:-1].copy(), order[1:].copy()
    for step in reversed(range(len(ranks_by_step) - 1)):
        matches = np.flatnonzero(
            ranks_by_step[step][left] == ranks_by_step[step][right]
        )
        left[matches] += 2**step
        right[matches] += 2**step
    return order, left - order[:-1]


def repeat_lengths(words: TokenizedTexts) -> np.ndarray:
    """Return the length of the longest passage starting at each word that also occurs elsewhere in the same text."""
    # Give each text a disjoint alphabet and its own sentinel so that all texts can share one suffix array.
    alphabet_size = len(words.vocabulary) + 1
    doc_indices = words.owners
    positions = np.arange(len(doc_indices)) + doc_indices
    symbols = np.repeat(
        np.arange(len(words.lengths)) * alphabet_size, words.lengths + 1
    )
    symbols[positions] += words.codes + 1

    order, lcp = suffix_array(symbols)
    max_lcp = np.empty(len(symbols), np.int64)
    max_lcp[order] = np.maximum(np.append(0, lcp), np.append(lcp, 0))
    return max_lcp[positions]


def _compute_repetition_metrics(texts: pa.Array, min_words: int) -> list:
    words = split_words(texts)
    lengths = repeat_lengths(words)
    doc_indices = words.owners
    starts = np.flatnonzero(
        (lengths >= min_words) & (lengths >= np.append(0, lengths[:-1]))
    )
    is_repeated = span_coverage_mask(starts, starts + lengths[starts], len(lengths))
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, doc_indices[starts], lengths[starts])

    char_counts = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    word_chars = words.total(char_counts)
    fraction = words.total(char_counts * is_repeated) / np.maximum(word_chars, 1)
    return [
        words.lengths,
        word_chars,
        words.total(is_repeated),
        fraction,
        longest_repeat,
        _mask_to_spans(words, is_repeated),
    ]


def _mask_to_spans(words: TokenizedTexts, mask: np.ndarray) -> pa.Array:
    doc_indices = words.owners
    run_offsets = np.append(
        np.flatnonzero(run_starts(mask) | run_starts(doc_indices)), len(mask)
    )
    run_mask = mask[run_offsets[:-1]]
    starts = run_offsets[:-1][run_mask]
    stops = run_offsets[1:][run_mask]
    doc_starts = words.bounds[doc_indices[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, stops - doc_starts], ["start", "stop"]
    )
    return to_list_array(spans, np.searchsorted(starts, words.bounds))
