from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from formline.llm.arrays import split_words
from formline.llm.queries import repetition_quality
from formline.llm.repetition import flag_repetition, repeat_lengths, suffix_array
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    words_of,
    write_corpus,
)


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_and_lcp_arrays_match_naive_suffix_sort(symbols):
    symbols = [*symbols, 0]
    order, lcp = suffix_array(np.array(symbols))
    assert order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    assert lcp.tolist() == [
        len(commonprefix([symbols[a:], symbols[b:]])) for a, b in zip(order, order[1:])
    ]


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from("ab"), max_size=20), min_size=1, max_size=4))
def test_repeats_are_found_within_each_text_only(texts):
    expected = [
        max(
            (
                len(commonprefix([words[a:], words[b:]]))
                for b in range(len(words))
                if b != a
            ),
            default=0,
        )
        for words in texts
        for a in range(len(words))
    ]
    assert (
        repeat_lengths(split_words(pa.array(map(" ".join, texts)))).tolist() == expected
    )


def test_merges_repeat_spans_and_applies_each_threshold(spark):
    passage = prose(1, 30)
    texts = [
        "a b c d e X a b c d e Y Z",
        f"{passage} {prose(2, 900)} {passage}",
        prose(3, 900),
    ]
    flagged = flag_repetition(documents(spark, enumerate(texts)), max_repeat_words=29)
    short_doc, long_doc, clean_doc = flagged.sort("doc_id").collect()
    assert [tuple(span) for span in short_doc.repeat_spans] == [(0, 5), (6, 11)]
    assert (short_doc.repeat_fraction, short_doc.longest_repeat, short_doc.kept) == (
        10 / 13,
        5,
        False,
    )
    assert long_doc.repeat_fraction < 0.2 and (
        long_doc.longest_repeat,
        long_doc.kept,
    ) == (30, False)
    assert clean_doc.kept and clean_doc.repeat_spans == []


def test_report_matches_brute_force_window_counts(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1),
        prose(2, 40) * 2,
        "a #*\n \n \na #*\n|<>$%&\na #*",
        "one two " * 200_000,
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        words, lines = words_of(text), [
            line for line in (text or "").split("\n") if words_of(line)
        ]
        windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        counts = Counter(windows)
        n_repeated = len(
            {
                start + n
                for start, window in enumerate(windows)
                if counts[window] > 1
                for n in range(5)
            }
        )
        failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
        n_symbols = sum(character in "#*$%&|<>" for character in text or "")
        basic_counts = (
            len(words),
            sum(map(len, words)),
            n_symbols,
            len(lines) - len(set(lines)),
        )
        expected.append((doc_id, *basic_counts, n_repeated, failed, not failed))
    report = repetition_quality(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
    )
    assert_same_rows(report.drop("repeat_fraction", "longest_repeat"), expected)


def test_preserves_duplicate_rows_null_ids_and_extra_columns(cluttered):
    rows = flag_repetition(
        cluttered([(None, None), (1, "a"), (1, "a")], "KEPT", "n_words")
    ).collect()
    assert sorted((row.n_words, row.kept) for row in rows) == [
        (0, True),
        (1, True),
        (1, True),
    ]
    assert {row[name] for row in rows for name in COLLIDING_COLUMN_NAMES} == {"own"}
