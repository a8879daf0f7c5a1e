import random
import re
from string import punctuation

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formline.llm.decontamination import flag_contaminated
from formline.llm.edit_matching import PatternSet, substring_edit_distance
from formline.llm.queries import benchmark_contamination
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    edit_distance,
    prose,
    write_corpus,
)

QUESTION = "Which river runs through the old town of Velmora before it meets the sea?"
OTHER = "Combien de moutons le berger a-t-il comptés à l'aube ?"


@settings(deadline=None)
@given(st.text("ab梦", min_size=1, max_size=80), st.text("ab梦", max_size=100))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == edit_distance(
        pattern, text, anywhere=True
    )


@pytest.mark.parametrize("rate", [0, 0.01, 0.1, 0.3])
def test_search_finds_all_matches_within_max_edit_distance(rate):
    rng = random.Random(1)
    patterns = [
        "".join(rng.choices("abcéi", k=length)) for length in (1, 9, 40, 64, 65, 130)
    ]
    max_distances = [int(rate * len(pattern)) for pattern in patterns]
    texts = [""]
    for pattern, max_distance in [*zip(patterns, max_distances)] * 6:
        chars = list(pattern)
        for _ in range(max_distance + rng.randint(0, 2)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randint(0, 1)] = "x" * rng.randint(0, 1)
        texts.append(
            "".join(
                [
                    *rng.choices("abc", k=rng.choice([0, 30])),
                    *chars,
                    *"c" * rng.choice([0, 9]),
                ]
            )
        )
    expected = {
        (text_idx, pattern_idx): distance
        for text_idx, text in enumerate(texts)
        for pattern_idx, pattern in enumerate(patterns)
        if (distance := edit_distance(pattern, text, anywhere=True))
        <= max_distances[pattern_idx]
    }
    assert PatternSet(patterns, max_distances).search(texts) == expected


@pytest.mark.parametrize("index_bytes", [2**29, 4_000])
def test_flags_only_exact_and_fuzzy_benchmark_matches(spark, index_bytes):
    benchmark_df = documents(
        spark,
        [
            (5, QUESTION),
            (4, QUESTION),
            (4, QUESTION),
            (6, OTHER),
            (7, None),
            (8, " ?! "),
        ],
    )
    texts = [
        f"{prose(1, 100_000)} {QUESTION}",
        f"{prose(2)} {OTHER.upper().replace(' ', ' !!\n')} {prose(3)}",
        f"{OTHER} {QUESTION.replace('river', 'rivr').replace('old', 'bold')}",
        QUESTION.replace("river", "rivr").replace("old", "bold"),
        QUESTION[:40],
        *EDGE_CASE_TEXTS,
    ]
    expected = [
        (True, 2, 4, 0, 72),
        (True, 1, 6, 0, 52),
        (True, 3, 6, 0, 72),
        (True, 2, 4, 2, 72),
    ]
    expected += [(False, 0, None, None, None)] * (len(texts) - 4)
    docs_df = documents(spark, enumerate(texts))
    flagged_df = flag_contaminated(
        docs_df, benchmark_df.toDF("item_id", "text"), index_bytes=index_bytes
    )
    assert_same_rows(
        flagged_df.drop("text"), [(doc_id, *row) for doc_id, row in enumerate(expected)]
    )


def test_rows_with_duplicate_or_null_ids_are_flagged_independently(spark, cluttered):
    rows = [
        (None, QUESTION),
        (None, "clean"),
        (1, QUESTION),
        (1, QUESTION),
        (1, "clean"),
    ]
    benchmark_df = documents(spark, [(None, QUESTION)]).toDF("item_id", "text")
    flagged_df = flag_contaminated(cluttered(rows, "item_id", "leaks"), benchmark_df)
    assert set(COLLIDING_COLUMN_NAMES) < set(flagged_df.columns)
    assert_same_rows(
        flagged_df.select("doc_id", "contaminated"),
        [(doc_id, text == QUESTION) for doc_id, text in rows],
    )
    assert flag_contaminated(cluttered(rows), benchmark_df.limit(0)).filter(
        "NOT contaminated"
    ).count() == len(rows)


def test_contamination_report_matches_brute_force_including_short_items(
    spark, tmp_path
):
    def normalize(text):
        return re.sub(
            f"[\0- {re.escape(punctuation)}]+", " ", (text or "").lower()
        ).strip(" ")

    items = [
        "Who wrote Hamlet?",
        "谁在春天的早晨写下了这首短诗？",
        "x",
        "2+2=4",
        QUESTION,
    ]
    texts = [
        f"{prose(seed, 20)} {item} {prose(-seed, 5)}" for seed, item in enumerate(items)
    ]
    texts += [
        "who wrote hamlt",
        "who rote hamlt",
        "问：谁在秋天的早晨写下了这首短诗？",
        "2+2=5",
        *EDGE_CASE_TEXTS,
    ]
    expected = []
    for doc_id, text in enumerate(map(normalize, texts)):
        alignments = [
            (edit_distance(item, text, True), n, len(item))
            for n, item in enumerate(map(normalize, items))
        ]
        matches = [
            alignment for alignment in alignments if alignment[0] <= alignment[2] // 10
        ]
        distance, item_id, _ = min(matches, default=[None] * 3)
        expected.append(
            (
                doc_id,
                bool(matches),
                len(matches),
                item_id,
                distance,
                max((n for *_, n in matches), default=None),
            )
        )
    assert [row[1] for row in expected[:9]] == [True] * 6 + [False, True, False]
    folder = write_corpus(
        tmp_path, documents=list(enumerate(texts)), benchmark=list(enumerate(items))
    )
    assert_same_rows(benchmark_contamination(spark, folder), expected)
