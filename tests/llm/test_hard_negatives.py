import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from formline.llm.hard_negatives import (
    MiningSettings,
    inner_products,
    mine_hard_negatives,
    build_training_examples,
)
from formline.sources.tables import create_local_df
from tests.compare import assert_same_rows

VECTORS_SCHEMA = "vec_id long, label int, embedding array<double>"
HARD_NEGATIVES_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def brute_force(anchors, rows, config):
    def quantize_valid_rows(records):
        for vec_id, label, vector in records:
            if None not in (vec_id, label, vector) and all(
                x is not None and math.isfinite(x) for x in vector
            ):
                yield vec_id, label, [math.floor(config.scale * x) for x in vector]

    rows = list(quantize_valid_rows(rows))
    for anchor_id, anchor_label, query in quantize_valid_rows(anchors):
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id, label)
            for vec_id, label, vector in rows
        )
        positives = [
            (vec_id, -score)
            for score, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        negatives = [
            (vec_id, -score) for score, vec_id, label in ranked if label != anchor_label
        ]
        for positive_id, positive_score in positives[: config.positives]:
            window = [
                row
                for row in negatives
                if config.least_percent * positive_score
                <= 100 * row[1]
                <= 100 * positive_score
            ]
            for rank, (negative_id, score) in enumerate(
                window[: config.negatives], start=1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


def vectors(count, num_labels, seed=0):
    """Generate skewed rows with few distinct component values, so that tied scores are common.

    A third of the rows share one vector, and about half of those are forced to the same label.
    """
    rng = random.Random(seed)
    base_rows = (
        (n, rng.randrange(num_labels), [rng.randint(-4, 6) / 4 for _ in range(3)])
        for n in range(-5, count)
    )
    return [
        (n, label * (n % 2), [0.5, 0.25, 0.5]) if n % 3 == 0 else (n, label, vector)
        for n, label, vector in base_rows
    ]


@pytest.mark.parametrize(
    "count, labels, rules, block_numbers",
    [
        (400, 30, MiningSettings(), 2_000),
        (90, 40, MiningSettings(3, 8, 0, 2), 150),
        (60, 3, MiningSettings(1, 1, 100, 1), 2**22),
    ],
)
def test_mining_matches_brute_force(spark, count, labels, rules, block_numbers):
    rows = vectors(count, labels)
    vectors_df = create_local_df(spark, rows, VECTORS_SCHEMA)
    expected = list(brute_force([row for row in rows if row[0] % 4 == 0], rows, rules))
    assert expected
    assert_same_rows(
        mine_hard_negatives(
            vectors_df.filter("vec_id % 4 = 0"), vectors_df, rules, block_numbers
        ),
        expected,
    )


def test_preserves_top_k_when_block_spans_multiple_matrix_products(spark):
    rows = vectors(20_000, 500)
    anchors = vectors(270, 500, seed=1)
    mined_df = mine_hard_negatives(
        create_local_df(spark, anchors, VECTORS_SCHEMA),
        create_local_df(spark, rows, VECTORS_SCHEMA),
    )
    assert_same_rows(
        mined_df.filter("anchor_id % 9 = 1"),
        list(brute_force(anchors[6::9], rows, MiningSettings())),
    )


def test_score_windows_are_inclusive_and_can_overlap(spark):
    scores_by_label = {1: [100, 90, 0, -10], 2: [101, 100, 90, 80, 79, 72, 71, 0, -9]}
    rows = [
        (100 * label + n, label, [float(x)])
        for label, scores in scores_by_label.items()
        for n, x in enumerate(scores)
    ]
    anchor_df = create_local_df(spark, [(0, 1, [1.0])], VECTORS_SCHEMA)
    mined_df = mine_hard_negatives(
        anchor_df, create_local_df(spark, rows, VECTORS_SCHEMA), MiningSettings(scale=1)
    )
    windows = {100: [100, 90, 80], 90: [90, 80, 79, 72], 0: [0]}
    expected = [
        (positive_score, *ranked)
        for positive_score, scores in windows.items()
        for ranked in enumerate(scores, start=1)
    ]
    assert_same_rows(
        mined_df.select("positive_score", "rank", "negative_score"), expected
    )


def test_ignores_invalid_rows_duplicates_and_extra_columns(spark):
    edge_cases = [
        (None, 1, [1.0]),
        (900, None, [1.0]),
        (901, 1, None),
        (902, 1, [1.0, None]),
        (903, 1, [math.nan]),
    ]
    edge_cases += [
        (904, 1, [-math.inf]),
        (905, 1, []),
        (906, 2, [1.5]),
        (907, 2, [0.5] * 5_000),
        (908, 77, [1.0, 1.0]),
    ]
    rows = vectors(40, 3) + edge_cases
    extra_columns = (
        F.lit("own").alias(name)
        for name in ("tile", "hash", "other", "score", "slot", "anchor_id")
    )
    vectors_df = create_local_df(spark, rows + rows[::2], VECTORS_SCHEMA).select(
        "*", *extra_columns
    )
    assert_same_rows(
        mine_hard_negatives(vectors_df, vectors_df),
        list(brute_force(rows, rows, MiningSettings())),
    )
    for anchors_df, candidates_df in [
        (vectors_df.limit(0), vectors_df),
        (vectors_df, vectors_df.limit(0)),
    ]:
        assert mine_hard_negatives(anchors_df, candidates_df).isEmpty()


def test_deduplicates_conflicting_rows_by_id_regardless_of_order(spark):
    rows = vectors(30, 2) + vectors(30, 2, seed=1)
    forward_df, reversed_df = (
        create_local_df(spark, records, VECTORS_SCHEMA)
        for records in (rows, rows[::-1])
    )
    mined_df = mine_hard_negatives(forward_df, forward_df)
    assert_same_rows(
        mined_df, mine_hard_negatives(reversed_df, reversed_df, block_numbers=2_000)
    )
    assert (
        mined_df.count()
        == mined_df.select("anchor_id", "positive_id", "negative_id").distinct().count()
        > 0
    )


def test_training_examples_order_negatives_by_rank_and_exclude_anchor_and_positive_texts(
    spark,
):
    rows = vectors(120, 4)
    mined_rows = list(brute_force(rows, rows, MiningSettings()))
    text_by_id = {
        n: "" if n == 1 else "é" * 300_000 if n == 2 else f"text {n % 9}"
        for n, _, _ in rows
        if n % 11
    }
    negatives = defaultdict(list)
    for (
        anchor_id,
        positive_id,
        _,
        negative_id,
        positive_score,
        negative_score,
    ) in mined_rows:
        pair_texts = [text_by_id.get(anchor_id), text_by_id.get(positive_id)]
        if None not in pair_texts and text_by_id.get(negative_id) not in (
            None,
            *pair_texts,
        ):
            negatives[anchor_id, positive_id, positive_score, *pair_texts].append(
                (text_by_id[negative_id], negative_score)
            )
    expected = [
        (*example, *map(list, zip(*scored_texts)))
        for example, scored_texts in negatives.items()
    ]
    assert 0 < sum(map(len, negatives.values())) < len(mined_rows)

    text_rows = [
        *text_by_id.items(),
        *text_by_id.items(),
        (3, "zero"),
        (3, None),
        (11, None),
        (None, "lost"),
    ]
    texts_df = create_local_df(spark, text_rows, "vec_id long, text string").selectExpr(
        "*", "1 AS rank", "1 AS anchor"
    )
    mined_df = create_local_df(spark, mined_rows, HARD_NEGATIVES_SCHEMA)
    assert_same_rows(build_training_examples(mined_df, texts_df), expected)
    assert (
        build_training_examples(mined_df.limit(0), texts_df).isEmpty()
        and build_training_examples(mined_df, texts_df.limit(0)).isEmpty()
    )


@pytest.mark.parametrize("size", [2**3, 2**13, 2**29, 2**40])
def test_inner_products_are_exact_across_magnitudes(size):
    left, right = np.random.default_rng(0).integers(-size, size, (2, 6, 8)).tolist()
    expected = [
        [min(max(math.sumprod(a, b), 1 - 2**63), 2**63 - 2) for b in right]
        for a in left
    ]
    assert (
        inner_products(np.array(left, float), np.array(right, float))
        .astype(np.int64)
        .tolist()
        == expected
    )
