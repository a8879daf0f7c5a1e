import time
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formline.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from formline.llm.order_minhash import (
    OrderMinHash,
    banded_edit_distance,
    hash_words,
    label_occurrences,
    labelled_ngrams,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    edit_distance,
    apply_random_edits,
    prose,
    words_of,
)

SEQUENCES = st.lists(st.integers(0, 2), min_size=1, max_size=25)


def brute_force(texts):
    words = [words_of((text or "").lower()) for text in texts]
    word_counts, cluster_ids = list(map(Counter, words)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        max_length = max(len(words[a]), len(words[b]))
        if (
            cluster_ids[a] == cluster_ids[b]
            or 2 * (word_counts[a] & word_counts[b]).total() < max_length
        ):
            continue
        if 5 * edit_distance(words[a], words[b]) <= max_length:
            target_id, source_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                target_id if cluster_id == source_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(enumerate(cluster_ids))


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(0, 6))
def test_banded_edit_distance_is_exact_within_band_and_never_underestimates(
    left, right, band
):
    exact = edit_distance(left, right)
    banded = banded_edit_distance(np.array(left), np.array(right), band)
    assert (
        banded == exact
        if exact <= abs(len(left) - len(right)) + 2 * band + 1
        else banded >= exact
    )
    is_similar = OrderMinHash(similarity=0.5).are_similar(
        np.array(left), np.array(right)
    )
    assert is_similar == (2 * exact <= max(len(left), len(right)))


def test_banded_edit_distance_handles_long_shifted_sequences():
    rng = np.random.default_rng(0)
    for shift, extra_length in [(0, 0), (20, 7), (150, 0), (3, 260)]:
        left = rng.integers(40, size=700)
        right = np.concatenate(
            [left[shift:], rng.integers(40, size=shift + extra_length)]
        )
        right[rng.integers(len(right), size=30)] = -1
        exact = edit_distance(left.tolist(), right.tolist())
        assert (
            banded_edit_distance(left, right, shift + 2)
            == exact
            <= banded_edit_distance(left, right, shift // 2)
        )
        assert banded_edit_distance(left, right, shift + 2, limit=10) > 10


def test_verifies_very_long_shifted_copy_within_time_limit():
    words = np.random.default_rng(0).integers(2**40, size=163_200)
    start_time = time.process_time()
    assert OrderMinHash().are_similar(words[3_200:], words[:160_000])
    assert time.process_time() - start_time < 10


@settings(deadline=None, max_examples=500)
@given(
    st.integers(1, 40),
    st.lists(
        st.tuples(*(st.integers(0, max_value) for max_value in (40, 1, 1))), max_size=12
    ),
)
def test_near_duplicates_satisfy_shared_ngram_lower_bound(length, edits):
    original = list(range(length))
    edited = list(range(length))
    for pos, num_deleted, num_inserted in edits:
        edited[pos : pos + num_deleted] = [99] * num_inserted
    original_hashes, edited_hashes = hash_words(
        pa.array([" ".join(map(str, words)) for words in (original, edited)])
    )
    for minhash in map(OrderMinHash, (5, 5), (0.8, 0.6)):
        for n in (
            (1, 2, 3) if minhash.are_similar(original_hashes, edited_hashes) else ()
        ):
            shared = np.intersect1d(
                labelled_ngrams(original_hashes, n), labelled_ngrams(edited_hashes, n)
            )
            assert (
                len(shared)
                >= minhash.least_shared(
                    np.array([len(original_hashes), len(edited_hashes)]), n
                ).max()
            )


@pytest.mark.parametrize("changed, least_recall", [(0.05, 1), (0.1, 1), (0.19, 0.9)])
def test_meets_minimum_recall_under_random_substitutions(changed, least_recall):
    minhash = OrderMinHash()
    rng = np.random.default_rng(0)
    detected = []
    for words in hash_words(pa.array([prose(seed, 300) for seed in range(400)])):
        edited = words.copy()
        positions = rng.choice(300, int(300 * changed), replace=False)
        edited[positions] = rng.integers(2**63, size=len(positions))
        detected.append(
            (minhash.sketch(words) == minhash.sketch(edited)).any()
            and minhash.are_similar(words, edited)
        )
    assert np.mean(detected) >= least_recall


def test_signatures_are_sensitive_to_word_order_and_repetition():
    minhash = OrderMinHash(shingle_words=1, signatures=400, shingles_per_signature=3)
    words = [f"w{i}" for i in range(200)]
    texts = pa.array(
        [" ".join(words), " ".join(reversed(words)), " ".join(words[:180])]
    )
    original_sketch, reversed_sketch, truncated_sketch = map(
        minhash.sketch, hash_words(texts)
    )
    assert not (original_sketch == reversed_sketch).any()
    assert (original_sketch == truncated_sketch).mean() == pytest.approx(
        0.9**3, abs=0.08
    )
    assert len(set(label_occurrences(np.array([7, 900, 7, 7], np.uint64)))) == 4


@pytest.mark.parametrize("cell_words", [2**18, 1_000])
def test_clusters_match_brute_force(spark, cell_words):
    base_text = prose(0, 100)
    passage = prose(1, 60)
    edit_chain = [prose(2, 100)]
    for seed in range(14):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, seed))
    texts = [
        apply_random_edits(base_text, 2 + seed % 4, seed) for seed in range(50)
    ] + [base_text, base_text.upper(), base_text.replace(" ", "\n ")]
    texts += (
        [f"{passage} {prose(seed, 10 + seed)}" for seed in range(3, 40)]
        + edit_chain[::2]
        + edit_chain[1::2]
    )
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 200,
        "X",
        f"{prose(90)} {prose(91)}",
        f"{prose(91)} {prose(90)}",
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)), cell_words=cell_words
    )
    assert_same_rows(clusters_df, brute_force(texts))


def test_keeps_one_row_per_cluster_with_large_clusters_and_long_texts(cluttered):
    base_text = prose(0, 200)
    long_text = prose(1, 80_000)
    rows = [
        (0, base_text),
        (0, base_text),
        (1, long_text),
        (2, apply_random_edits(long_text, 50, 0)),
        (3, None),
        (4, ""),
        (None, base_text),
        (None, base_text),
    ]
    rows += [
        (seed, apply_random_edits(base_text, 2, seed) if seed % 2 else base_text)
        for seed in range(10, 3_000)
    ]
    deduped_df = drop_near_duplicates(cluttered(rows, "class_id"))
    assert deduped_df.columns == ["doc_id", "text", *COLLIDING_COLUMN_NAMES, "class_id"]
    assert_same_rows(deduped_df.select("doc_id"), [(0,), (1,), (3,), (None,), (None,)])


def test_doc_id_with_multiple_texts_merges_their_clusters(spark):
    rows = [
        (1, prose(1)),
        (2, prose(2)),
        (3, apply_random_edits(prose(1), 9, 0)),
        (3, prose(2)),
        (4, prose(4)),
        (4, prose(5)),
    ]
    assert_same_rows(
        cluster_near_duplicates(documents(spark, rows)),
        [(1, 1), (2, 1), (3, 1), (4, 4)],
    )
