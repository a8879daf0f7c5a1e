import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from formline.llm.butterfly import Butterfly
from formline.llm.substring_dedup import (
    COUNTERS_PER_ENTRY,
    _MayRepeatQuery,
    count_min,
    remove_repeated_passages,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    words_of,
)


def brute_force(texts, window):
    seen = set()
    for text in texts:
        words = words_of(text)
        windows = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed = {
            start + n
            for start, passage in enumerate(windows)
            if passage in seen
            for n in range(window)
        }
        seen.update(windows)
        yield [word for pos, word in enumerate(words) if pos not in removed], len(
            words
        ), len(removed)


def test_count_min_never_underestimates_and_has_few_false_positives():
    hashes = np.random.default_rng(0).integers(2**32, size=20_000, dtype=np.uint32)
    hashes = np.append(hashes, hashes[:500])
    counts = Counter(hashes.tolist())
    true_counts = np.array([counts[key] for key in hashes.tolist()])
    ones = np.ones(len(hashes))
    assert (count_min(hashes, ones, 16) >= true_counts).all()
    estimates = count_min(hashes, ones, COUNTERS_PER_ENTRY * len(hashes))
    assert (estimates >= true_counts).all() and (
        estimates[true_counts == 1] > 1
    ).mean() < 0.02


@pytest.mark.parametrize(
    "window, limits",
    [(7, [3_000]), (7, [3_000, 5]), (50, [2**22]), (1, [20_000]), (1, [20_000, 2])],
)
def test_dedup_matches_sequential_brute_force(spark, window, limits):
    rng, passage = random.Random(0), prose(0, 70)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(60)]
    texts += [
        f"{prose(seed, 30)} {passage} {prose(-seed - 99, 5)}" for seed in range(1, 40)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(50, 20_000), prose(50, 10_000)]
    rows = remove_repeated_passages(
        documents(spark, enumerate(texts)), window, *limits
    ).collect()
    actual = [
        (words_of(row.text), row.n_words, row.n_removed)
        for row in sorted(rows, key=lambda row: row.doc_id)
    ]
    assert actual == list(brute_force(texts, window))


def test_preserves_whitespace_and_same_id_duplicates_and_orders_null_ids_last(
    cluttered,
):
    rows = [
        (-5, "a b c"),
        (-5, "a b c"),
        (2, " x\ta  b\nc y\n\nz "),
        (None, "a b c d"),
        (3, None),
        (4, "q"),
    ]
    result = remove_repeated_passages(
        cluttered(rows, "n_words"), window=3, block_bytes=50
    )
    assert result.columns == [
        "doc_id",
        "text",
        *COLLIDING_COLUMN_NAMES,
        "n_words",
        "n_removed",
    ]
    expected = [
        (-5, "a b c", 0),
        (-5, "a b c", 0),
        (2, " x\ty\n\nz ", 3),
        (None, "d", 3),
        (3, None, 0),
        (4, "q", 0),
    ]
    assert_same_rows(result.select("doc_id", "text", "n_removed"), expected)


def test_messages_per_hop_scale_linearly_with_blocks_and_node_load_stays_bounded():
    def count_messages(n_blocks):
        network = Butterfly.spanning(n_blocks, 4)
        query = _MayRepeatQuery()
        rng = np.random.default_rng(0)
        inboxes = {node: [np.ones(1_000, query.layout())] for node in range(n_blocks)}
        for (records,) in inboxes.values():
            records["entry"][1:] = rng.integers(n_blocks << 32, size=999)
        for hop in range(network.hops):
            sent = [
                network.send(query, node, np.concatenate(inbox), hop)
                for node, inbox in inboxes.items()
            ]
            inboxes, dtype = defaultdict(list), query.layout(hop == network.hops - 1)
            for message in (message for table in sent for message in table.to_pylist()):
                inboxes[message["node"]].append(
                    np.frombuffer(message["payload"], dtype)
                )
            assert max(sum(map(len, inbox)) for inbox in inboxes.values()) < 1_200
            yield sum(map(len, sent))

    assert (list(count_messages(64)), list(count_messages(256))) == (
        [256] * 3,
        [1_024] * 4,
    )
