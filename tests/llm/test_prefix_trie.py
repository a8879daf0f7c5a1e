"""All chat turns in these tests are synthetic."""

import hashlib
import random
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from formline.llm.prefix_trie import build_prefix_trie
from formline.sources.tables import create_local_df
from tests.compare import assert_same_rows

TURNS_SCHEMA = "conv_id long, turn int, role string, text string"


def hash_ids(ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def brute_force(conversations):
    prefixes = {
        tuple(turns[:depth])
        for turns in conversations.values()
        for depth in range(len(turns) + 1)
    }
    members = {
        p: [c for c, turns in conversations.items() if tuple(turns[: len(p)]) == p]
        for p in prefixes
    }
    children = {p: [q for q in prefixes if q and q[:-1] == p] for p in prefixes}
    for prefix, conv_ids in members.items():
        subtree = [other for other in prefixes if other[: len(prefix)] == prefix]
        yield (
            min(conv_ids),
            len(prefix),
            min(members[prefix[:-1]]) if prefix else None,
            len(conv_ids),
            len(children[prefix]),
            sum(not children[node] for node in subtree),
            sum(
                (len(members[node]) - 1) * len(node[-1][1].encode())
                for node in subtree
                if node
            ),
            hash_ids(
                conv_id
                for conv_id in conv_ids
                if len(conversations[conv_id]) == len(prefix)
            ),
        )


@pytest.mark.parametrize("shard_turns", [2, 5, 60, 2**14])
def test_trie_matches_brute_force_for_any_shard_size(spark, shard_turns):
    rng = random.Random(0)
    choices = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("user", "ça va? 梦"),
        ("user h", "i"),
        ("", ""),
    ]
    conversations = {
        conv_id: [("system", "Be brief.")] * (conv_id % 3 == 0)
        + rng.choices(choices, k=rng.randint(1, 5))
        for conv_id in rng.sample(range(-50, 2**17), 150)
    }
    rows = [
        (conv_id, 3 * n - 4, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    trie = build_prefix_trie(
        create_local_df(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA),
        shard_turns=shard_turns,
    )
    assert_same_rows(trie.with_end_digests(), list(brute_force(conversations)))
    last_turns = [
        (c, d, *(conversations[c][d - 1] if d else (None, None)))
        for c, d, *_ in brute_force(conversations)
    ]
    assert_same_rows(
        trie.with_texts().select("conv_id", "depth", "role", "text"), last_turns
    )


def test_handles_nulls_duplicates_long_texts_and_empty_conversations(spark):
    long_text = "é" * 2_000_000
    rows = [
        (1, 0, "user", long_text),
        (1, None, None, None),
        (2, -7, "", ""),
        (2, 9, "user", long_text),
        (2, 9, "user", long_text),
    ]
    rows += [(None, 0, "user", "lost"), (0, 0, "tool", "{}"), (1, 5, "tool", "{}")]
    colliding_cols = (
        F.lit("own").alias(name) for name in ("shard", "digest", "size", "depth")
    )
    turns = create_local_df(spark, rows, TURNS_SCHEMA).select("*", *colliding_cols)
    is_turn = ~F.col("role").eqNullSafe("tool")
    conversations = {
        0: [],
        1: [("", ""), ("user", long_text)],
        2: [("", ""), ("user", long_text), ("user", long_text)],
    }
    trie = build_prefix_trie(turns, is_turn, shard_turns=2)
    assert_same_rows(trie.with_end_digests(), list(brute_force(conversations)))
    assert_same_rows(trie.ends, [(0, 0, 0), (1, 2, 1), (2, 3, 2)])
    assert build_prefix_trie(turns.limit(0)).with_end_digests().isEmpty()


@pytest.mark.parametrize("shard_turns, turnless", [(4, [3, 5]), (2**14, [0])])
def test_branches_match_pairwise_comparison_and_reconstruct_conversations(
    spark, shard_turns, turnless
):
    rng = random.Random(1)
    convs = [
        [] if conv_id in turnless else rng.choices("abc", k=rng.randint(1, 6))
        for conv_id in range(120)
    ]
    rows = [
        (conv_id, n, "user", text)
        for conv_id, turns in enumerate(convs)
        for n, text in enumerate([None, *turns])
    ]
    trie = build_prefix_trie(
        create_local_df(spark, rows, TURNS_SCHEMA),
        F.isnotnull("text"),
        shard_turns=shard_turns,
    )

    rebuilt = []
    branches = trie.branches().sort("conv_id").collect()
    for conv_id, (turns, branch) in enumerate(zip(convs, branches, strict=True)):
        prefix_lens = [len(commonprefix([turns, other])) for other in convs[:conv_id]]
        n_shared = max(prefix_lens, default=0)
        is_covered = turns in convs[:conv_id] or any(
            other[: len(turns)] == turns != other for other in convs
        )
        assert branch == (
            conv_id,
            len(turns),
            n_shared,
            prefix_lens.index(n_shared) if n_shared else None,
            is_covered,
        )
        rebuilt.append(
            (rebuilt[branch.base_conv_id][:n_shared] if n_shared else [])
            + turns[n_shared:]
        )
    assert rebuilt == convs
    assert (
        sum(branch.n_turns - branch.shared_turns for branch in branches)
        == trie.nodes.count() - 1
    )


def test_orders_tied_turns_deterministically_and_accepts_custom_token_counts(spark):
    rows = [
        (1, 0, "user", "a b"),
        (1, 0, "user", "c"),
        (2, 4, "user", "c"),
        (2, 4, "user", "a b"),
    ]
    nodes = build_prefix_trie(
        create_local_df(spark, rows, TURNS_SCHEMA), tokens=F.size(F.split("text", " "))
    ).nodes
    assert_same_rows(
        nodes.select("conv_id", "depth", "n_convs"), [(1, 0, 2), (1, 1, 2), (1, 2, 2)]
    )
    assert nodes.filter("depth = 0").first().saved_tokens == 3


def test_handles_many_duplicates_and_a_very_deep_conversation(spark):
    duplicates = spark.range(60_000).selectExpr(
        "id AS conv_id", "0L AS turn", "'user' AS role", "'hi' AS text"
    )
    deep_conv = spark.range(20_000).selectExpr(
        "-1L AS conv_id", "id AS turn", "'user' AS role", "'hi' AS text"
    )
    nodes = build_prefix_trie(duplicates.union(deep_conv)).with_end_digests()
    assert nodes.count() == 20_001
    expected = [
        (-1, 1, -1, 60_001, 1, 1, 120_000, hash_ids(range(60_000))),
        (-1, 20_000, -1, 1, 0, 1, 0, hash_ids([-1])),
    ]
    assert_same_rows(nodes.filter("depth IN (1, 20000)"), expected)
