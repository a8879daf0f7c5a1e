"""Build a prefix trie of conversation turns to measure the savings from prefix caching or tree packing.

Conversations are hash-partitioned into shards by ID, so common system prompts and heavy duplication cause no skew.
A conversation long enough to fill a shard is split into segments, each resuming at the node where the previous one
ends. Only the digest and size of each turn are shuffled, never its text.

1. Each shard builds an inverted index from (position, turn) to a bitset of conversations. A depth-first traversal
   intersects each node's bitset with these postings to find its children, their sizes and the conversations that
   end at them.
2. Partial nodes are aggregated across shards by path digest.
3. Each node is counted only in the shard with its lowest conversation ID, and each shard computes its subtree sums.
4. The per-shard sums are aggregated. The number of steps is independent of the trie's depth.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from formline.llm.arrays import prefix_sums, run_starts
from formline.operators.joins import join_on
from formline.operators.ordering import add_preceding_sum
from formline.operators.reshape import union_by_name
from formline.workspace import Scratch, stage

# A node is keyed by the lowest ID among its conversations and by its depth in turns.
NODE_KEY = ["conv_id", "depth"]

# One shard's contribution to a node. Nodes are numbered in preorder, so a subtree spans from `place` up to `stop`.
_PARTIAL_NODE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["shard", "place", "parent", "depth", "first", "members", "size"],
            pa.int64(),
        ),
        **dict.fromkeys(["path", "digest"], pa.binary()),
        "ends": pa.list_(pa.int64()),
        "stop": pa.int64(),
    }
)
_TURN_ORDER = ["is_numbered", "turn", "digest"]
_SUM_COLUMNS = ["n_children", "n_leaves", "saved_tokens"]
_ROLLUP_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            [*NODE_KEY, "parent_conv_id", "n_convs", *_SUM_COLUMNS], pa.int64()
        ),
        "ends": pa.list_(pa.int64()),
    }
)

# The IDs of conversations ending at a node are concatenated in runs of at most 2**_RUN_BITS IDs.
_RUN_BITS = 14


@dataclass(frozen=True)
class PrefixTrie:
    """A trie's `nodes`, plus `ends`, which maps each conversation (`member`) to the node where it ends.

    Node columns are `parent_conv_id` (null for the root), `n_convs` (conversations with this prefix), `n_children`,
    `n_leaves` (leaves in the subtree) and `saved_tokens` (tokens saved by storing each turn in the subtree once
    instead of once per conversation). A subtree includes its root.
    """

    nodes: DataFrame
    ends: DataFrame
    last_turns: DataFrame

    def with_texts(self) -> DataFrame:
        """Return the nodes with the `role` and `text` of their last turn. Both are null for the root."""
        return self.nodes.join(self.last_turns, NODE_KEY, "left")

    def branches(self) -> DataFrame:
        """Return each `conv_id` with its `n_turns` and `shared_turns`, the longest prefix shared with any lower ID.

        `base_conv_id` is the lowest ID with that prefix, or null if no turns are shared. Keeping only the turns after
        the shared prefix is lossless and stores each node once. `is_covered` is true if the conversation is a prefix
        of a longer one or a duplicate of one with a lower ID; training on only the uncovered conversations still
        includes every turn in its context.

        A conversation's ID keys only the nodes where it is the lowest ID, so each conversation joins at most one row
        regardless of how many duplicates it has.
        """
        branch_points = self.nodes.groupBy(F.col("conv_id").alias("member")).agg(
            F.greatest(F.min("depth") - 1, F.lit(0)).alias("fork"),
            F.min_by("parent_conv_id", "depth").alias("forked_from"),
            F.bool_or(F.col("n_children") == 0).alias("has_leaf"),
        )
        shared_turns = F.coalesce("fork", "depth")
        return self.ends.join(branch_points, "member", "left").select(
            F.col("member").alias("conv_id"),
            F.col("depth").alias("n_turns"),
            shared_turns.alias("shared_turns"),
            F.when(shared_turns > 0, F.coalesce("forked_from", "conv_id")).alias(
                "base_conv_id"
            ),
            (~F.coalesce("has_leaf", F.lit(False))).alias("is_covered"),
        )

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with `ends_sha256`, a hash of the sorted, comma-separated IDs of conversations ending there.

        IDs are concatenated in bounded runs and hashed incrementally in order, so the full list is never in memory.
        """
        joined_ids = F.array_join(
            F.sort_array(F.collect_list("member")).cast("array<string>"), ","
        )
        runs = self.ends.groupBy(
            *NODE_KEY, F.shiftright("member", _RUN_BITS).alias("run")
        ).agg(joined_ids.alias("ids"))
        sorted_runs = (
            runs.repartition(*NODE_KEY)
            .sortWithinPartitions(*NODE_KEY, "run")
            .drop("run")
        )
        digests = sorted_runs.mapInArrow(
            _hash_runs, "conv_id long, depth long, ends_sha256 string"
        )
        return self.nodes.join(digests, NODE_KEY, "left").fillna(
            hashlib.sha256().hexdigest(), "ends_sha256"
        )


def build_prefix_trie(
    turns: DataFrame,
    is_turn: Column | None = None,
    tokens: Column | None = None,
    shard_turns: int = 2**14,
) -> PrefixTrie:
    """Build a prefix trie from `turns`, which has integer `conv_id` and `turn` columns plus `role` and `text`.

    Each distinct conversation prefix, compared by role and text, is a node, and the empty prefix is the root.
    `tokens` is the size of a turn, defaulting to its text length in UTF-8 bytes; equal turns must have equal sizes.
    Rows that fail `is_turn`, such as tool calls, are skipped; a conversation with only such rows ends at the root.

    Null roles and texts are treated as empty, and rows with a null `conv_id` are dropped. Turns are ordered by `turn`
    with nulls first and ties broken by digest. Duplicate rows count as separate turns. Other columns are ignored, and
    empty input produces no nodes. Each task holds about `shard_turns` digests, regardless of text or conversation
    length.
    """
    if shard_turns < 1:
        raise ValueError("shard_turns must be at least 1")
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.md5(F.concat_ws(" ", F.octet_length(role), role, text)))
    size = F.coalesce(F.octet_length(text) if tokens is None else tokens, F.lit(0))
    valid_turns = turns.where(F.isnotnull("conv_id")).select(
        *(F.col(name).cast("long") for name in ("conv_id", "turn")),
        (digest if is_turn is None else F.when(is_turn, digest)).alias("digest"),
        F.isnotnull("turn").alias("is_numbered"),
        size.cast("long").alias("size"),
        role.alias("role"),
        text.alias("text"),
    )
    with Scratch(turns.sparkSession) as scratch:
        hashed_turns, row_count = scratch.stage_counting(
            valid_turns.drop("role", "text")
        )
        hashed_turns, continuations = _split_into_segments(
            hashed_turns, shard_turns, scratch
        )
        shard = F.pmod(
            F.xxhash64("conv_id", "start"), F.lit(ceil(row_count / shard_turns) or 1)
        )
        partials = stage(
            hashed_turns.withColumn("shard", shard)
            .groupBy("shard")
            .applyInArrow(_build_partial_nodes, from_arrow_schema(_PARTIAL_NODE_SCHEMA))
        )
        enriched = _with_node_totals(partials.drop("digest"), scratch)
        enriched = (
            enriched
            if continuations is None
            else _with_later_segments(enriched, continuations, shard_turns)
        ).drop("path")
        rolled_up = stage(
            enriched.groupBy("shard").applyInArrow(
                _roll_up, from_arrow_schema(_ROLLUP_SCHEMA)
            )
        )

    nodes = rolled_up.groupBy(*NODE_KEY).agg(
        *(F.max(name).alias(name) for name in ("parent_conv_id", "n_convs")),
        *(F.sum(c).alias(c) for c in _SUM_COLUMNS),
    )
    texts = valid_turns.select("conv_id", "digest", "role", "text").dropDuplicates(
        ["conv_id", "digest"]
    )
    last_turns = partials.select(
        F.col("first").alias("conv_id"), "depth", "digest"
    ).join(texts, ["conv_id", "digest"])
    return PrefixTrie(
        nodes,
        rolled_up.select(*NODE_KEY, F.explode("ends").alias("member")),
        last_turns.drop("digest"),
    )


def _split_into_segments(
    turns: DataFrame, segment_length: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame | None]:
    """Split long conversations into segments of at most `segment_length` turns.

    Each turn gets its segment's `start` depth, starting path digest (`top`), ending path digest (`tip`, for full
    segments only) and `is_last` flag. Returns these turns along with the continuation segments, which are None if no
    conversation reaches `segment_length`.
    """
    unsplit = turns.selectExpr(
        "*", "0L AS start", "X'' AS top", "binary(NULL) AS tip", "true AS is_last"
    )
    turn_counts = turns.groupBy("conv_id").agg(F.count("digest").alias("turns"))
    long_convs, long_conv_count = scratch.stage_counting(
        turn_counts.where(F.col("turns") >= segment_length)
    )
    if not long_conv_count:
        return unsplit, None

    long_conv_turns = (
        turns.where(F.isnotnull("digest"))
        .join(long_convs, "conv_id")
        .withColumn("one", F.lit(1))
    )
    indexed = add_preceding_sum(
        long_conv_turns, "one", ["conv_id"], _TURN_ORDER, "position"
    )
    indexed = scratch.stage(
        indexed.withColumn(
            "start", F.col("position") - F.col("position") % segment_length
        )
    )
    # Conversations with the same prefix up to the end of a segment get the same 128-bit hash at that point.
    hash_halves = {
        half: F.bit_xor(F.xxhash64(F.lit(half), "position", "digest")).alias(half)
        for half in ("high", "low")
    }
    window = Window.partitionBy("conv_id").orderBy("start")
    end_path = F.unhex(
        F.md5(F.concat_ws(" ", *(F.bit_xor(half).over(window) for half in hash_halves)))
    )
    segments = indexed.groupBy("conv_id", "start").agg(
        *hash_halves.values(), (F.count("*") == segment_length).alias("is_full")
    )
    segments = segments.select(
        "conv_id", "start", F.when(F.col("is_full"), end_path).alias("tip")
    )
    segments = scratch.stage(
        segments.withColumn("top", F.coalesce(F.lag("tip").over(window), F.lit(b"")))
    )
    segmented = indexed.join(segments, ["conv_id", "start"]).withColumn(
        "is_last", F.col("start") + segment_length >= F.col("turns")
    )
    return union_by_name(
        [
            unsplit.join(long_convs, "conv_id", "anti"),
            segmented.select(*unsplit.columns),
        ]
    ), segments.where("start > 0")


def _build_partial_nodes(shard: pa.Table) -> pa.Table:
    """Build a shard's partial nodes. Bit n of a bitset is the n-th segment by ID, usually a whole conversation."""
    rows = shard.sort_by(
        [(name, "ascending") for name in ("conv_id", "start", *_TURN_ORDER)]
    )
    first_rows = np.flatnonzero(
        run_starts(rows["conv_id"].to_numpy()) | run_starts(rows["start"].to_numpy())
    )
    segments = (
        rows.select(["conv_id", "start", "top", "tip", "is_last"])
        .take(first_rows)
        .to_pydict()
    )
    (ids, starts, start_paths, end_paths, is_last), is_turn = (
        segments.values(),
        rows["digest"].is_valid(),
    )
    offsets = prefix_sums(is_turn.to_numpy())[[*first_rows, -1]].tolist()
    digests, sizes = (
        rows.select(["digest", "size"]).filter(is_turn).to_pydict().values()
    )

    postings = defaultdict(int)
    starting_at = defaultdict(int)
    ending_at = defaultdict(int)
    for member, (first_row, stop_row) in enumerate(pairwise(offsets)):
        starting_at[starts[member], start_paths[member]] |= 1 << member
        ending_at[starts[member] + stop_row - first_row] |= 1 << member
        for key in enumerate(digests[first_row:stop_row], starts[member]):
            postings[key] |= 1 << member

    partials, shard_id = [], shard["shard"][0].as_py()
    stack = [
        (members, None, depth, 0, start_path, None)
        for (depth, start_path), members in starting_at.items()
    ]
    while stack:
        members, parent, depth, size, path, digest = stack.pop()
        node_idx, ended = len(partials), members & ending_at.get(depth, 0)
        min_id = ids[_lowest_set_bit(members)]
        ends = [ids[member] for member in _iter_set_bits(ended) if is_last[member]]
        partials.append(
            (
                shard_id,
                node_idx,
                parent,
                depth,
                min_id,
                members.bit_count(),
                size,
                path,
                digest,
                ends,
            )
        )
        remaining = members ^ ended
        while remaining:
            member = _lowest_set_bit(remaining)
            row = offsets[member] + depth - starts[member]
            child_members = remaining & postings[depth, digests[row]]
            end_path = row + 1 == offsets[member + 1] and end_paths[member]
            child_path = end_path or xxhash.xxh3_128_digest(path + digests[row])
            stack.append(
                (
                    child_members,
                    node_idx,
                    depth + 1,
                    sizes[row],
                    child_path,
                    digests[row],
                )
            )
            remaining ^= child_members

    subtree_stops = list(range(1, len(partials) + 1))
    for _, node_idx, parent, *_ in reversed(partials):
        if parent is not None:
            subtree_stops[parent] = max(subtree_stops[parent], subtree_stops[node_idx])
    return pa.table(
        [*map(list, zip(*partials)), subtree_stops], schema=_PARTIAL_NODE_SCHEMA
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest_set_bit(bits)
        bits &= bits - 1


def _with_node_totals(partials: DataFrame, scratch: Scratch) -> DataFrame:
    """Join cross-shard totals onto partial nodes. Only the partial flagged `counts` gets `leaves` and `saved` tokens.

    Most nodes have a single partial and need no lookup. At a segment boundary, the earlier segment is counted.
    """
    is_leaf = F.col("stop") == F.col("place") + 1
    is_countable = F.isnotnull("parent") | (F.col("depth") == 0)
    node_totals = partials.groupBy("path").agg(
        F.min("first").alias("conv_id"),
        F.sum(F.when(is_countable, F.col("members"))).alias("n_convs"),
        F.bool_and(is_leaf).alias("is_leaf"),
        F.count("*").alias("parts"),
    )
    enriched = join_on(
        partials,
        scratch.stage(node_totals.where("parts > 1").drop("parts")),
        ["path"],
        "left",
    )
    defaults = {
        "conv_id": F.col("first"),
        "n_convs": F.col("members"),
        "is_leaf": is_leaf,
    }
    enriched = enriched.withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )
    is_counted = is_countable & (F.col("first") == F.col("conv_id"))
    saved_tokens = F.when(is_counted, (F.col("n_convs") - 1) * F.col("size")).otherwise(
        0
    )
    enriched = enriched.withColumns(
        {
            "counts": is_counted,
            "leaves": (is_counted & F.col("is_leaf")).cast("long"),
            "saved": saved_tokens,
        }
    )
    return enriched.drop("first", "members", "size", "is_leaf")


def _with_later_segments(
    partials: DataFrame, continuations: DataFrame, segment_length: int
) -> DataFrame:
    """Add descendant totals to each node at a segment boundary, since its descendants are in other shards."""
    metric_cols = ("leaves", "saved")
    start = (F.col("depth") - 1 - (F.col("depth") - 1) % segment_length).alias("start")
    segment_totals = (
        partials.where(F.col("depth") > segment_length)
        .groupBy("conv_id", start)
        .agg(*(F.sum(c).alias(c) for c in metric_cols))
    )
    suffix_sums = (
        F.sum(name)
        .over(Window.partitionBy("conv_id").orderBy(F.desc("start")))
        .alias(name)
        for name in metric_cols
    )
    descendants = continuations.join(
        segment_totals, ["conv_id", "start"], "left"
    ).select(F.col("top").alias("path"), *suffix_sums)
    descendants = descendants.groupBy("path", F.lit(True).alias("counts")).agg(
        *(F.sum(c).alias(f"{c}_below") for c in metric_cols)
    )
    totals = {
        name: F.col(name) + F.coalesce(f"{name}_below", F.lit(0))
        for name in metric_cols
    }
    return (
        join_on(partials, descendants, ["path", "counts"], "left")
        .withColumns(totals)
        .select(*partials.columns)
    )


def _roll_up(shard: pa.Table) -> pa.Table:
    partials = shard.sort_by("place")
    is_countable = partials["parent"].is_valid().to_numpy() | (
        partials["depth"].to_numpy() == 0
    )

    def sum_subtrees(name: str) -> np.ndarray:
        totals = prefix_sums(partials[name].to_numpy())
        return (totals[partials["stop"].to_numpy()] - totals[:-1]) * is_countable

    child_counts = np.bincount(
        partials["parent"].filter(partials["counts"]).drop_null().to_numpy(),
        minlength=len(partials),
    )
    node_cols = [
        partials["conv_id"],
        partials["depth"],
        partials["conv_id"].take(partials["parent"]),
        partials["n_convs"],
    ]
    return pa.table(
        [
            *node_cols,
            child_counts,
            sum_subtrees("leaves"),
            sum_subtrees("saved"),
            partials["ends"],
        ],
        _ROLLUP_SCHEMA.names,
    )


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node_key, runs in groupby(rows, lambda row: row[:2]):
            digest = hashlib.sha256(next(runs)[2].encode())
            for *_, ids in runs:
                digest.update(f",{ids}".encode())
            yield *node_key, digest.hexdigest()

    for batch_rows in batched(iter_digests(), 2**13):
        yield pa.record_batch(
            list(map(list, zip(*batch_rows))), [*NODE_KEY, "ends_sha256"]
        )
