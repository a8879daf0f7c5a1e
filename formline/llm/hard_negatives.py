"""Hard negative mining: find rows with a different label that score just below one of an anchor's positives.

Each positive defines a score window capped at its own score, and an anchor's windows overlap. Their upper limits split
the score range into disjoint intervals (slots), so each row is a candidate for one slot rather than several windows:

1. Each pair of an anchor block and a row block forms a tile. A first pass over the tiles finds each anchor's positives.
2. A second pass keeps the top-k negatives per slot in each tile, then merges them across tiles.
3. A window starts at its own slot and extends through the lower ones. Merging slots from the lowest upwards
   therefore gives the top rows under each upper limit, which each window then filters by its lower limit.

The search is exact. Nothing is broadcast or collected, and blocks are hash-partitioned by id, so frequent
labels or vectors cannot skew block sizes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from formline.llm.arrays import run_starts
from formline.operators.joins import join_on
from formline.operators.reshape import union_by_name
from formline.workspace import stage

_ANCHORS_AT_ONCE, _ROWS_AT_ONCE = 256, 1024
_LOWEST, _HIGHEST = -(2**63) + 1, 2**63 - 1
_CANDIDATE_COLUMNS = ["anchor_id", "slot", "vec_id", "score"]


@dataclass(frozen=True)
class MiningSettings:
    """The number of positives and negatives to mine, and a negative's minimum score as a percentage of its positive's.

    Each component x is quantised to `floor(scale * x)`, so scores are integers and reproducible across machines.
    """

    positives: int = 5
    negatives: int = 5
    least_percent: int = 80
    scale: int = 256

    def __post_init__(self):
        if (
            min(self.positives, self.negatives, self.scale) < 1
            or not 0 <= self.least_percent <= 100
        ):
            raise ValueError(
                "the counts and the scale must be at least 1, and least_percent from 0 to 100"
            )


def mine_hard_negatives(
    anchors: DataFrame,
    corpus: DataFrame,
    rules: MiningSettings = MiningSettings(),
    block_numbers: int = 2**22,
) -> DataFrame:
    """Return one row per (anchor, positive, negative) triplet, with the negative's 1-based `rank` and both scores.

    Both tables have an integer `vec_id`, an integer `label` and a numeric array `embedding`; other columns are
    ignored. A score is the inner product with the anchor. Rows are ranked by descending score, then ascending id.
    Positives are the top rows with the anchor's label and a different id. A positive's negatives are the top rows with
    other labels that score between `least_percent` and 100% of its score, so a positive scoring below zero has none.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Shorter vectors, including
    empty ones, are zero-padded. Rows are deduplicated by id, keeping the one with the smallest hash.
    Scores are clipped to fit in 64 bits. An empty input table produces no rows.
    Each task holds two blocks of about `block_numbers` components each.
    """
    anchors, corpus = stage(
        _filter_valid_embeddings(anchors)
    ), _filter_valid_embeddings(corpus)
    anchor_blocks = _count_blocks(
        anchors, block_numbers, 4 * rules.positives * rules.negatives
    )
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    corpus_blocks = max(
        _count_blocks(corpus, block_numbers, 4), ceil(parallelism / anchor_blocks)
    )

    def find_top_k(
        queries: DataFrame,
        search: Callable[[pa.Table, pa.Table, MiningSettings], list],
        keep: int,
    ) -> DataFrame:
        def search_tile(left: pa.Table, right: pa.Table) -> pa.Table:
            hits = search(left, right, rules) if len(left) and len(right) else []
            return pa.table(
                list(
                    np.hstack([np.zeros((len(_CANDIDATE_COLUMNS), 0), np.int64), *hits])
                ),
                _CANDIDATE_COLUMNS,
            )

        left = _group_by_tile(
            queries,
            anchor_blocks,
            corpus_blocks,
            lambda block, other: block * corpus_blocks + other,
        )
        right = _group_by_tile(
            corpus,
            corpus_blocks,
            anchor_blocks,
            lambda block, other: other * corpus_blocks + block,
        )
        hits_df = left.cogroup(right).applyInArrow(
            search_tile, ", ".join(f"{name} long" for name in _CANDIDATE_COLUMNS)
        )
        return _merge_top_k(hits_df, keep)

    positives = stage(
        find_top_k(anchors, _search_positives, rules.positives).withColumnRenamed(
            "found", "positives"
        )
    )
    limits = positives.select(
        F.col("anchor_id").alias("vec_id"),
        F.col("positives.score").alias("upper_limits"),
        _min_negative_score(F.array_min("positives.score"), rules).alias("lower_limit"),
    )
    negatives_by_slot = find_top_k(
        anchors.join(limits, "vec_id"), _search_negatives, rules.negatives
    )
    return _select_negatives(positives.join(negatives_by_slot, "anchor_id"), rules)


def build_training_examples(triplets: DataFrame, texts: DataFrame) -> DataFrame:
    """Build one contrastive training example per anchor and positive, with both texts and the ranked `negatives`.

    `triplets` is a stored result of `mine_hard_negatives`, and `texts` has a `vec_id` and a `text`; other columns are
    ignored. If an id has several texts, the minimum is used. A negative is dropped if it has no text, or if its text
    equals the anchor's or positive's, which makes it a mislabelled duplicate. An example is dropped if its anchor or
    positive text is missing, or if no negatives remain. `negative_scores` is in the same order as `negatives`.

    Texts are joined once for all three roles, in a join that can split skewed keys (rows close to very many anchors).
    """
    pair_cols = ["anchor_id", "positive_id", "positive_score"]
    text_cols = ["anchor", "positive"]
    pairs = triplets.filter(F.col("rank") == 1)
    roles = union_by_name(
        [
            pairs.select(
                *pair_cols, F.lit(-1).alias("rank"), F.col("anchor_id").alias("vec_id")
            ),
            pairs.select(
                *pair_cols, F.lit(0).alias("rank"), F.col("positive_id").alias("vec_id")
            ),
            triplets.select(
                *pair_cols,
                "rank",
                F.col("negative_id").alias("vec_id"),
                "negative_score",
            ),
        ]
    )
    referenced_texts = (
        texts.select("vec_id", "text")
        .dropna()
        .join(roles.select("vec_id").distinct(), "vec_id", "semi")
    )
    with_text = join_on(
        roles,
        referenced_texts.groupBy("vec_id").agg(F.min("text").alias("text")),
        ["vec_id"],
    )

    by_rank = F.sort_array(F.collect_set(F.struct("rank", "text", "negative_score")))
    valid_pairs = (
        with_text.groupBy(*pair_cols)
        .agg(by_rank.alias("all"))
        .filter(F.get("all", 1)["rank"] == 0)
    )
    valid_pairs = valid_pairs.withColumns(
        {name: F.get("all", idx)["text"] for idx, name in enumerate(text_cols)}
    )
    valid_negatives = F.filter(
        "all", lambda row: (row["rank"] > 0) & ~row["text"].isin(*map(F.col, text_cols))
    )
    examples = valid_pairs.withColumn("kept", valid_negatives).filter(
        F.size("kept") > 0
    )
    return examples.selectExpr(
        *pair_cols,
        *text_cols,
        "kept.text AS negatives",
        "kept.negative_score AS negative_scores",
    )


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products of integer-valued rows, using the fastest dtype that holds every partial sum."""
    bound = np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max()
    if bound < 2**23:
        return left.astype(np.float32) @ right.astype(np.float32).T
    if bound < 2**52:
        return left @ right.T
    to_python_int = np.frompyfunc(int, 1, 1)
    return (
        (to_python_int(left) @ to_python_int(right).T)
        .clip(_LOWEST, _HIGHEST - 1)
        .astype(np.int64)
    )


def _filter_valid_embeddings(df: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding",
        lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)),
    )
    valid_df = df.filter(F.isnotnull("vec_id") & F.isnotnull("label") & is_finite)
    return valid_df.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding"
    )


def _count_blocks(df: DataFrame, block_numbers: int, overhead: int) -> int:
    return ceil(
        (df.agg(F.sum(F.size("embedding") + overhead)).first()[0] or 1) / block_numbers
    )


def _group_by_tile(
    df: DataFrame,
    blocks: int,
    other_blocks: int,
    tile_fn: Callable[[Column, Column], Column],
) -> GroupedData:
    """Replicate each row to every tile that pairs its block with a block of the other table, then group by tile."""
    replicated = df.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1).cast("long"))).alias(
            "other"
        ),
    )
    block_id = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    tiled = replicated.withColumns(
        {
            "tile": tile_fn(block_id, F.col("other")),
            "hash": F.xxhash64("label", "embedding"),
        }
    )
    return tiled.drop("other").groupBy("tile")


def _merge_top_k(candidates: DataFrame, keep: int) -> DataFrame:
    """Collect the top `keep` rows per slot into one ranked list per anchor. Spark applies the limit pre-shuffle."""
    rank_window = Window.partitionBy("anchor_id", "slot").orderBy(
        F.desc("score"), "vec_id"
    )
    top_k = candidates.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= keep
    )
    sorted_candidates = F.sort_array(
        F.collect_list(F.struct("slot", "place", "vec_id", "score"))
    )
    return top_k.groupBy("anchor_id").agg(sorted_candidates.alias("found"))


def _min_negative_score(score: Column, rules: MiningSettings) -> Column:
    return F.ceil(score.cast("decimal(20, 0)") * rules.least_percent / 100).cast("long")


def _select_negatives(anchors: DataFrame, rules: MiningSettings) -> DataFrame:
    def merge_slot(acc: Column, slot: Column) -> Column:
        slot_candidates = F.filter("found", lambda row: row.slot == slot)
        return F.array_prepend(
            acc, F.slice(F.concat(slot_candidates, acc[0]), 1, rules.negatives)
        )

    initial_value = F.array(F.slice("found", 1, 0))
    suffixes = F.aggregate(
        F.sequence(F.size("positives") - 1, F.lit(0), F.lit(-1)),
        initial_value,
        merge_slot,
    )
    merged = anchors.select("anchor_id", "positives", suffixes.alias("suffixes"))
    windows = merged.select(
        "anchor_id", "suffixes", F.posexplode("positives").alias("slot", "positive")
    )
    min_score = _min_negative_score(F.col("positive.score"), rules)
    negatives = F.filter(
        F.col("suffixes")[F.col("slot")], lambda row: row.score >= min_score
    )
    return windows.select(
        "anchor_id", "positive", F.posexplode(negatives).alias("place", "negative")
    ).select(
        "anchor_id",
        F.col("positive.vec_id").alias("positive_id"),
        (F.col("place") + 1).alias("rank"),
        F.col("negative.vec_id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"),
        F.col("negative.score").alias("negative_score"),
    )


class _Block(NamedTuple):
    """Quantised vectors sorted by label and id, with their row indices in the source table."""

    sources: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def part(self, start: int, stop: int) -> "_Block":
        return _Block(*(column[start:stop] for column in self))


def _build_block(rows: pa.Table, scale: int) -> _Block:
    ids = rows["vec_id"].to_numpy()
    labels = rows["label"].to_numpy()
    embeddings = rows["embedding"].combine_chunks()
    order = np.lexsort([rows["hash"].to_numpy(), ids])
    order = order[run_starts(ids[order])]
    order = order[np.argsort(labels[order], kind="stable")]
    lengths = embeddings.value_lengths().to_numpy()[order]
    vectors = np.zeros((len(order), lengths.max()))
    vectors[np.arange(lengths.max()) < lengths[:, None]] = (
        embeddings.take(order).flatten().to_numpy(False)
    )
    return _Block(
        order, ids[order], labels[order], np.floor(vectors * scale, out=vectors)
    )


def _search_positives(
    left: pa.Table, right: pa.Table, rules: MiningSettings
) -> list[np.ndarray]:
    """Find a tile's top positives using one slot. Blocks are sorted by label, so a batch scans only its label range."""
    anchors = _build_block(left, rules.scale)
    corpus = _build_block(right, rules.scale)
    hits = []
    for start in range(0, len(anchors.ids), _ANCHORS_AT_ONCE):
        batch = anchors.part(start, start + _ANCHORS_AT_ONCE)
        candidates = corpus.part(
            corpus.labels.searchsorted(batch.labels[0]),
            corpus.labels.searchsorted(batch.labels[-1], "right"),
        )
        upper = np.full((len(batch.ids), 1), _HIGHEST)
        lower = np.full(len(batch.ids), _LOWEST)
        hits.append(
            _top_k_per_slot(
                batch, candidates, upper, lower, rules.positives, same_label=True
            )
        )
    return hits


def _search_negatives(
    left: pa.Table, right: pa.Table, rules: MiningSettings
) -> list[np.ndarray]:
    anchors = _build_block(left, rules.scale)
    corpus = _build_block(right, rules.scale)
    hits = []
    limits = left["upper_limits"].combine_chunks()
    lower = left["lower_limit"].to_numpy()
    upper = np.full((len(left), rules.positives), _LOWEST - 1)
    upper[np.arange(rules.positives) < limits.value_lengths().to_numpy()[:, None]] = (
        limits.flatten().to_numpy()
    )
    for start in range(0, len(anchors.ids), _ANCHORS_AT_ONCE):
        batch = anchors.part(start, start + _ANCHORS_AT_ONCE)
        batch_limits = upper[batch.sources], lower[batch.sources]
        hits.append(
            _top_k_per_slot(
                batch, corpus, *batch_limits, rules.negatives, same_label=False
            )
        )
    return hits


def _top_k_per_slot(
    anchors: _Block,
    corpus: _Block,
    upper: np.ndarray,
    lower: np.ndarray,
    keep: int,
    same_label: bool,
) -> np.ndarray:
    """Return `_CANDIDATE_COLUMNS` for the top `keep` rows per slot. The descending `upper` limits delimit the slots.

    Once a slot is full, its last row sets a threshold that prunes nearly all later rows, ties included, before sorting.
    """
    num_slots = upper.shape[1]
    dim = min(anchors.vectors.shape[1], corpus.vectors.shape[1])
    thresholds = np.repeat(lower[:, None], num_slots, axis=1)
    threshold_ids = np.full(upper.shape, _HIGHEST)
    top_k = np.zeros((3, 0), np.int64)
    for start in range(0, len(corpus.ids), _ROWS_AT_ONCE):
        batch = corpus.part(start, start + _ROWS_AT_ONCE)
        products = inner_products(anchors.vectors[:, :dim], batch.vectors[:, :dim])
        anchor, row = np.nonzero(
            products >= thresholds.min(axis=1, keepdims=True).astype(products.dtype)
        )
        labels_match = anchors.labels[anchor] == batch.labels[row]
        is_eligible = (
            labels_match & (anchors.ids[anchor] != batch.ids[row])
            if same_label
            else ~labels_match
        )
        anchor = anchor[is_eligible]
        row = row[is_eligible]
        score = products[anchor, row].astype(np.int64)
        slot = (upper[anchor] >= score[:, None]).sum(axis=1) - 1
        qualifies = (slot >= 0) & (
            score - (batch.ids[row] > threshold_ids[anchor, slot])
            >= thresholds[anchor, slot]
        )

        top_k = np.hstack(
            [
                top_k,
                np.stack([batch.ids[row], -score, anchor * num_slots + slot])[
                    :, qualifies
                ],
            ]
        )
        top_k = top_k[:, np.lexsort(top_k)]
        rank = np.arange(top_k.shape[1]) - top_k[2].searchsorted(top_k[2])
        ids, negated_scores, flat_slots = top_k[:, rank == keep - 1]
        thresholds.flat[flat_slots], threshold_ids.flat[flat_slots] = (
            -negated_scores,
            ids,
        )
        top_k = top_k[:, rank < keep]
    ids, negated_scores, flat_slots = top_k
    return np.stack(
        [
            anchors.ids[flat_slots // num_slots],
            flat_slots % num_slots,
            ids,
            -negated_scores,
        ]
    )
