"""Clustering of exact and near-duplicate documents.

Texts that share an Order MinHash signature form an LSH bucket. Any two near duplicates in a bucket end up in the
same cluster, without capping or collecting buckets or expanding them into pairs:

1. Exact duplicates are collapsed to the entry with the lowest id.
2. Each entry is compared with at most two bucket leaders (the members with the lowest id): its most frequent leader
   and the leader of its smallest bucket. This connects almost all of a duplicate cluster, however large, and resolves
   the buckets whose texts are now in a single connected component.
3. Entries are pruned from unresolved buckets if they share too few word trigrams, bigrams or unigrams with other
   components to form another edge. This resolves buckets whose texts only have a passage in common.
4. In the remaining buckets, each entry outside the largest component is compared with the whole bucket, with the
   work split into cells of bounded size.
"""

from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formline.llm.arrays import to_list_array, iter_text_chunks, prefix_sums, run_starts
from formline.llm.bloom_cascade import might_contain
from formline.llm.frames import unwrap_rows, with_text_metrics, wrap_rows
from formline.llm.order_minhash import OrderMinHash, hash_words, labelled_ngrams
from formline.operators.components import connected_components
from formline.operators.joins import join_on
from formline.workspace import Scratch, stage

# An edit changes fewer short n-grams than long ones, but short n-grams are only selective once few texts remain.
_NGRAM_WIDTHS = (3, 2, 1)

# Fixed overhead added to each text's word count when sizing cells, which also bounds the rows per cell.
_WORDS_PER_TEXT = 128

# Single-anchor cells can be smaller by this factor, since only that anchor is replicated across cells.
_STAR_CELLS = 16

# Most cells hold only two or three texts, so several are batched into each Python UDF call.
_ASSIGNMENTS_PER_CALL = 32
_ASSIGNMENT_COLUMNS = ["team", "component", "is_host", "part", "cell"]


def cluster_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash(), cell_words: int = 2**18
) -> DataFrame:
    """Return one row per `doc_id` with its `class_id`, the lowest id in its connected component of near duplicates.

    Case and whitespace are normalized. Null and empty texts are duplicates of each other. Rows that share an id are
    versions of one document, which can match through any of them. Rows with a null id are dropped, other columns are
    ignored, and empty input produces empty output. A task compares whole texts, about `2 * cell_words` words at a time.
    Aligning two long texts takes time proportional to their length times the offset between them.
    """
    texts = docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long").alias("node"), "text"
    )
    texts = texts.withColumn("entry", F.xxhash64("node", "text"))
    with Scratch(docs.sparkSession) as scratch:
        members, candidates, exact_edges = _build_lsh_buckets(texts, method, scratch)
        components = stage(
            _find_components(
                members, candidates, exact_edges, method, cell_words, scratch
            )
        )

    min_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    clusters = (
        texts.select("node")
        .distinct()
        .join(join_on(components, min_ids, ["component"]), "node", "left")
    )
    return clusters.select(
        F.col("node").alias("doc_id"), F.coalesce("class_id", "node").alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster, breaking ties by lowest text hash.

    `earlier` holds other versions of some documents that are also used for matching, such as their texts before a
    cleaning step that would hide their similarity. Rows with a null id are not clustered and are always kept.
    """
    versions = (
        docs
        if earlier is None
        else docs.select("doc_id", "text").union(earlier.select("doc_id", "text"))
    )
    canonical_ids = cluster_near_duplicates(versions, method).filter(
        "doc_id = class_id"
    )
    keyed_docs = wrap_rows(docs, "doc_id", F.xxhash64("text").alias("text_hash"))
    deduplicated = _first_row_per_key(
        keyed_docs.join(canonical_ids, "doc_id", "semi"), "doc_id", F.col("text_hash")
    )
    return unwrap_rows(deduplicated.unionByName(keyed_docs.filter(F.isnull("doc_id"))))


def _first_row_per_key(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    return (
        df.groupBy(key)
        .agg(F.min_by(F.struct(*df.columns), order_by).alias("first"))
        .select("first.*")
    )


def _compute_sketches(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    def sketch_chunk(chunk: pa.Array) -> list:
        sequences = hash_words(chunk)
        sketches = np.array(
            [method.sketch(sequence) for sequence in sequences], np.uint64
        ).view(np.int64)
        return [
            pa.array(
                [xxhash.xxh3_128_digest(sequence.tobytes()) for sequence in sequences],
                pa.binary(),
            ),
            pa.array(
                [len(sequence) + _WORDS_PER_TEXT for sequence in sequences], pa.int64()
            ),
            to_list_array(
                sketches.ravel(), np.arange(len(sequences) + 1) * method.signatures
            ),
        ]

    return with_text_metrics(
        texts, sketch_chunk, "digest binary, size long, sketch array<long>"
    ).drop("text")


def _build_lsh_buckets(
    texts: DataFrame, method: OrderMinHash, scratch: Scratch
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the members of non-singleton buckets, their texts, and the edges between exact duplicates.

    The texts are shuffled once and stored bucketed by `entry`, so later joins do not shuffle them again.
    """
    with Scratch(texts.sparkSession) as local_scratch:
        sketches = local_scratch.stage(_compute_sketches(texts, method))
        entries = local_scratch.stage(
            _first_row_per_key(sketches, "digest", F.struct("node", "entry"))
        )
        all_ids = sketches.selectExpr("digest", "node AS a")
        canonical_ids = entries.selectExpr("digest", "node AS b")
        exact_edges = scratch.stage(
            join_on(all_ids, canonical_ids, ["digest"]).filter("a != b").drop("digest")
        )

        members = entries.select(
            "entry", "node", "size", F.explode("sketch").alias("bucket")
        )
        shared_buckets, count = local_scratch.stage_counting(
            members.groupBy("bucket").count().filter("count > 1").drop("count")
        )
        members = members.filter(might_contain(shared_buckets, count, F.col("bucket")))
        members = scratch.stage(join_on(members, shared_buckets, ["bucket"], "semi"))

    member_entries, count = scratch.stage_counting(
        members.select("entry", "size").distinct()
    )
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = texts.filter(
        might_contain(member_entries.select("entry"), count, F.col("entry"))
    ).repartition(n_partitions, "entry")
    candidates = texts.dropDuplicates(["entry"]).join(member_entries, "entry")
    return (
        members.drop("size"),
        scratch.stage_in_buckets(candidates, n_partitions, ["entry"], "entry"),
        exact_edges,
    )


def _find_components(
    members: DataFrame,
    texts: DataFrame,
    exact_edges: DataFrame,
    method: OrderMinHash,
    cell_words: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the `component` of each `node` that has a near duplicate in `members` or appears in `exact_edges`."""
    leaders = members.groupBy("bucket").agg(
        F.min_by("entry", "node").alias("leader"), F.count("*").alias("texts")
    )
    non_leaders = (
        join_on(members, leaders, ["bucket"]).filter("entry != leader").groupBy("entry")
    )
    pairs = non_leaders.agg(
        F.array(
            F.mode("leader", deterministic=True), F.min_by("leader", "texts")
        ).alias("leaders")
    )
    pairs = pairs.select("entry", F.explode("leaders").alias("team"))
    star_groups = pairs.selectExpr(
        "team", "stack(2, entry, false, team, true) AS (entry, is_host)"
    ).distinct()
    star_groups = star_groups.join(
        texts.selectExpr("entry", "node AS component"), "entry"
    )
    edges = _links(star_groups, texts, method, cell_words // _STAR_CELLS + 1, scratch)
    components = scratch.stage(connected_components(edges.union(exact_edges)))

    unresolved = _filter_unresolved_buckets(
        _with_component(members, components), scratch
    )
    remaining, count = scratch.stage_counting(
        unresolved.select("entry", "component").distinct()
    )
    for width in _NGRAM_WIDTHS:
        if count:
            remaining, count = scratch.stage_counting(
                _filter_link_candidates(texts.join(remaining, "entry"), method, width)
            )
    if not count:
        return components
    unresolved = _filter_unresolved_buckets(
        unresolved.join(remaining, "entry", "semi"), scratch
    )
    groups = _assign_comparison_groups(unresolved, texts, cell_words, scratch)
    return connected_components(
        _links(groups, texts, method, cell_words, scratch).union(components)
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return (
        df.join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .drop("node")
    )


def _filter_unresolved_buckets(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the members of buckets that span more than one component."""
    unresolved = (
        members.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    return scratch.stage(join_on(members, unresolved, ["bucket"], "semi"))


def _filter_link_candidates(
    texts: DataFrame, method: OrderMinHash, width: int
) -> DataFrame:
    """Return the entries that share enough n-grams of `width` words with other components to be able to match."""

    def extract_ngrams(chunk: pa.Array) -> list:
        sequences = hash_words(chunk)
        # Add a sentinel n-gram to every text so that those too short to require any overlap still appear in the count.
        ngrams = [
            np.append(labelled_ngrams(words, width).view(np.int64), 0)
            for words in sequences
        ]
        min_overlap = (
            method.least_shared(np.array([len(words) for words in sequences]), width)
            + 1
        )
        return [
            to_list_array(
                np.concatenate(ngrams), prefix_sums([len(hashes) for hashes in ngrams])
            ),
            min_overlap,
        ]

    with_ngrams = with_text_metrics(
        texts, extract_ngrams, "runs array<long>, needed long"
    )
    postings = with_ngrams.select(
        "entry", "component", "needed", F.explode("runs").alias("run")
    )
    shared_ngrams = (
        postings.groupBy("run")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    overlap_counts = (
        join_on(postings, shared_ngrams, ["run"], "semi")
        .groupBy("entry", "component", "needed")
        .count()
    )
    return overlap_counts.filter("count >= needed").select("entry", "component")


def _assign_comparison_groups(
    members: DataFrame, candidates: DataFrame, cell_words: int, scratch: Scratch
) -> DataFrame:
    """Build comparison groups (`team`) that combine anchor entries (`is_host`) with all members of their buckets.

    Anchors are the entries outside their bucket's largest component. The same texts co-occur in many buckets, so
    buckets are merged under a `home` key, chosen by a vote in which each member picks its largest bucket. The anchors
    of each merged bucket are then split into as few groups as their total size allows.
    """
    sizes = members.groupBy("bucket", "component").count().groupBy("bucket")
    largest = F.max_by("component", F.struct("count", "component")).alias("largest")
    members = join_on(
        members, sizes.agg(F.sum("count").alias("texts"), largest), ["bucket"]
    )
    rank = F.shiftleft("texts", 24) + F.pmod(F.xxhash64("largest"), F.lit(2**24))
    members = scratch.stage(
        members.withColumn("vote", F.max(rank).over(Window.partitionBy("entry")))
    )
    merge_keys = members.groupBy("bucket").agg(
        F.mode("vote", deterministic=True).alias("home")
    )
    merged_members = join_on(members, merge_keys, ["bucket"]).groupBy(
        "home", "entry", "component"
    )
    merged_members = merged_members.agg(
        F.bool_or(F.col("component") != F.col("largest")).alias("is_host")
    )

    with_sizes = merged_members.join(candidates.select("entry", "size"), "entry")
    salted = _salt_by_size(
        scratch.stage(with_sizes.withColumn("size", F.expr("IF(is_host, size, 0)"))),
        "home",
        cell_words,
    )
    replicated = salted.withColumn(
        "visited", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    is_anchor = (F.col("is_host") & (F.col("visited") == F.col("part"))).alias(
        "is_host"
    )
    return replicated.select(
        F.xxhash64("home", "visited").alias("team"), "entry", "component", is_anchor
    )


def _salt_by_size(df: DataFrame, key: str, target_size: int) -> DataFrame:
    """Add a hash-based salt (`part`), scaling each key's number of salt values (`parts`) with its total `size`."""
    salt_counts = df.groupBy(key).agg(
        F.least(F.ceil(F.sum("size") / target_size), F.count("*")).alias("parts")
    )
    return join_on(df, salt_counts, [key]).withColumn(
        "part", F.pmod(F.xxhash64(key, "entry"), "parts")
    )


def _links(
    groups: DataFrame,
    candidates: DataFrame,
    method: OrderMinHash,
    cell_words: int,
    scratch: Scratch,
) -> DataFrame:
    """Find edges between components. Large groups are salted into cells, with their anchors replicated to each."""

    def find_edges(cells: pa.Table) -> pa.Table:
        cells, edges = cells.sort_by([("team", "ascending"), ("cell", "ascending")]), []
        sequences = [
            words
            for chunk in iter_text_chunks(cells["text"])
            for words in hash_words(chunk)
        ]
        group, component, is_anchor, salt, cell = (
            column.to_numpy() for column in cells.select(_ASSIGNMENT_COLUMNS).columns
        )
        for span in starmap(
            slice,
            pairwise(
                [*np.flatnonzero(run_starts(group) | run_starts(cell)), len(cells)]
            ),
        ):
            edges += method.link(
                sequences[span],
                component[span],
                np.flatnonzero(is_anchor[span]),
                (salt == cell)[span],
            )
        return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])

    salted = _salt_by_size(
        scratch.stage(groups.join(candidates.select("entry", "size"), "entry")),
        "team",
        cell_words,
    )
    cell_ids = F.when(
        F.col("is_host"), F.sequence(F.lit(0), F.col("parts") - 1)
    ).otherwise(F.array("part"))
    assignments = salted.select(
        "team",
        "entry",
        "component",
        "is_host",
        "part",
        F.explode(cell_ids).alias("cell"),
    )
    assignments, count = scratch.stage_counting(assignments)
    batch_id = F.pmod(
        F.xxhash64("team", "cell"), F.lit(count // _ASSIGNMENTS_PER_CALL + 1)
    )
    batches = (
        assignments.join(candidates.select("entry", "text"), "entry")
        .withColumn("bundle", batch_id)
        .groupBy("bundle")
    )
    return scratch.stage(batches.applyInArrow(find_edges, "a long, b long"))
