"""Benchmark decontamination: find documents that contain exact or approximate copies of test items."""

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.llm.arrays import (
    to_binary_array,
    to_list_array,
    normalize_case_and_punctuation,
    get_bytes_and_offsets,
)
from formline.llm.edit_matching import PatternSet
from formline.llm.frames import (
    DOCUMENT_KEY,
    wrap_with_document_key,
    broadcast_with_code,
    unwrap_rows,
    with_text_metrics,
)
from formline.operators.joins import join_on
from formline.workspace import Scratch, stage

_LEAK_COLUMNS = ["item_id", "item_chars", "distance"]

# Approximate memory used by a task's index per character of item text.
_INDEX_BYTES_PER_CHAR = 128


def find_leaks(
    docs: DataFrame, items: DataFrame, error_rate: float = 0.1, index_bytes: int = 2**29
) -> DataFrame:
    """Return one row per document and matched test item: `doc_id`, `text_hash`, `item_id`, `item_chars`, `distance`.

    `items` has an integer `item_id` and a `text`. Both sides are lower-cased, and runs of whitespace and ASCII
    punctuation collapse to one space. A normalised item of n characters matches any substring within `error_rate * n`
    edits. There is no minimum item length, so filter by `item_chars` to exclude short matches; only items that are
    null or contain no words are skipped. Texts and items are never truncated.

    Items are broadcast in blocks whose index fits in `index_bytes`: four million characters by default.
    A larger benchmark takes one scan of the documents per block. The documents are never shuffled.
    Duplicate rows on either side produce duplicate results, and an empty table on either side produces no rows.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    texts = wrap_with_document_key(docs).select(*DOCUMENT_KEY, "row.text")
    leak_dfs = [
        texts.select(
            *DOCUMENT_KEY,
            *(F.lit(0).cast("long").alias(name) for name in _LEAK_COLUMNS),
        ).limit(0)
    ]
    for block in _iter_item_blocks(items, index_bytes):
        patterns = block["pattern"].to_pylist()
        max_edits = [int(round(error_rate * len(pattern), 9)) for pattern in patterns]
        leak_dfs.append(
            _search_patterns(
                texts,
                block["item_id"].combine_chunks(),
                PatternSet(patterns, max_edits),
            )
        )
    return reduce(DataFrame.union, leak_dfs)


def flag_contaminated(docs: DataFrame, items: DataFrame, **match_options) -> DataFrame:
    """Add a `contaminated` flag, the number of items matched by `find_leaks`, and the closest item with its distance.

    The summary columns are `n_items`, `item_id`, `distance` and `longest_item` (the longest matched item's length in
    characters). The last three are null for a clean document, and ties go to the smallest id. Each input row is
    returned once, regardless of its id. Null and empty texts are clean, as are all texts if there are no items.
    """
    closest = F.min(F.struct("distance", "item_id")).alias("closest")
    longest = F.max("item_chars").alias("longest")
    leaks_by_doc = find_leaks(docs, items, **match_options).groupBy(*DOCUMENT_KEY)
    summary = stage(
        leaks_by_doc.agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"), closest, longest
        )
    )
    return unwrap_rows(
        join_on(wrap_with_document_key(docs), summary, DOCUMENT_KEY, "left"),
        contaminated=F.isnotnull("n_items"),
        n_items=F.coalesce("n_items", F.lit(0)),
        item_id=F.col("closest.item_id"),
        distance=F.col("closest.distance"),
        longest_item=F.col("longest"),
    )


def normalize(texts: pa.Array) -> list[str]:
    """Normalise case, punctuation and whitespace for matching."""
    data, offsets = get_bytes_and_offsets(normalize_case_and_punctuation(texts))
    data = np.maximum(data, 0x20)
    extra_spaces = np.flatnonzero((data[1:] == 0x20) & (data[:-1] == 0x20)) + 1
    collapsed = to_binary_array(
        np.delete(data, extra_spaces), offsets - np.searchsorted(extra_spaces, offsets)
    )
    return pc.ascii_trim_whitespace(collapsed.view(pa.string())).to_pylist()


def _iter_item_blocks(items: DataFrame, index_bytes: int) -> Iterator[pa.Table]:
    """Yield blocks of item ids and normalised `pattern`s, collecting only one block at a time to the driver."""
    items = items.select(F.col("item_id").cast("long"), "text")
    patterns = with_text_metrics(
        items, lambda texts: [pa.array(normalize(texts), pa.string())], "pattern string"
    )
    num_blocks = ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 1)
        * _INDEX_BYTES_PER_CHAR
        / index_bytes
    )
    block_col = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), F.lit(num_blocks)
    ).alias("block")
    with Scratch(items.sparkSession) as scratch:
        partitioned = scratch.stage(
            patterns.filter("pattern != ''").select("item_id", "pattern", block_col),
            "block",
        )
        for block_id in range(num_blocks):
            if len(block := partitioned.filter(F.col("block") == block_id).toArrow()):
                yield block


def _search_patterns(
    texts: DataFrame, item_ids: pa.Array, patterns: PatternSet
) -> DataFrame:
    broadcast_block = broadcast_with_code(texts.sparkSession, (item_ids, patterns))

    def search_chunk(chunk: pa.Array) -> list[pa.Array]:
        ids, pattern_set = broadcast_block.value
        matches = sorted(
            (*pair, distance)
            for pair, distance in pattern_set.search(normalize(chunk)).items()
        )
        rows, indices, distances = np.array(matches, np.int64).reshape(-1, 3).T
        leaks = pa.StructArray.from_arrays(
            [ids.take(indices), pattern_set.lengths[indices], distances], _LEAK_COLUMNS
        )
        return [to_list_array(leaks, np.searchsorted(rows, np.arange(len(chunk) + 1)))]

    schema = (
        f"leaks array<struct<{', '.join(f'{name}: long' for name in _LEAK_COLUMNS)}>>"
    )
    leaks_df = stage(
        with_text_metrics(texts, search_chunk, schema).select(
            *DOCUMENT_KEY, F.inline("leaks")
        )
    )
    broadcast_block.unpersist()
    return leaks_df
