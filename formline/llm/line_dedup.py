"""Corpus-wide deduplication of repeated line sequences, such as menus, footers and quoted paragraphs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.llm.frames import DOCUMENT_KEY, wrap_with_document_key, let, unwrap_rows
from formline.operators.joins import join_on
from formline.workspace import stage


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove from `text` every line covered by a duplicate occurrence of `window` consecutive lines.

    Windows overlap and are computed on the input text. The first occurrence is the earliest one in the document with
    the lowest id; null ids sort last, and ties on id are broken by text hash. Lines are trimmed before
    comparison. Blank lines are excluded from windows and always kept.

    Returns every row, adding `removed_lines`, the zero-based indices of the removed lines. Texts that are null or have
    too few lines are unchanged. Rows with the same id and text count as one document and get the same result.
    Long texts are never truncated, and empty input produces empty output.

    Only first occurrences are joined back to their documents; all other windows are inferred to be duplicates.
    This avoids joining on the window hash, and very frequent windows are partially aggregated before the shuffle.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    keyed_docs = wrap_with_document_key(docs)
    lines = F.split("row.text", "\n")

    hashes = let(
        F.filter(F.transform(lines, _trim_line), lambda line: line != ""),
        lambda arr: _hashes(arr, window),
    )
    occurrences = keyed_docs.select(
        *DOCUMENT_KEY, F.posexplode(hashes).alias("place", "hash")
    )
    sort_key = F.struct(F.isnull("doc_id"), *DOCUMENT_KEY, "place")
    first_occurrences = (
        occurrences.groupBy("hash")
        .agg(F.min(sort_key).alias("first"))
        .select("first.*")
    )
    first_starts = first_occurrences.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list("place").alias("originals")
    )

    removed = let(
        _non_blank_line_indices(lines),
        lambda indices: _covered_line_indices(indices, F.col("originals"), window),
    )
    annotated = join_on(keyed_docs, first_starts, DOCUMENT_KEY, "left").withColumn(
        "removed", removed
    )
    text = let(lines, lambda all_lines: _drop_lines(all_lines, F.col("removed")))
    return unwrap_rows(annotated, text=text, removed_lines=F.col("removed"))


def get_original_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return a staged table of `doc_id` and `text` for the `originals` that appear in `docs` with lines removed.

    An original must contain every line of the document, which rules out unrelated texts with the same id.
    Changed documents are detected by byte length first, so only their texts are joined.
    """
    old_sizes = originals.select("doc_id", F.octet_length("text").alias("old"))
    new_sizes = docs.select("doc_id", F.octet_length("text").alias("new"))
    changed_ids = stage(
        old_sizes.join(new_sizes, "doc_id")
        .filter("old > new AND new > 0")
        .select("doc_id")
        .distinct()
    )
    cleaned_texts = docs.select("doc_id", F.col("text").alias("remains")).join(
        changed_ids, "doc_id", "semi"
    )
    pairs = (
        originals.select("doc_id", "text")
        .join(changed_ids, "doc_id", "semi")
        .join(cleaned_texts, "doc_id")
    )
    new_lines = F.array_except(F.split("remains", "\n"), F.split("text", "\n"))
    return stage(pairs.filter(F.size(new_lines) == 0).drop("remains"))


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\v\f\r"))


def _window_starts(items: Column, window: int) -> Column:
    return F.slice(
        F.sequence(F.lit(0), F.size(items)),
        1,
        F.greatest(F.size(items) - window + 1, F.lit(0)),
    )


def _hashes(lines: Column, window: int) -> Column:
    def hash_window(start: Column) -> Column:
        return F.unhex(F.md5(F.array_join(F.slice(lines, start + 1, window), "\n")))

    return F.transform(_window_starts(lines, window), hash_window)


def _non_blank_line_indices(lines: Column) -> Column:
    return F.array_compact(
        F.transform(lines, lambda line, index: F.when(_trim_line(line) != "", index))
    )


def _covered_line_indices(
    line_indices: Column, first_starts: Column, window: int
) -> Column:
    duplicate_starts = F.array_except(
        _window_starts(line_indices, window), F.coalesce(first_starts, F.array())
    )
    spans = F.transform(
        duplicate_starts, lambda start: F.slice(line_indices, start + 1, window)
    )
    return F.coalesce(F.array_distinct(F.flatten(spans)), F.array())


def _drop_lines(lines: Column, removed_indices: Column) -> Column:
    retained_indices = F.array_except(_window_starts(lines, 1), removed_indices)
    return F.array_join(F.transform(retained_indices, lambda index: lines[index]), "\n")
