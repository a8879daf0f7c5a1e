"""Queries that run each corpus operator with its production settings on the full tables of a corpus folder.

The folder contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic), `benchmark`
(item_id, text), `pages` (page_id, url) and optionally `block_list` (domain), each as `<name>.parquet`. Tokenizer
files are read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
Each `_SQL` constant is a DuckDB reference implementation that the tests compare with the corresponding query.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.llm.decontamination import flag_contaminated
from formline.llm.frames import let
from formline.llm.lattice import read_vocabulary
from formline.llm.line_dedup import remove_repeated_lines
from formline.llm.lm_scoring import fit_language_model
from formline.llm.near_dedup import cluster_near_duplicates
from formline.llm.packing import pack_documents
from formline.llm.pii import fit_pii_tagger
from formline.llm.pii_examples import build_synthetic_labels
from formline.llm.pii_patterns import PATTERN_KINDS
from formline.llm.repetition import flag_repetition
from formline.llm.substring_dedup import remove_repeated_passages
from formline.llm.token_files import write_token_files
from formline.llm.tokens import TextEncoder
from formline.llm.toxicity import ToxicityFilter, fit_toxicity_filter
from formline.llm.url_filter import UrlRule, classify_urls, url_host
from formline.session import apply_default_settings
from formline.sources.folders import Location
from formline.workspace import new_folder_path

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# A domain is blocklisted if one of its labels contains one of these gambling, adult, drug or spam keywords.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return apply_default_settings(spark).read.parquet(f"{folder}/{name}.parquet")


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the held-out fold out of `num_folds`. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 2, F.lit(True)
    )


def train_toxicity_filter(
    spark: SparkSession, folder: str, corpus: DataFrame | None = None
) -> ToxicityFilter:
    """Train a toxicity filter on 75% of the labelled documents, for use on the folder's documents or on `corpus`."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out(4))
    return fit_toxicity_filter(
        read_table(spark, folder, "documents"), labels, corpus=corpus
    )


def load_packing_encoder(tokenizer_dir: str | None = None) -> TextEncoder:
    """Return the encoder (tokenizer and EOS token id) used to pack training sequences."""
    return TextEncoder(_tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=2)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item within 10% character edit distance, and report the closest item."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return flag_contaminated(docs, read_table(spark, folder, "benchmark")).drop("text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. `predicted` uses a fixed 0.3 threshold and `rejected` a per-language one."""
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    scored_df = train_toxicity_filter(spark, folder).verdicts()
    return scored_df.select(
        "doc_id",
        is_held_out(4).alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute basic counts and repetition metrics per document. `kept` requires 10+ words and low repetition."""
    non_blank_lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    duplicate_line_count = let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )
    base_failed = (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    )
    docs = read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    return flag_repetition(docs, min_words=5).select(
        "doc_id",
        "n_words",
        "word_chars",
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        duplicate_line_count.cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & F.col("kept")).alias("kept"),
        "repeat_fraction",
        "longest_repeat",
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each segment's position and token id checksum."""
    segments = pack_documents(
        read_table(spark, folder, "documents"),
        load_packing_encoder(tokenizer_dir),
        4096,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return word counts and a hash of the remaining words."""
    docs = remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text"), window=50
    )
    kept_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return docs.select(
        "doc_id", "n_words", "n_removed", F.sha2(kept_text, 256).alias("kept_sha256")
    )


PASSAGE_DEDUP_SQL = r"""
WITH docs AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT doc_id, place, md5(string_agg(word, ' ') OVER ahead) AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
),
later AS (SELECT doc_id, place, true AS hit FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
judged AS (
    SELECT doc_id, place, word, count(hit) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) > 0 AS removed
    FROM words LEFT JOIN later USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate spans of three consecutive lines across the corpus, keeping the first occurrence."""
    docs = remove_repeated_lines(
        read_table(spark, folder, "documents").select("doc_id", "text"), window=3
    )
    return docs.select(
        "doc_id", F.size("removed_lines").cast("long").alias("n_removed_lines"), "text"
    )


LINE_DEDUP_SQL = r"""
WITH docs AS (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM docs),
trimmed AS (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines),
windows AS (
    SELECT doc_id, place, content AS first, lead(content) OVER ahead AS second, lead(content, 2) OVER ahead AS third
    FROM trimmed WHERE content <> '' WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
),
ranked AS (
    SELECT doc_id, place,
        third IS NOT NULL AND row_number() OVER (PARTITION BY first, second, third ORDER BY doc_id, place) > 1 AS later
    FROM windows
),
removed AS (
    SELECT doc_id, place, true AS gone FROM ranked
    QUALIFY bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING)
)
SELECT doc_id, count(gone) AS n_removed_lines,
    CASE WHEN count(line) > 0 THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), '') END
        AS text
FROM docs LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, place) GROUP BY doc_id
"""


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL using `URL_RULES`, falling back to the domains in the folder's `block_list` table.

    If that table is missing, the block list is built from the page domains that contain one of the `BLOCKED_WORDS`.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    if Location(spark, f"{folder}/block_list.parquet").exists():
        block_list = read_table(spark, folder, "block_list")
    else:
        host = F.substring_index(url_host(F.col("url")), "@", -1)
        block_list = pages.select(
            F.regexp_extract(host, _BLOCKED_LABEL_SUFFIX_PATTERN, 1).alias("domain")
        )
    return classify_urls(pages, block_list, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "listed"
    )


# Captures the host suffix starting at the first non-final label with a blocked word. The lookahead for the next
# label keeps a backtracking regex engine linear. The second pattern is the equivalent for engines without lookahead.
_BLOCKED_LABEL_SUFFIX_PATTERN = (
    rf"(?s)(?:^|\.)(?=[^.]*+\.[^.:])((?:[^.]*-)?(?:{'|'.join(BLOCKED_WORDS)})[-.].*)"
)
_BLOCKED_DOMAIN_PATTERN = (
    rf"(?:^|[.@])((?:[^.@]*-)?(?:{'|'.join(BLOCKED_WORDS)})(?:-[^.@]*)?\.[^.:@][^@]*)$"
)

URL_VERDICTS_SQL = rf"""
WITH parts AS (
    SELECT page_id, coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path,
        translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
),
rules (verdict, domain, prefix) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)})
SELECT page_id, host, path, domain || prefix AS rule,
    coalesce(verdict, if(regexp_matches(host, '{_BLOCKED_DOMAIN_PATTERN}'), 'block', 'allow')) AS verdict,
    regexp_matches(host, '{_BLOCKED_DOMAIN_PATTERN}') AS listed
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""


def lattice_scores(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under language models trained on 6/7 of the documents."""
    docs = read_table(spark, folder, "documents")
    vocabulary = read_vocabulary(_tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    model = fit_language_model(docs.filter(~is_held_out(7)), vocabulary)
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    held_out = is_held_out(7).alias("held_out")
    return model.score(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its minimum `doc_id`."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def wavelet_token_files(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files in a new shared folder, and read back each document's position and checksum."""
    encoder = TextEncoder(_tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=0)
    files = write_token_files(
        read_table(spark, folder, "documents"),
        new_folder_path(spark, "tokens"),
        encoder,
    )
    return files.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII per document. Return counts and a hash of the regex matches, and all spans as kind:start:stop."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.stop)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(matches, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    matches = F.filter("spans", lambda span: span.by_pattern)
    tagged_df = fit_pii_tagger(build_synthetic_labels(spark)).find(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    digest = F.sha2(format_spans(matches), 256).alias("base_sha256")
    return tagged_df.select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def _tokenizer_file(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
