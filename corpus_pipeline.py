"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is the corpus
directory with the `documents`, `labels` and `benchmark` tables. Stages require `doc_id` and `text` columns, and all
but the last preserve their input columns. Texts are evaluated in full, without truncation. On a tie, the document
with the lower id is treated as the original. See each operator for how it handles null, empty and duplicate rows.
Empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.llm.decontamination import flag_contaminated
from formline.llm.frames import unwrap_rows, wrap_rows
from formline.llm.line_dedup import get_original_texts, remove_repeated_lines
from formline.llm.near_dedup import drop_near_duplicates
from formline.llm.packing import pack_documents
from formline.llm.queries import load_packing_encoder, read_table, train_toxicity_filter
from formline.workspace import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring below their language's toxicity threshold, or the global one if `lang` is missing."""
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    return unwrap_rows(
        train_toxicity_filter(
            spark, sf_dir, wrap_rows(docs, "doc_id", lang.alias("lang"), "text")
        ).kept()
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans and update `n_chars` if present. Drop a document only if this makes it blank."""
    wrapped_df = wrap_rows(docs, "doc_id", "text").withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    is_changed = F.size("removed_lines") > 0
    deduped_df = remove_repeated_lines(wrapped_df).filter(
        ~is_changed | F.col("text").rlike(r"\S")
    )
    updated_cols = {
        "text": F.col("text"),
        "n_chars": F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars")),
    }
    return unwrap_rows(
        deduped_df,
        **{name: value for name, value in updated_cols.items() if name in docs.columns}
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Line deduplication has already removed the lines a near duplicate shares with its original, so modified
    documents are compared on both their current text and their original text from the corpus directory.
    """
    return drop_near_duplicates(
        docs, earlier=get_original_texts(docs, read_table(spark, sf_dir, "documents"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    flagged_df = flag_contaminated(
        wrap_rows(docs, "doc_id", "text"), read_table(spark, sf_dir, "benchmark")
    )
    return unwrap_rows(flagged_df.filter(~F.col("contaminated")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each segment with its token ids and their checksum."""
    return pack_documents(docs, load_packing_encoder(), 4096).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory.

    Each intermediate table is deleted once the next is written, so at most two exist at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = Scratch(spark)
    for _, stage_fn in STAGES:
        current_scratch = Scratch(spark)
        docs = current_scratch.stage(stage_fn(spark, docs, sf_dir))
        previous_scratch.discard()
        previous_scratch = current_scratch
    return docs
