"""DataFrame helpers for running vectorised functions on a text column and adding results without name collisions."""

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from formline.functions.sql_text import quoted
from formline.llm.arrays import iter_text_chunks
from formline.session import apply_default_settings

# Join key for attaching results to documents. The text hash distinguishes rows with duplicate or null ids.
DOCUMENT_KEY = ["doc_id", "text_hash"]

# Spark's default batch of 10,000 rows is tens of megabytes of text, and the JVM and the worker hold several copies.
TEXT_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2000000"}


def with_text_metrics(
    docs: DataFrame, metric_fn: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add the columns in `schema` by applying `metric_fn` to each chunk of texts, without a shuffle.

    Only the text column is sent to Python, where nulls become empty strings. Applies `TEXT_BATCH_CONF` unless the
    session already sets a limit.
    """
    apply_default_settings(docs.sparkSession, TEXT_BATCH_CONF)
    struct = StructType.fromDDL(schema)
    arrow_struct = to_arrow_type(struct)

    @F.arrow_udf(struct)
    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            metrics = [
                pa.StructArray.from_arrays(metric_fn(chunk), struct.names)
                for chunk in iter_text_chunks(texts)
            ]
            yield pa.concat_arrays(
                [chunk_metrics.cast(arrow_struct) for chunk_metrics in metrics]
            )
        release_memory()

    passthrough_cols = [
        quoted(name) for name in docs.columns if name.lower() not in struct.names
    ]
    # The generator blocks predicate pushdown, so a later filter on one of the fields does not re-evaluate the UDF.
    return docs.select(*passthrough_cols, F.inline(F.array(compute_metrics("text"))))


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size along with its class definitions. Each worker deserialises it once."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def wrap_rows(rows: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Select `working_cols` and nest all input columns in a `row` struct to avoid name collisions."""
    return rows.select(F.struct("*").alias("row"), *working_cols)


def wrap_with_document_key(docs: DataFrame) -> DataFrame:
    """Nest each document in a `row` struct and add the `DOCUMENT_KEY` columns."""
    return wrap_rows(docs, "doc_id", F.xxhash64("text").alias("text_hash"))


def unwrap_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the original columns in order and add `results`, replacing any columns with the same name."""
    names = rows.schema["row"].dataType.names
    columns = {
        name.lower() if name.lower() in results else name: F.col("row")[name]
        for name in names
    } | results
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it inside a loop over an array."""
    return F.transform(F.array(value), body)[0]
