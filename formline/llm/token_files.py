"""Store a tokenized corpus as one compressed wavelet matrix per shard, which can be decoded or queried directly.

Each shard is a single-row, Zstandard-compressed Parquet file with `shard`, `n_tokens`, its documents' `doc_ids` and
`lengths`, and the bit `planes`. Spark writes and commits the files, so any storage backend works and an executor
failure cannot leave a partially written shard.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formline.llm.arrays import to_binary_array, batch_slices, prefix_sums
from formline.llm.tokens import TextEncoder, sort_in_corpus_order, tokenize_into_shards
from formline.llm.wavelet import WaveletMatrix

_FILE_SCHEMA = "shard long, n_tokens long, doc_ids array<long>, lengths array<long>, planes array<binary>"
_TOKENS_PER_BATCH = 2**20


def write_token_files(
    docs: DataFrame, path: str, encoder: TextEncoder, shard_bytes: int = 2**23
) -> "TokenFiles":
    """Tokenize each text in full and write the token ids, ordered by `doc_id`, to the new folder `path`.

    Null or empty text produces only the EOS token. Duplicate rows are preserved, rows with the same `doc_id` are
    ordered by their token id bytes, and null doc ids sort last. Empty input produces a folder with no shards.
    A text is never split across shards, regardless of its length, and other columns are not stored.
    """
    dtype = encoder.dtype

    def encode_shard(shard: pa.Table) -> pa.Table:
        rows, token_ids, offsets = sort_in_corpus_order(shard, dtype)
        columns = {
            "shard": rows["shard"][:1],
            "n_tokens": [len(token_ids)],
            "doc_ids": pa.ListArray.from_arrays(
                [0, len(rows)], rows["doc_id"].combine_chunks()
            ),
            "lengths": [np.diff(offsets)],
            "planes": [
                [plane.packed for plane in WaveletMatrix.build(token_ids).planes]
            ],
        }
        return pa.table(columns)

    shards = (
        tokenize_into_shards(docs, encoder, shard_bytes)
        .drop("sentence_breaks")
        .groupBy("shard")
    )
    options = {
        "compression": "zstd",
        "maxRecordsPerFile": 1,
        "parquet.enable.dictionary": False,
    }
    shards.applyInArrow(encode_shard, _FILE_SCHEMA).write.options(**options).parquet(
        path
    )
    return TokenFiles(docs.sparkSession, path)


class _Shard(NamedTuple):
    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix


class TokenFiles:
    """Reader for a folder of token shards. A `position` is a zero-based token index into the whole corpus."""

    def __init__(self, spark: SparkSession, path: str):
        self._files = spark.read.schema(_FILE_SCHEMA).parquet(path)
        shard_sizes = self._files.select("shard", "n_tokens").toArrow().sort_by("shard")
        if not np.array_equal(
            shard_sizes["shard"].to_numpy(), np.arange(len(shard_sizes))
        ):
            raise ValueError(f"{path} lacks a shard or holds one twice")
        self._starts = spark.sparkContext.broadcast(
            prefix_sums(shard_sizes["n_tokens"].to_numpy())
        )

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` position, `n_tokens`, and `ids` packed as little-endian uint32."""

        def read_documents(shard: _Shard) -> Iterator[list]:
            token_ids = shard.matrix.decode()
            lengths = np.diff(shard.bounds)
            for rows in batch_slices(lengths, _TOKENS_PER_BATCH):
                offsets = shard.bounds[rows.start : rows.stop + 1]
                packed_ids = to_binary_array(
                    token_ids[offsets[0] : offsets[-1]].astype("<u4"),
                    offsets - offsets[0],
                )
                yield [
                    shard.doc_ids[rows],
                    shard.start + offsets[:-1],
                    lengths[rows],
                    packed_ids,
                ]

        return self._scan(
            self._files,
            read_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the `token_id` at each in-range `position`, reading only the shards that contain them."""
        requested = np.array(positions, np.int64)
        shard_ids = np.unique(
            np.searchsorted(self._starts.value, requested, "right") - 1
        )

        def read_tokens(shard: _Shard) -> Iterator[list]:
            matched_positions = requested[
                (requested >= shard.start)
                & (requested < shard.start + shard.matrix.size)
            ]
            yield [
                matched_positions,
                shard.matrix.access(matched_positions - shard.start),
            ]

        return self._scan(
            self._files.filter(F.col("shard").isin(shard_ids.tolist())),
            read_tokens,
            "position long, token_id long",
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the `occurrences` of each given `token_id` in the corpus. An empty corpus returns no rows."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_tokens(shard: _Shard) -> Iterator[list]:
            yield [unique_ids, shard.matrix.count(unique_ids)]

        shard_counts = self._scan(self._files, count_tokens, "token_id long, n long")
        return shard_counts.groupBy("token_id").agg(F.sum("n").alias("occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every `position` of `token_id`, with its `doc_id` and its `offset` within that document."""

        def find_occurrences(shard: _Shard) -> Iterator[list]:
            positions = shard.matrix.occurrences(token_id)
            doc_indices = np.searchsorted(shard.bounds, positions, "right") - 1
            yield [
                shard.start + positions,
                shard.doc_ids.take(doc_indices),
                positions - shard.bounds[doc_indices],
            ]

        return self._scan(
            self._files, find_occurrences, "position long, doc_id long, offset long"
        )

    def _scan(
        self,
        files: DataFrame,
        read_shard: Callable[[_Shard], Iterable[list]],
        schema: str,
    ) -> DataFrame:
        shard_starts = self._starts
        column_names = StructType.fromDDL(schema).names

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for record in (row for batch in batches for row in batch.to_struct_array()):
                matrix = WaveletMatrix(
                    record["planes"].as_py(), record["n_tokens"].as_py()
                )
                offsets = prefix_sums(record["lengths"].values.to_numpy())
                shard = _Shard(
                    shard_starts.value[record["shard"].as_py()],
                    record["doc_ids"].values,
                    offsets,
                    matrix,
                )
                for columns in read_shard(shard):
                    yield pa.record_batch(columns, column_names)

        return files.mapInArrow(read_partition, schema)
