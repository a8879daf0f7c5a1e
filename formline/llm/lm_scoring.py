"""Document scoring with a subword lattice model and an add-one smoothed word model as a baseline.

Texts are lowercased (ASCII only) and split on ASCII whitespace; the tokens are the words followed by one end token.
Under the lattice model, a text's probability is the product of its words' marginals and the end token's probability.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import batched
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.llm.arrays import (
    to_list_array,
    iter_text_chunks,
    to_contiguous_array,
    prefix_sums,
    split_words,
)
from formline.llm.frames import broadcast_with_code, with_text_metrics
from formline.llm.lattice import Lattice
from formline.operators.joins import join_on
from formline.workspace import stage

# Represents the end token in the word counts. Words are never empty, so it cannot collide with one.
END_TOKEN = ""

_LATTICE_BYTES = 2**16
_CHUNKS_PER_SUM = 12
_METRICS_SCHEMA = "n_tokens long, n_known long, log_counts double, score double, rare array<struct<word: string, uses: long>>"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model holding the training token counts (columns `word` and `n`) and the subword piece weights."""

    counts: DataFrame
    frequent: pa.Table
    tokens: int
    distinct_tokens: int
    texts: int
    lattice: Lattice
    log_weights: np.ndarray
    log_end: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score` for each row.

        Both scores are log10 probabilities of the whole text: `base_score` from the word model and `score` from the
        lattice. Null and empty texts consist of only the end token. Each input row yields one output row, regardless
        of its id. Other columns are dropped. Time and memory are linear in text length, even for a single long word.

        Counts for frequent words are broadcast, and only rare words are looked up with a join. This avoids
        shuffling the texts and keeps hot keys out of the join.
        """
        words = to_contiguous_array(self.frequent["word"])
        lookup = (
            words,
            self.frequent["n"].to_numpy(),
            _log_probabilities(self.lattice, words, self.log_weights),
        )
        scorer = _Scorer(
            *lookup, self.texts, self.lattice, self.log_weights, self.log_end
        )
        scorer_bc = broadcast_with_code(docs.sparkSession, scorer)
        metrics = with_text_metrics(
            docs.select("doc_id", "text"),
            lambda texts: scorer_bc.value(texts),
            _METRICS_SCHEMA,
        )
        staged_metrics = stage(
            metrics.drop("text").withColumn("row", F.monotonically_increasing_id())
        )

        grouped = join_on(
            staged_metrics.select("row", F.inline("rare")), self.counts, ["word"]
        ).groupBy("row")
        rare_totals = grouped.agg(
            F.sum("uses").alias("known"),
            F.sum(F.col("uses") * F.log10(F.col("n") + 1)).alias("logs"),
        )
        denominator = log10(self.tokens + self.distinct_tokens + 1)
        return staged_metrics.join(rare_totals, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
            (
                F.col("log_counts")
                + F.coalesce("logs", F.lit(0))
                - F.col("n_tokens") * denominator
            ).alias("base_score"),
            "score",
        )


def fit_language_model(
    docs: DataFrame,
    vocabulary: Mapping[bytes, float],
    em_steps: int = 1,
    broadcast_bytes: int = 2**23,
) -> LanguageModel:
    """Count the tokens in `docs` and re-estimate the probabilities of an existing `vocabulary` with EM.

    The set of pieces is fixed. Each of the `em_steps` computes expected piece counts over all segmentations of the
    training words under the current probabilities, then adds the vocabulary's prior, which averages one pseudocount
    per piece. With no steps or no training texts, the vocabulary's scores are used unchanged.
    Duplicate rows are each counted. The most frequent words that fit in `broadcast_bytes` are collected to the driver.
    """
    partial_counts = docs.select("text").mapInArrow(_count_words, "word string, n long")
    counts = stage(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))

    # Bucket words by the bit length of their count, so at most 63 rows are collected.
    bit_length = F.length(F.bin("n"))
    is_word = F.col("word") != END_TOKEN
    aggregates = (
        F.sum("n"),
        F.count("*"),
        F.sum(F.when(is_word, 0).otherwise(F.col("n"))),
    )
    histogram = (
        counts.groupBy(bit_length)
        .agg(F.sum(F.octet_length("word") + 20), *aggregates)
        .collect()
    )
    histogram = np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 5)
    n_tokens, n_distinct_tokens, n_texts = histogram[:, 2:].sum(axis=0).tolist()
    min_bit_length = int(
        histogram[histogram[:, 1].cumsum() <= broadcast_bytes, 0].min(initial=64)
    )
    frequent_words = counts.filter(is_word & (bit_length >= min_bit_length)).toArrow()

    lattice = Lattice(vocabulary)
    piece_counts = prior_counts = lattice.prior * len(lattice.pieces)
    for _ in range(em_steps):
        weights = np.log(piece_counts / piece_counts.sum())
        piece_counts = prior_counts + _expected_counts(
            counts.filter(is_word), lattice, weights
        )
    total_pieces = max(piece_counts.sum() - prior_counts.sum(), n_tokens - n_texts)
    end_prob = (n_texts + 1) / (n_texts + total_pieces + 2)
    log_weights = np.log(piece_counts / piece_counts.sum() * (1 - end_prob))
    return LanguageModel(
        counts,
        frequent_words,
        n_tokens,
        n_distinct_tokens,
        n_texts,
        lattice,
        log_weights,
        log(end_prob),
    )


@dataclass(frozen=True)
class _Scorer:
    words: pa.Array
    counts: np.ndarray
    log_probabilities: np.ndarray
    end_count: int
    lattice: Lattice
    log_weights: np.ndarray
    log_end: float

    def __call__(self, texts: pa.Array) -> list:
        words = split_words(pc.ascii_lower(texts))
        indices = pc.index_in(words.vocabulary, self.words).fill_null(-1).to_numpy()
        is_rare = indices < 0
        counts = np.append(self.counts, 0)[indices]
        scores = np.append(self.log_probabilities, 0)[indices]
        scores[is_rare] = _log_probabilities(
            self.lattice, words.vocabulary.filter(is_rare), self.log_weights
        )

        pairs, pair_counts = np.unique(
            (words.owners << 32 | words.codes)[is_rare[words.codes]], return_counts=True
        )
        rare_words = pa.StructArray.from_arrays(
            [words.vocabulary.take(pairs & 0xFFFFFFFF), pair_counts], ["word", "uses"]
        )
        return [
            words.lengths + 1,
            words.total(~is_rare[words.codes]) + (self.end_count > 0),
            words.total(np.log10(counts + 1)[words.codes]) + log10(self.end_count + 1),
            (words.total(scores[words.codes]) + self.log_end) / log(10),
            to_list_array(
                rare_words, prefix_sums(np.bincount(pairs >> 32, minlength=len(texts)))
            ),
        ]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_chunk(texts: pa.Array) -> pa.Table:
        words = split_words(pc.ascii_lower(texts))
        end_counts = pa.table({"word": [END_TOKEN], "n": [len(texts)]})
        return pa.concat_tables(
            [
                end_counts,
                pa.table({"word": words.vocabulary, "n": np.bincount(words.codes)}),
            ]
        )

    for tables in batched(
        (
            count_chunk(texts)
            for batch in batches
            for texts in iter_text_chunks(batch["text"])
        ),
        _CHUNKS_PER_SUM,
    ):
        totals = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("n", "sum")])
        )
        yield from totals.select(["word", "n_sum"]).rename_columns(
            ["word", "n"]
        ).to_batches(2**16)


def _log_probabilities(
    lattice: Lattice, words: pa.Array, log_weights: np.ndarray
) -> np.ndarray:
    return np.concatenate(
        [
            lattice.log_probabilities(chunk, log_weights)
            for chunk in iter_text_chunks(words, _LATTICE_BYTES)
        ]
    )


def _expected_counts(
    counts: DataFrame, lattice: Lattice, log_weights: np.ndarray
) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(log_weights))
        for batch in batches:
            word_counts = batch["n"].to_numpy()
            for words in iter_text_chunks(batch["word"], _LATTICE_BYTES):
                totals += lattice.expected_counts(
                    words, word_counts[: len(words)], log_weights
                )
                word_counts = word_counts[len(words) :]
        yield pa.record_batch(
            [np.flatnonzero(totals), totals[totals != 0]], ["piece", "uses"]
        )

    partial_sums = counts.mapInArrow(compute_partial_sums, "piece long, uses double")
    sums = partial_sums.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        sums["piece"].to_numpy(), sums["uses"].to_numpy(), len(log_weights)
    )
