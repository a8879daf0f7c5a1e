"""Toxicity filtering with a CNN classifier and per-language thresholds."""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formline.llm.frames import (
    DOCUMENT_KEY,
    wrap_with_document_key,
    release_memory,
    broadcast_with_code,
    unwrap_rows,
    with_text_metrics,
    wrap_rows,
)
from formline.llm.text_cnn import CnnSettings, TextCnn
from formline.operators.joins import join_on
from formline.workspace import stage

# Candidate thresholds are multiples of 1 / _THRESHOLD_STEPS.
_THRESHOLD_STEPS = 100

# One fold of the labelled texts is always held out for calibration, even if there are few labels.
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class SampleBounds:
    """Training sample limits: maximum rows per class and maximum total text size."""

    toxic_rows: int = 2_000
    clean_rows: int = 6_000
    text_bytes: int = 2**25


@dataclass(frozen=True)
class ToxicityFilter:
    """A fitted network, a `lang` to `threshold` lookup table, and a default threshold for other languages.

    Also stores the calibration `corpus` and its `scores` to avoid scoring the same texts twice.
    """

    network: Broadcast
    thresholds: DataFrame
    default_threshold: float
    corpus: DataFrame
    scores: DataFrame

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add `score` (0 to 1), the `threshold` for the row's `lang`, and `rejected` (`score >= threshold`).

        The score depends only on the full text, so duplicate rows get the same result. Null text is scored as
        empty, a null language is treated as its own language, and empty input returns an empty DataFrame.
        """
        return self._with_verdicts(score_texts(docs, self.network))

    def verdicts(self) -> DataFrame:
        """Return `doc_id`, `text_hash`, `lang` and the columns added by `judge` for each corpus row."""
        return self._with_verdicts(self.scores)

    def kept(self) -> DataFrame:
        """Return the corpus rows that are not rejected."""
        join_keys = [*DOCUMENT_KEY, "lang"]
        rejected = stage(self.verdicts().filter("rejected").select(*join_keys))
        return unwrap_rows(
            join_on(
                wrap_with_document_key(self.corpus).select("*", "row.lang"),
                rejected,
                join_keys,
                "anti",
            )
        )

    def _with_verdicts(self, scored: DataFrame) -> DataFrame:
        threshold = F.coalesce("threshold", F.lit(self.default_threshold))
        with_thresholds = join_on(
            wrap_rows(scored, "lang"), self.thresholds, ["lang"], "left"
        )
        return unwrap_rows(
            with_thresholds,
            threshold=threshold,
            rejected=F.col("row.score") >= threshold,
        )


def fit_toxicity_filter(
    docs: DataFrame,
    labels: DataFrame,
    bounds: SampleBounds = SampleBounds(),
    settings: CnnSettings = CnnSettings(),
    default_threshold: float = 0.5,
    corpus: DataFrame | None = None,
) -> ToxicityFilter:
    """Fit the network on a sample of the labelled `docs` within `bounds`, then score `corpus` (default: `docs`).

    Thresholds are calibrated on all labelled corpus texts not used for training; one text in five is always held out.
    `labels` has `doc_id` and `toxic` (0 or 1). Null ids and labels are ignored, and conflicting labels for an id or
    text resolve to the maximum. Sampling is by text hash, so the sample is deterministic and deduplicated.
    Unless both classes have examples, every text gets the same score, based on the available labels.
    """
    corpus = docs if corpus is None else corpus
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
    )
    texts = wrap_with_document_key(docs).select(*DOCUMENT_KEY, "row.text")
    sizes = texts.select(
        *DOCUMENT_KEY, F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes")
    )
    labelled = stage(
        sizes.join(doc_labels, "doc_id")
        .groupBy("text_hash", "bytes")
        .agg(F.max("toxic").alias("toxic"))
    )
    in_toxic_sample, in_clean_sample = (
        _is_sampled(labelled, toxic, bounds) for toxic in (True, False)
    )
    sample = (
        texts.filter(in_toxic_sample | in_clean_sample)
        .select("text_hash", "text", in_toxic_sample.alias("toxic"))
        .distinct()
    )
    network = broadcast_with_code(docs.sparkSession, _fit(sample, settings))
    release_memory()

    scores = stage(
        score_texts(
            wrap_with_document_key(corpus).select(
                *DOCUMENT_KEY, "row.lang", "row.text"
            ),
            network,
        ).drop("text")
    )
    held_out = join_on(
        scores, labelled.filter(~(in_toxic_sample | in_clean_sample)), ["text_hash"]
    )
    # Staging gives Spark the table size, so it can broadcast a small table or otherwise split skewed language keys.
    thresholds = stage(calibrate(held_out, default_threshold))
    return ToxicityFilter(network, thresholds, default_threshold, corpus, scores)


def score_texts(docs: DataFrame, network: Broadcast) -> DataFrame:
    """Add a `score` column with the network's predicted probability for each text."""
    return with_text_metrics(
        docs, lambda texts: [network.value.probabilities(texts)], "score double"
    )


def calibrate(
    scored: DataFrame, default: float = 0.5, min_examples: int = 10
) -> DataFrame:
    """Find the score `threshold` that maximizes F1 for `toxic` in each `lang` with at least `min_examples` per class.

    Ties go to the threshold closest to `default`. Scores are first aggregated into a histogram per language.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    ).alias("step")
    histogram = scored.groupBy("lang", score_bin).agg(
        F.count_if("toxic").alias("toxic"), F.count("*").alias("rows")
    )
    candidates = histogram.select(
        "*", F.explode(F.sequence(F.lit(0), F.col("step"))).alias("cut")
    )
    counts_above = candidates.groupBy("lang", "cut").agg(
        F.sum("toxic").alias("caught"), F.sum("rows").alias("rejected")
    )

    lang_window = Window.partitionBy("lang")
    counts_above = counts_above.withColumns(
        {
            "toxic": F.max("caught").over(lang_window),
            "rows": F.max("rejected").over(lang_window),
        }
    )
    eligible = counts_above.filter(
        (F.least("toxic", F.col("rows") - F.col("toxic")) >= min_examples)
        & (F.col("cut") > 0)
    )
    threshold = F.col("cut") / _THRESHOLD_STEPS
    ranking_key = F.struct(
        F.col("caught") / (F.col("toxic") + F.col("rejected")),
        -F.abs(threshold - default),
        threshold,
    )
    return eligible.groupBy("lang").agg(
        F.max_by(threshold, ranking_key).alias("threshold")
    )


def _fit(sample: DataFrame, settings: CnnSettings) -> TextCnn:
    rows = sample.orderBy("text_hash").toArrow()
    return TextCnn(settings).fit(
        rows["text"], rows["toxic"].to_numpy().astype(np.int64)
    )


def _is_sampled(labelled: DataFrame, toxic: bool, bounds: SampleBounds) -> Column:
    """Build a predicate for one class's sample. Whole texts are selected by size, without shuffling or collecting text."""
    max_rows = bounds.toxic_rows if toxic else bounds.clean_rows
    eligible = labelled.filter(
        (F.col("toxic") == toxic) & (F.col("text_hash") % _CALIBRATION_FOLDS != 0)
    )
    hashes = []
    remaining_bytes = (
        bounds.text_bytes * max_rows / (bounds.toxic_rows + bounds.clean_rows)
    )
    for text_hash, size, _ in eligible.orderBy("text_hash").take(max_rows):
        if size <= remaining_bytes:
            hashes.append(f"{text_hash}L")
            remaining_bytes -= size
    return F.expr(f"text_hash IN ({', '.join(hashes)})" if hashes else "false")
