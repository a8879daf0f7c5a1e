import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from formline.llm import toxicity
from formline.llm.arrays import split_words
from formline.llm.queries import read_table, toxicity_scores
from formline.llm.text_cnn import CnnSettings, TextCnn
from formline.llm.toxicity import SampleBounds, calibrate, fit_toxicity_filter
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    INSULTS,
    EDGE_CASE_TEXTS,
    documents,
    generate_toxic_text,
    prose,
    write_corpus,
)


@pytest.fixture(scope="module")
def fitted(spark):
    texts = [
        generate_toxic_text(seed) if seed % 4 == 0 else prose(seed)
        for seed in range(400)
    ]
    docs = documents(spark, enumerate([*texts, *EDGE_CASE_TEXTS])).withColumn(
        "lang", F.lit("en")
    )
    label_rows = [
        (doc_id, int(doc_id % 4 == 0 and doc_id < 400)) for doc_id in range(410)
    ]
    labels = spark.createDataFrame(
        [*label_rows, (None, 1), (1, None), (0, 0)], "doc_id long, toxic int"
    )
    return fit_toxicity_filter(
        docs, labels, SampleBounds(80, 250), CnnSettings(steps=200)
    )


def test_gradients_match_finite_differences():
    network = TextCnn(CnnSettings(buckets=50, dimensions=3, filters_per_width=2))
    rng = np.random.default_rng(0)
    network.embeddings = rng.normal(size=network.embeddings.shape)
    dense_params = ["filters", "biases", "readout", "intercept"]
    for name in dense_params:
        setattr(network, name, getattr(network, name).astype(np.float64))
    network.biases += 0.1
    batch = [rng.integers(50, size=(n_words, 4)) for n_words in (6, 0, 9)]
    labels = np.array([1, 0, 0])
    loss, gradients, buckets, sparse_gradients = network.gradients(batch, labels)
    embedding_gradient = np.zeros_like(network.embeddings)
    np.add.at(embedding_gradient, buckets, sparse_gradients[:, None])

    for name, gradient in zip(
        [*dense_params, "embeddings"], [*gradients, embedding_gradient]
    ):
        delta = (
            1e-7
            * rng.normal(size=gradient.shape)
            * (network.taps if name == "filters" else 1)
        )
        getattr(network, name)[...] += delta
        assert network.gradients(batch, labels)[0] - loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
        getattr(network, name)[...] -= delta


def test_unseen_insults_are_rejected_even_at_the_end_of_a_very_long_text(spark, fitted):
    toxic = [generate_toxic_text(seed) for seed in range(1000, 1030)]
    toxic += [f"{prose(5, 100_000)} {INSULTS[0]}, {INSULTS[1].upper()}!"]
    clean = [*(prose(seed) for seed in range(2000, 2060)), *EDGE_CASE_TEXTS]
    docs = documents(spark, enumerate([*toxic, *clean])).withColumn("lang", F.lit("en"))
    assert {
        row.doc_id for row in fitted.judge(docs).where("rejected").collect()
    } == set(range(len(toxic)))


def test_score_depends_only_on_text(cluttered, fitted):
    docs = cluttered(
        [
            (None, None),
            (1, ""),
            (2, generate_toxic_text(1)),
            (2, generate_toxic_text(1)),
        ],
        "score",
        "threshold",
    )
    rows = (
        fitted.judge(docs.withColumn("lang", F.lit(None).cast("string")))
        .sort("doc_id")
        .collect()
    )
    assert 0 < rows[0].score == pytest.approx(rows[1].score) and 1 > rows[
        2
    ].score == pytest.approx(rows[3].score)
    assert {row.threshold for row in rows} == {fitted.default_threshold}
    assert {row[name] for row in rows for name in COLLIDING_COLUMN_NAMES} == {"own"}


def test_calibrates_threshold_per_language(spark):
    scores = {"low": (0.055, 0.205), "high": (0.705, 1.0), None: (0.0, 0.9)}
    rows = [
        (lang, score, toxic)
        for lang, pair in scores.items()
        for score, toxic in zip(pair, (False, True))
    ] * 10
    scored = spark.createDataFrame(
        [*rows, ("rare", 0.1, True)], "lang string, score double, toxic boolean"
    )
    assert_same_rows(calibrate(scored), [("low", 0.2), ("high", 0.71), (None, 0.5)])


def test_auc_and_accuracy_are_high_on_held_out_sample_documents(spark, sample_folder):
    held_out = toxicity_scores(spark, sample_folder).where("held_out")
    rows = held_out.join(
        read_table(spark, sample_folder, "labels"), "doc_id"
    ).toPandas()
    toxic_scores, clean_scores = (
        rows.score[rows.toxic == label].to_numpy() for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.85
    assert (rows.predicted == rows.toxic).mean() > 0.9


def test_forward_pass_matches_reference_implementation():
    network = TextCnn(CnnSettings(buckets=50, dimensions=3, filters_per_width=2))
    rng = np.random.default_rng(0)
    for weights in (
        network.embeddings,
        network.biases,
        network.readout,
        network.intercept,
    ):
        weights[...] = rng.normal(size=weights.shape)

    def reference_probability(text):
        words = [
            network.embeddings[network._buckets(split_words(pa.array([w])))[0]].mean(
                axis=0
            )
            for w in text.split()
        ]
        padded = [np.zeros(3)] * 3 + words + [np.zeros(3)] * 3
        logit = network.intercept[0]
        for kernel, bias, weight, width in zip(
            network.filters, network.biases, network.readout, (1, 1, 2, 2, 3, 3)
        ):
            windows = (
                np.concatenate(padded[start : start + width])
                for start in range(len(words) + 3)
            )
            pooled = bias + max(kernel[: 3 * width] @ window for window in windows)
            logit += weight * (pooled if pooled > 0 else 0.05 * pooled)
        return 1 / (1 + np.exp(-logit))

    texts = ["", "one", "two words", "a longer text with a repeated word", ""]
    assert network.probabilities(pa.array(texts)) == pytest.approx(
        list(map(reference_probability, texts)), rel=1e-4
    )


@pytest.mark.parametrize(
    "change, learns", [({}, True), ({"steps": 0}, False), ({"widths": (1,)}, False)]
)
def test_learning_word_order_requires_training_and_multi_word_filters(change, learns):
    def make_text(seed):
        words = prose(seed, 20).split(" ")
        words.insert(
            random.Random(seed).randrange(len(words)),
            "you grubnik" if seed % 2 else "grubnik you",
        )
        return " ".join(words)

    network = TextCnn(CnnSettings(**change)).fit(
        pa.array(map(make_text, range(600))), np.arange(600) % 2
    )
    accuracy = (
        (network.probabilities(pa.array(map(make_text, range(1000, 1400)))) > 0.5)
        == np.arange(400) % 2
    ).mean()
    assert accuracy > 0.95 if learns else accuracy < 0.6


def test_calibrated_threshold_maximizes_f1(spark):
    rng = np.random.default_rng(0)
    toxic = rng.random(600) < 0.3
    scores_by_lang = {
        lang: rng.beta(2 + gap * toxic, 3) for lang, gap in (("de", 1), ("en", 6))
    }
    rows = [
        (lang, *row)
        for lang, scores in scores_by_lang.items()
        for row in zip(scores.tolist(), toxic.tolist())
    ]
    thresholds = dict(
        calibrate(
            spark.createDataFrame(rows, "lang string, score double, toxic boolean")
        ).collect()
    )

    def f1(rejected):
        return 2 * (rejected & toxic).sum() / (rejected.sum() + toxic.sum())

    for lang, scores in scores_by_lang.items():
        assert f1(scores >= thresholds[lang]) == max(
            f1(scores >= step / 100) for step in range(1, 100)
        )


def test_calibration_uses_exactly_the_labelled_texts_held_out_from_training(
    spark, monkeypatch
):
    captured, fit = {}, toxicity._fit
    monkeypatch.setattr(
        toxicity,
        "_fit",
        lambda rows, settings: fit(captured.setdefault("fit", rows), settings),
    )
    monkeypatch.setattr(
        toxicity,
        "calibrate",
        lambda rows, default: calibrate(captured.setdefault("rest", rows), default),
    )
    docs = documents(spark, ((seed, prose(seed, 9)) for seed in range(60))).withColumn(
        "lang", F.lit("en")
    )
    labels = spark.range(50).selectExpr("id AS doc_id", "id % 2 AS toxic")
    fit_toxicity_filter(docs, labels, settings=CnnSettings(steps=0))
    train, calibration = (
        {row.text_hash for row in df.collect()} for df in captured.values()
    )
    assert (
        train
        and calibration
        and len(train | calibration) == len(train) + len(calibration) == 50
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_gives_constant_score_regardless_of_held_out_labels(
    spark, tmp_path, label
):
    rows = [(seed, prose(seed, 9), "en") for seed in range(40)]
    labels = [
        (seed, label ^ (zlib.crc32(str(seed).encode()) % 4 == 2)) for seed in range(40)
    ]
    report = toxicity_scores(
        spark, write_corpus(tmp_path, documents=rows, labels=labels)
    ).collect()
    assert len({row.score for row in report}) == 1 and {
        row.predicted for row in report
    } == {label}
    assert {row.held_out for row in report} == {False, True}
