"""Test that results can be recomputed from shared storage alone, as required after executor loss."""

import pytest

import corpus_pipeline
from formline.llm import queries
from formline.sources.folders import Location
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_toxic_text,
    prose,
    write_corpus,
)
from tests.llm.test_corpus_queries import QUERIES


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    texts = [
        generate_toxic_text(seed) if seed % 4 == 0 else prose(seed)
        for seed in range(40)
    ]
    texts += [
        prose(1),
        apply_random_edits(prose(2), 1, 0),
        f"{prose(50)} {prose(-1000, 30)}",
        *EDGE_CASE_TEXTS,
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, "en", None, len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
        labels=[(doc_id, int(doc_id % 4 == 0)) for doc_id in range(40)],
        benchmark=[(0, prose(-1000, 30))],
        # These URLs are synthetic test data.
        pages=list(
            enumerate(["http://casino.example/", "http://a.example.net/en/", None])
        ),
    )


@pytest.mark.parametrize("query", QUERIES)
def test_losing_all_shuffle_output_leaves_the_result_unchanged(spark, folder, query):
    result = query(spark, folder)
    before = sorted(map(repr, result.collect()))
    spark.sparkContext._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        spark.conf.get("spark.executor.id")
    )
    assert before and sorted(map(repr, result.collect())) == before


def test_pipeline_deletes_only_intermediate_tables(spark, folder, monkeypatch):
    input_files = []

    def record_input(spark, docs, folder):
        input_files.append(docs.inputFiles()[0])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("same", record_input)] * 3)
    result = corpus_pipeline.run(spark, folder)
    assert [Location(spark, file).exists() for file in input_files] == [
        True,
        False,
        False,
    ]
    assert result.count() == queries.read_table(spark, folder, "documents").count()
