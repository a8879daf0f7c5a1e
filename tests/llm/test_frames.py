"""Tests for the batching of text sent to Python workers."""

import numpy as np
from pyspark.sql import functions as F

from formline.llm.frames import TEXT_BATCH_CONF, with_text_metrics
from formline.llm.substring_dedup import remove_repeated_passages
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, prose


def test_long_texts_use_small_batches_and_preserve_row_alignment(spark):
    docs_df = spark.range(300, numPartitions=1).selectExpr(
        "id", "repeat('a', 50000 + int(id)) AS text"
    )
    metrics_df = with_text_metrics(
        docs_df,
        lambda texts: [np.array([len(text) for text in texts.to_pylist()])],
        "n long",
    )
    assert_same_rows(
        metrics_df.select("id", "n"),
        [(row_id, 50_000 + row_id) for row_id in range(300)],
    )

    batch_sizes_df = docs_df.mapInPandas(
        lambda batches: (batch[["id"]].count().to_frame("id") for batch in batches),
        "id long",
    )
    assert batch_sizes_df.agg(F.max("id")).first()[0] <= 41


def test_splitting_group_across_batches_does_not_change_result(spark, settings):
    docs_df = documents(
        spark,
        [
            (doc_id, f"{prose(doc_id, 30)} {prose(doc_id % 3, 60)}")
            for doc_id in range(40)
        ],
    )
    expected = remove_repeated_passages(docs_df, block_bytes=8_000).toArrow()
    with settings(dict.fromkeys(TEXT_BATCH_CONF, "500")):
        assert_same_rows(remove_repeated_passages(docs_df, block_bytes=8_000), expected)
