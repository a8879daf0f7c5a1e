import pytest

from formline.operators import sieve
from formline.operators.sieve import hash_columns, split_by_bloom_filter
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "words, most_suspects", [(sieve.MAX_WORDS, 100), (8, 300), (1, 1000)]
)
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, words, most_suspects
):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    df = spark.range(1000).selectExpr("id", "nullif(id, 0) AS key")
    unmatched_df, candidates_df = split_by_bloom_filter(
        df, ["key"], df.filter("id % 10 = 0").select(hash_columns(["key"]))
    )
    assert_same_rows(unmatched_df.union(candidates_df), df)
    assert (
        unmatched_df.filter("id % 10 = 0").isEmpty()
        and candidates_df.count() <= most_suspects
    )
