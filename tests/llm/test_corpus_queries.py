import pytest

import corpus_pipeline
from formline.llm import queries
from formline.workspace import stage
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_toxic_text,
    needs_tokenizers,
    prose,
    write_corpus,
)
from tests.llm.test_tokens import checksum, reference_token_ids

QUERIES = [
    queries.benchmark_contamination,
    queries.toxicity_scores,
    queries.repetition_quality,
    queries.passage_dedup,
    queries.line_dedup,
    queries.url_verdicts,
    queries.near_duplicates,
    queries.personal_data,
    pytest.param(queries.packed_sequences, marks=needs_tokenizers),
    pytest.param(queries.lattice_scores, marks=needs_tokenizers),
    pytest.param(queries.wavelet_token_files, marks=needs_tokenizers),
    pytest.param(corpus_pipeline.run, marks=needs_tokenizers),
]

SQL_BY_QUERY = {
    queries.passage_dedup: queries.PASSAGE_DEDUP_SQL,
    queries.line_dedup: queries.LINE_DEDUP_SQL,
    queries.url_verdicts: queries.URL_VERDICTS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_folder, query):
    assert_matches_sql(query(spark, sample_folder), SQL_BY_QUERY[query], sample_folder)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@needs_tokenizers
def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    benchmark_text = prose(-1000, 30)
    footer = "\nabout us\ncontact\nterms"
    single_line = prose(900, 300).replace("\n", " ")
    texts = {
        seed: generate_toxic_text(seed) if seed % 4 == 0 else prose(seed)
        for seed in range(300)
    }
    texts |= {
        300: prose(300) + footer,
        301: prose(301) + footer,
        302: prose(300) + footer,
    }
    texts |= {
        303: single_line,
        304: apply_random_edits(single_line, 3, 0),
        305: f"{prose(305)} {benchmark_text}",
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, start=400))
    folder = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, None, None, text and len(text) or None)
            for doc_id, text in texts.items()
        ],
        labels=[(doc_id, int(doc_id % 4 == 0)) for doc_id in range(280)],
        benchmark=[(0, benchmark_text)],
    )
    docs_df, expected_ids = queries.read_table(spark, folder, "documents"), set(texts)
    docs_df = docs_df.union(docs_df.filter("doc_id = 1")).selectExpr(
        "*", "'own' AS score", "'own' AS row", "'own' AS distance"
    )
    dropped_ids_by_stage = [set(range(0, 300, 4)), {302}, {304, 401, 402}, {305}, set()]
    input_dtypes = docs_df.dtypes
    for (stage_name, transform), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage, strict=True
    ):
        assert docs_df.dtypes == input_dtypes
        docs_df, expected_ids = (
            stage(transform(spark, docs_df, folder)),
            expected_ids - dropped_ids,
        )
        rows = {row.doc_id: row for row in docs_df.collect()}
        assert set(rows) == expected_ids, stage_name
        if stage_name == "line_dedup":
            assert (rows[300].text, rows[301].text, rows[301].n_chars) == (
                texts[300],
                prose(301),
                len(prose(301)),
            )


@needs_tokenizers
def test_stages_accept_minimal_schema_and_preserve_long_texts_and_null_ids(
    spark, tmp_path
):
    rows = [
        (1, prose(1, 60_000)),
        (None, prose(2)),
        (None, prose(3)),
        (4, None),
        (5, prose(5)),
    ]
    # The stored corpus reuses these IDs for different texts, which must not be treated as earlier versions.
    folder = write_corpus(
        tmp_path, documents=[(1, prose(9, 70_000)), (5, prose(9, 70_000))]
    )
    docs_df = documents(spark, rows)
    for _, transform in corpus_pipeline.STAGES[:-1]:
        assert_same_rows(docs_df := stage(transform(spark, docs_df, folder)), rows)
    packed_df = corpus_pipeline.pack(spark, docs_df, folder)
    assert_same_rows(
        packed_df.filter("start = 0").select("doc_id"),
        [(doc_id,) for doc_id, _ in rows],
    )


def test_pipeline_packs_remaining_docs_and_drops_copy_mostly_removed_by_line_dedup(
    spark, tmp_path
):
    lines = [prose(seed, 12).replace("\n", " ") for seed in range(100, 130)]
    footer = "\nabout us\ncontact\nterms"
    edited_lines = [
        apply_random_edits(line, 1, 0) if i % 10 == 5 else line
        for i, line in enumerate(lines)
    ]
    texts = [
        "\n".join(lines) + footer,
        "\n".join(edited_lines),
        prose(2) + footer,
        f"{prose(3)} Who wrote Hamlet?",
        None,
    ]
    token_ids = reference_token_ids(
        "word_bpe_49k.json", 2, [(0, texts[0]), (2, prose(2)), (4, None)]
    )
    folder = write_corpus(
        tmp_path, documents=list(enumerate(texts)), benchmark=[(0, "Who wrote Hamlet?")]
    )
    offsets = [0, len(token_ids[0]), len(token_ids[0]) + len(token_ids[2])]
    expected = [
        (doc_id, offset, checksum(tokens))
        for (doc_id, tokens), offset in zip(token_ids.items(), offsets)
    ]
    assert_same_rows(
        corpus_pipeline.run(spark, folder).select("doc_id", "offset", "ids_crc32"),
        expected,
    )
