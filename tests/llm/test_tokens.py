import json
import random
import zlib
from collections import Counter
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from formline.llm.fragment_cache import FragmentCache
from formline.llm.packing import find_optimal_cuts, pack_documents
from formline.llm.queries import packed_sequences, wavelet_token_files
from formline.llm.token_files import TokenFiles, write_token_files
from formline.llm.tokens import TextEncoder
from formline.llm.wavelet import WaveletMatrix
from tests.compare import assert_same_rows, sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    tokenizer_file,
    write_corpus,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,!-$<'aZé梦7Σ\u00a0\u2003\u3000\u0085\u0301\x1c",
    "'s",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
    "🙂",
]

# Rows are listed in the order they are packed and written.
ROWS = [
    *((seed * 7 - 40, prose(seed, seed * 9)) for seed in range(30)),
    *enumerate(EDGE_CASE_TEXTS, start=500),
    (600, prose(1, 30_000)),
    *[(2**62, "twice. Over")] * 2,
    (None, "no id"),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request):
    return TextEncoder(tokenizer_file(request.param), end_id=2)


@pytest.fixture(scope="module")
def plain_ids(encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        encoder.end_id,
    ]


def encode_texts(encoder, texts):
    return [
        np.frombuffer(ids, encoder.dtype).tolist()
        for ids in encoder.encode(pa.array(texts))[0].to_pylist()
    ]


def test_splitting_and_caching_preserve_reference_token_ids(
    encoder, plain_ids, monkeypatch
):
    monkeypatch.setattr(encoder, "cache", FragmentCache(capacity=500))
    rng = random.Random(0)
    assert encoder.can_cut
    for batch_size in (1, 1, 1, 3000, 3000):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(14)))
            for _ in range(batch_size)
        ]
        assert encode_texts(encoder, texts) == list(map(plain_ids, texts))
    codepoint_texts = [
        f"{chr(code)}a b{chr(code)}{chr(code + 1)}" for code in range(0x500)
    ]
    assert encode_texts(encoder, codepoint_texts) == list(
        map(plain_ids, codepoint_texts)
    )


def test_unrecognized_tokenizer_encodes_texts_without_splitting(encoder, tmp_path):
    path = tmp_path / "other.json"
    path.write_text(
        json.dumps(
            json.loads(encoder.definition)
            | {"normalizer": {"type": "Prepend", "prepend": "x"}}
        )
    )
    expected = (
        Tokenizer.from_file(str(path))
        .encode("one two. three", add_special_tokens=False)
        .ids
    )
    assert encode_texts(TextEncoder(str(path), end_id=70_000), ["one two. three"]) == [
        [*expected, 70_000]
    ]


def test_sentences_break_at_terminal_punctuation_and_newlines_but_not_decimal_points(
    encoder, plain_ids
):
    breaks = encoder.encode(pa.array(["Go.", "It is 3.5 m. Really? yes\nno", " a"]))[
        1
    ].to_pylist()
    prefixes = ["It is 3.5 m.", "It is 3.5 m. Really?", "It is 3.5 m. Really? yes"]
    assert breaks == [[], [len(plain_ids(prefix)) - 1 for prefix in prefixes], []]


@pytest.mark.parametrize("normalizer", [{}, {"normalizer": {"type": "NFKC"}}])
def test_detects_sentence_breaks_across_scripts_line_endings_and_tokenizers(
    encoder, tmp_path, normalizer
):
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(json.loads(encoder.definition) | normalizer))
    tokenizer = Tokenizer.from_file(str(path))
    text_encoder = TextEncoder(str(path), end_id=2)
    texts = [
        ["One line", "\r\nanother.", " End"],
        ["Первая строка", "\nвторая"],
        ["春天来了。", "花开了！", "好"],
    ] * 2
    prefixes = [
        ["".join(parts[:count]) for count in range(1, len(parts))] for parts in texts
    ]
    expected = [
        [len(tokenizer.encode(prefix, add_special_tokens=False)) for prefix in group]
        for group in prefixes
    ]
    assert (
        text_encoder.can_cut != bool(normalizer)
        and text_encoder.encode(pa.array(map("".join, texts)))[1].to_pylist()
        == expected
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=9)
)
def test_optimal_cuts_match_brute_force_minimum_cost(steps):
    offsets = np.cumsum([0, *(gap for gap, _ in steps)])
    penalties = np.array([0, *(penalty for _, penalty in steps)])
    penalty_at = dict(zip(offsets, penalties))

    def cost(cuts):
        return sum(
            10 - (b - a) + penalty_at[b] if b - a <= 10 else np.inf
            for a, b in pairwise(cuts)
        )

    choices = (
        [0, *inner, offsets[-1]]
        for count in range(len(steps))
        for inner in combinations(offsets[1:-1], count)
    )
    best_cuts = find_optimal_cuts(offsets, penalties, 10)
    assert (best_cuts[0], best_cuts[-1], cost(best_cuts)) == (
        0,
        offsets[-1],
        min(map(cost, choices)),
    )


def test_packing_preserves_all_tokens_in_order_with_low_padding(
    cluttered, encoder, plain_ids
):
    packed = pack_documents(
        cluttered(ROWS[::-1], "ids", "offset"), encoder, 1024, shard_bytes=12_000
    )
    chunks = sorted(
        packed.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )
    rebuilt, seq_lens = [], {}
    for chunk in chunks:
        if chunk.start == 0:
            rebuilt.append((chunk.doc_id, chunk.doc_tokens, []))
        assert (chunk.start, chunk.offset) == (
            len(rebuilt[-1][2]),
            seq_lens.get(chunk.sequence_id, 0),
        )
        rebuilt[-1][2].extend(np.frombuffer(chunk.ids, "<u4").tolist())
        seq_lens[chunk.sequence_id] = chunk.offset + chunk.length
    assert rebuilt == [
        (doc_id, len(ids := plain_ids(text)), ids) for doc_id, text in ROWS
    ]
    assert max(seq_lens.values()) <= 1024 and sum(
        seq_lens.values()
    ) > 0.95 * 1024 * len(seq_lens)
    assert len({sequence_id >> 32 for sequence_id in seq_lens}) > 2


def test_packing_splits_at_sentence_boundaries_regardless_of_partitioning(
    spark, encoder
):
    texts = [prose(seed, 400) for seed in range(12)]
    packed = [
        pack_documents(
            documents(spark, enumerate(texts), n), encoder, 512, shard_bytes=9_000
        )
        for n in (1, 4)
    ]
    chunks = sorted_rows(packed[0])
    breaks = encoder.encode(pa.array(texts))[1].to_pylist()
    assert chunks == sorted_rows(packed[1]) and len(chunks) > len(texts)
    assert all(start in (0, *breaks[doc_id]) for doc_id, start, *_ in chunks)


@pytest.mark.parametrize(
    "size, alphabet", [(0, 1), (1, 1), (512, 2), (1025, 7), (40_000, 3), (3000, 70_000)]
)
def test_wavelet_matrix_queries_match_source_array(size, alphabet):
    ids = np.random.default_rng(size).integers(alphabet, size=size, dtype=np.uint32)
    matrix = WaveletMatrix.build(ids)
    query_ids = [*ids[:5].tolist(), 0, alphabet, 2**40, -1]
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(size)).tolist()
        == ids.tolist()
    )
    range_ids = ids[size // 3 : size // 2].tolist()
    assert matrix.count(np.array(query_ids), size // 3, size // 2).tolist() == list(
        map(range_ids.count, query_ids)
    )
    for token_id in query_ids:
        assert (
            matrix.occurrences(token_id).tolist()
            == np.flatnonzero(ids == token_id).tolist()
        )


def test_token_files_round_trip_and_support_search(
    spark, cluttered, encoder, plain_ids, tmp_path
):
    path = str(tmp_path / "tokens")
    files = write_token_files(
        cluttered(ROWS[::-1], "ids"), path, encoder, shard_bytes=12_000
    )
    expected, corpus, query_id = [], [], plain_ids(".")[0]
    matches = []
    for doc_id, text in ROWS:
        ids = plain_ids(text)
        expected.append((doc_id, len(corpus), len(ids), np.array(ids, "<u4").tobytes()))
        matches += [
            (len(corpus) + offset, doc_id, offset)
            for offset, token in enumerate(ids)
            if token == query_id
        ]
        corpus += ids
    assert_same_rows(files.documents(), expected)
    assert_same_rows(files.occurrences(query_id), matches)
    assert_same_rows(
        files.counts([query_id, 99_999]), [(query_id, len(matches)), (99_999, 0)]
    )
    valid_positions = [0, 5_000, len(corpus) - 1]
    assert_same_rows(
        files.tokens_at([-1, *valid_positions, len(corpus)]),
        [(pos, corpus[pos]) for pos in valid_positions],
    )

    shard_files = [str(file) for file in Path(path).glob("*.parquet")]
    assert len(shard_files) == spark.read.parquet(path).count() > 2
    with pytest.raises(ValueError, match="lacks a shard"):
        [TokenFiles(spark, file) for file in shard_files[:2]]


def test_texts_sharing_a_doc_id_are_kept_in_deterministic_order(
    spark, encoder, plain_ids, tmp_path
):
    rows = [(1, "one text"), (1, "and another")]
    sorted_ids = sorted(
        (plain_ids(text) for _, text in rows),
        key=lambda ids: np.array(ids, encoder.dtype).tobytes(),
    )
    expected = list(
        zip(
            (0, len(sorted_ids[0])),
            (np.array(ids, "<u4").tobytes() for ids in sorted_ids),
        )
    )
    assert_same_rows(
        pack_documents(documents(spark, rows), encoder).select("offset", "ids"),
        expected,
    )
    files = write_token_files(
        documents(spark, rows[::-1]), str(tmp_path / "tokens"), encoder
    )
    assert_same_rows(files.documents().select("start", "ids"), expected)


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def reference_token_ids(tokenizer_name, end_id, rows):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for doc_id, text in rows
    }


def test_packing_report_fills_4096_token_sequences_with_contiguous_checksummed_chunks(
    spark, tmp_path
):
    ids = reference_token_ids("word_bpe_49k.json", 2, ROWS[:-3])
    doc_offsets = Counter()
    seq_lens = Counter()
    report = packed_sequences(spark, write_corpus(tmp_path, documents=ROWS[:-3])).sort(
        "sequence_id", "offset"
    )
    for (
        doc_id,
        start,
        length,
        ids_crc32,
        doc_tokens,
        sequence_id,
        offset,
    ) in report.collect():
        assert (start, offset, doc_tokens) == (
            doc_offsets[doc_id],
            seq_lens[sequence_id],
            len(ids[doc_id]),
        )
        assert ids_crc32 == checksum(ids[doc_id][start : start + length])
        doc_offsets[doc_id] += length
        seq_lens[sequence_id] += length
    assert (
        doc_offsets == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
        and 4_080 < max(seq_lens.values()) <= 4_096
    )


def test_token_report_has_document_offsets_and_checksums_with_end_id_0(spark, tmp_path):
    ids = reference_token_ids("byte_bpe_50k.json", 0, ROWS[:-3])
    starts = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (doc_id, start, len(tokens), checksum(tokens))
        for (doc_id, tokens), start in zip(ids.items(), starts)
    ]
    assert_same_rows(
        wavelet_token_files(spark, write_corpus(tmp_path, documents=ROWS[-4::-1])),
        expected,
    )
