"""Tokenize a corpus into shards range-partitioned by document id."""

import codecs
import json
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import batched, chain, pairwise
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from formline.llm.arrays import (
    to_binary_array,
    to_list_array,
    iter_text_chunks,
    prefix_sums,
    get_bytes_and_offsets,
    run_starts,
)
from formline.llm.fragment_cache import FragmentCache
from formline.llm.frames import TEXT_BATCH_CONF, release_memory, broadcast_with_code
from formline.operators.ordering import add_preceding_sum
from formline.session import apply_default_settings

# Shard size grows to stay within this limit, which caps a lookup table with one number per shard at 32 MiB.
MAX_SHARDS = 2**22

_BY_BYTES, _BY_WORDS = "bytes", "words"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}

# (normalizer, pre-tokenizer) configs for byte-level tokenizers and for those that lowercase words and drop whitespace.
_KNOWN_PIPELINES = {
    _BY_BYTES: (None, _BYTE_LEVEL | {"use_regex": True}),
    _BY_WORDS: (
        {
            "type": "Sequence",
            "normalizers": [
                {"type": "NFC"},
                _COLLAPSE_WHITESPACE,
                {"type": "Lowercase"},
            ],
        },
        {
            "type": "Sequence",
            "pretokenizers": [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}],
        },
    ),
}

# Neither pre-tokenizer splits a run of these letters, and normalization leaves them unchanged.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+$"

# Byte-to-character mapping of a byte-level vocabulary: printable bytes map to themselves, the rest to 256 and up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)

_BYTES = np.arange(256)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in _BYTES])
_IS_PRINTABLE = (_BYTES > 0x20) & (_BYTES < 0x7F)
# In UTF-8, all non-ASCII whitespace starts with byte C2, E1, E2 or E3.
_STARTS_NON_WHITESPACE = _IS_PRINTABLE | (
    (_BYTES > 0xC2) & ~np.isin(_BYTES, [0xE1, 0xE2, 0xE3])
)
_IS_PUNCTUATION = np.isin(_BYTES, list(b'!"#$%&()*+,-./:;=?'))
_ENDS_SENTENCE = np.isin(_BYTES, list(b".!?"))
_ENDS_LINE = (_BYTES >= 0x0A) & (_BYTES <= 0x0D)

# Non-ASCII sentence terminators that need no trailing space: Chinese, Japanese, Indic, Arabic and Unicode separators.
_UNICODE_TERMINATORS = [char.encode() for char in "。！？।؟۔\u2028\u2029"]


class TextEncoder:
    """Encode texts with a `tokenizers` tokenizer file, appending an end-of-text id but no other special tokens.

    Token ids match the library's output. When the config guarantees that no token spans certain split points, texts
    are split there into roughly word-sized fragments. Frequent fragments are cached and encoded once per worker.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        self.definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self.end_id = end_id
        definition = json.loads(self.definition)
        vocabulary = Tokenizer.from_str(self.definition).get_vocab()
        self.dtype = np.dtype(
            "<u2" if max(end_id, *vocabulary.values()) < 2**16 else "<u4"
        )
        word_suffix = definition["model"].get("end_of_word_suffix") or ""
        self._token_bytes = np.bincount(
            [*vocabulary.values()],
            [len(t.removesuffix(word_suffix)) for t in vocabulary],
        )
        self._kind = _detect_tokenizer_kind(definition)
        covers_all_bytes = all(
            byte in vocabulary and byte + word_suffix in vocabulary
            for byte in _BYTE_ALPHABET
        )
        self.can_cut = self._kind is not None and covers_all_bytes
        self.cache = FragmentCache()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = WhitespaceSplit()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's token ids plus the end id, packed as `dtype`, and its sentence breaks as token offsets.

        Sentences break at line ends, between `.`, `!` or `?` and a space, and after a terminator such as `。`.
        Breaks come from the raw text, so they work with any tokenizer. A token spanning one starts the next sentence.
        """
        data, byte_offsets = get_bytes_and_offsets(texts)
        is_split_point = np.zeros(len(data) + 1, bool)
        if self.can_cut:
            is_split_point[_find_safe_split_points(data)] = True
        is_split_point[byte_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        fragments = (
            to_binary_array(data, split_points).view(pa.string()).dictionary_encode()
        )
        encoded, token_offsets = get_bytes_and_offsets(
            self.cache.map(fragments.dictionary, self._encode_new).take(
                fragments.indices
            )
        )
        token_offsets //= self.dtype.itemsize

        text_offsets = token_offsets[np.searchsorted(split_points, byte_offsets)]
        ids = np.insert(encoded.view(self.dtype), text_offsets[1:], self.end_id)

        sentence_ends = _find_sentence_ends(data)
        fragment_indices = np.searchsorted(split_points, sentence_ends, "right") - 1
        breaks = token_offsets[fragment_indices]
        is_interior = sentence_ends > split_points[fragment_indices]
        interior_breaks = (
            fragments.indices.to_numpy()[fragment_indices[is_interior]],
            (sentence_ends - split_points[fragment_indices])[is_interior],
        )
        breaks[is_interior] += self._tokens_before(
            fragments.dictionary, *interior_breaks
        )
        breaks = breaks[
            run_starts(breaks)
            & (text_offsets[np.searchsorted(text_offsets, breaks)] != breaks)
        ]
        relative_breaks = (
            breaks - text_offsets[np.searchsorted(text_offsets, breaks) - 1]
        )
        sentence_breaks = to_list_array(
            relative_breaks.astype(np.int32), np.searchsorted(breaks, text_offsets)
        )
        return (
            to_binary_array(ids, text_offsets + np.arange(len(text_offsets))),
            sentence_breaks,
        )

    def _tokens_before(
        self, fragments: pa.Array, indices: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Count the tokens in each indexed fragment that end by the given byte offset, using the library's offsets."""
        order = np.argsort(indices)
        counts = np.zeros(len(indices), np.int64)
        for start, stop in pairwise(
            [*np.flatnonzero(run_starts(indices[order])), len(order)]
        ):
            group = order[start:stop]
            fragment = fragments[indices[order[start]]].as_py()
            offsets = self._tokenizer.encode(
                [fragment], is_pretokenized=True, add_special_tokens=False
            ).offsets
            char_offsets = prefix_sums(
                np.frombuffer(fragment.encode(), np.uint8) & 0xC0 != 0x80
            )[byte_offsets[group]]
            counts[group] = np.maximum.accumulate(
                [end for _, end in offsets]
            ).searchsorted(char_offsets, "right")
        return counts

    def _encode_new(self, uncached: pa.Array) -> pa.Array:
        fragments = uncached.to_numpy(zero_copy_only=False)
        is_word = (
            pc.match_substring_regex(uncached, _PLAIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & self.can_cut
        )
        words = self._encode_words(fragments[is_word].tolist())
        non_words = self._encode_each(fragments[~is_word].tolist())
        source_indices = (
            np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
        )
        return pa.concat_arrays([words, non_words]).take(source_indices)

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode plain words directly with the model; the full pre-tokenizer is slower and gives the same result."""
        text = (
            "|".join(words).lower().replace(" ", "")
            if self._kind == _BY_WORDS
            else "|".join(words)
        )
        byte_level_words = (
            codecs.charmap_decode(text.encode(), "strict", _BYTE_ALPHABET)[0]
            .replace("|", " ")
            .split()
        )
        lines = [" ".join(batch) for batch in batched(byte_level_words, 128)]
        encodings = (
            self._word_tokenizer.encode_batch_fast([line], add_special_tokens=False)[0]
            for line in lines
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.dtype
        )
        word_offsets = prefix_sums(np.fromiter(map(len, byte_level_words), int))
        return to_binary_array(
            ids, np.searchsorted(prefix_sums(self._token_bytes[ids]), word_offsets)
        )

    def _encode_each(self, fragments: list[str]) -> pa.Array:
        ids = [np.zeros(0, self.dtype)]
        lengths = [np.zeros(0, int)]
        for batch in batched(fragments, 512):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, self.dtype))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            )
        return to_binary_array(
            np.concatenate(ids), prefix_sums(np.concatenate(lengths))
        )


def tokenize_into_shards(
    docs: DataFrame, encoder: TextEncoder, shard_bytes: int
) -> DataFrame:
    """Return each row's `doc_id`, `ids`, `sentence_breaks` and `shard`, an id range with about `shard_bytes` of text.

    Shard assignment is independent of input partitioning. Rows with the same id go to the same shard,
    and null ids go to the last. Tokenization runs map-side, so later shuffles move token ids rather than text.
    Past `MAX_SHARDS` (32 TiB of text at 8 MiB per shard), shard size and task memory grow instead of the shard count.
    """
    broadcast_state = broadcast_with_code(
        apply_default_settings(docs.sparkSession, TEXT_BATCH_CONF),
        (encoder, _compute_shard_boundaries(docs, shard_bytes)[1:]),
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_encoder, shard_boundaries = broadcast_state.value
        for batch in batches:
            row_offset = 0
            for texts in iter_text_chunks(batch["text"]):
                doc_ids = batch["doc_id"].slice(row_offset, len(texts))
                shards = np.searchsorted(
                    shard_boundaries,
                    doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy(),
                    "right",
                )
                columns = [shards, doc_ids, *worker_encoder.encode(texts)]
                yield pa.record_batch(
                    columns, ["shard", "doc_id", "ids", "sentence_breaks"]
                )
                row_offset += len(texts)
        release_memory()

    input_df = docs.select(F.col("doc_id").cast("long"), "text")
    return input_df.mapInArrow(
        tokenize, "shard long, doc_id long, ids binary, sentence_breaks array<int>"
    )


def sort_in_corpus_order(
    shard: pa.Table, dtype: np.dtype
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Sort by `doc_id` (nulls last), then token bytes. Return the rows, flattened token ids and row offsets."""
    rows = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    data, byte_offsets = get_bytes_and_offsets(
        rows["ids"].combine_chunks().cast(pa.binary())
    )
    return rows, data.view(dtype), byte_offsets // dtype.itemsize


def _compute_shard_boundaries(docs: DataFrame, shard_bytes: int) -> np.ndarray:
    estimated_bytes = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16).alias(
        "bytes"
    )
    sizes = (
        docs.filter(F.isnotnull("doc_id"))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(estimated_bytes)
    )
    with_offsets = add_preceding_sum(sizes, "bytes", [], ["doc_id"], "before")
    target_bytes = max(
        shard_bytes,
        ceil((with_offsets.agg(F.sum("bytes")).first()[0] or 0) / MAX_SHARDS),
    )
    first_ids = with_offsets.groupBy(F.expr(f"before div {target_bytes}")).agg(
        F.min("doc_id").alias("first_id")
    )
    return np.sort(first_ids.select("first_id").toArrow()["first_id"].to_numpy())


def _find_sentence_ends(data: np.ndarray) -> np.ndarray:
    whitespace_offsets = np.flatnonzero(data[1:] <= 0x20) + 1
    lead_byte_offsets = np.flatnonzero(data >= min(_UNICODE_TERMINATORS)[0])
    before = data[whitespace_offsets - 1]
    after = data[whitespace_offsets]
    ends = [
        whitespace_offsets[
            _ENDS_SENTENCE[before] | (_ENDS_LINE[after] & ~_ENDS_LINE[before])
        ]
    ]
    for terminator in _UNICODE_TERMINATORS:
        starts = lead_byte_offsets
        for offset, byte in enumerate(terminator):
            starts = starts[data[starts + offset] == byte]
        ends.append(starts + len(terminator))
    return np.sort(np.concatenate(ends))


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Find offsets before a word's leading space, around a newline between words, and between a letter and punctuation."""
    spaces = np.flatnonzero(data[:-1] == 0x20)
    line_breaks = np.flatnonzero(data[1:] == 0x0A) + 1
    line_breaks = line_breaks[_IS_PRINTABLE[data[line_breaks - 1]]]
    line_starts = (
        line_breaks[_STARTS_NON_WHITESPACE[data.take(line_breaks + 1, mode="clip")]] + 1
    )
    punctuation = np.flatnonzero((data[1:] > 0x20) & (data[1:] < 0x40)) + 1
    punctuation = punctuation[
        _IS_PUNCTUATION[data[punctuation]] & _IS_LETTER[data[punctuation - 1]]
    ]
    return np.concatenate(
        [
            spaces[_STARTS_NON_WHITESPACE[data[spaces + 1]]],
            line_breaks,
            line_starts,
            punctuation,
        ]
    )


def _detect_tokenizer_kind(definition: dict) -> str | None:
    """Return the tokenizer's kind if it is known to split at every `_find_safe_split_points` offset, otherwise None."""
    if definition["model"].get("type") != "BPE" or definition["model"].get(
        "continuing_subword_prefix"
    ):
        return None
    for token in definition["added_tokens"]:
        matches_verbatim = not any(
            token[option]
            for option in ("lstrip", "rstrip", "single_word", "normalized")
        )
        if not (matches_verbatim and re.fullmatch(r"<[\w|]+>", token["content"])):
            return None
    pipeline = definition["normalizer"], definition["pre_tokenizer"]
    return next(
        (
            kind
            for kind, known_pipeline in _KNOWN_PIPELINES.items()
            if pipeline == known_pipeline
        ),
        None,
    )
