"""Vectorized tokenization, hashing and span helpers for code that runs on executors."""

from collections.abc import Iterator
from itertools import pairwise
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_PUNCTUATION_AS_SPACE = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded words of a text batch. Text `i` is `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        sums = np.bincount(self.owners, values, len(self.bounds) - 1)
        return sums.astype(np.float64 if values.dtype.kind == "f" else np.int64)


def to_contiguous_array(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a contiguous string array with nulls replaced by empty strings."""
    return (
        (texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts)
        .cast(pa.string())
        .fill_null("")
    )


def batch_slices(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Return one or more consecutive slices, each exceeding `target_size` by at most the size of its first item."""
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(sizes)])
    ]


def iter_text_chunks(
    texts: pa.Array | pa.ChunkedArray, target_bytes: int = 2**21
) -> Iterator[pa.Array]:
    """Yield whole texts in chunks of about `target_bytes`, so working memory is independent of Spark's batch size."""
    for row_slice in batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    ):
        yield to_contiguous_array(texts[row_slice])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes and value offsets of a string or binary array, which must not contain nulls."""
    offsets = prefix_sums(pc.binary_length(values).to_numpy())
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    _, offsets_buffer, data_buffer = values.buffers()
    start_offset = np.frombuffer(offsets_buffer, np.int32, 1, 4 * values.offset)[0]
    return np.frombuffer(data_buffer, np.uint8, offsets[-1], start_offset), offsets


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose element `i` is the raw bytes of `values[offsets[i]:offsets[i + 1]]`."""
    offsets_buffer = pa.array(offsets * values.strides[0], pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values.ravel())],
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array whose element `i` is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def normalize_case_and_punctuation(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace ASCII punctuation with spaces."""
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    normalized = np.frombuffer(
        data.tobytes().translate(_PUNCTUATION_AS_SPACE), np.uint8
    )
    return to_binary_array(normalized, offsets).view(pa.string())


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        prefix_sums(is_word)[tokens.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return two independent 64-bit hashes of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, values)), "<u8").reshape(
        -1, 2
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of `width` hashes by repeatedly doubling the window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = splitmix64(hashes[:-step]) + hashes[step:]
        current_width += step
    return hashes


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums with a leading 0."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values, or equal rows for a matrix."""
    is_start = np.ones(len(values), bool)
    differs = values[1:] != values[:-1]
    is_start[1:] = differs.any(axis=1) if values.ndim == 2 else differs
    return is_start


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[starts[i], starts[i] + lengths[i])` into one array."""
    offsets = prefix_sums(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def span_coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking positions covered by any span. Starts must be distinct."""
    stop_by_start = np.zeros(size, np.int64)
    stop_by_start[starts] = stops
    return np.maximum.accumulate(stop_by_start) > np.arange(size)
