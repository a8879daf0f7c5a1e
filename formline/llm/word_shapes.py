"""Vectorized tokenization with hashed spelling and word shape features.

A token is an alphanumeric run, optionally joined by single punctuation marks as in `j.doe@mail.example` or `555-0100`,
or any other visible character. Its shape has one symbol per run of uppercase letters, lowercase letters or digits: `Aa-9`.
"""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formline.llm.arrays import (
    prefix_sums,
    get_bytes_and_offsets,
    run_starts,
    splitmix64,
)

# Character classes. Each ASCII punctuation mark is its own class, identified by its code point.
_SPACE, _SMALL, _CAPITAL, _DIGIT, _SYMBOL = range(5)
_IS_JOINER = np.isin(np.arange(128), list(b".@_+-/'"))

# For tokens with more character class runs than this, the shape only records which classes are present.
_MAX_RUNS = 8
_LENGTH_STEPS = np.array([*range(1, 13), 15, 17, 20, 25, 32, 41])
_LENGTH_CLASSES = _LENGTH_STEPS.searchsorted(
    np.arange(_LENGTH_STEPS[-1] + 1), "right"
).astype(np.uint64)
_POSITION_MULTIPLIERS = splitmix64(np.arange(1, 65, dtype=np.uint64))


def _char_class(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "ZC":
        return _SPACE
    if category[0] in "LMN":
        return (
            _DIGIT
            if category[0] == "N"
            else _CAPITAL if category in ("Lu", "Lt") else _SMALL
        )
    return ord(character) if character.isascii() else _SYMBOL


# All characters outside the Basic Multilingual Plane share the last entry.
_CHAR_CLASSES = np.array(
    [*(_char_class(chr(code)) for code in range(2**16)), _SYMBOL], np.uint8
)


class Tokens(NamedTuple):
    """Per-token source text index, span in code points, and `features` (spelling, shape, and shape with length).
    `lines` holds the line boundaries as token offsets.
    """

    owners: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    features: np.ndarray
    lines: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize `texts`, which must not contain nulls."""
    code_points = np.frombuffer(
        get_bytes_and_offsets(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    offsets = prefix_sums(pc.utf8_length(texts).to_numpy())
    # Append a newline to each text so that tokens and lines never span two texts.
    code_points = np.insert(code_points, offsets[1:], 0x0A)
    offsets = offsets + np.arange(len(offsets))
    classes = _CHAR_CLASSES.take(code_points, mode="clip")
    in_word = (classes > _SPACE) & (classes < _SYMBOL)
    is_visible = classes != _SPACE
    punctuation = np.flatnonzero(classes > _SYMBOL)
    in_word[punctuation] = (
        _IS_JOINER[classes[punctuation]]
        & in_word[punctuation - 1]
        & in_word[punctuation + 1]
    )
    continues_word = in_word & np.roll(in_word, 1)
    starts = np.flatnonzero(is_visible & ~continues_word)
    stops = np.flatnonzero(is_visible & ~np.roll(continues_word, -1)) + 1

    lengths = stops - starts
    # Setting bit 0x20 lowercases Latin letters.
    spelling_hashes = _hashes(code_points[is_visible] | 0x20, lengths)
    run_offsets = np.flatnonzero(is_visible & (run_starts(classes) | ~continues_word))
    shape_hashes = _hash_shapes(
        classes[run_offsets], np.flatnonzero(~continues_word[run_offsets])
    )
    features = np.column_stack(
        [
            spelling_hashes,
            shape_hashes,
            shape_hashes + _LENGTH_CLASSES.take(lengths, mode="clip"),
        ]
    )

    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(starts.searchsorted(offsets))
    )
    line_offsets = np.unique(
        np.append(0, starts.searchsorted(np.flatnonzero(code_points == 0x0A)))
    )
    return Tokens(
        text_indices,
        starts - offsets[text_indices],
        stops - offsets[text_indices],
        features,
        line_offsets,
    )


def _hash_shapes(run_classes: np.ndarray, first_run_indices: np.ndarray) -> np.ndarray:
    run_counts = np.diff(first_run_indices, append=len(run_classes))
    class_masks = np.bitwise_or.reduceat(
        np.uint64(1) << (run_classes % 64).astype(np.uint64), first_run_indices
    )
    return splitmix64(
        np.where(run_counts > _MAX_RUNS, class_masks, _hashes(run_classes, run_counts))
    )


def _hashes(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    starts = prefix_sums(lengths)[:-1]
    positions = np.arange(len(symbols), dtype=np.uint32).astype(np.uint8) - np.repeat(
        starts.astype(np.uint8), lengths
    )
    return np.add.reduceat(
        _POSITION_MULTIPLIERS.take(positions % len(_POSITION_MULTIPLIERS)) * symbols,
        starts,
    )
