"""Bloom filter cascade (Larisch et al., 2017): exact membership over a known universe of keys, in a few bits per key.

The first level stores the listed keys. The second stores the first level's false positives among unlisted keys, the
third the second's among listed keys, and so on until a level has no false positives. A key is listed if it matches
an odd number of levels before the first miss. Building and probing use only built-in Spark functions.
"""

from dataclasses import dataclass
from math import ceil, log, log2, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.workspace import Scratch

# The bitmap is embedded in the query plan at six bits per printable character, which `ascii` reads in constant time.
# It is split into an array of pages because Spark would print a single literal in full in every plan description.
_PAGE_BYTES = 2**18
_BITS_PER_BYTE = 6
_EMPTY_BYTE = 0x40
# A minimum size keeps the small final levels sparse, so the cascade converges in far fewer passes.
_MIN_BITS = 2**12
_MAX_HASHES = 32


@dataclass(frozen=True)
class BloomLevel:
    """One Bloom filter in the cascade. Each level has its own `seed`, so false positives are independent."""

    seed: int
    hashes: int
    data: bytes

    def accepts(self, key: Column) -> Column:
        """Test whether the key may be in the filter. False positives are possible; false negatives are not."""

        def is_bit_set(position: Column) -> Column:
            page = F.get(pages, (_byte_index(position) / _PAGE_BYTES).cast("int"))
            byte = F.ascii(
                F.substring(page, _byte_index(position) % _PAGE_BYTES + 1, 1).cast(
                    "string"
                )
            )
            return F.getbit(byte, position % _BITS_PER_BYTE) == 1

        pages = F.lit(
            [
                self.data[start : start + _PAGE_BYTES]
                for start in range(0, len(self.data), _PAGE_BYTES)
            ]
        )
        return F.forall(
            _bit_positions(key, self.seed, self.hashes, len(self.data)), is_bit_set
        )


def build_cascade(
    universe_df: DataFrame, min_bits: int = _MIN_BITS
) -> list[BloomLevel]:
    """Build the cascade levels from distinct `key`s and their `listed` flags. The input is read up to three times.

    Only the bitmaps are collected to the driver; use `estimate_cascade_bytes` to estimate their size in advance.
    """
    levels, remaining_df = [], universe_df
    with Scratch(universe_df.sparkSession) as scratch:
        while True:
            is_included = F.col("listed") == (len(levels) % 2 == 0)
            num_included, num_excluded = remaining_df.agg(
                F.count_if(is_included), F.count_if(~is_included)
            ).first()
            if not num_included:
                return levels
            num_bits = max(_level_bits(num_included, num_excluded), min_bits)
            num_hashes = min(
                max(round(num_bits / num_included * log(2)), 1), _MAX_HASHES
            )
            levels.append(
                _build_level(
                    remaining_df.filter(is_included),
                    len(levels),
                    num_hashes,
                    ceil(num_bits / _BITS_PER_BYTE),
                )
            )
            remaining_df = scratch.stage(
                remaining_df.filter(is_included | levels[-1].accepts(F.col("key")))
            )


def might_contain(
    keys: DataFrame, num_keys: int, key: Column, max_bytes: int = 2**23
) -> Column:
    """Test `key` against a Bloom filter of `keys`, with about 1 false positive in 30, or more if capped by `max_bytes`.

    Used as a pre-filter for a join, this avoids shuffling most unmatched rows.
    """
    size = min(ceil(10 * num_keys / _BITS_PER_BYTE) + 1, max_bytes)
    return _build_level(keys.toDF("key"), seed=0, hashes=2, size=size).accepts(key)


def is_listed(levels: list[BloomLevel], key: Column) -> Column:
    """Test whether a key is listed. The result is undefined for keys outside the cascade's universe."""
    results_on_miss = [
        F.when(~level.accepts(key), index % 2 == 1)
        for index, level in enumerate(levels)
    ]
    return F.coalesce(*results_on_miss, F.lit(len(levels) % 2 == 1))


def estimate_cascade_bytes(num_listed: int, num_unlisted: int) -> int:
    """Conservatively estimate a cascade's size. Each level after the first is at most about 0.7 times the previous."""
    return (
        ceil((_level_bits(num_listed, num_unlisted) + 8 * num_listed) / _BITS_PER_BYTE)
        if num_listed
        else 0
    )


def _level_bits(num_included: int, num_excluded: int) -> int:
    """Return the bits needed to keep expected false positives below `num_included`, at a rate of at most 50%."""
    return ceil(
        num_included * log2(max(2, sqrt(2) * num_excluded / num_included)) / log(2)
    )


def _build_level(keys: DataFrame, seed: int, hashes: int, size: int) -> BloomLevel:
    positions_df = keys.select(
        F.explode(_bit_positions(F.col("key"), seed, hashes, size)).alias("place")
    )
    bit_mask = F.expr(
        f"shiftleft(1L, int(place div {_BITS_PER_BYTE} % 8 * 8 + place % {_BITS_PER_BYTE}))"
    )
    words_df = positions_df.groupBy(
        F.expr(f"place div {8 * _BITS_PER_BYTE} * 8 AS start")
    ).agg(F.bit_or(bit_mask).alias("bits"))
    bitmap = bytearray([_EMPTY_BYTE]) * (size + 8)
    empty_word = int.from_bytes([_EMPTY_BYTE] * 8)
    for start, bits in words_df.collect():
        bitmap[start : start + 8] = (empty_word | bits).to_bytes(8, "little")
    return BloomLevel(seed, hashes, bytes(bitmap[:size]))


def _bit_positions(key: Column, seed: int, hashes: int, size: int) -> Column:
    hash_indices = F.sequence(F.lit(1), F.lit(hashes))
    return F.transform(
        hash_indices,
        lambda index: F.pmod(
            F.xxhash64(F.lit(seed), index, key), size * _BITS_PER_BYTE
        ),
    )


def _byte_index(position: Column) -> Column:
    return (position / _BITS_PER_BYTE).cast("int")
