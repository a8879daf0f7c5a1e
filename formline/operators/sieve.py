"""Bloom filter pre-filtering that isolates candidate rows for a comparison, so the rest avoid a shuffle.

The filter is built from a set of hashes and stored as a table of 64-bit words. Its size is bounded, so it can be
broadcast for any number of hashes. Saturation only adds false positives, and candidates are then compared exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.functions.sql_text import quoted

HASH_COLUMN = "_sieve_hash"

# An 8 MiB bit array. Five million hashes give a false positive rate of about 1%.
MAX_WORDS = 2**20

# A hash's low bits select a word, and its high bits select three bit positions in that word.
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright({HASH_COLUMN}, {shift}) & 63))"
    for shift in (46, 52, 58)
)


def hash_columns(columns: Sequence[str]) -> Column:
    """Hash `columns` into `HASH_COLUMN`. Equal values have equal hashes, but collisions are possible."""
    return F.xxhash64(*map(quoted, columns)).alias(HASH_COLUMN)


def split_by_bloom_filter(
    rows: DataFrame, columns: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into (definite non-matches, candidates) by testing `hash_columns(columns)` against `hashes`.

    `rows` is not shuffled. Each output re-evaluates it, so it must be deterministic.
    """
    word_index = F.col(HASH_COLUMN).bitwiseAND(MAX_WORDS - 1)
    mask = F.expr(_BLOOM_MASK_SQL)
    bloom_filter = hashes.groupBy(word_index.alias("_sieve_word")).agg(
        F.bit_or(mask).alias("_sieve_bits")
    )
    joined = rows.select("*", hash_columns(columns)).join(
        F.broadcast(bloom_filter), word_index == F.col("_sieve_word"), "left"
    )
    is_candidate = F.coalesce("_sieve_bits", F.lit(0)).bitwiseAND(mask) == mask
    temp_cols = (HASH_COLUMN, "_sieve_word", "_sieve_bits")
    return joined.filter(~is_candidate).drop(*temp_cols), joined.filter(
        is_candidate
    ).drop(*temp_cols)
