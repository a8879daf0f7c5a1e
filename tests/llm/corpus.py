"""Builders for small test corpora. All texts, insults and addresses in these tests are synthetic."""

import os
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string"},
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "x",
    "\n\nÉté  ΣΟΦΌΣ\u00a0梦\u2028🙂 \x00 e\u0301\x1c.\r\n",
    "a " * 300,
    "z" * 5000,
]

# Column names that the operators use internally for intermediate results.
COLLIDING_COLUMN_NAMES = [
    "row",
    "text_hash",
    "block",
    "node",
    "shard",
    "first",
    "removed",
    "_right_doc_id",
    "odd.name`",
]

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

INSULTS = ["grubnik", "snorfle", "blatch", "wuzzock"]

_SYLLABLES = [consonant + vowel for consonant in "bdfklmnprstv" for vowel in "aeioué"]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences and lines of synthetic words, with short words recurring most often."""
    rng = random.Random(seed)
    separators = [" "] * 20 + [", ", ". ", ". ", ".\n"]
    parts = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) + rng.choice(separators)
        for _ in range(words)
    )
    return "".join(parts).rstrip()


def generate_toxic_text(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    parts = prose(seed, words).split(" ")
    for insult in rng.sample(INSULTS, 2):
        parts.insert(rng.randrange(len(parts)), insult)
    return " ".join(parts)


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply `num_edits` random word-level edits, each inserting or substituting a new word or a "-" placeholder."""
    rng, parts = random.Random(seed), text.split(" ")
    for i in range(num_edits):
        pos = rng.randrange(len(parts))
        parts[pos : pos + rng.randint(0, 1)] = [f"new{seed}x{i}"] * rng.randint(
            0, 1
        ) or ["-"]
    return " ".join(parts)


def edit_distance(pattern, text, anywhere: bool = False) -> int:
    """Compute the Levenshtein distance (Wagner-Fischer) to `text`, or to its closest substring if `anywhere`."""
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for i, pattern_symbol in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def documents(spark, rows, num_partitions: int = 3):
    """Create a DataFrame from (doc_id, text) pairs."""
    table = _table({"doc_id": "int64", "text": "string"}, list(rows))
    return spark.createDataFrame(table).repartition(num_partitions)


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    for name, columns in SCHEMAS.items():
        pq.write_table(
            _table(columns, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def tokenizer_file(filename: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def _table(columns: dict[str, str], rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
