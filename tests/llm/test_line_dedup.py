import random

from formline.llm.line_dedup import remove_repeated_lines
from tests.compare import assert_same_rows
from tests.llm.corpus import COLLIDING_COLUMN_NAMES, EDGE_CASE_TEXTS, documents


def brute_force(texts):
    seen_windows = set()
    for doc_id, text in enumerate(texts):
        lines, removed_indices = (text or "").split("\n"), set()
        non_blank_lines = [
            (i, stripped)
            for i, line in enumerate(lines)
            if (stripped := line.strip(" \t\v\f\r"))
        ]
        for start in range(len(non_blank_lines) - 2):
            indices, window = zip(*non_blank_lines[start : start + 3])
            removed_indices |= set(indices) if window in seen_windows else set()
            seen_windows.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield doc_id, None if text is None else deduped_text, sorted(removed_indices)


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    texts = ["a\nb\nc\nd", "x\n a\n\nb\r\nc\nd\ny", "a\nb\nz"]
    expected = [(0, texts[0], []), (1, "x\n\ny", [1, 3, 4, 5]), (2, texts[2], [])]
    assert_same_rows(
        remove_repeated_lines(documents(spark, enumerate(texts))), expected
    )


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "\n".join(rng.choices([*"abcdef", "", " a"], k=rng.randrange(12)))
        for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *["a\nb\nc"] * 80,
        "\n".join(str(i % 30_000) for i in range(60_000)),
    ]
    assert_same_rows(
        remove_repeated_lines(documents(spark, enumerate(texts))),
        list(brute_force(texts)),
    )


def test_duplicate_rows_get_same_result_and_null_ids_sort_last(cluttered):
    rows = [(None, "a\nb\nc\nd"), (7, "a\nb\nc"), (7, "a\nb\nc"), (7, "p\nq\nr")]
    deduped_df = remove_repeated_lines(cluttered(rows, "removed_lines"))
    assert deduped_df.columns == [
        "doc_id",
        "text",
        *COLLIDING_COLUMN_NAMES,
        "removed_lines",
    ]
    assert_same_rows(deduped_df.select("doc_id", "text"), [(None, "d"), *rows[1:]])
