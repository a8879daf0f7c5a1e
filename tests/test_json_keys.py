import json
import random
from collections import Counter

from formline.operators.json_keys import detect_schema_changes, profile_keys
from formline.sources.tables import create_local_df
from tests.compare import assert_same_rows

KINDS = {
    dict: "object",
    list: "list",
    str: "text",
    int: "whole",
    float: "decimal",
    bool: "flag",
    type(None): "null",
}


def random_json_value(rng, depth):
    if depth and rng.random() < 0.75:
        values = [random_json_value(rng, depth - 1) for _ in range(rng.randint(0, 3))]
        return (
            values
            if rng.random() < 0.4
            else dict(zip(rng.sample(["a", "A", "b c", "é", ""], 3), values))
        )
    return rng.choice([None, True, 65, 65.0, 1e300, "65", "", "{}"])


def walk_json(value, path="$", parent=None):
    yield parent, path, KINDS[type(value)]
    if isinstance(value, dict):
        for key, child in value.items():
            yield from walk_json(child, f"{path}.{key}", path)
    elif isinstance(value, list):
        for item in value:
            yield from walk_json(item, f"{path}[]", path)


def profile(spark, rows):
    return profile_keys(
        create_local_df(spark, rows, "season int, body string"), "body", ["season"]
    )


def test_profile_matches_recursive_traversal_of_deeply_nested_json(spark):
    rng = random.Random(0)
    records = [
        (rng.choice([2022, 2023, None]), random_json_value(rng, 10)) for _ in range(80)
    ] * 2
    counts = Counter(
        (season, *node) for season, record in records for node in walk_json(record)
    )
    assert max(path.count(".") + path.count("[]") for _, _, path, _ in counts) > 8
    profile_df = profile(
        spark, [(season, json.dumps(record)) for season, record in records]
    )
    assert_same_rows(profile_df, [(*key, count) for key, count in counts.items()])


def test_profile_reports_invalid_json_as_malformed(spark):
    # The malformed lines are synthetic test data.
    malformed = [
        None,
        "",
        "<html>",
        '{"id": 1',
        '{"id": 1} x',
        '{"id": 1}, "x"]',
        "1, 2",
        '{"id": 1, "id": 2}',
    ]
    assert_same_rows(
        profile(spark, [(1, body) for body in malformed]),
        [(1, None, "$", "malformed", len(malformed))],
    )
    assert profile(spark, []).isEmpty()


def test_detect_schema_changes_compares_dominant_types_of_consecutive_seasons(spark):
    bodies_by_season = {
        2000: ['{"score": 1, "old": 1}', '{"score": 2}', '{"score": "NA"}'],
        2001: ['{"score": "1", "tz": null}', '{"score": null}', '{"score": null}'],
        2002: [""],
        2003: ['{"other": 1}'],
    }
    rows = [
        (season, body) for season, bodies in bodies_by_season.items() for body in bodies
    ]
    expected = [
        (2001, "$.score", "whole", "text"),
        (2001, "$.old", "whole", None),
        (2001, "$.tz", None, "null"),
    ]
    assert_same_rows(detect_schema_changes(profile(spark, rows), "season"), expected)
