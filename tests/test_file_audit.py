"""Tests for the feed file audit. All corrupt files and malformed lines are synthetic."""

import json
import math

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from formline.cli import main
from formline.sources.feeds import Feeds
from tests.compare import assert_same_rows
from tests.test_json_lines import PERIOD, RESULT
from tests.test_season_files import (
    fixtures_of,
    write_season_file,
    player_stats_table,
    with_home_score,
)


def with_file_basename(findings_df):
    return findings_df.withColumn("file", F.substring_index("file", "/", -1)).drop(
        "feed"
    )


def test_valid_feeds_have_no_findings_in_any_format(
    spark, tmp_path, awkward, awkward_folder
):
    assert Feeds(spark, str(tmp_path)).audit().isEmpty()
    for name in ("player_stats", "fixture_updates"):
        nested_df = spark.read.parquet(f"{awkward_folder}/{name}.parquet")
        nested_df.write.json(f"{tmp_path}/{name}.json", ignoreNullFields=False)
    awkward.results.write.parquet(
        f"{tmp_path}/match_results.parquet", partitionBy="year"
    )
    awkward.fixtures.write.csv(f"{tmp_path}/fixtures.csv", header=True)
    assert_same_rows(Feeds(spark, str(tmp_path)).audit(), [])


def test_audit_reports_all_findings_for_each_invalid_json_file(spark, tmp_path):
    files = {
        "sound.json": [
            RESULT | {"weather": RESULT["weather"] | {"tempInCelsius": math.nan}},
            {"id": 2},
        ],
        "no weather+.json": [RESULT | {"weather": None, "venue": {"name": "Oval"}}],
        "renamed.json": [
            RESULT
            | {"periods": [{name.replace("hg", "homeG"): 1 for name in PERIOD}] * 2}
        ],
        "drifted.json": [
            RESULT,
            RESULT | {"id": "7", "crowd": {"paid": 1}},
            "{cut off",
            "<html>",
        ],
    }
    (feed_dir := tmp_path / "match_results.json").mkdir()
    for name, lines in files.items():
        (feed_dir / name).write_text(
            "\n".join(
                line if isinstance(line, str) else json.dumps(line) for line in lines
            )
        )
    expected = [
        ("no weather+.json", "$.venue.state", "missing", "text", None, None),
        ("renamed.json", "$.periods[].hgoals", "missing", "whole", None, None),
        ("renamed.json", "$.periods[].homeGoals", "undeclared", None, "whole", 2),
        ("drifted.json", "$.id", "other_type", "whole", "text", 1),
        ("drifted.json", "$.crowd", "undeclared", None, "object", 1),
        ("drifted.json", "$", "unreadable", "object", "malformed", 2),
    ]
    assert_same_rows(with_file_basename(Feeds(spark, str(tmp_path)).audit()), expected)


def test_audit_command_continues_after_corrupt_file_and_filters_by_season(
    spark, tmp_path
):
    write_season_file(
        tmp_path, "fixtures/2019.csv", fixtures_of(2019).drop_columns("id")
    )
    (tmp_path / "fixtures/2020.parquet").write_text("not a table")
    write_season_file(
        tmp_path, "fixtures/2021.parquet", with_home_score(fixtures_of(2021), 60.0)
    )
    write_season_file(
        tmp_path,
        "fixtures/2022.csv",
        fixtures_of(2022).rename_columns({"venue": "ground"}),
    )
    write_season_file(tmp_path, "fixtures/2023.parquet", fixtures_of(2023))
    pq.write_table(
        player_stats_table(2023).flatten().drop_columns("round.roundNumber"),
        tmp_path / "player_stats.parquet",
    )
    seasons = map(str, range(2020, 2024))
    main(
        [
            "audit-files",
            "--input",
            str(tmp_path),
            "--output",
            f"{tmp_path}/out",
            "--seasons",
            *seasons,
        ]
    )
    expected = [
        ("2020.parquet", "$", "unreadable", "object", "unreadable", None),
        ("2021.parquet", "$.hscore", "other_type", "whole", "decimal", None),
        ("2022.csv", "$.venue", "missing", "text", None, None),
        ("2022.csv", "$.ground", "undeclared", None, "untyped", None),
        ("player_stats.parquet", "$.round.roundNumber", "missing", "whole", None, None),
    ]
    assert_same_rows(
        with_file_basename(spark.read.parquet(f"{tmp_path}/out/file_findings")),
        expected,
    )
