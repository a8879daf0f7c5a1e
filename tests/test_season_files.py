"""Test feeds landed as per-season files whose format and schema vary by season."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.csv as pcsv
import pyarrow.parquet as pq
import pytest

from formline.cli import main
from formline.jobs.features import replace_season_features
from formline.operators.columns import SchemaError
from formline.sources.feeds import Feeds
from tests.compare import assert_same_rows
from tests.league import arrow_table, fixture, player

VENUES = [None, "", "NA", " Oval ", 'The "Big", One\nWest', "Île"]


def write_season_file(folder: Path, relative_path: str, table: pa.Table) -> None:
    path = folder / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    if path.suffix == ".json":
        records = (
            {key: value for key, value in row.items() if value is not None}
            for row in table.to_pylist()
        )
        path.write_text("".join(json.dumps(record) + "\n" for record in records))
    else:
        {".csv": pcsv.write_csv, ".parquet": pq.write_table}[path.suffix](table, path)


def fixtures_of(year: int, venues: list = VENUES) -> pa.Table:
    return arrow_table(
        "fixtures",
        [
            fixture(10 * year + n, year=year, venue=venue)
            for n, venue in enumerate(venues)
        ],
    )


def player_stats_table(year: int) -> pa.Table:
    return arrow_table(
        "player_stats",
        [player(1, "Ash", "home", year=year), player(1, "Birch", "away", year=year)],
    )


def with_home_score(table: pa.Table, score: float) -> pa.Table:
    return table.drop_columns("hscore").append_column(
        "hscore", pa.array([score] * len(table))
    )


def test_reads_mixed_format_seasons_as_one_feed(spark, tmp_path):
    write_season_file(tmp_path, "fixtures/2020/a.parquet", fixtures_of(2020))
    write_season_file(
        tmp_path,
        "fixtures/season=2021/a.parquet",
        with_home_score(fixtures_of(2021), 60.0).drop_columns("hgoals"),
    )
    write_season_file(
        tmp_path,
        "fixtures/fixtures_2022.csv",
        fixtures_of(2022).drop_columns("competition"),
    )
    write_season_file(tmp_path, "fixtures/fixtures_2023.csv", fixtures_of(2023))
    write_season_file(tmp_path, "fixtures/2024.json", fixtures_of(2024))
    assert_same_rows(
        Feeds(spark, str(tmp_path)).fixtures,
        pa.concat_tables(map(fixtures_of, range(2020, 2025))),
    )


@pytest.mark.parametrize("ending", ["parquet", "csv"])
def test_missing_required_column_fails_only_affected_season(spark, tmp_path, ending):
    write_season_file(tmp_path, f"fixtures/2022/a.{ending}", fixtures_of(2022))
    write_season_file(tmp_path, f"fixtures/2023/a.{ending}", fixtures_of(2023))
    write_season_file(
        tmp_path, f"fixtures/2023/b.{ending}", fixtures_of(2023).drop_columns("hscore")
    )
    feeds = Feeds(spark, str(tmp_path))
    assert_same_rows(feeds.for_seasons([2022]).fixtures, fixtures_of(2022))
    with pytest.raises(SchemaError, match="hscore"):
        feeds.for_seasons([2023]).fixtures.collect()


def test_reads_each_file_in_nested_season_folders_once(spark, tmp_path):
    write_season_file(tmp_path, "fixtures/2023/a.parquet", fixtures_of(2023))
    write_season_file(
        tmp_path,
        "fixtures/2023/late/b.parquet",
        fixtures_of(2023).drop_columns("competition"),
    )
    write_season_file(tmp_path, "fixtures/2023/late/c.csv", fixtures_of(2023))
    assert_same_rows(
        Feeds(spark, str(tmp_path)).fixtures, pa.concat_tables([fixtures_of(2023)] * 3)
    )


def test_fractional_score_raises_instead_of_truncating(spark, tmp_path):
    write_season_file(
        tmp_path, "fixtures/2023.parquet", with_home_score(fixtures_of(2023), 61.5)
    )
    with pytest.raises(Exception, match="Not a whole number: 61.5"):
        Feeds(spark, str(tmp_path)).fixtures.collect()


def test_file_path_without_season_raises(spark, tmp_path):
    write_season_file(tmp_path, "fixtures/latest.parquet", fixtures_of(2023))
    with pytest.raises(ValueError, match="not named after a season"):
        Feeds(spark, str(tmp_path)).fixtures.collect()


def test_rerun_overwrites_only_selected_season_partitions(spark, tmp_path):
    landing = tmp_path / "landing"
    output = tmp_path / "out"
    formats_by_year = {
        2021: ("parquet", "parquet"),
        2022: ("csv", "json"),
        2023: ("json", "parquet"),
    }
    for year, (fixture_format, player_format) in formats_by_year.items():
        write_season_file(
            landing, f"fixtures/{year}.{fixture_format}", fixtures_of(year, ["Oval"])
        )
        write_season_file(
            landing, f"player_stats/{year}.{player_format}", player_stats_table(year)
        )
    main(
        [
            "season-features",
            "--input",
            str(landing),
            "--output",
            str(output),
            "--seasons",
            "2021",
            "2022",
            "2023",
        ]
    )
    original_files = sorted(output.glob("match_features/year=2021/*"))

    write_season_file(landing, "fixtures/2022.csv", fixtures_of(2022, ["Park"]))
    write_season_file(
        landing, "player_stats/2023.parquet", player_stats_table(2023).slice(0, 0)
    )
    features_df = replace_season_features(
        Feeds(spark, str(landing)), str(output), [2022, 2023]
    ).read()
    assert (
        len(features_df.columns) == 262
        and sorted(output.glob("match_features/year=2021/*")) == original_files
    )
    assert_same_rows(
        features_df.select("id", "venue"), [(20210, "Oval"), (20220, "Park")]
    )
