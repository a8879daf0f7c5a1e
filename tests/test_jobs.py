import csv
import json
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from formline.cli import main
from formline.jobs import archive, features, team_tables, validation
from formline.metrics import METRICS, select_measures
from formline.operators.reshape import flatten
from formline.operators.sides import filter_team
from formline.plans.fixtures import MATCH_COLUMNS
from formline.plans.team_stats import aggregate_team_stats
from formline.queries.form import TEAM_FORM_SQL
from formline.queries.loading import UPSERTED_FIXTURES_SQL
from formline.queries.quality import UNMAPPED_VENUES_SQL
from formline.queries.team_stats import match_stats
from formline.sources.feeds import Feeds
from tests.compare import assert_matches_sql, assert_same_rows
from tests.league import (
    NOON,
    generate_edge_case_league,
    fixture,
    create_feed_df,
    player,
    update,
    write_feeds,
)

FEATURE_COLUMNS = MATCH_COLUMNS + [
    f"{name}{suffix}"
    for suffix in ("_x", "_y")
    for name in ("teamStatus", *METRICS, *(f"cum_{metric}" for metric in METRICS))
]


def run_command(command, input_dir, output_dir, *options):
    main([command, "--input", str(input_dir), "--output", str(output_dir), *options])


def dump_line(line_id, match_id, year):
    return {
        "line_id": line_id,
        "season": year,
        "body": json.dumps({"id": match_id, "year": year, "round": line_id}),
    }


def test_backfill_reruns_apply_input_changes_without_duplicating_ids(spark, tmp_path):
    def backfill_and_check(lines, seasons, expected_rows, rejected_ids):
        table = archive.backfill_seasons(
            create_feed_df(spark, "fixture_dumps", lines), str(tmp_path), *seasons
        )
        assert_same_rows(table.read().select("id", "year"), expected_rows)
        assert_same_rows(
            archive.get_rejected_archive(spark, str(tmp_path)).read().select("line_id"),
            [*zip(rejected_ids)],
        )

    initial_lines = [
        dump_line(1, 10, 1999),
        dump_line(2, 11, 2000),
        dump_line(4, None, 2000),
    ]
    backfill_and_check(
        [*initial_lines, dump_line(0, None, 1999)], (), [(10, 1999), (11, 2000)], [0, 4]
    )
    updated_lines = [*initial_lines, dump_line(5, 10, 2000)]
    backfill_and_check(updated_lines, (), [(10, 2000), (11, 2000)], [4])
    backfill_and_check(updated_lines, (1999, 1999), [(10, 2000), (11, 2000)], [4])
    backfill_and_check(
        [dump_line(6, 11, 1999)], (1999, 1999), [(10, 2000), (11, 1999)], [4]
    )


def test_features_build_from_parquet_with_schema_drift_json_and_csv(
    spark, tmp_path, caplog
):
    (tmp_path / "fixtures.seasons").mkdir()
    for row in (fixture(1, year=2022, hscore=40.0), fixture(2, is_final=True)):
        pq.write_table(
            pa.Table.from_pylist([row]),
            tmp_path / "fixtures.seasons" / f"{row['year']}.parquet",
        )
    players = [
        player(1, *side, year=year)
        for year in (2022, 2023)
        for side in (("Owls", "home"), ("Birch", "away"))
    ]
    create_feed_df(spark, "player_stats", players).write.json(
        f"{tmp_path}/player_stats.json", ignoreNullFields=False
    )
    (tmp_path / "team_aliases.csv").write_text("alias_name,canonical_name\nOwls,Ash\n")
    run_command("features", tmp_path, tmp_path, "--single-line-csv")
    features_df = spark.read.parquet(f"{tmp_path}/match_features").select(
        "id", "hteam", "home_win", "is_final"
    )
    assert_same_rows(features_df, [(1, "Ash", 0, None), (2, "Ash", 1, 1)])
    assert (
        "no venue_regions table" in caplog.text and "no team_aliases" not in caplog.text
    )


def test_query_accepts_only_supported_options(spark, tmp_path, awkward_folder):
    run_command(
        "query", awkward_folder, tmp_path, "read_season_parquet", "--season", "2022"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/read_season_parquet.parquet")
        .select("year")
        .distinct(),
        [(2022,)],
    )
    with pytest.raises(SystemExit, match="--team"):
        run_command(
            "query", awkward_folder, tmp_path, "read_season_parquet", "--team", "Ash"
        )


@pytest.mark.parametrize("team", ["Ash", "Ash Owls", "", "Nobody"])
def test_get_team_matches_equals_filtered_match_stats(spark, awkward, team):
    assert_same_rows(
        features.get_team_matches(awkward, team),
        filter_team(match_stats(spark, awkward.folder), team),
    )


def test_backfill_is_idempotent_and_records_rejected_lines(spark, tmp_path):
    lines = [
        dump_line(1, 10, 1999),
        dump_line(2, 10, 1999),
        dump_line(3, 11, 2000),
        dump_line(4, None, 2000),
        dump_line(5, 12, 2001),
    ]
    input_dir = write_feeds(tmp_path / "in", fixture_dumps=lines)
    for _ in range(2):
        run_command(
            "backfill",
            input_dir,
            tmp_path,
            "--first-season",
            "1999",
            "--last-season",
            "2000",
        )
    assert_same_rows(
        archive.get_fixture_archive(spark, str(tmp_path)).read().select("id", "round"),
        [(10, 2), (11, 3)],
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_lines").select(
        "line_id", "reason"
    )
    assert_same_rows(rejected_df, [(4, "no_id"), (5, "season_out_of_range")])


def test_backfilled_archive_is_readable_as_fixture_feed(spark, tmp_path, awkward):
    archived_df = archive.backfill_seasons(awkward.dumps, str(tmp_path)).read()
    assert_same_rows(
        Feeds(spark, str(tmp_path)).fixtures.select("id", "year"),
        archived_df.select("id", "year"),
    )


def test_upsert_fixtures_handles_out_of_order_batches(tmp_path, awkward):
    table = archive.archive_fixtures(awkward.fixtures, str(tmp_path))
    for predicate in ("update_id >= 70", "update_id < 90"):
        archive.upsert_fixtures(awkward.updates.filter(predicate), str(tmp_path))
    assert_matches_sql(table.read(), UPSERTED_FIXTURES_SQL, awkward.folder)


def test_replace_season_is_noop_when_season_has_no_updates(tmp_path, awkward):
    archive.archive_fixtures(awkward.fixtures, str(tmp_path))
    table = archive.replace_season(
        awkward.updates.filter("year <> 2025"), str(tmp_path), 2025
    )
    assert_same_rows(table.read(), awkward.fixtures)


def test_refresh_rewrites_only_season_partitions_with_recent_updates(spark, tmp_path):
    years = (2021, 2022, 2023, 2024)
    sides = (("Ash", "home"), ("Birch", "away"))
    season_change = update(
        2, 2022, year=2024, hscore=1, received=NOON + timedelta(days=1)
    )
    input_dir = write_feeds(
        tmp_path / "in",
        fixtures=[fixture(year, year=year) for year in years[:3]],
        player_stats=[
            player(1, team, side, year=year) for year in years for team, side in sides
        ],
        fixture_updates=[update(1, 2021, year=2021), season_change],
    )
    feeds = Feeds(spark, input_dir)
    table = features.build_match_features(feeds, str(tmp_path))
    assert table.read().columns == FEATURE_COLUMNS
    unaffected_files = sorted(table.read([2021, 2023]).inputFiles())

    features.refresh_match_features(
        feeds, str(tmp_path), since=NOON + timedelta(hours=1)
    )
    assert sorted(table.read([2021, 2023]).inputFiles()) == unaffected_files
    expected = [(2021, 2021, 1), (2022, None, None), (2023, 2023, 1), (2024, 2022, 0)]
    assert_same_rows(table.read().select("year", "id", "home_win"), expected)


def test_season_export_writes_plain_csv_and_overwrites_previous_export(
    spark, tmp_path, caplog
):
    for team in ("Ash", "Birch"):
        input_dir = write_feeds(
            tmp_path / team, fixtures=[], player_stats=[player(1, team, "away")]
        )
        run_command("export-features", input_dir, tmp_path, "--season", "2023")
    parts = [
        list(csv.reader(part.read_text().splitlines()))
        for part in tmp_path.glob("*_2023.csv/*.csv")
    ]
    assert all(part[0] == FEATURE_COLUMNS for part in parts)
    assert [row[:8] for part in parts for row in part[1:]] == [
        ["2023", "1", "NA", "NA", "NA", "NA", "NA", "Birch"]
    ]
    assert "Season 2023 has missing player values" in caplog.text


def test_append_round_form_handles_late_rows_and_replayed_batches(
    spark, tmp_path, awkward
):
    rows = generate_edge_case_league()["player_stats"]
    for batch_id, batch in [(1, rows[:-40]), (2, rows[-40:]), (2, rows[-40:])]:
        players_df = flatten(create_feed_df(spark, "player_stats", batch))
        table = team_tables.append_round_form(
            players_df, awkward.aliases, str(tmp_path), batch_id
        )
    assert_matches_sql(table.read(), TEAM_FORM_SQL, awkward.folder)


def test_team_stats_are_globally_sorted_across_part_files(tmp_path, settings, awkward):
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        team_tables.write_sorted_team_stats(
            aggregate_team_stats(
                awkward.players, awkward.aliases, select_measures("goals")
            ),
            str(tmp_path),
        )
    part_files = sorted(Path(tmp_path, "team_stats_sorted").glob("*.parquet"))
    positions = [
        position
        for path in part_files
        for position in pq.read_table(path)["sort_position"].to_pylist()
    ]
    assert len(part_files) > 1 and positions == list(range(1, len(positions) + 1))


def test_validation_partitions_rows_into_valid_and_quarantined(spark, tmp_path):
    fixtures = [
        fixture(1, localtime="2023-04-01"),
        fixture(2, 2, "Ash", "Ash", -1, localtime="2023-04-08"),
    ]
    players = [
        player(1, "Ash", "home", player_playerId=player_id, metresGained=-5)
        for player_id in ("P1", "P2", "P2")
    ]
    run_command(
        "validate",
        write_feeds(tmp_path / "in", fixtures=fixtures, player_stats=players),
        tmp_path,
    )
    validated_df = spark.read.parquet(f"{tmp_path}/checked_fixtures").select(
        "id", "verdict", "rules"
    )
    assert_same_rows(
        validated_df,
        [(1, "sound", []), (2, "quarantined", ["same_team", "negative_score"])],
    )
    validated_df = spark.read.parquet(f"{tmp_path}/checked_players").select(
        "player_playerId", "verdict", "rules"
    )
    assert_same_rows(
        validated_df,
        [("P1", "sound", []), *[("P2", "quarantined", ["repeated_player"])] * 2],
    )


def test_validation_does_not_shuffle_or_sort_unique_players(
    spark, tmp_path, settings, monkeypatch
):
    def spy_write_table(*args, original_write=validation.write_table):
        writer_limits.append(int(spark.conf.get(config_key)))
        return original_write(*args)

    writer_limits = []
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    monkeypatch.setattr(validation, "write_table", spy_write_table)
    for player_ids in ("ABCZ", "DEFZ"):
        players = [
            player(1, "Ash", "home", player_playerId=player_id)
            for player_id in player_ids
        ]
        input_dir = write_feeds(tmp_path / "in", player_stats=players)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        violations_df = validation.validate_players(
            Feeds(spark, input_dir).players, str(tmp_path)
        )
    assert_same_rows(violations_df, [(2023, "M", "repeated_player", 2)])
    by_file = spark.read.parquet(f"{tmp_path}/checked_players").groupBy(
        "_metadata.file_path"
    )
    player_ids_df = by_file.agg(
        F.array_join(F.sort_array(F.collect_list("player_playerId")), "")
    ).drop("file_path")
    assert_same_rows(player_ids_df, [("ABC",), ("DEF",), ("ZZ",)])
    assert min(writer_limits) > 2 and spark.conf.get(config_key, None) is None


def test_cli_runs_query_by_name(spark, tmp_path, awkward_folder):
    run_command("query", awkward_folder, tmp_path, "unmapped_venues")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/unmapped_venues.parquet"),
        UNMAPPED_VENUES_SQL,
        awkward_folder,
    )
