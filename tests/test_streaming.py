"""Streaming tests that deliver input incrementally, restart after each delivery and replay one micro-batch."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from formline.cli import main
from formline.queries import streams
from formline.sources.feeds import Feeds
from formline.sources.tables import SeasonTable
from formline.streaming import delay, ingest, results, teams, weather
from tests.compare import assert_matches_sql, assert_same_rows
from tests.league import generate_edge_case_league, player, update, write_feeds


def table_reader(table_factory, *drop_columns):
    return lambda spark, output: table_factory(spark, output).read().drop(*drop_columns)


JOBS = {
    "fixture-lines": (ingest.count_landed_lines, streams.LANDED_LINE_COUNTS_SQL),
    "players": (ingest.count_landed_players, streams.LANDED_PLAYER_COUNTS_SQL),
    "results": (
        table_reader(results.live_results, "updated"),
        streams.LATEST_RESULTS_SQL,
    ),
    "rolling-goals": (
        table_reader(results.live_rolling_goals, "bucket"),
        streams.RECENT_GOALS_SQL,
    ),
    "team-stats": (table_reader(teams.live_team_stats), streams.SIDE_TOTALS_SQL),
    "team-form": (table_reader(teams.live_team_form), streams.CURRENT_FORM_SQL),
    "feed-delay": (table_reader(delay.feed_delay, "year"), streams.FEED_DELAY_SQL),
    "weather": (table_reader(weather.live_match_weather), streams.WEATHER_PAIRS_SQL),
}


def delete_last_commit(output: Path):
    """Delete the latest checkpoint commit to simulate a crash just before the micro-batch completes."""
    commit = max(output.glob("_progress/*/commits/[0-9]*"))
    for path in commit.parent.glob(f"*{commit.name}*"):
        path.unlink()


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_sql_after_restarts_and_replay(spark, tmp_path, name):
    league = generate_edge_case_league()
    input_dir = write_feeds(tmp_path / "in", team_aliases=league.pop("team_aliases"))
    command = ["stream", name, "--input", input_dir, "--output", str(tmp_path)]
    for batch_index in range(2):
        write_feeds(
            Path(input_dir),
            **{table: rows[batch_index::2] for table, rows in league.items()},
        )
        main(command)
    delete_last_commit(tmp_path)
    main(command)

    read_output, expected_sql = JOBS[name]
    assert len(list(tmp_path.glob("_progress/*/commits/[0-9]"))) == 2
    assert_matches_sql(read_output(spark, str(tmp_path)), expected_sql, input_dir)


def test_player_ingest_shuffles_only_duplicate_rows(spark, tmp_path):
    for match_id in "AB":
        unique_rows = [
            player(1, "Ash", "home", providerId=match_id, goals=goals)
            for goals in range(3)
        ]
        input_dir = write_feeds(
            tmp_path / "in",
            player_stats=[*unique_rows, player(1, "Ash", "home", providerId="R")],
        )
    ingest.ingest_players(
        Feeds(spark, input_dir).stream("player_stats"), str(tmp_path)
    ).awaitTermination()
    files = tmp_path.glob("landed_players/year=2023/*.parquet")
    assert sorted(
        "".join(pq.read_table(file)["providerId"].to_pylist()) for file in files
    ) == ["AAA", "BBB", "R"]


def test_rolling_goals_retracts_replaced_team_and_ignores_stale_update(spark, tmp_path):
    finished = {"complete": 100, "localtime": "2023-04-01", "hgoals": 5, "agoals": 4}
    for version in (
        update(1, 7, 0),
        update(2, 7, 2, hteam="Cedar", year=2024),
        update(3, 7, 1, hteam="Dune"),
    ):
        input_dir = write_feeds(tmp_path / "in", fixture_updates=[version | finished])
    updates_stream = Feeds(spark, input_dir).stream(
        "fixture_updates", max_bytes_per_batch=1
    )
    query = results.follow_rolling_goals(updates_stream, str(tmp_path))
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    averages_df = results.live_rolling_goals(spark, str(tmp_path)).read()
    assert_same_rows(
        averages_df.select("team", "matches"), [("Birch", 1), ("Cedar", 1)]
    )


@pytest.mark.parametrize(
    "name, table, keys",
    [
        ("results", "live_results", 1),
        ("rolling-goals", "live_rolling_goals", 2),
        ("team-stats", "live_team_stats", 1),
        ("feed-delay", "feed_delay", 1),
    ],
)
def test_single_row_batch_writes_only_affected_keys_and_leaves_no_temp_files(
    spark, tmp_path, name, table, keys
):
    command = [
        "stream",
        name,
        "--input",
        write_feeds(tmp_path / "in", **generate_edge_case_league()),
        "--output",
        str(tmp_path),
    ]
    main(command)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set((tmp_path / table).rglob("*.parquet"))
    checkpoint_files = set(checkpoint_dir.rglob("part-*"))
    write_feeds(
        tmp_path / "in",
        fixture_updates=[update(9_000, 9_000)],
        player_stats=[player(1, "Ash", "home")],
    )
    main(command)
    after = set((tmp_path / table).rglob("*.parquet"))
    assert (
        before < after
        and sum(pq.read_metadata(file).num_rows for file in after - before) == keys
    )
    assert set(checkpoint_dir.rglob("part-*")) <= checkpoint_files


def test_single_row_batch_reads_only_affected_buckets(spark, tmp_path, monkeypatch):
    def run_stream(rows, **options):
        feeds = Feeds(spark, write_feeds(tmp_path / "in", fixture_updates=rows))
        results.follow_rolling_goals(
            feeds.stream("fixture_updates"), str(tmp_path), **options
        ).awaitTermination()

    def spy_read(table, seasons=None, original_read=SeasonTable.read):
        scanned_dirs.update(
            Path(file).parent for file in original_read(table, seasons).inputFiles()
        )
        return original_read(table, seasons)

    scanned_dirs = set()
    run_stream([update(n, n, hteam=f"Home {n}", ateam=f"Away {n}") for n in range(200)])
    monkeypatch.setattr(SeasonTable, "read", spy_read)
    run_stream([update(900, 7, 1, hteam="Home 7", ateam="Away 7")])
    assert (
        2 <= len(scanned_dirs) <= 3
        and len(list(tmp_path.glob("live_rolling_goals_*/bucket=*"))) == 32
    )
    with pytest.raises(ValueError, match="started with 16 buckets"):
        run_stream([], buckets=4)


def test_weather_stream_uses_rocksdb_state_store_in_new_session(
    spark, tmp_path, awkward_folder
):
    feeds = Feeds(spark.newSession(), awkward_folder)
    query = weather.follow_match_weather(
        feeds.stream("fixtures"), feeds.stream("match_results"), str(tmp_path)
    )
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
