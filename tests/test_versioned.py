import shutil
from contextlib import nullcontext
from datetime import datetime
from pathlib import Path

import pytest

from formline.cli import main
from formline.jobs import archive
from formline.sources.feeds import Feeds
from formline.sources.folders import Location
from formline.sources.schemas import INT, struct
from formline.sources.tables import create_local_df
from formline.sources.versioned import ConcurrentWriteError, VersionedTable
from tests.compare import assert_same_rows
from tests.league import fixture, player, update, write_feeds

SCHEMA = struct(id=INT, year=INT, edit=INT)
INITIAL_ROWS = [(1, 2021, 1), (2, 2022, 1), (3, 2022, 1), (4, 2023, 1)]
UPSERT_ROWS = [(2, 2022, 2), (4, 2024, 2)]
ROWS_AFTER_UPSERT = [(1, 2021, 1), (3, 2022, 1), *UPSERT_ROWS]


@pytest.fixture
def table(spark, tmp_path):
    versioned_table = VersionedTable(spark, f"{tmp_path}/table", SCHEMA)
    versioned_table.replace_seasons(create_local_df(spark, INITIAL_ROWS, SCHEMA))
    return versioned_table


def merge(table, rows):
    table.merge_newest(create_local_df(table.spark, rows, SCHEMA), ["id"], ["edit"])


def file_mtimes(table):
    return {
        path: path.stat().st_mtime_ns for path in Path(table.path).rglob("*.parquet")
    }


def test_all_versions_stay_readable_and_data_files_are_immutable(table):
    mtimes = file_mtimes(table)
    files_2021 = table.read([2021]).inputFiles()
    merge(table, UPSERT_ROWS)
    assert_same_rows(table.read(), ROWS_AFTER_UPSERT)
    assert_same_rows(table.read(version=0), INITIAL_ROWS)
    assert_same_rows(table.read([2023, 2024], version=0), INITIAL_ROWS[3:])
    assert (
        mtimes.items() < file_mtimes(table).items()
        and table.read([2021]).inputFiles() == files_2021
    )
    assert all("year=2021" in path for path in files_2021) and table.seasons() == [
        2021,
        2022,
        2024,
    ]
    assert table.read([2023]).schema == SCHEMA and table.read([2023]).isEmpty()
    with pytest.raises(LookupError, match="no version 2"):
        table.read(version=2)


def test_change_feed_pairs_old_and_new_rows_and_scans_only_rewritten_partitions(
    spark, table
):
    merge(table, UPSERT_ROWS)
    table.replace_seasons(
        create_local_df(spark, [(2, 2022, 2), (5, 2022, None)], SCHEMA)
    )
    changes_df = table.changes(["id"])
    expected = [
        (1, 2, 2022, 2022),
        (1, 4, 2023, 2024),
        (2, 3, 2022, None),
        (2, 5, None, 2022),
    ]
    assert_same_rows(
        changes_df.selectExpr("version", "id", "old.year AS was", "new.year"), expected
    )
    assert not any("year=2021" in path for path in changes_df.inputFiles())


@pytest.mark.parametrize(
    "is_published, left", [(False, INITIAL_ROWS), (True, ROWS_AFTER_UPSERT)]
)
def test_interrupted_commit_is_atomic_and_retry_is_idempotent(
    table, monkeypatch, is_published, left
):
    def fail_on_publish(manifest, text, original_publish=Location.publish_text):
        if is_published:
            original_publish(manifest, text)
        raise InterruptedError

    def rewrite():
        table.rewrite_seasons(
            [2022, 2023],
            lambda _: create_local_df(table.spark, ROWS_AFTER_UPSERT[1:], SCHEMA),
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "publish_text", fail_on_publish)
        rewrite()
    assert_same_rows(table.read(), left)
    rewrite()
    assert_same_rows(table.read(), ROWS_AFTER_UPSERT)
    assert (table.version().number, len(table.unused_folders())) == (
        1,
        int(not is_published),
    )


def test_task_failure_during_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(8).selectExpr(
        "int(id) AS id", "2022 AS year", "IF(id = 7, raise_error('lost'), 1) AS edit"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace_seasons(failing_df)
    assert_same_rows(table.read(), INITIAL_ROWS)


def test_reads_before_and_during_write_see_last_committed_snapshot(table, monkeypatch):
    def read_then_publish(manifest, text, original_publish=Location.publish_text):
        assert_same_rows(table.read(), INITIAL_ROWS)
        return original_publish(manifest, text)

    snapshot_df = table.read()
    monkeypatch.setattr(Location, "publish_text", read_then_publish)
    merge(table, UPSERT_ROWS)
    assert_same_rows(snapshot_df, INITIAL_ROWS)
    assert_same_rows(table.read(), ROWS_AFTER_UPSERT)


def test_repeated_or_empty_write_is_noop(spark, table):
    table.replace_seasons(
        create_local_df(spark, [(None, 2022, 7), (8, 2022, 1)], SCHEMA)
    )
    mtimes = file_mtimes(table)
    for rows in ([(8, 2022, 1), (None, 2022, 7)], []):
        table.replace_seasons(create_local_df(spark, rows, SCHEMA))
    assert table.version().number == 1 and file_mtimes(table) == mtimes
    table.replace_seasons(
        create_local_df(spark, [(7, 2022, None), (8, 2022, 1)], SCHEMA)
    )
    assert (
        table.version().number == 2 and len(table.unused_folders(oldest_wanted=2)) == 1
    )


def test_conflicting_write_fails_without_overwriting_earlier_commit(table):
    def rewrite_with_concurrent_merge(existing_df):
        merge(table, UPSERT_ROWS)
        return existing_df.filter("id = 3")

    with pytest.raises(ConcurrentWriteError):
        table.rewrite_seasons([2022], rewrite_with_concurrent_merge)
    assert_same_rows(table.read(), ROWS_AFTER_UPSERT)
    assert table.unused_folders() == []


@pytest.mark.parametrize(
    "rival, left",
    [
        ((7, 2021, 2), [(9, 2022, 2), INITIAL_ROWS[3]]),
        ((7, 2022, 2), INITIAL_ROWS[::3]),
    ],
)
def test_concurrent_replacements_conflict_only_on_same_partition(
    spark, table, monkeypatch, rival, left
):
    def publish_after_concurrent_write(manifest, text):
        monkeypatch.undo()
        table.replace_seasons(create_local_df(spark, [rival], SCHEMA))
        return manifest.publish_text(text)

    monkeypatch.setattr(Location, "publish_text", publish_after_concurrent_write)
    with pytest.raises(ConcurrentWriteError) if rival[1] == 2022 else nullcontext():
        table.replace_seasons(create_local_df(spark, [(9, 2022, 2)], SCHEMA))
    assert_same_rows(table.read(), [rival, *left])
    assert table.unused_folders() == []


def test_restore_rolls_back_selected_or_all_seasons_without_rewriting_data(table):
    merge(table, UPSERT_ROWS)
    mtimes = file_mtimes(table)
    table.restore(0, [2022])
    assert_same_rows(table.read(), [*INITIAL_ROWS[:3], UPSERT_ROWS[1]])
    for _ in range(2):
        table.restore(0)
    assert_same_rows(table.read(), INITIAL_ROWS)
    assert_same_rows(table.read(version=1), ROWS_AFTER_UPSERT)
    assert table.version().number == 3 and file_mtimes(table) == mtimes

    (unused_dir,) = table.unused_folders(oldest_wanted=3)
    shutil.rmtree(unused_dir)
    with pytest.raises(LookupError, match="expired"):
        table.restore(1)
    assert_same_rows(table.read(), INITIAL_ROWS)


def test_restore_command_rolls_back_season_replacement(spark, tmp_path):
    input_dir = write_feeds(
        tmp_path / "in",
        fixtures=[fixture(1), fixture(2, 2)],
        fixture_updates=[update(1, 9)],
    )
    main(["archive", "--input", input_dir, "--output", str(tmp_path)])
    main(
        [
            "replace-season",
            "--input",
            input_dir,
            "--output",
            str(tmp_path),
            "--season",
            "2023",
        ]
    )
    archive_table = archive.get_fixture_archive(spark, str(tmp_path))
    assert_same_rows(archive_table.read().select("id"), [(9,)])
    main(["restore", "--output", str(tmp_path), "--version", "0"])
    assert_same_rows(archive_table.read().select("id"), [(1,), (2,)])


def test_history_resumes_and_time_travel_reproduces_features(spark, tmp_path):
    def make_year_end_update(year, /, *args, **overrides):
        return update(*args, received=datetime(year, 12, 31, 23, 59), **overrides)

    def run_cli(command, input_dir, *options):
        main([command, "--input", str(input_dir), "--output", str(tmp_path), *options])

    updates = [
        make_year_end_update(2023, 1, 1, 1, hscore=40, year=2024),
        make_year_end_update(2023, 2, 3),
        make_year_end_update(2024, 3, 1, 0),
    ]
    input_dir = write_feeds(
        tmp_path / "in", fixtures=[fixture(1), fixture(2, 2)], fixture_updates=updates
    )
    run_cli("history", input_dir)
    write_feeds(
        tmp_path / "in",
        fixture_updates=[
            *updates,
            make_year_end_update(2025, 4, 2, 5, round_number=2, venue=""),
        ],
    )
    for _ in range(2):
        run_cli("history", input_dir)
    assert archive.get_fixture_archive(spark, str(tmp_path)).version().number == 3
    expected = [
        (1, 2023, 1, 2024, "changed", ["year", "hscore"], 1, 0),
        (1, 2023, 3, 2023, "inserted", [], None, 1),
        (3, 2025, 2, 2023, "changed", ["venue"], 1, 1),
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/changed_matches"), expected)

    write_feeds(
        tmp_path, player_stats=[player(1, "Ash", "home"), player(1, "Birch", "away")]
    )
    run_cli("features", tmp_path, "--archive-version", "0")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/match_features").select("id", "home_win"),
        [(1, 1)],
    )
    with pytest.raises(ValueError, match="not an archive"):
        Feeds(spark, input_dir, archive_version=0).fixtures.collect()
