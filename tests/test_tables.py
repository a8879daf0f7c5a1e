import math
import shutil
from pathlib import Path

import pytest

from formline.sources import tables
from formline.sources.folders import Location
from formline.sources.schemas import DOUBLE, INT, struct
from formline.sources.tables import (
    DeliveryLog,
    MergeOnReadTable,
    SeasonTable,
    create_local_df,
)
from tests.compare import assert_same_rows

SCHEMA = struct(id=INT, year=INT, version=INT)
INITIAL_ROWS = [(1, 2021, 1), (2, 2022, 1), (3, 2022, 1), (4, 2023, 1)]


@pytest.fixture
def table(spark, tmp_path):
    season_table = SeasonTable(spark, f"{tmp_path}/table", SCHEMA)
    season_table.overwrite(create_local_df(spark, INITIAL_ROWS, SCHEMA))
    return season_table


def file_mtimes(table, season):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(table.path, f"year={season}").iterdir()
    }


def merge(table, rows):
    table.merge_newest(create_local_df(table.spark, rows, SCHEMA), ["id"], ["version"])


def test_reading_one_season_prunes_other_partitions(table):
    season_df = table.read([2022])
    assert all("year=2022" in path for path in season_df.inputFiles())
    assert_same_rows(season_df, INITIAL_ROWS[1:3])


def test_missing_season_returns_empty_df_with_table_schema(table):
    assert table.read([1999]).schema == SCHEMA
    assert table.read([1999]).isEmpty()


def test_replace_seasons_leaves_other_partitions_untouched(spark, table):
    mtimes_before = file_mtimes(table, 2021)
    table.replace_seasons(create_local_df(spark, [(9, 2022, 1)], SCHEMA))
    table.replace_seasons(create_local_df(spark, [], SCHEMA))
    assert file_mtimes(table, 2021) == mtimes_before
    assert_same_rows(table.read(), [(1, 2021, 1), (9, 2022, 1), (4, 2023, 1)])


def test_merge_moves_row_between_partitions_idempotently(table):
    mtimes_before = file_mtimes(table, 2021)
    for _ in range(2):
        merge(table, [(4, 2024, 2), (2, 2022, 0), (5, 2022, 1), (5, 2022, 1)])
        assert_same_rows(table.read(), [*INITIAL_ROWS[:3], (4, 2024, 2), (5, 2022, 1)])
    assert file_mtimes(table, 2021) == mtimes_before
    assert not list(Path(table.path).glob("_staging/*"))


def test_interrupted_partition_swap_loses_no_rows(table, monkeypatch):
    def fail_between_delete_and_rename(*_):
        shutil.rmtree(Path(table.path, "year=2022"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "_replace_partitions", fail_between_delete_and_rename)
        merge(table, [(2, 2022, 2), (4, 2022, 2)])
    assert_same_rows(
        table.read(), [(1, 2021, 1), (2, 2022, 2), (3, 2022, 1), (4, 2022, 2)]
    )
    assert_same_rows(table.read([2021, 2023]), INITIAL_ROWS[:1])

    merge(table, [(2, 2022, 2), (4, 2022, 2)])
    merge(table, [(3, 2022, 3)])
    table.recover()
    assert_same_rows(
        table.read(), [(1, 2021, 1), (2, 2022, 2), (3, 2022, 3), (4, 2022, 2)]
    )


@pytest.mark.parametrize("is_staged", [False, True])
def test_replace_seasons_is_atomic_when_interrupted(
    spark, table, monkeypatch, is_staged
):
    def fail(*_):
        raise InterruptedError

    def fail_after_first_partition(
        df, *args, original_replace=tables._replace_partitions
    ):
        original_replace(df.filter("year = 2022"), *args)
        shutil.rmtree(Path(table.path, "year=2023"))
        fail()

    new_rows = [(8, 2022, 2), (9, 2023, 2)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "_replace_partitions", fail_after_first_partition)
        if not is_staged:
            patch.setattr(Location, "touch", fail)
        table.replace_seasons(create_local_df(spark, new_rows, SCHEMA))
    expected = [INITIAL_ROWS[0], *new_rows] if is_staged else INITIAL_ROWS
    assert_same_rows(table.read(), expected)
    assert_same_rows(table.read([2023]), expected[-1:])
    table.recover()
    assert_same_rows(spark.read.parquet(table.path).select(*SCHEMA.names), expected)


def test_write_table_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        tables.write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_upsert_deletes_a_key_without_new_rows(spark, table):
    replaced_keys_df = create_local_df(
        spark, [(2022, 2), (2022, 3)], "year int, id int"
    )
    table.upsert(create_local_df(spark, [(2, 2022, 7)], SCHEMA), replaced_keys_df)
    assert_same_rows(table.read(), [(1, 2021, 1), (2, 2022, 7), (4, 2023, 1)])


def test_delivery_log_deduplicates_rows_across_replays(spark, tmp_path):
    schema = struct(id=INT, year=INT, value=DOUBLE)
    log = DeliveryLog(spark, f"{tmp_path}/log", schema)
    first = [(1, 2023, math.nan), (2, 2023, None)]
    second = [(1, 2023, 5.0), (3, 2024, 1.0)]
    for delivery_id, rows in [
        (0, first * 2),
        (1, first + second),
        (1, first + second),
        (2, second),
    ]:
        log.append_new(create_local_df(spark, rows, schema), delivery_id, key="id")
    assert_same_rows(log.read(), first + second)
    assert_same_rows(log.read(without=0), second)


def test_delivery_log_keeps_distinct_rows_on_hash_collision(spark, tmp_path):
    # Spark's hash functions skip nulls, so these three rows collide.
    schema = struct(id=INT, year=INT, kicks=DOUBLE, marks=DOUBLE, goals=DOUBLE)
    rows = [
        (1, 2023, 4.0, None, None),
        (1, 2023, None, 4.0, None),
        (1, 2023, None, None, 4.0),
    ]
    log = DeliveryLog(spark, f"{tmp_path}/log", schema, rebalance=False)
    log.append_new(create_local_df(spark, rows[:2] * 2, schema), 0, key="id")
    bigint_id_df = create_local_df(spark, rows, schema).selectExpr(
        "* EXCEPT (id)", "bigint(id) AS id"
    )
    log.append_new(bigint_id_df, 1, key="id")
    assert_same_rows(log.read(), rows)


def test_delivery_log_and_merge_on_read_table_are_compacted(
    spark, tmp_path, table, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_AFTER_WRITES", 3)
    live_table = MergeOnReadTable(table, ["id"], ["version"])
    log = DeliveryLog(spark, f"{tmp_path}/log", SCHEMA)
    updates = [(4, 2022, 5), (2, 2022, 2), (2, 2022, 0), (2, 2022, 3)]
    for delivery_id, row in enumerate(updates):
        live_table.upsert(create_local_df(spark, [row], SCHEMA))
        log.append(create_local_df(spark, [row], SCHEMA), delivery_id)
    assert_same_rows(
        live_table.read(), [(1, 2021, 1), (2, 2022, 3), (3, 2022, 1), (4, 2022, 5)]
    )
    assert_same_rows(log.read(), updates)
    assert (table.read([2022]).count(), len(log.read().inputFiles())) == (3, 2)
