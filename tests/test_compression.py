"""Tests for the Parquet compression codec that the feature jobs use for their wide tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from formline.jobs import features
from formline.session import zstd_writes
from formline.sources.feeds import Feeds
from formline.workspace import Scratch
from tests.compare import assert_same_rows
from tests.league import fixture, player, update, write_feeds

CODEC = "spark.sql.parquet.compression.codec"

JOBS = {
    "build": features.build_match_features,
    "replace": lambda feeds, output: features.replace_season_features(
        feeds, output, [2023]
    ),
    "refresh": features.refresh_match_features,
}


def read_parquet_codecs(directory: Path) -> set[str]:
    footers = map(pq.read_metadata, directory.rglob("part-*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


@pytest.mark.parametrize("job", JOBS)
def test_staged_form_and_feature_table_use_zstd(spark, tmp_path, monkeypatch, job):
    staging_paths = (f"{tmp_path}/staged/{i}" for i in range(100))
    monkeypatch.setattr(Scratch, "_new_path", lambda _: next(staging_paths))
    sides = (("Ash", "home", 3.0), ("Birch", "away", 5.0))
    input_dir = write_feeds(
        tmp_path / "in",
        fixtures=[fixture(1, 1), fixture(2, 2)],
        player_stats=[
            player(round_number, team, side, goals=goals)
            for round_number in (1, 2)
            for team, side, goals in sides
        ],
        fixture_updates=[update(1, 1)],
    )
    table = JOBS[job](Feeds(spark, input_dir), f"{tmp_path}/out")

    assert_same_rows(
        table.read().select("id", "goals_x", "cum_goals_y"),
        [(1, 0.0, 0.0), (2, 3.0, 2.5)],
    )
    (form_dir,) = {
        file.parent
        for file in tmp_path.glob("staged/*/part-*")
        if "cum_metrics" in pq.read_schema(file).names
    }
    assert (
        read_parquet_codecs(form_dir)
        == read_parquet_codecs(tmp_path / "out")
        == {"ZSTD"}
    )
    assert spark.conf.get(CODEC, None) is None


def test_zstd_writes_respects_configured_session_codec(spark, tmp_path, settings):
    with settings({CODEC: "gzip"}):
        with zstd_writes(spark):
            spark.range(1).write.parquet(f"{tmp_path}/rows")
        assert spark.conf.get(CODEC) == "gzip"
    assert read_parquet_codecs(tmp_path) == {"GZIP"}
