"""Test the physical plan properties that determine whether the jobs scale on a cluster."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from formline import workspace
from formline.metrics import BASIC_PROFILE, select_measures
from formline.operators.buckets import TeamBuckets
from formline.operators.lookups import canonical_names
from formline.operators.sides import attach_sides, suffixed, unpivot_sides
from formline.plans.features import match_features
from formline.plans.form import team_form
from formline.plans.history import compute_head_to_head, build_team_matches
from formline.plans.lineups import experienced_team_stats
from formline.plans.players import clean_player_stats
from formline.plans.team_stats import (
    filter_players_for_matches,
    aggregate_team_stats,
    team_totals,
)
from formline.sources.dumps import parse_lines
from formline.sources.feeds import Feeds
from formline.streaming.results import recent_goals
from tests.compare import assert_same_rows
from tests.league import fixture, player, write_feeds

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
AGGRESSIVE_SKEW_JOIN = {
    **NO_BROADCAST,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan_of(capsys, settings):
    def get_physical_plan(df):
        with settings({"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_physical_plan


@pytest.fixture
def one_match_listed_often(spark):
    team_exprs = [
        "IF(id < 19900, 'A', 'A' || id) AS hteam",
        "IF(id < 19900, 'B', 'B' || id) AS ateam",
    ]
    return spark.range(20_000).selectExpr(
        "id", "2023 AS year", "1 AS round", *team_exprs, "1 AS hscore", "0 AS ascore"
    )


def test_form_uses_two_shuffles_and_one_sort_for_all_metrics(sample, plan_of):
    plan = plan_of(team_form(aggregate_team_stats(sample.players, sample.aliases)))
    assert (
        plan.count("Exchange hashpartitioning"),
        plan.count("Sort ["),
        plan.count("Window ["),
    ) == (2, 1, 2)
    assert "SinglePartition" not in plan and "Python" not in plan


def test_wide_aggregate_uses_whole_stage_codegen(sample, plan_of, settings):
    with settings({"spark.sql.adaptive.enabled": "false"}):
        plan = plan_of(aggregate_team_stats(sample.players, sample.aliases))
    assert re.search(r"\*\(\d+\) HashAggregate.*partial_sum", plan)


def test_scan_prunes_columns_and_pushes_down_filters(sample, plan_of):
    plan = plan_of(
        aggregate_team_stats(
            sample.for_seasons([2023]).players, sample.aliases, select_measures("goals")
        )
    )
    assert "EqualTo(year,2023)" in plan and "In(teamStatus" in plan
    assert (
        "<year:int,round:struct<roundNumber:int>,team:struct<name:string>,teamStatus:string,goals:double>"
        in plan
    )


def test_player_rows_are_aggregated_before_shuffle_with_large_alias_table(
    awkward, plan_of, settings
):
    compute_totals = partial(
        team_totals, awkward.players, awkward.aliases, BASIC_PROFILE
    )
    with settings(NO_BROADCAST):
        plan = plan_of(compute_totals(max_broadcast_bytes=10))
    operators_above_scan = re.findall(
        r"HashAggregate|Exchange|Join", plan[: plan.index("player_stats.parquet")]
    )
    assert operators_above_scan[-1] == "HashAggregate" and "Broadcast" not in plan
    assert_same_rows(compute_totals(max_broadcast_bytes=10), compute_totals())


def test_aliases_are_broadcast_only_below_size_threshold(sample, plan_of, settings):
    with settings(NO_BROADCAST):
        assert "Exchange hashpartitioning" not in plan_of(
            clean_player_stats(sample.players, sample.aliases)
        )
        assert "Broadcast" not in plan_of(
            canonical_names(sample.fixtures, sample.aliases, max_broadcast_bytes=10)
        )


def test_only_columns_with_many_aliases_are_shuffled(sample, plan_of, settings):
    names_df = sample.players.select("team_name", "teamStatus", "venue_name")
    with settings(NO_BROADCAST):
        resolved_df = canonical_names(names_df, sample.aliases, max_broadcast_bytes=100)
        plan = plan_of(resolved_df)
    assert set(re.findall(r"hashpartitioning\((\w+)", plan)) == {"team_name", "_alias"}
    assert_same_rows(resolved_df, canonical_names(names_df, sample.aliases))


def test_null_player_ids_are_filtered_before_debut_join(
    sample, plan_of, settings, monkeypatch
):
    monkeypatch.setattr("formline.plans.lineups.stage", lambda df: df)
    with settings(NO_BROADCAST):
        plan = plan_of(
            experienced_team_stats(
                sample.players, sample.aliases, select_measures("goals")
            )
        )
    scans = [
        line for line in plan.splitlines() if "FileScan" in line and "playerId" in line
    ]
    assert len(scans) == 3 and all(
        "IsNotNull(player.playerId)" in scan for scan in scans
    )
    assert sum("goals:double" in scan for scan in scans) == 1


def test_metrics_are_never_shuffled_by_player(awkward, plan_of, settings):
    compute_stats = partial(
        experienced_team_stats,
        awkward.players,
        awkward.aliases,
        select_measures("goals"),
    )
    broadcast_result = compute_stats().toArrow()
    with settings(NO_BROADCAST):
        shuffled_df = compute_stats()
        exchanges = re.findall(r"Exchange hashpartitioning.*", plan_of(shuffled_df))
        assert_same_rows(shuffled_df, broadcast_result)
    assert exchanges and not any("playerId" in exchange for exchange in exchanges)


def test_attach_sides_scans_fixtures_and_each_side_once(sample, plan_of):
    stats_df = aggregate_team_stats(
        sample.players, sample.aliases, select_measures("goals")
    )
    scans = re.findall(
        r"FileScan .*", plan_of(attach_sides(sample.fixtures, stats_df, suffixed))
    )
    assert sum("fixtures.parquet" in scan for scan in scans) == 1
    assert [
        re.findall(r"= (home|away)\)", scan) for scan in scans if "goals:double" in scan
    ] == [["home"], ["away"]]


def test_filters_players_to_team_and_its_opponents(spark, tmp_path):
    sides = [
        (1, "Owls"),
        (9, "Ash"),
        (1, "Birch"),
        (2, "Birch"),
        (1, "Cedar"),
        (9, None),
    ]
    tables = {
        "fixtures": [fixture(1)],
        "team_aliases": [{"alias_name": "Owls", "canonical_name": "Ash"}],
    }
    feeds = Feeds(
        spark,
        write_feeds(
            tmp_path, player_stats=[player(*side, "home") for side in sides], **tables
        ),
    )
    filtered_df = filter_players_for_matches(
        feeds.players, feeds.aliases, feeds.fixtures, "Ash"
    )
    assert_same_rows(filtered_df.select("round", "team"), [*sides[:3], (9, None)])


def test_hot_fixture_key_uses_skew_join_for_both_sides(
    one_match_listed_often, plan_of, settings
):
    sides_df = build_team_matches(
        one_match_listed_often.selectExpr(
            "*", "'' AS localtime", "1 AS hgoals", "1 AS agoals"
        )
    )
    team_df = sides_df.selectExpr(
        "2023 AS year", "1 AS round", "team", "home_or_away AS teamStatus"
    ).distinct()
    with settings(AGGRESSIVE_SKEW_JOIN):
        joined_df = attach_sides(one_match_listed_often, team_df, suffixed)
        assert len(joined_df.collect()) == 20_000
    assert plan_of(joined_df).count("Join(skew=true)") >= 2


def test_bucketed_form_adds_no_shuffle_on_write_or_read(
    spark, sample, plan_of, settings, monkeypatch
):
    def capture_plan(
        scratch, df, *args, stage_in_buckets=workspace.Scratch.stage_in_buckets
    ):
        write_plans.append(plan_of(df))
        return stage_in_buckets(scratch, df, *args)

    write_plans = []
    form_df = team_form(
        aggregate_team_stats(sample.players, sample.aliases, select_measures("goals"))
    )
    monkeypatch.setattr(workspace.Scratch, "stage_in_buckets", capture_plan)
    with settings(NO_BROADCAST):
        plan_lines = plan_of(
            match_features(sample.fixtures, sample.venue_rules, form_df)
        ).splitlines()
    scan_indices = [
        i
        for i, line in enumerate(plan_lines)
        if "FileScan" in line and "cum_metrics" in line
    ]
    assert (
        len(scan_indices) == 2
        and write_plans[0].count("Exchange hashpartitioning") == 2
        and not spark.catalog.listTables()
    )
    for i in scan_indices:
        assert (
            "Bucketed: true" in plan_lines[i]
            and re.findall(r"Sort |Exchange ", "".join(plan_lines[:i]))[-1] == "Sort "
        )


def test_skewed_team_fixtures_are_distributed_across_buckets(
    one_match_listed_often, settings
):
    sides_df = unpivot_sides(one_match_listed_often, ["year", "round"]).distinct()
    team_df = sides_df.union(sides_df.withColumn("round", F.lit(None))).withColumn(
        "goals", F.hash("team", "round")
    )
    buckets = TeamBuckets(one_match_listed_often, block_rows=200)
    with settings(NO_BROADCAST):
        joined_df = attach_sides(
            one_match_listed_often, team_df, suffixed, store=buckets
        )
        partition_counts = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 20_000 / 4
    assert_same_rows(joined_df, attach_sides(one_match_listed_often, team_df, suffixed))


def test_head_to_head_uses_skew_join_for_hot_team_pair(
    one_match_listed_often, plan_of, settings
):
    with settings(AGGRESSIVE_SKEW_JOIN):
        head_to_head_df = compute_head_to_head(one_match_listed_often)
        assert len(head_to_head_df.collect()) == 20_000
    assert "Join(skew=true)" in plan_of(head_to_head_df)


def test_recent_goals_applies_window_group_limit_before_shuffle(sample, plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan_of(recent_goals(build_team_matches(sample.fixtures))),
    )


def test_each_line_is_parsed_once(sample, plan_of):
    assert plan_of(parse_lines(sample.dumps)).count("from_json") == 1


def test_intermediate_results_are_staged_in_shared_folder(spark):
    shared_folder = spark.conf.get(workspace.SHARED_FOLDER_SETTING)
    assert shared_folder in workspace.get_shared_folder(spark)
    assert all(
        shared_folder in path for path in workspace.stage(spark.range(3)).inputFiles()
    )


def test_local_temporary_folder_is_rejected_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace._create_temporary_folder("yarn")
