import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from formline.operators import columns
from formline.operators.lookups import attach_region, canonical_names
from formline.operators.reshape import flatten, pack, unpack, union_by_name
from formline.sources.schemas import TEAM_ALIASES, VENUE_REGIONS
from formline.sources.tables import create_local_df
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    ("operator", "argument"),
    [
        (columns.select_columns, ["absent"]),
        (columns.drop_columns, ["absent"]),
        (columns.rename_columns, {"absent": "other"}),
        (columns.select_as, {"other": "absent"}),
    ],
)
def test_unknown_column_raises_schema_error(spark, operator, argument):
    with pytest.raises(columns.SchemaError, match="absent"):
        operator(spark.range(1), argument)


def test_rename_columns_allows_swaps_and_rejects_collisions(spark):
    df = spark.sql("SELECT 1 AS a, 2 AS b")
    assert columns.rename_columns(df, {"a": "b", "b": "a"}).first().asDict() == {
        "b": 1,
        "a": 2,
    }
    with pytest.raises(columns.SchemaError, match="collide"):
        columns.rename_columns(df, {"a": "B"})


def test_column_matching_two_prefixes_is_transformed_once(spark):
    df = spark.sql("SELECT 1 AS marks, 1 AS marks_on_lead, 1 AS goals")
    assert columns.transform_columns_by_prefix(
        df, ["marks", "marks_on_lead"], lambda col: col + 1
    ).first() == (2, 2, 1)


def test_transform_columns_by_type_skips_other_types(spark):
    df = spark.sql("SELECT 'a' AS `team.name`, 1 AS goals")
    assert columns.transform_columns_by_type(df, StringType, F.upper).first() == (
        "A",
        1,
    )


def test_fill_zero_preserves_types_keys_and_infinities(spark):
    rows = [(None, None, None, None), ("k", math.nan, 1, ""), ("k", math.inf, 2, "x")]
    df = create_local_df(spark, rows, "key string, real double, whole int, text string")
    filled_df = columns.fill_zero(df, keep=["key"])
    assert filled_df.dtypes == df.dtypes
    assert_same_rows(
        filled_df, [(None, 0.0, 0, "0"), ("k", 0.0, 1, ""), ("k", math.inf, 2, "x")]
    )


def test_flatten_names_leaf_columns_by_path(spark):
    nested_df = spark.sql(
        "SELECT struct(struct(double('NaN') AS c) AS b) AS a, CAST(NULL AS STRUCT<e INT>) AS d, array(1) AS `f.g`"
    )
    assert flatten(nested_df).first().asDict() == {
        "a_b_c": None,
        "d_e": None,
        "f_g": [1],
    }


def test_flatten_rejects_column_name_collisions(spark):
    with pytest.raises(columns.SchemaError, match="team_name"):
        flatten(spark.sql("SELECT struct('a' AS name) AS team, 'b' AS team_name"))


def test_pack_unpack_round_trip(spark):
    df = create_local_df(
        spark,
        [("home", 1.0, None, 7), (None, None, None, 8)],
        "side string, x double, y double, z int",
    )
    packed_df = pack(df, {"both": ["x", "y"]}, null_with={"both": "side"})
    assert_same_rows(packed_df, [("home", [1.0, None], 7), (None, None, 8)])
    assert unpack(packed_df, {"both": ["x", "y"]}).columns == df.columns
    assert_same_rows(unpack(packed_df, {"both": ["x", "y"]}), df)


def test_union_by_name_keeps_duplicates_and_fills_missing_columns(spark):
    first_df = spark.sql("SELECT 1 AS a, 2 AS b")
    second_df = spark.sql("SELECT 3 AS c, 4 AS a")
    assert_same_rows(
        union_by_name([first_df, first_df, second_df]),
        [(1, 2, None), (1, 2, None), (4, None, 3)],
    )


@pytest.mark.parametrize(
    "max_broadcast_bytes", [2**20, 0], ids=["broadcast", "shuffled"]
)
def test_aliases_resolve_by_exact_match_without_chaining(spark, max_broadcast_bytes):
    aliases_df = create_local_df(
        spark, [("Old Ash", "Ash Owls"), ("Ash Owls", "Ash")], TEAM_ALIASES
    )
    rows = [
        ("Old Ash", 1, "Ash Owls"),
        ("Old Ash", 1, "Ash Owls"),
        ("ash owls", 2, None),
    ]
    df = create_local_df(spark, rows, "team string, goals int, surname string")
    resolved_df = canonical_names(
        df, aliases_df, max_broadcast_bytes=max_broadcast_bytes
    )
    assert resolved_df.columns == df.columns
    assert_same_rows(
        resolved_df,
        [("Ash Owls", 1, "Ash"), ("Ash Owls", 1, "Ash"), ("ash owls", 2, None)],
    )


def test_attach_region_uses_first_matching_rule(spark):
    rules_df = create_local_df(
        spark, [(2, "Oval", "A"), (1, "Oval", "B")], VENUE_REGIONS
    )
    expected = [("Oval", "B"), ("oval", None), (None, None)]
    assert_same_rows(
        attach_region(create_local_df(spark, expected, "venue string"), rules_df),
        expected,
    )
