import json
import math

import pytest
from pyspark.sql import functions as F

from formline.operators.columns import SchemaError
from formline.operators.reshape import flatten
from formline.sources.feeds import Feeds
from formline.sources.landed import read_landed
from formline.sources.schemas import FIXTURES, MATCH_RESULTS
from tests.compare import assert_same_rows

RESULT = {
    "id": 1,
    "year": 2023,
    "venue": {"name": "Oval", "state": None},
    "weather": {"kind": "rain", "tempInCelsius": 18, "description": ""},
    "periods": [],
}
PERIOD = {"periodNumber": 1, "hgoals": 2, "agoals": 3, "hbehinds": 4, "abehinds": 5}


@pytest.fixture
def nested_players(spark, awkward_folder):
    return spark.read.parquet(f"{awkward_folder}/player_stats.parquet").coalesce(1)


@pytest.fixture
def load(spark, tmp_path):
    """Return a function that writes each record to its own JSON file and reads them all as match results."""

    def write_and_read(*records):
        for i, record in enumerate(records):
            (tmp_path / f"{i}.json").write_text(
                record if isinstance(record, str) else json.dumps(record)
            )
        return read_landed(spark, str(tmp_path), MATCH_RESULTS, "json")

    return write_and_read


@pytest.mark.parametrize("broken_name", ["a.json", "z.json"])
def test_missing_nested_key_raises_regardless_of_file_order(
    spark, tmp_path, nested_players, broken_name
):
    feed_dir = tmp_path / "player_stats.json"
    nested_players.write.json(str(feed_dir), ignoreNullFields=False)
    record = json.loads(next(feed_dir.glob("*.json")).read_text().split("\n")[0])
    del record["round"]["roundNumber"]
    (feed_dir / broken_name).write_text(json.dumps(record))
    with pytest.raises(SchemaError, match=rf"{broken_name}: round\.roundNumber$"):
        Feeds(spark, str(tmp_path)).players.collect()


def test_omitted_optional_fields_are_read_as_null(spark, tmp_path, sample_folder):
    players_df = spark.read.parquet(f"{sample_folder}/player_stats.parquet").coalesce(1)
    legacy_df = players_df.withColumn(
        "extendedStats", players_df.extendedStats.dropFields("kickins")
    )
    for variant_df in (players_df, legacy_df, players_df.drop("extendedStats")):
        variant_df.write.json(f"{tmp_path}/player_stats.json", "append")
    loaded_df = Feeds(spark, str(tmp_path)).players
    assert loaded_df.schema == flatten(players_df).schema
    count_exprs = [
        "count(1)",
        "count(extendedStats_spoils)",
        "count(extendedStats_kickins)",
        "count(gamesPlayed)",
    ]
    row_count, spoils_count, kickins_count, _ = (
        flatten(players_df).selectExpr(*count_exprs).first()
    )
    assert loaded_df.selectExpr(*count_exprs).first() == (
        3 * row_count,
        2 * spoils_count,
        kickins_count,
        0,
    )


def test_null_object_is_accepted_but_empty_object_raises(load):
    assert (
        load(RESULT, RESULT | {"weather": None}).filter("weather_kind IS NULL").count()
        == 1
    )
    with pytest.raises(SchemaError, match=r"1\.json: venue\.name, venue\.state"):
        load(RESULT, RESULT | {"venue": {}})


@pytest.mark.parametrize(
    "change, complaint",
    [
        ({"year": 2023.5}, "year.*2023.5"),
        ({"year": "2023"}, "year.*VALUE_STRING"),
        ({"year": 2**40}, "out of range"),
        (
            {"weather": RESULT["weather"] | {"tempInCelsius": True}},
            "tempInCelsius.*true",
        ),
        ({"venue": "Oval"}, "venue.*Oval"),
        ({"periods": [{"hgoals": 2.5}]}, "hgoals.*2.5"),
    ],
)
def test_type_mismatch_raises_instead_of_coercing(load, change, complaint):
    with pytest.raises(Exception, match=complaint):
        load(RESULT, RESULT | change)


def test_key_missing_from_all_array_elements_in_file_raises(load):
    partial_period = {name: value for name, value in PERIOD.items() if name != "hgoals"}
    assert (
        load(
            RESULT | {"periods": [partial_period, PERIOD]}, RESULT | {"periods": [None]}
        ).count()
        == 2
    )
    with pytest.raises(SchemaError, match=r"1\.json: periods\[\]\.hgoals$"):
        load(
            RESULT | {"periods": [PERIOD]}, RESULT | {"periods": [None, partial_period]}
        )


def test_struct_arrays_resolve_by_name_and_keep_extra_fields_in_parquet_and_json(
    spark, tmp_path, load
):
    def load_as_parquet(name, periods_expr):
        df = spark.read.json(f"{tmp_path}/*.json").withColumn(
            "periods", F.expr(periods_expr)
        )
        df.write.parquet(f"{tmp_path}/{name}")
        return read_landed(spark, f"{tmp_path}/{name}", MATCH_RESULTS)

    period_arrays = [
        [PERIOD | {"wind": "gale"}, None, PERIOD],
        [PERIOD | {"wind": "calm"}],
        None,
    ]
    json_df = load(
        *(
            RESULT | {"id": n, "periods": periods}
            for n, periods in enumerate(period_arrays)
        )
    )
    expected = [
        (0, [PERIOD, None, PERIOD], ["gale", None, None]),
        (1, [PERIOD], ["calm"]),
        (2, None, None),
    ]
    for loaded_df in (json_df, load_as_parquet("sound", "periods")):
        assert_same_rows(loaded_df.select("id", "periods", "periods_wind"), expected)
        assert loaded_df.schema["periods"].dataType == MATCH_RESULTS["periods"].dataType
    with pytest.raises(SchemaError, match=r"Missing field: periods\[\]\.hgoals"):
        load_as_parquet("short", "array(struct(1 AS periodNumber))")
    with pytest.raises(SchemaError, match=r"periods\[\]\.periodNumber is string"):
        load_as_parquet("mistyped", "array(struct('first' AS periodNumber))")


def test_truncated_line_raises(load):
    # The truncated line is synthetic test data.
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        load(RESULT, json.dumps(RESULT)[:-9])


def test_undeclared_fields_are_read_as_strings_and_nan_as_null(load):
    first = RESULT | {
        "crowd": {"paid.up": 7, "OBJECT<": None},
        "tags": [1, 2],
        "note": 5,
    }
    second = RESULT | {
        "id": 2,
        "note": {"by": "Sam"},
        "weather": RESULT["weather"] | {"tempInCelsius": math.nan},
    }
    loaded_df = load(first, second).select(
        "id", "weather_tempInCelsius", "crowd_paid_up", "crowd_OBJECT<", "tags", "note"
    )
    assert_same_rows(
        loaded_df,
        [
            (1, 18.0, "7", None, ["1", "2"], "5"),
            (2, None, None, None, None, '{"by":"Sam"}'),
        ],
    )
    with pytest.raises(SchemaError, match="collide: venue_name"):
        load(RESULT, RESULT | {"venue_name": "Park"})


def test_files_are_scanned_once_across_multiple_actions(spark, tmp_path, load):
    def get_bytes_read():
        fs_stats = getattr(
            spark._jvm, "org.apache.hadoop.fs.FileSystem"
        ).getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    content = (json.dumps(RESULT | {"crowd": 9}) + " " * 4_000 + "\n") * 2_000
    bytes_before = get_bytes_read()
    loaded_df = load(content, content)
    assert_same_rows(loaded_df.select("id", "crowd").distinct(), [(1, "9")])
    assert len(loaded_df.collect()) == 4_000
    assert (get_bytes_read() - bytes_before) / (2 * len(content)) == pytest.approx(
        1, abs=0.1
    )


def test_fixtures_preserve_wall_clock_times(spark, tmp_path, awkward):
    awkward.fixtures.write.json(f"{tmp_path}/feed", ignoreNullFields=False)
    assert_same_rows(
        read_landed(spark, f"{tmp_path}/feed", FIXTURES, "json"), awkward.fixtures
    )
