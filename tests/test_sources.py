import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from formline.operators.columns import SchemaError
from formline.sources.csv_files import read_csv, write_csv
from formline.sources.dumps import parse_lines
from formline.sources.landed import read_drifted_parquet, read_landed
from formline.sources.schemas import (
    DOUBLE,
    FIXTURE_DUMPS,
    INT,
    LONG,
    MATCH_RESULTS,
    PLAYER_STATS,
    TEXT,
    struct,
)
from formline.sources.tables import create_local_df
from tests.compare import assert_same_rows

VENUES_SCHEMA = struct(id=LONG, year=INT, venue=TEXT)
EDGE_CASE_TEXTS = [
    None,
    "",
    "NA",
    " padded ",
    'a"b',
    "a,b",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "back\\",
    '\\"',
    "#",
    "Île 𝒟",
]


def write_feed(df, path, file_format):
    if file_format == "csv":
        write_csv(df, path, null_as="")
    else:
        df.write.format(file_format).save(path, ignoreNullFields=False)
    return path


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.text(st.sampled_from('aNA ,"\\\n\r\t#é')), min_size=30))
@example(EDGE_CASE_TEXTS)
def test_csv_round_trip_preserves_text_except_null_marker(
    spark, tmp_path_factory, texts
):
    schema = struct(first=TEXT, id=INT, last=TEXT)
    path = str(tmp_path_factory.mktemp("csv"))
    write_csv(
        create_local_df(
            spark, [(text, i, text) for i, text in enumerate(texts)], schema
        ),
        path,
    )
    expected_texts = [None if text == "NA" else text for text in texts]
    assert_same_rows(
        read_csv(spark, path, schema),
        [(text, i, text) for i, text in enumerate(expected_texts)],
    )


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_landed_files_load_unchanged(spark, tmp_path, file_format):
    expected = [(i, 2023, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    source_df = create_local_df(
        spark, [*expected, (99, 1999, "Oval")], VENUES_SCHEMA
    ).select("venue", "year", "id")
    loaded_df = read_landed(
        spark,
        write_feed(source_df, f"{tmp_path}/files", file_format),
        VENUES_SCHEMA,
        file_format,
        seasons=[2023],
    )
    assert_same_rows(loaded_df, expected)


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_missing_year_is_inferred_from_partition_path(spark, tmp_path, file_format):
    write_feed(
        spark.sql("SELECT 1L AS id, 'Oval' AS venue"),
        f"{tmp_path}/year=2023",
        file_format,
    )
    assert_same_rows(
        read_landed(spark, str(tmp_path), VENUES_SCHEMA, file_format),
        [(1, 2023, "Oval")],
    )


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_missing_column_raises_schema_error(spark, tmp_path, file_format):
    path = write_feed(
        spark.sql("SELECT 1L AS id, 2023 AS year"), f"{tmp_path}/files", file_format
    )
    with pytest.raises(SchemaError, match="venue"):
        read_landed(spark, path, VENUES_SCHEMA, file_format)


def write_two_files(spark, folder, file_format, swapped, *projections):
    for year, projection in zip((2023, 2022) if swapped else (2022, 2023), projections):
        write_feed(
            spark.sql(f"SELECT {projection}"),
            f"{folder}/feed 100%/year={year}",
            file_format,
        )
    return f"{folder}/feed 100%"


@pytest.mark.parametrize("swapped", [False, True])
@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_validates_each_file_widens_types_and_preserves_extra_columns(
    spark, tmp_path, file_format, swapped
):
    base_cols = "1 AS id, 'Oval' AS venue, 7 AS note"
    evolved_cols = f"'wet' AS note, 'Park' AS venue, {2**40} AS id, '9' AS crowd"
    feed_path = write_two_files(
        spark, tmp_path / "a", file_format, swapped, base_cols, evolved_cols
    )
    loaded_df = read_landed(spark, feed_path, VENUES_SCHEMA, file_format).select(
        "id", "venue", "note", "crowd"
    )
    assert_same_rows(loaded_df, [(1, "Oval", "7", None), (2**40, "Park", "wet", "9")])
    with pytest.raises(SchemaError, match="venue"):
        read_landed(
            spark,
            write_two_files(
                spark, tmp_path / "b", file_format, swapped, base_cols, "2 AS id"
            ),
            VENUES_SCHEMA,
            file_format,
        )


def test_json_results_preserve_periods_description_and_extra_nested_fields(
    spark, tmp_path, awkward
):
    nested_df = spark.read.parquet(f"{awkward.folder}/match_results.parquet")
    evolved_df = nested_df.withColumn(
        "weather", nested_df.weather.withField("wind", nested_df.weather.kind)
    )
    loaded_df = read_landed(
        spark, write_feed(evolved_df, f"{tmp_path}/feed", "json"), MATCH_RESULTS, "json"
    )
    assert loaded_df.columns[-3:] == ["weather_description", "periods", "weather_wind"]
    assert_same_rows(
        loaded_df, awkward.results.selectExpr("*", "weather_kind AS weather_wind")
    )


def test_integer_parsing_accepts_three_formats_regardless_of_magnitude(spark):
    expected_by_literal = {"12345678": 12345678, "12345678.00": 12345678, '"65"': 65}
    expected_by_literal |= dict.fromkeys(['"65.0"', "6.5e1", "1.2e7"])
    lines = [
        (i, 2000, f'{{"id": 1, "year": 2000, "hscore": {literal}}}')
        for i, literal in enumerate(expected_by_literal)
    ]
    parsed_df = parse_lines(create_local_df(spark, lines, FIXTURE_DUMPS))
    assert_same_rows(
        parsed_df.select("line_id", "hscore"),
        list(enumerate(expected_by_literal.values())),
    )


def test_csv_supports_crlf_and_dotted_column_names(spark, tmp_path):
    (tmp_path / "feed.csv").write_bytes(b"year,note,team.goals\r\n2023,007,12\r\n")
    loaded_df = read_landed(
        spark, str(tmp_path), struct(year=INT, team=struct(goals=DOUBLE)), "csv"
    )
    assert loaded_df.first().asDict() == {
        "year": 2023,
        "note": "007",
        "team_goals": 12.0,
    }


def test_widens_types_preserves_extra_columns_and_rejects_incompatible_types(
    spark, tmp_path
):
    narrow_path = write_feed(
        spark.sql("SELECT 1 AS id, 2023 AS year, 'Oval' AS venue, 5 AS crowd"),
        f"{tmp_path}/a",
        "parquet",
    )
    assert read_landed(spark, narrow_path, VENUES_SCHEMA).schema == struct(
        id=LONG, year=INT, venue=TEXT, crowd=INT
    )
    incompatible_path = write_feed(
        spark.sql("SELECT 1 AS id, '2023' AS year, 'Oval' AS venue"),
        f"{tmp_path}/b",
        "parquet",
    )
    with pytest.raises(SchemaError, match="year is string"):
        read_landed(spark, incompatible_path, VENUES_SCHEMA)


def test_player_feed_from_json_matches_parquet(spark, tmp_path, awkward):
    nested_df = spark.read.parquet(f"{awkward.folder}/player_stats.parquet")
    nested_df.write.json(f"{tmp_path}/feed", ignoreNullFields=False)
    assert_same_rows(
        read_landed(spark, f"{tmp_path}/feed", PLAYER_STATS, "json"), awkward.players
    )


def test_drifted_schemas_are_merged_by_column_name(spark, tmp_path):
    seasons = [
        {"year": [1899], "goals": pa.array([3], pa.int32()), "venue": ["Oval"]},
        {"crowd": [9], "venue": ["Park"], "goals": [4.5], "year": [1900]},
        {"year": [1901], "goals": pa.array([None], pa.bool_())},
    ]
    for season in seasons:
        pq.write_table(
            pa.table(season), tmp_path / f"season_{season['year'][0]}.parquet"
        )
    schema = struct(year=INT, goals=DOUBLE, venue=TEXT)
    merged_df = read_drifted_parquet(spark, str(tmp_path), schema)
    assert merged_df.schema == schema
    assert_same_rows(
        merged_df, [(1899, 3.0, "Oval"), (1900, 4.5, "Park"), (1901, None, None)]
    )


def test_invalid_lines_are_tagged_with_rejection_reason(spark):
    # The malformed lines are synthetic test data.
    valid = '{"id": 1, "year": 2000}'
    malformed = [
        "",
        "null",
        "<p>503</p>",
        valid[:-1],
        f"{valid}]",
        f"{valid},{valid}",
        f"[{valid}]",
        "{'id': 1}",
    ]
    malformed += [
        f'{valid},{{"_end_of_body":{sentinel_value}}}] junk'
        for sentinel_value in ("true", '""', "null")
    ]
    cases = [
        (2000, f" {valid}\n", None),
        (2000, None, "no_body"),
        *((2000, body, "not_a_json_object") for body in malformed),
        (2000, '{"ID": 1, "year": 2000}', "no_id"),
        (2000, '{"id": 1, "year": "NA"}', "no_year"),
        (2001, valid, "wrong_year"),
        (1898, '{"id": 1, "year": 1898}', "season_out_of_range"),
    ]
    lines_df = create_local_df(
        spark, [(i, *case) for i, case in enumerate(cases)], FIXTURE_DUMPS
    )
    assert_same_rows(
        parse_lines(lines_df).select("line_id", "reason"),
        [(i, case[2]) for i, case in enumerate(cases)],
    )


def test_parse_lines_casts_values_strictly(spark):
    cases = [
        (65, 65, None),
        (65.0, 65, None),
        ("65", 65, "65"),
        (-3, -3, None),
        ("Île", None, "Île"),
        ("", None, ""),
    ]
    cases += [
        (value, None, None) for value in (61.5, True, 2**31, [65], {"a": 65}, None)
    ]
    bodies = [
        json.dumps({"id": 2**53 + 1, "year": 2000, "hscore": value, "venue": value})
        for value, *_ in cases
    ]
    parsed_df = parse_lines(
        create_local_df(
            spark, [(i, 2000, body) for i, body in enumerate(bodies)], FIXTURE_DUMPS
        )
    )
    expected = [(i, 2**53 + 1, *case[1:]) for i, case in enumerate(cases)]
    assert_same_rows(parsed_df.select("line_id", "id", "hscore", "venue"), expected)
