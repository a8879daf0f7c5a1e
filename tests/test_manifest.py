import gzip
import io
import os
import uuid

import pyarrow as pa
import pyarrow.csv as pcsv
import pyarrow.parquet as pq
import pytest

from formline.operators.columns import SchemaError
from formline.sources.landed import read_landed
from formline.sources.manifest import (
    resolve_feed_files,
    group_files_by_schema,
    read_footer,
    read_header,
)
from formline.sources.schemas import INT, LONG, TEXT, struct
from tests.compare import assert_same_rows

VENUES_SCHEMA = struct(id=LONG, year=INT, venue=TEXT)
BASE_TABLE = pa.table({"id": [1], "venue": ["Oval"]})
EXTRA_COLUMN_TABLE = pa.table({"crowd": ["9"], "venue": ["Park"], "id": [2]})


def write_table(path, table):
    path.parent.mkdir(parents=True, exist_ok=True)
    if path.suffix == ".json":
        table.to_pandas().to_json(path, orient="records", lines=True)
    else:
        {".csv": pcsv.write_csv, ".parquet": pq.write_table}[path.suffix](table, path)


class CountingFile(io.BytesIO):
    taken = 0

    def read(self, size=-1):
        data = super().read(size)
        self.taken += len(data)
        return data


@pytest.fixture
def mounted(spark, tmp_path):
    """Mount `tmp_path` at a ViewFS URI that only Hadoop can resolve."""
    mount_table = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./feed", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/feed"


def test_schema_detection_reads_only_header_or_footer():
    csv_file = CountingFile(b'\r\nid,"two\nlines"\r\n' + b"1,Oval\n" * 10**6)
    assert read_header(csv_file) == 'id,"two\nlines"' and csv_file.taken < 10_000
    assert read_header(io.BytesIO(b"x" * 50_000)) == "x" * 50_000

    parquet_file = CountingFile()
    pq.write_table(
        pa.table({"round": [{"name": os.urandom(1_000)} for _ in range(5_000)]}),
        parquet_file,
    )
    assert (
        read_footer(pa.PythonFile(parquet_file, "r")).startswith(
            "round.name BYTE_ARRAY"
        )
        and parquet_file.taken < 100_000
    )


@pytest.mark.parametrize("ending", ["parquet", "csv"])
def test_schema_grouping_avoids_jvm_reads_and_collapses_uniform_directories(
    spark, tmp_path, ending, caplog
):
    tables = {
        "year=1/a": BASE_TABLE,
        "year=1/b": BASE_TABLE,
        "year=2/a": EXTRA_COLUMN_TABLE,
        "year=3/a": BASE_TABLE,
        "year=3/b": EXTRA_COLUMN_TABLE,
    }
    for name, table in tables.items():
        write_table(path := tmp_path / f"{name}.{ending}", table)
        # Write an invalid checksum so that any read through the JVM fails.
        path.with_name(f".{path.name}.crc").write_bytes(b"crc\0\0\0\2\0" + bytes(40))
    schema_groups = group_files_by_schema(
        resolve_feed_files(spark, str(tmp_path)), ending
    )
    grouped_paths = [
        [path.split("/year=")[1] for path in group.files.paths]
        for group in schema_groups
    ]
    assert (
        grouped_paths == [["1", f"3/a.{ending}"], ["2", f"3/b.{ending}"]]
        and not caplog.text
    )
    with pytest.raises(Exception, match="Checksum|FAILED_READ_FILE"):
        spark.read.format("binaryFile").load(schema_groups[0].example).collect()


@pytest.mark.parametrize("above", ["", "competition=North/"])
@pytest.mark.parametrize("ending", ["parquet", "csv", "json"])
def test_season_filter_prunes_other_partitions(spark, tmp_path, ending, above):
    for year in (2022, 2023):
        write_table(tmp_path / f"{above}year={year}/a.{ending}", BASE_TABLE)
    # Deliberately corrupt the file in the partition that should be pruned.
    (tmp_path / f"{above}year=2022/a.{ending}").write_text("{not a table")
    loaded_df = read_landed(spark, str(tmp_path), VENUES_SCHEMA, ending, [2023])
    assert_same_rows(loaded_df.select(*VENUES_SCHEMA.names), [(1, 2023, "Oval")])
    assert read_landed(spark, str(tmp_path), VENUES_SCHEMA, ending, [1999]).isEmpty()


@pytest.mark.parametrize("ending", ["parquet", "csv"])
def test_validates_schema_on_hadoop_only_filesystem(
    spark, tmp_path, mounted, ending, caplog
):
    write_table(tmp_path / f"year=2023/a+b 1%.{ending}", BASE_TABLE)
    write_table(tmp_path / f"year=2023/c.{ending}", EXTRA_COLUMN_TABLE)
    assert_same_rows(
        read_landed(spark, mounted, VENUES_SCHEMA, ending),
        [(1, 2023, "Oval", None), (2, 2023, "Park", "9")],
    )
    assert "read in full" in caplog.text
    write_table(tmp_path / f"year=2024/a.{ending}", BASE_TABLE.drop_columns("venue"))
    with pytest.raises(SchemaError, match="venue"):
        read_landed(spark, mounted, VENUES_SCHEMA, ending)


def test_handles_compressed_files_blank_files_and_glob_characters(spark, tmp_path):
    write_table(tmp_path / "csv/year=2023/a.csv", EXTRA_COLUMN_TABLE)
    (tmp_path / "csv/year=2023/b.csv.gz").write_bytes(
        gzip.compress(b"id,venue\n1,Oval\n")
    )
    (tmp_path / "csv/year=2023/c.csv").write_text("\n\n")
    write_table(tmp_path / "parquet/year=2023/a[1].parquet", EXTRA_COLUMN_TABLE)
    write_table(tmp_path / "parquet/year=2023/a1.parquet", BASE_TABLE)
    for file_format in ("csv", "parquet"):
        loaded_df = read_landed(
            spark, f"{tmp_path}/{file_format}", VENUES_SCHEMA, file_format
        )
        assert_same_rows(loaded_df, [(1, 2023, "Oval", None), (2, 2023, "Park", "9")])
