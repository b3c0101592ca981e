"""Tests for writing and reading a single CSV file with parallel tasks."""

import csv
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from tests.odd_data import EDGE_CASE_NAMES
from tests.support import session_settings
from tillwatch.sources.csv_file import read_csv_file, write_csv_file
from tillwatch.sources.schemas import SchemaMismatchError
from tillwatch.storage.files import Folder

SCHEMA = StructType().add("id", "long").add("number", "double").add("name", "string")


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(0)
    # Synthetic data: random combinations of all characters that are special to a CSV parser.
    alphabet = '"",,\\\r\n\n \t#\'a\x00\x1a\x85\u2028\ufeff\uffffé🛒'
    fuzzed_names = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(3000)
    ]
    numbers = (None, 0.1 + 0.2, -1e-9, 12345678.91, 1e22)
    return [
        (index, rng.choice(numbers), name)
        for index, name in enumerate((None, *EDGE_CASE_NAMES, *fuzzed_names))
    ]


@pytest.mark.parametrize("can_concatenate", [True, False])
def test_round_trip_preserves_special_characters_and_row_order(
    spark, tmp_path, monkeypatch, can_concatenate
):
    monkeypatch.setattr(Folder, "_can_concatenate", lambda folder: can_concatenate)
    rows = make_edge_case_rows()
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": 3001,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_settings(spark, small_partition_conf):
        write_csv_file(
            spark.createDataFrame(rows[::-1], SCHEMA).orderBy("id"),
            str(tmp_path),
            "rows.csv",
        )
        actual_rows = read_csv_file(spark, str(tmp_path / "rows.csv"), SCHEMA).collect()

    with (tmp_path / "rows.csv").open(newline="", encoding="utf-8") as file:
        assert [record["name"] for record in csv.DictReader(file)] == [
            name or "" for _, _, name in rows
        ]
    assert sorted(actual_rows) == [
        (index + 1, index, number, name or None) for index, number, name in rows
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["rows.csv"]


@pytest.mark.parametrize(
    "text", ["", "id,name,number\n", "id,number\n1,2\n", "1,2.0,x\n"]
)
def test_invalid_header_raises_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "rows.csv").write_text(text)
    with pytest.raises(SchemaMismatchError):
        read_csv_file(spark, str(tmp_path / "rows.csv"), SCHEMA)


@pytest.mark.parametrize("record", ["one,2.0,x", "1,2.0", "1,2.0,x,y"])
def test_malformed_record_raises(spark, tmp_path, record):
    (tmp_path / "rows.csv").write_text(f"id,number,name\n{record}\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_csv_file(spark, str(tmp_path / "rows.csv"), SCHEMA).collect()


def test_failed_write_preserves_existing_file(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("old")
    with pytest.raises(Exception, match="simulated failure"):
        write_csv_file(
            spark.range(1).selectExpr("string(raise_error('simulated failure'))"),
            str(tmp_path),
            "rows.csv",
        )
    assert [path.read_text() for path in tmp_path.iterdir()] == ["old"]
