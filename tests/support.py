"""Helpers for building small inputs and comparing results."""

import itertools
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch.session import build_session
from tillwatch.sources.schemas import SCHEMAS
from tillwatch.sources.snapshot import table_path
from tillwatch.storage.tables import StoredTable

_SPARK_TYPE_NAMES = {"integer": "int", "varchar": "string"}


def start_test_session(base_dir: Path) -> SparkSession:
    spark = build_session(
        "tillwatch-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset so that plans that depend on the session time zone fail.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_commit(number: int) -> Iterator[None]:
    """Inject and expect a crash on the ``number``-th table commit, between the data and manifest writes."""
    original_commit = StoredTable._commit
    call_counter = itertools.count(1)

    def failing_commit(*args: object) -> None:
        if next(call_counter) == number:
            raise SimulatedCrash("simulated stop")
        original_commit(*args)

    with mock.patch.object(StoredTable, "_commit", failing_commit):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="simulated stop"
        ):
            yield


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples using a source table's schema. Amounts may be strings or integers."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    for record in records:
        if record.get("amount") is not None:
            record["amount"] = Decimal(record["amount"])
    return pa.Table.from_pylist(records, schema)


def make_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)


def write_snapshot(snapshot_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write a snapshot with the given rows and return its path. Unspecified tables are written empty."""
    for table_name in SCHEMAS:
        write_rows(
            Path(table_path(str(snapshot_dir), table_name)),
            table_name,
            rows_by_table.get(table_name, ()),
        )
    return str(snapshot_dir)


def run_sql(query: str, snapshot_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on a snapshot and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.read_parquet(table_path(snapshot_dir, table_name)).create_view(
                table_name
            )
        result = conn.sql(query)
        types = [str(sql_type).lower() for sql_type in result.types]
        dtypes = list(
            zip(result.columns, (_SPARK_TYPE_NAMES.get(name, name) for name in types))
        )
        return dtypes, result.fetchall()


def assert_matches_sql(df: DataFrame, query: str, snapshot_dir: str) -> None:
    expected_dtypes, expected_rows = run_sql(query, snapshot_dir)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df, expected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_plan_metrics(
    df: DataFrame, node_substring: str, metric_name: str
) -> list[int]:
    """Execute ``df`` and return the metric's value for each plan node whose name contains ``node_substring``."""
    df.collect()
    values = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif node_substring in name and node.metrics().contains(metric_name):
            values.append(node.metrics().apply(metric_name).value())
        stack += map(children.apply, range(children.size()))
    return values


def shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the number of rows written by each shuffle."""
    return collect_plan_metrics(df, "Exchange", "shuffleRecordsWritten")


def count_scanned_rows(df: DataFrame) -> int:
    return sum(collect_plan_metrics(df, "Scan parquet", "numOutputRows"))


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def floats_last_key(row: tuple) -> tuple[str, list[float]]:
        floats = [value for value in row if isinstance(value, float)]
        return (
            repr([0.0 if isinstance(value, float) else value for value in row]),
            floats,
        )

    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, collected), key=floats_last_key)


def _same_value(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return found == wanted
