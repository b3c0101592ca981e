"""Read source tables from job outputs: a snapshot, a folder of extracts or a validated load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs.extract import latest_snapshot
from tillwatch.jobs.snapshot_load import ValidatedTable
from tillwatch.sources.schemas import FACT_TABLES, SCHEMAS
from tillwatch.sources.snapshot import table_path
from tillwatch.storage.files import Folder


def find_tables(spark: SparkSession, folders: Sequence[str]) -> dict[str, DataFrame]:
    """Read each table from the first folder containing it. For a folder of extracts, use the latest complete one."""
    return {
        name: df
        for path in reversed(folders)
        for name, df in _read_folder_tables(spark, path).items()
    }


def _read_folder_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    folder = Folder(spark, path)
    names = folder.names()
    if any(name.startswith("snapshot-") for name in names):
        return _read_folder_tables(spark, latest_snapshot(spark, path))
    validated_names = (name for name in FACT_TABLES if folder.has(f"{name}/_manifests"))
    raw_tables = {
        name: spark.read.parquet(table_path(path, name))
        for name in SCHEMAS
        if f"{name}.parquet" in names
    }
    return raw_tables | {
        name: ValidatedTable(spark, path, name).checked() for name in validated_names
    }
