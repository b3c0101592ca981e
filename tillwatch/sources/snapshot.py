"""Read source tables from a snapshot."""

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.schemas import SCHEMAS, check_schema

# A directory of ``<table>.parquet`` files or subdirectories, or a mapping of table names to DataFrames.
Source = str | Mapping[str, DataFrame]


class MissingTableError(LookupError):
    """Raised when a required table is missing from the source."""


def table_path(snapshot_dir: str, table: str) -> str:
    return f"{snapshot_dir}/{table}.parquet"


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a table's declared columns.

    The schema is validated using one Parquet footer, because a missing column would otherwise be read as nulls.
    """
    df = _read_parquet(spark, source, table, every_file=False)
    check_schema(table, df.schema)
    return df.select(*SCHEMAS[table].names)


def check_tables(spark: SparkSession, source: Source, tables: Iterable[str]) -> None:
    """Validate each table's schema, merged across all files. Jobs that persist copies call this before writing."""
    for table in tables:
        check_schema(table, _read_parquet(spark, source, table, every_file=True).schema)


def _read_parquet(
    spark: SparkSession, source: Source, table: str, every_file: bool
) -> DataFrame:
    if isinstance(source, Mapping):
        if table not in source:
            raise MissingTableError(f"The source has no table {table}.")
        return source[table]
    try:
        return spark.read.parquet(table_path(source, table), mergeSchema=every_file)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingTableError(f"{source} has no table {table}.") from None
        raise
