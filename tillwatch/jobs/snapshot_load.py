"""Load and validate the fact tables, quarantining rows that would silently distort the metrics.

Each row is assigned the first outcome that applies:

=============  ================================================================================
missing_value  null in a column that the metrics require
bad_time       a time before the year 2000 or after the snapshot, or a decision before its request
negative       an amount or a quantity below 0
copy           all but one of a set of duplicates; identical return details are separate items
ok             everything else
=============  ================================================================================
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tillwatch.functions.clock import FIRST_PLAUSIBLE_MS, resolve_run_time
from tillwatch.operators.copies import flag_duplicates
from tillwatch.operators.joins import union_by_name
from tillwatch.sources.schemas import FACT_TABLES, SCHEMAS
from tillwatch.sources.snapshot import Source, check_tables, read_table
from tillwatch.storage.scratch import scratch_folder
from tillwatch.storage.tables import StoredTable

_NULLABLE_COLUMNS = {"customer_id", "decision", "updated_at", "review_status"}
_TIMESTAMP_COLUMNS = {"timestamp", "initiated_at", "updated_at"}
_NON_NEGATIVE_COLUMNS = {"amount", "quantity"}


class ValidatedTable:
    """A fact table's valid and quarantined rows. A single write replaces both, so they always reconcile."""

    def __init__(self, spark: SparkSession, output: str, name: str):
        self.name = name
        schema = f"{SCHEMAS[name].toDDL()}, outcome string, area string"
        self._table = StoredTable(spark, f"{output}/{name}", schema, "area")

    def load(self, df: DataFrame, as_of_ms: int) -> None:
        if self.name == "return_details":
            flagged_df = df.withColumn("is_copy", lit(False))
        else:
            flagged_df = flag_duplicates(df)
        classified_df = flagged_df.withColumn(
            "outcome", _validation_outcome(df.columns, as_of_ms)
        )
        area = when(col("outcome") == "ok", "checked").otherwise("quarantine")
        self._table.replace(classified_df.withColumn("area", area))

    def checked(self) -> DataFrame:
        """Return the rows that passed validation."""
        return self._table.read_partition("checked").drop("outcome")

    def quarantine(self) -> DataFrame:
        """Return the rows that failed validation, unchanged, with their ``outcome``."""
        return self._table.read_partition("quarantine")

    def outcomes(self) -> DataFrame:
        return self._table.read().select(lit(self.name).alias("table_name"), "outcome")


def source_snapshot_load(
    spark: SparkSession,
    source: Source,
    as_of_ms: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load the four fact tables and return the stored row counts by table and outcome.

    If any table has a missing column or a type mismatch, the job fails before writing anything.
    """
    as_of_ms = resolve_run_time(as_of_ms)
    check_tables(spark, source, FACT_TABLES)
    output = output or scratch_folder(spark)
    tables = [ValidatedTable(spark, output, name) for name in FACT_TABLES]
    for table in tables:
        table.load(read_table(spark, source, table.name), as_of_ms)
    outcomes = union_by_name(*(table.outcomes() for table in tables))
    return outcomes.groupBy("table_name", "outcome").agg(count("*").alias("row_count"))


def _validation_outcome(columns: list[str], as_of_ms: int) -> Column:
    missing = [col(name).isNull() for name in columns if name not in _NULLABLE_COLUMNS]
    bad_time = [
        ~col(name).between(FIRST_PLAUSIBLE_MS, as_of_ms)
        for name in columns
        if name in _TIMESTAMP_COLUMNS
    ]
    if "updated_at" in columns:
        bad_time.append(col("updated_at") < col("initiated_at"))
    negative = [col(name) < 0 for name in columns if name in _NON_NEGATIVE_COLUMNS]
    return (
        when(_any(missing), "missing_value")
        .when(_any(bad_time), "bad_time")
        .when(_any(negative), "negative")
        .when(col("is_copy"), "copy")
        .otherwise("ok")
    )


def _any(conditions: list[Column]) -> Column:
    return reduce(or_, conditions, lit(False))
