"""Load the daily metrics files into a single history table."""

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs.daily_report import (
    RECORD_SCHEMA,
    metrics_file_name,
    read_metrics_file,
)
from tillwatch.storage.tables import StoredTable


class MetricsHistory:
    """Metrics table with one row per run date and merchant. A reissued file overwrites its date's partition."""

    def __init__(self, spark: SparkSession, output: str):
        self._table = StoredTable(
            spark,
            f"{output}/metrics_history",
            f"run_date date, {RECORD_SCHEMA}",
            "run_date",
        )

    def load(self, path: str) -> None:
        """Load a file into the partition for the date in its name. A rejected or interrupted load changes nothing."""
        run_date = _parse_file_date(path)
        records = read_metrics_file(self._table.spark, path)
        self._table.replace_partition(run_date, records.drop("record_no").distinct())

    def read(self) -> DataFrame:
        return self._table.read()


def _parse_file_date(path: str) -> date:
    file_name = path.rpartition("/")[2]
    date_match = re.search(r"\d{4}-\d\d-\d\d", file_name)
    if not date_match or file_name != metrics_file_name(
        date.fromisoformat(date_match[0])
    ):
        raise ValueError(f"{path} is not named like a daily metrics file")
    return date.fromisoformat(date_match[0])
