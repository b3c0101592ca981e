"""Manually maintained merchant lists: text files of comma-separated merchant ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    btrim,
    col,
    lit,
    posexplode,
    split,
    transform,
    when,
)

from tillwatch.operators.joins import union_by_name
from tillwatch.sources.schemas import SCHEMAS

_WHITESPACE = " \t\r\n"
# Up to 18 digits always fit in a bigint.
_MERCHANT_ID_PATTERN = r"\A[0-9]{1,18}\z"


def parse_list_entries(list_files: DataFrame) -> DataFrame:
    """Return one row per non-blank token in each file, numbered from 1. ``merchant_id`` is null for invalid tokens."""
    trimmed_tokens = transform(
        split("content", ","), lambda raw_token: btrim(raw_token, lit(_WHITESPACE))
    )
    token = col("token")
    return list_files.select(
        "file_id", posexplode(array_remove(trimmed_tokens, "")).alias("index", "token")
    ).select(
        "file_id",
        (col("index") + 1).alias("entry_no"),
        token,
        when(token.rlike(_MERCHANT_ID_PATTERN), token.try_cast("bigint")).alias(
            "merchant_id"
        ),
    )


def list_members(list_files: DataFrame) -> DataFrame:
    """Return the distinct merchant ids in each file."""
    return (
        parse_list_entries(list_files)
        .select("file_id", "merchant_id")
        .dropna()
        .distinct()
    )


def lists_from_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text files into a ``merchant_list_file`` table, numbering them from 1 in the given order."""
    file_dfs = (spark.read.text(path, wholetext=True) for path in paths)
    return union_by_name(
        *(
            df.selectExpr(f"{file_id}L AS file_id", "value AS content")
            for file_id, df in enumerate(file_dfs, 1)
        )
    )


def targets_from_ids(spark: SparkSession, merchant_ids: Sequence[int]) -> DataFrame:
    """Build a ``report_target`` table from merchant ids, preserving their order."""
    return spark.createDataFrame(
        list(enumerate(merchant_ids, start=1)), SCHEMAS["report_target"]
    )


def targets_from_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a single list file into a ``report_target`` table. Invalid ids raise an error rather than being skipped."""
    file_df = spark.read.text(path, wholetext=True)
    if len(file_df.inputFiles()) > 1:
        raise ValueError(f"{path} holds several files, but a report has one list")
    entries = parse_list_entries(
        file_df.select(lit(0).alias("file_id"), col("value").alias("content"))
    )
    invalid_entry = entries.filter(col("merchant_id").isNull()).first()
    if invalid_entry is not None:
        raise ValueError(
            f"entry {invalid_entry.entry_no} of {path} is not a merchant id: {invalid_entry.token!r}"
        )
    return entries.select(
        col("entry_no").cast("bigint").alias("list_position"), "merchant_id"
    )
