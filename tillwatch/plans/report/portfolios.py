"""Validate manually maintained merchant lists and aggregate their members' metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillwatch.functions.measures import cast_decimals_to_double, sum_columns_or_zero
from tillwatch.functions.windows import Windows, window_columns, unpivot_windows
from tillwatch.operators.joins import lookup_join, union_by_name
from tillwatch.plans.metrics.totals import (
    RATES,
    FactTables,
    merchant_totals,
    filter_reportable_merchants,
    with_rates,
)
from tillwatch.sources.merchant_lists import parse_list_entries, list_members
from tillwatch.sources.snapshot import Source, read_table


def merchant_list_parse(spark: SparkSession, source: Source) -> DataFrame:
    """Parse every list file and classify each entry as 'invalid', 'repeat', 'unknown' or 'ok'."""
    # Each file is a single source row, which bounds the size of these window partitions.
    first_entry_no = F.min("entry_no").over(
        Window.partitionBy("file_id", "merchant_id")
    )
    entries = parse_list_entries(
        read_table(spark, source, "merchant_list_file")
    ).withColumn("is_repeat", col("entry_no") > first_entry_no)
    known_merchants = (
        read_table(spark, source, "merchant")
        .selectExpr("id AS merchant_id", "true AS is_known")
        .distinct()
    )
    status = (
        when(col("merchant_id").isNull(), "invalid")
        .when(col("is_repeat"), "repeat")
        .when(col("is_known"), "ok")
        .otherwise("unknown")
    )
    return lookup_join(entries, known_merchants, ["merchant_id"], "left").select(
        "file_id", "entry_no", "token", "merchant_id", status.alias("status")
    )


def list_portfolio_health(
    spark: SparkSession, source: Source, as_of_ms: int | None = None
) -> DataFrame:
    """Aggregate metrics across each list's members, returning one row per list and window.

    Rates are computed from the totals, so larger members carry more weight. Members without a metrics row
    do not contribute to the metrics.
    """
    metrics = ["order_count", "review_count", "order_value", "return_value"]
    totals = filter_reportable_merchants(
        merchant_totals(FactTables.read(spark, source), Windows.at(as_of_ms))
    )
    files = read_table(spark, source, "merchant_list_file")
    members = lookup_join(list_members(files), totals, ["merchant_id"], "left")
    portfolios = (
        union_by_name(members, files.select("file_id"))
        .groupBy("file_id")
        .agg(
            count("merchant_id").alias("member_count"),
            count("order_count_global").alias("reported_count"),
            *sum_columns_or_zero(*window_columns(*metrics)),
        )
    )
    count_cols = ["member_count", "reported_count"]
    long_df = unpivot_windows(
        with_rates(portfolios, *RATES), ["file_id", *count_cols], [*metrics, *RATES]
    )
    return cast_decimals_to_double(
        long_df.select("file_id", "window_name", *count_cols, *metrics, *RATES)
    )
