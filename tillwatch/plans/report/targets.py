"""Names, metrics and skip reasons for the report's target merchants."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillwatch.functions.measures import has_merchant, safe_ratio
from tillwatch.functions.windows import Windows
from tillwatch.operators.joins import key_filter, lookup_join
from tillwatch.operators.ordering import assign_range_slices, with_running_values
from tillwatch.plans.lines import cart_lines, join_own_lines
from tillwatch.plans.metrics.totals import FactTables, merchant_totals_per_run
from tillwatch.sources.snapshot import Source, read_table

# Fallback name for merchants missing from the merchant table.
UNKNOWN_NAME = "Unknown"


def with_merchant_names(targets: DataFrame, merchant: DataFrame) -> DataFrame:
    """Add ``merchant_name`` and ``is_known``. If an id has multiple names, use the one that sorts first."""
    names = merchant.groupBy(col("id").alias("merchant_id")).agg(
        F.min("name").alias("name"), lit(True).alias("found")
    )
    is_known = col("found").isNotNull()
    return lookup_join(targets, names, ["merchant_id"], "left").select(
        *targets.columns,
        when(is_known, col("name")).otherwise(UNKNOWN_NAME).alias("merchant_name"),
        is_known.alias("is_known"),
    )


def report_entries(
    spark: SparkSession, source: Source, as_of_ms: int, targets: DataFrame | None = None
) -> DataFrame:
    """Return each report target with its name, totals and skip ``reason`` (null if it is not skipped).

    ``targets`` defaults to the source's ``report_target`` table.
    """
    return report_entries_at(spark, source, [as_of_ms], targets)[0]


def report_entries_at(
    spark: SparkSession,
    source: Source,
    run_times_ms: Sequence[int],
    targets: DataFrame | None = None,
) -> list[DataFrame]:
    """Compute ``report_entries`` for a few run times, sharing the fact table joins across them."""
    if targets is None:
        targets = read_table(spark, source, "report_target")
    facts = FactTables.read(spark, source).of_merchants(
        key_filter(targets.select("merchant_id"), ranges=1)
    )
    totals_per_run = merchant_totals_per_run(
        facts, [Windows.at(as_of_ms) for as_of_ms in run_times_ms]
    )
    named_targets = with_merchant_names(targets, read_table(spark, source, "merchant"))
    reason = _skip_reason(
        col("order_count_global").isNull(), col("order_line_count_global").isNull()
    )
    return [
        lookup_join(named_targets, totals, ["merchant_id"], "left").withColumn(
            "reason", reason
        )
        for totals in totals_per_run
    ]


def merchant_names(spark: SparkSession, source: Source) -> DataFrame:
    """Look up each report target's name. Unmatched merchants get 'Unknown'; a known merchant's null name stays null."""
    return with_merchant_names(
        read_table(spark, source, "report_target"),
        read_table(spark, source, "merchant"),
    )


def missing_merchants(spark: SparkSession, source: Source) -> DataFrame:
    """Return the targets that the report skips, with the reason: 'no_purchases' or 'no_own_lines'."""
    targets = read_table(spark, source, "report_target")
    filter_to_targets = key_filter(targets.select("merchant_id"), ranges=1)
    orders = filter_to_targets(read_table(spark, source, "purchase")).select(
        "order_id", "merchant_id"
    )
    line_order_keys = (
        cart_lines(filter_to_targets(read_table(spark, source, "cart_item")))
        .drop("line_id")
        .distinct()
    )
    lines = join_own_lines(orders, line_order_keys)
    activity_flags = _flag_distinct_merchants(orders, "has_purchases").join(
        _flag_distinct_merchants(lines, "has_lines"), "merchant_id", "left"
    )
    return (
        lookup_join(targets, activity_flags, ["merchant_id"], "left")
        .withColumn(
            "reason",
            _skip_reason(col("has_purchases").isNull(), col("has_lines").isNull()),
        )
        .filter(col("reason").isNotNull())
        .select("list_position", "merchant_id", "reason")
    )


def report_value_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Rank merchants by lifetime order value, with cumulative shares for all merchants and for report targets.

    This shows how concentrated order value is, and which large merchants are missing from the target list.
    """
    order_values = (
        read_table(spark, source, "purchase")
        .filter(has_merchant())
        .groupBy("merchant_id")
        .agg(F.sum("amount").alias("order_value"))
        .filter(col("order_value") > 0)
    )
    listed_merchants = _flag_distinct_merchants(
        read_table(spark, source, "report_target"), "is_listed"
    )
    sort_cols = ["descending_value", "merchant_id"]
    merchants = assign_range_slices(
        order_values.join(listed_merchants, "merchant_id", "left")
        .fillna({"is_listed": False})
        .withColumn("descending_value", -col("order_value")),
        *sort_cols,
    )
    value = col("order_value")
    running_totals = {
        "value_rank": lit(1),
        "value_so_far": value,
        "listed_so_far": when(col("is_listed"), value),
    }
    return (
        with_running_values(merchants, [], sort_cols, totals=running_totals)
        .withColumn("all_value", merchants.agg(F.sum(value)).scalar())
        .select(
            "merchant_id",
            "value_rank",
            value.cast("double"),
            "is_listed",
            safe_ratio("value_so_far", "all_value").alias("cumulative_share"),
            safe_ratio("listed_so_far", "all_value").alias("listed_cumulative_share"),
        )
    )


def _flag_distinct_merchants(df: DataFrame, flag_col: str) -> DataFrame:
    return df.select("merchant_id").distinct().withColumn(flag_col, lit(True))


def _skip_reason(lacks_purchases: Column, lacks_lines: Column) -> Column:
    return when(lacks_purchases, "no_purchases").when(lacks_lines, "no_own_lines")
