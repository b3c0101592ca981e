"""Referential integrity and duplicate row audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from tillwatch.functions.measures import has_merchant, cast_decimals_to_double
from tillwatch.operators.joins import union_by_name
from tillwatch.sources.snapshot import Source, read_table

# One mapping of table to column name for each join key.
_ID_COLUMNS = (
    {"purchase": "order_id", "cart_item": "purchase_order"},
    {"return_request": "return_id", "return_details": "return_id"},
    {"merchant": "id", "purchase": "merchant_id", "return_request": "merchant_id"},
)
# Maps each check to (table containing the key, table missing the key).
_INTEGRITY_CHECKS = {
    "line_without_order": ("cart_item", "purchase"),
    "order_without_lines": ("purchase", "cart_item"),
    "details_without_request": ("return_details", "return_request"),
    "request_without_details": ("return_request", "return_details"),
    "order_without_merchant": ("purchase", "merchant"),
    "request_without_merchant": ("return_request", "merchant"),
}


def broken_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find orphaned keys that cause missing rows or names in the report, with their row counts.

    Each join key is counted across its tables in a single aggregation, which checks both directions at once.
    """
    findings = []
    for key_cols in _ID_COLUMNS:
        ids = union_by_name(
            *(
                read_table(spark, source, table).select(
                    col(column).alias("key_value"), lit(True).alias(table)
                )
                for table, column in key_cols.items()
            )
        )
        counts = (
            ids.dropna(subset="key_value")
            .groupBy("key_value")
            .agg(*(count(t).alias(t) for t in key_cols))
        )
        violations = [
            when(
                (col(present_in) > 0) & (col(missing_from) == 0),
                struct(
                    lit(check_name).alias("problem"),
                    "key_value",
                    col(present_in).alias("row_count"),
                ),
            )
            for check_name, (present_in, missing_from) in _INTEGRITY_CHECKS.items()
            if present_in in key_cols and missing_from in key_cols
        ]
        findings.append(
            counts.select(inline(array(*violations))).dropna(subset="problem")
        )
    return union_by_name(*findings)


def repeated_order_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much duplicate purchase rows inflate each affected merchant's order count and value.

    The report counts every row; ``order_count`` and ``current_value`` count each order once, using the amount
    from its latest row.
    """
    purchase = read_table(spark, source, "purchase").filter(has_merchant())
    orders = (
        purchase.groupBy(*purchase.columns)
        .agg(count("*").alias("copies"))
        .groupBy("merchant_id", "order_id")
        .agg(
            F.sum("copies").alias("all_rows"),
            count("*").alias("distinct_rows"),
            F.sum(col("amount") * col("copies")).alias("reported_value"),
            F.max(struct("timestamp", "amount"))["amount"].alias("current_value"),
        )
    )
    return cast_decimals_to_double(
        orders.groupBy("merchant_id")
        .agg(
            F.sum("all_rows").alias("row_count"),
            count("*").alias("order_count"),
            F.sum(col("all_rows") - col("distinct_rows")).alias("copy_rows"),
            count_if(col("distinct_rows") > 1).alias("conflicting_orders"),
            F.sum("reported_value").alias("reported_value"),
            F.sum("current_value").alias("current_value"),
        )
        .filter(col("row_count") > col("order_count"))
    )
