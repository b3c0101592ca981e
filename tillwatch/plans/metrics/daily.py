"""Base metrics per merchant and calendar day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwatch.functions.clock import DAY_MS, LAST_CALENDAR_MS, midnight_ms, utc_date
from tillwatch.functions.measures import (
    has_merchant,
    isin_null_safe,
    cast_decimals_to_double,
    order_measure_inputs,
    sum_columns,
    sum_columns_or_zero,
)
from tillwatch.operators.joins import union_by_name
from tillwatch.plans.lines import ORDER_JOIN_KEY, line_id_bitmaps, partial_line_counts
from tillwatch.plans.metrics.totals import (
    RETURN_METRICS,
    FactTables,
    join_return_details,
)

FACT_KEY = ("merchant_id", "fact_date")
DAILY_METRICS = (
    "order_count",
    "order_value",
    "review_count",
    "order_line_count",
    "return_count",
    "return_value",
    "approve_count",
    "decline_count",
)


def daily_facts(
    facts: FactTables, dates: Sequence[date | None] | None = None
) -> DataFrame:
    """Aggregate metrics per merchant and UTC date with activity. Null or invalid timestamps get a null date.

    If ``dates`` is given, only those dates are computed (None selects the null date), and the filter is
    pushed down to the purchase scan.
    """
    purchase = _filter_by_fact_date(
        facts.purchase.filter(has_merchant()), "timestamp", dates
    )
    orders = purchase.select(*FACT_KEY, "amount", "decision").withColumns(
        order_measure_inputs()
    )
    lines = partial_line_counts(
        line_id_bitmaps(facts.cart_item), purchase, ORDER_JOIN_KEY, "fact_date"
    )
    lines = lines.select(*FACT_KEY, col("line_count").alias("order_line_count"))
    returns = return_contributions(facts.return_request, facts.return_details, dates)
    return cast_decimals_to_double(
        union_by_name(orders, lines, returns)
        .groupBy(*FACT_KEY)
        .agg(*sum_columns_or_zero(*DAILY_METRICS))
    )


def return_contributions(
    return_request: DataFrame,
    return_details: DataFrame,
    dates: Sequence[date | None] | None = None,
) -> DataFrame:
    """Compute each return's contribution to its merchant's return metrics on its initiation and decision dates."""
    events = join_return_details(
        return_request.filter(has_merchant()), return_details
    ).selectExpr(
        "merchant_id",
        "return_id",
        f"""stack(2, initiated_at, 1, return_value, NULL, NULL, updated_at, NULL, NULL, approve_count, decline_count)
            AS (time, {", ".join(RETURN_METRICS)})""",
    )
    return (
        _filter_by_fact_date(
            events.dropna(how="all", subset=RETURN_METRICS), "time", dates
        )
        .groupBy(*FACT_KEY, "return_id")
        .agg(
            F.max("return_count").alias("return_count"),
            *sum_columns("return_value", "approve_count", "decline_count"),
        )
    )


def _filter_by_fact_date(
    df: DataFrame, time_col: str, dates: Sequence[date | None] | None
) -> DataFrame:
    df = df.withColumn("fact_date", utc_date(time_col))
    if not dates:
        return df
    timestamp = col(time_col)
    day_starts_ms = [midnight_ms(day) for day in dates if day is not None]
    in_range = (
        timestamp.between(min(day_starts_ms), max(day_starts_ms) + DAY_MS - 1)
        if day_starts_ms
        else lit(False)
    )
    if None in dates:
        in_range |= timestamp.isNull() | ~timestamp.between(0, LAST_CALENDAR_MS)
    return df.filter(in_range & isin_null_safe(col("fact_date"), dates))
