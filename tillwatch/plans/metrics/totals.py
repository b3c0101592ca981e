"""Exact per-merchant totals of the fact tables, and the metrics rows derived from them.

Each fact is aggregated to one row per merchant before the facts are joined, which avoids join fan-out.
Duplicate source rows are counted, except in the two distinct counts (lines and returns).
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tillwatch.functions.measures import (
    APPROVED,
    DECLINED,
    has_merchant,
    is_review,
    safe_ratio,
    sum_columns,
)
from tillwatch.functions.windows import (
    WINDOW_NAMES,
    Windows,
    aggregate_per_window,
    window_columns,
)
from tillwatch.operators.joins import key_filter, lookup_join
from tillwatch.plans.lines import line_id_bitmaps, join_own_lines
from tillwatch.sources.snapshot import Source, read_table
from tillwatch.storage.scratch import materialize

# The ten metrics, in the order they appear in the metrics row and the report.
METRICS = (
    "order_count",
    "order_line_count",
    "return_count",
    "order_value",
    "return_value",
    "approve_count",
    "decline_count",
    "return_rate",
    "review_count",
    "review_rate",
)
# Maps each rate to its (numerator, denominator) metrics.
RATES = {
    "review_rate": ("review_count", "order_count"),
    "return_rate": ("return_value", "order_value"),
}
BASE_METRICS = tuple(metric for metric in METRICS if metric not in RATES)
RETURN_METRICS = ("return_count", "return_value", "approve_count", "decline_count")


def metric_type(name: str) -> str:
    """Return the output SQL type of a metric or one of its window columns."""
    return "bigint" if "_count" in name else "double"


HEALTH_TYPES = {"merchant_id": "bigint"} | {
    name: metric_type(name) for name in window_columns(*METRICS)
}
HEALTH_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, sql_type in HEALTH_TYPES.items()
)


class FactTables(NamedTuple):
    """The four fact tables used to compute the metrics."""

    purchase: DataFrame
    cart_item: DataFrame
    return_request: DataFrame
    return_details: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source: Source) -> Self:
        return cls(*(read_table(spark, source, table) for table in cls._fields))

    def of_merchants(self, merchant_filter: Callable[[DataFrame], DataFrame]) -> Self:
        """Filter on ``merchant_id`` before any shuffle. Return details are filtered by their requests' ids."""
        requests = merchant_filter(self.return_request)
        details = self.return_details.transform(
            key_filter(requests.select("return_id"), ranges=1)
        )
        return self._make(
            (
                merchant_filter(self.purchase),
                merchant_filter(self.cart_item),
                requests,
                details,
            )
        )


def purchase_totals(purchase: DataFrame, windows: Windows) -> DataFrame:
    """Aggregate order count, order value and review count per merchant and window."""
    return (
        purchase.filter(has_merchant())
        .withColumns({"windows": windows.of("timestamp"), "is_review": is_review()})
        .groupBy("merchant_id")
        .agg(
            *aggregate_per_window("order_count", "count(*)"),
            *aggregate_per_window("order_value", "sum(amount)"),
            *aggregate_per_window("review_count", "count_if(is_review)"),
        )
    )


def line_totals(
    purchase: DataFrame, cart_item: DataFrame, windows: Windows
) -> DataFrame:
    """Count each merchant's distinct own lines per window, based on the order timestamp."""
    return _line_totals_per_run(purchase, cart_item, [windows])[0]


def _line_totals_per_run(
    purchase: DataFrame, cart_item: DataFrame, runs: Sequence[Windows]
) -> list[DataFrame]:
    run_indices = range(len(runs))
    window_masks = (runs[i].of("timestamp").alias(f"windows_{i}") for i in run_indices)
    bitmaps = (
        bitmap
        for i in run_indices
        for bitmap in aggregate_per_window(
            f"ids_{i}", "bit_or(ids)", f"windows_{i}", empty=0
        )
    )
    counts = (
        join_own_lines(
            purchase.select("order_id", "merchant_id", *window_masks),
            line_id_bitmaps(cart_item),
        )
        .groupBy("merchant_id", "block")
        .agg(*bitmaps)
        .groupBy("merchant_id")
        .agg(
            *(
                expr(f"sum(bit_count({name})) AS {name}")
                for i in run_indices
                for name in window_columns(f"ids_{i}")
            )
        )
    )
    counts, output_cols = _materialize_if_reused(runs, counts), window_columns(
        "order_line_count"
    )
    return [
        counts.select("merchant_id", *window_columns(f"ids_{i}")).toDF(
            "merchant_id", *output_cols
        )
        for i in run_indices
    ]


def _materialize_if_reused(runs: Sequence[Windows], df: DataFrame) -> DataFrame:
    return materialize(df) if len(runs) > 1 else df


def detail_totals(return_details: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Aggregate article count and total value per return."""
    return return_details.groupBy("return_id", *extra_group_cols).agg(
        count("*").alias("articles"),
        F.sum(col("amount") * col("quantity")).alias("return_value"),
    )


def join_return_details(
    return_request: DataFrame, return_details: DataFrame, *extra_group_cols: str
) -> DataFrame:
    """Inner-join requests to their detail totals, adding ``return_value``, ``approve_count`` and ``decline_count``.

    Approvals and declines count articles, not requests. Details are pre-aggregated by ``return_id`` and
    ``extra_group_cols``, so the join does not fan out to one row per request-detail pair.
    """
    return lookup_join(
        return_request, detail_totals(return_details, *extra_group_cols), ["return_id"]
    ).withColumns(
        {
            name: when(col("review_status") == status, col("articles"))
            for name, status in (
                ("approve_count", APPROVED),
                ("decline_count", DECLINED),
            )
        }
    )


def return_totals(
    requests: DataFrame, windows: Windows, window_mask_expr: str = "bit_or(windows)"
) -> DataFrame:
    """Aggregate return count and value by initiation time, and decisions by decision time, per merchant.

    ``requests`` is the output of ``join_return_details``. ``window_mask_expr`` is the SQL aggregate over a
    return's rows that determines the windows in which it is counted.
    """
    return (
        requests.filter(has_merchant())
        .withColumns(
            {"windows": windows.of("initiated_at"), "decided": windows.of("updated_at")}
        )
        .groupBy("merchant_id", "return_id")
        .agg(
            expr(window_mask_expr).alias("opened"),
            *aggregate_per_window("return_value", "sum(return_value)"),
            *aggregate_per_window(
                "approve_count", "sum(approve_count)", "decided", empty=0
            ),
            *aggregate_per_window(
                "decline_count", "sum(decline_count)", "decided", empty=0
            ),
        )
        .groupBy("merchant_id")
        .agg(
            *aggregate_per_window("return_count", "count(*)", "opened"),
            *sum_columns(
                *window_columns("return_value", "approve_count", "decline_count")
            ),
        )
    )


def merchant_totals(facts: FactTables, windows: Windows) -> DataFrame:
    """Compute base metrics per merchant with purchases. Own-line and return metrics are null if it has none."""
    return merchant_totals_per_run(facts, [windows])[0]


def merchant_totals_per_run(
    facts: FactTables, runs: Sequence[Windows]
) -> list[DataFrame]:
    """Compute ``merchant_totals`` for a few runs, sharing the order-line and request-detail joins across them."""
    requests = _materialize_if_reused(
        runs, join_return_details(facts.return_request, facts.return_details)
    )
    return [
        purchase_totals(facts.purchase, windows)
        .join(line_counts, "merchant_id", "left")
        .join(return_totals(requests, windows), "merchant_id", "left")
        for windows, line_counts in zip(
            runs, _line_totals_per_run(facts.purchase, facts.cart_item, runs)
        )
    ]


def filter_reportable_merchants(totals: DataFrame) -> DataFrame:
    """Keep merchants with at least one own line, which is required for a metrics row."""
    return totals.filter(col("order_line_count_global") > 0)


def with_rates(totals: DataFrame, *rates: str) -> DataFrame:
    """Add the named rates for each window. The return rate divides totals from the same window and may exceed 1."""
    return totals.withColumns(
        {
            f"{rate}_{window}": safe_ratio(
                *(f"{metric}_{window}" for metric in RATES[rate])
            )
            for rate in rates
            for window in WINDOW_NAMES
        }
    )


def health_rows(totals: DataFrame, *leading_cols: str) -> DataFrame:
    """Build the metrics rows for reportable merchants, with ``leading_cols`` first."""
    cast_exprs = (
        f"CAST({name} AS {sql_type}) AS {name}"
        for name, sql_type in HEALTH_TYPES.items()
    )
    return with_rates(filter_reportable_merchants(totals), *RATES).selectExpr(
        *leading_cols, *cast_exprs
    )
