"""Backfill merchant metrics for multiple run dates in a single pass over the fact tables.

A run at midnight R only sees records dated up to R. For each window, the runs that include a row are
consecutive and are encoded as a bitmask in one long, where bit 0 is the first run date. The tables are
pre-aggregated by merchant and run mask, and only these aggregates are exploded across the run dates.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, date_add, explode, expr, lit

from tillwatch.functions.clock import DAY_MS, midnight_ms
from tillwatch.functions.measures import has_merchant, order_measure_inputs, sum_columns
from tillwatch.functions.windows import WINDOW_NAMES, window_columns
from tillwatch.operators.joins import lookup_join, union_by_name
from tillwatch.operators.skew import hot_key_salt, task_count
from tillwatch.plans.lines import ORDER_JOIN_KEY, cart_lines
from tillwatch.plans.metrics.totals import (
    BASE_METRICS,
    RETURN_METRICS,
    FactTables,
    health_rows,
    join_return_details,
)

MAX_RUNS = 62

# Minimum and maximum row age in days for each bounded window.
_WINDOW_AGE_DAYS = {"7d": (0, 7), "wow": (7, 8), "now": (0, 1)}
_HORIZON_DAYS = 9
_RUN_MASK_COLUMNS = window_columns("runs")
_SALTED_KEY = ["merchant_id", "lane"]


@dataclass(frozen=True)
class _RunMasks:
    first_date: date
    count: int

    def slot(self, timestamp_col: str) -> Column:
        """Bucket a timestamp into a slot: 2n at the midnight of run n, 2n + 1 during the day that follows.

        Null timestamps share a slot with those too old for any bounded window.
        """
        start_ms = midnight_ms(self.first_date) - _HORIZON_DAYS * DAY_MS
        end_ms = midnight_ms(self.first_date) + self.count * DAY_MS
        offset = f"(least(greatest(`{timestamp_col}`, {start_ms}L), {end_ms}L) - {start_ms}L)"
        return expr(
            f"int({offset} div {DAY_MS} + ({offset} + {DAY_MS - 1}) div {DAY_MS}) - {2 * _HORIZON_DAYS}"
        )

    def counting(self, slot_col: str) -> dict[str, Column]:
        """Return, for each window, the bitmask of runs that include a row in the given slot."""
        run_before = f"shiftright({slot_col}, 1)"
        run_after = f"shiftright({slot_col} + 1, 1)"
        masks = {
            window: f"{self._from(f'{run_after} + {min_age}')} & ~{self._from(f'{run_before} + {max_age + 1}')}"
            for window, (min_age, max_age) in _WINDOW_AGE_DAYS.items()
        } | {"global": self._from(run_after)}
        return {f"runs_{window}": expr(masks[window]) for window in WINDOW_NAMES}

    def _from(self, start_run: str) -> str:
        return f"(shiftleft(-1L, least(greatest({start_run}, 0), {self.count})) & {2**self.count - 1}L)"


def backfill_health(facts: FactTables, first_date: date, last_date: date) -> DataFrame:
    """Compute merchant metrics as of midnight (UTC) on each run date, for up to ``MAX_RUNS`` dates.

    Later orders and requests are excluded, and a request decided later is treated as undecided.
    """
    run_masks = _RunMasks(first_date, (last_date - first_date).days + 1)
    if not 1 <= run_masks.count <= MAX_RUNS:
        raise ValueError(
            f"one pass covers 1 to {MAX_RUNS} run dates, not {run_masks.count}"
        )
    purchase = facts.purchase.filter(has_merchant()).withColumn(
        "slot", run_masks.slot("timestamp")
    )
    purchase = purchase.withColumns(run_masks.counting("slot"))
    num_partitions = max(
        task_count(table)
        for table in (facts.purchase, facts.cart_item, facts.return_request)
    )
    partial_totals = union_by_name(
        _aggregate_orders(purchase, num_partitions),
        _aggregate_lines(purchase, facts.cart_item, num_partitions),
        _aggregate_returns(facts, run_masks),
    )
    # Set the partition count explicitly: the explode multiplies the rows, so their current size is a poor guide.
    totals = (
        partial_totals.repartition(num_partitions, "merchant_id")
        .groupBy("merchant_id", *_RUN_MASK_COLUMNS)
        .agg(*sum_columns(*BASE_METRICS))
        .withColumn("run", explode(lit(list(range(run_masks.count)))))
        .filter("bit_get(runs_global, run) = 1")
        .groupBy("merchant_id", "run")
        .agg(
            *(
                _metric_total(metric, window)
                for metric in BASE_METRICS
                for window in WINDOW_NAMES
            )
        )
        .withColumns(
            {
                name: expr(f"IF(return_count_global > 0, {name}, NULL)")
                for name in window_columns(*RETURN_METRICS)
            }
        )
    )
    return health_rows(
        totals.withColumn("run_date", date_add(lit(first_date), "run")), "run_date"
    )


def _metric_total(metric: str, window: str) -> Column:
    sum_expr = f"sum({metric}) FILTER (WHERE {metric} IS NOT NULL AND bit_get(runs_{window}, run) = 1)"
    return expr(
        f"coalesce({sum_expr}, 0)" if metric.endswith("count") else sum_expr
    ).alias(f"{metric}_{window}")


def _aggregate_orders(purchase: DataFrame, num_partitions: int) -> DataFrame:
    measures = order_measure_inputs()
    orders = purchase.withColumns(
        measures
        | {"lane": hot_key_salt(purchase, "merchant_id", "order_id", num_partitions)}
    )
    return (
        orders.repartition(num_partitions, *_SALTED_KEY)
        .groupBy(*_SALTED_KEY, *_RUN_MASK_COLUMNS)
        .agg(*sum_columns(*measures))
    )


def _aggregate_lines(
    purchase: DataFrame, cart_item: DataFrame, num_partitions: int
) -> DataFrame:
    lines = cart_lines(cart_item)
    orders = _deduplicate_ids(
        purchase.repartition(num_partitions, *ORDER_JOIN_KEY), "order_id"
    )
    own_lines = lookup_join(lines, orders, ORDER_JOIN_KEY).withColumn(
        "lane", hot_key_salt(lines, "merchant_id", "line_id", num_partitions)
    )
    distinct_lines = _deduplicate_ids(
        own_lines.repartition(num_partitions, *_SALTED_KEY), "lane", "line_id"
    )
    return distinct_lines.groupBy(*_SALTED_KEY, *_RUN_MASK_COLUMNS).agg(
        F.count("*").alias("order_line_count")
    )


def _aggregate_returns(facts: FactTables, run_masks: _RunMasks) -> DataFrame:
    opened = (
        join_return_details(
            facts.return_request.filter(has_merchant()), facts.return_details
        )
        .withColumns(
            {
                "opened": run_masks.slot("initiated_at"),
                "decided": run_masks.slot("updated_at"),
            }
        )
        .withColumns(run_masks.counting("opened"))
    )
    opened_mask = col("runs_global")
    decided = opened.withColumns(
        {
            name: mask.bitwiseAND(opened_mask)
            for name, mask in run_masks.counting("decided").items()
        }
    )
    metric_inputs = union_by_name(
        _deduplicate_ids(opened, "return_id").withColumn("return_count", lit(1)),
        opened.select("merchant_id", *_RUN_MASK_COLUMNS, "return_value"),
        decided.select(
            "merchant_id", *_RUN_MASK_COLUMNS, "approve_count", "decline_count"
        ),
    )
    return metric_inputs.groupBy("merchant_id", *_RUN_MASK_COLUMNS).agg(
        *sum_columns(*RETURN_METRICS)
    )


def _deduplicate_ids(df: DataFrame, *id_cols: str) -> DataFrame:
    """Deduplicate by merchant and id, merging the run masks with a bitwise OR."""
    return df.groupBy("merchant_id", *id_cols).agg(
        *(bit_or(name).alias(name) for name in _RUN_MASK_COLUMNS)
    )
