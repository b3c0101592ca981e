"""Unpivot merchant metrics to one row per metric: raw values, deltas and formatted report cells."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, transform, when, zeroifnull

from tillwatch.functions.formatting import format_change, format_value, metric_label
from tillwatch.functions.measures import cast_decimals_to_double
from tillwatch.functions.windows import WINDOW_NAMES, Windows, unpivot_windows
from tillwatch.operators.ordering import top_per_group
from tillwatch.plans.metrics.health import merchant_health
from tillwatch.plans.metrics.totals import (
    BASE_METRICS,
    METRICS,
    FactTables,
    merchant_totals,
    filter_reportable_merchants,
)
from tillwatch.sources.snapshot import Source

# The column titles of a report page.
COLUMN_TITLES = {
    "label": "Metric",
    "cell_now": "Last 24 hours",
    "cell_7d": "Last 7 Days",
    "cell_wow": "WoW - Last 24 hrs",
    "cell_global": "Lifetime",
}


def unpivot_metrics(
    wide_df: DataFrame, id_cols: Sequence[str], metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Unpivot each row to one row per metric, with ``metric_no``, ``metric``, ``label`` and each ``value_<window>``."""

    def build_metric_struct(metric: str) -> str:
        value_fields = ", ".join(
            f"{metric}_{window} AS value_{window}" for window in WINDOW_NAMES
        )
        metric_fields = f"{METRICS.index(metric) + 1} AS metric_no, '{metric}' AS metric, '{metric_label(metric)}' AS label"
        return f"struct({metric_fields}, {value_fields})"

    return wide_df.selectExpr(
        *id_cols, f"inline(array({', '.join(map(build_metric_struct, metrics))}))"
    )


def format_cells(health: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Format each metrics row as ten report lines. The week-over-week cell shows a delta, not the metric's value."""
    metric = col("metric")
    formatted_values = transform(
        array("value_now", "value_7d", "value_global"),
        lambda value: format_value(value, metric),
    )
    formatted_delta = format_change(col("value_wow") - col("value_now"), metric)
    cell_exprs = [
        "levels[0] AS cell_now",
        "levels[1] AS cell_7d",
        "change AS cell_wow",
        "levels[2] AS cell_global",
    ]
    report_lines = unpivot_metrics(health, id_cols).withColumns(
        {"levels": formatted_values, "change": formatted_delta}
    )
    return report_lines.selectExpr(*id_cols, "metric_no", "label", *cell_exprs)


def report_cells(
    spark: SparkSession, source: Source, as_of_ms: int | None = None
) -> DataFrame:
    """Build the report grid of labels and formatted cells for every merchant with a metrics row."""
    return format_cells(merchant_health(spark, source, as_of_ms), ["merchant_id"])


def metrics_long(
    spark: SparkSession, source: Source, as_of_ms: int | None = None
) -> DataFrame:
    """Return one row per merchant, metric and window, for dashboards. Rows with null values are retained."""
    by_metric = unpivot_metrics(
        merchant_health(spark, source, as_of_ms), ["merchant_id"]
    )
    long_df = unpivot_windows(by_metric, ["merchant_id", "metric"], ["value"])
    return long_df.withColumnRenamed("value", "metric_value")


def wow_delta(
    spark: SparkSession, source: Source, as_of_ms: int | None = None
) -> DataFrame:
    """Compute each metric's week-over-week delta, which is positive when the last 24 hours were lower."""
    return _week_over_week_deltas(
        unpivot_metrics(merchant_health(spark, source, as_of_ms), ["merchant_id"])
    )


def top_wow_movers(
    spark: SparkSession, source: Source, as_of_ms: int | None = None, movers: int = 20
) -> DataFrame:
    """Rank the merchants with the largest week-over-week increases and decreases in each base metric.

    Nulls are treated as 0 so that merchants that stopped selling are included. Amounts are compared in exact
    cents, and ties are broken by ascending merchant id.
    """
    totals = filter_reportable_merchants(
        merchant_totals(FactTables.read(spark, source), Windows.at(as_of_ms))
    )
    by_metric = unpivot_metrics(totals, ["merchant_id"], BASE_METRICS).withColumns(
        {name: zeroifnull(name) for name in ("value_now", "value_wow")}
    )
    delta = col("delta")
    changes = (
        _week_over_week_deltas(by_metric)
        .filter(delta != 0)
        .withColumn("direction", when(delta > 0, "fall").otherwise("rise"))
    )
    ranked = top_per_group(
        changes,
        ["metric", "direction"],
        [F.abs(delta).desc(), "merchant_id"],
        movers,
        "mover_rank",
    )
    return cast_decimals_to_double(
        ranked.select(
            "metric",
            "direction",
            "mover_rank",
            "merchant_id",
            "now_value",
            "wow_value",
            "delta",
        )
    )


def _week_over_week_deltas(by_metric: DataFrame) -> DataFrame:
    now, wow = col("value_now"), col("value_wow")
    return by_metric.select(
        "merchant_id",
        "metric",
        now.alias("now_value"),
        wow.alias("wow_value"),
        (wow - now).alias("delta"),
    )
