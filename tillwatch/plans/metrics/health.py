"""Health metrics: ten metrics over four windows, for all merchants, a single merchant or the whole platform."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, lit, min_by, zeroifnull

from tillwatch.functions.measures import (
    cast_decimals_to_double,
    order_measures,
    safe_ratio,
    sum_columns,
)
from tillwatch.functions.windows import (
    Windows,
    aggregate_per_window,
    window_columns,
    unpivot_windows,
)
from tillwatch.operators.distinct import count_distinct_per_window
from tillwatch.operators.joins import union_by_name
from tillwatch.plans.metrics.totals import (
    FactTables,
    health_rows,
    merchant_totals,
    join_return_details,
)
from tillwatch.sources.snapshot import Source, read_table


def merchant_health(
    spark: SparkSession, source: Source, as_of_ms: int | None = None
) -> DataFrame:
    """Compute health metrics for every merchant that has sold a line in one of its own orders.

    A merchant without returns has null, not 0, in its return, approval and decline columns, but a return
    rate of 0.
    """
    return health_rows(
        merchant_totals(FactTables.read(spark, source), Windows.at(as_of_ms))
    )


def merchant_health_single(
    spark: SparkSession,
    source: Source,
    merchant_id: int | None = None,
    as_of_ms: int | None = None,
) -> DataFrame:
    """Compute health metrics for one merchant, defaulting to the first in ``report_target``.

    The id filter is pushed down to the scans. The result is empty if the merchant sold no lines in its own orders.
    """
    if merchant_id is None:
        report_targets = read_table(spark, source, "report_target")
        merchant_id = report_targets.agg(
            min_by("merchant_id", "list_position")
        ).first()[0]
    merchant_filter = col("merchant_id") == lit(merchant_id)
    facts = FactTables.read(spark, source).of_merchants(
        lambda df: df.filter(merchant_filter)
    )
    return health_rows(merchant_totals(facts, Windows.at(as_of_ms)))


def platform_health(
    spark: SparkSession, source: Source, as_of_ms: int | None = None
) -> DataFrame:
    """Compute platform-wide summary metrics, with one row per window.

    These are the baseline for comparing individual merchants. Rows without a merchant are included.
    """
    windows = Windows.at(as_of_ms)
    purchase = read_table(spark, source, "purchase").withColumn(
        "windows", windows.of("timestamp")
    )
    requests = join_return_details(
        read_table(spark, source, "return_request"),
        read_table(spark, source, "return_details"),
    ).withColumn("windows", windows.of("initiated_at"))

    orders = purchase.groupBy("windows").agg(*order_measures())
    additive_metrics = ["order_count", "order_value", "review_count"]
    returns = requests.groupBy("return_id").agg(
        bit_or("windows").alias("opened"),
        *aggregate_per_window("return_value", "sum(return_value)"),
    )
    partial_totals = union_by_name(
        orders.agg(
            *(
                column
                for name in additive_metrics
                for column in aggregate_per_window(name, f"sum({name})")
            )
        ),
        count_distinct_per_window(purchase, [], "merchant_id", "active_merchants"),
        count_distinct_per_window(purchase, [], "customer_id", "unique_customers"),
        returns.agg(
            *aggregate_per_window("return_count", "count(*)", "opened"),
            *sum_columns(*window_columns("return_value")),
        ),
    )
    totals = partial_totals.agg(*sum_columns(*partial_totals.columns))
    metrics = [
        *additive_metrics,
        "active_merchants",
        "unique_customers",
        "return_count",
        "return_value",
    ]
    return cast_decimals_to_double(
        unpivot_windows(totals, [], metrics).select(
            "window_name",
            "active_merchants",
            "unique_customers",
            zeroifnull("order_count").alias("order_count"),
            "order_value",
            safe_ratio("review_count", "order_count").alias("review_rate"),
            "return_count",
            "return_value",
            safe_ratio("return_value", "order_value").alias("return_rate"),
        )
    )
