"""Per-merchant incident log, built by merging outage, volume and review alerts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    sequence,
    sort_array,
    zeroifnull,
)

from tillwatch.functions.clock import DAY_MS, period_index, resolve_run_time
from tillwatch.operators.joins import union_by_name
from tillwatch.plans.trends.disruptions import (
    daily_volume_anomalies,
    merchant_traffic_gaps,
)
from tillwatch.plans.trends.sliding import alerts_by_busy_day, windows_by_day
from tillwatch.sources.snapshot import Source, read_table
from tillwatch.storage.scratch import materialize, scratch_folder
from tillwatch.storage.tables import StoredTable

_SCHEMA = (
    "merchant_id bigint, start_ms bigint, end_ms bigint, kinds string, alert_count bigint, order_count bigint, "
    "is_ongoing boolean"
)


def incident_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/merchant_incident_log", _SCHEMA)


def merchant_incident_log(
    spark: SparkSession,
    source: Source,
    as_of_ms: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write and return incidents, formed by transitively merging each merchant's overlapping or adjacent alerts.

    An incident covers the half-open interval [start_ms, end_ms) and records its alert kinds, its alert count
    and the number of orders placed during it. Rerunning overwrites the log.
    """
    as_of_ms = resolve_run_time(as_of_ms)
    incidents = materialize(
        merge_overlapping_alerts(_build_alerts(spark, source, as_of_ms))
    )
    order_counts = _count_incident_orders(
        incidents, read_table(spark, source, "purchase")
    )
    is_ongoing = lit(as_of_ms).between(col("start_ms"), col("end_ms"))
    with_counts = incidents.join(order_counts, ["merchant_id", "start_ms"], "left")
    table = incident_table(spark, output or scratch_folder(spark))
    table.replace(
        with_counts.withColumns(
            {"order_count": zeroifnull("count"), "is_ongoing": is_ongoing}
        )
    )
    return table.read()


def merge_overlapping_alerts(alerts: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent alert intervals, each with a ``kind``, into incidents.

    Window partitions stay small: a merchant has at most a few dozen alerts per day, regardless of order volume.
    """
    window_spec = Window.partitionBy("merchant_id").orderBy("start_ms")
    max_previous_end = F.max("end_ms").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        alerts.withColumn("opens", col("start_ms") > max_previous_end)
        .withColumn("incident_no", count_if("opens").over(window_spec))
        .groupBy("merchant_id", "incident_no")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            array_join(sort_array(collect_set("kind")), ",").alias("kinds"),
            count("*").alias("alert_count"),
        )
        .drop("incident_no")
    )


def _build_alerts(spark: SparkSession, source: Source, as_of_ms: int) -> DataFrame:
    outages = merchant_traffic_gaps(spark, source, as_of_ms).withColumn(
        "kind", lit("outage")
    )
    volume_anomalies = daily_volume_anomalies(spark, source, as_of_ms).selectExpr(
        "merchant_id",
        f"unix_date(order_date) * {DAY_MS}L AS start_ms",
        "IF(z_score > 0, 'surge', 'slump') AS kind",
    )
    review_spikes = alerts_by_busy_day(
        windows_by_day(read_table(spark, source, "purchase"))
    ).selectExpr(
        "merchant_id",
        "explode(alerts.window_start_ms) AS start_ms",
        "'review_spike' AS kind",
    )
    one_day_alerts = volume_anomalies.union(review_spikes).withColumn(
        "end_ms", col("start_ms") + DAY_MS
    )
    return union_by_name(outages, one_day_alerts).select(
        "merchant_id", "start_ms", "end_ms", "kind"
    )


def _count_incident_orders(incidents: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count orders per incident. Including the day in the join key limits each order to that day's few incidents."""
    days = explode(
        sequence(period_index("start_ms", DAY_MS), period_index("end_ms", DAY_MS))
    )
    return (
        purchases.withColumn("day", period_index("timestamp", DAY_MS))
        .join(incidents.withColumn("day", days), ["merchant_id", "day"])
        .filter("timestamp >= start_ms AND timestamp < end_ms")
        .groupBy("merchant_id", "start_ms")
        .count()
    )
