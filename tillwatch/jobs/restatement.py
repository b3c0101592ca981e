"""Restate the stored daily facts after returns are updated or deleted, and record every changed metric value."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    max_by,
    struct,
    zeroifnull,
)

from tillwatch.functions.measures import DELETE
from tillwatch.jobs.daily_facts import (
    repartition_by_date,
    daily_facts_table,
    merchant_daily_facts,
)
from tillwatch.operators.joins import key_filter, lookup_join, union_by_name
from tillwatch.plans.metrics.daily import DAILY_METRICS, FACT_KEY, return_contributions
from tillwatch.plans.metrics.totals import RETURN_METRICS
from tillwatch.sources.snapshot import Source, read_table
from tillwatch.storage.scratch import materialize, scratch_folder
from tillwatch.storage.tables import StoredTable

_SCHEMA = "merchant_id bigint, fact_date date, metric string, old_value double, new_value double"


def corrections_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/daily_fact_corrections", _SCHEMA)


def daily_facts_restatement(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build the daily facts for a snapshot, restate them from its change log, and return the corrections."""
    output = output or scratch_folder(spark)
    merchant_daily_facts(spark, source, output=output)
    return restate_daily_facts(spark, source, output)


def restate_daily_facts(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Apply ``return_change`` to this source's daily facts in ``output``, then write and return the corrections.

    Only date partitions with a correction are overwritten, and neither purchases nor cart lines are read. Old and
    new values are both computed from the source, so the job is idempotent, even after an interrupted run.
    """
    diff_df = materialize(_diff_return_metrics(spark, source))
    stack_args = ", ".join(
        f"'{name}', old.{name}, new.{name}" for name in RETURN_METRICS
    )
    unpivot_expr = expr(
        f"stack({len(RETURN_METRICS)}, {stack_args}) AS (metric, old_value, new_value)"
    )
    corrections = corrections_table(spark, output)
    corrections.replace(
        diff_df.select(*FACT_KEY, unpivot_expr).filter("old_value != new_value")
    )

    # Safe to collect: there is at most one row per calendar day.
    if dates := [
        row.fact_date for row in diff_df.select("fact_date").distinct().collect()
    ]:
        facts = daily_facts_table(spark, output)
        corrected = {
            name: coalesce(F.max(f"new.{name}"), F.max(name)) for name in RETURN_METRICS
        }
        agg_exprs = (
            zeroifnull(corrected.get(name, F.max(name))).alias(name)
            for name in DAILY_METRICS
        )
        restated_df = (
            union_by_name(facts.read_partitions(dates), diff_df)
            .groupBy(*FACT_KEY)
            .agg(*agg_exprs)
        )
        has_counts = (
            greatest(*(name for name in DAILY_METRICS if name.endswith("_count"))) > 0
        )
        facts.replace_partitions(
            dates, repartition_by_date(restated_df.filter(has_counts))
        )
    return corrections.read()


def _diff_return_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact return metrics as ``old`` and ``new`` structs for each merchant and date where they differ."""
    requests, changes = (
        read_table(spark, source, table)
        for table in ("return_request", "return_change")
    )
    last_change = max_by(struct(*changes.columns), "change_id").alias("last")
    latest_changes = materialize(
        changes.groupBy("return_id").agg(last_change).select("last.*")
    )
    changed_ids = latest_changes.select("return_id")
    superseded = requests.transform(key_filter(changed_ids))
    upserts = latest_changes.filter(col("change_type") != DELETE).select(
        *requests.columns
    )

    before = requests.transform(
        key_filter(superseded.union(upserts).select("merchant_id"), ranges=1)
    )
    after = lookup_join(before, changed_ids, ["return_id"], "left_anti").union(upserts)
    details = read_table(spark, source, "return_details")
    details = details.transform(
        key_filter(before.union(upserts).select("return_id"), ranges=1)
    )
    old, new = (
        return_contributions(df, details).withColumn("is_new", lit(df is after))
        for df in (before, after)
    )
    metrics = (
        old.union(new)
        .groupBy(*FACT_KEY)
        .agg(_totals("NOT is_new").alias("old"), _totals("is_new").alias("new"))
    )
    return metrics.filter("old != new")


def _totals(condition: str) -> Column:
    totals = {
        name: zeroifnull(expr(f"sum({name}) FILTER (WHERE {condition})"))
        for name in RETURN_METRICS
    }
    return struct(
        *(total.cast("decimal(38, 2)").alias(name) for name, total in totals.items())
    )
