"""Rebuild each return's status history from the change log, since the source overwrites it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from tillwatch.functions.measures import DELETE, return_outcome
from tillwatch.operators.joins import union_by_name
from tillwatch.operators.ordering import assign_range_slices, with_running_values


def status_runs(return_change: DataFrame) -> DataFrame:
    """Collapse a return's consecutive changes with the same state into one version row (SCD Type 2).

    A version is a reversal if its decision is the opposite of the most recent earlier decision.
    """
    state = when(col("change_type") == DELETE, "deleted").otherwise(return_outcome())
    changes = return_change.select(
        "return_id", "change_id", "updated_at", state.alias("state")
    ).distinct()
    decision = when(col("state").isin("approved", "declined"), col("state"))
    flagged = with_running_values(
        assign_range_slices(changes, "return_id", "change_id"),
        ["return_id"],
        ["change_id"],
        previous={"last_state": col("state"), "last_decision": decision},
    ).withColumns(
        {
            "starts_run": ~col("state").eqNullSafe(col("last_state")),
            "reverses": coalesce(decision != col("last_decision"), lit(False)),
        }
    )
    versioned = with_running_values(
        flagged,
        ["return_id"],
        ["change_id"],
        totals={"run_no": col("starts_run").cast("int")},
    )
    # The change that starts a version also closes the previous one.
    version_ends = versioned.filter("starts_run AND run_no > 1").selectExpr(
        "return_id", "run_no - 1 AS run_no", "change_id AS next_change_id"
    )
    return (
        union_by_name(versioned, version_ends)
        .groupBy("return_id", col("run_no").cast("int").alias("version_no"))
        .agg(
            F.max("state").alias("state"),
            F.min("change_id").alias("from_change_id"),
            F.min("next_change_id").alias("to_change_id"),
            F.max(when(col("starts_run"), col("updated_at"))).alias("since_ms"),
            count("change_id").alias("change_count"),
            bool_or("reverses").alias("is_reversal"),
        )
    )
