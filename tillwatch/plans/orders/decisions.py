"""Breakdowns and audit samples of order screening decisions."""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    nullif,
    translate,
    trim,
    when,
    xxhash64,
)

from tillwatch.functions.measures import REVIEW, has_merchant, safe_ratio
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ordering import top_per_group
from tillwatch.sources.snapshot import Source, read_table

_BAND_LIMITS = (10, 100, 1000)


def decision_mix_by_amount(spark: SparkSession, source: Source) -> DataFrame:
    """Count each merchant's decisions by amount band, normalizing case and surrounding spaces.

    ``respelled_count`` counts the decisions changed by normalization, which the report's exact match misses.
    """
    amount = col("amount")
    band = when(amount.isNull(), "unknown").when(amount <= 0, "not_positive")
    for limit in _BAND_LIMITS:
        band = band.when(amount < limit, f"under_{limit}")
    band = band.otherwise(f"from_{_BAND_LIMITS[-1]}")
    # Unlike ``upper``, ``translate`` leaves non-ASCII letters unchanged.
    normalized = translate(
        trim("decision"), string.ascii_lowercase, string.ascii_uppercase
    )
    band_keys = ["merchant_id", "amount_band"]
    raw_counts = (
        read_table(spark, source, "purchase")
        .filter(has_merchant())
        .groupBy("merchant_id", band.alias("amount_band"), "decision")
        .agg(count("*").alias("orders"))
    )
    decision_counts = (
        raw_counts.withColumn("cleaned", nullif(normalized, lit("")))
        .groupBy(*band_keys, coalesce("cleaned", lit("(none)")).alias("decision_group"))
        .agg(
            F.sum("orders").alias("order_count"),
            expr("sum(IF(cleaned != decision, orders, 0)) AS respelled_count"),
        )
    )
    # Join instead of using a window function: decisions are free text, so the rows per band are unbounded.
    band_totals = raw_counts.groupBy(*band_keys).agg(
        F.sum("orders").alias("band_orders")
    )
    return lookup_join(decision_counts, band_totals, band_keys).select(
        *decision_counts.columns,
        safe_ratio("order_count", "band_orders").alias("band_share"),
    )


def review_audit_sample(
    spark: SparkSession, source: Source, size: int = 10, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``size`` reviewed orders per merchant for a manual audit.

    The orders with the smallest seeded hashes are selected, so the sample is deterministic for a given seed.
    ``weight`` is the number of reviewed orders that each sampled order represents.
    """
    reviewed = (
        read_table(spark, source, "purchase")
        .filter(has_merchant() & (col("decision") == REVIEW))
        .select("merchant_id", "order_id")
        .distinct()
    )
    sample_hash = xxhash64(lit(seed).cast("bigint"), "merchant_id", "order_id")
    sampled = top_per_group(
        reviewed, ["merchant_id"], [sample_hash, "order_id"], size, "sample_no"
    )
    totals = reviewed.groupBy("merchant_id").agg(count("*").alias("reviewed_orders"))
    weight = col("reviewed_orders") / least("reviewed_orders", lit(size))
    return sampled.join(totals, "merchant_id").select(
        "merchant_id",
        "sample_no",
        "order_id",
        "reviewed_orders",
        weight.alias("weight"),
    )
