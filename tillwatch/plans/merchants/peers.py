"""Merchant rankings within peer groups of similar order volume."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when

from tillwatch.functions.measures import safe_ratio
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ordering import assign_range_slices, with_running_values
from tillwatch.operators.quantiles import value_counts
from tillwatch.plans.metrics.health import merchant_health
from tillwatch.sources.snapshot import Source
from tillwatch.storage.scratch import materialize

_RATES = ("return_rate", "review_rate")
_PEER_GROUP_KEY = ["metric", "size_band"]


def merchant_peer_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Rank lifetime return and review rates among merchants whose order counts have the same number of digits.

    ``standing`` is the share of peers with a strictly lower rate. Most merchants fall in a few size bands and many
    have a rate of 0, so to avoid skew the distinct rates are ranked in range slices and joined back to merchants.
    """
    merchants = materialize(
        merchant_health(spark, source).select(
            "merchant_id",
            length(col("order_count_global").cast("string")).alias("size_band"),
            *(col(f"{rate}_global").alias(rate) for rate in _RATES),
        )
    )
    rates = merchants.unpivot(
        ["merchant_id", "size_band"], list(_RATES), "metric", "rate"
    )
    counts = assign_range_slices(
        value_counts(rates.dropna(), _PEER_GROUP_KEY, "rate"), *_PEER_GROUP_KEY, "rate"
    )
    peer_counts = counts.groupBy(*_PEER_GROUP_KEY).agg(
        F.sum("occurrences").alias("peers")
    )
    ranks = lookup_join(
        with_running_values(
            counts, _PEER_GROUP_KEY, ["rate"], totals={"reached": col("occurrences")}
        ),
        peer_counts,
        _PEER_GROUP_KEY,
    ).withColumn("lower", col("reached") - col("occurrences"))
    percentile_ranks = ranks.select(
        *_PEER_GROUP_KEY, "rate", safe_ratio("lower", "peers").alias("standing")
    )
    medians = (
        ranks.filter("2 * lower <= peers AND peers <= 2 * reached")
        .groupBy(*_PEER_GROUP_KEY)
        .agg(((F.min("rate") + F.max("rate")) / 2).alias("peer_median"))
    )
    ranked_rates = lookup_join(
        lookup_join(rates, percentile_ranks, [*_PEER_GROUP_KEY, "rate"], "left"),
        medians,
        _PEER_GROUP_KEY,
        "left",
    )
    return ranked_rates.groupBy("merchant_id", "size_band").agg(
        *(column for rate in _RATES for column in _pivot_rate_columns(rate))
    )


def _pivot_rate_columns(rate: str) -> list[Column]:
    aliases = {
        "rate": rate,
        "standing": f"{rate}_standing",
        "peer_median": f"{rate}_peer_median",
    }
    return [
        F.max(when(col("metric") == rate, col(name))).alias(alias)
        for name, alias in aliases.items()
    ]
