"""Resample sources to target mixture weights, with a cap on the epochs per source.

Targets come from capped water-filling: the budget is allocated by weight, sources above their cap are clamped to
it, and the excess is redistributed until no source exceeds its cap. Each source then contributes as many full
epochs as fit into its target, and the remainder is sampled by taking its documents in a seeded
random order. Sources are never collected, and large ones are sorted in range slices.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillwatch.llm.documents import KEY, annotate, key_columns, text
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ordering import assign_range_slices, with_running_values
from tillwatch.storage.scratch import materialize


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size`` in words, its ``source_size``, its source's ``target``, and its ``repeats``.

    ``weights`` maps each ``source`` to a ``weight``. The budget is ``scale`` times the total word count, and each
    source is capped at ``max_epochs`` times its own; if all reach the cap, the mix is smaller than requested.
    Documents are never split, and each source ends up within half a document of its target. The result is
    deterministic.

    A null source is treated like any other. Duplicate weights are summed, and a source with a null, negative or
    missing weight, or with no words, contributes nothing. Null text has size 0. Duplicate rows each count towards
    the totals but are sampled together as one document. All rows are preserved regardless of id. Other columns are
    preserved unless their names collide with the four new ones. Empty input gives empty output.
    """
    join_keys = [*key_columns(), col("source")]
    doc_sizes = docs.select(
        *join_keys, regexp_count(text(), lit(r"\S+")).cast("long").alias("size")
    )
    doc_sizes = materialize(
        doc_sizes.groupBy(*KEY, "source", "size").agg(F.sum("size").alias("words"))
    )
    weights = weights.groupBy("source").agg(
        F.sum(col("weight").cast("decimal(28, 12)")).alias("weight")
    )
    sources = lookup_join(
        doc_sizes.groupBy("source").agg(F.sum("words").alias("source_size")),
        weights,
        ["source"],
        "left",
    )
    targets = water_fill(materialize(sources), scale, max_epochs).drop("weight")

    # Running totals need a non-null grouping key, so wrap the nullable source in a struct.
    randomised = doc_sizes.withColumns(
        {"group": struct("source"), "draw": xxhash64(lit(seed), *KEY)}
    )
    order = ("draw", *KEY)
    cumulative = with_running_values(
        assign_range_slices(randomised, "group", *order),
        ["group"],
        order,
        totals={"so_far": col("words")},
    )
    epochs = zeroifnull(floor(try_divide("target", "source_size")))
    remainder = col("target") - epochs * col("source_size")
    in_partial_epoch = col("so_far") - col("words") / 2 < remainder
    plan = lookup_join(cumulative, targets, ["source"]).withColumn(
        "repeats", (epochs + in_partial_epoch.cast("int")).cast("int")
    )
    new_columns = ("size", "source_size", "target", "repeats")
    return annotate(
        docs,
        plan.select(*KEY, "source", *new_columns),
        join_keys,
        {name: col(name) for name in new_columns},
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Emit each row of ``docs`` the number of times computed by ``plan_mix``, keeping the input columns."""
    packed = docs.select("doc_id", "text", "source", struct("*").alias("original"))
    plan = plan_mix(packed, weights, scale, max_epochs, seed)
    return plan.select("original", explode(array_repeat(lit(0), "repeats"))).select(
        "original.*"
    )


def water_fill(sources: DataFrame, scale: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``, computed from ``source_size`` and ``weight`` by capped water-filling."""
    size = col("source_size")
    weight = greatest("weight", lit(0))
    cap = size * float(max_epochs)
    level = 0.0
    while True:
        is_clamped = cap <= weight * level
        total_size, clamped_size, unclamped_weight = sources.agg(
            F.sum(size),
            F.sum(when(is_clamped, size).otherwise(0)),
            F.sum(when(~is_clamped, weight)),
        ).first()
        next_level = (
            (scale * total_size - max_epochs * clamped_size) / float(unclamped_weight)
            if unclamped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(cap, weight * level))
        level = next_level


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    order = ("is_null", "source")
    sources = (
        docs.select("source")
        .distinct()
        .withColumns({"is_null": isnull("source"), "all": lit(True)})
    )
    numbered = with_running_values(
        assign_range_slices(sources, *order), ["all"], order, totals={"number": lit(1)}
    )
    weight_index = ((col("number") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", get(lit(list(cycle)), weight_index).alias("weight")
    )
