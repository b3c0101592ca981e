"""Exact k-nearest-neighbour search over sets, using Jaccard similarity.

A self-join on members is quadratic in the number of sets that share a member. To avoid this, the most frequent
(*hot*) members are encoded as a bitmask on each set (the ``guests_*`` columns, indexed by ``guest_no``), and
only regular members are joined. This gives each set a similarity threshold (``bar``). Sets that share only hot
members are then joined on their least frequent shared member, with candidates pruned by two bounds:

- Their overlap is at most the prefix of hot members up to that one, which bounds the size of the other set.
- Among sets with the same prefix, smaller sets are more similar, so only the k + 1 smallest can be in any
  set's top k.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    try_divide,
    zeroifnull,
)

from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ordering import top_per_group
from tillwatch.storage.scratch import materialize

# Members of more sets than this are hot, taken most frequent first up to the cap. Neither limit affects the result.
_ORDINARY_SPREAD = 32
_MOST_GUESTS = 512

_PAIR_KEY = ["set_id", "other_id"]
# Floating-point tolerance for similarities, so that pruning never drops a tie.
_EPSILON = 1e-6


def nearest_sets(memberships: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most similar overlapping sets for each set, breaking ties by smaller id.

    ``memberships`` must have non-null integer columns ``set_id`` and ``member``, and may contain duplicates.
    The result has the columns ``set_id``, ``other_id``, ``shared``, ``similarity`` and ``rank``.
    """
    memberships = materialize(memberships.distinct())
    member_counts = materialize(
        memberships.groupBy("member").count().filter("count > 1")
    )
    hot_members = (
        member_counts.filter(col("count") > _ORDINARY_SPREAD)
        .orderBy(desc("count"), "member")
        .head(_MOST_GUESTS)
    )
    hot_index = (
        array_position(
            lit([row.member for row in hot_members]).cast("array<long>"), col("member")
        )
        - 1
    )
    mask_words = range(len(hot_members) // 64 + 1)
    masks = [
        expr(
            f"bit_or(IF(shiftright(guest_no, 6) = {word}, shiftleft(1L, guest_no), 0)) AS guests_{word}"
        )
        for word in mask_words
    ]
    indexed = memberships.withColumn("guest_no", hot_index.cast("int"))
    sets = materialize(indexed.groupBy("set_id").agg(count("*").alias("size"), *masks))

    regular_memberships = lookup_join(
        indexed.filter("guest_no < 0"), member_counts, ["member"], "left_semi"
    )
    regular_top_k = materialize(
        _top_k_pairs(
            _pairs_by_regular_members(regular_memberships, sets, mask_words), k
        )
    )
    if not hot_members:
        return regular_top_k
    thresholds = regular_top_k.filter(col("rank") == k).select(
        "set_id", col("similarity").alias("bar")
    )
    hot_top_k = _top_k_pairs(_pairs_by_hot_members(sets, thresholds, mask_words, k), k)
    # If both passes find a pair, keep the max: only the regular-member pass has its full score.
    grouped_pairs = regular_top_k.union(hot_top_k).groupBy(*_PAIR_KEY)
    return _top_k_pairs(
        grouped_pairs.agg(
            F.max("shared").alias("shared"), F.max("similarity").alias("similarity")
        ),
        k,
    )


def _pairs_by_regular_members(
    memberships: DataFrame, sets: DataFrame, mask_words: range
) -> DataFrame:
    others = memberships.select("member", col("set_id").alias("other_id"))
    pairs = (
        lookup_join(memberships, others, ["member"])
        .filter("set_id != other_id")
        .groupBy(*_PAIR_KEY)
        .count()
    )
    pairs = lookup_join(
        lookup_join(pairs, sets, ["set_id"]),
        _rename_as_other(sets, mask_words),
        ["other_id"],
    )
    return _score_pairs(pairs, col("count") + _count_common_bits("guests", mask_words))


def _pairs_by_hot_members(
    sets: DataFrame, thresholds: DataFrame, mask_words: range, k: int
) -> DataFrame:
    """Score pairs on shared hot members only, keeping those that meet the left set's threshold (``bar``)."""
    masks = f"array({', '.join(f'guests_{word}' for word in mask_words)})"
    has_hot_member = f"getbit(get({masks}, shiftright(number, 6)), number % 64) = 1"
    hot_index = expr(
        f"explode(filter(sequence(0, {64 * len(mask_words) - 1}), number -> {has_hot_member}))"
    )
    prefix_masks = {
        f"leading_{word}": expr(
            f"""IF(guest_no < {64 * word}, 0,
                   guests_{word} & shiftrightunsigned(-1L, greatest({64 * word + 63} - guest_no, 0)))"""
        )
        for word in mask_words
    }
    prefixes = sets.withColumn("guest_no", hot_index).withColumns(prefix_masks)
    smallest_sets = top_per_group(
        prefixes, list(prefix_masks), ["size", "set_id"], k + 1, "size_rank"
    ).drop(*prefix_masks)
    candidates = _rename_as_other(
        smallest_sets.withColumn("size_class", _size_bucket(col("size"))), mask_words
    )

    size = col("size")
    threshold = zeroifnull("bar") * (1 - _EPSILON)
    max_overlap = reduce(add, map(bit_count, prefix_masks))
    max_size = least(
        try_divide(max_overlap, threshold) + max_overlap - size,
        lit(sets.agg(F.max(size)).first()[0]),
    )
    probes = lookup_join(prefixes, thresholds, ["set_id"], "left").filter(
        max_overlap >= threshold * size
    )
    probes = probes.withColumn(
        "size_class",
        explode(sequence(_size_bucket(threshold * size), _size_bucket(max_size))),
    )
    overlap = _count_common_bits("guests", mask_words)
    pairs = probes.join(candidates, ["guest_no", "size_class"]).filter(
        "set_id != other_id"
    )
    return _score_pairs(
        pairs.filter(
            (overlap == _count_common_bits("leading", mask_words))
            & (_jaccard(overlap) >= threshold)
        ),
        overlap,
    )


def _rename_as_other(sets: DataFrame, mask_words: range) -> DataFrame:
    renames = {
        name: f"other_{name}"
        for name in ("size", *(f"guests_{word}" for word in mask_words))
    }
    return sets.withColumnsRenamed(renames | {"set_id": "other_id"})


def _count_common_bits(mask_name: str, mask_words: range) -> Column:
    return expr(
        " + ".join(
            f"bit_count({mask_name}_{word} & other_guests_{word})"
            for word in mask_words
        )
    )


def _size_bucket(size: Column) -> Column:
    return floor(log2(greatest(size, lit(1))))


def _jaccard(overlap: Column) -> Column:
    return overlap / (col("size") + col("other_size") - overlap)


def _score_pairs(pairs: DataFrame, overlap: Column) -> DataFrame:
    return pairs.select(
        *_PAIR_KEY,
        overlap.cast("long").alias("shared"),
        _jaccard(overlap).alias("similarity"),
    )


def _top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    return top_per_group(pairs, ["set_id"], [desc("similarity"), "other_id"], k, "rank")
