"""Nearest neighbour search by inner product, with one vantage-point tree per shard.

Vectors are hash-partitioned by id into shards, and queries into blocks, so duplicate vectors do not cause skew. Every
block is searched in every shard's tree, and only each query's top-k rows from each task are shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode_outer,
    forall,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from tillwatch.llm.batches import map_slices
from tillwatch.llm.vantage_tree import (
    NearestNeighbourSearch,
    VantagePointTree,
    build_tree,
)
from tillwatch.operators.ordering import top_per_group

_TREES_SCHEMA = "dimension int, shard int, ids array<long>, vectors array<double>, vantages array<long>, radii array<double>"
_QUERY_BATCH_SIZE = 2048


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    factor: float = 1,
    shard_values: int = 1 << 20,
    leaf_rows: int = 128,
) -> DataFrame:
    """Return the top ``count`` vectors per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Scores are exact inner products in double precision. Ties
    go to the smaller id, and a query never matches its own id. With the default ``factor`` of 1 the search is exact.
    Larger values prune more, and miss most neighbours if a few vectors have much larger norms than the rest; use
    ``recall`` to measure the loss. Every row is indexed. Each shard or query block holds about ``shard_values``
    vector components.

    Rows are excluded if the id is null, or the vector is null, zero, or has a null or non-finite component.
    Rows are deduplicated by id, keeping the smallest vector. Queries are compared only with vectors of the same
    dimension. A query with fewer than ``count`` candidates returns all of them, or no rows if it has none. Other
    columns are ignored.
    """
    if factor < 1:
        raise ValueError("The pruning factor must be at least 1.")
    shards, num_shards = _shard_vectors(vectors, shard_values, "shard")
    blocks, num_blocks = _shard_vectors(queries, shard_values, "block")

    def build_trees(
        dimensions: pa.Array, shard_ids: pa.Array, members: pa.Array
    ) -> Iterator[list]:
        for dimension, shard, rows in zip(
            dimensions.to_pylist(), shard_ids.to_pylist(), members
        ):
            tree = build_tree(*_ids_and_vectors(rows), leaf_rows)
            yield [[dimension], [shard], *([field.ravel()] for field in tree)]

    def search_trees(members: pa.Array, *tree_columns: pa.Array) -> Iterator[tuple]:
        for rows, *tree_fields in zip(members, *tree_columns):
            ids, values, vantage_points, radii = (
                field.values.to_numpy() for field in tree_fields
            )
            tree = VantagePointTree(
                ids, values.reshape(len(ids), -1), vantage_points, radii
            )
            query_ids, query_vectors = _ids_and_vectors(rows)
            for start in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
                batch = slice(start, start + _QUERY_BATCH_SIZE)
                result = NearestNeighbourSearch(
                    tree, query_ids[batch], query_vectors[batch], count, factor
                )
                is_valid = result.scores > -np.inf
                yield np.repeat(query_ids[batch], is_valid.sum(axis=1)), result.ids[
                    is_valid
                ], result.scores[is_valid]

    trees = map_slices(shards, build_trees, _TREES_SCHEMA)
    trees = trees.withColumn(
        "block", explode_outer(sequence(lit(0), lit(num_blocks - 1)))
    )
    blocks = blocks.withColumn(
        "shard", explode_outer(sequence(lit(0), lit(num_shards - 1)))
    )
    search_input = blocks.join(
        trees.hint("merge"), ["dimension", "shard", "block"]
    ).select("members", *VantagePointTree._fields)
    candidates = map_slices(
        search_input, search_trees, "query_id long, vec_id long, score double"
    )
    top_k = top_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], count, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the neighbours in ``exact`` that are also in ``retrieved``, or 1 if ``exact`` is empty."""
    hits = retrieved.select("query_id", "vec_id", lit(1).alias("hit"))
    joined = exact.select("query_id", "vec_id").join(
        hits, ["query_id", "vec_id"], "left"
    )
    return joined.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


def _shard_vectors(
    df: DataFrame, values_per_shard: int, shard_column: str
) -> tuple[DataFrame, int]:
    """Return the valid rows grouped into ``members`` by ``dimension`` and ``shard_column``, and the shard count."""
    vector = col("embedding")
    df = df.select(col("vec_id").cast("long"), vector.cast("array<double>"))
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    valid_rows = df.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    num_shards = math.ceil(
        (df.agg(F.sum(array_size(vector))).first()[0] or 1) / values_per_shard
    )
    shard_id = pmod(xxhash64("vec_id"), lit(num_shards)).cast("int").alias(shard_column)
    deduplicated = top_per_group(valid_rows, ["vec_id"], [vector], 1, "place")
    grouped = deduplicated.groupBy(size(vector).alias("dimension"), shard_id)
    return (
        grouped.agg(collect_list(struct("vec_id", vector)).alias("members")),
        num_shards,
    )


def _ids_and_vectors(members: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    ids, vectors = members.values.flatten()
    return ids.to_numpy(), vectors.flatten().to_numpy().reshape(len(ids), -1)
