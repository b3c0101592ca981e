"""Change data capture for tables with no change log: diff two extracts to find inserts, updates and deletes."""

import hashlib
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillwatch.jobs.extract import key_bounds
from tillwatch.operators.copies import replicate_rows
from tillwatch.operators.joins import key_filter, union_by_name
from tillwatch.sources.database import SPLIT_KEYS
from tillwatch.sources.schemas import SCHEMAS
from tillwatch.sources.snapshot import read_table
from tillwatch.storage.scratch import materialize
from tillwatch.storage.tables import StoredTable

# Maximum number of key ranges in the initial checksum comparison of the extracts.
_NUM_KEY_RANGES = 1 << 16
# Scans skip gaps of more than this many unchanged ranges. Filtering out narrower gaps costs more than it saves.
_WIDE_GAP_THRESHOLD = _NUM_KEY_RANGES // 4
_LOWEST_KEY, _HIGHEST_KEY = -(2**63), 2**63 - 1


class ExtractChanges:
    """Row-level diff between two extracts. Each pair of extracts has its own table under ``output``.

    Rows are compared as multisets with null-safe equality, so going from three copies to one removes two rows.
    Deleting the ``removed`` rows from the old extract and inserting the ``added`` rows yields the new extract.
    """

    def __init__(self, spark: SparkSession, old_path: str, new_path: str, output: str):
        self._spark = spark
        self._old = old_path.rstrip("/")
        self._new = new_path.rstrip("/")
        pair_hash = hashlib.sha256(f"{self._old}\n{self._new}".encode()).hexdigest()[
            :16
        ]
        fields = {field.name: field for table in SPLIT_KEYS for field in SCHEMAS[table]}
        schema = (
            StructType(list(fields.values()))
            .add("key_value", "long")
            .add("is_added", "boolean")
        )
        self._table = StoredTable(
            spark,
            f"{output}/changes-{pair_hash}",
            schema.add("table_name", "string"),
            "table_name",
        )

    def capture(self) -> DataFrame:
        """Diff the five tables and write their changed rows to one table, overwriting any previous result.

        Returns removed and added row counts per table and key (the table's first column). ``change_type`` is 'I'
        if the key is only in the new extract, 'D' if it is only in the old one, and 'U' otherwise.
        """
        self._table.replace(union_by_name(*map(self._differing_rows, SPLIT_KEYS)))
        return union_by_name(*map(self._changed_keys, SPLIT_KEYS))

    def removed(self, table: str) -> DataFrame:
        return (
            self._table.read_partition(table)
            .filter("NOT is_added")
            .select(*SCHEMAS[table].names)
        )

    def added(self, table: str) -> DataFrame:
        return (
            self._table.read_partition(table)
            .filter("is_added")
            .select(*SCHEMAS[table].names)
        )

    def _both(self, table: str) -> DataFrame:
        """Union both extracts, with ``sign`` set to -1 for old rows and 1 for new rows."""
        old_df, new_df = (
            read_table(self._spark, extract, table)
            for extract in (self._old, self._new)
        )
        combined = old_df.withColumn("sign", lit(-1)).union(
            new_df.withColumn("sign", lit(1))
        )
        return combined.withColumn("key_value", col(SPLIT_KEYS[table]))

    def _range_width(self, table: str) -> int:
        """Return the number of keys per range, which never affects results. Scans only if key bounds are missing."""
        bounds = [
            key_bounds(self._spark, extract, table)
            for extract in (self._old, self._new)
        ]
        if None in bounds:
            bounds = (
                self._both(table).agg(F.min("key_value"), F.max("key_value")).collect()
            )
        keys = [key for key in chain(*bounds) if key is not None]
        return (max(keys, default=0) - min(keys, default=0)) // _NUM_KEY_RANGES + 1

    def _in_changed_ranges(self, table: str) -> DataFrame:
        """Filter ``_both`` to the key ranges that changed, to avoid shuffling the remaining rows.

        A range is considered unchanged if its row count and the sums of two 64-bit row hashes match.
        """
        width = self._range_width(table)
        sign = col("sign")
        combined = self._both(table).withColumn(
            "key_range", expr(f"coalesce(key_value div {width}, 0)")
        )
        # xxhash64 skips nulls, so hash a null bitmask too. Sum the 32-bit halves separately to avoid overflow.
        columns = SCHEMAS[table].names
        null_mask = sum(
            isnull(name).cast("int") * 2**bit for bit, name in enumerate(columns)
        )
        hashes = {
            f"hash_{seed}": xxhash64(lit(seed), null_mask, *columns)
            for seed in range(2)
        }
        hash_halves = (
            expr(half)
            for name in hashes
            for half in (f"{name} >> 32", f"({name} << 32) >> 32")
        )
        differs = greatest(*(F.sum(sign * term) != 0 for term in (1, *hash_halves)))
        ranges = (
            combined.withColumns(hashes)
            .groupBy("key_range")
            .agg(differs.alias("differs"))
        )
        changed_ranges = materialize(ranges.filter("differs").select("key_range"))
        range_filter = _key_range_filter(
            [row.key_range for row in changed_ranges.collect()], width
        )
        return combined.filter(range_filter).join(
            broadcast(changed_ranges), "key_range", "left_semi"
        )

    def _differing_rows(self, table: str) -> DataFrame:
        net_counts = (
            self._in_changed_ranges(table)
            .groupBy(*SCHEMAS[table].names)
            .agg(F.sum("sign").alias("surplus"))
        )
        delta = col("surplus")
        change_columns = {
            "key_value": col(SPLIT_KEYS[table]),
            "is_added": delta > 0,
            "table_name": lit(table),
        }
        return replicate_rows(net_counts.filter(delta != 0), F.abs(delta)).withColumns(
            change_columns
        )

    def _changed_keys(self, table: str) -> DataFrame:
        """Classify changed keys. The old rows and the diff determine the new rows, so the new extract is not read."""
        changes = self._table.read_partition(table).select("key_value", "is_added")
        old_keys = read_table(self._spark, self._old, table).select(
            col(SPLIT_KEYS[table]).alias("key_value")
        )
        matched_old_keys = old_keys.transform(key_filter(changes.select("key_value")))
        is_added = col("is_added")
        n_old = count_if(is_added.isNull())
        n_removed = count_if(~is_added)
        n_added = count_if(is_added)
        # A null key does not identify a record, so its changes are always classified as updates.
        change_type = (
            when(isnull("key_value"), "U")
            .when(n_old == 0, "I")
            .when(n_old + n_added == n_removed, "D")
        )
        return (
            union_by_name(changes, matched_old_keys)
            .groupBy(lit(table).alias("table_name"), "key_value")
            .agg(
                change_type.otherwise("U").alias("change_type"),
                n_removed.alias("rows_removed"),
                n_added.alias("rows_added"),
            )
        )


def _key_range_filter(key_ranges: list[int], width: int) -> Column:
    """Build a ``key_value`` predicate that covers all the ranges and lets a scan skip wide gaps between them."""
    if not key_ranges:
        return lit(False)
    gaps = [
        (lower, upper)
        for lower, upper in pairwise(sorted(key_ranges))
        if upper - lower > _WIDE_GAP_THRESHOLD
    ]
    endpoints = sorted([min(key_ranges), *chain(*gaps), max(key_ranges)])
    key = col("key_value")
    predicate = key.isNull()
    for first, last in zip(endpoints[::2], endpoints[1::2]):
        # Integer division truncates toward zero, so a range may lie on either side of its index times the width.
        predicate |= key.between(
            max((first - 1) * width, _LOWEST_KEY), min((last + 1) * width, _HIGHEST_KEY)
        )
    return predicate
