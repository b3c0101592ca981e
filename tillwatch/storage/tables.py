"""Parquet tables with atomic commits, so an interrupted job never leaves a partial write visible.

Spark's overwrite mode deletes the old files before the new ones are committed, and its append mode duplicates
rows when a batch is retried. Here every write goes to a new folder and becomes visible only once a small
manifest lists it::

    <table>/version=3/attempt=<id>/[<partition column>=<value>/]part-*.parquet
    <table>/_manifests/0000000003.json

Size-tiered compaction of appended folders keeps both the folder count and write amplification low. Files are
never deleted; ``live_folders`` tells a retention policy what it must keep.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from itertools import accumulate
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit
from pyspark.sql.types import StructType

from tillwatch.functions.measures import isin_null_safe
from tillwatch.operators.joins import key_filter, union_by_name
from tillwatch.storage.files import Folder
from tillwatch.storage.scratch import cached

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# A lookup reads whole Parquet pages, so sorted tables use small pages.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2000}


class Batch(NamedTuple):
    """Idempotency key for a write. Batch numbers must increase within each feed."""

    feed: str
    number: int = 0


@dataclass
class _Manifest:
    version: int = 0
    folders: list[str] = field(default_factory=list)
    # Per feed: the last committed batch number and the table version that batch wrote.
    last_numbers: dict[str, int] = field(default_factory=dict)
    last_versions: dict[str, int] = field(default_factory=dict)
    # Per version: the size in bytes of appended data that is still eligible for compaction.
    sizes: dict[str, int] = field(default_factory=dict)

    def has(self, batch: Batch | None) -> bool:
        return (
            batch is not None and self.last_numbers.get(batch.feed, -1) >= batch.number
        )


def _manifest_name(version: int) -> str:
    return f"{version:010}.json"


def _version_of(folder: str) -> str:
    return folder.partition("/")[0].removeprefix("version=")


class StoredTable:
    """A Parquet table with a declared schema. Reads return no rows until the first write.

    Rows are sorted by ``sort_by``, so a ``key_filter`` on a sort column can skip most of the data.
    """

    # Compaction thresholds: the minimum number of similarly sized appends and their maximum total size.
    MERGE_AT = 8
    MAX_MERGE_BYTES = 32 << 30

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = partition_by
        self._sort_by = (
            [partition_by, *sort_by] if partition_by and sort_by else list(sort_by)
        )
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._manifests = Folder(spark, f"{self.path}/_manifests")
        self._seen_version = 0

    def read(self) -> DataFrame:
        return self._scan(self._manifest().folders).drop("version")

    def read_partition(self, value: object) -> DataFrame:
        """Read one partition without its partition column, listing no other folders. ``value`` may be None."""
        return self.read_partitions([value]).drop(self._partition_by)

    def read_partitions(self, values: Sequence[object]) -> DataFrame:
        suffixes = tuple(map(self._suffix, values))
        return self._scan(
            [name for name in self._manifest().folders if name.endswith(suffixes)]
        ).drop("version")

    def read_batch(self, batch: Batch) -> DataFrame:
        """Read the rows written by the feed's latest batch, even if they have since been compacted."""
        manifest = self._manifest()
        version = manifest.last_versions[batch.feed]
        df = self._scan(
            [name for name in manifest.folders if int(_version_of(name)) >= version]
        )
        return df.filter(col("version") == version).drop("version")

    def read_marking(self, batch: Batch) -> DataFrame:
        """Read all appended rows, flagging those from the feed's latest batch with ``is_new``."""
        manifest = self._manifest()
        is_new = col("version") == manifest.last_versions[batch.feed]
        return self._scan(manifest.folders).withColumn("is_new", is_new).drop("version")

    def has(self, batch: Batch) -> bool:
        return self._manifest().has(batch)

    def has_partition(self, value: object) -> bool:
        return any(
            name.endswith(self._suffix(value)) for name in self._manifest().folders
        )

    def live_folders(self) -> list[str]:
        """Return the Parquet folders referenced by the current manifest."""
        return [f"{self.path}/{name}" for name in self._manifest().folders]

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        base = self._manifest()
        self._commit(base, self._write(base, df))

    def replace_partition(self, value: object, df: DataFrame) -> None:
        """Overwrite one partition with ``df``, preserving row order. The partition column is not required."""
        base = self._manifest()
        name = f"{self._new_folder(base)}{self._suffix(value)}"
        self._typed(df, without=self._partition_by).write.parquet(f"{self.path}/{name}")
        self._commit(base, [*self._other_partitions(base, [value]), name])

    def replace_partitions(self, values: Sequence[object], df: DataFrame) -> None:
        """Overwrite the given partitions with ``df``, emptying any for which it has no rows."""
        base = self._manifest()
        new_folders = self._write(
            base, df.filter(isin_null_safe(col(self._partition_by), values))
        )
        self._commit(base, self._other_partitions(base, values) + new_folders)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append ``df``, unless this batch is already committed."""
        base = self._manifest()
        if base.has(batch):
            return
        if self._merge_small_folders(base):
            base = self._manifest()
        self._add(base, base.folders, self._write(base, df), batch)

    def _merge_small_folders(self, base: _Manifest) -> bool:
        """Compact the smallest appends if at least ``MERGE_AT`` qualify, and return whether compaction ran.

        Takes as many as fit in ``MAX_MERGE_BYTES`` with no single append exceeding half of their total size.
        """
        versions = sorted(base.sizes, key=base.sizes.get)
        running_totals = zip(versions, accumulate(map(base.sizes.get, versions)))
        eligible = [
            2 * base.sizes[version] <= total <= self.MAX_MERGE_BYTES
            for version, total in running_totals
        ]
        count = max(
            (count for count, is_eligible in enumerate(eligible, 1) if is_eligible),
            default=0,
        )
        if count < self.MERGE_AT:
            return False
        small_folders = [
            name for name in base.folders if _version_of(name) in versions[:count]
        ]
        df = self._live(self._scan(small_folders)).withColumnRenamed(
            "version", "first_version"
        )
        compacted_folders = self._store(
            base, df.repartitionByRange(*self._sort_by) if self._sort_by else df
        )
        self._add(
            base,
            [name for name in base.folders if name not in small_folders],
            compacted_folders,
        )
        return True

    def _live(self, df: DataFrame) -> DataFrame:
        """Return the rows that have not been superseded, given a scan that includes ``version``."""
        return df

    def _add(
        self,
        base: _Manifest,
        retained: list[str],
        added: list[str],
        batch: Batch | None = None,
    ) -> None:
        """Commit new folders. A table's initial folders, often a full snapshot, are never compacted."""
        size = sum(map(self._folder.size, added)) if retained else 0
        self._commit(base, retained + added, batch, size)

    def _manifest(self) -> _Manifest:
        """Load the latest manifest. A stream creates thousands, so they are listed only until a version is known."""
        if not self._seen_version:
            names = (name for name in self._manifests.names() if name.endswith(".json"))
            self._seen_version = max(
                (int(name.removesuffix(".json")) for name in names), default=0
            )
        while self._manifests.has(_manifest_name(self._seen_version + 1)):
            self._seen_version += 1
        if not self._seen_version:
            return _Manifest()
        return _Manifest(
            **json.loads(self._manifests.read_text(_manifest_name(self._seen_version)))
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType(list(self.schema)).add("first_version", "long")
        schema = schema.add("version", "long").add("attempt", "string")
        if folders:
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            df = reader.parquet(*(f"{self.path}/{name}" for name in folders))
        else:
            # The limit tells the optimizer that there is nothing to read or join.
            df = self.spark.createDataFrame([], schema).limit(0)
        return df.select(
            *self.schema.names, coalesce("first_version", "version").alias("version")
        )

    def _write(self, base: _Manifest, df: DataFrame) -> list[str]:
        return self._store(base, self._typed(df))

    def _store(self, base: _Manifest, df: DataFrame) -> list[str]:
        name = self._new_folder(base)
        writer = df.write
        if self._sort_by:
            writer = df.sortWithinPartitions(*self._sort_by).write.options(
                **_SMALL_PAGE_OPTIONS
            )
        writer.parquet(f"{self.path}/{name}", partitionBy=self._partition_by)
        if self._partition_by is None:
            return [name]
        return [f"{name}/{child}" for child in self._folder.names(name) if "=" in child]

    def _typed(self, df: DataFrame, without: str | None = None) -> DataFrame:
        columns = (column for column in self.schema if column.name != without)
        return df.selectExpr(
            *(
                f"CAST(`{c.name}` AS {c.dataType.simpleString()}) AS `{c.name}`"
                for c in columns
            )
        )

    def _new_folder(self, base: _Manifest) -> str:
        return f"version={base.version + 1}/attempt={uuid4().hex}"

    def _suffix(self, value: object) -> str:
        return f"/{self._partition_by}={_NULL_PARTITION if value is None else value}"

    def _other_partitions(self, base: _Manifest, values: Sequence[object]) -> list[str]:
        suffixes = tuple(map(self._suffix, values))
        return [name for name in base.folders if not name.endswith(suffixes)]

    def _commit(
        self,
        base: _Manifest,
        folders: list[str],
        batch: Batch | None = None,
        size: int = 0,
    ) -> None:
        """Publish the next manifest. If two writers start from the same base version, the second commit fails."""
        manifest = _Manifest(
            base.version + 1, folders, dict(base.last_numbers), dict(base.last_versions)
        )
        sizes = base.sizes | {str(manifest.version): size}
        manifest.sizes = {
            version: sizes[version]
            for version in map(_version_of, folders)
            if sizes.get(version)
        }
        if batch is not None:
            manifest.last_numbers[batch.feed] = batch.number
            manifest.last_versions[batch.feed] = manifest.version
        self._manifests.publish_text(
            _manifest_name(manifest.version), json.dumps(asdict(manifest))
        )


class KeyedTable(StoredTable):
    """A merge-on-read table. Upserts write only changed rows; reads return the latest row for each key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        sort_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, sort_by=sort_by or key)
        self.key = list(key)
        self._values = [name for name in self.schema.names if name not in key]

    def read(
        self, keys_df: DataFrame | None = None, predicate: Column | None = None
    ) -> DataFrame:
        """Read the current rows, optionally only those matching the key columns in ``keys_df``.

        ``predicate`` is applied at the scan, before deduplication, so if it matches a row it must also match
        every later version of that key.
        """
        folders = self._manifest().folders
        df = self._scan(folders)
        if predicate is not None:
            df = df.filter(predicate)
        if folders and keys_df is not None:
            df = df.transform(key_filter(keys_df))
        return (self._live(df) if len(folders) > 1 else df).select(*self.schema.names)

    def upsert(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Upsert ``df``, which must have unique keys, unless this batch is already committed."""
        self.append(df, batch)

    def accumulate(
        self, df: DataFrame, batch: Batch, **agg_funcs: Callable[[str], Column]
    ) -> None:
        """Add ``df`` to the stored totals by key. ``agg_funcs`` overrides the default sum per column."""
        if self.has(batch):
            return
        aggs = [agg_funcs.get(name, F.sum)(name).alias(name) for name in self._values]
        with cached(df.groupBy(*self.key).agg(*aggs)) as deltas:
            combined = union_by_name(
                self.read(deltas.select(*self.key)),
                deltas.withColumn("_is_new", lit(True)),
            )
            merged = combined.groupBy(*self.key).agg(
                *aggs, bool_or("_is_new").alias("_has_changed")
            )
            self.upsert(merged.filter("_has_changed"), batch)

    def _live(self, df: DataFrame) -> DataFrame:
        latest_values = (
            expr(f"max_by({name}, version) AS {name}") for name in self._values
        )
        return df.groupBy(*self.key).agg(
            F.max("version").alias("version"), *latest_values
        )
