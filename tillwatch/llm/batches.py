"""Apply Python functions to size-limited slices of Arrow batches, regardless of the session's batch size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 2 << 20
BATCH_BYTES = 8 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_slices(
    batch: pa.RecordBatch | pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch | pa.Array]:
    """Yield consecutive non-empty slices, each of which fits in ``max_bytes`` or has a single row."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from iter_slices(batch.slice(0, len(batch) // 2), max_bytes)
        yield from iter_slices(batch.slice(len(batch) // 2), max_bytes)
    elif len(batch):
        yield batch


def map_slices(
    df: DataFrame,
    func: Callable[..., Iterable[Sequence]],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to the columns of each slice. It yields zero or more batches, each a sequence of columns."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch, max_bytes):
                for columns in func(*chunk.columns):
                    yield pa.record_batch(list(columns), schema=arrow_schema)
            # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[int, pa.Table], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to each ``key`` value and its rows to get output columns. Groups must be bounded in size."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_group(keys: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return pa.table(list(func(keys[0].as_py(), table)), schema=arrow_schema)

    return df.groupBy(key).applyInArrow(process_group, schema)


def apply_batch_udf(
    func: Callable[..., Sequence], result_type: str, *input_cols: Column | str
) -> Column:
    """Apply ``func`` as a vectorised UDF that takes slices of the input columns and returns one value per row."""
    _limit_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=list(map(str, range(len(columns))))
        )
        return pa.concat_arrays(
            [pa.array(func(*chunk.columns), arrow_type) for chunk in iter_slices(batch)]
        )

    return arrow_udf(apply, result_type)(*input_cols)


def apply_row_udf(
    func: Callable[..., object], result_type: str, *input_cols: Column | str
) -> Column:
    """Apply ``func`` as a row-wise UDF that takes the Python values of the input columns."""

    def apply(*columns: pa.Array) -> list:
        return list(map(func, *(column.to_pylist() for column in columns)))

    return apply_batch_udf(apply, result_type, *input_cols)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since each task holds several batches off-heap at once."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))
