"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.sources.snapshot import table_path
from tillwatch.sql_specs import load_sql_spec

DOCS_SCHEMA = "doc_id long, text string"

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def random_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words, with little vocabulary overlap between seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = DOCS_SCHEMA,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Create a DataFrame with three partitions, adding a constant string column for each name in ``extra``."""
    df = spark.createDataFrame(to_arrow_table(rows, schema)).repartition(3)
    return df.select("*", *(lit("extra").alias(name) for name in extra))


def write_table(
    data_dir: Path, table_name: str, rows: Iterable[Sequence], schema: str = DOCS_SCHEMA
) -> str:
    pq.write_table(to_arrow_table(rows, schema), table_path(str(data_dir), table_name))
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_named_sql(query_name: str, data_dir: str, table_name: str) -> list[tuple]:
    """Run the SQL spec ``query_name`` against a single table in DuckDB and return the rows."""
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(data_dir, table_name)).create_view(table_name)
        return conn.sql(load_sql_spec(query_name)).fetchall()
