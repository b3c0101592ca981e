"""Parallel reads and writes of a single CSV file with a header (RFC 4180, UTF-8)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    from_csv,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sort_array,
    struct,
)
from pyspark.sql.types import StringType, StructType

from tillwatch.operators.ordering import SLICE_COLUMN, with_running_values
from tillwatch.sources.schemas import SchemaMismatchError
from tillwatch.storage.files import Folder

# Escape quotes by doubling, preserve backslashes and surrounding whitespace, and represent null as an empty field.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}
# ``from_csv`` treats NUL and U+FFFF as record terminators, so escape them before parsing and restore them afterwards.
_ESCAPE_SEQUENCES = {"%": "%25", "\x00": "%00", "\uffff": "%FF"}


def write_csv_file(df: DataFrame, output_dir: str, filename: str) -> None:
    """Write ``df`` to a single CSV file, preserving row order. The file is created or replaced atomically."""
    target = Folder(df.sparkSession, output_dir)
    with target.drafts() as staging_dir:
        df.write.options(**_CSV_OPTIONS).csv(
            f"{target.path}/{staging_dir}",
            mode="append",
            lineSep="\n",
            compression="none",
        )
        part_files = [
            part for part in target.names(staging_dir) if part.startswith("part-")
        ]
        part_files.sort(key=lambda part: int(part.split("-")[1]))
        target.write_text(f"{staging_dir}/header", ",".join(df.columns) + "\n")
        target.concatenate(
            [f"{staging_dir}/{part}" for part in ("header", *part_files)],
            f"{staging_dir}/whole",
        )
        target.publish(f"{staging_dir}/whole", filename, replace=True)


def read_csv_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file, adding each record's position as ``record_no``. Fails on a wrong header or malformed record.

    Spark reads a multiline CSV file in a single task. This reads the lines in parallel and reassembles
    them into records: a line starts a record if an even number of quotes precedes it.
    """
    lines = spark.read.text(path, lineSep="\n").withColumn(
        SLICE_COLUMN, col("_metadata.file_block_start")
    )
    header = lines.filter(col(SLICE_COLUMN) == 0).first()
    if header is None or header.value != ",".join(schema.names):
        raise SchemaMismatchError(
            f"{path} does not begin with the header {','.join(schema.names)}"
        )

    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    lines = lines.withColumn("line_id", monotonically_increasing_id())
    lines = with_running_values(
        lines, [], ["line_id"], totals={"quotes_so_far": quote_count}
    )
    is_record_start = (col("quotes_so_far") - quote_count) % 2 == 0
    lines = with_running_values(
        lines, [], ["line_id"], totals={"records_so_far": is_record_start.cast("int")}
    )
    record_text = array_join(
        sort_array(collect_list(struct(SLICE_COLUMN, "line_id", "value")))["value"],
        "\n",
    )
    return (
        lines.groupBy((col("records_so_far") - 1).alias("record_no"))
        .agg(record_text.alias("text"))
        .filter(col("record_no") > 0)
        .withColumn(
            "record",
            from_csv(
                _escape_text(col("text")),
                schema.toDDL(),
                _CSV_OPTIONS | {"mode": "FAILFAST"},
            ),
        )
        .select("record_no", "record.*")
        .withColumns(
            {
                field.name: _unescape_text(col(field.name))
                for field in schema
                if field.dataType == StringType()
            }
        )
    )


def _escape_text(text: Column) -> Column:
    for character, escape_sequence in _ESCAPE_SEQUENCES.items():
        text = replace(text, lit(character), lit(escape_sequence))
    return text


def _unescape_text(text: Column) -> Column:
    for character, escape_sequence in reversed(_ESCAPE_SEQUENCES.items()):
        text = replace(text, lit(escape_sequence), lit(character))
    return text
