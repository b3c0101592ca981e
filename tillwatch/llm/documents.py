"""Shared helpers for documents, which are rows with an integer ``doc_id`` and a ``text``.

All operators treat null text as empty, and define a word as a run of characters other than ASCII whitespace.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from tillwatch.operators.joins import lookup_join

# Composite key that identifies a document even if its id is null or not unique. Duplicate rows share the same key.
KEY = ("doc_id", "text_hash")


def text() -> Column:
    return coalesce(col("text"), lit(""))


def valid_text() -> Column:
    """Return the text with invalid UTF-8 replaced by U+FFFD, so that it can be decoded to a Python string."""
    return make_valid_utf8(text())


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, which Python splits and lowercases by ASCII rules, as tokenisation requires."""
    return text().cast("binary")


def key_columns() -> list[Column]:
    """Return the column expressions for ``KEY``."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text()).alias("text_hash"),
    ]


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from the rows with a non-null id."""
    return docs.select(col("doc_id").cast("long"), text().alias("text")).filter(
        col("doc_id").isNotNull()
    )


def annotate(
    docs: DataFrame,
    annotations: DataFrame,
    on: list[Column],
    columns: Mapping[str, Column],
) -> DataFrame:
    """Left-join ``docs`` to ``annotations`` and add ``columns``, replacing existing columns with the same names.

    ``annotations`` must be unique on the join keys ``on`` and use the same names for them. ``columns`` can reference
    the matched row (nulls if unmatched) and the document, which is nested in the struct ``doc`` to avoid name clashes.
    """
    nested_df = docs.select(struct("*").alias("doc"), *on)
    joined_df = lookup_join(nested_df, annotations, nested_df.columns[1:], "left")
    doc_columns = {name.lower(): col("doc")[name].alias(name) for name in docs.columns}
    return joined_df.select(
        *(
            doc_columns | {name: column.alias(name) for name, column in columns.items()}
        ).values()
    )
