"""Drop boilerplate lines by mining templates with a fixed-depth parse tree, using built-in Spark functions.

The tree comes from log parsing (He et al., "Drain", 2017). Tokens containing a digit become wildcards, and each line
is routed to a leaf by its token count and leading tokens. Drain then merges a leaf's lines sequentially.
Here they are aggregated at once, so the result is independent of row order: a token's support is the
number of lines in the leaf that have it at that position, and a line's template keeps its highest-support
tokens and replaces the rest with wildcards. Every step is a count or a lookup join, so the lines of a leaf or
template are never collected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    get,
    greatest,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from tillwatch.llm.documents import KEY, annotate, key_columns, text
from tillwatch.operators.joins import lookup_join
from tillwatch.storage.scratch import materialize

WILDCARD = "<*>"

_IRREGULAR_WHITESPACE = r"[\t-\r]\s*| \s+"
_TOKEN_WITH_DIGIT = "(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"
_PLAIN_WORD = r"(?<!\S)[^\s0-9\p{L}]*+\p{L}[^\s0-9]*+(?!\S)"
_SHAPE_KEY = ["leaf", "shape_hash"]


def drop_template_lines(
    docs: DataFrame,
    min_docs: int = 5,
    depth: int = 3,
    similarity: float = 0.7,
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines found by ``find_template_lines`` from ``text`` and add their 0-based numbers as ``dropped_lines``.

    With ``keep_first``, each template is kept in the document with the smallest id, so that heavily duplicated
    text is not lost entirely.

    All rows are preserved, even if their text becomes empty; null text stays null. Duplicate rows count as one
    document and are cleaned identically. Rows with a null or shared id are distinguished by their text.
    Other columns are preserved, but an existing ``dropped_lines`` is overwritten. Empty input gives empty output.
    """
    lines = find_template_lines(docs, min_docs, depth, similarity)
    if keep_first:
        lines = lines.filter("NOT is_first")
    by_doc = lines.groupBy(*KEY).agg(
        sort_array(collect_list("line_no")).alias("numbers")
    )
    line_numbers = col("numbers")
    doc_text = col("doc.text")
    output_columns = {
        "text": when(line_numbers.isNull(), doc_text).otherwise(
            _remove_lines(doc_text, line_numbers)
        ),
        "dropped_lines": coalesce(line_numbers, array()),
    }
    return annotate(docs, by_doc, key_columns(), output_columns)


def find_template_lines(
    docs: DataFrame, min_docs: int = 5, depth: int = 3, similarity: float = 0.7
) -> DataFrame:
    """Return the lines whose template occurs in at least ``min_docs`` documents.

    The output has the ``KEY`` columns, ``line_no``, ``template``, its ``doc_count``, and ``is_first``, which flags
    the first document with that template. Text is split on line feeds, and blank lines have no template. The first
    ``depth`` tokens select the leaf. A template keeps at least the fraction ``similarity`` of its line's tokens,
    plus any that tie with them in support.
    """
    lines = _parse_lines(docs, depth)
    frequent_leaves = (
        lines.groupBy("leaf").count().filter(col("count") >= min_docs).select("leaf")
    )
    candidates = materialize(
        lookup_join(lines, frequent_leaves, ["leaf"], "left_semi").distinct()
    )
    candidates = candidates.withColumn("shape_hash", xxhash64("shape"))
    templates = materialize(
        _mine_templates(candidates.groupBy(*_SHAPE_KEY, "shape").count(), similarity)
    )
    occurrences = lookup_join(candidates.drop("shape"), templates, _SHAPE_KEY).select(
        *KEY, "line_no", "template"
    )
    doc_key = struct(*KEY)
    doc_counts = occurrences.select("template", *KEY).distinct().groupBy("template")
    doc_counts = doc_counts.agg(
        count("*").alias("doc_count"), F.min(doc_key).alias("first")
    )
    frequent_lines = lookup_join(
        occurrences, doc_counts.filter(col("doc_count") >= min_docs), ["template"]
    )
    return frequent_lines.withColumn("is_first", doc_key == col("first")).drop("first")


def _parse_lines(docs: DataFrame, depth: int) -> DataFrame:
    """Return each non-blank line with its ``leaf`` and ``shape`` (the masked tokens joined by spaces)."""
    lines = docs.select(*key_columns(), split(text(), "\n").alias("lines"))
    lines = lines.select(*KEY, posexplode_outer("lines").alias("line_no", "line"))
    line, shape = col("line"), col("shape")
    normalised = trim(regexp_replace(line, _IRREGULAR_WHITESPACE, " "))
    # Skip masking if it would leave no letters; otherwise numeric lines would all look the same.
    masked = when(
        line.rlike(_PLAIN_WORD), regexp_replace(normalised, _TOKEN_WITH_DIGIT, WILDCARD)
    ).otherwise(normalised)
    is_plain = ~(line.contains("  ") | line.rlike(r"[0-9\x09\x0B\x0C\x0D]"))
    lines = lines.filter(line.rlike(r"\S")).withColumn(
        "shape", when(is_plain, trim(line)).otherwise(masked)
    )
    num_spaces = octet_length(shape) - octet_length(replace(shape, lit(" ")))
    return lines.select(
        *KEY,
        "line_no",
        "shape",
        xxhash64(num_spaces, substring_index(shape, " ", depth)).alias("leaf")
    )


def _mine_templates(shapes: DataFrame, similarity: float) -> DataFrame:
    """Derive the ``template`` of each distinct shape, given its line ``count``."""
    tokens = shapes.select(
        *_SHAPE_KEY, "count", posexplode(split("shape", " ")).alias("position", "token")
    )
    token_key = ["leaf", "position", "token"]
    token_support = lookup_join(
        tokens.drop("count"),
        tokens.groupBy(*token_key).agg(F.sum("count").alias("support")),
        token_key,
    )
    sorted_tokens = sort_array(collect_list(struct("position", "token", "support")))
    fields = col("fields")
    min_tokens = greatest(
        ceil(size(fields) * lit(similarity).cast("decimal(7, 6)")), lit(1)
    ).cast("int")
    # Pass the threshold as a parallel array; inside the lambda it would be recomputed for every token.
    thresholds = array_repeat(
        element_at(sort_array(fields["support"], asc=False), min_tokens), size(fields)
    )
    template = zip_with(
        fields,
        thresholds,
        lambda x, threshold: when(x.support >= threshold, x.token).otherwise(WILDCARD),
    )
    by_shape = token_support.groupBy(*_SHAPE_KEY).agg(sorted_tokens.alias("fields"))
    return by_shape.select(*_SHAPE_KEY, array_join(template, " ").alias("template"))


def _remove_lines(doc_text: Column, line_numbers: Column) -> Column:
    """Remove the given line numbers from the text.

    Set difference keeps this linear in the number of lines. The outer array only binds the lines to a lambda variable.
    """

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: get(lines, index)), "\n"
        )

    return transform(array(split(doc_text, "\n")), join_remaining_lines)[0]
