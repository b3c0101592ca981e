"""Group exact duplicate documents using two passes of the digest merge tree.

The first pass merges digests only, to find the duplicated ones. Only their documents enter the second pass, which
compares full texts at every level, so a digest collision never forms a group. Texts are not shuffled anywhere
else: documents are joined back to their groups on the SHA-256 of the text.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    decode,
    encode,
    is_valid_utf8,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    shiftleft,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from tillwatch.llm.digest_runs import merge_runs
from tillwatch.llm.documents import select_docs_with_id
from tillwatch.operators.joins import build_bloom_filter, lookup_join
from tillwatch.storage.scratch import materialize


def lower_ascii(texts: Column) -> Column:
    """Lowercase A to Z and leave all other bytes unchanged, without sending the texts to a Python worker."""
    is_ascii = (length(texts) == octet_length(texts)) & is_valid_utf8(texts)
    # Latin-1 maps each byte to one character, so invalid UTF-8 bytes are preserved too.
    latin1_lower = translate(
        decode(texts.cast("binary"), "ISO-8859-1"), ascii_uppercase, ascii_lowercase
    )
    return when(is_ascii, lower(texts)).otherwise(
        encode(latin1_lower, "ISO-8859-1").cast("string")
    )


def group_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = lambda texts: texts,
    keep: Literal["smallest", "largest"] = "smallest",
    fan_in: int = 8,
    digest_bits: int = 64,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised ``text_sha256`` for each document.

    Documents are grouped if their texts are identical after ``normalise``, and ``keep`` selects the smallest or
    largest id in each group. ``fan_in`` runs are merged at a time. Neither it nor ``digest_bits`` affects the result.

    Full texts are compared, and null text is treated as empty. Rows with a null id are dropped. Rows with
    the same id count as one document if their texts match, and as separate documents otherwise. Other columns
    are ignored. Empty input produces empty output.
    """
    # The merge tree keeps the smallest id. Bitwise NOT reverses the order of all longs and is its own inverse.
    sort_key = {"smallest": col, "largest": bitwise_not}[keep]
    docs = select_docs_with_id(docs)
    content = normalise(col("text")).cast("binary").alias("content")
    sha256 = sha2("content", 256).alias("text_sha256")
    digest = shiftleft(xxhash64("content"), 64 - digest_bits).alias("digest")

    text_key = ["digest", "text_sha256"]
    digests = docs.select("doc_id", content).select("doc_id", digest, sha256)
    digests = materialize(
        digests.groupBy("doc_id", *text_key).agg((count("*") - 1).alias("repeats"))
    )
    digests_only = digests.withColumns({"content": lit(b""), "id": sort_key("doc_id")})
    dup_digests = merge_runs(digests_only, fan_in).filter("count > 1").select("digest")
    filter_candidates = build_bloom_filter(
        lookup_join(digests, dup_digests, ["digest"], "left_semi").select("doc_id")
    )
    candidates = (
        filter_candidates(docs)
        .select(content, sort_key("doc_id").alias("id"))
        .select("*", digest)
    )

    groups = merge_runs(candidates, fan_in).select(
        "digest", sha256, sort_key("id").alias("keeper"), "count"
    )
    # The merge tree counts rows, so subtract duplicates with the same id and text to get the document count.
    repeats = (
        digests.filter("repeats > 0")
        .groupBy(*text_key)
        .agg(F.sum("repeats").alias("repeats"))
    )
    groups = groups.join(repeats, text_key, "left").withColumn(
        "count", col("count") - zeroifnull("repeats")
    )
    keep_id = coalesce("keeper", "doc_id")
    return lookup_join(
        digests, materialize(groups.drop("repeats")), text_key, "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("count", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        "text_sha256",
    )
