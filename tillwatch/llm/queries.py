"""Run each corpus operator with its production settings on a folder of ``<table>.parquet`` tables."""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    stack,
    struct,
    transform,
)

from tillwatch.llm import pieces
from tillwatch.llm.batches import iter_slices
from tillwatch.llm.crf import ChainModel
from tillwatch.llm.exact_copies import group_exact_duplicates, lower_ascii
from tillwatch.llm.line_templates import drop_template_lines
from tillwatch.llm.mixing import assign_cyclic_weights, plan_mix
from tillwatch.llm.neighbours import nearest_neighbours
from tillwatch.llm.passages import remove_passages, find_repeated_passages
from tillwatch.llm.quality import score_quality, train_quality_model
from tillwatch.llm.secret_scan import NOVEL, PATTERN_KINDS, scan_secrets
from tillwatch.llm.simhash import simhash_groups
from tillwatch.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from tillwatch.sources.snapshot import table_path

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
MIN_QUALITY = 0.5
SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 3}
SOURCE_WEIGHTS = (3, 1, 2)
MIX_PARAMS = {"scale": 1.5, "max_epochs": 2.0}
PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts by kind, spans as ``kind:start:end``, and digests of pattern spans.

    For assignments, the span in ``base_sha256`` covers the name and value; in ``values_sha256``, only the value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return array_join(spans, ",")

    def to_value_span(match: Column) -> Column:
        kind_index = array_position(lit(list(PATTERN_KINDS)), match.kind)
        return struct(
            match.value_start.alias("start"),
            kind_index,
            match.kind.alias("kind"),
            match.end.alias("end"),
        )

    pattern_matches = filter_by_kind(*PATTERN_KINDS)
    return scan_secrets(read_corpus(spark, folder)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind(NOVEL)).cast("long").alias("n_novel"),
        sha2(
            format_spans(sort_array(transform(pattern_matches, to_value_span))), 256
        ).alias("values_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, longest match in ``URL_RULES`` and verdict. Unmatched pages are allowed."""
    rules = spark.range(1, numPartitions=1).select(
        stack(lit(len(URL_RULES)), *map(lit, sum(URL_RULES, ())))
    )
    verdicts = apply_url_rules(
        read_corpus(spark, folder, "pages"), rules.toDF("host", "path", "verdict")
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash_groups(read_corpus(spark, folder), **SIMHASH_PARAMS)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines whose template recurs across documents, and report which lines were dropped."""
    cleaned = drop_template_lines(read_corpus(spark, folder))
    return cleaned.select(
        "doc_id",
        "text",
        size("dropped_lines").cast("long").alias("n_dropped"),
        "dropped_lines",
    )


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that are near-duplicates of text in an earlier document, and report the removed spans.

    ``shares_passage`` is also true for the earliest document, which keeps the passage.
    """
    docs = read_corpus(spark, folder)
    spans = col("cut_spans")
    return remove_passages(docs, find_repeated_passages(docs)).select(
        "doc_id",
        (col("is_source") | (size(spans) > 0)).alias("shares_passage"),
        size(spans).cast("long").alias("n_removed"),
        aggregate(
            spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        ).alias("removed_chars"),
        array_join(
            transform(spans, lambda span: concat_ws(":", span.start, span.end)), ","
        ).alias("spans"),
        "text",
    )


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the third of document ids whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def fit_quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> ChainModel:
    """Train a quality model on ``docs`` using the labels in ``folder``, excluding the holdout set."""
    return train_quality_model(
        docs, read_corpus(spark, folder, "labels").filter(~is_held_out())
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_corpus(spark, folder)
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    scored = score_quality(docs, fit_quality_model(spark, docs, folder))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest other embeddings by inner product for each embedding whose id is divisible by 20."""
    vectors = read_corpus(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), count=20)


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case. The largest id per group is kept."""
    return group_exact_duplicates(
        read_corpus(spark, folder), normalise=lower_ascii, keep="largest"
    )


def tokenise_with_digests(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each row's SentencePiece ``ids``, token count, and digests of the ids and the decoded text.

    Loads ``PIECE_MODEL`` from ``tokenizer_folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    model = pieces.load_model(
        Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )
    return pieces.encode(
        docs,
        model,
        decoded=pieces.make_decoder(docs.sparkSession, model),
        digest=_hash_token_ids,
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        col("digest").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _hash_token_ids(lists: pa.Array) -> list[str]:
    """Return the SHA-256 of each list of token ids, formatted as comma-separated decimals."""
    joined = (
        pc.binary_join(pa.concat_arrays([part]).cast(pa.list_(pa.string())), ",")
        for part in iter_slices(lists)
    )
    return [
        hashlib.sha256(line.as_buffer()).hexdigest()
        for lines in joined
        for line in lines
    ]


def token_digests(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the ids and the decoded text."""
    return tokenise_with_digests(read_corpus(spark, folder), tokenizer_folder).drop(
        "ids"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    docs = read_corpus(spark, folder)
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), **MIX_PARAMS)
    sampled_words = col("size") * col("repeats")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "repeats",
    )
