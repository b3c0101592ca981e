"""Build a tokenised training mix from raw documents: filter, clean, deduplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage
except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tillwatch.llm import queries
from tillwatch.llm.line_templates import drop_template_lines
from tillwatch.llm.mixing import assign_cyclic_weights, mix
from tillwatch.llm.quality import score_quality
from tillwatch.llm.simhash import drop_near_duplicates
from tillwatch.storage.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score. Blank and null texts are dropped; without labels, all others are kept."""
    scored_df = score_quality(
        _pack_original_columns(docs), queries.fit_quality_model(spark, docs, sf_dir)
    )
    return scored_df.filter(col("score") >= queries.MIN_QUALITY).select("original.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document and recompute ``n_chars`` (null for null text).

    Each boilerplate line is kept in its first document; otherwise a heavily duplicated text would be lost entirely.
    """
    cleaned_df = drop_template_lines(_pack_original_columns(docs), keep_first=True)
    updated = (
        col("original")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    return cleaned_df.select(updated.alias("changed")).select("changed.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first row of each SimHash group.

    Blank and null texts form a single group. Rows with a null ID are dropped.
    """
    return drop_near_duplicates(docs, **queries.SIMHASH_PARAMS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight. The null source sorts last when weights are assigned."""
    return mix(
        docs, assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS), **queries.MIX_PARAMS
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs for each row, with digests of the IDs and of the decoded text.

    Duplicate rows are preserved. Null text produces no tokens.
    """
    return queries.tokenise_with_digests(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = queries.read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_original_columns(docs: DataFrame) -> DataFrame:
    """Select the ID and text, and pack all columns into an ``original`` struct so operators cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("original"))
