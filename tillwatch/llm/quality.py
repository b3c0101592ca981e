"""Score document quality with a conditional random field (CRF) over lines.

Each line is classified as good or bad. The CRF uses features of the line and its two neighbours, and favours
giving adjacent lines the same label. A document's score is the length-weighted mean of the probabilities that
its lines are good.

Labels are only available per document, so each line inherits its document's label during training. Training
chains span several documents; otherwise the CRF would learn that quality never changes within a chain.
"""

import unicodedata
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, length, lit, when, xxhash64

from tillwatch.llm.batches import apply_batch_udf
from tillwatch.llm.crf import ChainModel, fit_crf
from tillwatch.llm.documents import select_docs_with_id, valid_text

_RATIO_BIN_EDGES = (0.001, 0.01, 0.02, 0.04, 0.08, 0.16, 0.32, 0.64)
# Per-line measurements and the bin edges used to discretise them.
_BIN_EDGES = {
    "characters": (8, 16, 32, 64, 128, 256, 512, 1024),
    "characters per word": (2, 3, 4, 5, 6, 8, 11, 16),
    "share of distinct words": (0.05, 0.15, 0.3, 0.45, 0.6, 0.75, 0.9, 0.999),
    "share of capitals": _RATIO_BIN_EDGES,
    "share of digits": _RATIO_BIN_EDGES,
    "share of prose punctuation": _RATIO_BIN_EDGES,
    "share of other symbols": _RATIO_BIN_EDGES,
    "begins with a capital": (0.5,),
    "ends with prose punctuation": (0.5,),
    "repeats an earlier line": (0.5,),
}
_MISSING_LINE_BIN = max(map(len, _BIN_EDGES.values())) + 1
_FEATURES_PER_LINE = 3 * len(_BIN_EDGES)
_FEATURE_COUNT = _FEATURES_PER_LINE * (_MISSING_LINE_BIN + 1)
_PROSE_PUNCTUATION = ".,;:?'\"()-‘’“”«»¿。、，？"
_DOCS_PER_CHAIN = 4


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 10_000,
    max_lines: int = 200_000,
    penalty: float = 1.0,
) -> ChainModel:
    """Fit the CRF on ``labels``, which maps ``doc_id`` to ``quality`` (1 for good, 0 for bad).

    Training uses a deterministic random sample of complete labelled documents, limited to ``max_docs``
    documents and ``max_lines`` lines in total. Only their binned measurements are collected to the driver.

    Null and invalid labels are ignored, and a document with conflicting labels is treated as bad. Duplicate
    rows count once. With no labelled lines, the model assigns every line a probability of 0.5.
    """
    docs = select_docs_with_id(docs)
    valid_labels = labels.select("doc_id", col("quality").cast("int")).filter(
        col("quality").isin(0, 1)
    )
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
        .join(docs, "doc_id", "left_semi")
    )
    sampled = (
        doc_labels.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_docs)
    )
    packed_bins = apply_batch_udf(_packed_bins, "binary", valid_text())
    features = (
        docs.join(broadcast(sampled), "doc_id")
        .select("draw", "label", packed_bins.alias("bins"))
        .distinct()
    )
    sort_keys = ("draw", "bins")
    n_lines = length("bins") / len(_BIN_EDGES)
    running_total = F.sum(when(n_lines <= max_lines, n_lines)).over(
        Window.partitionBy(lit(0)).orderBy(*sort_keys)
    )
    candidates = (
        features.orderBy(*sort_keys)
        .limit(max_docs)
        .withColumn("lines_so_far", running_total)
    )
    rows = sorted(
        candidates.filter(greatest(n_lines, "lines_so_far") <= max_lines).collect()
    )
    bins = np.frombuffer(b"".join(row.bins for row in rows), np.uint8).reshape(
        -1, len(_BIN_EDGES)
    )
    line_counts = np.array([len(row.bins) // len(_BIN_EDGES) for row in rows], np.int64)
    line_labels = np.repeat(
        np.array([row.label for row in rows], np.int64), line_counts
    )
    chain_lengths = np.bincount(
        np.arange(len(rows)) // _DOCS_PER_CHAIN, line_counts
    ).astype(np.int64)
    return fit_crf(
        _feature_indices(bins, line_counts),
        line_labels,
        chain_lengths,
        _FEATURE_COUNT,
        penalty,
    )


def score_quality(docs: DataFrame, model: ChainModel) -> DataFrame:
    """Add a document ``score`` from 0 to 1 and ``line_scores``, the probability that each line is good.

    Scores depend only on the text, which is never truncated. Blank lines are skipped; null or blank text scores
    0. Every row is scored regardless of its id, including duplicates. Existing columns with either name are
    overwritten and all others are preserved. Empty input returns an empty DataFrame.
    """
    scores = apply_batch_udf(
        partial(_score_texts, model),
        "struct<whole: double, lines: array<double>>",
        valid_text(),
    )
    scored = docs.withColumn("score", scores)
    return scored.withColumns(
        {"score": col("score.whole"), "line_scores": col("score.lines")}
    )


def _score_texts(model: ChainModel, texts: pa.Array) -> list[tuple]:
    measurements, line_counts = _measure_texts(texts.to_pylist())
    line_scores = model.marginals(
        _feature_indices(_bin_measurements(measurements), line_counts), line_counts
    )
    doc_indices = np.repeat(np.arange(len(texts)), line_counts)
    line_lengths = measurements[:, 0]
    weighted_sums = np.bincount(
        doc_indices, line_scores * line_lengths, minlength=len(texts)
    )
    total_lengths = np.bincount(doc_indices, line_lengths, minlength=len(texts))
    return list(
        zip(
            weighted_sums / np.maximum(total_lengths, 1),
            np.split(line_scores, np.cumsum(line_counts)),
        )
    )


def _packed_bins(texts: pa.Array) -> list[bytes]:
    measurements, line_counts = _measure_texts(texts.to_pylist())
    return [
        bins.tobytes()
        for bins in np.split(
            _bin_measurements(measurements), np.cumsum(line_counts)[:-1]
        )
    ]


class _CharacterClasses(dict):
    """Lazily populated ``str.translate`` table that maps each character to a symbol for its class."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        if character.isspace():
            char_class = " "
        elif character.isupper():
            char_class = "A"
        elif character in _PROSE_PUNCTUATION:
            char_class = "."
        else:
            char_class = {"L": "a", "M": "a", "N": "0"}.get(
                unicodedata.category(character)[0], "#"
            )
        self[code_point] = char_class
        return char_class


def _measure_texts(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of measurements per non-blank line, in ``_BIN_EDGES`` order, and each text's line count."""
    class_table = _CharacterClasses()
    rows = []
    line_counts = []
    for text in texts:
        lines = list(filter(None, map(str.strip, text.split("\n"))))
        seen = set()
        for line in lines:
            words, classes = line.split(), line.translate(class_table)
            ratios = (classes.count(char_class) / len(line) for char_class in "A0.#")
            word_stats = (len(line) - classes.count(" ")) / len(words), len(
                set(words)
            ) / len(words)
            rows.append(
                (
                    len(line),
                    *word_stats,
                    *ratios,
                    classes[0] == "A",
                    classes[-1] == ".",
                    line in seen,
                )
            )
            seen.add(line)
        line_counts.append(len(lines))
    return np.array(rows, float).reshape(-1, len(_BIN_EDGES)), np.array(
        line_counts, np.int64
    )


def _bin_measurements(measurements: np.ndarray) -> np.ndarray:
    bins = [
        np.digitize(values, edges)
        for values, edges in zip(measurements.T, _BIN_EDGES.values())
    ]
    return np.stack(bins, axis=1).astype(np.uint8)


def _feature_indices(bins: np.ndarray, line_counts: np.ndarray) -> np.ndarray:
    """Return each line's feature indices, from its own bins and those of the adjacent lines in its document."""
    doc_ends = np.cumsum(line_counts[line_counts > 0])
    prev_bins = np.roll(bins, 1, axis=0)
    next_bins = np.roll(bins, -1, axis=0)
    prev_bins[doc_ends - line_counts[line_counts > 0]] = next_bins[doc_ends - 1] = (
        _MISSING_LINE_BIN
    )
    return np.hstack([bins, prev_bins, next_bins]) + np.arange(_FEATURES_PER_LINE) * (
        _MISSING_LINE_BIN + 1
    )
