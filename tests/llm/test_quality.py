import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.support import make_df, random_text, read_rows, write_table
from tests.support import assert_same_rows
from tillwatch.llm.crf import ChainModel, fit_crf
from tillwatch.llm.quality import score_quality, train_quality_model
from tillwatch.llm.queries import quality_scores

LABELS_SCHEMA = "doc_id long, quality int"


def good_text(seed: int, num_lines: int = 4) -> str:
    return "\n".join(
        random_text(100 * seed + line_no, 20).capitalize() + "."
        for line_no in range(num_lines)
    )


def bad_text(seed: int, num_lines: int = 4) -> str:
    """Generate deliberately corrupted synthetic text."""
    return good_text(seed, num_lines).upper().replace(" ", "$$ ")


def label_sequence_probabilities(
    model: ChainModel, features: np.ndarray
) -> dict[tuple[int, ...], float]:
    scores = model.weights[features].sum(axis=1)
    potentials = {
        labels: np.exp(
            scores @ labels + sum(model.transitions[pair] for pair in pairwise(labels))
        )
        for labels in product((0, 1), repeat=len(features))
    }
    return {
        labels: value / sum(potentials.values()) for labels, value in potentials.items()
    }


@pytest.fixture(scope="module")
def model(spark) -> ChainModel:
    docs = make_df(
        spark,
        [(n, good_text(n) if n % 2 else bad_text(n)) for n in range(60)]
        + [(60, None), (None, "x")],
    )
    labels = [(n, n % 2) for n in range(61)] + [
        (1, 1),
        (3, None),
        (None, 0),
        (5, 7),
        (999, 1),
    ]
    return train_quality_model(
        docs.union(docs), make_df(spark, labels, LABELS_SCHEMA, extra=("label", "text"))
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    chain_model = ChainModel(rng.normal(size=6), rng.normal(size=(2, 2)))
    lengths = np.array([5, 0, 1, 7])
    features = rng.integers(6, size=(lengths.sum(), 2))
    distributions = [
        label_sequence_probabilities(chain_model, chain)
        for chain in np.split(features, np.cumsum(lengths))
        if len(chain)
    ]
    expected = [
        sum(np.array(labels) * prob for labels, prob in dist.items())
        for dist in distributions
    ]
    assert chain_model.marginals(features, lengths) == pytest.approx(
        np.concatenate(expected)
    )


def test_fit_crf_maximises_penalised_likelihood():
    rng = np.random.default_rng(2)
    features = rng.integers(4, size=(30, 5, 2))
    labels = rng.integers(2, size=(30, 5))

    def objective(parameters: np.ndarray) -> float:
        candidate = ChainModel(parameters[:4], parameters[4:].reshape(2, 2))
        likelihoods = [
            label_sequence_probabilities(candidate, chain)[tuple(observed)]
            for chain, observed in zip(features, labels)
        ]
        return np.log(likelihoods).sum() - parameters @ parameters / 2

    fitted = fit_crf(
        features.reshape(-1, 2), labels.ravel(), np.full(30, 5), 4, penalty=1.0
    )
    optimum = np.append(fitted.weights, fitted.transitions)
    assert all(
        objective(optimum + step) < objective(optimum)
        for step in np.vstack([np.eye(8), -np.eye(8)]) * 0.05
    )


def test_meets_held_out_accuracy_target_without_label_leakage(spark, sample, tmp_path):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample, "labels")}
    rows = quality_scores(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in labels
    }
    for label in (0, 1):
        assert (
            np.mean(
                [
                    held_out[doc_id] == label
                    for doc_id in held_out
                    if labels[doc_id] == label
                ]
            )
            >= 0.9
        )
    write_table(
        tmp_path,
        "documents",
        [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")],
    )
    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out)) for doc_id, label in labels.items()
    ]
    assert_same_rows(
        quality_scores(
            spark, write_table(tmp_path, "labels", flipped_labels, LABELS_SCHEMA)
        ),
        rows,
    )


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    text = f"{good_text(500, 6)}\n\n{bad_text(501, 2)}"
    (row,) = score_quality(make_df(spark, [(1, text)]), model).collect()
    assert [score > 0.5 for score in row.line_scores] == [True] * 6 + [False] * 2
    lengths = [len(line) for line in text.split("\n") if line]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))


def test_handles_edge_case_rows_long_texts_and_column_collisions(spark, model):
    corrupt_tail_text = f"{good_text(600, 5000)}\n{bad_text(700, 15_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, " \n \n"),
        (None, good_text(9)),
        *[(4, good_text(9))] * 2,
        (5, corrupt_tail_text),
    ]
    scored_df = score_quality(
        make_df(spark, rows, extra=("score", "line_scores", "label")), model
    )
    expected = [(1, 0.0), (2, 0.0), (3, 0.0), (None, 1.0), (4, 1.0), (4, 1.0), (5, 0.2)]
    assert_same_rows(
        scored_df.selectExpr("doc_id", "round(score, 1)", "label"),
        [(*row, "extra") for row in expected],
    )
    assert score_quality(make_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "bounds"),
    [([], {}), ([(1, 0)], {"max_docs": 0}), ([(1, 0)], {"max_lines": 3})],
)
def test_empty_training_set_gives_neutral_score(spark, labels, bounds):
    docs = make_df(spark, [(1, bad_text(1))])
    untrained_model = train_quality_model(
        docs, make_df(spark, labels, LABELS_SCHEMA), **bounds
    )
    assert score_quality(docs, untrained_model).first().score == 0.5
