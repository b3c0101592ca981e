"""Tests for the models on holdout data, synthetic patterns and degenerate inputs."""

import math
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from tests.support import assert_same_rows, write_snapshot
from tests.worked_example import NOW, WEEK_AGO
from tillwatch.functions.clock import DAY_MS, FIRST_PLAUSIBLE_MS, run_date_of
from tillwatch.models.anomalies import merchant_anomaly_scores
from tillwatch.models.forecast import order_volume_forecast
from tillwatch.models.propensity import return_decline_model, review_decision_model
from tillwatch.models.segments import merchant_segments
from tillwatch.models.shrinkage import (
    PRIOR_RANGE,
    _histograms,
    fit_beta_binomial,
    review_rate_shrinkage,
)
from tillwatch.plans.metrics.health import merchant_health


def assert_predicts(
    labels: list[bool], probabilities: list[float], min_auc: float
) -> None:
    """Assert that the predictions reach ``min_auc`` and have lower log loss than the best constant baseline."""
    labels, probabilities = np.array(labels), np.array(probabilities)
    margins = probabilities[labels][:, None] - probabilities[~labels]
    assert np.mean(np.sign(margins) + 1) / 2 >= min_auc

    def log_loss(predicted: np.ndarray | float) -> float:
        return -np.mean(np.log(np.where(labels, predicted, 1 - predicted)))

    assert log_loss(probabilities) < log_loss(labels.mean())


@pytest.mark.parametrize(
    "model",
    [
        review_decision_model,
        return_decline_model,
        review_rate_shrinkage,
        order_volume_forecast,
        merchant_segments,
        merchant_anomaly_scores,
    ],
)
def test_models_handle_empty_and_small_inputs(spark, empty, example, model):
    assert model(spark, empty).collect() == []
    rows = model(spark, example).collect()
    assert rows and all(None not in row for row in rows)
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )


def test_review_model_beats_baseline_on_holdout(spark, sample):
    rows = review_decision_model(spark, sample).collect()
    assert_predicts(
        [row.is_review for row in rows], [row.review_probability for row in rows], 0.70
    )


def test_decline_model_beats_baseline_on_holdout(spark, sample):
    rows = (
        return_decline_model(spark, sample).filter("outcome != 'undecided'").collect()
    )
    assert_predicts(
        [row.outcome == "declined" for row in rows],
        [row.decline_probability for row in rows],
        0.65,
    )


def test_review_model_scores_all_recent_orders_without_label_leakage(
    spark, odd, odd_rows, tmp_path
):
    holdout = [
        row for row in odd_rows["purchase"] if row[3] is not None and row[3] >= WEEK_AGO
    ]
    relabelled = [
        (*row[:5], "REVIEW") if row in holdout else row for row in odd_rows["purchase"]
    ]
    scored = review_decision_model(spark, odd).collect()
    assert_same_rows(
        (row[:4] for row in scored),
        [(row[0], row[1], row[3], row[5] == "REVIEW") for row in holdout],
    )
    assert all(0 < row.review_probability < 1 for row in scored)
    rescored_df = review_decision_model(
        spark, write_snapshot(tmp_path, purchase=relabelled)
    ).drop("is_review")
    assert_same_rows(
        rescored_df, [(*row[:3], row.review_probability) for row in scored]
    )


def test_decline_model_scores_returns_without_label_leakage(spark, tmp_path):
    rng = random.Random(0)
    training = [(i, i % 3, 0, NOW - 30 * DAY_MS, rng.choice((1, 2))) for i in range(60)]
    details = [(i, rng.randint(-5, 90), 1) for i in range(0, 70, 2)]

    def score_returns(name: str, updated_at: int | None, status: int | None) -> list:
        holdout = [
            (i, merchant_id, None, updated_at, status)
            for i, merchant_id in enumerate((0, 1, 99, None), 60)
        ]
        source = write_snapshot(
            tmp_path / name, return_request=training + holdout, return_details=details
        )
        return return_decline_model(spark, source).drop("outcome").collect()

    declined_scores = score_returns("declined", NOW, 2)
    assert len(declined_scores) == 4 and all(
        0 < row.decline_probability < 1 for row in declined_scores
    )
    assert_same_rows(score_returns("undated", None, 1), declined_scores)
    assert_same_rows(score_returns("undecided", 0, None), declined_scores)


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    rows = order_volume_forecast(spark, sample).collect()
    forecast_error = sum(abs(row.forecast_orders - row.actual_orders) for row in rows)
    assert forecast_error < 0.9 * sum(
        abs(row.wow_orders - row.actual_orders) for row in rows
    )


def test_forecast_has_no_leakage_from_holdout_week(spark, odd, odd_rows, tmp_path):
    valid = [
        row
        for row in odd_rows["purchase"]
        if None not in (row[1], row[3]) and FIRST_PLAUSIBLE_MS <= row[3] < NOW
    ]
    training = [row for row in valid if row[3] < WEEK_AGO]
    order_counts = Counter((row[1], run_date_of(row[3])) for row in valid)
    forecast_dates = [run_date_of(WEEK_AGO) + timedelta(days=days) for days in range(7)]
    forecast_df = order_volume_forecast(spark, odd)
    assert_same_rows(
        forecast_df.drop("forecast_orders"),
        [
            (
                merchant_id,
                day,
                order_counts[merchant_id, day],
                order_counts[merchant_id, day - timedelta(days=7)],
            )
            for merchant_id in {row[1] for row in training}
            for day in forecast_dates
        ],
    )
    training_only_forecast_df = order_volume_forecast(
        spark, write_snapshot(tmp_path, purchase=training)
    )
    assert_same_rows(
        training_only_forecast_df.drop("actual_orders"),
        forecast_df.drop("actual_orders"),
    )


def test_100_day_old_order_spike_affects_forecast(spark, tmp_path):
    baseline = [
        (0, merchant, 1, NOW - days * DAY_MS, 1, None)
        for merchant in (1, 2)
        for days in range(1, 130)
    ] * 20
    old_spike = [(0, 1, 1, WEEK_AGO - 100 * DAY_MS, 1, None)] * 20_000

    def forecast_first_merchant(name: str, purchases: list[tuple]) -> set[float]:
        rows = order_volume_forecast(
            spark, write_snapshot(tmp_path / name, purchase=purchases)
        ).collect()
        return {row.forecast_orders for row in rows if row.merchant_id == 1}

    assert forecast_first_merchant("steady", baseline) == {20}
    assert forecast_first_merchant("rush", baseline + old_spike) == {23}


def log_likelihood(groups: list[tuple[int, int]], alpha: float, beta: float) -> float:
    def log_pochhammer(start: float, num_terms: int) -> float:
        return math.fsum(np.log(start + np.arange(num_terms)))

    return math.fsum(
        log_pochhammer(alpha, k)
        + log_pochhammer(beta, n - k)
        - log_pochhammer(alpha + beta, n)
        for k, n in groups
    )


def assert_maximises_likelihood(
    groups: list[tuple[int, int]], alpha: float, beta: float
) -> None:
    local_grid = [
        (alpha * a, beta * b) for a in (0.9999, 1, 1.0001) for b in (0.9999, 1, 1.0001)
    ]
    global_grid = [
        (a, b)
        for a in np.geomspace(*PRIOR_RANGE, 10)
        for b in np.geomspace(*PRIOR_RANGE, 10)
    ]
    fitted_ll = log_likelihood(groups, alpha, beta)
    assert all(
        log_likelihood(groups, *np.clip(prior, *PRIOR_RANGE)) <= fitted_ll + 1e-8
        for prior in local_grid + global_grid
    )


def test_shrunk_rates_lie_between_observed_rate_and_prior_mean(spark, sample):
    rows = review_rate_shrinkage(spark, sample).collect()
    ((alpha, beta),) = {(row.prior_alpha, row.prior_beta) for row in rows}
    assert_maximises_likelihood(
        [(row.review_count, row.order_count) for row in rows], alpha, beta
    )
    for row in rows:
        lower, upper = sorted(
            (row.review_count / row.order_count, alpha / (alpha + beta))
        )
        assert lower <= row.steady_rate <= upper


@pytest.mark.parametrize(
    "groups",
    [
        pytest.param([(0, 5), (0, 900)], id="no hits"),
        pytest.param([(5, 5), (900, 900)], id="only hits"),
        pytest.param([(0, 50), (70, 70), (0, 3)], id="all or nothing"),
        pytest.param([(10, 100)] * 9, id="equal rates"),
        pytest.param([(0, 1), (1, 1), (0, 1)], id="single trials"),
        pytest.param([(9_000, 30_011), (1_000, 20_003), (3, 7)], id="large groups"),
        pytest.param(
            [(1_000, 10_000)] * 4 + [(0, 12), (12, 12), (0, 9)], id="two peaks"
        ),
    ],
)
def test_fitted_prior_maximises_likelihood(spark, groups):
    alpha, beta = fit_beta_binomial(
        spark.createDataFrame(groups, "hits long, trials long"), "hits", "trials"
    )
    assert PRIOR_RANGE[0] <= min(alpha, beta) and max(alpha, beta) <= PRIOR_RANGE[1]
    assert_maximises_likelihood(groups, alpha, beta)


def test_histogram_preserves_precision_for_close_large_counts(spark):
    counts = [2**20, 2**20 + 200]
    (histogram,) = _histograms(
        spark.createDataFrame([(count,) for count in counts], "trials long"), "trials"
    )
    assert histogram.level(1.0) == pytest.approx(
        sum(math.lgamma(count + 1) for count in counts), abs=1e-5
    )


def test_segments_are_compact_converged_and_numbered_by_min_merchant_id(spark, sample):
    rows = np.array(sorted(merchant_segments(spark, sample).collect()))
    features = rows[:, 1:5]
    labels = rows[:, 5].astype(int)
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert list(dict.fromkeys(labels)) == [1, 2, 3, 4, 5]
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(1, 6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels - 1) >= 0.97
    assert (
        squared_distances[np.arange(len(points)), labels - 1].sum()
        <= 0.55 * (points**2).sum()
    )


def test_identical_merchants_share_one_segment(spark, tmp_path):
    source = write_snapshot(
        tmp_path,
        purchase=[(i, i, 1, NOW, 3, None) for i in range(7)],
        cart_item=[(i, i, i) for i in range(7)],
    )
    assert_same_rows(
        merchant_segments(spark, source),
        [(i, math.log(3), 0.0, 0.0, 0.0, 1) for i in range(7)],
    )


def test_injected_anomalies_get_highest_scores(spark, tmp_path):
    no_orders_id, all_reviewed_id, no_lines_id, value_spike_id = anomalous_ids = (
        1,
        2,
        3,
        4,
    )
    rng, purchases, lines = random.Random(0), [], []
    for merchant_id in range(200):
        for _ in range(
            14 * (40 if merchant_id in anomalous_ids else rng.choice((1, 5, 20, 60)))
        ):
            order_id, order_ms = len(purchases), NOW - rng.randrange(14 * DAY_MS)
            last_day_merchant_id = merchant_id if order_ms >= NOW - DAY_MS else None
            if last_day_merchant_id == no_orders_id:
                continue
            decision = (
                "REVIEW"
                if last_day_merchant_id == all_reviewed_id or rng.random() < 0.1
                else "APPROVE"
            )
            amount = rng.randint(10, 90) * (
                100 if last_day_merchant_id == value_spike_id else 1
            )
            purchases.append((order_id, merchant_id, 1, order_ms, amount, decision))
            if last_day_merchant_id != no_lines_id:
                lines += [
                    (order_id * 3 + line, order_id, merchant_id)
                    for line in range(rng.randint(1, 3))
                ]

    scores = merchant_anomaly_scores(
        spark, write_snapshot(tmp_path, purchase=purchases, cart_item=lines)
    ).collect()

    top_scores = {
        row.merchant_id: row
        for row in sorted(scores, key=lambda row: -row.anomaly_score)[:4]
    }
    assert set(top_scores) == set(anomalous_ids) and all(
        row.is_unusual for row in top_scores.values()
    )
    assert top_scores[no_orders_id].leading_deviation < 0
    assert top_scores[all_reviewed_id].leading_metric.startswith("review")
    assert top_scores[no_lines_id].leading_metric == "order_line_count"
    assert top_scores[value_spike_id].leading_metric == "order_value"
    assert sum(row.is_unusual for row in scores) <= 8


def test_every_reported_merchant_has_anomaly_score(spark, odd):
    scores = merchant_anomaly_scores(spark, odd).collect()
    assert_same_rows(
        (row[:1] for row in scores), merchant_health(spark, odd).select("merchant_id")
    )
    assert all(0 <= row.anomaly_score < math.inf for row in scores)
