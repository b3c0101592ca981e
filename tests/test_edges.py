"""Edge-case tests for the analytical queries, using small synthetic inputs and hand-computed results."""

from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, make_table_df
from tests.worked_example import DAY_AGO, EIGHT_DAYS_AGO, NOW, WEEK_AGO, WORKED_EXAMPLE
from tillwatch.catalog import QUERIES
from tillwatch.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, midnight_ms
from tillwatch.plans.metrics.families import DEFAULT_REPLAY_MS


def january(day: int) -> date:
    return date(2024, 1, day)


def january_ms(day: int) -> int:
    return midnight_ms(january(day))


def order(
    time_ms=NOW, amount=1, decision="APPROVE", *, merchant=1, customer=1, order_id=1
) -> tuple:
    return order_id, merchant, customer, time_ms, amount, decision


def make_orders(
    time_ms: int, num_orders: int, num_reviews: int = 0, merchant: int = 1
) -> list[tuple]:
    return [
        order(time_ms, 1, "REVIEW" if i < num_reviews else "review", merchant=merchant)
        for i in range(num_orders)
    ]


# Maps each case name to (input tables, expected rows). The first word of the name is the query to run.
CASES = {
    "wow_delta is positive for a fall and null beside a null": (
        {
            "purchase": [
                order(WEEK_AGO, 30, "REVIEW"),
                order(EIGHT_DAYS_AGO, 10),
                order(DAY_AGO, 5, order_id=2),
            ],
            "cart_item": [(1, 1, 1)],
            "return_request": [(1, 1, DAY_AGO, WEEK_AGO, 2)],
            "return_details": [(1, 5, 2)],
        },
        [
            (1, "order_count", 1.0, 2.0, 1.0),
            (1, "order_line_count", 0.0, 1.0, 1.0),
            (1, "return_count", 1.0, 0.0, -1.0),
            (1, "order_value", 5.0, 40.0, 35.0),
            (1, "return_value", 10.0, None, None),
            (1, "approve_count", 0.0, 0.0, 0.0),
            (1, "decline_count", 0.0, 1.0, 1.0),
            (1, "return_rate", 2.0, 0.0, -2.0),
            (1, "review_count", 0.0, 1.0, 1.0),
            (1, "review_rate", 0.0, 0.5, 0.5),
        ],
    ),
    "local_calendar_windows spans 169 hours across the clock change": (
        {
            "purchase": [
                order(None, 1),
                order(DEFAULT_REPLAY_MS - 193 * HOUR_MS - 1, 2),
                order(DEFAULT_REPLAY_MS - 193 * HOUR_MS, 4),
                order(DEFAULT_REPLAY_MS - 169 * HOUR_MS, 8),
                order(DEFAULT_REPLAY_MS - 24 * HOUR_MS - 1, 16),
                order(DEFAULT_REPLAY_MS + 1, 32),
            ]
        },
        [(1, 2, 2, 0, 5, 24.0, 12.0, None, 31.0)],
    ),
    "return_decisions_by_request counts the latest row once": (
        {
            "return_request": [
                (1, 1, 0, WEEK_AGO, 1),
                (1, 1, 0, WEEK_AGO, 2),
                (2, 1, 0, None, 1),
                (3, 1, 0, NOW, 3),
            ]
        },
        [
            (1, "now", 0, 0, None),
            (1, "7d", 0, 1, 0.0),
            (1, "wow", 0, 1, 0.0),
            (1, "global", 1, 1, 0.5),
        ],
    ),
    "platform_health keeps an empty window and rows without a merchant": (
        {
            "purchase": [
                order(NOW, 10, "REVIEW", merchant=None),
                order(None, 30, customer=None),
            ],
            "return_request": [(1, None, WEEK_AGO - 1, None, 0)] * 2,
            "return_details": [(1, 2, 2)],
        },
        [
            ("now", 0, 1, 1, 10.0, 1.0, 0, None, 0.0),
            ("7d", 0, 1, 1, 10.0, 1.0, 0, None, 0.0),
            ("wow", 0, 0, 0, None, None, 1, 8.0, None),
            ("global", 1, 1, 2, 40.0, 0.5, 1, 8.0, 0.2),
        ],
    ),
    "list_portfolio_health counts a member once and keeps an empty list": (
        WORKED_EXAMPLE | {"merchant_list_file": [(1, "1, 01,4\n,2,x"), (2, "")]},
        [
            (1, "now", 3, 2, 3, 2, 100.0, 4.0, 2 / 3, 0.04),
            (1, "7d", 3, 2, 4, 2, 130.0, 15.0, 0.5, 15 / 130),
            (1, "wow", 3, 2, 2, 1, 50.0, 11.0, 0.5, 0.22),
            (1, "global", 3, 2, 7, 4, 220.0, 15.0, 4 / 7, 15 / 220),
            *(
                (2, window, 0, 0, 0, 0, 0.0, 0.0, None, None)
                for window in ("now", "7d", "wow", "global")
            ),
        ],
    ),
    "calendar_rollup splits a week between months and does not add up customers": (
        {
            "purchase": [
                order(january_ms(31), 1),
                order(january_ms(31) + DAY_MS, None, "REVIEW", merchant=2),
                order(-1, 4, customer=2),
            ]
        },
        [
            (1, "week", january(29), 1, 1.0, 0, 1),
            (1, "month", january(1), 1, 1.0, 0, 1),
            (1, "all", None, 2, 5.0, 0, 2),
            (2, "week", january(29), 1, None, 1, 1),
            (2, "month", date(2024, 2, 1), 1, None, 1, 1),
            (2, "all", None, 1, None, 1, 1),
            (None, "week", january(29), 2, 1.0, 1, 1),
            (None, "month", january(1), 1, 1.0, 0, 1),
            (None, "month", date(2024, 2, 1), 1, None, 1, 1),
            (None, "all", None, 3, 5.0, 1, 2),
        ],
    ),
    "broken_reference_audit counts repeated rows and skips null ids": (
        {
            "purchase": [
                order(order_id=1),
                order(order_id=1),
                order(order_id=2, merchant=None),
            ],
            "cart_item": [(1, 2, 1), (2, 3, 1), (3, None, 1)],
            "return_request": [(1, 2, 0, 0, 0), (2, 3, 0, 0, 0)],
            "return_details": [(2, 1, 1), (4, 1, 1), (4, 1, 1)],
            "merchant": [(3, None)],
        },
        [
            ("line_without_order", 3, 1),
            ("order_without_lines", 1, 2),
            ("details_without_request", 4, 2),
            ("request_without_details", 1, 1),
            ("order_without_merchant", 1, 2),
            ("request_without_merchant", 2, 1),
        ],
    ),
    "repeated_order_impact takes the latest amount, even a null one": (
        {
            "purchase": [
                *[order(5, 10)] * 2,
                order(5, 7, order_id=2),
                order(6, None, order_id=2),
                order(5, 3, merchant=2),
            ]
        },
        [(1, 4, 2, 1, 1, 27.0, 10.0)],
    ),
    "hourly_wow_series shows an hour that fell silent": (
        {
            "purchase": [
                order(january_ms(16), 2),
                order(january_ms(23) + HOUR_MS - 1, None),
                order(january_ms(23), None),
                order(NOW, 9),
            ]
        },
        [
            (1, january_ms(16), 1, 2.0, 0, 0.0, -1),
            (1, january_ms(23), 2, 0.0, 1, 2.0, -1),
            (1, january_ms(30), 0, 0.0, 2, 0.0, 2),
        ],
    ),
    "rolling_rates covers seven days and has no rate without orders": (
        {
            "purchase": [order(january_ms(23), 2, "REVIEW")],
            "return_request": [(1, 1, january_ms(29), None, 0)],
            "return_details": [(1, 3, 2)],
        },
        [
            *((1, january(day), 1, 2.0, 0.0, 1.0, 0.0) for day in range(23, 29)),
            (1, january(29), 1, 2.0, 6.0, 1.0, 3.0),
            (1, january(30), 0, 0.0, 6.0, None, None),
        ],
    ),
    "rolling_unique_customers lets quiet days use up the span": (
        {
            "purchase": [
                order(january_ms(day), customer=customer_id)
                for day, customer_id in [(1, 1), (7, 2), (8, 2), (28, None), (29, 3)]
            ]
        },
        [
            (1, january(1), 1, 1, 1),
            (1, january(7), 1, 2, 2),
            (1, january(8), 1, 1, 2),
            (1, january(28), 0, 0, 2),
            (1, january(29), 1, 1, 2),
        ],
    ),
    "merchant_traffic_gaps takes exactly six hours and twenty times the lower median": (
        # The closed gaps last 1 minute, 18 minutes, just under 6 hours and 6 hours. The ongoing gap is 6 hours.
        {
            "purchase": [
                *(
                    order(NOW - 18 * HOUR_MS + 1 - minutes * MINUTE_MS)
                    for minutes in (19, 18, 0, 0)
                ),
                *(order(NOW - hours * HOUR_MS) for hours in (12, 6, -1)),
                order(WEEK_AGO, merchant=2),
            ]
        },
        [
            (1, NOW - 12 * HOUR_MS, NOW - 6 * HOUR_MS, 18 * MINUTE_MS, False),
            (1, NOW - 6 * HOUR_MS, NOW, 18 * MINUTE_MS, True),
        ],
    ),
    "daily_volume_anomalies leaves out a score of exactly 3": (
        {
            "purchase": [
                *(
                    row
                    for day in range(2, 30)
                    for merchant_id in (1, 2)
                    for row in make_orders(
                        january_ms(day), 1 + day % 2 * 4, 0, merchant_id
                    )
                ),
                *make_orders(january_ms(30), 9, merchant=1),
                *make_orders(january_ms(30), 10, merchant=2),
            ]
        },
        [(2, january(30), 10, 3.0, 2.0, 3.5)],
    ),
    "review_rate_shift_alerts takes a score of exactly 3": (
        {
            "purchase": [
                *make_orders(DAY_AGO, 3, 3),
                *make_orders(EIGHT_DAYS_AGO, 6),
                *make_orders(NOW, 1, merchant=2),
                *make_orders(DAY_AGO - 1, 1, merchant=2),
                *make_orders(NOW, 1, merchant=3),
                *make_orders(EIGHT_DAYS_AGO - 1, 1, merchant=3),
            ]
        },
        [(1, 3, 6, 1.0, 0.0, 3.0, True), (2, 1, 1, 0.0, 0.0, None, False)],
    ),
    "review_rate_change_drivers copies the rate into a window without rows": (
        {
            "purchase": [
                *make_orders(WEEK_AGO, 2, 1),
                *make_orders(WEEK_AGO, 2, 2, merchant=2),
                *make_orders(NOW, 4, 1),
            ]
        },
        [(1, 1.0, 0.5, 0.25, 0.5, 0.1875, -0.1875), (2, 0.0, 0.5, 1.0, 1.0, 0.0, 0.5)],
    ),
    "review_rate_change_drivers is empty with an empty window": (
        {"purchase": make_orders(NOW, 2, 1)},
        [],
    ),
    "merchant_peer_ranks gives ties one standing and a null rate none": (
        WORKED_EXAMPLE
        | {
            "purchase": [
                *WORKED_EXAMPLE["purchase"],
                order(0, 1, "REVIEW", merchant=5, order_id=11),
            ],
            "cart_item": [*WORKED_EXAMPLE["cart_item"], (7, 11, 5)],
        },
        [
            (1, 1, 15 / 210, 2 / 3, 0.0, 0.5, 0.25, 0.75),
            (3, 1, None, None, 0.0, 0.0, 0.0, 0.75),
            (4, 1, 0.0, 0.0, 0.0, 1.0, 0.5, 0.75),
            (5, 1, 0.0, 0.0, 0.0, 1.0, 0.5, 0.75),
        ],
    ),
    "report_value_coverage breaks ties by id and drops a total of 0": (
        {
            "purchase": [
                order(0, amount, merchant=merchant_id)
                for merchant_id, amount in [(1, 2), (2, 4), (3, 4), (4, 5), (4, -5)]
            ],
            "report_target": [(1, 3), (2, 3), (3, 4)],
        },
        [
            (2, 1, 4.0, False, 0.4, 0.0),
            (3, 2, 4.0, True, 0.8, 0.4),
            (1, 3, 2.0, False, 1.0, 0.4),
        ],
    ),
    "decision_mix_by_amount cleans only spaces and ASCII case": (
        {
            "purchase": [
                order(0, amount, decision)
                for amount, decision in [
                    (10, " review"),
                    ("99.99", "REVIEW"),
                    (0, " "),
                    (-1, "é\t"),
                    (1000, None),
                ]
            ]
        },
        [
            (1, "under_100", "REVIEW", 2, 1, 1.0),
            (1, "not_positive", "(none)", 1, 0, 0.5),
            (1, "not_positive", "é\t", 1, 0, 0.5),
            (1, "from_1000", "(none)", 1, 0, 1.0),
        ],
    ),
    "order_amount_outliers takes lower medians and leaves out exactly twenty deviations": (
        {
            "purchase": [
                order(0, amount)
                for amount in (-5, 0, 9, 9, 10, 10, 11, 30, "30.01", "30.01")
            ]
        },
        [(1, 1, Decimal("30.01"), Decimal("10.00"), Decimal("1.00"))] * 2,
    ),
    "basket_size_distribution counts orders without own lines": (
        {
            "purchase": [order(order_id=order_id) for order_id in (1, 1, 2, 3, 4)],
            "cart_item": [(1, 1, 1), (1, 1, 1), (2, 1, 1), (1, 2, 1), (3, 3, 2)],
        },
        [(1, 0, 2, 0.5), (1, 1, 1, 0.25), (1, 2, 1, 0.25)],
    ),
    "return_decision_latency drops a request closed before it opened": (
        {
            "return_request": [
                (latency_ms, 1, 100, 100 + latency_ms, 1)
                for latency_ms in range(-1, 10)
            ]
            + [(20, 1, None, 5, 2)]
        },
        [(1, "approved", 10, 4.5, 4, 8, 9)],
    ),
    "pending_return_aging moves a request on at exactly a day": (
        {
            "return_request": [
                (1, 1, NOW + 1, 0, None),
                (2, 1, DAY_AGO, 0, 3),
                (3, 1, NOW - 30 * DAY_MS, 0, 0),
                (4, 1, None, 0, 0),
                (5, 1, DAY_AGO, 0, 0),
                (5, 1, DAY_AGO, 1, 1),
            ],
            "return_details": [(2, 3, 2), (2, 3, 2), (3, None, 1)],
        },
        [
            (1, "under_1d", 1, 1, 0.0),
            (1, "under_7d", 1, 0, 12.0),
            (1, "from_30d", 1, 0, 0.0),
            (1, "unknown", 1, 1, 0.0),
        ],
    ),
    "open_returns_daily closes a request no earlier than it opened": (
        {
            "return_request": [
                (1, 1, january_ms(20), january_ms(19), 1),
                (2, 1, january_ms(25), january_ms(27), 2),
                (3, 1, january_ms(30), NOW, 1),
            ]
        },
        [
            (1, january(20), 1, 1, 0),
            (1, january(25), 1, 0, 1),
            (1, january(26), 0, 0, 1),
            (1, january(27), 0, 1, 0),
            (1, january(30), 1, 0, 1),
        ],
    ),
    "customer_cohort_retention starts weeks on Monday": (
        {
            "purchase": [
                order(time_ms, customer=customer_id)
                for time_ms, customer_id in [
                    (january_ms(8) - 1, 1),
                    (january_ms(8), 1),
                    (january_ms(1), 2),
                    (january_ms(28), 2),
                ]
            ]
        },
        [
            (1, january(1), 0, 2, 2, 1.0),
            (1, january(1), 1, 1, 2, 0.5),
            (1, january(1), 3, 1, 2, 0.5),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark) -> dict[str, Future]:
    """Collect each selected case's rows concurrently, since single-threaded query planning dominates runtime."""

    def run_case(case: str) -> list:
        tables = {
            name: make_table_df(spark, name, rows)
            for name, rows in CASES[case][0].items()
        }
        return QUERIES[case.split()[0]](spark, tables).collect()

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(run_case, case) for case in selected_cases}


@pytest.mark.parametrize("case", CASES)
def test_query_returns_expected_rows(results, case):
    assert_same_rows(results[case].result(), CASES[case][1])
