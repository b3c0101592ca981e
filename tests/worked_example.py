"""A synthetic dataset with one row per metric rule, small enough to verify by hand."""

from tillwatch.functions.clock import DAY_MS

# 2024-01-31 00:00 UTC: the as-of time for all tests and for the sample snapshot.
NOW = 1_706_659_200_000
DAY_AGO, WEEK_AGO, EIGHT_DAYS_AGO = (NOW - days * DAY_MS for days in (1, 7, 8))

WORKED_EXAMPLE = {
    "purchase": [
        (1, 1, 1, EIGHT_DAYS_AGO - 1, 10, "APPROVE"),  # lifetime window only
        (2, 1, 1, EIGHT_DAYS_AGO, 20, "REVIEW"),  # lower bound of the "wow" window
        (3, 1, 2, WEEK_AGO, 30, "APPROVE"),  # in both the "wow" and "7d" windows
        (4, 1, 2, DAY_AGO, 40, "REVIEW"),  # lower bound of the "now" window
        (
            5,
            1,
            3,
            NOW + 1,
            50,
            "review",
        ),  # future timestamps are included; "REVIEW" matching is case-sensitive
        (6, 1, 4, None, 60, "REVIEW"),  # lifetime window only
        (7, 2, 5, DAY_AGO, 5, "APPROVE"),  # merchant with no lines on its own orders
        (8, 3, 6, EIGHT_DAYS_AGO, 0, "APPROVE"),  # zero denominator
        (10, 4, 7, DAY_AGO, 10, "REVIEW"),  # merchant with no returns
    ],
    "cart_item": [
        (1, 3, 1),
        (2, 3, 2),
        (3, 4, 1),
        (3, 4, 1),
        (4, 99, 1),
        (5, 8, 3),
        (6, 10, 4),
    ],
    "return_request": [
        (1, 1, WEEK_AGO, DAY_AGO, 1),
        (2, 1, DAY_AGO, None, 0),
        (3, 1, DAY_AGO, DAY_AGO, 2),
    ],
    "return_details": [(1, 5, 2), (1, 1, 1), (2, 4, 1)],
    "merchant": [(1, "Alpha"), (3, None)],
    "report_target": [(1, 4), (2, 1), (3, 3), (4, 2), (5, 5)],
}

# Expected report cells by merchant and metric label, in window order: now, 7d, wow, lifetime.
WORKED_CELLS = {
    1: {
        "Order Count": "2 3 0 6",
        "Order Line Count": "1 2 0 2",
        "Return Count": "1 2 0 2",
        "Order Value": "$90.00 $120.00 -40.00 $210.00",
        "Return Value": "$4.00 $15.00 +7.00 $15.00",
        "Approve Count": "2 2 -2.00 2",
        "Decline Count": "0 0 0 0",
        "Return Rate": "0.04% 0.12% +0.18 0.07%",
        "Review Count": "1 1 0 3",
        "Review Rate": "0.50% 0.33% 0.00% 0.50%",
    },
    3: {
        "Order Count": "0 0 +1.00 1",
        "Order Line Count": "0 0 +1.00 1",
        "Return Count": "N/A N/A N/A N/A",
        "Order Value": "N/A N/A N/A $0.00",
        "Return Value": "N/A N/A N/A N/A",
        "Approve Count": "N/A N/A N/A N/A",
        "Decline Count": "N/A N/A N/A N/A",
        "Return Rate": "N/A N/A N/A N/A",
        "Review Count": "0 0 0 0",
        "Review Rate": "N/A N/A N/A 0.00%",
    },
    4: {
        "Order Count": "1 1 -1.00 1",
        "Order Line Count": "1 1 -1.00 1",
        "Return Count": "N/A N/A N/A N/A",
        "Order Value": "$10.00 $10.00 N/A $10.00",
        "Return Value": "N/A N/A N/A N/A",
        "Approve Count": "N/A N/A N/A N/A",
        "Decline Count": "N/A N/A N/A N/A",
        "Return Rate": "0.00% 0.00% N/A 0.00%",
        "Review Count": "1 1 -1.00 1",
        "Review Rate": "1.00% 1.00% N/A 1.00%",
    },
}
