"""Generate small random tables covering the edge cases that the schemas allow.

All data is synthetic: low-cardinality ids to force key collisions, timestamps at and around every
boundary, extreme values, nulls in nullable columns, exact duplicates and deliberately malformed text.
"""

import random

from tests.worked_example import NOW
from tillwatch.functions.clock import (
    DAY_MS,
    FIRST_PLAUSIBLE_MS,
    HOUR_MS,
    LAST_CALENDAR_MS,
)
from tillwatch.plans.metrics.families import DEFAULT_REPLAY_MS

EDGE_CASE_NAMES = (
    "Plain",
    "",
    " padded ",
    "Comma, Inc.",
    '"Quoted"',
    'half " quote',
    '"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "dos\r\nlines\r\n",
    "lone\rreturn",
    "ends in return\r",
    "\n\n",
    "\ttab",
    "#hash",
    "null",
    "Ünïcödé 店 🛒",
    "￮",
    "x" * 5000,
)
_DECISIONS = (
    "APPROVE",
    "APPROVE",
    "REVIEW",
    "REVIEW",
    "DECLINE",
    "review",
    " REVIEW ",
    "",
    " ",
    "(none)",
    "ß\t",
)
_TOKENS = (
    "",
    " ",
    "tbd",
    "-3",
    "+4",
    "1.0",
    "1 2",
    "٣",
    "007",
    "9" * 18,
    "9" * 19,
    "\t5\r\n",
    " 6",
)


def make_edge_case_tables(
    seed: int, num_purchases: int = 600
) -> dict[str, list[tuple]]:
    """Return random rows keyed by table name, with about ``num_purchases`` purchases."""
    rng = random.Random(seed)

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.06 else value

    def random_merchant_id() -> int:
        return rng.choice(
            (1, 1, 1, 2, 2, -7, 0, 2**40, rng.randint(3, 30), rng.randint(3, 30))
        )

    def random_time_ms() -> int | None:
        boundary_ms = rng.choice(
            (
                NOW - rng.choice((0, 1, 7, 8, 28, 30, rng.randint(-2, 45))) * DAY_MS,
                NOW - rng.randint(0, 12) * 6 * HOUR_MS,
                DEFAULT_REPLAY_MS - rng.choice((0, 24, 168, 169, 192, 193)) * HOUR_MS,
            )
        )
        extreme_ms = rng.choice(
            (
                0,
                -1,
                FIRST_PLAUSIBLE_MS - 1,
                LAST_CALENDAR_MS,
                2**63 - 1,
                -(2**63),
                1706659200,
            )
        )
        recent_ms = NOW - int(rng.expovariate(1 / (rng.choice((1, 12)) * DAY_MS)))
        return maybe_null(
            rng.choices(
                (boundary_ms + rng.choice((-1, 0, 0, 1)), extreme_ms, recent_ms),
                (5, 1, 10),
            )[0]
        )

    def random_amount() -> str | None:
        typical = f"{rng.randint(1, 20000) / 100:.2f}"
        return maybe_null(
            rng.choice(
                (typical,) * 12
                + ("0.00", "10.00", "1000.00", "-250.00", "9999999999.99")
            )
        )

    def random_status() -> int | None:
        return maybe_null(rng.choice((0, 1, 1, 2, 2, 3)))

    def random_change(change_id: int) -> tuple:
        op = rng.choice("IUUUUDd")
        return_id = rng.choice(
            (1, rng.randint(1, num_purchases // 4), rng.randint(1, 12))
        )
        return (
            change_id,
            op,
            return_id,
            maybe_null(random_merchant_id()),
            random_time_ms(),
            random_time_ms(),
            random_status(),
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
        return rows

    purchases = [
        (
            rng.randint(1, num_purchases),
            maybe_null(random_merchant_id()),
            maybe_null(rng.choice((1, rng.randint(1, 80)))),
            random_time_ms(),
            random_amount(),
        )
        + (maybe_null(rng.choice(_DECISIONS)),)
        for _ in range(num_purchases)
    ]
    cart_items = [
        (
            rng.randint(1, num_purchases * 2),
            maybe_null(rng.choice((order_id,) * 20 + (-order_id,))),
            maybe_null(merchant_id),
        )
        for order_id, merchant_id, *_ in rng.choices(purchases, k=num_purchases)
    ] + [
        (rng.randint(1, 5), rng.randint(1, num_purchases), rng.randint(1, 3))
        for _ in range(num_purchases // 20)
    ]
    requests = [
        (
            rng.randint(1, num_purchases // 4),
            maybe_null(random_merchant_id()),
            random_time_ms(),
            random_time_ms(),
            random_status(),
        )
        for _ in range(num_purchases // 3)
    ]
    details = [
        (
            rng.randint(1, num_purchases // 3),
            random_amount(),
            maybe_null(rng.choice((1, 1, 1, 2, 3, 0, -1))),
        )
        for _ in range(num_purchases // 2)
    ]
    tokens = [*_TOKENS, *map(str, range(35))]
    return {
        "purchase": add_duplicates(purchases),
        "cart_item": add_duplicates(cart_items),
        "return_request": add_duplicates(requests),
        "return_details": add_duplicates(details),
        "return_change": add_duplicates(
            [
                random_change(change_id)
                for change_id in rng.sample(range(-50, 10**12), num_purchases // 3)
            ]
        ),
        "merchant": add_duplicates(
            [
                (rng.randint(0, 30), maybe_null(rng.choice(EDGE_CASE_NAMES)))
                for _ in range(35)
            ]
        ),
        "report_target": [
            (position, rng.randint(0, 34))
            for position in rng.sample(range(-5, 500), 45)
        ],
        "merchant_list_file": [
            (list_no, ",".join(rng.choices(tokens, k=list_no * 4)))
            for list_no in range(8)
        ],
    }
