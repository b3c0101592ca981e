"""Plain Python batch reference implementations that give the expected output of the incremental and streaming jobs."""

from collections import Counter, defaultdict, namedtuple
from collections.abc import Callable, Hashable, Iterable, Iterator
from decimal import Decimal

from tests.worked_example import NOW
from tillwatch.functions.clock import (
    FIRST_PLAUSIBLE_MS,
    HOUR_MS,
    LAST_CALENDAR_MS,
    run_date_of,
)

Purchase = namedtuple("Purchase", "order merchant customer time amount decision")


def lifetime_totals(purchase: list[tuple]) -> Iterator[tuple]:
    for merchant, rows in _group_by(
        _purchases_with_merchant(purchase), lambda row: row.merchant
    ).items():
        times = [row.time for row in rows if row.time is not None]
        customers = {row.customer for row in rows} - {None}
        yield merchant, *_order_measures(rows), len(customers), min(
            times, default=None
        ), max(times, default=None)


def merged_requests(
    return_request: list[tuple], return_change: list[tuple]
) -> list[tuple]:
    def recency_key(row: tuple) -> list[tuple[bool, int]]:
        _, merchant, opened_at, updated_at, status = row
        return [
            (value is not None, value or 0)
            for value in (updated_at, status, merchant, opened_at)
        ]

    requests = {row[0]: (*row, None) for row in sorted(return_request, key=recency_key)}
    for change_id, operation, return_id, *values in sorted(
        return_change, key=lambda change: change[0]
    ):
        requests[return_id] = (
            None if operation == "D" else (return_id, *values, change_id)
        )
    return [row for row in requests.values() if row]


def return_decisions(
    return_request: list[tuple], return_change: list[tuple]
) -> Iterator[tuple]:
    for merchant, rows in _group_by(
        merged_requests(return_request, return_change), lambda row: row[1]
    ).items():
        status_counts = Counter(row[4] for row in rows)
        if merchant is not None:
            yield merchant, status_counts[1], status_counts[2], len(
                rows
            ) - status_counts[1] - status_counts[2]


def hourly_orders(purchase: list[tuple]) -> Iterator[tuple]:
    groups = _group_by(
        _purchases_between(purchase, 0, 2**63),
        lambda row: (row.merchant, row.time // HOUR_MS * HOUR_MS),
    )
    return ((*key, *_order_measures(rows)) for key, rows in groups.items())


def review_alerts(purchase: list[tuple]) -> Iterator[tuple]:
    windows = defaultdict(list)
    for row in _purchases_between(purchase, FIRST_PLAUSIBLE_MS, LAST_CALENDAR_MS):
        for hours_back in range(24):
            windows[row.merchant, (row.time // HOUR_MS - hours_back) * HOUR_MS].append(
                row
            )
    for window, rows in windows.items():
        order_count, _, review_count = _order_measures(rows)
        if order_count >= 10 and 10 * review_count >= 3 * order_count:
            yield *window, order_count, review_count, review_count / order_count


def distinct_purchases(purchase: list[tuple]) -> set[tuple]:
    return {
        row._replace(amount=row.amount and Decimal(row.amount))
        for row in map(Purchase._make, purchase)
    }


def order_lines(purchase: list[tuple], cart_item: list[tuple]) -> Iterator[tuple]:
    orders = _group_by(
        _purchases_with_merchant(purchase), lambda row: (row.order, row.merchant)
    )
    for line in set(cart_item):
        if line[1:] in orders:
            yield *line, min(
                (row.time for row in orders[line[1:]] if row.time is not None),
                default=None,
            )


def new_customers(purchase: list[tuple]) -> Iterator[tuple]:
    seen = set()
    rows = _purchases_between(purchase, FIRST_PLAUSIBLE_MS, LAST_CALENDAR_MS)
    customer_orders = (row for row in rows if row.customer is not None)
    daily_orders = _group_by(
        customer_orders, lambda row: (row.merchant, run_date_of(row.time))
    )
    for merchant_day in sorted(daily_orders):
        customers = {(row.merchant, row.customer) for row in daily_orders[merchant_day]}
        yield *merchant_day, len(customers - seen), len(customers & seen)
        seen |= customers


def merchant_activity(purchase: list[tuple]) -> Iterator[tuple]:
    session_gap_ms = 6 * HOUR_MS
    orders = _purchases_between(purchase, FIRST_PLAUSIBLE_MS, NOW)
    for merchant, rows in _group_by(orders, lambda row: row.merchant).items():
        sessions = []
        for time in sorted(row.time for row in rows):
            if not sessions or time - sessions[-1][-1] > session_gap_ms:
                sessions.append([])
            sessions[-1].append(time)
        for times in sessions:
            yield merchant, times[0], times[-1], len(times), times[
                -1
            ] >= NOW - session_gap_ms


def _purchases_with_merchant(purchase: list[tuple]) -> list[Purchase]:
    return [row for row in map(Purchase._make, purchase) if row.merchant is not None]


def _purchases_between(
    purchase: list[tuple], start_ms: int, end_ms: int
) -> list[Purchase]:
    return [
        row
        for row in _purchases_with_merchant(purchase)
        if row.time is not None and start_ms <= row.time <= end_ms
    ]


def _group_by(
    rows: Iterable[tuple], key: Callable[[tuple], Hashable]
) -> dict[Hashable, list[tuple]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def _order_measures(rows: list[Purchase]) -> tuple[int, float | None, int]:
    amounts = [Decimal(row.amount) for row in rows if row.amount is not None]
    return (
        len(rows),
        float(sum(amounts)) if amounts else None,
        sum(row.decision == "REVIEW" for row in rows),
    )
