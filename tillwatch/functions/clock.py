"""Epoch-millisecond arithmetic. All calculations use UTC, regardless of the session time zone."""

import os
from datetime import date, timedelta
from time import time_ns

from pyspark.sql import Column
from pyspark.sql.functions import col, date_from_unix_date, expr, when

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

_EPOCH = date(1970, 1, 1)


def midnight_ms(day: date) -> int:
    """Return the start of a UTC date in epoch milliseconds."""
    return (day - _EPOCH).days * DAY_MS


def run_date_of(timestamp_ms: int) -> date:
    """Return the UTC date of an epoch-millisecond timestamp."""
    return _EPOCH + timedelta(days=timestamp_ms // DAY_MS)


# Valid timestamp range. Earlier values are zeros or were recorded in seconds; later ones exceed the maximum date.
FIRST_PLAUSIBLE_MS = midnight_ms(date(2000, 1, 1))
LAST_CALENDAR_MS = midnight_ms(date.max) + DAY_MS - 1

# Environment variable that overrides the current time (epoch milliseconds), e.g. when replaying an old snapshot.
AS_OF_VARIABLE = "TILLWATCH_AS_OF_MS"


def resolve_run_time(as_of_ms: int | None = None) -> int:
    """Return ``as_of_ms``, falling back to the environment override, then the current time. Call once per run."""
    if as_of_ms is not None:
        return as_of_ms
    return int(os.environ.get(AS_OF_VARIABLE) or time_ns() // 1_000_000)


def last_full_day(as_of_ms: int) -> int:
    """Return the last complete UTC day at ``as_of_ms``, in days since the epoch."""
    return as_of_ms // DAY_MS - 1


def period_index(time_col: str, period_ms: int) -> Column:
    """Bucket non-negative timestamps into periods of ``period_ms``, numbered from the epoch."""
    return expr(f"`{time_col}` div {period_ms}")


def epoch_day(time_col: str) -> Column:
    """Return days since the epoch, or null for timestamps outside the years 1970 to 9999."""
    return when(
        col(time_col).between(0, LAST_CALENDAR_MS), period_index(time_col, DAY_MS)
    ).cast("int")


def utc_date(time_col: str) -> Column:
    """Return the UTC date, or null for timestamps outside the years 1970 to 9999."""
    return date_from_unix_date(epoch_day(time_col))


def in_full_days(time_col: str, as_of_ms: int) -> Column:
    """Check whether a timestamp is plausible and falls in a UTC day that is complete at ``as_of_ms``."""
    return col(time_col).between(
        FIRST_PLAUSIBLE_MS, (last_full_day(as_of_ms) + 1) * DAY_MS - 1
    )
