"""The four reporting windows, and aggregates that produce one column per window.

========  ==========================================================
now       from 24 hours ago onward, including future timestamps
7d        from 7 days ago onward, including future timestamps
wow       from 8 days ago to 7 days ago, both bounds inclusive
global    all rows, including null timestamps
========  ==========================================================

The windows overlap, so each row's window membership is encoded as a bitmask. Only the mask needs to be
shuffled, not the timestamp, and ``bit_or`` merges the masks of an id that occurs in several rows, which
gives four exact distinct counts from a single deduplication.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Self
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import DAY_MS, resolve_run_time

WINDOW_BITS = {"7d": 1, "wow": 2, "now": 4, "global": 8}
WINDOW_NAMES = tuple(WINDOW_BITS)


@dataclass(frozen=True)
class Windows:
    """Reporting window bounds for one run, in epoch milliseconds."""

    day_ago: int
    week_ago: int
    eight_days_ago: int

    @classmethod
    def at(cls, as_of_ms: int | None) -> Self:
        """Compute bounds using fixed 24-hour days. ``as_of_ms`` defaults to the current time."""
        as_of_ms = resolve_run_time(as_of_ms)
        return cls(as_of_ms - DAY_MS, as_of_ms - 7 * DAY_MS, as_of_ms - 8 * DAY_MS)

    @classmethod
    def in_zone(cls, as_of_ms: int, zone: str) -> Self:
        """Compute the 7- and 8-day bounds using calendar days in ``zone``; the 24-hour bound uses elapsed time."""
        week_ago, eight_days_ago = (
            _same_clock_time(as_of_ms, ZoneInfo(zone), days) for days in (7, 8)
        )
        return cls(as_of_ms - DAY_MS, week_ago, eight_days_ago)

    def of(self, time_col: str) -> Column:
        """Return the bitmask of the windows that contain the timestamp in ``time_col``."""
        conditions = {
            "7d": f">= {self.week_ago}",
            "wow": f"BETWEEN {self.eight_days_ago} AND {self.week_ago}",
            "now": f">= {self.day_ago}",
        }
        mask_sql = " | ".join(
            f"IF(`{time_col}` {cond}, {WINDOW_BITS[name]}, 0)"
            for name, cond in conditions.items()
        )
        return F.expr(f"{WINDOW_BITS['global']} | {mask_sql}")


def _same_clock_time(instant_ms: int, zone: ZoneInfo, days_earlier: int) -> int:
    seconds, millis = divmod(instant_ms, 1000)
    local_time = datetime.fromtimestamp(seconds, zone) - timedelta(days=days_earlier)
    # A local time in a DST gap or overlap maps to two instants; the later one is standard time.
    return (
        max(int(local_time.replace(fold=fold).timestamp()) for fold in (0, 1)) * 1000
        + millis
    )


def window_columns(*metrics: str) -> list[str]:
    """Return the four per-window column names of each metric, in the order of the wide metrics row."""
    return [f"{metric}_{window}" for metric in metrics for window in WINDOW_NAMES]


def in_window(window: str, mask_col: str = "windows") -> str:
    """Return a SQL predicate that checks whether the bit for ``window`` is set in ``mask_col``."""
    return f"({mask_col} & {WINDOW_BITS[window]}) != 0"


def aggregate_per_window(
    metric: str, agg_sql: str, mask_col: str = "windows", empty: int | None = None
) -> list[Column]:
    """Return one column per window, applying ``agg_sql`` to its rows. If given, ``empty`` replaces null results."""
    columns = []
    for window in WINDOW_NAMES:
        expr = f"{agg_sql} FILTER (WHERE {in_window(window, mask_col)})"
        if empty is not None:
            expr = f"coalesce({expr}, {empty})"
        columns.append(F.expr(f"{expr} AS {metric}_{window}"))
    return columns


def unpivot_windows(
    wide_df: DataFrame, id_columns: list[str], metrics: list[str]
) -> DataFrame:
    """Unpivot each wide row into one row per window, with ``window_name`` and one column per metric."""
    structs = (
        f"struct('{window}' AS window_name, {', '.join(f'{name}_{window} AS {name}' for name in metrics)})"
        for window in WINDOW_NAMES
    )
    return wide_df.selectExpr(*id_columns, f"inline(array({', '.join(structs)}))")
