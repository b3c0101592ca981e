"""Source status codes and measures shared by most plans.

Monetary amounts are summed as exact decimals and cast to double only in final results, so totals do not
depend on the order in which partitions finish.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when
from pyspark.sql.types import DecimalType

# purchase.decision for an order sent to manual review; must match exactly.
REVIEW = "REVIEW"
# return_request.review_status; any other value, including null, means undecided.
APPROVED = 1
DECLINED = 2
# return_change.change_type for a delete; any other type is an upsert of the request.
DELETE = "D"


def has_merchant() -> Column:
    return col("merchant_id").isNotNull()


def isin_null_safe(column: Column, values: Sequence[object]) -> Column:
    """Like ``isin``, but None in ``values`` matches null."""
    matches = column.isin([value for value in values if value is not None])
    return matches | column.isNull() if None in values else matches


def is_review() -> Column:
    """Return whether a purchase was sent to review; never null."""
    return col("decision").eqNullSafe(REVIEW)


def return_outcome() -> Column:
    """Map ``review_status`` to 'approved', 'declined' or 'undecided'."""
    status = col("review_status")
    return (
        when(status == APPROVED, "approved")
        .when(status == DECLINED, "declined")
        .otherwise("undecided")
    )


def order_measures() -> list[Column]:
    """Return the purchase aggregates ``order_count``, ``order_value`` and ``review_count``."""
    return [
        count("*").alias("order_count"),
        F.sum("amount").alias("order_value"),
        count_if(is_review()).alias("review_count"),
    ]


def order_measure_inputs() -> dict[str, Column]:
    """Return a purchase row's contribution to each of the ``order_measures``, to be summed with other rows."""
    return {
        "order_count": lit(1),
        "order_value": col("amount"),
        "review_count": is_review().cast("int"),
    }


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its name. The sum is null if there are no non-null values."""
    return [expr(f"sum({name}) AS {name}") for name in names]


def sum_columns_or_zero(*names: str) -> list[Column]:
    """Sum each column, keeping its name. The sum is 0 if there are no non-null values."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in names]


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Divide as doubles, treating a null ``numerator`` as 0. Return null if ``denominator`` is 0 or null."""
    # Adding zero normalizes the -0.0 produced by a negative denominator to 0.0.
    return expr(
        f"try_divide(double(coalesce({numerator}, 0)), double({denominator})) + 0D"
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: expr(f"double({name})") for name in decimal_columns})
