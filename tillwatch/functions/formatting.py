"""Formatting for report cells and headings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, floor, format_number, lit, when

# Placeholder shown in the report for a null value or name.
NOT_AVAILABLE = "N/A"

# At or above this value a double has at most ten fractional bits, so its shortest representation may lose cents.
_LOW_PRECISION_THRESHOLD = 2.0**42


def metric_label(metric: str) -> str:
    """'order_line_count' becomes 'Order Line Count'."""
    return " ".join(word.capitalize() for word in metric.split("_"))


def page_heading(merchant_name: Column, merchant_id: Column) -> Column:
    display_name = coalesce(merchant_name, lit(NOT_AVAILABLE))
    return concat(
        display_name, lit(" (Merchant ID: "), merchant_id.cast("string"), lit(")")
    )


def format_value(value: Column, metric: Column) -> Column:
    """Format a metric value, e.g. '1,200', '$1,200.00' or '0.50%'. Negative values omit the unit: '-5.00'.

    Rates are fractions; the percent sign is appended without multiplying by 100.
    """
    digits = when(metric.endswith("count"), format_number(F.abs(value), 0)).otherwise(
        format_two_decimals(F.abs(value))
    )
    prefix = when(value < 0, "-").when(metric.endswith("value"), "$").otherwise("")
    suffix = when((value >= 0) & metric.endswith("rate"), "%").otherwise("")
    return coalesce(concat(prefix, digits, suffix), lit(NOT_AVAILABLE))


def format_change(change: Column, metric: Column) -> Column:
    """Format a change with a sign and no unit, e.g. '+3.00' or '-1,200.00'. Zero uses ``format_value``."""
    signed = concat(
        when(change > 0, "+").otherwise("-"), format_two_decimals(F.abs(change))
    )
    return (
        when(change != 0, signed)
        .when(change == 0, format_value(lit(0.0), metric))
        .otherwise(NOT_AVAILABLE)
    )


def format_two_decimals(magnitude: Column) -> Column:
    """Format a non-negative double with thousands separators, rounding its exact binary value half to even."""
    high = floor(magnitude / _LOW_PRECISION_THRESHOLD)
    low_1024ths = floor(magnitude % _LOW_PRECISION_THRESHOLD * 1024)
    exact = (high.cast("decimal(19,0)") * int(_LOW_PRECISION_THRESHOLD)).cast(
        "decimal(27,0)"
    ) + (low_1024ths.cast("decimal(26,10)") / 1024).cast("decimal(23,10)")
    return when(
        magnitude.between(_LOW_PRECISION_THRESHOLD, 1e26), format_number(exact, 2)
    ).otherwise(format_number(magnitude, 2))
