"""Source table schemas. Timestamps are epoch milliseconds."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_LONG = LongType()
_INT = IntegerType()
_TEXT = StringType()
_MONEY = DecimalType(12, 2)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SCHEMAS = {
    "purchase": _build_schema(
        order_id=_LONG,
        merchant_id=_LONG,
        customer_id=_LONG,
        timestamp=_LONG,
        amount=_MONEY,
        decision=_TEXT,
    ),
    "cart_item": _build_schema(id=_LONG, purchase_order=_LONG, merchant_id=_LONG),
    "return_request": _build_schema(
        return_id=_LONG,
        merchant_id=_LONG,
        initiated_at=_LONG,
        updated_at=_LONG,
        review_status=_INT,
    ),
    "return_details": _build_schema(return_id=_LONG, amount=_MONEY, quantity=_INT),
    "return_change": _build_schema(
        change_id=_LONG,
        change_type=_TEXT,
        return_id=_LONG,
        merchant_id=_LONG,
        initiated_at=_LONG,
        updated_at=_LONG,
        review_status=_INT,
    ),
    "merchant": _build_schema(id=_LONG, name=_TEXT),
    "report_target": _build_schema(list_position=_LONG, merchant_id=_LONG),
    "merchant_list_file": _build_schema(file_id=_LONG, content=_TEXT),
}

FACT_TABLES = ("purchase", "cart_item", "return_request", "return_details")


class SchemaMismatchError(ValueError):
    """Raised when an expected input column is missing or has the wrong type."""


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise if any expected column of ``table`` is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in SCHEMAS[table]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
