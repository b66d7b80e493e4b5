"""Expected schemas of the input tables. Timestamps are timezone-naive and in UTC."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """Raised when an expected column is missing from a stored table or has the wrong type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "chain_events": _build_schema(
        transaction_hash=BinaryType(),
        event_index=IntegerType(),
        block_time=TimestampNTZType(),
        from_address=BinaryType(),
        keys=ArrayType(BinaryType()),
        data=ArrayType(BinaryType()),
        ingested_at=TimestampNTZType(),
    ),
    "chain_transactions": _build_schema(
        transaction_hash=BinaryType(),
        sender_address=BinaryType(),
        block_time=TimestampNTZType(),
        ingested_at=TimestampNTZType(),
    ),
    "event_registry": _build_schema(word=BinaryType(), kind=StringType()),
    "token_prices": _build_schema(
        contract_address=BinaryType(),
        day=DateType(),
        symbol=StringType(),
        price=DoubleType(),
        decimals=IntegerType(),
    ),
    "lending_pools": _build_schema(
        contract_address=BinaryType(), name=StringType(), owner=StringType()
    ),
    "raw_blocks": _build_schema(
        block_number=LongType(),
        block_timestamp=TimestampNTZType(),
        block_hash=BinaryType(),
        gas_used=LongType(),
        gas_limit=LongType(),
        miner=BinaryType(),
    ),
    "contract_calls": _build_schema(
        tx_hash=BinaryType(),
        block_number=LongType(),
        block_time=TimestampNTZType(),
        user_address=BinaryType(),
        contract_address=BinaryType(),
        value_wei=DecimalType(38, 0),
        gas_used=LongType(),
        gas_price=LongType(),
    ),
    "token_transfers": _build_schema(
        evt_tx_hash=BinaryType(),
        evt_index=IntegerType(),
        evt_block_time=TimestampNTZType(),
        contract_address=BinaryType(),
        from_address=BinaryType(),
        to_address=BinaryType(),
        raw_amount=DecimalType(38, 0),
    ),
    "protocol_contracts": _build_schema(
        contract_address=BinaryType(), protocol=StringType()
    ),
    "upload_lines": _build_schema(
        line_id=LongType(), file_name=StringType(), line_text=StringType()
    ),
    "query_files": _build_schema(file_name=StringType(), file_text=StringType()),
}


def validate_schema(table_name: str, actual_schema: StructType) -> None:
    """Raise `SchemaError` listing every expected column that is missing or has the wrong type."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in SCHEMAS[table_name]:
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name)
        if actual is None:
            errors.append(f"column {field.name} ({expected}) is missing")
        # Accept timestamp for timestamp_ntz: a UTC instant reads back as the same timezone-naive UTC value.
        elif actual != expected and (actual, expected) != (
            "timestamp",
            "timestamp_ntz",
        ):
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
