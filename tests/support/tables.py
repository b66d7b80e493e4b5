"""Helpers for building small input datasets. All addresses, hashes and amounts are synthetic."""

import datetime as dt
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.functions.words import word_literal as word
from ledgerloom.ledger.protocol import ProtocolSpec
from ledgerloom.sources.schemas import SCHEMAS

EMITTER = word(0xE1)
SECOND_EMITTER = word(0xE2)
STRANGER = word(0xE9)
POSITION, LIQUIDATION, ACCUMULATOR, LEVER_UP, LEVER_DOWN = (
    word(0xA0 + i) for i in range(5)
)
SPEC = ProtocolSpec(
    (EMITTER, SECOND_EMITTER),
    (POSITION,),
    (LIQUIDATION,),
    (ACCUMULATOR,),
    (LEVER_UP,),
    (LEVER_DOWN,),
)
REGISTRY = [
    (entry, kind)
    for kind, words in vars(SPEC).items()
    if kind != "start_date"
    for entry in words
]


def make_timestamp(text: str) -> dt.datetime:
    """Return a timestamp in 2024, e.g. make_timestamp("07-01 12:00")."""
    return dt.datetime.fromisoformat(f"2024-{text}")


def make_address(number: int) -> bytes:
    """Encode an integer as a 20-byte base-chain address."""
    return number.to_bytes(20, "big")


def make_payload(
    deposit=0,
    sign=0,
    shares=0,
    borrow=0,
    debt_sign=0,
    nominal=0,
    bad_debt=0,
    bad_sign=0,
) -> list[bytes]:
    return [
        word(n)
        for n in (
            deposit,
            0,
            sign,
            shares,
            0,
            0,
            borrow,
            0,
            debt_sign,
            nominal,
            0,
            0,
            bad_debt,
            bad_sign,
        )
    ]


def make_accumulator_payload(raw_value: int) -> list[bytes]:
    return [word(0)] * 14 + [word(raw_value)]


def make_event(
    tx_id: int,
    event_index: int,
    block_time: dt.datetime,
    keys,
    payload,
    emitter=EMITTER,
    ingested=None,
) -> tuple:
    """Build an event log row."""
    return (
        word(tx_id),
        event_index,
        block_time,
        emitter,
        keys,
        payload,
        ingested or block_time,
    )


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows. `schema` is a DDL string or the name of an input table."""
    spark_schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(spark_schema, rows), spark_schema)


def write_table(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[table_name], rows), path)


def write_inputs(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except the registry, which defaults to REGISTRY."""
    for table_name in SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet",
            table_name,
            {"event_registry": REGISTRY, **tables}.get(table_name, ()),
        )
    return str(folder)
