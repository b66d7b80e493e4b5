"""Input table readers that enforce the declared schemas."""

import datetime as dt
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.times import timestamp_ntz_literal
from ledgerloom.ledger.protocol import ProtocolSpec
from ledgerloom.sources.files import Folder
from ledgerloom.sources.schemas import SCHEMAS, validate_schema


def read_with_schema(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet with the declared schema of `table`, raising on missing columns instead of reading them as nulls.

    A table partitioned by block date (e.g. `date=2024-07-01`) keeps its `date` partition column.
    """
    raw_df = spark.read.parquet(path)
    validate_schema(table, raw_df.schema)
    entries = Folder(spark, path).names() if ("date", "date") in raw_df.dtypes else []
    is_partitioned = any(entry.startswith("date=") for entry in entries)
    return (
        spark.read.schema(SCHEMAS[table])
        .parquet(path)
        .selectExpr(*SCHEMAS[table].names, *["date"] * is_partitioned)
    )


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate `df` against the schema of `table` and select its declared columns, matched case-insensitively."""
    normalized_df = df.toDF(*(name.lower() for name in df.columns))
    validate_schema(table, normalized_df.schema)
    return normalized_df.select(*SCHEMAS[table].names)


class Inputs:
    """Reader for a directory of input tables, each a Parquet file or directory named `<table>.parquet`.

    `overrides` maps table names to replacement DataFrames, such as the landed log or an analyst's saved price list.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        overrides: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self._data_dir = str(data_dir).rstrip("/")
        self._opened = dict(overrides or {})

    def path(self, table: str) -> str:
        return f"{self._data_dir}/{table}.parquet"

    def holds(self, table: str) -> bool:
        return Folder(self.spark, self.path(table)).holds("")

    def read(self, table: str, date_filter: Column | None = None) -> DataFrame:
        """Read a declared table, validating its schema on first access.

        `date_filter` is a predicate on `date` used for partition pruning. Callers must still apply their own
        filter, because tables that are not partitioned by date are returned in full.
        """
        if table not in self._opened:
            self._opened[table] = read_with_schema(self.spark, self.path(table), table)
        df = self._opened[table]
        if "date" not in df.columns:
            return df
        return (df if date_filter is None else df.filter(date_filter)).drop("date")

    def as_stored(self, table: str) -> DataFrame:
        """Read any table in the directory with its stored schema, without validation."""
        return self.spark.read.parquet(self.path(table))

    @cached_property
    def spec(self) -> ProtocolSpec:
        return ProtocolSpec.from_registry(self.read("event_registry"))

    @property
    def log(self) -> DataFrame:
        return self.read("chain_events")

    @property
    def transactions(self) -> DataFrame:
        return self.read("chain_transactions")

    @property
    def prices(self) -> DataFrame:
        return self.read("token_prices")

    @property
    def pools(self) -> DataFrame:
        return self.read("lending_pools")

    @property
    def blocks(self) -> DataFrame:
        return self.read("raw_blocks")

    @property
    def calls(self) -> DataFrame:
        return self.read("contract_calls")

    @property
    def transfers(self) -> DataFrame:
        return self.read("token_transfers")

    @property
    def contracts(self) -> DataFrame:
        return self.read("protocol_contracts")

    @property
    def upload_lines(self) -> DataFrame:
        return self.read("upload_lines")


def filter_ingested_before(df: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Return the rows ingested before `cutoff`."""
    return df.filter(F.col("ingested_at") < timestamp_ntz_literal(cutoff))
