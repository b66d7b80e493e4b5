"""Parse and clean lists uploaded manually by analysts for use in joins. Each parser takes the lines of one file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.csv_text import is_full_match
from ledgerloom.functions.words import WORD_BYTES
from ledgerloom.operators.keys import get_latest_per_key
from ledgerloom.sources.uploads import parse_csv


def get_file_lines(upload_lines: DataFrame, file_name: str) -> DataFrame:
    return upload_lines.filter(F.col("file_name") == file_name)


def parse_benchmark_rates(lines: DataFrame) -> DataFrame:
    """Parse `date,percentage` lines into (date, rate as a fraction), keeping the last line for each date."""
    rates = lines.filter(
        is_full_match(F.col("line_text"), r"\d{4}-\d\d-\d\d,[-+]?(\d+\.?\d*|\.\d+)")
    ).selectExpr(
        "line_id",
        "try_cast(substring_index(line_text, ',', 1) AS DATE) AS date",
        "try_cast(substring_index(line_text, ',', -1) AS DOUBLE) / 100 AS rate",
    )
    return get_latest_per_key(
        rates.filter("date IS NOT NULL"), ["date"], ["line_id"]
    ).drop("line_id")


def parse_address_tags(lines: DataFrame) -> DataFrame:
    """Parse distinct (address, tag) pairs from CSV records that start with a lending account and its tag."""
    return (
        parse_csv(lines)
        .records.selectExpr(
            "trim(get(fields, 0)) AS address", "lower(trim(get(fields, 1))) AS tag"
        )
        .filter(
            is_full_match(F.col("address"), f"(?i)0x[0-9a-f]{{1,{2 * WORD_BYTES}}}")
            & (F.col("tag") != "")
        )
        .selectExpr(
            f"unhex(lpad(substring(address, 3), {2 * WORD_BYTES}, '0')) AS address",
            "tag",
        )
        .distinct()
    )


def parse_watched_addresses(lines: DataFrame) -> DataFrame:
    """Parse distinct base-chain addresses from lines that contain only an address."""
    address_lines = lines.filter(is_full_match(F.col("line_text"), "0x[0-9a-fA-F]{40}"))
    return address_lines.selectExpr(
        "unhex(substring(line_text, 3)) AS address"
    ).distinct()
