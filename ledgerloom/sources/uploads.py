"""Ingest a directory of uploaded CSV files as typed tables.

An upload is either a single file or a `file_name=<name>` directory of part files ordered by name,
which lets multiple tasks write one large file in parallel.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.functions.csv_text import TYPE_PATTERNS, parse_csv_fields, holds
from ledgerloom.operators.frames import empty_frame, union_all
from ledgerloom.operators.materialize import materialize_with_metrics
from ledgerloom.operators.profile import profile_columns
from ledgerloom.session import run_concurrently
from ledgerloom.sources.files import Folder, make_scratch_path, literal_path
from ledgerloom.sources.warehouse import Warehouse

PARTS_PREFIX = "file_name="
TABLE_PREFIX = "dataset_"
REJECTS_PREFIX = "rejected_"
CONCURRENT_FILES = 8
REPORT_SCHEMA = """table_name string, column_position int, column_name string, column_type string,
    non_null_count bigint, file_name string, row_count bigint, rejected_lines bigint"""


@dataclass(frozen=True)
class ParsedCsv:
    """A CSV file's original header, valid records (`fields` column) and rejected lines (`line_text` column)."""

    header: list[str]
    records: DataFrame
    rejected: DataFrame


def table_name(file_name: str) -> str:
    """'My Rates.v2.csv' is loaded as my_rates."""
    stem, _, _ = file_name.partition(".")
    return stem.lower().replace(" ", "_")


def get_upload_file_name(entry: str) -> str:
    """Return the original file name for an entry in an upload directory."""
    return (
        unquote(entry.removeprefix(PARTS_PREFIX))
        if entry.startswith(PARTS_PREFIX)
        else entry
    )


def select_csv_entries(entries: Iterable[str]) -> list[str]:
    """Return one CSV entry per table name, keeping the file name that sorts last on a collision."""
    sorted_entries = sorted((get_upload_file_name(entry), entry) for entry in entries)
    return list(
        {
            table_name(name): entry
            for name, entry in sorted_entries
            if name.endswith(".csv")
        }.values()
    )


def export_upload_files(lines_df: DataFrame) -> str:
    """Write (line_id, file_name, line_text) rows to a new upload directory and return its path."""
    path = make_scratch_path(lines_df.sparkSession, "uploads")
    sorted_df = lines_df.repartitionByRange(
        "file_name", "line_id"
    ).sortWithinPartitions("file_name", "line_id")
    sorted_df.drop("line_id").write.partitionBy("file_name").text(path)
    return path


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an upload's lines, with a `line_id` that sorts them in their original order."""
    line_id = F.struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    text_df = spark.read.text(literal_path(path), lineSep="\n")
    return text_df.select(
        line_id.alias("line_id"),
        F.regexp_replace("value", r"\r\z", "").alias("line_text"),
    )


def parse_csv(lines_df: DataFrame) -> ParsedCsv:
    """Parse one file's lines. The first non-empty line is the header, and records must match its field count."""
    fields_df = lines_df.filter("line_text != ''").withColumn(
        "fields", parse_csv_fields(F.col("line_text"))
    )
    # A record may repeat the header's text, so identify the header by row ID. Checkpointing keeps the IDs stable.
    numbered_df = fields_df.withColumn("serial", F.monotonically_increasing_id())
    first_line_expr = F.min(F.struct("line_id", "serial", "line_text", "fields"))
    parsed_df, metrics = materialize_with_metrics(numbered_df, first=first_line_expr)
    header_row = metrics["first"]
    if header_row is None:
        return ParsedCsv([], parsed_df.select("fields"), parsed_df.select("line_text"))
    header = [
        name or "" for name in header_row.fields or header_row.line_text.split(",")
    ]
    body_df = parsed_df.filter(F.col("serial") != header_row.serial)
    is_valid = F.array_size("fields").eqNullSafe(len(header))
    return ParsedCsv(
        header,
        body_df.filter(is_valid).select("fields"),
        body_df.filter(~is_valid).select("line_text"),
    )


def infer_types(csv: ParsedCsv) -> list[str]:
    """Infer the narrowest type that fits all values in each column."""
    values_df = csv.records.select(
        F.posexplode("fields").alias("position", "text")
    ).filter("text IS NOT NULL")
    narrowest_type = F.coalesce(
        *(
            F.when(F.bool_and(holds(data_type, F.col("text"))), data_type)
            for data_type in TYPE_PATTERNS
        )
    )
    inferred_types = dict(values_df.groupBy("position").agg(narrowest_type).collect())
    return [
        inferred_types.get(position) or "string" for position in range(len(csv.header))
    ]


def deduplicate_column_names(header: list[str]) -> list[str]:
    """Make column names unique, ignoring case, by appending the position to empty or duplicate names."""
    names: list[str] = []
    for position, name in enumerate(header, start=1):
        while not name or name.lower() in map(str.lower, names):
            name = f"{name}_{position}"
        names.append(name)
    return names


def ingest_csv_tables(
    spark: SparkSession, source_dir: str, warehouse: Warehouse
) -> DataFrame:
    """Load each CSV file in a directory into `dataset_<name>`, and its malformed lines into `rejected_<name>`.

    Returns a report with one row per column, with counts computed from the stored tables.
    """
    folder = Folder(spark, source_dir)
    if not folder.holds(""):
        raise FileNotFoundError(f"there is no upload folder at {source_dir}")
    entries = select_csv_entries(folder.names())
    reports = run_concurrently(
        spark,
        lambda entry: _ingest_csv_file(folder, entry, warehouse),
        entries,
        CONCURRENT_FILES,
    )
    empty_report_df = empty_frame(spark, StructType.fromDDL(REPORT_SCHEMA))
    return union_all(
        [empty_report_df, *(report for report in reports if report is not None)]
    )


def load_upload(lines_df: DataFrame, name: str, warehouse: Warehouse) -> None:
    """Load only `dataset_<name>` from the uploaded lines. Do nothing if no file maps to that name."""
    file_names = [
        file_name
        for (file_name,) in lines_df.select("file_name").distinct().toLocalIterator()
    ]
    if matching_files := [
        file_name for file_name in file_names if table_name(file_name) == name
    ]:
        ingest_csv_tables(
            lines_df.sparkSession,
            export_upload_files(
                lines_df.filter(F.col("file_name").isin(matching_files))
            ),
            warehouse,
        )


def _ingest_csv_file(
    folder: Folder, entry: str, warehouse: Warehouse
) -> DataFrame | None:
    path = f"{folder.path}/{entry}"
    if entry.startswith(("_", ".")):
        # Spark's readers skip these names as hidden files, so read from a copy.
        folder.copy_out(entry, path := make_scratch_path(folder.spark, "upload"))
    csv = parse_csv(read_lines(folder.spark, path))
    if not csv.header:
        return None
    file_name = get_upload_file_name(entry)
    name = table_name(file_name)
    typed_df = csv.records.select(
        *(
            F.col("fields")[position].cast(data_type)
            for position, data_type in enumerate(infer_types(csv))
        )
    )
    stored_df = warehouse.save(
        TABLE_PREFIX + name, typed_df.toDF(*deduplicate_column_names(csv.header))
    )
    rejected_df = csv.rejected.select(F.lit(file_name).alias("file_name"), "line_text")
    rejected_count = warehouse.materialize_result(REJECTS_PREFIX + name, rejected_df)
    return profile_columns(stored_df).select(
        F.lit(name).alias("table_name"),
        "column_position",
        F.element_at(F.lit(csv.header), F.col("column_position")).alias("column_name"),
        "column_type",
        F.col("non_null_rows").alias("non_null_count"),
        F.lit(file_name).alias("file_name"),
        F.col("total_rows").alias("row_count"),
        F.lit(rejected_count).cast("bigint").alias("rejected_lines"),
    )
