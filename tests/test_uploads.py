"""Tests for CSV upload ingestion. The file contents are synthetic, and some are intentionally malformed."""

import csv
import io

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.functions.csv_text import parse_csv_fields
from ledgerloom.plans import ingest
from ledgerloom.plans.statements import load_statement
from ledgerloom.sources import uploads
from ledgerloom.sources.files import Folder
from tests.support.compare import assert_same_rows, query
from tests.support.tables import frame


@pytest.fixture
def load(spark, tmp_path, warehouse):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()

    def load_files(files: dict[str, str]) -> list:
        for name, text in files.items():
            (upload_dir / name).write_bytes(text.encode())
        return sorted(
            uploads.ingest_csv_tables(spark, str(upload_dir), warehouse).collect()
        )

    return load_files


@given(
    st.lists(
        st.lists(st.text(' ,"\\aé池\t\u2028', max_size=5), min_size=2, max_size=4),
        min_size=40,
    )
)
def test_parse_csv_fields_round_trips_csv_writer_output(spark, records):
    records = [*records, ['"long", ' * 3000, ""]]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    lines_df = frame(
        spark, "number int, line string", enumerate(buffer.getvalue().split("\n")[:-1])
    )
    actual = [
        fields
        for (fields,) in lines_df.orderBy("number")
        .select(parse_csv_fields(F.col("line")))
        .collect()
    ]
    assert actual == [[field or None for field in record] for record in records]


def test_selects_one_csv_file_per_normalized_table_name(load):
    file_names = [
        "My Rates.v2.csv",
        "my rates.csv",
        "MY_RATES.csv",
        "a[1]-é.csv",
        "OLD.CSV",
        "notes.txt",
    ]
    report = load({**dict.fromkeys(file_names, "x\n1\n"), "blank.csv": "\n\n"})
    assert {row.table_name: row.file_name for row in report} == {
        "a[1]-é": "a[1]-é.csv",
        "my_rates": "my rates.csv",
    }


def test_empty_directory_is_noop_and_missing_directory_raises(
    spark, load, warehouse, tmp_path
):
    assert load({}) == []
    with pytest.raises(FileNotFoundError):
        uploads.ingest_csv_tables(spark, str(tmp_path / "absent"), warehouse)


def test_quarantines_malformed_lines_and_preserves_duplicates(spark, load, warehouse):
    malformed_lines = ["1", "1,2,3", '"open,2', 'in"side,2', '"closed"early,2']
    report = load(
        {
            "t.csv": "\r\n".join(
                ["", "a,b", " x ,", "", "a,b", " x ,", '"",""""', *malformed_lines]
            )
        }
    )
    assert [
        (row.non_null_count, row.row_count, row.rejected_lines) for row in report
    ] == [(3, 4, 5), (2, 4, 5)]
    assert_same_rows(
        spark.table("dataset_t"),
        [(" x ", None), (" x ", None), ("a", "b"), (None, '"')],
    )
    assert_same_rows(
        warehouse.read_saved_result("rejected_t"),
        [("t.csv", line) for line in malformed_lines],
    )


def test_inferred_type_fits_all_column_values(load):
    columns = [
        ("boolean", "true", "FALSE"),
        ("bigint", "-7", str(2**63 - 1)),
        ("decimal(38,0)", "1", str(2**63)),
        ("double", "1", "4.37e+01"),
        ("decimal(38,18)", "0.5", "1234567890.123456789"),
        ("date", "2024-02-29", ""),
        ("timestamp_ntz", "2024-09-08", "2024-09-08 00:30:00"),
        ("string", "2023-02-29", ""),
        ("string", "007", "8"),
        ("string", "1", "9" * 39),
        ("string", "1", " 2"),
        ("string", "", ""),
    ]
    expected_types, *records = zip(*columns)
    header = [f"c{index}" for index in range(len(columns))]
    assert [
        row.column_type
        for row in load({"t.csv": "\n".join(map(",".join, [header, *records]))})
    ] == list(expected_types)


def test_report_preserves_original_column_names(spark, load):
    report = load({"t.csv": 'a.b,A.B,,"x, `y`"\n1,2,3,4\n'})
    assert [row.column_name for row in report] == ["a.b", "A.B", "", "x, `y`"]
    assert spark.table("dataset_t").first().asDict() == {
        "a.b": 1,
        "A.B_2": 2,
        "_3": 3,
        "x, `y`": 4,
    }


def test_reload_overwrites_table(spark, load):
    load({"t.csv": "a\n1\n2\n"})
    assert [(row.column_name, row.row_count) for row in load({"t.csv": "b\n"})] == [
        ("b", 0)
    ]
    assert spark.table("dataset_t").isEmpty()


def test_multipart_export_preserves_line_order(spark):
    lines_df = spark.range(20_000).selectExpr(
        "-id AS line_id", "'_a:b/c%41.csv' AS file_name", "string(-id) AS line_text"
    )
    folder = Folder(spark, uploads.export_upload_files(lines_df))
    (entry,) = uploads.select_csv_entries(folder.names())
    actual_df = uploads.read_lines(spark, f"{folder.path}/{entry}")
    assert uploads.get_upload_file_name(entry) == "_a:b/c%41.csv"
    assert len(actual_df.inputFiles()) > 1
    assert [int(row.line_text) for row in sorted(actual_df.collect())] == list(
        range(-19_999, 1)
    )


def test_report_counts_match_source_lines(spark, data_dir):
    files = query(
        data_dir,
        "SELECT file_name, list(line_text ORDER BY line_id) FROM upload_lines GROUP BY 1",
    )
    valid_records_by_file = dict(
        query(
            data_dir,
            f"SELECT file_name, list(fields) FROM ({load_statement('csv_records')}) GROUP BY 1",
        )
    )
    expected = {}
    for file_name, lines in sorted(files):
        if file_name.endswith(".csv"):
            (header, *data_lines), records = filter(
                None, lines
            ), valid_records_by_file.get(file_name, [])
            table_name = file_name.split(".")[0].lower().replace(" ", "_")
            file_stats = (file_name, len(records), len(data_lines) - len(records))
            expected[table_name] = [
                (
                    table_name,
                    index + 1,
                    column,
                    sum(record[index] is not None for record in records),
                    *file_stats,
                )
                for index, column in enumerate(header.split(","))
            ]
    report_df = ingest.csv_upload_tables(spark, data_dir).drop("column_type")
    assert_same_rows(report_df, [row for rows in expected.values() for row in rows])


def test_loads_underscore_prefixed_file_that_spark_treats_as_hidden(spark, load):
    assert [
        (row.table_name, row.row_count) for row in load({"_rates.csv": "rate\n1\n2\n"})
    ] == [("_rates", 2)]
    assert spark.table("dataset__rates").count() == 2
