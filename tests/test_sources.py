"""Tests for CSV ingestion, directory listings and fault-tolerant table writes."""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql.functions import col, expr, lit, raise_error, when
from pyspark.sql.types import StructType

from tablelens.operators.csv_quality import csv_load_audit
from tablelens.sources import catalog, csv_files
from tablelens.sources.csv_lines import UnreadableFilesError
from tablelens.sources.file_streams import parquet_stream
from tablelens.sources.incremental import AppendOnlyTable, UpsertTable, partition_by_day
from tablelens.sources.landing import land_csv_files, write_text_files
from tablelens.sources.listing import list_folder
from tablelens.sources.tables import SCHEMAS, SchemaMismatchError, validate_schema
from tablelens.sources.versions import VersionedFolder, fingerprint_tables
from tablelens.streaming.orders import OrderIngest
from tests.awkward_tables import HEADER, day, make_script_row
from tests.support import (
    Stop,
    make_arrow_table,
    assert_rows_equal,
    column,
    make_df,
    stop,
)

ORDER = SCHEMAS["shop_orders"]


def test_csv_scan_preserves_file_names_and_rejected_line_text(spark, tmp_path):
    # The malformed lines are synthetic test data.
    invalid_lines = [
        HEADER,
        '1,2,3,"1,204.50",',
        "1,2,3,1e3,",
        "1,2,3,4,2024-02-30 00:00:00",
        '#"\\ ä',
    ]
    file_name = "a+b 50%20 [ü].CSV"
    lines = [HEADER, '"1",NA,+3,4.5,2024-03-10 02:30:00', "", *invalid_lines]
    (tmp_path / file_name).write_bytes("\r\n".join(lines).encode())
    (tmp_path / "notes.txt").write_text("a\nb\n")
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive" / "old.csv").write_text(f"{HEADER}\n9,9,9,9,\n")
    parsed_df = csv_files.csv_scan(spark, str(tmp_path), ORDER)
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30)
    assert_rows_equal(
        csv_files.select_valid_rows(parsed_df),
        [(file_name, 1, None, 3, 4.5, dst_gap_timestamp)],
    )
    assert_rows_equal(
        csv_files.rejected_lines(parsed_df),
        [(file_name, line) for line in invalid_lines],
    )


def test_batch_and_streaming_reads_reconcile_with_load_audit(spark, tmp_path):
    files = {
        "blank lines.csv": [HEADER, " ", "1,,,,", "\t", "", " \t ", "broken", HEADER],
        "empty first.csv": ["", "2,,,,", "3,,,,"],
        "no header.csv": ["4,,,,", "5,,,,"],
        "part-1~d.csv": [HEADER, *(f"{n},,,," for n in range(100, 160)), " "],
    }
    (input_dir := tmp_path / "inbox").mkdir()
    for name, file_lines in files.items():
        (input_dir / name).write_text("\n".join(file_lines) + "\n")
    lines = [
        (name, *line)
        for name, file_lines in files.items()
        for line in enumerate(file_lines, start=1)
    ]
    audit_rows = csv_load_audit(
        make_df(spark, "order_csv_lines", lines), ORDER, "order_amount"
    ).collect()

    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "120")
    small_split_session.conf.set("spark.sql.files.openCostInBytes", "0")
    count_exprs = expr("count_if(is_valid)"), expr("count_if(NOT is_valid)")
    assert_rows_equal(
        csv_files.csv_scan(small_split_session, str(input_dir), ORDER)
        .groupBy("file_name")
        .agg(*count_exprs),
        [(row.file_name, row.n_valid, row.n_rejected) for row in audit_rows],
    )
    job = OrderIngest(spark, str(tmp_path / "state"))
    job.start(csv_files.csv_stream(spark, str(input_dir), ORDER)).awaitTermination()
    assert column(job.read(), "order_id") == [1, 2, 3, 5, *range(100, 160)]
    assert_rows_equal(
        job.quarantine.read().groupBy("file_name").sum("n_lines"),
        [(row.file_name, row.n_rejected) for row in audit_rows if row.n_rejected],
    )


@pytest.mark.parametrize("read", [csv_files.csv_scan, csv_files.csv_stream])
def test_read_error_lists_hidden_csv_files(spark, tmp_path, read):
    for name in ("a.csv", "_b.csv", ".c.CSV", "_SUCCESS", ".a.csv.tmp"):
        (tmp_path / name).write_text(f"{HEADER}\n1,,,,\n")
    with pytest.raises(UnreadableFilesError, match=r": \.c\.CSV, _b\.csv$"):
        read(spark, str(tmp_path), ORDER)


def test_csv_scan_with_schema_rejects_reordered_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "order_id,user_id,shop_id,order_amount,created_at\n1,2,3,,\n"
    )
    with pytest.raises(PySparkException, match="another order in a.csv"):
        csv_files.csv_scan(spark, str(tmp_path), ORDER).collect()


def test_csv_scan_infers_schema_from_headers_and_all_values(either, tmp_path):
    files = {
        "a.csv": "id,unit.price,at,note,none\n1,2,2024-03-10 02:30:00,7,NA\n\n1,2\n",
        "b.csv": '\ufeffnote,"id",unit.price,file_name\r\n"x,y",-2,1.5E3,own\r\nNULL,,N/A,\r\n',
        "c.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    parsed_df = csv_files.csv_scan(either, str(tmp_path))
    assert dict(csv_files.select_valid_rows(parsed_df).dtypes) == {
        **{"id": "bigint", "unit.price": "double", "at": "timestamp_ntz"},
        **dict.fromkeys(["file_name", "note", "none", "file_name_"], "string"),
    }
    assert_rows_equal(
        csv_files.select_valid_rows(parsed_df),
        [
            ("a.csv", 1, 2.0, datetime(2024, 3, 10, 2, 30), "7", None, None),
            ("b.csv", -2, 1500.0, None, "x,y", None, "own"),
            ("b.csv", *[None] * 6),
        ],
    )
    assert_rows_equal(csv_files.rejected_lines(parsed_df), [("a.csv", "1,2")])
    (tmp_path / "d.csv").write_text("id,id\n")
    with pytest.raises(ValueError, match="d.csv names 'id' twice"):
        csv_files.csv_scan(either, str(tmp_path))


def test_parse_lines_rejects_invalid_or_lossy_casts(spark):
    invalid_lines = [
        "2147483648,,,",
        ",1.005,,",
        ",1000,,",
        ",1.,,",
        ",,2024-02-30,",
        ",,2024-02,",
        ",,,yes",
    ]
    lines_df = make_df(
        spark, "line_text string", zip(["-7,12.500,2024-02-29,TRUE", *invalid_lines])
    )
    schema = StructType.fromDDL(
        "n int, `unit.price` decimal(5,2), day date, paid boolean"
    )
    parsed_df = csv_files.parse_lines(lines_df, schema)
    assert_rows_equal(
        csv_files.select_valid_rows(parsed_df),
        [(-7, Decimal("12.50"), date(2024, 2, 29), True)],
    )


def test_parse_lines_handles_quoted_strings_and_custom_null_values(spark):
    lines_df = make_df(
        spark, "line_text string", zip(['"a, ""b""",1', "NA,?", '"a,1"', "a,NA"])
    )
    parsed_df = csv_files.parse_lines(
        lines_df, StructType.fromDDL("name string, n bigint"), ["?"]
    )
    assert_rows_equal(
        csv_files.select_valid_rows(parsed_df), [('a, "b"', 1), ("NA", None)]
    )


def test_landing_splits_large_files_and_round_trips_file_names(spark, tmp_path):
    names = ["plain.csv", "_a.csv", ".b.csv", "c:%3A.csv", "d[*].csv", "part-1~e.csv"]
    names += [
        " f#g=1.csv",
        "h;i,'j\"\t.csv",
        "日本\u3000%.Csv",
        "k?{l}\\.csv",
        "m" * 251 + ".csv",
    ]
    lines = [(name, n, f"{n},,,,") for name in names for n in range(1, 26)]
    land_csv_files(
        make_df(spark, "order_csv_lines", lines), str(tmp_path), ORDER.names, 10
    )
    assert len(set(os.listdir(tmp_path)) - {"_LANDED"}) == 3 * len(names[:-1]) + 1
    assert (tmp_path / "plain.csv").read_text().splitlines()[:3] == [
        HEADER,
        "2,,,,",
        "3,,,,",
    ]
    loaded_df = csv_files.csv_scan(spark, str(tmp_path), ORDER).select(
        "file_name", "order_id"
    )
    assert_rows_equal(loaded_df, [(name, n) for name, n, _ in lines if n > 1])


def test_landing_rejects_path_traversal(spark, tmp_path):
    lines_df = make_df(spark, "order_csv_lines", [("../escaped.csv", 1, "x")])
    with pytest.raises(PySparkException, match="Not a plain file name"):
        write_text_files(lines_df, str(tmp_path / "landing"))
    assert os.listdir(tmp_path) == ["landing"]


def test_landing_is_idempotent_and_never_overwrites_files(spark, tmp_path):
    for _ in range(2):
        write_text_files(
            make_df(spark, "order_csv_lines", [("a.csv", 1, "x")]), str(tmp_path)
        )
    with pytest.raises(PySparkException, match="FileExistsError"):
        write_text_files(
            make_df(spark, "order_csv_lines", [("a.csv", 1, "other")]), str(tmp_path)
        )
    assert [(file.name, file.read_text()) for file in tmp_path.iterdir()] == [
        ("a.csv", "x\n")
    ]


def test_csv_stream_rejects_glob_characters_in_file_names(spark, tmp_path):
    for name in ("a.csv", "b[1].csv"):
        (tmp_path / name).write_text(f"{HEADER}\n1,1,1,1,\n")
    writer = csv_files.csv_stream(spark, str(tmp_path), ORDER).writeStream.format(
        "noop"
    )
    with pytest.raises(StreamingQueryException, match="name may hold none of"):
        writer.trigger(availableNow=True).start().awaitTermination()


def test_parquet_stream_rejects_glob_characters_in_file_names(spark, tmp_path):
    for name in ("a.parquet", "b[1].parquet"):
        pq.write_table(make_arrow_table(ORDER, [(1, 1, 1, 1.0, None)]), tmp_path / name)
    writer = parquet_stream(spark, str(tmp_path), ORDER).writeStream.format("noop")
    with pytest.raises(StreamingQueryException, match="name may hold none of"):
        writer.trigger(availableNow=True).start().awaitTermination()


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_position(spark):
    def compute_fingerprint(*records):
        return fingerprint_tables(make_df(spark, "a int, b int", records))

    assert compute_fingerprint((1, None), (2, 3)) == compute_fingerprint(
        (2, 3), (1, None)
    )
    assert (
        len(
            {
                compute_fingerprint(),
                compute_fingerprint((1, None)),
                compute_fingerprint((None, 1)),
                compute_fingerprint((1, None), (1, None)),
            }
        )
        == 4
    )


def test_listing_includes_hidden_files_empty_files_and_subdirectories(spark, tmp_path):
    input_dir = tmp_path / "in box%20"
    (input_dir / "sub").mkdir(parents=True)
    contents = {
        "b c.csv": "ab",
        "p+q%.csv": "ä",
        "_SUCCESS": "",
        ".hid": "x",
        "sub/n.csv": "x",
    }
    for name, text in contents.items():
        (input_dir / name).write_bytes(text.encode())
    listing_df = validate_schema(list_folder(spark, str(input_dir)), "folder_listings")
    assert_rows_equal(
        listing_df.select("file_name", "size_bytes"),
        [("b c.csv", 2), ("p+q%.csv", 2), ("_SUCCESS", 0), (".hid", 1), ("sub", None)],
    )


def test_validate_schema_reports_all_mismatches(spark):
    with pytest.raises(
        SchemaMismatchError, match="bigint but is string; country .* is absent"
    ):
        validate_schema(make_df(spark, "customer_id string"), "customers")


def test_uncommitted_version_is_never_read(spark, tmp_path):
    output = VersionedFolder(spark, str(tmp_path))
    output.publish(numbers=spark.range(1))
    with pytest.raises(Stop):
        output.publish(numbers=spark.range(2), more=stop)
    assert output.read("numbers").count() == 1
    output.publish(numbers=spark.range(3))
    assert output.read("numbers").count() == 3


def write_uncommitted_task_output(output_dir, arrow_table):
    """Simulate the output of a write killed between task commit and job commit."""
    task_dir = output_dir / "_temporary" / "0" / "task_202501010000_0001_m_000000"
    task_dir.mkdir(parents=True)
    pq.write_table(arrow_table, task_dir / "part-00000-left-behind.parquet")


def test_append_skips_existing_keys_and_ignores_uncommitted_output(spark, tmp_path):
    schema = "id bigint, at timestamp_ntz"
    table = AppendOnlyTable(
        spark, str(tmp_path / "log"), schema, ["id", "at"], partition_by_day("at")
    )
    initial_rows = [(1, day(1)), (None, None), (2, day(5))]
    new_rows = [(1, day(2)), (3, None)]
    assert table.read().isEmpty()
    table.append_new(make_df(spark, schema, initial_rows))
    write_uncommitted_task_output(
        tmp_path / "log", make_arrow_table(table.schema, new_rows)
    )
    for batch in (initial_rows[:2] + new_rows, [(None, None)], []):
        table.append_new(make_df(spark, schema, batch))
    assert_rows_equal(table.read(), initial_rows + new_rows)


def test_catalog_append_ignores_uncommitted_output(spark, tmp_path):
    catalog.create_table(spark.range(1), "appended_numbers", str(tmp_path / "numbers"))
    write_uncommitted_task_output(tmp_path / "numbers", spark.range(1, 2).toArrow())
    catalog.append_rows(spark.range(1, 2), "appended_numbers")
    assert column(catalog.scan_table(spark, "appended_numbers"), "id") == [0, 1]


def test_upserts_are_idempotent_and_survive_compaction(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id int, text string", ["id"], fold_every=3
    )
    expected = {}
    for batch_id in range(5):
        changes = {batch_id: "new", 0: f"batch {batch_id}", 1: None}
        assert table.upsert(
            batch_id, lambda: make_df(spark, "id int, text string", changes.items())
        )
        assert not table.upsert(batch_id, stop)
        expected |= changes
        assert_rows_equal(table.read(), expected.items())


def test_key_lookup_reads_single_file_of_large_table(crowded, tmp_path):
    table = UpsertTable(crowded, str(tmp_path), "id bigint, twice bigint", ["id"])
    table.initialize(lambda: crowded.range(200).selectExpr("id", "2 * id AS twice"))
    matched_df = table.read(only=make_df(crowded, "id int", [(7,)]))
    assert_rows_equal(matched_df, [(7, 14)])
    assert len(matched_df.inputFiles()) == 1 and len(table.read().inputFiles()) == 11


def test_failed_overwrite_leaves_table_unchanged(spark, store_scripts):
    table_name = store_scripts([make_script_row(1), make_script_row(2)]).metadata
    failing_expr = when(col("script_id") == 2, raise_error(lit("disk full"))).otherwise(
        "x"
    )
    with pytest.raises(Exception, match="disk full"):
        catalog.replace_rows(
            spark.table(table_name).withColumn("script_name", failing_expr), table_name
        )
    assert column(catalog.scan_table(spark, table_name), "script_name") == [
        "step_1",
        "step_2",
    ]
    for _ in range(2):
        doubled_df = spark.table(table_name).withColumn(
            "script_id", expr("script_id * 2")
        )
        catalog.replace_rows(doubled_df, table_name)
    assert column(catalog.scan_table(spark, table_name), "script_id") == [4, 8]
