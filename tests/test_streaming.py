"""Test streaming jobs with late data, duplicates, restarts and replayed batches."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tablelens.filesystem import list_child_names
from tablelens.plans.staging import scratch_path
from tablelens.queries import streams
from tablelens.queries.defaults import PERIOD_ORIGIN
from tablelens.sources.csv_files import csv_stream
from tablelens.sources.file_streams import parquet_stream
from tablelens.sources.incremental import AppendOnlyTable, UpsertTable
from tablelens.sources.listing import stream_folder_listings, note_new_entries
from tablelens.sources.tables import SCHEMAS, load_table
from tablelens.streaming.backfill import split_into_batches
from tablelens.streaming.files import FileArrivals, ReadinessOnArrival
from tablelens.streaming.orders import OrderIngest, OutlierAlerts, ShopOrderValue
from tablelens.streaming.runs import RunRecorder, ScriptRelease
from tests.awkward_tables import HEADER, day, report, make_script_row
from tests.support import (
    Stop,
    make_arrow_table,
    assert_rows_equal,
    column,
    make_df,
    stop,
)


class StreamingInputDir:
    """A source directory for writing test input files and running a streaming job over them."""

    def __init__(self, base_dir, table, as_csv=False):
        self.folder = base_dir / "inbox"
        self.schema = SCHEMAS[table]
        self.as_csv = as_csv
        self.folder.mkdir()

    def deliver(self, rows):
        path = self.folder / uuid.uuid4().hex
        if self.as_csv:
            path.with_suffix(".csv").write_text("\n".join([HEADER, *rows]))
        else:
            pq.write_table(make_arrow_table(self.schema, rows), path)

    def feed(self, job):
        read_stream = csv_stream if self.as_csv else parquet_stream
        job.start(
            read_stream(job.spark, str(self.folder), self.schema)
        ).awaitTermination()
        return job.read()


@pytest.fixture
def state(tmp_path):
    return str(tmp_path / "state")


@pytest.fixture
def feed_with_stops(monkeypatch):
    """Return a helper that runs a batch three times: fail before a write, fail after, succeed."""

    def run_with_failures(source, job, target_cls, method_name):
        original_write = getattr(target_cls, method_name)

        def write_then_fail(*args):
            original_write(*args)
            raise Stop

        for failing_write in (stop, write_then_fail):
            with monkeypatch.context() as patch:
                patch.setattr(target_cls, method_name, failing_write)
                with pytest.raises(StreamingQueryException, match="Stop"):
                    source.feed(job)
        return source.feed(job)

    return run_with_failures


def test_split_into_batches_preserves_rows_and_groups_by_file(spark):
    lines = make_df(
        spark, "order_csv_lines", [(name, n, "") for name in "ab" for n in range(3)]
    )
    batches = [
        column(batch, "file_name")
        for batch in split_into_batches(lines, ["file_name"], 2)
    ]
    assert sorted(batches) == [["a"] * 3, ["b"] * 3]


def test_file_arrivals_reports_each_file_once_with_a_listing_timestamp(
    spark, awkward_dir
):
    listings = load_table(spark, awkward_dir, "folder_listings").select(
        "file_name", "listed_at"
    )
    arrivals = streams.file_arrivals(spark, awkward_dir)
    assert column(arrivals, "file_name") == sorted(set(column(listings, "file_name")))
    assert set(arrivals.collect()) <= set(listings.collect())


def test_folder_watch_detects_old_files_and_ignores_rewrites(spark, tmp_path, state):
    folder = tmp_path / "landing"
    job = FileArrivals(spark, state)
    folder.mkdir()
    for names in (["a.csv", "b c+%20.csv"], ["a.csv", "moved.csv", "_READY", ".empty"]):
        for name in names:
            (folder / name).write_text("x" * name.endswith("csv"))
            if name == "moved.csv":
                os.utime(folder / name, (10**9, 10**9))
        job.start(
            stream_folder_listings(spark, str(folder), f"{state}/listings")
        ).awaitTermination()
    reported_files = column(job.read(), "file_name")
    assert reported_files == [".empty", "_READY", "a.csv", "b c+%20.csv", "moved.csv"]


def test_folder_watch_detects_marker_file_created_after_start(spark, tmp_path, state):
    (folder := tmp_path / "landing").mkdir()
    job = FileArrivals(spark, state)
    listing_args = (spark, str(folder), f"{state}/listings")
    poll_attempts = iter(range(120))

    def poll_for_marker():
        next(poll_attempts)
        (folder / "_READY").touch()
        note_new_entries(*listing_args)
        if not job.read().isEmpty():
            raise Stop

    with pytest.raises(Stop):
        job.follow(stream_folder_listings(*listing_args), "1 second", poll_for_marker)
    assert column(job.read(), "file_name") == ["_READY"]


def test_ingest_prunes_unrelated_date_partitions(spark, tmp_path, state):
    source = StreamingInputDir(tmp_path, "shop_orders", as_csv=True)
    job = OrderIngest(spark, state)
    day1_line = "1,1,1,1,2024-01-01 10:00:00"
    day2_line = "2,1,1,1,2024-01-02 10:00:00"
    source.deliver([day1_line, day2_line, "3,1,1,1,"])
    source.feed(job)
    original_bytes = {
        file: file.read_bytes() for file in Path(state).glob("orders/*/*.parquet")
    }
    unrelated_files = [
        file for file in original_bytes if "2024-01-02" not in file.parent.name
    ]
    for file in unrelated_files:
        file.write_text("made unreadable for the test")
    source.deliver([day2_line, day2_line.replace("2,", "4,")])
    source.feed(job)
    for file in unrelated_files:
        file.write_bytes(original_bytes[file])
    assert len(unrelated_files) == 2 and column(job.read(), "order_id") == [1, 2, 3, 4]


def test_ingest_cleans_up_staging_tables(spark, tmp_path, state):
    scratch_dir = os.path.dirname(scratch_path(spark, "probe"))
    initial_entries = set(list_child_names(spark, scratch_dir))
    source = StreamingInputDir(tmp_path, "shop_orders", as_csv=True)
    for _ in range(2):
        source.deliver(["1,1,1,1,"])
        assert source.feed(OrderIngest(spark, state)).count() == 1
    assert set(list_child_names(spark, scratch_dir)) == initial_entries


def test_ingest_loads_file_with_old_modification_time(spark, tmp_path, state):
    source = StreamingInputDir(tmp_path, "shop_orders", as_csv=True)
    job = OrderIngest(spark, state)
    source.deliver(["1,1,1,1,"])
    source.feed(job)
    backdated_file = source.folder / "moved.csv"
    backdated_file.write_text(f"{HEADER}\n2,1,1,1,")
    os.utime(backdated_file, (10**9, 10**9))
    assert column(source.feed(job), "order_id") == [1, 2]


def test_ingest_deduplicates_orders_and_rejected_lines(
    spark, tmp_path, state, feed_with_stops
):
    source = StreamingInputDir(tmp_path, "shop_orders", as_csv=True)
    job = OrderIngest(spark, state)
    source.deliver(
        ["1,1,,5,", "1,1,NA,5.0,", "2,1,1,5,2024-01-01 00:00:00", "bad", "bad"]
    )
    source.feed(job)
    source.deliver(['"1",1,,5,NULL', "1,1,,6,", "2,1,1,5,2024-01-01 00:00:00", "bad"])
    orders = feed_with_stops(source, job, AppendOnlyTable, "append_new")
    assert_rows_equal(
        orders.select("order_id", "order_amount"), [(1, 5.0), (1, 6.0), (2, 5.0)]
    )
    assert column(job.quarantine.read(), "n_lines") == [1, 2]


def test_order_value_counts_a_replayed_batch_once(
    spark, tmp_path, state, feed_with_stops
):
    source = StreamingInputDir(tmp_path, "shop_orders")
    job = ShopOrderValue(spark, state, {"user_id": [607]}, PERIOD_ORIGIN)
    source.deliver([(1, 1, 607, 90.0, day(1)), (2, 2, 607, 4.0, day(400))])
    feed_with_stops(source, job, UpsertTable, "upsert")
    source.deliver([(3, 1, None, 30.0, day(0)), (4, 1, 1, None, day(0))])
    assert_rows_equal(
        source.feed(job).drop("period_start"), [(1, 3, 40.0, 30.0), (2, 1, 4.0, None)]
    )


def test_alerts_reuse_initial_iqr_fences_after_restart(spark, tmp_path, state):
    source = StreamingInputDir(tmp_path, "shop_orders", as_csv=True)
    baseline = make_df(
        spark, "shop_orders", [(n, 1, 1, float(n), None) for n in range(1, 6)]
    )
    source.deliver(["10,1,1,7,", "11,1,1,8,", "11,1,1,8,", "12,2,1,99,", "13,1,1,NA,"])
    source.feed(OutlierAlerts(baseline, state))
    source.deliver(["14,1,1,-2,"])
    assert column(source.feed(OutlierAlerts(baseline.limit(0), state)), "order_id") == [
        11,
        11,
        14,
    ]


def test_readiness_decrements_missing_count_once_per_file(
    spark, tmp_path, state, feed_with_stops
):
    catalog = [
        make_script_row(1, files="a,b,a"),
        make_script_row(2, "9", "a,b,c"),
        make_script_row(3),
    ]
    metadata = make_df(spark, "sql_metadata", catalog)
    history = make_df(spark, "execution_history")
    source = StreamingInputDir(tmp_path, "folder_listings")
    job = ReadinessOnArrival(metadata, history, state)
    source.deliver([("a", day(1), 1, None)])
    assert column(source.feed(job), "n_missing") == [0, 1, 2]
    source.deliver(
        [(name, day(offset), 1, None) for name in "abC" for offset in (2, 3)]
    )
    assert_rows_equal(
        feed_with_stops(source, job, UpsertTable, "upsert"),
        [
            (1, 0, True, True, True),
            (2, 1, False, False, False),
            (3, 0, True, True, True),
        ],
    )
    assert column(job.ledger.read(), "file_name") == ["C", "a", "b"]


def test_late_report_is_logged_without_overwriting_state(
    spark, tmp_path, state, feed_with_stops
):
    metadata = make_df(
        spark,
        "sql_metadata",
        [make_script_row(1, ran_at=day(50)), make_script_row(2, duration=3)],
    )
    source = StreamingInputDir(tmp_path, "run_reports")
    job = RunRecorder(metadata, state)
    first_batch = [(7, 1, day(5), report(execution_duration=9)), (8, 1, day(6), None)]
    source.deliver(first_batch)
    source.feed(job)
    source.deliver(
        [*first_batch, (6, 1, day(5), report("RUNNING")), (9, 99, day(7), report())]
    )
    catalog = feed_with_stops(source, job, UpsertTable, "upsert")
    assert_rows_equal(
        catalog.drop("script_name", "script_path", "dependencies", "sql_dependencies"),
        [(1, "SUCCESS", day(5), 9, 7, 2, 1), (2, "PENDING", None, 3, None, 0, 0)],
    )
    assert column(job.log.read(), "run_id") == [6, 7, 9]
    assert column(job.quarantine.read(), "run_id") == [8]


def test_script_is_released_once_and_late_success_only_updates_timestamp(
    spark, tmp_path, state, feed_with_stops
):
    metadata = make_df(
        spark,
        "sql_metadata",
        [make_script_row(3, "1,2"), make_script_row(4, "1", "absent.csv")],
    )
    history = make_df(spark, "execution_history")
    files = make_df(spark, "folder_listings")
    source = StreamingInputDir(tmp_path, "run_reports")
    job = ScriptRelease(metadata, history, files, state)
    source.deliver([(1, 1, day(9), report()), (2, 2, day(1), report(result="FAILED"))])
    assert source.feed(job).isEmpty()
    source.deliver([(3, 2, day(4), report())])
    assert_rows_equal(
        feed_with_stops(source, job, UpsertTable, "upsert"), [(3, day(9))]
    )
    source.deliver([(4, 1, day(2), report())])
    assert_rows_equal(source.feed(job), [(3, day(4))])
