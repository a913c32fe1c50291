"""Tests for ingesting appended, corrected and partially written files. The files and their errors are synthetic."""

import os
import time
from datetime import datetime
from pathlib import Path

import pytest

from loanloom.operators import onboarding as booking
from loanloom.plans import intake, onboarding
from loanloom.plans.ingestion import HELD_FILES, IngestionOutput
from loanloom.plans.redelivery import (
    AUDIT_TRAIL,
    DISPUTED_LOANS,
    QUARANTINE,
    book_redeliveries,
)
from loanloom.sources import arrivals
from loanloom.sources.arrivals import ArrivalPolicy
from loanloom.sources.folders import RunStore
from loanloom.sources.schemas import ACCOUNTS, LOANS, UPLOADS
from loanloom.streaming.intake import delivery_log, start_delivery_log
from loanloom.streaming.running import await_queries
from tests.books import (
    AS_OF,
    CHART_OF_ACCOUNTS,
    to_csv_text,
    write_landing_file,
    record,
    collect_sorted_rows,
    unreadable,
    write_input_tables,
)


@pytest.fixture
def no_loans(empty_dir) -> str:
    return f"{empty_dir}/{LOANS.name}.parquet"


def poll_landing(
    spark, landing: Path, policy: ArrivalPolicy
) -> tuple[list, list, list]:
    poll_result = arrivals.poll_folder(spark, str(landing), lambda _: None, policy)
    arrived_files, read_files = (
        collect_sorted_rows(df, "file_name")
        for df in (poll_result.arrived, poll_result.changed.lines)
    )
    return (
        [name for (name,) in arrived_files],
        [name for (name,) in read_files],
        collect_sorted_rows(poll_result.held, "file_name", "reason"),
    )


def test_each_delivery_is_audited_and_supersedes_previous_without_duplicate_loans(
    spark, no_loans, landing, out, stop_at
):
    def run_job() -> list:
        return collect_sorted_rows(
            book_redeliveries(spark, str(landing), no_loans, out)
        )

    write_landing_file(landing, "a.csv", 10, record(1), record(2, interest_rate="9"))
    write_landing_file(landing, "b.csv", 11, record(5), record(6, region=""))
    write_landing_file(landing, "c.csv", 12, record(7))
    first_audit_rows = run_job()
    assert first_audit_rows == [
        ("a.csv", 1, 0, 2, 1, "65.00", 1, "10000.00", 0),
        ("b.csv", 1, 0, 2, 0, "95.00", 2, "20000.00", 0),
        ("c.csv", 1, 0, 1, 0, "100.00", 1, "10000.00", 0),
    ]

    # a.csv is corrected and extended, b.csv is emptied, and c.csv changes but keeps its size and mtime.
    write_landing_file(
        landing,
        "a.csv",
        20,
        record(1),
        record(2),
        record(3, term_months="0"),
        record(5),
    )
    write_landing_file(landing, "b.csv", 21)
    write_landing_file(landing, "c.csv", 12, record(7, region="NY"))
    with stop_at(AUDIT_TRAIL):
        run_job()
    second_audit_rows = [
        ("a.csv", 2, 0, 4, 0, "100.00", 1, "10000.00", 0),
        ("b.csv", 2, 0, 0, 0, "100.00", 0, "0.00", 2),
        ("c.csv", 2, 0, 1, 0, "100.00", 0, "0.00", 1),
    ]
    assert run_job() == sorted(first_audit_rows + second_audit_rows)

    os.utime(landing / "c.csv", (30, 30))
    assert run_job() == sorted(
        [
            *first_audit_rows,
            *second_audit_rows,
            ("c.csv", 3, 0, 1, 0, "100.00", 0, "0.00", 1),
        ]
    )
    ingested = IngestionOutput(spark, out)
    run_store = RunStore(spark, out)
    assert spark.read.parquet(run_store.latest().location("accepted")).isEmpty()
    assert collect_sorted_rows(
        ingested.current("accepted"), "file_name", "loan_id", "region"
    ) == [
        *(("a.csv", f"LN{number}", "CA") for number in (1, 2, 3, 5)),
        ("c.csv", "LN7", "NY"),
    ]
    assert (
        ingested.current("rejected").isEmpty()
        and ingested.current("error_log").isEmpty()
    )
    assert collect_sorted_rows(
        ingested.current("quality_metrics"), "total_records"
    ) == [(0,), (1,), (4,)]
    expected_booked = {"LN1": "CA", "LN2": "CA", "LN5": "CA", "LN6": None, "LN7": "CA"}
    assert collect_sorted_rows(
        run_store.latest().read(LOANS), "loan_id", "region"
    ) == list(expected_booked.items())
    assert collect_sorted_rows(
        run_store.read_all(DISPUTED_LOANS), "loan_id", "disputed_in", "reason"
    ) == [
        ("LN5", 2, booking.WITHDRAWN_REASON),
        ("LN6", 2, booking.WITHDRAWN_REASON),
        ("LN7", 2, booking.ALTERED_REASON),
    ]
    expected_quarantined = {
        "LN1": "duplicate",
        "LN3": "bad_value",
        "LN5": "duplicate",
        "LN7": "duplicate",
    }
    assert collect_sorted_rows(
        run_store.read_all(QUARANTINE), "loan_id", "reason"
    ) == list(expected_quarantined.items())


def test_appended_file_updates_report_and_books_only_new_loans(
    spark, tmp_path, landing, out
):
    data_dir = write_input_tables(tmp_path / "data", {ACCOUNTS: CHART_OF_ACCOUNTS})
    for record_count in (3, 10):
        write_landing_file(
            landing, "a.csv", record_count, *map(record, range(record_count))
        )
        totals_df = onboarding.book_deliveries(
            spark, str(landing), data_dir, out, AS_OF
        )
        assert collect_sorted_rows(
            totals_df, "total_records", "duplicate_records", "booked_loans"
        ) == [(record_count, 0, record_count)]
    assert RunStore(spark, f"{out}/books").read_all(onboarding.NEW_LOANS).count() == 10
    assert (
        "| Records | 10 |"
        in Path(out, "reports", "quality-report-a.csv.md").read_text()
    )


def test_stream_revalidates_changed_file_without_reading_previous_runs(
    spark, no_loans, landing, out
):
    write_landing_file(landing, "a.csv", 1, record(1), record(2, interest_rate="9"))
    write_landing_file(landing, "b.csv", 2, record(3))
    await_queries(start_delivery_log(spark, str(landing), no_loans, out))
    write_landing_file(landing, "early.csv", 3, record(1))
    write_landing_file(landing, "a.csv", 4, record(1), record(2), record(3))
    with unreadable(Path(out).glob("run-*/*/part-*")):
        await_queries(start_delivery_log(spark, str(landing), no_loans, out))
    assert collect_sorted_rows(
        delivery_log(spark, out), "file_name", "loan_id", "error_code"
    ) == [
        ("a.csv", "LN3", "DUPLICATE_WITH_HISTORY"),
        ("early.csv", "LN1", "DUPLICATE_WITH_HISTORY"),
    ]
    assert collect_sorted_rows(
        IngestionOutput(spark, out).current("accepted"), "loan_id"
    ) == [("LN1",), ("LN2",), ("LN3",)]


def test_uploads_table_uses_latest_row_per_file_name(
    spark, no_loans, tmp_path, out, small_keys_are_hot
):
    def make_upload(file_name: str, day: int, record_count: int) -> dict:
        content = to_csv_text(*map(record, range(record_count)))
        return {
            "file_name": file_name,
            "received_at": datetime(2025, 1, day),
            "content": content,
        }

    def ingest(dir_name: str, *uploads: dict) -> list:
        source_path = f"{write_input_tables(tmp_path / dir_name, {UPLOADS: uploads})}/{UPLOADS.name}.parquet"
        return collect_sorted_rows(
            intake.ingest_files(spark, source_path, no_loans, out),
            "file_name",
            "total_records",
        )

    assert ingest("first", make_upload("a", 1, 2), make_upload("b", 1, 1)) == [
        ("a", 2),
        ("b", 1),
    ]
    updated_uploads = (
        make_upload("a", 1, 2),
        make_upload("a", 3, 5),
        make_upload("a", 3, 5),
        make_upload("b", 1, 1),
    )
    assert ingest("second", *updated_uploads) == [("a", 5), ("b", 1)]
    assert collect_sorted_rows(
        IngestionOutput(spark, out).manifest(), "file_name", "delivery_no", "run"
    ) == [
        ("a", 1, 1),
        ("a", 2, 2),
        ("b", 1, 1),
    ]


def test_upload_is_deferred_during_quiet_period_then_fully_ingested(
    spark, no_loans, landing, out
):
    def ingest() -> list:
        metrics_df = intake.ingest_files(
            spark,
            str(landing),
            no_loans,
            out,
            arrivals=ArrivalPolicy(quiet_seconds=600),
        )
        return collect_sorted_rows(
            metrics_df, "file_name", "malformed_lines", "total_records"
        )

    (landing / "a.csv").write_text(to_csv_text(record(1), record(2))[:-30])
    assert ingest() == []
    assert collect_sorted_rows(
        RunStore(spark, out).read_all(HELD_FILES), "file_name", "reason"
    ) == [("a.csv", arrivals.TOO_RECENT)]
    write_landing_file(landing, "a.csv", time.time() - 601, record(1), record(2))
    assert ingest() == [("a.csv", 0, 2)]


def test_file_modified_or_deleted_during_read_is_deferred(spark, landing, monkeypatch):
    for name in ("grows", "shrinks", "stays", "vanishes"):
        write_landing_file(landing, name, 1, record(1))
    original_await_quiet = arrivals._await_quiet

    def modify_files_then_wait(*args):
        write_landing_file(landing, "grows", 1, record(1), record(2))
        write_landing_file(landing, "shrinks", 1)
        (landing / "vanishes").unlink()
        return original_await_quiet(*args)

    monkeypatch.setattr("loanloom.sources.landing.BLOCK_BYTES", 100)
    monkeypatch.setattr(arrivals, "_await_quiet", modify_files_then_wait)
    expected_deferred = [
        (name, arrivals.UNSTEADY) for name in ("grows", "shrinks", "vanishes")
    ]
    assert poll_landing(spark, landing, ArrivalPolicy()) == (
        ["stays"],
        ["stays"],
        expected_deferred,
    )


def test_file_with_missing_or_stale_done_marker_is_deferred(spark, landing):
    for name, mtime in {
        "marked": 5,
        "marked.done": 5,
        "resent": 9,
        "resent.done": 5,
        "unmarked": 1,
    }.items():
        write_landing_file(landing, name, mtime, record(1))
    expected_deferred = [(name, arrivals.UNMARKED) for name in ("resent", "unmarked")]
    assert poll_landing(spark, landing, ArrivalPolicy(done_suffix=".done")) == (
        ["marked"],
        ["marked"],
        expected_deferred,
    )


def test_arrival_policy_rejects_unknown_compare_mode():
    with pytest.raises(ValueError, match="compare by"):
        ArrivalPolicy(compare="name")
