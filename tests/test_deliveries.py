"""Test CSV ingestion from the landing directory to logs, reports and booked loans, using synthetic files and errors."""

import csv
from datetime import datetime
from decimal import Decimal
from pathlib import Path

from loanloom.plans import intake, onboarding
from loanloom.policy import IntakePolicy
from loanloom.queries.streams import stream_delivery_log
from loanloom.sources import landing as landing_files
from loanloom.sources.folders import RunStore
from loanloom.sources.schemas import ACCOUNTS, LEDGER, LOANS, UPLOADS
from loanloom.streaming.intake import delivery_log, start_delivery_log
from loanloom.streaming.running import await_queries
from tests.books import (
    AS_OF,
    CHART_OF_ACCOUNTS,
    to_csv_text,
    write_landing_file,
    delete_last_commits,
    loan,
    record,
    collect_sorted_rows,
    write_input_tables,
)


def test_ingestion_scores_files_of_any_name_with_custom_policy(
    spark, empty_dir, landing, out
):
    names = [".d", "B.CSV", "_c.csv", "a.csv", "no suffix", "sub/é.csv"]
    (landing / "sub").mkdir()
    for name in names:
        write_landing_file(
            landing, name, 1, record(1), record(2, interest_rate="0.3", region="")
        )
    strict_policy = IntakePolicy(
        Decimal("0.25"), rejection_weight=50, warning_weight=20
    )
    metrics = intake.ingest_files(
        spark, str(landing), f"{empty_dir}/{LOANS.name}.parquet", out, strict_policy
    )
    assert collect_sorted_rows(
        metrics, "file_name", "rejected_records", "overall_quality_score"
    ) == [(n, 1, "65.00") for n in names]


def test_file_listing_is_parallelized_within_a_sender_directory(spark, landing):
    daily_files = [
        f"sender/2026/{month:02}/{day:02}/loans.csv"
        for month in (1, 2)
        for day in range(1, 21)
    ]
    names = ["top.csv", "sender/_note", "sender/.hidden/é 100%.csv", *daily_files]
    for size, name in enumerate(names):
        (landing / name).parent.mkdir(parents=True, exist_ok=True)
        (landing / name).write_bytes(b"x" * size)
    (landing / "idle" / "empty").mkdir(parents=True)

    listing = (
        landing_files.list_files(spark, str(landing))
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted((row.size, row.file_name) for row in listing) == list(
        enumerate(names)
    )
    assert len({row.task for row in listing if row.file_name in daily_files}) > 4


def test_deliveries_are_validated_logged_reported_and_booked(
    spark, tmp_path, landing, out, stop_at
):
    overrides = [
        {"loan_id": ""},
        {"customer_id": "N/A"},
        {"disbursement_id": loan(3)["disbursement_id"]},
        {},
        {"disbursement_id": loan(500)["disbursement_id"]},
        {"disbursement_amount": "-5"},
        {"disbursement_amount": "0"},
        {"interest_rate": "0.5"},
        {"disbursement_id": "BAD"},
        {"accounting_date": ""},
        {"region": ""},
    ]
    write_landing_file(
        landing,
        "march.csv",
        5,
        *(
            record(n, **(overrides[n] if n < len(overrides) else {}))
            for n in range(100)
        ),
    )
    data_dir = write_input_tables(
        tmp_path / "data", {LOANS: [loan(500)], ACCOUNTS: CHART_OF_ACCOUNTS}
    )
    with stop_at(LEDGER.name):
        onboarding.book_deliveries(spark, str(landing), data_dir, out, AS_OF)

    # This file arrives later but sorts first by name, and duplicates a loan ID and a disbursement ID.
    april_records = (
        record(50, disbursement_id=loan(150)["disbursement_id"]),
        record(51, loan_id="LN151"),
        record(152),
    )
    write_landing_file(
        landing, "april.csv", 9, *april_records, record(153, term_months="0")
    )
    top_issues = [
        "DUPLICATE_IN_BATCH:disbursement_id:2",
        "MISSING_OPTIONAL_FIELD:region:1",
    ]
    top_issues.insert(0, "INVALID_AMOUNT:disbursement_amount:2")
    expected = [
        (
            "april.csv",
            0,
            4,
            0,
            "100.00",
            "none",
            [],
            1,
            2,
            1,
            "10000.00",
            6,
            "600.00",
            14,
        ),
        (
            "march.csv",
            0,
            100,
            10,
            "92.90",
            "high",
            top_issues,
            0,
            0,
            90,
            "900000.00",
            540,
            "54000.00",
            1260,
        ),
    ]
    assert (
        collect_sorted_rows(
            onboarding.book_deliveries(spark, str(landing), data_dir, out, AS_OF)
        )
        == expected
    )

    write_landing_file(landing, "may.csv", 20, record(60, loan_id="LN160"))
    expected_may = (
        "may.csv",
        0,
        1,
        0,
        "100.00",
        "none",
        [],
        0,
        1,
        0,
        "0.00",
        0,
        "0.00",
        0,
    )
    assert collect_sorted_rows(
        onboarding.book_deliveries(spark, str(landing), data_dir, out, AS_OF)
    ) == [*expected, expected_may]
    run_store = RunStore(spark, f"{out}/books")
    assert (
        run_store.latest().read(LOANS).count(),
        run_store.read_all(LEDGER.name).count(),
    ) == (92, 91 * 14)

    part_files = sorted(Path(out, "intake").glob("run-*/error_log.csv/part-*"))
    log = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    assert [(int(row["log_position"]), int(row["row_index"])) for row in log] == list(
        enumerate([0, 1, 5, 6, 7, 8, 9, 10, 2, 3, 4], 1)
    )
    report = Path(out, "reports", "quality-report-march.csv.md").read_text()
    assert "| Accepted | 90 (90.00%) |" in report and "92.90 of 100" in report


def test_stream_logs_duplicates_of_accepted_ids_and_is_idempotent_on_replay(
    spark, empty_dir, landing, out
):
    def run_stream() -> list:
        await_queries(
            start_delivery_log(
                spark, str(landing), f"{empty_dir}/{LOANS.name}.parquet", out
            )
        )
        return collect_sorted_rows(
            delivery_log(spark, out),
            "file_name",
            "log_position",
            "row_index",
            "error_code",
        )

    assert run_stream() == []
    write_landing_file(landing, "z.csv", 1, record(1), record(2, interest_rate="9"))
    write_landing_file(landing, "_a", 2, record(1), record(2), record(3, region=""))
    initial_log = [
        ("_a", 1, 2, "MISSING_OPTIONAL_FIELD"),
        ("_a", 2, 0, "DUPLICATE_WITH_HISTORY"),
        ("z.csv", 1, 1, "INVALID_INTEREST_RATE"),
    ]
    assert run_stream() == initial_log
    delete_last_commits(out)
    write_landing_file(landing, "zz.csv", 3, record(2), record(4))
    assert run_stream() == [*initial_log, ("zz.csv", 1, 0, "DUPLICATE_WITH_HISTORY")]
    assert collect_sorted_rows(
        RunStore(spark, out).read_all("accepted"), "loan_id"
    ) == [(f"LN{n}",) for n in (1, 2, 3, 4)]


def test_uploads_with_equal_timestamps_are_ordered_by_name(
    spark, tmp_path, small_keys_are_hot
):
    uploads = [
        {
            "file_name": name,
            "received_at": datetime(2025, 1, 1),
            "content": to_csv_text(record(1)),
        }
        for name in "bBca"
    ]
    log = stream_delivery_log(spark, write_input_tables(tmp_path, {UPLOADS: uploads}))
    assert collect_sorted_rows(log, "file_name", "error_code") == [
        (name, "DUPLICATE_WITH_HISTORY") for name in "abc"
    ]
