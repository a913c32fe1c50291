"""Tests for the outputs and rerun behavior of the intake and monitoring jobs. The invalid inputs are synthetic."""

import csv
from datetime import date
from pathlib import Path

from loanloom.plans import intake, monitoring, onboarding
from loanloom.sources.folders import RunStore
from loanloom.sources.schemas import (
    ACCOUNTS,
    ERROR_LOG,
    INCOMING,
    LEDGER,
    LOANS,
    SCHEDULE,
    UPLOADS,
)
from tests.books import (
    AS_OF,
    CHART_OF_ACCOUNTS,
    make_edge_case_tables,
    to_csv_text,
    loan,
    record,
    collect_sorted_rows,
    write_input_tables,
)


def get_gate_input_paths(data_dir: str) -> list[str]:
    return [f"{data_dir}/{table.name}.parquet" for table in (INCOMING, LOANS)]


def validate(
    spark, input_dir: Path, records, output_dir: str
) -> intake.ValidationOutputs:
    return intake.validate_incoming(
        spark,
        *get_gate_input_paths(write_input_tables(input_dir, {INCOMING: records})),
        output_dir,
    )


def test_rerun_overwrites_only_its_own_batch_in_all_outputs(spark, tmp_path, out):
    other_batch_record = record(3, batch_date="2025-03-01", interest_rate="9")
    validate(
        spark,
        tmp_path / "first",
        [record(1), record(2, loan_id=None), other_batch_record],
        out,
    )
    accepted_df, rejected_df, error_log_df = validate(
        spark, tmp_path / "corrected", [record(1), record(2)], out
    )
    assert collect_sorted_rows(accepted_df, "row_index") == [(1,), (2,)]
    assert (
        collect_sorted_rows(rejected_df, "row_index")
        == collect_sorted_rows(error_log_df, "row_index")
        == [(3,)]
    )


def test_valid_batch_keeps_log_columns_scores_100_and_reports_no_issues(
    spark, tmp_path, out
):
    validate(spark, tmp_path / "data", [record(1)], out)
    assert set(spark.read.parquet(f"{out}/error_log.parquet").columns) == set(
        ERROR_LOG.columns
    )
    assert collect_sorted_rows(
        monitoring.monitor_quality(spark, out, out), "overall_quality_score"
    ) == [("100.00",)]
    findings_df = monitoring.write_monthly_reports(spark, out, out, AS_OF)
    assert collect_sorted_rows(findings_df) == [
        ("2025-02-01", "100.00", "0.0000", "none", [], False, False, False, False)
    ]
    assert (
        "No issues were found." in Path(out, "quality-report-2025-02-01.md").read_text()
    )


def test_empty_input_preserves_output_columns(spark, tmp_path, out):
    validate(spark, tmp_path / "nothing", [], out)
    assert set(spark.read.parquet(f"{out}/error_log.parquet").columns) == set(
        ERROR_LOG.columns
    )
    assert collect_sorted_rows(
        validate(spark, tmp_path / "data", [record(1)], out).accepted, "batch_date"
    ) == [("2025-02-01",)]


def test_exported_log_has_only_header_after_batch_is_corrected(spark, tmp_path, out):
    for dir_name, incoming_record in (
        ("faulty", record(1, loan_id=None)),
        ("corrected", record(1)),
    ):
        intake.export_error_log(
            spark,
            *get_gate_input_paths(
                write_input_tables(tmp_path / dir_name, {INCOMING: [incoming_record]})
            ),
            out,
        )
    (part_file,) = Path(out).rglob("part-*.csv")
    assert part_file.read_text().splitlines() == [",".join(ERROR_LOG.columns[1:])]


def test_report_shows_metrics_issues_and_findings(spark, tmp_path, out):
    validate(
        spark,
        tmp_path / "data",
        [record(1), record(1, row_index=2), record(3, region=None), record(4)],
        out,
    )
    monitoring.monitor_quality(spark, out, out)
    assert monitoring.monitor_quality(spark, out, out).count() == 1
    monitoring.write_monthly_reports(spark, out, out, AS_OF)
    report = Path(out, "quality-report-2025-02-01.md").read_text()
    assert "Reported on 2026-05-04." in report
    assert "| Rejected | 2 (50.00%) |" in report
    assert "| 1 | strong | disbursement_id | DUPLICATE_IN_BATCH | 2 |" in report
    assert "Rejections are high." in report and "Required fields" not in report


def test_exported_log_is_sorted_across_part_files(spark, awkward_dir, out):
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    error_log_df = intake.export_error_log(
        no_coalesce_session, *get_gate_input_paths(awkward_dir), out
    )
    counts_by_batch = dict(
        collect_sorted_rows(error_log_df.groupBy("batch_date").count())
    )
    assert len(list(Path(out).rglob("part-*.csv"))) > len(counts_by_batch)
    for batch_date, row_count in counts_by_batch.items():
        part_files = sorted(
            Path(out, "error_log.csv", f"batch_date={batch_date}").glob("part-*.csv")
        )
        rows = [
            row
            for part_file in part_files
            for row in csv.DictReader(part_file.read_text().splitlines(keepends=True))
        ]
        assert [int(row["log_position"]) for row in rows] == list(
            range(1, row_count + 1)
        )


def test_landing_folder_read_in_small_blocks_matches_uploads_table(
    spark, awkward_dir, tmp_path, monkeypatch
):
    landing = tmp_path / "landing"
    landing.mkdir()
    for upload in make_edge_case_tables()[UPLOADS]:
        (landing / upload["file_name"]).write_bytes(upload["content"].encode())
    monkeypatch.setattr("loanloom.sources.landing.BLOCK_BYTES", 37)
    from_folder_df = intake.read_files(spark, str(landing), str(tmp_path / "a"))
    from_table_df = intake.read_files(
        spark, f"{awkward_dir}/{UPLOADS.name}.parquet", str(tmp_path / "b")
    )
    assert collect_sorted_rows(from_folder_df) == collect_sorted_rows(from_table_df)
    quarantined = [
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/{run}/malformed_lines.parquet")
        )
        for run in "ab"
    ]
    assert quarantined[0] == quarantined[1] != []


def test_each_file_is_ingested_exactly_once_across_restarts_and_new_arrivals(
    spark, empty_dir, tmp_path, out, stop_at
):
    landing = tmp_path / "landing"
    landing.mkdir()

    def ingest():
        metrics_df = intake.ingest_files(
            spark, str(landing), get_gate_input_paths(empty_dir)[1], out
        )
        return collect_sorted_rows(
            metrics_df,
            "file_name",
            "malformed_lines",
            "total_records",
            "overall_quality_score",
        )

    assert ingest() == []
    (landing / "a.csv").write_text(
        to_csv_text(record(1), record(2, interest_rate="N/A")) + '\nLN3,"cut'
    )
    with stop_at("issue_summary"):
        ingest()
    assert ingest() == [("a.csv", 1, 2, "65.00")]
    (landing / "b [1+1] 100%.csv").write_text(to_csv_text(record(1)))
    (landing / "empty.csv").write_text("")
    expected_metrics = [
        ("a.csv", 1, 2, "65.00"),
        ("b [1+1] 100%.csv", 0, 1, "100.00"),
        ("empty.csv", 0, 0, "100.00"),
    ]
    assert ingest() == ingest() == expected_metrics
    accepted_df = RunStore(spark, out).read_all("accepted")
    assert collect_sorted_rows(accepted_df, "file_name", "row_index") == [
        ("a.csv", 0),
        ("b [1+1] 100%.csv", 0),
    ]
    assert collect_sorted_rows(RunStore(spark, out).read_all("malformed_lines")) == [
        ("a.csv", 2, 'LN3,"cut')
    ]


def test_onboarding_reports_outcome_per_record_and_is_idempotent(
    spark, tmp_path, out, stop_at
):
    records = [
        record(1, disbursement_amount=" 1e4 ", region=" "),
        record(2, interest_rate="0.5"),
        record(3, term_months="6.0"),
        record(4, disbursement_amount="0.004"),
        record(5, loan_id="LN500"),
        record(6, loan_id="LN1"),
        record(1, row_index=7, loan_id="LN7", batch_date="2025-03-01"),
    ]
    data_dir = write_input_tables(
        tmp_path / "data",
        {INCOMING: records, LOANS: [loan(500)], ACCOUNTS: CHART_OF_ACCOUNTS},
    )
    with stop_at(LOANS.name):
        onboarding.onboard_loans(spark, data_dir, out)
    outcomes = collect_sorted_rows(onboarding.onboard_loans(spark, data_dir, out))
    assert outcomes[0] == (1, "LN1", "booked", 6, "10000.00", "600.00", 14)
    quarantine_reasons = [
        "bad_type",
        "bad_value",
        "duplicate",
        "duplicate",
        "duplicate",
    ]
    assert [row[2] for row in outcomes[1:]] == ["rejected", *quarantine_reasons]
    run_store = RunStore(spark, out)
    assert collect_sorted_rows(
        run_store.read_all("quarantine"), "row_index", "reason"
    ) == list(enumerate(quarantine_reasons, 3))

    assert (
        collect_sorted_rows(onboarding.onboard_loans(spark, data_dir, out)) == outcomes
    )
    assert collect_sorted_rows(run_store.read_all(ERROR_LOG.name), "row_index") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(run_store.latest().read(LOANS), "loan_id", "region") == [
        ("LN1", None),
        ("LN500", "CA"),
    ]
    assert (
        run_store.read_all(SCHEDULE.name).count(),
        run_store.read_all(LEDGER.name).count(),
    ) == (6, 14)


def test_onboarding_picks_up_loans_added_to_core_table_between_runs(
    spark, tmp_path, out
):
    initial_tables = {
        INCOMING: [record(1), record(4, term_months="six")],
        ACCOUNTS: CHART_OF_ACCOUNTS,
    }
    onboarding.onboard_loans(
        spark, write_input_tables(tmp_path / "first", initial_tables), out
    )
    records = [record(1), record(4), record(20, loan_id="LN2")]
    updated_tables = {
        INCOMING: records,
        LOANS: [loan(1, loan_status="closed"), loan(2), loan(3)],
        ACCOUNTS: CHART_OF_ACCOUNTS,
    }
    outcomes_df = onboarding.onboard_loans(
        spark, write_input_tables(tmp_path / "second", updated_tables), out
    )
    assert collect_sorted_rows(outcomes_df, "row_index", "outcome") == [
        (1, "booked"),
        (4, "booked"),
        (20, "duplicate"),
    ]
    loan_snapshot = collect_sorted_rows(
        RunStore(spark, out).latest().read(LOANS), "loan_id", "loan_status"
    )
    assert loan_snapshot == [
        ("LN1", "closed"),
        ("LN2", "active"),
        ("LN3", "active"),
        ("LN4", "active"),
    ]


def test_month_end_monitoring_stops_at_prior_month_and_overwrites_output(
    spark, tmp_path, out
):
    data_dir = write_input_tables(
        tmp_path / "data",
        {INCOMING: [record(1), record(2, batch_date="2025-03-01", loan_id="")]},
    )
    first_run_df = monitoring.monitor_month_end(spark, data_dir, out, date(2025, 2, 1))
    assert collect_sorted_rows(first_run_df, "month") == [("2025-01",)]
    second_run_df = monitoring.monitor_month_end(spark, data_dir, out, date(2025, 3, 1))
    assert collect_sorted_rows(
        second_run_df,
        "month",
        "missing_rate",
        "schedule_mismatch_rate",
        "overall_quality_score",
    ) == [
        ("2025-01", 0.0, None, 100.0),
        ("2025-02", 1.0, None, 30.0),
    ]
    assert collect_sorted_rows(
        monitoring.monitor_month_end(spark, data_dir, out, date(2025, 2, 1)), "month"
    ) == [("2025-01",)]
