"""Jobs that book accepted records as loans with schedules and initial ledger entries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loanloom.operators import ledger, onboarding, schedules
from loanloom.operators.frames import union_by_name
from loanloom.operators.gate import RecordValidator, build_loan_rules
from loanloom.operators.onboarding import RECORD_KEY
from loanloom.plans.ingestion import IngestionOutput
from loanloom.plans.intake import ingest_files
from loanloom.plans.monitoring import write_monthly_reports
from loanloom.policy import IntakePolicy
from loanloom.runtime import concurrently, materialize, written
from loanloom.sources.arrivals import ArrivalPolicy
from loanloom.sources.folders import Folder, RunStore
from loanloom.sources.schemas import (
    ACCEPTED,
    ACCOUNTS,
    ERROR_LOG,
    INCOMING,
    LEDGER,
    LOANS,
    REJECTED,
    SCHEDULE,
)

OUTCOMES = "outcomes"
NEW_LOANS = "new_loans"


def onboard_loans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    ingested_dir: str = "",
    policy: IntakePolicy = IntakePolicy(),
) -> DataFrame:
    """Book incoming records as loans with schedules and ledger entries, and return each record's outcome.

    If ``ingested_dir`` is set, reads the records that file ingestion accepted there. Otherwise, reads and
    validates the incoming batches in ``data_dir``.

    Previously processed records keep their outcome and are skipped. Each run writes the new schedules and ledger
    entries, plus a loan table combining the current core book with any loans booked by this job that it lacks.
    """
    data = Folder(spark, data_dir)
    runs = RunStore(spark, output_dir)
    previous_outcomes, previously_booked, loans = (
        runs.read_all(OUTCOMES),
        runs.read_all(NEW_LOANS),
        data.read(LOANS),
    )
    if previously_booked is not None:
        loans = union_by_name(
            [loans, previously_booked.join(loans, "loan_id", "left_anti")]
        )
    incoming = (
        IngestionOutput(spark, ingested_dir).current(ACCEPTED.name)
        if ingested_dir
        else data.read(INCOMING)
    )
    if incoming is None:
        raise FileNotFoundError(f"No files have been ingested into {ingested_dir}.")

    records = pending = onboarding.add_content_hash(incoming)
    used_ids = loans
    if previous_outcomes is not None:
        pending = records.join(previous_outcomes, RECORD_KEY, "left_anti")
        used_ids = union_by_name(
            [
                loans,
                previous_outcomes.filter(col("outcome") == onboarding.DUPLICATE).select(
                    *onboarding.LOAN_ID_COLUMNS
                ),
            ]
        )

    validator = RecordValidator(build_loan_rules(policy.rate_cap))
    screened = written(
        onboarding.screen_records(
            pending if ingested_dir else validator.judge(pending, loans)
        )
    )
    validated = screened.drop("loan", "obstacle", "content_hash")
    arrival_order = ["received_at", "file_name"] if ingested_dir else ["batch_date"]
    with runs.new() as run:
        validation_tasks = [
            lambda: run.write(REJECTED.name, validator.rejected(validated)),
            lambda: run.write(ERROR_LOG.name, validator.error_log(validated)),
        ]
        booking_tasks = [
            lambda: _book_loans(
                run, screened, arrival_order, loans, used_ids, data.read(ACCOUNTS)
            )
        ]
        concurrently(
            spark, booking_tasks if ingested_dir else booking_tasks + validation_tasks
        )

    outcomes = runs.read_all(OUTCOMES)
    if previous_outcomes is not None:
        outcomes = outcomes.join(records, RECORD_KEY, "left_semi")
    return outcomes.select(
        *arrival_order[1:],
        "row_index",
        "loan_id",
        "outcome",
        *onboarding.BOOKING_TOTAL_COLUMNS,
    )


def _book_loans(
    run: Folder,
    screened: DataFrame,
    arrival_order: Sequence[str],
    loans: DataFrame,
    used_ids: DataFrame,
    accounts: DataFrame,
) -> None:
    """Write new loans, schedules, ledger entries and per-record outcomes, and quarantine unbookable records."""
    new_loans = materialize(
        onboarding.select_bookable_loans(screened, arrival_order, used_ids)
    )
    schedule = schedules.build_flat(new_loans)
    outcomes = onboarding.with_outcome(
        screened, onboarding.compute_booking_totals(new_loans, schedule)
    )
    # Batch-based and file-based runs may share an output folder, so their outcomes need the same schema.
    file_name = (
        col("file_name") if "file_name" in arrival_order else lit(None).cast("string")
    ).alias("file_name")
    run.write_all(
        {
            LEDGER.name: ledger.entries(
                ledger.booking_transactions(new_loans, schedule), accounts
            ),
            SCHEDULE.name: schedule,
            NEW_LOANS: LOANS.conform(new_loans),
            LOANS.name: union_by_name([loans, LOANS.conform(new_loans)]),
            "quarantine": onboarding.select_unbookable_records(
                screened, arrival_order, new_loans
            ),
            OUTCOMES: outcomes.select(
                file_name,
                *RECORD_KEY,
                *onboarding.LOAN_ID_COLUMNS,
                "outcome",
                *onboarding.BOOKING_TOTAL_COLUMNS,
            ),
        }
    )


def book_deliveries(
    spark: SparkSession,
    source: str,
    data_dir: str,
    output_dir: str,
    report_date: date,
    policy: IntakePolicy = IntakePolicy(),
    arrivals: ArrivalPolicy = ArrivalPolicy(),
) -> DataFrame:
    """Process delivered CSV files end to end: validate them, write quality reports and book the accepted loans.

    ``source`` is a landing folder, or an upload table if it ends in ``.parquet``. The three steps write to the
    ``intake``, ``reports`` and ``books`` subfolders, and their results persist across runs. A changed file is
    revalidated and reported again, and only its new records are booked. Returns one row per file ingested to date,
    with the quality metrics and booking outcomes of its latest version.
    """
    intake_dir, reports_dir, books_dir = (
        f"{output_dir.rstrip('/')}/{name}" for name in ("intake", "reports", "books")
    )
    metrics = ingest_files(
        spark, source, Folder(spark, data_dir).find(LOANS), intake_dir, policy, arrivals
    )
    findings, outcomes = concurrently(
        spark,
        [
            lambda: write_monthly_reports(spark, intake_dir, reports_dir, report_date),
            lambda: onboard_loans(spark, data_dir, books_dir, intake_dir),
        ],
    )
    return (
        metrics.select(
            "file_name",
            "malformed_lines",
            "total_records",
            "rejected_records",
            "overall_quality_score",
        )
        .join(findings.select("file_name", "rejection_band", "top_issues"), "file_name")
        .join(onboarding.summarize_by_file(metrics, outcomes), "file_name")
    )
