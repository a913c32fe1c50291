"""Job that books loans from files that are appended to, or corrected and redelivered under the same name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanloom.operators import onboarding
from loanloom.operators.frames import union_by_name
from loanloom.operators.gate import RecordValidator, build_loan_rules
from loanloom.plans.ingestion import IngestionOutput, write_validation_results
from loanloom.policy import IntakePolicy
from loanloom.runtime import concurrently, materialize, written
from loanloom.sources.arrivals import BY_CONTENT, ArrivalPolicy
from loanloom.sources.folders import Folder, RunStore, read_table
from loanloom.sources.schemas import LOAN_COLUMNS, LOANS

AUDIT_TRAIL = "audit_trail"
BOOKED_RECORDS = "booked_records"
DISPUTED_LOANS = "disputed_loans"
QUARANTINE = "quarantine"

_ARRIVAL_ORDER = ["delivery_no", "received_at", "file_name"]


def book_redeliveries(
    spark: SparkSession,
    source: str,
    history_path: str,
    output_dir: str,
    policy: IntakePolicy = IntakePolicy(),
    arrivals: ArrivalPolicy = ArrivalPolicy(compare=BY_CONTENT),
) -> DataFrame:
    """Validate new or changed files, book their new loans, and return the audit trail of all deliveries.

    Run this whenever senders may have overwritten files in the landing folder ``source``. Files are compared by
    content, so changes are detected even if size and modification time match. A changed file is revalidated in full,
    superseding its earlier results. Unchanged redeliveries keep their results, and incomplete uploads are deferred.

    Booked loans are immutable. If a loan's file no longer has an accepted record with the same values, the loan is
    listed in ``disputed_loans`` for manual review. Validation and booking commit atomically in a single run, so a
    restart never loses a delivery or books a loan twice.
    """
    ingestion_output = IngestionOutput(spark, output_dir)
    validator = RecordValidator(build_loan_rules(policy.rate_cap), batch="file_name")
    poll_result = ingestion_output.receive(source, arrivals)
    core_loans = read_table(spark, history_path, LOANS)
    runs = ingestion_output.runs
    screened = written(
        onboarding.screen_records(
            validator.judge(
                onboarding.add_content_hash(poll_result.changed.well_formed), core_loans
            )
        )
    )
    validated = screened.drop("loan", "obstacle", "content_hash")
    previously_booked = runs.read_all(BOOKED_RECORDS) or _select_booked_columns(
        screened.limit(0)
    )
    disputes = onboarding.find_disputed_records(
        previously_booked,
        poll_result.arrived.filter("is_changed"),
        validator.accepted(validated),
    )
    with ingestion_output.recording(poll_result) as run:
        results = concurrently(
            spark,
            [
                lambda: write_validation_results(
                    run, poll_result.changed, validator, validated, policy
                ),
                lambda: _book_loans(run, runs, screened, core_loans, previously_booked),
                lambda: run.write(DISPUTED_LOANS, disputes),
            ],
        )
        run.write(
            AUDIT_TRAIL,
            onboarding.summarize_deliveries(
                poll_result.arrived, *results, runs.read_all(AUDIT_TRAIL)
            ),
        )
    return runs.read_all(AUDIT_TRAIL)


def _select_booked_columns(screened: DataFrame) -> DataFrame:
    return screened.select(*_ARRIVAL_ORDER, "row_index", *LOAN_COLUMNS, "loan")


def _book_loans(
    run: Folder,
    runs: RunStore,
    screened: DataFrame,
    core_loans: DataFrame,
    previously_booked: DataFrame,
) -> DataFrame:
    """Write the updated loan table, quarantine accepted but unbookable records, and return the newly booked records."""
    loans = union_by_name(
        [
            core_loans,
            LOANS.conform(previously_booked.select("loan.*")).join(
                core_loans, "loan_id", "left_anti"
            ),
        ]
    )
    quarantined = runs.read_all(QUARANTINE)
    duplicate_ids = quarantined and quarantined.filter(
        col("reason") == onboarding.DUPLICATE
    ).select(*onboarding.LOAN_ID_COLUMNS)
    new_loans = materialize(
        onboarding.select_bookable_loans(
            screened, _ARRIVAL_ORDER, taken=union_by_name([loans, duplicate_ids])
        )
    )
    return run.write_all(
        {
            BOOKED_RECORDS: _select_booked_columns(
                screened.join(new_loans, onboarding.RECORD_KEY, "left_semi")
            ),
            LOANS.name: union_by_name([loans, LOANS.conform(new_loans)]),
            QUARANTINE: onboarding.select_unbookable_records(
                screened, _ARRIVAL_ORDER, new_loans
            ),
        }
    )[BOOKED_RECORDS]
