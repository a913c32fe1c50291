"""Job that validates new originations and assigns their risk grades."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import evaluation, onboarding, portfolio, quality, scorecard
from loanloom.operators.gate import RecordValidator, build_loan_rules
from loanloom.policy import IntakePolicy
from loanloom.runtime import concurrently, materialize, written
from loanloom.sources.folders import Folder, read_table
from loanloom.sources.schemas import (
    ACCEPTED,
    ERROR_LOG,
    INCOMING,
    LOANS,
    QUALITY_METRICS,
    REJECTED,
    SCORECARD,
)

SCORED_LOANS = "scored_new_loans"
GRADE_DRIFT = "grade_drift"

_ARRIVAL_ORDER = ["batch_date"]


def grade_new_business(
    spark: SparkSession,
    incoming_path: str,
    loans_path: str,
    scorecard_path: str,
    output_dir: str,
    policy: IntakePolicy = IntakePolicy(),
) -> DataFrame:
    """Validate incoming batches, grade bookable loans, and measure each batch's grade drift against the existing book.

    Returns loan counts by batch and risk grade, with each batch's stability index and quality score. Also writes the
    validation tables and metrics, accepted but unbookable records, and the scored loans with their composition.
    No loans are booked, and a rerun overwrites all tables.
    """
    validator = RecordValidator(build_loan_rules(policy.rate_cap))
    output = Folder(spark, output_dir)
    core_loans = read_table(spark, loans_path, LOANS)
    model = read_table(spark, scorecard_path, SCORECARD)
    records = onboarding.add_content_hash(read_table(spark, incoming_path, INCOMING))
    screened = written(onboarding.screen_records(validator.judge(records, core_loans)))
    validated = screened.drop("loan", "obstacle", "content_hash")
    validation_tables = {
        ACCEPTED.name: validator.accepted(validated),
        REJECTED.name: validator.rejected(validated),
        ERROR_LOG.name: lambda: validator.error_log(validated),
        QUALITY_METRICS.name: quality.compute_batch_metrics(
            validated, validator.errors(validated), policy
        ),
    }
    written_tables, scored = concurrently(
        spark,
        [
            lambda: output.write_all(validation_tables),
            lambda: _write_new_loans(output, screened, core_loans, model),
        ],
    )
    quality_scores = written_tables[QUALITY_METRICS.name].select(
        "batch_date", "overall_quality_score"
    )

    def compute_grade_drift() -> DataFrame:
        return evaluation.grade_drift(
            quality_scores, scored, scorecard.score(core_loans, model)
        ).join(quality_scores, "batch_date")

    return output.write_all(
        {
            GRADE_DRIFT: compute_grade_drift,
            "value_histograms": lambda: portfolio.compute_histograms(scored),
            "term_distribution": portfolio.term_distribution(scored),
            "region_exposure": lambda: portfolio.region_exposure(scored),
            "source_comparison": lambda: portfolio.source_comparison(scored),
        }
    )[GRADE_DRIFT]


def _write_new_loans(
    output: Folder, screened: DataFrame, core_loans: DataFrame, model: DataFrame
) -> DataFrame:
    new_loans = materialize(
        onboarding.select_bookable_loans(screened, _ARRIVAL_ORDER, core_loans)
    )
    return output.write_all(
        {
            SCORED_LOANS: lambda: scorecard.score(new_loans, model, *_ARRIVAL_ORDER),
            "quarantine": onboarding.select_unbookable_records(
                screened, _ARRIVAL_ORDER, new_loans
            ),
        }
    )[SCORED_LOANS]
