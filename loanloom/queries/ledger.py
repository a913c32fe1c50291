"""Queries that post or aggregate ledger entries."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import ledger
from loanloom.plans.closing import close_month
from loanloom.plans.posting import post_events
from loanloom.plans.servicing import (
    build_general_ledger,
    compare_policies,
    service_loans,
)
from loanloom.policy import DECLINING, ServicingPolicy
from loanloom.queries.book_dates import AS_OF, NEXT_CLOSE_DATE
from loanloom.queries.inputs import tables
from loanloom.runtime import new_scratch_path
from loanloom.sources.schemas import ACCOUNTS, LEDGER

PROPOSED_POLICY = ServicingPolicy(
    DECLINING, charge_off_days=90, penalty_multiplier=Decimal(2)
)


def post_disbursements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger entries for unposted disbursements."""
    return post_events(spark, data_dir, new_scratch_path(spark), "disbursement")


def post_interest_accruals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger entries for unposted scheduled interest accruals."""
    return post_events(spark, data_dir, new_scratch_path(spark), "interest_accrual")


def post_overdue_accruals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger entries for unposted penalty interest accruals."""
    return post_events(
        spark, data_dir, new_scratch_path(spark), "overdue_interest_accrual"
    )


def post_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger entries for unposted successful payments."""
    return post_events(spark, data_dir, new_scratch_path(spark), "repayment")


def post_charge_offs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger entries for unposted charge-offs."""
    return post_events(spark, data_dir, new_scratch_path(spark), "charge_off")


def post_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger entries for unposted loan transfers, including the gain or loss on sale."""
    return post_events(spark, data_dir, new_scratch_path(spark), "loan_transfer")


def general_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full ledger for the boarded loans, covering all six transaction types."""
    return build_general_ledger(spark, data_dir, new_scratch_path(spark), AS_OF)


def loan_servicing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the servicing job and summarize the five core tables it writes, with one row per boarded loan."""
    return service_loans(spark, data_dir, new_scratch_path(spark), AS_OF)


def trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ledger by account and accounting month, with running balances."""
    return ledger.trial_balance(*tables(spark, data_dir, LEDGER, ACCOUNTS))


def approx_ledger_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of loans and transactions in the ledger, per month and overall."""
    return ledger.estimate_activity(*tables(spark, data_dir, LEDGER))


def month_end_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjustments that reconcile the ledger with the core book as restated at the next month-end."""
    return close_month(spark, data_dir, new_scratch_path(spark), NEXT_CLOSE_DATE)


def policy_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impact on each boarded loan of declining interest, a 90-day charge-off and a 2x penalty multiplier."""
    return compare_policies(
        spark, data_dir, new_scratch_path(spark), AS_OF, PROPOSED_POLICY
    )
