"""Reconciliation queries that check consistency within and across the core tables."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import reconciliation
from loanloom.plans import audit
from loanloom.queries.book_dates import LAST_POSTED_DATE
from loanloom.queries.inputs import tables
from loanloom.runtime import new_scratch_path
from loanloom.sources.schemas import LEDGER, LOANS, PAYMENTS, SCHEDULE, TRANSFERS


def reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four consistency checks and return their results with a sample of failing keys."""
    return audit.reconcile(spark, data_dir, new_scratch_path(spark))


def audit_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twelve audit rules, write their findings and return the finding count per rule."""
    return audit.run_audit_rules(spark, data_dir, new_scratch_path(spark))


def principal_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans whose total scheduled principal differs from the disbursement amount."""
    return reconciliation.find_principal_mismatches(
        *tables(spark, data_dir, LOANS, SCHEDULE)
    )


def schedule_principal_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scheduled loans whose principal mismatch exceeds the one-cent audit tolerance."""
    return reconciliation.principal_mismatches(
        *tables(spark, data_dir, LOANS, SCHEDULE)
    )


def accounting_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger transactions that do not balance exactly."""
    return reconciliation.find_unbalanced_transactions(*tables(spark, data_dir, LEDGER))


def accounting_imbalance_by_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (transaction, loan) pairs whose debits and credits differ by more than one cent."""
    return reconciliation.imbalances_by_loan(*tables(spark, data_dir, LEDGER))


def repayment_components_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose total does not equal principal plus interest."""
    return reconciliation.find_component_mismatches(*tables(spark, data_dir, PAYMENTS))


def overpaid_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find installments whose paid principal or interest exceeds the amount due."""
    return reconciliation.find_overpaid_installments(*tables(spark, data_dir, SCHEDULE))


def missing_charge_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find written-off loans without a positive charge-off amount."""
    return reconciliation.missing_charge_offs(*tables(spark, data_dir, LOANS))


def transfer_above_face(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distressed loans sold at or above face value."""
    return reconciliation.sales_without_discount(*tables(spark, data_dir, TRANSFERS))


def missing_overdue_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overdue installments with no accrued penalty interest."""
    return reconciliation.missing_penalties(*tables(spark, data_dir, SCHEDULE))


def schedule_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing installments, inconsistent flags and miscalculated penalty interest."""
    return reconciliation.find_schedule_inconsistencies(
        *tables(spark, data_dir, SCHEDULE, LOANS)
    )


def status_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored loan statuses and charge-offs that differ from those derived from the stored schedule."""
    return reconciliation.find_status_inconsistencies(
        *tables(spark, data_dir, LOANS, SCHEDULE)
    )


def repayment_exceeds_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose principal exceeds the loan's outstanding balance."""
    return reconciliation.find_payments_exceeding_balance(
        *tables(spark, data_dir, LOANS, PAYMENTS)
    )


def schedule_payment_tieout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans whose paid amounts in the schedule differ from their successful payment totals."""
    return reconciliation.find_schedule_payment_mismatches(
        *tables(spark, data_dir, SCHEDULE, PAYMENTS)
    )


def cash_tieout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the cash account and the source disbursements, payments and transfers."""
    return reconciliation.find_cash_mismatches(
        *tables(spark, data_dir, LEDGER, LOANS, PAYMENTS, TRANSFERS), LAST_POSTED_DATE
    )
