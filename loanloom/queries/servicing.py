"""Loan servicing queries: schedules, payments, loan status and transfers."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import lifecycle, payments, schedules
from loanloom.plans import reversals, servicing
from loanloom.queries.book_dates import AS_OF
from loanloom.queries.inputs import tables
from loanloom.runtime import new_scratch_path
from loanloom.sources.schemas import (
    BOARDED_LOANS,
    LOANS,
    OFFERS,
    PAYMENT_FEED,
    SCHEDULE,
)


def _load_serviced_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    status_df = lifecycle.compute_loan_status(serviced_schedule(spark, data_dir))
    return lifecycle.assign_status(*tables(spark, data_dir, BOARDED_LOANS), status_df)


def build_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly installments for boarded loans with equal principal and flat interest."""
    return schedules.build_flat(*tables(spark, data_dir, BOARDED_LOANS))


def declining_balance_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build installments for boarded loans with declining-balance interest."""
    return schedules.build_declining(*tables(spark, data_dir, BOARDED_LOANS))


def serviced_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all payments to the boarded loans' installments and compute overdue days and penalties."""
    loans_df, feed_df = tables(spark, data_dir, BOARDED_LOANS, PAYMENT_FEED)
    return schedules.build_serviced(
        loans_df,
        payments.aggregate_pools(payments.select_applicable_amounts(feed_df)),
        AS_OF,
    )


def assign_loan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each boarded loan's lifecycle status, with charge-off details for written-off loans."""
    loans_df = _load_serviced_loans(spark, data_dir)
    return loans_df.select(
        "loan_id",
        "loan_status",
        "max_overdue_days",
        "charge_off_date",
        "charge_off_amount",
    )


def price_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the transfer of each defaulted or written-off boarded loan at its best available offer."""
    return lifecycle.price_transfers(
        _load_serviced_loans(spark, data_dir), *tables(spark, data_dir, OFFERS)
    )


def payment_installment_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment-to-installment allocations for boarded loans, including unapplied amounts."""
    return schedules.trace_payment_allocations(
        *tables(spark, data_dir, BOARDED_LOANS, PAYMENT_FEED)
    )


def merge_payment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid feed rows into the payments table and return it with each row's merge action."""
    return servicing.merge_payment_feed(spark, data_dir, new_scratch_path(spark))


def allocate_new_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate payments since the last close to the stored schedule and return the affected installments."""
    return servicing.allocate_new_payments(spark, data_dir, new_scratch_path(spark))


def accrue_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the stored schedule's overdue flags, days and penalties for the as-of date."""
    return schedules.recompute_overdue(
        *tables(spark, data_dir, SCHEDULE, LOANS), AS_OF
    ).select(
        "loan_id",
        "installment_no",
        "installment_overdue_flag",
        "overdue_days",
        "overdue_interest_due",
        "loan_overdue_flag",
    )


def roll_forward_core_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core loans whose status changes between the last close and the as-of date."""
    return servicing.roll_forward(spark, data_dir, new_scratch_path(spark), AS_OF)


def payment_reversal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the core book for reversed payments and return the impact on each affected loan."""
    return reversals.reverse_payments(spark, data_dir, new_scratch_path(spark), AS_OF)
