"""Loan lifecycle transformations: status changes, charge-offs and sales."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    count,
    date_add,
    lit,
    nullif,
    struct,
    when,
)

from loanloom import policy
from loanloom.functions.labels import zero_pad
from loanloom.functions.money import (
    MONEY,
    MONEY_TOTAL,
    clip_at_zero,
    coalesce_zero,
    total,
)
from loanloom.operators.skew import running_totals
from loanloom.sources.schemas import LOAN_COLUMNS, TRANSFERS


def is_bad() -> Column:
    """Return whether a loan is defaulted or written off."""
    return col("loan_status").isin(*policy.BAD_STATUSES)


def compute_loan_status(
    schedule: DataFrame,
    charge_off_days: int = policy.CHARGE_OFF_DAYS,
    *extra_aggregations: Column,
) -> DataFrame:
    """Compute each loan's ``new_status``, ``max_overdue_days`` and any charge-off from an aged schedule.

    The charge-off amount is all unpaid principal, due or not, plus penalties. The charge-off date is the day the
    oldest overdue installment reached ``charge_off_days``. ``extra_aggregations`` are appended as columns.
    """
    overdue_days = col("overdue_days")
    max_overdue_days = col("max_overdue_days")
    unpaid_principal = clip_at_zero(col("due_principal") - col("paid_principal"))
    loans = schedule.groupBy("loan_id").agg(
        bool_and("installment_settled_flag").alias("all_settled"),
        F.max(overdue_days).alias("max_overdue_days"),
        F.min(when(overdue_days >= charge_off_days, col("due_date"))).alias(
            "oldest_due_date"
        ),
        F.sum(unpaid_principal + coalesce_zero("overdue_interest_due")).alias(
            "exposure"
        ),
        struct(*extra_aggregations).alias("extra"),
    )
    status = (
        when(col("all_settled"), policy.CLOSED)
        .when(max_overdue_days >= charge_off_days, policy.WRITTEN_OFF)
        .when(max_overdue_days > 0, policy.DEFAULTED)
        .otherwise(policy.ACTIVE)
    )
    is_written_off = status == policy.WRITTEN_OFF
    return loans.select(
        "loan_id",
        status.alias("new_status"),
        max_overdue_days,
        when(is_written_off, date_add("oldest_due_date", charge_off_days)).alias(
            "charge_off_date"
        ),
        when(is_written_off, col("exposure").cast(MONEY)).alias("charge_off_amount"),
        "extra.*",
    )


def assign_status(loans: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add status and charge-off columns to newly serviced loans. Loans without a schedule keep their status."""
    return (
        loans.select(*LOAN_COLUMNS)
        .join(statuses, "loan_id", "left")
        .withColumn("loan_status", coalesce("new_status", "loan_status"))
        .drop("new_status")
    )


def status_changes(loans: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the booked loans whose computed status differs from their stored status."""
    return (
        loans.select("loan_id", col("loan_status").alias("old_status"))
        .join(statuses, "loan_id")
        .filter(~col("old_status").eqNullSafe(col("new_status")))
        .drop("max_overdue_days")
    )


def upsert_status_changes(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert :func:`status_changes` into the loans, clearing the charge-off columns of loans that recover."""
    new_values = struct(
        col("new_status").alias("loan_status"), "charge_off_date", "charge_off_amount"
    )
    change = col("change")
    updates = {
        name: when(change.isNull(), col(name)).otherwise(change[name])
        for name in ("loan_status", "charge_off_date", "charge_off_amount")
    }
    joined = loans.join(
        changes.select("loan_id", new_values.alias("change")), "loan_id", "left"
    )
    return joined.withColumns(updates).select(*loans.columns)


def price_transfers(loans: DataFrame, offers: DataFrame) -> DataFrame:
    """Price NPL sales of written-off loans and ABS securitizations of defaulted loans at the best valid bid.

    The best bid has the lowest discount, with ties broken by lowest offer ID. Transfers are numbered by ``loan_id``.
    """
    is_written_off = col("loan_status") == policy.WRITTEN_OFF
    amount = col("disbursement_amount")
    eligible_loans = (
        loans.filter(is_bad())
        .select(
            "loan_id",
            when(is_written_off, policy.NPL)
            .otherwise(policy.ABS)
            .alias("transfer_type"),
            coalesce(
                when(is_written_off, nullif("charge_off_amount", lit(0))), amount
            ).alias("face_value"),
            when(is_written_off, col("charge_off_date"))
            .otherwise(col("transaction_date"))
            .alias("base_date"),
        )
        .dropna(subset="base_date")
    )
    best_bids = (
        offers.dropna()
        .filter(col("discount_rate") < 1)
        .groupBy("loan_id", "transfer_type")
        .agg(
            F.min(
                struct("discount_rate", "offer_id", "lag_days", "counterparty")
            ).alias("bid")
        )
    )
    sales = eligible_loans.join(best_bids, ["loan_id", "transfer_type"]).select(
        *eligible_loans.columns, "bid.*"
    )
    numbered = running_totals(sales, group_by=[], order_by=["loan_id"], position=lit(1))
    return TRANSFERS.conform(
        numbered.withColumns(
            {
                "transfer_id": concat(lit("TRF"), zero_pad("position", 6)),
                "transfer_date": date_add("base_date", "lag_days"),
                "transfer_price": F.round(
                    col("face_value") * (1 - col("discount_rate")), 2
                ),
            }
        )
    )


def summarize_servicing(
    loans: DataFrame,
    schedule: DataFrame,
    transfers: DataFrame,
    entries: DataFrame,
    amount_columns: Sequence[str] = (
        "paid_principal",
        "paid_interest",
        "overdue_interest_due",
    ),
) -> DataFrame:
    """Return one row per loan with its status, installment sums of ``amount_columns``, transfer and ledger totals."""
    installment_totals = schedule.groupBy("loan_id").agg(
        count("*").alias("installment_count"),
        *[total(name).alias(name) for name in amount_columns],
    )
    ledger_totals = entries.groupBy("loan_id").agg(
        count("*").alias("ledger_legs"),
        total("debit_amount").alias("total_debit"),
        total("credit_amount").alias("total_credit"),
    )
    return (
        loans.select("loan_id", "loan_status", "charge_off_date", "charge_off_amount")
        .join(installment_totals, "loan_id", "left")
        .withColumns(
            {
                name: coalesce_zero(name)
                for name in ("installment_count", *amount_columns)
            }
        )
        .join(
            transfers.select("loan_id", "transfer_type", "transfer_price"),
            "loan_id",
            "left",
        )
        .join(ledger_totals, "loan_id", "left")
    )


def compute_policy_impact(
    standard: Sequence[DataFrame], proposed: Sequence[DataFrame]
) -> DataFrame:
    """Compute per-loan differences, proposed minus standard. Each input is (loans, schedule, transfers, entries)."""
    metrics = {
        "interest_change": "due_interest",
        "penalty_change": "overdue_interest_due",
        "charge_off_change": "charge_off_amount",
        "proceeds_change": "transfer_price",
        "debit_change": "total_debit",
    }
    standard_summary, proposed_summary = (
        summarize_servicing(*tables, ["due_interest", "overdue_interest_due"])
        for tables in (standard, proposed)
    )
    return (
        standard_summary.alias("standard")
        .join(proposed_summary.alias("proposed"), "loan_id")
        .select(
            "loan_id",
            col("standard.loan_status").alias("standard_status"),
            col("proposed.loan_status").alias("proposed_status"),
            col("proposed.charge_off_date").alias("proposed_charge_off_date"),
            *[
                (
                    coalesce_zero(f"proposed.{amount}")
                    - coalesce_zero(f"standard.{amount}")
                )
                .cast(MONEY_TOTAL)
                .alias(name)
                for name, amount in metrics.items()
            ],
        )
    )
