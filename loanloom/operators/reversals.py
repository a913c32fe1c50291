"""Identify reversed payments, compute their effect on loans and build the reversing ledger entries."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expr,
    isnull,
    lit,
    md5,
    struct,
    to_json,
    when,
)

from loanloom.functions.money import MONEY_TOTAL, clip_at_zero, coalesce_zero, total
from loanloom.operators import lifecycle, payments
from loanloom.operators.ledger import CASH
from loanloom.operators.payments import PAYMENT_ID
from loanloom.operators.skew import split_by_bloom_filter
from loanloom.policy import SUCCESSFUL
from loanloom.sources.schemas import LEDGER

UNKNOWN_LOAN = "loan_id is unknown"
NO_SCHEDULE = "the loan has no schedule"

_LEG_KEY = ("transaction_id", "loan_id", "account_code")


def reversed_payments(stored_payments: DataFrame, updates: DataFrame) -> DataFrame:
    """Return applicable payments whose updated status is not successful, with their stored values and ``new_status``."""
    unsuccessful_updates = updates.filter(~payments.has_status(SUCCESSFUL)).selectExpr(
        PAYMENT_ID, "payment_status AS new_status"
    )
    candidates, _ = split_by_bloom_filter(
        stored_payments.filter(payments.is_applicable()),
        unsuccessful_updates,
        PAYMENT_ID,
    )
    return candidates.distinct().join(unsuccessful_updates, PAYMENT_ID)


def summarize_by_loan(
    reversals: DataFrame, loans: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Return the reversal count and amount per loan. ``reason`` is null unless the loan cannot be restated."""

    def flag_loan_ids(df: DataFrame, flag_name: str) -> DataFrame:
        return df.select("loan_id", lit(True).alias(flag_name)).distinct()

    reason = when(isnull("is_booked"), UNKNOWN_LOAN).when(
        isnull("is_scheduled"), NO_SCHEDULE
    )
    return (
        reversals.groupBy("loan_id")
        .agg(
            count("*").alias("reversed_payments"),
            total("repayment_total_amount").alias("reversed_amount"),
        )
        .join(flag_loan_ids(loans, "is_booked"), "loan_id", "left")
        .join(flag_loan_ids(schedule, "is_scheduled"), "loan_id", "left")
        .select(
            "loan_id", "reversed_payments", "reversed_amount", reason.alias("reason")
        )
    )


def compute_posted_balances(reversals: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the ``net`` ledger balance of reversed payments per transaction, loan and account, including duplicate legs.

    ``paid_on`` is the payment's loan ID, which may differ from the loan ID on a misposted leg.
    """
    payment_loans = reversals.selectExpr(
        f"{PAYMENT_ID} AS transaction_id", "loan_id AS paid_on"
    )
    candidates, _ = split_by_bloom_filter(ledger, payment_loans, "transaction_id")
    labels = [F.max(name).alias(name) for name in ("transaction_type", "account_name")]
    balances = candidates.groupBy(*_LEG_KEY).agg(
        total(expr("debit_amount - credit_amount")).alias("net"), *labels
    )
    return balances.join(payment_loans, "transaction_id")


def build_reversing_entries(balances: DataFrame, posting_date: date) -> DataFrame:
    """Build one offsetting ledger leg for each nonzero balance from :func:`compute_posted_balances`."""
    net = col("net")
    entry_columns = {
        "entry_id": concat(
            lit("REV_"), md5(to_json(struct(*_LEG_KEY, "net", lit(posting_date))))
        ),
        "transaction_date": lit(posting_date),
        "accounting_date": lit(posting_date),
        "debit_amount": clip_at_zero(-net),
        "credit_amount": clip_at_zero(net),
        "signed_amount": -net,
    }
    return LEDGER.conform(balances.filter(net != 0).withColumns(entry_columns))


def compute_loan_state(schedule: DataFrame, charge_off_days: int) -> DataFrame:
    """Return each loan's status and the totals used to compare it before and after restatement."""
    totals = [
        total(name).alias(name)
        for name in ("paid_principal", "paid_interest", "overdue_interest_due")
    ]
    return lifecycle.compute_loan_status(
        schedule,
        charge_off_days,
        *totals,
        count_if("installment_settled_flag").alias("settled"),
    )


def compute_reversal_effects(
    affected_loans: DataFrame,
    old_state: DataFrame,
    new_state: DataFrame,
    balances: DataFrame,
) -> DataFrame:
    """Compare each affected loan's :func:`compute_loan_state` result before and after the reversals."""
    posted_cash = (
        balances.filter(col("account_code") == CASH)
        .groupBy(col("paid_on").alias("loan_id"))
        .agg(F.sum("net"))
    )
    return (
        affected_loans.join(old_state.alias("old"), "loan_id")
        .join(new_state.alias("new"), "loan_id")
        .join(posted_cash.toDF("loan_id", "cash"), "loan_id", "left")
        .select(
            "loan_id",
            "reversed_payments",
            "reversed_amount",
            expr("old.paid_principal - new.paid_principal")
            .cast(MONEY_TOTAL)
            .alias("reopened_principal"),
            expr("old.paid_interest - new.paid_interest")
            .cast(MONEY_TOTAL)
            .alias("reopened_interest"),
            expr("old.settled - new.settled").alias("reopened_installments"),
            expr("new.overdue_interest_due - old.overdue_interest_due")
            .cast(MONEY_TOTAL)
            .alias("added_penalty"),
            col("old.new_status").alias("old_status"),
            "new.new_status",
            "new.charge_off_date",
            "new.charge_off_amount",
            coalesce_zero("cash").cast(MONEY_TOTAL).alias("posted_cash"),
        )
    )
