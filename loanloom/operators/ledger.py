"""Double-entry ledger posting and reporting.

Six posting rules convert events into transactions, each a single row with an array of legs. Transactions of any
type can be unioned or deduplicated against an existing ledger before :func:`entries` explodes them to one row
per leg. The rules are stateless and need no shuffle, so they also work on streaming DataFrames.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    trunc,
    when,
    xxhash64,
)

from loanloom.functions.dates import month_label
from loanloom.functions.labels import literal_columns, zero_pad
from loanloom.functions.money import MONEY, MONEY_TOTAL, coalesce_zero, total
from loanloom.operators.frames import union_by_name
from loanloom.operators.payments import PAYMENT_ID, is_applicable
from loanloom.policy import WRITTEN_OFF
from loanloom.sources.schemas import LEDGER

# Account codes used by the posting rules.
CASH = "1002"
LOANS_RECEIVABLE = "1301"
INTEREST_RECEIVABLE = "1320"
PENALTY_RECEIVABLE = "1321"
INTEREST_INCOME = "4610"
PENALTY_INCOME = "4611"
TRANSFER_GAIN = "6013"
BAD_DEBT_EXPENSE = "7111"
TRANSFER_LOSS = "7120"
POSTED_ACCOUNTS = (
    CASH,
    LOANS_RECEIVABLE,
    INTEREST_RECEIVABLE,
    PENALTY_RECEIVABLE,
    INTEREST_INCOME,
    PENALTY_INCOME,
    TRANSFER_GAIN,
    BAD_DEBT_EXPENSE,
    TRANSFER_LOSS,
)

# 2**14 registers per HyperLogLog sketch give a standard error of 0.8%.
SKETCH_PRECISION = 14


class Leg(NamedTuple):
    """A debit or credit line of a transaction. Amounts and ``only_if`` are SQL expressions over the event's columns."""

    suffix: str
    account: str
    debit: str = "0"
    credit: str = "0"
    only_if: str = "true"

    def as_struct(self) -> Column:
        return expr(
            f"IF({self.only_if}, struct('{self.suffix}' AS suffix, '{self.account}' AS account_code,"
            f" CAST({self.debit} AS {MONEY}) AS debit_amount, CAST({self.credit} AS {MONEY}) AS credit_amount), NULL)"
        )


def _debit_credit_legs(
    amount: str, debit_account: str, credit_account: str
) -> list[Leg]:
    return [
        Leg("DR", debit_account, debit=amount),
        Leg("CR", credit_account, credit=amount),
    ]


def _build_transactions(
    events: DataFrame,
    transaction_type: str,
    transaction_id: Column,
    legs: list[Leg],
    on: str | None = None,
) -> DataFrame:
    """Build one transaction per event. If given, the ``on`` column overrides its transaction and accounting dates."""
    return events.select(
        transaction_id.alias("transaction_id"),
        "loan_id",
        *literal_columns(transaction_type=transaction_type),
        *[
            col(on or name).alias(name)
            for name in ("transaction_date", "accounting_date")
        ],
        array(*[leg.as_struct() for leg in legs]).alias("legs"),
    )


def _installment_transaction_id(prefix: str) -> Column:
    return concat_ws("_", lit(prefix), "loan_id", zero_pad("installment_no", 2))


def disbursements(loans: DataFrame) -> DataFrame:
    """Build disbursement transactions that debit loans receivable and credit cash."""
    legs = _debit_credit_legs("disbursement_amount", LOANS_RECEIVABLE, CASH)
    return _build_transactions(loans, "disbursement", col("disbursement_id"), legs)


def interest_accruals(schedule: DataFrame) -> DataFrame:
    """Accrue interest on the due date of every installment, including future ones."""
    legs = _debit_credit_legs("due_interest", INTEREST_RECEIVABLE, INTEREST_INCOME)
    return _build_transactions(
        schedule,
        "interest_accrual",
        _installment_transaction_id("ACCRUAL"),
        legs,
        on="due_date",
    )


def overdue_accruals(schedule: DataFrame) -> DataFrame:
    """Accrue each installment's penalty interest, if any, on its due date."""
    overdue = schedule.filter(col("overdue_interest_due") > 0)
    legs = _debit_credit_legs(
        "overdue_interest_due", PENALTY_RECEIVABLE, PENALTY_INCOME
    )
    return _build_transactions(
        overdue,
        "overdue_interest_accrual",
        _installment_transaction_id("OD_ACCRUAL"),
        legs,
        on="due_date",
    )


def repayment_transactions(payments: DataFrame) -> DataFrame:
    """Debit cash and credit receivables for each applicable payment. Expects deduplicated input.

    There is no penalty leg, so a total that differs from principal plus interest produces an unbalanced
    transaction, which is left for reconciliation to detect.
    """
    legs = [
        Leg("DR_BANK", CASH, debit="repayment_total_amount"),
        Leg("CR_PRINCIPAL", LOANS_RECEIVABLE, credit="repayment_principal"),
        Leg("CR_INTEREST", INTEREST_RECEIVABLE, credit="repayment_interest"),
    ]
    return _build_transactions(
        payments.filter(is_applicable()), "repayment", col(PAYMENT_ID), legs
    )


def charge_offs(loans: DataFrame) -> DataFrame:
    """Build charge-off transactions that debit bad debt expense and credit loans receivable."""
    written_off = loans.filter(
        (col("loan_status") == WRITTEN_OFF) & isnotnull("charge_off_amount")
    )
    legs = _debit_credit_legs("charge_off_amount", BAD_DEBT_EXPENSE, LOANS_RECEIVABLE)
    return _build_transactions(
        written_off,
        "charge_off",
        concat(lit("CHARGEOFF_"), "loan_id"),
        legs,
        on="charge_off_date",
    )


def sales(transfers: DataFrame) -> DataFrame:
    """Build loan sale transactions, posting the difference between price and face value as a gain or loss."""
    loss = "face_value - transfer_price"
    gain = "transfer_price - face_value"
    legs = [
        Leg("DR_BANK", CASH, debit="transfer_price"),
        Leg("CR_LOAN", LOANS_RECEIVABLE, credit="face_value"),
        Leg("DR_LOSS", TRANSFER_LOSS, debit=loss, only_if=f"{loss} > 0"),
        Leg("CR_GAIN", TRANSFER_GAIN, credit=gain, only_if=f"{gain} > 0"),
    ]
    return _build_transactions(
        transfers, "loan_transfer", col("transfer_id"), legs, on="transfer_date"
    )


def booking_transactions(loans: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the transactions posted when a loan is booked: its disbursement and all scheduled interest accruals."""
    return union_by_name([disbursements(loans), interest_accruals(schedule)])


def all_transactions(
    loans: DataFrame, schedule: DataFrame, payments: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Union the transactions for all six event types."""
    servicing_transactions = [
        overdue_accruals(schedule),
        repayment_transactions(payments),
        charge_offs(loans),
        sales(transfers),
    ]
    return union_by_name(
        [booking_transactions(loans, schedule), *servicing_transactions]
    )


def filter_unposted(transactions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the transactions that have no legs in the ledger.

    IDs of the same event type are clustered, so filtering the ledger to the incoming ID range keeps most
    of it out of the shuffle.
    """
    transaction_id = col("transaction_id")
    min_id, max_id = transactions.agg(
        F.min(transaction_id), F.max(transaction_id)
    ).first()
    posted_ids = (
        ledger.select(transaction_id)
        .filter(transaction_id.between(min_id, max_id))
        .distinct()
    )
    # The join needs this shuffle unless the posted IDs can be broadcast, and even then it parallelizes the write.
    return transactions.repartition(transaction_id).join(
        posted_ids, "transaction_id", "left_anti"
    )


def entries(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Explode transactions to one ledger row per leg. Accounts missing from the chart of accounts get a null name."""
    # Account codes are unique, so at most nine rows are broadcast however large the chart of accounts is.
    account_names = accounts.filter(col("account_code").isin(*POSTED_ACCOUNTS)).select(
        "account_code", "account_name"
    )
    return (
        transactions.withColumn("leg", explode("legs"))
        .filter(isnotnull("leg"))
        .select("*", "leg.*")
        .join(broadcast(account_names), "account_code", "left")
        .withColumns(
            {
                "entry_id": concat_ws("_", lit("AE"), "transaction_id", "suffix"),
                "signed_amount": (col("debit_amount") - col("credit_amount")).cast(
                    MONEY
                ),
            }
        )
        .selectExpr(*LEDGER.columns)
    )


def trial_balance(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute debits, credits and the running balance per account and accounting month.

    An account's undated legs are grouped into a separate row and excluded from the running balance.
    """
    has_date = isnotnull("month_start")
    net_change = col("total_debit") - col("total_credit")
    cumulative_window = Window.partitionBy("account_code").orderBy(
        asc_nulls_last("month_start")
    )
    return (
        ledger.groupBy(
            "account_code", trunc("accounting_date", "month").alias("month_start")
        )
        .agg(
            total("debit_amount").alias("total_debit"),
            total("credit_amount").alias("total_credit"),
        )
        .join(accounts, "account_code", "left")
        .select(
            "account_code",
            month_label("month_start").alias("month"),
            "account_name",
            "account_type",
            "total_debit",
            "total_credit",
            net_change.cast(MONEY_TOTAL).alias("net_change"),
            when(has_date, F.sum(net_change).over(cumulative_window))
            .cast(MONEY_TOTAL)
            .alias("closing_balance"),
        )
    )


def estimate_activity(ledger: DataFrame) -> DataFrame:
    """Count legs and estimate distinct loans and transactions per accounting month, plus an overall ``all`` row.

    Only fixed-size HyperLogLog sketches are shuffled, and the overall row merges the monthly sketches.
    """
    metrics = {"approx_loans": "loan_id", "approx_transactions": "transaction_id"}
    monthly = ledger.groupBy(
        trunc("accounting_date", "month").alias("month_start")
    ).agg(
        count("*").alias("leg_count"),
        *[
            hll_sketch_agg(xxhash64(key), SKETCH_PRECISION).alias(name)
            for name, key in metrics.items()
        ],
    )
    overall = monthly.agg(
        *literal_columns(month="all"),
        coalesce_zero(F.sum("leg_count")).alias("leg_count"),
        *[hll_union_agg(name).alias(name) for name in metrics],
    )
    labelled = monthly.withColumn(
        "month", coalesce(month_label("month_start"), lit("undated"))
    )
    return union_by_name([labelled, overall]).select(
        "month",
        "leg_count",
        *[hll_sketch_estimate(name).alias(name) for name in metrics],
    )
