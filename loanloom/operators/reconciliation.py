"""Checks within and across the core tables. Unless noted, each returns only what fails."""

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)

from loanloom.functions.labels import create_literal_df, literal_columns
from loanloom.functions.money import MONEY, MONEY_TOTAL, coalesce_zero, total
from loanloom.operators.constraints import format_key
from loanloom.operators.frames import explode_failed_checks, union_by_name
from loanloom.operators.ledger import CASH
from loanloom.operators.lifecycle import compute_loan_status
from loanloom.operators.payments import (
    PAYMENT_ID,
    deduplicate_payments,
    has_status,
    aggregate_pools,
)
from loanloom.operators.schedules import COMPONENTS, is_fully_paid, penalty
from loanloom.operators.skew import (
    HotKeys,
    aggregate_partitioned,
    join_small_lookup,
    running_totals,
    estimate_task_count,
)
from loanloom.policy import AUDIT_TOLERANCE, SOFT, STRONG, SUCCESSFUL, WRITTEN_OFF

ACCOUNTING_IMBALANCE = "ACCOUNTING_IMBALANCE"
SCHEDULE_PRINCIPAL_MISMATCH = "SCHEDULE_PRINCIPAL_MISMATCH"
MISSING_CHARGE_OFF_AMOUNT = "MISSING_CHARGE_OFF_AMOUNT"
TRANSFER_PRICE_EXCEEDS_FACE = "TRANSFER_PRICE_EXCEEDS_FACE"
MISSING_OVERDUE_INTEREST = "MISSING_OVERDUE_INTEREST"

SAMPLE_SIZE = 10


def _money_difference(left: str, right: str) -> Column:
    return (col(left) - col(right)).cast(MONEY_TOTAL)


def compute_principal_balances(loans: DataFrame, schedule: DataFrame) -> DataFrame:
    """Every loan with its scheduled principal. It ``fails`` if that is absent or not the amount paid out."""
    scheduled = aggregate_partitioned(
        schedule, ["loan_id"], total("due_principal").alias("scheduled_principal_total")
    )
    return (
        loans.repartition(estimate_task_count(schedule), "loan_id")
        .join(scheduled, "loan_id", "left")
        .withColumn(
            "principal_difference",
            _money_difference("scheduled_principal_total", "disbursement_amount"),
        )
        .withColumn("fails", ~col("principal_difference").eqNullSafe(0))
    )


def find_principal_mismatches(
    loans: DataFrame, schedule: DataFrame, tolerance: Decimal = AUDIT_TOLERANCE
) -> DataFrame:
    """Loans without a schedule, or whose scheduled principal is off by even one cent."""
    beyond = F.abs(coalesce_zero("principal_difference")) > tolerance
    return (
        compute_principal_balances(loans, schedule)
        .filter("fails")
        .select(
            "loan_id",
            "disbursement_amount",
            "scheduled_principal_total",
            "principal_difference",
            beyond.alias("beyond_tolerance"),
        )
    )


def principal_mismatches(
    loans: DataFrame, schedule: DataFrame, tolerance: Decimal = AUDIT_TOLERANCE
) -> DataFrame:
    """Scheduled loans whose principal is off by more than the tolerance."""
    return (
        find_principal_mismatches(loans, schedule, tolerance)
        .filter("beyond_tolerance")
        .select(
            "loan_id",
            "disbursement_amount",
            col("scheduled_principal_total").alias("scheduled_total"),
            F.abs("principal_difference").alias("discrepancy"),
            *literal_columns(error_code=SCHEDULE_PRINCIPAL_MISMATCH, rule_type=STRONG),
        )
    )


def _sum_legs(ledger: DataFrame, *key: str) -> DataFrame:
    """Sums of legs. Callers pay only for those that they use."""
    return aggregate_partitioned(
        ledger,
        key,
        F.sum("debit_amount").alias("debit"),
        F.sum(expr("debit_amount - credit_amount")).alias("gap"),
        F.sum(coalesce_zero("signed_amount")).alias("signed"),
        F.min("transaction_date").alias("first_date"),
    )


def _debit_credit_totals() -> list[Column]:
    debit = col("debit")
    return [
        _as_money_total(debit, "total_debit"),
        _as_money_total(debit - col("gap"), "total_credit"),
    ]


def _as_money_total(value: Column, name: str) -> Column:
    return value.cast(MONEY_TOTAL).alias(name)


def compute_transaction_balances(ledger: DataFrame) -> DataFrame:
    """Every transaction with its ``first_date``. It ``fails`` if its sides differ or its signs do not cancel."""
    return _sum_legs(ledger, "transaction_id").withColumn(
        "fails", expr("gap != 0 OR signed != 0")
    )


def find_unbalanced_transactions(ledger: DataFrame) -> DataFrame:
    """Transactions that do not balance to the cent."""
    gaps = [
        _as_money_total(col("signed"), "net_signed_amount"),
        _as_money_total(col("gap"), "debit_credit_difference"),
    ]
    return (
        compute_transaction_balances(ledger)
        .filter("fails")
        .select("transaction_id", *_debit_credit_totals(), *gaps)
    )


def imbalances_by_loan(
    ledger: DataFrame, tolerance: Decimal = AUDIT_TOLERANCE
) -> DataFrame:
    """Transactions whose debits and credits under one loan differ by more than the tolerance."""
    key = ["transaction_id", "loan_id"]
    labels = literal_columns(error_code=ACCOUNTING_IMBALANCE, rule_type=STRONG)
    beyond = _sum_legs(ledger, *key).filter(F.abs("gap") > tolerance)
    return beyond.select(
        *key,
        *_debit_credit_totals(),
        _as_money_total(F.abs("gap"), "imbalance"),
        *labels,
    )


def find_component_mismatches(payments: DataFrame) -> DataFrame:
    """Payment rows whose total is not principal plus interest, or that lack one of the three."""
    return (
        payments.select(
            PAYMENT_ID,
            "loan_id",
            "repayment_total_amount",
            "repayment_principal",
            "repayment_interest",
        )
        .withColumn(
            "calculated_total",
            expr("repayment_principal + repayment_interest").cast(MONEY_TOTAL),
        )
        .withColumn(
            "repayment_difference",
            _money_difference("repayment_total_amount", "calculated_total"),
        )
        .filter(~col("repayment_difference").eqNullSafe(0))
    )


def find_overpaid_installments(schedule: DataFrame) -> DataFrame:
    """Installments on which more principal or more interest is recorded as paid than was due."""
    return schedule.filter(
        "paid_principal > due_principal OR paid_interest > due_interest"
    ).select(
        "loan_id",
        "installment_no",
        "due_principal",
        "paid_principal",
        "due_interest",
        "paid_interest",
    )


def missing_charge_offs(loans: DataFrame) -> DataFrame:
    """Written-off loans without a positive charge-off amount."""
    return loans.filter(
        (col("loan_status") == WRITTEN_OFF) & (coalesce_zero("charge_off_amount") <= 0)
    ).select(
        "loan_id",
        "loan_status",
        "charge_off_date",
        "charge_off_amount",
        *literal_columns(
            error_code=MISSING_CHARGE_OFF_AMOUNT,
            rule_type=STRONG,
            field="charge_off_amount",
        ),
    )


def sales_without_discount(transfers: DataFrame) -> DataFrame:
    """Distressed loans sold at or above their face value."""
    return transfers.filter("transfer_price >= face_value").select(
        "transfer_id",
        "loan_id",
        "transfer_type",
        "face_value",
        "transfer_price",
        *literal_columns(
            error_code=TRANSFER_PRICE_EXCEEDS_FACE,
            rule_type=STRONG,
            field="transfer_price",
        ),
    )


def missing_penalties(schedule: DataFrame) -> DataFrame:
    """Overdue installments on which no penalty was computed."""
    return schedule.filter(
        "installment_overdue_flag AND overdue_days > 0 AND overdue_interest_due = 0"
    ).select(
        "loan_id",
        "installment_no",
        "overdue_days",
        "overdue_interest_due",
        *literal_columns(
            error_code=MISSING_OVERDUE_INTEREST,
            rule_type=SOFT,
            field="overdue_interest_due",
        ),
    )


def find_schedule_inconsistencies(schedule: DataFrame, loans: DataFrame) -> DataFrame:
    """Where a stored schedule contradicts itself or its loan. Findings on a whole loan have no installment.

    A loan with a term and a booking date but no installments at all is incomplete too.
    """
    days = col("overdue_days")
    overdue = col("installment_overdue_flag")
    term = col("term_months")

    def findings(rows: DataFrame, **conditions: Column) -> DataFrame:
        return explode_failed_checks(
            rows, [(fails, {"error_code": code}) for code, fails in conditions.items()]
        )

    per_loan = schedule.groupBy("loan_id").agg(
        count("*").alias("count"),
        F.min("installment_no").alias("first"),
        F.max("installment_no").alias("last"),
        count_if("loan_overdue_flag").alias("flagged"),
        bool_or(overdue).alias("any_overdue"),
    )
    late = schedule.filter(overdue)
    lacks_all = isnull("count") & (term > 0) & isnotnull("accounting_date")
    parts = [
        findings(
            schedule,
            SETTLED_FLAG_MISMATCH=col("installment_settled_flag") != is_fully_paid(),
            OVERDUE_FLAG_MISMATCH=overdue != (days > 0),
        ),
        findings(
            HotKeys.find(late, "loan_id").join(
                late, loans, "inner", ["installment_no"]
            ),
            PENALTY_MISMATCH=col("overdue_interest_due") != penalty(days),
        ),
        findings(
            per_loan.join(loans, "loan_id", "full"),
            LOAN_FLAG_MISMATCH=col("flagged")
            != when(col("any_overdue"), col("count")).otherwise(0),
            INSTALLMENTS_INCOMPLETE=expr("first != 1 OR last != count")
            | (col("count") != term)
            | lacks_all,
        ),
    ]
    return union_by_name(parts).select("loan_id", "installment_no", "error_code")


def find_status_inconsistencies(loans: DataFrame, schedule: DataFrame) -> DataFrame:
    """Each stored status, charge-off date and charge-off amount that the loan's stored schedule does not bear out."""
    fields = ("loan_status", "charge_off_date", "charge_off_amount")
    implied = compute_loan_status(schedule).withColumnRenamed(
        "new_status", "loan_status"
    )
    pairs = [
        struct(
            *literal_columns(field=name),
            *[
                col(f"{side}.{name}").cast("string").alias(f"{side}_value")
                for side in ("stored", "implied")
            ],
        )
        for name in fields
    ]
    return (
        loans.alias("stored")
        .join(implied.alias("implied"), "loan_id")
        .select("loan_id", inline(array(*pairs)))
        .filter("stored_value IS DISTINCT FROM implied_value")
    )


def find_payments_exceeding_balance(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Successful payments that bring a loan's repaid principal above the amount paid out.

    Only loans whose payments, copies included, sum to more than that amount can have any. A sum finds
    these loans first, so that only their payments are put in order.
    """
    principal = col("repayment_principal")
    so_far = col("cumulative_principal")
    amount = col("disbursement_amount")
    repaid = payments.filter(has_status(SUCCESSFUL) & (principal > 0))
    suspects = (
        repaid.groupBy("loan_id")
        .agg(F.sum(principal).alias("at_most"))
        .join(loans, "loan_id")
        .filter(col("at_most") > amount)
        .select("loan_id", amount)
    )
    dated = repaid.select(PAYMENT_ID, "loan_id", "transaction_date", principal)
    candidates = join_small_lookup(dated, suspects, "loan_id", "inner", [PAYMENT_ID])
    return (
        running_totals(
            candidates,
            ["loan_id"],
            ["transaction_date", PAYMENT_ID],
            cumulative_principal=principal,
        )
        .filter(so_far > amount)
        .select(
            PAYMENT_ID,
            "loan_id",
            "transaction_date",
            principal,
            amount,
            so_far.cast(MONEY_TOTAL),
            least(principal, so_far - amount).cast(MONEY).alias("excess_principal"),
        )
    )


def find_schedule_payment_mismatches(
    schedule: DataFrame, payments: DataFrame
) -> DataFrame:
    """Loans whose schedule shows other paid amounts than their successful payments brought in."""
    successful = deduplicate_payments(
        payments.filter(has_status(SUCCESSFUL)),
        "loan_id",
        *[f"repayment_{c}" for c in COMPONENTS],
    )
    paid = schedule.groupBy("loan_id").agg(
        *[F.sum(f"paid_{c}").alias(f"paid_{c}") for c in COMPONENTS]
    )
    measures = []
    for c in COMPONENTS:
        received = coalesce_zero(f"{c}_pool")
        applied = coalesce_zero(f"paid_{c}")
        gap = (received - applied).cast(MONEY_TOTAL)
        measures += [
            received.alias(f"received_{c}"),
            applied.alias(f"applied_{c}"),
            gap.alias(f"{c}_gap"),
        ]
    both_sides = aggregate_pools(successful).join(paid, "loan_id", "full")
    return both_sides.select("loan_id", *measures).filter(
        "principal_gap != 0 OR interest_gap != 0"
    )


def find_cash_mismatches(
    ledger: DataFrame,
    loans: DataFrame,
    payments: DataFrame,
    transfers: DataFrame,
    posted_through: date,
) -> DataFrame:
    """Transactions on which the cash account and the event behind it disagree, or one of them is missing.

    What is dated after ``posted_through`` is left out on both sides; what is undated counts.
    """

    def side(rows: DataFrame, identity: str, day: str, **amount: str) -> DataFrame:
        in_period = rows.filter(isnull(day) | (col(day) <= posted_through))
        return in_period.selectExpr(
            f"{identity} AS transaction_id", *[f"{v} AS {k}" for k, v in amount.items()]
        )

    receipts = deduplicate_payments(
        payments.filter(has_status(SUCCESSFUL)),
        "accounting_date",
        "repayment_total_amount",
    )
    cash_legs = ledger.filter(col("account_code") == CASH)
    movements = [
        side(
            loans,
            "disbursement_id",
            "accounting_date",
            source_amount="-disbursement_amount",
        ),
        side(
            receipts,
            PAYMENT_ID,
            "accounting_date",
            source_amount="coalesce(repayment_total_amount, 0)",
        ),
        side(transfers, "transfer_id", "transfer_date", source_amount="transfer_price"),
        side(
            cash_legs,
            "transaction_id",
            "accounting_date",
            ledger_amount="debit_amount - credit_amount",
        ),
    ]
    source = col("source_amount")
    posted = col("ledger_amount")
    finding = (
        when(posted.isNull(), "NOT_POSTED")
        .when(source.isNull(), "NO_SOURCE")
        .otherwise("AMOUNT_DIFFERS")
    )
    return (
        union_by_name(movements)
        .groupBy("transaction_id")
        .agg(
            *[
                F.sum(name).cast(MONEY_TOTAL).alias(name)
                for name in ("source_amount", "ledger_amount")
            ]
        )
        .filter(~source.eqNullSafe(posted))
        .withColumn("finding", finding)
    )


def build_consistency_checks(
    loans: DataFrame, schedule: DataFrame, payments: DataFrame, ledger: DataFrame
) -> dict[str, DataFrame]:
    """The failures of the four checks that decide whether the book is consistent, each with a ``row_key``."""
    checks = {
        "Principal Balance Check": (
            find_principal_mismatches(loans, schedule),
            ["loan_id"],
        ),
        "Accounting Balance Check": (
            find_unbalanced_transactions(ledger),
            ["transaction_id"],
        ),
        "Repayment Amount Check": (find_component_mismatches(payments), [PAYMENT_ID]),
        "Repayment Schedule Payment Check": (
            find_overpaid_installments(schedule),
            ["loan_id", "installment_no"],
        ),
    }
    return {
        name: failures.withColumn("row_key", format_key(key))
        for name, (failures, key) in checks.items()
    }


def union_failures(checks: Mapping[str, DataFrame]) -> DataFrame:
    """The failures of several checks in one table, each with its own columns as JSON ``details``."""
    return union_by_name(
        rows.select(
            *literal_columns(check_name=name),
            "row_key",
            to_json(struct("*").dropFields("row_key")).alias("details"),
        )
        for name, rows in checks.items()
    )


def sample_failures(failures: DataFrame) -> DataFrame:
    """The first few failures of each check. Every task drops the rest before the shuffle."""
    place = row_number().over(Window.partitionBy("check_name").orderBy("row_key"))
    return (
        failures.withColumn("place", place)
        .filter(col("place") <= SAMPLE_SIZE)
        .drop("place")
    )


def verdict(check_names: Sequence[str], failures: DataFrame) -> DataFrame:
    """One row per check, passed or not, with its count, sample keys and the verdict on all checks."""
    names = create_literal_df(
        failures.sparkSession,
        [{"check_name": name} for name in check_names],
        "check_name string",
    )
    facts = union_by_name(
        [names, failures.groupBy("check_name").count(), sample_failures(failures)]
    )
    issue_count = coalesce_zero(F.sum("count"))
    return facts.groupBy("check_name").agg(
        issue_count.alias("issue_count"),
        (issue_count == 0).alias("passed"),
        lit(failures.isEmpty()).alias("all_passed"),
        sort_array(collect_list("row_key")).alias("sample_keys"),
    )
