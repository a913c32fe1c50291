"""DuckDB SQL reference implementations of the ledger queries."""

from loanloom.queries.servicing_sql import (
    DECLINING_BALANCE_SCHEDULE,
    MERGE_PAYMENT_FEED,
    SERVICED_SCHEDULE,
    build_transfers_sql,
    build_serviced_schedule_sql,
    build_loan_standing_sql,
    build_loan_status_sql,
)
from loanloom.queries.shared_sql import IS_APPLICABLE, month, total, union_all


def _legs_sql(
    events: str,
    transaction_type: str,
    id_expr: str,
    date_column: str | None,
    legs: list[tuple[str, ...]],
) -> str:
    """Build SQL that expands each event into one ledger entry per applicable leg.

    Each leg is a tuple of (entry ID suffix, account code, debit, credit), optionally followed by filter conditions.
    """
    entries_sql = union_all(
        f"""SELECT {id_expr} AS transaction_id, loan_id, {date_column or "transaction_date"} AS transaction_date,
                   {date_column or "accounting_date"} AS accounting_date, '{suffix}' AS suffix, '{account}' AS account_code,
                   ({debit})::DECIMAL(15,2) AS debit_amount, ({credit})::DECIMAL(15,2) AS credit_amount
            FROM events WHERE {" AND ".join(conditions) or "true"}"""
        for suffix, account, debit, credit, *conditions in legs
    )
    return f"""
WITH events AS (FROM {events})
SELECT 'AE_' || transaction_id || '_' || suffix AS entry_id, transaction_id, loan_id, '{transaction_type}' AS transaction_type,
       transaction_date, accounting_date, account_code, account_name, debit_amount, credit_amount,
       (debit_amount - credit_amount)::DECIMAL(15,2) AS signed_amount
FROM ({entries_sql}) LEFT JOIN chart_of_accounts USING (account_code)"""


def disbursement_legs(loans: str) -> str:
    legs = [
        ("DR", "1301", "disbursement_amount", "0"),
        ("CR", "1002", "0", "disbursement_amount"),
    ]
    return _legs_sql(loans, "disbursement", "disbursement_id", None, legs)


def accrual_legs(schedule: str) -> str:
    legs = [("DR", "1320", "due_interest", "0"), ("CR", "4610", "0", "due_interest")]
    return _legs_sql(
        schedule,
        "interest_accrual",
        "printf('ACCRUAL_%s_%02d', loan_id, installment_no)",
        "due_date",
        legs,
    )


def penalty_legs(schedule: str) -> str:
    legs = [
        ("DR", "1321", "overdue_interest_due", "0"),
        ("CR", "4611", "0", "overdue_interest_due"),
    ]
    id_expr = "printf('OD_ACCRUAL_%s_%02d', loan_id, installment_no)"
    return _legs_sql(
        f"{schedule} WHERE overdue_interest_due > 0",
        "overdue_interest_accrual",
        id_expr,
        "due_date",
        legs,
    )


def repayment_legs(payments: str) -> str:
    legs = [
        ("DR_BANK", "1002", "repayment_total_amount", "0"),
        ("CR_PRINCIPAL", "1301", "0", "repayment_principal"),
        ("CR_INTEREST", "1320", "0", "repayment_interest"),
    ]
    events = f"(SELECT DISTINCT * FROM {payments}) WHERE {IS_APPLICABLE}"
    return _legs_sql(events, "repayment", "repayment_transaction_id", None, legs)


def charge_off_legs(loans: str) -> str:
    legs = [
        ("DR", "7111", "charge_off_amount", "0"),
        ("CR", "1301", "0", "charge_off_amount"),
    ]
    events = (
        f"{loans} WHERE loan_status = 'written_off' AND charge_off_amount IS NOT NULL"
    )
    return _legs_sql(
        events, "charge_off", "'CHARGEOFF_' || loan_id", "charge_off_date", legs
    )


def transfer_legs(transfers: str) -> str:
    legs = [
        ("DR_BANK", "1002", "transfer_price", "0"),
        ("CR_LOAN", "1301", "0", "face_value"),
        (
            "DR_LOSS",
            "7120",
            "face_value - transfer_price",
            "0",
            "transfer_price < face_value",
        ),
        (
            "CR_GAIN",
            "6013",
            "0",
            "transfer_price - face_value",
            "transfer_price > face_value",
        ),
    ]
    return _legs_sql(transfers, "loan_transfer", "transfer_id", "transfer_date", legs)


def _serviced_book_cte(schedule: str, charge_off_days: int) -> str:
    statuses_sql = build_loan_status_sql("FROM serviced", charge_off_days)
    return f"WITH serviced AS ({schedule}), statuses AS ({statuses_sql}), sales AS ({build_transfers_sql('FROM statuses')})"


def _unposted_sql(entries_sql: str) -> str:
    return f"SELECT * FROM ({entries_sql}) WHERE transaction_id NOT IN (SELECT transaction_id FROM accounting_entries)"


POST_DISBURSEMENTS = _unposted_sql(disbursement_legs("loan_transactions"))
POST_INTEREST_ACCRUALS = _unposted_sql(accrual_legs("repayment_schedule"))
POST_OVERDUE_ACCRUALS = _unposted_sql(penalty_legs("repayment_schedule"))
POST_REPAYMENTS = _unposted_sql(repayment_legs("repayment_transactions"))
POST_CHARGE_OFFS = _unposted_sql(charge_off_legs("loan_transactions"))
POST_TRANSFERS = _unposted_sql(transfer_legs("loan_transfers"))

_SERVICED_BOOK_CTE = _serviced_book_cte(SERVICED_SCHEDULE, 120)
_ALL_LEGS = union_all(
    [
        disbursement_legs("boarded_loans"),
        accrual_legs("serviced"),
        penalty_legs("serviced"),
        repayment_legs("payment_feed SEMI JOIN boarded_loans USING (loan_id)"),
        charge_off_legs("statuses"),
        transfer_legs("sales"),
    ]
)

GENERAL_LEDGER = f"{_SERVICED_BOOK_CTE}\n{_ALL_LEGS}"

LOAN_SERVICING_JOB = f"""{_SERVICED_BOOK_CTE},
installments AS (
    SELECT loan_id, count(installment_no) AS installment_count, {total("paid_principal")} AS paid_principal,
           {total("paid_interest")} AS paid_interest, {total("overdue_interest_due")} AS overdue_interest_due
    FROM boarded_loans LEFT JOIN serviced USING (loan_id) GROUP BY loan_id
), legs AS (
    SELECT loan_id, count(*) AS ledger_legs, {total("debit_amount")} AS total_debit,
           {total("credit_amount")} AS total_credit
    FROM ({_ALL_LEGS}) GROUP BY loan_id
)
SELECT loan_id, loan_status, charge_off_date, charge_off_amount, installment_count, paid_principal, paid_interest,
       overdue_interest_due, transfer_type, transfer_price, ledger_legs, total_debit, total_credit
FROM statuses JOIN installments USING (loan_id) JOIN legs USING (loan_id) LEFT JOIN sales USING (loan_id)"""

_LOAN_TOTALS = f"""
FROM statuses LEFT JOIN sales USING (loan_id)
JOIN (SELECT loan_id, sum(debit_amount) AS debits FROM ({_ALL_LEGS}) GROUP BY ALL) USING (loan_id)
LEFT JOIN (
    SELECT loan_id, sum(due_interest) AS interest, sum(overdue_interest_due) AS penalty FROM serviced GROUP BY ALL
) USING (loan_id)"""
_CHANGE_COLUMNS = ", ".join(
    f"(coalesce(p.{column}, 0) - coalesce(s.{column}, 0))::DECIMAL(25,2) AS {metric}_change"
    for metric, column in [
        ("interest", "interest"),
        ("penalty", "penalty"),
        ("charge_off", "charge_off_amount"),
        ("proceeds", "transfer_price"),
        ("debit", "debits"),
    ]
)
_PROPOSED_BOOK_CTE = _serviced_book_cte(
    build_serviced_schedule_sql(
        DECLINING_BALANCE_SCHEDULE, "boarded_loans", multiplier="2"
    ),
    90,
)

POLICY_IMPACT_JOB = f"""
SELECT loan_id, s.loan_status AS standard_status, p.loan_status AS proposed_status,
       p.charge_off_date AS proposed_charge_off_date, {_CHANGE_COLUMNS}
FROM ({_SERVICED_BOOK_CTE} {_LOAN_TOTALS}) s JOIN ({_PROPOSED_BOOK_CTE} {_LOAN_TOTALS}) p USING (loan_id)"""

_CLOSE_DATE = "DATE '2026-04-30'"
_BOOKED_INSTALLMENTS = (
    "FROM repayment_schedule SEMI JOIN loan_transactions USING (loan_id)"
)
_REQUIRED_LEGS = union_all(
    [
        disbursement_legs("loan_transactions"),
        accrual_legs("restated"),
        penalty_legs("restated"),
        repayment_legs("received"),
        charge_off_legs("closing"),
        transfer_legs("loan_transfers"),
    ]
)

MONTH_END_CLOSE_JOB = f"""
WITH received AS (FROM ({MERGE_PAYMENT_FEED}) WHERE {IS_APPLICABLE} AND transaction_date <= {_CLOSE_DATE}),
restated AS ({build_serviced_schedule_sql(_BOOKED_INSTALLMENTS, "loan_transactions", "FROM received", _CLOSE_DATE)}),
closing AS (SELECT *, new_status AS loan_status FROM ({build_loan_standing_sql("FROM restated")})),
legs AS (
    SELECT *, debit_amount - credit_amount AS net
    FROM (SELECT *, true AS is_required FROM ({_REQUIRED_LEGS}) UNION ALL SELECT *, false FROM accounting_entries)
    SEMI JOIN closing USING (loan_id) WHERE coalesce(accounting_date <= {_CLOSE_DATE}, true)
), sums AS (
    SELECT loan_id, transaction_id, account_code, {total("if(is_required, net, 0)")} AS required_amount,
           {total("if(is_required, 0, net)")} AS posted_amount
    FROM legs GROUP BY ALL
)
SELECT *, (required_amount - posted_amount)::DECIMAL(25,2) AS adjustment,
       sum(required_amount) OVER (PARTITION BY transaction_id) <> 0 AS is_held
FROM sums QUALIFY adjustment <> 0"""

TRIAL_BALANCE = f"""
SELECT account_code, month, account_name, account_type, total_debit, total_credit,
       (total_debit - total_credit)::DECIMAL(25,2) AS net_change,
       if(month IS NULL, NULL, sum(total_debit - total_credit) OVER so_far)::DECIMAL(25,2) AS closing_balance
FROM (
    SELECT account_code, {month("accounting_date")} AS month, {total("debit_amount")} AS total_debit,
           {total("credit_amount")} AS total_credit
    FROM accounting_entries GROUP BY ALL
) LEFT JOIN chart_of_accounts USING (account_code)
WINDOW so_far AS (PARTITION BY account_code, month IS NULL ORDER BY month)"""
