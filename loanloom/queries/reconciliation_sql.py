"""DuckDB SQL reference implementations of the reconciliation queries."""

from loanloom.queries.intake_sql import (
    DUPLICATE_DISBURSEMENT_IDS,
    ERRORS,
    FIRST_MISSING_FIELD,
)
from loanloom.queries.servicing_sql import build_loan_standing_sql
from loanloom.queries.shared_sql import round_divide_sql, total, union_all

_SUCCESSFUL = "(SELECT DISTINCT * FROM repayment_transactions WHERE payment_status = 'successful')"

PRINCIPAL_BALANCE_CHECK = f"""
SELECT loan_id, disbursement_amount, scheduled AS scheduled_principal_total,
       (scheduled - disbursement_amount)::DECIMAL(25,2) AS principal_difference,
       coalesce(abs(scheduled - disbursement_amount) > 0.01, false) AS beyond_tolerance
FROM loan_transactions
LEFT JOIN (SELECT loan_id, {total("due_principal")} AS scheduled FROM repayment_schedule GROUP BY loan_id)
USING (loan_id)
WHERE scheduled IS DISTINCT FROM disbursement_amount"""

SCHEDULE_PRINCIPAL_MISMATCH = f"""
SELECT loan_id, disbursement_amount, scheduled_principal_total AS scheduled_total,
       abs(principal_difference) AS discrepancy, 'SCHEDULE_PRINCIPAL_MISMATCH' AS error_code, 'strong' AS rule_type
FROM ({PRINCIPAL_BALANCE_CHECK}) WHERE beyond_tolerance"""

ACCOUNTING_BALANCE_CHECK = f"""
SELECT transaction_id, {total("debit_amount")} AS total_debit, {total("credit_amount")} AS total_credit,
       {total("signed_amount")} AS net_signed_amount, {total("debit_amount - credit_amount")} AS debit_credit_difference
FROM accounting_entries GROUP BY transaction_id HAVING debit_credit_difference <> 0 OR net_signed_amount <> 0"""

ACCOUNTING_IMBALANCE_BY_LOAN = f"""
SELECT *, 'ACCOUNTING_IMBALANCE' AS error_code, 'strong' AS rule_type
FROM (
    SELECT transaction_id, loan_id, {total("debit_amount")} AS total_debit, {total("credit_amount")} AS total_credit,
           abs({total("debit_amount - credit_amount")}) AS imbalance
    FROM accounting_entries GROUP BY ALL
) WHERE imbalance > 0.01"""

REPAYMENT_COMPONENTS_CHECK = """
SELECT repayment_transaction_id, loan_id, repayment_total_amount, repayment_principal, repayment_interest,
       (repayment_principal + repayment_interest)::DECIMAL(25,2) AS calculated_total,
       (repayment_total_amount - calculated_total)::DECIMAL(25,2) AS repayment_difference
FROM repayment_transactions WHERE repayment_difference IS DISTINCT FROM 0"""

OVERPAID_INSTALLMENTS = """
SELECT loan_id, installment_no, due_principal, paid_principal, due_interest, paid_interest
FROM repayment_schedule WHERE greatest(paid_principal - due_principal, paid_interest - due_interest) > 0"""


def _build_findings_sql(
    columns: str, source_sql: str, error_code: str, severity: str, field: str
) -> str:
    return f"SELECT {columns}, '{error_code}' AS error_code, '{severity}' AS rule_type, '{field}' AS field FROM {source_sql}"


MISSING_CHARGE_OFF = _build_findings_sql(
    "loan_id, loan_status, charge_off_date, charge_off_amount",
    "loan_transactions WHERE loan_status = 'written_off' AND (charge_off_amount > 0) IS NOT TRUE",
    "MISSING_CHARGE_OFF_AMOUNT",
    "strong",
    "charge_off_amount",
)

TRANSFER_ABOVE_FACE = _build_findings_sql(
    "transfer_id, loan_id, transfer_type, face_value, transfer_price",
    "loan_transfers WHERE transfer_price >= face_value",
    "TRANSFER_PRICE_EXCEEDS_FACE",
    "strong",
    "transfer_price",
)

MISSING_OVERDUE_INTEREST = _build_findings_sql(
    "loan_id, installment_no, overdue_days, overdue_interest_due",
    "repayment_schedule WHERE installment_overdue_flag AND overdue_days > 0 AND overdue_interest_due = 0",
    "MISSING_OVERDUE_INTEREST",
    "soft",
    "overdue_interest_due",
)

_PENALTY = round_divide_sql(
    "(due_principal - paid_principal)::DECIMAL(25,2) * interest_rate * 1.5 * overdue_days",
    "365",
)

SCHEDULE_INTEGRITY_AUDIT = f"""
WITH installments AS (FROM repayment_schedule LEFT JOIN loan_transactions USING (loan_id))
SELECT loan_id, installment_no, 'SETTLED_FLAG_MISMATCH' AS error_code FROM installments
WHERE installment_settled_flag <> (paid_principal >= due_principal AND paid_interest >= due_interest)
UNION SELECT loan_id, installment_no, 'OVERDUE_FLAG_MISMATCH' FROM installments
WHERE installment_overdue_flag <> (overdue_days > 0)
UNION SELECT loan_id, installment_no, 'PENALTY_MISMATCH' FROM installments
WHERE installment_overdue_flag AND overdue_interest_due <> {_PENALTY}
UNION SELECT loan_id, NULL, 'LOAN_FLAG_MISMATCH' FROM installments
QUALIFY loan_overdue_flag <> bool_or(installment_overdue_flag) OVER (PARTITION BY loan_id)
UNION SELECT loan_id, NULL, 'INSTALLMENTS_INCOMPLETE' FROM installments GROUP BY loan_id, term_months
HAVING list(installment_no ORDER BY installment_no) <> generate_series(1, coalesce(term_months, count(*)))
UNION SELECT loan_id, NULL, 'INSTALLMENTS_INCOMPLETE'
FROM loan_transactions ANTI JOIN repayment_schedule USING (loan_id)
WHERE term_months > 0 AND accounting_date IS NOT NULL"""

STATUS_CONSISTENCY_AUDIT = union_all(
    f"""SELECT loan_id, '{stored_column}' AS field, l.{stored_column}::VARCHAR AS stored_value, s.{derived_column}::VARCHAR AS implied_value
        FROM loan_transactions l JOIN ({build_loan_standing_sql("FROM repayment_schedule")}) s USING (loan_id)
        WHERE l.{stored_column} IS DISTINCT FROM s.{derived_column}"""
    for stored_column, derived_column in [
        ("loan_status", "new_status"),
        ("charge_off_date", "charge_off_date"),
        ("charge_off_amount", "charge_off_amount"),
    ]
)

REPAYMENT_EXCEEDS_BALANCE = f"""
SELECT *, least(repayment_principal, cumulative_principal - disbursement_amount)::DECIMAL(15,2) AS excess_principal
FROM (
    SELECT repayment_transaction_id, loan_id, p.transaction_date, repayment_principal, disbursement_amount,
           (sum(repayment_principal) OVER so_far)::DECIMAL(25,2) AS cumulative_principal
    FROM {_SUCCESSFUL} p JOIN loan_transactions USING (loan_id) WHERE repayment_principal > 0
    WINDOW so_far AS (PARTITION BY loan_id ORDER BY p.transaction_date, repayment_transaction_id)
) WHERE cumulative_principal > disbursement_amount"""

SCHEDULE_PAYMENT_TIEOUT = f"""
SELECT loan_id, COLUMNS(* EXCLUDE loan_id)::DECIMAL(25,2)
FROM (
    SELECT loan_id, coalesce(r.p, 0) AS received_principal, coalesce(a.p, 0) AS applied_principal,
           received_principal - applied_principal AS principal_gap,
           coalesce(r.i, 0) AS received_interest, coalesce(a.i, 0) AS applied_interest,
           received_interest - applied_interest AS interest_gap
    FROM (SELECT loan_id, sum(repayment_principal) AS p, sum(repayment_interest) AS i FROM {_SUCCESSFUL} GROUP BY 1) r
    FULL JOIN (SELECT loan_id, sum(paid_principal) AS p, sum(paid_interest) AS i FROM repayment_schedule GROUP BY 1) a
    USING (loan_id)
) WHERE principal_gap <> 0 OR interest_gap <> 0"""

CASH_TIEOUT = f"""
WITH events(transaction_id, amount, day) AS (
    SELECT disbursement_id, -disbursement_amount, accounting_date FROM loan_transactions
    UNION ALL SELECT repayment_transaction_id, repayment_total_amount, accounting_date FROM {_SUCCESSFUL}
    UNION ALL SELECT transfer_id, transfer_price, transfer_date FROM loan_transfers
), sources AS (
    SELECT transaction_id, {total("amount")} AS source_amount
    FROM events WHERE (day > DATE '2026-02-28') IS NOT TRUE GROUP BY transaction_id
), cash AS (
    SELECT transaction_id, {total("debit_amount - credit_amount")} AS ledger_amount FROM accounting_entries
    WHERE account_code = '1002' AND (accounting_date > DATE '2026-02-28') IS NOT TRUE GROUP BY transaction_id
)
SELECT *, CASE WHEN ledger_amount IS NULL THEN 'NOT_POSTED' WHEN source_amount IS NULL THEN 'NO_SOURCE'
               ELSE 'AMOUNT_DIFFERS' END AS finding
FROM sources FULL JOIN cash USING (transaction_id) WHERE source_amount IS DISTINCT FROM ledger_amount"""

_CHECK_RESULTS = union_all(
    f"""SELECT '{check_name}' AS check_name, count(*) AS issue_count, coalesce(min({key_expr}, 10), []) AS sample_keys
        FROM ({failures_sql})"""
    for check_name, key_expr, failures_sql in [
        ("Principal Balance Check", "loan_id", PRINCIPAL_BALANCE_CHECK),
        ("Accounting Balance Check", "transaction_id", ACCOUNTING_BALANCE_CHECK),
        (
            "Repayment Amount Check",
            "repayment_transaction_id",
            REPAYMENT_COMPONENTS_CHECK,
        ),
        (
            "Repayment Schedule Payment Check",
            "loan_id || ':' || installment_no",
            OVERPAID_INSTALLMENTS,
        ),
    ]
)

RECONCILIATION_JOB = f"""
SELECT check_name, issue_count, issue_count = 0 AS passed, sum(issue_count) OVER () = 0 AS all_passed, sample_keys
FROM ({_CHECK_RESULTS})"""

AUDIT_RULES_JOB = f"WITH errors AS ({ERRORS})\n" + union_all(
    f"""SELECT '{rule_id}' AS rule_id, '{severity}' AS rule_type, '{error_code}' AS error_code, count(*) AS finding_count
        FROM ({findings_sql or f"FROM errors WHERE error_code = '{error_code}'"})"""
    for rule_id, severity, error_code, findings_sql in [
        ("V-001", "strong", "MISSING_REQUIRED_FIELD", FIRST_MISSING_FIELD),
        ("V-002", "strong", "INVALID_AMOUNT", None),
        ("V-003", "strong", "INVALID_INTEREST_RATE", None),
        ("V-004", "strong", "INVALID_DISBURSEMENT_ID_FORMAT", None),
        ("V-005", "strong", "DUPLICATE_IN_BATCH", DUPLICATE_DISBURSEMENT_IDS),
        ("V-006", "strong", "DUPLICATE_WITH_HISTORY", None),
        ("V-007", "strong", "ACCOUNTING_IMBALANCE", ACCOUNTING_IMBALANCE_BY_LOAN),
        ("V-008", "strong", "SCHEDULE_PRINCIPAL_MISMATCH", SCHEDULE_PRINCIPAL_MISMATCH),
        ("V-009", "strong", "MISSING_CHARGE_OFF_AMOUNT", MISSING_CHARGE_OFF),
        ("V-010", "strong", "TRANSFER_PRICE_EXCEEDS_FACE", TRANSFER_ABOVE_FACE),
        (
            "V-101",
            "soft",
            "MISSING_OPTIONAL_FIELD",
            "FROM loan_transactions_incoming WHERE coalesce(region, '') = ''",
        ),
        ("V-102", "soft", "MISSING_OVERDUE_INTEREST", MISSING_OVERDUE_INTEREST),
    ]
)
