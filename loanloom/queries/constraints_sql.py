"""DuckDB reference SQL for the constraint queries."""

from loanloom.queries.shared_sql import (
    is_blank_sql,
    is_numeric_sql,
    strip_sql,
    union_all,
)
from loanloom.sources.schemas import CORE_TABLES

_ROW_KEYS = {
    "loan_transactions": "disbursement_id",
    "repayment_schedule": "loan_id || ':' || installment_no",
    "repayment_transactions": "repayment_transaction_id",
    "accounting_entries": "entry_id",
    "loan_transfers": "transfer_id",
}

# The limits are deliberately duplicated here so that these queries also verify the schema definitions.
_MAX_WIDTH = """CASE
    WHEN column_name = 'region' THEN 5
    WHEN column_name IN ('account_code', 'transfer_type') THEN 10
    WHEN column_name IN ('loan_id', 'customer_id', 'loan_status', 'payment_status', 'transfer_id') THEN 20
    WHEN column_name IN ('disbursement_id', 'source_system', 'transaction_type') THEN 30
    WHEN column_name = 'repayment_transaction_id' THEN 40
    WHEN column_name = 'transaction_id' THEN 50
    WHEN column_name IN ('entry_id', 'account_name', 'counterparty') THEN 60 END"""

LOAN_CHECKS = {
    "disbursement_id": "disbursement_id LIKE 'DISB' || repeat('_', 14)",
    "source_system": "source_system IN ('internal_core', 'partner_platform')",
    "disbursement_amount": "disbursement_amount > 0",
    "interest_rate": "interest_rate > 0 AND interest_rate <= 0.36",
    "term_months": "term_months > 0",
    "loan_status": "loan_status IN ('active', 'closed', 'defaulted', 'written_off')",
}


def _non_negative_checks(column_names: str) -> dict[str, str]:
    return {column: f"{column} >= 0" for column in column_names.split()}


_CHECKS = {
    "loan_transactions": LOAN_CHECKS,
    "repayment_schedule": _non_negative_checks(
        "due_principal paid_principal due_interest paid_interest"
        " overdue_days overdue_interest_due overdue_interest_paid"
    ),
    "repayment_transactions": {
        "repayment_total_amount": "repayment_total_amount > 0",
        **_non_negative_checks("repayment_principal repayment_interest"),
        "payment_status": "payment_status IN ('successful', 'failed', 'reversed')",
    },
    "accounting_entries": {
        **_non_negative_checks("debit_amount credit_amount"),
        "transaction_type": """transaction_type IN ('disbursement', 'interest_accrual', 'overdue_interest_accrual',
                                                    'repayment', 'charge_off', 'loan_transfer')""",
    },
    "loan_transfers": {
        "transfer_type": "transfer_type IN ('NPL', 'ABS')",
        "face_value": "face_value > 0",
        "transfer_price": "transfer_price > 0",
        "discount_rate": "discount_rate >= 0 AND discount_rate < 1",
    },
}

# Unpivot the core tables to one row per cell, with values cast to strings.
_CELLS = union_all(
    f"""SELECT '{table}' AS table_name, * FROM (SELECT {key} AS row_key, COLUMNS(*)::VARCHAR FROM {table})
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_key)))"""
    for table, key in _ROW_KEYS.items()
)

REQUIRED_AND_WIDTH_AUDIT = f"""
SELECT DISTINCT table_name, row_key, column_name, if(cell IS NULL, 'NOT_NULL', 'TOO_LONG') AS violation
FROM ({_CELLS})
WHERE (cell IS NULL AND column_name NOT IN ('region', 'charge_off_date', 'charge_off_amount'))
   OR length(cell) > {_MAX_WIDTH}"""

CHECK_CONSTRAINT_AUDIT = union_all(
    f"""SELECT DISTINCT '{table}' AS table_name, {_ROW_KEYS[table]} AS row_key, '{column}' AS column_name
        FROM {table} WHERE NOT ({condition})"""
    for table, checks in _CHECKS.items()
    for column, condition in checks.items()
)

UNIQUE_KEY_AUDIT = union_all(
    f"""SELECT '{table}' AS table_name, '{constraint_name}' AS constraint_name, {key} AS key_value, count(*) AS occurrence_count
        FROM {table} GROUP BY key_value HAVING count(*) > 1"""
    for table, constraint_name, key in [
        *[(table, f"pk_{table}", key) for table, key in _ROW_KEYS.items()],
        ("loan_transactions", "uq_loan_id", "loan_id"),
        ("loan_transfers", "uq_transfer_loan", "loan_id"),
    ]
)

FOREIGN_KEY_AUDIT = union_all(
    f"""SELECT DISTINCT '{table}' AS table_name, '{constraint_name}' AS constraint_name, {_ROW_KEYS[table]} AS row_key, loan_id
        FROM {table} WHERE loan_id NOT IN (SELECT loan_id FROM loan_transactions)"""
    for table, constraint_name in [
        ("repayment_schedule", "fk_schedule_loan"),
        ("repayment_transactions", "fk_repay_loan"),
        ("accounting_entries", "fk_entry_loan"),
        ("loan_transfers", "fk_transfer_loan"),
    ]
)

COLUMN_TYPE_AUDIT = f"""
WITH cells AS (
    SELECT *, {strip_sql("raw_value")} AS cell FROM (SELECT * EXCLUDE batch_date FROM loan_transactions_incoming)
    UNPIVOT (raw_value FOR column_name IN (COLUMNS(* EXCLUDE row_index)))
)
SELECT row_index, column_name,
       CASE WHEN length(raw_value) > {_MAX_WIDTH} THEN 'TOO_LONG'
            WHEN column_name IN ('transaction_date', 'accounting_date')
                 AND (regexp_full_match(cell, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                      AND try_cast(cell AS DATE) >= DATE '0001-01-01') IS NOT TRUE THEN 'NOT_A_DATE'
            WHEN column_name = 'term_months'
                 AND (NOT regexp_full_match(cell, '[+-]?[0-9]+') OR try_cast(cell AS INTEGER) IS NULL)
                 THEN 'NOT_AN_INTEGER'
            WHEN column_name IN ('disbursement_amount', 'interest_rate') AND NOT {is_numeric_sql("cell")} THEN 'NOT_A_NUMBER'
            WHEN column_name = 'disbursement_amount' AND try_cast(cell AS DECIMAL(15,2)) IS NULL THEN 'OUT_OF_RANGE'
            WHEN column_name = 'interest_rate' AND try_cast(cell AS DECIMAL(6,4)) IS NULL THEN 'OUT_OF_RANGE'
       END AS violation,
       raw_value
FROM cells WHERE NOT {is_blank_sql("raw_value")} AND violation IS NOT NULL"""

DICTIONARY_RULES_AUDIT = """
SELECT 'MISSING_CHARGE_OFF_DATE' AS error_code, 'loan_transactions' AS table_name, loan_id AS row_key, loan_id
FROM loan_transactions WHERE loan_status = 'written_off' AND charge_off_date IS NULL
UNION
SELECT 'UNKNOWN_ACCOUNT', 'accounting_entries', entry_id, loan_id
FROM accounting_entries WHERE account_code NOT IN (SELECT account_code FROM chart_of_accounts)
UNION
SELECT 'DISCOUNT_MISMATCH', 'loan_transfers', transfer_id, loan_id
FROM loan_transfers
WHERE face_value <> 0
  AND abs((1 - discount_rate) * face_value::DECIMAL(25,2) - transfer_price) * 10000 > abs(face_value)
UNION
SELECT 'INELIGIBLE_TRANSFER', 'loan_transfers', transfer_id, loan_id
FROM loan_transfers JOIN loan_transactions USING (loan_id)
WHERE NOT (transfer_type = 'NPL' AND loan_status = 'written_off'
           OR transfer_type = 'ABS' AND loan_status = 'defaulted')"""

TABLE_CENSUS = """
SELECT 'loan_transactions' AS table_name, loan_status AS category, count(*) AS row_count
FROM loan_transactions GROUP BY ROLLUP (loan_status)
UNION ALL SELECT 'repayment_schedule', installment_overdue_flag::VARCHAR, count(*)
FROM repayment_schedule GROUP BY ROLLUP (installment_overdue_flag)
UNION ALL SELECT 'repayment_transactions', payment_status, count(*)
FROM repayment_transactions GROUP BY ROLLUP (payment_status)
UNION ALL SELECT 'loan_transfers', transfer_type, count(*) FROM loan_transfers GROUP BY ROLLUP (transfer_type)
UNION ALL SELECT 'accounting_entries', NULL, count(*) FROM accounting_entries"""

_NUMERIC_EXPR_BY_TYPE = {
    "string": "length(nullif({}, ''))",
    "boolean": "{}::INTEGER",
    "date": "{} - DATE '1970-01-01'",
}

CORE_CSV_ROUND_TRIP = union_all(
    f"""SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
               count(*) - count(number) AS null_count, coalesce(sum(number), 0)::DECIMAL(38,4) AS control_total
        FROM (SELECT {_NUMERIC_EXPR_BY_TYPE.get(field.type, "{}").format(field.name)} AS number FROM {table.name})"""
    for table in CORE_TABLES
    for field in table.fields
)
