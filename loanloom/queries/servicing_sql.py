"""DuckDB SQL equivalents of the servicing queries."""

from loanloom.queries.shared_sql import IS_APPLICABLE, round_divide_sql, total

_AS_OF = "DATE '2026-05-04'"
_PRIOR_INSTALLMENTS_WINDOW = "(PARTITION BY loan_id ORDER BY installment_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_ZERO = "0::DECIMAL(15,2)"
_APPLICABLE_PAYMENTS = f"SELECT DISTINCT * FROM payment_feed WHERE {IS_APPLICABLE}"


def build_schedule_sql(loans_table: str) -> str:
    """Build SQL that generates the initial, unpaid installment schedule for each loan in a table."""
    return f"""
SELECT loan_id, n::INTEGER AS installment_no, (accounting_date + to_months(n::INTEGER))::DATE AS due_date,
       false AS loan_overdue_flag, false AS installment_overdue_flag, false AS installment_settled_flag,
       if(n < term_months, monthly, disbursement_amount - monthly * (term_months - 1))::DECIMAL(15,2) AS due_principal,
       {_ZERO} AS paid_principal, interest AS due_interest, {_ZERO} AS paid_interest,
       0 AS overdue_days, {_ZERO} AS overdue_interest_due, {_ZERO} AS overdue_interest_paid
FROM (
    SELECT *, unnest(generate_series(1, term_months)) AS n,
           {round_divide_sql("disbursement_amount", "term_months")} AS monthly,
           {round_divide_sql("disbursement_amount::DECIMAL(25,2) * interest_rate", "12")} AS interest
    FROM {loans_table} WHERE accounting_date IS NOT NULL AND term_months >= 1
)"""


def _build_allocation_sql(schedule_table: str, payments_sql: str) -> str:
    """Build SQL that returns every installment with the principal and interest allocated to it."""
    return f"""
SELECT * REPLACE ((paid_principal + applied_principal)::DECIMAL(15,2) AS paid_principal,
                  (paid_interest + applied_interest)::DECIMAL(15,2) AS paid_interest)
FROM (
    SELECT *,
           least(open_p, greatest(0, coalesce(pool_p, 0) - coalesce(sum(open_p) OVER {_PRIOR_INSTALLMENTS_WINDOW}, 0)))::DECIMAL(15,2)
               AS applied_principal,
           least(open_i, greatest(0, coalesce(pool_i, 0) - coalesce(sum(open_i) OVER {_PRIOR_INSTALLMENTS_WINDOW}, 0)))::DECIMAL(15,2)
               AS applied_interest
    FROM (
        SELECT *, if(installment_settled_flag, 0, greatest(due_principal - paid_principal, 0)) AS open_p,
                  if(installment_settled_flag, 0, greatest(due_interest - paid_interest, 0)) AS open_i
        FROM {schedule_table}
    ) LEFT JOIN (
        SELECT loan_id, sum(repayment_principal) AS pool_p, sum(repayment_interest) AS pool_i
        FROM ({payments_sql}) GROUP BY loan_id
    ) USING (loan_id)
)"""


def _build_aging_sql(
    schedule_table: str, loans_table: str, as_of: str = _AS_OF, multiplier: str = "1.5"
) -> str:
    """Build SQL that recomputes overdue flags, days and penalties for every installment."""
    penalty_expr = round_divide_sql(
        f"(due_principal - paid_principal)::DECIMAL(25,2) * interest_rate * {multiplier} * days",
        "365",
    )
    return f"""
SELECT loan_id, installment_no, due_date, bool_or(is_late) OVER (PARTITION BY loan_id) AS loan_overdue_flag,
       is_late AS installment_overdue_flag, installment_settled_flag,
       due_principal, paid_principal, due_interest, paid_interest, if(is_late, days, 0)::INTEGER AS overdue_days,
       if(is_late, {penalty_expr}, {_ZERO}) AS overdue_interest_due, overdue_interest_paid
FROM (
    SELECT s.*, interest_rate, {as_of} - due_date AS days,
           NOT installment_settled_flag AND due_date < {as_of} AND due_principal > paid_principal AS is_late
    FROM {schedule_table} s LEFT JOIN {loans_table} USING (loan_id)
)"""


def build_loan_standing_sql(schedule_sql: str, charge_off_days: int = 120) -> str:
    """Build SQL that derives each loan's status and charge-off details from its installments."""
    return f"""
SELECT loan_id, new_status, max_overdue_days, if(new_status = 'written_off', lost_on, NULL) AS charge_off_date,
       if(new_status = 'written_off', loss, NULL)::DECIMAL(15,2) AS charge_off_amount
FROM (
    SELECT loan_id, max(overdue_days) AS max_overdue_days,
           min(due_date) FILTER (overdue_days >= {charge_off_days}) + {charge_off_days} AS lost_on,
           sum(greatest(due_principal - paid_principal, 0)) + sum(overdue_interest_due) AS loss,
           CASE WHEN bool_and(installment_settled_flag) THEN 'closed'
                WHEN max(overdue_days) >= {charge_off_days} THEN 'written_off'
                WHEN max(overdue_days) > 0 THEN 'defaulted' ELSE 'active' END AS new_status
    FROM ({schedule_sql}) GROUP BY loan_id
)"""


_IS_FULLY_PAID = "paid_principal >= due_principal AND paid_interest >= due_interest"

BUILD_SCHEDULE = build_schedule_sql("boarded_loans")

DECLINING_BALANCE_SCHEDULE = f"""
SELECT loan_id, installment_no, due_date, opening::DECIMAL(15,2) AS opening_principal, due_principal,
       {round_divide_sql("opening * interest_rate", "12")} AS due_interest
FROM (
    SELECT *, disbursement_amount - coalesce(sum(due_principal) OVER {_PRIOR_INSTALLMENTS_WINDOW}, 0) AS opening
    FROM ({BUILD_SCHEDULE}) JOIN boarded_loans USING (loan_id)
)"""


def build_serviced_schedule_sql(
    schedule_sql: str,
    loans_table: str,
    payments_sql: str = _APPLICABLE_PAYMENTS,
    as_of: str = _AS_OF,
    multiplier: str = "1.5",
) -> str:
    """Build SQL that resets installments to unpaid, applies payments and recomputes aging."""
    unpaid_subquery = f"""(
SELECT loan_id, installment_no, due_date, due_principal, due_interest, false AS installment_settled_flag,
       {_ZERO} AS paid_principal, {_ZERO} AS paid_interest, {_ZERO} AS overdue_interest_paid
FROM ({schedule_sql}))"""
    allocated_subquery = f"(SELECT * REPLACE ({_IS_FULLY_PAID} AS installment_settled_flag) FROM ({_build_allocation_sql(unpaid_subquery, payments_sql)}))"
    return _build_aging_sql(allocated_subquery, loans_table, as_of, multiplier)


def build_loan_status_sql(schedule_sql: str, charge_off_days: int = 120) -> str:
    """Build SQL that returns the status and charge-off details of each boarded loan."""
    return f"""
SELECT loan_id, coalesce(new_status, loan_status) AS loan_status, max_overdue_days, charge_off_date, charge_off_amount
FROM boarded_loans LEFT JOIN ({build_loan_standing_sql(schedule_sql, charge_off_days)}) USING (loan_id)"""


def build_transfers_sql(status_sql: str) -> str:
    """Build SQL that prices the transfer of each defaulted or written-off boarded loan at its best offer."""
    return f"""
WITH for_sale AS (
    SELECT loan_id, if(s.loan_status = 'written_off', 'NPL', 'ABS') AS transfer_type,
           if(s.loan_status = 'written_off' AND charge_off_amount <> 0, charge_off_amount, disbursement_amount)
               AS face_value,
           if(s.loan_status = 'written_off', charge_off_date, transaction_date) AS base_date
    FROM ({status_sql}) s JOIN boarded_loans USING (loan_id)
    WHERE s.loan_status IN ('written_off', 'defaulted')
), sold AS (
    SELECT * FROM for_sale JOIN transfer_offers USING (loan_id, transfer_type)
    WHERE discount_rate < 1 AND lag_days IS NOT NULL AND counterparty IS NOT NULL AND base_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY discount_rate, offer_id) = 1
)
SELECT printf('TRF%06d', row_number() OVER (ORDER BY loan_id)) AS transfer_id, loan_id,
       base_date + lag_days AS transfer_date, transfer_type, face_value,
       {round_divide_sql("face_value::DECIMAL(25,2) * (1 - discount_rate)", "1")} AS transfer_price, discount_rate, counterparty
FROM sold"""


SERVICED_SCHEDULE = build_serviced_schedule_sql(BUILD_SCHEDULE, "boarded_loans")
ASSIGN_LOAN_STATUS = build_loan_status_sql(SERVICED_SCHEDULE)
PRICE_TRANSFERS = build_transfers_sql(ASSIGN_LOAN_STATUS)

_NEW_PAYMENTS = f"""{_APPLICABLE_PAYMENTS}
AND repayment_transaction_id NOT IN (SELECT repayment_transaction_id FROM repayment_transactions)"""

_UPDATED_SCHEDULE = f"""(
SELECT * REPLACE (
    if(applied_principal + applied_interest > 0, {_IS_FULLY_PAID}, installment_settled_flag) AS installment_settled_flag)
FROM ({_build_allocation_sql("repayment_schedule", _NEW_PAYMENTS)}))"""

ALLOCATE_NEW_PAYMENTS = f"""
SELECT loan_id, installment_no, applied_principal, applied_interest, paid_principal, paid_interest,
       installment_settled_flag
FROM {_UPDATED_SCHEDULE} WHERE applied_principal + applied_interest > 0"""

ACCRUE_OVERDUE = f"""
SELECT loan_id, installment_no, installment_overdue_flag, overdue_days, overdue_interest_due, loan_overdue_flag
FROM ({_build_aging_sql("repayment_schedule", "loan_transactions")})"""

ROLL_FORWARD_CORE_BOOK = f"""
SELECT loan_id, loan_status AS old_status, new_status, s.charge_off_date, s.charge_off_amount
FROM loan_transactions JOIN ({build_loan_standing_sql(_build_aging_sql(_UPDATED_SCHEDULE, "loan_transactions"))}) s USING (loan_id)
WHERE loan_status <> new_status"""

PAYMENT_INSTALLMENT_TRACE = f"""
WITH paid AS (
    SELECT repayment_transaction_id, loan_id, repayment_principal AS p, repayment_interest AS i,
           sum(repayment_principal) OVER so_far AS p_end, sum(repayment_interest) OVER so_far AS i_end
    FROM ({_APPLICABLE_PAYMENTS}) WHERE loan_id IN (SELECT loan_id FROM boarded_loans)
    WINDOW so_far AS (PARTITION BY loan_id ORDER BY transaction_date, repayment_transaction_id)
), due AS (
    SELECT loan_id, installment_no, greatest(due_principal, 0) AS p, greatest(due_interest, 0) AS i,
           sum(greatest(due_principal, 0)) OVER so_far AS p_end, sum(greatest(due_interest, 0)) OVER so_far AS i_end
    FROM ({BUILD_SCHEDULE}) WINDOW so_far AS (PARTITION BY loan_id ORDER BY installment_no)
), given AS (
    SELECT repayment_transaction_id, loan_id, installment_no,
           greatest(0, least(paid.p_end, due.p_end) - greatest(paid.p_end - paid.p, due.p_end - due.p)) AS p,
           greatest(0, least(paid.i_end, due.i_end) - greatest(paid.i_end - paid.i, due.i_end - due.i)) AS i
    FROM paid JOIN due USING (loan_id)
), left_over AS (
    SELECT repayment_transaction_id, loan_id, 0, paid.p - coalesce(sum(given.p), 0), paid.i - coalesce(sum(given.i), 0)
    FROM paid LEFT JOIN given USING (repayment_transaction_id, loan_id)
    GROUP BY repayment_transaction_id, loan_id, paid.p, paid.i
)
SELECT repayment_transaction_id, loan_id, installment_no,
       p::DECIMAL(15,2) AS applied_principal, i::DECIMAL(15,2) AS applied_interest
FROM (FROM given UNION ALL FROM left_over) WHERE p > 0 OR i > 0"""

MERGE_PAYMENT_FEED = """
WITH stored AS (SELECT DISTINCT * FROM repayment_transactions),
valid AS (
    SELECT DISTINCT * FROM payment_feed
    WHERE COLUMNS(*) IS NOT NULL AND repayment_total_amount > 0 AND repayment_principal >= 0
      AND repayment_interest >= 0 AND payment_status IN ('successful', 'failed', 'reversed')
      AND loan_id IN (SELECT loan_id FROM loan_transactions UNION SELECT loan_id FROM boarded_loans)
), merged AS (
    SELECT * FROM stored ANTI JOIN valid USING (repayment_transaction_id)
    UNION ALL BY NAME
    SELECT valid.* EXCLUDE received_at,
           coalesce(repayment_overdue_interest, 0)::DECIMAL(15,2) AS repayment_overdue_interest
    FROM valid LEFT JOIN stored USING (repayment_transaction_id)
)
SELECT *, 'unchanged' AS merge_action FROM (FROM merged INTERSECT FROM stored)
UNION ALL
SELECT *, if(repayment_transaction_id IN (SELECT repayment_transaction_id FROM stored), 'updated', 'inserted')
FROM (FROM merged EXCEPT FROM stored)"""


def _build_loan_state_sql(payments_sql: str) -> str:
    """Build SQL for the status and totals of each loan with a reversal, based on the given payments."""
    schedule_sql = "FROM repayment_schedule SEMI JOIN loan_transactions USING (loan_id) SEMI JOIN reversals USING (loan_id)"
    return f"""
WITH restated AS ({build_serviced_schedule_sql(schedule_sql, "loan_transactions", payments_sql)})
FROM ({build_loan_standing_sql("FROM restated")}) JOIN (
    SELECT loan_id, sum(paid_principal) AS principal, sum(paid_interest) AS interest,
           sum(overdue_interest_due) AS penalty, count(*) FILTER (installment_settled_flag) AS settled
    FROM restated GROUP BY loan_id
) USING (loan_id)"""


PAYMENT_REVERSAL_JOB = f"""
WITH current_payments AS ({MERGE_PAYMENT_FEED}),
counting AS (SELECT * EXCLUDE merge_action FROM current_payments WHERE {IS_APPLICABLE}),
reversals AS (
    SELECT DISTINCT * FROM repayment_transactions
    SEMI JOIN (FROM current_payments WHERE payment_status <> 'successful') USING (repayment_transaction_id)
    WHERE {IS_APPLICABLE}
), cash AS (
    SELECT transaction_id AS repayment_transaction_id, sum(debit_amount - credit_amount) AS cash
    FROM accounting_entries WHERE account_code = '1002' GROUP BY ALL
), totals AS (
    SELECT loan_id, count(*) AS reversed_payments, {total("repayment_total_amount")} AS reversed_amount,
           {total("cash")} AS posted_cash
    FROM reversals LEFT JOIN cash USING (repayment_transaction_id) GROUP BY loan_id
)
SELECT loan_id, reversed_payments, reversed_amount,
       (was.principal - now.principal)::DECIMAL(25,2) AS reopened_principal,
       (was.interest - now.interest)::DECIMAL(25,2) AS reopened_interest,
       was.settled - now.settled AS reopened_installments, (now.penalty - was.penalty)::DECIMAL(25,2) AS added_penalty,
       was.new_status AS old_status, now.new_status, now.charge_off_date, now.charge_off_amount, posted_cash
FROM totals JOIN ({_build_loan_state_sql("FROM counting UNION ALL BY NAME FROM reversals")}) was USING (loan_id)
JOIN ({_build_loan_state_sql("FROM counting")}) now USING (loan_id)"""
