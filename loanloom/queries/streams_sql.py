"""DuckDB SQL batch equivalents of the streaming queries, computing their final results from full tables."""

from loanloom.queries.intake_sql import (
    FILES_AS_BATCHES,
    VALIDATE_INCOMING_JOB,
    errors_sql,
    error_log_sql,
)
from loanloom.queries.ledger_sql import accrual_legs, disbursement_legs, repayment_legs
from loanloom.queries.risk_sql import build_scores_sql
from loanloom.queries.servicing_sql import BUILD_SCHEDULE, SERVICED_SCHEDULE
from loanloom.queries.shared_sql import total, union_all

STREAM_GATE = f"""
WITH alone AS ({VALIDATE_INCOMING_JOB}),
marked AS (
    SELECT *, coalesce(disbursement_id <> '', false) AND (
               EXISTS (FROM loan_transactions l WHERE l.disbursement_id = a.disbursement_id)
               OR EXISTS (FROM alone e WHERE e.disbursement_id = a.disbursement_id
                          AND e.batch_date < a.batch_date AND e.validation_status = 'accepted')) AS in_history
    FROM alone a
)
SELECT row_index, batch_date, disbursement_id, if(in_history, 'rejected', validation_status) AS validation_status,
       has_soft_warning, in_history
FROM marked"""

_IS_IN_HISTORY = "intake_no IN (SELECT row_index FROM gated WHERE in_history)"

STREAM_DELIVERY_LOG = f"""{FILES_AS_BATCHES}, gated AS ({STREAM_GATE})
{error_log_sql(errors_sql("delivered", "file_name", _IS_IN_HISTORY), "file_name")}"""

STREAM_LOAN_BOOKING = union_all(
    [disbursement_legs("boarded_loans"), accrual_legs(f"({BUILD_SCHEDULE})")]
)

STREAM_SCORE_LOANS = build_scores_sql("boarded_loans")

STREAM_REPAYMENT_LEDGER = repayment_legs("payment_feed WHERE loan_id IS NOT NULL")

STREAM_SCHEDULE_UPDATES = f"""
SELECT loan_id, installment_no, due_principal, paid_principal, due_interest, paid_interest, installment_settled_flag
FROM ({SERVICED_SCHEDULE})"""

STREAM_DAILY_COLLECTIONS = f"""
SELECT transaction_date, count(*) AS attempt_count, count(*) FILTER (payment_status = 'successful') AS successful_count,
       count(*) FILTER (payment_status = 'failed') AS failed_count,
       count(*) FILTER (received_at::DATE > transaction_date) AS late_count,
       {total("if(payment_status = 'successful', repayment_total_amount, NULL)")} AS collected_amount,
       failed_count / nullif(successful_count + failed_count, 0) AS failure_rate
FROM (SELECT DISTINCT * FROM payment_feed) GROUP BY transaction_date"""
