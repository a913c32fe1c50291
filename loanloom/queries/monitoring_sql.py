"""DuckDB SQL reference implementations of the data quality queries."""

from loanloom.queries.intake_sql import ERRORS, VALIDATE_INCOMING_JOB, metrics_sql
from loanloom.queries.reconciliation_sql import (
    ACCOUNTING_BALANCE_CHECK,
    PRINCIPAL_BALANCE_CHECK,
)
from loanloom.queries.shared_sql import is_blank_sql, month, round_divide_sql

QUALITY_MONITORING_JOB = metrics_sql(
    "loan_transactions_incoming",
    "batch_date",
    "(SELECT DISTINCT batch_date FROM loan_transactions_incoming)",
)

ISSUE_SUMMARY = f"""
SELECT batch_date, rule_type, field, error_code, count(*) AS issue_count,
       row_number() OVER (PARTITION BY batch_date ORDER BY count(*) DESC, rule_type, field, error_code)::INTEGER
           AS issue_rank
FROM ({ERRORS}) GROUP BY batch_date, rule_type, field, error_code"""

ISSUES_BY_CODE = f"""
WITH codes AS (SELECT batch_date, rule_type, error_code, count(*) AS issue_count FROM ({ERRORS}) GROUP BY ALL),
strong AS (
    SELECT batch_date, sum(issue_count) AS errors, first(error_code ORDER BY issue_count DESC, error_code) AS code
    FROM codes WHERE rule_type = 'strong' GROUP BY batch_date
)
SELECT codes.*, coalesce(errors, 0)::BIGINT AS strong_total, coalesce(code, 'N/A') AS top_strong_code
FROM codes LEFT JOIN strong USING (batch_date)"""

MONTHLY_REPORT_JOB = f"""
SELECT batch_date, overall_quality_score, rejection_rate,
       CASE WHEN rejection_rate >= 0.10 THEN 'high' WHEN rejection_rate > 0 THEN 'some' ELSE 'none' END
           AS rejection_band,
       coalesce(list(error_code || ':' || field || ':' || issue_count ORDER BY issue_rank)
                FILTER (issue_rank <= 3), []) AS top_issues,
       count(error_code) > 0 AS has_issues,
       count(*) FILTER (rule_type = 'soft') > 0 AS has_soft_warnings,
       count(*) FILTER (error_code LIKE '%DUPLICATE%') > 0 AS idempotency_risk,
       count(*) FILTER (error_code = 'MISSING_REQUIRED_FIELD') > 0 AS capture_gap
FROM ({QUALITY_MONITORING_JOB}) LEFT JOIN ({ISSUE_SUMMARY}) USING (batch_date)
GROUP BY batch_date, overall_quality_score, rejection_rate"""

REJECTION_BY_SOURCE = f"""
SELECT *, {round_divide_sql("100 * rejected_records", "total_records", "DECIMAL(18,2)")} AS rejection_rate_pct
FROM (
    SELECT grouping(source_system) = 1 AS is_total, source_system, count(*) AS total_records,
           count(*) FILTER (validation_status = 'accepted') AS accepted_records,
           count(*) FILTER (validation_status = 'rejected') AS rejected_records
    FROM ({VALIDATE_INCOMING_JOB}) GROUP BY ROLLUP (source_system)
)"""

RESUBMISSION_TRACKING = f"""
WITH verdicts AS ({VALIDATE_INCOMING_JOB}),
rejected AS (
    SELECT loan_id, min(batch_date) AS first_rejected, count(*) AS rejected_rows
    FROM verdicts WHERE validation_status = 'rejected' AND NOT {is_blank_sql("loan_id")} GROUP BY loan_id
)
SELECT r.*, min(v.batch_date) AS accepted_on, (min(v.batch_date) - first_rejected)::INTEGER AS days_to_fix
FROM rejected r LEFT JOIN verdicts v
  ON v.loan_id = r.loan_id AND v.validation_status = 'accepted' AND v.batch_date > r.first_rejected
GROUP BY r.loan_id, first_rejected, rejected_rows"""

KPI_SCORECARD = f"""
WITH intake AS (
    SELECT avg(if(validation_status = 'rejected', 100, 0)) AS rejected, avg(if(has_soft_warning, 100, 0)) AS warned
    FROM ({VALIDATE_INCOMING_JOB})
), measured(kpi, kpi_value, target) AS (
    SELECT 'quality_score', 100 - 0.7 * rejected - 0.1 * warned, 95 FROM intake
    UNION ALL SELECT 'rejection_rate', rejected, 5 FROM intake
    UNION ALL SELECT 'soft_warning_rate', warned, 10 FROM intake
    UNION ALL
    SELECT 'accounting_balance_pass_rate',
           avg(if(transaction_id IN (SELECT transaction_id FROM ({ACCOUNTING_BALANCE_CHECK})), 0, 100)), 100
    FROM (SELECT DISTINCT transaction_id FROM accounting_entries)
    UNION ALL
    SELECT 'schedule_principal_match_rate',
           avg(if(loan_id IN (SELECT loan_id FROM ({PRINCIPAL_BALANCE_CHECK})), 0, 100)), 100
    FROM loan_transactions
)
SELECT kpi, kpi_value, target::DOUBLE AS target,
       if(kpi IN ('rejection_rate', 'soft_warning_rate'), kpi_value < target, kpi_value >= target) AS met
FROM measured"""

MONTH_END_MONITORING_JOB = f"""
WITH errors AS ({ERRORS}),
intake AS (
    SELECT {month("batch_date - 1")} AS month, count(*) AS records,
           avg((row_index IN (SELECT row_index FROM errors WHERE error_code = 'MISSING_REQUIRED_FIELD'))::INTEGER)
               AS missing_rate,
           avg((row_index IN (SELECT row_index FROM errors WHERE error_code LIKE 'DUPLICATE%'))::INTEGER)
               AS duplicate_rate,
           avg((row_index IN (SELECT row_index FROM errors WHERE rule_type = 'strong'))::INTEGER) AS rejection_rate,
           avg((row_index IN (SELECT row_index FROM errors WHERE rule_type = 'soft'))::INTEGER) AS warning_rate
    FROM loan_transactions_incoming GROUP BY 1
), posted AS (
    SELECT {month("first_date")} AS month, count(*) AS transactions,
           avg((transaction_id IN (SELECT transaction_id FROM ({ACCOUNTING_BALANCE_CHECK})))::INTEGER)
               AS accounting_mismatch_rate
    FROM (SELECT transaction_id, min(transaction_date) AS first_date FROM accounting_entries GROUP BY 1) GROUP BY 1
), booked AS (
    SELECT {month("transaction_date")} AS month, count(*) AS loans,
           avg((loan_id IN (SELECT loan_id FROM ({PRINCIPAL_BALANCE_CHECK})))::INTEGER) AS schedule_mismatch_rate
    FROM loan_transactions GROUP BY 1
)
SELECT month, coalesce(records, 0) AS incoming_records, coalesce(transactions, 0) AS ledger_transactions,
       coalesce(loans, 0) AS loan_count, missing_rate, duplicate_rate, rejection_rate, accounting_mismatch_rate,
       schedule_mismatch_rate, 100 - 70 * rejection_rate - 10 * warning_rate AS overall_quality_score
FROM intake FULL JOIN posted USING (month) FULL JOIN booked USING (month) WHERE month <= '2026-04'"""
