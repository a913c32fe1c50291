"""DuckDB SQL reference implementations of the portfolio queries."""

from loanloom.queries.shared_sql import (
    IS_BAD,
    month,
    round_divide_sql,
    total,
    union_all,
)

_PERCENT_TYPE = "DECIMAL(18,2)"
_DISTINCT_PAYMENTS = "(SELECT DISTINCT * FROM repayment_transactions)"
_SUCCESSFUL_COUNT = "count(*) FILTER (payment_status = 'successful')"
_FAILED_COUNT = "count(*) FILTER (payment_status = 'failed')"
_COLLECTED_TOTAL = total(
    "if(payment_status = 'successful', repayment_total_amount, NULL)"
)


def _aging_bucket_sql(dpd_expr: str, over_120_label: str = "120+ DPD") -> str:
    return f"""CASE WHEN {dpd_expr} <= 30 THEN '1-30 DPD' WHEN {dpd_expr} <= 60 THEN '31-60 DPD'
                    WHEN {dpd_expr} <= 90 THEN '61-90 DPD' WHEN {dpd_expr} <= 120 THEN '91-120 DPD' ELSE '{over_120_label}' END"""


VALUE_HISTOGRAMS = union_all(
    f"""
WITH units AS (SELECT ({column}::DECIMAL(25,4) * 10000)::HUGEINT AS v FROM loan_transactions),
span AS (SELECT min(v) AS low, max(v) - min(v) AS width, if(min(v) = max(v), 1, {num_bins}) AS n
         FROM units HAVING count(*) > 0),
bins AS (SELECT *, unnest(generate_series(1, n))::INTEGER AS bin_no FROM span)
SELECT '{measure}' AS measure, bin_no, (low + width * (bin_no - 1) / n) / {scale_divisor} AS lower_edge,
       (low + width * bin_no / n) / {scale_divisor} AS upper_edge,
       (SELECT count(*) FROM units
        WHERE (v - low) * n >= width * (bin_no - 1) AND ((v - low) * n < width * bin_no OR bin_no = n)) AS loan_count
FROM bins"""
    for measure, column, scale_divisor, num_bins in [
        ("amount_thousands", "disbursement_amount", 10_000_000, 6),
        ("rate_pct", "interest_rate", 100, 20),
    ]
)

TERM_DISTRIBUTION = """
SELECT term_months, count(*) AS loan_count FROM loan_transactions WHERE term_months IS NOT NULL GROUP BY term_months"""

STATUS_DISTRIBUTION = f"""
SELECT loan_status, count(*) AS loan_count, {total("disbursement_amount")} AS total_exposure,
       {round_divide_sql("100 * sum(interest_rate)", "count(*)", _PERCENT_TYPE)} AS avg_interest_rate_pct,
       {round_divide_sql("100 * count(*)", "SELECT count(*) FROM loan_transactions", _PERCENT_TYPE)} AS portfolio_share_pct
FROM loan_transactions GROUP BY loan_status"""

VINTAGE_STATUS = f"""
WITH dated AS (
    SELECT {month("transaction_date")} AS month, loan_status, loan_id
    FROM loan_transactions WHERE transaction_date IS NOT NULL
), grid AS (
    SELECT month, unnest((SELECT list(DISTINCT loan_status) FROM dated)) AS loan_status
    FROM (SELECT DISTINCT month FROM dated)
)
SELECT month, loan_status, count(loan_id) AS loan_count
FROM grid LEFT JOIN dated USING (month, loan_status) GROUP BY ALL"""

VINTAGE_LOSS_CURVES = f"""
WITH aged AS (
    SELECT *, unnest(generate_series(0, date_diff('month', transaction_date, DATE '2026-03-31')))::INTEGER
                  AS months_on_book
    FROM loan_transactions
), marked AS (
    SELECT *, loan_status = 'written_off'
              AND date_diff('month', transaction_date, charge_off_date) <= months_on_book AS lost
    FROM aged
)
SELECT {month("transaction_date")} AS vintage, months_on_book, {total("disbursement_amount")} AS disbursed,
       count(*) FILTER (lost) AS charged_off_loans, {total("if(lost, charge_off_amount, NULL)")} AS charged_off_amount,
       100 * charged_off_amount::DOUBLE / nullif(disbursed, 0) AS loss_pct
FROM marked GROUP BY vintage, months_on_book"""

REGION_EXPOSURE = f"""
SELECT *, row_number() OVER (ORDER BY total_exposure DESC, region) = 1 AS is_largest,
       row_number() OVER (ORDER BY bad_rate DESC, region) = 1 AS is_worst,
       row_number() OVER (ORDER BY bad_rate, region) = 1 AS is_best
FROM (
    SELECT region, count(*) AS loan_count, {total("disbursement_amount")} AS total_exposure,
           count(*) FILTER ({IS_BAD}) / count(*) AS bad_rate
    FROM loan_transactions WHERE region IS NOT NULL GROUP BY region
)"""

SOURCE_COMPARISON = f"""
WITH sources AS (
    SELECT source_system, count(*) AS loan_count, avg(disbursement_amount) AS avg_amount,
           count(*) FILTER ({IS_BAD}) / count(*) AS bad_rate
    FROM loan_transactions GROUP BY source_system
)
SELECT *, row_number() OVER (ORDER BY bad_rate DESC, source_system) = 1 AS is_riskiest,
       row_number() OVER (ORDER BY bad_rate, source_system) = 1 AS is_safest,
       100 * abs((SELECT bad_rate FROM sources WHERE source_system = 'partner_platform')
                 - (SELECT bad_rate FROM sources WHERE source_system = 'internal_core')) AS partner_gap_pp
FROM sources"""

AGING_BUCKETS = f"""
SELECT if(overdue_days = 0, 'Current', {_aging_bucket_sql("overdue_days", "120+ DPD (Charge-off)")}) AS aging_bucket,
       count(*) AS installment_count, {total("due_principal - paid_principal")} AS unpaid_principal,
       {total("overdue_interest_due")} AS total_overdue_interest
FROM repayment_schedule GROUP BY aging_bucket"""

OVERDUE_AGING = f"""
WITH buckets AS (
    SELECT aging_bucket, count(loan_id) AS installment_count, {total("due_principal")} AS overdue_principal,
           {total("overdue_interest_due")} AS overdue_interest
    FROM (SELECT unnest(['1-30 DPD', '31-60 DPD', '61-90 DPD', '91-120 DPD', '120+ DPD']) AS aging_bucket)
    LEFT JOIN (SELECT *, {_aging_bucket_sql("overdue_days")} AS aging_bucket
               FROM repayment_schedule WHERE installment_overdue_flag)
    USING (aging_bucket) GROUP BY aging_bucket
)
SELECT *, if(sum(overdue_principal) OVER () > 0, 100 * overdue_principal::DOUBLE / sum(overdue_principal) OVER (), 0)
              AS principal_share_pct
FROM buckets"""

DELINQUENCY_ROLL_RATES = f"""
WITH moments AS (
    SELECT loan_id, accounting_date,
           last_day(unnest(generate_series(DATE '2025-01-01', DATE '2026-03-01', INTERVAL 1 MONTH))) AS month_end
    FROM loan_transactions
), repaid AS (
    SELECT m.loan_id, month_end, {total("repayment_principal")} AS repaid
    FROM moments m LEFT JOIN (FROM {_DISTINCT_PAYMENTS} WHERE payment_status = 'successful' AND repayment_principal > 0) p
      ON p.loan_id = m.loan_id AND p.transaction_date <= month_end
    WHERE m.accounting_date <= month_end GROUP BY ALL
), claims AS (
    SELECT *, sum(greatest(due_principal, 0)) OVER (PARTITION BY loan_id ORDER BY installment_no) AS claimed
    FROM repayment_schedule
), lateness AS (
    SELECT loan_id, month_end, month_end - min(due_date) FILTER (due_principal > 0 AND claimed > repaid) AS days
    FROM repaid JOIN claims USING (loan_id) GROUP BY loan_id, month_end
), states AS (
    SELECT *, CASE WHEN days IS NULL THEN 'Paid' WHEN days <= 0 THEN 'Current' ELSE {_aging_bucket_sql("days")} END AS to_bucket
    FROM lateness
), moves AS (SELECT *, lag(to_bucket) OVER (PARTITION BY loan_id ORDER BY month_end) AS from_bucket FROM states)
SELECT {month("month_end")} AS month, from_bucket, to_bucket, count(*) AS loan_count,
       count(*) / sum(count(*)) OVER (PARTITION BY month_end, from_bucket) AS roll_rate
FROM moves WHERE from_bucket IS NOT NULL GROUP BY month_end, from_bucket, to_bucket"""

MONTHLY_REPAYMENTS = f"""
SELECT {month("transaction_date")} AS month, {_SUCCESSFUL_COUNT} AS successful_count, {_FAILED_COUNT} AS failed_count,
       count(*) FILTER (payment_status = 'reversed') AS reversed_count,
       count(*) - successful_count - failed_count - reversed_count AS other_count, {_COLLECTED_TOTAL} AS collected_amount
FROM {_DISTINCT_PAYMENTS} GROUP BY month"""

PAYMENT_FAILURES_BY_STATUS = f"""
SELECT loan_status, count(DISTINCT loan_id) AS loan_count, {_SUCCESSFUL_COUNT} AS successful_count, {_FAILED_COUNT} AS failed_count,
       {_COLLECTED_TOTAL} AS total_collected, failed_count / nullif(successful_count + failed_count, 0) AS failure_rate
FROM {_DISTINCT_PAYMENTS} LEFT JOIN loan_transactions USING (loan_id) GROUP BY loan_status"""

COLLECTION_RATE = f"""
SELECT *, {round_divide_sql("100 * total_collected", "total_due", _PERCENT_TYPE)} AS collection_rate_pct
FROM (
    SELECT loan_status, count(DISTINCT loan_id) AS loan_count,
           {total("paid_principal + paid_interest")} AS total_collected,
           {total("due_principal + due_interest")} AS total_due
    FROM repayment_schedule JOIN loan_transactions USING (loan_id) GROUP BY loan_status
)"""

TRANSFER_SUMMARY = f"""
SELECT transfer_type, count(*) AS transfer_count, {total("face_value")} AS total_face_value,
       {total("transfer_price")} AS total_transfer_price,
       {round_divide_sql("100 * sum(discount_rate)", "count(*)", _PERCENT_TYPE)} AS avg_discount_rate_pct,
       {total("face_value - transfer_price")} AS total_loss_on_transfer
FROM loan_transfers GROUP BY ROLLUP (transfer_type) HAVING count(*) > 0"""

_WRITTEN_OFF_TOTAL = total("if(loan_status = 'written_off', charge_off_amount, NULL)")

PORTFOLIO_ANALYSIS_JOB = f"""
FROM (
    SELECT count(*) AS loan_count, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
           {total("disbursement_amount")} AS total_exposure, avg(disbursement_amount) AS avg_amount,
           100 * avg(interest_rate) AS avg_rate_pct,
           (SELECT first(term_months ORDER BY loan_count DESC, term_months) FROM ({TERM_DISTRIBUTION})) AS modal_term,
           count(*) FILTER ({IS_BAD}) AS bad_count, avg(if({IS_BAD}, 100, 0)) AS bad_pct,
           avg(if(loan_status = 'closed', 100, 0)) AS closed_pct, {_WRITTEN_OFF_TOTAL} AS written_off_amount,
           100 * written_off_amount::DOUBLE / nullif(total_exposure, 0) AS written_off_pct
    FROM loan_transactions
) POSITIONAL JOIN (
    SELECT count(*) AS overdue_installments, {total("due_principal")} AS overdue_principal,
           {total("overdue_interest_due")} AS overdue_interest,
           if(overdue_principal > 0, 100 * sum(if(overdue_days > 120, due_principal, 0))::DOUBLE / overdue_principal, 0)
               AS severe_pct
    FROM repayment_schedule WHERE installment_overdue_flag
) POSITIONAL JOIN (
    SELECT {_SUCCESSFUL_COUNT} AS successful_count, {_FAILED_COUNT} AS failed_count, {_COLLECTED_TOTAL} AS total_collected,
           100 * failed_count / nullif(successful_count + failed_count, 0) AS failure_pct
    FROM {_DISTINCT_PAYMENTS}
) POSITIONAL JOIN (SELECT {total("face_value - transfer_price")} AS transfer_loss FROM loan_transfers)"""
