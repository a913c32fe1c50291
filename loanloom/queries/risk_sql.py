"""DuckDB SQL equivalents of the risk queries that do not require model fitting."""

from loanloom.queries.intake_sql import ONBOARD_LOANS_JOB
from loanloom.queries.monitoring_sql import QUALITY_MONITORING_JOB
from loanloom.queries.shared_sql import IS_BAD, is_blank_sql, strip_sql, total

_FEATURE_VALUE = """CASE feature
    WHEN 'disbursement_amount' THEN disbursement_amount::DOUBLE
    WHEN 'interest_rate' THEN interest_rate::DOUBLE
    WHEN 'term_months' THEN term_months
    WHEN 'monthly_payment' THEN disbursement_amount::DOUBLE / nullif(term_months, 0)
    WHEN 'is_partner' THEN if(source_system = 'partner_platform', 1, 0)
    ELSE if(feature = 'region_' || region, 1, 0) END"""


def build_scores_sql(loans_table: str) -> str:
    """Build SQL that computes the default probability and risk grade of each loan in a table."""
    return f"""
WITH terms AS (
    SELECT *, unnest((SELECT list(w) FROM scorecard_weights w), recursive := true) FROM {loans_table}
), odds AS (
    SELECT loan_id, sum(coefficient * if(feature = 'intercept', 1,
               (coalesce({_FEATURE_VALUE}, 0) - feature_mean) / if(feature_scale = 0, 1, feature_scale)) ORDER BY feature) AS z
    FROM terms GROUP BY loan_id
)
SELECT loan_id, 1 / (1 + exp(-coalesce(z, 0))) AS default_prob,
       CASE WHEN default_prob <= 0.35 THEN 'A – Low Risk' WHEN default_prob <= 0.45 THEN 'B – Moderate Risk'
            WHEN default_prob <= 0.55 THEN 'C – Elevated Risk' ELSE 'D – High Risk' END AS risk_grade
FROM {loans_table} LEFT JOIN odds USING (loan_id)"""


_REGIONS = """(
SELECT coalesce(list(DISTINCT region ORDER BY region), [])[2:] FROM loan_transactions WHERE region IS NOT NULL)"""

RISK_FEATURES = f"""
SELECT loan_id, ({IS_BAD})::INTEGER AS is_bad, disbursement_amount::DOUBLE AS disbursement_amount,
       interest_rate::DOUBLE AS interest_rate, term_months::DOUBLE AS term_months,
       disbursement_amount::DOUBLE / nullif(term_months, 0) AS monthly_payment,
       (source_system = 'partner_platform')::INTEGER AS is_partner,
       list_transform(regions, lambda r: if(r = region, 1, 0)) AS region_flags,
       coalesce(term_months <> 0, false) AS is_complete
FROM (SELECT *, {_REGIONS} AS regions FROM loan_transactions)"""

STANDARDIZE_FEATURES = f"""
WITH pairs AS (
    SELECT *, unnest(['disbursement_amount', 'interest_rate', 'term_months', 'monthly_payment', 'is_partner']
                     || list_transform({_REGIONS}, lambda r: 'region_' || r)) AS feature
    FROM loan_transactions WHERE term_months <> 0
), valued AS (SELECT loan_id, feature, {_FEATURE_VALUE} AS raw FROM pairs),
scales AS (
    SELECT feature, avg(raw) AS feature_mean, if(min(raw) = max(raw), 1, stddev_pop(raw)) AS feature_scale
    FROM valued GROUP BY feature
)
SELECT loan_id, feature, feature_mean, feature_scale, (raw - feature_mean) / feature_scale AS scaled_value
FROM valued JOIN scales USING (feature)"""

SCORE_PORTFOLIO = f"""
SELECT loan_id, disbursement_id, loan_status, ({IS_BAD})::INTEGER AS is_bad, disbursement_amount, interest_rate,
       term_months, source_system, region, default_prob, risk_grade
FROM loan_transactions JOIN ({build_scores_sql("loan_transactions")}) USING (loan_id)"""

ROC_CURVE = f"""
WITH steps AS (
    SELECT round(default_prob::DECIMAL(38,20), 8)::DECIMAL(9,8) AS threshold,
           sum(is_bad) AS bad, sum(1 - is_bad) AS good
    FROM ({SCORE_PORTFOLIO}) GROUP BY threshold
)
SELECT row_number() OVER down AS point_no, threshold,
       (sum(bad) OVER down)::BIGINT AS tp, (sum(good) OVER down)::BIGINT AS fp,
       sum(bad) OVER down / nullif(sum(bad) OVER (), 0) AS tpr,
       sum(good) OVER down / nullif(sum(good) OVER (), 0) AS fpr
FROM steps WINDOW down AS (ORDER BY threshold DESC)
UNION ALL SELECT 0, NULL, 0, 0, 0, 0"""

# Compute AUC from the sum of the bad loans' mid-ranks (Mann-Whitney U).
AUC_AND_CONFUSION = f"""
WITH ranked AS (
    SELECT is_bad = 1 AS bad, default_prob >= 0.35 AS flagged,
           rank() OVER (ORDER BY default_prob) + (count(*) OVER (PARTITION BY default_prob) - 1) / 2 AS mid_rank
    FROM ({SCORE_PORTFOLIO})
), counts AS (
    SELECT sum(mid_rank) FILTER (bad) AS ranks, count(*) FILTER (NOT bad AND NOT flagged) AS tn,
           count(*) FILTER (NOT bad AND flagged) AS fp, count(*) FILTER (bad AND NOT flagged) AS fn,
           count(*) FILTER (bad AND flagged) AS tp
    FROM ranked
)
SELECT (ranks - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0) AS auc, tn, fp, fn, tp,
       tp / greatest(tp + fp, 1) AS bad_precision, tp / greatest(tp + fn, 1) AS bad_recall
FROM counts"""

CLASSIFICATION_REPORT = f"""
WITH counts AS ({AUC_AND_CONFUSION}),
classes AS (
    SELECT label, hits / greatest(predicted, 1) AS p, hits / greatest(support, 1) AS r,
           if(p + r = 0, 0, 2 * p * r / (p + r)) AS f, support
    FROM (SELECT 'Good' AS label, tn AS hits, tn + fn AS predicted, tn + fp AS support FROM counts
          UNION ALL SELECT 'Bad', tp, tp + fp, tp + fn FROM counts)
), lines(label, precision_score, recall_score, f1_score, support) AS (
    FROM classes
    UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes
    UNION ALL
    SELECT 'weighted avg', sum(COLUMNS(['p', 'r', 'f']) * support) / greatest(sum(support), 1), sum(support)::BIGINT
    FROM classes
)
SELECT *, (SELECT (tn + tp) / greatest(tn + fp + fn + tp, 1) FROM counts) AS accuracy FROM lines"""

GRADE_SUMMARY = f"""
SELECT risk_grade, count(*) AS loan_count, {total("disbursement_amount")} AS total_exposure,
       avg(is_bad) AS actual_bad_rate, avg(interest_rate) AS avg_rate, avg(default_prob) AS avg_prob
FROM ({SCORE_PORTFOLIO}) GROUP BY risk_grade"""

CALIBRATION_TABLE = f"""
WITH placed AS (
    SELECT *, (default_prob - min(default_prob) OVER ())
              / nullif(max(default_prob) OVER () - min(default_prob) OVER (), 0) AS place
    FROM ({SCORE_PORTFOLIO})
)
SELECT greatest(ceil(10 * place), 1)::INTEGER AS prob_bucket, count(*) AS loan_count,
       avg(default_prob) AS mean_predicted, avg(is_bad) AS actual_bad_rate
FROM placed GROUP BY prob_bucket"""

INTAKE_TO_RISK_JOB = f"""
WITH new_loans AS (
    SELECT batch_date, loan_id, source_system, if({is_blank_sql("region")}, NULL, region) AS region,
           try_cast({strip_sql("disbursement_amount")} AS DECIMAL(15,2)) AS disbursement_amount,
           try_cast({strip_sql("interest_rate")} AS DECIMAL(6,4)) AS interest_rate,
           try_cast({strip_sql("term_months")} AS INTEGER) AS term_months
    FROM loan_transactions_incoming SEMI JOIN (FROM ({ONBOARD_LOANS_JOB}) WHERE outcome = 'booked') USING (row_index)
), grades AS (
    SELECT risk_grade, count(loan_id) AS in_book
    FROM (SELECT unnest(['A – Low Risk', 'B – Moderate Risk', 'C – Elevated Risk', 'D – High Risk']) AS risk_grade)
    LEFT JOIN ({build_scores_sql("loan_transactions")}) USING (risk_grade) GROUP BY ALL
), cells AS (
    SELECT batch_date, risk_grade, in_book, overall_quality_score, count(loan_id) AS loan_count,
           {total("disbursement_amount")} AS total_exposure, avg(default_prob) AS avg_prob
    FROM (FROM ({QUALITY_MONITORING_JOB}), grades)
    LEFT JOIN (FROM new_loans JOIN ({build_scores_sql("new_loans")}) USING (loan_id)) USING (batch_date, risk_grade)
    GROUP BY ALL
), sized AS (
    SELECT *, nullif(sum(loan_count) OVER batch, 0) AS batch_size, nullif(sum(in_book) OVER batch, 0) AS book_size,
           (loan_count + 0.5) / (batch_size + 2) AS p, (in_book + 0.5) / (book_size + 2) AS q
    FROM cells WINDOW batch AS (PARTITION BY batch_date)
)
SELECT batch_date, risk_grade, loan_count, total_exposure, avg_prob, loan_count / batch_size AS batch_share,
       in_book / book_size AS book_share, sum((p - q) * ln(p / q)) OVER (PARTITION BY batch_date) AS stability_index,
       overall_quality_score
FROM sized"""
