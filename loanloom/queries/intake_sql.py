"""DuckDB reference SQL for the intake queries."""

from loanloom.queries.constraints_sql import COLUMN_TYPE_AUDIT, LOAN_CHECKS
from loanloom.queries.servicing_sql import build_schedule_sql
from loanloom.queries.shared_sql import (
    is_blank_sql,
    is_numeric_sql,
    round_divide_sql,
    strip_sql,
    total,
    union_all,
)
from loanloom.sources.deliveries import NULL_TOKENS
from loanloom.sources.schemas import LOAN_COLUMNS, REQUIRED_LOAN_COLUMNS

_AMOUNT = f"try_cast({strip_sql('disbursement_amount')} AS DOUBLE)"
_RATE = f"try_cast({strip_sql('interest_rate')} AS DECIMAL(38,30))"

# Row-level rules as (severity, field, error code, message suffix, failure condition), in error log order.
_ROW_RULES = [
    *[
        (
            "strong",
            column,
            "MISSING_REQUIRED_FIELD",
            "is required but missing.",
            is_blank_sql(column),
        )
        for column in REQUIRED_LOAN_COLUMNS
    ],
    (
        "strong",
        "disbursement_amount",
        "INVALID_AMOUNT_TYPE",
        "must be numeric.",
        f"disbursement_amount <> '' AND NOT {is_numeric_sql('disbursement_amount')}",
    ),
    (
        "strong",
        "disbursement_amount",
        "INVALID_AMOUNT",
        "must be greater than 0.",
        f"{is_numeric_sql('disbursement_amount')} AND {_AMOUNT} <= 0",
    ),
    (
        "strong",
        "interest_rate",
        "INVALID_INTEREST_RATE_TYPE",
        "must be numeric.",
        f"interest_rate <> '' AND NOT {is_numeric_sql('interest_rate')}",
    ),
    (
        "strong",
        "interest_rate",
        "INVALID_INTEREST_RATE",
        "must be greater than 0 and no more than 36%.",
        f"{is_numeric_sql('interest_rate')} AND ({_RATE} > 0 AND {_RATE} <= 0.36) IS NOT TRUE",
    ),
    (
        "strong",
        "disbursement_id",
        "INVALID_DISBURSEMENT_ID_FORMAT",
        "must follow format DISBYYYYMMDDNNNNNN.",
        "disbursement_id <> '' AND NOT regexp_full_match(disbursement_id, 'DISB[0-9]{14}')",
    ),
    (
        "soft",
        "region",
        "MISSING_OPTIONAL_FIELD",
        "is missing but record can still be accepted.",
        is_blank_sql("region"),
    ),
]
_DUPLICATE_RULES = [
    (
        "strong",
        "disbursement_id",
        "DUPLICATE_IN_BATCH",
        "is duplicated within the incoming batch.",
        "disbursement_id <> '' AND copies > 1",
    ),
    (
        "strong",
        "disbursement_id",
        "DUPLICATE_WITH_HISTORY",
        "already exists in historical/core data.",
        "disbursement_id <> '' AND (is_known OR disbursement_id IN (SELECT disbursement_id FROM loan_transactions))",
    ),
]


def errors_sql(records: str, batch_key: str, is_known: str = "false") -> str:
    """Build SQL for the validation errors in ``records``. ``is_known`` flags historical IDs outside the core book."""
    rules_sql = union_all(
        f"""SELECT {batch_key}, row_index, loan_id, disbursement_id, '{severity}' AS rule_type, '{field}' AS field,
               '{error_code}' AS error_code, '{field} {message_suffix}' AS error_message, {rule_no} AS rule_no
            FROM counted WHERE {condition}"""
        for rule_no, (
            severity,
            field,
            error_code,
            message_suffix,
            condition,
        ) in enumerate(_ROW_RULES + _DUPLICATE_RULES)
    )
    counted_sql = f"""SELECT *, count(*) OVER (PARTITION BY {batch_key}, disbursement_id) AS copies, {is_known} AS is_known
                  FROM {records}"""
    return f"WITH counted AS ({counted_sql})\n{rules_sql}"


def error_log_sql(errors_query: str, batch_key: str) -> str:
    """Build SQL that numbers each batch's errors in log order."""
    return f"""
SELECT {batch_key},
       row_number() OVER (
           PARTITION BY {batch_key}
           ORDER BY error_code = 'DUPLICATE_WITH_HISTORY', error_code = 'DUPLICATE_IN_BATCH', row_index, rule_no
       ) AS log_position,
       row_index, loan_id, disbursement_id, rule_type, field, error_code, error_message
FROM ({errors_query})"""


def metrics_sql(records: str, batch_key: str, batches: str) -> str:
    """Build SQL that computes the nine data quality metrics over ``records`` for each batch in ``batches``."""
    return f"""
WITH per_record AS (
    SELECT {batch_key}, row_index, count(*) FILTER (rule_type = 'strong') AS strong,
           count(*) FILTER (rule_type = 'soft') AS soft
    FROM {records} LEFT JOIN ({errors_sql(records, batch_key)}) USING ({batch_key}, row_index) GROUP BY ALL
), per_batch AS (
    SELECT {batch_key}, count(row_index) AS n, count(*) FILTER (strong > 0) AS bad, count(*) FILTER (soft > 0) AS warned,
           coalesce(sum(strong), 0)::BIGINT AS strong_errors, coalesce(sum(soft), 0)::BIGINT AS soft_errors
    FROM {batches} LEFT JOIN per_record USING ({batch_key}) GROUP BY ALL
)
SELECT {batch_key}, n AS total_records, n - bad AS accepted_records, bad AS rejected_records,
       {round_divide_sql("n - bad", "greatest(n, 1)", "DECIMAL(5,4)")} AS acceptance_rate,
       {round_divide_sql("bad", "greatest(n, 1)", "DECIMAL(5,4)")} AS rejection_rate,
       strong_errors AS strong_error_count, soft_errors AS soft_warning_count,
       {round_divide_sql("warned", "greatest(n, 1)", "DECIMAL(5,4)")} AS soft_warning_rate,
       {round_divide_sql("100 * greatest(n, 1) - 70 * bad - 10 * warned", "greatest(n, 1)", "DECIMAL(5,2)")}
           AS overall_quality_score
FROM per_batch"""


ERRORS = errors_sql("loan_transactions_incoming", "batch_date")

ROW_RULE_ERRORS = f"""
SELECT row_index, loan_id, disbursement_id, rule_type, field, error_code
FROM ({ERRORS}) WHERE error_code NOT LIKE 'DUPLICATE%'"""

DUPLICATE_ERRORS = f"""
SELECT row_index, batch_date, loan_id, disbursement_id, rule_type, field, error_code
FROM ({ERRORS}) WHERE error_code LIKE 'DUPLICATE%'"""

VALIDATION_ERROR_LOG = error_log_sql(ERRORS, "batch_date")

VALIDATE_INCOMING_JOB = f"""
SELECT *,
       if(row_index IN (SELECT row_index FROM ({ERRORS}) WHERE rule_type = 'strong'), 'rejected', 'accepted')
           AS validation_status,
       {is_blank_sql("region")} AS has_soft_warning
FROM loan_transactions_incoming"""

_FIRST_MISSING = " ".join(
    f"WHEN coalesce({column}, '') = '' THEN '{column}'"
    for column in REQUIRED_LOAN_COLUMNS
)

FIRST_MISSING_FIELD = f"""
SELECT row_index, loan_id, disbursement_id, 'MISSING_REQUIRED_FIELD' AS error_code, 'strong' AS rule_type,
       CASE {_FIRST_MISSING} END AS field
FROM loan_transactions_incoming WHERE field IS NOT NULL"""

DUPLICATE_DISBURSEMENT_IDS = """
SELECT batch_date, disbursement_id, count(*) AS occurrence_count, 'DUPLICATE_IN_BATCH' AS error_code,
       'strong' AS rule_type, 'disbursement_id' AS field
FROM loan_transactions_incoming GROUP BY batch_date, disbursement_id HAVING count(*) > 1"""

_CELLS = ",\n".join(
    f"""if(is_malformed OR cells[list_position(header, '{column}')] IN {NULL_TOKENS}, NULL,
           cells[list_position(header, '{column}')]) AS {column}"""
    for column in LOAN_COLUMNS
)

READ_INCOMING_FILES = rf"""
WITH files AS (
    SELECT file_name,
           list_filter(string_split_regex(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n'), lambda l: l <> '')
               AS lines
    FROM incoming_files
), raw AS (
    SELECT file_name, generate_subscripts(lines, 1) AS line_no,
           regexp_extract_all(',' || unnest(lines), ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1) AS raw_cells
    FROM files
), split AS (
    SELECT file_name, line_no, regexp_full_match(raw_cells[-1], '"([^"]|"")*') AS is_open,
           list_transform(raw_cells, lambda c: if(c[1] = '"', replace(c[2:-2], '""', '"'), c)) AS cells
    FROM raw
), records AS (
    SELECT file_name, (r.line_no - 2)::BIGINT AS row_index, r.cells, h.cells AS header,
           r.is_open OR len(r.cells) > len(h.cells) AS is_malformed
    FROM split r JOIN split h USING (file_name) WHERE h.line_no = 1 AND r.line_no > 1
)
SELECT file_name, row_index, {_CELLS}, is_malformed FROM records"""

FILES_TO_REPORT_JOB = f"""
WITH lines AS ({READ_INCOMING_FILES}),
sound AS (SELECT * FROM lines WHERE NOT is_malformed),
malformed AS (
    SELECT file_name, count(*) FILTER (is_malformed) AS malformed_lines
    FROM incoming_files LEFT JOIN lines USING (file_name) GROUP BY file_name
)
SELECT * FROM malformed JOIN ({metrics_sql("sound", "file_name", "incoming_files")}) USING (file_name)"""

ONBOARD_LOANS_JOB = f"""
WITH verdicts AS ({VALIDATE_INCOMING_JOB}),
typed AS (
    SELECT * REPLACE (
        try_cast({strip_sql("accounting_date")} AS DATE) AS accounting_date,
        try_cast({strip_sql("disbursement_amount")} AS DECIMAL(15,2)) AS disbursement_amount,
        try_cast({strip_sql("interest_rate")} AS DECIMAL(6,4)) AS interest_rate,
        try_cast({strip_sql("term_months")} AS INTEGER) AS term_months)
    FROM verdicts
), tested AS (
    SELECT *, CASE WHEN validation_status = 'rejected' THEN 'rejected'
                   WHEN row_index IN (SELECT row_index FROM ({COLUMN_TYPE_AUDIT})) THEN 'bad_type'
                   WHEN NOT ({" AND ".join(LOAN_CHECKS.values())}) THEN 'bad_value' END AS obstacle
    FROM typed
), decided AS (
    SELECT *, CASE WHEN obstacle IS NOT NULL THEN obstacle
                   WHEN loan_id IN (SELECT loan_id FROM loan_transactions)
                     OR row_number() OVER (PARTITION BY obstacle, loan_id ORDER BY batch_date, row_index) > 1
                     OR row_number() OVER (PARTITION BY obstacle, disbursement_id ORDER BY batch_date, row_index) > 1
                   THEN 'duplicate' ELSE 'booked' END AS outcome
    FROM tested
), booked AS (SELECT * FROM decided WHERE outcome = 'booked'),
sums AS (
    SELECT loan_id, 'booked' AS outcome, count(*) AS installment_count,
           {total("due_principal")} AS scheduled_principal, {total("due_interest")} AS scheduled_interest
    FROM ({build_schedule_sql("booked")}) GROUP BY loan_id
)
SELECT row_index, loan_id, outcome, installment_count, scheduled_principal, scheduled_interest,
       2 + 2 * installment_count AS ledger_legs
FROM decided LEFT JOIN sums USING (loan_id, outcome)"""


# CTEs that shadow the incoming table with the uploaded files, treating each file as a daily batch in arrival order.
FILES_AS_BATCHES = f"""
WITH delivered AS (
    SELECT *, row_number() OVER (ORDER BY received_at, file_name, row_index) AS intake_no,
           DATE '2000-01-01' + (dense_rank() OVER (ORDER BY received_at, file_name))::INTEGER AS batch_date
    FROM ({READ_INCOMING_FILES}) JOIN (SELECT file_name, received_at FROM incoming_files) USING (file_name)
    WHERE NOT is_malformed
), loan_transactions_incoming AS (
    SELECT intake_no AS row_index, batch_date, {", ".join(LOAN_COLUMNS)} FROM delivered
)"""

DELIVERIES_TO_BOOKS_JOB = f"""{FILES_AS_BATCHES},
issues AS (
    SELECT file_name,
           list(error_code || ':' || field || ':' || n ORDER BY n DESC, rule_type, field, error_code) AS ranked
    FROM (
        SELECT file_name, rule_type, field, error_code, count(*) AS n
        FROM ({errors_sql("delivered", "file_name")}) GROUP BY ALL
    ) GROUP BY file_name
), outcomes AS (
    SELECT file_name, o.*, try_cast({strip_sql("disbursement_amount")} AS DECIMAL(15,2)) AS amount
    FROM ({ONBOARD_LOANS_JOB}) o JOIN delivered ON intake_no = o.row_index
)
SELECT file_name, malformed_lines, total_records, rejected_records, overall_quality_score,
       CASE WHEN rejection_rate >= 0.10 THEN 'high' WHEN rejection_rate > 0 THEN 'some' ELSE 'none' END
           AS rejection_band,
       coalesce(ranked[:3], []) AS top_issues, count(*) FILTER (outcome LIKE 'bad%') AS unfit_records,
       count(*) FILTER (outcome = 'duplicate') AS duplicate_records,
       count(*) FILTER (outcome = 'booked') AS booked_loans,
       {total("if(outcome = 'booked', amount, 0)")} AS booked_amount,
       coalesce(sum(installment_count), 0)::BIGINT AS installment_count,
       {total("scheduled_interest")} AS scheduled_interest, coalesce(sum(ledger_legs), 0)::BIGINT AS ledger_legs
FROM ({FILES_TO_REPORT_JOB}) LEFT JOIN issues USING (file_name) LEFT JOIN outcomes USING (file_name) GROUP BY ALL"""
