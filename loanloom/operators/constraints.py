"""Table constraint checks. Files do not enforce constraints, so these functions report the violating rows."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    inline,
    isnull,
    length,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from loanloom import policy
from loanloom.functions import text
from loanloom.functions.labels import literal_columns
from loanloom.functions.money import coalesce_zero
from loanloom.operators.frames import any_of, explode_failed_checks, union_by_name
from loanloom.operators.skew import HotKeys, join_small_lookup, split_by_bloom_filter
from loanloom.sources.schemas import (
    LEDGER,
    LOAN_FIELDS,
    LOANS,
    PAYMENTS,
    SCHEDULE,
    TRANSFERS,
    Field,
    Table,
)

TableFrames = Mapping[Table, DataFrame]
Check = tuple[Column, dict[str, str]]

# Maximum difference between a transfer's stated discount rate and the rate implied by its price.
DISCOUNT_TOLERANCE = Decimal("0.0001")

# Hashes do not compress, so they are truncated. With ten billion keys, fewer than one key in 25,000 collides.
FINGERPRINT_BITS = 48

CENSUS_CATEGORIES = {
    LOANS: "loan_status",
    SCHEDULE: "installment_overdue_flag",
    PAYMENTS: "payment_status",
    TRANSFERS: "transfer_type",
}


def format_key(columns: Iterable[str]) -> Column:
    """Format one or more key columns as a colon-separated string."""
    return concat_ws(":", *columns)


def violates_check(field: Field, column_name: str | None = None) -> Column:
    """Return whether a column (by default the field's own) violates the field's range, format or code list."""
    return expr(f"NOT ({field.check.format(column_name or field.name)})")


def _find_failing_rows(
    tables: TableFrames, build_checks: Callable[[Table], list[Check]]
) -> DataFrame:
    """Run all checks in a single scan per table and return the deduplicated failures."""

    def find_failures(table: Table, df: DataFrame) -> DataFrame:
        checks = build_checks(table)
        label_names = checks[0][1]
        row_key = format_key(table.primary_key).alias("row_key")
        return explode_failed_checks(df, checks).select(
            *literal_columns(table_name=table.name), row_key, *label_names
        )

    return union_by_name(
        find_failures(table, df) for table, df in tables.items()
    ).distinct()


def find_null_and_width_violations(tables: TableFrames) -> DataFrame:
    """Find nulls in required columns and strings with more characters than their declared width."""

    def build_checks(table: Table) -> list[Check]:
        null_checks = [
            (f"{f.name} IS NULL", f.name, "NOT_NULL")
            for f in table.fields
            if f.required
        ]
        width_checks = [
            (f"length({f.name}) > {f.width}", f.name, "TOO_LONG")
            for f in table.fields
            if f.width
        ]
        return [
            (expr(condition), {"column_name": name, "violation": violation})
            for condition, name, violation in null_checks + width_checks
        ]

    return _find_failing_rows(tables, build_checks)


def find_check_violations(tables: TableFrames) -> DataFrame:
    """Find values that violate their declared range, format or code list. Nulls pass."""
    return _find_failing_rows(
        tables,
        lambda table: [
            (violates_check(f), {"column_name": f.name})
            for f in table.fields
            if f.check
        ],
    )


def _find_duplicate_candidates(keys: DataFrame) -> DataFrame:
    """Return all rows with a duplicate key, plus a few false positives, shuffling only short fingerprints.

    Keys that end in an integer, such as a loan's installment number, share a fingerprint in blocks of 64. A block
    contains a duplicate if its row count exceeds its count of distinct integers.
    """
    *prefix_columns, last_column = keys.columns
    block = col(last_column)
    distinct_count = lit(1)
    if dict(keys.dtypes)[last_column] == "int":
        block = shiftright(last_column, 6)
        distinct_count = bit_count(bit_or(expr(f"shiftleft(1L, {last_column} & 63)")))
    fingerprinted = keys.withColumn(
        "_print",
        shiftrightunsigned(xxhash64(*prefix_columns, block), 64 - FINGERPRINT_BITS),
    )
    # A null integer sets no bit, so it also flags its block as a candidate.
    block_flags = fingerprinted.groupBy("_print").agg(
        (count("*") > coalesce_zero(distinct_count)).alias("is_crowded")
    )
    return split_by_bloom_filter(
        fingerprinted, block_flags.filter("is_crowded"), "_print"
    )[0].drop("_print")


def find_duplicate_keys(tables: TableFrames) -> DataFrame:
    """Find duplicate primary and unique keys. Candidates are compared by value, so the result is exact."""

    def find_duplicates(table: Table, constraint: str, key: Sequence[str]) -> DataFrame:
        labels = literal_columns(table_name=table.name, constraint_name=constraint)
        duplicates = (
            _find_duplicate_candidates(tables[table].select(*key))
            .groupBy(*key)
            .count()
            .filter(col("count") > 1)
        )
        return duplicates.select(
            *labels,
            format_key(key).alias("key_value"),
            col("count").alias("occurrence_count"),
        )

    return union_by_name(
        find_duplicates(table, constraint, key)
        for table in tables
        for constraint, key in table.keys.items()
    )


def find_orphan_rows(tables: TableFrames) -> DataFrame:
    """Find child table rows whose ``loan_id`` is missing from the loans table.

    The anti join runs on distinct loan IDs, which is cheap and unaffected by skew.
    """
    child_rows = union_by_name(
        df.select(
            *literal_columns(table_name=table.name, constraint_name=table.loan_link),
            format_key(table.primary_key).alias("row_key"),
            "loan_id",
        )
        for table, df in tables.items()
        if table.loan_link
    )
    orphan_ids = (
        child_rows.select("loan_id")
        .distinct()
        .join(tables[LOANS], "loan_id", "left_anti")
    )
    return join_small_lookup(
        child_rows, orphan_ids, "loan_id", "left_semi", ["row_key"]
    ).select(*child_rows.columns)


def cast_cell(field: Field) -> Column:
    """Cast a raw string column to the field's declared type. Blank or unparseable values become null."""
    raw_value = col(field.name)
    if field.type == "date":
        return text.to_date(raw_value)
    if field.type == "int":
        return text.to_int(raw_value)
    if field.type.startswith("decimal"):
        return text.to_decimal(raw_value, field.type)
    return when(~text.is_blank(raw_value), raw_value)


def _type_error_conditions(field: Field) -> dict[str, Column]:
    """Map each violation code that applies to a field to its condition, assuming a non-blank value."""
    raw_value = col(field.name)
    if field.width:
        return {"TOO_LONG": length(raw_value) > field.width}
    cast_failed = cast_cell(field).isNull()
    if field.type == "date":
        return {"NOT_A_DATE": cast_failed}
    if field.type == "int":
        return {"NOT_AN_INTEGER": cast_failed}
    return {
        "NOT_A_NUMBER": ~text.is_number(raw_value),
        "OUT_OF_RANGE": cast_failed & text.is_number(raw_value),
    }


def find_type_violations(incoming: DataFrame) -> DataFrame:
    """Find incoming values that violate the loan schema's widths, date types or numeric types. Blanks pass."""
    checks = [
        (
            condition & ~text.is_blank(col(field.name)),
            {"column_name": field.name, "violation": violation},
        )
        for field in LOAN_FIELDS
        for violation, condition in _type_error_conditions(field).items()
    ]
    raw_value = coalesce(
        *[
            when(col("column_name") == field.name, col(field.name))
            for field in LOAN_FIELDS
        ]
    )
    return explode_failed_checks(incoming, checks).select(
        "row_index", "column_name", "violation", raw_value.alias("raw_value")
    )


def find_business_rule_violations(
    loans: DataFrame, ledger: DataFrame, transfers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Find violations of the documented business rules that no table constraint covers."""
    status = col("loan_status")
    transfer_type = col("transfer_type")
    face_value = col("face_value")
    # Multiply through by the face value instead of dividing, so the comparison is exact.
    discount_diff = F.abs(
        col("discount_rate") * face_value - (face_value - col("transfer_price"))
    )
    is_eligible = any_of(
        [
            (transfer_type == policy.NPL) & (status == policy.WRITTEN_OFF),
            (transfer_type == policy.ABS) & (status == policy.DEFAULTED),
        ]
    )
    has_discount_mismatch = (face_value != 0) & (
        discount_diff > F.abs(face_value) * DISCOUNT_TOLERANCE
    )
    transfers_with_loans = HotKeys.find(transfers, "loan_id").join(
        transfers, loans, "inner", ["transfer_id"]
    )
    legs = ledger.select("entry_id", "loan_id", "account_code")
    unknown_account_legs = join_small_lookup(
        legs, accounts.select("account_code"), "account_code", "left_anti", ["entry_id"]
    )
    violations = [
        (
            "MISSING_CHARGE_OFF_DATE",
            LOANS,
            loans.filter((status == policy.WRITTEN_OFF) & isnull("charge_off_date")),
        ),
        ("UNKNOWN_ACCOUNT", LEDGER, unknown_account_legs),
        ("DISCOUNT_MISMATCH", TRANSFERS, transfers.filter(has_discount_mismatch)),
        ("INELIGIBLE_TRANSFER", TRANSFERS, transfers_with_loans.filter(~is_eligible)),
    ]
    return union_by_name(
        df.select(
            *literal_columns(error_code=code, table_name=table.name),
            col(table.columns[0]).alias("row_key"),
            "loan_id",
        )
        for code, table, df in violations
    )


def count_rows_by_category(tables: TableFrames) -> DataFrame:
    """Count each table's rows in total (null ``category``) and by its main category column."""
    count_dfs = []
    for table, df in tables.items():
        labels = literal_columns(table_name=table.name)
        count_dfs.append(df.agg(*labels, count("*").alias("row_count")))
        if table in CENSUS_CATEGORIES:
            counts = df.groupBy(col(CENSUS_CATEGORIES[table]).alias("value")).agg(
                count("*").alias("row_count")
            )
            count_dfs.append(
                counts.dropna().select(
                    *labels, col("value").cast("string").alias("category"), "row_count"
                )
            )
    return union_by_name(count_dfs).select("table_name", "category", "row_count")


def compute_control_totals(table: Table, df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count and exact sum, for reconciling a copy of a table to its source.

    Numbers are summed as is, booleans as 0 or 1, dates as days since the Unix epoch and strings by length.
    """
    numeric_templates = {
        "string": "length({})",
        "boolean": "int({})",
        "date": "unix_date({})",
    }

    def build_totals_sql(field: Field) -> str:
        numeric_sql = numeric_templates.get(field.type, "{}").format(field.name)
        return f"""struct(
            '{field.name}' AS column_name,
            count(*) AS row_count,
            count(*) - count({field.name}) AS null_count,
            CAST(coalesce(sum({numeric_sql}), 0) AS decimal(38,4)) AS control_total)"""

    column_totals = df.selectExpr(
        f"array({', '.join(map(build_totals_sql, table.fields))}) AS totals"
    )
    return column_totals.select(
        *literal_columns(table_name=table.name), inline("totals")
    )
