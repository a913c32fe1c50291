"""DuckDB SQL expressions shared across queries."""

_WHITESPACE_PATTERN = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"


def strip_sql(expr: str) -> str:
    """Build an expression that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def is_blank_sql(expr: str) -> str:
    """Build a predicate that checks whether a string is null, empty or only whitespace."""
    return f"(coalesce({strip_sql(expr)}, '') = '')"


def is_numeric_sql(expr: str) -> str:
    """Build a predicate that checks whether a string is an ASCII decimal number after trimming."""
    return rf"regexp_full_match({strip_sql(expr)}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"


def round_divide_sql(
    numerator: str, denominator: str, result_type: str = "DECIMAL(15,2)"
) -> str:
    """Build an exact division using integer arithmetic, rounded half away from zero to ``result_type``."""
    scale = int(result_type.rstrip(")").split(",")[1])
    scaled_num, scaled_denom = (
        f"(({operand})::DECIMAL(28,7) * 10000000)::HUGEINT"
        for operand in (numerator, denominator)
    )
    magnitude = f"((2 * abs({scaled_num}) * {10**scale} + abs({scaled_denom})) // nullif(2 * abs({scaled_denom}), 0))"
    return f"((sign({scaled_num}) * sign({scaled_denom}) * {magnitude})::DECIMAL(28,0) * {10**-scale:.{scale}f})::{result_type}"


def total(amount_expr: str) -> str:
    """Build an expression that sums an amount, defaulting to 0 when there are no non-null values."""
    return f"coalesce(sum({amount_expr}), 0)::DECIMAL(25,2)"


def month(date_expr: str) -> str:
    """Build an expression that formats a date as yyyy-MM."""
    return f"strftime({date_expr}, '%Y-%m')"


def union_all(queries) -> str:
    """Combine queries with UNION ALL."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


IS_BAD = "loan_status IN ('defaulted', 'written_off')"
IS_APPLICABLE = (
    "payment_status = 'successful' AND repayment_total_amount > 0"
    " AND repayment_principal >= 0 AND repayment_interest >= 0"
)
