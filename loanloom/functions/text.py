"""Validation predicates and safe casts for untrusted string cells.

Spark's casts are lenient (``7500d`` parses as a double, ``2025-02`` as a date), so every cast is guarded by
a regex. Unparseable values return null, even in ANSI mode.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, translate, when

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_PADDING = r"\p{IsWhite_Space}*+"
_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_PLAIN_NUMBER = r"\A[0-9]++\.?+[0-9]*+\z"
_INTEGER = r"[+-]?+[0-9]++"
_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _matches_with_padding(cell: Column, pattern: str) -> Column:
    return cell.rlike(rf"\A{_PADDING}{pattern}{_PADDING}\z")


def _strip_whitespace(cell: Column) -> Column:
    return btrim(cell, lit(WHITE_SPACE))


def is_empty(cell: Column) -> Column:
    """Check whether the cell is null or an empty string. Whitespace counts as a value."""
    return cell.isNull() | (cell == "")


def is_blank(cell: Column) -> Column:
    """Check whether the cell is null, empty or whitespace-only."""
    # Fast path: two comparisons skip the trim for strings that start with a visible ASCII character.
    may_be_blank = (cell < "!") | (cell > "~")
    return cell.isNull() | (may_be_blank & (_strip_whitespace(cell) == ""))


def is_number(cell: Column) -> Column:
    """Check whether the cell is an ASCII decimal number, with optional sign, exponent and surrounding whitespace."""
    return _matches_with_padding(cell, _NUMBER)


def is_positive(number: Column) -> Column:
    """Check whether a numeric string is above 0. Matches on the digits, so ``1e-400`` does not underflow."""
    return number.rlike(rf"\A{_PADDING}\+?+[0.]*+[1-9]")


def exceeds(number: Column, limit: Decimal) -> Column:
    """Check whether a numeric string of arbitrary precision exceeds a positive limit.

    Values are compared as doubles. A value that rounds to the same double as the limit is larger only if it
    starts with the limit's significant digits and has a non-zero digit after them.
    """
    value = _strip_whitespace(number).try_cast("double")
    limit_digits = "".join(map(str, limit.normalize().as_tuple().digits))
    has_extra_digits = translate(number, ".+", "").rlike(
        rf"\A{_PADDING}0*+{limit_digits}0*+[1-9]"
    )
    return (value > float(limit)) | ((value == float(limit)) & has_extra_digits)


def to_decimal(cell: Column, decimal_type: str) -> Column:
    """Parse a decimal, rounding half away from zero. Return null if it is non-numeric or overflows the type."""
    text = _strip_whitespace(cell)
    magnitude = F.abs(text.try_cast("double"))
    # Keep extreme exponents out of the decimal cast, which would expand them digit by digit.
    bounded = when(magnitude < 1e-39, "0").when(magnitude < 1e38, text)
    return (
        when(cell.rlike(_PLAIN_NUMBER), cell)
        .when(is_number(cell), bounded)
        .try_cast(decimal_type)
    )


def to_int(cell: Column) -> Column:
    """Parse a 32-bit integer from plain digits with an optional sign. Return null if it is invalid."""
    return when(
        _matches_with_padding(cell, _INTEGER), _strip_whitespace(cell).try_cast("int")
    )


def to_date(cell: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format. Return null if it is invalid."""
    return when(
        _matches_with_padding(cell, _ISO_DATE), _strip_whitespace(cell).try_cast("date")
    )
