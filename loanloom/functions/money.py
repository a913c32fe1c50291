"""Exact decimal arithmetic. Amounts never pass through binary floating point."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    least,
    lit,
    nullif,
    try_divide,
)

MONEY = "decimal(15,2)"
MONEY_TOTAL = "decimal(25,2)"
RATE = "decimal(6,4)"


def zero_amount() -> Column:
    """Return a zero literal of type ``MONEY``."""
    return lit(0).cast(MONEY)


def clip_at_zero(amount: Column) -> Column:
    """Replace negative and null amounts with 0."""
    return greatest(amount, lit(0))


def coalesce_zero(amount: Column | str) -> Column:
    """Replace null amounts with 0."""
    return coalesce(amount, lit(0))


def total(amount: Column | str) -> Column:
    """Sum an amount column, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(amount)).cast(MONEY_TOTAL)


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents, which Spark adds and compares several times faster than decimals.

    A bigint sum of cents overflows at about 92 quadrillion currency units. That is ample for one loan's
    installments; transaction and portfolio totals stay decimal.
    """
    return (amount * 100).cast("bigint")


def from_cents(cents: Column, money_type: str = MONEY) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents * lit(Decimal("0.01"))).cast(money_type)


def divide_amount(amount: Column, divisor: Column | int) -> Column:
    """Divide an amount with up to nine decimal places by an integer, rounding half away from zero to the cent.

    At this precision Spark keeps enough decimal places in the quotient for the rounding to be exact.
    """
    return F.round(try_divide(amount.cast("decimal(27,9)"), lit(divisor)), 2).cast(
        MONEY
    )


def rounded_quotient(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Divide two totals, rounding once and half away from zero. Return null if the denominator is 0.

    Dividing high-precision decimals already rounds, and double rounding can be off by one in the last place.
    Truncating the quotient at one extra decimal place preserves the digit that determines the rounding.
    """
    scale = places + 1
    scaled = numerator * lit(Decimal(10**scale))
    truncated = call_function("div", scaled, nullif(denominator, lit(0)))
    return F.round(truncated * lit(Decimal(1).scaleb(-scale)), places)


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator`` to two decimal places, or null if the denominator is 0."""
    return rounded_quotient(numerator * 100, denominator).cast("decimal(18,2)")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as an unrounded double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def allocate_from_pool(pool: Column, prior_claims: Column, claim: Column) -> Column:
    """Return a claim's waterfall allocation after prior claims are paid. A null or negative claim is allocated 0."""
    return least(clip_at_zero(claim), clip_at_zero(pool - prior_claims))
