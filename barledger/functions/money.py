"""Column helpers for monetary amounts with cent precision."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from barledger.schemas import MONEY

# The smallest amount that overflows decimal(10,2) after rounding.
MONEY_LIMIT = 99_999_999.995


def is_finite(value: Column) -> Column:
    """Check that `value` is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < float("inf")


def positive_or_null(value: Column) -> Column:
    """Return `value` if it is finite and positive, otherwise null."""
    return F.when(is_finite(value) & (value > 0), value)


def round_to_cents(value: Column) -> Column:
    """Round a double's decimal representation to cents, half away from zero (1.005 -> 1.01).

    Null, NaN, infinite and out-of-range values return null. Equivalent to `try_cast` to
    decimal(10,2) but about three times as fast, because the cast converts every double to a string.
    A double's decimal representation reaches a half cent if and only if the value is at least the
    double nearest to that half cent.
    """
    magnitude = F.abs(value)
    floor_cents = F.floor(magnitude * 100)
    cents = floor_cents + (magnitude >= (floor_cents + 0.5) / 100).cast("long")
    signed_cents = (cents * F.signum(value).cast("long")).cast("decimal(10,0)")
    return F.when(
        magnitude < MONEY_LIMIT, (signed_cents * F.lit(Decimal("0.01"))).cast(MONEY)
    )


def money_difference(left: Column, right: Column) -> Column:
    """Return `left - right` for two amounts, or null on overflow."""
    return (left - right).try_cast(MONEY)


def to_cents(amount: Column) -> Column:
    """Convert an amount to exact integer cents, for cheaper arithmetic than on decimals."""
    return F.rint(amount.cast("double") * 100).cast("long")


def money_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the double nearest to the exact ratio, so that equal fractions compare equal."""
    return to_cents(numerator) / to_cents(denominator)
