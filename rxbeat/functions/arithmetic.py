"""Division and rounding helpers. Division by zero or null always returns null."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

LAKH = 100_000
CRORE = 10_000_000
MONEY = "decimal(24,2)"

Operand = Column | str | int | float


def as_column(value: Operand) -> Column:
    """Convert an operand to a Column, treating strings as column names and numbers as literals."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def exact(number: float) -> Column:
    """Convert a number to a decimal literal to keep monetary arithmetic exact."""
    return F.lit(Decimal(str(number)))


def coalesce_zero(value: Operand) -> Column:
    return F.coalesce(as_column(value), F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce_zero(F.sum(value))


def sum_if(condition: Column, value: Operand) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning null if none match."""
    return F.sum(F.when(condition, as_column(value)))


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [F.sum(name).alias(name) for name in names]


def clamp(value: Operand, low: Operand, high: Operand) -> Column:
    return F.least(F.greatest(as_column(value), as_column(low)), as_column(high))


def integer_divide(dividend: Operand, divisor: Operand) -> Column:
    """Perform exact integer division, truncating towards zero."""
    divisor = as_column(divisor)
    return F.call_function("div", as_column(dividend), F.when(divisor != 0, divisor))


def ratio(
    dividend: Operand,
    divisor: Operand,
    decimals: int | None = None,
    *,
    times: float = 1,
) -> Column:
    """Return ``times * dividend / divisor`` as a double.

    If ``decimals`` is set, the operands must be counts or monetary amounts, and the exact quotient is
    rounded half away from zero. It is first truncated to one extra digit using decimal arithmetic,
    which preserves ties such as 201/200 that binary floating point cannot represent exactly.
    """
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    if decimals is None:
        return F.try_divide(dividend.cast("double") * times, divisor.cast("double"))
    scale = 10 ** (decimals + 1)
    scaled_quotient = integer_divide(
        dividend.cast(MONEY) * F.lit(Decimal(str(times)) * scale), divisor.cast(MONEY)
    )
    return F.round(scaled_quotient, -1) / scale


def percent(part: Operand, total: Operand, decimals: int | None = None) -> Column:
    return ratio(part, total, decimals, times=100)


def percent_gap(
    first: tuple[Operand, Operand], second: tuple[Operand, Operand], decimals: int
) -> Column:
    """Return the percentage-point difference between two (part, total) shares, rounding only after subtraction."""
    left, right = (
        F.try_divide(as_column(a).cast(MONEY), as_column(b).cast(MONEY))
        for a, b in (first, second)
    )
    return (F.round(left - right, decimals + 2) * 100).cast("double")


def crore(rupees: Operand, decimals: int | None = None) -> Column:
    return ratio(rupees, CRORE, decimals)


def lakh(rupees: Operand, decimals: int | None = None) -> Column:
    return ratio(rupees, LAKH, decimals)
