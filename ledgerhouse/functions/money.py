"""Monetary amounts are stored as doubles but summed as decimals, so totals do not depend on row order.

Amounts are interpreted as their written decimal value, up to a magnitude of ``MAX_AMOUNT``. Larger values are
treated as corrupt and clamped to that limit. They remain visible as outliers in every total, but cannot fail a
report or a streaming query.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import ColumnOrName, as_column

MAX_AMOUNT = 1e21

# Sums widen these types to a precision of up to 38, enough for a billion amounts at the limit.
_AMOUNT = "decimal(30, 8)"
_CENTS = "decimal(24, 0)"

# Nine billion amounts below this many cents can be summed without overflowing a bigint.
_SMALL_CENTS = 10**9


def to_cents(column: ColumnOrName) -> Column:
    """Convert an amount to whole cents as a decimal, rounding half away from zero: 1.005 becomes 101."""
    amount = as_column(column)
    rounded_cents = (_clamp_amount(amount).cast("decimal(24, 2)") * 100).cast(_CENTS)
    is_whole, cents = _whole_cents(amount)
    return F.when(is_whole, cents.cast(_CENTS)).otherwise(rounded_cents)


def from_cents(column: ColumnOrName) -> Column:
    """Convert cents to an amount of type double."""
    return as_column(column).cast("double") / 100


def integer_divide(cents: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Perform integer division, supporting results that would overflow the bigint returned by ``DIV``."""
    cents = as_column(cents)
    divisor = as_column(divisor)
    return ((cents - cents % divisor) / divisor).cast("decimal(38, 0)")


def convert_cents_to_amounts(df: DataFrame, *column_names: str) -> DataFrame:
    """Convert the given columns from cents back to amounts. Call this after all arithmetic is done."""
    return df.withColumns({name: from_cents(name) for name in column_names})


def exact_sum(column: ColumnOrName) -> Column:
    """Sum amounts as decimals, deferring rounding to ``round_sum``.

    Returns a struct of the ``total`` (null if there are no values) and the ``excess`` by which the maximum and minimum
    amounts exceed the limit. The excess lets published fact tables show a corrupt amount as it was delivered.
    """
    amount = as_column(column)
    is_whole, cents = _whole_cents(amount)
    amount_from_cents = (cents.cast("decimal(15, 0)") * Decimal("0.01")).cast(_AMOUNT)
    decimal_amount = F.when(is_whole, amount_from_cents).otherwise(
        _clamp_amount(amount).cast(_AMOUNT)
    )
    return F.struct(
        F.sum(decimal_amount).alias("total"), _amount_overflow(amount).alias("excess")
    )


def exact_sum_and_net(
    column: ColumnOrName, is_outgoing: Column
) -> tuple[Column, Column]:
    """Return gross and net ``exact_sum`` aggregates. The net sum negates amounts where ``is_outgoing`` is true.

    Optimized for small groups, where partial aggregation barely reduces the row count. Typical amounts go into a bigint
    sum of cents shared by both aggregates. The other partial sums stay null and add almost nothing to the shuffle size.
    """
    amount, is_outgoing = as_column(column), is_outgoing.eqNullSafe(True)
    is_small, cents = _whole_cents(amount, _SMALL_CENTS)
    cents_in, cents_out = (
        F.sum(F.when(is_small & condition, cents))
        for condition in (~is_outgoing, is_outgoing)
    )

    def signed_sum(sign: int) -> Column:
        other = F.when(~is_small, F.when(is_outgoing, amount * sign).otherwise(amount))
        total_cents = F.coalesce(
            cents_in + cents_out * sign, cents_in, cents_out * sign
        )
        small_sum = total_cents.cast("decimal(19, 0)") * Decimal("0.01")
        # At precision 38, the addition below would lose one digit of scale.
        other_sum = F.sum(_clamp_amount(other).cast(_AMOUNT)).cast("decimal(37, 8)")
        return F.struct(
            F.coalesce(small_sum + other_sum, small_sum, other_sum).alias("total"),
            _amount_overflow(other).alias("excess"),
        )

    return signed_sum(1), signed_sum(-1)


def round_sum(total: ColumnOrName, multiplier: Column | None = None) -> Column:
    """Convert an ``exact_sum``, optionally scaled by ``multiplier``, to an amount rounded to the cent."""
    decimal_sum = as_column(total)["total"]
    excess = as_column(total)["excess"]
    if multiplier is not None:
        decimal_sum = decimal_sum * multiplier
        excess = excess * multiplier
    return F.round(decimal_sum, 2).cast("double") + excess


def _amount_overflow(amount: Column) -> Column:
    return F.greatest(F.max(amount) - MAX_AMOUNT, F.lit(0)) + F.least(
        F.min(amount) + MAX_AMOUNT, F.lit(0)
    )


def _whole_cents(amount: Column, cents_limit: float = 1e15) -> tuple[Column, Column]:
    """Return whether the amount is whole cents under the limit (15 digits by default), and the cents as a bigint.

    Spark casts doubles to decimals via a string. These amounts yield the same decimal without that conversion.
    """
    rounded_cents = F.rint(amount * 100)
    return (rounded_cents / 100 == amount) & (
        F.abs(rounded_cents) < cents_limit
    ), rounded_cents.cast("bigint")


def _clamp_amount(amount: Column) -> Column:
    return F.when(F.abs(amount) > MAX_AMOUNT, F.signum(amount) * MAX_AMOUNT).otherwise(
        amount
    )
