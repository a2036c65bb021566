"""Exact monetary arithmetic for amounts that sources store as floating point.

Amounts are rounded to integer cents once, before any arithmetic. Order lines are then priced and
summed as 64-bit integers, which is exact and several times cheaper per row than Spark's decimals.
Results are cast to decimal at the end. Amounts that overflow ``decimal(15,2)`` become null.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.model.spec import MONEY, MONEY_TOTAL, RATE

_CENTS_LIMIT = 10**15

# Below this many cents, floating-point error is under 0.05 cent and only matters near a rounding tie.
_FAST_PATH_LIMIT = 1e14
_MAX_ROUNDING_DISTANCE = 0.45

# Cents use up to 50 bits. Summing high and low bits separately avoids overflow for hundreds of billions of rows.
_SPLIT_BITS = 25


def to_money(amount_col: str) -> Column:
    """Cast an amount to ``decimal(15,2)`` via its shortest decimal representation, rounding half away from zero."""
    return F.col(amount_col).try_cast(MONEY.type)


def to_cents(amount_col: str) -> Column:
    """Return ``to_money`` in integer cents. Only near-ties and very large amounts use the slower decimal cast."""
    cents = F.col(amount_col) * 100
    use_fast_path = (F.abs(cents - F.rint(cents)) < _MAX_ROUNDING_DISTANCE) & (
        F.abs(cents) < _FAST_PATH_LIMIT
    )
    return F.when(use_fast_path, F.rint(cents).cast("bigint")).otherwise(
        (to_money(amount_col) * 100).cast("bigint")
    )


def from_cents(cents_col: str) -> Column:
    """Convert integer cents to a ``decimal(15,2)`` amount."""
    return (F.col(cents_col).cast("decimal(15,0)") * F.lit(Decimal("0.01"))).cast(
        MONEY.type
    )


def line_total_cents(quantity: Column | str, unit_cents: Column | str) -> Column:
    """Multiply quantity by a unit amount in cents. Return null on null input or overflow."""
    cents = F.try_multiply(quantity, unit_cents)
    return F.when(cents.between(1 - _CENTS_LIMIT, _CENTS_LIMIT - 1), cents)


def discount(list_cents: str, sale_cents: str) -> Column:
    """Compute the discount as a fraction of list price, to four decimal places, rounding half away from zero.

    Return null if the list price is zero. The division computes two decimal places at a time to
    keep intermediate values within 64 bits.
    """
    discount_cents = f"({list_cents} - {sale_cents})"
    numerator = f"abs({discount_cents}) * 100"
    denominator = f"nullif(abs({list_cents}), 0)"
    whole_percent = f"{numerator} div {denominator}"
    remainder_bps = (
        f"({numerator} % {denominator} * 200 + {denominator}) div (2 * {denominator})"
    )
    sign = f"CAST(signum({discount_cents}) * signum({list_cents}) AS BIGINT)"
    return F.expr(
        f"try_add(try_multiply({whole_percent}, 100), {remainder_bps}) * {sign} * 0.0001"
    ).try_cast(RATE.type)


def sum_cents(cents_col: str) -> Column:
    """Sum cents into an exact ``decimal(25,2)`` amount. Return null if there are no non-null values."""
    high_bits_sum = F.sum(F.shiftright(cents_col, _SPLIT_BITS)).cast("decimal(20,0)")
    low_bits_sum = F.sum(F.col(cents_col).bitwiseAND(2**_SPLIT_BITS - 1))
    return (
        (high_bits_sum * 2**_SPLIT_BITS + low_bits_sum) * F.lit(Decimal("0.01"))
    ).cast(MONEY_TOTAL.type)


def money_or_zero(amount_col: Column | str) -> Column:
    """Cast a total to ``decimal(25,2)``, treating null as zero. Return null on overflow."""
    return F.coalesce(amount_col, F.lit(0)).try_cast(MONEY_TOTAL.type)


def sum_money(amount_col: Column | str) -> Column:
    """Sum decimal amounts, ignoring nulls. Return zero if there are no values."""
    return money_or_zero(F.sum(amount_col))
