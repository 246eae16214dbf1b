"""Exact integer amounts.

Ledger amounts are unsigned 256-bit integers carried as decimal text. Spark decimals stop
at 38 digits, so an amount is usable when its text is a decimal integer of at most 38
significant digits; everything else is reported, never wrapped or silently nulled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schemas import DECIMAL38

# A decimal integer of at most 38 digits once leading zeros are ignored.
FITS_38_DIGITS = r"^0*[0-9]{1,38}$"

# Splits an amount into an upper and a lower half of 19 digits.
HALF = "1" + 19 * "0"


def fits_decimal38(text: Column) -> Column:
    """True when ``text`` is a decimal integer of at most 38 digits; false otherwise (also for NULL)."""
    return F.coalesce(text.rlike(FITS_38_DIGITS), F.lit(False))


def to_decimal38(text: Column) -> Column:
    """``decimal(38,0)`` of the text when it fits, otherwise NULL."""
    return F.when(text.rlike(FITS_38_DIGITS), text.cast(DECIMAL38))


def negate(amount: Column) -> Column:
    """Exact negation. Subtraction from zero keeps all 38 digits."""
    return (F.lit(0).cast(DECIMAL38) - amount).cast(DECIMAL38)


def exact_sum(amount: Column, label: str = "amount") -> Column:
    """Sum of decimal amounts that fails loudly instead of returning NULL on overflow.

    Only the result must fit 38 digits: the upper and lower halves of the amounts are summed
    apart, so large credits and debits may come in any order. Empty (or all-NULL) input gives
    NULL, like ``sum``.
    """
    base, wide = F.lit(HALF).cast("decimal(20,0)"), "decimal(28,0)"
    lower = amount % base
    high, low = F.sum(((amount - lower) / base).cast(wide)), F.sum(lower.cast(wide))
    rest = low % base
    high = high + ((low - rest) / base).cast(wide)
    # With both parts of one sign, the product alone can't be too large for a total that fits.
    borrow = F.when((high > 0) & (rest < 0), 1).when((high < 0) & (rest > 0), -1).otherwise(0).cast(wide)
    total = F.try_add(F.try_multiply((high - borrow).cast("decimal(38,0)"), base), (rest + borrow * base).cast("decimal(38,0)"))
    total = F.when(F.abs(high - borrow) < F.lit(HALF).cast(wide), total.cast(DECIMAL38))
    return F.when(F.count(amount) == 0, F.lit(None).cast(DECIMAL38)).otherwise(
        F.coalesce(total, F.raise_error(F.lit(f"sum of {label} exceeds 38 digits")).cast(DECIMAL38))
    )
