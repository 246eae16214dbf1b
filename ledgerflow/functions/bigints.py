"""Exact integers of any size.

A number is an array of parts of 18 decimal digits, the highest first. The highest part
carries the sign and may grow, all others lie between 0 and 10^18 - 1. Every number of one
length has a single such form, and arrays compare like the numbers, so ``max``, ``min`` and
sorting work on them. Sums are taken part by part and then carried over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.schemas import DECIMAL38

DIGITS = 18
_PART = 10**DIGITS

#: Parts of a sum of amounts that fit 38 digits.
AMOUNT_PARTS = 3


def is_integer(text: Column) -> Column:
    """True when ``text`` is an unsigned decimal integer of any length; false otherwise (also for NULL)."""
    return F.coalesce(text.rlike("^[0-9]+$"), F.lit(False))


def parts_needed(df: DataFrame, text: str) -> int:
    """How many parts the longest integer of a column has."""
    digits = F.length(F.regexp_replace(text, "^0+", ""))
    longest = df.where(is_integer(F.col(text))).agg(F.max(digits)).first()[0]
    return max(1, -(-(longest or 0) // DIGITS))


def parts(text: Column, count: int) -> list[Column]:
    """The parts of an unsigned integer, the lowest first, to be summed one by one."""
    digits = F.lpad(F.regexp_replace(text, "^0+", ""), count * DIGITS, "0")
    return [F.substring(digits, (count - i - 1) * DIGITS + 1, DIGITS).cast("decimal(18,0)") for i in range(count)]


def carried(sums: list[Column]) -> Column:
    """The number whose parts, the lowest first, add up to ``sums``, which may be negative."""
    one = F.lit(_PART).cast("decimal(19,0)")

    def step(state: Column, part: Column) -> Column:
        total = (state["carry"] + part).cast(DECIMAL38)
        rest = F.pmod(total, one).cast(DECIMAL38)
        carry = F.call_function("div", (total - rest).cast(DECIMAL38), one).cast(DECIMAL38)
        return F.struct(carry.alias("carry"), F.concat(F.array(rest), state["parts"]).alias("parts"))

    start = F.struct(F.lit(0).cast(DECIMAL38).alias("carry"), F.array().cast("array<decimal(38,0)>").alias("parts"))
    whole = lambda state: F.concat(F.array(state["carry"]), state["parts"])
    return F.aggregate(F.array(*[s.cast(DECIMAL38) for s in sums]), start, step, whole)


def number(text: Column, count: int) -> Column:
    """An unsigned integer of up to ``count`` parts."""
    return F.array(F.lit(0).cast(DECIMAL38), *[part.cast(DECIMAL38) for part in reversed(parts(text, count))])


def _once(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def minus(left: Column, right: Column, count: int) -> Column:
    """The difference of two numbers of ``count`` parts (the signed part apart)."""

    def difference(both: Column) -> Column:
        parts = [F.element_at(both["left"], -i - 1) - F.element_at(both["right"], -i - 1) for i in range(count)]
        # The signed part takes what the parts below it carry over or borrow.
        top = F.element_at(both["left"], 1) - F.element_at(both["right"], 1)
        whole = lambda rest: F.concat(F.array((F.element_at(rest, 1) + top).cast(DECIMAL38)), F.slice(rest, 2, count))
        return _once(carried(parts), whole)

    return _once(F.struct(left.alias("left"), right.alias("right")), difference)


def larger(left: Column, right: Column) -> Column:
    """The larger of two numbers of one length, neither of them NULL."""
    return F.when(left > right, left).otherwise(right)


def integer_text(number: Column, count: int) -> Column:
    """Decimal text without leading zeros, with a minus sign if negative."""
    zero = F.array_repeat(F.lit(0).cast(DECIMAL38), count + 1)

    def digits(value: Column) -> Column:
        text = F.array_join(F.transform(value, lambda part: F.lpad(part.cast("string"), 2 * DIGITS, "0").substr(DIGITS + 1, DIGITS)), "")
        top = F.element_at(value, 1).cast("string")
        return F.regexp_replace(F.concat(top, F.substring(text, DIGITS + 1, count * DIGITS)), "^0+(?=[0-9])", "")

    def signed(value: Column) -> Column:
        below = F.element_at(value, 1) < 0
        size = F.when(below, minus(zero, value, count)).otherwise(value)
        return F.concat(F.when(below, "-").otherwise(""), _once(size, digits))

    return _once(number, signed)


def to_decimal38(number: Column, count: int, label: str) -> Column:
    """The number as ``decimal(38,0)``; an error where it does not fit."""
    error = F.raise_error(F.lit(f"{label} exceeds 38 digits")).cast(DECIMAL38)
    fitting = lambda text: F.when(text.rlike("^-?[0-9]{1,38}$"), text.cast(DECIMAL38)).when(text.isNotNull(), error)
    return _once(integer_text(number, count), fitting)
