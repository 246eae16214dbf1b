"""Hex words, hashes and addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schemas import DECIMAL38

HASH_PATTERN = r"^0[xX][0-9a-fA-F]{64}$"
ADDRESS_PATTERN = r"^0[xX][0-9a-fA-F]{40}$"
WORD_PATTERN = r"^0[xX][0-9a-fA-F]{64}$"

_LIMB = 4294967296  # 2^32: one limb is eight hex digits


def is_hash(text: Column) -> Column:
    """0x plus 64 hex digits, any case; false for NULL."""
    return F.coalesce(text.rlike(HASH_PATTERN), F.lit(False))


def is_address(text: Column) -> Column:
    """0x plus 40 hex digits, any case; false for NULL."""
    return F.coalesce(text.rlike(ADDRESS_PATTERN), F.lit(False))


def hex_word_to_decimal38(word: Column) -> Column:
    """Unsigned value of a ``0x``-prefixed 64-digit hex word as ``decimal(38,0)``.

    The word is folded as eight 32-bit limbs with overflow-checked decimal arithmetic,
    so the result is exact up to 10^38 - 1 and NULL above (``conv`` alone stops at 64 bits).
    """
    digits = F.lower(F.substring(word, 3, 64))
    acc = F.lit(0).cast(DECIMAL38)
    for i in range(8):
        limb = F.conv(F.substring(digits, 8 * i + 1, 8), 16, 10).cast(DECIMAL38)
        acc = F.try_add(F.try_multiply(acc, F.lit(_LIMB).cast(DECIMAL38)), limb)
    return acc


def hex_word_to_text(word: Column) -> Column:
    """Unsigned value of a ``0x``-prefixed 64-digit hex word as decimal text, whatever its size.

    The limbs are folded into three parts of 26 decimal digits, each handing its overflow to
    the next, so every step fits 38 digits.
    """
    part = F.lit("1" + "0" * 26).cast(DECIMAL38)
    limbs = F.array(*[F.conv(F.substring(word, 3 + 8 * i, 8), 16, 10).cast(DECIMAL38) for i in range(8)])
    zero = F.lit(0).cast(DECIMAL38)
    names = ("low", "middle", "high")

    def fold(parts: Column, limb: Column) -> Column:
        carry, out = limb, []
        for name in names:
            value = (parts[name] * F.lit(_LIMB).cast(DECIMAL38)).cast(DECIMAL38) + carry
            out.append((value % part).cast(DECIMAL38).alias(name))
            carry = F.call_function("div", value, part).cast(DECIMAL38)
        return F.struct(*out)

    def text(parts: Column) -> Column:
        digits = F.concat(*[F.lpad(parts[name].cast("string"), 26, "0") for name in reversed(names)])
        return F.regexp_replace(digits, "^0+(?=[0-9])", "")

    return F.aggregate(limbs, F.struct(*[zero.alias(name) for name in names]), fold, text)


def topic_address(topic: Column) -> Column:
    """Address held in an indexed 32-byte topic: 0x plus its last 40 hex digits, lower-case."""
    return F.concat(F.lit("0x"), F.lower(F.substring(topic, -40, 40)))
