"""Supply of each token, exact for amounts of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.bigints import carried, integer_text, is_integer, parts, parts_needed
from ledgerflow.operators.normalize import canonical_transfers
from ledgerflow.plans.tokens import ZERO_ADDRESS


def token_supply(transfers: DataFrame) -> DataFrame:
    """Per token (every token): what was minted, burned and remains, and its largest holder.

    Amounts are decimal text of any length. Tokens come from the zero address and return to
    it. The largest holder has the highest balance, ties going to the smallest address.
    Transfers whose value is no unsigned integer count as transfers of nothing.
    """
    count = parts_needed(transfers, "value")
    value = F.when(is_integer(F.col("value")), F.col("value")).otherwise("0")
    once = canonical_transfers(transfers, ["token_address", "from_address", "to_address", "value"])
    amounts = once.select("token_address", "from_address", "to_address", *[p.alias(f"p{i}") for i, p in enumerate(parts(value, count))])
    names = [f"p{i}" for i in range(count)]
    sides = F.array(*[F.struct(F.col(c).alias("address"), F.lit(sign).alias("sign")) for c, sign in (("to_address", 1), ("from_address", -1))])
    total = lambda name, sign: F.sum(F.when(F.col("sign") == sign, F.col(name)).otherwise(0))
    holders = (
        amounts.select("token_address", *names, F.inline(sides)).groupBy("token_address", "address")
        .agg(*[total(n, 1).alias(f"in_{n}") for n in names], *[total(n, -1).alias(f"out_{n}") for n in names])
    )
    received, sent = [F.col(f"in_{n}") for n in names], [F.col(f"out_{n}") for n in names]
    is_zero = F.col("address") == ZERO_ADDRESS
    # The smallest of (minus balance, address) is the largest holder.
    owed = carried([s - r for r, s in zip(received, sent)])
    balances = holders.select(
        "token_address",
        *[F.when(is_zero, carried(side)).alias(name) for name, side in (("minted", sent), ("burned", received), ("supply", [s - r for r, s in zip(received, sent)]))],
        F.when(~is_zero, F.struct(owed.alias("owed"), "address", carried([r - s for r, s in zip(received, sent)]).alias("balance"))).alias("holder"),
    )
    tokens = balances.groupBy("token_address").agg(*[F.max(c).alias(c) for c in ("minted", "burned", "supply")], F.min("holder").alias("holder"))
    text = lambda column: F.coalesce(integer_text(F.col(column), count), F.lit("0")).alias(column)
    return tokens.select(
        "token_address", text("minted"), text("burned"), text("supply"), F.col("holder.address").alias("largest_holder"),
        integer_text(F.col("holder.balance"), count).alias("largest_balance"),
    )
