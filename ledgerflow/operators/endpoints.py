"""Endpoint expansion.

An address's activity is every row where it is the sender or the recipient. Joining a
list of addresses to the rows with ``address = from OR address = to`` is a nested-loop
join (addresses x rows). Emitting one row per endpoint from each row gives the same
pairs in one linear pass with no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import negate


def _touch(address: Column, is_sender: Column, is_recipient: Column) -> Column:
    return F.struct(address.alias("address"), is_sender.alias("is_sender"), is_recipient.alias("is_recipient"))


def address_touches(df: DataFrame, keep: list[str], sender: str = "from_address", recipient: str = "to_address") -> DataFrame:
    """One row per (row, touched address), with ``is_sender`` and ``is_recipient``.

    A NULL endpoint touches nothing. A self-transfer is a single touch in both roles.
    ``keep`` names the columns carried from the input row.
    """
    frm, to = F.col(sender), F.col(recipient)
    same = F.coalesce(frm == to, F.lit(False))
    touches = F.array(
        _touch(frm, F.lit(True), same),
        _touch(F.when(~frm.eqNullSafe(to), to), F.lit(False), F.lit(True)),
    )
    return (
        df.select(*keep, F.inline(touches))
        .where(F.col("address").isNotNull())
    )


def signed_legs(transfers: DataFrame, keep: list[str], amount: str = "amount") -> DataFrame:
    """Two legs per transfer: ``sender`` with ``-amount`` and ``recipient`` with ``+amount``.

    Both legs are emitted even for self-transfers, so every transfer nets to zero.
    A NULL endpoint gives a leg with a NULL address.
    """
    legs = F.array(
        F.struct(F.lit("sender").alias("role"), F.col("from_address").alias("address"),
                 negate(F.col(amount)).alias("signed_value")),
        F.struct(F.lit("recipient").alias("role"), F.col("to_address").alias("address"),
                 F.col(amount).alias("signed_value")),
    )
    return transfers.select(*keep, F.inline(legs))
