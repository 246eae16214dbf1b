"""Which receipts paid for which payments of every holder of a token, first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.bigints import AMOUNT_PARTS, carried, larger, minus, number, parts, to_decimal38
from ledgerflow.operators.scan import in_ranges, running
from ledgerflow.plans.tokens import ZERO_ADDRESS, counted_transfers
from ledgerflow.sources.tables import stored

_HOLDER = ["token_address", "holder_address"]
_TIME = ["block_number", "log_index", "transaction_hash"]
_N = AMOUNT_PARTS


def _movements(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """One row for each side of a transfer that changes a balance."""
    counted = counted_transfers(transfers, contracts).where("amount > 0 and from_address != to_address")
    sides = F.array(
        F.struct(F.col("to_address").alias("holder_address"), F.lit(True).alias("incoming")),
        F.struct(F.col("from_address").alias("holder_address"), F.lit(False).alias("incoming")),
    )
    rows = counted.select("token_address", *_TIME, "amount", F.inline(sides))
    return rows.where(F.col("holder_address").isNotNull() & (F.col("holder_address") != ZERO_ADDRESS))


def match_token_lots(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """One row per outgoing transfer and incoming transfer that it draws on, with the amount drawn.

    All that a holder receives of a token lies end to end on a line, and so does all that it
    spends. A payment takes the stretch after the one before it, so the receipts it draws on
    are those whose stretches overlap its own. What a holder did not have at the time of a
    payment takes no stretch: that is by how much total payments exceeded total receipts, at
    the most so far. It gives a row without an incoming transfer.
    """
    events = in_ranges(_movements(transfers, contracts), _HOLDER, _TIME)
    amounts = parts(F.col("amount").cast("string"), _N)
    sides = {f"{side}_{i}": F.when(F.col("incoming") == (side == "in"), amounts[i]).otherwise(0) for i in range(_N) for side in ("in", "out")}
    events = events.withColumns(sides)
    totals = running(events, _HOLDER, _TIME, {f"all_{name}": ("sum", name) for name in sides}).drop(*sides)
    received = carried([F.col(f"all_in_{i}") for i in range(_N)])
    spent = carried([F.col(f"all_out_{i}") for i in range(_N)])
    excess = carried([F.col(f"all_out_{i}") - F.col(f"all_in_{i}") for i in range(_N)])
    nothing = F.array_repeat(F.lit(0).cast("decimal(38,0)"), _N + 1)
    placed = totals.select(
        *_HOLDER, *_TIME, "amount", "incoming", "range_number", received.alias("received"), spent.alias("spent"),
        F.when(~F.col("incoming"), excess).alias("excess"),
    )
    lacking = running(placed, _HOLDER, _TIME, {"lacked": ("max", "excess")}, inclusive=False)
    lacked = F.when(F.col("lacked") > nothing, F.col("lacked")).otherwise(nothing)
    lacking = stored(
        lacking.withColumn("lacked", lacked).withColumns(
            {"lacks": larger(F.coalesce("excess", nothing), F.col("lacked")), "size": number(F.col("amount").cast("string"), _N)}
        ),
        "lots",
    )

    event = F.struct("transaction_hash", "log_index", F.col("stop"))
    lots = lacking.where("incoming").withColumns({"start": minus(F.col("received"), F.col("size"), _N), "stop": F.col("received")})
    payments = lacking.where("not incoming").withColumns(
        {"start": minus(minus(F.col("spent"), F.col("size"), _N), F.col("lacked"), _N), "stop": minus(F.col("spent"), F.col("lacks"), _N)}
    )
    line = lots.select(*_HOLDER, "start", event.alias("lot"), F.lit(None).alias("payment")).unionByName(
        payments.where("start < stop").select(*_HOLDER, "start", F.lit(None).alias("lot"), event.alias("payment"))
    )
    pairs = running(in_ranges(line, _HOLDER, ["start"]), _HOLDER, ["start"], {"source": ("last", "lot"), "target": ("last", "payment")})
    # Every overlap begins where one of its two stretches does.
    end = F.when(F.col("source.stop") < F.col("target.stop"), F.col("source.stop")).otherwise(F.col("target.stop"))
    drawn = pairs.where("source is not null and target is not null").where(end > F.col("start")).select(
        *_HOLDER, F.col("target.transaction_hash").alias("out_hash"), F.col("target.log_index").alias("out_log_index"),
        F.col("source.transaction_hash").alias("in_hash"), F.col("source.log_index").alias("in_log_index"),
        to_decimal38(minus(end, F.col("start"), _N), _N, "amount").alias("amount"),
    )
    uncovered = lacking.where("not incoming and lacks > lacked").select(
        *_HOLDER, F.col("transaction_hash").alias("out_hash"), F.col("log_index").alias("out_log_index"),
        F.lit(None).cast("string").alias("in_hash"), F.lit(None).cast("long").alias("in_log_index"),
        to_decimal38(minus(F.col("lacks"), F.col("lacked"), _N), _N, "amount").alias("amount"),
    )
    return drawn.unionByName(uncovered)
