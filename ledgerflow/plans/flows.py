"""Where tokens could have gone: every later holder of what one address sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.normalize import canonical_transfers
from ledgerflow.operators.skew import HOT_SHARE, join_groups, placed_by
from ledgerflow.plans.tokens import ZERO_ADDRESS
from ledgerflow.session import checkpoint_root


def busiest_sender(transfers: DataFrame) -> str | None:
    """The sender of the most transfers, mints aside; the smallest address of equals."""
    senders = transfers.where(F.col("from_address") != ZERO_ADDRESS).groupBy("from_address").count()
    first = senders.orderBy(F.desc("count"), "from_address").first()
    return first["from_address"] if first else None


def trace_token_flow(transfers: DataFrame, source: str | None = None) -> DataFrame:
    """Per token, the addresses that tokens of ``source`` can have reached, and when they first did.

    An address is reached by a transfer from the source, or from an address that was reached
    in the same token by an earlier transfer. The zero address passes nothing on. By default
    the source is the busiest sender.

    Only transfers that can matter take part: those of tokens that the source sent, from its
    first transfer of them on. They are distributed by sender once, and stay there: a round
    moves only the addresses that the round before reached, or reached earlier than known.
    The transfers of a busy sender stay spread out. Rounds end when nothing changes; each is
    checkpointed, so a lost executor costs one round.
    """
    checkpoint_root(transfers.sparkSession)
    columns = ["token_address", "from_address", "to_address", "block_number"]
    every = canonical_transfers(transfers, columns).checkpoint()
    source = source.lower() if source else busiest_sender(every)
    moves = every.where(~F.col("to_address").isin(source or "", ZERO_ADDRESS)).select(
        "token_address", "from_address", F.col("to_address").alias("address"), F.struct("block_number", "log_index").alias("at")
    )
    sent = F.col("from_address") == source
    tokens = moves.groupBy("token_address").agg(F.count(F.lit(1)).alias("group_size"), F.min(F.when(sent, F.col("at"))).alias("began"))
    tokens = tokens.checkpoint()
    total = tokens.agg(F.sum("group_size")).first()[0] or 0
    later = join_groups(moves.where(~sent & (F.col("from_address") != ZERO_ADDRESS)), tokens.where("began IS NOT NULL"), "token_address", total)
    later = later.where(F.col("at") > F.col("began")).select(
        F.concat("token_address", "from_address").alias("sender"), "token_address", "address", "at"
    ).checkpoint()
    sizes = later.groupBy("sender").agg(F.count(F.lit(1)).alias("group_size"))
    busy = F.broadcast(sizes.where(F.col("group_size") * HOT_SHARE > later.count()).select("sender").checkpoint())
    of_busy = later.join(busy, "sender", "left_semi").checkpoint()
    of_others = placed_by(later.join(busy, "sender", "left_anti"), "sender")

    def earliest(arrivals: DataFrame) -> DataFrame:
        # Of equal times the known one, which is not new, is the smaller.
        first = arrivals.groupBy("token_address", "address").agg(F.min(F.struct("at", "new")).alias("first"))
        return first.select("token_address", "address", "first.at", "first.new").checkpoint()

    new, known = F.lit(True).alias("new"), F.lit(False).alias("new")
    reached = earliest(moves.where(sent).select("token_address", "address", "at", new))
    while not reached.where("new").isEmpty():
        senders = reached.where("new").select(F.concat("token_address", "address").alias("sender"), F.col("at").alias("since"))
        onward = of_busy.join(F.broadcast(senders.join(busy, "sender", "left_semi")), "sender").unionByName(of_others.join(senders, "sender"))
        reached = earliest(
            reached.select("token_address", "address", "at", known)
            .unionByName(onward.where(F.col("at") > F.col("since")).select("token_address", "address", "at", new))
        )
    return reached.select(
        "token_address", "address", F.col("at.block_number").alias("first_block"), F.col("at.log_index").alias("first_log_index")
    )


TRACE_TOKEN_FLOW_SQL = f"""
WITH RECURSIVE t AS (
  SELECT DISTINCT lower(token_address) AS token, lower(from_address) AS f, lower(to_address) AS r, block_number AS b,
         log_index AS i, lower(transaction_hash) AS h
  FROM token_transfers),
s AS (SELECT f FROM t WHERE f <> '{ZERO_ADDRESS}' GROUP BY f ORDER BY count(*) DESC, f LIMIT 1),
m AS (SELECT DISTINCT token, f, r, b, i FROM t WHERE r <> '{ZERO_ADDRESS}' AND r <> (SELECT f FROM s)),
reach AS (
  SELECT token, r, b, i FROM m WHERE f = (SELECT f FROM s)
  UNION
  SELECT m.token, m.r, m.b, m.i FROM reach JOIN m ON m.token = reach.token AND m.f = reach.r
   AND (m.b > reach.b OR (m.b = reach.b AND m.i > reach.i)))
SELECT token AS token_address, r AS address, b AS first_block, i AS first_log_index FROM reach
QUALIFY row_number() OVER (PARTITION BY token, r ORDER BY b, i) = 1
"""
