"""Which blocks stay when a chain has forked.

Among blocks with one parent, the one whose line of descendants reaches the highest number
stays; ties go to the smallest hash. The others are replaced, with all their descendants.
Both passes over the tree double the distance they cover each round, so the number of rounds
grows with the logarithm of the chain's length, and every round is a join of all blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_root


def _reach(blocks: DataFrame) -> DataFrame:
    """``(hash, reach)``: the highest number among a block and its descendants."""
    state = blocks.select("hash", F.col("parent_hash").alias("up"), F.col("number").alias("reach")).checkpoint()
    while not state.where("up is not null").isEmpty():
        below = state.where("up is not null").groupBy(F.col("up").alias("hash")).agg(F.max("reach").alias("below"))
        above = state.select(F.col("hash").alias("up"), F.col("up").alias("next_up"))
        state = (
            state.join(below, "hash", "left").join(above, "up", "left")
            .select("hash", F.col("next_up").alias("up"), F.greatest("reach", "below").alias("reach"))
            .checkpoint()
        )
    return state.select("hash", "reach")


def _replaced_from(blocks: DataFrame) -> DataFrame:
    """Hands ``replaced_from`` down to all descendants, keeping the lowest number."""
    state = blocks.select("hash", F.col("parent_hash").alias("up"), "replaced_from").checkpoint()
    summary = lambda: state.agg(F.count("replaced_from"), F.sum("replaced_from")).first()
    before, now = None, summary()
    while now != before and now[0]:
        above = state.select(F.col("hash").alias("up"), F.col("up").alias("next_up"), F.col("replaced_from").alias("above"))
        state = (
            state.join(above, "up", "left")
            .select("hash", F.col("next_up").alias("up"), F.least("replaced_from", "above").alias("replaced_from"))
            .checkpoint()
        )
        before, now = now, summary()
    return state.select("hash", "replaced_from")


def choose_forks(blocks: DataFrame, replaced_parents: DataFrame | None = None) -> DataFrame:
    """``blocks`` with ``replaced_from`` added: NULL for blocks that stay.

    For a replaced block it is the number of the lowest replaced block on its line, where the
    fork began. ``blocks`` has one row per ``hash``, with ``parent_hash`` and ``number``, which
    must not be NULL. ``replaced_parents`` (``hash``, ``replaced_from``) are blocks outside it
    that are known to be replaced. A block whose parent is in neither stays unless a rival
    with the same parent wins.
    """
    checkpoint_root(blocks.sparkSession)
    reach = _reach(blocks)
    rivals = Window.partitionBy(F.coalesce("parent_hash", "hash")).orderBy(F.desc("reach"), "hash")
    ranked = blocks.join(reach, "hash").withColumn("place", F.row_number().over(rivals))
    lost = ranked.withColumn("replaced_from", F.when(F.col("place") > 1, F.col("number")))
    if replaced_parents is not None:
        outside = replaced_parents.select(F.col("hash").alias("parent_hash"), F.col("replaced_from").alias("parent_from"))
        lost = lost.join(outside, "parent_hash", "left").withColumn("replaced_from", F.least("replaced_from", "parent_from"))
    return blocks.join(_replaced_from(lost), "hash")
