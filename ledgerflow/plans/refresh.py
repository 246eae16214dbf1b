"""Token balances that are stored and brought up to date with each new batch of transfers.

The stored folder is only ever added to. One write per batch holds both the transfers that
it counted and the balances that they changed, so a batch that fails leaves nothing behind
and is simply loaded again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import exact_sum
from ledgerflow.operators.endpoints import signed_legs
from ledgerflow.plans.tokens import counted_transfers
from ledgerflow.schemas import DECIMAL38
from ledgerflow.session import checkpoint_root
from ledgerflow.sources.folders import folder_names, write_whole
from ledgerflow.streaming.queries import read_table_or_empty

HOLDER = ["token_address", "holder_address"]
TRANSFER = ["transaction_hash", "log_index"]

#: Batches after which all balances are stored together, beside the given folder.
SNAPSHOT_EVERY = 20

STORED = (
    "token_address string, holder_address string, previous_balance decimal(38,0), balance decimal(38,0), "
    "transaction_hash string, log_index bigint, block_number bigint, kind string, batch bigint"
)


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}-snapshots"


def stored_balances(spark: SparkSession, path: str) -> DataFrame:
    """The current balance of every holder of every token.

    Reads the newest snapshot and the batches after it.
    """
    changes = read_table_or_empty(spark, path, STORED).where("kind = 'balance'").select(*HOLDER, "balance", "batch")
    upto = max((int(name.removeprefix("upto=")) for name in folder_names(spark, _snapshots(path)) if "=" in name), default=None)
    if upto is not None:
        snapshot = spark.read.parquet(f"{_snapshots(path)}/upto={upto}").withColumn("batch", F.lit(upto).cast("long"))
        changes = snapshot.unionByName(changes.where(F.col("batch") > upto))
    return changes.groupBy(*HOLDER).agg(F.max_by("balance", "batch").alias("balance"))


def refresh_token_balances(spark: SparkSession, path: str, transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Add ``transfers`` to the balances stored at ``path`` and return every balance that changed.

    A new holder has no ``previous_balance`` and is listed even with a balance of zero. A
    transfer counts once, however often and in however many batches it arrives. The first
    batch, for which ``path`` does not exist yet, stores all its balances. Transfers of a token
    without known code are not stored, so they count when they arrive after its code is
    known. Batches must be loaded one after another.
    """
    checkpoint_root(spark)
    stored = read_table_or_empty(spark, path, STORED)
    batch = (stored.agg(F.max("batch")).first()[0] or 0) + 1
    counted = counted_transfers(transfers, contracts)
    low, high = counted.agg(F.min("block_number"), F.max("block_number")).first()
    # A transfer never changes its block, so only the batch's range of blocks is searched.
    loaded = stored.where("kind = 'transfer'").where(F.col("block_number").between(F.lit(low), F.lit(high)))
    new = counted.join(loaded.select(*TRANSFER), TRANSFER, "left_anti").checkpoint()

    legs = signed_legs(new, keep=["token_address"]).where(F.col("address").isNotNull()).select(
        "token_address", F.col("address").alias("holder_address"), "signed_value", F.lit(None).cast(DECIMAL38).alias("previous")
    )
    before = stored_balances(spark, path).join(legs.select(*HOLDER).distinct(), HOLDER, "left_semi")
    changed = (
        legs.unionByName(before.select(*HOLDER, F.col("balance").alias("signed_value"), F.col("balance").alias("previous")))
        .groupBy(*HOLDER).agg(F.max("previous").alias("previous_balance"), exact_sum(F.col("signed_value"), "balance").alias("balance"))
        .where(~F.col("balance").eqNullSafe(F.col("previous_balance")))
    )
    rows = changed.withColumn("kind", F.lit("balance")).unionByName(
        new.select(*TRANSFER, "block_number", F.lit("transfer").alias("kind")), allowMissingColumns=True
    )
    rows.withColumn("batch", F.lit(batch)).write.mode("append").partitionBy("kind", "batch").parquet(path)
    if batch % SNAPSHOT_EVERY == 0:
        write_whole(stored_balances(spark, path), _snapshots(path), f"upto={batch}")
    written = read_table_or_empty(spark, path, STORED)
    return written.where((F.col("kind") == "balance") & (F.col("batch") == batch)).select(*HOLDER, "previous_balance", "balance")
