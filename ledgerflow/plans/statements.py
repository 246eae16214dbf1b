"""Account statements: every movement of one address, looked up without reading the whole ledger.

Movements of all addresses are stored once. Their files follow a curve through (address,
block) that keeps neighbours in either direction together, and a small table lists the range
of addresses and blocks of each file. A lookup by address, by blocks or by both opens only
the files whose ranges match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.bigints import carried, integer_text, is_integer, parts, parts_needed
from ledgerflow.operators.normalize import canonical_transfers, canonical_txs
from ledgerflow.operators.scan import in_ranges, running

#: Bits of an address and of a block number that order the files.
CURVE_BITS = 16

_ORDER = ["block_number", "position", "transaction_hash"]


def movements(txs: DataFrame, transfers: DataFrame) -> DataFrame:
    """One row for each address that a transaction or token transfer touches.

    ``sign`` is 1 for what it received, -1 for what it sent and 0 for a transfer to itself.
    Values that are no unsigned integers are left out.
    """
    coins = canonical_txs(txs, ["from_address", "to_address", "value", "block_number", "transaction_index"]).select(
        F.lit("coin").alias("asset"), "block_number", F.col("transaction_index").alias("position"),
        F.col("hash").alias("transaction_hash"), "from_address", "to_address", "value",
    )
    tokens = canonical_transfers(transfers, ["token_address", "from_address", "to_address", "value", "block_number"]).select(
        F.col("token_address").alias("asset"), "block_number", F.col("log_index").alias("position"),
        "transaction_hash", "from_address", "to_address", "value",
    )
    own = F.coalesce(F.col("from_address") == F.col("to_address"), F.lit(False))
    side = lambda address, other, sign: F.struct(address.alias("address"), F.col(other).alias("counterparty"), sign.cast("int").alias("sign"))
    sides = F.array(
        side(F.col("from_address"), "to_address", F.when(own, 0).otherwise(-1)),
        side(F.when(~own, F.col("to_address")), "from_address", F.lit(1)),
    )
    rows = coins.unionByName(tokens).where(is_integer(F.col("value")))
    return rows.select("asset", *_ORDER, "value", F.inline(sides)).where(F.col("address").isNotNull())


def curve_place(address: Column, block: Column, low: int, high: int) -> Column:
    """Place on the curve: bits of the address and of the block number taken in turns."""
    head = F.conv(F.substring(address, 3, CURVE_BITS // 4), 16, 10).cast("long")
    step = F.floor((block - F.lit(low)) * F.lit((1 << CURVE_BITS) - 1) / F.lit(max(1, high - low)))
    turns = []
    for bit in range(CURVE_BITS):
        turns.append(F.shiftleft(F.shiftright(head, bit).bitwiseAND(1), 2 * bit + 1))
        turns.append(F.shiftleft(F.shiftright(step, bit).bitwiseAND(1), 2 * bit))
    return F.coalesce(reduce(lambda a, b: a.bitwiseOR(b), turns), F.lit(0))


def store_movements(rows: DataFrame, path: str, files: int | None = None) -> None:
    """Store ``movements`` under ``path``, in ``files`` files or as many as Spark finds fit."""
    low, high = rows.agg(F.min("block_number"), F.max("block_number")).first()
    place = curve_place(F.col("address"), F.col("block_number"), low or 0, high or 0)
    count = [files] if files else []
    ordered = rows.withColumn("place", place).repartitionByRange(*count, "place", "address", "block_number")
    ordered.drop("place").sortWithinPartitions("address", "block_number").write.parquet(f"{path}/rows")
    file = F.input_file_name().alias("file")
    stored = rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/rows")
    stored.select(file, "address", "block_number").groupBy("file").agg(
        F.min("address").alias("first_address"), F.max("address").alias("last_address"),
        F.min("block_number").alias("first_block"), F.max("block_number").alias("last_block"),
    ).coalesce(1).write.parquet(f"{path}/files")


def matching_files(spark: SparkSession, path: str, address: str | None = None, blocks: tuple[int, int] | None = None) -> list[str]:
    """The files that may hold rows of an address, of a range of blocks, or of both."""
    files = spark.read.parquet(f"{path}/files")
    if address is not None:
        files = files.where(F.lit(address.lower()).between(F.col("first_address"), F.col("last_address")))
    if blocks is not None:
        files = files.where((F.col("first_block") <= blocks[1]) & (F.col("last_block") >= blocks[0]))
    return [row["file"] for row in files.select("file").collect()]


def find_movements(
    spark: SparkSession, path: str, address: str | None = None, blocks: tuple[int, int] | None = None
) -> DataFrame:
    """Stored movements of an address (in any case), of a range of blocks, or of both."""
    whole = spark.read.parquet(f"{path}/rows")
    files = matching_files(spark, path, address, blocks)
    rows = spark.read.schema(whole.schema).parquet(*files) if files else whole.limit(0)
    if address is not None:
        rows = rows.where(F.col("address") == address.lower())
    return rows if blocks is None else rows.where(F.col("block_number").between(*blocks))


def busiest_sender(txs: DataFrame) -> str | None:
    """The sender of the most transactions; of several, the smallest address."""
    counts = canonical_txs(txs, ["from_address"]).where("from_address is not null").groupBy("from_address").count()
    first = counts.orderBy(F.desc("count"), "from_address").first()
    return first and first["from_address"]


def address_statement(spark: SparkSession, path: str, address: str) -> DataFrame:
    """Every movement of an address with the balance of its asset after it, as exact text.

    Fees are not included. Movements follow each other by block, position and transaction.
    """
    own = find_movements(spark, path, address)
    count = parts_needed(own, "value")
    amounts = [(part * F.col("sign")).cast("decimal(38,0)").alias(f"part_{i}") for i, part in enumerate(parts(F.col("value"), count))]
    rows = in_ranges(own.select("asset", *_ORDER, "counterparty", *amounts), ["asset"], _ORDER)
    names = [f"part_{i}" for i in range(count)]
    summed = running(rows, ["asset"], _ORDER, {f"all_{name}": ("sum", name) for name in names})
    text = lambda prefix: integer_text(carried([F.col(prefix + name) for name in names]), count)
    return summed.select("asset", *_ORDER, "counterparty", text("").alias("amount"), text("all_").alias("balance"))
