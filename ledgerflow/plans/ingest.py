"""Ingest: raw exports to typed stored tables, reject outputs and topic messages.

For each table a row is checked against the table's validity rule; invalid rows go to a
reject output with the raw row and the reasons, valid rows are lower-cased where hex,
typed (amounts become ``decimal(38,0)``), stored once per key, and every stored row is
published as a keyed JSON message. Reruns replace the stored table, so a rerun on the same
input gives the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import fits_decimal38
from ledgerflow.functions.hexwords import is_address, is_hash
from ledgerflow.schemas import AMOUNT_COLUMNS, DECIMAL38, HEX_COLUMNS, KEYS, RAW_SCHEMAS
from ledgerflow.sources.csv import GIVEN, UNREADABLE, read_csv_lines, reasons
from ledgerflow.sources.messages import Topics, encode_messages
from ledgerflow.sources.tables import counted_rows, write_parquet

LEDGER_TABLES = ("blocks", "txs", "logs", "token_transfers")
TOPIC_PREFIX = "ledger."


def _validity_rules(table: str) -> list[tuple[Column, str]]:
    """(condition that must hold, reason when it does not) for each table."""
    c = F.col
    if table == "blocks":
        return [
            (is_hash(c("hash")), "hash is not 0x plus 64 hex digits"),
            (c("number").isNotNull(), "number is NULL"),
            (c("difficulty").isNull() | fits_decimal38(c("difficulty")), "difficulty is not an integer of at most 38 digits"),
            (c("total_difficulty").isNull() | fits_decimal38(c("total_difficulty")),
             "total_difficulty is not an integer of at most 38 digits"),
        ]
    if table == "txs":
        return [
            (is_hash(c("hash")), "hash is not 0x plus 64 hex digits"),
            (is_address(c("from_address")), "from_address is not 0x plus 40 hex digits"),
            (c("block_number").isNotNull(), "block_number is NULL"),
            (fits_decimal38(c("value")), "value is not an integer of at most 38 digits"),
        ]
    if table == "logs":
        return [
            (is_hash(c("transaction_hash")), "transaction_hash is not 0x plus 64 hex digits"),
            (c("log_index").isNotNull(), "log_index is NULL"),
        ]
    if table == "token_transfers":
        return [
            (is_hash(c("transaction_hash")), "transaction_hash is not 0x plus 64 hex digits"),
            (c("log_index").isNotNull(), "log_index is NULL"),
            (fits_decimal38(c("value")), "value is not an integer of at most 38 digits"),
        ]
    raise ValueError(f"unknown table {table}")


def with_reject_reason(raw: DataFrame, table: str) -> DataFrame:
    """Adds ``reason``: NULL for a valid row, otherwise every failed check joined by '; '.

    Fields of a text export that could not be read come first.
    """
    failures = [(F.col(UNREADABLE).isNotNull(), F.col(UNREADABLE))] if UNREADABLE in raw.columns else []
    failures += [(~F.coalesce(cond, F.lit(False)), F.lit(msg)) for cond, msg in _validity_rules(table)]
    return raw.withColumn("reason", reasons(failures))


def stored_rows(raw: DataFrame, table: str, seen: Observation | None = None) -> DataFrame:
    """Valid rows, typed and lower-cased, one per key, in export column order.

    ``seen`` counts all ``rows`` of the input and those ``rejected``.
    """
    checked = with_reject_reason(raw, table)
    if seen is not None:
        checked = checked.observe(seen, F.count(F.lit(1)).alias("rows"), F.count("reason").alias("rejected"))
    valid = checked.where(F.col("reason").isNull())
    hex_cols, amounts = HEX_COLUMNS[table], AMOUNT_COLUMNS.get(table, ())
    columns = []
    for f in RAW_SCHEMAS[table].fields:
        col = F.col(f.name)
        if f.name in hex_cols:
            col = F.lower(col)
        if f.name in amounts:
            col = col.cast(DECIMAL38)
        columns.append(col.alias(f.name))
    return valid.select(columns).dropDuplicates(list(KEYS[table]))


def rejected_rows(raw: DataFrame, table: str) -> DataFrame:
    """Invalid rows as given, with their ``reason``."""
    rejected = with_reject_reason(raw, table).where(F.col("reason").isNotNull())
    return rejected.select(f"{GIVEN}.*", "reason") if GIVEN in raw.columns else rejected


@dataclass(frozen=True)
class IngestResult:
    table: str
    rows_read: int
    rows_stored: int
    rows_rejected: int
    stored_path: str
    rejects_path: str


def ingest_table(
    spark: SparkSession, raw: DataFrame, table: str, out_dir: str, topics: Topics | None = None
) -> IngestResult:
    """Validate, store and publish one export.

    The raw input is scanned once, and again only if it has rows to reject. All rows are
    counted on their way; only publishing reads a written table.
    """
    stored_path = f"{out_dir.rstrip('/')}/{table}"
    rejects_path = f"{out_dir.rstrip('/')}/rejects/{table}"
    seen, kept, rejected = Observation(), Observation(), Observation()
    # One row per key already spreads these rows evenly; balancing them again would move them twice.
    rows = stored_rows(raw, table, seen)
    counted_rows(rows, kept).write.mode("overwrite").parquet(stored_path)
    rejects = rejected_rows(raw, table)
    write_parquet(rejects if seen.get["rejected"] else rejects.limit(0), rejects_path, counted=rejected)
    if topics is not None:
        stored = spark.read.schema(rows.schema).parquet(stored_path)
        messages = encode_messages(stored, list(KEYS[table]), AMOUNT_COLUMNS.get(table, ()))
        topics.publish(messages, TOPIC_PREFIX + table)
    return IngestResult(
        table=table,
        rows_read=seen.get["rows"],
        rows_stored=kept.get["rows"],
        rows_rejected=rejected.get["rows"],
        stored_path=stored_path,
        rejects_path=rejects_path,
    )


def ingest_ledger(
    spark: SparkSession, exports: dict[str, DataFrame], out_dir: str, topics: Topics | None = None
) -> DataFrame:
    """Ingest the four exports in turn; one report row per table.

    A table that fails to load raises and stops the job: no table is silently skipped.
    """
    results = [ingest_table(spark, exports[t], t, out_dir, topics) for t in LEDGER_TABLES]
    return spark.createDataFrame(
        [(r.table, r.rows_read, r.rows_stored, r.rows_rejected) for r in results],
        "table string, rows_read bigint, rows_stored bigint, rows_rejected bigint",
    )


def ingest_csv_exports(
    spark: SparkSession, paths: dict[str, str], out_dir: str, topics: Topics
) -> DataFrame:
    """Load the four comma-separated exports; one report row per table.

    A damaged line goes to the reject output as given, with the reason, and the load goes on.
    Every stored row is published to its table's topic.
    """
    report = []
    for table in LEDGER_TABLES:
        r = ingest_table(spark, read_csv_lines(spark, paths[table], RAW_SCHEMAS[table]), table, out_dir, topics)
        report.append((r.table, r.rows_read, r.rows_rejected, r.rows_stored, r.rows_stored))
    return spark.createDataFrame(
        report,
        "table string, lines_read bigint, lines_rejected bigint, rows_stored bigint, messages_published bigint",
    )


def ledger_messages(blocks: DataFrame, txs: DataFrame) -> DataFrame:
    """``(topic, key, value)`` for every distinct block and transaction.

    Hex text is lower-cased, amounts stay exact decimal text (JSON strings), NULL fields
    are omitted and times are ISO-8601 UTC.
    """
    parts = []
    for table, df in (("blocks", blocks), ("txs", txs)):
        hex_cols = HEX_COLUMNS[table]
        rows = df.select([F.lower(c).alias(c) if c in hex_cols else F.col(c) for c in df.columns])
        rows = rows.dropDuplicates(["hash"])
        encoded = encode_messages(rows, ["hash"], AMOUNT_COLUMNS[table])
        parts.append(encoded.select(F.lit(TOPIC_PREFIX + table).alias("topic"), "key", "value"))
    return parts[0].unionByName(parts[1])


def publish_ledger_messages(blocks: DataFrame, txs: DataFrame, topics: Topics) -> None:
    """Publish every distinct block and transaction to ``ledger.blocks`` and ``ledger.txs``."""
    messages = ledger_messages(blocks, txs)
    for table in ("blocks", "txs"):
        topic = TOPIC_PREFIX + table
        topics.publish(messages.where(F.col("topic") == topic).select("key", "value"), topic)
