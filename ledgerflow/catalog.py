"""Every result as a function of ``(spark, source_dir)``.

``source_dir`` holds the ledger tables as ``<name>.parquet``. Results whose job also writes a
folder or publishes to a topic do so under a fresh folder in the session's checkpoint root
(see :func:`ledgerflow.session.work_dir`) and return what was written.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans import addresses, blocks, calls, contracts, extract, fees, flows, ingest, jobs, lots, quality, recovery, sketches, statements, supply, tokens
from ledgerflow.session import work_dir
from ledgerflow.sources.messages import Topics, TopicStream, encode_messages
from ledgerflow.streaming import alerts, completeness, replay, sessions
from ledgerflow.streaming import queries as streams
from ledgerflow.streaming.queries import StreamSettings
from ledgerflow.sources.tables import read_table, stored, write_parquet


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


def _publish_and_return(spark: SparkSession, result: DataFrame, name: str, topic: str, keys: list[str],
                        amounts: tuple[str, ...] = ()) -> DataFrame:
    """Store a result, publish each row as a keyed message to ``topic``, return the stored rows."""
    out = work_dir(spark, name)
    write_parquet(result, f"{out}/result")
    written = spark.read.parquet(f"{out}/result")
    Topics(folder=f"{out}/topics").publish(encode_messages(written, keys, amounts), topic)
    return written


def _write_and_return(spark: SparkSession, result: DataFrame, name: str, folder: str) -> DataFrame:
    out = f"{work_dir(spark, name)}/{folder}"
    write_parquet(result, out)
    return spark.read.parquet(out)


# Blocks ---------------------------------------------------------------------------------

def block_highest_transaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per block: declared transaction count and highest transaction value; written to
    highest_transaction_details_for_block."""
    result = blocks.highest_transaction_per_block(_t(spark, source_dir, "blocks"), _t(spark, source_dir, "txs"))
    return _write_and_return(spark, result, "block_highest_transaction", "highest_transaction_details_for_block")


def block_moving_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean transaction count of each block and the five numbers before it; published to
    rta_moving_average."""
    result = blocks.block_moving_average(_t(spark, source_dir, "blocks"))
    return _publish_and_return(spark, result, "block_moving_average", "rta_moving_average", ["block_number"])


def block_moving_average_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-block-number moving ratio as a percentage, every row counted."""
    return blocks.block_moving_average_as_written(_t(spark, source_dir, "blocks"))


def gas_per_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gas limit summed per UTC hour; published to rta_gas_value_per_hour."""
    result = blocks.gas_per_hour(_t(spark, source_dir, "txs"))
    return _publish_and_return(spark, result, "gas_per_hour", "rta_gas_value_per_hour", ["date_hour"])


def gas_per_hour_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gas limit summed per 12-hour-clock label, every row counted."""
    return blocks.gas_per_hour_as_written(_t(spark, source_dir, "txs"))


def gas_used_per_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blocks and gas actually used per UTC hour."""
    return blocks.gas_used_per_hour(_t(spark, source_dir, "blocks"))


def hourly_block_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blocks, transactions and mean transactions per block per UTC hour."""
    return blocks.hourly_block_activity(_t(spark, source_dir, "blocks"))


def block_top_transaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """The highest-value transaction of each block."""
    return blocks.block_top_transaction(_t(spark, source_dir, "txs"))


def block_parent_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each block links to the block one height below it."""
    return blocks.block_parent_links(_t(spark, source_dir, "blocks"))


def block_number_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ranges of block numbers missing between the first and last block."""
    return blocks.block_number_gaps(_t(spark, source_dir, "blocks"))


def block_tx_count_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared against found transaction counts per block."""
    return blocks.block_tx_count_check(_t(spark, source_dir, "blocks"), _t(spark, source_dir, "txs"))


def orphan_txs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions whose block is missing from the blocks export."""
    return blocks.orphan_txs(_t(spark, source_dir, "blocks"), _t(spark, source_dir, "txs"))


# Addresses ------------------------------------------------------------------------------

def tx_endpoints(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per (transaction, address) it touches, with the roles."""
    return addresses.tx_endpoints(_t(spark, source_dir, "txs"))


def address_running_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running sent and received counts per address and transaction; published to
    rta_running_count_transfers_cummulative."""
    result = addresses.address_running_counts(_t(spark, source_dir, "txs"))
    return _publish_and_return(
        spark, result, "address_running_counts", "rta_running_count_transfers_cummulative",
        ["address", "block_timestamp"],
    )


def address_running_counts_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running counts over every row with swapped labels and a NULL-address row."""
    return addresses.address_running_counts_as_written(_t(spark, source_dir, "txs"))


def address_total_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sent and received counts per address; published to rta_running_count_transfers_grouped."""
    result = addresses.address_total_counts(_t(spark, source_dir, "txs"))
    return _publish_and_return(spark, result, "address_total_counts", "rta_running_count_transfers_grouped",
                               ["address"])


def address_total_counts_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals over every row with swapped labels and a NULL-address row."""
    return addresses.address_total_counts_as_written(_t(spark, source_dir, "txs"))


def address_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions sent and received per address and UTC day."""
    return addresses.address_daily_activity(_t(spark, source_dir, "txs"))


def address_first_last_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last appearance of each address and its transaction count."""
    return addresses.address_first_last_seen(_t(spark, source_dir, "txs"))


def native_value_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Native coin received, sent and net per address."""
    return addresses.native_value_flows(_t(spark, source_dir, "txs"))


def top_senders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hundred addresses that sent the most transactions."""
    return addresses.top_senders(_t(spark, source_dir, "txs"))


# Tokens ---------------------------------------------------------------------------------

def _tc(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, source_dir, "token_transfers"), _t(spark, source_dir, "contracts")


def flag_token_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every transfer flagged with whether its token has contract code."""
    return tokens.flag_token_transfers(*_tc(spark, source_dir))


def erc20_token_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfers of valid tokens and distinct valid tokens; written to erc20_token_counts."""
    result = tokens.erc20_token_count(*_tc(spark, source_dir))
    return _write_and_return(spark, result, "erc20_token_count", "erc20_token_counts")


def erc20_token_count_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfer rows of tokens with contract code, copies included."""
    return tokens.erc20_token_count_as_written(*_tc(spark, source_dir))


def token_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net balance per valid token and holder; written to final_token_value."""
    result = tokens.token_balances(*_tc(spark, source_dir))
    return _write_and_return(spark, result, "token_balances", "final_token_value")


def token_balances_all_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net balance per token and holder for every token, known or not."""
    return tokens.token_balances(_t(spark, source_dir, "token_transfers"), None)


def token_balances_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """One signed sum per address over valid-token rows, tokens mixed."""
    return tokens.token_balances_as_written(*_tc(spark, source_dir))


def transfer_endpoints(spark: SparkSession, source_dir: str) -> DataFrame:
    """A debit leg and a credit leg per transfer."""
    return tokens.transfer_endpoints(_t(spark, source_dir, "token_transfers"))


def transfer_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct addresses that send or receive valid tokens."""
    return tokens.transfer_addresses(*_tc(spark, source_dir))


def pending_contract_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token addresses whose contract code is not yet known."""
    return tokens.pending_contract_lookups(*_tc(spark, source_dir))


def resolve_contract_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known contract code, completed for pending tokens by a node's stored replies."""
    return contracts.merge_code_answers(*_tc(spark, source_dir), _t(spark, source_dir, "contract_code_answers"))


def token_holder_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holders with a positive balance per valid token."""
    return tokens.token_holder_counts(*_tc(spark, source_dir))


def top_token_holders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten largest holders of each valid token."""
    return tokens.top_token_holders(*_tc(spark, source_dir))


def token_balance_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running balance per token and holder after each block it moved in."""
    return tokens.token_balance_history(*_tc(spark, source_dir))


def token_balance_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the sender of each call to a valid token held of it just before the call's block."""
    return tokens.token_balance_lookup(
        _t(spark, source_dir, "token_transfers"), _t(spark, source_dir, "contracts"), _t(spark, source_dir, "txs")
    )


def match_token_lots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which receipts paid for which payments of every holder, first in, first out."""
    return lots.match_token_lots(_t(spark, source_dir, "token_transfers"), _t(spark, source_dir, "contracts"))


def token_supply(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minted, burned and remaining supply and largest holder of every token, as exact text."""
    return supply.token_supply(_t(spark, source_dir, "token_transfers"))


def token_transfer_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfers, senders, recipients, total and oversized count per token."""
    return tokens.token_transfer_stats(_t(spark, source_dir, "token_transfers"))


def token_daily_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfers and amount moved per valid token and UTC day."""
    return tokens.token_daily_volume(*_tc(spark, source_dir), _t(spark, source_dir, "txs"))


def transfer_graph_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected components of the valid-token transfer graph."""
    return tokens.transfer_graph_components(*_tc(spark, source_dir))


# Quality and extraction -----------------------------------------------------------------

def duplicate_row_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated and conflicting rows per export table."""
    names = ["blocks", "txs", "logs", "token_transfers"]
    return quality.duplicate_row_report({n: _t(spark, source_dir, n) for n in names})


def amount_overflow_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amounts that do not fit a 38-digit decimal."""
    return quality.amount_overflow_rows(_t(spark, source_dir, "txs"), _t(spark, source_dir, "token_transfers"))


def extract_transaction_hashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct transaction hashes, also written as a one-column CSV file."""
    result = extract.extract_transaction_hashes(_t(spark, source_dir, "txs"))
    out = f"{work_dir(spark, 'extract_transaction_hashes')}/transaction_hashes"
    result.write.mode("overwrite").option("header", True).csv(out)
    return spark.read.option("header", True).schema("transaction_hash string").csv(out)


def decode_token_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token transfers decoded from logs; transfers and rejects written as tables."""
    transfers, rejects = extract.decode_token_transfers(_t(spark, source_dir, "logs"))
    out = work_dir(spark, "decode_token_transfers")
    write_parquet(transfers, f"{out}/token_transfers")
    write_parquet(rejects, f"{out}/rejects")
    return spark.read.parquet(f"{out}/token_transfers")


def reconcile_token_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Differences between exported and decoded token transfers."""
    return extract.reconcile_token_transfers(_t(spark, source_dir, "token_transfers"), _t(spark, source_dir, "logs"))


# Sketches -------------------------------------------------------------------------------

def approx_distinct_addresses_per_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct active addresses per UTC hour."""
    return sketches.approx_distinct_addresses_per_hour(_t(spark, source_dir, "txs"))


def approx_token_holder_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct participants per token."""
    return sketches.approx_token_holder_count(_t(spark, source_dir, "token_transfers"))


def approx_hourly_gas_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th percentile gas limit per UTC hour."""
    return sketches.approx_hourly_gas_quantiles(_t(spark, source_dir, "txs"))


def approx_top_senders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Senders of at least one percent of transactions, with estimated counts."""
    return sketches.approx_top_senders(_t(spark, source_dir, "txs"))


# Ingest and publishing ------------------------------------------------------------------

def _ingest_one(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    out = work_dir(spark, f"ingest_{table}")
    result = ingest.ingest_table(spark, _t(spark, source_dir, table), table, out, Topics(folder=f"{out}/topics"))
    return spark.read.parquet(result.stored_path)


def ingest_blocks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads blocks into a stored table with rejects, publishes to ledger.blocks; returns the stored rows."""
    return _ingest_one(spark, source_dir, "blocks")


def ingest_txs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads transactions into a stored table with rejects, publishes to ledger.txs; returns the
    stored rows."""
    return _ingest_one(spark, source_dir, "txs")


def ingest_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads logs into a stored table with rejects, publishes to ledger.logs; returns the stored rows."""
    return _ingest_one(spark, source_dir, "logs")


def ingest_token_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads token transfers with rejects, publishes to ledger.token_transfers; returns the stored rows."""
    return _ingest_one(spark, source_dir, "token_transfers")


def ingest_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingests the four exports in turn; one report row per table."""
    out = work_dir(spark, "ingest_ledger")
    exports = {t: _t(spark, source_dir, t) for t in ingest.LEDGER_TABLES}
    return ingest.ingest_ledger(spark, exports, out, Topics(folder=f"{out}/topics"))


def publish_ledger_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes distinct blocks and transactions as keyed JSON; returns the messages."""
    topics = Topics(folder=f"{work_dir(spark, 'publish_ledger_messages')}/topics")
    ingest.publish_ledger_messages(_t(spark, source_dir, "blocks"), _t(spark, source_dir, "txs"), topics)
    return topics.read(spark, ["ledger.blocks", "ledger.txs"]).select("topic", "key", "value")


def run_batch_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the three batch results to their folders; rows written per folder."""
    return jobs.run_batch_analytics(spark, source_dir, work_dir(spark, "run_batch_analytics"))


# Streams --------------------------------------------------------------------------------

def _topic_stream(source_dir: str) -> TopicStream:
    # The retained messages of both topics, as one landed message file.
    return TopicStream(path=f"{source_dir.rstrip('/')}/topic_messages.parquet*")


def _drain(spark: SparkSession, name: str, start) -> str:
    """Run a stream over everything retained on the topics, then stop; returns its folder."""
    out = work_dir(spark, name)
    settings = StreamSettings(checkpoint_root=f"{out}/checkpoints", trigger={"availableNow": True})
    started = start(out, settings)
    for q in started if isinstance(started, list) else [started]:
        q.awaitTermination()
    return out


def stream_ingest_txs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drains ledger.txs into a stored table (each hash once) and a reject output."""
    src = _topic_stream(source_dir)
    out = _drain(spark, "stream_ingest_txs", lambda o, s: streams.start_ingest(spark, src, "txs", o, s))
    return streams.stored_stream_table(spark, f"{out}/txs", "txs")


def stream_ingest_blocks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drains ledger.blocks into a stored table (each hash once) and a reject output."""
    src = _topic_stream(source_dir)
    out = _drain(spark, "stream_ingest_blocks", lambda o, s: streams.start_ingest(spark, src, "blocks", o, s))
    return streams.stored_stream_table(spark, f"{out}/blocks", "blocks")


def stream_dedup_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """First offset and number of copies per (topic, key), from the stream."""
    src = _topic_stream(source_dir)
    out = _drain(spark, "stream_dedup_messages",
                 lambda o, s: streams.start_dedup_messages(spark, src, f"{o}/result", s))
    return streams.read_dedup_messages(spark, f"{out}/result")


def stream_malformed_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages that cannot be decoded, quarantined by the stream."""
    src = _topic_stream(source_dir)
    out = _drain(spark, "stream_malformed_messages", lambda o, s: streams.start_malformed(spark, src, f"{o}/result", s))
    return streams.read_table_or_empty(spark, f"{out}/result", "topic string, partition int, offset bigint, key string")


def stream_gas_per_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly gas totals kept up to date from ledger.txs."""
    src = _topic_stream(source_dir)
    out = _drain(spark, "stream_gas_per_hour", lambda o, s: streams.start_gas_per_hour(
        spark, src, f"{o}/result", s, Topics(folder=f"{o}/topics")))
    return streams.read_gas_per_hour(spark, f"{out}/result")


def stream_address_total_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sent and received counts per address kept up to date from ledger.txs."""
    src = _topic_stream(source_dir)
    out = _drain(spark, "stream_address_total_counts", lambda o, s: streams.start_total_counts(
        spark, src, f"{o}/result", s, Topics(folder=f"{o}/topics")))
    return streams.read_total_counts(spark, f"{out}/result")


def stream_distinct_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each address once, when first seen on ledger.txs."""
    src = _topic_stream(source_dir)
    out = _drain(spark, "stream_distinct_addresses",
                 lambda o, s: streams.start_distinct_addresses(spark, src, f"{o}/result", s))
    return streams.read_table_or_empty(spark, f"{out}/result", "address string")


def stream_address_running_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running sent and received counts kept up to date from ledger.txs."""
    src = _topic_stream(source_dir)
    out = _drain(spark, "stream_address_running_counts", lambda o, s: streams.start_running_counts(
        spark, src, f"{o}/result", s, Topics(folder=f"{o}/topics")))
    streams.publish_provisional(spark, "running_counts", f"{out}/result", Topics(folder=f"{out}/topics"))
    return streams.read_running_counts(spark, f"{out}/result")


def stream_block_moving_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Block moving averages kept up to date from ledger.blocks."""
    src = _topic_stream(source_dir)
    out = _drain(spark, "stream_block_moving_average", lambda o, s: streams.start_moving_average(
        spark, src, f"{o}/result", s, Topics(folder=f"{o}/topics")))
    streams.publish_provisional(spark, "moving_average", f"{out}/result", Topics(folder=f"{out}/topics"))
    return streams.read_moving_average(spark, f"{out}/result")


def run_stream_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drains the four result streams and reports the rows each result holds."""
    src = _topic_stream(source_dir)
    out = work_dir(spark, "run_stream_analytics")
    settings = StreamSettings(checkpoint_root=f"{out}/checkpoints", trigger={"availableNow": True})
    topics = Topics(folder=f"{out}/topics")
    started = streams.start_stream_analytics(spark, src, f"{out}/results", settings, topics)
    for q in started.values():
        q.awaitTermination()
    for name in streams.ORDERED_KEYS:
        streams.publish_provisional(spark, name, f"{out}/results/{name}", topics)
    readers = {
        "moving_average": streams.read_moving_average,
        "gas_per_hour": streams.read_gas_per_hour,
        "running_counts": streams.read_running_counts,
        "total_counts": streams.read_total_counts,
    }
    counts = [(name, streams.RESULT_TOPICS[name], readers[name](spark, f"{out}/results/{name}").count())
              for name in started]
    return spark.createDataFrame(counts, "result string, topic string, rows bigint")


def stream_block_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per block on ledger.blocks, whether all its transactions have arrived on ledger.txs, and when."""
    src = _topic_stream(source_dir)
    out = _drain(spark, "stream_block_completeness",
                 lambda o, s: completeness.start_block_completeness(spark, src, f"{o}/result", s))
    return completeness.read_block_completeness(spark, f"{out}/result")


def replay_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Starts the four result streams at each kind of position; what each start reads per partition."""
    positions = {"latest": "latest", "earliest": "earliest", "time": datetime(2024, 3, 15, tzinfo=timezone.utc)}
    return replay.replay_report(spark, _topic_stream(source_dir), positions, work_dir(spark, "replay_stream_job"))


def stream_outflow_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Addresses that sent away an unusually large sum within an hour; each is published once."""
    src = _topic_stream(source_dir)
    out = _drain(spark, "stream_outflow_alerts", lambda o, s: alerts.start_outflow_alerts(
        spark, src, f"{o}/result", s, Topics(folder=f"{o}/topics")))
    return alerts.read_large_outflows(spark, f"{out}/result")


def stream_address_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bursts of activity of each address on ledger.txs."""
    src = _topic_stream(source_dir)
    out = _drain(spark, "stream_address_sessions", lambda o, s: sessions.start_address_sessions(spark, src, f"{o}/result", s))
    return sessions.read_address_sessions(spark, f"{out}/result")


# Statements and recovery ----------------------------------------------------------------

def address_statement(spark: SparkSession, source_dir: str, address: str | None = None) -> DataFrame:
    """Every coin and token movement of an address, by default of the busiest sender."""
    txs = _t(spark, source_dir, "txs")
    path = work_dir(spark, "movements")
    statements.store_movements(statements.movements(txs, _t(spark, source_dir, "token_transfers")), path)
    return statements.address_statement(spark, path, address or statements.busiest_sender(txs) or "")


def recover_missing_blocks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blocks that the export lacks; they are added to the stored blocks."""
    exported = _t(spark, source_dir, "blocks")
    out = f"{work_dir(spark, 'recover_missing_blocks')}/blocks"
    write_parquet(exported, out)
    found = stored(recovery.recover_missing_blocks(
        exported, _t(spark, source_dir, "txs"), _t(spark, source_dir, "topic_messages")), "missing-blocks")
    recovery.add_recovered(spark, out, found)
    return found


# Fees and contract creations ------------------------------------------------------------

def hourly_fee_caps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions, gas price range and total fee cap per UTC hour."""
    return fees.hourly_fee_caps(_t(spark, source_dir, "txs"))


def contract_creations_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract-creation transactions and creators per UTC day."""
    return fees.contract_creations_per_day(_t(spark, source_dir, "txs"))


def miner_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blocks, gas used and block range per fee recipient."""
    return blocks.miner_activity(_t(spark, source_dir, "blocks"))


def block_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seconds between each block and the one below it."""
    return blocks.block_intervals(_t(spark, source_dir, "blocks"))


def approx_gas_price_quantiles_per_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th percentile gas price and priority fee per UTC hour."""
    return sketches.approx_gas_price_quantiles_per_hour(_t(spark, source_dir, "txs"))


def address_counterparties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct counterparties per address."""
    return addresses.address_counterparties(_t(spark, source_dir, "txs"))


def token_transfer_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfer logs with amounts beyond 38 digits, per token."""
    return extract.token_transfer_rejects(_t(spark, source_dir, "logs"))


def nft_current_owners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current owner of every non-fungible token."""
    return calls.nft_current_owners(_t(spark, source_dir, "logs"))


def failed_token_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions that asked a token to transfer an amount but moved nothing."""
    return calls.failed_token_transfers(_t(spark, source_dir, "txs"), _t(spark, source_dir, "logs"))


def trace_token_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every address that tokens of the busiest sender can have reached, per token."""
    return flows.trace_token_flow(_t(spark, source_dir, "token_transfers"))
