"""Results without an exact SQL statement: sketch error bounds, brute-force checks and
an encode/decode round trip."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from ledgerflow import catalog
from ledgerflow.plans.ingest import ledger_messages
from ledgerflow.schemas import HEX_COLUMNS, RAW_SCHEMAS, stored_schema
from ledgerflow.sources.messages import decode_messages
from ledgerflow.sources.tables import read_table
from tests.conftest import data_dir, duck

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_distinct_addresses_per_hour_within_five_percent(spark, dataset):
    exact = dict(duck(dataset).execute("""
        WITH t AS (SELECT DISTINCT lower(hash) h, lower(from_address) f, lower(to_address) r, block_timestamp ts
                   FROM txs WHERE block_timestamp IS NOT NULL),
        e AS (SELECT f a, ts FROM t UNION ALL SELECT r, ts FROM t)
        SELECT strftime(timezone('UTC', ts), '%Y-%m-%d %H:00:00'), count(DISTINCT a) FROM e GROUP BY 1""").fetchall())
    got = {r.date_hour: r.active_addresses for r in catalog.approx_distinct_addresses_per_hour(spark, data_dir(dataset)).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


@pytest.mark.parametrize("dataset", DATASETS)
def test_token_participants_within_five_percent(spark, dataset):
    exact = dict(duck(dataset).execute("""
        WITH e AS (SELECT lower(token_address) t, lower(from_address) a FROM token_transfers
                   UNION ALL SELECT lower(token_address), lower(to_address) FROM token_transfers)
        SELECT t, count(DISTINCT a) FROM e GROUP BY 1""").fetchall())
    got = {r.token_address: r.participants for r in catalog.approx_token_holder_count(spark, data_dir(dataset)).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[t] - exact[t]) <= 0.05 * exact[t] for t in exact)


@pytest.mark.parametrize("dataset", DATASETS)
def test_gas_quantiles_within_rank_bound(spark, dataset):
    values = defaultdict(list)
    for hour, gas in duck(dataset).execute("""
        SELECT strftime(timezone('UTC', block_timestamp), '%Y-%m-%d %H:00:00'), gas
        FROM (SELECT DISTINCT lower(hash) h, gas, block_timestamp FROM txs)
        WHERE block_timestamp IS NOT NULL AND gas IS NOT NULL""").fetchall():
        values[hour].append(gas)
    got = {r.date_hour: (r.gas_p50, r.gas_p90) for r in catalog.approx_hourly_gas_quantiles(spark, data_dir(dataset)).collect()}
    assert got.keys() == values.keys()
    for hour, gas in values.items():
        gas.sort()
        n = len(gas)
        for q, est in zip((0.5, 0.9), got[hour]):
            ranks = [i + 1 for i, g in enumerate(gas) if g == est]
            assert ranks, f"{est} is not a gas value of {hour}"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_graph_components_match_union_find(spark):
    folder = data_dir("sf0.01")
    valid = {r["address"].lower() for r in pq.read_table(os.path.join(folder, "contracts.parquet")).to_pylist()
             if r["bytecode"] != "0x"}
    zero = "0x" + "0" * 40
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent.get(parent[x], parent[x])
            x = parent[x]
        return x

    for r in pq.read_table(os.path.join(folder, "token_transfers.parquet")).to_pylist():
        a, b = (r["from_address"] or "").lower(), (r["to_address"] or "").lower()
        if r["token_address"].lower() not in valid or not a or not b or a == b or zero in (a, b):
            continue
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    expected = {v: find(v) for v in parent}
    got = {r.address: r.component for r in catalog.transfer_graph_components(spark, folder).collect()}
    assert got == expected


def test_published_messages_decode_to_the_input_rows(spark):
    folder = data_dir("odd")
    blocks, txs = read_table(spark, folder, "blocks"), read_table(spark, folder, "txs")
    messages = ledger_messages(blocks, txs).collect()
    assert len({(m.topic, m.key) for m in messages}) == len(messages)
    by_topic = defaultdict(list)
    for m in messages:
        by_topic[m.topic].append(m)
    for table, df in (("blocks", blocks), ("txs", txs)):
        expected = {}
        for row in df.distinct().collect():
            d = row.asDict()
            for c in HEX_COLUMNS[table]:
                d[c] = d[c].lower() if d[c] is not None else None
            expected[d["hash"]] = d
        got = by_topic[f"ledger.{table}"]
        assert {m.key for m in got} == set(expected)
        for m in got[:200]:
            obj = json.loads(m.value)
            row = expected[m.key]
            assert set(obj) == {k for k, v in row.items() if v is not None}
            for k, v in obj.items():
                if isinstance(row[k], str):
                    assert v == row[k]
                elif hasattr(row[k], "isoformat"):
                    assert v.startswith(row[k].strftime("%Y-%m-%dT%H:%M:%S"))
                else:
                    assert v == row[k]
        decoded = decode_messages(
            spark.createDataFrame([(m.key, m.value) for m in got], "key string, value string"),
            stored_schema(table), "hash", ("timestamp" if table == "blocks" else "block_timestamp",),
        )
        back = {r.hash: r.asDict() for r in decoded.where("_decodable").collect()}
        assert back.keys() == expected.keys()
        for key in list(expected)[:200]:
            for f in RAW_SCHEMAS[table].fields:
                want, have = expected[key][f.name], back[key][f.name]
                if f.name in ("value", "difficulty", "total_difficulty") and want is not None:
                    assert str(have) == str(int(want))
                else:
                    assert have == want, (f.name, have, want)


def _sender_counts(dataset):
    from ledgerflow.plans.sketches import SENDER_COUNTS_SQL

    exact = dict(duck(dataset).execute(SENDER_COUNTS_SQL).fetchall())
    return exact, sum(exact.values())


@pytest.mark.parametrize("dataset", DATASETS)
def test_heavy_hitter_senders_within_bounds(spark, dataset):
    exact, n = _sender_counts(dataset)
    got = {r.address: r.est_sent for r in catalog.approx_top_senders(spark, data_dir(dataset)).collect()}
    assert {a for a, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[a] >= 0.005 * n for a in got)
    assert all(abs(got[a] - exact[a]) <= 0.001 * n for a in got)


def test_small_distinct_counts_are_close_for_every_token(spark):
    from pyspark.sql import functions as F

    from ledgerflow.plans.sketches import approx_token_holder_count

    # Made-up transfers: 5,000 tokens, each with ten addresses.
    name = lambda *parts: F.concat_ws("-", *parts)
    transfers = spark.range(25_000).select(
        name(F.lit("token"), (F.col("id") / 5).cast("long")).alias("token_address"),
        name(F.lit("from"), "id").alias("from_address"), name(F.lit("to"), "id").alias("to_address"),
        F.lit("1").alias("value"), F.col("id").cast("string").alias("transaction_hash"),
        F.lit(0).cast("long").alias("log_index"), F.lit(1).cast("long").alias("block_number"),
    )
    assert approx_token_holder_count(transfers).where("abs(participants - 10) > 0.5").count() == 0


def test_sums_may_pass_38_digits_on_the_way(spark):
    from decimal import Decimal

    from pyspark.sql import functions as F

    from ledgerflow.functions.amounts import exact_sum

    top = 10**38 - 1
    cases = {0: [top, top, -top, -top], 1: [top, -1, 1], 2: [-top, 5, -5], 3: [-7, 3 * 10**19], 4: [None], 5: [top, top, -top]}
    rows = [(k, Decimal(v) if v is not None else None) for k, values in cases.items() for v in values]
    df = spark.createDataFrame(rows, "k int, v decimal(38,0)")
    got = {r.k: r.total for r in df.groupBy("k").agg(exact_sum(F.col("v")).alias("total")).collect()}
    assert got == {0: 0, 1: top, 2: -top, 3: 3 * 10**19 - 7, 4: None, 5: top}
    with pytest.raises(Exception, match="38 digits"):
        spark.createDataFrame([(Decimal(top),), (Decimal(1),)], "v decimal(38,0)").agg(exact_sum(F.col("v"))).collect()


@pytest.mark.parametrize("dataset", DATASETS)
def test_gas_price_quantiles_within_rank_bound(spark, dataset):
    values = {"price": defaultdict(list), "tip": defaultdict(list)}
    for hour, price, tip in duck(dataset).execute("""
        SELECT strftime(timezone('UTC', block_timestamp), '%Y-%m-%d %H:00:00'), gas_price, max_priority_fee_per_gas
        FROM (SELECT DISTINCT lower(hash) h, gas_price, max_priority_fee_per_gas, block_timestamp FROM txs)
        WHERE block_timestamp IS NOT NULL""").fetchall():
        if price is not None:
            values["price"][hour].append(price)
        if tip is not None:
            values["tip"][hour].append(tip)
    rows = catalog.approx_gas_price_quantiles_per_hour(spark, data_dir(dataset)).collect()
    for r in rows:
        for kind, p50, p90 in (("price", r.gas_price_p50, r.gas_price_p90), ("tip", r.priority_fee_p50, r.priority_fee_p90)):
            observed = sorted(values[kind].get(r.date_hour, []))
            if not observed:
                assert p50 is None and p90 is None
                continue
            n = len(observed)
            for q, est in ((0.5, p50), (0.9, p90)):
                ranks = [i + 1 for i, v in enumerate(observed) if v == est]
                assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_published_messages_are_stored_compactly(spark, tmp_path):
    import pyarrow.parquet as pq

    from ledgerflow.sources.messages import Topics

    Topics(folder=str(tmp_path)).publish(spark.createDataFrame([("k", "{}")], "key string, value string"), "t")
    found = [pq.ParquetFile(f).metadata for f in tmp_path.rglob("*.parquet") if f.is_file()]
    assert {data.row_group(i).column(4).compression for data in found for i in range(data.num_row_groups)} == {"ZSTD"}
