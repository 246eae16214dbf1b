"""Account statements, the files they read, and blocks recovered for the export."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerflow import catalog
from ledgerflow.plans import recovery, statements
from ledgerflow.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir, duck


def _expected(folder: str, address: str) -> list[tuple]:
    found = []
    for table, asset, position, key in (("txs", "'coin'", "transaction_index", "hash"), ("token_transfers", "lower(token_address)", "log_index", "transaction_hash")):
        found += duck(folder).execute(
            f"SELECT DISTINCT {asset}, block_number, {position}, lower({key}), lower(from_address), lower(to_address), value FROM {table} "
            f"WHERE (lower(from_address) = '{address}' OR lower(to_address) = '{address}') AND regexp_full_match(value, '[0-9]+')"
        ).fetchall()
    balances, rows = defaultdict(int), []
    for asset, block, position, key, sender, recipient, value in sorted(found, key=lambda row: row[:4]):
        amount = 0 if sender == recipient else int(value) * (1 if recipient == address else -1)
        balances[asset] += amount
        rows.append((asset, block, position, key, recipient if sender == address else sender, str(amount), str(balances[asset])))
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_statement_equals_a_sum_in_order(spark, folder):
    path = data_dir(folder)
    address = statements.busiest_sender(read_table(spark, path, "txs"))
    top = duck(folder).execute("SELECT lower(from_address) a, count(DISTINCT lower(hash)) n FROM txs GROUP BY 1 ORDER BY n DESC, a LIMIT 1").fetchone()
    assert address == top[0]
    result = sorted(map(tuple, catalog.address_statement(spark, path, address.upper().replace("0X", "0x")).collect()))
    assert result == sorted(_expected(folder, address))
    assert catalog.address_statement(spark, path, "0x00").count() == 0


def test_lookups_read_a_small_share_of_the_files(spark, tmp_path):
    path = data_dir("sf0.01")
    rows = statements.movements(read_table(spark, path, "txs"), read_table(spark, path, "token_transfers"))
    out = str(tmp_path / "movements")
    statements.store_movements(rows, out, files=64)
    files = spark.read.parquet(f"{out}/files").count()
    assert files > 40
    addresses = [row["address"] for row in rows.groupBy("address").count().orderBy("count", "address").limit(20).collect()]
    shares = [len(statements.matching_files(spark, out, address)) / files for address in addresses]
    assert sum(shares) / len(shares) < 0.3
    low, high = rows.agg(F.min("block_number"), F.max("block_number")).first()
    blocks = (low, low + (high - low) // 50)
    assert len(statements.matching_files(spark, out, blocks=blocks)) / files < 0.4
    found = statements.find_movements(spark, out, blocks=blocks)
    assert found.count() == rows.where(F.col("block_number").between(*blocks)).count() > 0
    assert statements.find_movements(spark, out, addresses[0], blocks).count() <= statements.find_movements(spark, out, addresses[0]).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_missing_blocks_are_found_and_added_once(spark, folder, tmp_path):
    path = data_dir(folder)
    tables = [read_table(spark, path, name) for name in ("blocks", "txs", "topic_messages")]
    found = recovery.recover_missing_blocks(*tables)
    assert_same_rows(rows_of_spark(found), duck(folder).execute(recovery.MISSING_BLOCKS_SQL).fetchall())
    tables[0].write.parquet(str(tmp_path / "blocks"))
    assert recovery.add_recovered(spark, str(tmp_path / "blocks"), found) == found.count() > 0
    assert recovery.add_recovered(spark, str(tmp_path / "blocks"), found) == 0
    complete = spark.read.option("mergeSchema", True).parquet(str(tmp_path / "blocks"))
    assert complete.count() == tables[0].count() + found.count()
    assert recovery.recover_missing_blocks(complete, *tables[1:]).count() == 0
