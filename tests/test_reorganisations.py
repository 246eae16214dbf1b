"""Live results on a chain that forks, against a direct computation on the blocks that stay.

Blocks and transactions are made up for the test. They arrive in random order over several
micro-batches, some twice, and the streams stop half way and resume.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerflow.operators.fork_choice import choose_forks
from ledgerflow.sources.messages import Topics, TopicStream
from ledgerflow.streaming import reorganisations
from ledgerflow.streaming.batches import BatchTable
from ledgerflow.streaming.queries import StreamSettings

START = dt.datetime(2024, 3, 1, 10)


def _hash(n: int) -> str:
    return f"0x{n:064x}"


def _forked_chain(draw: random.Random, count: int) -> dict[str, tuple[str, int]]:
    """Parent and number by hash; new blocks mostly extend recent ones, some have a parent nobody sent."""
    blocks: dict[str, tuple[str, int]] = {}
    for i in range(count):
        name = _hash(draw.getrandbits(60) + i)
        if not blocks or draw.random() < 0.03:
            blocks[name] = (_hash(9_000_000 + i), 100 + 1000 * len(blocks))
        else:
            parent = draw.choice(list(blocks)[-4:])
            blocks[name] = (parent, blocks[parent][1] + 1)
    return blocks


def _staying(blocks: dict[str, tuple[str, int]]) -> set[str]:
    children = defaultdict(list)
    for name, (parent, _) in blocks.items():
        children[parent].append(name)
    reach = lambda name: max([blocks[name][1], *map(reach, children.get(name, []))])
    winner = {parent: min(found, key=lambda name: (-reach(name), name)) for parent, found in children.items()}

    def stays(name: str) -> bool:
        parent = blocks[name][0]
        return winner[parent] == name and (parent not in blocks or stays(parent))

    return {name for name in blocks if stays(name)}


@pytest.mark.parametrize("seed", [1, 2])
def test_fork_choice_equals_a_walk_of_the_tree(spark, seed):
    blocks = _forked_chain(random.Random(seed), 120)
    rows = spark.createDataFrame([(h, p, n) for h, (p, n) in blocks.items()], "hash string, parent_hash string, number long")
    chosen = choose_forks(rows).collect()
    assert {row["hash"] for row in chosen if row["replaced_from"] is None} == _staying(blocks)
    first_replaced = {row["hash"]: row["replaced_from"] for row in chosen}
    for name, begin in first_replaced.items():
        if begin is not None:
            above = first_replaced.get(blocks[name][0])
            assert begin == (blocks[name][1] if above is None else above)
    assert choose_forks(rows.limit(0)).count() == 0


def _messages(draw: random.Random, blocks: dict[str, tuple[str, int]]) -> tuple[list[tuple], list[dict]]:
    txs, sent = [], []
    for name, (parent, number) in blocks.items():
        time = (START + dt.timedelta(minutes=7 * (number % 1000))).isoformat() + "Z"
        own = draw.randint(0, 3)
        sent.append(("ledger.blocks", {"hash": name, "parent_hash": parent, "number": number, "timestamp": time, "transaction_count": own}))
        for _ in range(own):
            people = [f"0x{draw.randint(1, 6):040x}" for _ in range(2)]
            txs.append({"hash": _hash(draw.getrandbits(80)), "block_hash": name, "block_number": number, "block_timestamp": time,
                        "gas": draw.randint(1, 1000), "from_address": people[0], "to_address": people[1]})
    sent += [("ledger.txs", tx) for tx in txs]
    sent += draw.sample(sent, len(sent) // 5)
    draw.shuffle(sent)
    return sent, txs


def _land(folder: str, sent: list[tuple], at: int) -> None:
    columns = zip(*[(topic, 0, 1000 * at + i, row["hash"], json.dumps(row), START) for i, (topic, row) in enumerate(sent)])
    kinds = [pa.string(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.timestamp("us", tz="UTC")]
    names = ["topic", "partition", "offset", "key", "value", "publish_time"]
    path = os.path.join(folder, f"part-{at}.parquet")
    pq.write_table(pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=names), path)
    os.utime(path, (1_700_000_000 + at, 1_700_000_000 + at))


def test_all_results_follow_the_winning_chain(spark, tmp_path):
    draw = random.Random(7)
    blocks = _forked_chain(draw, 45)
    sent, txs = _messages(draw, blocks)
    landing = tmp_path / "landing"
    landing.mkdir()
    source, out = TopicStream(path=str(landing), max_files_per_trigger=1), str(tmp_path / "out")
    settings, topics = StreamSettings(str(tmp_path / "checkpoints"), {"availableNow": True}), Topics(folder=str(tmp_path / "topics"))

    def run():
        reorganisations.start_chain(spark, source, out, settings, topics).awaitTermination()
        reorganisations.start_chain_gas(spark, out, settings, topics).awaitTermination()
        reorganisations.start_chain_addresses(spark, out, settings).awaitTermination()

    for at in range(3):
        _land(str(landing), sent[at::5], at)
    run()
    for at in range(3, 5):
        _land(str(landing), sent[at::5], at)
    run()

    stay = _staying(blocks)
    chain = {(row["block_number"], row["block_hash"]): row["moving_avg"] for row in reorganisations.read_chain(spark, out).collect()}
    assert set(chain) == {(blocks[name][1], name) for name in stay}
    counts = {row["hash"]: row["transaction_count"] for topic, row in sent if topic == "ledger.blocks"}
    for (number, _), mean in chain.items():
        near = [counts[name] for name in stay if number - 5 <= blocks[name][1] <= number]
        assert mean == (200 * sum(near) + len(near)) // (2 * len(near)) / 100
    counted = [tx for tx in txs if tx["block_hash"] in stay]
    gas, sums = Counter(), defaultdict(lambda: [0, 0])
    for tx in counted:
        gas[f"{tx['block_timestamp'][:10]} {tx['block_timestamp'][11:13]}:00:00"] += tx["gas"]
        sums[tx["from_address"]][0] += 1
        sums[tx["to_address"]][1] += 1
    assert dict(map(tuple, reorganisations.read_chain_gas(spark, out).collect())) == gas
    totals = {row[0]: [row[1], row[2]] for row in reorganisations.read_chain_totals(spark, out).collect()}
    assert totals == sums
    running = reorganisations.read_chain_running_counts(spark, out).collect()
    assert len(running) == sum(2 - (tx["from_address"] == tx["to_address"]) for tx in counted)
    for row in running:
        upto = [tx for tx in counted if tx["block_timestamp"] <= row["block_timestamp"].isoformat() + "Z"]
        assert row["sent_count"] == sum(tx["from_address"] == row["address"] for tx in upto)
        assert row["received_count"] == sum(tx["to_address"] == row["address"] for tx in upto)
    # The topic's latest message of each number is the block that stays there, if any.
    latest = {}
    for message in topics.read(spark, ["rta_moving_average"]).orderBy("offset").collect():
        latest[message["key"]] = message["value"]
    published = {json.loads(value)["block_hash"] for value in latest.values() if value}
    assert published == {name for name in stay}


def test_stored_batches_are_written_once_and_merged(spark, tmp_path):
    table = BatchTable(str(tmp_path / "rows"), "x long", merged=3)
    for batch in range(8):
        table.write(spark.createDataFrame([(batch,)], "x long"), batch)
        table.write(spark.createDataFrame([(-1,)], "x long"), batch)  # a repetition
    assert "merged=1" in os.listdir(tmp_path / "rows")
    assert sorted(map(tuple, table.read(spark).collect())) == [(i, i) for i in range(8)]
    assert sorted(row["x"] for row in table.read(spark, before=5).collect()) == [0, 1, 2, 3, 4]
