"""Amounts of any size, lots first in first out, and balances looked up at a block.

Transfers are made up for the test: one holder takes part in most of them.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict, deque

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow.functions import bigints
from ledgerflow.operators.scan import in_ranges, running
from ledgerflow.plans import lots, supply, tokens

ZERO = tokens.ZERO_ADDRESS
TRANSFERS = "token_address string, from_address string, to_address string, value string, transaction_hash string, log_index long, block_number long"


def _address(n: int) -> str:
    return f"0x{n:040x}"


def _transfers(seed: int, count: int, largest: int) -> list[tuple]:
    draw, found = random.Random(seed), []
    person = lambda: _address(7) if draw.random() < 0.7 else draw.choice([ZERO, *map(_address, range(1, 12))])
    for i in range(count):
        value = draw.choice([0, 1, 5, 5, draw.randint(0, 100), draw.randint(0, largest)])
        found.append((_address(100 + draw.randint(0, 1)), person(), person(), f"{value:0{draw.choice([1, 40])}d}", f"0x{draw.getrandbits(200):064x}", draw.randint(0, 3), i // 4))
    return found + found[:10]


def _contracts(spark):
    return spark.createDataFrame([(_address(100), "0x60"), (_address(101), "0x61")], "address string, bytecode string")


def test_sums_of_integers_of_any_size(spark):
    draw = random.Random(1)
    rows = [(i % 6, str(draw.choice([0, 1, 10 ** draw.randint(0, 90) - 1, draw.getrandbits(300)])), draw.choice([1, -1])) for i in range(80)]
    rows += [(9, "00012", 1), (9, "0", -1), (10, "5", -1), (11, str(10**18), -1)]
    table = spark.createDataFrame(rows, "k int, text string, sign int")
    count = bigints.parts_needed(table, "text")
    sums = table.groupBy("k").agg(*[F.sum(p * F.col("sign")).alias(f"p{i}") for i, p in enumerate(bigints.parts(F.col("text"), count))])
    numbers = sums.select("k", bigints.carried([F.col(f"p{i}") for i in range(count)]).alias("number"))
    expected = Counter()
    for k, text, sign in rows:
        expected[k] += sign * int(text)
    found = numbers.select("k", bigints.integer_text(F.col("number"), count).alias("text")).collect()
    assert {row["k"]: row["text"] for row in found} == {k: str(v) for k, v in expected.items()}
    assert [row["k"] for row in numbers.orderBy("number").collect()] == sorted(expected, key=expected.get)


def test_running_values_do_not_depend_on_where_ranges_end(spark):
    draw = random.Random(3)
    rows = [("busy" if draw.random() < 0.8 else f"k{i % 5}", i, draw.choice([None, draw.randint(-9, 9)])) for i in range(400)]
    table = in_ranges(spark.createDataFrame(rows, "k string, at int, x int").repartition(7), ["k"], ["at"])
    # Fifty places to a range, to have many borders within a key.
    split = table.withColumn("range_number", F.dense_rank().over(Window.orderBy("k", F.floor(F.col("at") / 50))))
    for inclusive in (True, False):
        result = running(split, ["k"], ["at"], {"s": ("sum", "x"), "m": ("max", "x"), "l": ("last", "x")}, inclusive).collect()
        assert len(result) == 400
        for row in result:
            upto = [x for k, at, x in rows if k == row["k"] and x is not None and (at < row["at"] or inclusive and at == row["at"])]
            assert (row["s"], row["m"], row["l"]) == ((sum(upto), max(upto), upto[-1]) if upto else (None, None, None))


@pytest.mark.parametrize("seed, largest", [(1, 200), (2, 10**38 - 1)])
def test_lots_equal_a_queue_for_each_holder(spark, seed, largest):
    rows = _transfers(seed, 600, largest)
    queues, expected = defaultdict(deque), Counter()
    for token, sender, recipient, value, tx, log, _ in sorted(set(rows), key=lambda r: (r[6], r[5], r[4])):
        if sender == recipient or not int(value):
            continue
        left, queue = int(value), queues[token, sender]
        while sender != ZERO and left and queue:
            taken = min(left, queue[0][2])
            expected[token, sender, tx, log, queue[0][0], queue[0][1], taken] += 1
            left, queue[0][2] = left - taken, queue[0][2] - taken
            if not queue[0][2]:
                queue.popleft()
        if sender != ZERO and left:
            expected[token, sender, tx, log, None, None, left] += 1
        if recipient != ZERO:
            queues[token, recipient].append([tx, log, int(value)])
    result = lots.match_token_lots(spark.createDataFrame(rows, TRANSFERS).repartition(5), _contracts(spark)).collect()
    assert Counter((*row[:6], int(row[6])) for row in result) == expected


def test_supply_is_exact_beyond_38_digits(spark):
    rows = _transfers(5, 300, 2**256 - 1) + [(_address(200), ZERO, ZERO, "9" * 120, "0x1", 0, 1), (_address(201), _address(1), ZERO, "3", "0x2", 0, 1)]
    minted, burned, balances = Counter(), Counter(), defaultdict(Counter)
    for token, sender, recipient, value, *_ in set(rows):
        minted[token] += int(value) * (sender == ZERO)
        burned[token] += int(value) * (recipient == ZERO)
        balances[token][sender] -= int(value)
        balances[token][recipient] += int(value)
    for row in supply.token_supply(spark.createDataFrame(rows, TRANSFERS)).collect():
        token = row["token_address"]
        holders = [(-balance, address) for address, balance in balances.pop(token).items() if address != ZERO]
        owed, holder = min(holders, default=(None, None))
        total = minted[token] - burned[token]
        assert tuple(row)[1:] == (str(minted[token]), str(burned[token]), str(total), holder, None if owed is None else str(-owed))
        assert -sum(balance for balance, _ in holders) == total
    assert not balances


def test_balance_history_needs_only_the_balances_to_fit(spark):
    big = str(9 * 10**37)
    rows = [(_address(100), _address(1), _address(2), big, "0x1", 0, 1)]
    rows += [(_address(100), _address(3 + i), _address(1), big, f"0x{2 + i}", 0, 2 + i // 2) for i in range(2)]
    transfers = spark.createDataFrame(rows, TRANSFERS)
    history = tokens.token_balance_history(transfers, _contracts(spark)).where(F.col("holder_address") == _address(1))
    assert [(row["block_number"], int(row["balance"])) for row in history.orderBy("block_number").collect()] == [(1, -int(big)), (2, int(big))]
    more = transfers.union(spark.createDataFrame([(_address(100), _address(9), _address(1), big, "0x9", 0, 3)], TRANSFERS))
    with pytest.raises(PySparkException, match="exceeds 38 digits"):
        tokens.token_balance_history(more, _contracts(spark)).collect()


def test_lookup_takes_the_balance_before_the_block(spark):
    transfers = spark.createDataFrame([
        (_address(100), ZERO, _address(1), "10", "0x1", 0, 5), (_address(100), _address(1), _address(2), "4", "0x2", 0, 7),
    ], TRANSFERS)
    txs = spark.createDataFrame(
        [(f"0x{b}", _address(1).upper().replace("0X", "0x"), _address(100), b) for b in (4, 5, 6, 7, 8, 8)] + [("0xa", _address(1), _address(3), 9)],
        "hash string, from_address string, to_address string, block_number long",
    )
    rows = tokens.token_balance_lookup(transfers, _contracts(spark), txs).collect()
    assert {row["block_number"]: (int(row["balance"]), row["moved_block"]) for row in rows} == {4: (0, None), 5: (0, None), 6: (10, 5), 7: (10, 5), 8: (6, 7)}
    assert len(rows) == 5
