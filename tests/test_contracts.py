"""Contract-code enrichment with a resolver made up for the test (no chain node is reached)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans.contracts import resolve_contract_code
from ledgerflow.session import work_dir


class RecordingResolver:
    """Made-up resolver: even last hex digit means code, odd means none."""

    def __call__(self, addresses):
        return {a: ("0x6080" if int(a[-1], 16) % 2 == 0 else "0x") for a in addresses}


class FailingResolver:
    def __call__(self, addresses):
        raise RuntimeError("node unavailable")


def _inputs(spark):
    transfers = spark.createDataFrame(
        [("0xAA00000000000000000000000000000000000002", "a"), ("0xaa00000000000000000000000000000000000002", "b"),
         ("0xbb00000000000000000000000000000000000003", "c"), ("0xcc00000000000000000000000000000000000004", "d")],
        "token_address string, transaction_hash string",
    )
    contracts = spark.createDataFrame([("0xCC00000000000000000000000000000000000004", "0x60")],
                                      "address string, bytecode string")
    return transfers, contracts


def test_only_new_distinct_addresses_are_resolved(spark):
    transfers, contracts = _inputs(spark)
    out = resolve_contract_code(transfers, contracts, RecordingResolver(), f"{work_dir(spark, 'contracts')}/c")
    got = {r.address: r.bytecode for r in out.collect()}
    assert got == {
        "0xaa00000000000000000000000000000000000002": "0x6080",
        "0xbb00000000000000000000000000000000000003": "0x",
        "0xcc00000000000000000000000000000000000004": "0x60",
    }
    assert out.where(F.col("address").startswith("0xcc")).count() == 1


def test_resolver_failure_raises(spark):
    transfers, contracts = _inputs(spark)
    with pytest.raises(Exception, match="node unavailable"):
        resolve_contract_code(transfers, contracts, FailingResolver(), f"{work_dir(spark, 'contracts')}/c")


def test_stored_answers_complete_only_pending_tokens(spark):
    from ledgerflow.plans.contracts import merge_code_answers

    # Made-up addresses and code.
    transfers = spark.createDataFrame([("0xA",), ("0xb",), ("0xc",), (None,)], "token_address string")
    known = spark.createDataFrame([("0xa", "0x01")], "address string, bytecode string")
    answers = spark.createDataFrame([("0xA", "0x99"), ("0xB", "0x02"), ("0xd", "0x")], "address string, bytecode string")
    got = {(r.address, r.bytecode) for r in merge_code_answers(transfers, known, answers).collect()}
    assert got == {("0xa", "0x01"), ("0xb", "0x02")}
