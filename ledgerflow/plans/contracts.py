"""Contract-code enrichment: fetch code for token addresses that ``contracts`` lacks.

Only addresses never looked up reach the resolver (distinct, then an anti-join against the
known addresses), they are spread over tasks and resolved in batches with
``mapInPandas``, and the answers are merged into a new version of ``contracts``. A failed
lookup raises: an address is never stored as "no code" because the node did not answer.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.plans.tokens import pending_contract_lookups

Resolver = Callable[[list[str]], dict[str, str]]


class JsonRpcResolver:
    """``eth_getCode`` at the latest block through a JSON-RPC endpoint, one batch request per call."""

    def __init__(self, url: str, timeout: float = 30.0):
        self.url = url
        self.timeout = timeout

    def __call__(self, addresses: list[str]) -> dict[str, str]:
        calls = [
            {"jsonrpc": "2.0", "id": i, "method": "eth_getCode", "params": [a, "latest"]}
            for i, a in enumerate(addresses)
        ]
        request = urllib.request.Request(
            self.url, data=json.dumps(calls).encode(), headers={"Content-Type": "application/json"}
        )
        with urllib.request.urlopen(request, timeout=self.timeout) as reply:
            answers = json.loads(reply.read())
        codes = {}
        for answer in answers:
            if "error" in answer or "result" not in answer:
                raise RuntimeError(f"eth_getCode failed: {answer.get('error')}")
            codes[addresses[int(answer["id"])]] = str(answer["result"]).lower()
        return codes


def resolve_pending(pending: DataFrame, resolver: Resolver, batch_size: int = 100,
                    partitions: int | None = None) -> DataFrame:
    """``(address, bytecode)`` for each pending address, resolved on the executors."""

    def fetch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            addresses = frame["address"].tolist()
            for start in range(0, len(addresses), batch_size):
                chunk = addresses[start:start + batch_size]
                codes = resolver(chunk)
                missing = [a for a in chunk if a not in codes or codes[a] is None]
                if missing:
                    raise RuntimeError(f"no code returned for {len(missing)} addresses, e.g. {missing[0]}")
                yield pd.DataFrame({"address": chunk, "bytecode": [codes[a] for a in chunk]})

    spread = pending.repartition(partitions) if partitions else pending
    return spread.mapInPandas(fetch, "address string, bytecode string")


def resolve_contract_code(
    transfers: DataFrame, contracts: DataFrame, resolver: Resolver, out_path: str, batch_size: int = 100
) -> DataFrame:
    """Write ``contracts`` plus the newly resolved addresses to ``out_path`` and return it."""
    pending = pending_contract_lookups(transfers, contracts)
    fetched = resolve_pending(pending, resolver, batch_size)
    known = contracts.select(F.lower("address").alias("address"), "bytecode")
    known.unionByName(fetched).dropDuplicates(["address"]).write.mode("overwrite").parquet(out_path)
    return contracts.sparkSession.read.parquet(out_path)


def merge_code_answers(transfers: DataFrame, contracts: DataFrame, answers: DataFrame) -> DataFrame:
    """``contracts`` plus the pending token addresses that a node's stored ``answers`` cover.

    Known addresses keep their code whatever the answers say, addresses that nothing asked
    for are left out, and those without an answer stay pending. Addresses are lower-case.
    """
    lowered = lambda table: table.select(F.lower("address").alias("address"), "bytecode").where(
        F.col("address").isNotNull() & F.col("bytecode").isNotNull()
    )
    fetched = lowered(answers).join(pending_contract_lookups(transfers, contracts), "address", "left_semi")
    return lowered(contracts).unionByName(fetched).dropDuplicates(["address"])
