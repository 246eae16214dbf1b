"""The bucketed moving average against a direct computation, on random block sets with
gaps, NULL counts and bucket sizes from 1 to larger than the range."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerflow.plans.blocks import block_moving_average
from ledgerflow.schemas import RAW_BLOCKS


def _expected(blocks: dict[int, int | None]) -> dict[int, float | None]:
    out = {}
    for n in blocks:
        frame = [blocks[m] for m in range(n - 5, n + 1) if m in blocks and blocks[m] is not None]
        out[n] = (200 * sum(frame) + len(frame)) // (2 * len(frame)) / 100 if frame else None
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    blocks=st.dictionaries(st.integers(0, 80), st.one_of(st.none(), st.integers(0, 9)), min_size=1, max_size=40),
    bucket=st.sampled_from([1, 2, 3, 7, 64, 4096]),
    copies=st.integers(1, 2),
)
def test_matches_direct_computation(spark, blocks, bucket, copies):
    base = dt.datetime(2024, 1, 1)
    rows = []
    for n, count in blocks.items():
        values = {"number": n, "hash": f"0x{n:064x}", "timestamp": base + dt.timedelta(seconds=12 * n),
                  "transaction_count": count}
        rows += [tuple(values.get(f.name) for f in RAW_BLOCKS.fields)] * copies
    df = spark.createDataFrame(rows, RAW_BLOCKS)
    got = {r.block_number: r.moving_avg for r in block_moving_average(df, bucket_size=bucket).collect()}
    assert got == _expected(blocks)
