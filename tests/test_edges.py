"""Edge cases of amounts, hex words, CSV reading and ingest validation, plus brute-force
checks of the bucketed and salted operators on rows built here."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.amounts import fits_decimal38, negate, to_decimal38
from ledgerflow.functions.hexwords import hex_word_to_decimal38
from ledgerflow.functions.timefmt import utc_hour_label, utc_hour_label_12h
from ledgerflow.operators.components import connected_components
from ledgerflow.operators.ranking import top_n_per_group
from ledgerflow.operators.running import bucketed_running_sum
from ledgerflow.operators.windows import next_number
from ledgerflow.plans.ingest import rejected_rows, stored_rows
from ledgerflow.schemas import RAW_TOKEN_TRANSFERS, stored_schema
from ledgerflow.sources.csv import read_csv


def _word(n: int) -> str:
    return "0x" + format(n, "064x")


def test_hex_words(spark):
    words = [_word(2**64), _word(10**38 - 1), _word(10**38), _word(2**256 - 1), _word(0)]
    got = [r[0] for r in spark.createDataFrame([(w,) for w in words], "w string")
           .select(hex_word_to_decimal38(F.col("w"))).collect()]
    assert got == [Decimal(18446744073709551616), Decimal(10**38 - 1), None, None, Decimal(0)]


def test_amount_limits(spark):
    texts = ["99999999999999999999999999999999999999", "100000000000000000000000000000000000000",
             "000000000000000000000000000000000000000012", "12a", None, "-5"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        fits_decimal38(F.col("t")), to_decimal38(F.col("t"))).collect()
    assert [tuple(r) for r in rows] == [
        (True, Decimal(10**38 - 1)), (False, None), (True, Decimal(12)), (False, None), (False, None), (False, None)]


def test_negation_is_exact(spark):
    v = Decimal("12345678901234567890123456789012345678")
    got = spark.createDataFrame([(v,)], "v decimal(38,0)").select(negate(F.col("v"))).first()[0]
    assert got == Decimal("-12345678901234567890123456789012345678")


def test_hour_labels_ignore_session_zone(spark):
    ts = dt.datetime(2024, 1, 1, 13, 30, tzinfo=dt.timezone.utc)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([(ts,)], "ts timestamp").select(utc_hour_label("ts"), utc_hour_label_12h("ts")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert tuple(row) == ("2024-01-01 13:00:00", "2024-01-01 01:00:00")


def _csv(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "export.csv"), "w") as fh:
        fh.write(text)
    return folder


def test_csv_binds_by_position_and_reads_both_time_forms(spark):
    schema = stored_schema("token_transfers")
    # Header names are deliberately wrong: columns bind by position.
    path = _csv("x,y,z,w,v,u,t\n"
                "0xAA,0xBB,,99999999999999999999999999999999999999,0x01,7,1704067200\n")
    row = read_csv(spark, path, schema).first()
    assert row.value == Decimal(10**38 - 1) and row.to_address is None and row.block_number == 1704067200

    times = _csv("h;t\n0x1;1704067200\n0x2;2024-01-01 00:00:00\n")
    schema = T.StructType([T.StructField("h", T.StringType()), T.StructField("t", T.TimestampType())])
    got = read_csv(spark, times, schema, delimiter=";").collect()
    assert got[0].t == got[1].t


def test_csv_fails_on_unparseable_field(spark):
    schema = stored_schema("token_transfers")
    path = _csv("a,b,c,d,e,f,g\n0xAA,0xBB,0xCC,5,0x01,not-a-number,1\n")
    with pytest.raises(Exception, match="log_index"):
        read_csv(spark, path, schema).collect()


def test_ingest_rejects_with_reasons(spark):
    good = "0x" + "ab" * 32
    # Made-up transfers: one valid row in two cases, an oversized amount, a short hash, no log index.
    rows = [
        ("0xTOKEN", "0xA", "0xB", "5", good.upper().replace("0X", "0x"), 1, 10),
        ("0xtoken", "0xa", "0xb", "5", good, 1, 10),  # same key, different case: one stored row
        ("0xtoken", "0xa", "0xb", str(2**256 - 1), good, 2, 10),
        ("0xtoken", "0xa", "0xb", "5", "0x12", 3, 10),
        ("0xtoken", "0xa", "0xb", "5", good, None, 10),
    ]
    raw = spark.createDataFrame(rows, RAW_TOKEN_TRANSFERS)
    stored = stored_rows(raw, "token_transfers").collect()
    assert len(stored) == 1 and stored[0].token_address == "0xtoken" and stored[0].value == Decimal(5)
    reasons = sorted(r.reason for r in rejected_rows(raw, "token_transfers").collect())
    assert len(reasons) == 3
    assert any("value" in r for r in reasons) and any("transaction_hash" in r for r in reasons)
    assert any("log_index" in r for r in reasons)


def test_components_match_union_find(spark):
    random.seed(7)
    edges = [(f"v{random.randint(0, 60):03d}", f"v{random.randint(0, 60):03d}") for _ in range(70)]
    edges += [("v100", "v101"), ("v101", "v102"), ("v102", "v103"), ("v103", "v104"), (None, "v105")]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None or a == b:
            continue
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    linked = {v for a, b in edges if a is not None and b is not None and a != b for v in (a, b)}
    expected = {v: find(v) for v in linked}
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    assert got == expected


def test_salted_top_n_equals_plain_ranking(spark):
    random.seed(3)
    rows = [(f"t{random.randint(0, 3)}", f"h{i:04d}", random.randint(1, 50)) for i in range(600)]
    df = spark.createDataFrame(rows, "token string, holder string, balance long")
    order = [F.desc("balance"), F.asc("holder")]
    salted = top_n_per_group(df, ["token"], order, 10, salt_col="holder", salt_buckets=8)
    plain = df.withColumn("rank", F.row_number().over(Window.partitionBy("token").orderBy(*order))).where("rank <= 10")
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))


def test_bucketed_running_sum_equals_plain_window(spark):
    random.seed(5)
    rows = {(f"k{random.randint(0, 2)}", random.randint(0, 400)) for _ in range(300)}
    data = [(k, t, random.randint(-5, 5)) for k, t in sorted(rows)] + [("k0", None, 4)]
    df = spark.createDataFrame(data, "key string, t long, x long")
    got = bucketed_running_sum(df, ["key"], "t", F.floor(F.col("t") / 37), ["x"])
    w = Window.partitionBy("key").orderBy(F.col("t").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    plain = df.withColumn("x_running", F.sum("x").over(w))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_next_number_across_buckets(spark):
    numbers = [1, 2, 3, 9, 10, 31, 32, 70]
    df = spark.createDataFrame([(n,) for n in numbers], "number long")
    got = {r.number: r.next_number for r in next_number(df, "number", bucket_size=8).collect()}
    assert got == {1: 2, 2: 3, 3: 9, 9: 10, 10: 31, 31: 32, 32: 70, 70: None}


def test_partitioned_upsert_rewrites_touched_ranges_only(spark):
    from ledgerflow.operators.merge import PARTITION_COLUMN, block_range, create_table, upsert_table

    root = tempfile.mkdtemp(prefix="upsert-")
    path = os.path.join(root, "t")
    part = block_range(F.col("block_number"), 10)
    stored = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("b", 25, "y"), ("c", 37, "z")],
                                   "k string, block_number long, v string")
    create_table(stored, path, ["k"], part)
    untouched = os.path.join(path, f"{PARTITION_COLUMN}=3")
    before = sorted(os.listdir(untouched))
    batch = spark.createDataFrame([("b", 25, "y2"), ("d", 5, "w"), ("d", 5, "w")], "k string, block_number long, v string")
    got = sorted(map(tuple, upsert_table(spark, path, batch, ["k"], part).collect()))
    assert got == [("a", 1, "x"), ("b", 25, "y2"), ("c", 37, "z"), ("d", 5, "w")]
    assert sorted(os.listdir(untouched)) == before
    again = sorted(map(tuple, upsert_table(spark, path, batch, ["k"], part).collect()))
    assert again == got
    moved = spark.createDataFrame([("c", 12, "z2")], "k string, block_number long, v string")
    got = sorted(map(tuple, upsert_table(spark, path, moved, ["k"], part).collect()))
    assert got == [("a", 1, "x"), ("b", 25, "y2"), ("c", 12, "z2"), ("d", 5, "w")]
    # "c" was alone in its old range, which is now empty; the range of "b" was not involved.
    assert spark.read.parquet(path).where(F.col(PARTITION_COLUMN) == 3).isEmpty()


def test_hex_words_of_any_size_as_text(spark):
    from ledgerflow.functions.hexwords import hex_word_to_text

    numbers = [0, 1, 10**26 - 1, 10**26, 10**38, 10**52 + 7, 2**255 + 12345, 2**256 - 1]
    df = spark.createDataFrame([("0x" + format(n, "064x"),) for n in numbers] + [(None,)], "word string")
    got = [r[0] for r in df.select(hex_word_to_text(F.col("word"))).collect()]
    assert got == [str(n) for n in numbers] + [None]


def test_csv_load_sets_damaged_lines_aside(spark):
    from ledgerflow.plans.ingest import LEDGER_TABLES, ingest_csv_exports
    from ledgerflow.sources.messages import Topics

    root, h = tempfile.mkdtemp(prefix="csv-load-"), "0x" + "ab" * 32
    # Made-up transfer lines: sound, repeated, a damaged integer, too few fields, an oversized amount.
    transfers = (f"0xT,0xa,0xb,5,{h},1,7\n0xT,0xa,0xb,5,{h},1,7\n0xT,0xa,0xb,5,{h},n/a,7\n0xT,0xa\n"
                 f"0xT,0xa,0xb,{'9' * 39},{h},4,7\n")
    paths = {t: _csv("header\n" + (transfers if t == "token_transfers" else "")) for t in LEDGER_TABLES}
    topics = Topics(folder=f"{root}/topics")
    report = {r[0]: tuple(r)[1:] for r in ingest_csv_exports(spark, paths, root, topics).collect()}
    assert report == {"token_transfers": (5, 3, 1, 1)} | {t: (0, 0, 0, 0) for t in LEDGER_TABLES[:3]}
    rejects = {r.log_index: r for r in spark.read.parquet(f"{root}/rejects/token_transfers").collect()}
    assert set(rejects) == {"n/a", None, "4"}
    assert "cannot parse 'n/a' as bigint" in rejects["n/a"].reason
    assert "wrong number of fields" in rejects[None].reason and rejects[None].line == "0xT,0xa"
    assert [r.key for r in topics.read(spark, ["ledger.token_transfers"]).collect()] == [f"{h}:1"]


def test_ingest_reads_clean_input_once_and_counts_without_reading_tables(spark, tmp_path):
    from ledgerflow.plans.ingest import ingest_table
    from ledgerflow.schemas import RAW_SCHEMAS

    h, seen = "0x" + "ab" * 32, spark.sparkContext.accumulator(0)

    def passes(rows):
        for row in rows:
            seen.add(1)
            yield row

    def load(values: list[str | None], name: str) -> tuple[int, int, int, int]:
        # Made-up transfers; the last one comes twice, the first has no block number.
        rows = [("0xT", None, "0xb", v, h, i, i or None) for i, v in enumerate(values)]
        lines = spark.sparkContext.parallelize(rows + rows[-1:], 2).mapPartitions(passes)
        before = seen.value
        r = ingest_table(spark, spark.createDataFrame(lines, RAW_SCHEMAS["token_transfers"]), "token_transfers", str(tmp_path / name))
        scans = (seen.value - before) // (len(rows) + 1)
        assert spark.read.parquet(r.stored_path).count() == r.rows_stored
        rejects = spark.read.parquet(r.rejects_path)
        assert rejects.count() == r.rows_rejected and "reason" in rejects.columns
        return r.rows_read, r.rows_stored, r.rows_rejected, scans

    assert load(["1", "2", "3"], "clean") == (4, 3, 0, 1)
    assert load(["1", None, "x"], "damaged") == (4, 1, 3, 2)


def test_sized_conf_scales_with_input():
    from ledgerflow.session import sized_conf

    small = sized_conf(1 << 30, 8)
    huge = sized_conf(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert int(huge["spark.sql.shuffle.partitions"]) == 409600
    assert huge["spark.sql.files.maxPartitionBytes"] == str(256 << 20)


def test_csv_logs_without_header_with_quoted_topics(spark):
    from ledgerflow.schemas import RAW_LOGS

    h = "0x" + "Ab" * 32
    # Made-up log lines: no header, topics quoted because they hold commas, mixed-case hex.
    path = _csv(f'5,{h},0,0xB,10,0xTOKEN,0x01,"0xDDF2,0xAA,0xBB"\n'
                f'6,{h},0,0xb,10,0xtoken,0x,\n')
    raw = read_csv(spark, path, RAW_LOGS, header=False)
    stored = sorted(stored_rows(raw, "logs").collect(), key=lambda r: r.log_index)
    assert [r.log_index for r in stored] == [5, 6]
    assert stored[0].transaction_hash == h.lower() and stored[0].address == "0xtoken"
    assert stored[0].topics == "0xddf2,0xaa,0xbb" and stored[1].topics is None


def test_expand_counts_in_chunks(spark):
    from ledgerflow.operators.running import expand_counts

    df = spark.createDataFrame([("a", 1), ("b", 10), ("c", 3)], "k string, n long")
    got = sorted(r.k for r in expand_counts(df, "n", chunk=4).collect())
    assert got == ["a"] + ["b"] * 10 + ["c"] * 3


def test_a_repeated_merge_leaves_the_stored_files_alone(spark, tmp_path):
    from ledgerflow.operators.merge import block_range, create_table, upsert_table

    path, part = str(tmp_path / "t"), block_range(F.col("n"), 10)
    create_table(spark.createDataFrame([("a", 1, None), ("b", 11, "x"), ("c", 21, "y")], "k string, n long, v string"), path, ["k"], part)
    files = lambda: {(str(f), f.stat().st_mtime_ns) for f in tmp_path.rglob("*.parquet") if f.is_file()}
    batch = spark.createDataFrame([("a", 1, "new"), ("b", 11, "x"), ("d", 1, None)], "k string, n long, v string")
    untouched = {f for f in files() if "_part=0" not in f[0]}
    wanted = [("a", 1, "new"), ("b", 11, "x"), ("c", 21, "y"), ("d", 1, None)]
    assert sorted(map(tuple, upsert_table(spark, path, batch, ["k"], part).collect())) == wanted
    after = files()
    assert untouched <= after
    assert sorted(map(tuple, upsert_table(spark, path, batch, ["k"], part).collect())) == wanted
    assert files() == after


def test_a_merge_writes_its_rows_once_and_finds_all_copies_of_a_key(spark, tmp_path, monkeypatch):
    from ledgerflow.operators import merge

    path, part, schema = str(tmp_path / "t"), merge.block_range(F.col("n"), 10), "k string, n long, v string"
    rows = [("a", 1, "old"), ("a", 11, "old"), ("a", 21, "old"), ("b", 21, "x"), ("c", None, "x"), ("d", None, "x"), (None, 31, "x")]
    # A table that something else wrote, with copies of a key in three partitions.
    spark.createDataFrame(rows, schema).withColumn(merge.PARTITION_COLUMN, part).write.partitionBy(merge.PARTITION_COLUMN).parquet(path)
    monkeypatch.setattr(merge, "work_dir", lambda spark, name: str(tmp_path / "work"))
    batch = spark.createDataFrame([("a", 41, "new"), ("c", 1, "new")], schema)
    got = {tuple(r) for r in merge.upsert_table(spark, path, batch, ["k"], part).collect()}
    assert got == {("a", 41, "new"), ("b", 21, "x"), ("c", 1, "new"), ("d", None, "x"), (None, 31, "x")}
    assert [f.name for f in (tmp_path / "work").iterdir()] == ["changes"]
