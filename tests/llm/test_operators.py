"""Every corpus operator against a direct computation over small made-up documents.

The documents include NULL, empty and blank texts, ties, repeated rows, a NULL id, a long
text, and columns named like those that operators add.
"""

from __future__ import annotations

import base64
import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerflow.llm import (
    byte_pairs, common_lines, exact_copies, fingerprints, near_copies, packing, quality, queries, repeated_passages,
    sharding, toxicity,
)

SCHEMA = "doc_id long, text string, lang string, n_lines string, score string, owner string"
NOTICE = "All rights are reserved by the makers of this example."


def _words(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 9))) for _ in range(count))


def _texts() -> list[str | None]:
    passage = ", ".join(_words(900 + i, 8) for i in range(8)) + "."
    base = _words(1, 300)
    return [
        None, "", " \t\n ", "Short.", "SHORT.", "short.", "É short", "é short", base, base.replace(base[:5], "other", 1),
        *(f"{_words(i, 30)}.\n  {NOTICE.upper() if i % 2 else NOTICE}\t\nEnd {i}." for i in range(20, 27)),
        *(f"{_words(i, 40)}. {passage} {_words(i + 50, 40)}." for i in range(30, 33)),
        "漢字かな  don't 12½\r\n\n x", "x" * 5000, _words(3, 20_000),
    ]


@pytest.fixture(scope="module")
def rows():
    found = [(i, text) for i, text in enumerate(_texts())]
    return [*found, found[3], found[12], (None, "a text without an id"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "a", "b", "c") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def _sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def _largest(ids):
    return max((i for i in ids if i is not None), default=None)


def test_token_ids_equal_a_library_and_decode_to_the_text(docs, rows, none):
    tiktoken = pytest.importorskip("tiktoken")
    path = queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = Counter()
    for i, text in rows:
        ids = np.array(library.encode_ordinary(text or ""), "<u4")
        expected[i, len(ids), _sha(ids.tobytes()), _sha(text or "")] += 1
    assert Counter(map(tuple, byte_pairs.token_digests(docs, path).collect())) == expected
    assert byte_pairs.encode_texts(docs, path).columns == [*docs.columns, "ids"]
    assert byte_pairs.token_digests(none, path).count() == 0


def test_exact_copies(docs, rows, none):
    groups = defaultdict(list)
    for i, text in rows:
        groups[_lower(text)].append(i)
    expected = Counter()
    for i, text in rows:
        own = groups[_lower(text)]
        expected[i, _largest(own), len(own), i == _largest(own), _sha(_lower(text))] += 1
    assert Counter(map(tuple, exact_copies.exact_copies(docs).collect())) == expected
    assert exact_copies.exact_copies(none).count() == 0


def test_common_lines_stay_in_one_document(docs, rows, none):
    key = lambda line: _lower(line.strip(" \t\n\v\f\r"))
    holders = defaultdict(list)
    for i, text in rows:
        for line in {key(x) for x in (text or "").split("\n")}:
            holders[line].append(i)
    expected = Counter()
    for i, text in rows:
        lines = (text or "").split("\n")
        common = lambda x: len(key(x)) >= 40 and len(holders[key(x)]) >= 5 and _largest(holders[key(x)]) != i
        kept = [x for x in lines if not common(x)]
        expected[i, len(lines), len(lines) - len(kept), _sha("\n".join(kept))] += 1
    assert sum(dropped * n for (_, _, dropped, _), n in expected.items()) == 7
    assert Counter(map(tuple, common_lines.line_report(docs).collect())) == expected
    assert common_lines.drop_common_lines(none).count() == 0
    assert common_lines.drop_common_lines(docs).where("doc_id = 0").first()["text"] is None


def test_near_copies_link_like_all_pairs(docs, rows, none):
    def sign(text):
        words = _lower(text).encode().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        bits = sum((np.array(list(f"{xxhash.xxh64_intdigest(s, 42):064b}"), int) for s in shingles), np.zeros(64, int))
        return int("".join("1" if 2 * b > len(shingles) else "0" for b in bits), 2)

    prints = [sign(text) for _, text in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group = [group[b] if g == group[a] else g for g in group]
    smallest = lambda a: min((rows[b][0] for b in range(len(rows)) if group[b] == group[a] and rows[b][0] is not None), default=None)
    expected = Counter((rows[a][0], f"{prints[a]:016x}", smallest(a)) for a in range(len(rows)))
    assert Counter(map(tuple, near_copies.near_copy_report(docs).collect())) == expected
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert near_copies.near_copies(none).count() == 0


@pytest.mark.parametrize("count", [1000, 10**7, 10**10])
def test_trie_join_finds_every_close_pair(count):
    draw = np.random.default_rng(1)
    values = draw.integers(0, 1 << 63, 100, dtype=np.uint64)
    for flips in range(7):
        moved = values[:100].copy()
        for _ in range(flips):
            moved ^= np.uint64(1) << draw.integers(0, 64, 100).astype(np.uint64)
        values = np.concatenate((values, moved))
    values = np.unique(values)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    found = set()
    for order, lead in near_copies.block_orders(count, 4):
        moved = near_copies.reorder(values, order)
        places = np.argsort(moved)
        for one, other in near_copies.trie_links(moved[places], lead, 4):
            found |= {tuple(sorted(pair)) for pair in zip(places[one].tolist(), places[other].tolist())}
    assert found == {(a, b) for a, b in zip(*map(np.ndarray.tolist, np.nonzero(near))) if a < b}


def test_repeated_passages_stay_once_with_their_offsets(docs, rows, none):
    texts = {i: text for i, text in rows}
    result = repeated_passages.drop_repeated_passages(docs).collect()
    cut = {row["doc_id"] for row in result if row["removed"]}
    carriers = [i for i, text in rows if text and _words(900, 8) in text]
    assert cut >= set(carriers[1:]) and carriers[0] not in cut
    for row in result:
        if row["doc_id"] is None:
            continue
        text, at, left = texts[row["doc_id"]], 0, ""
        for span in row["removed"]:
            left, at = left + text[at : span["start"]], span["end"]
        assert row["text"] == (None if text is None else left + text[at:])
    assert repeated_passages.drop_repeated_passages(none).count() == 0


@pytest.mark.parametrize("sign", [", ", "\n", "!! "])
def test_passages_of_one_word_pieces_are_found(spark, sign):
    # Made-up lists: the second document is a copy, the third has the list between other words.
    items = sign.join(_words(700, 25).split()) + sign
    own, ends = sign.join(_words(701, 25).split()) + sign, (_words(702, 12) + sign, _words(703, 12) + sign)
    texts = [items + ends[0] + ends[1], items, f"one{sign}two{sign}{items}three{sign}four{sign}", ends[0] + own + ends[1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {row["doc_id"]: row["text"] for row in repeated_passages.drop_repeated_passages(docs).collect()}
    # The last document's own list stays, though what stands around it occurred before.
    assert left == {0: texts[0], 1: "", 2: f"one{sign}two{sign}three{sign}four{sign}", 3: texts[3]}


def test_one_of_the_rows_without_an_id_keeps_a_passage(spark):
    passage, other = f"{_words(710, 30)}.", f"{_words(711, 30)}."
    texts = [(None, passage)] * 3 + [(None, other), (7, other), (None, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    left = Counter(map(tuple, repeated_passages.drop_repeated_passages(docs).select("doc_id", "text").collect()))
    assert left == Counter({(None, passage): 1, (None, ""): 3, (7, other): 1, (None, None): 1})


def test_shards_are_gapless_and_grow_only_into_the_new_one(spark, docs, rows, none):
    result = sharding.shard_records(docs, [1.0] * 5).collect()
    slots = defaultdict(list)
    for row in result:
        slots[row["shard"]].append(row["slot"])
        assert row["grown_shard"] in (row["shard"], 5)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    expected = Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in rows)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in result) == expected
    assert sharding.shard_records(none, [1.0, 2.0]).count() == 0
    shares = spark.range(20_000).select(sharding.rendezvous_shard(F.col("id"), [1.0, 3.0]).alias("s")).groupBy("s").count()
    assert 14_500 < {r["s"]: r["count"] for r in shares.collect()}[1] < 15_500


def test_packing_places_every_token_once(docs, rows, none):
    tokenizers = pytest.importorskip("tokenizers")
    path = queries.tokenizer_file("byte_bpe_50k.json")
    model = tokenizers.Tokenizer.from_file(path)
    model.encode_special_tokens = True
    expected = Counter()
    for i, text in rows:
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for start in range(0, len(ids), 64):
            piece = ids[start : start + 64]
            expected[i, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)] += 1
    result = packing.pack_documents(docs, path, room=64).collect()
    assert Counter(tuple(row)[:5] for row in result) == expected
    filled = defaultdict(int)
    for row in sorted(result, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == filled[row["sequence_id"]]
        filled[row["sequence_id"]] += row["length"]
    assert max(filled.values()) <= 64 and sorted(filled) == list(range(len(filled)))
    assert packing.pack_documents(none, path).count() == 0


def test_fingerprints_recover_what_two_versions_share(docs, rows, none):
    result = fingerprints.version_report(docs).collect()
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] or ""))
    expected = Counter()
    for at, (i, text) in enumerate(order):
        text, following = text or "", order[(at + 1) % len(order)][1] or ""
        half = len(text) // 2
        expected[i, len(text), _sha(text[: len(text) - half] + following[:half])] += 1
    assert Counter((r["doc_id"], r["n_chars"], r["edited_sha256"]) for r in result) == expected
    paragraphs = lambda text: set(re.findall(fingerprints.PARAGRAPH, text))
    alike = lambda a, b: 1 - len(a ^ b) / (len(a) + len(b)) if a or b else 1
    near = Counter()
    for at, (i, text) in enumerate(order):
        text, following = text or "", order[(at + 1) % len(order)][1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        near[i, *(round(alike(paragraphs(text), paragraphs(x)), 9) for x in (edited, following))] += 1
    assert Counter((r["doc_id"], round(r["near_edited"], 9), round(r["near_next"], 9)) for r in result) == near
    assert len({r["fingerprint"] for r in result if r["doc_id"] == 3}) == 1
    assert fingerprints.version_report(none).count() == 0


def test_differing_digests_are_recovered_with_their_side(spark):
    for shared, one, other in [(0, 0, 0), (5, 0, 0), (300, 1, 2), (50, 40, 70), (0, 200, 1), (3000, 9, 0)]:
        sides = [[*range(shared), *range(10**6 * k, 10**6 * k + n)] for k, n in ((1, one), (2, other))]
        row = spark.createDataFrame([sides], "a array<long>, b array<long>")
        hashed = row.select(*(F.transform(c, lambda x: F.xxhash64(x)).alias(c) for c in "ab"))
        a, b, found = hashed.select("a", "b", fingerprints.differing_in_blocks(F.col("a"), F.col("b"))).first()
        assert {(x["n"], x["d"]) for x in found} == {(1, d) for d in set(a) - set(b)} | {(-1, d) for d in set(b) - set(a)}
        assert len(found) == one + other


def test_one_far_off_id_does_not_gather_the_texts(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "ORDERED", 10)
    rows = [(i, f"text {i}") for i in range(200)] + [(10**15, "far"), (None, "none"), (7, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    paired = fingerprints.following_texts(docs, lambda own, _, following, __: [own.alias("own"), following.alias("following")]).collect()
    order = [text for _, text in sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))]
    assert {row["own"]: row["following"] for row in paired} == dict(zip(order, order[1:] + order[:1]))


def test_classifiers_on_held_out_documents(spark):
    # Made-up documents: insults, sometimes misspelled, mark toxic ones, and repetition bad ones.
    draw, texts = random.Random(5), []
    for i in range(400):
        words = _words(i, 60).split()
        toxic, bad = i % 5 == 0, i % 5 == 1
        for _ in range(6 * toxic):
            words.insert(draw.randrange(60), draw.choice(["numbskull", "blockhead", "numbskul", "blokhead"]))
        texts.append((i, " ".join(["again"] * 60 + words[:20] if bad else words), int(toxic), int(not bad)))
    labelled = spark.createDataFrame([*texts, (1000, None, 0, 0), (1001, "", 0, 1)], "doc_id long, text string, toxic int, quality int")
    for report, label in ((toxicity.toxicity_report, "toxic"), (quality.quality_report, "quality")):
        result = report(labelled, labelled).join(labelled.where("doc_id < 1000"), "doc_id").where("held_out").collect()
        assert len(result) > 50
        assert sum(row["predicted"] == row[label] for row in result) >= 0.97 * len(result)
        nothing = report(labelled.limit(0), labelled.limit(0))
        assert nothing.count() == 0


def test_misspelled_words_match_within_one_letter():
    matcher = toxicity.Matcher({"idiot": 2.0, "scum": 1.0})
    assert [matcher[w] for w in ("idiot", "idiots", "idi0t", "idot", "iidiot", "idxxt", "scum", "scam", "")] == [2, 2, -2, -2, -2, 0, 1, 0, 0]


def test_short_insults_are_learned_as_whole_words(spark):
    draw = random.Random(4)
    rows = [(f"{_words(i, 30)}{' you zug' * (i % 3 == 0)} {draw.choice(['zugal', 'azug', 'zu'])} {_words(i + 900, 20)}", int(i % 3 == 0)) for i in range(150)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, label long"))
    assert "zug " in model.lexicon
    matcher = toxicity.Matcher(model.lexicon)
    assert matcher["zug"] > 0 and not matcher["zugal"] and not matcher["azug"] and not matcher["zu"]
