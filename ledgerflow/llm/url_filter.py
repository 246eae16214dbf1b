"""Which web pages to keep, by their addresses.

A short list of rules made by hand decides first. For all other pages, combinations of words
in addresses that go along with blocked pages are mined from the pages those rules decided.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.shared import stored, unused

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Stands for a blocked page among the words; no address has a word with a space.
BLOCKED = "is blocked"


def host_of(url: Column) -> Column:
    """Between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), CAPITALS, SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?`` or ``#``, as written; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules, such as ``example.com/en/``, that covers an address, or NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        covers = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(covers, rule).otherwise(found)
    return found


def address_words(host: Column, path: Column) -> Column:
    """The distinct words of an address, the host's from the right, then the path's; numbers are left out."""
    part = lambda text, kind: F.transform(text, lambda word: F.concat(F.lit(kind), F.lower(word)))
    words = F.concat(part(F.reverse(F.split(host, r"\.")), "host "), part(F.split(path, "[/._-]"), "path "))
    return F.array_distinct(F.filter(words, lambda word: ~word.rlike("^(host|path) [0-9]*$")))


def mine_blocked_words(pages: DataFrame, min_support: float, min_confidence: float) -> list[tuple[list[str], float]]:
    """Combinations of words, with their confidence, that go along with blocked pages.

    ``pages`` has ``words`` and ``blocked`` (NULL where no rule decided, which speaks against a
    combination as an allowed page does). Only smallest combinations are returned: one that
    holds another of them adds nothing.

    All words of an address count. The number of combinations doubles with each word, so words
    that can't matter in one are left out before: those with too few blocked pages, those that
    suffice alone, and all but one of those that are on exactly the same pages.
    """
    marked = stored(pages.select("words", F.coalesce("blocked", F.lit(False)).alias("blocked")), "address-words")
    least = max(1, math.ceil(min_support * marked.count()))
    # Pages with equal words have the same hash, so equal sums mean the same pages.
    each = marked.select(F.explode("words").alias("word"), "blocked", F.xxhash64("words").cast("decimal(20,0)").alias("page"))
    counts = each.groupBy("word").agg(
        F.count(F.lit(1)).alias("found"), F.count_if("blocked").alias("found_blocked"), F.sum("page").alias("where_found")
    )
    smallest: list[tuple[list[str], float]] = []
    combined: dict[tuple, str] = {}
    for row in sorted(counts.where(F.col("found_blocked") >= least).collect(), key=lambda row: row["word"]):
        confidence = row["found_blocked"] / row["found"]
        if confidence >= min_confidence:
            smallest.append(([row["word"]], confidence))
        else:
            combined.setdefault((row["found"], row["where_found"]), row["word"])
    if len(combined) < 2:
        return smallest
    words = F.filter("words", lambda word: word.isin(list(combined.values())))
    baskets = marked.select(F.when(F.col("blocked"), F.array_append(words, BLOCKED)).otherwise(words).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(BLOCKED))).select("antecedent", "confidence")
    for found, confidence in sorted(rules.collect(), key=lambda rule: (len(rule[0]), sorted(rule[0]))):
        if not any(set(known) <= set(found) for known, _ in smallest):
            smallest.append((sorted(found), confidence))
    return smallest


def judge_pages(
    pages: DataFrame, rules: dict[str, str], min_support: float = 0.001, min_confidence: float = 0.8, url: str = "url"
) -> DataFrame:
    """Pages with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) added.

    ``rules`` maps a domain and the start of a path to a verdict; subdomains are covered, and
    the longest rule wins. Pages without a rule are blocked where a mined combination matches
    and allowed otherwise, as are pages without an address. Equal addresses count once in
    mining. All rows stay; columns named like the added ones are replaced.
    """
    added = ("host", "path", "rule", "verdict")
    own = [c for c in pages.columns if c.lower() not in added]
    address, words = unused(pages, "address"), unused(pages, "words")
    rule_of = longest_rule(F.col("host"), F.col("path"), rules)
    split = (
        pages.select(*own, F.col(url).alias(address))
        .withColumns({"host": host_of(F.col(address)), "path": path_of(F.col(address))})
        .withColumns({"rule": rule_of, words: address_words(F.col("host"), F.col("path"))})
    )
    blocked = F.col("rule").isin([rule for rule, verdict in rules.items() if verdict == "block"])
    seen = split.where(F.col("host") != "").select("host", "path", F.col(words).alias("words"), blocked.alias("blocked"))
    mined = mine_blocked_words(seen.dropDuplicates(["host", "path"]), min_support, min_confidence)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = defaultdict(list)  # each combination stands under one of its words
        for combination, _ in mined:
            index[combination[-1]].append(set(combination))
        for batch in batches:
            verdicts = []
            for rule, held in zip(batch.column("rule").to_pylist(), batch.column(words).to_pylist()):
                if rule is None:
                    present = set(held)
                    hit = any(combination <= present for word in held for combination in index.get(word, ()))
                    verdicts.append("block" if hit else "allow")
                else:
                    verdicts.append(rules[rule])
            kept = [*own, "host", "path", "rule"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(verdicts, pa.string())], [*kept, "verdict"])

    schema = T.StructType([*(pages.schema[c] for c in own), *(T.StructField(c, T.StringType()) for c in added)])
    return split.drop(address).mapInArrow(judge, schema)
