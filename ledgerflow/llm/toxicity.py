"""Toxicity scores from a learned lexicon that is also matched against misspelled words.

The lexicon is a trie of word beginnings that mark toxic documents. A Levenshtein automaton
runs over the trie: its states are the nodes that the letters read so far can have reached,
with the errors that took, and its transitions are worked out when a text first needs them.
Words around a match tell whether it is quoted and whether further matches keep it company,
and a logistic model of those counts gives the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.learning import fit_logistic, fold, labelled_sample
from ledgerflow.llm.shared import slices, stored

TOKEN = re.compile(r"\w+|[\"“”„«»]")
QUOTES = frozenset("\"“”„«»")

#: Lengths of the word beginnings that the lexicon may hold. Shorter words are entries as a whole.
STEMS = range(4, 8)

#: Stands after a word, and after an entry that must be a whole word.
END = " "

#: Words to each side of a match that are its context.
WINDOW = 8

#: Words that a worker remembers, and automaton states that it keeps.
REMEMBERED, STATES = 500_000, 50_000


class Matcher(dict):
    """Maps a word to the weight of the lexicon entry that it begins with, 0 without a match.

    A misspelled match has a negative weight. Entries of five letters or more may have one
    error: a letter changed, added or missing.
    """

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.children: list[dict[str, int]] = [{}]
        self.weight = [0.0]  # of the entry that ends at the node
        self.allowed = [-1]  # errors allowed in it
        self.reach = [0]  # errors allowed in some entry at or below the node
        for entry, weight in lexicon.items():
            node, errors = 0, int(len(entry) >= 5)
            for letter in entry:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.weight.append(0.0)
                    self.allowed.append(-1)
                    self.reach.append(0)
                self.reach[node] = max(self.reach[node], errors)
                node = self.children[node][letter]
            self.reach[node] = max(self.reach[node], errors)
            self.weight[node], self.allowed[node] = weight, errors
        self.reset()

    def reset(self) -> None:
        self.numbers: dict[frozenset[tuple[int, int]], int] = {}
        self.sets: list[frozenset[tuple[int, int]]] = []
        self.moves: list[dict[str, int]] = []
        self.matched: list[tuple[float, float]] = []  # highest weight without and with errors
        self.state({(0, 0)})

    def state(self, places: set[tuple[int, int]]) -> int:
        """The number of the state with these (node, errors), and those a missing letter away."""
        todo = list(places)
        while todo:
            node, errors = todo.pop()
            for child in self.children[node].values():
                if errors < self.reach[child] and (child, errors + 1) not in places:
                    places.add((child, errors + 1))
                    todo.append((child, errors + 1))
        key = frozenset(places)
        if key not in self.numbers:
            self.numbers[key] = len(self.sets)
            self.sets.append(key)
            self.moves.append({})
            ends = [(self.weight[node], errors) for node, errors in key if errors <= self.allowed[node]]
            self.matched.append(tuple(max((w for w, e in ends if bool(e) == wrong), default=0.0) for wrong in (False, True)))
        return self.numbers[key]

    def move(self, state: int, letter: str) -> int:
        places = set()
        for node, errors in self.sets[state]:
            for edge, child in self.children[node].items():
                if edge == letter:
                    places.add((child, errors))
                elif errors < self.reach[child]:
                    places.add((child, errors + 1))  # another letter in its place
            if errors < self.reach[node]:
                places.add((node, errors + 1))  # a letter too many
        self.moves[state][letter] = found = self.state(places)
        return found

    def __missing__(self, word: str) -> int:
        if len(self.sets) > STATES:
            self.reset()
        if len(self) >= REMEMBERED:
            self.clear()
        state, exact, misspelled = 0, 0.0, 0.0
        for letter in word + END:
            known = self.moves[state].get(letter)
            state = self.move(state, letter) if known is None else known
            if not self.sets[state]:
                break
            exact, misspelled = max(exact, self.matched[state][0]), max(misspelled, self.matched[state][1])
        self[word] = found = exact or -misspelled
        return found


def context_measures(text: str, matcher: Matcher) -> list[float]:
    """Logarithms of summed weights: exact and misspelled matches outside quotations, each also
    for 100 words, the same two inside quotations, and the heaviest window of exact matches."""
    tokens = TOKEN.findall(text.lower())
    found = list(map(matcher.__getitem__, tokens))
    sums, heaviest = [0.0] * 4, 0.0
    for i in [i for i, weight in enumerate(found) if weight]:
        before, after = tokens[max(0, i - WINDOW) : i], tokens[i + 1 : i + 1 + WINDOW]
        quoted = not QUOTES.isdisjoint(before) and not QUOTES.isdisjoint(after)
        sums[2 * quoted + (found[i] < 0)] += abs(found[i])
        if not quoted:
            heaviest = max(heaviest, sum(w for w in found[max(0, i - WINDOW) : i + 1 + WINDOW] if w > 0))
    rates = [100 * total / (len(tokens) + 20) for total in sums[:2]]
    return [float(np.log1p(x)) for x in (*sums, *rates, heaviest)]


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: dict[str, float]
    weights: list[float]  # of the context measures, then the constant


def learn_lexicon(sample: DataFrame, evidence: float = 25.0, lift: float = 5.0, documents: int = 3) -> dict[str, float]:
    """Word beginnings that are more common in toxic documents, with the logarithm of how much.

    An entry needs ``evidence`` (a log-likelihood ratio against chance), ``lift`` times the
    clean documents' rate, and ``documents`` toxic documents. A longer beginning is an entry
    of its own only if it tells clearly more than the shorter one. Short words are learned from
    the documents without such a beginning: elsewhere "you" and "are" would be entries too,
    since they go with insults.
    """
    stems = lambda words: [word[:n] for word in words for n in STEMS if len(word) >= n]
    whole = lambda words: [word + END for word in words if len(word) < STEMS[0] and word not in QUOTES]
    entries: dict[str, float] = {}
    for stem, found in _marks(sample, stems, {}, evidence, lift, documents):
        if found > 0.7 + max((entries.get(stem[:n], -1.0) for n in STEMS if n < len(stem)), default=-1.0):
            entries[stem] = found
    return entries | dict(_marks(sample, whole, entries, evidence, lift, documents))


def _marks(
    sample: DataFrame, parts: Callable[[set[str]], list[str]], known: dict[str, float],
    evidence: float, lift: float, documents: int,
) -> list[tuple[str, float]]:
    """The ``parts`` of words that mark toxic documents, in order, from documents without a ``known`` entry."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, holders = (Counter(), Counter()), Counter()
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = set(TOKEN.findall(text.lower()))
                if known and any(word[:n] in known for word in found for n in STEMS):
                    continue
                stems = parts(found)
                words[label > 0].update(stems)
                if label > 0:
                    holders.update(set(stems))
            stems = list(words[0] | words[1])
            counts = [pa.array([side[s] for s in stems], pa.int64()) for side in (*words, holders)]
            yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), *counts], ["stem", *sides])

    sides = ["clean", "toxic", "holders"]
    stems = stored(
        sample.mapInArrow(count, "stem string, clean long, toxic long, holders long")
        .groupBy("stem").agg(*(F.sum(side).alias(side) for side in sides)),
        "stems",
    )
    clean, toxic = stems.agg(F.sum("clean"), F.sum("toxic")).first()
    if not clean or not toxic:
        return []
    both, chance = F.col("clean") + F.col("toxic"), toxic / (clean + toxic)
    part = lambda count, share: F.when(count > 0, count * F.log(count / (both * F.lit(share)))).otherwise(0.0)
    ratio = 2 * (part(F.col("clean"), 1 - chance) + part(F.col("toxic"), chance))
    weight = F.log(((F.col("toxic") + 0.5) / toxic) / ((F.col("clean") + 0.5) / clean))
    strong = stems.where((weight >= float(np.log(lift))) & (ratio >= evidence) & (F.col("holders") >= documents))
    return sorted(map(tuple, strong.select("stem", weight).collect()))


def fit_toxicity(sample: DataFrame, ridge: float = 1e-4) -> ToxicityModel:
    """Learn from ``(text, label)`` rows; without both labels every score is the share of 1."""
    sample = stored(sample, "toxicity-sample")
    lexicon = learn_lexicon(sample)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch in slices(batches):
            rows = [context_measures(x, matcher) for x in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], ["x", "label"])

    rows = sample.mapInArrow(measure, "x array<double>, label long").collect()  # as many as the sample at most
    if not rows:
        return ToxicityModel({}, [0.0] * 7 + [-30.0])
    inputs = np.array([[*row["x"], 1.0] for row in rows])
    return ToxicityModel(lexicon, fit_logistic(inputs, np.array([row["label"] > 0 for row in rows]), ridge).tolist())


def toxicity_scores(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1. NULL and empty texts have no matches and score like any such text.

    All rows and columns stay; a column named ``score`` is replaced.
    """
    own = [c for c in docs.columns if c != "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, weights = Matcher(model.lexicon), np.array(model.weights)
        for batch in slices(batches):
            rows = np.array([[*context_measures(x or "", matcher), 1.0] for x in batch.column(text).to_pylist()])
            scores = 1 / (1 + np.exp(-np.clip(rows.reshape(-1, len(weights)) @ weights, -30, 30)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in own), pa.array(scores)], [*own, "score"])

    schema = T.StructType([*(docs.schema[c] for c in own), T.StructField("score", T.DoubleType())])
    return docs.select(*own).mapInArrow(score, schema)


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_size: int = 8000) -> ToxicityModel:
    """A model from up to ``sample_size`` labelled documents outside the held-out third."""
    return fit_toxicity(labelled_sample(docs, labels, "toxic", fold("doc_id", 3) != 1, sample_size))


def toxicity_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Per document: its score, whether that reaches ``threshold``, and whether it was held out."""
    scores = toxicity_scores(docs.select("doc_id", "text"), learn_toxicity(docs, labels))
    return scores.select(
        "doc_id",
        F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
