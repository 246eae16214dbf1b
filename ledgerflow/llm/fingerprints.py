"""Document fingerprints from which the difference of two versions can be recovered.

A fingerprint is an invertible Bloom lookup table of paragraph digests: every digest is
added to three cells, which hold a count and the exclusive-or of their digests. Subtracting
one version's cells from another's leaves only what differs. A cell that then holds a single
digest gives it away, and taking that out of its other cells uncovers more. Where a table is
too small for that, larger ones are tried, with the digests dealt to blocks. All of it is
made of built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.shared import stored

#: A paragraph: up to a sentence or line end, and no longer than 200 characters.
PARAGRAPH = r"[^.!?\n]{1,200}[.!?\n]*|[.!?\n]+"

#: Cells of each of a fingerprint's three parts.
WIDTH = 4

#: Digests that a block of the larger tables has on average, and the widths tried in turn.
BLOCK, WIDTHS = 8, [9, 18, 36, 72, 144, 288]

#: Times that single digests are looked for in a table; long chains of them are rare.
PEELS = 10

#: A digest that two versions don't share, and which of them has it: 1 the first, -1 the second.
DIFFERENCE = "array<struct<n:int,d:bigint>>"

#: Documents that are put in order together, and the most such ranges; beyond that they grow.
ORDERED, RANGES = 1024, 5000


def paragraph_digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's paragraphs."""
    paragraphs = F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0))
    return F.array_distinct(F.transform(paragraphs, lambda p: F.xxhash64(p)))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def _item(count: Column, digest: Column, width: Column) -> Column:
    """A digest with its check value and its cell in each part."""
    places = F.xxhash64(digest, width)
    cell = lambda part: (F.pmod(F.shiftrightunsigned(places, 20 * part), width) + width * part).cast("int")
    return F.struct(
        count.cast("int").alias("n"), digest.alias("d"), F.xxhash64(digest, F.lit("check")).alias("c"),
        cell(0).alias("p0"), cell(1).alias("p1"), cell(2).alias("p2"),
    )


def _combine(cell: Column, items: Column, at: Column, sign: int) -> Column:
    """The cell at a place after the items that belong there have been added or taken out."""
    here = F.filter(items, lambda x: (x["p0"] == at) | (x["p1"] == at) | (x["p2"] == at))
    return F.aggregate(
        here,
        cell,
        lambda s, x: F.struct(
            (s["n"] + x["n"] * sign).alias("n"), s["d"].bitwiseXOR(x["d"]).alias("d"), s["c"].bitwiseXOR(x["c"]).alias("c")
        ),
    )


def sketch(digests: Column, width: Column) -> Column:
    """The table of a set of digests: an array of cells."""
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("d"), F.lit(0).cast("long").alias("c"))
    return _with(
        F.transform(digests, lambda d: _item(F.lit(1), d, width)),
        lambda items: F.transform(F.sequence(F.lit(0), (width * 3 - 1).cast("int")), lambda at: _combine(empty, items, at, 1)),
    )


def differing(one: Column, other: Column, width: Column) -> Column:
    """The digests ``d`` that only the one (``n`` = 1) or only the other table has (-1).

    NULL if they can't be recovered from tables of this size.
    """
    difference = F.zip_with(
        one, other,
        lambda a, b: F.struct((a["n"] - b["n"]).alias("n"), a["d"].bitwiseXOR(b["d"]).alias("d"), a["c"].bitwiseXOR(b["c"]).alias("c")),
    )
    start = F.struct(difference.alias("cells"), F.array().cast(DIFFERENCE).alias("found"))

    def take_out(state: Column, single: Column) -> Column:
        return _with(
            F.array_distinct(F.transform(single, lambda x: _item(x["n"], x["d"], width))),
            lambda items: F.struct(
                F.transform(state["cells"], lambda cell, at: _combine(cell, items, at, -1)).alias("cells"),
                F.concat(state["found"], F.transform(items, lambda x: F.struct(x["n"].alias("n"), x["d"].alias("d")))).alias("found"),
            ),
        )

    def peel(state: Column, _: Column) -> Column:
        single = F.filter(state["cells"], lambda x: (F.abs(x["n"]) == 1) & (x["c"] == F.xxhash64(x["d"], F.lit("check"))))
        return _with(single, lambda found: F.when(F.size(found) == 0, state).otherwise(take_out(state, found)))

    clear = lambda x: (x["n"] == 0) & (x["d"] == 0) & (x["c"] == 0)
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(PEELS)), start, peel, lambda end: F.when(F.forall(end["cells"], clear), end["found"])
    )


def differing_in_blocks(one: Column, other: Column) -> Column:
    """The same for whole sets of digests, by tables that grow for the blocks that need it.

    Digests are dealt to groups first and then to the blocks of their group, so each is
    looked at a few times only, even in a very long text.
    """
    # As many groups as a group has blocks.
    side = F.ceil(F.sqrt(F.greatest(F.size(one), F.size(other), F.lit(1)) / BLOCK)).cast("int")
    numbers = F.sequence(F.lit(0), side - 1)

    def split(pair: Column, place: Callable[[Column], Column]) -> Column:
        """The pair of sets in parts that have one place each."""
        part = lambda digests, number: F.filter(digests, lambda d: F.pmod(place(d), side) == number)
        return F.transform(numbers, lambda i: F.struct(part(pair["a"], i).alias("a"), part(pair["b"], i).alias("b")))

    def recover(pair: Column) -> Column:
        attempt = lambda width: differing(sketch(pair["a"], width), sketch(pair["b"], width), width)
        found = F.aggregate(F.array(*map(F.lit, WIDTHS)), F.lit(None).cast(DIFFERENCE), lambda found, width: F.coalesce(found, attempt(width)))
        only = lambda left, right, n: F.transform(F.array_except(left, right), lambda d: F.struct(F.lit(n).alias("n"), d.alias("d")))
        return F.coalesce(found, F.concat(only(pair["a"], pair["b"], 1), only(pair["b"], pair["a"], -1)))

    groups = split(F.struct(one.alias("a"), other.alias("b")), lambda d: d)
    in_group = lambda group: F.flatten(F.transform(split(group, lambda d: F.shiftrightunsigned(d, 32)), recover))
    return F.flatten(F.transform(groups, in_group))


def likeness(one: Column, other: Column, one_sketch: Column, other_sketch: Column) -> Column:
    """Twice the shared paragraphs over all paragraphs, from 0 to 1; two empty texts are alike.

    The fingerprints themselves are compared first; they suffice for versions that differ
    little.
    """
    total = F.size(one) + F.size(other)
    apart = F.coalesce(differing(one_sketch, other_sketch, F.lit(WIDTH)), differing_in_blocks(one, other))
    return F.when(total == 0, 1.0).otherwise(1 - F.size(apart) / total)


def fingerprint_text(cells: Column) -> Column:
    return F.array_join(F.transform(cells, lambda x: F.concat_ws(".", x["n"], F.lower(F.hex(x["d"])))), "-")


def following_texts(docs: DataFrame, measures: Callable[[Column, Column, Column, Column], list[Column]]) -> DataFrame:
    """``doc_id`` and the measures of each text, its digests, and those of the next document.

    ``docs`` has ``doc_id`` and ``text``; the next document is the one with the next smaller
    id, and the largest follows the smallest. Ranges of ids that hold about equally many
    documents are sorted each for itself, and the last document of a range then meets the
    first of the next one. Equal ids are in the order of their texts, and NULL ids come last.
    """
    count = docs.count()
    ranges = min(RANGES, count // ORDERED + 1)
    cuts = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 20 * RANGES)).first()[0] or [0]
    # Minus the id, since the largest comes first; NULL ids join the last range.
    place = Bucketizer(splits=[float("-inf"), *sorted({-float(cut) for cut in cuts}), float("inf")], inputCol="from_top", outputCol="range")
    order = Window.partitionBy("range").orderBy(F.col("doc_id").desc_nulls_last(), "text")
    from_top = F.coalesce(-F.col("doc_id").cast("double"), F.lit(float("inf")))
    ranged = place.transform(
        docs.select("doc_id", "text", paragraph_digests(F.col("text")).alias("digests"), from_top.alias("from_top"))
    ).drop("from_top")
    paired = ranged.select(
        "*", F.lead("text").over(order).alias("next_text"), F.lead("digests").over(order).alias("next_digests"),
        (F.row_number().over(order) == 1).alias("first"),
    )
    columns = [F.col(c) for c in ("text", "digests", "next_text", "next_digests")]
    last = F.col("next_text").isNull()
    done = stored(
        paired.select(
            "doc_id", "range", *measures(*columns), last.alias("last"),
            F.when(F.col("first") | last, F.struct("text", "digests", "first")).alias("edge"),
        ),
        "versions",
    )
    ranges = done.where("last").select("range")
    after = F.coalesce(F.lead("range").over(Window.orderBy("range")), F.min("range").over(Window.partitionBy(F.lit(0))))
    heads = done.where("edge.first").select(
        F.col("range").alias("next_range"), F.col("edge.text").alias("next_text"), F.col("edge.digests").alias("next_digests")
    )
    tails = (
        done.where("last").select("doc_id", "range", "edge.text", "edge.digests")
        .join(ranges.select("range", after.alias("next_range")), "range").join(heads, "next_range")
        .select("doc_id", *measures(*columns))
    )
    return done.where(~F.col("last")).drop("range", "last", "edge").unionByName(tails)


def version_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: fingerprints of its text and of an edited one, and how alike they are.

    The edit replaces the last half of the text (rounded down, in code points) by as much of
    the start of the next document as there is. ``near_next`` compares with that document.
    NULL counts as an empty text, and equal texts have equal fingerprints. Rows that repeat a
    key are documents of their own. Other columns are ignored.
    """

    def measures(own: Column, digests: Column, following: Column, next_digests: Column) -> list[Column]:
        half = F.floor(F.char_length(own) / 2).cast("int")
        edited = F.concat(F.substr(own, F.lit(1), F.char_length(own) - half), F.substr(following, F.lit(1), half))
        return [
            F.char_length(own).cast("long").alias("n_chars"),
            F.sha2(edited, 256).alias("edited_sha256"),
            digests.alias("digests"),
            paragraph_digests(edited).alias("edited_digests"),
            next_digests.alias("next_digests"),
        ]

    versions = following_texts(docs.select(F.col(key).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text")), measures)
    sides = {"own": "digests", "edited": "edited_digests", "next": "next_digests"}
    tables = versions.select("*", *(sketch(F.col(c), F.lit(WIDTH)).alias(side) for side, c in sides.items()))
    near = lambda side: likeness(F.col("digests"), F.col(sides[side]), F.col("own"), F.col(side))
    return tables.select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprint_text(F.col("own")).alias("fingerprint"), fingerprint_text(F.col("edited")).alias("edited_fingerprint"),
        near("edited").alias("near_edited"), near("next").alias("near_next"),
    )
