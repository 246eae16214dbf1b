"""Exact de-duplication in which only possible copies are shuffled together.

The filter is a table of 64-bit words, each filled by the digests that hash to it. In the
first pass, a word in which two digests set the same bit is marked; in the second, every
digest looks up its word. Digests of unmarked words have no copy and pass straight through.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.shared import stored
from ledgerflow.operators.skew import join_groups


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    plain = F.octet_length(text) == F.char_length(text)  # then lower() can't change more, and is faster
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``keep_id``, ``group_size``, ``kept`` and the digest ``text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z; NULL counts as empty.
    Of equal texts the row with the largest ``key`` stays. Rows that repeat that key stay
    together, and a NULL key is the smallest. Columns other than the two named are ignored.
    """
    digests = stored(
        docs.select(
            F.col(key).alias("doc_id"), F.sha2(lower_ascii(F.coalesce(text, F.lit(""))), 256).alias("text_sha256")
        ),
        "digests",
    )
    total = digests.count()
    hashed = F.xxhash64("text_sha256")
    rows = digests.withColumn("word", F.pmod(hashed, F.lit(max(1, total)))).withColumn(
        "bit", F.expr("shiftleft(1L, cast(pmod(xxhash64(text_sha256, 1), 64) as int))")
    )
    marked = stored(
        rows.groupBy("word").agg(F.count(F.lit(1)).alias("set"), F.bit_or("bit").alias("bits"))
        .where(F.col("set") > F.bit_count("bits")).select("word"),
        "repeated-words",
    )
    single = rows.join(marked, "word", "left_anti").select(
        "doc_id", "text_sha256", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    possible = rows.join(marked, "word", "left_semi").select("doc_id", "text_sha256")
    groups = possible.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    found = single.unionByName(join_groups(possible, groups, "text_sha256", total))
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
