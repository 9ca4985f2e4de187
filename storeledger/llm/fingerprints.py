"""Fingerprints of texts that stay close when a text changes a little, and a search among them.

Each term of a text, a word with the one after it, has a 64-bit hash whose bits
vote for or against the bits of the fingerprint, with as many votes as the term
has letters: long words say more about a text than short ones.

For the search, fingerprints are cut into blocks.  Two of them that differ in no
more bits than the radius agree in all but as many blocks.  So there is a table
for every choice of the blocks that may agree, with these blocks moved to the
front as its key, and a query meets everything within the radius in some table.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
BLANKS = " \t\n\x0b\f\r"


def signed(number: int) -> int:
    """A 64-bit pattern as the signed long that has it."""
    return number - (1 << BITS) if number >> BITS - 1 else number


def fingerprints(texts: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and ``fingerprint`` (long) of each row's whole ``text``.

    The columns ``keys`` tell rows apart; rows alike in all of them count as one
    text.  Rows already partitioned by some of the keys are not moved.  Upper and
    lower case are alike.  A null text and one without words have fingerprint 0.
    Other columns are ignored, and an empty table gives an empty one.
    """
    words = F.split(F.btrim(F.lower(F.coalesce("text", F.lit(""))), F.lit(BLANKS)), f"[{BLANKS}]+")
    # The last word has none after it and is a term by itself.  The one-element array gives the words a name, so a text is split once.
    term = lambda a, b: F.struct(F.xxhash64(a, b).alias("hash"), (F.char_length(a) + F.coalesce(F.char_length(b), F.lit(0))).cast("long").alias("votes"))
    terms = F.flatten(F.transform(F.array(words), lambda w: F.zip_with(w, F.slice(w, F.lit(2), F.size(w)), term)))
    cast = texts.select(*keys, F.explode(terms).alias("term"))
    votes = [F.sum(F.shiftright("term.hash", i).bitwiseAND(1) * F.col("term.votes")).alias(f"for_{i}") for i in range(BITS)]
    counted = cast.groupBy(*keys).agg(F.sum("term.votes").alias("votes"), *votes)
    bits = [F.when(2 * F.col(f"for_{i}") > F.col("votes"), signed(1 << i)).otherwise(0) for i in range(BITS)]
    return counted.select(*keys, reduce(Column.bitwiseOR, bits).alias("fingerprint"))


def likeness(a: Column | str, b: Column | str) -> Column:
    """The share of bits in which two fingerprints agree: 1 for equal texts, about a half for unrelated ones."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def table_masks(radius: int, blocks: int) -> list[int]:
    """The key bits of each table: every choice of all but ``radius`` of the blocks."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [signed(sum(chosen)) for chosen in combinations(parts, blocks - radius)]


def near_fingerprints(queries: DataFrame, stored: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """``query, fingerprint``: for each distinct ``fingerprint`` of ``queries`` all distinct ones of ``stored`` within ``radius`` bits.

    ``blocks`` is above ``radius``; more blocks give more tables with longer keys, which suits more fingerprints.
    Null fingerprints are near nothing.
    """
    masks = table_masks(radius, blocks)

    def in_tables(prints: DataFrame, name: str) -> DataFrame:
        rows = prints.where("fingerprint IS NOT NULL").select(F.col("fingerprint").alias(name)).distinct()
        keys = F.array(*[F.struct(F.lit(t).alias("t"), F.col(name).bitwiseAND(m).alias("key")) for t, m in enumerate(masks)])
        return rows.select(name, F.inline(keys))

    differing = F.col("query").bitwiseXOR(F.col("fingerprint"))
    # A pair may share the keys of several tables and counts in the first.
    first = reduce(lambda rest, t: F.when(differing.bitwiseAND(masks[t]) == 0, t).otherwise(rest), reversed(range(len(masks))), F.lit(-1))
    met = in_tables(queries, "query").join(in_tables(stored, "fingerprint"), ["t", "key"])
    return met.where((F.bit_count(differing) <= radius) & (first == F.col("t"))).select("query", "fingerprint")


def near_counts(queries: DataFrame, stored: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """``fingerprint, n_near``: for each distinct one of ``queries`` the number of rows of ``stored`` within ``radius`` bits."""
    copies = stored.groupBy("fingerprint").agg(F.count("*").alias("copies"))
    near = near_fingerprints(queries, copies, radius, blocks).join(copies, "fingerprint")
    return near.groupBy(F.col("query").alias("fingerprint")).agg(F.sum("copies").alias("n_near"))
