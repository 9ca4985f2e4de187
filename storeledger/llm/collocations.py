"""Phrases whose words occur together far more often than by chance, for each language.

Frequent phrases are mined by partitioning.  The corpus is cut into shards, and
each shard is mined completely, with the required count lowered in proportion:
a phrase that falls short in every shard falls short in the corpus.  The phrases
that are frequent in some shard are then counted exactly over all documents.
Mining goes by length, as a phrase is frequent only if the shorter ones in it are.

Between the passes the candidates travel as a table of bits, a slot for each
phrase by its hash.  Its size is fixed by ``slot_bits``, however many candidates
there are; two phrases in one slot only cost some counting that the exact counts
then discard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.common import new_run_dir

BREAKS = b".,;:!?\n\x0b\x0c\r"
#: A-Z in lower case, every break as a full stop, a tab as a space.
PLAIN = bytes(ord(".") if c in BREAKS else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
CHUNK_BYTES = 1 << 22
MAP_BITS = 15  # bits in one row of a bit table


class Phrases:
    """The words of some texts in one language, and the phrases that they form."""

    def __init__(self, lang: str, texts: list[bytes]):
        spaced = b".".join(texts).translate(PLAIN).replace(b".", b" . ")
        tokens = pc.ascii_split_whitespace(pa.array([b". " + spaced + b" ."], pa.string())).values.dictionary_encode()
        self.ids, self.words = tokens.indices.to_numpy().astype(np.int64), tokens.dictionary
        self.is_word = self.ids != self.words.index(".").as_py()
        seed = xxhash.xxh64_intdigest(lang) & 0xFFFFFFFF
        self.hashes = np.array([xxhash.xxh64_intdigest(w, seed) for w in self.words.to_pylist()], np.uint64)

    def at(self, size: int) -> np.ndarray:
        """Where phrases of ``size`` words begin."""
        inside = self.is_word[: max(0, len(self.ids) - size + 1)].copy()
        for i in range(1, size):
            inside &= self.is_word[i : len(inside) + i]
        return np.flatnonzero(inside)

    def hashed(self, at: np.ndarray, size: int) -> np.ndarray:
        found = self.hashes[self.ids[at]]
        for i in range(1, size):
            found = (found ^ found >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + self.hashes[self.ids[at + i]]
        return found ^ found >> np.uint64(32)

    def written(self, at: np.ndarray, size: int) -> pa.Array:
        parts = [self.words.take(pa.array(self.ids[at + i])) for i in range(size)]
        return pc.binary_join_element_wise(*parts, " ") if size > 1 else parts[0]

    def candidates(self, size: int, slots: dict[int, np.ndarray]) -> np.ndarray:
        """Where phrases of ``size`` words begin of which all shorter ones, and themselves if known, are candidates."""
        at = self.at(size)
        for known in sorted(s for s in slots if s <= size):
            for i in range(size - known + 1):
                at = at[in_slots(slots[known], self.hashed(at + i, known))]
        return at


def slots_of(hashes: np.ndarray, slot_count: int) -> np.ndarray:
    return (hashes & np.uint64(slot_count - 1)).astype(np.int64)


def in_slots(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = slots_of(hashes, 8 * len(bits))
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Phrases]]:
    """The rows of ``lang, text`` batches by language, in parts of bounded size (or of one text)."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(1)).to_numpy().astype(np.int64)) // CHUNK_BYTES
        edges = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(sizes)]
        for start, end in zip(edges, edges[1:], strict=False):
            by_lang: dict[str, list[bytes]] = {}
            for lang, text in zip(*[c.slice(start, end - start).to_pylist() for c in batch.columns], strict=True):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                yield lang, Phrases(lang, texts)


def texts_of(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text.alias("text"))


def mined_slots(docs: DataFrame, size: int, known: dict[int, np.ndarray], min_count: int, shards: int, slot_bits: int) -> np.ndarray:
    """A bit for each slot that holds a phrase of ``size`` words frequent in some shard."""
    shared = docs.sparkSession.sparkContext.broadcast(known)  # 2 ** slot_bits bits for each length

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards
        for _, phrases in in_chunks(batches):
            found = pa.array(phrases.hashed(phrases.candidates(size, shared.value), size).view(np.int64))
            values, counts = found.value_counts().flatten()
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), shard)), values, counts], ["shard", "phrase", "n"])

    local = texts_of(docs).mapInArrow(mine, "shard long, phrase long, n long").groupBy("shard", "phrase").agg(F.sum("n").alias("n"))
    slot = F.col("phrase").bitwiseAND((1 << slot_bits) - 1)
    frequent = local.where(F.col("n") >= math.ceil(min_count / shards)).select(slot.alias("slot"))
    position = F.col("slot").bitwiseAND((1 << MAP_BITS) - 1)
    rows = frequent.groupBy(F.shiftright("slot", MAP_BITS).alias("part")).agg(F.bitmap_construct_agg(position).alias("bits"))
    bits = np.zeros((1 << slot_bits - MAP_BITS, 1 << MAP_BITS - 3), np.uint8)
    table = rows.toArrow()  # 2 ** slot_bits bits at most
    for part, row in zip(table["part"].to_pylist(), table["bits"].to_pylist(), strict=True):
        bits[part] = np.frombuffer(row, np.uint8)
    shared.destroy()
    return bits.ravel()


def frequent_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10, shards: int = 4, slot_bits: int = 27) -> DataFrame:
    """``lang, phrase, n``: every phrase of up to ``max_words`` words found ``min_count`` times, and all words under ''.

    Texts are split into pieces at punctuation and line ends, pieces into words at
    spaces and tabs, and A-Z count as lower case; a phrase lies within a piece.  A
    null ``lang`` is ``und``, a null text is empty, and every row counts.
    """
    slots: dict[int, np.ndarray] = {}
    for size in range(2, max_words + 1):
        slots[size] = mined_slots(docs, size, slots, min_count, shards, slot_bits)
    shared = docs.sparkSession.sparkContext.broadcast(slots)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, phrases in in_chunks(batches):
            for size in range(1, max_words + 1):
                found, counts = phrases.written(phrases.candidates(size, shared.value), size).value_counts().flatten()
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(found)), found, counts], ["lang", "phrase", "n"])
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([""]), pa.array([int(phrases.is_word.sum())])], ["lang", "phrase", "n"])

    counts = texts_of(docs).mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= min_count) | (F.col("phrase") == ""))


def joined_words(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(phrases: DataFrame, top: int = 2000, inside_percent: int = 50) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language by score.

    ``phrases`` is what ``frequent_phrases`` gives.  A phrase found ``a`` times is cut
    in two where its parts, found ``l`` and ``r`` times, explain it best; its score is
    a million times a * a / (l * r), rounded down.  Phrases that mostly occur
    inside a longer one (``inside_percent`` of the time or more) are left out.  Ties go
    to the more frequent phrase, then to the first in byte order.
    """
    words, size = F.split("phrase", " "), F.size(F.split("phrase", " "))
    found = phrases.where(size > 1).withColumnRenamed("n", "a")

    lengths = F.sequence(F.lit(2), size - 1)
    inner = F.flatten(F.transform(lengths, lambda k: F.transform(F.sequence(F.lit(1), size - k + 1), lambda i: joined_words(words, i, k))))
    inside = found.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = found.join(inside, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True)))

    cuts = kept.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "*", joined_words(words, F.lit(1), F.col("k")).alias("head"), joined_words(words, F.col("k") + 1, size).alias("tail")
    )
    heads = phrases.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = phrases.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    wide = lambda c: F.col(c).cast("decimal(38,0)")
    cut = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumns({"aa": 1_000_000 * wide("a") * wide("a"), "lr": wide("l") * wide("r")})
    best = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("aa div lr").alias("score"), "k", "l", "r")).alias("cut"))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    ranked = best.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    totals = phrases.where("phrase = ''").select("lang", "n")
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def mine_collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, top: int = 2000) -> DataFrame:
    """The strongest phrases of two to ``max_words`` words in each language of ``docs``; see the parts for the rules."""
    path = new_run_dir(docs.sparkSession, "collocations")
    frequent_phrases(docs, max_words, min_count).write.parquet(path)
    return collocations(docs.sparkSession.read.schema("lang string, phrase string, n long").parquet(path), top)
