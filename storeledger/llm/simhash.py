"""Near-duplicate documents by SimHash, with every pair within a bit distance found.

A fingerprint is cut into three blocks, and each block has a covering code: a set
of values such that every value lies within the code's radius of one.  The
anchors are pairs of code values, for every two of the blocks.  Two fingerprints
within the allowed distance differ little in some pair of blocks, and halfway
between them lies a point that is half as far from both.  So every fingerprint
goes to all anchors within radius plus half of that distance, and comparing those
that meet at an anchor misses no pair.  There are so many anchors that unrelated
fingerprints hardly meet.  Crowded anchors are split into cells of bounded size.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.common import free_names, new_run_dir
from storeledger.llm.grouped import runs_of_rows
from storeledger.operators.components import connected_components

BITS = 64
SEED = 42
#: Fingerprints that are compared with as many others in one cell.
CELL_ROWS = 8192


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """XXH64 of each run of ``size`` words, or of all words if there are fewer; A-Z count as lower case."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, "<u8")
    joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    return np.array([hashed(joined[a : b - 1], SEED) for a, b in zip(starts, ends[size - 1 :] or ends[-1:], strict=False)], "<u8")


def simhash(hashes: np.ndarray) -> int:
    """Bits that are set in more than half of ``hashes``, as a signed 64-bit integer; 0 for none."""
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, *keys: str) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and the long columns ``keys`` of every row's whole text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(shingle_hashes(text.as_py() or b"", shingle_words)) for text in batch.column(1)]
            columns = [batch.column(0), pa.array(found, pa.int64()), *batch.columns[2:]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "fingerprint", *keys])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), *keys)
    return texts.mapInArrow(scan, ", ".join(f"{c} long" for c in ("doc_id", "fingerprint", *keys)))


class CoveringCode:
    """A linear code over ``len(checks)`` bits, given by the check value of each single bit.

    Values with equal check values differ by a codeword, so the codewords near a
    value are the value itself changed by each light pattern of its check value.
    """

    def __init__(self, checks: list[int], radius: int, reach: int):
        self.checks, self.bits = checks, len(checks)
        self.layers = []
        by_check: list[list[int]] = [[] for _ in range(1 << max(checks).bit_length())]
        for weight in range(radius + reach + 1):
            for places in combinations(range(self.bits), weight):
                by_check[functools.reduce(lambda x, i: x ^ checks[i], places, 0)].append(sum(1 << i for i in places))
            if weight >= radius:
                sizes = np.array([len(p) for p in by_check])
                self.layers.append((sizes, np.cumsum(sizes) - sizes, np.array([p for patterns in by_check for p in patterns], np.int64)))
                by_check = [[] for _ in by_check]

    def near(self, values: np.ndarray, layer: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the value, in order, and codeword, for codewords at distance radius + ``layer`` (in layer 0 also nearer ones)."""
        check = np.zeros(len(values), np.int64)
        for i, c in enumerate(self.checks):
            check ^= c * (values >> i & 1)
        all_sizes, starts, patterns = self.layers[layer]
        sizes = all_sizes[check]
        which = np.repeat(np.arange(len(values)), sizes)
        nth = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return which, values[which] ^ patterns[starts[check][which] + nth]


def golay_checks() -> list[int]:
    """x^0 to x^22 modulo the generator x^11+x^9+x^7+x^6+x^5+x+1 of the perfect code of 23 bits and radius 3."""
    checks = [1]
    for _ in range(22):
        doubled = checks[-1] << 1
        checks.append(doubled ^ 0b101011100011 if doubled >> 11 else doubled)
    return checks


def reach_of(max_distance: int) -> int:
    """Half of what two fingerprints can differ by in the two blocks where they differ least, rounded up."""
    return (2 * max_distance // 3 + 1) // 2


@functools.cache
def block_codes(reach: int) -> tuple[CoveringCode, ...]:
    """Codes for blocks of 23, 23 and 18 bits; every value of the last is an anchor."""
    golay = golay_checks()
    return CoveringCode(golay, 3, reach), CoveringCode(golay, 3, reach), CoveringCode([0] * 18, 0, reach)


def anchors_of(prints: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index of the fingerprint and anchor, for all anchors that a fingerprint goes to."""
    reach, codes, shift, near = reach_of(max_distance), block_codes(reach_of(max_distance)), 0, []
    for code in codes:
        near.append([code.near(prints >> shift & (1 << code.bits) - 1, layer) for layer in range(reach + 1)])
        shift += code.bits
    for pair, (first, second) in enumerate(combinations(range(len(codes)), 2)):
        for i, j in ((i, j) for i in range(reach + 1) for j in range(reach + 1 - i)):
            (which, a), (other, b) = near[first][i], near[second][j]
            sizes = np.bincount(other, minlength=len(prints))
            starts, each = np.cumsum(sizes) - sizes, sizes[which]
            nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
            partner = np.repeat(starts[which], each) + nth
            yield np.repeat(which, each), pair << 46 | np.repeat(a, each) << 23 | b[partner]


def at_anchors(prints: DataFrame, max_distance: int) -> DataFrame:
    """``anchor, fingerprint, node``: each fingerprint at all its anchors."""

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, nodes = (batch.column(i).to_numpy() for i in (0, 1))
            for which, anchors in anchors_of(prints, max_distance):
                columns = anchors, prints[which], nodes[which]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor", "fingerprint", "node"])

    return prints.select("fingerprint", "node").mapInArrow(replicate, "anchor long, fingerprint long, node long")


def in_cells(rows: DataFrame) -> DataFrame:
    """Split anchors with many rows into parts, and let every part meet every other one in a cell of its own.

    ``side`` is null where all rows of a cell are compared, else it tells the two parts apart.
    """
    parts = F.ceil(F.col("n") / CELL_ROWS).cast("int").alias("parts")
    crowded = rows.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > CELL_ROWS).select("anchor", parts)
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    # The part itself, then each other part, in the cell of the smaller and the larger number.
    meetings = F.transform(
        others, lambda p: F.struct(F.least(own, p).alias("a"), F.greatest(own, p).alias("b"), F.when(own != p, own < p).alias("side"))
    )
    alone = F.array(F.struct(F.lit(0).alias("a"), F.lit(0).alias("b"), F.lit(None).cast("boolean").alias("side")))
    dealt = rows.join(crowded, "anchor", "left").select("*", F.inline(F.when(F.col("parts").isNull(), alone).otherwise(meetings)))
    return dealt.select(F.xxhash64("anchor", "a", "b").alias("cell"), "side", "fingerprint", "node")


def spanning_links(some: np.ndarray, others: np.ndarray, some_nodes, other_nodes, max_distance: int) -> Iterator[tuple]:
    """Links that connect all that is within ``max_distance``; far fewer than the close pairs in a dense cell."""
    label, step = np.arange(len(others)), max(1, (1 << 20) // len(others))
    for at in range(0, len(some), step):
        part = some[at : at + step, None]
        close = (np.bitwise_count(part ^ others) <= max_distance) & (part != others)
        for i in np.flatnonzero(close.any(axis=1)):
            roots = np.unique(label[close[i]])
            yield from ((some_nodes[at + i], other_nodes[r]) for r in roots)
            if len(roots) > 1:
                label[np.isin(label, roots)] = roots[0]


def links_within(prints: DataFrame, max_distance: int) -> DataFrame:
    """``a, b``: links that connect all ``node`` whose ``fingerprint`` differ in at most ``max_distance`` bits."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in runs_of_rows(batches):
            side = cell.column(1).to_numpy(zero_copy_only=False)
            bits, nodes = cell.column(2).to_numpy().view(np.uint64), cell.column(3).to_numpy()
            one, other = (side == True, side == False) if cell.column(1).null_count == 0 else (slice(None),) * 2
            found = list(spanning_links(bits[one], bits[other], nodes[one], nodes[other], max_distance)) if len(bits[other]) else []
            if found:
                a, b = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    rows = in_cells(at_anchors(prints, max_distance))
    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest ``doc_id`` reachable over close fingerprints.

    Equal fingerprints are one node, so exact copies cost nothing further.  Null
    and empty texts have fingerprint 0.  A row without ``doc_id`` links nothing,
    but gets the component of its fingerprint.  Repeated rows stay; other columns
    are ignored; an empty table gives an empty result.
    """
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "simhash")
    fingerprints(docs, shingle_words).write.parquet(path)
    prints = spark.read.schema("doc_id long, fingerprint long").parquet(path)
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    components = connected_components(links_within(nodes.where("node IS NOT NULL"), max_distance))
    groups = nodes.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: that with the smallest ``doc_id``, or without one if none has an id.

    Groups follow from the texts alone, so different texts under one id, and texts without an id, are kept as any others.
    Null and empty texts are one group, of repeated rows one stays, and an empty table gives an empty one.  All columns
    are kept, whatever their names.
    """
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "simhash")
    # Hashes of the id and the text name a row; rows alike in both are copies.
    own_id, own_text = free_names(docs, "_id", "_text")
    keyed = docs.withColumns({own_id: F.xxhash64("doc_id"), own_text: F.xxhash64("text")})
    hashed = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("_id"), F.xxhash64("text").alias("_text"))
    fingerprints(hashed, shingle_words, "_id", "_text").write.parquet(path)
    prints = spark.read.schema("doc_id long, fingerprint long, _id long, _text long").parquet(path)
    nodes = prints.select("fingerprint", F.col("fingerprint").alias("node")).distinct()
    components = connected_components(links_within(nodes, max_distance))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_text", "_id")).alias("first")
    by_print = prints.groupBy("fingerprint").agg(first)
    groups = by_print.join(components, by_print["fingerprint"] == components["node"], "left")
    chosen = groups.groupBy(F.coalesce("component", "fingerprint")).agg(F.min("first").alias("first")).select("first._id", "first._text")
    copies = prints.groupBy("_id", "_text").count()
    kept = chosen.join(copies, ["_id", "_text"]).select(F.col("_id").alias(own_id), F.col("_text").alias(own_text), "count")
    once, repeated = (
        keyed.join(kept.where(condition).drop("count"), [own_id, own_text], "left_semi") for condition in ("count = 1", "count > 1")
    )
    return once.unionByName(repeated.dropDuplicates([own_id, own_text])).select(*docs.columns)
