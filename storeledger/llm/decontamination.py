"""Find benchmark items in documents, exact or lightly changed.

An item is compared with windows of a document that are as long as the item.
Windows and items have SimHash fingerprints over weighted word shingles; a
multi-index over blocks of the items' fingerprints returns every item within the
radius of a window, and the weighted similarity of the shingles then decides.
Only windows that hold enough shingles of items are looked at, since others
cannot be similar to one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")
BLOCKS = 8
#: Characters of benchmark text that one pass over the documents holds in each task.
PASS_CHARS = 16_000_000
#: Windows, and pairs of a window and an item, compared at once, so that a very long text needs little memory.
WINDOWS, WINDOW_ITEMS = 1 << 14, 1 << 23
LEAKS = "doc_id long, item_id long, similarity double, first_word int, n_words int"


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def shingle_hashes(words: list[str], size: int) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(" ".join(words[i : i + size])) for i in range(len(words) - size + 1)], "<u8")


def window_prints(hashes: np.ndarray, length: int) -> np.ndarray:
    """SimHash of each run of ``length`` shingles; a repeated shingle weighs as often as it occurs."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.int32)
    sums = np.concatenate([np.zeros((1, 64), np.int32), bits.cumsum(axis=0, dtype=np.int32)])
    return np.packbits(2 * (sums[length:] - sums[:-length]) > length, axis=1, bitorder="little").view("<u8").ravel()


class HammingIndex:
    """Fingerprints by their blocks; finds all within ``radius`` bits of a query.

    Of ``BLOCKS`` blocks, one differs by at most ``radius // BLOCKS`` bits, so it is
    enough to compare the entries that are that close in some block.
    """

    def __init__(self, prints: np.ndarray, radius: int):
        self.prints, self.radius = prints, radius
        blocks = prints.view(np.uint8).reshape(-1, BLOCKS)
        values = np.arange(256, dtype=np.uint8)
        self.near = [np.bitwise_count(values[:, None] ^ blocks[:, b]) <= radius // BLOCKS for b in range(BLOCKS)]

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the query and of the entry, for each pair within the radius."""
        blocks = queries.view(np.uint8).reshape(-1, BLOCKS)
        query, entry = np.nonzero(reduce(np.logical_or, (self.near[b][blocks[:, b]] for b in range(BLOCKS))))
        close = np.bitwise_count(queries[query] ^ self.prints[entry]) <= self.radius
        return query[close], entry[close]


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Shared weight of two bags of shingles over their joint weight."""
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared)


class ItemScanner:
    """Benchmark items, ready to be looked for in documents."""

    def __init__(self, items: list[tuple[int | None, str]], shingle_words: int, min_similarity: float, radius: int):
        self.min_similarity = min_similarity
        self.vocabulary: dict[str, int] = {}
        self.groups: dict[tuple[int, int], list[tuple[tuple, np.ndarray]]] = defaultdict(list)
        owners: dict[int, dict[int, set]] = defaultdict(lambda: defaultdict(set))
        for item_id, text in items:
            words = words_of(text)
            if words:
                size = min(shingle_words, len(words))
                group = size, len(words) - size + 1
                # Items without an id are told apart by their texts.
                key = (1, text) if item_id is None else (0, item_id)
                self.groups[group].append((key, shingle_hashes(words, size)))
                ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words])
                for code in self._codes(ids, size)[1].tolist():
                    owners[size][code].add(group[1])
        self.lengths = {size: dict(codes) for size, codes in owners.items()}
        self.codes = {size: np.array(sorted(codes), np.uint64) for size, codes in owners.items()}
        self.indexes = {
            group: HammingIndex(np.array([window_prints(h, len(h))[0] for _, h in members]), radius)
            for group, members in self.groups.items()
        }
        self.shingles = {group: np.unique(np.concatenate([h for _, h in members])) for group, members in self.groups.items()}
        self.bags = {group: [Counter(h.tolist()) for _, h in members] for group, members in self.groups.items()}

    @staticmethod
    def _codes(ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and codes of the runs of ``size`` words that all occur in some item."""
        known = np.concatenate([[0], np.cumsum(ids > 0)])
        places = np.flatnonzero(known[size:] - known[:-size] == size)
        codes = np.zeros(len(places), np.uint64)
        for i in range(size):
            codes = codes * np.uint64(0x9E3779B97F4A7C15) + ids[places + i].astype(np.uint64)
        return places, codes

    def leaks(self, text: str | None) -> list[tuple[int | None, float, int, int]]:
        """``item_id, similarity, first_word, n_words`` of the best window for each item found."""
        words, best = words_of(text), {}
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
        for size, known in self.codes.items():
            if len(words) < size:
                continue
            places, codes = self._codes(ids, size)
            at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
            hits = known[at] == codes
            seeds: dict[int, list[int]] = defaultdict(list)
            for place, code in zip(places[hits].tolist(), codes[hits].tolist(), strict=True):
                for length in self.lengths[size][code]:
                    seeds[length].append(place)
            for length, found in seeds.items():
                for start, end in _stretches(found, length, len(words) - size + 1):
                    hashes = shingle_hashes(words[start : end + size - 1], size)
                    for similarity, key, first in self._compare(hashes, (size, length)):
                        found_now = similarity, -(start + first), min(length, len(hashes)) + size - 1
                        best[key] = max(best.get(key, found_now), found_now)
        return [(None if unnamed else name, similarity, -first, n) for (unnamed, name), (similarity, first, n) in sorted(best.items())]

    def _compare(self, hashes: np.ndarray, group: tuple[int, int]) -> Iterator[tuple[float, tuple, int]]:
        length, bags = min(group[1], len(hashes)), self.bags[group]
        # Similar bags share at least this weight, so other windows need no look at the index.
        least = self.min_similarity * (length + group[1]) / (1 + self.min_similarity) - 1e-6
        known = np.concatenate([[0], np.cumsum(np.isin(hashes, self.shingles[group]))])
        promising = known[length:] - known[:-length] >= least
        step = min(WINDOWS, 1 + WINDOW_ITEMS // len(bags))
        for at in range(0, len(hashes) - length + 1, step):
            chosen = np.flatnonzero(promising[at : at + step])
            if not len(chosen):
                continue
            part = hashes[at : at + step + length - 1]
            windows, entries = self.indexes[group].find(window_prints(part, length)[chosen])
            for first, entry in zip(chosen[windows].tolist(), entries.tolist(), strict=True):
                similarity = weighted_similarity(Counter(part[first : first + length].tolist()), bags[entry])
                if similarity >= self.min_similarity:
                    yield similarity, self.groups[group][entry][0], at + first


def _stretches(seeds: list[int], length: int, end: int) -> Iterator[tuple[int, int]]:
    """Runs of shingles that cover every window of ``length`` with a seed in it; ``seeds`` ascend."""
    start, stop = None, None
    for seed in seeds:
        low, high = max(0, seed - length + 1), min(end, seed + length)
        if start is None:
            start, stop = low, high
        elif low <= stop:
            stop = high
        else:
            yield start, stop
            start, stop = low, high
    if start is not None:
        yield start, stop


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, min_similarity: float = 0.8, radius: int = 20
) -> DataFrame:
    """One row for each document and benchmark item that it contains, with the best window's place.

    Words are compared in lower case without punctuation.  An item with fewer
    than ``shingle_words`` words has one shingle, the whole item; a document
    shorter than an item is compared whole.  Null and empty texts contain
    nothing, items that repeat under one id are found once, each text without an
    id is reported with a null ``item_id``, and rows of ``docs``
    that repeat are reported as often as they occur.  At the similarity limit
    fingerprints differ in about 10 bits, and in ``radius`` bits or less for all
    but about one in ten thousand windows.

    A pass over ``docs`` holds at most about ``PASS_CHARS`` characters of items;
    a larger benchmark takes several passes.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    names = [column.split()[0] for column in LEAKS.split(", ")]

    def scan_for(items: list[tuple[int | None, str]]):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            scanner = ItemScanner(items, shingle_words, min_similarity, radius)
            for batch in batches:
                rows = [
                    (doc_id.as_py(), *leak)
                    for doc_id, text in zip(batch.column(0), batch.column(1), strict=True)
                    for leak in scanner.leaks(text.as_py())
                ]
                if rows:
                    kinds = pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32()
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True), kinds)), names)

        return scan

    return reduce(DataFrame.union, (texts.mapInArrow(scan_for(items), LEAKS) for items in item_passes(benchmark)))


def item_passes(benchmark: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """``item_id, text`` of the benchmark in parts of at most about ``PASS_CHARS`` characters; one part at least."""
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    passes = 1 + (items.agg(F.sum(F.char_length("text"))).first()[0] or 0) // PASS_CHARS
    part = F.xxhash64("item_id", F.when(F.col("item_id").isNull(), F.col("text")))  # all texts of an id together
    for number in range(passes):
        yield [tuple(r) for r in items.where(F.pmod(part, F.lit(passes)) == number).collect()]


def without_leaks(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, min_similarity: float = 0.8, radius: int = 20
) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item (see ``benchmark_leaks``), with all their columns."""

    def clean_of(items: list[tuple[int | None, str]]):
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            scanner = ItemScanner(items, shingle_words, min_similarity, radius)
            for batch in batches:
                yield batch.filter(pa.array([not scanner.leaks(text.as_py()) for text in batch.column("text")], pa.bool_()))

        return clean

    return reduce(lambda kept, items: kept.mapInArrow(clean_of(items), docs.schema), item_passes(benchmark), docs)
