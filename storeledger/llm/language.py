"""Languages of a text as a mixture: which ones it holds, in what proportions.

Every language has a distribution over letter trigrams.  A text's trigrams are
taken as drawn from a mixture of languages whose proportions are found by
expectation-maximisation.  A further language always fits a little better, so
each one has to raise the log-likelihood by more than a penalty to be kept.
"""

from __future__ import annotations

import functools
import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS = 1 << 15
SPACE = 32
#: Trigrams read at once, so that a very long text needs no more memory than a short one.
CHUNK = 1 << 18


@functools.cache
def letter_table() -> np.ndarray:
    """Each code point as itself if it is a letter, else as a space."""
    return np.array([c if chr(c).isalpha() else SPACE for c in range(sys.maxunicode + 1)], np.uint32)


def trigram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the letter trigrams of ``text``, and how often each occurs; empty without a letter."""
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(text), CHUNK):
        piece = f" {text[at : at + CHUNK + 2]} " if at == 0 else text[at : at + CHUNK + 2] + " "
        points = np.frombuffer(piece.lower().encode("utf-32-le", "replace"), np.uint32)
        letters = letter_table()[points]
        a, b, c = letters[:-2], letters[1:-1], letters[2:]
        mixed = (a * np.uint32(0x9E3779B1) ^ b * np.uint32(0x85EBCA77) ^ c * np.uint32(0xC2B2AE3D)) >> np.uint32(17)
        counts += np.bincount(mixed[(b != SPACE)], minlength=BUCKETS)
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets]


@dataclass(frozen=True)
class LanguageModel:
    """Trigram distributions, one row for each of ``languages``."""

    languages: list[str]
    probabilities: np.ndarray
    penalty: float = 1.0
    rounds: int = 25

    def _fit(self, chances: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
        """Proportions of the languages behind the rows of ``chances``, and the log-likelihood they reach."""
        shares, total = np.full(len(chances), 1 / len(chances)), counts.sum()
        for _ in range(self.rounds if len(chances) > 1 else 0):
            new = shares * (chances @ (counts / (shares @ chances))) / total
            settled = np.abs(new - shares).max() < 1e-3
            shares = new
            if settled:
                break
        return shares, float(counts @ np.log(shares @ chances))

    def mixture(self, text: str) -> dict[str, float]:
        """The text's languages and their proportions, largest first; empty if it has no letter."""
        buckets, counts = trigram_counts(text)
        if not len(buckets) or not self.languages:
            return {}
        chances = self.probabilities[:, buckets]
        cost = self.penalty * math.log(1 + counts.sum())
        single = np.log(chances) @ counts
        chosen, shares, best = np.array([single.argmax()]), np.ones(1), single.max()
        shares_of_all, bound = self._fit(chances, counts)
        order = np.argsort(-shares_of_all, kind="stable")
        # No set of languages fits better than all of them, so most texts need no further fit.
        size = 2
        while size <= len(order) and bound - cost * (size - 1) > best:
            tried = order[:size]
            fitted, likelihood = self._fit(chances[tried], counts)
            if likelihood - cost * (size - 1) > best:
                chosen, shares, best = tried, fitted, likelihood - cost * (size - 1)
            size += 1
        ranked = np.argsort(-shares, kind="stable")
        return {self.languages[chosen[i]]: float(shares[i]) for i in ranked}


def fit_languages(docs: DataFrame, docs_per_language: int = 4000, smoothing: float = 0.1) -> LanguageModel:
    """Learn trigram distributions from the whole texts of rows with a non-null ``lang``.

    About ``docs_per_language`` documents of each language are used, chosen by a
    hash of their id and text, which bounds the cost of fitting however large the
    table, and however many copies of one text it holds.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text", F.xxhash64("doc_id", "text").alias("draw"))
    sizes = {r["lang"]: r["count"] for r in docs.where("lang IS NOT NULL").groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS)))
    wanted = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, docs_per_language / sizes[k]))])
    sample = labelled.where(F.pmod("draw", F.lit(1_000_000)) < wanted[F.col("lang")] * 1_000_000).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                buckets, counts = trigram_counts(text)
                totals.setdefault(lang, np.zeros(BUCKETS, np.int64))[buckets] += counts
        for lang, counts in totals.items():
            buckets = np.flatnonzero(counts)
            columns = pa.array([lang] * len(buckets), pa.string()), pa.array(buckets), pa.array(counts[buckets])
            yield pa.RecordBatch.from_arrays(list(columns), ["lang", "bucket", "n"])

    counted = sample.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counted.toArrow()  # at most BUCKETS rows for each language
    totals = np.full((len(languages), BUCKETS), smoothing)
    rows = np.array([languages.index(x) for x in table["lang"].to_pylist()], int)
    totals[rows, table["bucket"].to_numpy()] += table["n"].to_numpy()
    return LanguageModel(languages, totals / totals.sum(axis=1, keepdims=True))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``languages`` (language to proportion) of each whole ``text``.

    ``lang_pred`` is the language with the largest proportion and ``score`` that
    proportion.  A text that is null or has no letter gets ``und``, score 0 and no
    languages.  Every row of ``docs`` gives one row; only ``doc_id`` and ``text``
    are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS numbers for each language

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.mixture(text.as_py() or "") for text in batch.column(1)]
            columns = (
                batch.column(0),
                pa.array([next(iter(m), UNDETERMINED) for m in found], pa.string()),
                pa.array([next(iter(m.values()), 0.0) for m in found], pa.float64()),
                pa.array([list(m.items()) for m in found], pa.map_(pa.string(), pa.float64())),
            )
            yield pa.RecordBatch.from_arrays(list(columns), ["doc_id", "lang_pred", "score", "languages"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double, languages map<string,double>")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, set aside by their ids to test the model; false without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def with_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` in one or more languages, found with a model that their own ``lang`` labels teach.

    Texts that are null or have no letter go.  Without labels to learn from, all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_languages(docs.where(~is_held_out())))

    def has_language(text: str) -> bool:
        return bool(shared.value.mixture(text) if shared.value.languages else len(trigram_counts(text)[0]))

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([has_language(text.as_py() or "") for text in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(known, docs.schema)
