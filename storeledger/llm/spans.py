"""Spans found in whole texts, one result row per document."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN_LIST = "array<struct<kind:string,start:int,end:int,score:double>>"
_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
)


class Span(NamedTuple):
    """A half-open range of code points in a text, with the finder's confidence."""

    kind: str
    start: int
    end: int
    score: float = 1.0


def find_spans(docs: DataFrame, make_finder: Callable[[], Callable[[str], list[Span]]]) -> DataFrame:
    """``doc_id`` and ``spans`` for every row of ``docs``.

    ``make_finder`` runs once in each task and returns the function that reads one
    text.  A null text counts as empty; rows are neither merged nor dropped.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = make_finder()
        for batch in batches:
            found = [[s._asdict() for s in find(text.as_py() or "")] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _SPANS)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"doc_id long, spans {SPAN_LIST}")


def count_of(kind: str) -> Column:
    """Number of a row's spans of one kind."""
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def listing(kinds: tuple[str, ...]) -> Column:
    """A row's spans of ``kinds`` as ``kind:start:end``, comma-joined by start, then by the order of ``kinds``."""
    order = F.array(*map(F.lit, kinds))
    chosen = F.filter("spans", lambda s: F.array_contains(order, s["kind"]))
    keyed = F.transform(
        chosen, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s["end"], s["kind"].alias("kind"))
    )
    return F.array_join(
        F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
