"""Token-id matrices for training: fixed rows of ids with segment boundaries and positions.

Documents become byte-level token ids, each closed by an end id.  A document
longer than a row is split into full rows and a remainder, losing nothing.
Remainders and short documents are packed by best-fit decreasing: the longest
goes first, always into the row with the least room that still holds it.  A
segment tree over the possible amounts of room finds that row.  Everything
happens in the task that reads the text, in buffers of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from storeledger.llm.tokens import BYTE_VOCABULARY, chunk_encoder, vocabulary_path

ROWS = (
    "row_id long, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<long>, doc_starts array<long>, n_tokens int"
)
_TYPES = pa.schema(
    [
        ("row_id", pa.int64()),
        ("input_ids", pa.binary()),
        ("position_ids", pa.binary()),
        ("cu_seqlens", pa.list_(pa.int32())),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_starts", pa.list_(pa.int64())),
        ("n_tokens", pa.int32()),
    ]
)

#: A document's id, the number of its ids before this segment, and the segment's ids.
Segment = tuple[int | None, int, np.ndarray]


class RoomTree:
    """Open rows by the room they have left; finds the least room of at least a given size.

    A node counts the open rows below it, so a search goes up until a subtree to
    the right holds a row, then down to that subtree's leftmost one.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def push(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def pop_at_least(self, size: int) -> tuple[int, int] | None:
        """The room and number of the best-fitting row, taken out of the tree."""
        node = size + self.leaves
        while not self.counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.rows[room].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indexes of ``lengths`` (none above ``capacity``) by the row they are put into."""
    tree, rows = RoomTree(capacity), []
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = tree.pop_at_least(lengths[item])
        if found is None:
            found = capacity, len(rows)
            rows.append([])
        room, row = found
        rows[row].append(item)
        if room > lengths[item]:
            tree.push(room - lengths[item], row)
    return rows


def packed_rows(documents: Iterable[tuple[int | None, np.ndarray]], length: int, buffer_tokens: int) -> Iterator[list[Segment]]:
    """Rows of segments; short pieces are packed whenever ``buffer_tokens`` ids have gathered."""
    waiting: list[Segment] = []
    tokens = 0
    for doc_id, ids in documents:
        full = len(ids) // length * length
        for start in range(0, full, length):
            yield [(doc_id, start, ids[start : start + length])]
        if full < len(ids):
            waiting.append((doc_id, full, ids[full:]))
            tokens += len(ids) - full
        if tokens >= buffer_tokens:
            yield from _packed(waiting, length)
            waiting, tokens = [], 0
    yield from _packed(waiting, length)


def _packed(segments: list[Segment], length: int) -> Iterator[list[Segment]]:
    for row in best_fit_decreasing([len(ids) for _, _, ids in segments], length):
        yield [segments[i] for i in row]


def token_rows(
    docs: DataFrame,
    length: int = 2048,
    end_id: int = 50256,
    vocabulary: str | None = None,
    buffer_tokens: int = 1 << 22,
) -> DataFrame:
    """One row of the id matrix per record, holding every id of every document once.

    ``docs`` needs ``doc_id`` and ``text``.  ``input_ids`` and ``position_ids`` are
    ``length`` little-endian uint16 values; unused places hold ``end_id`` and
    position 0.  ``cu_seqlens`` starts at 0 and has the end of each segment;
    positions restart at 0 in every segment.  ``doc_ids`` and ``doc_starts`` say
    where a segment comes from, so that documents can be put together again.  A
    null or empty text has only its end id, repeated rows are written as often as
    they occur, and an empty table gives no rows.
    """
    path = vocabulary or vocabulary_path(BYTE_VOCABULARY)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, end = chunk_encoder(path).encode, end_id.to_bytes(2, "little")
        documents = (
            (doc_id.as_py(), np.frombuffer(encode(text.as_py()) + end, "<u2"))
            for batch in batches
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True)
        )
        first, records = TaskContext.get().partitionId() << 33, []
        for number, segments in enumerate(packed_rows(documents, length, buffer_tokens)):
            records.append(_record(first + number, segments, length, end_id))
            if len(records) == 1000:
                yield pa.RecordBatch.from_pylist(records, _TYPES)
                records = []
        if records:
            yield pa.RecordBatch.from_pylist(records, _TYPES)

    return docs.select("doc_id", "text").mapInArrow(rows, ROWS)


def _record(row_id: int, segments: list[Segment], length: int, end_id: int) -> dict:
    ids, positions = np.full(length, end_id, "<u2"), np.zeros(length, "<u2")
    ends = [0]
    for _, _, part in segments:
        ids[ends[-1] : ends[-1] + len(part)] = part
        positions[ends[-1] : ends[-1] + len(part)] = np.arange(len(part))
        ends.append(ends[-1] + len(part))
    return {
        "row_id": row_id,
        "input_ids": ids.tobytes(),
        "position_ids": positions.tobytes(),
        "cu_seqlens": ends,
        "doc_ids": [doc_id for doc_id, _, _ in segments],
        "doc_starts": [start for _, start, _ in segments],
        "n_tokens": ends[-1],
    }
