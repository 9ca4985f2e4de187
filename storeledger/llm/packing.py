"""Pack tokenised documents into fixed windows with minimum bin slack.

Each task tokenises its own documents and packs them while it reads, so the
job has no shuffle and a lost task only repeats its own input.  Documents of a
window or more give full windows straight away; what remains of them, and the
shorter documents, wait in a bounded pool.  For every window the longest
waiting piece is set first and a subset-sum over bitsets finds the multiset of
waiting lengths that fills the rest best.  If no multiset closes the window,
the next piece is cut to close it.  Only a task's last tokens can fall short of
a window; they are cut into sequences whose lengths are powers of two, which
need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.tokens import WORD_VOCABULARY, vocabulary_path, word_encoder

ID_BYTES = 4
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@dataclass
class Piece:
    """Consecutive ids of one document: ``start`` ids of the document come before them."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple[Piece, Piece]:
        at = length * ID_BYTES
        return (
            Piece(self.doc_id, self.start, self.ids[:at], self.doc_tokens),
            Piece(self.doc_id, self.start + length, self.ids[at:], self.doc_tokens),
        )


def closest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum is as close to ``room`` as any choice gets.

    Bit s of ``reached`` says that some choice sums to s.  The bitset before each
    length is kept, and the counts are read back from them.
    """
    reached, layers, within = 1, [], (2 << room) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        layers.append((length, reached))
        for _ in range(min(counts[length], room // length)):
            more = (reached | reached << length) & within
            if more == reached:
                break
            reached = more
        if reached >> room:
            break
    total, taken = reached.bit_length() - 1, {}
    for length, before in reversed(layers):
        while not before >> total & 1:
            total -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


class WindowPacker:
    """Pieces shorter than a window, waiting to be combined."""

    def __init__(self, window: int):
        self.window = window
        self.waiting: dict[int, list[Piece]] = {}
        self.tokens = 0

    def add(self, piece: Piece) -> None:
        if len(piece):
            self.waiting.setdefault(len(piece), []).append(piece)
            self.tokens += len(piece)

    def take(self, length: int) -> Piece:
        pieces = self.waiting[length]
        piece = pieces.pop()
        if not pieces:
            del self.waiting[length]
        self.tokens -= length
        return piece

    def next_window(self) -> list[Piece]:
        """One full window; call it only while a window's worth of tokens waits."""
        chosen = [self.take(max(self.waiting))]
        room = self.window - len(chosen[0])
        fill = closest_fill({n: len(pieces) for n, pieces in self.waiting.items()}, room)
        for length, count in fill.items():
            chosen += [self.take(length) for _ in range(count)]
            room -= length * count
        if room:
            head, rest = self.take(max(self.waiting)).cut(room)
            chosen.append(head)
            self.add(rest)
        return chosen

    def last_sequences(self) -> Iterator[list[Piece]]:
        """The rest, less than a window, as sequences whose lengths are powers of two."""
        rest = [self.take(length) for length in sorted(self.waiting, reverse=True) for _ in self.waiting[length][:]]
        total = sum(map(len, rest))
        while total:
            room = 1 << total.bit_length() - 1
            total -= room
            sequence = []
            while room:
                piece = rest.pop(0)
                if len(piece) > room:
                    piece, left = piece.cut(room)
                    rest.insert(0, left)
                sequence.append(piece)
                room -= len(piece)
            yield sequence


def pack_sequences(documents: Iterable[tuple[int | None, bytes]], window: int, pool_tokens: int) -> Iterator[list[Piece]]:
    """Sequences of pieces for ``(doc_id, ids)`` pairs; at most about ``pool_tokens`` ids wait at a time."""
    packer = WindowPacker(window)
    for doc_id, ids in documents:
        rest = Piece(doc_id, 0, ids, len(ids) // ID_BYTES)
        while len(rest) >= window:
            full, rest = rest.cut(window)
            yield [full]
        packer.add(rest)
        while packer.tokens > pool_tokens:
            yield packer.next_window()
    while packer.tokens >= window:
        yield packer.next_window()
    yield from packer.last_sequences()


def pack_documents(
    docs: DataFrame,
    window: int = 2048,
    end_id: int = 1,
    vocabulary: str | None = None,
    pool_tokens: int = 1 << 21,
) -> DataFrame:
    """One row per piece of a document and its place in a packed sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    document's ids are those of its text, then ``end_id``; a null or empty text
    has only ``end_id``.  Repeated rows are packed as often as they occur, a
    null ``doc_id`` is carried along, and an empty table gives an empty result.
    """
    path = vocabulary or vocabulary_path(WORD_VOCABULARY)
    end = end_id.to_bytes(ID_BYTES, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = word_encoder(path)
        documents = (
            (doc_id.as_py(), encoder.encode(text.as_py()) + end)
            for batch in batches
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True)
        )
        first = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        for number, sequence in enumerate(pack_sequences(documents, window, pool_tokens)):
            offset = 0
            for p in sequence:
                rows.append((p.doc_id, p.start, len(p), zlib.crc32(p.ids), p.doc_tokens, first + number, offset))
                offset += len(p)
            if len(rows) >= 20_000:
                yield _as_batch(rows)
                rows = []
        if rows:
            yield _as_batch(rows)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(pack, PIECES)


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [column.split()[0] for column in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows, strict=True)], names)
