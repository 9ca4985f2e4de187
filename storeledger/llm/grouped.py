"""Groups of rows that follow one another in a task's Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def runs_of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each run of two or more rows with the same first column, also where it crosses batches.

    The first column holds integers without nulls.  Only one batch and one run are held at a time.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        edges = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
        if held and held[0].column(0)[0].as_py() != keys[0]:
            yield from _joined(held)
            held = []
        held.append(batch.slice(0, edges[1]))
        if len(edges) > 2:  # the first run has ended, the last one may go on
            yield from _joined(held)
            for i in np.flatnonzero(np.diff(edges[1:-1]) > 1) + 1:
                yield batch.slice(edges[i], edges[i + 1] - edges[i])
            held = [batch.slice(edges[-2])]
    yield from _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if sum(part.num_rows for part in parts) > 1:
        yield pa.concat_batches(parts) if len(parts) > 1 else parts[0]
