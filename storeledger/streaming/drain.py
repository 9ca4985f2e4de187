"""Run a streaming query until its source has been quiet for a while or a stop is requested.

The watch runs outside the micro-batch callback, on the query's progress
reports, because a stateless query does not call its sink while idle.
"""

from __future__ import annotations

import os
import threading
import time
from dataclasses import dataclass

from pyspark.sql.streaming import StreamingQuery

DEFAULT_IDLE_SECONDS = 120.0


@dataclass
class DrainResult:
    reason: str  # 'idle', 'requested' or 'terminated'
    batches: int
    input_rows: int
    seconds: float


def _field(obj, name: str):
    if obj is None:
        return None
    if isinstance(obj, dict):
        return obj.get(name)
    return getattr(obj, name, None)


def run_until_idle(
    query: StreamingQuery,
    idle_seconds: float = DEFAULT_IDLE_SECONDS,
    poll_seconds: float = 0.5,
    stop_event: threading.Event | None = None,
    stop_file: str | None = None,
) -> DrainResult:
    """Stop ``query`` once no input rows arrived for ``idle_seconds``, or when
    ``stop_event`` is set or ``stop_file`` exists; then wait for it to end cleanly.
    A micro-batch in progress counts as activity, so a slow batch is never
    cut short.  A query that fails re-raises its error."""
    started = time.monotonic()
    last_input = started
    seen: set[int] = set()
    rows = 0
    reason = "terminated"
    while query.isActive:
        for p in query.recentProgress:
            bid = _field(p, "batchId")
            if bid is None or bid in seen:
                continue
            n = int(_field(p, "numInputRows") or 0)
            if n > 0:  # an idle report carries the id of the batch to come
                seen.add(bid)
                rows += n
                last_input = time.monotonic()
        status = query.status
        # A trigger that only looks for new input is active too, but has no data.
        if _field(status, "isTriggerActive") and _field(status, "isDataAvailable"):
            last_input = time.monotonic()
        now = time.monotonic()
        if (stop_event is not None and stop_event.is_set()) or (stop_file and os.path.exists(stop_file)):
            reason = "requested"
            break
        if now - last_input >= idle_seconds:
            reason = "idle"
            break
        time.sleep(poll_seconds)
    if query.isActive:
        query.stop()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return DrainResult(reason, len(seen), rows, round(time.monotonic() - started, 3))
