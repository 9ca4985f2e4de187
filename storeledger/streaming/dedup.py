"""Bounded-state uniqueness of sale_id with the streaming state store.

The ingest's default rule looks up keys of earlier micro-batches and never
forgets a sale.  This variant keeps each sale_id in the state store only
until the watermark on arrival time passes it, so state stays bounded; a
repeat arriving later than ``delay`` after the first copy is no longer
recognised, and within one micro-batch the copy kept is the one met first.
Use it where repeats are known to arrive close together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.operators import events as E


def unique_sales_within_watermark(topic_stream: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Valid sale headers of a topic stream with repeats of a sale_id dropped while in state."""
    decoded = E.decode_events(topic_stream)
    headers = E.event_headers(decoded).withColumn("arrival", F.col("received_at").cast("timestamp"))
    return headers.withWatermark("arrival", delay).dropDuplicatesWithinWatermark(["sale_id"]).drop("arrival")
