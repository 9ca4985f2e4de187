"""The sale-event topic as a streaming source.

Live runs read Kafka.  Offline, a snapshot of the topic (a table of
event_offset, topic_partition, received_at, value) is laid out as Parquet
folders in offset order and replayed with the file source, one folder per
micro-batch, which gives the same columns and the same ordering guarantees.
A folder has as many files as its events need, so that many tasks share a
micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.common import child_names
from storeledger.schemas import TOPIC_SCHEMA

#: Events that one task writes to a file and decodes.
EVENTS_PER_FILE = 50_000

#: Events that a micro-batch of a replay has at most, or a few more where offsets have gaps.
EVENTS_PER_MICRO_BATCH = 500_000

#: About how many offsets are looked at to cut a topic with gaps into ranges.
OFFSETS_TO_CUT_BY = 100_000


def kafka_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic and expose records in the topic layout.

    Needs the Kafka connector on the classpath.  ``max_offsets_per_trigger``
    bounds the size of each micro-batch.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        F.col("offset").alias("event_offset"),
        F.col("partition").alias("topic_partition"),
        F.col("timestamp").cast("timestamp_ntz").alias("received_at"),
        F.col("value"),
    )


def replay_micro_batches(records: DataFrame, least: int = 1) -> int:
    """How many micro-batches to replay ``records`` in, so that a micro-batch does not grow with the snapshot.

    This bounds what a task reads and holds, as ``max_offsets_per_trigger`` does for a live topic.
    """
    return max(least, -(-records.count() // EVENTS_PER_MICRO_BATCH))


def _data_files(spark: SparkSession, folder: str) -> int:
    return sum(name.startswith("part-") for name in child_names(spark, folder))


def _range_starts(records: DataFrame, lo: int, hi: int, n: int, chunks: int) -> list[int]:
    """First offsets of ``chunks`` ranges that cover a topic's ``n`` records.

    The ranges have the same width, unless gaps would crowd more than a micro-batch's events into one;
    then they have about the same number of events.  The same records always give the same ranges.
    """
    width = max(1, -(-(hi - lo + 1) // chunks))
    offset = F.col("event_offset")
    fullest = records.groupBy(F.call_function("div", offset - lo, F.lit(width))).count().agg(F.max("count")).first()[0]
    if fullest <= EVENTS_PER_MICRO_BATCH:
        return [lo + i * width for i in range(chunks)]
    picked = records.where(F.pmod(F.xxhash64(offset), F.lit(1 + n // OFFSETS_TO_CUT_BY)) == 0).select(offset)
    offsets = sorted(r[0] for r in picked.collect())
    step = -(-len(offsets) // chunks)
    return [lo, *[offsets[i * step] if i * step < len(offsets) else hi + 1 for i in range(1, chunks)]]


def stage_topic_files(
    spark: SparkSession,
    records: DataFrame,
    folder: str,
    chunks: int = 8,
    start_chunk: int = 0,
    end_chunk: int | None = None,
    events_per_file: int = EVENTS_PER_FILE,
) -> list[str]:
    """Write topic records as ``chunks`` offset ranges, one Parquet folder per range, oldest first.

    Each range is a separate write so that file modification times follow
    offset order, which the file source uses to order micro-batches.  All
    ranges have the same number of files, so that a micro-batch of that many
    files is one range.
    ``start_chunk``/``end_chunk`` stage only part of the ranges, to let a
    topic grow between runs.
    """
    records = records.select(*TOPIC_SCHEMA.names)
    bounds = records.agg(F.min("event_offset").alias("lo"), F.max("event_offset").alias("hi"), F.count("*").alias("n")).first()
    if bounds is None or bounds["lo"] is None:
        return []
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    starts = [*_range_starts(records.where("event_offset IS NOT NULL"), lo, hi, int(bounds["n"]), chunks), hi + 1]
    files = -(-int(bounds["n"]) // (chunks * events_per_file))
    written = []
    for i in range(start_chunk, chunks if end_chunk is None else end_chunk):
        a, b = starts[i], starts[i + 1]
        part = f"{folder.rstrip('/')}/chunk-{i:05d}"
        chunk = records.where((F.col("event_offset") >= a) & (F.col("event_offset") < b))
        (chunk.coalesce(1) if files == 1 else chunk.repartition(files)).write.mode("error").parquet(part)
        for _ in range(files - _data_files(spark, part)):  # a range with few events leaves some tasks without a file
            spark.createDataFrame([], TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(part)
        written.append(part)
    return written


def topic_file_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Replay staged topic files as a stream, one offset range or ``files_per_trigger`` files per micro-batch."""
    folder = folder.rstrip("/")
    if files_per_trigger is None:
        staged = [name for name in child_names(spark, folder) if name.startswith("chunk-")]
        files_per_trigger = _data_files(spark, f"{folder}/{staged[0]}") if staged else 1
    return (
        spark.readStream.schema(TOPIC_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(f"{folder}/chunk-*")
    )
