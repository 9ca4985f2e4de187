"""Sale-event ingest: one ``foreachBatch`` fan-out per micro-batch.

Each micro-batch is decoded once and persisted, then written to folders
``<table>/stream_id=S/batch_id=N`` under the output root, where S is the id
that the streaming query keeps in its checkpoint:

* ``headers``: one header per newly accepted sale,
* ``items``: the line items of those sales,
* ``quarantine``: every event that is not applied, with a reason,
* ``archive``: every parsed event as JSON with all its fields, items still nested,

plus optional derived tables (unique-sale log, insert-only sales fact
merge, daily metrics, hourly store sales).  Every write overwrites only its
own batch folder, so a micro-batch replayed after a failure or restart
replaces what it wrote before and changes nothing else, and several streams
can share one output.  Offsets live in the
streaming checkpoint; the query is at-least-once and the sinks make it
effectively exactly-once.

A sale is accepted from its event with the smallest offset, unless it is
stored already, by an earlier micro-batch, another stream or a batch load.
The stream's own sales are remembered in Spark's keyed state store: the stream
carries one more row for each sale id that it meets for the first time, so a
micro-batch costs the same however many sales are stored.  Sales of batch loads
and of other streams are looked up in their tables, with a broadcast semi-join
restricted to the micro-batch's key range so that Parquet statistics skip files
of unrelated ranges.
"""

from __future__ import annotations

from concurrent.futures import Future
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from storeledger.common import bounded_broadcast, child_names, default_conf, run_concurrently, table_exists
from storeledger.operators import events as E

HEADER_OUT = E.HEADER_COLUMNS
ITEM_OUT = E.ITEM_COLUMNS

ARCHIVE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# The micro-batch that wrote a row, from the names of its folders.
BATCH_COLUMNS = (T.StructField("stream_id", T.StringType()), T.StructField("batch_id", T.LongType()))

# Stored tables are read with declared schemas, so no footer is read to infer them.
STORED_SCHEMAS = {
    "headers": T.StructType(
        [T.StructField("sale_id", T.StringType()), *BATCH_COLUMNS]
    ),
}

#: Set on the rows that tell of a sale id met for the first time, and on no event.
NEW_SALE = "new_sale_id"

#: Keeps state on local disk, and only its changes in the checkpoint, so it may outgrow memory.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def with_new_sales(topic_stream: DataFrame) -> DataFrame:
    """The decoded events of a topic stream, and a row with ``NEW_SALE`` for each sale id without an earlier valid event."""
    decoded = E.decode_events(topic_stream)
    sale_id = F.try_variant_get("v", "$.sale_id", "string").alias(NEW_SALE)
    return decoded.unionByName(E.valid_events(decoded).select(sale_id).dropDuplicates([NEW_SALE]), allowMissingColumns=True)


class InjectedFailure(RuntimeError):
    """Raised on purpose between two writes of a micro-batch (failure drills)."""


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of one stream; batch ids start at 0 in every stream."""

    stream_id: str
    batch_id: int

    @property
    def folder(self) -> str:
        return f"stream_id={self.stream_id}/batch_id={self.batch_id}"

    @property
    def load_id(self) -> str:
        return f"stream-{self.stream_id}-{self.batch_id:09d}"

    def holds_row(self) -> Column:
        """True for stored rows that this micro-batch wrote."""
        return (F.col("stream_id") == self.stream_id) & (F.col("batch_id") == self.batch_id)


@dataclass
class IngestOptions:
    archive: bool = True
    known_sales: DataFrame | None = None  # sales stored by batch loads: their events are quarantined
    sales_fact_root: str | None = None  # insert-only merge into this sales fact table
    daily_metrics: bool = False
    hourly_store_sales: bool = False
    stock: DataFrame | None = None  # product_id, stock, reorder_level before the stream: sales lower it and raise alerts
    late_after_seconds: int = 2 * 3600
    broadcast_key_limit: int = 2_000_000  # largest micro-batch whose keys are broadcast
    archive_file_bytes: int = 32 * 1024 * 1024  # of payloads; one task writes a file
    fail_after_headers_in_batch: int | None = None
    view_name: str | None = "sales_stream"  # the decoded micro-batch, exposed to SQL while it is processed
    batches_seen: list = field(default_factory=list)


class SaleEventIngest:
    """Fan-out of the sale-event topic into header, item, quarantine and archive tables."""

    def __init__(self, spark: SparkSession, out_root: str, options: IngestOptions | None = None):
        self.spark = spark
        self.root = out_root.rstrip("/")
        self.opt = options or IngestOptions()
        self.events_seen = 0

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def batch_path(self, table: str, mb: MicroBatch) -> str:
        return f"{self.path(table)}/{mb.folder}"

    def _stored(self, table: str, mb: MicroBatch) -> DataFrame | None:
        p = self.path(table)
        if not table_exists(self.spark, p):
            return None
        schema = STORED_SCHEMAS.get(table)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(p).where(~mb.holds_row())

    def read(self, table: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(table))
        return df.drop("stream_id", "batch_id")

    def read_archive(self) -> DataFrame:
        """The main fields of every archived event."""
        return E.archive_records(self.read_archived_events().withColumnRenamed("event", "v"))

    def read_archived_events(self) -> DataFrame:
        """Every archived event with all its fields, its place in the topic and the micro-batch that wrote it."""
        schema = T.StructType([*E.ARCHIVE_FILE_SCHEMA, *BATCH_COLUMNS])
        return self.spark.read.schema(schema).options(**ARCHIVE_OPTIONS).json(self.path("archive"))

    def archived_batches(self) -> list[MicroBatch]:
        """The micro-batches that have an archive, of all streams."""
        root = self.path("archive")
        streams = [name.removeprefix("stream_id=") for name in child_names(self.spark, root) if name.startswith("stream_id=")]
        return [
            MicroBatch(stream, int(name.removeprefix("batch_id=")))
            for stream in streams
            for name in child_names(self.spark, f"{root}/stream_id={stream}")
            if name.startswith("batch_id=")
        ]

    def restore_from(self, source: SaleEventIngest) -> None:
        """Write the header and item tables again from the archive and the quarantine of ``source``.

        Archived events that are not in quarantine are the accepted ones.  Each
        micro-batch is restored by itself, from what it wrote and to its own folder.
        So what a task reads does not grow with the archive, restoring again
        replaces the same files, and a stream can go on from there.
        """
        place = ["event_offset", "topic_partition"]
        archived = source.read_archived_events()
        quarantined = self.spark.read.parquet(source.path("quarantine"))

        def restore(mb: MicroBatch) -> None:
            rejected = quarantined.where(mb.holds_row()).select(*place)
            events = archived.where(mb.holds_row()).join(bounded_broadcast(rejected, self.opt.broadcast_key_limit), place, "left_anti")
            accepted = E.from_whole_events(events)
            headers = E.event_headers(accepted).select(*HEADER_OUT, *place, "received_at")
            headers.write.mode("overwrite").parquet(self.batch_path("headers", mb))
            E.event_items(accepted).select(*ITEM_OUT).write.mode("overwrite").parquet(self.batch_path("items", mb))

        run_concurrently({mb: (lambda mb=mb: restore(mb)) for mb in source.archived_batches()})

    # -- one micro-batch -------------------------------------------------
    def process_batch(self, batch: DataFrame, batch_id: int, stream_id: str = "direct") -> None:
        """Apply one micro-batch of topic records; calling it again with the same ids replaces what it wrote.

        Without a stream there is no state, so earlier sales are looked up in the stored headers.
        """
        decoded = E.decode_events(batch).persist()
        try:
            self._apply(decoded, None, MicroBatch(stream_id, batch_id))
        finally:
            decoded.unpersist()

    def _apply_stateful(self, batch: DataFrame, mb: MicroBatch) -> None:
        """Apply one micro-batch of ``with_new_sales``, which is evaluated once."""
        rows = batch.persist()
        try:
            decoded = rows.where(F.col(NEW_SALE).isNull()).drop(NEW_SALE)
            self._apply(decoded, rows.where(F.col(NEW_SALE).isNotNull()).select(F.col(NEW_SALE).alias("sale_id")), mb)
        finally:
            rows.unpersist()

    def _apply(self, decoded: DataFrame, new_sales: DataFrame | None, mb: MicroBatch) -> None:
        sid = F.when(F.col("reason").isNull(), F.try_variant_get("v", "$.sale_id", "string"))
        bounds = decoded.agg(
            F.count(F.lit(1)).alias("n"),
            F.min(sid).alias("lo"),
            F.max(sid).alias("hi"),
            F.sum(F.octet_length("payload")).alias("payload_bytes"),
        ).first()
        if bounds is None or bounds["n"] == 0:
            return
        self.opt.batches_seen.append(mb.batch_id)
        self.events_seen += int(bounds["n"])
        if self.opt.view_name:
            decoded.createOrReplaceTempView(self.opt.view_name)
        self._process(decoded, new_sales, mb, bounds)

    def _keys_join(self, keys: DataFrame, n: int) -> DataFrame:
        """The micro-batch's keys for a semi-join against stored keys.

        Broadcast when the batch is within the configured bound (its size was
        just counted); beyond it the join shuffles and AQE re-plans at run time.
        """
        return F.broadcast(keys) if n <= self.opt.broadcast_key_limit else keys

    def _process(self, decoded: DataFrame, new_sales: DataFrame | None, mb: MicroBatch, bounds) -> None:
        valid = E.valid_events(decoded).withColumn("sale_id", F.try_variant_get("v", "$.sale_id", "string"))
        ranked = E.first_per_sale(valid).persist()
        firsts = ranked.where("first_of_sale").select("sale_id")

        n = int(bounds["n"])
        seen = self._stored_sales(firsts, new_sales is not None, mb, n, bounds["lo"], bounds["hi"])
        if new_sales is not None:
            earlier = firsts.join(self._keys_join(new_sales, n), "sale_id", "left_anti")
            seen = earlier if seen is None else earlier.union(seen).distinct()
        elif seen is None:
            seen = firsts.limit(0)
        seen = seen.withColumn("_seen", F.lit(True))
        # seen holds at most the batch's own keys, so it is as small as the micro-batch.
        flagged = ranked.join(self._keys_join(seen, n), "sale_id", "left").withColumn(
            "_accepted", F.col("first_of_sale") & F.col("_seen").isNull()
        ).persist()
        accepted = flagged.where("_accepted")

        headers = accepted.select(
            "event_offset", "topic_partition", *E.header_columns(F.col("v"), F.col("sale_ts")), "received_at", "sale_ts"
        )
        # Sorted by sale_id so that file statistics let later key-range lookups skip this batch.
        headers.select(*HEADER_OUT, "event_offset", "topic_partition", "received_at").sortWithinPartitions("sale_id").write.mode(
            "overwrite"
        ).parquet(self.batch_path("headers", mb))
        if self.opt.fail_after_headers_in_batch == mb.batch_id:
            self.opt.fail_after_headers_in_batch = None
            raise InjectedFailure(f"stopped after the header write of batch {mb.batch_id}")

        lines = E.event_items(
            accepted.select("event_offset", "topic_partition", "received_at", "payload", "v", "sale_ts", "reason")
        )
        items = lines.select(*ITEM_OUT)
        rejected = flagged.where(~F.col("_accepted")).select(
            "event_offset", "topic_partition", "received_at", F.lit("duplicate_sale_id").alias("reason"), "payload"
        )
        invalid = decoded.where(F.col("reason").isNotNull()).select(*rejected.columns)

        # Everything after the header write depends only on this batch and its headers.
        writes = {
            "items": lambda: items.write.mode("overwrite").parquet(self.batch_path("items", mb)),
            "quarantine": lambda: invalid.unionByName(rejected)
            .write.mode("overwrite")
            .parquet(self.batch_path("quarantine", mb)),
        }
        if self.opt.archive:
            files = 1 + int(bounds["payload_bytes"] or 0) // self.opt.archive_file_bytes
            writes["archive"] = lambda: (
                E.whole_events(decoded)
                .coalesce(files)
                .write.mode("overwrite")
                .option("maxRecordsPerFile", -(-n // files))
                .options(**ARCHIVE_OPTIONS)
                .json(self.batch_path("archive", mb))
            )
        if self.opt.known_sales is not None:
            writes["unique_sales"] = lambda: (
                flagged.select("event_offset", "topic_partition", "sale_id", F.col("_accepted").alias("accepted"))
                .write.mode("overwrite")
                .parquet(self.batch_path("unique_sales", mb))
            )
        if self.opt.sales_fact_root:
            writes["sales_fact"] = lambda: self._merge_into_sales_fact(headers, mb, n)
        if self.opt.daily_metrics:
            from storeledger.streaming.metrics import refresh_daily_metrics

            writes["metrics_daily"] = lambda: refresh_daily_metrics(self, headers, mb)
        if self.opt.hourly_store_sales:
            from storeledger.streaming.metrics import write_hourly_partials

            writes["hourly"] = lambda: write_hourly_partials(self, headers, mb)
        if self.opt.stock is not None:
            from storeledger.streaming.stock import follow_stock

            writes["stock"] = lambda: follow_stock(self, lines, headers, mb)
        run_concurrently(writes)
        ranked.unpersist()
        flagged.unpersist()

    def _stored_sales(self, firsts: DataFrame, own_in_state: bool, mb: MicroBatch, n: int, lo, hi) -> DataFrame | None:
        """Which of the micro-batch's sales are stored by batch loads or by micro-batches that the state does not cover."""
        stored = [] if self.opt.known_sales is None else [self.opt.known_sales.select("sale_id")]
        headers = None
        if not own_in_state:
            headers = self._stored("headers", mb)
        elif others := [name for name in child_names(self.spark, self.path("headers")) if name.startswith("stream_id=") and name != mb.folder.split("/")[0]]:
            reader = self.spark.read.schema(STORED_SCHEMAS["headers"]).option("basePath", self.path("headers"))
            headers = reader.parquet(*[f"{self.path('headers')}/{name}" for name in others])
        if headers is not None:
            stored.append(headers.select("sale_id"))
        if not stored or lo is None:
            return None
        candidates = reduce(DataFrame.union, stored).where(F.col("sale_id").between(lo, hi))
        return candidates.join(self._keys_join(firsts, n), "sale_id", "left_semi").distinct()

    def _merge_into_sales_fact(self, headers: DataFrame, mb: MicroBatch, n: int) -> None:
        root = self.opt.sales_fact_root
        # A sale is accepted once in a stream, so only other loads can hold it.
        existing = self.spark.read.parquet(root).where(~F.col("load_id").startswith(f"stream-{mb.stream_id}-"))
        keys = self._keys_join(headers.select("sale_id"), n)
        present = existing.select("sale_id").join(keys, "sale_id", "left_semi").distinct()
        new_rows = headers.join(present, "sale_id", "left_anti").select(*HEADER_OUT)
        new_rows.write.mode("overwrite").parquet(f"{root}/load_id={mb.load_id}")

    # -- running ---------------------------------------------------------
    def start(
        self,
        stream: DataFrame,
        checkpoint: str,
        available_now: bool = True,
        processing_time: str | None = None,
        query_name: str | None = None,
    ) -> StreamingQuery:
        """Start the ingest.  Its stream id is the query's id, which a restart from ``checkpoint`` keeps.

        The ids of accepted sales are kept in RocksDB unless the session names another state store.
        """
        stream_id: Future[str] = Future()

        def apply(batch: DataFrame, batch_id: int) -> None:
            self._apply_stateful(batch, MicroBatch(stream_id.result(), batch_id))

        writer = with_new_sales(stream).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
        if query_name:
            writer = writer.queryName(query_name)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        with default_conf(self.spark, STATE_STORE, ROCKSDB_STATE_STORE):  # a query keeps the settings that it starts with
            query = writer.start()
        stream_id.set_result(str(query.id))
        return query

    def run_to_end(self, stream: DataFrame, checkpoint: str) -> None:
        """Consume everything available now, then stop; failures propagate."""
        q = self.start(stream, checkpoint, available_now=True)
        q.awaitTermination()
        exc = q.exception()
        if exc is not None:
            raise exc
