"""Sale events: decode and validate topic records, split them into headers and
line items, assemble sales back into events, and encode events as JSON.

Payloads are parsed once into a VARIANT, which keeps JSON numbers exact (so
money rounds half-up from the digits as written) and matches field names
case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.functions.times import parse_iso_local_datetime, time_of_day_text

MONEY = T.DecimalType(10, 2)
FRACTION = T.DecimalType(5, 2)
_EXACT = "decimal(38,18)"
_INTEGRAL = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"
_JSON_SPACE = " \t\n\r"

# Quarantine reasons, in the order they are tested.
REASONS = (
    "empty",
    "malformed",
    "missing_sale_id",
    "bad_sale_time",
    "bad_dept_id",
    "missing_amount",
    "duplicate_sale_id",
)

HEADER_COLUMNS = (
    "sale_id",
    "customer_id",
    "employee_id",
    "sale_date",
    "sale_time",
    "dept_id",
    "subtotal",
    "tax",
    "total",
    "payment_method",
    "store_id",
    "register_id",
    "items_count",
)

ITEM_COLUMNS = ("sale_id", "product_id", "quantity", "unit_price", "discount_percent", "item_total")

ARCHIVE_ITEM = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("discount_percent", T.DoubleType()),
        T.StructField("item_total", T.DoubleType()),
    ]
)

# What the archive files hold: each event as it was sent, with its place in the topic.
ARCHIVE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("event_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("event", T.VariantType()),
    ]
)

# Main fields of an archived event.
ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("event_offset", T.LongType()),
        T.StructField("sale_id", T.StringType()),
        T.StructField("sale_time", T.StringType()),
        T.StructField("dept_id", T.LongType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("items", T.ArrayType(ARCHIVE_ITEM)),
    ]
)


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _money(v: Column, name: str, dtype: T.DecimalType = MONEY) -> Column:
    return F.round(F.try_variant_get(v, f"$.{name}", _EXACT), dtype.scale).try_cast(dtype)


def _once(*cols: Column) -> Column:
    """Evaluate ``cols`` once per row as new columns.

    A one-element ``inline`` is a generator, and predicates are never pushed
    below it, so later filters refer to these columns instead of re-deriving
    them (a filter gets no common-subexpression elimination).
    """
    return F.inline(F.array(F.struct(*cols)))


def decode_events(topic: DataFrame) -> DataFrame:
    """Parse and validate topic records.

    Adds ``payload`` (the bytes as UTF-8, invalid bytes replaced by U+FFFD),
    ``v`` (the parsed VARIANT, null unless a JSON object), ``sale_ts``
    (timestamp_ntz of sale_time) and ``reason``: the first failing rule, null
    for a valid event.  Duplicates are judged later, against other events.
    Each payload is parsed exactly once.
    """
    keys = ["event_offset", "topic_partition", "received_at"]
    raw, text, v = F.col("value").cast("string"), F.col("_text"), F.col("v")
    # Each step names what the next one uses more than once.
    df = topic.select(*keys, _once(F.make_valid_utf8(raw).alias("payload"), F.coalesce(F.is_valid_utf8(raw), F.lit(False)).alias("_utf8")))
    df = df.select(*keys, "payload", "_utf8", _once(F.btrim("payload", F.lit(_JSON_SPACE)).alias("_text")))
    is_object = text.startswith("{") & text.endswith("}") & F.col("_utf8")
    df = df.select(
        *keys,
        "payload",
        _once((text.isNull() | (F.length(text) == 0)).alias("_empty"), F.try_parse_json(F.when(is_object, text)).alias("v")),
    )
    sid, stime, dept = F.col("_sid"), F.col("_stime"), F.col("_dept")
    df = df.select(
        *keys,
        "payload",
        "_empty",
        "v",
        _once(
            _field(v, "sale_id").alias("_sid"),
            F.when(_kind(_field(v, "sale_time")) == "STRING", F.try_variant_get(v, "$.sale_time", "string")).alias("_stime"),
            _field(v, "dept_id").alias("_dept"),
        ),
    )
    df = df.select(
        *keys,
        "payload",
        "_empty",
        "v",
        _once(
            ((_kind(sid) == "STRING") & (F.length(F.try_variant_get(sid, "$", "string")) > 0)).alias("_sid_ok"),
            parse_iso_local_datetime(stime).alias("sale_ts"),
            (
                dept.isNull()
                | F.is_variant_null(dept)
                | (F.coalesce(_kind(dept).rlike(_INTEGRAL), F.lit(False)) & F.try_variant_get(dept, "$", "int").isNotNull())
            ).alias("_dept_ok"),
            F.coalesce(
                _kind(_field(v, "subtotal")).rlike(_NUMERIC)
                & _kind(_field(v, "tax")).rlike(_NUMERIC)
                & _kind(_field(v, "total")).rlike(_NUMERIC),
                F.lit(False),
            ).alias("_amounts_ok"),
        ),
    )
    reason = (
        F.when(F.col("_empty"), "empty")
        .when(v.isNull(), "malformed")
        .when(~F.coalesce(F.col("_sid_ok"), F.lit(False)), "missing_sale_id")
        .when(F.col("sale_ts").isNull(), "bad_sale_time")
        .when(~F.coalesce(F.col("_dept_ok"), F.lit(False)), "bad_dept_id")
        .when(~F.col("_amounts_ok"), "missing_amount")
    )
    return df.select(*keys, "payload", "v", "sale_ts", reason.alias("reason"))


def valid_events(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull())


def header_columns(v: Column, sale_ts: Column) -> list[Column]:
    """The sales_fact columns of one valid event."""

    def s(name: str) -> Column:
        return F.try_variant_get(v, f"$.{name}", "string").alias(name)

    return [
        s("sale_id"),
        s("customer_id"),
        s("employee_id"),
        F.to_date(sale_ts).alias("sale_date"),
        time_of_day_text(sale_ts).alias("sale_time"),
        F.try_variant_get(v, "$.dept_id", "int").alias("dept_id"),
        _money(v, "subtotal").alias("subtotal"),
        _money(v, "tax").alias("tax"),
        _money(v, "total").alias("total"),
        s("payment_method"),
        s("store_id"),
        s("register_id"),
        F.try_variant_get(v, "$.items_count", "int").alias("items_count"),
    ]


def event_headers(decoded: DataFrame) -> DataFrame:
    """One header row per valid event, keyed by event_offset and topic_partition; the items list is dropped."""
    return valid_events(decoded).select(
        "event_offset", "topic_partition", *header_columns(F.col("v"), F.col("sale_ts")), "received_at", "sale_ts"
    )


def event_items(decoded: DataFrame) -> DataFrame:
    """One row per element of each valid event's items list.

    A null, absent or empty list gives no row; a null element gives a row of
    nulls apart from event_offset and sale_id.
    """
    ev = valid_events(decoded).select(
        "event_offset",
        F.try_variant_get("v", "$.sale_id", "string").alias("sale_id"),
        F.explode(F.try_variant_get("v", "$.items", "array<variant>")).alias("e"),
    )
    e = F.col("e")
    return ev.select(
        "event_offset",
        "sale_id",
        F.try_variant_get(e, "$.product_id", "string").alias("product_id"),
        F.try_variant_get(e, "$.quantity", "int").alias("quantity"),
        _money(e, "unit_price").alias("unit_price"),
        _money(e, "discount_percent", FRACTION).alias("discount_percent"),
        _money(e, "item_total").alias("item_total"),
    )


def first_per_sale(valid: DataFrame) -> DataFrame:
    """Marks ``first_of_sale``: true for the smallest event_offset of each sale_id,
    in the smallest topic_partition where several partitions share that offset.

    The minimum is a map-side-combined aggregate and is joined back on offset
    and partition, which together name one event, so a sale_id reused by many
    events never lands in one task.
    """
    event = F.struct("event_offset", "topic_partition")
    firsts = valid.groupBy("sale_id").agg(F.min(event).alias("_event")).select("_event", F.lit(True).alias("first_of_sale"))
    marked = valid.withColumn("_event", event).join(firsts, "_event", "left").drop("_event")
    return marked.withColumn("first_of_sale", F.coalesce("first_of_sale", F.lit(False)))


def _strict(v: Column, name: str, kind: str, dtype: str) -> Column:
    f = _field(v, name)
    if kind == "string":
        ok = _kind(f) == "STRING"
    elif kind == "integral":
        ok = _kind(f).rlike(_INTEGRAL)
    else:
        ok = _kind(f).rlike(_NUMERIC)
    return F.when(ok, F.try_variant_get(f, "$", dtype))


def whole_events(decoded: DataFrame) -> DataFrame:
    """Every record whose payload is a JSON object, with all fields of the event as they were sent."""
    return decoded.where(F.col("v").isNotNull()).select(
        "event_offset", "topic_partition", "received_at", F.col("v").alias("event")
    )


def from_whole_events(events: DataFrame) -> DataFrame:
    """Accepted events of ``whole_events`` in the form of decoded events, for ``event_headers`` and ``event_items``."""
    sent = parse_iso_local_datetime(F.try_variant_get("event", "$.sale_time", "string"))
    return events.withColumn("sale_ts", sent).withColumn("reason", F.lit(None).cast("string")).withColumnRenamed("event", "v")


def archive_records(decoded: DataFrame) -> DataFrame:
    """The main fields of every record whose payload is a JSON object.

    Items stay nested; a field of the wrong JSON type is null.
    """
    v = F.col("v")

    def item(e: Column) -> Column:
        return F.when(
            ~F.is_variant_null(e),
            F.struct(
                _strict(e, "product_id", "string", "string").alias("product_id"),
                _strict(e, "quantity", "integral", "bigint").alias("quantity"),
                _strict(e, "unit_price", "number", "double").alias("unit_price"),
                _strict(e, "discount_percent", "number", "double").alias("discount_percent"),
                _strict(e, "item_total", "number", "double").alias("item_total"),
            ),
        )

    items = F.try_variant_get(v, "$.items", "array<variant>")
    return decoded.where(v.isNotNull()).select(
        "event_offset",
        _strict(v, "sale_id", "string", "string").alias("sale_id"),
        _strict(v, "sale_time", "string", "string").alias("sale_time"),
        _strict(v, "dept_id", "integral", "bigint").alias("dept_id"),
        _strict(v, "payment_method", "string", "string").alias("payment_method"),
        F.transform(items, item).alias("items"),
    )


def _nest_lines(merged: DataFrame, items: DataFrame) -> DataFrame:
    line = F.struct(
        F.col("product_id"),
        F.col("quantity").cast("int").alias("quantity"),
        F.col("unit_price").cast(MONEY).alias("unit_price"),
        F.col("discount_percent").cast(FRACTION).alias("discount_percent"),
        F.col("item_total").cast(MONEY).alias("item_total"),
    )
    nested = items.groupBy("sale_id").agg(F.sort_array(F.collect_list(line)).alias("items"))
    empty = F.array().cast(T.ArrayType(line_type()))
    return merged.join(nested, "sale_id", "left").withColumn("items", F.coalesce("items", empty))


def assemble_sale_events(merged: DataFrame, items: DataFrame) -> DataFrame:
    """Nest each merged sale's lines under its header: the inverse of the header/item split.

    Lines keep repeats and are sorted by all five fields, nulls first; a sale
    without lines gets an empty list.  items_count is the list's size.
    """
    out = _nest_lines(merged, items)
    return out.select(*HEADER_COLUMNS[:-1], F.size("items").cast("int").alias("items_count"), "items")


def line_type() -> T.StructType:
    return T.StructType(
        [
            T.StructField("product_id", T.StringType()),
            T.StructField("quantity", T.IntegerType()),
            T.StructField("unit_price", MONEY),
            T.StructField("discount_percent", FRACTION),
            T.StructField("item_total", MONEY),
        ]
    )


def encode_sale_events(merged: DataFrame, items: DataFrame) -> DataFrame:
    """Merged sales with their lines as JSON sale events (sale_id, value).

    Only sales with a date and a valid time are encoded.  sale_time is
    written as an ISO local date-time with microseconds, null fields as JSON
    null, lines sorted by product_id then quantity (then the other fields),
    and items_count is the sale's own count of lines, so decoding the value
    returns the sale.
    """
    sales = merged.where(F.col("sale_date").isNotNull() & F.col("sale_time").isNotNull())
    events = _nest_lines(sales, items)
    body = F.struct(
        "sale_id",
        "customer_id",
        "employee_id",
        F.concat(F.col("sale_date").cast("string"), F.lit("T"), F.col("sale_time")).alias("sale_time"),
        "dept_id",
        "subtotal",
        "tax",
        "total",
        "payment_method",
        "store_id",
        "register_id",
        "items_count",
        "items",
    )
    return events.select("sale_id", F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))
