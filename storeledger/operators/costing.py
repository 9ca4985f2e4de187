"""First in, first out: what the units that left the warehouses had cost.

A product's units in and its units out are numbered in the order of their
movements, and the nth unit out is the nth unit in.  A movement covers a stretch
of these numbers, so stretches of both sides are laid over one another.  That is
done in blocks of ``BLOCK_UNITS`` numbers, which bounds the rows that meet
however often a product moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.operators.inventory import movement_type
from storeledger.operators.ordering import exclusive_prefix_sum

BLOCK_UNITS = 20_000
MOVEMENT_ORDER = ["transaction_date", "transaction_time", "transaction_id", "type", "unit_cost"]


def unit_stretches(tx: DataFrame) -> DataFrame:
    """Movements with the numbers of their units: ``product_id, outgoing, start, end, total`` and ``MOVEMENT_ORDER``.

    Receipts, returns and adjustments bring units in, picks and write-offs take them
    out, and a negative quantity does the opposite.  Equal movements count as one
    with all their units.
    """
    quantity = F.col("quantity").cast("long")
    takes_out = F.when(F.col("type").isin("PICK", "WRITE_OFF"), quantity > 0).when(F.col("type").isin("RECEIVE", "RETURN", "ADJUST"), quantity < 0)
    moved = tx.where("product_id IS NOT NULL AND quantity != 0").withColumn("type", movement_type())
    moved = moved.withColumn("outgoing", takes_out).where("outgoing IS NOT NULL")
    counted = moved.groupBy("product_id", "outgoing", *MOVEMENT_ORDER).agg(F.sum(F.abs(quantity)).alias("units"))
    numbered = exclusive_prefix_sum(counted, ["product_id", "outgoing"], MOVEMENT_ORDER, "units", "start", "total")
    return numbered.withColumn("end", F.col("start") + F.col("units"))


def matched_units(stretches: DataFrame, block_units: int = BLOCK_UNITS) -> DataFrame:
    """``product_id, units, came, went``: runs of units with the movement that brought them in and that which took them out.

    ``came`` and ``went`` are structs of date, type and cost, null where there is no such movement.
    """
    start, end = F.col("start"), F.col("end")
    block = F.explode(F.sequence(F.floor(start / block_units), F.floor((end - 1) / block_units))).alias("block")
    movement = F.struct("transaction_date", "type", "unit_cost")
    first = F.greatest(start, F.col("block") * block_units)
    # A mark where a movement's units begin in the block, and one where a side's units end for good.
    marks = F.array(
        F.struct(first.alias("at"), movement.alias("movement"), F.lit(True).alias("given")),
        F.when((end == F.col("total")) & (F.floor(end / block_units) == F.col("block")), F.struct(end.alias("at"), movement.alias("movement"), F.lit(False).alias("given"))),
    )
    placed = stretches.select("*", block).select("product_id", "block", "outgoing", F.inline(F.array_compact(marks)))

    in_block = Window.partitionBy("product_id", "block").orderBy("at")
    until_now = in_block.rowsBetween(Window.unboundedPreceding, 0)

    def latest(outgoing: bool) -> Column:
        return F.last(F.when(F.col("outgoing") == outgoing, F.struct("given", "movement")), ignorenulls=True).over(until_now)

    # Marks at one place leave runs of no units between them; the last of them knows both sides.
    runs = placed.select(
        "product_id",
        (F.coalesce(F.lead("at").over(in_block), (F.col("block") + 1) * block_units) - F.col("at")).alias("units"),
        *[latest(outgoing).alias(name) for name, outgoing in (("came", False), ("went", True))],
    )
    return runs.where("units > 0").select("product_id", "units", *[F.when(F.col(f"{c}.given"), F.col(f"{c}.movement")).alias(c) for c in ("came", "went")])


def fifo_costs(matched: DataFrame) -> DataFrame:
    """Units out and their cost by product, month and kind of movement."""
    cost = F.col("came.unit_cost")
    return (
        matched.where("went IS NOT NULL")
        .groupBy("product_id", F.trunc("went.transaction_date", "month").alias("month"), F.col("went.type").alias("transaction_type"))
        .agg(
            F.sum("units").alias("units"),
            F.coalesce(F.sum(F.when(cost.isNull(), F.col("units"))), F.lit(0)).alias("uncosted_units"),
            F.coalesce(F.sum(F.col("units").cast("decimal(18,0)") * cost), F.lit(0)).cast(T.DecimalType(20, 2)).alias("cost"),
        )
    )


def stock_layers(matched: DataFrame) -> DataFrame:
    """Units still in stock by product and what they had cost."""
    left = matched.where("went IS NULL AND came IS NOT NULL")
    return left.groupBy("product_id", F.col("came.unit_cost").alias("unit_cost")).agg(F.sum("units").alias("units"))
