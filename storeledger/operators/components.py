"""Connected components of a large undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.common import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``: ids of one type); a component is named by its smallest node.

    Each round ties the larger neighbours of every node to its smallest
    neighbour, then does the same among the smaller ones, until every component
    is a star around its smallest node.  The number of rounds grows with the
    logarithm of the graph's diameter.  A round only takes minima and equi-joins,
    and its result is written to the shared job folder, so nothing is gathered
    in one place and lost executors cost one round at most.  Links with a null
    end and links of a node to itself are ignored; repeated links count once.
    """
    spark, folder = links.sparkSession, new_run_dir(links.sparkSession, "components")

    def settled(edges: DataFrame, number: int) -> tuple[DataFrame, tuple]:
        edges.write.parquet(f"{folder}/{number}")
        written = spark.read.schema(edges.schema).parquet(f"{folder}/{number}")
        digest = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        return written, tuple(written.agg(F.count("*"), digest).first())

    ordered = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges, state = settled(ordered.where("u > v").distinct(), 0)
    before, number = None, 0
    while state != before and state[0]:
        number += 1
        both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        before = state
        edges, state = settled(small.union(least).distinct(), number)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
