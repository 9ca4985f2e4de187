"""Parquet tables laid out for lookups by any one of several keys.

Rows follow a Z-order curve over the ranks of their keys, so a file or row group
holds a narrow range of each key, and its minimum and maximum rule it out for
most values.  Bloom filters on the same keys rule out most of the rest.  Spark
applies both while it reads a table with an equality filter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANK_BITS = 8
SAMPLED_ROWS = 50_000


def key_bounds(df: DataFrame, key: str, n_rows: int) -> list:
    """Values that cut the rows into up to 2 ** ``RANK_BITS`` ranges of about equal size, from a sample of bounded size."""
    fraction = min(1.0, SAMPLED_ROWS / max(1, n_rows))
    sample = df.select(key).where(F.col(key).isNotNull()).sample(fraction, seed=17)
    values = sorted(r[0] for r in sample.limit(2 * SAMPLED_ROWS).collect())
    ranges = 1 << RANK_BITS
    return sorted({values[len(values) * i // ranges] for i in range(1, ranges)}) if values else []


def rank_in(key: str, bounds: list) -> Column:
    """How many of the sorted ``bounds`` are at or below the key, found by halving; 0 for null."""

    def within(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(F.col(key) >= F.lit(bounds[middle]), within(middle + 1, high)).otherwise(within(low, middle))

    return within(0, len(bounds))


def z_order(ranks: list[Column]) -> Column:
    """One number from the interleaved bits of several ranks."""
    bits = [
        F.shiftleft(F.shiftright(rank, i).bitwiseAND(1).cast("long"), i * len(ranks) + j)
        for i in range(RANK_BITS)
        for j, rank in enumerate(ranks)
    ]
    return reduce(Column.bitwiseOR, bits)


def write_clustered(df: DataFrame, path: str, keys: list[str], row_group_bytes: int = 32 << 20, files: int | None = None) -> None:
    """Replace the table at ``path`` by ``df``, laid out for equality filters on any of ``keys``."""
    n_rows = df.count()
    placed = df.select("*", *[rank_in(k, key_bounds(df, k, n_rows)).alias(f"_rank_{i}") for i, k in enumerate(keys)])
    z = z_order([F.col(f"_rank_{i}") for i in range(len(keys))])
    laid = placed.withColumn("_z", z)
    laid = laid.repartitionByRange(files, "_z", *keys) if files else laid.repartitionByRange("_z", *keys)
    writer = laid.sortWithinPartitions("_z", *keys).select(*df.columns).write.mode("overwrite")
    writer = writer.option("parquet.block.size", row_group_bytes).option("parquet.bloom.filter.adaptive.enabled", "true")
    for key in keys:
        writer = writer.option(f"parquet.bloom.filter.enabled#{key}", "true")
    writer.parquet(path)
