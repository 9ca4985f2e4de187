"""Writing warehouse tables to a relational database over JDBC.

Needs the database's JDBC driver on the classpath.  Writes raise on failure,
as every warehouse write does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeledger.sources.warehouse import WRITE_MODES


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Write ``df`` to a schema-qualified ``table`` in one of the write modes.

    ``num_partitions`` caps concurrent connections (the frame is coalesced to
    it); ``batch_size`` sets rows per insert batch.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    props = {"batchsize": str(batch_size)}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    if num_partitions:
        props["numPartitions"] = str(num_partitions)
        df = df.coalesce(num_partitions)
    df.write.jdbc(url, table, mode=mode, properties=props)


def read_jdbc(spark: SparkSession, url: str, table: str, **props: str) -> DataFrame:
    """Read a table back over JDBC."""
    return spark.read.jdbc(url, table, properties=props)
