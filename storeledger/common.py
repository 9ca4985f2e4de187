"""Session-level helpers: scratch folders, table access and column utilities."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LANDING_TABLES = (
    "departments",
    "warehouses",
    "suppliers",
    "products",
    "customers",
    "employees",
    "sales_raw",
    "sale_items_raw",
    "inventory_transactions",
)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job state.

    It is the session's ``spark.checkpoint.dir`` or the checkpoint directory
    already set on its context; a session with neither gets a folder under
    ``spark.sql.warehouse.dir``.  On a cluster that must not be a local folder,
    which executors would each have for themselves.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_job_state"
        if root.startswith(("file:", "/")) and not sc.master.startswith("local"):
            raise RuntimeError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root, unique to this run."""
    return f"{shared_root(spark)}/storeledger/{name}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in ``path``, none if it is absent."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath)) if fs.exists(jpath) else []


@contextmanager
def default_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a session setting for a while, unless it is set already."""
    if key in {r["key"] for r in spark.sql("SET").collect()}:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


@contextmanager
def least_shuffle_partitions(spark: SparkSession, least: int) -> Iterator[None]:
    """Deal shuffles out over at least ``least`` partitions for a while, so that a task's share stays small."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(max(least, int(before))))
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def largest_file_split(spark: SparkSession, most: int) -> Iterator[None]:
    """Let a task read at most ``most`` bytes of a table's files for a while, so that what it sums up by key stays small."""
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    in_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    spark.conf.set(key, f"{min(most, in_bytes(before))}b")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with underscores added until no column of ``df`` has it, whatever its case."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found


def null_safe_key(*cols: str | Column) -> Column:
    """Key parts joined by '|', a null part written as empty."""
    return F.concat_ws("|", *[F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols])


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Hint ``df`` for broadcast only after counting that it has at most ``max_rows`` rows;
    a larger side is left to the planner (shuffle join, re-planned by AQE)."""
    return F.broadcast(df) if df.count() <= max_rows else df


def run_concurrently(tasks: dict, max_workers: int = 4) -> dict:
    """Run independent Spark actions from several driver threads (the scheduler
    interleaves their jobs); returns each task's result and re-raises the first failure."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
