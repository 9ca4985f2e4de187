"""Remove lines that many documents share, keeping each in the document with the largest id.

Line hashes live in sorted runs.  Documents come in batches, newest ids first: a
batch anti-joins its line hashes with the runs, and what is new becomes a run of
its own together with the document that keeps the line.  Hashes that are already
in a run only add to its number of documents.  Whenever ``fan_in`` runs of a
level have gathered, they are merged into one run of the next level, so that a
batch meets few runs however many batches came before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.common import free_names, new_run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\x0c\r"
HASH = ["h1", "h2"]


def line_keys(lines: Column) -> Column:
    """Each line without blanks at its ends and with A-Z in lower case."""

    def lowered(line: Column) -> Column:
        is_ascii = F.octet_length(line) == F.char_length(line)
        return F.when(is_ascii, F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))

    return F.transform(F.transform(lines, lambda line: F.btrim(line, F.lit(BLANKS))), lowered)


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


class LineRuns:
    """The runs of line hashes and the keeper of each line, under one folder."""

    def __init__(self, spark: SparkSession, folder: str, fan_in: int = 3):
        self.spark, self.folder, self.fan_in = spark, folder, fan_in
        self.levels: list[list[str]] = [[]]
        self.counts: list[str] = []
        self.written = 0

    def _write(self, df: DataFrame) -> str:
        path = f"{self.folder}/run-{self.written}"
        self.written += 1
        df.write.parquet(path)
        return path

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.parquet(*paths)

    def add_batch(self, lines: DataFrame) -> None:
        """Take in ``h1, h2, doc_id`` rows of documents whose ids are all below those of earlier batches."""
        holders = lines.groupBy(*HASH).agg(F.max("doc_id").alias("keeper"), F.count_distinct("doc_id").alias("n_docs"))
        self.counts.append(self._write(holders))
        fresh = self._read(self.counts[-1:]).select(*HASH, "keeper")
        for level in self.levels:
            for run in level:
                fresh = fresh.join(self._read([run]).select(*HASH), HASH, "left_anti")
        self._add_run(0, self._write(fresh.sortWithinPartitions(*HASH)))

    def _add_run(self, level: int, run: str) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fan_in:
            merged = self._read(self.levels[level]).repartition(*HASH).sortWithinPartitions(*HASH)
            self.levels[level] = []
            self._add_run(level + 1, self._write(merged))

    def common_lines(self, min_docs: int) -> DataFrame:
        """``h1, h2, keeper`` of lines found in at least ``min_docs`` documents."""
        common = self._read(self.counts).groupBy(*HASH).agg(F.sum("n_docs").alias("n")).where(F.col("n") >= min_docs)
        runs = self._read([run for level in self.levels for run in level])
        # Written, so that a later join meets a plain table and can split the lines that very many documents hold.
        return self._read([self._write(runs.join(common.select(*HASH), HASH))])


def hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Each line of at least ``min_chars`` characters as ``doc_id, copy, pos, h1, h2``; ``copy`` tells texts of one id apart."""
    keyed = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.xxhash64("text").alias("copy"), F.posexplode(line_keys(lines_of(F.col("text")))).alias("pos", "key")
    )
    return keyed.where(F.char_length("key") >= min_chars).select(
        "doc_id", "copy", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")
    )


def without_positions(lines: Column, positions: Column) -> Column:
    """``lines`` less those at the 0-based ``positions``, put together from the stretches between them."""
    ordered = F.array_sort(positions)
    starts = F.concat(F.array(F.lit(0)), F.transform(ordered, lambda p: p + 1))
    ends = F.concat(ordered, F.array(F.size(lines)))
    return F.flatten(F.zip_with(starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)))


def drop_common_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4, counts: tuple[str, str] | None = ("n_lines", "n_dropped")
) -> DataFrame:
    """``docs`` with shared lines taken out of ``text``, plus how many lines each text had and how many it lost.

    Lines whose keys (see ``line_keys``) have ``min_chars`` characters and occur in
    ``min_docs`` documents stay only in the document with the largest ``doc_id``;
    all other lines stay as they are.  A null text is one empty line.  Rows that
    repeat a ``doc_id`` count as one document, and rows without a ``doc_id`` are
    passed through.  An empty table gives an empty one.  Other columns are kept,
    whatever their names, but for those that ``counts`` names; without ``counts``
    no column is added.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "line-dedup")
    quantiles = docs.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01) if batches > 1 else []
    bounds = sorted({int(q) for q in quantiles})
    batch = reduce(lambda column, bound: column + (F.col("doc_id") <= bound).cast("int"), bounds, F.lit(0))
    hashed_lines(docs, min_chars).withColumn("batch", batch).write.partitionBy("batch").parquet(f"{folder}/lines")
    lines = spark.read.schema("doc_id long, copy long, pos int, h1 long, h2 long, batch int").parquet(f"{folder}/lines")

    runs = LineRuns(spark, folder)
    for number in range(len(bounds) + 1):
        runs.add_batch(lines.where(F.col("batch") == number))

    doc, copy, positions = free_names(docs, "_doc", "_copy", "_positions")
    dropped = (
        lines.join(runs.common_lines(min_docs), HASH)
        .where(F.col("doc_id") != F.col("keeper"))
        .groupBy(F.col("doc_id").alias(doc), F.col("copy").alias(copy))
        .agg(F.collect_set("pos").alias(positions))
    )
    same = (F.col("doc_id") == F.col(doc)) & (F.xxhash64("text") == F.col(copy))
    # The one-element array gives the split text a name inside the lambda, so it is split once.
    kept = F.transform(F.array(lines_of(F.col("text"))), lambda all_lines: without_positions(all_lines, F.col(positions)))
    found = docs.join(dropped, same, "left")
    if counts:
        found = found.withColumn(counts[0], F.size(lines_of(F.col("text"))).cast("long"))
        found = found.withColumn(counts[1], F.coalesce(F.size(positions), F.lit(0)).cast("long"))
    text = F.when(F.col(positions).isNull(), F.col("text")).otherwise(F.array_join(kept[0], "\n"))
    return found.withColumn("text", text).drop(doc, copy, positions)
