"""Near-duplicate vectors by NN-descent, with every link counted.

Each vector starts with neighbours from a few random buckets, which hold
only part of its close ones.  Then its neighbours' neighbours are tried, and
the closest ones replace worse neighbours, round by round, until few lists change.
Pairs above the threshold are links, and links make components.
A vector in a large group of near copies has more links than its neighbour list
has room for: such a list is enlarged to the whole component, inside which all
pairs are compared in blocks, so link counts are exact there.  An audit compares
a new sample of vectors with all others and adds the links it finds.  If links
between components turn up too often, more buckets and rounds improve the
neighbours further, until an audit passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.common import new_run_dir
from storeledger.llm.grouped import runs_of_rows
from storeledger.operators.components import connected_components

#: Vectors that are compared with each other in one bucket or block.
BUCKET, BLOCK = 256, 2048
#: Sets of buckets that the first search starts from; each further one takes twice as many.
START_SETS = 8
PAIRS = "a long, b long, similarity double"


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Rows of equal length, scaled to length one in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _pairs(a, b, similarity) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(similarity)], ["a", "b", "similarity"])


def starting_buckets(vectors: DataFrame, sets: int, seed: int) -> DataFrame:
    """``bucket, node, embedding``: each vector once for each of ``sets`` sets of buckets.

    The first set deals vectors out at random, so that buckets of the other sets are
    connected and neighbours' neighbours lead from one to the next.
    The others go by random hyperplanes, enough to leave about ``BUCKET`` / 4 of a
    group in a bucket.  Buckets that are crowded are dealt out by a hash that differs
    from set to set.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            planes_of, groups = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            for planes, size in sorted(set(zip(planes_of.tolist(), batch.column(4).to_pylist(), strict=True))):
                at = np.flatnonzero((planes_of == planes) & (batch.column(4).to_numpy() == size))
                part = batch.take(pa.array(at))
                rows = unit_vectors(part.column(1))
                for number in range(sets):
                    normals = np.random.default_rng([seed, number, size]).standard_normal((size, planes))
                    codes = (rows @ normals > 0) @ (1 << np.arange(planes)) * (number > 0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(groups[at]), pa.array(codes), pa.array(np.full(len(at), number)), *part.columns[:2]],
                        ["group", "code", "number", "node", "embedding"],
                    )

    sizes = vectors.groupBy("group").agg(F.greatest(F.lit(1), F.ceil(F.log2(F.count("*") * 4 / BUCKET))).cast("long").alias("planes"))
    rows = vectors.join(sizes, "group").select("node", "embedding", "planes", "group", F.size("embedding").cast("long"))
    dealt = rows.mapInArrow(deal, "group long, code long, number long, node long, embedding array<float>")
    key = ["group", "code", "number"]
    crowded = dealt.groupBy(*key).count().where(F.col("count") > BUCKET)
    part = F.pmod(F.xxhash64("node", "number", F.lit(seed)), F.coalesce(F.ceil(F.col("count") / BUCKET), F.lit(1)))
    return dealt.join(crowded, key, "left").select(F.xxhash64(*key, part).alias("bucket"), "node", "embedding")


def close_pairs(groups: DataFrame, keep: int, threshold: float) -> DataFrame:
    """The ``keep`` closest partners of each vector in each group, and links that join all that is above ``threshold``.

    ``groups`` has the group first, then ``node`` and ``embedding``, and may end with
    ``floor``, the similarity that a partner has to exceed to be of use to the vector.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs_of_rows(batches):
            nodes, rows = group.column(1).to_numpy(), unit_vectors(group.column(2))
            similar = rows @ rows.T
            similar[nodes[:, None] == nodes] = -2
            last = min(keep, len(nodes) - 1)
            best = np.argpartition(-similar, last - 1, axis=1)[:, :last]
            a, b = np.repeat(np.arange(len(nodes)), last), best.ravel()
            floor = group.column(3).to_numpy() if group.num_columns > 3 else np.full(len(nodes), -1.5)
            useful = similar[a, b] > floor[a]
            a, b = a[useful], b[useful]
            first = np.argmax(similar >= threshold, axis=1)
            linked = np.flatnonzero(similar[np.arange(len(nodes)), first] >= threshold)
            a, b = np.concatenate([a, linked]), np.concatenate([b, first[linked]])
            if len(a):
                yield _pairs(nodes[a], nodes[b], similar[a, b])

    return groups.repartition(groups.columns[0]).sortWithinPartitions(groups.columns[0]).mapInArrow(compare, PAIRS)


def closest(pairs: DataFrame, keep: int) -> DataFrame:
    """Each vector's ``keep`` best partners among ``pairs``, which count both ways."""
    both = pairs.union(pairs.select("b", "a", "similarity")).groupBy("a", "b").agg(F.max("similarity").alias("similarity"))
    order = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
    return both.withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep).drop("place")


def neighbourhoods(vectors: DataFrame, neighbours: DataFrame, keep: int) -> DataFrame:
    """``hub, node, embedding, floor``: at every vector, itself, its neighbours and up to ``keep`` that list it."""
    listed_by = closest_listing(neighbours, keep)
    members = (
        neighbours.select(F.col("a").alias("hub"), F.col("b").alias("node"))
        .union(listed_by)
        .union(neighbours.select(F.col("a").alias("hub"), F.col("a").alias("node")))
        .distinct()
    )
    floors = neighbours.groupBy("a").agg(F.when(F.count("*") >= keep, F.min("similarity")).otherwise(-1.5).alias("floor"))
    known = vectors.join(floors, vectors["node"] == floors["a"]).select("node", "embedding", "floor")
    return members.join(known, "node").select("hub", "node", "embedding", "floor")


def closest_listing(neighbours: DataFrame, keep: int) -> DataFrame:
    """``hub, node``: the closest ``keep`` vectors that have ``hub`` as a neighbour."""
    order = Window.partitionBy("b").orderBy(F.desc("similarity"), "a")
    ranked = neighbours.withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep)
    return ranked.select(F.col("b").alias("hub"), F.col("a").alias("node"))


def audited_links(
    vectors: DataFrame, components: DataFrame, threshold: float, sample: int, seed: int
) -> tuple[float, DataFrame]:
    """Compare a sample of vectors with all others: the share of links between components, and those links.

    ``seed`` draws about ``sample`` of all vectors and as many components, each by
    its first vector.  Shares are taken for each vector, then averaged within and
    over components, so that a large group does not outweigh the others.
    """
    spark = vectors.sparkSession
    placed = vectors.join(components, "node", "left").select(
        "node", "group", "embedding", F.coalesce("component", "node").alias("component")
    )
    first = F.col("node") == F.col("component")
    total, parts = placed.agg(F.count("*"), F.count_if(first)).first()
    drawn = F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(max(1, total))) < sample
    drawn_first = first & (F.pmod(F.xxhash64("node", F.lit(-1 - seed)), F.lit(max(1, parts))) < sample)
    chosen = placed.where(drawn | drawn_first).limit(4 * sample)
    queries = [(r["node"], r["group"], r["embedding"]) for r in chosen.select("node", "group", "embedding").collect()]
    held = spark.sparkContext.broadcast(queries)  # at most 4 * sample vectors

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_group: dict[int, list] = {}
        for node, group, row in held.value:
            by_group.setdefault(group, []).append((node, row))
        for batch in batches:
            for group in set(batch.column(2).to_pylist()) & set(by_group):
                part = batch.filter(pa.array(batch.column(2).to_numpy() == group))
                nodes = np.array([node for node, _ in by_group[group]])
                rows = np.array([row for _, row in by_group[group]], np.float64)
                similar = rows / np.linalg.norm(rows, axis=1, keepdims=True) @ unit_vectors(part.column(1)).T
                own = part.column(0).to_numpy()
                a, b = np.nonzero((similar >= threshold) & (nodes[:, None] != own))
                if len(a):
                    yield _pairs(nodes[a], own[b], similar[a, b])

    path = new_run_dir(spark, "embedding-audit")
    vectors.select("node", "embedding", "group").mapInArrow(compare, PAIRS).write.parquet(f"{path}/links")
    links = spark.read.schema(PAIRS).parquet(f"{path}/links")
    of = [components.select(F.col("node").alias(c), F.col("component").alias(f"component_{c}")) for c in "ab"]
    placed_links = links.join(of[0], "a", "left").join(of[1], "b", "left").select(
        *links.columns, F.coalesce("component_a", "a").alias("component"), F.coalesce("component_b", "b").alias("other")
    )
    apart = F.col("component") != F.col("other")
    by_vector = placed_links.groupBy("component", "a").agg(F.avg(apart.cast("int")).alias("missed"))
    by_component = by_vector.groupBy("component").agg(F.avg("missed").alias("missed"))
    missed = by_component.agg(F.avg("missed")).first()[0] or 0.0
    placed_links.where(apart).select(*links.columns).write.parquet(f"{path}/missed")
    return missed, spark.read.schema(PAIRS).parquet(f"{path}/missed")


def links_inside(members: DataFrame, threshold: float) -> DataFrame:
    """``node, links``: for each of ``component, node, embedding, copies`` the vectors of its component above the threshold."""
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = members.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = placed.withColumn("other", others).select(
        "component", "node", "embedding", "copies", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "own"
    )
    cells = rows.select(F.xxhash64("component", "x", "y").alias("cell"), "node", "embedding", "copies", (F.col("own") == F.col("x")).alias("left"), (F.col("x") == F.col("y")).alias("same"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in runs_of_rows(batches):
            nodes, rows, copies = cell.column(1).to_numpy(), unit_vectors(cell.column(2)), cell.column(3).to_numpy()
            linked = rows @ rows.T >= threshold
            np.fill_diagonal(linked, False)
            left, same = (cell.column(i).to_numpy(zero_copy_only=False) for i in (4, 5))
            if not same[0]:
                linked &= left[:, None] != left
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(linked @ copies)], ["node", "links"])

    counted = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(count, "node long, links long")
    return counted.groupBy("node").agg(F.sum("links").alias("links"))


def improved_graph(
    vectors: DataFrame, graph: DataFrame | None, keep: int, threshold: float, sets: int, rounds: int, seed: int, settled: float = 0.01
) -> tuple[DataFrame, DataFrame]:
    """Each vector's ``keep`` closest neighbours so far, and all links met on the way.

    Neighbours from ``sets`` sets of buckets join those of ``graph``.  Then rounds of
    neighbours' neighbours follow, two at least, until no more than ``settled`` of the
    neighbours above the threshold are new, or ``rounds`` have passed.  (Neighbours
    below it go on changing for long in data without structure.)
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "embedding-graph")
    links = []
    for number in range(rounds + 1):
        groups = neighbourhoods(vectors, graph, keep) if number else starting_buckets(vectors, sets, seed)
        close_pairs(groups, keep, threshold).write.parquet(f"{folder}/pairs-{number}")
        pairs = spark.read.schema(PAIRS).parquet(f"{folder}/pairs-{number}")
        links.append(pairs.where(F.col("similarity") >= threshold).select("a", "b"))
        closest(pairs if graph is None else pairs.union(graph), keep).write.parquet(f"{folder}/graph-{number}")
        before, graph = graph, spark.read.schema(PAIRS).parquet(f"{folder}/graph-{number}")
        if number > 1:
            close = graph.where(F.col("similarity") >= threshold)
            if close.join(before, ["a", "b"], "left_anti").count() <= settled * close.count():
                break
    return graph, reduce(DataFrame.union, links)


def near_duplicate_vectors(
    table: DataFrame,
    threshold: float = 0.93,
    neighbours: int = 8,
    rounds: int = 8,
    recall: float = 0.999,
    audit: int = 500,
    attempts: int = 20,
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``table`` (``vec_id``, ``embedding``, ``label``).

    Vectors of the same label are linked from a cosine of ``threshold`` on.  Rows
    without label, and vectors that are null, empty, zero or hold null or
    non-finite components, have no links.  Equal vectors are handled as one and
    count as links of each other; rows that repeat a ``vec_id`` are separate
    copies.  Vectors of different lengths are never linked.  If no audit reaches
    ``recall`` in ``attempts`` sets of buckets, an error is raised.
    """
    spark, folder = table.sparkSession, new_run_dir(table.sparkSession, "embedding-dedup")
    rows = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"), "label")
    fit = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(
        fit & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False)
    )
    group = F.xxhash64(F.col("label"), F.size("embedding"))
    valid = rows.where(usable).withColumn("group", group)
    valid.groupBy("group", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).write.parquet(f"{folder}/vectors")
    vectors = spark.read.schema("group long, embedding array<float>, node long, copies long").parquet(f"{folder}/vectors")

    graph, components = None, spark.createDataFrame([], "node long, component long")
    for attempt in range(attempts):
        # Twice as many buckets each time, for links that lie far from all others.
        graph, links = improved_graph(vectors, graph, neighbours, threshold, START_SETS << min(attempt, 4), rounds, attempt)
        known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
        components = connected_components(known.union(links))
        missed, links = audited_links(vectors, components, threshold, audit, attempt)
        if missed:
            known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
            components = connected_components(known.union(links.select("a", "b")))
        if missed <= 1 - recall:
            break
    else:
        raise RuntimeError(f"{missed:.2%} of the audited links were still missed after {attempts} attempts")

    members = vectors.join(components, "node")
    inside = links_inside(members.select("component", "node", "embedding", "copies"), threshold)
    nodes = vectors.join(components, "node", "left").join(inside, "node", "left").select(
        F.col("group").alias("_group"),
        F.col("embedding").alias("_embedding"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    linked = valid.join(nodes, (valid["group"] == nodes["_group"]) & (valid["embedding"] == nodes["_embedding"]))
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    result = linked.select("vec_id", "n_links", "component_id").union(alone)
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
