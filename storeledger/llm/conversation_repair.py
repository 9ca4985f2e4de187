"""Repair damaged conversations at the least cost.

The roles of a sound conversation are an optional system turn, then user and
assistant by turns.  A damaged one is mended by keeping, deleting, re-labelling
and inserting turns.  What a stretch of turns can do to a conversation is a
transfer matrix: for each role before it and each role after it, the cheapest
edits between them.  Matrices multiply in (minimum, plus), so stretches that
occur again and again need one matrix only.  Those are found by Re-Pair, which
replaces the most frequent pair of neighbouring symbols by a new symbol, over
the conversations of a batch together.  Edits are kept as ropes: a stretch's
edits point to those of its halves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.common import new_run_dir

BLANKS = " \t\n\x0b\x0c\r"
#: The role that came last, as an index into transfer matrices; also the role of a turn, where 0 is any other role.
NONE, SYSTEM, USER, ASSISTANT = range(4)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
#: The role that has to follow, unless a system turn opens the conversation.
NEXT = {NONE: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
SYMBOLS = 16  # role and fault of a turn
RULES = 240
DELETE_COST, CHANGE_COST, TRUNCATED_COST = 3, 2, 1

#: Edits as text or as a pair of ropes.
Rope = str | tuple
#: The cheapest cost and edits by role before and role after; None where there is no way.
Matrix = list[list[tuple[int, Rope] | None]]


def joined(a: Rope, b: Rope) -> Rope:
    return (a, b) if a and b else a or b


def letters(rope: Rope) -> str:
    """The text of a rope."""
    found, rest = [], [rope]
    while rest:
        part = rest.pop()
        if isinstance(part, tuple):
            rest += part[::-1]
        else:
            found.append(part)
    return "".join(found)


def precedes(a: Rope, b: Rope) -> bool:
    """Whether the text of ``a`` sorts before that of ``b``; shared parts are passed over unread."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, tuple) or isinstance(y, tuple):
            left += x[::-1] if isinstance(x, tuple) else (x,)
            right += y[::-1] if isinstance(y, tuple) else (y,)
            continue
        n = min(len(x), len(y))
        if x[:n] != y[:n]:
            return x < y
        left += [x[n:]] if x[n:] else []
        right += [y[n:]] if y[n:] else []
    return bool(right)


def cheapest(ways: Iterator[tuple[int, Rope]]) -> tuple[int, Rope] | None:
    best = None
    for way in ways:
        if best is None or way[0] < best[0] or way[0] == best[0] and precedes(way[1], best[1]):
            best = way
    return best


def times(a: Matrix, b: Matrix) -> Matrix:
    """What the stretch of ``a`` followed by that of ``b`` does."""
    return [
        [
            cheapest(
                (x[0] + b[k][j][0], joined(x[1], b[k][j][1])) for k, x in enumerate(row) if x is not None and b[k][j] is not None
            )
            for j in range(4)
        ]
        for row in a
    ]


def insertions() -> Matrix:
    """No, one or two inserted turns; more never help."""
    ways: Matrix = [[(0, "") if i == j else None for j in range(4)] for i in range(4)]
    for before in range(4):
        after = before
        for n in (1, 2):
            after = NEXT[after]
            if ways[before][after] is None:
                ways[before][after] = n * CHANGE_COST, "I" * n
    return ways


INSERTIONS = insertions()


def turn_matrix(symbol: int) -> Matrix:
    """What can be done about one turn, insertions before it included."""
    fault, role = divmod(symbol, 4)
    ways: Matrix = [[None] * 4 for _ in range(4)]
    for before in range(4):
        options = [(DELETE_COST, "D", before)]
        if fault in (SOUND, TRUNCATED):
            extra = TRUNCATED_COST * (fault == TRUNCATED)
            options.append((CHANGE_COST + extra, "R", NEXT[before]))
            if role and (role == NEXT[before] or before == NONE and role == SYSTEM):
                options.append((extra, "K", role))
        for cost, edit, after in sorted(options, reverse=True):
            ways[before][after] = cost, edit  # the cheapest is the last
    return times(INSERTIONS, ways)


def pair_rules(symbols: np.ndarray, max_rules: int = RULES) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Re-Pair: ``symbols`` with frequent neighbours replaced, and the pair behind each new symbol.

    Negative symbols separate sequences.  It ends when no pair occurs twice, or after ``max_rules`` rules.
    """
    rules: list[tuple[int, int]] = []
    width = SYMBOLS + max_rules
    while len(rules) < max_rules and len(symbols) > 1:
        a, b = symbols[:-1], symbols[1:]
        inside = (a >= 0) & (b >= 0)
        counts = np.bincount(a[inside] * width + b[inside], minlength=1)
        pair = int(counts.argmax())
        if counts[pair] < 2:
            break
        first, second = divmod(pair, width)
        at = np.flatnonzero((a == first) & (b == second))
        if first == second:  # of a run of equal symbols, every other place
            starts = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            at = at[(np.arange(len(at)) - np.repeat(starts, np.diff([*starts, len(at)]))) % 2 == 0]
        symbols = symbols.copy()
        symbols[at] = SYMBOLS + len(rules)
        symbols = np.delete(symbols, at + 1)
        rules.append((first, second))
    return symbols, rules


def cheapest_repairs(sequences: list[bytes]) -> list[tuple[int, str]]:
    """Cost and edits of the cheapest repair of each sequence of turn symbols.

    Edits are one letter each: K(eep), R(e-label), D(elete), I(nsert).  Of equally cheap ones the first in
    ASCII order is taken.
    """
    if not sequences:
        return []
    flat = np.concatenate([np.frombuffer(s + b"\xff", np.uint8) for s in sequences]).astype(np.int64)
    symbols, rules = pair_rules(np.where(flat == 255, -1, flat))
    matrices = [turn_matrix(s) for s in range(SYMBOLS)]
    for a, b in rules:
        matrices.append(times(matrices[a], matrices[b]))
    begin: Matrix = [[(0, ""), None, None, None]]
    found, state = [], begin
    for symbol in symbols.tolist():
        if symbol >= 0:
            state = times(state, matrices[symbol])
            continue
        ends = times(state, INSERTIONS)[0]
        cost, edits = cheapest(ends[role] for role in (NONE, ASSISTANT) if ends[role] is not None)
        found.append((cost, letters(edits)))
        state = begin
    return found


def ordered_turns(turns: DataFrame) -> DataFrame:
    """All turns with their place ``at`` in the order of conversations and turns, ``fault`` and ``role_kind``, stored.

    A null role or text counts as one space, turns without a number come first, and turns without a ``conv_id`` are one
    conversation.  Turns of one number follow one another by role, then by a hash of the text.  Repeated rows are repeated
    turns, other columns are ignored, and an empty table gives an empty one.
    """
    spark, path = turns.sparkSession, new_run_dir(turns.sparkSession, "conversation-turns")
    initial = F.substring("role", 1, 1)
    ends_with = F.right(F.btrim("text", F.lit(BLANKS)), F.lit(1))
    order = ["conv_id", "turn", "role", "digest"]
    (
        turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
        .withColumn("digest", F.md5("text"))
        .repartitionByRange(*order)  # also splits a very long conversation
        .sortWithinPartitions(*order)
        .select(
            F.monotonically_increasing_id().alias("at"),
            "*",
            F.when(ends_with == "", BLANK).when(ends_with.isin(*".!?"), SOUND).otherwise(TRUNCATED).alias("fault"),
            F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(NONE).alias("role_kind"),
        )
        .write.parquet(path)
    )
    return spark.read.parquet(path)


def sequences_of(ordered: DataFrame) -> DataFrame:
    """``conv_id`` and ``symbols``: a byte for the role and the fault of each turn, in order."""
    first = ordered.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    marked = ordered.select("at", "conv_id", "fault", "role_kind").join(first, "at", "left")
    repeated = F.col("first").isNull() & (F.col("fault") != BLANK)
    symbol = F.when(repeated, DUPLICATE).otherwise(F.col("fault")) * 4 + F.col("role_kind")

    def in_order(key: Column, value: str) -> Column:
        return F.transform(F.array_sort(F.collect_list(F.struct(key.alias("k"), F.col(value).alias("v")))), lambda x: x["v"])

    # Stretches of a conversation first, so that none is ever held as single turns.
    stretches = (
        marked.withColumn("symbol", F.lpad(F.hex(symbol), 2, "0"))
        .groupBy("conv_id", F.shiftright("at", 12).alias("stretch"))
        .agg(F.array_join(in_order(F.col("at"), "symbol"), "").alias("part"))
    )
    return stretches.groupBy("conv_id").agg(F.unhex(F.array_join(in_order(F.col("stretch"), "part"), "")).alias("symbols"))


def repair_plans(ordered: DataFrame) -> DataFrame:
    """For each conversation ``blank``, ``duplicate``, ``truncated``, ``illegal``, ``cost`` and ``audit``, its edits."""
    legal = np.zeros((4, 4), bool)
    legal[[SYSTEM, USER, ASSISTANT], [USER, ASSISTANT, USER]] = True
    names = ("blank", "duplicate", "truncated", "illegal", "cost")
    conv_id = ordered.schema["conv_id"]
    schema = T.StructType([conv_id, *[T.StructField(n, T.LongType()) for n in names], T.StructField("audit", T.StringType())])

    def figures(symbols: bytes) -> tuple[int, ...]:
        faults, roles = np.divmod(np.frombuffer(symbols, np.uint8), 4)
        return *[int((faults == f).sum()) for f in (BLANK, DUPLICATE, TRUNCATED)], int((~legal[roles[:-1], roles[1:]]).sum())

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(1).to_pylist()
            distinct = list(dict.fromkeys(own))
            found = {s: (*figures(s), *repair) for s, repair in zip(distinct, cheapest_repairs(distinct), strict=True)}
            columns = list(zip(*[found[s] for s in own], strict=True)) or [[]] * 6
            types = [pa.int64()] * 5 + [pa.string()]
            arrays = [batch.column(0), *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]]
            yield pa.RecordBatch.from_arrays(arrays, [conv_id.name, *names, "audit"])

    return sequences_of(ordered).mapInArrow(plan, schema)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))


def batch_type(field: T.StructField) -> pa.DataType:
    return pa.int64() if isinstance(field.dataType, T.LongType) else pa.string()


def batches_of(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, 1024)):
        columns = [pa.array(c, t) for c, t in zip(zip(*part, strict=True), types, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, names)


def edited(turns: Iterator[tuple[int, str, str]], audit: str) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of each turn that stays or is new; ``turns`` gives role kind, role and text."""
    last = NONE
    for edit in audit:
        kind, role, text = next(turns) if edit != "I" else (NONE, "", "")
        if edit == "D":
            continue
        last = kind if edit == "K" else NEXT[last]
        yield edit, role if edit == "K" else ROLE_NAMES[last], text


def repaired_turns(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all conversations after their repair: ``conv_id, position, edit, role, text``.

    The turns of a conversation follow one another in one partition.  They pass through as a stream, so a
    conversation of any length needs no more memory than its edits.
    """
    conv_id = ordered.schema["conv_id"]
    fields = [("position", T.LongType()), ("edit", T.StringType()), ("role", T.StringType()), ("text", T.StringType())]
    schema = T.StructType([conv_id, *[T.StructField(n, t) for n, t in fields]])
    head = plans.select("conv_id", F.lit(-1).alias("at"), F.lit(NONE).alias("role_kind"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = head.unionByName(ordered.select("conv_id", "at", "role_kind", "role", "text"))

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def turns() -> Iterator[tuple]:
            for key, own in groupby(rows_of(batches), key=lambda row: row[0]):
                audit = next(own)[4]
                for position, turn in enumerate(edited((row[2:] for row in own), audit)):
                    yield key, position, *turn

        return batches_of(turns(), schema.names, [batch_type(f) for f in schema])

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "at").mapInArrow(mend, schema)


def turn_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's ``role:text`` lines, read as ``repaired_turns`` gives them."""
    schema = T.StructType([repaired.schema["conv_id"], T.StructField("sha256", T.StringType())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for key, own in groupby(rows_of(batches), key=lambda row: row[0]):
                sha, line_end = hashlib.sha256(), ""
                for _, role, text in own:
                    sha.update(f"{line_end}{role}:{text}".encode())
                    line_end = "\n"
                yield key, sha.hexdigest()

        return batches_of(digests(), schema.names, [batch_type(f) for f in schema])

    return repaired.select("conv_id", "role", "text").mapInArrow(digest, schema)


def missing_turns(ordered: DataFrame) -> DataFrame:
    """``conv_id`` and ``gaps``, how many turn numbers between its first and its last one a conversation lacks."""
    numbers = ordered.select("conv_id", "turn").distinct()
    gaps = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    return numbers.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once, so that what reads it twice does not make it twice."""
    path = new_run_dir(df.sparkSession, "conversation-repair")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
