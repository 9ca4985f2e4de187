"""Format chosen and rejected conversations as one prompt with two completions.

Both conversations of a pair usually open alike.  The longest run of equal turns
at their start becomes the prompt and is written once; what follows in each is a
completion.  A completion has a mask in run-length form that says which
characters to train on: those the assistant wrote, with its end mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
END = "<|end|>\n"


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit(END))), "")


def _mask(turns: Column) -> Column:
    """Lengths in characters of each turn's header and body, and whether to train on them."""

    def runs(turn: Column) -> Column:
        header = F.struct(F.char_length(_header(turn)).alias("length"), F.lit(False).alias("trained"))
        body = F.struct(
            (F.char_length(turn["text"]) + len(END)).alias("length"), (turn["role"] == TRAINED_ROLE).alias("trained")
        )
        return F.array(header, body)

    return F.flatten(F.transform(turns, runs))


def _turns_of(side: str) -> Column:
    turn = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return F.array_sort(F.collect_set(F.when(F.col("side") == side, turn)))


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row for each ``pair_id``: ``prompt``, ``chosen``, ``rejected``, their masks and ``prompt_turns``.

    ``turns`` has ``pair_id``, ``side`` (``chosen`` or ``rejected``), ``turn``,
    ``role`` and ``text``; other columns are ignored.  Turns go by number, then
    role and text; repeated rows count once, and turns without a number come
    first.  A null role or text is empty.  A side that ends with the prompt, or
    has no turns, has an empty completion and mask.  Rows with a null ``pair_id``
    form one pair.
    """
    pairs = turns.groupBy("pair_id").agg(_turns_of("chosen").alias("c"), _turns_of("rejected").alias("r"))
    same = F.zip_with("c", "r", lambda c, r: F.coalesce((c["role"] == r["role"]) & (c["text"] == r["text"]), F.lit(False)))
    differs = F.array_position(same, False)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("c")).cast("int")
    parts = pairs.withColumn("prompt_turns", shared).select(
        "pair_id",
        "prompt_turns",
        F.slice("c", F.lit(1), F.col("prompt_turns")).alias("p"),
        *[F.slice(side, F.col("prompt_turns") + 1, F.size(side)).alias(side) for side in "cr"],
    )
    return parts.select(
        "pair_id",
        _rendered(F.col("p")).alias("prompt"),
        _rendered(F.col("c")).alias("chosen"),
        _rendered(F.col("r")).alias("rejected"),
        _mask(F.col("c")).alias("chosen_mask"),
        _mask(F.col("r")).alias("rejected_mask"),
        "prompt_turns",
    )
