"""Reproducible pseudo-random choices: pure functions of a salt, a seed and row keys.

``rand(seed)`` depends on how rows are partitioned; a 64-bit hash of the
row's own key does not, so a choice is the same under any partitioning,
retry or recomputation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT = 2**53


def _cols(keys) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def key_hash(salt: str, seed: int, *keys: str | Column) -> Column:
    """A 64-bit hash of (salt, seed, keys)."""
    return F.xxhash64(F.lit(salt), F.lit(seed), *_cols(keys))


def uniform_index(n: str | Column, salt: str, seed: int, *keys: str | Column) -> Column:
    """An index in [0, n), uniform over rows' keys; null when n is 0 or null."""
    nn = F.col(n) if isinstance(n, str) else n
    return F.when(nn > 0, F.pmod(key_hash(salt, seed, *keys), nn.cast("long")))


def uniform_unit(salt: str, seed: int, *keys: str | Column) -> Column:
    """A number in [0, 1) with 53 random bits."""
    return F.pmod(key_hash(salt, seed, *keys), F.lit(_UNIT)).cast("double") / F.lit(float(_UNIT))


def weighted_choice(u: Column, choices: list[tuple[object, float]]) -> Column:
    """The choice whose cumulative-weight interval holds ``u`` in [0, 1)."""
    total = float(sum(w for _, w in choices))
    acc = 0.0
    expr = None
    for value, w in choices[:-1]:
        acc += w / total
        expr = F.when(u < F.lit(acc), F.lit(value)) if expr is None else expr.when(u < F.lit(acc), F.lit(value))
    last = F.lit(choices[-1][0])
    return last if expr is None else expr.otherwise(last)
