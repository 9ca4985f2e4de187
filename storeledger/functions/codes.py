"""Text codes: product codes, store and register codes, job levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product code prefix of each department id.
DEPARTMENT_PREFIXES = {
    1001: "ELEC",
    1002: "CLTH",
    1003: "HOME",
    1004: "GROC",
    1005: "BEAU",
    1006: "SPRT",
    1007: "TOYS",
    1008: "AUTO",
    1009: "BOOK",
    1010: "JEWL",
    1011: "FURN",
    1012: "GRDN",
}
UNKNOWN_PREFIX = "MISC"

# Job levels by case-insensitive substring of the job title, first match wins.
JOB_LEVEL_RULES = (
    ("manager", ("manager", "director")),
    ("lead", ("lead",)),
    ("specialist", ("specialist", "expert", "consultant", "senior")),
)
DEFAULT_JOB_LEVEL = "associate"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def department_prefix(dept_id: str | Column) -> Column:
    m = F.create_map(*[x for k, v in DEPARTMENT_PREFIXES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, _col(dept_id)), F.lit(UNKNOWN_PREFIX))


def padded_number(n: str | Column, width: int) -> Column:
    """The number left-padded with zeros to ``width`` digits; longer numbers are kept whole."""
    s = _col(n).cast("string")
    return F.when(F.length(s) >= width, s).otherwise(F.lpad(s, width, "0"))


def product_code(dept_id: str | Column, number: str | Column) -> Column:
    """Department prefix, a hyphen and the product number padded to six digits; null number gives null."""
    return F.when(_col(number).isNotNull(), F.concat(department_prefix(dept_id), F.lit("-"), padded_number(number, 6)))


def prefixed_code(prefix: str, number: str | Column, width: int = 2) -> Column:
    """``prefix`` and the number with at least ``width`` digits; a null number gives null."""
    return F.when(_col(number).isNotNull(), F.concat(F.lit(prefix), padded_number(number, width)))


def code_number(code: str | Column, prefix: str) -> Column:
    """The integer after ``prefix`` in a code, null when absent or not digits."""
    digits = F.regexp_extract(_col(code), rf"^{prefix}([0-9]+)$", 1)
    return F.when(F.length(digits) > 0, digits.try_cast("int"))


def job_level(title: str | Column) -> Column:
    """manager / lead / specialist / associate by the first matching word group; null title gives null."""
    t = F.lower(F.btrim(_col(title)))
    expr = None
    for level, words in JOB_LEVEL_RULES:
        cond = None
        for w in words:
            c = t.contains(w)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, level) if expr is None else expr.when(cond, level)
    return F.when(t.isNotNull(), expr.otherwise(DEFAULT_JOB_LEVEL))
