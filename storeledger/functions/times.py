"""Time-of-day text and ISO timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid time of day: HH:MM:SS with hours 00-23, minutes and seconds 00-59,
# and an optional fraction of 1 to 6 digits.
VALID_TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\z"

# ISO local date-time: date, 'T', hours and minutes, optional seconds and fraction.
ISO_LOCAL_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_time_text(c: str | Column) -> Column:
    """True for valid HH:MM:SS[.f{1,6}] text, false otherwise (null text gives false)."""
    return F.coalesce(_col(c).rlike(VALID_TIME_PATTERN), F.lit(False))


def normalize_time_text(c: str | Column) -> Column:
    """Valid time text written as fixed-width HH:MM:SS.ffffff; null when not valid.

    Fixed width makes string order equal time order, so ``min`` finds the earliest.
    """
    t = _col(c)
    frac = F.regexp_extract(t, r"\.([0-9]{1,6})\z", 1)
    return F.when(
        is_valid_time_text(t),
        F.concat(F.substring(t, 1, 8), F.lit("."), F.rpad(frac, 6, "0")),
    )


def parse_iso_local_datetime(c: str | Column) -> Column:
    """ISO local date-time text to timestamp_ntz; null when not of that form or impossible."""
    t = _col(c)
    return F.when(t.rlike(ISO_LOCAL_DATETIME_PATTERN), t.try_cast("timestamp_ntz"))


def time_of_day_text(ts: str | Column) -> Column:
    """HH:mm:ss.SSSSSS of a timestamp, microseconds kept."""
    return F.date_format(_col(ts), "HH:mm:ss.SSSSSS")


def moment(date_col: str | Column, time_text: str | Column) -> Column:
    """A sale date and a valid time text combined into one timestamp_ntz."""
    return F.concat_ws(" ", _col(date_col).cast("string"), _col(time_text)).try_cast("timestamp_ntz")
