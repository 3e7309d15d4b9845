"""Strict 64-bit integers and epoch-unit conversion.

Report producers send epoch times as JSON integers or as digit strings.  A
value counts only when it is an optional sign followed by ASCII digits and
nothing else (no spaces, newline, decimal point or exponent) and fits a
signed 64-bit integer.  Spark's own cast is more lenient (it trims spaces),
so a pattern guards it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_INTEGER = r"^[+-]?[0-9]+\z"
"""Optional sign, one or more ASCII digits, end of text (``\\z`` also rejects a trailing newline)."""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_strict_integer_text(text: Column | str) -> Column:
    """True when the text is a strict integer that fits 64 bits; false otherwise, null for null."""
    t = _col(text)
    return t.rlike(STRICT_INTEGER) & t.try_cast("bigint").isNotNull()


def strict_long(text: Column | str) -> Column:
    """The 64-bit integer the text spells strictly, else null."""
    t = _col(text)
    return F.when(t.rlike(STRICT_INTEGER), t.try_cast("bigint"))


def epoch_millis(value: Column | str, unit: str = "s", on_error: str = "null", name: str = "timestamp") -> Column:
    """Convert an epoch time given as strict integer text to milliseconds.

    ``unit`` is ``"s"`` (multiplied by 1000) or ``"ms"`` (unchanged).  With
    ``on_error="fail"`` a value that is not a strict 64-bit integer fails the
    query with an error naming the column; with ``"null"`` it becomes null so
    callers can set such rows aside.
    """
    if unit not in ("s", "ms"):
        raise ValueError(f"unknown epoch unit {unit!r}")
    parsed = strict_long(value)
    scaled = F.try_multiply(parsed, F.lit(1000)) if unit == "s" else parsed
    if on_error == "null":
        return scaled
    if on_error == "fail":
        return F.when(
            parsed.isNull(),
            F.raise_error(F.lit(f"column {name}: value is not a strict 64-bit integer epoch time")),
        ).otherwise(scaled)
    raise ValueError(f"unknown on_error mode {on_error!r}")


def epoch_timestamp(value: Column | str, unit: str = "s") -> Column:
    """The timestamp of an epoch time in seconds or milliseconds; null if it lies beyond what a timestamp holds."""
    return F.timestamp_micros(F.try_multiply(_col(value).cast("bigint"), F.lit({"s": 1_000_000, "ms": 1_000}[unit])))


MILLIS_FROM = 100_000_000_000
"""An epoch time from here on (year 5138 in seconds) is taken for milliseconds."""


def repaired_seconds(value: Column | str) -> Column:
    """Epoch seconds, with times that were sent in milliseconds converted."""
    v = _col(value)
    return F.when(v >= MILLIS_FROM, F.floor(v / 1000)).otherwise(v).cast("bigint")
