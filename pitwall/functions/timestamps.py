"""Time-zone independent timestamp parsing.

Everything is ``TIMESTAMP_NTZ`` (UTC wall clock): strings are validated with
a pattern and then cast, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.functions.durations import WHITE_SPACE, strip_ws

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

ISO_DATETIME = r"^\s*\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?Z?\s*$"

# Weather observation text formats, in the order they are tried.
US_12H = r"(?i)^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) ([AP]M)$"
ISO_24H = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2}):(\d{2})$"
US_24H = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$"
WEATHER_TEXT_FORMATS = ["us_12h", "iso_24h", "us_24h"]

# Time of day ``HH:MM:SS.mmm``.
TIME_OF_DAY = r"^(\d{1,2}):(\d{2}):(\d{2}(?:\.\d+)?)$"


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def parse_iso_utc(c: Column | str) -> Column:
    """ISO date-time text with optional fraction and trailing ``Z``; NULL if bad."""
    s = _c(c).cast("string")
    # trimmed once, and only behind the pattern, as telemetry has a timestamp in every row
    return F.when(s.rlike(ISO_DATETIME), F.btrim(s, F.lit(WHITE_SPACE + "Z")).try_cast("timestamp_ntz"))


def _assemble(y: Column, mo: Column, d: Column, h: Column, mi: Column, se: Column) -> Column:
    text = F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d",
        y.try_cast("int"),
        mo.try_cast("int"),
        d.try_cast("int"),
        h.try_cast("int"),
        mi.try_cast("int"),
        se.try_cast("int"),
    )
    return text.try_cast("timestamp_ntz")


def parse_weather_text(c: Column | str, fmt: str) -> Column:
    """Parse a weather time text in one of :data:`WEATHER_TEXT_FORMATS`; NULL if it does not match."""
    s = strip_ws(_c(c))

    def g(p, i):
        return F.regexp_extract(s, p, i)

    if fmt == "us_12h":
        h12 = g(US_12H, 4).try_cast("int")
        pm = F.upper(g(US_12H, 7)) == "PM"
        valid = s.rlike(US_12H) & (h12 >= 1) & (h12 <= 12)
        hour = F.when(h12 == 12, F.when(pm, 12).otherwise(0)).otherwise(F.when(pm, h12 + 12).otherwise(h12))
        ts = _assemble(g(US_12H, 3), g(US_12H, 1), g(US_12H, 2), hour, g(US_12H, 5), g(US_12H, 6))
    elif fmt == "iso_24h":
        valid = s.rlike(ISO_24H)
        ts = _assemble(g(ISO_24H, 1), g(ISO_24H, 2), g(ISO_24H, 3), g(ISO_24H, 4), g(ISO_24H, 5), g(ISO_24H, 6))
    elif fmt == "us_24h":
        valid = s.rlike(US_24H)
        ts = _assemble(g(US_24H, 3), g(US_24H, 1), g(US_24H, 2), g(US_24H, 4), g(US_24H, 5), g(US_24H, 6))
    else:
        raise ValueError(f"unknown weather time format {fmt!r}")
    return F.when(valid, ts)


def from_epoch_seconds(c: Column | str) -> Column:
    """UTC wall clock of epoch seconds, as TIMESTAMP_NTZ."""
    return F.expr(f"timestampadd(SECOND, {_sql(c)}, {EPOCH})")


def add_micros(ts: Column, micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros.cast("bigint"), ts)


def add_seconds(ts: Column, seconds: Column) -> Column:
    """Add fractional seconds (microsecond precision)."""
    return add_micros(ts, F.round(seconds * 1_000_000.0))


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds."""
    return F.timestamp_diff("MICROSECOND", start, end)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 of a TIMESTAMP_NTZ (floor)."""
    return F.floor(micros_between(F.expr(EPOCH), ts) / 1_000_000).cast("bigint")


def time_of_day_seconds(c: Column | str) -> Column:
    """Seconds after midnight in ``HH:MM:SS.mmm`` text; NULL if it does not match."""
    s = strip_ws(_c(c))

    def g(i):
        return F.regexp_extract(s, TIME_OF_DAY, i).try_cast("double")

    return F.when(s.rlike(TIME_OF_DAY), g(1) * 3600.0 + g(2) * 60.0 + g(3))


def _sql(c):
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("from_epoch_seconds takes a column name")
