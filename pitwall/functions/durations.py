"""Duration and gap text parsing.

Race files write durations as text: ``S``, ``M:S`` or ``H:M:S`` with decimal
seconds (``1:54.168``, ``1:02:03.5``).  A plain number keeps its sign; a
colon form drops any leading sign.  Anything else (``-``, ``nan``, ``1d``,
``1:2:3:4``, empty) takes a caller-chosen default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM = r"(?:\d+(?:\.\d*)?|\.\d+)"
PLAIN_NUMBER = rf"^[+-]?{_NUM}(?:[eE][+-]?\d+)?$"
HOURS_MINUTES_SECONDS = rf"^\+*-*({_NUM}):({_NUM}):({_NUM})$"
MINUTES_SECONDS = rf"^\+*-*({_NUM}):({_NUM})$"
COLON_FORM = rf"^\+*-*{_NUM}(?::{_NUM}){{1,2}}$"

# Whole values read as missing by the cleaning step.
NULL_TOKENS = ["None", "nan", "NaN", "null", "NULL"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The white space characters of a regular expression's ``\s``: space, tab, newline,
# vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_ws(c: Column | str) -> Column:
    """Trim leading and trailing white space of any kind (spaces, tabs, newlines)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def duration_seconds(c: Column | str, default: float | None = 0.0) -> Column:
    """Seconds in a duration text, or ``default`` when the text does not parse.

    One trim, one split and two pattern tests per value keep the generated
    code small when many duration columns are parsed in one stage.
    """
    s = strip_ws(_col(c))
    parts = F.split(F.regexp_replace(s, r"^\+*-*", ""), ":")

    def part(i: int) -> Column:
        return F.get(parts, i).try_cast("double")

    colon = F.when(F.size(parts) == 3, part(0) * 3600.0 + part(1) * 60.0 + part(2)).otherwise(
        part(0) * 60.0 + part(1)
    )
    parsed = F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double")).when(s.rlike(COLON_FORM), colon)
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(float(default)))


def gap_seconds(c: Column | str, default: float | None = 0.0) -> Column:
    """Unsigned seconds in a gap text such as ``+1:02.5``; ``-`` and ``1 Lap`` give ``default``."""
    unsigned = F.regexp_replace(strip_ws(_col(c)), r"^\+*-*", "")
    return duration_seconds(unsigned, default)


def is_missing_text(c: Column | str) -> Column:
    """True for NULL, blank or a whole-value null token."""
    s = strip_ws(_col(c))
    return s.isNull() | (s == "") | s.isin(NULL_TOKENS)
