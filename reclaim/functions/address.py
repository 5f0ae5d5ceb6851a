"""Address expressions: mailing lines and the jurisdiction (state) rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A city/state/ZIP line: a city of ASCII letters, apostrophes, periods and white space;
# a comma or white space; optional white space; two capitals (captured); optional white
# space; five digits; then only digits, hyphens and white space.  Anchored at both ends.
CITY_STATE_ZIP = r"\A[a-zA-Z'.\s]+[,\s]\s*([A-Z]{2})\s*[0-9]{5}[0-9\-\s]*\z"

# A line counts as blank unless it has a character above U+0020.
_NON_BLANK = r"[^\x00-\x20]"
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"


def strip_control(c: Column) -> Column:
    """Strip every character at or below U+0020 from both ends."""
    return F.regexp_replace(c, _EDGE_CONTROL, "")


def last_non_blank(lines: list[Column]) -> Column:
    """The last of ``lines`` having a character above U+0020, stripped of such characters at both ends."""
    expr = F.lit(None).cast("string")
    for line in lines:
        expr = F.when(F.coalesce(line.rlike(_NON_BLANK), F.lit(False)), strip_control(line)).otherwise(expr)
    return expr


def line_state(line: Column) -> Column:
    """The two capitals of a whole-line city/state/ZIP match, else null."""
    return F.when(line.rlike(CITY_STATE_ZIP), F.regexp_extract(line, CITY_STATE_ZIP, 1))
