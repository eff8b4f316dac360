"""Human-facing texts: the joke line and manually typed reload dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The printed message: a fixed prefix, then setup and punchline joined by "...".
JOKE_LINE_PREFIX = "Here is the joke: "
JOKE_LINE_JOIN = "..."

# A reload date as a person may type it: year-month-day, 1-2 digit month and day.
RELOAD_DATE_TEXT = r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"


def joke_line(setup: str | Column = "setup", punchline: str | Column = "punchline") -> Column:
    """The one-line message; NULL when either part is NULL (``concat`` semantics)."""
    return F.concat(F.lit(JOKE_LINE_PREFIX), _c(setup), F.lit(JOKE_LINE_JOIN), _c(punchline))


def reload_date(text: str | Column = "reload_date") -> Column:
    """The typed date, or NULL when the text is not a real year-month-day date.

    Surrounding blanks are ignored; slashes, day-first dots, words and impossible
    dates such as 2026-02-30 give NULL.
    """
    t = F.trim(_c(text))
    y = F.regexp_extract(t, RELOAD_DATE_TEXT, 1)
    m = F.regexp_extract(t, RELOAD_DATE_TEXT, 2)
    d = F.regexp_extract(t, RELOAD_DATE_TEXT, 3)
    canonical = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when(t.rlike(RELOAD_DATE_TEXT), F.try_to_date(canonical, "yyyy-MM-dd"))


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col
