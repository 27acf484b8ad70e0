"""Parsing of the feed's event-time text.

The feed carries event times in several layouts.  A value is parsed with the
first layout that matches the whole text; nothing is trimmed, fields must be
two digits, dates must exist and hours run 00-23.  Spark's ``try_to_timestamp``
has exactly these rules and returns NULL instead of failing, so parsing stays
inside whole-stage code generation and works with ANSI mode on.

A failed attempt costs several times a successful one.  So a layout is tried only
on text with its separators in place, which at most one layout fits.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time layouts, in the order they are tried.  Slashes are
# day-first, dashes with the year last are month-first.
TIME_LAYOUTS: tuple[str, ...] = (
    "yyyy-MM-dd HH:mm:ss",
    "dd/MM/yyyy HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "MM-dd-yyyy HH:mm:ss",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A character that every text of a layout has, by its place: from the start, or from the end if negative.
# Years can be longer than four digits, and the letter T can be lower-case.
SEPARATORS = {
    "yyyy-MM-dd HH:mm:ss": ((-15, "-"), (-9, " ")),
    "dd/MM/yyyy HH:mm:ss": ((3, "/"), (-9, " ")),
    "yyyy-MM-dd'T'HH:mm:ss": ((-15, "-"), (-9, "Tt")),
    "MM-dd-yyyy HH:mm:ss": ((3, "-"), (-9, " ")),
}


def may_fit(c: Column, layout: str) -> Column:
    """Whether the separators of a layout are in place."""
    return reduce(and_, [F.substring(c, at, 1).isin(*chars) for at, chars in SEPARATORS.get(layout, ())], F.lit(True))


def parse_layout(c: Column, layout: str) -> Column:
    """Timestamp parsed by one layout, else NULL."""
    return F.when(may_fit(c, layout), F.try_to_timestamp(c, F.lit(layout)))


def parse_event_time(text: str | Column, layouts: tuple[str, ...] = TIME_LAYOUTS) -> Column:
    """Timestamp parsed by the first matching layout, else NULL.

    Interpreted in the session time zone, which the jobs pin to UTC.
    """
    c = _col(text)
    return F.coalesce(*[parse_layout(c, p) for p in layouts])


def layout_index(text: str | Column, layouts: tuple[str, ...] = TIME_LAYOUTS) -> Column:
    """0-based index of the first layout that parses the text, NULL if none does."""
    c = _col(text)
    expr = F.lit(None).cast("int")
    for i in reversed(range(len(layouts))):
        expr = F.when(parse_layout(c, layouts[i]).isNotNull(), F.lit(i)).otherwise(expr)
    return expr
