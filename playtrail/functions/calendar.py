"""Calendar attributes derived from an event timestamp (session time zone, UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(ts: str | Column) -> dict[str, Column]:
    """The five calendar columns of a cleaned event, keyed by output name.

    ``day_of_week`` runs from 1 (Sunday) to 7 (Saturday); ``day_name`` is the
    full English name; a weekend is a Sunday or a Saturday.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    dow = F.dayofweek(t)
    return {
        "activity_date": F.to_date(t),
        "hour": F.hour(t),
        "day_of_week": dow,
        "day_name": F.date_format(t, "EEEE"),
        "is_weekend": dow.isin(1, 7),
    }
