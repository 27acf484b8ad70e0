"""Joins in which one key may hold any share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_counted(rows: DataFrame, keys: DataFrame, key: str, total: int, most: int = 1000) -> DataFrame:
    """``rows`` joined to ``keys``, which holds each ``key`` once, with ``many``, its number of rows.

    Of ``total`` rows fewer than ``most`` keys can hold more than a share of
    1 / ``most`` each.  These keys are broadcast, and their rows stay where they
    are.  Only rows of the other keys are shuffled, so no task gets all rows of
    a frequent key.  Rows with a NULL key, or one that isn't in ``keys``, are left out.
    """
    frequent = F.col("many") > total // most + 1
    hot = F.broadcast(keys.where(frequent))
    others = rows.join(hot.select(key), key, "left_anti")
    return rows.join(hot, key).unionByName(others.join(keys.where(~frequent), key))
