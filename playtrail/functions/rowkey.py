"""A stable identity for a raw feed row.

Cleaning keeps one row per distinct combination of the seven raw text
fields (NULL equal to NULL).  Incremental and streaming refreshes must know
whether a raw row was seen in an earlier batch, so Silver stores a hidden
``_row_key``: SHA-256 over a length-prefixed, NULL-aware encoding of the raw
fields.  The encoding is injective, so distinct raw rows get distinct inputs
to the hash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROW_KEY = "_row_key"


def raw_row_key(cols: list[str] | tuple[str, ...]) -> Column:
    parts = [
        F.coalesce(F.concat(F.lit("v"), F.length(F.col(c)).cast("string"), F.lit(":"), F.col(c)), F.lit("n"))
        for c in cols
    ]
    return F.sha2(F.concat(*parts), 256)
