"""DuckDB expressions mirroring the column functions, for equivalent DuckDB SQL.

Equivalent SQL states what a query returns in a second engine.  DuckDB's
parsers are more lenient than Spark's, so these snippets add the strictness
the cleaning rules need: a layout must match the whole text with two-digit
fields, and numbers may carry a trailing ``d``/``f`` as in Spark.
"""

from __future__ import annotations


def parse_time_sql(col: str) -> str:
    """Event time text to TIMESTAMP (UTC) by the first matching layout, else NULL."""
    return (
        "COALESCE("
        f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END, "
        f"CASE WHEN regexp_full_match({col}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN try_strptime({col}, '%d/%m/%Y %H:%M:%S') END, "
        f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}') THEN try_strptime({col}, '%Y-%m-%dT%H:%M:%S') END, "
        f"CASE WHEN regexp_full_match({col}, '\\d{{2}}-\\d{{2}}-\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN try_strptime({col}, '%m-%d-%Y %H:%M:%S') END)"
    )


def layout_index_sql(col: str) -> str:
    """0-based index of the first layout that parses the text, NULL if none."""
    return (
        "CASE "
        f"WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') AND try_strptime({col}, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 0 "
        f"WHEN regexp_full_match({col}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}') AND try_strptime({col}, '%d/%m/%Y %H:%M:%S') IS NOT NULL THEN 1 "
        f"WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}') AND try_strptime({col}, '%Y-%m-%dT%H:%M:%S') IS NOT NULL THEN 2 "
        f"WHEN regexp_full_match({col}, '\\d{{2}}-\\d{{2}}-\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}') AND try_strptime({col}, '%m-%d-%Y %H:%M:%S') IS NOT NULL THEN 3 "
        "END"
    )


def read_number_sql(col: str) -> str:
    """Text to DOUBLE as Spark reads it (white space, exponent, NaN, Infinity, d/f suffix)."""
    return (
        f"TRY_CAST(regexp_replace(trim({col}, ' \t\r\n'), "
        "'^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[dDfF]$', '\\1') AS DOUBLE)"
    )


def half_up_sql(col: str, divisor: int = 1) -> str:
    """``col / divisor`` rounded half away from zero to two places, DECIMAL(38,2); NULL if not finite.

    Exact in integers: the double is fixed to ten places, then hundredths are
    ``(2*m*100 + s) // (2*s)`` with ``s = divisor * 10^10``, sign restored.
    """
    scale = divisor * 10**10
    m = f"CAST(CAST({col} AS DECIMAL(38,10)) * 10000000000 AS HUGEINT)"
    return (
        f"CASE WHEN {col} IS NULL OR NOT isfinite({col}) THEN NULL "
        f"ELSE CAST(sign({m}) * ((2 * abs({m}) * 100 + {scale}) // (2 * {scale})) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END"
    )


def ratio_sql(num: str, den: str, factor: int = 1) -> str:
    """``factor * num / den`` for non-negative integers, half-up to two places, DECIMAL(38,2)."""
    return (
        f"CASE WHEN {den} = 0 OR {den} IS NULL THEN NULL "
        f"ELSE CAST((200 * {factor} * CAST({num} AS HUGEINT) + {den}) // (2 * CAST({den} AS HUGEINT)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END"
    )


RAW_COLS_SQL = 'user_id, event_type, "timestamp", device, region, watch_time, content_id'
