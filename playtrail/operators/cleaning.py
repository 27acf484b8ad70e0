"""Cleaning: from raw text rows (Bronze or a raw feed) to typed Silver events.

The steps run in a fixed order, and the order matters for the answers:

1. keep one row per distinct combination of the seven raw text fields
   (NULL equal to NULL, lineage ignored) -- before any parsing, so one event
   sent in two time layouts stays two rows;
2. parse the time with the first matching layout and drop rows none parses;
3. turn a NULL or empty ``device``/``region`` into ``'unknown'`` (no trimming
   or case folding);
4. read ``watch_time`` as a number, drop rows below zero (``-0.0`` and NaN
   stay), then turn NULL or NaN into 0.0;
5. add the calendar columns and expose the parsed time as ``event_ts``.

Every step is a built-in column expression; the only shuffle is the
de-duplication, whose partial aggregation combines copies map-side, so even a
group of copies holding a third of the input never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.functions import calendar_columns, parse_event_time, raw_row_key, read_number
from playtrail.functions.rowkey import ROW_KEY
from playtrail.functions.sql_snippets import RAW_COLS_SQL, parse_time_sql, read_number_sql
from playtrail.schemas import RAW_COLUMNS

UNKNOWN = "unknown"
PARSED_TS = "_parsed_ts"
WATCH = "_watch"

# Reasons a raw row does not reach Silver, in the order the rules apply.
REASON_DUPLICATE = "duplicate"
REASON_UNPARSEABLE = "unparseable_timestamp"
REASON_NEGATIVE = "negative_watch_time"


def dedup_exact(df: DataFrame, keys: tuple[str, ...] = RAW_COLUMNS) -> DataFrame:
    """One row per distinct combination of ``keys``; other columns from any copy."""
    return df.dropDuplicates(list(keys))


def with_parsed_time(df: DataFrame, col: str = "timestamp") -> DataFrame:
    return df.withColumn(PARSED_TS, parse_event_time(col))


def drop_unparsed(df: DataFrame) -> DataFrame:
    return df.where(F.col(PARSED_TS).isNotNull())


def fill_category(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.nullif(col, F.lit("")), F.lit(UNKNOWN))


def fill_categoricals(df: DataFrame, cols: tuple[str, ...] = ("device", "region")) -> DataFrame:
    return df.withColumns({c: fill_category(c) for c in cols})


def with_measure(df: DataFrame, col: str = "watch_time") -> DataFrame:
    return df.withColumn(WATCH, read_number(col))


def negative_measure(c: str = WATCH) -> Column:
    """True when the measure reads as a number below zero (NULL and NaN are not)."""
    return F.coalesce(F.col(c) < 0, F.lit(False))


def drop_negative(df: DataFrame, col: str = WATCH) -> DataFrame:
    return df.where(~negative_measure(col))


def fill_measure(c: str = WATCH) -> Column:
    col = F.col(c)
    return F.when(col.isNull() | F.isnan(col), F.lit(0.0)).otherwise(col)


def to_silver_columns(df: DataFrame, keep_row_key: bool = False, others: tuple[str, ...] = ()) -> DataFrame:
    """Project parsed rows to the Silver column order, followed by ``others`` as they are.

    An ``activity_date`` that the rows have already is kept, so that Spark knows them to be still in its order.
    """
    cal = calendar_columns(PARSED_TS)
    if "activity_date" in df.columns:
        cal["activity_date"] = F.col("activity_date")
    out = [
        F.col("user_id"),
        F.col("event_type"),
        fill_category("device").alias("device"),
        fill_category("region").alias("region"),
        fill_measure(WATCH).alias("watch_time"),
        F.col("content_id"),
        *[cal[name].alias(name) for name in ("activity_date", "hour", "day_of_week", "day_name", "is_weekend")],
        F.col(PARSED_TS).alias("event_ts"),
    ]
    if keep_row_key:
        out.append(F.col(ROW_KEY))
    return df.select(*out, *others)


def clean_distinct(distinct_raw: DataFrame, keep_row_key: bool = False, others: tuple[str, ...] = ()) -> DataFrame:
    """Steps 2-5 over rows that are already distinct on the raw fields."""
    df = with_measure(with_parsed_time(distinct_raw))
    df = drop_negative(drop_unparsed(df))
    return to_silver_columns(df, keep_row_key=keep_row_key, others=others)


def clean(raw: DataFrame, keep_row_key: bool = False) -> DataFrame:
    """Raw rows to Silver rows (all five steps).

    With ``keep_row_key`` the result carries the hidden ``_row_key`` used by
    incremental refreshes to recognise raw rows seen before.
    """
    df = raw.select(*RAW_COLUMNS)
    df = dedup_exact(df)
    if keep_row_key:
        df = df.withColumn(ROW_KEY, raw_row_key(RAW_COLUMNS))
    return clean_distinct(df, keep_row_key=keep_row_key)


def with_row_key(df: DataFrame) -> DataFrame:
    return df.withColumn(ROW_KEY, raw_row_key(RAW_COLUMNS))


def raw_row_counts(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with ``copies``, the number of input rows carrying each."""
    return raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def rejection_reason() -> Column:
    """Why a distinct raw row is left out of Silver, NULL when it is kept."""
    ts = parse_event_time("timestamp")
    return (
        F.when(ts.isNull(), F.lit(REASON_UNPARSEABLE))
        .when(F.coalesce(read_number("watch_time") < 0, F.lit(False)), F.lit(REASON_NEGATIVE))
    )


def quality_counts(raw: DataFrame) -> DataFrame:
    """One row counting input, duplicate, unparseable, negative and clean rows.

    A row counts under the first rule it fails, so the four outcomes add up to
    the input.  Copies are counted in one grouped pass (partial aggregation
    keeps hot copy groups small) and the classification runs once per
    distinct raw row.
    """
    grouped = raw_row_counts(raw).withColumn("_reason", rejection_reason())
    return grouped.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("input_rows"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.count_if(F.col("_reason") == REASON_UNPARSEABLE).cast("bigint").alias("unparseable_rows"),
        F.count_if(F.col("_reason") == REASON_NEGATIVE).cast("bigint").alias("negative_rows"),
        F.count_if(F.col("_reason").isNull()).cast("bigint").alias("clean_rows"),
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """The raw rows cleaning leaves out, one row per (raw row, reason).

    ``duplicate`` rows count the extra copies; a repeated unparseable raw row
    yields both a duplicate and an unparseable row.
    """
    grouped = raw_row_counts(raw).withColumn("_reason", rejection_reason())
    outcomes = F.array(
        F.when(
            F.col("copies") > 1,
            F.struct(F.lit(REASON_DUPLICATE).alias("reason"), (F.col("copies") - 1).cast("bigint").alias("rows")),
        ),
        F.when(
            F.col("_reason").isNotNull(),
            F.struct(F.col("_reason").alias("reason"), F.lit(1).cast("bigint").alias("rows")),
        ),
    )
    return grouped.select(*RAW_COLUMNS, F.inline(F.filter(outcomes, lambda o: o.isNotNull())))


# Equivalent DuckDB SQL for the cleaning outcomes over Bronze.

def cleaned_sql(source: str) -> str:
    """DuckDB SELECT of the Silver rows that cleaning makes from raw relation ``source``."""
    return f"""
WITH g AS (SELECT DISTINCT {RAW_COLS_SQL} FROM {source}),
p AS (SELECT *, {parse_time_sql('"timestamp"')} AS ts, {read_number_sql('watch_time')} AS w FROM g)
SELECT user_id, event_type,
       CASE WHEN device IS NULL OR device = '' THEN 'unknown' ELSE device END AS device,
       CASE WHEN region IS NULL OR region = '' THEN 'unknown' ELSE region END AS region,
       CASE WHEN w IS NULL OR isnan(w) THEN 0.0 ELSE w END AS watch_time,
       content_id, CAST(ts AS DATE) AS activity_date, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week, dayname(ts) AS day_name,
       dayofweek(ts) IN (0, 6) AS is_weekend, ts AS event_ts
FROM p WHERE ts IS NOT NULL AND NOT coalesce(w < 0, false)
"""


def quality_counts_sql(source: str) -> str:
    """DuckDB SELECT of the one-row cleaning counts over raw relation ``source``."""
    return f"""
WITH g AS (SELECT {RAW_COLS_SQL}, count(*) AS copies FROM {source} GROUP BY ALL),
c AS (SELECT copies, {parse_time_sql('"timestamp"')} AS ts, {read_number_sql('watch_time')} AS w FROM g)
SELECT CAST(sum(copies) AS BIGINT) AS input_rows,
       CAST(sum(copies - 1) AS BIGINT) AS duplicate_rows,
       count(*) FILTER (WHERE ts IS NULL) AS unparseable_rows,
       count(*) FILTER (WHERE ts IS NOT NULL AND w < 0) AS negative_rows,
       count(*) FILTER (WHERE ts IS NOT NULL AND NOT coalesce(w < 0, false)) AS clean_rows
FROM c
"""


QUALITY_COUNTS_SQL = quality_counts_sql("activity_bronze")

SILVER_FROM_BRONZE_SQL = cleaned_sql("activity_bronze")

REJECTED_ROWS_SQL = f"""
WITH g AS (SELECT {RAW_COLS_SQL}, count(*) AS copies FROM activity_bronze GROUP BY ALL),
c AS (SELECT *, {parse_time_sql('"timestamp"')} AS ts, {read_number_sql('watch_time')} AS w FROM g)
SELECT {RAW_COLS_SQL}, 'duplicate' AS reason, CAST(copies - 1 AS BIGINT) AS rows FROM c WHERE copies > 1
UNION ALL
SELECT {RAW_COLS_SQL}, 'unparseable_timestamp', CAST(1 AS BIGINT) FROM c WHERE ts IS NULL
UNION ALL
SELECT {RAW_COLS_SQL}, 'negative_watch_time', CAST(1 AS BIGINT) FROM c WHERE ts IS NOT NULL AND w < 0
"""
