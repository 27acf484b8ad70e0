"""Data-quality profiles and audits of the raw feed, Bronze and Silver.

Each profile is one aggregation pass (or one grouped pass plus a tiny
unpivot), so it scales with the table and returns a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrail.functions import TIME_LAYOUTS, calendar_columns, layout_index, parse_event_time, read_number
from playtrail.functions.sql_snippets import RAW_COLS_SQL, layout_index_sql, parse_time_sql, read_number_sql
from playtrail.schemas import RAW_COLUMNS

# Known category values of Silver, compared exactly.
KNOWN_EVENT_TYPES = ("play", "pause", "stop", "skip", "search", "like", "share", "comment", "login", "logout")
KNOWN_DEVICES = ("mobile", "desktop", "tablet", "smart_tv", "unknown")
KNOWN_REGIONS = ("NA", "EU", "APAC", "LATAM", "MEA", "unknown")

# White space counted as padding: space, tab and line breaks.
_PAD_START = r"^[ \t\r\n]"
_PAD_END = r"[ \t\r\n]$"


def _unpivot(df: DataFrame, names: list[str], value_cols: list[str], key: str) -> DataFrame:
    """Turn one wide row of ``<name>__<value>`` columns into one row per name."""
    structs = [
        F.struct(F.lit(n).alias(key), *[F.col(f"{n}__{v}").alias(v) for v in value_cols]) for n in names
    ]
    return df.select(F.inline(F.array(*structs)))


def timestamp_format_profile(feed: DataFrame, layouts: tuple[str, ...] = TIME_LAYOUTS) -> DataFrame:
    """Rows per accepted time layout (first that parses) and ``none``, with shares."""
    idx = layout_index("timestamp", layouts)
    aggs = [F.count_if(idx == i).alias(f"l{i}__rows") for i in range(len(layouts))]
    aggs.append(F.count_if(idx.isNull()).alias("none__rows"))
    aggs.append(F.count(F.lit(1)).alias("_total"))
    wide = feed.agg(*aggs)
    names = [f"l{i}" for i in range(len(layouts))] + ["none"]
    labels = F.create_map(*[x for i, p in enumerate(layouts) for x in (F.lit(f"l{i}"), F.lit(p))], F.lit("none"), F.lit("none"))
    structs = [F.struct(F.lit(n).alias("k"), F.col(f"{n}__rows").cast("bigint").alias("rows")) for n in names]
    return wide.select(F.col("_total"), F.inline(F.array(*structs))).select(
        labels[F.col("k")].alias("layout"),
        F.col("rows"),
        F.when(F.col("_total") > 0, F.col("rows") / F.col("_total")).alias("share"),
    )


def feed_column_profile(feed: DataFrame, cols: tuple[str, ...] = RAW_COLUMNS) -> DataFrame:
    """Per raw column: NULLs, empty text, padded text, distinct values, longest value.

    Distinct values are exact.  Rather than seven separate distinct
    aggregations (seven shuffles of the feed), each row is exploded into
    (column, value) pairs, de-duplicated once and counted per column.
    """
    simple = feed.agg(
        *[
            agg
            for c in cols
            for agg in (
                F.count_if(F.col(c).isNull()).alias(f"{c}__null_rows"),
                F.count_if(F.col(c) == F.lit("")).alias(f"{c}__empty_rows"),
                F.count_if((F.col(c) != F.lit("")) & (F.col(c).rlike(_PAD_START) | F.col(c).rlike(_PAD_END))).alias(f"{c}__padded_rows"),
                F.max(F.length(c)).alias(f"{c}__max_length"),
            )
        ]
    )
    simple = _unpivot(simple, list(cols), ["null_rows", "empty_rows", "padded_rows", "max_length"], "column_name")
    pairs = feed.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols]))
    ).where(F.col("value").isNotNull())
    distinct = pairs.distinct().groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values")
    )
    names = feed.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (
        simple.join(F.broadcast(names), "column_name")
        .join(distinct, "column_name", "left")
        .select(
            "column_name",
            F.col("null_rows").cast("bigint").alias("null_rows"),
            F.col("empty_rows").cast("bigint").alias("empty_rows"),
            F.col("padded_rows").cast("bigint").alias("padded_rows"),
            F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
            F.col("max_length").cast("int").alias("max_length"),
        )
    )


WATCH_CLASSES = ("null", "empty", "not_numeric", "nan", "infinite", "negative", "zero", "positive")


def watch_time_class(text: str | Column = "watch_time") -> Column:
    t = F.col(text) if isinstance(text, str) else text
    v = read_number(t)
    return (
        F.when(t.isNull(), F.lit("null"))
        .when(F.trim(t, F.lit(" \t\r\n")) == F.lit(""), F.lit("empty"))
        .when(v.isNull(), F.lit("not_numeric"))
        .when(F.isnan(v), F.lit("nan"))
        .when(F.abs(v) == F.lit(float("inf")), F.lit("infinite"))
        .when(v < 0, F.lit("negative"))
        .when(v == 0, F.lit("zero"))
        .otherwise(F.lit("positive"))
    )


def watch_time_profile(bronze: DataFrame) -> DataFrame:
    """Bronze rows per class of raw watch-time text, zeros included."""
    cls = watch_time_class("watch_time")
    wide = bronze.agg(*[F.count_if(cls == F.lit(k)).alias(f"{k}__rows") for k in WATCH_CLASSES])
    return _unpivot(wide, list(WATCH_CLASSES), ["rows"], "class").select(
        "class", F.col("rows").cast("bigint").alias("rows")
    )


INTEGRITY_CHECKS = (
    "activity_date",
    "hour",
    "day_of_week",
    "day_name",
    "is_weekend",
    "watch_time",
    "device",
    "region",
    "event_ts",
)


def silver_integrity_check(silver: DataFrame) -> DataFrame:
    """Rows of stored Silver breaking each of its guarantees (zeros included)."""
    cal = calendar_columns("event_ts")
    ts = F.col("event_ts")

    def differs(name: str) -> Column:
        return ~F.col(name).eqNullSafe(cal[name])

    fails = {
        "activity_date": differs("activity_date"),
        "hour": differs("hour"),
        "day_of_week": differs("day_of_week"),
        "day_name": differs("day_name"),
        "is_weekend": differs("is_weekend"),
        "watch_time": F.col("watch_time").isNull() | F.isnan("watch_time") | (F.col("watch_time") < 0),
        "device": F.col("device").isNull() | (F.col("device") == F.lit("")),
        "region": F.col("region").isNull() | (F.col("region") == F.lit("")),
        "event_ts": ts.isNull() | (F.unix_micros(ts) % F.lit(1_000_000) != 0),
    }
    wide = silver.agg(*[F.count_if(F.coalesce(fails[k], F.lit(True))).alias(f"{k}__violations") for k in INTEGRITY_CHECKS])
    return _unpivot(wide, list(INTEGRITY_CHECKS), ["violations"], "check").select(
        "check", F.col("violations").cast("bigint").alias("violations")
    )


def unknown_category_values(silver: DataFrame) -> DataFrame:
    """Event types, devices and regions outside the known values, with row counts.

    ``near_known`` marks values that become known after trimming white space
    and ignoring case.
    """
    known = {"event_type": KNOWN_EVENT_TYPES, "device": KNOWN_DEVICES, "region": KNOWN_REGIONS}
    pairs = silver.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in known]))
    )
    is_unknown = F.lit(False)
    near = F.lit(False)
    for c, values in known.items():
        on_col = F.col("column_name") == F.lit(c)
        is_unknown = is_unknown | (on_col & ~F.coalesce(F.col("value").isin(*values), F.lit(False)))
        folded = F.lower(F.trim(F.col("value"), F.lit(" \t\r\n")))
        near = near | (on_col & F.coalesce(folded.isin(*[v.lower() for v in values]), F.lit(False)))
    return (
        pairs.where(is_unknown)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("near_known", near)
    )


SILVER_REPEAT_KEYS = ("user_id", "event_type", "device", "region", "watch_time", "content_id", "event_ts")


def silver_repeats(silver: DataFrame) -> DataFrame:
    """Events appearing in more than one Silver row, with the number of copies.

    Grouping treats NULL as equal to NULL and, for doubles, Infinity as equal
    to itself, as required.
    """
    return (
        silver.groupBy(*SILVER_REPEAT_KEYS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def duplicate_groups(bronze: DataFrame) -> DataFrame:
    """Raw rows delivered more than once: copies, distinct runs and distinct files.

    The inner grouping by (raw row, run, file) collapses copies map-side
    first, so a group holding a large share of the rows stays cheap.  Rows that
    came once, nearly all, are out before the distinct counts multiply the rest.
    """
    per_lineage = bronze.groupBy(*RAW_COLUMNS, "_ingestion_ts", "_source_file").agg(F.count(F.lit(1)).alias("n"))
    copies = F.sum("n").over(Window.partitionBy(*RAW_COLUMNS)).alias("copies")
    repeated = per_lineage.select("*", copies).where(F.col("copies") > 1)
    return repeated.groupBy(*RAW_COLUMNS).agg(
        F.max("copies").alias("copies"),
        F.count_distinct("_ingestion_ts").alias("batches"),
        F.count_distinct("_source_file").alias("files"),
    )


def ingestion_batches(bronze: DataFrame) -> DataFrame:
    """Per ingestion run and source file: rows, distinct raw rows and event-date range."""
    per_row = bronze.groupBy("_ingestion_ts", "_source_file", *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    day = F.to_date(parse_event_time("timestamp"))
    return (
        per_row.groupBy(F.col("_ingestion_ts").alias("ingestion_ts"), F.col("_source_file").alias("source_file"))
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min(day).alias("first_event_date"),
            F.max(day).alias("last_event_date"),
        )
        .orderBy("ingestion_ts", "source_file")
    )


def ingestion_time(text: str | Column = "_ingestion_ts") -> Column:
    """An ingestion-run ISO text (fraction optional) read as a UTC timestamp."""
    t = F.col(text) if isinstance(text, str) else text
    return t.try_cast("timestamp")


def late_events(bronze: DataFrame) -> DataFrame:
    """Per ingestion run: parsed rows, rows older than the previous run's start, oldest late date.

    The runs (one row each) get their predecessor's start with a window over
    the run list, which is joined back to the parsed rows; adaptive execution
    broadcasts it when its measured size is small.
    """
    parsed = bronze.select("_ingestion_ts", parse_event_time("timestamp").alias("_ts")).where(F.col("_ts").isNotNull())
    per_run = parsed.groupBy("_ingestion_ts").agg(F.count(F.lit(1)).alias("rows"))
    runs = per_run.withColumn("_start", ingestion_time("_ingestion_ts")).withColumn(
        "_prev_start", F.lag("_start").over(Window.orderBy("_start", "_ingestion_ts"))
    )
    late = (
        parsed.join(runs.select("_ingestion_ts", "_prev_start"), "_ingestion_ts")
        .where(F.col("_ts") < F.col("_prev_start"))
        .groupBy("_ingestion_ts")
        .agg(F.count(F.lit(1)).alias("late_rows"), F.min(F.to_date("_ts")).alias("oldest_event_date"))
    )
    return (
        runs.join(late, "_ingestion_ts", "left")
        .select(
            F.col("_ingestion_ts").alias("ingestion_ts"),
            F.col("rows").cast("bigint").alias("rows"),
            F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
            "oldest_event_date",
        )
        .orderBy("ingestion_ts")
    )


# Equivalent DuckDB SQL for the profiles.

TIMESTAMP_FORMAT_PROFILE_SQL = f"""
WITH c AS (SELECT coalesce({layout_index_sql('"timestamp"')}, -1) AS i FROM activity_feed),
l AS (SELECT * FROM (VALUES (0, 'yyyy-MM-dd HH:mm:ss'), (1, 'dd/MM/yyyy HH:mm:ss'),
      (2, 'yyyy-MM-dd''T''HH:mm:ss'), (3, 'MM-dd-yyyy HH:mm:ss'), (-1, 'none')) AS t(i, layout)),
k AS (SELECT l.layout, count(c.i) AS rows FROM l LEFT JOIN c ON c.i = l.i GROUP BY l.layout)
SELECT layout, CAST(rows AS BIGINT) AS rows, CAST(rows AS DOUBLE) / sum(rows) OVER () AS share FROM k
"""

FEED_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {q} IS NULL) AS null_rows,
       count(*) FILTER (WHERE {q} = '') AS empty_rows,
       count(*) FILTER (WHERE {q} <> '' AND regexp_matches({q}, '^[ \t\r\n]|[ \t\r\n]$')) AS padded_rows,
       count(DISTINCT {q}) AS distinct_values, CAST(max(length({q})) AS INTEGER) AS max_length
FROM activity_feed"""
    for c, q in [(c, f'"{c}"') for c in RAW_COLUMNS]
)

WATCH_TIME_PROFILE_SQL = f"""
WITH c AS (
  SELECT CASE WHEN watch_time IS NULL THEN 'null'
              WHEN trim(watch_time, ' \t\r\n') = '' THEN 'empty'
              WHEN {read_number_sql('watch_time')} IS NULL THEN 'not_numeric'
              WHEN isnan({read_number_sql('watch_time')}) THEN 'nan'
              WHEN isinf({read_number_sql('watch_time')}) THEN 'infinite'
              WHEN {read_number_sql('watch_time')} < 0 THEN 'negative'
              WHEN {read_number_sql('watch_time')} = 0 THEN 'zero'
              ELSE 'positive' END AS class
  FROM activity_bronze),
k AS (SELECT * FROM (VALUES ('null'), ('empty'), ('not_numeric'), ('nan'), ('infinite'), ('negative'),
      ('zero'), ('positive')) AS t(class))
SELECT k.class, CAST(count(c.class) AS BIGINT) AS rows FROM k LEFT JOIN c ON c.class = k.class GROUP BY k.class
"""

SILVER_REPEATS_SQL = """
SELECT user_id, event_type, device, region, watch_time, content_id, event_ts, count(*) AS copies
FROM activity_silver GROUP BY ALL HAVING count(*) > 1
"""

DUPLICATE_GROUPS_SQL = f"""
SELECT {RAW_COLS_SQL}, count(*) AS copies, count(DISTINCT _ingestion_ts) AS batches,
       count(DISTINCT _source_file) AS files
FROM activity_bronze GROUP BY ALL HAVING count(*) > 1
"""

INGESTION_BATCHES_SQL = f"""
WITH d AS (SELECT _ingestion_ts, _source_file, {RAW_COLS_SQL}, count(*) AS n FROM activity_bronze GROUP BY ALL)
SELECT _ingestion_ts AS ingestion_ts, _source_file AS source_file, CAST(sum(n) AS BIGINT) AS rows,
       count(*) AS distinct_rows, min(CAST({parse_time_sql('"timestamp"')} AS DATE)) AS first_event_date,
       max(CAST({parse_time_sql('"timestamp"')} AS DATE)) AS last_event_date
FROM d GROUP BY ALL ORDER BY ingestion_ts, source_file
"""

LATE_EVENTS_SQL = f"""
WITH p AS (SELECT _ingestion_ts, {parse_time_sql('"timestamp"')} AS ts FROM activity_bronze),
r AS (SELECT _ingestion_ts, count(*) AS rows, CAST(_ingestion_ts AS TIMESTAMP) AS start
      FROM p WHERE ts IS NOT NULL GROUP BY _ingestion_ts),
w AS (SELECT *, lag(start) OVER (ORDER BY start, _ingestion_ts) AS prev FROM r)
SELECT w._ingestion_ts AS ingestion_ts, CAST(w.rows AS BIGINT) AS rows,
       CAST(count(p.ts) FILTER (WHERE p.ts < w.prev) AS BIGINT) AS late_rows,
       min(CAST(p.ts AS DATE)) FILTER (WHERE p.ts < w.prev) AS oldest_event_date
FROM w JOIN p ON p._ingestion_ts = w._ingestion_ts AND p.ts IS NOT NULL
GROUP BY w._ingestion_ts, w.rows ORDER BY ingestion_ts
"""

UNKNOWN_CATEGORY_VALUES_SQL = """
WITH v AS (
  SELECT 'event_type' AS column_name, event_type AS value FROM activity_silver
  WHERE event_type IS NULL OR event_type NOT IN ('play','pause','stop','skip','search','like','share','comment','login','logout')
  UNION ALL
  SELECT 'device', device FROM activity_silver
  WHERE device IS NULL OR device NOT IN ('mobile','desktop','tablet','smart_tv','unknown')
  UNION ALL
  SELECT 'region', region FROM activity_silver
  WHERE region IS NULL OR region NOT IN ('NA','EU','APAC','LATAM','MEA','unknown'))
SELECT column_name, value, count(*) AS rows,
  coalesce(CASE column_name
    WHEN 'event_type' THEN lower(trim(value, ' \t\r\n')) IN ('play','pause','stop','skip','search','like','share','comment','login','logout')
    WHEN 'device' THEN lower(trim(value, ' \t\r\n')) IN ('mobile','desktop','tablet','smart_tv','unknown')
    ELSE lower(trim(value, ' \t\r\n')) IN ('na','eu','apac','latam','mea','unknown') END, false) AS near_known
FROM v GROUP BY column_name, value
"""

SILVER_INTEGRITY_CHECK_SQL = """
WITH s AS (SELECT *, timezone('UTC', event_ts) AS t FROM activity_silver),
a AS (SELECT
  count(*) FILTER (WHERE activity_date IS DISTINCT FROM CAST(t AS DATE)) AS c_activity_date,
  count(*) FILTER (WHERE hour IS DISTINCT FROM hour(t)) AS c_hour,
  count(*) FILTER (WHERE day_of_week IS DISTINCT FROM dayofweek(t) + 1) AS c_day_of_week,
  count(*) FILTER (WHERE day_name IS DISTINCT FROM dayname(t)) AS c_day_name,
  count(*) FILTER (WHERE is_weekend IS DISTINCT FROM (dayofweek(t) IN (0, 6))) AS c_is_weekend,
  count(*) FILTER (WHERE watch_time IS NULL OR isnan(watch_time) OR watch_time < 0) AS c_watch_time,
  count(*) FILTER (WHERE device IS NULL OR device = '') AS c_device,
  count(*) FILTER (WHERE region IS NULL OR region = '') AS c_region,
  count(*) FILTER (WHERE t IS NULL OR microsecond(t) % 1000000 <> 0) AS c_event_ts
FROM s)
SELECT 'activity_date' AS "check", c_activity_date AS violations FROM a
UNION ALL SELECT 'hour', c_hour FROM a UNION ALL SELECT 'day_of_week', c_day_of_week FROM a
UNION ALL SELECT 'day_name', c_day_name FROM a UNION ALL SELECT 'is_weekend', c_is_weekend FROM a
UNION ALL SELECT 'watch_time', c_watch_time FROM a UNION ALL SELECT 'device', c_device FROM a
UNION ALL SELECT 'region', c_region FROM a UNION ALL SELECT 'event_ts', c_event_ts FROM a
"""
