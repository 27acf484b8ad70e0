"""Incremental-load queries over a folder of tables, one function per query.

Each takes ``(spark, tables_dir)``: Bronze and the checkpoint history come
from the folder, and any lake state is built in a fresh lake under the
session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.operators import incremental as inc
from playtrail.operators.cleaning import cleaned_sql
from playtrail.plans import changes, incremental, refresh
from playtrail.plans.lake_jobs import new_lake, publish_report
from playtrail.schemas import GOLD_TABLES
from playtrail.sources import lake as lk
from playtrail.sources.feed import iso_text, utc_now
from playtrail.sources.tables import read_table
from playtrail.sources.warehouse import ParquetWarehouse

BACKFILL_FROM = dt.date(2026, 7, 1)
BACKFILL_TO = dt.date(2026, 7, 7)


def _bronze(spark, tables_dir):
    return read_table(spark, tables_dir, "activity_bronze")


def _mark(spark, tables_dir) -> str:
    return inc.mark_in_force(read_table(spark, tables_dir, "load_mark"))


def rows_since_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.rows_since_mark(_bronze(spark, tables_dir), _mark(spark, tables_dir))


def touched_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.touched_dates(rows_since_mark(spark, tables_dir))


def advance_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new mark after loading the delta, appended to a fresh checkpoint history."""
    lake = new_lake(spark, "advance_mark", create=False)
    mark = _mark(spark, tables_dir)
    n, top = inc.delta_summary(inc.rows_since_mark(_bronze(spark, tables_dir), mark))
    new_mark = top if n else mark
    saved_at = iso_text(utc_now())
    record = spark.createDataFrame([(new_mark, saved_at)], "last_ingestion_ts string, updated_at string")
    if n:
        record.write.mode("append").parquet(lake.marks)
    return record


def archive_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the delta and report the rows of each archived run."""
    lake = new_lake(spark, "archive_delta", create=False)
    delta = rows_since_mark(spark, tables_dir)
    incremental.archive_delta(delta, lake)
    runs = [r[0] for r in delta.select("_ingestion_ts").distinct().collect()]
    return inc.archive_counts(incremental.read_archive(spark, lake), runs)


def _lake_at_mark(spark, tables_dir, name):
    lake = new_lake(spark, name, create=False)
    bronze = _bronze(spark, tables_dir)
    marks = read_table(spark, tables_dir, "load_mark")
    mark = inc.mark_in_force(marks)
    incremental.build_as_of(spark, bronze, lake, mark)
    return lake, bronze, marks, mark


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From a lake built up to the saved mark, load the rest of Bronze incrementally."""
    lake, bronze, marks, _ = _lake_at_mark(spark, tables_dir, "incremental_refresh")
    res = incremental.incremental_refresh(spark, bronze, lake, marks=marks)
    return spark.createDataFrame([(res.new_rows, res.new_mark)], "new_rows bigint, new_mark string")


def incremental_device_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From a lake built up to the saved mark, load the rest run by run, keeping the title and device metrics current from their stored state."""
    lake, bronze, _, mark = _lake_at_mark(spark, tables_dir, "incremental_device_viewers")
    refresh.save_mark(spark, lake, mark)
    incremental.catch_up(spark, bronze, lake)
    content, device = (lk.read_gold(spark, lake, t) for t in ("gold_watch_time_per_content", "gold_device_distribution"))
    titles = content.select(
        F.lit("content").alias("metric"), F.col("content_id").alias("item"), F.col("play_count").alias("total_events"),
        F.col("unique_viewers").alias("unique_users"), "total_watch_time", "avg_watch_time",
    )
    return titles.unionByName(device.withColumnRenamed("device", "item").withColumn("metric", F.lit("device")))


def gold_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From a lake built up to the saved mark, load the rest of Bronze; the Gold rows that this added or restated."""
    lake, bronze, marks, mark = _lake_at_mark(spark, tables_dir, "gold_changes")
    changes.load_with_changes(spark, bronze, lake, marks)
    return changes.read_changes(spark, lake, mark)


def incremental_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From a lake built up to the saved mark, load the rest of Bronze and publish Gold."""
    lake, bronze, marks, _ = _lake_at_mark(spark, tables_dir, "incremental_publish")
    rules = read_table(spark, tables_dir, "column_rules")
    return publish_report(spark, incremental.refresh_and_publish(spark, bronze, lake, rules, ParquetWarehouse(f"{lake.root}/warehouse"), marks))


def replay_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the last run at or before the saved mark on a lake built up to the mark."""
    lake, bronze, _, mark = _lake_at_mark(spark, tables_dir, "replay_batch")
    batch = inc.rows_up_to(bronze, mark).agg(F.max("_ingestion_ts")).first()[0]
    archived, added, changed = incremental.replay_batch(spark, bronze, lake, batch)
    return spark.createDataFrame(
        [(batch, archived, added, changed)],
        "batch string, archived_rows bigint, silver_rows_added bigint, gold_rows_changed bigint",
    )


def incremental_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all of Bronze run by run into an empty lake; one row per step."""
    lake = new_lake(spark, "incremental_catch_up")
    steps = incremental.catch_up(spark, _bronze(spark, tables_dir), lake)
    return spark.createDataFrame(
        [(s.step, s.ingestion_ts, s.new_rows, s.silver_rows, s.dau_rows) for s in steps],
        "step int, ingestion_ts string, new_rows bigint, silver_rows bigint, dau_rows bigint",
    )


def incremental_vs_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build Silver and Gold in full and run by run; count differing rows per table."""
    bronze = _bronze(spark, tables_dir)
    full = new_lake(spark, "full_build", create=False)
    refresh.silver_build(spark, bronze, full)
    refresh.gold_build(spark, lk.read_silver(spark, full), full)
    step = new_lake(spark, "step_build")
    incremental.catch_up(spark, bronze, step)
    rows = []
    pairs = [("silver", lk.read_silver(spark, full), lk.read_silver(spark, step))]
    pairs += [(t, lk.read_gold(spark, full, t), lk.read_gold(spark, step, t)) for t in GOLD_TABLES]
    for name, a, b in pairs:
        rows.append((name, a.count(), b.count(), incremental.differing_rows(a, b, incremental.GOLD_KEYS.get(name, ()))))
    return spark.createDataFrame(
        rows, "table_name string, full_rows bigint, incremental_rows bigint, differing_rows bigint"
    )


def backfill_dates(
    spark: SparkSession, tables_dir: str, from_date: dt.date = BACKFILL_FROM, to_date: dt.date = BACKFILL_TO
) -> DataFrame:
    lake = new_lake(spark, "backfill_dates", create=False)
    return incremental.backfill_dates(spark, _bronze(spark, tables_dir), lake, from_date, to_date)


INCREMENTAL_VS_FULL_SQL = f"""
WITH s AS ({cleaned_sql("activity_bronze")}),
n AS (
  SELECT 'silver' AS table_name, count(*) AS rows FROM s
  UNION ALL SELECT 'gold_dau', count(DISTINCT activity_date) FROM s
  UNION ALL SELECT 'gold_watch_time_per_content', count(*) FROM (SELECT DISTINCT content_id FROM s WHERE event_type = 'play')
  UNION ALL SELECT 'gold_region_engagement', count(*) FROM (SELECT DISTINCT activity_date, region FROM s)
  UNION ALL SELECT 'gold_device_distribution', count(DISTINCT device) FROM s)
SELECT table_name, rows AS full_rows, rows AS incremental_rows, CAST(0 AS BIGINT) AS differing_rows FROM n
"""

INCREMENTAL_DEVICE_VIEWERS_SQL = f"""
WITH s AS ({cleaned_sql("activity_bronze")}),
i AS (SELECT 'content' AS metric, content_id AS item, user_id, watch_time FROM s WHERE event_type = 'play'
      UNION ALL SELECT 'device', device, user_id, watch_time FROM s)
SELECT metric, item, count(*) AS total_events, count(DISTINCT user_id) AS unique_users, sum(watch_time) AS total_watch_time,
       avg(watch_time) AS avg_watch_time
FROM i GROUP BY metric, item
"""

GOLD_CHANGES_SQL = f"""
WITH old AS ({cleaned_sql(f"(SELECT * FROM activity_bronze WHERE _ingestion_ts <= ({inc.MARK_IN_FORCE_SQL}))")}),
new AS ({cleaned_sql("activity_bronze")}),
e AS (SELECT true AS is_new, * FROM new UNION ALL SELECT false, * FROM old),
g AS (SELECT 'gold_dau' AS table_name, activity_date, NULL AS item, is_new, user_id, NULL AS w FROM e
      UNION ALL SELECT 'gold_region_engagement', activity_date, region, is_new, user_id, watch_time FROM e
      UNION ALL SELECT 'gold_watch_time_per_content', NULL, content_id, is_new, user_id, watch_time FROM e WHERE event_type = 'play'
      UNION ALL SELECT 'gold_device_distribution', NULL, device, is_new, user_id, watch_time FROM e),
c AS (SELECT table_name, activity_date, item, count(*) FILTER (NOT is_new) AS n, count(*) FILTER (is_new) AS new_events,
             count(DISTINCT user_id) FILTER (NOT is_new) AS u, count(DISTINCT user_id) FILTER (is_new) AS new_users,
             sum(w) FILTER (NOT is_new) AS old_watch_time, sum(w) FILTER (is_new) AS new_watch_time
      FROM g GROUP BY ALL)
SELECT table_name, activity_date, item, nullif(n, 0) AS old_events, new_events, CASE WHEN n > 0 THEN u END AS old_users, new_users,
       old_watch_time, new_watch_time
FROM c WHERE n <> new_events
"""
