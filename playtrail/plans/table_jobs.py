"""Read-only queries over a folder of tables, one function per query.

Every function takes ``(spark, tables_dir)``, reads whole tables from that
folder and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from playtrail.operators import cleaning, metrics, profiles, reports, warehouse_rules
from playtrail.sources.tables import read_table

RECENT_AS_OF = dt.date(2026, 8, 31)
RANGE_FROM = dt.date(2026, 7, 1)
RANGE_TO = dt.date(2026, 7, 7)


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "activity_silver")


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "activity_bronze")


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "activity_feed")


# Gold metrics over stored Silver.


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.daily_active_users(_silver(spark, tables_dir))


def content_watch_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.content_watch_time(_silver(spark, tables_dir))


def region_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.region_engagement(_silver(spark, tables_dir))


def device_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.device_distribution(_silver(spark, tables_dir))


def peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.peak_hours(_silver(spark, tables_dir))


def weekend_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.weekend_engagement(_silver(spark, tables_dir))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.approx_daily_active_users(_silver(spark, tables_dir))


def approx_content_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.approx_content_viewers(_silver(spark, tables_dir))


def approx_region_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.approx_region_users(_silver(spark, tables_dir))


def approx_device_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.approx_device_users(_silver(spark, tables_dir))


def approx_peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.approx_peak_hours(_silver(spark, tables_dir))


# Reports.


def weekly_region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekly_region_summary(metrics.region_engagement(_silver(spark, tables_dir), sort=False))


def device_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.device_share(metrics.device_distribution(_silver(spark, tables_dir), sort=False))


def recent_dau(spark: SparkSession, tables_dir: str, as_of: dt.date = RECENT_AS_OF) -> DataFrame:
    return reports.recent_dau(metrics.daily_active_users(_silver(spark, tables_dir), sort=False), as_of=as_of)


def top_content(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return reports.top_content(metrics.content_watch_time(_silver(spark, tables_dir), sort=False), n=n)


def run_history(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return reports.run_history(read_table(spark, tables_dir, "run_log"), n=n)


def dashboard_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = _silver(spark, tables_dir)
    return reports.dashboard_feeds(
        metrics.daily_active_users(silver, sort=False),
        reports.top_content_rows(metrics.content_watch_time(silver, sort=False)),
        metrics.region_engagement(silver, sort=False),
        metrics.device_distribution(silver, sort=False),
    )


def silver_date_range(
    spark: SparkSession, tables_dir: str, from_date: dt.date = RANGE_FROM, to_date: dt.date = RANGE_TO
) -> DataFrame:
    from pyspark.sql import functions as F

    return _silver(spark, tables_dir).where(
        F.col("activity_date").between(F.lit(from_date), F.lit(to_date))
    )


SILVER_DATE_RANGE_SQL = """
SELECT * FROM activity_silver WHERE activity_date BETWEEN DATE '2026-07-01' AND DATE '2026-07-07'
"""


# Cleaning outcomes over Bronze.


def quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.quality_counts(_bronze(spark, tables_dir))


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw rows of stored Bronze with their reasons (no writes)."""
    return cleaning.rejected_rows(_bronze(spark, tables_dir))


def cleaned_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows as cleaning makes them from stored Bronze (no writes)."""
    return cleaning.clean(_bronze(spark, tables_dir))


# Profiles and audits.


def timestamp_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.timestamp_format_profile(_feed(spark, tables_dir))


def feed_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.feed_column_profile(_feed(spark, tables_dir))


def watch_time_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.watch_time_profile(_bronze(spark, tables_dir))


def silver_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.silver_integrity_check(_silver(spark, tables_dir))


def unknown_category_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.unknown_category_values(_silver(spark, tables_dir))


def silver_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.silver_repeats(_silver(spark, tables_dir))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.duplicate_groups(_bronze(spark, tables_dir))


def ingestion_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.ingestion_batches(_bronze(spark, tables_dir))


def late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.late_events(_bronze(spark, tables_dir))


def table_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = _silver(spark, tables_dir)
    tables = {name: fn(silver, sort=False) for name, fn in metrics.GOLD_METRICS.items()}
    tables["pipeline_runs"] = read_table(spark, tables_dir, "run_log")
    return warehouse_rules.table_contract(tables, read_table(spark, tables_dir, "column_rules"))


def reconcile_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse_rules.reconcile_layers(_bronze(spark, tables_dir))


# Test-data synthesis over the stored tables.


def inject_defects(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Stored Silver turned into a dirty raw feed with known defect rates.

    Each row's draws hash its values and its number among equal rows, so
    repeated rows get independent defects and the result depends neither on
    files nor on partitions.
    """
    from pyspark.sql import functions as F

    from playtrail.operators import synth

    silver = synth.numbered_copies(read_table(spark, tables_dir, "activity_silver"))
    return synth.inject_defects(silver, seed=seed, identity=[F.col(c) for c in silver.columns])


def inject_duplicates(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """The feed plus about 1% exact copies; also written as header CSV.

    The returned frame is the deterministic result itself: a CSV round trip
    cannot tell empty text from NULL, so reading the files back would not
    return the rows that were copied.
    """
    from pyspark.sql import functions as F

    from playtrail.operators import synth
    from playtrail.schemas import RAW_COLUMNS
    from playtrail.session import new_work_dir
    from playtrail.sources.feed import write_feed_csv

    feed = synth.numbered_copies(read_table(spark, tables_dir, "activity_feed").select(*RAW_COLUMNS))
    out = synth.inject_duplicates(feed, seed=seed, identity=[F.col(c) for c in feed.columns]).select(*RAW_COLUMNS)
    write_feed_csv(out, new_work_dir(spark, "inject_duplicates"))
    return out


def _gold_long_sql() -> str:
    """The four Gold metrics over Silver as (table_name, row id, column_name, value text) rows."""
    metrics_sql = {
        "gold_dau": "SELECT activity_date, count(DISTINCT user_id) AS unique_users, count(*) AS total_events "
        "FROM activity_silver GROUP BY ALL",
        "gold_watch_time_per_content": "SELECT content_id, sum(watch_time) AS total_watch_time, "
        "avg(watch_time) AS avg_watch_time, count(*) AS play_count, count(DISTINCT user_id) AS unique_viewers "
        "FROM activity_silver WHERE event_type = 'play' GROUP BY ALL",
        "gold_region_engagement": "SELECT activity_date, region, count(DISTINCT user_id) AS unique_users, "
        "count(*) AS total_events, sum(watch_time) AS total_watch_time FROM activity_silver GROUP BY ALL",
        "gold_device_distribution": "SELECT device, count(*) AS total_events, count(DISTINCT user_id) AS unique_users, "
        "sum(watch_time) AS total_watch_time, avg(watch_time) AS avg_watch_time FROM activity_silver GROUP BY ALL",
        "pipeline_runs": "SELECT * FROM run_log",
    }
    parts = []
    for name, sql in metrics_sql.items():
        parts.append(
            f"SELECT '{name}' AS table_name, rid, name AS column_name, value FROM ("
            f"WITH z AS (SELECT row_number() OVER () AS rid, CAST(COLUMNS(*) AS VARCHAR) FROM ({sql})) "
            "FROM z UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (rid)))))"
        )
    return "\nUNION ALL\n".join(parts)


TABLE_CONTRACT_SQL = f"""
WITH long AS ({_gold_long_sql()}),
rules AS (SELECT DISTINCT * FROM column_rules),
nn AS (
  SELECT r.table_name, 'not_null' AS rule, r.column_name, count(l.rid) FILTER (WHERE l.value IS NULL) AS violations
  FROM rules r LEFT JOIN long l ON l.table_name = r.table_name AND l.column_name = r.column_name
  WHERE r.not_null GROUP BY ALL),
ml AS (
  SELECT r.table_name, 'max_length' AS rule, r.column_name,
         count(l.rid) FILTER (WHERE length(l.value) > r.max_length) AS violations
  FROM rules r LEFT JOIN long l ON l.table_name = r.table_name AND l.column_name = r.column_name
  WHERE r.max_length IS NOT NULL GROUP BY ALL),
keys AS (
  SELECT l.table_name, l.rid,
         string_agg(coalesce('v' || l.value, 'n'), chr(1) ORDER BY r.key_position) AS k
  FROM rules r JOIN long l ON l.table_name = r.table_name AND l.column_name = r.column_name
  WHERE r.key_position IS NOT NULL GROUP BY ALL),
kc AS (SELECT table_name, k, count(*) AS n FROM keys GROUP BY ALL),
pk AS (
  SELECT r.table_name, 'primary_key' AS rule,
         string_agg(r.column_name, ',' ORDER BY r.key_position) AS column_name,
         coalesce((SELECT sum(n) FROM kc WHERE kc.table_name = r.table_name AND n > 1), 0) AS violations
  FROM rules r WHERE r.key_position IS NOT NULL GROUP BY r.table_name)
SELECT table_name, rule, column_name, CAST(violations AS BIGINT) AS violations FROM nn
UNION ALL SELECT table_name, rule, column_name, CAST(violations AS BIGINT) FROM ml
UNION ALL SELECT table_name, rule, column_name, CAST(violations AS BIGINT) FROM pk
"""
