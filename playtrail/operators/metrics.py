"""The engagement metrics computed from Silver.

All distinct counts are exact unless the function says ``approx``: Spark
plans ``count_distinct`` as a two-level aggregation (first by group key and
user, then by group key), so a hot title or user is pre-aggregated map-side
and no group's users are ever gathered into one task.  Sums of ``watch_time``
are plain doubles; an ``Infinity`` makes the sum and the mean ``Infinity``.

``repeats count each time``: Silver is not unique on its visible columns and
is never de-duplicated again here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAY = "play"

# Registers of the HyperLogLog sketches, as a power of two.  The standard
# deviation of 0.8% keeps estimates well inside a 5% bound.  A sketch grows with
# its group, so the many groups with few users stay small and nearly exact.
APPROX_REGISTERS = 14
APPROX_RSD = 1.04 / 2 ** (APPROX_REGISTERS / 2)


def _users(alias: str = "unique_users"):
    return F.count_distinct("user_id").alias(alias)


def _approx_users(alias: str):
    users = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(APPROX_REGISTERS)))
    return F.coalesce(users, F.lit(0)).cast("bigint").alias(alias)


def daily_active_users(silver: DataFrame, sort: bool = True) -> DataFrame:
    """Per date: distinct non-NULL users and all events of any type."""
    out = silver.groupBy("activity_date").agg(
        _users("unique_users"), F.count(F.lit(1)).alias("total_events")
    )
    return out.orderBy("activity_date") if sort else out


def plays(silver: DataFrame, event_type: str = PLAY) -> DataFrame:
    """Rows whose event type is exactly ``event_type`` (case-sensitive, untrimmed)."""
    return silver.where(F.col("event_type") == F.lit(event_type))


def content_watch_time(silver: DataFrame, sort: bool = True) -> DataFrame:
    """Per title, plays only: total and mean watch time, plays and distinct viewers."""
    out = plays(silver).groupBy("content_id").agg(
        F.sum("watch_time").alias("total_watch_time"),
        F.avg("watch_time").alias("avg_watch_time"),
        F.count(F.lit(1)).alias("play_count"),
        _users("unique_viewers"),
    )
    return out.orderBy(F.desc("total_watch_time"), F.asc_nulls_last("content_id")) if sort else out


def region_engagement(silver: DataFrame, sort: bool = True) -> DataFrame:
    """Per date and region: distinct users, events and total watch time."""
    out = silver.groupBy("activity_date", "region").agg(
        _users("unique_users"),
        F.count(F.lit(1)).alias("total_events"),
        F.sum("watch_time").alias("total_watch_time"),
    )
    return out.orderBy("activity_date", "region") if sort else out


def device_distribution(silver: DataFrame, sort: bool = True) -> DataFrame:
    """Per device: events, distinct users, total and mean watch time."""
    out = silver.groupBy("device").agg(
        F.count(F.lit(1)).alias("total_events"),
        _users("unique_users"),
        F.sum("watch_time").alias("total_watch_time"),
        F.avg("watch_time").alias("avg_watch_time"),
    )
    return out.orderBy(F.desc("total_events"), "device") if sort else out


def peak_hours(silver: DataFrame) -> DataFrame:
    """Events and distinct users per hour of day over all dates."""
    return (
        silver.groupBy("hour")
        .agg(F.count(F.lit(1)).alias("events"), _users("users"))
        .orderBy("hour")
    )


def weekend_engagement(silver: DataFrame) -> DataFrame:
    """Events and mean watch time, weekend against weekday."""
    return silver.groupBy("is_weekend").agg(
        F.count(F.lit(1)).alias("events"), F.avg("watch_time").alias("avg_watch")
    )


# Bounded-error variants: one HyperLogLog++ sketch per group instead of a
# shuffle of every (group, user) pair, for inputs where exact distinct counts
# cost too much.  Event counts and sums stay exact.


def approx_daily_active_users(silver: DataFrame) -> DataFrame:
    return (
        silver.groupBy("activity_date")
        .agg(_approx_users("unique_users_estimate"), F.count(F.lit(1)).alias("total_events"))
        .orderBy("activity_date")
    )


def approx_content_viewers(silver: DataFrame) -> DataFrame:
    return (
        plays(silver)
        .groupBy("content_id")
        .agg(
            F.count(F.lit(1)).alias("play_count"),
            F.sum("watch_time").alias("total_watch_time"),
            _approx_users("unique_viewers_estimate"),
        )
        .orderBy(F.desc("total_watch_time"), F.asc_nulls_last("content_id"))
    )


def approx_region_users(silver: DataFrame) -> DataFrame:
    return (
        silver.groupBy("activity_date", "region")
        .agg(
            _approx_users("unique_users_estimate"),
            F.count(F.lit(1)).alias("total_events"),
            F.sum("watch_time").alias("total_watch_time"),
        )
        .orderBy("activity_date", "region")
    )


def approx_device_users(silver: DataFrame) -> DataFrame:
    return (
        silver.groupBy("device")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            _approx_users("unique_users_estimate"),
            F.sum("watch_time").alias("total_watch_time"),
            F.avg("watch_time").alias("avg_watch_time"),
        )
        .orderBy(F.desc("total_events"), "device")
    )


def approx_peak_hours(silver: DataFrame) -> DataFrame:
    return (
        silver.groupBy("hour")
        .agg(F.count(F.lit(1)).alias("events"), _approx_users("users_estimate"))
        .orderBy("hour")
    )


GOLD_METRICS = {
    "gold_dau": daily_active_users,
    "gold_watch_time_per_content": content_watch_time,
    "gold_region_engagement": region_engagement,
    "gold_device_distribution": device_distribution,
}


# Equivalent DuckDB SQL (tables as views under their names) for the exact metrics.

DAILY_ACTIVE_USERS_SQL = """
SELECT activity_date, count(DISTINCT user_id) AS unique_users, count(*) AS total_events
FROM activity_silver GROUP BY activity_date ORDER BY activity_date
"""

CONTENT_WATCH_TIME_SQL = """
SELECT content_id, sum(watch_time) AS total_watch_time, avg(watch_time) AS avg_watch_time,
       count(*) AS play_count, count(DISTINCT user_id) AS unique_viewers
FROM activity_silver WHERE event_type = 'play'
GROUP BY content_id ORDER BY total_watch_time DESC, content_id NULLS LAST
"""

REGION_ENGAGEMENT_SQL = """
SELECT activity_date, region, count(DISTINCT user_id) AS unique_users, count(*) AS total_events,
       sum(watch_time) AS total_watch_time
FROM activity_silver GROUP BY activity_date, region ORDER BY activity_date, region
"""

DEVICE_DISTRIBUTION_SQL = """
SELECT device, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
       sum(watch_time) AS total_watch_time, avg(watch_time) AS avg_watch_time
FROM activity_silver GROUP BY device ORDER BY total_events DESC, device
"""

PEAK_HOURS_SQL = """
SELECT hour, count(*) AS events, count(DISTINCT user_id) AS users
FROM activity_silver GROUP BY hour ORDER BY hour
"""

WEEKEND_ENGAGEMENT_SQL = """
SELECT is_weekend, count(*) AS events, avg(watch_time) AS avg_watch
FROM activity_silver GROUP BY is_weekend
"""
