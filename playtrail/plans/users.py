"""Single users: a profile of each, and all events of given ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.operators.metrics import PLAY
from playtrail.plans.lake_jobs import new_lake
from playtrail.sources import lake as lk
from playtrail.sources.lake import Lake
from playtrail.sources.tables import read_table


def profiles(silver: DataFrame) -> DataFrame:
    """One row for each user: when they were active, what they watched, and their most frequent device and region.

    Of equally frequent values the first in text order counts.  Rows without a user are left out.
    """
    played = F.when(F.col("event_type") == PLAY, F.col("content_id"))
    return silver.where("user_id is not null").groupBy("user_id").agg(
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
        # A set of dates stays small, while a second distinct count would double all rows.
        F.size(F.collect_set("activity_date")).cast("bigint").alias("active_days"),
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.coalesce(F.col("event_type") == PLAY, F.lit(False))).alias("plays"),
        F.count_distinct(played).alias("titles"),
        F.sum("watch_time").alias("total_watch_time"),
        F.mode("device", True).alias("main_device"),
        F.mode("region", True).alias("main_region"),
    )


def history(spark: SparkSession, lake: Lake, user_ids: Sequence[str]) -> DataFrame:
    """All Silver rows of the given users; ids are compared exactly.

    Stored Silver lies in order of users within each date, so only the pages that can hold them are read.
    """
    silver = lk.read_silver(spark, lake)
    return silver.where(F.col("user_id").isin(sorted(set(user_ids)))) if user_ids else silver.limit(0)


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles(read_table(spark, tables_dir, "activity_silver"))


def user_history(spark: SparkSession, tables_dir: str, user_ids: Sequence[str] = ("user_0000042", "user_0000017")) -> DataFrame:
    """Store the cleaned events as a lake does, and search it for given users."""
    lake = new_lake(spark, "user_history", create=False)
    lk.write_silver(read_table(spark, tables_dir, "activity_silver").withColumn("_row_key", F.lit(None).cast("string")), lake)
    return history(spark, lake, user_ids)


USER_PROFILES_SQL = """
WITH s AS (SELECT * FROM activity_silver WHERE user_id IS NOT NULL),
d AS (SELECT user_id, device, count(*) AS n FROM s GROUP BY ALL),
r AS (SELECT user_id, region, count(*) AS n FROM s GROUP BY ALL),
p AS (SELECT user_id, min(event_ts) AS first_seen, max(event_ts) AS last_seen, count(DISTINCT activity_date) AS active_days,
             count(*) AS total_events, count(*) FILTER (event_type = 'play') AS plays,
             count(DISTINCT content_id) FILTER (event_type = 'play') AS titles, sum(watch_time) AS total_watch_time
      FROM s GROUP BY user_id)
SELECT p.*, (SELECT device FROM d WHERE d.user_id = p.user_id ORDER BY n DESC, device LIMIT 1) AS main_device,
       (SELECT region FROM r WHERE r.user_id = p.user_id ORDER BY n DESC, region LIMIT 1) AS main_region
FROM p
"""

USER_HISTORY_SQL = "SELECT * FROM activity_silver WHERE user_id IN ('user_0000042', 'user_0000017')"
"""The user history of the default users."""
