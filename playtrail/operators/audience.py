"""How many users stay, and for how long: rolling active users, weekly retention and sessions, over Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtrail.functions.numbers import ratio_hundredths
from playtrail.sources.tables import read_table


def rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users of the 1, 7 and 30 days that end with each date.

    An active day counts for its user until the window has passed or the next
    active day takes over, so these stretches never overlap.  Adding up where
    they begin and end gives distinct users without a row per user and window.
    """
    silver = read_table(spark, tables_dir, "activity_silver")
    days = silver.where("user_id is not null").select("user_id", "activity_date").distinct()
    after = F.lead("activity_date").over(Window.partitionBy("user_id").orderBy("activity_date"))
    spans = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}

    def change(day, **counts):
        return F.struct(day.alias("day"), *[F.lit(counts.get(c, 0)).alias(c) for c in spans])

    stretches = days.select("activity_date", after.alias("after"))
    ends = [change(F.least(F.date_add("activity_date", n), "after"), **{c: -1}) for c, n in spans.items()]
    changes = stretches.select(F.explode(F.array(change(F.col("activity_date"), **dict.fromkeys(spans, 1)), *ends)).alias("c")).select("c.*")
    per_day = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in spans])
    dates = silver.select(F.col("activity_date").alias("day")).distinct().withColumn("occurs", F.lit(True))
    # One row per date from here on.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = per_day.join(dates, "day", "full").select("day", "occurs", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in spans])
    return totals.where("occurs").select(F.col("day").alias("activity_date"), *spans).orderBy("activity_date")


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users first seen in a week, how many are active in it and in each later week."""
    silver = read_table(spark, tables_dir, "activity_silver").where("user_id is not null")
    weeks = silver.select("user_id", F.to_date(F.date_trunc("week", "activity_date")).alias("week")).distinct()
    active = weeks.select("week", F.min("week").over(Window.partitionBy("user_id")).alias("cohort_week")).groupBy("cohort_week", "week").count()
    since = (F.date_diff("week", "cohort_week") / 7).cast("int")
    sized = active.select(
        "cohort_week", since.alias("weeks_since"),
        F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("count"))).over(Window.partitionBy("cohort_week")).alias("cohort_users"),
        F.col("count").alias("active_users"),
    )
    return sized.withColumn("retention_pct", ratio_hundredths("active_users", "cohort_users", 100)).orderBy("cohort_week", "weeks_since")


def user_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's visits: events at most ``gap_minutes`` after the one before belong to the same session.

    Events are added up per user, time and title first, so copies don't reach the sort.
    Sessions are formed within each user's days, which spreads a very active user over
    many tasks, and those that go on past midnight are then put together.
    """
    silver = read_table(spark, tables_dir, "activity_silver").where("user_id is not null")
    moments = silver.groupBy("user_id", F.to_date("event_ts").alias("day"), "event_ts", "content_id").agg(F.count("*").alias("n"), F.sum("watch_time").alias("watched"))

    def with_start(df: DataFrame, begin: str, end: str, *within: str) -> DataFrame:
        """Add ``start``: where the latest gap before each row ended."""
        order = Window.partitionBy(*within).orderBy(begin)
        last_end = F.lag(end).over(order) + F.make_dt_interval(mins=F.lit(gap_minutes))
        first = F.when(last_end.isNull() | (F.col(begin) > last_end), F.col(begin))
        return df.withColumn("first", first).withColumn("start", F.max("first").over(order))

    in_days = with_start(moments, "event_ts", "event_ts", "user_id", "day").groupBy("user_id", "day", F.col("start").alias("begin")).agg(
        F.max("event_ts").alias("end"), F.sum("n").alias("n"), F.sum("watched").alias("watched"), F.collect_set("content_id").alias("seen")
    )
    return with_start(in_days, "begin", "end", "user_id").groupBy("user_id", F.col("start").alias("session_start")).agg(
        F.max("end").alias("session_end"), F.sum("n").alias("events"), F.sum("watched").alias("total_watch_time"),
        F.size(F.array_distinct(F.flatten(F.collect_set("seen")))).cast("bigint").alias("titles"),
    )


ROLLING_ACTIVE_USERS_SQL = """
SELECT d.activity_date,
  count(DISTINCT s.user_id) FILTER (s.activity_date = d.activity_date) AS daily_users,
  count(DISTINCT s.user_id) FILTER (s.activity_date > d.activity_date - 7) AS weekly_users,
  count(DISTINCT s.user_id) AS monthly_users
FROM (SELECT DISTINCT activity_date FROM activity_silver) d
JOIN activity_silver s ON s.activity_date BETWEEN d.activity_date - 29 AND d.activity_date
GROUP BY ALL
"""

USER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', activity_date) AS DATE) AS week FROM activity_silver WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY ALL),
n AS (SELECT cohort_week, count(*) AS cohort_users FROM f GROUP BY ALL)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since, cohort_users, count(*) AS active_users,
  CAST(((20000 * count(*) + cohort_users) // (2 * cohort_users)) / 100.0 AS DECIMAL(38, 2)) AS retention_pct
FROM w JOIN f USING (user_id) JOIN n USING (cohort_week) GROUP BY cohort_week, week, cohort_users
"""

USER_SESSIONS_SQL = """
WITH e AS (SELECT *, lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS before FROM activity_silver WHERE user_id IS NOT NULL),
s AS (SELECT *, count(*) FILTER (before IS NULL OR event_ts > before + INTERVAL 30 MINUTE)
        OVER (PARTITION BY user_id ORDER BY event_ts RANGE UNBOUNDED PRECEDING) AS session FROM e)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
  sum(watch_time) AS total_watch_time, count(DISTINCT content_id) AS titles
FROM s GROUP BY user_id, session
"""
