"""How many different users the service and each title reached in any date range.

A summary is kept for each date, and for each title played on it: its events and a
mergeable sketch of its users (HyperLogLog).  Sketches of several dates merge into
one that counts returning users once, so a range of any length is answered from the
summaries alone.  With 2**14 registers an estimate is within 2.5 % in 99.7 % of cases,
and small audiences are counted almost exactly.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.operators.metrics import APPROX_REGISTERS, PLAY
from playtrail.session import new_work_dir
from playtrail.sources.lake import read_or_empty
from playtrail.sources.tables import read_table

SUMMARY_SCHEMA = "metric string, content_id string, events bigint, users binary, activity_date date"
RANGES = (("2026-06-01", "2026-06-30"), ("2026-07-01", "2026-07-31"), ("2026-06-15", "2026-08-15"))


def summarise(silver: DataFrame, path: str, dates: list | None = None) -> None:
    """Store the summaries of all dates, or renew those of ``dates`` alone."""
    rows = silver if dates is None else silver.where(F.col("activity_date").isin(dates))
    every = F.struct(F.lit("service").alias("metric"), F.lit(None).cast("string").alias("content_id"))
    title = F.when(F.col("event_type") == PLAY, F.struct(F.lit("title").alias("metric"), "content_id"))
    counted = rows.select("activity_date", "user_id", F.explode(F.array_compact(F.array(every, title))).alias("i")).groupBy("activity_date", "i.metric", "i.content_id")
    summaries = counted.agg(F.count(F.lit(1)).alias("events"), F.hll_sketch_agg("user_id", F.lit(APPROX_REGISTERS)).alias("users"))
    how = "static" if dates is None else "dynamic"
    summaries.write.mode("overwrite").option("partitionOverwriteMode", how).partitionBy("activity_date").parquet(path)


def reach(spark: SparkSession, path: str, ranges: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Events and estimated users of each range (both dates included), from the stored summaries; ranges may overlap."""
    spans = F.array(*[F.struct(F.lit(a).cast("date").alias("from_date"), F.lit(b).cast("date").alias("to_date")) for a, b in ranges])
    day = F.col("activity_date")
    summaries = read_or_empty(spark, path, SUMMARY_SCHEMA)
    within = summaries.withColumn("span", F.explode(F.filter(spans, lambda s: day.between(s["from_date"], s["to_date"]))))
    merged = within.groupBy("span.from_date", "span.to_date", "metric", "content_id").agg(
        F.sum("events").alias("events"), F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users")
    )
    return merged.select("from_date", "to_date", "metric", "content_id", "events", F.coalesce("users", F.lit(0)).cast("bigint").alias("users_estimate"))


def audience_reach(spark: SparkSession, tables_dir: str, ranges: Sequence[tuple] = RANGES) -> DataFrame:
    """The audience of the service and of each title in given date ranges."""
    path = new_work_dir(spark, "audience")
    summarise(read_table(spark, tables_dir, "activity_silver"), path)
    return reach(spark, path, ranges)
