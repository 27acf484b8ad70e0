"""Which Gold rows a load added or restated, for systems that take over only those.

Before a load, the Gold tables are copied under the load's name, once, so that a
repeated attempt compares with the same rows.  The differences go to
``gold_changes/`` before the mark is saved; a repeated load replaces its own.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.operators.incremental import mark_in_force
from playtrail.plans import incremental
from playtrail.sources import lake as lk
from playtrail.sources.lake import GOLD_SCHEMAS, Lake

KEYS = ("table_name", "activity_date", "item")
VALUES = ("events", "users", "watch_time")
LONG_SCHEMA = "table_name string, activity_date date, item string, events bigint, users bigint, watch_time double, _load string"
CHANGES_SCHEMA = (
    "table_name string, activity_date date, item string, old_events bigint, new_events bigint, old_users bigint, new_users bigint, "
    "old_watch_time double, new_watch_time double, _load string"
)


def changes_path(lake: Lake) -> str:
    return f"{lake.root}/gold_changes"


def long_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    """The four Gold tables as one, with a column for each kind of value."""
    names = {"activity_date": "activity_date", "content_id": "item", "region": "item", "device": "item", "play_count": "events",
             "total_events": "events", "unique_viewers": "users", "unique_users": "users", "total_watch_time": "watch_time"}
    out = spark.createDataFrame([], LONG_SCHEMA).drop("_load")
    for table in GOLD_SCHEMAS:
        df = lk.read_gold(spark, lake, table)
        columns = [F.col(c).alias(names[c]) for c in df.columns if c in names]
        out = out.unionByName(df.select(F.lit(table).alias("table_name"), *columns), allowMissingColumns=True)
    return out


def store_part(df: DataFrame, path: str, load: str) -> None:
    df.withColumn("_load", F.lit(load)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_load").parquet(path)


def load_with_changes(spark: SparkSession, bronze: DataFrame, lake: Lake, marks: DataFrame | None = None) -> incremental.IncrementalResult:
    """An incremental refresh that also records what it changed in Gold, under the mark it began from."""
    lake = lk.pinned(spark, lake)
    load = mark_in_force(lk.read_marks(spark, lake) if marks is None else marks)
    copies = f"{lake.root}/state/gold_before"
    read_copy = lambda: lk.read_or_empty(spark, copies, LONG_SCHEMA).where(F.col("_load") == load)
    if read_copy().isEmpty():
        store_part(long_gold(spark, lake), copies, load)

    def record(stage: str) -> None:
        if stage != "gold":
            return
        old, new = (df.select(F.struct(*KEYS).alias("key"), F.struct(*VALUES).alias(side)) for df, side in ((read_copy(), "old"), (long_gold(spark, lake), "new")))
        old = old.withColumnRenamed("key", "old_key")
        both = new.join(old, reduce(and_, [new["key"][k].eqNullSafe(old["old_key"][k]) for k in KEYS]), "left")
        pairs = [F.col(side)[v].alias(f"{side}_{v}") for v in VALUES for side in ("old", "new")]
        store_part(both.where(~F.col("old.events").eqNullSafe(F.col("new.events"))).select("key.*", *pairs), changes_path(lake), load)

    return incremental.incremental_refresh(spark, bronze, lake, marks=marks, hook=record)


def read_changes(spark: SparkSession, lake: Lake, load: str) -> DataFrame:
    """The changes of the load that began from the mark ``load``."""
    return lk.read_or_empty(spark, changes_path(lake), CHANGES_SCHEMA).where(F.col("_load") == load).drop("_load")
