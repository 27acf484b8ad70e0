"""All-time title and device metrics, kept current from a stored state instead of all of Silver.

Distinct users don't add up across loads, so the lake remembers who has been
counted.  Two tables belong to each set of Silver and Gold:

- ``state/item_users``: each user of each title and device once, under the load
  that brought them first;
- ``state/item_totals``: events, watch time and first-time users that each load
  added to each title and device.  Their sums are the all-time metrics.

A load is named by the mark it began from, which its Silver rows carry, too.  A
repeated load has the same name and replaces its own part of both tables, so
nothing counts twice, wherever the first attempt broke off.

For several loads in a row, the users that each brings first are worked out once
for all of them, so that neither they nor the stored users travel again per load.

Jobs that rewrite Silver rows drop the state, and the next load builds it anew
from Silver.  That also merges the parts of many loads into one.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.operators.metrics import PLAY
from playtrail.session import new_work_dir, stored
from playtrail.sources.lake import Lake, read_or_empty, read_stored_silver

USERS_SCHEMA = "metric string, item string, user_id string, _load string"
TOTALS_SCHEMA = "metric string, item string, total_events bigint, unique_users bigint, total_watch_time double, _load string"
KEYS = ("metric", "item", "user_id")
#: The part that stands for everything loaded before the state was built.
BEFORE = "before"
#: So many users of titles and devices may go through the driver.
FEW_USERS = 100_000


def users_path(lake: Lake) -> str:
    return f"{lake.tables}/state/item_users"


def totals_path(lake: Lake) -> str:
    return f"{lake.tables}/state/item_totals"


def item_events(silver: DataFrame, *others: str) -> DataFrame:
    """Every event under its device, and every play also under its title."""
    item = lambda metric, name: F.struct(F.lit(metric).alias("metric"), F.col(name).alias("item"))
    items = F.array(item("device", "device"), F.when(F.col("event_type") == PLAY, item("content", "content_id")))
    return silver.select(F.explode(F.array_compact(items)).alias("i"), "user_id", "watch_time", *others).select("i.*", "user_id", "watch_time", *others)


def record(spark: SparkSession, rows: DataFrame, lake: Lake, load: str) -> None:
    """Store what the Silver rows of one load add, replacing what that load stored before."""
    per_user = item_events(rows).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"), F.sum("watch_time").alias("watched"))
    per_user = stored(per_user, "item-users")
    counted = read_or_empty(spark, users_path(lake), USERS_SCHEMA).where(F.col("_load") != load).select(*KEYS)
    marked = mark_first(per_user, counted).withColumn("_load", F.lit(load))
    totals = marked.groupBy("metric", "item", "_load").agg(
        F.sum("n").alias("total_events"), F.count_if("first").alias("unique_users"), F.sum("watched").alias("total_watch_time")
    )

    replace_load(marked.where("first").select(*KEYS, "_load"), totals, lake)


def mark_first(per_user: DataFrame, counted: DataFrame) -> DataFrame:
    """The stored ``per_user`` with ``first``: whether the user isn't among those ``counted`` for the item.

    The users of a small load go to where the counted ones lie, which then don't travel.  Those of a large
    load are merged with them: few bytes on disk can be many in a broadcast, which goes through the driver.
    """
    same = lambda a, b: reduce(and_, [a[k].eqNullSafe(b[k]) for k in KEYS])
    if per_user.count() <= FEW_USERS:
        returning = counted.join(per_user, same(counted, per_user), "left_semi").withColumn("returns", F.lit(True))
    else:
        returning = counted.withColumn("returns", F.lit(True)).hint("merge")
    first = returning["returns"].isNull() & per_user["user_id"].isNotNull()
    return per_user.join(returning, same(per_user, returning), "left").select(*[per_user[c] for c in per_user.columns], first.alias("first"))


def replace_load(users: DataFrame, totals: DataFrame, lake: Lake) -> None:
    """Replace a load's part of both tables.  The totals come last: only with them is a load complete."""
    for df, path in ((users, users_path(lake)), (totals, totals_path(lake))):
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_load").parquet(path)


def first_users(spark: SparkSession, lake: Lake, rows: DataFrame, loads: list[str]) -> DataFrame:
    """The users that each of the coming ``loads`` brings first to a title or device, with ``_n``: its position, from 1.

    ``rows`` are the Silver rows that the loads are about to add, with ``_n``.  Rows that Silver holds of them from
    an attempt that broke off count, too.  A state that is absent is built first, from all other Silver rows.
    """
    silver = read_stored_silver(spark, lake)
    pending = lambda: F.coalesce(F.col("_load").isin(loads), F.lit(False))
    if not exists(spark, lake):
        record(spark, silver.where(~pending()), lake, BEFORE)
    columns = ["event_type", "device", "content_id", "user_id", "watch_time", "_n"]
    position = F.array_position(F.array(*map(F.lit, loads)), F.col("_load")).cast("int")
    every = rows.select(*columns).unionByName(silver.where(pending()).withColumn("_n", position).select(*columns))
    first = item_events(every, "_n").where("user_id IS NOT NULL").groupBy(*KEYS).agg(F.min("_n").alias("_n"))
    counted = read_or_empty(spark, users_path(lake), USERS_SCHEMA).where(~pending()).select(*KEYS)
    # Merged, as a broadcast would take the stored users through the driver.
    new = first.join(counted.hint("merge"), reduce(and_, [first[k].eqNullSafe(counted[k]) for k in KEYS]), "left_anti")
    path = new_work_dir(spark, "first-users")
    new.hint("rebalance", "_n").write.partitionBy("_n").parquet(path)
    return spark.read.schema(new.schema).parquet(path)


def add_counted(spark: SparkSession, lake: Lake, load: str, dates: list, silver: DataFrame, users: DataFrame) -> None:
    """As ``add_load``, where ``users`` are those that the load brings first."""
    if not dates:
        return
    rows = silver.where(F.col("activity_date").isin(dates) & F.col("_load").eqNullSafe(load))
    events = item_events(rows).select("metric", "item", F.lit(1).alias("n"), F.lit(0).alias("first"), "watch_time")
    brought = users.select("metric", "item", F.lit(0).alias("n"), F.lit(1).alias("first"), F.lit(None).cast("double").alias("watch_time"))
    totals = events.unionByName(brought).groupBy("metric", "item", F.lit(load).alias("_load")).agg(
        F.sum("n").alias("total_events"), F.sum("first").alias("unique_users"), F.sum("watch_time").alias("total_watch_time")
    )
    replace_load(users.select(*KEYS, F.lit(load).alias("_load")), totals, lake)


def exists(spark: SparkSession, lake: Lake) -> bool:
    return not read_or_empty(spark, totals_path(lake), TOTALS_SCHEMA).isEmpty()


def drop(spark: SparkSession, lake: Lake) -> None:
    """Leave the state without rows, as Silver rows are about to change."""
    if exists(spark, lake):
        for path, schema in ((totals_path(lake), TOTALS_SCHEMA), (users_path(lake), USERS_SCHEMA)):
            spark.createDataFrame([], schema).write.mode("overwrite").partitionBy("_load").parquet(path)


def add_load(spark: SparkSession, lake: Lake, load: str, dates: list, silver: DataFrame | None = None) -> None:
    """Bring the state up to date with the Silver rows of ``load``, all of which lie in ``dates``.

    ``silver`` is stored Silver as it was after the load.  Only its touched dates
    are read, unless there is no state yet.
    """
    silver = read_stored_silver(spark, lake) if silver is None else silver
    own = F.col("_load").eqNullSafe(load)
    if not exists(spark, lake):
        record(spark, silver.where(~own), lake, BEFORE)
    if dates:
        record(spark, silver.where(F.col("activity_date").isin(dates) & own), lake, load)


def all_time_gold(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """The title and device metrics from the stored totals, one row per item and load being read."""
    totals = read_or_empty(spark, totals_path(lake), TOTALS_SCHEMA).groupBy("metric", "item").agg(
        *[F.sum(c).alias(c) for c in ("total_events", "unique_users", "total_watch_time")]
    )
    mean = (F.col("total_watch_time") / F.col("total_events")).alias("avg_watch_time")
    return {
        "gold_watch_time_per_content": totals.where("metric = 'content'").select(
            F.col("item").alias("content_id"), "total_watch_time", mean, F.col("total_events").alias("play_count"), F.col("unique_users").alias("unique_viewers")
        ),
        "gold_device_distribution": totals.where("metric = 'device'").select(
            F.col("item").alias("device"), "total_events", "unique_users", "total_watch_time", mean
        ),
    }
