"""Taking rows back out of the lake: users who asked for it, and ingestion runs that delivered wrong data.

Every layer ends as if the rows had never been loaded.  Only the partitions that
hold such rows are rewritten.  Bronze comes last, since the dates to restate are
found in it: a removal that broke off is completed by running it again.  The set of
tables that isn't in force is treated in the same way, so no old copy stays
behind.  The load mark isn't touched.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from playtrail.functions.rowkey import ROW_KEY
from playtrail.operators import cleaning
from playtrail.plans import incremental, refresh, viewers
from playtrail.plans.lake_jobs import new_lake
from playtrail.schemas import BRONZE_SCHEMA, DAILY_GOLD_TABLES, GOLD_TABLES, RAW_COLUMNS, STORED_SILVER_SCHEMA
from playtrail.session import run_concurrently, stored, use_utc
from playtrail.sources import lake as lk
from playtrail.sources.lake import Lake
from playtrail.sources.tables import read_table
from playtrail.streaming.cleaning import SEEN_SCHEMA, seen_path

Mark = Callable[[DataFrame], DataFrame]


def table_sizes(spark: SparkSession, lake: Lake) -> dict[str, tuple[int, int]]:
    """Rows of Bronze, Silver and each Gold table, and the events they cover."""
    lake, sizes = lk.pinned(spark, lake), {}

    def size(name: str, df: DataFrame) -> None:
        events = "play_count" if "play_count" in df.columns else "total_events" if "total_events" in df.columns else None
        row = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(events), F.lit(0)) if events else F.count(F.lit(1))).first()
        sizes[name] = (row[0], row[1])

    tables = {"bronze": lk.read_bronze(spark, lake), "silver": lk.read_silver(spark, lake), **{t: lk.read_gold(spark, lake, t) for t in GOLD_TABLES}}
    run_concurrently([lambda n=n, df=df: size(n, df) for n, df in tables.items()])
    return {name: sizes[name] for name in tables}


def stored_raw_tables(spark: SparkSession, lake: Lake) -> list[tuple]:
    """Path, schema and partition columns of every table that holds raw rows."""
    by_run = [f for f in lk.read_or_empty(spark, lake.bronze, BRONZE_SCHEMA).inputFiles()[:1] if "/_ingestion_ts=" in f]
    with_batch = StructType(BRONZE_SCHEMA.fields + [StructField("_batch", LongType())])
    rejected = cleaning.rejected_rows(spark.createDataFrame([], BRONZE_SCHEMA)).schema
    return [
        (lake.quarantine("cleaning"), rejected, []),
        (lake.archive, BRONZE_SCHEMA, ["_ingestion_ts"]),
        (lake.bronze_stream, with_batch, ["_batch"]),
        (lake.bronze, BRONZE_SCHEMA, ["_ingestion_ts"] if by_run else []),
    ]


def with_keys(keys: DataFrame) -> Mark:
    """Marks the rows whose key is among ``keys`` (one column, without repeats)."""
    return lambda df: df.join(keys.withColumn("_found", F.lit(True)), ROW_KEY, "left").withColumn("_remove", F.col("_found").isNotNull())


def remove(spark: SparkSession, lake: Lake, raw: Mark, silver: Mark, keys: DataFrame, dates: list, within: Column | None = None) -> None:
    """Remove the marked rows everywhere and restate Gold.

    ``raw`` and ``silver`` set ``_remove`` on raw and on Silver rows, ``keys`` are the
    keys of raw rows that no longer occur, and ``dates`` the event dates of all.
    ``within`` limits the search in Silver.
    """
    lk.remove_rows(spark, lake, seen_path(lake), SEEN_SCHEMA, ["_date_part"], with_keys(keys))
    for at in (lk.beside(lake, with_bronze=True), lake):
        found = lk.remove_rows(spark, at, at.silver, STORED_SILVER_SCHEMA, list(at.silver_partitions), silver, within)
        touched = sorted({r[0] for r in found} | set(dates))
        rows = lk.read_stored_silver(spark, at)
        if touched and (found or not rows.isEmpty()):
            left = [r[0] for r in rows.where(F.col("activity_date").isin(touched)).select("activity_date").distinct().collect()]
            viewers.drop(spark, at)
            incremental.add_to_gold(spark, rows, at, left, "removal")
            for table in DAILY_GOLD_TABLES:
                lk.empty_dates(spark, at.gold(table), sorted(set(touched) - set(left)), lk.GOLD_SCHEMAS[table])
    for at in (lk.beside(lake, with_bronze=True), lake):
        for path, schema, layout in stored_raw_tables(spark, at):
            lk.remove_rows(spark, at, path, schema, layout, raw)


def all_raw(spark: SparkSession, lake: Lake) -> DataFrame:
    """Bronze and its archive, which may hold the same rows."""
    return lk.read_bronze(spark, lake).unionByName(incremental.read_archive(spark, lake))


def dates_of(raw: DataFrame) -> list:
    return [r[0] for r in incremental.event_dates(raw).select("activity_date").distinct().collect()]


def remove_users(spark: SparkSession, lake: Lake, user_ids: Sequence[str]) -> None:
    """Remove all rows of the given users; ids are compared exactly."""
    use_utc(spark)
    lake = lk.pinned(spark, lake)
    lk.restore_interrupted(spark, lake)
    theirs = F.coalesce(F.col("user_id").isin(list(user_ids)), F.lit(False))
    mark = lambda df: df.withColumn("_remove", theirs)
    raw = stored(all_raw(spark, lake).where(theirs).select(*RAW_COLUMNS, "_ingestion_ts").distinct(), "removed-rows")
    keys = cleaning.with_row_key(raw).select(ROW_KEY).distinct()
    remove(spark, lake, mark, mark, keys, dates_of(raw))


def remove_run(spark: SparkSession, lake: Lake, run: str) -> None:
    """Remove the rows of one ingestion run; events that another run delivered, too, stay in Silver."""
    use_utc(spark)
    lake = lk.pinned(spark, lake)
    lk.restore_interrupted(spark, lake)
    raw = all_raw(spark, lake)
    own = stored(raw.where(F.col("_ingestion_ts") == run).select(*RAW_COLUMNS).distinct(), "withdrawn-rows")
    others = raw.where(~F.col("_ingestion_ts").eqNullSafe(run)).select(*RAW_COLUMNS)
    same = lambda a, b: reduce(and_, [a[c].eqNullSafe(b[c]) for c in RAW_COLUMNS])
    elsewhere = others.join(own, same(others, own), "left_semi")
    lost = own.join(elsewhere, same(own, elsewhere), "left_anti")
    keys = stored(cleaning.with_row_key(lost).select(ROW_KEY), "withdrawn-keys")
    dates = dates_of(own.withColumn("_ingestion_ts", F.lit(run)))

    def raw_mark(df: DataFrame) -> DataFrame:
        # The quarantine of rejected rows doesn't say which run they came in.
        if "_ingestion_ts" not in df.columns:
            return with_keys(keys)(cleaning.with_row_key(df))
        return df.withColumn("_remove", F.col("_ingestion_ts").eqNullSafe(run))

    remove(spark, lake, raw_mark, with_keys(keys), keys, dates, F.col("activity_date").isin(dates))


def _full_lake(spark: SparkSession, tables_dir: str, name: str) -> Lake:
    """A lake with all of Bronze, kept by run, and Silver and Gold built from it."""
    lake, bronze = new_lake(spark, name, create=False), read_table(spark, tables_dir, "activity_bronze")
    bronze.hint("rebalance", "_ingestion_ts").write.partitionBy("_ingestion_ts").parquet(lake.bronze)
    refresh.silver_build(spark, lk.read_bronze(spark, lake), lake)
    refresh.gold_build(spark, lk.read_silver(spark, lake), lake)
    return lake


def erase_users(spark: SparkSession, tables_dir: str, user_ids: Sequence[str] = ("user_0000042",)) -> DataFrame:
    """Erase users from a lake of all Bronze rows; each table's rows before and after."""
    lake = _full_lake(spark, tables_dir, "erase_users")
    before = table_sizes(spark, lake)
    remove_users(spark, lake, user_ids)
    after = table_sizes(spark, lake)
    return spark.createDataFrame([(t, before[t][0], after[t][0]) for t in before], "table_name string, rows_before bigint, rows_after bigint")


def withdraw_run(spark: SparkSession, tables_dir: str, day: str = "2026-06-26") -> DataFrame:
    """Take back the ingestion run that started on ``day``; each table's rows and events before and after."""
    lake = _full_lake(spark, tables_dir, "withdraw_run")
    before = table_sizes(spark, lake)
    run = lk.read_bronze(spark, lake).where(F.startswith("_ingestion_ts", F.lit(day))).agg(F.min("_ingestion_ts")).first()[0]
    if run is not None:
        remove_run(spark, lake, run)
    after = table_sizes(spark, lake)
    rows = [(t, before[t][0], after[t][0], before[t][1], after[t][1]) for t in before]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, events_before bigint, events_after bigint")
