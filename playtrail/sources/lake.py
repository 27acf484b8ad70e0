"""The lake layout: where each layer lives, and how it is read and written.

One root folder (any Hadoop file system URI) holds

- ``bronze/``          Bronze replaced by full ingests (Parquet, text columns)
- ``bronze_stream/``   Bronze appended by the streaming ingest (own folder)
- ``bronze_archive/``  incremental deltas, partitioned by ``_ingestion_ts``
- ``silver/``          Silver, partitioned by ``activity_date``, with the
                       hidden ``_row_key`` of the raw row it came from
- ``gold/<table>/``    the four Gold tables; daily ones partitioned by date
- ``spare/``           a second place for Bronze, Silver and Gold
- ``state/in_force/``  which of the two places readers go to
- ``state/load_mark/`` checkpoint history of the incremental load
- ``state/compaction/`` copies that Silver rewrites can be completed from
- ``run_log/``         one row per layer run
- ``quarantine/``      rejected raw rows and rows refused by the warehouse

Bronze, Silver and Gold form one set.  A full refresh builds the new set in the
place that is not in force and then appends one record that puts it in force, so
readers find either all of the old tables or all of the new ones.  The old set
stays for readers already at work until the next full refresh.  Incremental loads
change the set in force.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from playtrail.schemas import (
    BRONZE_SCHEMA,
    DAILY_GOLD_TABLES,
    LOAD_MARK_SCHEMA,
    RUN_LOG_SCHEMA,
    SILVER_COLUMNS,
    STORED_SILVER_SCHEMA,
)
from playtrail.session import run_concurrently, use_utc

GOLD_SCHEMAS = {
    "gold_dau": "activity_date date, unique_users bigint, total_events bigint",
    "gold_watch_time_per_content": (
        "content_id string, total_watch_time double, avg_watch_time double, play_count bigint, unique_viewers bigint"
    ),
    "gold_region_engagement": (
        "activity_date date, region string, unique_users bigint, total_events bigint, total_watch_time double"
    ),
    "gold_device_distribution": (
        "device string, total_events bigint, unique_users bigint, total_watch_time double, avg_watch_time double"
    ),
}


@dataclass(frozen=True)
class Lake:
    """A lake rooted at ``root``.

    ``silver_partitions`` is Silver's directory layout: by date (default) or,
    for example, by date and region.  Date filters prune partitions with
    either layout, and incremental refreshes replace whole date folders.

    ``place`` is the folder under ``root`` that holds Silver and Gold: the root
    itself (``""``) or ``spare``.  While it is None, every read and write looks up
    which one is in force; ``pinned`` does that once for a whole job.  Bronze has a
    place of its own, as Silver and Gold can be built anew from the same Bronze.
    """

    root: str
    silver_partitions: tuple[str, ...] = ("activity_date",)
    place: str | None = None
    bronze_place: str = ""

    @property
    def tables(self) -> str:
        return f"{self.root}/{self.place}" if self.place else self.root

    @property
    def in_force(self) -> str:
        return f"{self.root}/state/in_force"

    @property
    def bronze(self) -> str:
        return f"{self.root}/{self.bronze_place}/bronze" if self.bronze_place else f"{self.root}/bronze"

    @property
    def bronze_stream(self) -> str:
        return f"{self.root}/bronze_stream"

    @property
    def archive(self) -> str:
        return f"{self.root}/bronze_archive"

    @property
    def silver(self) -> str:
        return f"{self.tables}/silver"

    def gold(self, table: str) -> str:
        return f"{self.tables}/gold/{table}"

    @property
    def marks(self) -> str:
        return f"{self.root}/state/load_mark"

    @property
    def run_log(self) -> str:
        return f"{self.root}/run_log"

    def quarantine(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def create(self, spark: SparkSession) -> "Lake":
        """Lay down the tables that are absent, empty, so every layer can be read at once.  Existing ones stay as they are."""
        empty = [
            (self.bronze, BRONZE_SCHEMA, None),
            (self.archive, BRONZE_SCHEMA, "_ingestion_ts"),
            (self.silver, STORED_SILVER_SCHEMA, self.silver_partitions),
            (self.marks, LOAD_MARK_SCHEMA, None),
            (self.run_log, RUN_LOG_SCHEMA, None),
            (self.bronze_stream, StructType(BRONZE_SCHEMA.fields + [StructField("_batch", LongType())]), "_batch"),
        ]

        def make(path, schema, part):
            w = spark.createDataFrame([], schema).write.mode("ignore")
            if part:
                w = w.partitionBy(*([part] if isinstance(part, str) else part))
            w.parquet(path)

        run_concurrently([lambda a=a: make(*a) for a in empty], max_workers=8)
        return self


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Parquet at ``path`` with a declared schema, or an empty frame when absent."""
    use_utc(spark)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
            raise
        return spark.createDataFrame([], schema)


IN_FORCE_SCHEMA = "place string, bronze_place string, number bigint"
OTHER = {"": "spare", "spare": ""}


def pinned(spark: SparkSession, lake: Lake) -> Lake:
    """The lake with its places settled: those given, or else the ones now in force."""
    if lake.place is not None:
        return lake
    newest = read_or_empty(spark, lake.in_force, IN_FORCE_SCHEMA).orderBy(F.desc("number")).limit(1).collect()
    return replace(lake, place=newest[0]["place"], bronze_place=newest[0]["bronze_place"]) if newest else replace(lake, place="")


def beside(lake: Lake, with_bronze: bool = False) -> Lake:
    """Where the next Silver and Gold are built while those of a pinned lake stay in force; Bronze, too, if it is replaced."""
    return replace(lake, place=OTHER[lake.place], bronze_place=OTHER[lake.bronze_place] if with_bronze else lake.bronze_place)


def put_in_force(spark: SparkSession, lake: Lake) -> None:
    """Let readers find the tables of these places from now on: one appended file, which appears as a whole or not at all."""
    last = read_or_empty(spark, lake.in_force, IN_FORCE_SCHEMA).agg(F.max("number")).first()[0] or 0
    record = spark.createDataFrame([(lake.place, lake.bronze_place, last + 1)], IN_FORCE_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(lake.in_force)


def read_bronze(spark: SparkSession, lake: Lake) -> DataFrame:
    """All Bronze: the full-ingest folder and the streaming-ingest folder."""
    lake = pinned(spark, lake)
    batch = read_or_empty(spark, lake.bronze, BRONZE_SCHEMA)
    stream = read_or_empty(spark, lake.bronze_stream, BRONZE_SCHEMA)
    cols = [f.name for f in BRONZE_SCHEMA.fields]
    return batch.select(*cols).unionByName(stream.select(*cols))


def read_silver(spark: SparkSession, lake: Lake, with_key: bool = False) -> DataFrame:
    """Stored Silver with the declared schema; date filters prune partitions."""
    cols = list(SILVER_COLUMNS) + (["_row_key"] if with_key else [])
    return read_stored_silver(spark, lake).select(*cols)


def read_stored_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """Silver with its hidden columns."""
    df = read_or_empty(spark, pinned(spark, lake).silver, STORED_SILVER_SCHEMA)
    return df.select(*STORED_SILVER_SCHEMA.names)


def load_of(df: DataFrame) -> Column:
    return F.col("_load") if "_load" in df.columns else F.lit(None).cast("string").alias("_load")


def with_packed_keys(df: DataFrame) -> DataFrame:
    """Silver rows with the bytes that their row keys' hexadecimal digits stand for; other keys stay as they are."""
    digits = F.lower(F.hex(F.unhex("_row_key"))) == F.col("_row_key")
    packed = F.when(digits, F.unhex("_row_key")).alias("_packed_key")
    other = F.when(~F.coalesce(digits, F.lit(False)), F.col("_row_key")).alias("_row_key")
    return df.select(*SILVER_COLUMNS, packed, other, load_of(df))


def with_text_keys(packed: DataFrame) -> DataFrame:
    return packed.withColumn("_row_key", F.coalesce(F.lower(F.hex("_packed_key")), "_row_key"))


def write_silver(
    df: DataFrame,
    lake: Lake,
    mode: str = "overwrite",
    only_written_dates: bool = False,
    max_files: int | None = None,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> int:
    """Write Silver partitioned by date.

    ``rebalance`` by date lets adaptive execution size the write tasks: a
    date holding a third of the rows is split over several tasks instead of
    one, and small dates are merged, so the file count stays near one per
    date without a single straggler.  With ``only_written_dates`` an
    overwrite replaces only the dates present in ``df`` (dynamic partition
    overwrite); otherwise it replaces the whole table.  ``max_files`` bounds
    the files per date instead: rows are dealt to that many tasks per date.

    Within a file, rows lie in order of users.  So the value ranges that Parquet
    keeps for row groups and pages are narrow, and a search for single users
    reads only the pages that can hold them.

    Row keys are half of a row's bytes.  As text of hexadecimal digits they
    travel as the bytes these stand for, and Zstandard stores them in little more.
    They needn't travel at all if ``finish`` works out Silver's columns from
    those of ``df``: it is applied where the rows are written.  ``df`` then has
    ``activity_date`` and ``user_id`` as Silver does.

    Returns the rows written, observed in the writing stage itself.
    """
    obs = Observation("silver_rows")
    lake = pinned(df.sparkSession, lake)
    if finish and lake.silver_partitions != ("activity_date",):
        df, finish = finish(df), None  # the other columns to partition by are known only then
    rows, finish = (df, finish) if finish else (with_packed_keys(df), with_text_keys)
    if max_files is None:
        rows = rows.hint("rebalance", *lake.silver_partitions)
    else:
        share = F.pmod(F.spark_partition_id(), F.lit(max_files))
        rows = rows.withColumn("_share", share).repartition(*lake.silver_partitions, "_share").drop("_share")
    rows = finish(rows.sortWithinPartitions(*lake.silver_partitions, "user_id"))
    (
        rows.select(*SILVER_COLUMNS, "_row_key", load_of(rows))
        .observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic" if only_written_dates else "static")
        .option("compression", "zstd")
        .partitionBy(*lake.silver_partitions)
        .parquet(lake.silver)
    )
    return rows_observed(obs)


COMPACTION_SCHEMA = "path string, done boolean, target string, layout array<string>, left_empty array<string>"


def log_copy(spark: SparkSession, lake: Lake, path: str, done: bool, target=None, layout=None, left_empty=None) -> None:
    record = spark.createDataFrame([(path, done, target, layout, left_empty)], COMPACTION_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{lake.root}/state/compaction")


def restore_interrupted(spark: SparkSession, lake: Lake) -> None:
    """Complete rewrites that broke off, from the copies they made first.

    Jobs that change stored rows call this before they start, so that no old copy is left to restore afterwards.
    """
    log = read_or_empty(spark, f"{lake.root}/state/compaction", COMPACTION_SCHEMA)
    firsts = [F.first(c, ignorenulls=True).alias(c) for c in ("target", "layout", "left_empty")]
    for row in log.groupBy("path").agg(F.bool_or("done").alias("done"), *firsts).where("not done").collect():
        if row["target"] is not None:
            overwrite_from_copy(spark, row["path"], row["target"], row["layout"], row["left_empty"])
        else:
            copy = spark.read.schema(STORED_SILVER_SCHEMA).parquet(row["path"])
            there = read_stored_silver(spark, lake).select("activity_date", "_row_key")
            write_silver(copy.join(there, ["activity_date", "_row_key"], "left_anti"), lake, mode="append")
        log_copy(spark, lake, row["path"], True)


def overwrite_from_copy(spark: SparkSession, copy: str, target: str, layout: list[str], left_empty: list[str]) -> None:
    """Replace the partitions of ``target`` that the copy holds (the whole table if it has none), and empty those listed."""
    rows = spark.read.parquet(copy)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if layout else "static").partitionBy(*layout).parquet(target)
    columns = [c for c in rows.columns if c not in layout]
    for folder in left_empty:
        rows.select(*columns).limit(0).write.mode("overwrite").parquet(f"{target}/{folder}")


def partition_folder(layout: list[str], values: tuple) -> str:
    """The folder that holds one partition, with the characters escaped that Spark escapes."""
    escaped = lambda v: re.sub(r"""["#%'*/:=?\\{\[\]^\x00-\x1f\x7f]""", lambda m: f"%{ord(m[0]):02X}", str(v))
    return "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else escaped(v)}" for c, v in zip(layout, values))


def remove_rows(
    spark: SparkSession, lake: Lake, path: str, schema: StructType | str, layout: list[str], mark: Callable[[DataFrame], DataFrame],
    within: Column | None = None,
) -> list[tuple]:
    """Remove the rows of a stored table for which ``mark`` sets ``_remove``; files elsewhere stay as they are.

    Only partitions that hold such rows are rewritten, from a copy of the rows
    that stay.  If that breaks off, ``restore_interrupted`` completes it.
    ``within`` says, by partition columns, where such rows can be.
    Returns the partitions' values; a table without partitions is one itself.
    """
    table = read_or_empty(spark, path, schema)
    searched = table if within is None else table.where(within)
    found = mark(searched).where("_remove").select(*layout).distinct().collect() if layout else mark(searched).where("_remove").limit(1).collect()
    if not found:
        return []
    touched = table.where(F.col(layout[0]).isin(list({r[0] for r in found}))) if layout else table
    copy = f"{lake.root}/compaction/{uuid.uuid4().hex}"
    mark(touched).where("not _remove").select(*table.columns).write.parquet(copy)
    kept = {tuple(r) for r in spark.read.parquet(copy).select(*layout).distinct().collect()} if layout else set()
    gone = [partition_folder(layout, r) for r in found if tuple(r) not in kept] if layout else []
    log_copy(spark, lake, copy, False, path, layout, gone)
    overwrite_from_copy(spark, copy, path, layout, gone)
    log_copy(spark, lake, copy, True)
    spark.createDataFrame([], table.schema).write.mode("overwrite").parquet(copy)  # the copy is no longer needed
    return [tuple(r) for r in found]


def rows_observed(obs: Observation) -> int:
    """The observed ``rows``; an input known to be empty is planned without the observing node, and has none."""
    return int(obs.get.get("rows", 0))


def empty_dates(spark: SparkSession, path: str, dates: list, schema: str | StructType) -> None:
    """Leave the given date partitions of a table without rows."""
    columns = [c for c in spark.createDataFrame([], schema).columns if c != "activity_date"]
    for day in dates:
        spark.createDataFrame([], schema).select(*columns).write.mode("overwrite").parquet(f"{path}/activity_date={day}")


def read_gold(spark: SparkSession, lake: Lake, table: str) -> DataFrame:
    schema = GOLD_SCHEMAS[table]
    df = read_or_empty(spark, pinned(spark, lake).gold(table), schema)
    return df.select(*[c.split()[0] for c in schema.split(", ")])


def _gold_order(table: str) -> list:
    """Each Gold table's stated order."""
    return {
        "gold_dau": [F.col("activity_date")],
        "gold_region_engagement": [F.col("activity_date"), F.col("region")],
        "gold_watch_time_per_content": [F.desc("total_watch_time"), F.asc_nulls_last("content_id")],
        "gold_device_distribution": [F.desc("total_events"), F.col("device")],
    }[table]


def write_gold(df: DataFrame, lake: Lake, table: str, only_written_dates: bool = False) -> int:
    """Save one Gold table in its stated order.

    Daily tables are partitioned by date so that a refresh can replace single
    dates: with ``only_written_dates`` the overwrite is a dynamic partition
    overwrite that keeps every date not present in ``df``.  The global sort
    range-partitions the rows, so each date lands in one or two files.

    Returns the rows written, observed above the sort: a global sort samples
    its input in a separate pass, which would count rows observed below it
    twice.
    """
    obs = Observation(f"gold_rows_{table}")
    lake = pinned(df.sparkSession, lake)
    w = df.orderBy(*_gold_order(table)).observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if table in DAILY_GOLD_TABLES:
        w = w.partitionBy("activity_date").option(
            "partitionOverwriteMode", "dynamic" if only_written_dates else "static"
        )
    w.parquet(lake.gold(table))
    return rows_observed(obs)


def read_marks(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_or_empty(spark, lake.marks, LOAD_MARK_SCHEMA)


def read_run_log(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_or_empty(spark, lake.run_log, RUN_LOG_SCHEMA)



def register_views(spark: SparkSession, lake: Lake, prefix: str = "") -> list[str]:
    """Expose every layer of the lake as a temporary view for ad-hoc SQL.

    Views: ``bronze``, ``silver`` (visible columns), the four Gold tables,
    ``load_mark`` and ``pipeline_runs``; returns their names.
    """
    lake = pinned(spark, lake)
    frames = {
        "bronze": read_bronze(spark, lake),
        "silver": read_silver(spark, lake),
        "load_mark": read_marks(spark, lake),
        "pipeline_runs": read_run_log(spark, lake),
    }
    frames.update({t: read_gold(spark, lake, t) for t in GOLD_SCHEMAS})
    for name, df in frames.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + n for n in frames]
