"""Incremental refresh: bring Silver and Gold up to date with new Bronze rows.

The result always equals a full rebuild over all Bronze.  One batch is
applied in these steps, each safe to repeat:

1. archive the delta, partitioned by ``_ingestion_ts``, replacing only the
   runs it holds (a replayed run replaces, never doubles, its partition);
2. clean the delta alone (repeats among it removed), carrying ``_row_key``;
3. list the dates it touches -- before removing rows seen earlier, so a
   replay or a rerun after a failure still repairs those dates;
4. anti-join on ``(activity_date, _row_key)`` against only the touched
   Silver partitions and append what is left (copies of a raw row share its
   time text, hence its date, so the partition filter loses nothing);
5. recompute the daily Gold rows of the touched dates from those Silver
   partitions and replace just those dates (dynamic partition overwrite);
6. add the batch to the stored totals and users of every title and device, and
   write the all-time Gold tables from them (see ``plans.viewers``).

The mark is saved last, so a failure anywhere leaves it unchanged and the
next run repeats the batch harmlessly.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import time
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.operators import cleaning, metrics
from playtrail.operators.incremental import delta_summary, mark_in_force, rows_since_mark, rows_up_to
from playtrail.plans import refresh, viewers
from playtrail.schemas import BRONZE_SCHEMA, DAILY_GOLD_TABLES, GOLD_TABLES, RAW_COLUMNS
from playtrail.session import new_work_dir, reliable_checkpoint, run_concurrently, stored, use_utc
from playtrail.sources import lake as lk
from playtrail.sources.feed import Clock, utc_now
from playtrail.sources.lake import Lake

GOLD_KEYS = {
    "gold_dau": ["activity_date"],
    "gold_watch_time_per_content": ["content_id"],
    "gold_region_engagement": ["activity_date", "region"],
    "gold_device_distribution": ["device"],
}

StageHook = Callable[[str], None]


def _no_hook(stage: str) -> None:
    return None


@dataclasses.dataclass
class BatchResult:
    touched: list
    silver_added: int


@dataclasses.dataclass
class IncrementalResult:
    new_rows: int
    new_mark: str
    silver_added: int = 0
    touched: list = dataclasses.field(default_factory=list)


def archive_delta(delta: DataFrame, lake: Lake) -> None:
    """Write the delta to the archive, replacing only the ingestion runs it holds."""
    (
        delta.select(*[f.name for f in BRONZE_SCHEMA.fields])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy("_ingestion_ts")
        .parquet(lake.archive)
    )


def read_archive(spark: SparkSession, lake: Lake) -> DataFrame:
    return lk.read_or_empty(spark, lake.archive, BRONZE_SCHEMA)


def refresh_gold(silver: DataFrame, lake: Lake, dates: list) -> None:
    """Recompute the daily Gold rows of ``dates`` (replacing only those dates) and the
    all-time Gold tables, all from Silver, submitting the four independent jobs concurrently."""
    all_time = {name: fn(silver, sort=False) for name, fn in metrics.GOLD_METRICS.items() if name not in DAILY_GOLD_TABLES}
    run_concurrently([*daily_jobs(silver, lake, dates), *[lambda n=n, df=df: lk.write_gold(df, lake, n) for n, df in all_time.items()]])


def daily_jobs(silver: DataFrame, lake: Lake, dates: list) -> list[Callable[[], int]]:
    """One job for each daily Gold table that recomputes the rows of ``dates``."""
    day_rows = silver.where(F.col("activity_date").isin(dates))
    return [
        lambda name=name: lk.write_gold(metrics.GOLD_METRICS[name](day_rows, sort=False), lake, name, only_written_dates=True)
        for name in (DAILY_GOLD_TABLES if dates else ())
    ]


def add_to_gold(spark: SparkSession, silver: DataFrame, lake: Lake, dates: list, load: str, add: Callable[..., None] = viewers.add_load) -> None:
    """Bring Gold up to date with one load, from the Silver partitions it touched and the stored totals (steps 5 and 6).

    ``add`` brings the stored totals up to date.
    """

    def all_time() -> None:
        add(spark, lake, load, dates, silver)
        run_concurrently([lambda n=n, df=df: lk.write_gold(df, lake, n) for n, df in viewers.all_time_gold(spark, lake).items()])

    run_concurrently([all_time, *daily_jobs(silver, lake, dates)])


def event_dates(bronze: DataFrame) -> DataFrame:
    """Ingestion time and event date of every row that cleaning keeps or finds repeated."""
    kept = cleaning.drop_negative(cleaning.drop_unparsed(cleaning.with_measure(cleaning.with_parsed_time(bronze))))
    return kept.select("_ingestion_ts", F.to_date(cleaning.PARSED_TS).alias("activity_date"))


def append_to_silver(spark: SparkSession, cleaned: DataFrame, lake: Lake, touched: list, load: str) -> int:
    """Append the cleaned rows that Silver lacks (step 4 above); returns the rows added, counted as they are written.

    ``cleaned`` is stored, and ``touched`` lists its dates.  Silver's keys are first cut down to those that the
    batch repeats, so that the keys of a small batch travel, and not Silver's.
    """
    if not touched:
        return 0
    keys = ["activity_date", "_row_key"]
    seen = lk.read_stored_silver(spark, lake).where(F.col("activity_date").isin(touched)).select(*keys)
    repeated = seen.join(cleaned.select(*keys), keys, "left_semi")
    new = cleaned.join(repeated, keys, "left_anti").withColumn("_load", F.lit(load))
    return lk.write_silver(new, lake, mode="append")


def apply_batch(spark: SparkSession, delta: DataFrame, lake: Lake, load: str, hook: StageHook = _no_hook) -> BatchResult:
    """Apply one delta of Bronze rows to Silver and Gold (steps 1-6 above).

    ``load`` names the batch: a repeated attempt has the same name.
    """
    use_utc(spark)
    lake = lk.pinned(spark, lake)
    lk.restore_interrupted(spark, lake)
    archive_delta(delta, lake)
    hook("archived")
    cleaned = stored(cleaning.clean(delta, keep_row_key=True), "cleaned-delta")
    touched = [r[0] for r in cleaned.select("activity_date").distinct().orderBy("activity_date").collect()]
    added = append_to_silver(spark, cleaned, lake, touched, load)
    hook("silver")
    add_to_gold(spark, lk.read_stored_silver(spark, lake), lake, touched, load)
    hook("gold")
    return BatchResult(touched, added)


def incremental_refresh(
    spark: SparkSession,
    bronze: DataFrame,
    lake: Lake,
    marks: DataFrame | None = None,
    upper: str | None = None,
    clock: Clock = utc_now,
    hook: StageHook = _no_hook,
    mark: str | None = None,
    known: tuple[int, str] | None = None,
) -> IncrementalResult:
    """Process Bronze rows ingested after the mark in force.

    ``marks`` is the checkpoint history (the lake's own by default); the new
    mark is appended to the lake's history only after Gold is written.  With
    no new rows nothing is written.  ``upper`` caps the batch at one
    ingestion time (inclusive), as when catching up run by run; ``mark``
    passes the mark in force when the caller already knows it, and ``known``
    the delta's (rows, greatest ingestion time) when already counted.
    """
    use_utc(spark)
    if mark is None:
        history = lk.read_marks(spark, lake) if marks is None else marks
        mark = mark_in_force(history)
    delta = rows_since_mark(bronze, mark)
    if upper is not None:
        delta = rows_up_to(delta, upper)
    n, top = known if known is not None else delta_summary(delta)
    if n == 0:
        return IncrementalResult(0, mark)
    delta = rows_up_to(delta, top)  # pin the batch: later arrivals wait for the next run
    result = apply_batch(spark, delta, lake, mark, hook)
    refresh.save_mark(spark, lake, top, clock)
    return IncrementalResult(n, top, result.silver_added, result.touched)


def refresh_and_publish(
    spark: SparkSession, bronze: DataFrame, lake: Lake, column_rules: DataFrame, warehouse, marks: DataFrame | None = None, clock: Clock = utc_now
) -> list[refresh.PublishResult]:
    """Load new Bronze rows, then replace the warehouse's rows with the refreshed Gold tables.

    The warehouse is published even without new rows, which makes good a table
    whose load failed earlier.  A table that fails keeps its previous rows and
    undoes neither the refresh nor its mark.  Both steps go to the run log.
    """
    begin = time.time()
    try:
        loaded = incremental_refresh(spark, bronze, lake, marks=marks, clock=clock)
    except Exception as e:
        refresh.record_runs(spark, lake, [refresh.LayerResult("incremental", None, "failed", time.time() - begin, clock(), str(e))])
        raise
    load = refresh.LayerResult("incremental", loaded.new_rows, "success", time.time() - begin, clock())
    begin = time.time()
    published = refresh.warehouse_publish(spark, {t: lk.read_gold(spark, lake, t) for t in GOLD_TABLES}, column_rules, warehouse)
    refresh.record_runs(spark, lake, [load, refresh.publish_result(published, time.time() - begin, clock())])
    return published


def build_as_of(spark: SparkSession, bronze: DataFrame, lake: Lake, mark: str, archive: bool = True) -> None:
    """Build Silver and Gold (and the archive) from the Bronze rows at or before ``mark``.

    Sets up a lake whose state matches a load that has processed every run
    up to the mark, for example when adopting an existing Bronze table.
    """
    use_utc(spark)
    done = rows_up_to(bronze, mark)
    if archive:
        archive_delta(done, lake)
    refresh.silver_build(spark, done, lake)
    refresh.gold_build(spark, lk.read_silver(spark, lake), lake)


def replay_batch(spark: SparkSession, bronze: DataFrame, lake: Lake, batch: str) -> tuple[int, int, int]:
    """Process one already-processed ingestion run again; the mark is not touched.

    Returns (rows archived for the run afterwards, Silver rows added, Gold rows
    changed).  A different summation order is not a change.
    """
    use_utc(spark)
    lake = lk.pinned(spark, lake)
    before = {t: reliable_checkpoint(lk.read_gold(spark, lake, t)) for t in GOLD_TABLES}
    delta = bronze.where(F.col("_ingestion_ts") == F.lit(batch))
    result = apply_batch(spark, delta, lake, f"replay of {batch}")
    changed = 0
    for t in GOLD_TABLES:
        changed += differing_rows(before[t], lk.read_gold(spark, lake, t), GOLD_KEYS[t])
    archived = read_archive(spark, lake).where(F.col("_ingestion_ts") == F.lit(batch)).count()
    return archived, result.silver_added, changed


def ingestion_runs(bronze: DataFrame, after: str | None = None) -> list[str]:
    """The distinct ingestion times (one per run) after ``after``, in text order.

    A list of run identifiers: it grows with the number of runs, not with rows.
    """
    df = bronze.select("_ingestion_ts").distinct()
    if after is not None:
        df = df.where(F.col("_ingestion_ts") > F.lit(after))
    return [r[0] for r in df.orderBy("_ingestion_ts").collect()]


def run_sizes(bronze: DataFrame, after: str | None = None) -> list[tuple[str, int]]:
    """(ingestion time, rows) of each run after ``after``, in text order, in one aggregation."""
    df = bronze if after is None else bronze.where(F.col("_ingestion_ts") > F.lit(after))
    counted = df.groupBy("_ingestion_ts").agg(F.count(F.lit(1)).alias("n")).orderBy("_ingestion_ts")
    return [(r[0], int(r[1])) for r in counted.collect()]


@dataclasses.dataclass
class CatchUpStep:
    step: int
    ingestion_ts: str
    new_rows: int
    silver_rows: int
    dau_rows: int


def first_deliveries(spark: SparkSession, pending: DataFrame, runs: list[str], lake: Lake, dates: list) -> DataFrame:
    """The distinct raw rows that Silver lacks, with ``_run``: the position in ``runs`` of the run that delivers each first.

    ``dates`` are the event dates of the pending rows.  Repeats among them and in Silver are looked for once, so that
    neither Silver's keys nor those of a run travel again for every run.
    """
    numbered = spark.createDataFrame(list(enumerate(runs, start=1)), "_run int, _ingestion_ts string")
    first = pending.join(F.broadcast(numbered), "_ingestion_ts").groupBy(*RAW_COLUMNS).agg(F.min("_run").alias("_run"))
    in_silver = lk.read_stored_silver(spark, lake).where(F.col("activity_date").isin(dates)).select("_row_key")
    # Merged, as a broadcast would take Silver's keys through the driver.
    new = cleaning.with_row_key(first).join(in_silver.hint("merge"), "_row_key", "left_anti").select(*RAW_COLUMNS, "_run")
    path = new_work_dir(spark, "first-deliveries")
    new.hint("rebalance", "_run").write.partitionBy("_run").parquet(path)
    return spark.read.schema(new.schema).parquet(path)


def catch_up(spark: SparkSession, bronze: DataFrame, lake: Lake, clock: Clock = utc_now) -> list[CatchUpStep]:
    """Apply the incremental refresh one ingestion run at a time until none is left.

    While one run's Gold tables are written, the next run's rows are appended to
    Silver.  Gold reads the Silver files listed before that, and each run's mark
    is saved once its Gold is complete, so a failed catch-up goes on from there.
    Which rows and users each run adds is worked out for all pending runs together.
    """
    use_utc(spark)
    steps: list[CatchUpStep] = []
    lake = lk.pinned(spark, lake)
    lk.restore_interrupted(spark, lake)
    mark = mark_in_force(lk.read_marks(spark, lake))
    silver = lk.read_silver(spark, lake)
    silver_rows = silver.count()
    # Every date with Silver rows has one daily Gold row, and each run's touched
    # dates gain Silver rows, so the daily row count follows from the dates.
    dates = {r[0] for r in silver.select("activity_date").distinct().collect()}
    # All pending runs are archived in one write; each is then read from its own partition.
    archive_delta(rows_since_mark(bronze, mark), lake)
    pending = rows_since_mark(read_archive(spark, lake), mark)
    by_run = event_dates(pending).groupBy("_ingestion_ts").agg(F.array_sort(F.collect_set("activity_date")).alias("dates"))
    touched = {r[0]: r[1] for r in by_run.collect()}
    sizes = run_sizes(pending)
    if not sizes:
        return steps
    all_days = sorted({d for days in touched.values() for d in days})
    new_rows = first_deliveries(spark, pending, [run for run, _ in sizes], lake, all_days)
    cleaned = cleaning.clean_distinct(cleaning.with_row_key(new_rows), keep_row_key=True, others=("_run",))
    new_users = viewers.first_users(spark, lake, cleaned.withColumnRenamed("_run", "_n"), [mark, *[run for run, _ in sizes[:-1]]])

    def finish(silver: DataFrame, i: int, run: str, load: str) -> None:
        def add(spark: SparkSession, lake: Lake, load: str, dates: list, silver: DataFrame) -> None:
            # An attempt at several runs in one load, broken off, leaves rows of all their dates under the first load.
            viewers.add_counted(spark, lake, load, all_days if i == 1 else dates, silver, new_users.where(F.col("_n") == i))

        add_to_gold(spark, silver, lake, touched.get(run, []), load, add)
        refresh.save_mark(spark, lake, run, clock)

    with ThreadPoolExecutor(max_workers=1) as background:
        finishing = None
        for i, (run, rows) in enumerate(sizes, start=1):
            days = touched.get(run, [])
            if days:
                added = cleaned.where(F.col("_run") == i)
                silver_rows += lk.write_silver(added.withColumn("_load", F.lit(mark)), lake, mode="append")
            dates.update(days)
            silver = lk.read_stored_silver(spark, lake)
            if finishing:
                finishing.result()
            finishing = background.submit(finish, silver, i, run, mark)
            mark = run
            steps.append(CatchUpStep(i, run, rows, silver_rows, len(dates)))
        if finishing:
            finishing.result()
    return steps


def differing_rows(a: DataFrame, b: DataFrame, keys: Sequence[str] = ()) -> int:
    """Rows in one frame but not the other, repeats counted.

    With ``keys``, unique in both frames, rows are matched by them and doubles
    may differ by a relative 1e-9, as different summation orders do.
    """
    if not keys:
        return a.exceptAll(b).count() + b.exceptAll(a).count()
    left, right = a.select(F.struct(*a.columns).alias("x")), b.select(F.struct(*a.columns).alias("y"))
    matched = left.join(right, reduce(and_, [F.col("x")[k].eqNullSafe(F.col("y")[k]) for k in keys]), "full")

    def equal(name: str, kind: str) -> Column:
        x, y = F.col("x")[name], F.col("y")[name]
        close = F.abs(x - y) <= 1e-9 * F.greatest(F.abs(x), F.abs(y))
        return x.eqNullSafe(y) | F.coalesce(close, F.lit(False)) if kind == "double" else x.eqNullSafe(y)

    same = reduce(and_, [equal(*c) for c in a.dtypes]) & F.col("x").isNotNull() & F.col("y").isNotNull()
    each = F.col("x").isNotNull().cast("int") + F.col("y").isNotNull().cast("int")
    return matched.where(~same).agg(F.coalesce(F.sum(each), F.lit(0))).first()[0]


def backfill_dates(spark: SparkSession, bronze: DataFrame, lake: Lake, from_date, to_date) -> DataFrame:
    """Rebuild Silver and the daily Gold rows for a date range from all Bronze.

    Raw rows are parsed and filtered to the range before de-duplication
    (copies share their time text, so none is split off), and only the
    Silver and daily Gold partitions in range are replaced.  Returns the
    rebuilt ``gold_dau`` rows.
    """
    use_utc(spark)
    lake = lk.pinned(spark, lake)
    lk.restore_interrupted(spark, lake)
    viewers.drop(spark, lake)
    lo, hi = F.lit(str(from_date)).cast("date"), F.lit(str(to_date)).cast("date")
    in_range = F.to_date(cleaning.parse_event_time("timestamp")).between(lo, hi)
    rebuilt = cleaning.clean(bronze.where(in_range), keep_row_key=True)
    in_silver = lambda: lk.read_silver(spark, lake).where(F.col("activity_date").between(lo, hi))
    before = {r[0] for r in in_silver().select("activity_date").distinct().collect()}
    lk.write_silver(rebuilt, lake, only_written_dates=True)
    # Dates that no longer have rows aren't part of the overwrite.
    gone = sorted(before - {r[0] for r in rebuilt.select("activity_date").distinct().collect()})
    lk.empty_dates(spark, lake.silver, gone, lk.STORED_SILVER_SCHEMA)
    for table in DAILY_GOLD_TABLES:
        lk.empty_dates(spark, lake.gold(table), gone, lk.GOLD_SCHEMAS[table])
    silver = in_silver()
    lk.write_gold(metrics.daily_active_users(silver, sort=False), lake, "gold_dau", only_written_dates=True)
    lk.write_gold(
        metrics.region_engagement(silver, sort=False), lake, "gold_region_engagement", only_written_dates=True
    )
    return lk.read_gold(spark, lake, "gold_dau").where(F.col("activity_date").between(lo, hi))


def compact_silver(spark: SparkSession, lake: Lake, dates: list | None = None, max_files: int = 4) -> int:
    """Rewrite Silver date partitions into at most ``max_files`` files each.

    The rows of the chosen dates (all dates by default) are copied within the
    lake first; a dynamic partition overwrite then replaces exactly those
    dates.  If that breaks off, the next call adds what is missing from the
    copy.  Rows are unchanged.  Returns the number of rows rewritten.
    """
    use_utc(spark)
    lake = lk.pinned(spark, lake)
    lk.restore_interrupted(spark, lake)
    silver = lk.read_stored_silver(spark, lake)
    if dates is not None:
        silver = silver.where(F.col("activity_date").isin(dates))
    if dates == [] or silver.isEmpty():
        return 0
    path = f"{lake.root}/compaction/{uuid.uuid4().hex}"
    silver.write.parquet(path)
    lk.log_copy(spark, lake, path, False)
    rows = lk.write_silver(spark.read.schema(silver.schema).parquet(path), lake, only_written_dates=True, max_files=max_files)
    lk.log_copy(spark, lake, path, True)
    silver.limit(0).write.mode("overwrite").parquet(path)  # the copy is no longer needed
    return rows


def files_per_date(spark: SparkSession, lake: Lake) -> dict:
    """How many files hold each date's Silver rows; the most in any one folder, if a date has several."""
    files = lk.read_silver(spark, lake).select(*lake.silver_partitions, F.input_file_name().alias("file"))
    per_folder = files.groupBy(*lake.silver_partitions).agg(F.count_distinct("file").alias("files"))
    return {r[0]: r[1] for r in per_folder.groupBy("activity_date").agg(F.max("files")).collect()}


def compact_fragmented(spark: SparkSession, lake: Lake, max_files: int = 4) -> list[tuple[dt.date, int, int]]:
    """Compact the dates held in more than ``max_files`` files; returns each with its files before and after."""
    before = {day: n for day, n in files_per_date(spark, lake).items() if n > max_files}
    compact_silver(spark, lake, sorted(before), max_files)
    after = files_per_date(spark, lake) if before else {}
    return [(day, before[day], after[day]) for day in sorted(before)]
