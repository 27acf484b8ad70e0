"""Full refresh: raw feed to Bronze, Silver, Gold and the warehouse.

Each layer is a separate job that can also run alone.  Row counts are taken
with ``DataFrame.observe`` while the tables are written, so no layer is
counted by a second pass or by reading it back.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playtrail.operators import cleaning, metrics, warehouse_rules
from playtrail.plans import viewers
from playtrail.schemas import GOLD_TABLES, RAW_COLUMNS, RUN_LOG_SCHEMA
from playtrail.sources import lake as lk
from playtrail.sources.feed import Clock, add_lineage, iso_text, read_feed_csv, utc_now
from playtrail.sources.lake import Lake
from playtrail.session import reliable_checkpoint, run_concurrently, use_utc

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold", "warehouse")


@dataclasses.dataclass
class LayerResult:
    layer: str
    rows_processed: int | None
    status: str
    duration_sec: float
    finished_at: object
    notes: str | None = None


def _count(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


# Bronze.


def bronze_ingest(spark: SparkSession, feed_paths: str | Sequence[str], lake: Lake, clock: Clock = utc_now) -> tuple[int, str]:
    """Land header CSV feed files as Bronze, replacing it; returns (rows, ingestion ts)."""
    use_utc(spark)
    ingestion_ts = iso_text(clock())
    bronze = add_lineage(read_feed_csv(spark, feed_paths), ingestion_ts)
    bronze, obs = _count(bronze, "bronze_rows")
    bronze.write.mode("overwrite").option("compression", "zstd").parquet(lk.pinned(spark, lake).bronze)
    return lk.rows_observed(obs), ingestion_ts


# Silver.


@dataclasses.dataclass
class SilverCounts:
    input_rows: int
    duplicate_rows: int
    unparseable_rows: int
    negative_rows: int
    clean_rows: int


def observed_cleaning(bronze: DataFrame) -> tuple[DataFrame, Observation]:
    """The distinct raw rows that Silver keeps, parsed, with ``activity_date``; outcomes are counted on the way.

    One grouped pass gives the distinct raw rows with their copies; the
    observation on it counts input, distinct, unparseable and negative rows
    while the rows that stay stream on to the writer.
    """
    grouped = cleaning.raw_row_counts(bronze.select(*RAW_COLUMNS))
    grouped = cleaning.with_measure(cleaning.with_parsed_time(grouped))
    obs = Observation("cleaning")
    ts_missing = F.col(cleaning.PARSED_TS).isNull()
    grouped = grouped.observe(
        obs,
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("input_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(ts_missing).alias("unparseable_rows"),
        F.count_if(~ts_missing & cleaning.negative_measure()).alias("negative_rows"),
    )
    kept = cleaning.drop_negative(cleaning.drop_unparsed(grouped)).drop("copies")
    return kept.withColumn("activity_date", F.to_date(cleaning.PARSED_TS)), obs


def keyed_silver(parsed: DataFrame) -> DataFrame:
    """Silver rows with ``_row_key`` from parsed distinct raw rows."""
    return cleaning.to_silver_columns(cleaning.with_row_key(parsed), keep_row_key=True)


def _silver_counts(obs: Observation) -> SilverCounts:
    m = obs.get
    dup = int(m["input_rows"]) - int(m["distinct_rows"])
    clean = int(m["distinct_rows"]) - int(m["unparseable_rows"]) - int(m["negative_rows"])
    return SilverCounts(int(m["input_rows"]), dup, int(m["unparseable_rows"]), int(m["negative_rows"]), clean)


SILVER_COUNTS_SCHEMA = (
    "built_at string, input_rows bigint, duplicate_rows bigint, unparseable_rows bigint, "
    "negative_rows bigint, clean_rows bigint"
)


def silver_build(spark: SparkSession, bronze: DataFrame, lake: Lake, clock: Clock = utc_now) -> SilverCounts:
    """Clean all of ``bronze`` into Silver, replacing it.

    The cleaning counts, observed during the write, are appended to the
    lake's ``state/silver_counts`` table with the build time and returned.
    """
    use_utc(spark)
    lake = lk.pinned(spark, lake)
    lk.restore_interrupted(spark, lake)
    viewers.drop(spark, lake)
    parsed, obs = observed_cleaning(bronze)
    lk.write_silver(parsed, lake, finish=keyed_silver)
    counts = _silver_counts(obs)
    spark.createDataFrame([(iso_text(clock()), *dataclasses.astuple(counts))], SILVER_COUNTS_SCHEMA).write.mode(
        "append"
    ).parquet(silver_counts_path(lake))
    return counts


def silver_counts_path(lake: Lake) -> str:
    return f"{lake.root}/state/silver_counts"


# Gold.


def gold_frames(silver: DataFrame) -> dict[str, DataFrame]:
    """The four Gold metrics over ``silver``, unsorted (the Gold writer applies each order)."""
    return {name: fn(silver, sort=False) for name, fn in metrics.GOLD_METRICS.items()}


def gold_build(spark: SparkSession, silver: DataFrame, lake: Lake, before_table: Callable[[str], None] | None = None) -> dict[str, int]:
    """Build and save the four Gold tables, replacing them; returns rows per table.

    ``before_table`` is called with each table's name before it is written.
    """
    use_utc(spark)
    counts: dict[str, int] = {}

    def build(name: str, df: DataFrame) -> None:
        if before_table:
            before_table(name)
        counts[name] = lk.write_gold(df, lake, name)

    run_concurrently([lambda n=n, d=d: build(n, d) for n, d in gold_frames(silver).items()])
    return {name: counts[name] for name in metrics.GOLD_METRICS}


def rebuild(
    spark: SparkSession, bronze: DataFrame, lake: Lake, clock: Clock = utc_now, before_table: Callable[[str], None] | None = None
) -> tuple[SilverCounts, dict[str, int]]:
    """Build Silver and the four Gold tables from Bronze and publish them as one set.

    Until all five are complete, readers find the previous set, and so they do if
    the rebuild breaks off; calling it again completes it.
    """
    lake = lk.pinned(spark, lake)
    lk.restore_interrupted(spark, lake)
    new = lk.beside(lake)
    counts = silver_build(spark, bronze, new, clock)
    gold = gold_build(spark, lk.read_silver(spark, new), new, before_table)
    lk.put_in_force(spark, new)
    return counts, gold


# Warehouse.


@dataclasses.dataclass
class PublishResult:
    table_name: str
    rows_offered: int
    status: str
    rows_loaded: int
    error: str | None = None


def _violations(df: DataFrame, rules: warehouse_rules.TableRules) -> tuple[int, int]:
    """(rows, rows breaking any rule) in one pass plus one grouped pass for the key."""
    flagged = warehouse_rules.broken_rule(df, rules)
    row = flagged.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_broken_rule").isNotNull()).alias("bad")).first()
    return int(row["n"]), int(row["bad"])


def warehouse_publish(
    spark: SparkSession, gold: dict[str, DataFrame], column_rules: DataFrame, warehouse
) -> list[PublishResult]:
    """Replace each warehouse table's rows with its Gold table, one after another.

    A table breaking its rules (or failing to write) is reported as
    ``failed`` and keeps its previous rows; the others still load.
    """
    rules = warehouse_rules.load_rules(column_rules)
    checked: dict[str, tuple[int, int] | Exception] = {}

    def check(name: str, df: DataFrame) -> None:
        try:
            checked[name] = _violations(df, rules.get(name, warehouse_rules.TableRules()))
        except Exception as e:
            checked[name] = e

    # Validation jobs are independent and run concurrently; loads stay sequential.
    run_concurrently([lambda n=n, d=d: check(n, d) for n, d in gold.items()])
    out: list[PublishResult] = []
    for name, df in gold.items():
        offered = 0
        try:
            result = checked[name]
            if isinstance(result, Exception):
                raise result
            offered, bad = result
            if bad:
                raise ValueError(f"{bad} rows break the column rules of {name}")
            warehouse.replace(name, df)
            out.append(PublishResult(name, offered, "loaded", offered))
        except Exception as e:  # a failed table must not stop the others
            log.warning("warehouse load of %s failed: %s", name, e)
            out.append(PublishResult(name, offered, "failed", 0, str(e)))
    return out


def publish_result(published: Sequence[PublishResult], seconds: float, finished_at: dt.datetime) -> LayerResult:
    """The run-log entry of a publish: a warning that names the tables that failed, if any."""
    failed = [p.table_name for p in published if p.status != "loaded"]
    notes = f"failed tables: {', '.join(failed)}" if failed else None
    return LayerResult("warehouse", sum(p.rows_loaded for p in published), "warning" if failed else "success", seconds, finished_at, notes)


def publish_validated(
    spark: SparkSession, tables: dict[str, DataFrame], column_rules: DataFrame, warehouse, quarantine_path: str
) -> list[tuple[str, int, int]]:
    """Publish rows meeting the rules; append the others to a quarantine table.

    Quarantined rows keep their table name, the first rule they break and
    the row itself as JSON text.  The flagged rows are checkpointed once
    (reliable checkpoint in the shared folder); both counts and both writes
    read them.  Returns each table's name, rows published and rows quarantined.
    """
    rules = warehouse_rules.load_rules(column_rules)
    out = []
    for name, df in tables.items():
        flagged = reliable_checkpoint(warehouse_rules.broken_rule(df, rules.get(name, warehouse_rules.TableRules())))
        broken = F.col("_broken_rule").isNotNull()
        good, bad = flagged.agg(F.count_if(~broken), F.count_if(broken)).first()
        if bad:
            flagged.where(broken).select(
                F.lit(name).alias("table_name"),
                F.col("_broken_rule").alias("rule"),
                F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"),
            ).write.mode("append").parquet(quarantine_path)
        warehouse.replace(name, flagged.where(~broken).drop("_broken_rule"))
        out.append((name, good, bad))
    return out


# Run log and the load mark.


def _aware(t: dt.datetime) -> dt.datetime:
    """A UTC time that says so; Spark would read it in the driver's own zone otherwise."""
    return t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)


def record_runs(spark: SparkSession, lake: Lake, results: Sequence[LayerResult]) -> DataFrame:
    """Append one run-log row per layer result; ids continue from the log's largest."""
    use_utc(spark)
    current = lk.read_run_log(spark, lake).agg(F.max("run_id").alias("m")).first()["m"]
    start = int(current or 0)
    rows = [
        (start + i + 1, _aware(r.finished_at), r.layer, r.rows_processed, r.status, float(r.duration_sec), r.notes)
        for i, r in enumerate(results)
    ]
    appended = spark.createDataFrame(rows, RUN_LOG_SCHEMA)
    appended.write.mode("append").parquet(lake.run_log)
    return appended


def save_mark(spark: SparkSession, lake: Lake, mark: str, clock: Clock = utc_now) -> None:
    """Append a checkpoint record; the newest ``updated_at`` is in force."""
    spark.createDataFrame([(mark, iso_text(clock()))], "last_ingestion_ts string, updated_at string").write.mode(
        "append"
    ).parquet(lake.marks)


# Full refresh.


@dataclasses.dataclass
class RefreshReport:
    layers: list[LayerResult]
    table_rows: dict[str, int]
    silver_counts: SilverCounts | None
    publish: list[PublishResult]
    run_rows: DataFrame | None = None


def full_refresh(
    spark: SparkSession,
    feed_paths: str | Sequence[str],
    lake: Lake,
    column_rules: DataFrame,
    warehouse=None,
    clock: Clock = utc_now,
) -> RefreshReport:
    """Rebuild Bronze, Silver and Gold from the feed and publish to the warehouse.

    The new tables are built beside the old ones and take their place together, so
    readers never find a refresh half done.  A failure in Bronze, Silver or Gold is logged to the run log and raised;
    a warehouse failure only makes its layer ``warning``.  Afterwards the
    load mark is the run's ingestion time, so a following incremental
    refresh starts after it.
    """
    use_utc(spark)
    layers: list[LayerResult] = []
    table_rows: dict[str, int] = {}
    silver_counts = None
    publish: list[PublishResult] = []

    def finish(layer: str, t0: float, rows, status="success", notes=None):
        layers.append(LayerResult(layer, rows, status, time.time() - t0, clock(), notes))

    lk.restore_interrupted(spark, lake)
    new = lk.beside(lk.pinned(spark, lake), with_bronze=True)
    try:
        t0 = time.time()
        bronze_rows, ingestion_ts = bronze_ingest(spark, feed_paths, new, clock)
        table_rows["bronze"] = bronze_rows
        finish("bronze", t0, bronze_rows)

        t0 = time.time()
        silver_counts = silver_build(spark, lk.read_bronze(spark, new), new, clock)
        table_rows["silver"] = silver_counts.clean_rows
        finish("silver", t0, silver_counts.clean_rows)

        t0 = time.time()
        gold_counts = gold_build(spark, lk.read_silver(spark, new), new)
        lk.put_in_force(spark, new)
        table_rows.update(gold_counts)
        finish("gold", t0, sum(gold_counts.values()))
    except Exception as e:
        failed = LAYERS[len(layers)]
        layers.append(LayerResult(failed, None, "failed", 0.0, clock(), str(e)))
        record_runs(spark, lake, layers)
        raise

    t0 = time.time()
    if warehouse is not None:
        gold = {name: lk.read_gold(spark, new, name) for name in GOLD_TABLES}
        publish = warehouse_publish(spark, gold, column_rules, warehouse)
        layers.append(publish_result(publish, time.time() - t0, clock()))
    else:
        finish("warehouse", t0, 0, "warning", "no warehouse configured")
    run_rows = record_runs(spark, lake, layers)
    save_mark(spark, lake, ingestion_ts, clock)
    return RefreshReport(layers, table_rows, silver_counts, publish, run_rows)


def layer_report(spark: SparkSession, report: RefreshReport) -> DataFrame:
    """(layer, rows_processed, status) per layer of a refresh."""
    return spark.createDataFrame(
        [(r.layer, r.rows_processed, r.status) for r in report.layers],
        "layer string, rows_processed bigint, status string",
    )


def table_row_counts(spark: SparkSession, report: RefreshReport) -> DataFrame:
    """(table_name, rows) for every table a refresh wrote, as counted while writing."""
    return spark.createDataFrame(list(report.table_rows.items()), "table_name string, rows bigint")

