"""Jobs that write, run over a folder of tables into a fresh lake.

Each function takes ``(spark, tables_dir)``, builds its output in a new lake
under the session's shared checkpoint folder and returns what it wrote, read
back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtrail.operators import cleaning, metrics
from playtrail.plans import refresh
from playtrail.session import new_work_dir
from playtrail.sources import lake as lk
from playtrail.sources.lake import Lake
from playtrail.sources.tables import read_table
from playtrail.sources.warehouse import ParquetWarehouse


def new_lake(spark: SparkSession, name: str, create: bool = True) -> Lake:
    """A lake in a new folder; ``create`` lays down empty state tables for jobs
    that read a layer before they first write it."""
    lake = Lake(new_work_dir(spark, name))
    return lake.create(spark) if create else lake


def silver_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean stored Bronze into a new Silver; returns Silver as written."""
    lake = new_lake(spark, "silver_build", create=False)
    refresh.silver_build(spark, read_table(spark, tables_dir, "activity_bronze"), lake)
    return lk.read_silver(spark, lake)


def gold_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the four Gold tables from stored Silver; returns rows per table."""
    lake = new_lake(spark, "gold_build", create=False)
    counts = refresh.gold_build(spark, read_table(spark, tables_dir, "activity_silver"), lake)
    return spark.createDataFrame(list(counts.items()), "table_name string, rows bigint")


def _gold_from_silver(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    silver = read_table(spark, tables_dir, "activity_silver")
    return {name: fn(silver, sort=False) for name, fn in metrics.GOLD_METRICS.items()}


def warehouse_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish Gold built from stored Silver to a Parquet warehouse; per-table load report."""
    lake = new_lake(spark, "warehouse_publish", create=False)
    results = refresh.warehouse_publish(
        spark,
        _gold_from_silver(spark, tables_dir),
        read_table(spark, tables_dir, "column_rules"),
        ParquetWarehouse(f"{lake.root}/warehouse"),
    )
    return publish_report(spark, results)


def publish_report(spark: SparkSession, results: list[refresh.PublishResult]) -> DataFrame:
    """One row per published table."""
    return spark.createDataFrame(
        [(r.table_name, r.rows_offered, r.status, r.rows_loaded) for r in results],
        "table_name string, rows_offered bigint, status string, rows_loaded bigint",
    )


def publish_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish Gold and the run log, quarantining rows that break the warehouse rules."""
    lake = new_lake(spark, "publish_validated", create=False)
    tables = _gold_from_silver(spark, tables_dir)
    tables["pipeline_runs"] = read_table(spark, tables_dir, "run_log")
    results = refresh.publish_validated(
        spark,
        tables,
        read_table(spark, tables_dir, "column_rules"),
        ParquetWarehouse(f"{lake.root}/warehouse"),
        lake.quarantine("warehouse"),
    )
    return spark.createDataFrame(results, "table_name string, rows_published bigint, rows_quarantined bigint")


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw rows cleaning leaves out, with reasons, to a quarantine table; return it."""
    lake = new_lake(spark, "rejected_rows", create=False)
    path = lake.quarantine("cleaning")
    cleaning.rejected_rows(read_table(spark, tables_dir, "activity_bronze")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)



GOLD_BUILD_SQL = """
SELECT 'gold_dau' AS table_name, count(DISTINCT activity_date) AS rows FROM activity_silver
UNION ALL SELECT 'gold_watch_time_per_content', count(*) FROM (
  SELECT DISTINCT content_id FROM activity_silver WHERE event_type = 'play')
UNION ALL SELECT 'gold_region_engagement', count(*) FROM (SELECT DISTINCT activity_date, region FROM activity_silver)
UNION ALL SELECT 'gold_device_distribution', count(DISTINCT device) FROM activity_silver
"""
