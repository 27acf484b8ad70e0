"""Stored rows survive repeated set-up, failed loads and odd files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playtrail.functions.numbers import ratio_hundredths
from playtrail.operators import synth
from playtrail.plans import incremental, refresh
from playtrail.schemas import RAW_COLUMNS
from playtrail.sources import lake as lk
from playtrail.sources.feed import MissingColumnsError, read_feed_csv
from playtrail.sources.lake import Lake
from playtrail.sources.warehouse import ParquetWarehouse

LINE = {"user_id": "u1", "event_type": "play", "timestamp": "2026-06-01 10:00:00", "device": "tv", "region": "EU", "watch_time": "5", "content_id": "c1"}


def land(folder, name, columns=RAW_COLUMNS, lines=1, **values):
    """A made-up feed file."""
    folder.mkdir(exist_ok=True)
    rows = [",".join(str(({**LINE, **values} | {"user_id": f"{name}{i}"}).get(c, "x")) for c in columns) for i in range(lines)]
    (folder / f"{name}.csv").write_text("\n".join([",".join(columns), *rows]) + "\n")


def test_creating_a_lake_again_keeps_its_rows(spark, tmp_path):
    lake = Lake(f"{tmp_path}/lake").create(spark)
    land(tmp_path / "in", "a")
    refresh.bronze_ingest(spark, f"{tmp_path}/in", lake)
    refresh.save_mark(spark, lake, "2026")
    lake.create(spark)
    assert lk.read_bronze(spark, lake).count() == lk.read_marks(spark, lake).count() == 1


def test_each_file_binds_by_its_own_header(spark, tmp_path):
    land(tmp_path / "in dir", "a")
    land(tmp_path / "in dir", "b", [*reversed(RAW_COLUMNS), "extra"])
    got = read_feed_csv(spark, f"{tmp_path}/in dir").orderBy("user_id").collect()
    assert [r.user_id for r in got] == ["a0", "b0"] and {r.content_id for r in got} == {"c1"}
    land(tmp_path / "in dir", "c", RAW_COLUMNS[1:])
    with pytest.raises(MissingColumnsError, match="user_id"):
        read_feed_csv(spark, f"{tmp_path}/in dir")


def test_many_files_take_no_job_each(spark, tmp_path):
    for i in range(40):
        land(tmp_path / "in", f"f{i}_")
    (tmp_path / "in" / "nothing.csv").write_text("")
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup
    before = len(jobs())
    got = read_feed_csv(spark, f"{tmp_path}/in")
    assert len(jobs()) - before < 10 and got.count() == 40


def test_failed_load_keeps_the_warehouse_table(spark, tmp_path):
    warehouse = ParquetWarehouse(str(tmp_path / "dw"))
    warehouse.replace("t", spark.range(5))
    with pytest.raises(Exception, match="broken"):
        warehouse.replace("t", spark.range(9000).select(F.when(F.col("id") > 8990, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).cast("long").alias("id")))
    assert warehouse.read(spark, "t", "id long").count() == 5
    warehouse.replace("t", spark.range(2))
    assert warehouse.read(spark, "t", "id long").count() == 2
    warehouse.replace("t", spark.range(0))
    assert warehouse.read(spark, "t", "id long").count() == 0


def test_backfill_removes_dates_without_rows(spark, tmp_path):
    lake = Lake(f"{tmp_path}/lake").create(spark)
    bronze = spark.createDataFrame(
        [tuple((LINE | {"timestamp": f"2026-06-0{d} 10:00:00"}).values()) + ("2026-06-09T00:00:00", "f") for d in (1, 2, 3)],
        ", ".join(f"{c} string" for c in [*LINE, "_ingestion_ts", "_source_file"]),
    )
    incremental.build_as_of(spark, bronze, lake, "2027")
    less = bronze.where("timestamp not like '2026-06-02%'")
    got = incremental.backfill_dates(spark, less, lake, dt.date(2026, 6, 1), dt.date(2026, 6, 2))
    assert [str(r.activity_date) for r in got.collect()] == ["2026-06-01"]
    assert lk.read_silver(spark, lake).count() == lk.read_gold(spark, lake, "gold_region_engagement").count() == 2


def test_run_log_times_are_utc(spark, tmp_path, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        lake = Lake(f"{tmp_path}/lake").create(spark)
        noon = refresh.LayerResult("gold", 1, "failed", 0.0, dt.datetime(2026, 6, 1, 12), "x" * 9000)
        refresh.record_runs(spark, lake, [noon])
        got = lk.read_run_log(spark, lake).select(F.date_format("run_timestamp", "HH:mm"), F.length("notes")).first()
        assert tuple(got) == ("12:00", 9000)
    finally:
        monkeypatch.undo()
        time.tzset()


def test_ratios_round_exactly(spark):
    rows = spark.createDataFrame([(500_000, 10_000_000_001), (1, 8), (0, 0), (1, 200)], "a long, b long")
    assert [None if r[0] is None else str(r[0]) for r in rows.select(ratio_hundredths("a", "b", 100)).collect()] == ["0.00", "12.50", None, "0.50"]


def test_synthetic_defects_do_not_depend_on_files(spark, data_root, tmp_path):
    feed = spark.read.parquet(f"{data_root}/sf0.001/activity_feed.parquet")
    feed.repartition(7).write.parquet(f"{tmp_path}/feed")
    one, other = (synth.numbered_copies(x) for x in (spark.read.parquet(f"{tmp_path}/feed").coalesce(1), spark.read.parquet(f"{tmp_path}/feed").repartition(5)))
    draws = [synth.inject_duplicates(x, identity=[F.col(c) for c in x.columns]) for x in (one, other)]
    assert incremental.differing_rows(*draws) == 0


def test_doubles_compare_relatively(spark):
    rows = lambda x: spark.createDataFrame([("a", x), (None, 1.0), ("inf", float("inf"))], "device string, total double")
    assert incremental.differing_rows(rows(3e12), rows(3e12 + 0.001), ["device"]) == 0
    assert incremental.differing_rows(rows(3.0), rows(3.001), ["device"]) == 2
    assert incremental.differing_rows(rows(3.0), rows(3.0).where("device = 'a'"), ["device"]) == 2
