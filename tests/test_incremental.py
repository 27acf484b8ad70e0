"""Incremental refresh equals a full build; replays, failures and backfills are harmless."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from playtrail.operators import cleaning, metrics
from playtrail.operators import incremental as inc
from playtrail.plans import incremental, refresh, viewers
from playtrail.schemas import BRONZE_SCHEMA, GOLD_TABLES
from playtrail.sources import lake as lk
from playtrail.sources.lake import Lake
from tests.helpers import assert_same_rows, spark_rows
from tests.rows import bronze_rows

# Made-up batches: a repeat across batches, the same instant in another
# layout, a late event for an old date, a returning user, a batch that is
# rejected entirely, and an unparseable row repeated later.
B1 = [
    ("u1", "play", "2024-01-05 10:00:00", "mobile", "NA", "10.00", "c1"),
    ("u2", "play", "2024-01-05 11:00:00", "tablet", "EU", "20.00", "c1"),
    ("u3", "stop", "bad time", "tablet", "EU", "1", "c2"),
    ("u4", "like", "2024-01-06 09:00:00", "", None, "-3", "c2"),
]
B2 = [
    ("u1", "play", "2024-01-05 10:00:00", "mobile", "NA", "10.00", "c1"),
    ("u1", "play", "05/01/2024 10:00:00", "mobile", "NA", "10.00", "c1"),
    ("u2", "play", "2024-01-06 12:00:00", "tablet", "EU", "5", "c1"),
    ("u5", "pause", "2024-01-02 08:00:00", "desktop", "MEA", None, "c3"),
    ("u3", "stop", "bad time", "tablet", "EU", "1", "c2"),
]
B3 = [("u6", "play", "nope", "mobile", "NA", "1", "c1"), ("u7", "play", "2024-01-09 00:00:00", "mobile", "NA", "-1", "c1")]
B4 = [("u2", "play", "2024-01-07 12:00:00", "tablet", "EU", "Infinity", "c1")]
RUNS = ["2024-01-06T01:00:00", "2024-01-07T01:00:00.5", "2024-01-08T01:00:00", "2024-01-09T01:00:00"]


def bronze_of(spark, batches):
    rows = []
    for run, batch in zip(RUNS, batches):
        rows += bronze_rows(batch, run)
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def new_lake(spark):
    return Lake(tempfile.mkdtemp(prefix="playtrail-inc-")).create(spark)


def full_build(spark, bronze):
    lake = new_lake(spark)
    refresh.silver_build(spark, bronze, lake)
    refresh.gold_build(spark, lk.read_silver(spark, lake), lake)
    return lake


def assert_lakes_equal(spark, a, b):
    assert_same_rows(spark_rows(lk.read_silver(spark, a)), spark_rows(lk.read_silver(spark, b)))
    for t in GOLD_TABLES:
        assert_same_rows(spark_rows(lk.read_gold(spark, a, t)), spark_rows(lk.read_gold(spark, b, t)))


def test_batch_by_batch_equals_full(spark):
    batches = [B1, B2, B3, B4]
    lake = new_lake(spark)
    for i in range(len(batches)):
        landed = bronze_of(spark, batches[: i + 1])
        res = incremental.incremental_refresh(spark, landed, lake)
        assert res.new_rows == len(batches[i]) and res.new_mark == RUNS[i]
        assert_lakes_equal(spark, lake, full_build(spark, landed))
    assert incremental.read_archive(spark, lake).count() == sum(len(b) for b in batches)


def test_no_new_rows_writes_nothing(spark):
    bronze = bronze_of(spark, [B1])
    lake = new_lake(spark)
    incremental.incremental_refresh(spark, bronze, lake)
    marks_before = lk.read_marks(spark, lake).count()
    res = incremental.incremental_refresh(spark, bronze, lake)
    assert (res.new_rows, res.new_mark) == (0, RUNS[0])
    assert lk.read_marks(spark, lake).count() == marks_before


def test_mark_is_exclusive_and_newest_record_wins(spark):
    bronze = bronze_of(spark, [B1, B2])
    # Made-up checkpoint records: the newest one is not the greatest mark.
    marks = spark.createDataFrame(
        [(RUNS[1], "2024-01-01T00:00:00"), (RUNS[0], "2024-01-09T00:00:00"), (None, "2023-01-01T00:00:00")],
        "last_ingestion_ts string, updated_at string",
    )
    mark = inc.mark_in_force(marks)
    assert mark == RUNS[0]
    assert inc.rows_since_mark(bronze, mark).count() == len(B2)
    empty = spark.createDataFrame([], "last_ingestion_ts string, updated_at string")
    assert inc.mark_in_force(empty) == "1970-01-01T00:00:00"


def test_replay_is_harmless(spark):
    bronze = bronze_of(spark, [B1, B2, B3])
    lake = new_lake(spark)
    incremental.catch_up(spark, bronze, lake)
    silver_before = spark_rows(lk.read_silver(spark, lake))
    marks_before = lk.read_marks(spark, lake).count()
    archived, added, changed = incremental.replay_batch(spark, bronze, lake, RUNS[1])
    assert (archived, added, changed) == (len(B2), 0, 0)
    assert_same_rows(spark_rows(lk.read_silver(spark, lake)), silver_before)
    assert lk.read_marks(spark, lake).count() == marks_before


def test_resume_after_failure_between_silver_and_gold(spark):
    bronze1 = bronze_of(spark, [B1])
    bronze2 = bronze_of(spark, [B1, B2])
    lake = new_lake(spark)
    incremental.incremental_refresh(spark, bronze1, lake)

    class Stop(Exception):
        pass

    def stop(stage):
        if stage == "silver":
            raise Stop()

    with pytest.raises(Stop):
        incremental.incremental_refresh(spark, bronze2, lake, hook=stop)
    assert inc.mark_in_force(lk.read_marks(spark, lake)) == RUNS[0]
    res = incremental.incremental_refresh(spark, bronze2, lake)
    assert (res.new_rows, res.new_mark) == (len(B2), RUNS[1])
    assert_lakes_equal(spark, lake, full_build(spark, bronze2))


def test_catch_up_reports_steps(spark):
    bronze = bronze_of(spark, [B1, B2, B3, B4])
    steps = incremental.catch_up(spark, bronze, new_lake(spark))
    assert [s.ingestion_ts for s in steps] == RUNS
    full_silver = [cleaning.clean(bronze_of(spark, [B1, B2, B3, B4][: i + 1])).count() for i in range(4)]
    assert [s.silver_rows for s in steps] == full_silver


def test_catch_up_looks_for_repeats_once(spark, monkeypatch):
    """Made-up runs onto a lake that holds the first: no run looks its keys up in Silver, and repeats still add nothing."""
    lake, bronze = new_lake(spark), bronze_of(spark, [B1, B2, B3, B1 + B2])
    incremental.incremental_refresh(spark, bronze_of(spark, [B1]), lake)
    monkeypatch.setattr(incremental, "append_to_silver", lambda *_: pytest.fail("a run's keys were looked up in Silver"))
    steps = incremental.catch_up(spark, bronze, lake)
    assert steps[-1].silver_rows == steps[-2].silver_rows == cleaning.clean(bronze).count()
    assert_lakes_equal(spark, lake, full_build(spark, bronze))


def test_catch_up_looks_for_new_users_once(spark, monkeypatch):
    """Made-up runs that break off in the second, while the third is in Silver already; no run looks its users up among those stored."""
    lake, bronze = new_lake(spark), bronze_of(spark, [B1, B2, B3, B1 + B2])
    incremental.incremental_refresh(spark, bronze_of(spark, [B1]), lake)
    monkeypatch.setattr(viewers, "record", lambda *_: pytest.fail("a run's users were looked up"))
    whole = viewers.add_counted

    def stop(spark, lake, load, *rest):
        if load == RUNS[1]:
            raise RuntimeError("stopped")
        whole(spark, lake, load, *rest)

    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped"):
        m.setattr(viewers, "add_counted", stop)
        incremental.catch_up(spark, bronze, lake)
    incremental.catch_up(spark, bronze, lake)
    assert_lakes_equal(spark, lake, full_build(spark, bronze))


def test_backfill_replaces_only_range(spark):
    bronze = bronze_of(spark, [B1, B2, B4])
    lake = full_build(spark, bronze_of(spark, [B1]))
    before = {r.activity_date: tuple(r) for r in lk.read_gold(spark, lake, "gold_dau").collect()}
    out = incremental.backfill_dates(spark, bronze, lake, dt.date(2024, 1, 6), dt.date(2024, 1, 7))
    want = metrics.daily_active_users(cleaning.clean(bronze)).where(
        F.col("activity_date").between(dt.date(2024, 1, 6), dt.date(2024, 1, 7))
    )
    assert_same_rows(spark_rows(out), spark_rows(want))
    after = {r.activity_date: tuple(r) for r in lk.read_gold(spark, lake, "gold_dau").collect()}
    assert after[dt.date(2024, 1, 5)] == before[dt.date(2024, 1, 5)]
    assert dt.date(2024, 1, 2) not in after


def test_touched_dates_include_repeats(spark):
    bronze = bronze_of(spark, [B1, B2])
    got = sorted(tuple(r) for r in inc.touched_dates(inc.rows_since_mark(bronze, RUNS[0])).collect())
    assert got == [(dt.date(2024, 1, 2), 1), (dt.date(2024, 1, 5), 2), (dt.date(2024, 1, 6), 1)]


def test_compaction_keeps_rows_and_cuts_files(spark):
    import os

    lake = new_lake(spark)
    batches = [B1, B2, B3, B4]
    for i in range(len(batches)):
        incremental.incremental_refresh(spark, bronze_of(spark, batches[: i + 1]), lake)
    before = spark_rows(lk.read_silver(spark, lake, with_key=True))
    files_before = sum(len([f for f in fs if f.endswith(".parquet")]) for _, _, fs in os.walk(lake.silver))
    assert incremental.compact_silver(spark, lake) == len(before)
    files_after = sum(len([f for f in fs if f.endswith(".parquet")]) for _, _, fs in os.walk(lake.silver))
    assert_same_rows(spark_rows(lk.read_silver(spark, lake, with_key=True)), before)
    assert files_after <= files_before


def test_only_fragmented_dates_are_compacted_and_a_broken_rewrite_is_completed(spark):
    lake = new_lake(spark)
    rows = cleaning.clean(bronze_of(spark, [B1, B2]), keep_row_key=True)
    old = dt.date(2024, 1, 2)
    for i in range(5):
        part = rows.withColumn("_row_key", F.concat("_row_key", F.lit(str(i))))
        lk.write_silver(part if i == 0 else part.where(F.col("activity_date") != F.lit(old)), lake, mode="append")
    before = spark_rows(lk.read_silver(spark, lake, with_key=True))
    done = incremental.compact_fragmented(spark, lake)
    assert [(day, n) for day, n, _ in done] == [(dt.date(2024, 1, 5), 5), (dt.date(2024, 1, 6), 5)]
    assert all(n <= 4 for _, _, n in done)
    assert incremental.compact_fragmented(spark, lake) == []
    assert_same_rows(spark_rows(lk.read_silver(spark, lake, with_key=True)), before)
    # As if a rewrite had copied the rows and then lost a date.
    lk.read_silver(spark, lake, with_key=True).write.parquet(f"{lake.root}/copy")
    lk.log_copy(spark, lake, f"{lake.root}/copy", False)
    lk.empty_dates(spark, lake.silver, [old], lk.STORED_SILVER_SCHEMA)
    assert incremental.compact_fragmented(spark, lake) == []
    assert_same_rows(spark_rows(lk.read_silver(spark, lake, with_key=True)), before)


def test_advance_mark_query_appends_the_greatest_new_time(spark, sf01):
    from playtrail.plans import incremental_jobs

    bronze = spark.read.parquet(f"{sf01}/activity_bronze.parquet")
    mark = inc.mark_in_force(spark.read.parquet(f"{sf01}/load_mark.parquet"))
    want = bronze.where(F.col("_ingestion_ts") > mark).agg(F.max("_ingestion_ts")).first()[0]
    row = incremental_jobs.advance_mark(spark, sf01).first()
    assert row.last_ingestion_ts == want
    assert row.updated_at > want


def test_reconcile_layers_holds(spark, odd):
    from playtrail.plans import table_jobs

    rows = {r.check: r for r in table_jobs.reconcile_layers(spark, odd).collect()}
    assert set(rows) == {"rows_accounted", "dau_events", "region_events", "device_events", "hour_events", "weekend_events"}
    assert all(r.holds for r in rows.values())
    assert rows["dau_events"].expected == table_jobs.cleaned_bronze(spark, odd).count()
