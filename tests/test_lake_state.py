"""The lake's stored state, removals and all-or-nothing refreshes, on made-up events."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from playtrail.plans import changes, incremental, incremental_jobs, refresh, removal, users, viewers
from playtrail.schemas import BRONZE_SCHEMA, GOLD_TABLES
from playtrail.sources import lake as lk
from playtrail.sources.feed import write_feed_csv
from playtrail.sources.lake import Lake
from tests.helpers import assert_same_rows, duck, duck_rows, explain, spark_rows
from tests.rows import bronze_rows

RUNS = [f"2026-06-0{i}T01:00:00" for i in (2, 3, 4)]
#: Per run: a user who returns to a title, one event that two runs deliver, a title and a date that only one user has.
EVENTS = [
    [("u1", 1, "c1"), ("u2", 1, "c1"), ("u3", 1, None), (None, 1, "c1")],
    [("u1", 2, "c1"), ("u2", 1, "c1"), ("gone", 2, "c9"), ("u4", 2, "c1")],
    [("u1", 3, "c2"), ("gone", 7, "c1"), ("u2", 3, "c1"), ("u1", 2, "c1"), ("gone", 1, "c1")],
]


def bronze_of(spark, keep=lambda user, run: True):
    rows = []
    for run, events in zip(RUNS, EVENTS):
        made = [(u, "play", f"2026-06-0{day} 10:00:00", "tv" if u == "gone" else "mobile", "EU", "5.5", c) for u, day, c in events if keep(u, run)]
        rows += bronze_rows(made, run)
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def assert_full_build(spark, lake, bronze, tmp_path):
    """Silver and Gold equal those built from ``bronze`` at once."""
    full = Lake(f"{tmp_path}/full-{len(os.listdir(tmp_path))}")
    refresh.silver_build(spark, bronze, full)
    refresh.gold_build(spark, lk.read_silver(spark, full), full)
    assert_same_rows(spark_rows(lk.read_silver(spark, lake)), spark_rows(lk.read_silver(spark, full)))
    for table in GOLD_TABLES:
        assert_same_rows(spark_rows(lk.read_gold(spark, lake, table)), spark_rows(lk.read_gold(spark, full, table)))


def loaded_lake(spark, path):
    """All of Bronze, kept by run, loaded run by run."""
    lake = Lake(str(path))
    bronze_of(spark).write.partitionBy("_ingestion_ts").parquet(lake.bronze)
    incremental.catch_up(spark, lk.read_bronze(spark, lake), lake)
    return lake


def files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_totals_follow_broken_off_and_repeated_loads(spark, tmp_path):
    lake, bronze = Lake(f"{tmp_path}/lake"), bronze_of(spark)
    incremental.build_as_of(spark, bronze, lake, RUNS[0])
    refresh.save_mark(spark, lake, RUNS[0])

    def stop(stage):
        if stage == wanted:
            raise RuntimeError("stopped")

    for wanted in ("silver", "gold"):
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.incremental_refresh(spark, bronze, lake, upper=RUNS[1], hook=stop)
    incremental.incremental_refresh(spark, bronze, lake)
    incremental.replay_batch(spark, bronze, lake, RUNS[1])
    assert_full_build(spark, lake, bronze, tmp_path)
    incremental.compact_silver(spark, lake)
    late = spark.createDataFrame(bronze_rows([("u1", "play", "2026-06-08 10:00:00", "mobile", "EU", "1", "c1")], "2026-06-09"), BRONZE_SCHEMA)
    incremental.incremental_refresh(spark, bronze.unionByName(late), lake)
    assert_full_build(spark, lake, bronze.unionByName(late), tmp_path)


def test_a_load_reads_only_the_dates_it_touches(spark, tmp_path):
    """All-time metrics stay right though untouched dates have lost their Silver rows."""
    lake, bronze = Lake(f"{tmp_path}/lake"), bronze_of(spark)
    incremental.incremental_refresh(spark, bronze, lake, upper=RUNS[1])
    lk.empty_dates(spark, lake.silver, [dt.date(2026, 6, 1)], lk.STORED_SILVER_SCHEMA)
    delta = spark.createDataFrame(bronze_rows([("u1", "play", "2026-06-05 10:00:00", "mobile", "EU", "1", "c1")], RUNS[2]), BRONZE_SCHEMA)
    incremental.incremental_refresh(spark, delta, lake)
    c1 = lk.read_gold(spark, lake, "gold_watch_time_per_content").where("content_id = 'c1'").first()
    assert (c1.play_count, c1.unique_viewers) == (6, 3)
    viewers.drop(spark, lake)
    assert not viewers.exists(spark, lake)


def test_users_of_a_large_load_are_not_broadcast(spark, tmp_path, monkeypatch):
    counted = spark.createDataFrame([("content", None, "u1"), ("device", "tv", "u1")], "metric string, item string, user_id string")
    users = [("content", None, "u1", 2), ("content", "c1", "u1", 1), ("device", "tv", None, 1), ("device", "tv", "u2", 3)]
    spark.createDataFrame(users, f"{counted.schema.simpleString()[7:-1]}, n int").write.parquet(f"{tmp_path}/users")
    load = spark.read.parquet(f"{tmp_path}/users")
    expected = [(*row, first) for row, first in zip(users, (False, True, False, True))]
    for few, broadcast in ((len(users), True), (len(users) - 1, False)):
        monkeypatch.setattr(viewers, "FEW_USERS", few)
        marked = viewers.mark_first(load, counted)
        assert ("Broadcast" in explain(marked)) == broadcast
        assert_same_rows(spark_rows(marked), expected)


def test_title_and_device_metrics_match_sql(spark, data_root):
    tables = f"{data_root}/odd"
    got = spark_rows(incremental_jobs.gold_changes(spark, tables))
    assert_same_rows(got, duck_rows(duck(tables), incremental_jobs.GOLD_CHANGES_SQL))


def test_withdrawn_run_leaves_what_others_delivered(spark, tmp_path):
    lake = loaded_lake(spark, tmp_path / "lake")
    removal.remove_run(spark, lake, "2020")
    for run in (RUNS[0], RUNS[2]):
        removal.remove_run(spark, lake, run)
    left = bronze_of(spark, lambda user, run: run == RUNS[1])
    assert_full_build(spark, lake, left, tmp_path)
    assert lk.read_bronze(spark, lake).count() == incremental.read_archive(spark, lake).count() == left.count()
    later = spark.createDataFrame(bronze_rows([("u2", "play", "2026-06-02 11:00:00", "mobile", "EU", "1", "c1")], "2026-06-09"), BRONZE_SCHEMA)
    incremental.incremental_refresh(spark, later, lake)
    assert_full_build(spark, lake, left.unionByName(later), tmp_path)


def test_broken_off_removal_is_completed(spark, tmp_path, monkeypatch):
    lake = loaded_lake(spark, tmp_path / "lake")

    def fail(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped"):
        m.setattr(lk, "overwrite_from_copy", fail)
        removal.remove_users(spark, lake, ["gone"])
    removal.remove_users(spark, lake, ["gone"])
    assert_full_build(spark, lake, bronze_of(spark, lambda user, run: user != "gone"), tmp_path)


def test_readers_keep_the_old_tables_until_a_refresh_is_complete(spark, data_root, tmp_path, monkeypatch):
    lake, rules = Lake(f"{tmp_path}/lake"), spark.read.parquet(f"{data_root}/sf0.001/column_rules.parquet")
    old, new = bronze_of(spark, lambda user, run: run == RUNS[0]), bronze_of(spark)
    write_feed_csv(old, f"{tmp_path}/old")
    write_feed_csv(new, f"{tmp_path}/new")
    refresh.full_refresh(spark, f"{tmp_path}/old", lake, rules)
    at_work = lk.read_gold(spark, lake, "gold_watch_time_per_content")
    write = lk.write_gold

    def stop(df, lake, table, **options):
        if table == "gold_region_engagement":
            raise RuntimeError("stopped")
        return write(df, lake, table, **options)

    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped"):
        m.setattr(lk, "write_gold", stop)
        refresh.full_refresh(spark, f"{tmp_path}/new", lake, rules)
    assert lk.read_bronze(spark, lake).count() == old.count()
    assert_full_build(spark, lake, old, tmp_path)
    refresh.full_refresh(spark, f"{tmp_path}/new", lake, rules)
    assert_full_build(spark, lake, new, tmp_path)
    assert sum(r.play_count for r in at_work.collect()) == old.count()
    refresh.full_refresh(spark, f"{tmp_path}/old", lake, rules)
    assert_full_build(spark, lake, old, tmp_path)


def test_changes_are_recorded_once(spark, tmp_path):
    lake, bronze = Lake(f"{tmp_path}/lake"), bronze_of(spark)
    marks = spark.createDataFrame([(RUNS[0], "2026")], "last_ingestion_ts string, updated_at string")
    incremental.build_as_of(spark, bronze, lake, RUNS[0])
    for _ in range(2):
        changes.load_with_changes(spark, bronze, lake, marks)
    rows = {(r.table_name, r.activity_date, r.item): r for r in spark.read.parquet(changes.changes_path(lake)).collect()}
    assert len(rows) == spark.read.parquet(changes.changes_path(lake)).count()
    c1 = rows["gold_watch_time_per_content", None, "c1"]
    assert (c1.old_events, c1.new_events, c1.old_users, c1.new_users) == (3, 8, 2, 4)
    assert rows["gold_dau", dt.date(2026, 6, 7), None].old_events is None
    assert ("gold_watch_time_per_content", None, None) not in rows


def test_silver_files_lie_in_order_of_users(spark, sf01, tmp_path):
    """So the value ranges of pages are narrow, and the filter for users reaches the scan."""
    import pyarrow.parquet as pq

    from tests.helpers import explain

    lake = Lake(str(tmp_path))
    refresh.silver_build(spark, spark.read.parquet(f"{sf01}/activity_bronze.parquet"), lake)
    for path in list(files(lake.silver))[:20]:
        ids = [u or "" for u in pq.ParquetFile(path).read(["user_id"]).column(0).to_pylist()]
        assert ids == sorted(ids, key=str.encode)
    assert "PushedFilters: [In(user_id, [a,b])]" in explain(users.history(spark, lake, ["b", "a", "b"]))
    assert users.history(spark, lake, []).isEmpty() and lk.read_silver(spark, lake).where(F.col("user_id") == "user_0000042").count() == users.history(spark, lake, ["user_0000042"]).count() > 0
