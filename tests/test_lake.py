"""Bronze ingest from CSV, Silver and Gold builds, warehouse publishing, full refresh."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from playtrail.operators import cleaning, metrics
from playtrail.plans import refresh
from playtrail.schemas import GOLD_TABLES
from playtrail.sources import lake as lk
from playtrail.sources.feed import MissingColumnsError, read_feed_csv
from playtrail.sources.lake import Lake
from playtrail.sources.tables import read_table
from playtrail.sources.warehouse import ParquetWarehouse
from tests.helpers import assert_same_rows, explain, spark_rows
from tests.rows import raw_df

def CLOCK():
    return dt.datetime(2026, 6, 2, 2, 12, 18, 8444)


def new_dir():
    return tempfile.mkdtemp(prefix="playtrail-test-")


def write_text(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_ingest_keeps_text_and_stamps_lineage(spark):
    # Made-up feed lines: padded values, an empty field, an extra column.
    d = new_dir()
    landing = os.path.join(d, "landing")
    os.makedirs(landing)
    write_text(
        os.path.join(landing, "a.csv"),
        "user_id,event_type,timestamp,device,region,watch_time,content_id,extra\n"
        "u1, Play,2024-01-01 00:00:00,,EU ,12.5,c1,x\n"
        "u2,stop,01/01/2024 00:00:00,mobile,téléphone,,c2,y\n",
    )
    lake = Lake(os.path.join(d, "lake")).create(spark)
    rows, ts = refresh.bronze_ingest(spark, landing, lake, CLOCK)
    assert rows == 2 and ts == "2026-06-02T02:12:18.008444"
    got = sorted(tuple(r) for r in lk.read_bronze(spark, lake).collect())
    assert got[0][:7] == ("u1", " Play", "2024-01-01 00:00:00", None, "EU ", "12.5", "c1")
    assert got[1][4] == "téléphone" and got[1][5] is None
    assert all(r[7] == ts and r[8].endswith("a.csv") for r in got)


def test_csv_missing_column_fails(spark):
    d = new_dir()
    write_text(os.path.join(d, "b.csv"), "user_id,event_type,timestamp\nu,play,x\n")
    with pytest.raises(MissingColumnsError):
        read_feed_csv(spark, d)


def test_silver_and_gold_builds_match_operators(spark, sf01):
    lake = Lake(new_dir()).create(spark)
    bronze = read_table(spark, sf01, "activity_bronze")
    counts = refresh.silver_build(spark, bronze, lake)
    q = cleaning.quality_counts(bronze).first()
    assert (counts.input_rows, counts.duplicate_rows, counts.unparseable_rows, counts.negative_rows, counts.clean_rows) == tuple(q)
    recorded = spark.read.parquet(refresh.silver_counts_path(lake)).drop("built_at").collect()
    assert [tuple(r) for r in recorded] == [tuple(q)]
    stored = lk.read_silver(spark, lake)
    assert_same_rows(spark_rows(stored), spark_rows(cleaning.clean(bronze)))
    gold = refresh.gold_build(spark, stored, lake)
    for name in GOLD_TABLES:
        want = spark_rows(metrics.GOLD_METRICS[name](stored))
        assert gold[name] == len(want)
        assert_same_rows(spark_rows(lk.read_gold(spark, lake, name)), want)


def test_silver_date_filter_prunes_partitions(spark, sf01):
    lake = Lake(new_dir()).create(spark)
    refresh.silver_build(spark, read_table(spark, sf01, "activity_bronze"), lake)
    df = lk.read_silver(spark, lake).where(F.col("activity_date").between(dt.date(2026, 7, 1), dt.date(2026, 7, 7)))
    plan = explain(df)
    assert "PartitionFilters: [isnotnull(activity_date" in plan
    assert {r[0] for r in df.select("activity_date").distinct().collect()} <= {dt.date(2026, 7, d) for d in range(1, 8)}


def test_warehouse_failed_table_keeps_previous_rows(spark, sf01):
    d = new_dir()
    wh = ParquetWarehouse(d)
    rules = read_table(spark, sf01, "column_rules")
    # Made-up Gold rows; the second table repeats its key.
    good = spark.createDataFrame([(dt.date(2024, 1, 1), 1, 1)], "activity_date date, unique_users bigint, total_events bigint")
    bad = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 1, 1), (dt.date(2024, 1, 1), 2, 2)],
        "activity_date date, unique_users bigint, total_events bigint",
    )
    first = refresh.warehouse_publish(spark, {"gold_dau": good}, rules, wh)
    assert (first[0].status, first[0].rows_loaded) == ("loaded", 1)
    second = refresh.warehouse_publish(spark, {"gold_dau": bad}, rules, wh)
    assert (second[0].status, second[0].rows_offered, second[0].rows_loaded) == ("failed", 2, 0)
    kept = wh.read(spark, "gold_dau", "activity_date date, unique_users bigint, total_events bigint").collect()
    assert [tuple(r) for r in kept] == [(dt.date(2024, 1, 1), 1, 1)]


def test_publish_validated_quarantines(spark, sf01):
    d = new_dir()
    rules = read_table(spark, sf01, "column_rules")
    # A made-up title id longer than the warehouse's 20 characters.
    content = spark.createDataFrame(
        [("c1", 1.0, 1.0, 1, 1), ("content_0000000000000001", 2.0, 2.0, 1, 1), (None, 3.0, 3.0, 1, 1)],
        "content_id string, total_watch_time double, avg_watch_time double, play_count bigint, unique_viewers bigint",
    )
    warehouse = ParquetWarehouse(d + "/wh")
    out = refresh.publish_validated(spark, {"gold_watch_time_per_content": content}, rules, warehouse, d + "/q")
    assert out == [("gold_watch_time_per_content", 1, 2)]
    q = sorted(r.rule for r in spark.read.parquet(d + "/q").collect())
    assert q == ["max_length:content_id", "not_null:content_id"]


def test_publish_validated_counts_every_row(spark, sf01):
    d = new_dir()
    dau = spark.range(93).select(F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("activity_date"), F.col("id").alias("unique_users"), F.col("id").alias("total_events"))
    late = spark.createDataFrame([(dt.date(2025, 1, 1), 1, None)], lk.GOLD_SCHEMAS["gold_dau"])
    warehouse, rules = ParquetWarehouse(d + "/wh"), read_table(spark, sf01, "column_rules")
    assert refresh.publish_validated(spark, {"gold_dau": dau.union(late)}, rules, warehouse, d + "/q") == [("gold_dau", 93, 1)]
    assert warehouse.read(spark, "gold_dau", lk.GOLD_SCHEMAS["gold_dau"]).count() == 93


def test_table_contract_counts_keys_and_lengths(spark, sf01):
    from playtrail.operators.warehouse_rules import table_contract

    rules = read_table(spark, sf01, "column_rules")
    # Made-up Gold rows with a missing count and repeated keys.
    dau = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 1, None), (dt.date(2024, 1, 1), 2, 2), (None, 1, 1), (None, 1, 1)],
        "activity_date date, unique_users bigint, total_events bigint",
    )
    got = {(r.rule, r.column_name): r.violations for r in table_contract({"gold_dau": dau}, rules).collect()}
    assert got[("not_null", "total_events")] == 1
    assert got[("not_null", "activity_date")] == 2
    assert got[("primary_key", "activity_date")] == 4


def test_full_refresh_reports_layers_and_logs_runs(spark, sf01):
    d = new_dir()
    landing = d + "/landing"
    from playtrail.sources.feed import write_feed_csv

    feed = read_table(spark, sf01, "activity_feed")
    write_feed_csv(feed.repartition(3), landing)
    lake = Lake(d + "/lake").create(spark)
    rules = read_table(spark, sf01, "column_rules")
    report = refresh.full_refresh(spark, landing, lake, rules, ParquetWarehouse(d + "/wh"), CLOCK)
    layers = [(r.layer, r.status) for r in report.layers]
    assert [x[0] for x in layers] == ["bronze", "silver", "gold", "warehouse"]
    assert report.table_rows["bronze"] == feed.count()
    assert report.table_rows["silver"] == lk.read_silver(spark, lake).count()
    runs = lk.read_run_log(spark, lake).orderBy("run_id").collect()
    assert [r.run_id for r in runs] == [1, 2, 3, 4]
    marks = lk.read_marks(spark, lake).collect()
    assert marks[0].last_ingestion_ts == "2026-06-02T02:12:18.008444"


def _silver_with_keys(spark, path, keys):
    lake = lk.Lake(path, place="")
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in lk.STORED_SILVER_SCHEMA.fields if f.name not in ("activity_date", "_row_key")]
    lk.write_silver(keys.select(F.lit("2024-01-01").cast("date").alias("activity_date"), "_row_key", *empty), lake)
    return lk.read_stored_silver(spark, lake)


def test_row_keys_come_back_as_written(spark, tmp_path):
    keys = ["0a" * 32, "0A" * 32, "abc", "12", "x y", "", None]
    silver = _silver_with_keys(spark, str(tmp_path), spark.createDataFrame([(k,) for k in keys], "_row_key string"))
    assert sorted(map(repr, (r["_row_key"] for r in silver.collect()))) == sorted(map(repr, keys))


def test_row_keys_take_little_more_than_their_bytes(spark, tmp_path):
    n = 20_000
    _silver_with_keys(spark, str(tmp_path), spark.range(n).select(F.sha2(F.col("id").cast("string"), 256).alias("_row_key")))
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < 48 * n


def test_a_feed_is_landed_as_compressed_files_of_bounded_length(spark, tmp_path):
    from playtrail.sources.feed import write_feed_csv

    feed = raw_df(spark).coalesce(1)
    write_feed_csv(feed, f"{tmp_path}/landing", "gzip", rows_per_file=4)
    landed = list(tmp_path.glob("landing/part-*"))
    assert len(landed) == 3 and all(f.name.endswith(".csv.gz") for f in landed)
    assert_same_rows(spark_rows(read_feed_csv(spark, f"{tmp_path}/landing").select(*feed.columns)), spark_rows(feed))


@pytest.mark.parametrize("layout", [("activity_date",), ("activity_date", "region")])
def test_full_builds_work_out_row_keys_where_silver_is_written(spark, tmp_path, monkeypatch, layout):
    """Half of a Silver row's bytes then don't travel, unless rows are dealt by columns that cleaning changes."""
    dealt = []
    with_row_key = cleaning.with_row_key
    monkeypatch.setattr(cleaning, "with_row_key", lambda df: dealt.append("REBALANCE" in explain(df)) or with_row_key(df))
    lake = Lake(str(tmp_path), layout)
    assert refresh.silver_build(spark, raw_df(spark), lake).clean_rows == 7
    assert dealt == [len(layout) == 1]
    expected = cleaning.clean(raw_df(spark), keep_row_key=True)
    assert_same_rows(spark_rows(lk.read_silver(spark, lake, with_key=True)), spark_rows(expected))
