"""Plan properties: pushdown, pruning, no Python evaluation; Silver layouts; views."""

import tempfile

import pytest

from playtrail.operators import cleaning
from playtrail.plans import incremental_jobs, refresh, table_jobs
from playtrail.sources import lake as lk
from playtrail.sources.lake import Lake
from playtrail.sources.tables import read_table
from tests.helpers import assert_same_rows, explain, spark_rows


def test_mark_filter_reaches_the_scan(spark, sf01):
    plan = explain(incremental_jobs.rows_since_mark(spark, sf01))
    assert "PushedFilters: [IsNotNull(_ingestion_ts), GreaterThan(_ingestion_ts," in plan


def test_play_filter_and_column_pruning(spark, sf01):
    plan = explain(table_jobs.content_watch_time(spark, sf01))
    assert "EqualTo(event_type,play)" in plan
    assert "ReadSchema: struct<user_id:string,event_type:string,watch_time:double,content_id:string>" in plan


def test_daily_metric_reads_two_columns(spark, sf01):
    plan = explain(table_jobs.daily_active_users(spark, sf01))
    assert "ReadSchema: struct<user_id:string,activity_date:date>" in plan


@pytest.mark.parametrize(
    "job",
    [
        table_jobs.daily_active_users,
        table_jobs.content_watch_time,
        table_jobs.region_engagement,
        table_jobs.device_distribution,
        table_jobs.weekly_region_summary,
        table_jobs.device_share,
        table_jobs.top_content,
        table_jobs.quality_counts,
        table_jobs.cleaned_bronze,
        table_jobs.feed_column_profile,
        table_jobs.late_events,
        table_jobs.inject_defects,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_evaluation(spark, sf01, job):
    plan = explain(job(spark, sf01))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan
    assert "WholeStageCodegen" in explain(job(spark, sf01), "codegen") or "*(" in plan


def test_top_content_is_a_top_k(spark, sf01):
    assert "TakeOrderedAndProject" in explain(table_jobs.top_content(spark, sf01))


def test_silver_by_date_and_region(spark, sf01):
    lake = Lake(tempfile.mkdtemp(prefix="playtrail-layout-"), silver_partitions=("activity_date", "region")).create(spark)
    bronze = read_table(spark, sf01, "activity_bronze")
    refresh.silver_build(spark, bronze, lake)
    assert_same_rows(spark_rows(lk.read_silver(spark, lake)), spark_rows(cleaning.clean(bronze)))


def test_views_answer_sql(spark, sf01):
    lake = Lake(tempfile.mkdtemp(prefix="playtrail-views-")).create(spark)
    refresh.silver_build(spark, read_table(spark, sf01, "activity_bronze"), lake)
    refresh.gold_build(spark, lk.read_silver(spark, lake), lake)
    names = lk.register_views(spark, lake, prefix="t_")
    assert "t_gold_dau" in names
    total = spark.sql("SELECT sum(total_events) FROM t_gold_dau").first()[0]
    assert total == spark.sql("SELECT count(*) FROM t_silver").first()[0]
