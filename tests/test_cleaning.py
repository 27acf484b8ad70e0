"""Cleaning rules on golden rows and parsing edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playtrail.functions import TIME_LAYOUTS, parse_event_time, read_number
from playtrail.functions.timeparse import may_fit
from playtrail.operators import cleaning, metrics
from tests.rows import raw_df

D = dt.date


def test_quality_counts_golden(spark):
    row = cleaning.quality_counts(raw_df(spark)).first()
    assert tuple(row) == (10, 1, 1, 1, 7)


def test_quality_counts_add_up_on_odd_tables(spark, odd):
    from playtrail.plans import table_jobs

    r = table_jobs.quality_counts(spark, odd).first()
    assert r.input_rows == r.duplicate_rows + r.unparseable_rows + r.negative_rows + r.clean_rows
    assert r.clean_rows == table_jobs.cleaned_bronze(spark, odd).count()


def test_silver_golden_metrics(spark):
    silver = cleaning.clean(raw_df(spark))
    dau = [tuple(r) for r in metrics.daily_active_users(silver).collect()]
    assert dau == [(D(2024, 1, 2), 1, 1), (D(2024, 1, 6), 1, 2), (D(2024, 1, 7), 1, 1), (D(2024, 1, 8), 2, 3)]
    content = {r.content_id: tuple(r) for r in metrics.content_watch_time(silver).collect()}
    assert content["c1"][1:] == pytest.approx((200.0, 200 / 3, 3, 2))
    assert content["c2"][1:] == pytest.approx((60.25, 30.125, 2, 2))
    region = sorted(tuple(r) for r in metrics.region_engagement(silver).collect())
    assert region == [
        (D(2024, 1, 2), "EU", 1, 1, 0.0),
        (D(2024, 1, 6), "NA", 1, 2, 200.0),
        (D(2024, 1, 7), "EU", 1, 1, 0.0),
        (D(2024, 1, 8), "EU", 1, 1, 60.25),
        (D(2024, 1, 8), "NA", 1, 1, 0.0),
        (D(2024, 1, 8), "unknown", 1, 1, 30.5),
    ]
    device = [tuple(r) for r in metrics.device_distribution(silver).collect()]
    assert [d[:3] for d in device] == [("mobile", 3, 1), ("tablet", 2, 1), ("desktop", 1, 1), ("unknown", 1, 1)]
    assert device[1][3:] == pytest.approx((90.75, 45.375))
    hours = [tuple(r) for r in metrics.peak_hours(silver).collect()]
    assert hours == [(0, 1, 1), (8, 1, 1), (9, 1, 1), (10, 2, 1), (21, 1, 1), (23, 1, 1)]
    weekend = {r.is_weekend: (r.events, r.avg_watch) for r in metrics.weekend_engagement(silver).collect()}
    assert weekend[True] == (3, pytest.approx(200 / 3))
    assert weekend[False] == (4, pytest.approx(22.6875))


def test_rejected_rows_golden(spark):
    got = sorted((r.timestamp, r.reason, r.rows) for r in cleaning.rejected_rows(raw_df(spark)).collect())
    assert got == [
        ("2024-01-06 10:00:00", "duplicate", 1),
        ("2024-01-08 09:00:00", "negative_watch_time", 1),
        ("not-a-time", "unparseable_timestamp", 1),
    ]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("03/04/2024 10:00:00", dt.datetime(2024, 4, 3, 10)),
        ("03-04-2024 10:00:00", dt.datetime(2024, 3, 4, 10)),
        ("2024-03-09T10:00:00", dt.datetime(2024, 3, 9, 10)),
        ("2024-03-09 10:00:00.123", None),
        ("2024-03-09T10:00:00Z", None),
        ("2024-03-09", None),
        ("30/02/2024 10:00:00", None),
        ("2024-03-09 24:00:00", None),
        ("", None),
        ("2024-3-9 1:00:00", None),
        (" 2024-03-09 10:00:00", None),
        ("1782318599", None),
    ],
)
def test_parse_event_time(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_event_time("t")).first()[0]
    assert got == expected


def test_each_time_is_tried_with_one_layout(spark):
    """Made-up times, with signs, long years and letters in odd places, parse as when every layout is tried."""
    texts = ["2024-02-29 10:00:00", "29/02/2024 10:00:00", "2024-02-29t10:00:00", "02-29-2024 10:00:00", "+12024-02-29 10:00:00",
             "29/02/+12024 10:00:00", "02-29-+12024 10:00:00", "+12024-02-29T10:00:00", "2024-02-30 10:00:00", "29-02-2024 10:00:00", "2024-02-29 10:00", " ", "", None]
    c = F.col("t")
    tried = F.coalesce(*[F.try_to_timestamp(c, F.lit(p)) for p in TIME_LAYOUTS]).cast("string")
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = rows.select(parse_event_time("t").cast("string"), tried).collect()
    assert [r[0] for r in got] == [r[1] for r in got] and sum(r[0] is not None for r in got) == 8
    tries = sum((may_fit(c, p).cast("int") for p in TIME_LAYOUTS), F.lit(0))
    assert rows.select(F.max(tries)).first()[0] == 1



@pytest.mark.parametrize(
    "text,expected",
    [(" 12.5 ", 12.5), ("1e3", 1000.0), ("abc", None), ("1,5", None), ("", None), ("12d", 12.0), ("N/A", None)],
)
def test_read_number(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(read_number("t")).first()[0]
    assert got == expected


def test_nan_infinity_and_negative_zero(spark):
    rows = [
        ("u", "play", "2024-01-01 00:00:00", "d", "r", "NaN", "c"),
        ("u", "play", "2024-01-01 00:00:01", "d", "r", "Infinity", "c"),
        ("u", "play", "2024-01-01 00:00:02", "d", "r", "-Infinity", "c"),
        ("u", "play", "2024-01-01 00:00:03", "d", "r", "-0.0", "c"),
    ]
    silver = cleaning.clean(raw_df(spark, rows)).orderBy("event_ts").collect()
    assert [r.watch_time for r in silver] == [0.0, float("inf"), -0.0]
    total = metrics.content_watch_time(cleaning.clean(raw_df(spark, rows))).first()
    assert total.total_watch_time == float("inf")


def test_categories_not_trimmed_or_folded(spark):
    rows = [
        ("u", "Play", "2024-01-01 00:00:00", " EU", "", "1", "c"),
        ("u", "play", "2024-01-01 00:00:00", "", " ", "1", "c"),
    ]
    got = sorted((r.event_type, r.device, r.region) for r in cleaning.clean(raw_df(spark, rows)).collect())
    assert got == [("Play", " EU", "unknown"), ("play", "unknown", " ")]


def test_result_independent_of_partitioning(spark, sf01):
    from playtrail.plans import table_jobs

    a = table_jobs.cleaned_bronze(spark, sf01)
    bronze = spark.read.parquet(f"{sf01}/activity_bronze.parquet").repartition(13)
    b = cleaning.clean(bronze)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
