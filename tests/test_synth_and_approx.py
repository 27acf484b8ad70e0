"""Test-data synthesis rates and reproducibility; bounded-error distinct counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playtrail.operators import metrics, synth
from playtrail.plans import reach, table_jobs


def test_inject_defects_rates_and_reproducible(spark):
    events = synth.synthesize_events(spark, 100_000, seed=3)
    raw = synth.inject_defects(events, seed=5).cache()
    r = raw.agg(
        F.avg((F.col("watch_time") == "").cast("double")).alias("blank_watch"),
        F.avg((F.col("device") == "").cast("double")).alias("blank_device"),
        F.avg((F.col("region") == "").cast("double")).alias("blank_region"),
        F.avg(F.col("watch_time").startswith("-").cast("double")).alias("negative"),
        F.avg(F.col("timestamp").contains("/").cast("double")).alias("f2"),
    ).first()
    assert abs(r.blank_watch - 0.02) < 0.003
    assert abs(r.blank_device - 0.01) < 0.003
    assert abs(r.blank_region - 0.005) < 0.003
    assert abs(r.negative - 0.005 * 0.98) < 0.003
    assert abs(r.f2 - 0.10) < 0.003
    again = synth.inject_defects(events.repartition(7), seed=5)
    assert raw.exceptAll(again).count() == 0


def test_inject_duplicates_rate(spark):
    raw = synth.inject_defects(synth.synthesize_events(spark, 100_000, seed=9), seed=1)
    ident = [F.col(c) for c in raw.columns]
    out = synth.inject_duplicates(raw, seed=2, identity=ident)
    ratio = out.count() / 100_000
    assert 1.008 <= ratio <= 1.012
    assert out.exceptAll(raw).join(raw.distinct(), raw.columns, "left_anti").count() == 0


def test_approx_within_bounds(spark, sf01):
    exact = {r.activity_date: r.unique_users for r in table_jobs.daily_active_users(spark, sf01).collect()}
    for r in table_jobs.approx_daily_active_users(spark, sf01).collect():
        want = exact[r.activity_date]
        bound = 2 if want < 40 else 0.05 * want
        assert abs(r.unique_users_estimate - want) <= bound
    assert metrics.APPROX_RSD <= 0.02


def near(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


@pytest.mark.parametrize(
    "exact,estimated,keys",
    [
        (metrics.content_watch_time, metrics.approx_content_viewers, ["content_id"]),
        (metrics.region_engagement, metrics.approx_region_users, ["activity_date", "region"]),
        (metrics.device_distribution, metrics.approx_device_users, ["device"]),
        (metrics.peak_hours, metrics.approx_peak_hours, ["hour"]),
    ],
)
def test_estimates_of_each_metric(spark, sf01, exact, estimated, keys):
    """Everything but the distinct users is exact."""
    silver = spark.read.parquet(f"{sf01}/activity_silver.parquet")
    want = {tuple(r[k] for k in keys): r.asDict() for r in exact(silver).collect()}
    got = estimated(silver).collect()
    assert {tuple(r[k] for k in keys) for r in got} == set(want)
    for r in got:
        row = want[tuple(r[k] for k in keys)]
        for name, value in r.asDict().items():
            plain = name.removesuffix("_estimate")
            assert near(value, row[plain]) if plain != name else value == pytest.approx(row[name])


def test_audience_of_date_ranges(spark, sf01, tmp_path):
    silver = spark.read.parquet(f"{sf01}/activity_silver.parquet")
    got = {(str(r.from_date), str(r.to_date), r.metric, r.content_id): (r.events, r.users_estimate) for r in reach.audience_reach(spark, sf01).collect()}
    want = {}
    for begin, end in reach.RANGES:
        rows = silver.where(F.col("activity_date").between(begin, end))
        count = lambda df: df.agg(F.count("*").alias("n"), F.count_distinct("user_id").alias("u"))
        want |= {(begin, end, "service", None): (r.n, r.u) for r in count(rows.groupBy()).collect()}
        want |= {(begin, end, "title", r.content_id): (r.n, r.u) for r in count(rows.where("event_type = 'play'").groupBy("content_id")).collect()}
    assert set(got) == set(want)
    assert all(got[k][0] == n and near(got[k][1], u) for k, (n, u) in want.items())


def test_only_changed_dates_are_summarised_again(spark, tmp_path):
    silver = lambda *rows: spark.createDataFrame([(*r, "play", "c1") for r in rows], "user_id string, day string, event_type string, content_id string").select("*", F.to_date("day").alias("activity_date"))
    path, june = f"{tmp_path}/audience", [("2026-06-01", "2026-06-30")]
    reach.summarise(silver(("a", "2026-06-01"), ("b", "2026-06-02"), (None, "2026-06-02")), path)
    # The first date's rows differ now, too, but only the second is renewed.
    reach.summarise(silver(("x", "2026-06-01"), ("y", "2026-06-01"), ("a", "2026-06-02")), path, [dt.date(2026, 6, 2)])
    assert {(r.metric, r.events, r.users_estimate) for r in reach.reach(spark, path, june).collect()} == {("service", 2, 1), ("title", 2, 1)}
