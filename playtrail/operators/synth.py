"""Test-data synthesis as distributed jobs: clean events, defects and duplicates.

Every random draw is a hash of (seed, row identity, purpose) mapped to
[0, 1), so results are reproducible and independent of how the rows are
partitioned; no driver-side random generator or row loop is involved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.functions import TIME_LAYOUTS

# Generator profile: event-type weights in percent, categories, key counts.
EVENT_TYPE_WEIGHTS = (
    ("play", 35), ("pause", 10), ("stop", 15), ("skip", 8), ("search", 7),
    ("like", 8), ("share", 5), ("comment", 4), ("login", 5), ("logout", 3),
)
DEVICES = ("mobile", "desktop", "tablet", "smart_tv")
REGIONS = ("NA", "EU", "APAC", "LATAM", "MEA")
# Share of rows per time layout (same order as TIME_LAYOUTS), in percent.
LAYOUT_WEIGHTS = (80, 10, 5, 5)
MEAN_WATCH_SEC = 300.0
MAX_WATCH_SEC = 7200.0


def uniform(seed: int, purpose: str, *identity: Column) -> Column:
    """A reproducible draw in [0, 1) from (seed, identity, purpose)."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *identity)
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))


def _pick(u: Column, weighted: tuple[tuple[str, int], ...]) -> Column:
    """The value whose cumulative weight band contains the draw ``u``."""
    total = sum(w for _, w in weighted)
    bounds, run = [], 0
    for value, w in weighted:
        run += w
        bounds.append((value, run / total))
    expr = F.lit(bounds[-1][0])
    for value, b in reversed(bounds[:-1]):
        expr = F.when(u < F.lit(b), F.lit(value)).otherwise(expr)
    return expr


def synthesize_events(
    spark: SparkSession,
    n: int,
    seed: int = 42,
    users: int = 50_000,
    contents: int = 500,
    start: dt.datetime = dt.datetime(2026, 6, 1),
    days: int = 90,
) -> DataFrame:
    """``n`` clean events: uniform user, title, device, region and time; weighted
    event types; exponential watch time (mean 300 s, capped at 7,200 s)."""
    ident = F.col("id")
    u_user, u_content = uniform(seed, "user", ident), uniform(seed, "content", ident)
    secs = F.floor(uniform(seed, "time", ident) * F.lit(days * 86400)).cast("long")
    watch = F.least(-F.lit(MEAN_WATCH_SEC) * F.log(F.lit(1.0) - uniform(seed, "watch", ident)), F.lit(MAX_WATCH_SEC))
    return spark.range(n).select(
        F.format_string("user_%06d", (F.floor(u_user * users) + 1).cast("int")).alias("user_id"),
        _pick(uniform(seed, "type", ident), EVENT_TYPE_WEIGHTS).alias("event_type"),
        F.element_at(F.array(*[F.lit(d) for d in DEVICES]), (F.floor(uniform(seed, "device", ident) * len(DEVICES)) + 1).cast("int")).alias("device"),
        F.element_at(F.array(*[F.lit(r) for r in REGIONS]), (F.floor(uniform(seed, "region", ident) * len(REGIONS)) + 1).cast("int")).alias("region"),
        F.round(watch, 2).alias("watch_time"),
        F.format_string("content_%04d", (F.floor(u_content * contents) + 1).cast("int")).alias("content_id"),
        F.timestamp_seconds(F.lit(int(start.replace(tzinfo=dt.timezone.utc).timestamp())) + secs).alias("event_ts"),
    )


def numbered_copies(df: DataFrame) -> DataFrame:
    """The same rows with ``_copy``, each row's number among equal rows.

    Equal rows are counted, which happens within tasks first, and dealt out
    again, so a row repeated any number of times overloads no task.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return counted.select(*df.columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))


def _identity(df: DataFrame, identity: list[Column] | None) -> list[Column]:
    return identity if identity else [F.col(c) for c in df.columns]


def inject_defects(
    events: DataFrame,
    seed: int = 42,
    identity: list[Column] | None = None,
    blank_watch: float = 0.02,
    blank_device: float = 0.01,
    blank_region: float = 0.005,
    negative_watch: float = 0.005,
    layout_weights: tuple[int, ...] = LAYOUT_WEIGHTS,
) -> DataFrame:
    """Clean events (Silver-like) to dirty raw text rows with known defect rates.

    Times are written in the accepted layouts at ``layout_weights``; then,
    independently, watch time, device and region are blanked at their rates
    and a share of the remaining watch times becomes a value in [-100, -1].
    Draws hash ``identity`` (by default the row's values; see
    ``numbered_copies`` for repeated rows), never the partitioning.
    """
    ident = _identity(events, identity)
    u_layout = uniform(seed, "layout", *ident)
    ts = F.col("event_ts")
    total = sum(layout_weights)
    text = F.date_format(ts, TIME_LAYOUTS[-1])
    run = total - layout_weights[-1]
    for layout, w in zip(reversed(TIME_LAYOUTS[:-1]), reversed(layout_weights[:-1])):
        text = F.when(u_layout < F.lit(run / total), F.date_format(ts, layout)).otherwise(text)
        run -= w
    watch_text = F.format_string("%.2f", F.col("watch_time"))
    negative = F.format_string("%.2f", -(F.lit(1.0) + F.floor(uniform(seed, "negval", *ident) * 9900) / 100))
    watch = (
        F.when(uniform(seed, "blank_watch", *ident) < blank_watch, F.lit(""))
        .when(uniform(seed, "negative", *ident) < negative_watch, negative)
        .otherwise(watch_text)
    )
    return events.select(
        F.col("user_id").cast("string").alias("user_id"),
        F.col("event_type").cast("string").alias("event_type"),
        text.alias("timestamp"),
        F.when(uniform(seed, "blank_device", *ident) < blank_device, F.lit("")).otherwise(F.col("device")).alias("device"),
        F.when(uniform(seed, "blank_region", *ident) < blank_region, F.lit("")).otherwise(F.col("region")).alias("region"),
        watch.alias("watch_time"),
        F.col("content_id").cast("string").alias("content_id"),
    )


def inject_duplicates(
    raw: DataFrame, seed: int = 42, rate: float = 0.01, identity: list[Column] | None = None
) -> DataFrame:
    """Every input row plus one exact copy of about ``rate`` of them.

    The copy decision hashes ``identity``: pass a per-row identity such as a
    row's values and ``_copy`` of ``numbered_copies`` so equal rows are decided
    independently; by default the row's values are used.
    The draw never depends on partitioning and no rows are grouped.
    """
    cols = list(raw.columns)
    ident = identity if identity else [F.col(c) for c in cols]
    copies = raw.where(uniform(seed, "duplicate", *ident) < F.lit(rate))
    return raw.unionByName(copies.select(*cols)).select(*cols)
