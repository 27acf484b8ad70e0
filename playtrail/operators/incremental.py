"""Selecting the delta of an incremental load.

The load mark is text comparable with Bronze's ``_ingestion_ts`` (ISO
times).  Rows strictly after the mark are new.  The checkpoint history keeps
every saved mark; the record with the greatest ``updated_at`` is in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.functions.sql_snippets import RAW_COLS_SQL, parse_time_sql, read_number_sql
from playtrail.operators import cleaning
from playtrail.operators.cleaning import cleaned_sql
from playtrail.schemas import EPOCH_MARK


def mark_in_force(marks: DataFrame) -> str:
    """The mark of the newest checkpoint record (ties: the greatest mark), or the epoch.

    Returns one value; the history is reduced on the executors and only the
    winning record reaches the driver.
    """
    row = (
        marks.orderBy(F.desc_nulls_last("updated_at"), F.desc_nulls_last("last_ingestion_ts"))
        .select("last_ingestion_ts")
        .limit(1)
        .collect()
    )
    if not row or row[0][0] is None:
        return EPOCH_MARK
    return row[0][0]


def rows_since_mark(bronze: DataFrame, mark: str) -> DataFrame:
    """Bronze rows ingested strictly after ``mark`` (text comparison); pushed to the scan."""
    return bronze.where(F.col("_ingestion_ts") > F.lit(mark))


def rows_up_to(bronze: DataFrame, mark: str) -> DataFrame:
    return bronze.where(F.col("_ingestion_ts") <= F.lit(mark))


def delta_summary(delta: DataFrame) -> tuple[int, str | None]:
    """(rows, greatest ``_ingestion_ts``) of a delta, in one aggregation."""
    row = delta.agg(F.count(F.lit(1)).alias("n"), F.max("_ingestion_ts").alias("m")).first()
    return int(row["n"]), row["m"]


def touched_dates(delta: DataFrame) -> DataFrame:
    """Event dates of the delta's cleaned rows (repeats among them removed), with row counts.

    Dates whose rows all repeat earlier Bronze rows are still listed, so a
    replay still repairs their daily Gold rows.
    """
    return (
        cleaning.clean(delta)
        .groupBy("activity_date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("activity_date")
    )


def archive_counts(archive: DataFrame, runs: list[str] | None = None) -> DataFrame:
    """Rows per ingestion run held in a Bronze archive (optionally only ``runs``)."""
    df = archive if runs is None else archive.where(F.col("_ingestion_ts").isin(runs))
    return (
        df.groupBy(F.col("_ingestion_ts").alias("ingestion_ts"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("ingestion_ts")
    )


# Equivalent DuckDB SQL for the delta of an incremental load.

MARK_IN_FORCE_SQL = """
SELECT coalesce((SELECT last_ingestion_ts FROM load_mark
                 ORDER BY updated_at DESC NULLS LAST, last_ingestion_ts DESC NULLS LAST LIMIT 1),
                '1970-01-01T00:00:00')
"""

ROWS_SINCE_MARK_SQL = f"""
SELECT * FROM activity_bronze WHERE _ingestion_ts > ({MARK_IN_FORCE_SQL})
"""

DELTA_SQL = f"(SELECT * FROM activity_bronze WHERE _ingestion_ts > ({MARK_IN_FORCE_SQL}))"

TOUCHED_DATES_SQL = f"""
SELECT activity_date, count(*) AS rows FROM ({cleaned_sql(DELTA_SQL)}) GROUP BY activity_date ORDER BY activity_date
"""

ARCHIVE_DELTA_SQL = f"""
SELECT _ingestion_ts AS ingestion_ts, count(*) AS rows FROM {DELTA_SQL} GROUP BY ALL ORDER BY ingestion_ts
"""

INCREMENTAL_REFRESH_SQL = f"""
SELECT count(*) AS new_rows, coalesce(max(_ingestion_ts), ({MARK_IN_FORCE_SQL})) AS new_mark FROM {DELTA_SQL}
"""

REPLAY_BATCH_SQL = f"""
WITH b AS (SELECT max(_ingestion_ts) AS batch FROM activity_bronze WHERE _ingestion_ts <= ({MARK_IN_FORCE_SQL}))
SELECT b.batch, (SELECT count(*) FROM activity_bronze WHERE _ingestion_ts = b.batch) AS archived_rows,
       CAST(0 AS BIGINT) AS silver_rows_added, CAST(0 AS BIGINT) AS gold_rows_changed
FROM b
"""

_FIRST_SEEN_SQL = f"""
WITH r AS (SELECT {RAW_COLS_SQL}, min(_ingestion_ts) AS first_run FROM activity_bronze GROUP BY ALL),
p AS (SELECT first_run, {parse_time_sql('"timestamp"')} AS ts, {read_number_sql('watch_time')} AS w FROM r)
SELECT first_run, CAST(ts AS DATE) AS d FROM p WHERE ts IS NOT NULL AND NOT coalesce(w < 0, false)
"""

INCREMENTAL_CATCH_UP_SQL = f"""
WITH runs AS (SELECT _ingestion_ts AS run, count(*) AS new_rows FROM activity_bronze GROUP BY ALL),
s AS ({_FIRST_SEEN_SQL})
SELECT CAST(row_number() OVER (ORDER BY run) AS INTEGER) AS step, run AS ingestion_ts, new_rows,
       (SELECT count(*) FROM s WHERE s.first_run <= runs.run) AS silver_rows,
       (SELECT count(DISTINCT d) FROM s WHERE s.first_run <= runs.run) AS dau_rows
FROM runs ORDER BY step
"""

BACKFILL_DATES_SQL = f"""
SELECT activity_date, count(DISTINCT user_id) AS unique_users, count(*) AS total_events
FROM ({cleaned_sql("activity_bronze")})
WHERE activity_date BETWEEN DATE '2026-07-01' AND DATE '2026-07-07'
GROUP BY activity_date ORDER BY activity_date
"""
