"""The raw CSV feed and its landing as Bronze.

The feed is header CSV, one event per line, every column text.  Columns
bind by header name; a header lacking a required name fails the read, and
extra columns pass through.  Bronze adds two lineage columns: the run's UTC
start as ISO text (one value per run, from the caller's clock) and the file
each line came from (Spark's hidden ``_metadata.file_path`` column).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.schemas import RAW_COLUMNS, RAW_SCHEMA
from playtrail.session import use_utc

Clock = Callable[[], dt.datetime]


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def iso_text(t: dt.datetime) -> str:
    """ISO text of a UTC time, microseconds shown only when non-zero."""
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t.isoformat()


class MissingColumnsError(ValueError):
    pass


def csv_reader(spark: SparkSession):
    """A CSV reader keeping every value as text, white space included."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )


def feed_headers(spark: SparkSession, files: Sequence[str]) -> dict[str, tuple[str, ...]]:
    """The header of every CSV file; empty for files without lines.  Only first lines are read."""
    with ThreadPoolExecutor(max_workers=16) as pool:
        return dict(zip(files, pool.map(lambda f: tuple(csv_reader(spark).csv(f).columns), files)))


def share_header(spark: SparkSession, header: Sequence[str], files: Sequence[str]) -> bool:
    """Whether every file with lines begins with ``header``; one job opens all files and reads no further than a row of each."""
    # A split costs as much as the largest one, so that no task gets a second file, which it wouldn't open.
    one_each = spark.newSession()
    one_each.conf.set("spark.sql.files.openCostInBytes", spark.conf.get("spark.sql.files.maxPartitionBytes"))
    rows = csv_reader(one_each).option("enforceSchema", False).schema(text_columns(header)).csv(list(files))
    try:
        rows.limit(1).write.format("noop").mode("overwrite").save()
    except Exception as e:
        if "CSV header" not in str(e):
            raise
        return False
    return True


def text_columns(header: Sequence[str]) -> str:
    return ", ".join(f"`{c}` string" for c in header)


def read_feed_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read a header CSV feed (a file, a folder or a glob) with every column as text.

    Each file's columns bind by its own header, so files may order them
    differently; single headers are looked at only if not all are equal.  Empty
    fields arrive as NULL.  Raises ``MissingColumnsError``
    when any file's header lacks one of the seven raw columns.
    """
    use_utc(spark)
    paths = [paths] if isinstance(paths, str) else list(paths)
    files = [unquote(f) for f in spark.read.text(paths).inputFiles()]
    by_header: dict[tuple[str, ...], list[str]] = {}
    common = tuple(csv_reader(spark).csv(files).columns) if files else ()
    if common and set(RAW_COLUMNS) <= set(common) and share_header(spark, common, files):
        return _read_group(spark, common, files)
    for file, header in feed_headers(spark, files).items():
        missing = [c for c in RAW_COLUMNS if c not in header]
        if header and missing:
            raise MissingColumnsError(f"the header of {file} lacks {missing}")
        if header:
            by_header.setdefault(header, []).append(file)
    feed = spark.createDataFrame([], RAW_SCHEMA).withColumn("_source_file", F.lit(None).cast("string"))
    groups = [_read_group(spark, header, group) for header, group in by_header.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), groups or [feed])


def _read_group(spark: SparkSession, header: tuple[str, ...], files: list[str]) -> DataFrame:
    """Files that share one header."""
    df = csv_reader(spark).schema(text_columns(header)).csv(files)
    extra = [F.col(f"`{c}`") for c in header if c not in RAW_COLUMNS]
    raw = [F.nullif(F.col(c), F.lit("")).alias(c) for c in RAW_COLUMNS]
    return df.select(*raw, *extra, F.col("_metadata.file_path").alias("_source_file"))


def add_lineage(feed: DataFrame, ingestion_ts: str) -> DataFrame:
    """Stamp rows with the run's ISO start; ``_source_file`` comes from the reader."""
    cols = [c for c in feed.columns if c != "_source_file"]
    return feed.select(*cols, F.lit(ingestion_ts).alias("_ingestion_ts"), "_source_file")


def write_feed_csv(df: DataFrame, path: str, compression: str = "none", rows_per_file: int = 0) -> None:
    """Write raw rows as header CSV, keeping white space and NULL as an empty field.

    One task reads a whole compressed file, so ``rows_per_file`` bounds its rows (0: no bound).
    """
    (
        df.select(*RAW_COLUMNS)
        .write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("compression", compression)
        .option("maxRecordsPerFile", rows_per_file)
        .csv(path)
    )


RAW_DDL = RAW_SCHEMA.simpleString()
