"""Layer schemas and table names."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_COLUMNS: tuple[str, ...] = (
    "user_id",
    "event_type",
    "timestamp",
    "device",
    "region",
    "watch_time",
    "content_id",
)

LINEAGE_COLUMNS: tuple[str, ...] = ("_ingestion_ts", "_source_file")

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

BRONZE_SCHEMA = T.StructType(
    RAW_SCHEMA.fields + [T.StructField(c, T.StringType(), True) for c in LINEAGE_COLUMNS]
)

SILVER_COLUMNS: tuple[str, ...] = (
    "user_id",
    "event_type",
    "device",
    "region",
    "watch_time",
    "content_id",
    "activity_date",
    "hour",
    "day_of_week",
    "day_name",
    "is_weekend",
    "event_ts",
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("watch_time", T.DoubleType()),
        T.StructField("content_id", T.StringType()),
        T.StructField("activity_date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("event_ts", T.TimestampType()),
    ]
)

# Silver as stored by the refresh jobs: the visible columns plus the hidden
# identity of the raw row it came from (see functions.rowkey) and the
# incremental load that added it (see plans.viewers; NULL for full builds).
STORED_SILVER_SCHEMA = T.StructType(
    SILVER_SCHEMA.fields + [T.StructField("_row_key", T.StringType()), T.StructField("_load", T.StringType())]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("run_timestamp", T.TimestampType()),
        T.StructField("layer", T.StringType()),
        T.StructField("rows_processed", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("duration_sec", T.DoubleType()),
        T.StructField("notes", T.StringType()),
    ]
)

LOAD_MARK_SCHEMA = T.StructType(
    [
        T.StructField("last_ingestion_ts", T.StringType()),
        T.StructField("updated_at", T.StringType()),
    ]
)

COLUMN_RULES_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("not_null", T.BooleanType()),
        T.StructField("max_length", T.IntegerType()),
        T.StructField("key_position", T.IntegerType()),
    ]
)

# Gold table names, in the order the build writes them.
GOLD_DAU = "gold_dau"
GOLD_CONTENT = "gold_watch_time_per_content"
GOLD_REGION = "gold_region_engagement"
GOLD_DEVICE = "gold_device_distribution"
GOLD_TABLES: tuple[str, ...] = (GOLD_DAU, GOLD_CONTENT, GOLD_REGION, GOLD_DEVICE)
# Gold tables with one row per calendar date, refreshable date by date.
DAILY_GOLD_TABLES: tuple[str, ...] = (GOLD_DAU, GOLD_REGION)
RUN_LOG_TABLE = "pipeline_runs"

EPOCH_MARK = "1970-01-01T00:00:00"
