"""Reading named Parquet tables from a folder (one ``<name>.parquet`` each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtrail.schemas import (
    BRONZE_SCHEMA,
    COLUMN_RULES_SCHEMA,
    LOAD_MARK_SCHEMA,
    RAW_SCHEMA,
    RUN_LOG_SCHEMA,
    SILVER_SCHEMA,
)
from playtrail.session import use_utc

# Declared schemas of the project's tables; a missing column fails the read.
TABLE_SCHEMAS: dict[str, StructType] = {
    "activity_feed": RAW_SCHEMA,
    "activity_bronze": BRONZE_SCHEMA,
    "activity_silver": SILVER_SCHEMA,
    "run_log": RUN_LOG_SCHEMA,
    "load_mark": LOAD_MARK_SCHEMA,
    "column_rules": COLUMN_RULES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, selecting the declared columns by name."""
    use_utc(spark)
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks required columns {missing}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
