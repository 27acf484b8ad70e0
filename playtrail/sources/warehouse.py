"""Warehouse sinks.

A warehouse table keeps its declared columns and primary key; publishing
replaces its rows.  Two sinks share one interface:

- ``JdbcWarehouse`` loads a staging table, then replaces the table's rows from
  it in one statement of the database, keeping keys and grants;
- ``ParquetWarehouse`` keeps each table as a Parquet folder, for file-based
  warehouses and for tests.  New rows are staged beside the old ones, which go
  only when all tasks have succeeded.

Rows are validated against the column rules before writing (see
``operators.warehouse_rules``), because a failed load must leave the table's
previous rows in place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.sources.lake import read_or_empty


@dataclass
class ParquetWarehouse:
    root: str

    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def replace(self, table: str, df: DataFrame) -> None:
        rows = df.withColumn("_load", F.lit(0))
        # A dynamic overwrite replaces partitions as it commits, and none if there are no rows.
        how = "static" if df.isEmpty() else "dynamic"
        rows.write.mode("overwrite").option("partitionOverwriteMode", how).partitionBy("_load").parquet(self.table_path(table))

    def read(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        return read_or_empty(spark, self.table_path(table), schema).drop("_load")


@dataclass
class JdbcWarehouse:
    url: str
    properties: dict[str, str] = field(default_factory=dict)

    def replace(self, table: str, df: DataFrame) -> None:
        staging = f"{table}_load"
        df.write.jdbc(self.url, staging, mode="overwrite", properties=self.properties)
        columns = ", ".join(df.columns)
        swap = f"DO $$ BEGIN DELETE FROM {table}; INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}; END $$"
        # PostgreSQL runs the block as one transaction, in the session that this read opens.
        df.sparkSession.read.jdbc(self.url, "(SELECT 1 AS done) AS swap", properties={**self.properties, "sessionInitStatement": swap}).collect()

    def read(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        return spark.read.jdbc(self.url, table, properties=self.properties)
