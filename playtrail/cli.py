"""Command-line entry points for scheduled runs.

    python -m playtrail.cli full-refresh --landing 's3a://b/landing/*.csv' --lake s3a://b/lake \\
        --rules s3a://b/ref/column_rules.parquet [--jdbc-url jdbc:postgresql://h/db --jdbc-user u]
    python -m playtrail.cli silver --lake s3a://b/lake
    python -m playtrail.cli gold --lake s3a://b/lake
    python -m playtrail.cli publish --lake s3a://b/lake --rules ... --jdbc-url ...
    python -m playtrail.cli incremental --lake s3a://b/lake [--rules ... --jdbc-url ... to publish, too]
    python -m playtrail.cli catch-up --lake s3a://b/lake
    python -m playtrail.cli ingest --landing 's3a://b/landing/*' --lake s3a://b/lake [--to-gold]
    python -m playtrail.cli compact --lake s3a://b/lake [--date 2026-07-01 ...]
    python -m playtrail.cli erase --lake s3a://b/lake --user user_0000042 [--user ...]
    python -m playtrail.cli withdraw --lake s3a://b/lake --run 2026-06-26T02:14:03.120000

Each command runs on the session ``spark-submit`` provides, with the
settings of ``cluster_settings`` applied where the session leaves them unset.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import os

from pyspark.sql import SparkSession


def cluster_settings() -> dict[str, str]:
    """Session settings for large inputs (hundreds of terabytes, many executors).

    - Adaptive execution re-plans every shuffle from measured sizes: the
      initial partition count is high and is coalesced down to ~256 MB per
      task, skewed join partitions are split, and rebalanced writes (Silver by
      date) split heavy dates into several tasks.
    - File splits of 256 MB keep scan tasks large enough to amortise task
      start-up while fitting comfortably in executor memory.
    - Timestamps are interpreted in UTC; event text carries no offset.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": "4000",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.compression.codec": "snappy",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set each option the session does not already set explicitly."""
    conf = spark.sparkContext.getConf()
    for key, value in settings.items():
        if not conf.contains(key):
            spark.conf.set(key, value)
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _warehouse_options(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument("--rules", required=required, help="Parquet table of warehouse column rules")
    parser.add_argument("--warehouse-dir")
    parser.add_argument("--jdbc-url")
    parser.add_argument("--jdbc-user")
    parser.add_argument("--jdbc-password-env", default="PLAYTRAIL_JDBC_PASSWORD")


def _warehouse(args):
    from playtrail.sources.warehouse import JdbcWarehouse, ParquetWarehouse

    if args.jdbc_url:
        props = {"user": args.jdbc_user or "", "password": os.environ.get(args.jdbc_password_env, "")}
        return JdbcWarehouse(args.jdbc_url, props)
    if args.warehouse_dir:
        return ParquetWarehouse(args.warehouse_dir)
    return None


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="playtrail")
    sub = parser.add_subparsers(dest="command", required=True)
    full = sub.add_parser("full-refresh", help="rebuild Bronze, Silver, Gold from the feed and publish")
    full.add_argument("--landing", required=True, nargs="+")
    full.add_argument("--lake", required=True)
    _warehouse_options(full, required=True)
    for layer, what in (("silver", "clean stored Bronze into Silver"), ("gold", "build the Gold tables from stored Silver")):
        sub.add_parser(layer, help=what).add_argument("--lake", required=True)
    pub = sub.add_parser("publish", help="replace the warehouse's rows with the stored Gold tables")
    pub.add_argument("--lake", required=True)
    _warehouse_options(pub, required=True)
    inc = sub.add_parser("incremental", help="load Bronze rows after the saved mark")
    inc.add_argument("--lake", required=True)
    _warehouse_options(inc, required=False)
    cat = sub.add_parser("catch-up", help="load remaining ingestion runs one at a time")
    cat.add_argument("--lake", required=True)
    ing = sub.add_parser("ingest", help="stream newly landed feed files into Bronze, then stop")
    ing.add_argument("--landing", required=True)
    ing.add_argument("--lake", required=True)
    ing.add_argument("--to-gold", action="store_true", help="carry each batch on to Silver and Gold")
    comp = sub.add_parser("compact", help="rewrite fragmented Silver date partitions")
    comp.add_argument("--lake", required=True)
    comp.add_argument("--date", action="append", default=None)
    erase = sub.add_parser("erase", help="remove users from every layer")
    erase.add_argument("--lake", required=True)
    erase.add_argument("--user", required=True, action="append")
    withdraw = sub.add_parser("withdraw", help="take back one ingestion run")
    withdraw.add_argument("--lake", required=True)
    withdraw.add_argument("--run", required=True)
    args = parser.parse_args(argv)
    publishes = args.command == "publish" or (args.command == "incremental" and bool(args.rules or args.warehouse_dir or args.jdbc_url))
    if publishes and not (args.rules and (args.warehouse_dir or args.jdbc_url)):
        parser.error("publishing needs --rules, and --warehouse-dir or --jdbc-url")

    spark = SparkSession.builder.appName(f"playtrail-{args.command}").getOrCreate()
    apply_settings(spark, cluster_settings())
    if not spark.conf.get("spark.checkpoint.dir", None):
        # Intermediate tables go beside the lake, which all executors reach.
        spark.conf.set("spark.checkpoint.dir", f"{args.lake.rstrip('/')}/_work")
        spark.sparkContext.setCheckpointDir(f"{args.lake.rstrip('/')}/_work")

    from playtrail.plans import incremental, refresh, removal
    from playtrail.schemas import GOLD_TABLES
    from playtrail.sources.lake import Lake, read_bronze, read_gold, read_silver

    lake = Lake(args.lake)
    if args.command == "full-refresh":
        rules = spark.read.parquet(args.rules)
        report = refresh.full_refresh(spark, args.landing, lake, rules, _warehouse(args))
        out = [{"layer": r.layer, "rows_processed": r.rows_processed, "status": r.status} for r in report.layers]
    elif args.command == "silver":
        out = vars(refresh.silver_build(spark, read_bronze(spark, lake), lake))
    elif args.command == "gold":
        out = refresh.gold_build(spark, read_silver(spark, lake), lake)
    elif args.command == "publish":
        gold = {t: read_gold(spark, lake, t) for t in GOLD_TABLES}
        out = [vars(r) for r in refresh.warehouse_publish(spark, gold, spark.read.parquet(args.rules), _warehouse(args))]
    elif publishes:
        rules = spark.read.parquet(args.rules)
        out = [vars(r) for r in incremental.refresh_and_publish(spark, read_bronze(spark, lake), lake, rules, _warehouse(args))]
    elif args.command == "incremental":
        res = incremental.incremental_refresh(spark, read_bronze(spark, lake), lake)
        out = {"new_rows": res.new_rows, "new_mark": res.new_mark}
    elif args.command == "catch-up":
        out = [s.__dict__ for s in incremental.catch_up(spark, read_bronze(spark, lake), lake)]
    elif args.command == "ingest":
        if args.to_gold:
            from playtrail.streaming.refresh import stream_refresh

            stream_refresh(spark, args.landing, lake)
        else:
            from playtrail.streaming.ingest import ingest_new_files

            ingest_new_files(spark, args.landing, lake)
        out = {"ingested": True}
    elif args.command in ("erase", "withdraw"):
        if args.command == "erase":
            removal.remove_users(spark, lake, args.user)
        else:
            removal.remove_run(spark, lake, args.run)
        out = {table: rows for table, (rows, _) in removal.table_sizes(spark, lake).items()}
    else:
        dates = [dt.date.fromisoformat(d) for d in args.date] if args.date else None
        out = {"rows_rewritten": incremental.compact_silver(spark, lake, dates)}
    print(json.dumps(out, default=str))


if __name__ == "__main__":
    main()
