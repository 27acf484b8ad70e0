"""The command-line entry points drive the same jobs."""

import json
import tempfile

import pytest

from playtrail import cli
from playtrail.schemas import BRONZE_SCHEMA
from playtrail.sources import lake as lk
from playtrail.sources.feed import write_feed_csv
from playtrail.sources.lake import Lake
from tests.rows import GOLDEN, bronze_rows, raw_df


def test_full_refresh_then_incremental_and_compact(spark, sf01, capsys):
    d = tempfile.mkdtemp(prefix="playtrail-cli-")
    write_feed_csv(raw_df(spark), f"{d}/landing")
    Lake(f"{d}/lake").create(spark)
    cli.main(["full-refresh", "--landing", f"{d}/landing", "--lake", f"{d}/lake",
              "--rules", f"{sf01}/column_rules.parquet", "--warehouse-dir", f"{d}/wh"])
    layers = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert [x["layer"] for x in layers] == ["bronze", "silver", "gold", "warehouse"]
    assert layers[1]["rows_processed"] == 7
    cli.main(["incremental", "--lake", f"{d}/lake"])
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["new_rows"] == 0
    cli.main(["compact", "--lake", f"{d}/lake"])
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["rows_rewritten"] == 7
    assert lk.read_silver(spark, Lake(f"{d}/lake")).count() == 7


def test_erase_and_withdraw(spark, capsys):
    d = tempfile.mkdtemp(prefix="playtrail-cli-")
    lake = Lake(f"{d}/lake")
    spark.createDataFrame(bronze_rows(GOLDEN, "2024-01-09T00:00:00"), BRONZE_SCHEMA).write.parquet(lake.bronze)
    cli.main(["incremental", "--lake", lake.root])
    for args, rows in ((["erase", "--user", "u3", "--user", "u2"], 4), (["withdraw", "--run", "2024-01-09T00:00:00"], 0)):
        cli.main([args[0], "--lake", lake.root, *args[1:]])
        left = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
        assert left["bronze"] == rows and (left["silver"] == 0) == (rows == 0)


def test_single_layers_and_publishing(spark, sf01, capsys):
    d = tempfile.mkdtemp(prefix="playtrail-cli-")
    lake = Lake(f"{d}/lake")
    spark.createDataFrame(bronze_rows(GOLDEN, "2024-01-09T00:00:00"), BRONZE_SCHEMA).write.parquet(lake.bronze)
    to = ["--lake", lake.root, "--rules", f"{sf01}/column_rules.parquet", "--warehouse-dir", f"{d}/wh"]

    def run(*args):
        cli.main(list(args))
        return json.loads(capsys.readouterr().out.strip().splitlines()[-1])

    assert run("silver", "--lake", lake.root)["clean_rows"] == 7
    counts = run("gold", "--lake", lake.root)
    published = run("publish", *to)
    assert {r["table_name"]: r["rows_offered"] for r in published} == counts
    # All of Bronze is new to the incremental load, which finds every row in Silver.
    assert run("incremental", *to) == published == run("incremental", *to)
    log = lk.read_run_log(spark, lake).orderBy("run_id").collect()
    assert [(r["layer"], r["rows_processed"]) for r in log if r["layer"] == "incremental"] == [("incremental", len(GOLDEN)), ("incremental", 0)]
    with pytest.raises(SystemExit):
        cli.main(["incremental", "--lake", lake.root, "--warehouse-dir", f"{d}/wh"])


def test_cluster_settings_size_partitions():
    s = cli.cluster_settings()
    assert s["spark.sql.adaptive.enabled"] == "true"
    assert s["spark.sql.files.maxPartitionBytes"] == "256m"
