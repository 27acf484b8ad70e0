"""Warehouse column rules: checks before publishing, and reconciliation.

The rules table holds one row per declared warehouse column (NOT NULL, a
maximum length in characters, a place in the primary key).  It is metadata
whose size is the number of declared columns, so it is read on the driver to
build the check expressions; the checks themselves run as one aggregation
pass per table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.operators import cleaning, metrics
from playtrail.session import stored

RULE_NOT_NULL = "not_null"
RULE_MAX_LENGTH = "max_length"
RULE_PRIMARY_KEY = "primary_key"


@dataclass
class TableRules:
    not_null: list[str] = field(default_factory=list)
    max_length: dict[str, int] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)


def load_rules(column_rules: DataFrame) -> dict[str, TableRules]:
    """Rules per table name, from a column-rules table (bounded metadata)."""
    out: dict[str, TableRules] = {}
    keyed: dict[str, list[tuple[int, str]]] = {}
    for r in column_rules.distinct().collect():
        t = out.setdefault(r["table_name"], TableRules())
        if r["not_null"]:
            t.not_null.append(r["column_name"])
        if r["max_length"] is not None:
            t.max_length[r["column_name"]] = int(r["max_length"])
        if r["key_position"] is not None:
            keyed.setdefault(r["table_name"], []).append((int(r["key_position"]), r["column_name"]))
    for name, parts in keyed.items():
        out[name].key = [c for _, c in sorted(parts)]
    return out


def _too_long(col: str, limit: int) -> Column:
    return F.coalesce(F.length(F.col(col).cast("string")) > F.lit(limit), F.lit(False))


def table_contract(tables: dict[str, DataFrame], column_rules: DataFrame) -> DataFrame:
    """One row per rule and table: violations of NOT NULL, length and key rules.

    Key violations count the rows whose key value (NULL equal to NULL)
    occurs more than once.
    """
    rules = load_rules(column_rules)
    parts: list[DataFrame] = []
    for name, df in tables.items():
        r = rules.get(name)
        if r is None:
            continue
        checks: list[tuple[str, str, Column]] = []
        checks += [(RULE_NOT_NULL, c, F.count_if(F.col(c).isNull())) for c in r.not_null]
        checks += [(RULE_MAX_LENGTH, c, F.count_if(_too_long(c, n))) for c, n in r.max_length.items()]
        # Counted per key value first, so that one pass serves the row rules and the key.
        keyed = df.groupBy(*r.key).agg(F.count(F.lit(1)).alias("n"), *[agg.alias(f"c{i}") for i, (_, _, agg) in enumerate(checks)])
        found = [(rule, col, F.col(f"c{i}")) for i, (rule, col, _) in enumerate(checks)]
        if r.key:
            found.append((RULE_PRIMARY_KEY, ",".join(r.key), F.when(F.col("n") > 1, F.col("n"))))
        if found:
            totals = keyed.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(f"v{i}") for i, (_, _, n) in enumerate(found)])
            structs = [
                F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.col(f"v{i}").alias("violations"))
                for i, (rule, col, _) in enumerate(found)
            ]
            parts.append(totals.select(F.lit(name).alias("table_name"), F.inline(F.array(*structs))))
    return reduce(DataFrame.unionByName, parts)


def broken_rule(df: DataFrame, r: TableRules) -> DataFrame:
    """``df`` with ``_broken_rule``: the first rule a row breaks, NULL when none.

    Row rules are checked in declaration order (NOT NULL, then length); a
    row whose key value occurs more than once breaks ``primary_key``.  The
    key counts come from a grouped pass joined back on the key, so adaptive
    skew handling can split a heavily repeated key.
    """
    cond = F.lit(None).cast("string")
    for c in reversed(list(r.max_length)):
        cond = F.when(_too_long(c, r.max_length[c]), F.lit(f"{RULE_MAX_LENGTH}:{c}")).otherwise(cond)
    for c in reversed(r.not_null):
        cond = F.when(F.col(c).isNull(), F.lit(f"{RULE_NOT_NULL}:{c}")).otherwise(cond)
    if not r.key:
        return df.withColumn("_broken_rule", cond)
    key_cols = [f"_k{i}" for i in range(len(r.key))]
    keyed = df.select("*", *[F.col(c).alias(k) for c, k in zip(r.key, key_cols)])
    counts = keyed.groupBy(*[F.col(k).alias(f"{k}_counted") for k in key_cols]).agg(F.count(F.lit(1)).alias("_key_rows"))
    joined = keyed.join(
        counts,
        reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"{k}_counted")) for k in key_cols]),
        "left",
    ).drop(*[f"{k}_counted" for k in key_cols])
    pk_broken = F.when(F.col("_key_rows") > 1, F.lit(f"{RULE_PRIMARY_KEY}:{','.join(r.key)}"))
    return joined.withColumn("_broken_rule", F.coalesce(cond, pk_broken)).drop("_key_rows", *key_cols)


def reconcile_layers(bronze: DataFrame) -> DataFrame:
    """Row-count reconciliation between Bronze, Silver and every metric.

    ``rows_accounted`` compares input rows with the four cleaning outcomes;
    the other checks compare Silver's row count with the events summed over
    each metric.  Silver is stored once, so the metrics don't repeat the
    cleaning and read only their own columns.
    """
    silver = stored(cleaning.clean(bronze), "reconciled-silver")
    q = cleaning.quality_counts(bronze)
    silver_rows = silver.agg(F.count(F.lit(1)).alias("v"))
    parts = [
        q.select(
            F.lit("rows_accounted").alias("check"),
            F.col("input_rows").alias("expected"),
            (F.col("duplicate_rows") + F.col("unparseable_rows") + F.col("negative_rows") + F.col("clean_rows")).alias("actual"),
        )
    ]
    summed = {
        "dau_events": metrics.daily_active_users(silver, sort=False).agg(F.sum("total_events").alias("v")),
        "region_events": metrics.region_engagement(silver, sort=False).agg(F.sum("total_events").alias("v")),
        "device_events": metrics.device_distribution(silver, sort=False).agg(F.sum("total_events").alias("v")),
        "hour_events": metrics.peak_hours(silver).agg(F.sum("events").alias("v")),
        "weekend_events": metrics.weekend_engagement(silver).agg(F.sum("events").alias("v")),
    }
    for name, actual in summed.items():
        parts.append(silver_rows.select(F.lit(name).alias("check"), F.col("v").alias("expected"), F.lit(None).cast("bigint").alias("actual")))
        parts.append(actual.select(F.lit(name).alias("check"), F.lit(None).cast("bigint").alias("expected"), F.col("v").alias("actual")))
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("check")
        .agg(
            F.coalesce(F.sum("expected"), F.lit(0)).cast("bigint").alias("expected"),
            F.coalesce(F.sum("actual"), F.lit(0)).cast("bigint").alias("actual"),
        )
        .withColumn("holds", F.col("expected") == F.col("actual"))
    )
