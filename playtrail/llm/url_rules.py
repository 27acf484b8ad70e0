"""URL rules by a sorted sweep over reversed host names and paths.

A rule names a host and a path; it fits its host and all subdomains if the
url's path starts with the rule's, and the longest fitting rule wins.

Host labels in reverse order, each ended by a slash, turn a domain with all its
subdomains into one interval of the sort order: everything that begins with
``com/example/``.  A rule's path after its domain (``com/example/?/en/``) turns
the paths that it fits into an interval in the same way.  Such intervals nest or
lie apart, so between two neighbouring ends the same ones are active: a stack.
Ends and urls are sorted together by range, and each url takes over what is active
after the last end before it.

There are two sweeps.  The first one gives each distinct host the domains around
it that have rules.  In the second one each distinct url stands once under each of
these domains and meets the longest path there, the top of the stack.  A url thus
carries one rule for each domain around it, however many rules that domain has.
Urls with equal keys may lie in several tasks, so one host or path may hold any
share of the urls.

Null urls and urls without ``://`` have an empty host and path, fit no rule and
get the default verdict.  Repeated rules count once; of rules with equal host
and path but different verdicts, ``block`` wins.  An empty rule table leaves
every url to the default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrail.llm.expressions import packed
from playtrail.session import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def sort_key(host: Column) -> Column:
    """Reversed labels, each ended by a slash, which no host contains."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "/"), F.lit("/"))


def path_key(domain: Column, path: Column) -> Column:
    return F.concat(sort_key(domain), F.lit("?"), path)


def interval_ends(intervals: DataFrame) -> DataFrame:
    """Where intervals begin and end, as binary ``key``, and what is ``active`` from there on.

    ``intervals`` has the prefix ``key``, what is active ``inside`` it, and what is active ``around`` it.
    """
    key = F.col("key").cast("binary")
    # No text contains the byte FF, so this follows everything with the prefix.
    after = F.concat(key, F.unhex(F.lit("FF")))
    return intervals.select(key.alias("key"), F.struct(F.col("inside").alias("active")).alias("end")).unionByName(
        intervals.select(after.alias("key"), F.struct(F.col("around").alias("active")).alias("end"))
    )


def domain_ends(rules: DataFrame) -> DataFrame:
    """The ends of all domains with rules; active are the domains around a host."""
    hosts = rules.select("host").distinct()
    # The domains around a domain are its own name without leading labels.
    labels = F.split("host", r"\.")
    outer = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    stacks = hosts.select("host", F.explode(outer).alias("domain")).join(hosts.withColumnRenamed("host", "domain"), "domain")
    stacks = stacks.groupBy("host").agg(F.collect_list("domain").alias("inside"))
    return interval_ends(stacks.select(sort_key(F.col("host")).alias("key"), "inside", F.array_remove("inside", F.col("host")).alias("around")))


def path_ends(rules: DataFrame) -> DataFrame:
    """The ends of all rules' paths, each under its domain; active is the rule with the longest path."""
    rule = F.struct("host", "path", "verdict")
    starts = rules.where(F.length("path") > 0).select("host", "path", F.explode(F.sequence(F.lit(0), F.length("path") - 1)).alias("length"))
    shorter = rules.select("host", F.col("path").alias("start"), rule.alias("rule"))
    around = starts.withColumn("start", F.substring("path", F.lit(1), F.col("length"))).join(shorter, ["host", "start"])
    around = around.groupBy("host", "path").agg(F.max_by("rule", "length").alias("around"))
    nested = rules.select("host", "path", rule.alias("inside")).join(around, ["host", "path"], "left")
    return interval_ends(nested.select(path_key(F.col("host"), F.col("path")).alias("key"), "inside", "around"))


def sweep(points: DataFrame, ends: DataFrame) -> DataFrame:
    """Each of ``points`` (``key``, ``host`` and ``path``) with what is ``active`` after the last end at or before its key."""
    events = points.withColumn("key", F.col("key").cast("binary")).unionByName(ends, allowMissingColumns=True)
    parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # An end sorts before the points at its key, and these may fill several partitions.
    order = [F.col("key"), F.col("end").isNull(), F.col("host")]
    # Stored, so that both reads below see the same partitions.
    events = stored(events.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), "url-sweep")
    # One row for each partition: what is active as it ends, and so as the next begins.
    last = events.where(F.col("end").isNotNull()).groupBy("part").agg(F.max_by("end", "key").alias("end"))
    spans = last.select("part", "end", F.lead("part", 1, parts).over(Window.orderBy("part")).alias("next"))
    carried = spans.select(F.explode(F.sequence(F.col("part") + 1, "next")).alias("part"), F.col("end").alias("carried"))
    running = Window.partitionBy("part").orderBy(*order[:2]).rowsBetween(Window.unboundedPreceding, 0)
    own = events.select("part", "host", "path", F.col("end").isNull().alias("point"), F.last("end", ignorenulls=True).over(running).alias("own"))
    return own.where("point").join(carried, "part", "left").select("host", "path", F.coalesce("own", "carried")["active"].alias("active"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """The rule and verdict for every url.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
    Returns the page's own columns as the struct ``row``, with ``host``,
    ``path``, ``rule`` (host and path of the winning rule, else NULL) and
    ``verdict``.
    """
    cut = pages.select(packed(pages), url_host(pages[url]).alias("host"), url_path(pages[url]).alias("path"))
    # Rules with an empty host would fit urls that have none; no url's host contains the other characters.
    rules = rules.where(F.col("host").rlike("^[^/?#]+$")).groupBy("host", F.coalesce("path", F.lit("")).alias("path")).agg(F.max("verdict").alias("verdict"))
    urls = cut.select("host", "path").distinct()
    hosts = urls.select("host").distinct().select(sort_key(F.col("host")).alias("key"), "host", F.lit("").alias("path"))
    domains = sweep(hosts, domain_ends(rules)).select("host", F.explode("active").alias("domain"))
    placed = urls.join(domains, "host").select(path_key(F.col("domain"), F.col("path")).alias("key"), "host", "path")
    length = F.length("active.host") + F.length("active.path")
    ranked = F.struct(
        length.alias("length"), F.length("active.host").alias("host_length"), F.concat("active.host", "active.path").alias("rule"), F.col("active.verdict").alias("verdict")
    )
    best = sweep(placed, path_ends(rules)).where(F.col("active").isNotNull()).groupBy("host", "path").agg(F.max(ranked).alias("best"))
    return cut.join(best, ["host", "path"], "left").select(
        "row", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
