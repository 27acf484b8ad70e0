"""Importance resampling: draw the documents that most resemble a target collection.

Texts become bags of one to three consecutive words, hashed into buckets.  How
much likelier a bucket is in the target than in the corpus is its gain, and a
document's weight is the sum of its features' gains.  A fixed random number for
each document is added to its weight (Gumbel noise), so the highest sums are a
random draw without replacement in proportion to the weights.

The cutoff is found without sorting all documents.  Each partition gives the
median of its scores, and the median of those, weighted by how many rows each
stands for, is the pivot.  All scores on one side of it, a good quarter of them at
least, are out.  This goes on until the pivot is the cutoff itself.  Only the
documents drawn are sorted.

NULL texts and texts without words have no features and weight 0.  Equal scores
go to the smaller key, then to the row stored first, so repeated rows are drawn
each by itself; a NULL key comes first.  Documents with too few words are scored
but never drawn.  An empty target or table gives a result all the same.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrail.llm.batches import with_text_results
from playtrail.llm.decontamination import FOLD
from playtrail.session import stored

BUCKETS = 10_000
LARGEST = (1 << 63) - 1


def feature_buckets(text: bytes | None) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of one to three words."""
    words = (text or b"").translate(FOLD).split()
    spaced = [b" " + w for w in words]
    # A checksum goes on from that of the run without its last word.
    one = list(map(crc32, words))
    two = list(map(crc32, spaced[1:], one))
    three = list(map(crc32, spaced[2:], two))
    return len(words), np.array(one + two + three, np.uint32) % BUCKETS


def bucket_counts(docs: DataFrame, text: str) -> list[int]:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                seen += np.bincount(feature_buckets(value.as_py())[1], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(seen)], names=["bucket", "n"])

    parts = docs.select(docs[text].cast("string").cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    found = dict(map(tuple, parts.groupBy("bucket").agg(F.sum("n")).collect()))
    return [found.get(b, 0) for b in range(BUCKETS)]


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target; every bucket counts as seen once more."""
    all_corpus, all_target = float(sum(corpus) + BUCKETS), float(sum(target) + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus, target)])


def nth_largest(rows: DataFrame, value: Column, n: int) -> tuple[int, int, int]:
    """The ``n``-th largest of integer values, how many are larger, and how many equal it."""
    values, x = rows.select(value.alias("x")), F.col("x")
    pivot, above, rest = LARGEST, 0, values
    while True:
        side = lambda inside, name: [F.count_if(inside).alias(f"n_{name}"), F.percentile_approx(F.when(inside, x), 0.5, 100).alias(name)]
        parts = rest.groupBy(F.spark_partition_id()).agg(F.count_if(x == pivot).alias("equal"), *side(x > pivot, "larger"), *side(x < pivot, "smaller")).collect()
        larger, equal = sum(p["n_larger"] for p in parts), sum(p["equal"] for p in parts)
        if above + larger < n <= above + larger + equal:
            return pivot, above + larger, equal
        kept = "larger" if n <= above + larger else "smaller"
        rest = rest.where(x > pivot if kept == "larger" else x < pivot)
        above += 0 if kept == "larger" else larger + equal
        medians = sorted((p[kept], p[f"n_{kept}"]) for p in parts if p[f"n_{kept}"])
        half, reached = sum(m[1] for m in medians) / 2, 0
        for pivot, stands_for in medians:
            reached += stands_for
            if reached >= half:
                break


def highest(rows: DataFrame, n: int, order: Sequence[Column]) -> Column:
    """Whether a row is among the ``n`` highest by ``order``, integer columns of which the last has no value twice."""
    taken, tied = F.lit(False), F.lit(True)
    for value in order if n else ():
        cutoff, above, equal = nth_largest(rows.where(tied), value, n)
        taken, tied, n = taken | tied & (value > cutoff), tied & (value == cutoff), n - above
        if n == equal:
            return taken | tied
    return taken


def with_rank(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Number rows from 1, highest first; each task sorts one range of them."""
    down = [F.desc(f"by{i}") for i in range(len(order))]
    ranges = rows.withColumns({f"by{i}": c for i, c in enumerate(order)}).repartitionByRange(*down)
    dealt = stored(ranges.withColumn("part", F.spark_partition_id()), "ranges")
    # One row for each range.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*down))
    return dealt.withColumn("place", place).join(offsets, "part").withColumn("rank", F.col("place") + F.col("offset"))


def resample(
    docs: DataFrame, target: DataFrame, text: str = "text", key: str = "doc_id", percent: int = 5, least_words: int = 20, seed: int = 42,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Draw ``percent`` of the documents that have ``least_words``, by their likeness to the texts of ``target``.

    ``key`` is an integer column.  Returns the columns named in ``carry`` (all by
    default) as the struct ``row``, with ``n_features``, ``weight``, ``score`` and
    ``rank``: 1 for the highest score, and NULL for documents not drawn.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))

    def weigh(value: bytes | None) -> tuple[int, int, int]:
        n_words, found = feature_buckets(value)
        return n_words, len(found), int(gains[found].sum())

    names = list(dict.fromkeys([*(carry or docs.columns), key]))
    weighed = with_text_results(docs, text, weigh, "n_words long, n_features long, weight long", names)
    own_key = F.col("row").getField(key)
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(own_key.cast("string"), F.lit(""))), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("long") + 0.5) / float(1 << 32)
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    scored = stored(scored.withColumn("number", F.monotonically_increasing_id()), "resampling-scores")

    # Inverting all bits turns the order of integers round.
    order = [F.col("score"), F.bitwise_not(F.coalesce(own_key.cast("long"), F.lit(-LARGEST - 1))), F.bitwise_not("number")]
    enough = F.col("n_words") >= least_words
    drawn = enough & highest(scored.where(enough), scored.where(enough).count() * percent // 100, order)
    row = F.struct(*[F.col("row").getField(c).alias(c) for c in carry or docs.columns]).alias("row")
    columns = [row, "n_features", "weight", "score"]
    rest = scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))
    return with_rank(scored.where(drawn), order).select(*columns, "rank").unionByName(rest)
