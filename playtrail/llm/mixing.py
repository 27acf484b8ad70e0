"""Mixing sources to target weights with fair deadlines.

The mixture is a sequence of slots that each take one block of documents of one
source.  The k-th block of a source with weight w may not come before slot
floor(k / w) and must come before slot ceil((k + 1) / w).  In each slot the
released block with the earliest deadline goes first.  So at any point each
source has had its share of the slots, to within less than one block, however many
sources there are and however long the mixture gets.

When a source's last deadline has passed, the others share its weight in
proportion: releases and deadlines are times on a clock that runs faster the less
weight is left.

One task works out the slots from the sources' sizes and weights alone.  Blocks
grow with the table once it would have more than ``most_blocks``, which bounds
that task and its result.  Documents are numbered and placed by Spark.  Within a
source, they come in a fixed random order.  They are numbered in groups of bounded
size, so one source may hold any share of the rows.

Every row comes out once, repeated rows too.  NULL and empty sources count as
one source.  Sources without a positive weight follow after all the others, in
proportion to their sizes.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtrail.llm.expressions import packed
from playtrail.session import stored

#: Less than this share of a slot is rounding.
NEARLY = 1 - 1e-12


def fair_slots(blocks: Sequence[int], weights: Sequence[float], start: int = 0) -> list[list[int]]:
    """For each source the slots of its blocks, from ``start`` on without a gap."""
    # Whole numbers, so that what is left of the weight stays exact as sources run out.
    whole = [max(1, round(w / sum(weights) * (1 << 62))) for w in weights]
    slots: list[list[int]] = [[] for _ in blocks]
    waiting, ready = [(0.0, i) for i, n in enumerate(blocks) if n], []
    heapify(waiting)
    # When each source's last deadline passes, and the weight that this frees.
    leaving = sorted(((n / whole[i], whole[i]) for i, n in enumerate(blocks) if n), reverse=True)
    active = sum(w for _, w in leaving)
    since, base = float(start), 0.0
    for slot in range(start, start + sum(blocks)):
        while leaving and base + (slot + 1 - since) / active > leaving[-1][0]:
            end, weight = leaving.pop()
            since, base, active = since + (end - base) * active, end, active - weight
        clock = base + (slot + 1 - since) / active if active else inf
        while waiting and (waiting[0][0] < clock * NEARLY or not ready):
            _, i = heappop(waiting)
            heappush(ready, ((len(slots[i]) + 1) / whole[i], i))
        _, i = heappop(ready)
        slots[i].append(slot)
        if len(slots[i]) < blocks[i]:
            heappush(waiting, (len(slots[i]) / whole[i], i))
    return slots


def source_slots(sources: DataFrame) -> DataFrame:
    """``source`` and ``slots`` from each source's ``blocks`` and ``weight``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(tuple(r.values()) for b in batches for r in b.to_pylist())
        start = 0
        for part in ([r for r in rows if r[2] > 0], [(s, n, n) for s, n, w in rows if not w > 0]):
            if part:
                names, blocks, weights = zip(*part)
                slots = fair_slots(blocks, weights, start)
                start += sum(blocks)
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(slots, pa.list_(pa.int64()))], names=["source", "slots"])

    return sources.select("source", "blocks", "weight").repartition(1).mapInArrow(run, "source string, slots array<long>")


def mix(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    source: str = "source",
    key: str = "doc_id",
    block_docs: int = 100,
    most_blocks: int = 1_000_000,
    group_docs: int = 10_000,
    flatten: float = 0.7,
) -> DataFrame:
    """Place every document in the mixture.

    Without ``weights`` a source's weight is its number of documents to the
    power of ``flatten``, which lifts small sources.  Returns the document's own
    columns as the struct ``row``, with ``slot`` (the block's place), and
    ``position`` (the document's place; it has gaps where a source's last block
    isn't full).
    """
    spark = docs.sparkSession
    named = docs.select(packed(docs), F.coalesce(docs[source].cast("string"), F.lit("")).alias("source"), F.xxhash64(docs[key]).alias("rank"))
    sizes = stored(named.groupBy("source").agg(F.count("*").alias("n")), "source-sizes")
    total, n_sources = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    size = max(block_docs, -(-total // most_blocks))
    if weights is None:
        weighed = sizes.withColumn("weight", F.col("n").cast("double") ** flatten)
    else:
        given = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], "source string, weight double")
        weighed = sizes.join(given, "source", "left").withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    places = stored(source_slots(weighed.withColumn("blocks", F.ceil(F.col("n") / size))), "source-slots")
    if n_sources <= most_blocks:
        # At most one slot for each full block and one for each source.
        places = F.broadcast(places)

    named = named.withColumn("group", F.pmod(F.xxhash64("rank"), F.lit(total // group_docs + 1)))
    before = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    counts = named.groupBy("source", "group").agg(F.count("*").alias("n"))
    offsets = stored(counts.select("source", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")), "mix-offsets")
    own = Window.partitionBy("source", "group").orderBy("rank")
    numbered = named.withColumn("n", F.row_number().over(own) - 1).join(offsets, ["source", "group"])
    number = F.col("n") + F.col("offset")
    slot = F.get("slots", F.floor(number / size).cast("int"))
    return numbered.join(places, "source").select("row", slot.alias("slot"), (slot * size + number % size).alias("position"))
