"""Near-duplicate groups by min-max hashing.

A document is the set of its shingles, runs of ``width`` words (five unless told
otherwise), and two documents are linked if they share at least 80 % of their
joint shingles.  A text with fewer words is one shingle.  The steps are:

1. One hash evaluation per shingle and permutation gives two signature values,
   the minimum and the maximum.  Five values make a band.  Documents with equal
   sets become one class at once, so thousands of copies cost one signature.
2. Classes with an equal band meet in a bucket.  One byte of each signature
   value estimates how similar they are.  A bucket gives a spanning forest of
   its similar classes, so never more links than members.
3. The components of those links are families.  Each family's texts come
   together once, and links are confirmed on the full shingle sets.  The
   components of the confirmed links are the groups.

With 32 bands of 5 values, a pair at exactly 80 % is overlooked about 3 times in
a million.  Buckets and families over a set size are cut into blocks, so memory
stays bounded.  Each block is first compared with a few members of the whole
group, which links most of a group of copies in one pass over it.  Only what
stays outside its largest component is then compared with everything in the
group, so no pair is dropped.  Within a task, a document that has been linked
isn't compared again except with those not linked yet.

NULL texts and texts without words have an empty set and are linked with
nothing.  Repeated rows are copies like any other.  A group is named by its
smallest id.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.llm.batches import with_text_results
from playtrail.llm.components import connected_components
from playtrail.llm.expressions import packed
from playtrail.llm.hot_keys import join_counted
from playtrail.session import stored

ROWS, BANDS = 5, 32
_odd = np.random.default_rng(7).integers(0, 1 << 63, 2 + ROWS * BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FIRST, SECOND = _odd[:2]
TURNS = _odd[2 : 2 + ROWS * BANDS // 2]
BAND_MIX = _odd[2 + ROWS * BANDS // 2 :][:ROWS]
BAND_SEED = np.arange(1, BANDS + 1, dtype=np.uint64) * SECOND
#: Estimates stray by about 0.03; pairs estimated below this are never at 80 %.
LEAST_ESTIMATE = 0.66
#: About how many members of a large group are compared with all of its blocks.
REPRESENTATIVES = 8


def shingles(text: bytes | None, width: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    h = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    turned = (h ^ (h >> np.uint64(31))) * SECOND
    last = max(0, len(h) - width)
    runs = h[: last + 1]
    for i in range(1, min(width, len(h))):
        runs = runs * FIRST + turned[i : last + 1 + i]
    return np.unique(runs ^ (runs >> np.uint64(29)))


def signature(values: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Band keys, and one byte of each minimum and maximum."""
    step = max(1, (1 << 17) // len(values))
    low, high = np.empty(len(TURNS), np.uint64), np.empty(len(TURNS), np.uint64)
    for i in range(0, len(TURNS), step):
        turned = TURNS[i : i + step, None] * values
        low[i : i + step], high[i : i + step] = turned.min(1), turned.max(1)
    both = np.concatenate([low, high])
    keys = (both.reshape(BANDS, ROWS) * BAND_MIX).sum(1, dtype=np.uint64) + BAND_SEED
    return (keys ^ (keys >> np.uint64(32))).view(np.int64), (both >> np.uint64(8)).astype(np.uint8).tobytes()


def features(text: bytes | None, width: int) -> tuple:
    values = shingles(text, width)
    if not len(values):
        return 0, None, None, None
    keys, sketch = signature(values)
    return len(values), xxhash.xxh3_128_digest(values.tobytes()), keys.tolist(), sketch


def forest(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """A spanning forest of ``n`` items; ``linked(i, others)`` says which of the others item ``i`` links to."""
    rest = np.arange(n)
    while len(rest):
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            hit = linked(i, rest)
            for j in rest[hit].tolist():
                yield i, j
                queue.append(j)
            rest = rest[~hit]


def similar_sketches(sketches: list[bytes]) -> Iterator[tuple[int, int]]:
    table = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1)
    # Unequal values agree in their byte once in 256 times.
    least = (LEAST_ESTIMATE + (1 - LEAST_ESTIMATE) / 256) * table.shape[1]
    return forest(len(table), lambda i, rest: (table[rest] == table[i]).sum(1) >= least)


def similar_texts(texts: list[bytes], width: int) -> Iterator[tuple[int, int]]:
    """Pairs that share 80 % of their joint shingles, on full sets."""
    sets = [shingles(t, width) for t in texts]
    sizes = np.array([len(s) for s in sets])
    starts = np.r_[0, np.cumsum(sizes)]
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    mark = np.zeros(len(values), np.int64)

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        own = codes[starts[i] : starts[i + 1]]
        # Only sets of a similar size can be that close.
        fit = (100 * np.minimum(sizes[rest], sizes[i]) >= 80 * np.maximum(sizes[rest], sizes[i])).nonzero()[0]
        hit = np.zeros(len(rest), bool)
        if len(fit):
            mark[own] = 1
            if 8 * len(fit) < len(sets):
                shared = np.array([mark[codes[starts[j] : starts[j + 1]]].sum() for j in rest[fit]])
            else:  # For many others one pass over all sets is faster.
                shared = np.add.reduceat(mark[codes], starts[:-1])[rest[fit]]
            mark[own] = 0
            hit[fit] = 100 * shared >= 80 * (sizes[i] + sizes[rest[fit]] - shared)
        return hit

    return forest(len(sets), linked)


def first_cells(members: DataFrame, sizes: DataFrame, group: str, most: int, total: int) -> DataFrame:
    """Add ``cell`` to members of groups: rows of a group that meet in one task have equal cells.

    A group heavier than ``most`` is dealt into blocks.  A few of its members,
    the representatives, are in all of its blocks.
    """
    blocks = F.floor(F.col("weight") / most) + 1
    everywhere = F.pmod(F.xxhash64("node"), F.col("many")) < REPRESENTATIVES
    own = F.pmod(F.xxhash64("node", F.lit(1)), blocks)
    return (
        join_counted(members, sizes, group, total)
        .withColumn("block", F.explode(F.when(everywhere, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(own))))
        .withColumn("cell", F.xxhash64(group, "block"))
        .drop("many", "weight", "block")
    )


def remaining_cells(members: DataFrame, sizes: DataFrame, group: str, weight: Column, most: int, total: int, linked: DataFrame) -> DataFrame:
    """Cells for the pairs that ``first_cells`` has left open in groups of several blocks.

    ``linked`` tells the ``component`` that each ``node`` belongs to by the links
    found so far.  The members of a group's heaviest component need no more
    comparing with each other.  Every other member meets all members of the
    group, so each pair that isn't linked yet comes together.
    """
    parts = linked.select("node", F.col("component").alias("part"))
    large = join_counted(members, sizes, group, total).drop("many", "weight").join(parts, "node", "left")
    large = stored(large.withColumn("part", F.coalesce("part", "node")), "large-groups")
    parts = large.groupBy(group, "part").agg(F.sum(weight).alias("weight"), F.count("*").alias("n_part"))
    main = parts.groupBy(group).agg(F.max(F.struct("weight", "part")).alias("main"), F.sum("weight").alias("weight"), F.sum("n_part").alias("many"))
    main = main.where("weight > main.weight").select(
        group, "many", F.col("main.part").alias("main"),
        (F.floor((F.col("weight") - F.col("main.weight")) / most) + 1).alias("rest_blocks"), (F.floor(F.col("main.weight") / most) + 1).alias("main_blocks"),
    )
    settled, place = F.col("part") == F.col("main"), F.xxhash64("node", F.lit(2))
    own = F.when(settled, F.col("rest_blocks") + F.pmod(place, "main_blocks")).otherwise(F.pmod(place, "rest_blocks"))
    met = F.when(settled, F.col("rest_blocks")).otherwise(F.col("rest_blocks") + F.col("main_blocks"))
    return (
        join_counted(large, main, group, large.count())
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
        .withColumn("cell", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))
        .select(*members.columns, "cell")
    )


def linked_groups(members: DataFrame, group: str, weight: Column, most: int, total: int, links: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components (``node``, ``component``) of the links that ``links`` finds within cells of each group's members."""
    sizes = members.groupBy(group).agg(F.count("*").alias("many"), F.sum(weight).alias("weight")).where("many > 1")
    sizes = stored(sizes, "group-sizes")
    found = connected_components(links(first_cells(members, sizes, group, most, total)))
    large = sizes.where(F.col("weight") >= most)
    if large.isEmpty():
        return found
    rest = stored(remaining_cells(members, large, group, weight, most, total, found), "remaining-cells")
    if rest.isEmpty():
        return found
    return connected_components(links(rest).unionByName(found.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def linked_within(cells: DataFrame, value: str, similar: Callable[[list[bytes]], Iterator[tuple[int, int]]]) -> DataFrame:
    """Links (``a``, ``b``) between nodes of equal ``cell`` whose ``value`` is similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, nodes, values = None, [], []

        def links() -> list[tuple[int, int]]:
            return [(nodes[i], nodes[j]) for i, j in similar(values)] if len(nodes) > 1 else []

        for batch in batches:
            found = []
            for c, node, v in zip(*(column.to_pylist() for column in batch.columns)):
                if c != cell:
                    found += links()
                    cell, nodes, values = c, [], []
                nodes.append(node)
                values.append(v)
            yield to_batch(found)
        yield to_batch(links())

    def to_batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], names=["a", "b"])

    parts = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = cells.select("cell", "node", value).repartition(parts, "cell").sortWithinPartitions("cell")
    return dealt.mapInArrow(run, "a long, b long")


def likely(rows: DataFrame, column: str, members: DataFrame) -> DataFrame:
    """The rows whose ``column`` may be among that of ``members``, found without moving any row.

    The values' lowest 25 bits mark places in a bit table of at most 2**19
    64-bit words, so what is broadcast has a fixed bound.  A few other rows pass
    as well, and the join that follows drops them.
    """
    word = lambda value: F.shiftright(value.bitwiseAND(F.lit((1 << 25) - 1)), 6).cast("int")
    bit = lambda value: value.bitwiseAND(F.lit(63)).cast("int")
    marks = members.select(word(F.col(column)).alias("word"), F.expr(f"shiftleft(1L, cast({column} & 63 as int))").alias("mark"))
    table = marks.groupBy("word").agg(F.bit_or("mark").alias("marks"))
    found = rows.join(F.broadcast(table), word(rows[column]) == table["word"])
    return found.where(F.getbit("marks", bit(rows[column])) == 1).select(rows["*"])


def near_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = 5, bucket_docs: int = 4000, family_shingles: int = 4_000_000
) -> DataFrame:
    """Group documents that are near duplicates.

    Returns ``key``, ``text_hash`` (with the key it finds the document's row
    again), ``n_shingles``, ``component_id`` (the smallest key of the group) and
    ``kept`` (true for one row of each group).
    """
    slim = docs.select(docs[key].cast("long").alias("id"), docs[text].cast("string").alias("text"))
    slim = slim.withColumn("text_hash", F.xxhash64("text"))
    rows = stored(
        with_text_results(slim, "text", partial(features, width=width), "n long, print binary, keys array<long>, sketch binary", ["id", "text_hash"])
        .select("row.*", "n", "print", "keys", "sketch").withColumn("node", F.monotonically_increasing_id()),
        "shingle-features",
    )
    # One row stands for all rows with the same set.
    classes = rows.where("n > 0").groupBy("print").agg(F.min(F.struct("id", "node")).alias("first"))
    first = stored(classes.select("print", "first.node"), "shingle-classes")
    single = rows.join(first.select("node"), "node", "left_semi")
    buckets = single.select("node", F.explode("keys").alias("key"))
    sketches = lambda cells: linked_within(cells.join(single.select("node", "sketch"), "node"), "sketch", similar_sketches)
    families = linked_groups(buckets, "key", F.lit(1), bucket_docs, BANDS * first.count(), sketches)

    members = stored(families.join(rows.select("node", "id", "text_hash", "n"), "node").withColumnRenamed("component", "family"), "families")
    texts = slim.select(F.col("id").alias("text_id"), "text_hash", F.col("text").cast("binary").alias("text"))

    def confirmed(cells: DataFrame) -> DataFrame:
        found = likely(texts, "text_hash", members)
        full = cells.join(found, (cells["text_hash"] == found["text_hash"]) & cells["id"].eqNullSafe(found["text_id"]))
        return linked_within(full.select("cell", "node", "text"), "text", partial(similar_texts, width=width))

    groups = linked_groups(members, "family", F.col("n"), family_shingles, members.count(), confirmed)

    labels = first.join(groups, "node", "left").select("print", F.coalesce("component", "node").alias("component"))
    labelled = rows.select("id", "text_hash", "n", "print", "node").join(labels, "print", "left").withColumn("component", F.coalesce("component", "node"))
    heads = labelled.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "node")).alias("head"))
    return labelled.join(heads, "component").select(
        F.col("id").alias(key), "text_hash", F.col("n").alias("n_shingles"), F.col("head.id").alias("component_id"), (F.col("node") == F.col("head.node")).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents with one left of each group, with their own columns.

    Rows that repeat both key and text are repeated rows of one document and
    leave one row.
    """
    kept = near_duplicates(docs, text, key).where("kept").select(F.col(key).alias("kept_key"), F.col("text_hash").alias("kept_hash"))
    rows = docs.select(packed(docs), docs[key].cast("long").alias("id"), F.xxhash64(docs[text].cast("string")).alias("hash"))
    found = rows.join(kept, (rows["hash"] == kept["kept_hash"]) & rows["id"].eqNullSafe(kept["kept_key"]), "left_semi")
    return found.dropDuplicates(["hash", "id"]).select("row.*")
