"""Exact centroid clustering that skips most distances.

Vectors are integers and centroids are rounded down to integers, so the result
doesn't depend on how rows are dealt out.  Each vector keeps an upper bound on the
distance to its own centroid and a lower bound on that to any other one.  While the
upper bound is smaller, the vector stays where it is; else its distances to all
centroids are worked out.

When centroids move, the bounds loosen.  All members of a cluster lie in a sphere
around its old centroid.  How much nearer a moved centroid can have come to any
point in it follows from the plane through the sphere's centre and the centroid's
two places, and is less than its whole way unless it heads for the sphere.

Rows hold blocks of vectors with their bounds and the block's sums for each
cluster.  A round rewrites them in place, without a shuffle, and only the sums come
together.  Of the stored rounds the last two are kept.

Vectors of another length, with NULL or non-finite components, or with components
of ``LARGEST`` and more, whose squared distances no long holds, are left out.  Equal
distances go to the smaller cluster number.  Repeated rows count each time.  With
fewer vectors than clusters each begins one; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from playtrail.session import new_work_dir

LARGEST = 100_000.0
#: Distances by floating-point products are exact for components below this.
EXACT = 1 << 21
#: More than rounding can add to a bound.
SLACK = 1e-5

PARTS = "array<struct<cluster:int,n:long,radius:double,sums:array<long>>>"


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors (rows) to all centres (columns)."""
    if max(np.abs(x).max(initial=0), np.abs(centres).max(initial=0)) < EXACT:
        x, centres = x.astype(float), centres.astype(float)
        return ((x * x).sum(1)[:, None] - 2 * (x @ centres.T) + (centres * centres).sum(1)).astype(np.int64)
    return np.stack([((x - c) ** 2).sum(1) for c in centres], 1)


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, how much nearer any other centroid can have come to a point of its sphere.

    The points that a centroid has come nearer to by more than s lie within a cone
    around its line of movement, whose half-angle has the cosine s / (its way).  So the
    widest cone that misses the sphere gives the bound.
    """
    way = np.linalg.norm(new - old, axis=1)
    out = np.zeros(len(old))
    for i, r in enumerate(radius):
        for j in range(len(old)):
            if j == i or not way[j]:
                continue
            to_centre = old[i] - (old[j] + new[j]) / 2
            far = np.linalg.norm(to_centre)
            bound = way[j]
            if far > r:
                angle = np.arccos(np.clip(to_centre @ (new[j] - old[j]) / (far * way[j]), -1, 1)) - np.arcsin(r / far)
                bound *= np.cos(np.clip(angle, 0, np.pi / 2))
            out[i] = max(out[i], bound)
    return out


def assign(x: np.ndarray, own: np.ndarray, upper: np.ndarray, lower: np.ndarray, centres: np.ndarray) -> int:
    """Bring assignments and bounds up to date in place; returns how many vectors had to be compared with all centres."""
    unsure = np.flatnonzero(upper >= lower - SLACK)
    if len(unsure):
        squares = squared_distances(x[unsure], centres)
        own[unsure] = squares.argmin(1)
        ranked = np.sqrt(np.partition(squares, min(1, len(centres) - 1), axis=1))
        upper[unsure] = ranked[:, 0]
        lower[unsure] = ranked[:, 1] if len(centres) > 1 else np.inf
    return len(unsure)


def cluster_parts(x: np.ndarray, own: np.ndarray, upper: np.ndarray) -> list[dict]:
    """Size, radius and sums of each cluster within one block."""
    return [
        {"cluster": int(c), "n": int((mine := own == c).sum()), "radius": float(upper[mine].max()), "sums": x[mine].sum(0).tolist()}
        for c in np.unique(own)
    ]


class Rounds:
    """The blocks as each round leaves them.  What the round before the last wrote is emptied."""

    def __init__(self, schema: StructType):
        self.schema, self.paths = schema, []

    def keep(self, blocks: DataFrame) -> DataFrame:
        spark = blocks.sparkSession
        self.paths.append(new_work_dir(spark, "clusters"))
        blocks.write.parquet(self.paths[-1])
        if len(self.paths) > 2:
            spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(self.paths[-3])
        return spark.read.schema(self.schema).parquet(self.paths[-1])


def cluster(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", k: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Cluster vectors around ``k`` centroids.

    Components are multiplied by ``scale`` and rounded down.  The first centroids
    are the vectors whose keys have the smallest hashes.  Returns ``key``,
    ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (the
    distances' sums over the cluster and over all) and ``centroid_sha256``.
    """
    fits = lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)) & ~F.isnan(x)
    whole = F.transform(vectors[vector], lambda x: F.floor(x.cast("double") * scale).cast("int"))
    kept = vectors.where((F.size(vector) == dims) & F.forall(vectors[vector], fits)).select(vectors[key].alias("key"), whole.alias("v"))
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    centres = np.array([r["v"] for r in kept.orderBy(rank, "v").limit(k).collect()], np.int64).reshape(-1, dims)
    schema = StructType([StructField("keys", ArrayType(kept.schema["key"].dataType)), *StructType.fromDDL(f"v binary, own binary, upper binary, lower binary, parts {PARTS}").fields])
    parts_type = to_arrow_schema(schema).field("parts").type

    def block(keys: pa.Array, x: np.ndarray, own: np.ndarray, upper: np.ndarray, lower: np.ndarray, centres: np.ndarray) -> pa.RecordBatch:
        assign(x, own, upper, lower, centres)
        state = [pa.array([a.tobytes()], pa.binary()) for a in (x.astype(np.int32), own, upper, lower)]
        return pa.RecordBatch.from_arrays([keys, *state, pa.array([cluster_parts(x, own, upper)], parts_type)], names=schema.names)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if n := len(batch):
                x = batch.column(1).flatten().to_numpy().astype(np.int64).reshape(n, dims)
                keys = pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), batch.column(0))
                yield block(keys, x, np.zeros(n, np.int32), np.full(n, np.inf), np.zeros(n), centres)

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for i in range(len(batch)):
                x, own, upper, lower = (np.frombuffer(batch.column(c)[i].as_py(), t).copy() for c, t in zip(("v", "own", "upper", "lower"), (np.int32, np.int32, float, float)))
                yield batch.column("keys").slice(i, 1), x.astype(np.int64).reshape(-1, dims), own, upper, lower

    kept_rounds = Rounds(schema)
    blocks = kept_rounds.keep(kept.mapInArrow(first, schema))
    for _ in range(rounds if len(centres) else 0):
        old, centres, radius = centres, centres.copy(), np.zeros(len(centres))
        each = blocks.select(F.explode("parts").alias("p")).select("p.*").select("cluster", "n", "radius", F.posexplode("sums").alias("i", "sum"))
        for c, i, n, r, total in each.groupBy("cluster", "i").agg(F.sum("n"), F.max("radius"), F.sum("sum")).collect():
            centres[c, i], radius[c] = total // n, r
        way, looser = np.linalg.norm(centres - old, axis=1), loosening(old, centres, radius)

        def step(batches: Iterator[pa.RecordBatch], centres=centres, way=way, looser=looser) -> Iterator[pa.RecordBatch]:
            for keys, x, own, upper, lower in unpacked(batches):
                yield block(keys, x, own, upper + way[own], lower - looser[own], centres)

        blocks = kept_rounds.keep(blocks.mapInArrow(step, schema))

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, x, own, _, _ in unpacked(batches):
            yield pa.RecordBatch.from_arrays([keys.flatten(), pa.array(own), pa.array(((x - centres[own]) ** 2).sum(1))], names=out.names)

    out = StructType([StructField(key, kept.schema["key"].dataType), *StructType.fromDDL("cluster int, distance long").fields])
    found = blocks.mapInArrow(distances, out)
    inertia = dict(map(tuple, found.groupBy("cluster").agg(F.sum("distance")).collect()))
    digests = [(c, inertia.get(c, 0), sum(inertia.values()), sha256(",".join(map(str, centre.tolist())).encode()).hexdigest()) for c, centre in enumerate(centres)]
    # One row for each cluster.
    facts = vectors.sparkSession.createDataFrame(digests, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select(key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
