"""Document quality by the votes of similar labelled documents.

A text's terms say how it is written, in any language: runs of small letters,
capitals, digits and single marks, in sequences of one to four, and words that
repeat the one before.  Their TF-IDF weights are projected onto the main directions
of variation among labelled documents (latent semantic analysis).  Each document is
compared with all labelled ones there by cosine, in blocks, and the nearest vote
with their similarity.

At most about ``per_label`` random documents of each label vote, so what goes to the
workers has a fixed bound.  Votes of a label count for all documents that bear it.
Document frequencies cover all texts.

Texts without characters are like nothing and get the labelled documents' mean, as
does every text if nothing is labelled 0 and 1 (without any label: 0.5).  Rows with a
NULL label teach nothing.  Repeated rows are scored each by itself.  An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from playtrail.llm.batches import with_text_results

BITS = 12
SIZE = 1 << BITS
#: Odd numbers that spread up to four kinds of characters over 64 bits.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
BLOCK = 512


@cache
def kinds() -> np.ndarray:
    """The kind of each code point: its letter case, digit or space; ASCII marks are kinds of their own."""
    def kind(c: int) -> int:
        char = chr(c)
        if char.isalpha():
            return 1 + char.isupper()
        return 3 if char.isdigit() else 4 if char == "\n" else 5 if char.isspace() else 6 + c if c < 128 else 6

    return np.array([kind(c) for c in range(0x110000)], np.uint8)


def term_counts(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """The slots of a text's terms, and how often each occurs; slot 0 counts repeated words."""
    text = (text or b"").decode("utf-8", "replace")
    seen = kinds()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    runs = seen[np.r_[True, seen[1:] != seen[:-1]]].astype(np.uint64) if len(seen) else seen.astype(np.uint64)
    terms, hashed = [], np.zeros(len(runs), np.uint64)
    for i, factor in enumerate(MIX[: len(runs)]):
        hashed = hashed[: len(runs) - i] + runs[i:] * factor
        terms.append(hashed)
    slots = (np.concatenate(terms) * MIX[0] >> np.uint64(64 - BITS)).astype(np.int64) if terms else np.zeros(0, np.int64)
    counts = np.bincount(slots, minlength=SIZE)
    words = text.split()
    counts[0] = sum(map(eq, words, words[1:]))
    found = np.flatnonzero(counts)
    return found, counts[found]


def packed_counts(text: bytes | None) -> tuple[bytes, bytes]:
    found, counts = term_counts(text)
    return found.astype(np.uint16).tobytes(), counts.astype(np.uint32).tobytes()


def document_frequencies(docs: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """In how many texts each slot occurs, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SIZE + 1, np.int64)
        for batch in batches:
            seen[SIZE] += len(batch)
            for value in batch.column(0):
                seen[term_counts(value.as_py())[0]] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(SIZE + 1)), pa.array(seen)], names=["slot", "n"])

    parts = docs.select(docs[text].cast("string").cast("binary").alias("text")).mapInArrow(count, "slot long, n long")
    seen = np.zeros(SIZE + 1, np.int64)
    for slot, n in parts.groupBy("slot").agg(F.sum("n")).collect():
        seen[slot] = n
    return seen[:SIZE], int(seen[SIZE])


def main_directions(table: np.ndarray, dims: int) -> np.ndarray:
    """The directions in which the table's rows vary most, as columns: its leading right singular vectors."""
    dims = min(dims, *table.shape)
    probe = np.random.default_rng(0).standard_normal((table.shape[0], min(table.shape[0], dims + 10)))
    for _ in range(4):
        probe = np.linalg.qr(table @ (table.T @ probe))[0]
    return np.linalg.svd(probe.T @ table, full_matrices=False)[2][:dims].T


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def score_quality(
    docs: DataFrame, labels: DataFrame, learn: Column, text: str = "text", key: str = "doc_id", label: str = "quality",
    per_label: int = 1500, dims: int = 48, neighbours: int = 15,
) -> DataFrame:
    """Score every document from 0 to 1; higher scores mean that label 1 is likelier.

    ``labels`` has ``key`` and ``label`` (0 or 1), and ``learn`` says which of its rows
    may teach.  Returns ``key`` and ``score``.
    """
    known = labels.where(learn & labels[label].isin(0, 1) & labels[key].isNotNull()).select(labels[key], labels[label].cast("int").alias("label"))
    sizes = dict(map(tuple, known.groupBy("label").count().collect()))
    mean = sizes.get(1, 0) / sum(sizes.values()) if sizes else 0.5
    seen, n_docs = document_frequencies(docs, text)
    idf = np.log((1 + n_docs) / (1 + seen))

    def weights(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        row = np.zeros(SIZE)
        row[found] = np.log1p(counts) * idf[found]
        return row

    rows, voters = [], []
    if len(sizes) == 2:
        share = F.create_map(*[F.lit(x) for v, n in sizes.items() for x in (v, per_label / n)])
        drawn = known.where(F.pmod(F.xxhash64(key), F.lit(1_000_003)) / 1_000_003 < share[F.col("label")])
        # At most about per_label rows of each label.
        voting = docs.select(key, text).join(F.broadcast(drawn), key)
        for row, found, counts in with_text_results(voting, text, packed_counts, "found binary, counts binary", ["label"]).collect():
            rows.append(weights(np.frombuffer(found, np.uint16).astype(int), np.frombuffer(counts, np.uint32)))
            voters.append(row[0])
    if rows:
        table, bears = unit(np.array(rows)), np.array(voters)
        directions = main_directions(table, dims)
        each = np.bincount(bears, minlength=2)
        stands_for = np.array([sizes[v] / max(1, each[v]) for v in (0, 1)])[bears]
        model = docs.sparkSession.sparkContext.broadcast((directions, unit(table @ directions), bears, stands_for))
    else:
        model = None
    base = docs.select(key, docs[text].cast("string").cast("binary").alias("text"))
    schema = StructType([StructField(key, docs.schema[key].dataType)]).add("score", "double")

    def vote(texts: list[bytes | None]) -> np.ndarray:
        directions, labelled, bears, stands_for = model.value
        latent = unit(np.array([weights(*term_counts(t)) for t in texts]) @ directions)
        near = latent @ labelled.T
        nearest = np.argpartition(-near, min(neighbours, near.shape[1]) - 1, axis=1)[:, :neighbours]
        voice = np.maximum(np.take_along_axis(near, nearest, 1), 0) * stands_for[nearest]
        total = voice.sum(1)
        return np.where(total > 0, np.clip((voice * bears[nearest]).sum(1) / np.maximum(total, 1e-300), 0, 1), mean)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                scores = vote(part.column(1).to_pylist()) if model else np.full(len(part), mean)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())], names=schema.names)

    return base.mapInArrow(run, schema)
