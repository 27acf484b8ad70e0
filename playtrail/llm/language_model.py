"""Stupid-backoff language-model scores over complete n-gram counts.

The model counts every run of one to ``order`` words of the whole corpus.  The score
of a word after the ``order - 1`` words before it is the count of them all over the
count of those before.  If the corpus lacks the run, it is 0.4 times the score after
one word less, down to the word's share of the corpus.

N-grams are known by 64-bit hashes.  Documents are packed into batches, and each
batch lists its distinct hashes once, in order, cut into ranges.  All lists of one
range meet in one task, which adds them up and answers each batch with the corpus
counts in the order of its list; the batch is then scored in one go.  A frequent
word thus costs one entry per batch, however often it occurs, and the number of
ranges grows with the corpus, so that each fits into memory.

``count_ngrams`` returns the counts as a table with a row for each range of hashes.
Written once, it scores any number of later documents without the corpus.

Null texts and texts without words have no words and score 0.  Texts of one word
have that word's share.  Repeated rows are scored each by itself.  Without documents
nothing comes out, and under an empty corpus every word is one that it lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from playtrail.session import stored

BACKOFF = 0.4
#: An n-gram's hash is that of all its words but the last, times this odd number, plus the last word's.
MIX = np.uint64(0x9E3779B97F4A7C15)
#: The most words that a range of hashes holds on average.
RANGE_WORDS = 2_000_000


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def packed_numbers(numbers: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones and so on, which compresses well for small numbers."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked_numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def document_batches(docs: DataFrame, text: str, key: str, batch_bytes: int) -> DataFrame:
    """Documents packed into rows of about ``batch_bytes`` of text: keys, word counts and all words."""
    base = docs.select(F.col(key).alias("key"), docs[text].cast("string").cast("binary").alias("text"))
    fields = [StructField("batch", LongType()), StructField("keys", ArrayType(base.schema["key"].dataType)), StructField("lengths", ArrayType(LongType()))]
    schema = StructType(fields).add("size", "long").add("words", "binary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            start, size, found = 0, 0, []
            for i, t in enumerate(batch.column(1), 1):
                found.append(words(t.as_py()))
                size += sum(map(len, found[-1])) + len(found[-1])
                if size < batch_bytes and i < len(batch):
                    continue
                joined = b" ".join(w for x in found for w in x)
                keys = pa.ListArray.from_arrays(pa.array([0, i - start], pa.int32()), batch.column(0).slice(start, i - start))
                columns = [pa.array([number]), keys, pa.array([[len(x) for x in found]], pa.list_(pa.int64())), pa.array([len(joined)])]
                packed = pa.compress(joined, "zstd", asbytes=True) if joined else b""
                yield pa.RecordBatch.from_arrays([*columns, pa.array([packed], pa.binary())], names=schema.names)
                number, start, size, found = number + 1, i, 0, []

    return base.mapInArrow(pack, schema)


def hashes(size: int, packed: bytes, lengths: np.ndarray, order: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Of a batch, for runs of 1, 2 ... ``order`` words: their hashes, and the places of their last words."""
    found = pa.array(pa.decompress(packed, size, "zstd", asbytes=True).split() if size else [], pa.binary()).dictionary_encode()
    distinct = np.frombuffer(b"".join(blake2b(w, digest_size=8).digest() for w in found.dictionary.to_pylist()), "<u8")
    one = distinct[found.indices.to_numpy()]
    every = np.arange(len(one))
    before = every - np.repeat(np.cumsum(lengths) - lengths, lengths)
    grams, ends, shorter = [one], [every], one
    for n in range(1, order):
        end = np.flatnonzero(before >= n)
        longer = np.zeros_like(one)
        longer[end] = shorter[end - 1] * MIX + one[end]
        grams.append(longer[end])
        ends.append(end)
        shorter = longer
    return grams, ends


def hash_lists(batches: DataFrame, ranges: int, order: int) -> DataFrame:
    """Each batch's distinct hashes in order, and how often each occurs there, by range."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in rows for r in b.to_pylist()):
            grams, _ = hashes(row["size"], row["words"], np.array(row["lengths"], np.int64), order)
            listed, n = np.unique(np.concatenate(grams), return_counts=True)
            part = ((listed >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
            parts, starts = np.unique(part, return_index=True)
            cuts = list(zip(starts, [*starts[1:], len(listed)]))
            # Gaps between neighbours are smaller numbers than the hashes.
            gaps = [packed_numbers(np.diff(listed[a:b], prepend=np.uint64(0))) for a, b in cuts]
            columns = [pa.array([row["batch"]] * len(parts), pa.int64()), pa.array(parts), pa.array(gaps, pa.binary()), pa.array([packed_numbers(n[a:b]) for a, b in cuts], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["batch", "part", "gaps", "times"])

    return batches.select("batch", "lengths", "size", "words").mapInArrow(run, "batch long, part long, gaps binary, times binary")


def corpus_counts(lists: pa.Table) -> pa.Table:
    """Add up all lists of one range, and answer those that have a batch."""
    listed = [np.cumsum(unpacked_numbers(x), dtype=np.uint64) for x in lists["gaps"].to_pylist()]
    times = [np.zeros(len(x)) if t is None else unpacked_numbers(t) for x, t in zip(listed, lists["times"].to_pylist())]
    _, at = np.unique(np.concatenate(listed), return_inverse=True)
    n = np.bincount(at, np.concatenate(times))[at]
    ends = np.cumsum([len(x) for x in listed])
    out = [(b, p, packed_numbers(n[e - len(x) : e])) for b, p, x, e in zip(lists["batch"].to_pylist(), lists["part"].to_pylist(), listed, ends) if b is not None]
    batch, part, counts = zip(*out) if out else ((), (), ())
    return pa.table({"batch": pa.array(batch, pa.int64()), "part": pa.array(part, pa.int64()), "counts": pa.array(counts, pa.binary())})


def merged_lists(lists: pa.Table) -> pa.Table:
    """All lists of one range as a single one."""
    listed = [np.cumsum(unpacked_numbers(x), dtype=np.uint64) for x in lists["gaps"].to_pylist()]
    distinct, at = np.unique(np.concatenate(listed), return_inverse=True)
    n = np.bincount(at, np.concatenate([unpacked_numbers(t) for t in lists["times"].to_pylist()]))
    columns = [lists["part"].slice(0, 1).combine_chunks(), pa.array([packed_numbers(np.diff(distinct, prepend=np.uint64(0)))]), pa.array([packed_numbers(n)])]
    return pa.table(columns, names=["part", "gaps", "times"])


def size_of(batches: DataFrame) -> tuple[int, int]:
    """The number of words, and the number of ranges for their hashes."""
    total = batches.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    return total, max(min(total // 1000, 1024), total // RANGE_WORDS) + 1


def count_ngrams(corpus: DataFrame, text: str = "text", order: int = 2, batch_bytes: int = 8_000_000) -> DataFrame:
    """How often each run of up to ``order`` words occurs in ``corpus``.

    One row for each range of hashes (``part`` of ``parts``): the hashes in order, as
    gaps, and their counts, both packed; with the corpus's ``total`` of words.
    """
    batches = stored(document_batches(corpus.select(text, F.lit(0).alias("key")), text, "key", batch_bytes), "corpus-batches")
    total, parts = size_of(batches)
    merged = hash_lists(batches, parts, order).drop("batch").groupBy("part").applyInArrow(merged_lists, "part long, gaps binary, times binary")
    return merged.select("*", F.lit(parts).cast("long").alias("parts"), F.lit(total).cast("long").alias("total"), F.lit(order).alias("order"))


def score(docs: DataFrame, corpus: DataFrame, text: str = "text", key: str = "doc_id", batch_bytes: int = 8_000_000, order: int = 2) -> DataFrame:
    """Score every document of ``docs`` under the counts of ``corpus``.

    Returns ``key``, ``n_words``, ``log_score`` (the sum of the natural logarithms
    of all words' scores) and ``mean_log_score`` (per word, NULL without words).
    A word that the corpus lacks scores as if it had been seen once.
    """
    if corpus is not docs:
        return score_by_counts(docs, stored(count_ngrams(corpus, text, order, batch_bytes), "ngram-counts"), text, key, batch_bytes, order)
    batches = stored(document_batches(docs, text, key, batch_bytes), "document-batches")
    total, parts = size_of(batches)
    return finished(batches, hash_lists(batches, parts, order), total, key, order)


def score_by_counts(docs: DataFrame, counts: DataFrame, text: str = "text", key: str = "doc_id", batch_bytes: int = 8_000_000, order: int = 2) -> DataFrame:
    """Like ``score``, under a table that ``count_ngrams`` made with the same ``order``."""
    made = counts.select("parts", "total", "order").first()
    parts, total, counted = made or (1, 0, order)
    if counted != order:
        raise ValueError(f"the counts are of runs of up to {counted} words, not {order}")
    batches = stored(document_batches(docs, text, key, batch_bytes), "document-batches")
    asked = hash_lists(batches, parts, order).withColumn("times", F.lit(None).cast("binary"))
    known = counts.select(F.lit(None).cast("long").alias("batch"), "part", "gaps", "times")
    return finished(batches, asked.unionByName(known), total, key, order)


def finished(batches: DataFrame, lists: DataFrame, total: int, key: str, order: int) -> DataFrame:
    """The scores of all documents in ``batches``, by the counts that ``lists`` add up to."""
    answers = lists.groupBy("part").applyInArrow(corpus_counts, "batch long, part long, counts binary")
    log_total, back = float(np.log(max(total, 1))), float(np.log(BACKOFF))
    schema = StructType([StructField(key, batches.schema["keys"].dataType.elementType)]).add("n_words", "long").add("log_score", "double")

    def finish(batch: pa.Table, counts: pa.Table) -> pa.Table:
        lengths = batch["lengths"].combine_chunks().flatten().to_numpy()
        grams, ends = hashes(batch["size"][0].as_py(), batch["words"][0].as_py(), lengths, order)
        _, at = np.unique(np.concatenate(grams), return_inverse=True)
        n = np.concatenate([np.zeros(0), *map(unpacked_numbers, counts.sort_by("part")["counts"].to_pylist())])[at]
        shorter, *longer = np.split(n, np.cumsum([len(g) for g in grams])[:-1])
        logs = np.log(np.maximum(shorter, 1)) - log_total
        for end, times in zip(ends[1:], longer):
            # Where a run occurs, so does the run without its last word.
            seen = np.log(np.maximum(times, 1)) - np.log(np.maximum(shorter[end - 1], 1))
            logs[end] = np.where(times > 0, seen, back + logs[end])
            shorter = np.zeros(len(logs))
            shorter[end] = times
        sums = np.bincount(np.repeat(np.arange(len(lengths)), lengths), logs, len(lengths))
        return pa.table([batch["keys"].combine_chunks().flatten(), pa.array(lengths), pa.array(sums, pa.float64())], names=schema.names)

    scored = batches.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(finish, schema)
    return scored.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
