"""Language identification by sparse multinomial logistic regression.

Texts become TF-IDF weights of hashed letter n-grams (one to three letters, in
lower case, with word edges).  Document frequencies count all documents that
may be learned from.  The weights are fitted with follow-the-regularised-leader
and an elastic-net penalty on a bounded random sample, at most about
``per_language`` documents of each language, whose n-gram counts go to the
driver.  A part of the sample is held back to find the temperature that makes
the scores honest probabilities.

Null texts and texts without a letter are ``und`` with score 0.  So is every
text if there is nothing to learn from.  Texts are used whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.llm.batches import with_text_results

BITS = 15
SIZE = 1 << BITS
#: Odd numbers that spread up to three letters over 64 bits.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_counts(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram slots that occur in a text, and how often."""
    codes = np.frombuffer((text or b"").decode("utf-8", "replace").lower().encode("utf-32-le"), np.uint32)
    codes = np.where(letters()[codes], codes, 0).astype(np.uint64)
    if not codes.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edged = np.r_[np.uint64(0), codes, np.uint64(0)]
    one, two = edged * MIX[0], edged[:-1] * MIX[0] + edged[1:] * MIX[1]
    three = two[:-1] + edged[2:] * MIX[2]
    grams = (one[edged > 0], two[(edged[:-1] > 0) | (edged[1:] > 0)], three[edged[1:-1] > 0])
    counts = np.bincount((np.concatenate(grams) >> np.uint64(64 - BITS)).astype(np.int64), minlength=SIZE)
    found = np.flatnonzero(counts)
    return found, counts[found]


def tf_idf(found: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = np.log1p(counts) * idf[found]
    return x / (np.linalg.norm(x) or 1)


def document_frequencies(docs: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """In how many texts each n-gram slot occurs, and the number of texts with a letter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SIZE + 1, np.int64)
        for batch in batches:
            for value in batch.column(0):
                found, _ = ngram_counts(value.as_py())
                seen[found] += 1
                seen[SIZE] += len(found) > 0
        slots = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(seen[slots])], names=["slot", "n"])

    parts = docs.select(docs[text].cast("string").cast("binary").alias("text")).mapInArrow(count, "slot long, n long")
    seen = np.zeros(SIZE + 1, np.int64)
    for slot, n in parts.groupBy("slot").agg(F.sum("n")).collect():
        seen[slot] = n
    return seen[:SIZE], int(seen[SIZE])


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_labels: int, passes: int = 3,
        rate: float = 0.5, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Follow-the-regularised-leader: each weight is the best answer to all gradients so far."""
    pull, squares = np.zeros((SIZE, n_labels)), np.zeros((SIZE, n_labels))

    def solve(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, -(z - np.sign(z) * l1) / ((1 + np.sqrt(n)) / rate + l2), 0)

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            found, x = rows[i]
            z, n = pull[found], squares[found]
            w = solve(z, n)
            error = softmax(x @ w)
            error[labels[i]] -= 1
            slope = np.outer(x, error)
            grown = n + slope**2
            pull[found] = z + slope - (np.sqrt(grown) - np.sqrt(n)) / rate * w
            squares[found] = grown
    return solve(pull, squares)


def best_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the held-back labels are likeliest."""
    tried = np.geomspace(0.02, 10, 60)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def identify(docs: DataFrame, learn: Column, text: str = "text", lang: str = "lang", key: str = "doc_id", per_language: int = 1000) -> DataFrame:
    """Predict the language of every document.

    ``learn`` says which rows may be learned from; those with a null language
    are left out.  Returns ``row`` with ``key`` alone, ``lang_pred`` and
    ``score``, the calibrated probability of the prediction.
    """
    known = docs.where(learn & docs[lang].isNotNull() & docs[text].isNotNull())
    sizes = dict(map(tuple, known.groupBy(lang).count().collect()))
    seen, n_docs = document_frequencies(known, text)
    idf = np.log((1 + n_docs) / (1 + seen)) + 1
    names, weights, heat = sorted(sizes), np.zeros((SIZE, max(1, len(sizes)))), 1.0
    if names:
        share = F.create_map(*[F.lit(x) for s, n in sizes.items() for x in (s, per_language / n)])
        draw = F.pmod(F.xxhash64(known[key], known[text]), F.lit(1_000_003)) / 1_000_003
        sample = with_text_results(known.where(draw < share[known[lang]]), text, _packed_counts, "found binary, counts binary", [lang])
        labels, rows = [], []
        for row, found, counts in sample.collect():
            found, counts = np.frombuffer(found, np.uint16).astype(np.int64), np.frombuffer(counts, np.uint32)
            if len(found):
                labels.append(names.index(row[0]))
                rows.append((found, tf_idf(found, counts, idf)))
        labels = np.array(labels, int)
        shuffled = np.random.default_rng(1).permutation(len(rows))
        used, held = np.split(shuffled, [-(-len(rows) * 4 // 5)])
        if len(used):
            weights = fit([rows[i] for i in used], labels[used], len(names))
        else:
            names = []
        if len(held):
            heat = best_temperature(np.array([rows[i][1] @ weights[rows[i][0]] for i in held]), labels[held])
    model = docs.sparkSession.sparkContext.broadcast((names, weights.astype(np.float32), idf.astype(np.float32), heat))

    def predict(value: bytes | None) -> tuple[str, float]:
        names, weights, idf, heat = model.value
        found, counts = ngram_counts(value)
        if not names or not len(found):
            return "und", 0.0
        chances = softmax((tf_idf(found, counts, idf) @ weights[found]).astype(float) / heat)
        best = int(chances.argmax())
        return names[best], float(chances[best])

    return with_text_results(docs, text, predict, "lang_pred string, score double", [key])


def _packed_counts(text: bytes | None) -> tuple[bytes, bytes]:
    found, counts = ngram_counts(text)
    return found.astype(np.uint16).tobytes(), counts.astype(np.uint32).tobytes()
