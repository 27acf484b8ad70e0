"""Benchmark decontamination: find test items inside training documents.

Words are runs of letters, digits and non-ASCII characters, in lower case.
Every ten consecutive words of a test item make a window; an item of fewer
words is one window.  The set of windows goes to all workers, which slide over
each document, look up a rolling hash of the words and compare the words
themselves where it hits.  Documents don't move, so hot sources and groups of
copies cost nothing extra.

The window set is only broadcast in blocks of items of a bounded total length;
a larger benchmark takes one pass over the documents for each block.

Null text has no words and no hits.  Items without words match nothing, and
items without an id are ignored.  Repeated items and documents are handled each
by itself; an empty benchmark leaves every document clean.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.llm.batches import with_text_results
from playtrail.session import stored

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Bytes of words in lower case; all others become spaces.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
STEP = np.uint64(0x9E3779B97F4A7C15)
SLOTS = 1 << 20

SPANS = "array<struct<start:int,end:int,first_word:int,last_word:int>>"
FIELDS = f"n_words long, items array<long>, spans {SPANS}"


class Windows:
    """The windows of a block of test items, for looking them up in documents."""

    def __init__(self, items: list[tuple[int, str]], width: int, whole_only: bool):
        self.vocabulary: dict[bytes, int] = {}
        self.items: dict[tuple[int, ...], set[int]] = {}
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in text.encode().translate(FOLD).split()]
            if not ids or (whole_only and len(ids) < width):
                continue
            for i in range(max(1, len(ids) - width + 1)):
                self.items.setdefault(tuple(ids[i : i + width]), set()).add(item)
        self.lengths = sorted({len(w) for w in self.items})
        self.filled = {n: np.zeros(SLOTS, bool) for n in self.lengths}
        for window in self.items:
            self.filled[len(window)][self.slots(np.array(window, np.uint64), len(window))] = True

    @staticmethod
    def slots(ids: np.ndarray, length: int) -> np.ndarray:
        """A slot for each run of ``length`` ids, from a rolling hash."""
        n = len(ids) - length + 1
        mixed = np.zeros(n, np.uint64)
        for k in range(length):
            mixed = (mixed + ids[k : k + n]) * STEP
        return (mixed >> np.uint64(44)).astype(np.int64)

    def find(self, text: bytes | None) -> tuple:
        """Word count, item ids and hit spans of one document: in code points, and in words."""
        words = (text or b"").translate(FOLD).split()
        known = [self.vocabulary.get(w, 0) for w in words]
        ids = np.array(known, np.uint64)
        edges, found = None, set()
        for length in self.lengths:
            if length > len(known):
                break
            for i in np.flatnonzero(self.filled[length][self.slots(ids, length)]).tolist():
                items = self.items.get(tuple(known[i : i + length]))
                if items:
                    found |= items
                    edges = np.zeros(len(known) + 1, int) if edges is None else edges
                    edges[i] += 1
                    edges[i + length] -= 1
        if edges is None:
            return len(words), [], []
        hit = np.cumsum(edges[:-1]) > 0
        places = [m.span() for m in WORD.finditer(text.decode())]
        first = np.flatnonzero(hit & ~np.r_[False, hit[:-1]])
        last = np.flatnonzero(hit & ~np.r_[hit[1:], False])
        spans = [
            {"start": places[a][0], "end": places[b][1], "first_word": a, "last_word": b}
            for a, b in zip(first.tolist(), last.tolist())
        ]
        return len(words), sorted(found), spans


def find_items(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    width: int = 10,
    whole_only: bool = False,
    block_chars: int = 20_000_000,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Look for every window of every test item in every document.

    Returns ``row`` (the columns in ``carry``, all by default), ``n_words``,
    ``n_hit`` (words inside any window), ``items`` (ids of items found) and
    ``spans`` (where).  ``whole_only`` leaves out items of fewer than ``width``
    words, which may be everyday phrases.
    """
    items = benchmark.select(F.col(item).cast("long").alias("item"), F.col("text").cast("string").alias("text")).dropna()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // block_chars + 1

    def scan(source: DataFrame, column: str, k: int, keep: Sequence[str] | None) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()
        windows = docs.sparkSession.sparkContext.broadcast(Windows([tuple(r) for r in part], width, whole_only))
        return with_text_results(source, column, lambda t: windows.value.find(t), FIELDS, keep)

    found = scan(docs, text, 0, carry if blocks == 1 else None)
    for k in range(1, blocks):
        # Stored after each block, so that workers hold one block's windows at a time.
        both = scan(stored(found, "benchmark-block"), f"row.{text}", k, None)
        found = both.select(
            "row.row", "n_words",
            F.array_sort(F.array_distinct(F.concat("row.items", "items"))).alias("items"),
            F.array_sort(F.concat("row.spans", "spans")).alias("spans"),
        )
    row = F.struct(*[F.col("row")[c].alias(c) for c in carry]).alias("row") if carry and blocks > 1 else F.col("row")
    return found.select(row, "n_words", words_covered(F.col("spans")).alias("n_hit"), "items", "spans")


def words_covered(spans: Column) -> Column:
    """How many words lie inside any of the spans, which are in order and may overlap."""
    start = F.struct(F.lit(0).alias("next"), F.lit(0).cast("long").alias("n"))

    def step(state: Column, span: Column) -> Column:
        begin, end = F.greatest(span["first_word"], state["next"]), span["last_word"] + 1
        return F.struct(F.greatest(end, state["next"]).alias("next"), (state["n"] + F.greatest(end - begin, F.lit(0))).alias("n"))

    return F.aggregate(spans, start, step)["n"]
