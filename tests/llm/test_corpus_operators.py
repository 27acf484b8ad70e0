"""Decontamination, near duplicates, mixing and language identification against plain Python versions."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from playtrail.llm import components, decontamination, language_id, mixing, near_duplicates, queries
from playtrail.sources.tables import read_table

BENCH_WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lower_ascii(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def hits_by_hand(text, items, width=10):
    words, hit, found = BENCH_WORD.findall(lower_ascii(text)), set(), set()
    for item, other in items:
        theirs = BENCH_WORD.findall(lower_ascii(other))
        for i in range(max(1, len(theirs) - width + 1) if theirs else 0):
            w = theirs[i : i + width]
            for j in range(len(words) - len(w) + 1):
                if words[j] == w[0] and words[j : j + len(w)] == w:
                    hit |= set(range(j, j + len(w)))
                    found.add(item)
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_chars", [20_000_000, 90])
def test_benchmark_hits(spark, block_chars):
    """Made-up items and texts: short items, overlaps, wide characters, nulls, repeats."""
    ten = "one two three four five six seven eight nine ten"
    items = [(1, ten), (2, ten + " eleven"), (2, ten), (3, "Été 99"), (4, None), (5, "!?"), (6, "zz zz zz"), (None, "one"), (7, "six seven eight nine ten eleven twelve a b c d")]
    texts = [None, "", "x", ten.upper(), f"so, {ten} eleven twelve a b c d", "É été-99! été 98", "zz zz zz zz", "zz\x00zz", "one two three", f"{ten}\n{ten}"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts * 2)], "doc_id long, text string, items int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    known = [x for x in items if x[0] is not None]
    got = decontamination.find_items(docs, bench, block_chars=block_chars).collect()
    assert len(got) == len(texts) * 2
    for r in got:
        assert (r.n_words, r.n_hit, r["items"]) == hits_by_hand(r.row.text, known), r.row.text
        if r["items"]:
            assert hits_by_hand(" ".join(r.row.text[s.start : s.end] for s in r.spans), known)[2] == r["items"]


def test_benchmark_hit_query(spark, sf01):
    items = [tuple(r) for r in read_table(spark, sf01, "benchmark").collect()]
    texts = {r.doc_id: r.text for r in read_table(spark, sf01, "documents").collect()}
    got = queries.benchmark_hits(spark, sf01).collect()
    assert len(got) == len(texts) and any(r.contaminated for r in got)
    for r in got[::10] + [r for r in got if r.contaminated]:
        n_words, n_hit, found = hits_by_hand(texts[r.doc_id], items)
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        assert tuple(r)[1:] == (n_words, n_hit, len(found), digest, n_hit > 0)


def shingle_set(text, width):
    words = re.findall("[^\x20\x09-\x0d]+", lower_ascii(text))
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def groups_by_hand(docs, width):
    sets = [shingle_set(t, width) for _, t in docs]
    parent = list(range(len(docs)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in combinations(range(len(docs)), 2):
        a, b = sets[i], sets[j]
        if a and b and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)):
            shared = len(a & b)
            if 100 * shared >= 80 * (len(a) + len(b) - shared):
                parent[root(i)] = root(j)
    least = defaultdict(list)
    for i, (key, _) in enumerate(docs):
        least[root(i)].append(key)
    return [(key, len(sets[i]), min(least[root(i)])) for i, (key, _) in enumerate(docs)]


def test_near_duplicate_query(spark, odd):
    docs = [(r.doc_id, r.text) for r in read_table(spark, odd, "documents").collect()]
    got = queries.near_duplicate_groups(spark, odd).collect()
    assert sorted(tuple(r)[:3] for r in got) == sorted(groups_by_hand(docs, 2))


def test_near_duplicates_of_a_large_family(spark):
    """Copies with ever more edits, compared in one task and in many blocks."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(60)]
    texts = [None, "", " ", "one", "ONE ", "two", "a b", "a b c"]
    for n in range(160):
        words = list(base)
        for i in rng.sample(range(60), rng.randint(0, 9)):
            words[i] = f"e{rng.randint(0, 99)}"
        texts.append(" ".join(words))
    rows = list(enumerate(texts + texts[:40]))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, node int")
    for width, sizes in ((2, {}), (2, {"bucket_docs": 30, "family_shingles": 2000}), (5, {})):
        want = sorted(groups_by_hand(rows, width))
        got = near_duplicates.near_duplicates(docs, width=width, **sizes).collect()
        assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    left = near_duplicates.without_near_duplicates(docs.unionByName(docs))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({x[2] for x in want})
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_large_groups_are_compared_by_representatives(spark):
    """One group of 1,000 members: 980 alike, 10 pairs apart, cut into 21 blocks."""
    kinds = [0] * 980 + [1 + i // 2 for i in range(20)]
    members = spark.createDataFrame([(i, 7, k) for i, k in enumerate(kinds)], "node long, key int, kind int")
    compared = []

    def links(cells):
        rows = cells.select("cell", "node", "kind").collect()
        compared.append(len(rows))
        first = {}
        found = [(first.setdefault((r.cell, r.kind), r.node), r.node) for r in rows]
        return spark.createDataFrame(found, "a long, b long")

    got = near_duplicates.linked_groups(members, "key", F.lit(1), 50, 1000, links).collect()
    assert {r.node: r.component for r in got} == {i: kinds.index(k) for i, k in enumerate(kinds)}
    # All pairs of blocks would take 21 copies of every member each time.
    assert len(compared) == 2 and sum(compared) < 5000


def test_components_of_long_chains(spark):
    chain = [(i, i + 1) for i in range(0, 90)] + [(200, 150), (150, 170), (300, 300)] + [(400, 401 + i) for i in range(50)]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(91)} | {150: 150, 170: 150, 200: 150} | {i: 400 for i in range(400, 451)}


@pytest.mark.parametrize("n_sources", [1, 2, 3, 20, 1000])
def test_sources_stray_less_than_one_block_from_given_weights(n_sources):
    rng = random.Random(n_sources)
    for power in (0, 1, 6):
        weights = [rng.random() ** power + 1e-3 for _ in range(n_sources)]
        weights[0] = sum(weights)  # half of all
        length, whole = 4000, sum(weights)
        slots = mixing.fair_slots([length] * n_sources, weights) if n_sources < 4 else mixing.fair_slots([int(length * w / whole) + 2 for w in weights], weights)
        assert sorted(x for own in slots for x in own) == list(range(sum(map(len, slots))))
        first_out = min(own[-1] for own in slots)
        for own, w in zip(slots, weights):
            # Before its k-th block a source has had k - 1 of them, and then k.
            assert all(abs(k - slot * w / whole) < 1 and abs(k + 1 - (slot + 1) * w / whole) < 1 for k, slot in enumerate(own) if slot <= first_out)


def test_others_share_the_weight_of_a_source_that_ran_out():
    a, b, c = mixing.fair_slots([1000, 1000, 10], [1, 3, 4])
    assert c[-1] == pytest.approx(20, abs=2)
    later = [x for x in b if 100 <= x < 900]
    assert len(later) == pytest.approx(600, abs=2) and max(a + b) == 2009


def test_mixture_keeps_every_row_and_the_weights(spark):
    sizes = {"a": 700, "b": 90, None: 33, "": 7, "c": 1, "late": 25}
    rows = [(i, s, 0) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, source string, slot int")
    weights = {"a": 0.5, "b": 0.3, "": 0.15, "c": 0.05, "late": 0.0, "absent": 1.0}
    got = mixing.mix(docs, weights, block_docs=4, group_docs=50).orderBy("position").collect()
    assert Counter(r.row.doc_id for r in got) == Counter(r[0] for r in rows + rows[:5])
    assert len({r.position for r in got}) == len(got)
    first = Counter(r.row.source or "" for r in got if 1 <= r.slot < 38)
    assert abs(first["a"] - 4 * 37 * 0.5) <= 8 and abs(first["b"] - 4 * 37 * 0.3) <= 8
    assert {r.row.source for r in got[-25:]} == {"late"}
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mixture_of_many_sources(spark):
    """A heavy source keeps half of the slots beside a thousand others, in blocks that grow and with a plain join, too."""
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "heavy").otherwise(F.concat(F.lit("s"), F.col("id") % 2000)).alias("source"))
    weights = {"heavy": 0.5} | {f"s{i}": 0.0005 for i in range(1, 2000, 2)}
    for sizes in ({"block_docs": 3}, {"block_docs": 1, "most_blocks": 900}):
        got = mixing.mix(docs, weights, **sizes).select("row.doc_id", "row.source", "slot", "position").collect()
        assert len({r.position for r in got}) == len({r.doc_id for r in got}) == 30_000
        heavy = sorted({r.slot for r in got if r.source == "heavy"})
        assert all(abs(k + 1 - (slot + 1) / 2) < 1 for k, slot in enumerate(heavy[:400]))


def test_languages_of_held_out_documents(spark, sf01):
    truth = {r.doc_id: (r.lang, r.text) for r in read_table(spark, sf01, "documents").collect()}
    got = queries.document_languages(spark, sf01).collect()
    assert len(got) == len(truth)
    held = [(r.lang_pred, truth[r.doc_id][0]) for r in got if r.held_out and r.lang_pred != "und"]
    assert sum(a == b for a, b in held) > 0.97 * len(held) > 100
    assert all(0 <= r.score <= 1 for r in got)
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in truth[r.doc_id][1] or "")) for r in got)


def test_languages_without_anything_to_learn(spark):
    docs = spark.createDataFrame([(1, "abc", None), (2, None, "en"), (3, "", "en")], "doc_id long, text string, lang string")
    got = language_id.identify(docs, F.lit(True)).collect()
    assert [(r.lang_pred, r.score) for r in got] == [("und", 0.0)] * 3
