"""Quality rules, secret scan and url rules against plain Python versions."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playtrail.llm import queries, quality_rules, secret_scan, url_rules
from playtrail.llm.expressions import replace_spans
from playtrail.sources.tables import read_table

SPACE = re.compile("[^\x20\x09-\x0d]+")


def quality_by_hand(text):
    text = text or ""
    words = SPACE.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    hit = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if SPACE.search(x)]
    return (
        len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(hit),
        len(words) < 50 or 100 * len(hit) > 50 * len(words),
    )


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up texts: null, empty, separators only, repeats, wide characters."""
    texts = [None, "", " ", "\n\n", "\x0b\x1c\u00a0 a", "a a a a a", "x y z x y z x y", "one", "😀 secret=😀abc token:abcdef1", "\n a\n a\nb\n\nb",
             "a b c d " * 30, "token:token:abcdefgh", "PassWord = \"hunter22\" api-key: zzz apikey='qwerty.1'", "AKIA" + "Z" * 15 + " AKIA" + "Q1" * 9,
             "secret= ==abcdef 0123456789abcdef0123456789abcdef\nfeedface" * 2]
    return spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")


def test_quality_counts(spark, odd, odd_docs):
    for docs in (odd_docs, read_table(spark, odd, "documents")):
        got = quality_rules.judge(docs).select(
            "row.text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
        ).collect()
        assert len(got) == docs.count()
        for text, *counts, kept in got:
            assert tuple(counts) == quality_by_hand(text), text
            assert not (kept and counts[-1])


def test_quality_keeps_clean_text_and_drops_menus(spark):
    prose = "The town lay by the river and many boats went up and down.\n" + "\n".join(f"Day{i} was calm{i}, and boat{i} came{i} home{i}." for i in range(9))
    menu = "\n".join(f"Home{i} | News{i} | Sport{i} | Weather{i} | Contact{i} | Help{i}" for i in range(12))
    docs = spark.createDataFrame([(1, "A heading\n" + prose), (2, menu), (3, prose + "\n" + menu.split("\n")[0])], "doc_id long, text string")
    got = {r.doc_id: r for r in quality_rules.judge(docs).select("row.doc_id", "kept", "clean_text").collect()}
    assert got[1].kept and got[1].clean_text == "A heading\n" + prose
    assert not got[2].kept
    assert got[3].kept and "|" not in got[3].clean_text
    assert quality_rules.judge(docs.limit(0)).count() == 0


def secrets_by_hand(text):
    text = text or ""
    found = []
    for m in re.finditer(r"((?:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", text, re.I | re.A):
        if len(m[2]) >= 6:
            found.append((m.start(), 0, m.end()))
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_known_secrets(spark, odd, odd_docs):
    for docs in (odd_docs, read_table(spark, odd, "documents")):
        for text, spans in secret_scan.find_secrets(docs).select("row.text", "spans").collect():
            assert [(s.start, s.rank, s.end) for s in spans if s.rank < 3] == secrets_by_hand(text), text
            assert all((text or "")[s.start : s.end] == s.text for s in spans)


def test_secret_query_digest(spark, odd):
    texts = {r.doc_id: r.text for r in read_table(spark, odd, "documents").collect()}
    for r in queries.secret_spans(spark, odd).collect():
        want = ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in secrets_by_hand(texts[r.doc_id]))
        assert r.base_sha256 == hashlib.sha256(want.encode()).hexdigest()


def test_random_tokens_are_found_and_words_are_not(spark):
    import base64
    import random

    rng = random.Random(5)  # made-up keys and made-up identifiers
    keys = [base64.b64encode(rng.randbytes(48)).decode().replace("=", "") for _ in range(40)]
    parts = "the configuration service returns every available connection before closing remote handles".split()
    names = ["_".join(rng.choices(parts, k=6)) for _ in range(400)] + ["a" * 30, "ab" * 20, "https" * 6]
    docs = spark.createDataFrame([(i, f"see {t} here") for i, t in enumerate(keys + names)], "doc_id long, text string")
    got = {r.doc_id: r.spans for r in secret_scan.find_secrets(docs).select("row.doc_id", "spans").collect()}
    assert sum(len(got[i]) == 1 and got[i][0].text == k for i, k in enumerate(keys)) >= 36
    assert sum(bool(got[i]) for i in range(len(keys), len(got))) <= 4


def test_redacted_text(spark):
    docs = spark.createDataFrame([(1, "a token=abcdef12 b secret: 0123456789abcdef01234567 é"), (2, None), (3, "plain")], "doc_id long, text string")
    got = secret_scan.find_secrets(docs).select("row.doc_id", replace_spans(F.col("row.text"), F.col("spans"), "[secret]").alias("t")).collect()
    assert {r.doc_id: r.t for r in got} == {1: "a [secret] b [secret] é", 2: None, 3: "plain"}


def verdict_by_hand(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host) :])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h) + len(p), h + p, v) for h, p, v in rules if path.startswith(p) and (host == h or host.endswith("." + h))]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_url_rules(spark, odd):
    urls = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/x?y#z", "http://xexample.com/en/", "http://a.b.example.com/en", "x://com/", "x://com",
            "x://net/fr/", "x://.net/fr/", "x://a.net./fr/", "a://b://c.com/", "http://example.com/en/\nq", "x://com-x.com/", "http://é.example.com/en/1"]
    rows = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls * 2)], "page_id long, url string, host string")
    more = queries.URL_RULES + [("b.example.com", "/en", "block"), ("org", "", "block"), ("a.example.org", "/x", "allow"), ("com-x.com", "/", "block")]
    for pages in (rows, read_table(spark, odd, "pages")):
        for rules in (queries.URL_RULES, more):
            table = spark.createDataFrame(rules, "host string, path string, verdict string")
            got = url_rules.judge_urls(pages, table).select("row.url", "host", "path", "rule", "verdict").collect()
            assert len(got) == pages.count()
            for url, *rest in got:
                assert tuple(rest) == verdict_by_hand(url, rules), url
    assert {r.verdict for r in url_rules.judge_urls(rows, table.limit(0)).collect()} == {"allow"}


@pytest.mark.parametrize("length", [20, 24, 32, 40])
def test_few_random_keys_among_text(spark, length):
    """Made-up keys of every encoding, one to a hundred long tokens of ordinary text, names and numbers."""
    rng = random.Random(length)
    ordinary = "the people of this region have often used simple tools for work and trade Since then many new houses were built near rivers".split()
    glue = lambda mark: mark.join(rng.choice(ordinary) for _ in range(12))[:length]
    plain = [glue(m) for m in ("", "-", "_", "/") for _ in range(1500)] + ["".join(rng.choices("0123456789", k=length)) for _ in range(1500)]
    plain += [glue("").upper() for _ in range(1500)] + [(glue("-")[: length - 5] + "-2026") for _ in range(1000)]
    keys = {a: ["".join(rng.choices(a, k=length)) for _ in range(15)] for a, _ in secret_scan.ENCODINGS}
    docs = spark.createDataFrame([(t,) for t in [*plain, *(k for x in keys.values() for k in x)]], "text string")
    rows = secret_scan.find_secrets(docs).where("size(spans) > 0").select("row.text", "spans").collect()
    found, by_chance = {r.text for r in rows}, {r.text for r in rows if r.spans[0].rank == 3}
    for alphabet, made in keys.items():
        assert len(found & set(made)) >= 11, alphabet
    assert len(by_chance & set(plain)) <= 3


def test_many_nested_url_rules(spark):
    """Made-up rules that nest in hosts and in paths, far more of them than tasks, and one path that most urls share."""
    rng = random.Random(3)
    host = lambda: ".".join(rng.choices(["a", "b", "a-b", "é", ""], k=rng.randint(1, 4)))
    path = lambda: rng.choice(["", "/", "/"]) + "".join(rng.choices(["x", "x/", "y", "é", "\U0010ffff"], k=rng.randint(0, 5)))
    verdicts = {(host(), path()): rng.choice(["allow", "block"]) for _ in range(1500)}
    rules = [(h, p, v) for (h, p), v in verdicts.items() if h]
    urls = [f"http://{host()}/{path()[1:]}" for _ in range(1500)] + [f"http://{host()}/?{i}" for i in range(1500)]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    unusable = [("a/b", "", "block"), ("", "/", "block"), (None, "/", "block"), ("a", None, "allow")]
    table = spark.createDataFrame(rules + unusable, "host string, path string, verdict string")
    if ("a", "") not in verdicts:
        rules.append(("a", "", "allow"))
    got = url_rules.judge_urls(pages, table).select("row.url", "host", "path", "rule", "verdict").collect()
    assert len(got) == len(urls)
    by_length = lambda r: (len(r[0]) + len(r[1]), len(r[0]))
    for url, host_, path_, rule, verdict in got:
        fits = [r for r in rules if path_.startswith(r[1]) and (host_ == r[0] or host_.endswith("." + r[0]))]
        best = max(fits, key=by_length, default=None)
        assert (rule, verdict) == ((best[0] + best[1], best[2]) if best else (None, "allow")), url


def test_each_randomness_test_counts(spark):
    """Made-up keys, and the same ones with their letters in another order: as unlike text as before, but less random."""
    rng = random.Random(8)

    def rearranged(key, order):
        letters = iter(order(sorted(c for c in key if c.isalpha())))
        return "".join(next(letters) if c.isalpha() else c for c in key)

    turning = lambda x: [c for pair in zip(x[: len(x) // 2], x[len(x) // 2 :]) for c in pair] + x[-1:]
    keys = ["".join(rng.choices("0123abcdefghijklmnop", k=80)) for _ in range(20)]
    made = {"key": keys, "sorted": [rearranged(k, list) for k in keys], "turning": [rearranged(k, turning) for k in keys], "uneven": [k[:4] * 20 for k in keys]}
    tokens = spark.createDataFrame([(kind, t) for kind, x in made.items() for t in x], "kind string, token string")
    tested = tokens.select("kind", secret_scan.test_token(F.col("token"))["p"].alias("p")).groupBy("kind").agg(F.percentile_approx("p", 0.5).alias("p"))
    p = {r.kind: r.p for r in tested.collect()}
    assert p["key"] < 1e-10 and all(p[kind] > 10 * p["key"] for kind in made if kind != "key"), p
