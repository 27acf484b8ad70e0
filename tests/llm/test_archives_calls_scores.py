"""Archive conversion, tool-call linking and language-model scores against plain Python versions."""

import json
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playtrail.llm import language_model, tool_calls, web_archives


def arc(version, records):
    """An ARC file of made-up records."""
    block = f"{version} 0 Example\nfields\n".encode()
    more = {1: "", 2: "200 - - 0 x.arc "}[version]
    out = f"filedesc://x.arc 0.0.0.0 20260601 text/plain {more}{len(block)}\n".encode() + block
    for url, body in records:
        out += f"\n{url} 10.0.0.1 20260601101112 text/html {more}{len(body)}\n".encode() + body
    return out


def test_archives_round_trip(spark, tmp_path):
    http = lambda key, body: b"HTTP/1.1 200 OK\r\nKey: %d\r\n\r\n" % key + body
    tricky = b"\r\n\r\nWARC/1.0\r\nhttp://x 1 2 3 4\n\xff\xfe\x00\r\n\r\n"
    bodies = [b"same", tricky, b"", b"same", tricky, b"", b"own", b"same"]
    first = arc(1, [(f"http://a/{i} b", http(i, b)) for i, b in enumerate(bodies)][:4])
    second = arc(2, [(f"http://a/{i}", http(i, b)) for i, b in enumerate(bodies)][4:])
    archives = spark.createDataFrame([(bytearray(second),), (bytearray(first),), (None,), (bytearray(b""),)], "content binary")
    records = web_archives.read_arc(archives).withColumn("key", F.regexp_extract(F.col("http_header").cast("string"), r"Key: (\d+)", 1).cast("long"))
    assert {r.url for r in records.collect()} == {f"http://a/{i}" + " b" * (i < 4) for i in range(8)}
    for least, want in ((0, {3: 0, 7: 0, 4: 1, 5: 2}), (1, {3: 0, 7: 0, 4: 1})):
        web_archives.write_warc(records, f"{tmp_path}/{least}", least_bytes=least)
        got = {r.archive_key: r for r in web_archives.read_warc(spark, f"{tmp_path}/{least}").collect()}
        assert {k: r.refers_to for k, r in got.items() if r.record_type == "revisit"} == want
        for i, body in enumerate(bodies):
            assert (got[i].payload_bytes, got[i].payload_digest) == (len(body), web_archives.sha1(body))
            assert i in want or bytes(got[i].payload) == body
        assert got[0].archived == "2026-06-01T10:11:12Z" and len({r.record_id for r in got.values()}) == 8
    assert [r[5] for r in web_archives.arc_records(first[:-2])] == [False] * 3 + [True]
    with pytest.raises(ValueError, match="no length"):
        list(web_archives.arc_records(first + b"\nbroken header\n"))


def test_look_ups_and_repeated_records(spark, tmp_path):
    """Made-up records: a name look-up, and three equal payloads of which one record is stored twice."""
    page = b"HTTP/1.1 200 OK\r\n\r\nsame"
    data = arc(1, [("http://a/1", page), ("http://a/2", page), ("http://a/2", page), ("dns:a", b"a. 60 IN A 10.0.0.1")])
    records = web_archives.read_arc(spark.createDataFrame([(bytearray(data),)], "content binary"))
    key = F.when(F.col("url") == "dns:a", 9).otherwise(F.substring("url", -1, 1)).cast("long")
    web_archives.write_warc(records.withColumn("key", key), f"{tmp_path}/warc")
    got = sorted((r.archive_key, r.record_type, r.refers_to) for r in web_archives.read_warc(spark, f"{tmp_path}/warc").collect())
    assert got == [(1, "response", None), (2, "revisit", 1), (2, "revisit", 1), (9, "resource", None)]


@pytest.mark.parametrize(
    "schema,good,bad",
    [
        ({"type": ["string", "null"]}, [None, "x"], [1, True]),
        ({"type": "integer", "minimum": 2, "exclusiveMaximum": 5}, [2, 4, 3.0], [1, 5, 2.5, True]),
        ({"minLength": 2, "maxLength": 3, "pattern": "^a"}, ["ab", 7], ["a", "abcd", "ba"]),
        ({"items": {"const": 1}, "minItems": 1, "maxItems": 2}, [[1], [1, 1]], [[], [2], [1, 1, 1], [True]]),
        ({"anyOf": [{"type": "string"}, {"enum": [1, None]}]}, ["a", 1, None], [2, True]),
        ({"properties": {"a": {"type": "number"}}, "additionalProperties": {"type": "null"}}, [{"a": 1, "b": None}, {}], [{"b": 1}, {"a": "x"}]),
    ],
)
def test_schema_keywords(schema, good, bad):
    tool_calls.check_schema(schema, "f")
    assert all(tool_calls.valid(x, schema) for x in good) and not any(tool_calls.valid(x, schema) for x in bad)


def test_single_calls_do_not_end_the_job(spark):
    """Made-up arguments nested far too deeply, next to good ones; and a schema that can't be checked."""
    rows = [(1, i, f"c{i}", "f", "[" * depth + "]" * depth, None) for i, depth in enumerate((1, 600, 900, 100_000))]
    calls = spark.createDataFrame(rows, "conv_id long, turn long, call_id string, name string, arguments string, follows string")
    results = spark.createDataFrame([], "conv_id long, turn long, call_id string, result string")
    got = {r.call_id: r for r in tool_calls.link_calls(calls, results, {"f": {"type": ["array", "null"], "items": {"type": "array"}}}).collect()}
    assert got["c0"].problem == "no_result" and got["c3"].problem == "invalid_json" and all(json.loads(got[c].message)["id"] == c for c in ("c0", "c3"))
    assert len(got) == 4
    with pytest.raises(ValueError, match="patternProperties"):
        tool_calls.link_calls(calls, results, {"f": {"properties": {"a": {"patternProperties": {}}}}})


def test_tool_calls(spark):
    """Made-up calls: a long chain, a cycle, repeats, bad arguments and lone results."""
    ok = '{"b": 1.5, "a": "é"}'
    calls = [(1, i, f"c{i}", "f", ok, f"c{i - 1}") for i in range(40)]
    calls += [(2, 1, "x", "f", ok, "y"), (2, 2, "y", "f", ok, "x"), (3, 1, "r", "f", ok, None), (3, 2, "r", "f", ok, None), (4, 1, "j", "f", "{", None),
              (4, 2, "k", "g", ok, None), (4, 3, "l", "f", '{"b": 1}', "gone"), (4, 4, None, "f", ok, None), (4, 5, "n", "f", '{"a": "x", "b": NaN}', None)]
    results = [(1, 50, f"c{i}", f"r{i}") for i in range(1, 40)] + [(1, 60, "c1", "late"), (9, 1, "q", "alone"), (4, 9, None, None), (3, 3, "r", "fine")]
    schemas = {"f": {"type": "object", "required": ["a"], "properties": {"a": {"type": "string"}, "b": {"type": "number"}}}}
    got = tool_calls.link_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, follows string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, result string"), schemas,
    ).collect()
    assert len(got) == len(calls) + 3
    chain = {r.call_id: r for r in got if r.conv_id == 1 and r.problem != "repeated_result"}
    assert [(r.turn, r.message) for r in got if r.problem == "repeated_result"] == [(60, '{"id":"c1","result":"late"}')]
    assert all(chain[f"c{i}"].level == i for i in range(40))
    assert chain["c1"].message == '{"arguments":{"a":"é","b":1.5},"id":"c1","name":"f","result":"r1"}'
    problems = Counter((r.conv_id, r.call_id, r.problem) for r in got if r.problem)
    assert problems == Counter({
        (1, "c0", "no_result"): 1, (1, "c1", "repeated_result"): 1, (2, "x", "cycle"): 1, (2, "y", "cycle"): 1, (3, "r", "repeated_id"): 1, (4, "j", "invalid_json"): 1,
        (4, "k", "unknown_tool"): 1, (4, "l", "invalid_arguments"): 1, (4, None, "no_result"): 1, (4, "n", "invalid_json"): 1, (9, "q", "no_call"): 1, (4, None, "no_call"): 1,
    })
    assert all(json.loads(r.message) for r in got)


def scores_by_hand(texts, corpus):
    split, counted = ([(t or "").encode().lower().split() for t in x] for x in (texts, corpus))
    one, two = Counter(w for x in counted for w in x), Counter(p for x in counted for p in zip(x, x[1:]))
    total, out = sum(one.values()), []
    share = lambda w: max(one[w], 1) / total
    for x in split:
        s = math.log(share(x[0])) if x else 0.0
        out.append(s + sum(math.log(two[a, b] / one[a] if two[a, b] else 0.4 * share(b)) for a, b in zip(x, x[1:])))
    return out


@pytest.mark.parametrize("batch_bytes", [1, 30, 8_000_000])
def test_language_model_scores(spark, batch_bytes):
    """Made-up texts; the many words that occur once or twice each keep their own counts."""
    texts = [None, "", "a", "zzz", "a b a b c", "A b the c the c d", "the c the c the e", "q r s t u v", "a b"] * 2
    texts += [" ".join(f"w{i * k % 5003}" for i in range(1, 30_000)) for k in (1, 7)] + ["once only here"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, id int")
    for scored, corpus in ((docs, docs), (docs, docs.where("doc_id < 12"))):
        got = {r.doc_id: r for r in language_model.score(scored, corpus, batch_bytes=batch_bytes).collect()}
        assert len(got) == len(texts)
        for i, want in enumerate(scores_by_hand(texts, texts if corpus is docs else texts[:12])):
            assert got[i].log_score == pytest.approx(want, rel=1e-9)
    assert got[0].mean_log_score is None
    assert language_model.score(docs.limit(0), docs.limit(0)).count() == 0


@pytest.mark.parametrize("order", [1, 3, 4])
def test_longer_runs_and_stored_counts(spark, tmp_path, order):
    """Made-up texts of few words, so that runs of every length repeat; the counts are written and read again."""
    rng = random.Random(order)
    texts = [None, "", "a", "a b", *(" ".join(rng.choices("abcde", k=rng.randint(1, 40))) for _ in range(60))]
    split = [(t or "").encode().split() for t in texts]
    counts = Counter(tuple(x[i : i + n]) for x in split[:40] for n in range(1, order + 1) for i in range(len(x) - n + 1))
    total = sum(map(len, split[:40]))

    def word_score(run):
        if len(run) == 1:
            return max(counts[run], 1) / total
        return counts[run] / counts[run[:-1]] if counts[run] else 0.4 * word_score(run[1:])

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    language_model.count_ngrams(docs.where("doc_id < 40"), order=order, batch_bytes=100).write.parquet(f"{tmp_path}/counts")
    stored_counts = spark.read.parquet(f"{tmp_path}/counts")
    got = {r.doc_id: r.log_score for r in language_model.score_by_counts(docs, stored_counts, order=order, batch_bytes=200).collect()}
    for i, x in enumerate(split):
        want = sum(math.log(word_score(tuple(x[max(0, j - order + 1) : j + 1]))) for j in range(len(x)))
        assert got[i] == pytest.approx(want, rel=1e-9), texts[i]
    with pytest.raises(ValueError, match="runs of up to"):
        language_model.score_by_counts(docs, stored_counts, order=order + 1)
