"""The corpus pipeline, stage by stage."""

from corpus_pipeline import STAGES, run


def test_stages_keep_clean_documents(spark, tmp_path):
    """Made-up documents: two near copies, a leaked test item, a short one, a made-up credential, a menu and clean ones."""
    words = lambda k, n=80: " ".join(f"w{k}x{i}" + "." * (i % 9 == 8) for i in range(n))
    item = "the quick brown fox jumps over the lazy dog while eleven cats watch"
    texts = [words(i) for i in range(8)]
    texts += [texts[0] + " end.", words(20) + f" {item}. " + words(21), words(22) + ' token = "abcdef123456".', "a | b | c | d | e | f\n" * 30, None, ""]
    texts += [words(23) + " Seven grey owls, sang. " + words(24)]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, "seven grey owls sang"), (3, "w1x1 w1x2")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in run(spark, str(tmp_path)).collect()}
    assert set(got) == {0, 1, 2, 3, 4, 5, 6, 7, 10, 14}
    assert got[14].text == texts[14].replace("Seven grey owls, sang", "[removed]")
    assert "abcdef123456" not in got[10].text and "[secret]" in got[10].text
    assert all(got[i].text == texts[i] and got[i].n_chars == len(texts[i]) for i in range(8))
    empty = spark.createDataFrame([], schema)
    for _, stage in STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0


def test_own_columns_named_like_places(spark):
    docs = spark.createDataFrame([(i, "a", i, 0) for i in range(5)], "doc_id long, source string, Position long, slot int")
    got = dict(STAGES)["mixture"](spark, docs, "").collect()
    assert sorted(r.doc_id for r in got) == list(range(5)) and got[0].asDict().keys() == {"doc_id", "source", "slot", "position"}
