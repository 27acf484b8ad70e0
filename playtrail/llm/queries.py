"""The text operators over whole tables: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.llm import centroids, decontamination, language_id, language_model, mixing, near_duplicates, quality_rules, quality_votes, resampling, secret_scan, url_rules
from playtrail.sources.tables import read_table

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    return quality_rules.judge(read_table(spark, tables_dir, "documents")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_chars"
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents")).select("row.doc_id", "spans")
    count = lambda rank: F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("bigint")
    known = F.filter("spans", lambda s: s["rank"] < 3)
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(secret_scan.span_list(known), 256).alias("base_sha256"), secret_scan.span_list(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule and verdict for every page's url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    urls = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(urls, rules).select("row.page_id", "host", "path", "rule", "verdict")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The test items that each document contains, and how many of its words they cover."""
    found = decontamination.find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), carry=["doc_id"])
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by shared word pairs."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), width=2).select("doc_id", "n_shingles", "component_id", "kept")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a mixture that lifts small sources."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source")
    return mixing.mix(docs).select("row.doc_id", "row.source", "slot", "position").orderBy("position")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = lambda key: F.crc32(F.col(key).cast("string")) % 5 == 0
    return language_id.identify(docs, ~held_out("doc_id")).select("row.doc_id", held_out("row.doc_id").alias("held_out"), "lang_pred", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a language model of all documents."""
    docs = read_table(spark, tables_dir, "documents")
    return language_model.score(docs, docs)


def target_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document resembles the benchmark's texts, and the twentieth of them that is drawn."""
    docs, target = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return resampling.resample(docs, target, carry=["doc_id"]).select("row.doc_id", "n_features", "weight", "score", "rank")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding."""
    return centroids.cluster(read_table(spark, tables_dir, "embeddings"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = quality_votes.score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
