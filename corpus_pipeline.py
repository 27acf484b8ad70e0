"""From raw documents to a training mixture.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written and read again before the next stage, so a failed run can go on from
the last table.  All stages but the last keep the columns of ``docs``.

1. *quality*: drop bad lines, and documents that fail the quality rules.
2. *near_duplicates*: keep one document of each near-duplicate group.
3. *decontamination*: drop documents that hold ten words in a row of a benchmark item,
   and replace whole items of three to nine words by ``[removed]``.  Items of one or two
   words are everyday phrases and stay.
4. *secrets*: replace credentials in the text by ``[secret]``.
5. *mixture*: put the documents in the order of a mixture that lifts small
   sources, with their ``slot`` and ``position``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.llm import decontamination, mixing, near_duplicates, quality_rules, secret_scan
from playtrail.llm.expressions import replace_spans
from playtrail.session import stored
from playtrail.sources.tables import read_table


def with_text(judged: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The original columns out of ``row``, with a new text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return judged.select(*[new.get(c, F.col("row")[c]).alias(c) for c in columns])


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return with_text(quality_rules.judge(docs).where("kept"), docs.columns, F.col("clean_text"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return near_duplicates.without_near_duplicates(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    benchmark = read_table(spark, tables_dir, "benchmark")
    clean = decontamination.find_items(docs, benchmark, whole_only=True).where("n_hit = 0").select("row.*")
    n_words = F.size(F.regexp_extract_all(F.col("text").cast("string"), F.lit(decontamination.WORD.pattern), F.lit(0)))
    found = decontamination.find_items(clean, benchmark.where(n_words.between(3, 9)))
    # The mark is a word, so what stood around an item can't make up another one.
    return with_text(found, docs.columns, replace_spans(F.col("row.text"), F.col("spans"), "[removed]"))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    found = secret_scan.find_secrets(docs).withColumn("clean", replace_spans(F.col("row.text"), F.col("spans"), "[secret]"))
    return with_text(found, docs.columns, F.col("clean"))


def mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    placed = mixing.mix(docs)
    # The place in the mixture stands in for a document's own columns of these names.
    own = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in ("slot", "position")]
    return placed.select(*own, "slot", "position").orderBy("position")


STAGES = [
    ("quality", quality),
    ("near_duplicates", one_of_each_group),
    ("decontamination", decontaminated),
    ("secrets", without_secrets),
    ("mixture", mixture),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the documents through all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
