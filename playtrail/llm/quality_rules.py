"""Line-first quality rules: drop bad lines, then reject documents that lose too much.

Each line is judged by itself.  It fails as

- *navigation*: three or more separators (``|``, ``>``, bullets) between its words;
- *noise*: more than one symbol or more than one ``!`` for every two words;
- *unpunctuated*: twelve or more words without any sentence mark;
- *boilerplate*: a short line with a notice that sites repeat (cookies, rights, scripts).

Blank lines and headings pass.  A document is rejected if failing lines hold
more than ``max_lost`` of its characters, if it has fewer than ``min_words``
words, or if more than half of its words stand in three-word windows that
occur twice or more.  All of it is built from Spark's own expressions, row by
row, so there is no shuffle and one source or group of copies may hold any
share of the rows.

Null or empty text has no words and is rejected.  Ties and repeated rows are
judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.llm.expressions import SPACE, count_chars, let, packed, total, words

SYMBOLS = "#*$%&|<>"
SENTENCE_MARKS = r"[.!?:;…。！？؟।]"
#: Notices that web sites repeat on their pages.
BOILERPLATE = (
    r"(?i)\b(?:cookies?\s+(?:policy|settings)|we use cookies|accept (?:all )?cookies|privacy policy|terms of (?:use|service)"
    r"|all rights reserved|enable javascript|subscribe to our newsletter|share (?:this )?on (?:facebook|twitter))\b"
)


def line_fails(line: Column) -> Column:
    """Whether one line of text is navigation, noise, unpunctuated or boilerplate."""
    n = F.size(words(line))
    return (
        (count_chars(line, "|>•»·") >= 3)
        | (2 * count_chars(line, "#*$%&<>") > n)
        | (2 * count_chars(line, "!") > n)
        | ((n >= 12) & ~line.rlike(SENTENCE_MARKS))
        | ((n <= 40) & line.rlike(BOILERPLATE))
    ) & (n > 0)


def repeated_window_words(tokens: Column, width: int = 3) -> Column:
    """How many words stand in a window of ``width`` words that occurs twice or more.

    Windows are compared by a 64-bit hash.  Sorting them with their positions
    brings equal ones together, so the work is n log n for a text of n words.
    """

    def hashes(w: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(w) - width)
        return F.transform(places, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))

    def covered(h: Column) -> Column:
        pairs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        twice = let(
            pairs,
            lambda s: F.filter(
                s,
                lambda e, i: F.coalesce(F.get(s, i + 1)["x"] == e["x"], F.lit(False))
                | F.coalesce(F.when(i > 0, F.get(s, i - 1)["x"]) == e["x"], F.lit(False)),
            ),
        )
        at = F.sort_array(F.transform(twice, lambda e: e["i"]))
        return let(at, lambda p: total(F.transform(p, lambda x, i: F.least(F.lit(width), F.coalesce(F.get(p, i + 1) - x, F.lit(width))))))

    def count(w: Column) -> Column:
        return let(hashes(w), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))

    return F.when(F.size(tokens) > width, let(tokens, count)).otherwise(0).cast("bigint")


def judge(docs: DataFrame, text: str = "text", min_words: int = 50, max_lost: float = 0.5) -> DataFrame:
    """Measure and judge every document.

    Returns the document's own columns as the struct ``row``, with ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that equal
    an earlier line), ``n_repeat_words``, ``base_failed``, ``clean_text`` (the
    text without its failing lines), ``lost_chars`` and ``kept``.
    """
    split = docs.select(packed(docs), F.coalesce(docs[text].cast("string"), F.lit("")).alias("t")).select(
        "row", "t", words(F.col("t")).alias("w"), F.split("t", "\n", -1).alias("lines")
    )
    t, lines = F.col("t"), F.col("lines")
    full = F.filter(lines, lambda x: F.length(F.btrim(x, F.lit(SPACE))) > 0)
    measured = split.select(
        "row",
        F.size("w").cast("bigint").alias("n_words"),
        (F.length(t) - count_chars(t, SPACE)).cast("bigint").alias("word_chars"),
        count_chars(t, SYMBOLS).cast("bigint").alias("n_symbols"),
        let(full, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        repeated_window_words(F.col("w")).alias("n_repeat_words"),
        F.length(t).alias("n_chars"),
        F.array_join(F.filter(lines, lambda x: ~line_fails(x)), "\n").alias("clean_text"),
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    lost = F.col("n_chars") - F.length("clean_text")
    return measured.select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text",
        failed.alias("base_failed"), lost.alias("lost_chars"), (~failed & (lost <= max_lost * F.col("n_chars"))).alias("kept"),
    )
