"""Small column-expression helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space, the only characters that separate words here.
SPACE = " \t\n\x0b\f\r"
SPACES = r"[ \t-\r]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often ``body`` refers to it.

    An expression that a lambda refers to would otherwise be worked out again
    for each element of the array that the lambda runs over.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The runs of characters between ASCII white space, as an array; none for NULL."""
    bare = F.btrim(text, F.lit(SPACE))
    return F.when(F.length(bare) > 0, F.split(bare, SPACES)).otherwise(F.array().cast("array<string>"))


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are among ``chars``."""
    return F.length(text) - F.length(F.translate(text, chars, ""))


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda a, x: a + x)


def packed(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, ``row``, so that columns added beside it can't clash with them."""
    return F.struct(*[F.col(f"`{c.replace('`', '``')}`") for c in df.columns]).alias("row")


def replace_spans(text: Column, spans: Column, mark: str) -> Column:
    """The text with each span (``start``, ``end``, in order) replaced by ``mark``; spans that overlap are replaced together."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        out = F.when(span["start"] < state["at"], state["out"]).otherwise(F.concat(state["out"], gap, F.lit(mark)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    return F.when(F.size(spans) == 0, text).otherwise(
        let(F.aggregate(spans, start, step), lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    )
