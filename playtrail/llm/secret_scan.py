"""Secret scan: known credential shapes, and tokens that pass a battery of randomness tests.

*Known shapes* are assignments to names such as ``password``, access key ids
and long hexadecimal runs.

*Random tokens* are runs of 20 or more key characters.  Each gets the smallest
encoding that holds all its characters (hexadecimal, base 32, letters of one case
with digits, base 64), and over that alphabet

- the chi-squared statistic of its character counts,
- the number of runs above and below the alphabet's middle,
- the correlation of each character with the next.

each as a score that is about standard normal for random keys.  The three are
combined into one p-value against ordinary text, in which some letters are frequent
and capitals, small letters and digits keep to themselves: the token's probability
as such text over that as a key whose three scores are as near to zero as its own.
Every test thus raises the p-value by as much as it speaks against randomness, and
ordinary text reaches a value of p or less with probability p at most.  The
Benjamini-Hochberg rule then bounds the share of false finds among tokens of one
encoding and similar length, over the whole table.  It needs only counts by encoding,
length class and p-value bin, of which there are at most some ten thousand whatever
the table's size.

Everything is built from Spark's own expressions, row by row.  Null text is
read as empty, and empty text has no spans.  Repeated rows get equal results.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrail.llm.expressions import let, packed, total

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"

#: Alphabets from narrow to wide.
ENCODINGS = (
    ("0123456789abcdef", r"^[0-9a-f]+$"),
    ("0123456789ABCDEF", r"^[0-9A-F]+$"),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", r"^[A-Z2-7]+$"),
    ("0123456789abcdefghijklmnopqrstuvwxyz", r"^[0-9a-z]+$"),
    ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", r"^[0-9A-Z]+$"),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_", r""),
)
#: Per mille of the letters a to z in ordinary text.
LETTERS = (82, 15, 28, 43, 126, 22, 20, 61, 70, 2, 8, 40, 24, 67, 75, 19, 1, 60, 63, 91, 28, 10, 24, 2, 20, 1)
#: How often a small letter, capital, digit or mark (columns) follows each of them (rows) in ordinary text.
FOLLOWS = ((0.87, 0.03, 0.02, 0.08), (0.45, 0.45, 0.03, 0.07), (0.04, 0.03, 0.78, 0.15), (0.55, 0.20, 0.20, 0.05))
KINDS = ("assign", "access", "hex", "random")
#: One over the mean, for random keys, of exp(-odd / 2), ``odd`` being the sum of the squares of the three scores
#: (of the first one only where it is positive): 1/sqrt(2) for each two-sided score, halfway from there to 1 for the first.
FIT = 1 / (0.5 * (0.5 + 0.5 / math.sqrt(2)))
P_BINS = 400

SPAN = "array<struct<start:int,rank:int,end:int,text:string>>"


def occurrences(text: Column, pattern: str, rank: int) -> Column:
    """All leftmost non-overlapping matches of ``pattern`` with their places in code points."""

    def place(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

        def step(state: Column, pair: Column) -> Column:
            begin = state["at"] + F.length(pair["gap"])
            end = begin + F.length(pair["hit"])
            span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), pair["hit"].alias("text"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        pairs = F.zip_with(found, gaps, lambda hit, gap: F.struct(hit.alias("hit"), gap.alias("gap")))
        return F.aggregate(F.filter(pairs, lambda p: p["hit"].isNotNull()), start, step)["spans"]

    return place(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))


def known_spans(text: Column) -> Column:
    """Spans of the three known shapes.  Texts without any are passed over after one quick search each."""
    none = F.array().cast(SPAN)
    values = F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2))
    assign = F.transform(
        F.filter(
            F.arrays_zip(occurrences(text, ASSIGN, 0).alias("s"), values.alias("v")),
            lambda x: F.length(x["v"]) >= 6,
        ),
        lambda x: x["s"],
    )
    # A run shorter than the least length can't hold a longer one, so the length may stand in the pattern.
    access = occurrences(text, ACCESS.replace("+", "{16,}"), 1)
    hexes = occurrences(text, HEX.replace("+", "{24,}"), 2)
    return F.concat(
        F.when(text.rlike(ASSIGN), assign).otherwise(none),
        F.when(text.contains("AKIA"), access).otherwise(none),
        F.when(text.rlike(HEX.replace("+", "{24}")), hexes).otherwise(none),
    )


def test_token(token: Column) -> Column:
    """The battery for one token: its ``encoding`` and the combined p-value ``p`` against ordinary text."""

    def battery(encoding: int) -> Column:
        alphabet = ENCODINGS[encoding][0]
        size = len(alphabet)
        # Where an encoding has only capitals, they follow each other as small letters do.
        kinds = [0 if c.islower() or c.isupper() and alphabet.isupper() else 1 if c.isupper() else 2 if c.isdigit() else 3 for c in alphabet]
        shares = [LETTERS[ord(c.lower()) - 97] / sum(LETTERS) if c.isalpha() else 0.1 if c.isdigit() else 0.25 for c in alphabet]
        logs = lambda shares: F.expr(f"array({', '.join(f'{math.log10(x)}D' for x in shares)})")
        # The character after the last one stands for none before, which counts as a mark.
        kind, share, step = F.expr(f"array({', '.join(map(str, [*kinds, 3]))})"), logs([x * size for x in shares]), logs([x for row in FOLLOWS for x in row])
        codes = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(alphabet), c) - 1)

        def tests(x: Column) -> Column:
            n = F.size(x).cast("double")
            runs = F.aggregate(
                F.sort_array(x),
                F.struct(F.lit(-1).alias("last"), F.lit(0).alias("run"), F.lit(0).alias("squares")),
                lambda s, c: let(
                    F.when(s["last"] == c, s["run"] + 1).otherwise(1),
                    # A run's squares add up as odd numbers: 1 + 3 + 5 ...
                    lambda run: F.struct(c.alias("last"), run.alias("run"), (s["squares"] + 2 * run - 1).alias("squares")),
                ),
            )
            chi = size / n * runs["squares"] - n
            even = (chi - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
            ahead = F.slice(x, 2, F.size(x) - 1)
            turns = total(F.zip_with(F.slice(x, 1, F.size(x) - 1), ahead, lambda a, b: ((a < size // 2) != (b < size // 2)).cast("int")))
            run_z = (turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
            mid, spread = (size - 1) / 2, (size * size - 1) / 12
            lag = F.aggregate(
                F.zip_with(F.slice(x, 1, F.size(x) - 1), ahead, lambda a, b: (a - mid) * (b - mid)), F.lit(0.0), lambda a, b: a + b
            )
            serial = lag / spread / F.sqrt(n - 1)
            after = F.concat(F.array(F.lit(size)), F.slice(x, 1, F.size(x) - 1))
            text = F.aggregate(F.zip_with(after, x, lambda a, b: F.get(share, b) + F.get(step, F.get(kind, a) * 4 + F.get(kind, b))), F.lit(0.0), lambda a, b: a + b)
            odd = F.greatest(even, F.lit(0.0)) ** 2 + run_z**2 + serial**2
            combined = text + odd / 2 * math.log10(math.e) - math.log10(FIT)
            return F.struct(F.lit(encoding).alias("encoding"), F.pow(F.lit(10.0), F.least(combined, F.lit(0.0))).alias("p"))

        return let(codes, tests)

    out = battery(len(ENCODINGS) - 1)
    for encoding in reversed(range(len(ENCODINGS) - 1)):
        out = F.when(token.rlike(ENCODINGS[encoding][1]), battery(encoding)).otherwise(out)
    return out


def token_class(token: Column, encoding: Column) -> Column:
    """Tokens of one encoding within a quarter of a doubling in length share a class."""
    return F.floor(4 * F.log2(F.length(token))).cast("int") * len(ENCODINGS) + encoding


def p_bin(p: Column) -> Column:
    """Tenths of a decimal power; a higher bin holds smaller p-values."""
    return F.least(F.floor(-10 * F.log10(F.greatest(p, F.lit(1e-300)))), F.lit(P_BINS)).cast("int")


def least_bins(texts: DataFrame, false_share: float) -> DataFrame:
    """For each class of tokens the lowest p-value bin that keeps false finds within ``false_share``."""
    tokens = texts.where(F.col("t").rlike(TOKEN)).select(F.explode(F.regexp_extract_all("t", F.lit(TOKEN), F.lit(0))).alias("token"))
    tested = tokens.select("token", test_token(F.col("token")).alias("test"))
    bins = tested.select(
        token_class(F.col("token"), F.col("test.encoding")).alias("class"), p_bin(F.col("test.p")).alias("bin")).groupBy("class", "bin").agg(F.count("*").alias("n"))
    smaller = Window.partitionBy("class").orderBy(F.desc("bin"))
    all_bins = Window.partitionBy("class")
    ranked = bins.select("class", "bin", F.sum("n").over(smaller).alias("found"), F.sum("n").over(all_bins).alias("tested"))
    largest_p = F.pow(F.lit(10.0), -F.col("bin") / 10)
    return ranked.where(largest_p * F.col("tested") <= false_share * F.col("found")).groupBy("class").agg(F.min("bin").alias("bin"))


def find_secrets(docs: DataFrame, text: str = "text", false_share: float = 0.01) -> DataFrame:
    """Every secret of every document.

    Returns the document's own columns as the struct ``row``, and ``spans``, an
    array of (start, rank, end, text) in order, ``rank`` being the kind's place
    in ``KINDS``.  Places are in code points, ends exclusive.  Random tokens
    that overlap a known shape are left out.
    """
    texts = docs.select(packed(docs), F.coalesce(docs[text].cast("string"), F.lit("")).alias("t"))
    # One row: at most a few hundred classes, each with the bin from which its tokens count as found.
    limits = least_bins(texts.select("t"), false_share).agg(
        F.map_from_entries(F.collect_list(F.struct("class", "bin"))).alias("limits")
    )
    limit = limits.first()["limits"]
    known = texts.select("row", "t", known_spans(F.col("t")).alias("known"))
    if not limit:
        return known.select("row", F.sort_array("known").alias("spans"))
    least = F.create_map(*[F.lit(x) for item in sorted(limit.items()) for x in item])

    def found(span: Column) -> Column:
        test = let(test_token(span["text"]), lambda x: p_bin(x["p"]) >= F.try_element_at(least, token_class(span["text"], x["encoding"])))
        apart = ~F.exists(F.col("known"), lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))
        return apart & F.coalesce(test, F.lit(False))

    tokens = F.filter(occurrences(F.col("t"), TOKEN, 3), found)
    more = F.when(F.col("t").rlike(TOKEN), tokens).otherwise(F.array().cast(SPAN))
    return known.select("row", F.sort_array(F.concat("known", more)).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"].cast("string"), s["end"].cast("string"))), ",")
