"""Secrets in texts: known forms, and strings too random to be words.

Three forms are found by pattern. Beyond them, every long run of key characters is
tested for randomness: its encoding is inferred from its characters, and under the
hypothesis that it was drawn evenly from that alphabet three tests (chi-squared over
classes of the alphabet, runs above and below its middle, serial correlation) give
one combined probability. Ordinary words, paths and numbers fail it. The false
discovery rate bounds the share of true keys among the strings set aside as ordinary,
for each length class by itself, since longer strings give the tests more power.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.expressions import let
from orderlens.llm.storage import stored

#: Kind, pattern, the group whose length counts, its least length.
FORMS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
RANDOM = "random"
CANDIDATE = r"[A-Za-z0-9+/_-]{16,}"
#: Runs that may be keys: 20 characters with a letter and a digit, or 16 with capitals, small
#: letters and digits.
MAY_BE_KEY = r"^(?:(?=.{20})(?=.*[0-9])(?=.*[A-Za-z])|(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z]))"
#: Without a digit, 20 characters of which capitals and small letters each make up this share:
#: names joined from capitalised words have fewer capitals.
BOTH_CASES = 0.3
_DIGITS, _LETTERS = "0123456789", "abcdefghijklmnopqrstuvwxyz"
#: Alphabets of encodings; a string has the first that holds all its characters.
ALPHABETS = [
    _DIGITS + "abcdef", _DIGITS + "ABCDEF", _LETTERS.upper() + "234567",
    _DIGITS + _LETTERS, _DIGITS + _LETTERS.upper(), _DIGITS + _LETTERS.upper() + _LETTERS,
    _DIGITS + _LETTERS.upper() + _LETTERS + "+/", _DIGITS + _LETTERS.upper() + _LETTERS + "-_",
    _DIGITS + _LETTERS.upper() + _LETTERS + "+/-_",
]
CLASSES = 8


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches of `pattern` as an array of (start, end, kind), code points, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    judged = F.regexp_extract_all(text, F.lit(pattern), group)
    between = F.split(text, pattern, -1)

    def step(so_far: Column, at: Column) -> Column:
        start = so_far["at"] + F.length(so_far["between"][at])
        end = start + F.length(so_far["found"][at])
        return so_far.withField("at", end).withField("spans", F.concat(so_far["spans"], F.array(
            F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"),
                     F.length(so_far["judged"][at]).alias("length"),
                     so_far["found"][at].alias("value")))))

    none = F.array().cast("array<struct<start:int,end:int,kind:string,length:int,value:string>>")
    begin = F.struct(F.lit(0).alias("at"), found.alias("found"), judged.alias("judged"),
                     between.alias("between"), none.alias("spans"))
    spans = F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), begin, step,
                        lambda s: s["spans"])
    return F.when(text.rlike(pattern), F.filter(spans, lambda s: s["length"] >= least)) \
        .otherwise(none)


def _in_order(spans: Column, order: int) -> Column:
    """Spans as structs that sort by start and then by `order`."""
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"),
        s["kind"].alias("kind")))


def _upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds `z` (logistic approximation)."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(600.0))))


def _uneven_share(places: Column, n: Column, size: Column, number: int) -> Column:
    """What one class of the alphabet adds to the chi-squared sum."""
    first, last = F.ceil(size * number / CLASSES), F.ceil(size * (number + 1) / CLASSES)
    found = F.size(F.filter(places, lambda x: (x >= first) & (x < last)))
    expected = n * (last - first) / size
    return F.pow(found - expected, 2) / expected


def randomness(value: Column) -> Column:
    """Probability of a string at least this uneven, if drawn evenly from its alphabet."""
    alphabet = F.coalesce(*(F.when(F.translate(value, a, "") == "", F.lit(a)) for a in ALPHABETS))
    size = F.length(alphabet)
    places = F.transform(F.split(value, ""), lambda c: F.instr(alphabet, c) - 1)

    def tests(s: Column) -> Column:
        n, k, v = F.size(s["v"]), s["k"], s["v"]
        chi = sum(_uneven_share(v, n, k, i) for i in range(CLASSES))
        freedom = CLASSES - 1
        uneven = (F.pow(chi / freedom, 1 / 3) - (1 - 2 / (9 * freedom))) / math.sqrt(2 / (9 * freedom))
        following = F.slice(v, 2, F.size(v))
        changes = F.aggregate(F.zip_with(v, following, lambda a, b: F.when(
            b.isNotNull() & ((a * 2 >= k) != (b * 2 >= k)), 1).otherwise(0)),
            F.lit(0), lambda a, b: a + b)
        runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        products = F.aggregate(F.zip_with(v, following, lambda a, b: F.coalesce(
            ((a + 0.5) / k - 0.5) * ((b + 0.5) / k - 0.5), F.lit(0.0))),
            F.lit(0.0), lambda a, b: a + b)
        serial = 12 * products / F.sqrt(n - 1)
        # Fisher's method for three tests; its distribution has a closed form.
        half = -(F.log(_upper_tail(uneven)) + F.log(F.least(2 * _upper_tail(F.abs(runs)), F.lit(1.0)))
                 + F.log(F.least(2 * _upper_tail(F.abs(serial)), F.lit(1.0))))
        return F.exp(-half) * (1 + half + half * half / 2)

    return let(F.struct(places.alias("v"), size.alias("k")), tests)


def _may_be_key(span: Column) -> Column:
    value, length = span["value"], span["length"]
    capitals, small = (F.length(F.regexp_replace(value, f"[^{c}]", "")) for c in ("A-Z", "a-z"))
    return value.rlike(MAY_BE_KEY) | ((length >= 20) & (F.least(capitals, small) >= BOTH_CASES * length))


def find_secrets(documents: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """`documents` without `text`, with `secrets`: the spans found in every whole text.

    A span is (`start`, `end`, `kind`) in code points, end exclusive; they are sorted by
    start, then by kind as in `FORMS`, `random` last. Random strings that overlap a known
    form are not listed again. Null and empty texts have none. Repeated rows each get
    their spans. A column `secrets` is replaced; other columns stay.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    known = F.concat(*(_in_order(_spans(text, *form), i) for i, form in enumerate(FORMS)))
    maybe = F.transform(
        F.filter(_spans(text, RANDOM, CANDIDATE, 0, 16), _may_be_key),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"),
                           F.floor(F.log2(s["length"])).cast("int").alias("class"),
                           F.greatest(randomness(s["value"]), F.lit(1e-300)).alias("p")))
    rows = stored(documents.select(F.struct(*(c for c in documents.columns if c not in (
        "text", "secrets"))).alias("row"), known.alias("known"), maybe.alias("maybe")), "secret-spans")

    # Benjamini-Hochberg in each length class, over counts of rounded probabilities.
    tested = (rows.select(F.explode("maybe").alias("m")).groupBy(
        F.col("m.class"), F.ceil(F.log10("m.p") * 100).alias("bin")).agg(F.count("*").alias("n")))
    of_class = Window.partitionBy("class")
    ranked = (tested.withColumn("all", F.sum("n").over(of_class))
              .withColumn("so_far", F.sum("n").over(of_class.orderBy("bin"))))
    limits = {r["class"]: r["bin"] for r in ranked.where(
        F.pow(F.lit(10.0), F.col("bin") / 100) <= false_discovery_rate * F.col("so_far") / F.col("all"))
        .groupBy("class").agg(F.max("bin").alias("bin")).collect()}
    limit = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair)) if limits else None

    def random(m: Column) -> Column:
        ordinary = F.coalesce(F.ceil(F.log10(m["p"]) * 100) <= limit[m["class"]], F.lit(False)) \
            if limits else F.lit(False)
        return ~ordinary & ~F.exists("known", lambda k: (k["start"] < m["end"]) & (k["end"] > m["start"]))

    added = _in_order(F.filter("maybe", random), len(FORMS))
    spans = F.transform(F.array_sort(F.concat("known", added)), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return rows.select("row.*", spans.alias("secrets"))
