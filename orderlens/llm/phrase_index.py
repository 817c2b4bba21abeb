"""Finding passages of test items in a corpus by a positional inverted index.

The index lists, for each word of the test items, where it stands in every text. The words
of a phrase are looked up from the rarest on: each list is moved back by the word's place
in the phrase, so that what all lists have in common are the places where the phrase starts.
All work is done by joins and Spark's own functions.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import for_join, stored
from orderlens.session import new_run_dir

#: Runs of digits, small ASCII letters and all signs beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Texts are indexed in parts of this many words, so that no list grows without bound.
PART = 1 << 16
#: Stands for the end of a text: the hash that Spark gives a null.
END = 42
_KEYS = ["term", "node", "part"]


def _in_text(place: Column) -> Column:
    """Number of words of the whole text before a place of its `part`."""
    return F.col("part").cast("long") * PART + place


def words(text: Column) -> Column:
    """The words of a text, with A to Z as small letters; none for a null text."""
    text = F.coalesce(text, F.lit(""))
    # Lowering is much faster than translating, but changes letters beyond ASCII too.
    small = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, _CAPITALS, _CAPITALS.lower()))
    return F.regexp_extract_all(small, F.lit(WORD), F.lit(0))


def phrases(items: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """The distinct phrases of `length` words in `items` (`item_id`, `text`), and whose they are.

    An item with fewer words, but not none, is one phrase. Returns `phrase` with its `terms`,
    and `phrase` with `item_id`.
    """
    cut = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (length - 1), F.lit(1)))
    each = cut.select("item_id", F.explode(F.transform(
        starts, lambda i: F.slice("words", i, F.lit(length)))).alias("words"))
    each = stored(each.select("item_id", F.xxhash64("words").alias("phrase"),
                              F.transform("words", lambda w: F.xxhash64(w)).alias("terms")), "phrases")
    return (each.groupBy("phrase").agg(F.any_value("terms").alias("terms")),
            each.select("phrase", "item_id").distinct())


@contextmanager
def word_index(texts: DataFrame, wanted: DataFrame, slack: int = 0) -> Iterator[DataFrame]:
    """Posting lists for the words of the phrases `wanted` in `texts` (`node`, `text`).

    Each row has a `term`, a text's `node` and `part`, and the `places` of the term there.
    Texts with the same `node` are equal and share their lists. Each part also covers the first
    words of the next one, so that every phrase lies within a part. The end of a text is listed
    as the term `END`. The table is stored by its three keys, so that joins needn't shuffle it.
    """
    spark = texts.sparkSession
    margin = (wanted.agg(F.max(F.size("terms"))).first()[0] or 0) + slack
    terms = wanted.select(F.explode("terms").alias("term")).union(spark.range(1).select(F.lit(END).cast("long"))).distinct()
    listed = F.array_append(words(F.col("text")), F.lit(None).cast("string"))
    parts = texts.select("node", listed.alias("words")).select("node", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.size("words") - 1, F.lit(PART)),
        lambda at: F.slice("words", at + 1, F.lit(PART + margin)))).alias("part", "words"))
    entries = parts.select("node", "part", F.posexplode("words").alias("place", "word"))
    lists = (entries.select("node", "part", "place", F.xxhash64("word").alias("term"))
             .join(for_join(stored(terms, "terms")), "term", "left_semi")
             .groupBy(*_KEYS).agg(F.sort_array(F.collect_set("place")).alias("places")))
    name = f"word_index_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (lists.write.format("parquet").bucketBy(buckets, *_KEYS).sortBy(*_KEYS)
     .option("path", new_run_dir(spark, "word-index")).saveAsTable(name))
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")  # the files stay


def find_phrases(index: DataFrame, wanted: DataFrame, slack: int = 0) -> DataFrame:
    """Where the phrases `wanted` (`phrase`, `terms`) start in the texts of `index`.

    Returns `node`, `phrase`, `start` (words before it) and `length`. With a `slack` above 0
    each word may stand up to that many places before or after its own, counted from the
    phrase's rarest word. The lists of the two rarest words are intersected first, then those
    of all others at once.
    """
    # Short phrases name their words again, so that each has three or more to look up.
    size = F.size("terms")
    entries = F.transform(F.sequence(F.lit(0), F.greatest(size, F.lit(3)) - 1), lambda i: F.struct(
        (i % size).alias("offset"), F.get("terms", i % size).alias("term")))
    entries = wanted.select("phrase", size.alias("length"), F.inline(entries))
    counts = stored(index.groupBy("term").agg(F.sum(F.size("places")).alias("n")), "word-counts")
    # A phrase with a word that no text has is left out.
    whole = Window.partitionBy("phrase")
    ranked = stored(entries.join(for_join(counts), "term", "left")
                    .withColumn("missing", F.count_if(F.col("n").isNull()).over(whole)).where("missing = 0")
                    .withColumn("rank", F.row_number().over(whole.orderBy("n", "offset")))
                    .drop("n", "missing"), "phrase-terms")

    def lists(rank: Column) -> DataFrame:
        return for_join(stored(ranked.where(rank).drop("rank"), "phrase-terms"))

    def moved_back(places: Column) -> Column:
        return F.transform(places, lambda place: place - F.col("offset"))

    def near(starts: Column, others: Column) -> Column:
        if not slack:
            return F.array_intersect(starts, others)
        return F.filter(starts, lambda s: F.exists(others, lambda o: F.abs(o - s) <= slack))

    # A start belongs to the part in which it lies, not to the margin of the one before.
    first = F.filter(moved_back(F.col("places")), lambda s: (s >= 0) & (s < PART))
    found = (index.join(lists(F.col("rank") == 1), "term")
             .select("phrase", "node", "part", "length", first.alias("starts")).where(F.size("starts") > 0))
    second = stored(found.join(lists(F.col("rank") == 2).drop("length"), "phrase"), "wanted-lists")
    found = (second.join(index, _KEYS).withColumn("starts", near(F.col("starts"), moved_back(F.col("places"))))
             .where(F.size("starts") > 0).select("phrase", "node", "part", "length", "starts"))
    others = stored(found.join(lists(F.col("rank") > 2).drop("length"), "phrase"), "wanted-lists")
    agreeing = F.explode(near(F.col("starts"), moved_back(F.col("places")))).alias("start")
    return stored(others.join(index, _KEYS).select("phrase", "node", "part", "length", agreeing)
                  .groupBy("phrase", "node", "part", "length", "start").agg(F.count("*").alias("lists"))
                  .where(F.col("lists") == F.greatest("length", F.lit(3)) - 2)
                  .select("node", "phrase", _in_text(F.col("start")).alias("start"), "length"), "passages")


def contamination(documents: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """Passages of `length` words that documents share with test `items` (`item_id`, `text`).

    Returns for each document its `doc_id`, `n_words`, `n_hit` (words inside such a passage)
    and `items` (ids of the items it shares passages with, sorted as strings). Items of fewer
    words count if they occur as a whole. Null texts have no words. Rows that repeat an id are
    judged each by its own text; an item without an id marks words but isn't listed.
    """
    node = F.xxhash64(F.coalesce("text", F.lit(""))).alias("node")
    wanted, owners = phrases(items, length)
    wanted = stored(wanted, "distinct-phrases")
    with word_index(documents.select(node, "text"), wanted) as index:
        found = find_phrases(index, wanted)
        lengths = stored(index.where(F.col("term") == END).groupBy("node").agg(
            F.max(_in_text(F.element_at("places", -1))).alias("n_words")), "text-lengths")
    order = Window.partitionBy("node").orderBy("start", "length")
    earlier = F.coalesce(F.max(F.col("start") + F.col("length")).over(
        order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hits = (found.select("node", F.greatest(F.col("start") + F.col("length") - F.greatest("start", earlier),
                                            F.lit(0)).alias("new"))
            .groupBy("node").agg(F.sum("new").alias("n_hit")))
    named = (found.select("node", "phrase").distinct().join(owners, "phrase")
             .groupBy("node").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    results = stored(lengths.join(hits, "node", "left").join(named, "node", "left"), "text-results")
    return documents.select("doc_id", node).join(results, "node").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
