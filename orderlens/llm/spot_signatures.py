"""Document fingerprints from spot signatures.

A spot is a common word; the two content words that follow it, other common words
passed over, are its chain. The chains of a text, hashed, are its fingerprint. They
come from its running prose, so that navigation, lists and licence lines weigh little.

Similar fingerprints have similar sizes and share one of their rarest hashes, so only those
in the same or the next range of sizes that do are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.expressions import let
from orderlens.llm.storage import stored

#: Common words of English, German, French and Spanish; they start chains.
ANCHORS = ("a an and are as at be by for from in is it of on or that the this to was with "
           "auf das dem den der des die ein eine ist mit nicht sich und von zu "
           "au aux dans du en est et la le les ne pour que qui sur un une "
           "con de del el las lo los no para por se su una y").split()


def spot_hashes(text: Column, anchors: list[str] = ANCHORS) -> Column:
    """Sorted distinct chain hashes of a text, an array of numbers below 2^32.

    Letter case and signs don't count. A text without a chain (short, empty or null)
    has one hash of the whole text, so equal texts always have equal fingerprints.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    # Each common word becomes one mark; a chain may pass over further marks.
    marked = F.regexp_replace(words, f" (?:{'|'.join(anchors)})(?= )", "\x01")
    chains = F.regexp_extract_all(
        marked, F.lit("\x01(?=(\x01* [^ \x01]+\x01* [^ \x01]+))"), 1)
    hashes = F.array_sort(F.array_distinct(
        F.transform(chains, lambda c: F.crc32(F.translate(c, "\x01", "")))))
    return let(hashes, lambda h: F.when(F.size(h) > 0, h).otherwise(F.array(F.crc32(text))))


def as_text(hashes: Column) -> Column:
    """A fingerprint as a string: 8 hex digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(h), 8, "0"))), "")


def likeness(left: Column, right: Column) -> Column:
    """Jaccard similarity of two fingerprints, 0 to 1."""
    return let(F.size(F.array_intersect(left, right)),
               lambda both: both / (F.size(left) + F.size(right) - both))


def similar_texts(documents: DataFrame, least: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """All texts whose fingerprints have a likeness of `least` (above 0, below 1) or more.

    Returns the class of each document (`doc_id`, `class`; equal fingerprints have one class)
    and the links between classes (`left`, `right`, `likeness`), each pair once.
    """
    rows = stored(documents.select("doc_id", spot_hashes(F.col("text")).alias("spots"))
                  .withColumn("class", F.xxhash64("spots")), "fingerprints")
    prints = stored(rows.groupBy("class").agg(F.any_value("spots").alias("spots")), "classes")
    spots = prints.select("class", F.size("spots").alias("size"), F.explode("spots").alias("spot"))
    often = spots.groupBy("spot").agg(F.count("*").alias("often")).where("often > 1")
    # Of n hashes, the n - least * n + 1 rarest include one that a similar fingerprint has among its own.
    rarest = Window.partitionBy("class").orderBy(F.coalesce("often", F.lit(1)), "spot")
    rare = stored(spots.join(often, "spot", "left").withColumn("place", F.row_number().over(rarest))
                  .where(F.col("place") <= F.col("size") - F.ceil(least * F.col("size") - 1e-9) + 1)
                  .where("often is not null")
                  .withColumn("range", F.floor(F.log("size") / -math.log(least) + 1e-9))
                  .select("class", "size", "spot", "range"), "rare-hashes")
    small = rare.select(F.col("class").alias("left"), F.col("size").alias("left_size"), "spot",
                        F.explode(F.array("range", F.col("range") + 1)).alias("range"))
    large = rare.withColumnRenamed("class", "right")
    pairs = stored(small.join(large, ["spot", "range"]).where(
        (F.col("left_size") >= least * F.col("size") - 1e-9)
        & ((F.col("left_size") < F.col("size")) | ((F.col("left_size") == F.col("size")) & (F.col("left") < F.col("right")))))
        .select("left", "right").distinct(), "pairs")
    links = (pairs.join(prints.select(F.col("class").alias("left"), F.col("spots").alias("a")), "left")
             .join(prints.select(F.col("class").alias("right"), F.col("spots").alias("b")), "right")
             .select("left", "right", likeness(F.col("a"), F.col("b")).alias("likeness"))
             .where(F.col("likeness") >= least))
    return rows.select("doc_id", "class"), links
