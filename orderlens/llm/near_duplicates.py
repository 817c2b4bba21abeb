"""Near duplicates by ProbMinHash over weighted word shingles.

Each shingle of a text draws arrival times from a Poisson process whose rate is the
shingle's weight; each arrival falls on one of the text's registers, and a register
keeps the shingle that reached it first. Two texts agree in a register with the
probability of their weighted (probability) Jaccard similarity. Drawing stops early,
at the time by which nearly all registers are filled; texts with a gap draw on.
A text with repeated shingles has a second set of registers, drawn with equal weights,
since texts that differ by a line repeated many times are alike only without weights.

Texts that agree in all registers of a band are candidates. In each band value the
text with the most candidates leads, and the others are compared with it by exact Jaccard
similarity. So a group of thousands of copies costs about one comparison for each.
Linked texts form classes.

Two texts of a band can be alike though one of them is unlike the leader. Then both differ
from the leader in the same way: they lack the same shingles of it, or have the same new
ones. How many such differences they must share follows from their sizes, so texts are only
compared if their rarest shared difference leaves enough others. This loses no link, and
texts that are each unlike the leader in their own way are never paired.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from orderlens.llm.storage import keep_rows, stored, text_digest
from orderlens.llm.words import PUNCTUATION, mix, text_blocks, word_hashes

SHINGLE = 5
SIMILAR = 0.8
#: Alike texts differ in at most this share of the sum of their sizes.
APART = (1 - SIMILAR) / (1 + SIMILAR)
ROUNDING = 1e-6
#: 32 bands of 7 registers with equal weights: a pair at 0.8 shares none in 5 of 10,000 cases.
BANDS, ROWS = 32, 7
_STEPS = mix(np.arange(1, SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text of a block: text number, hash (44 bits), count.

    A text of fewer than five words has one shingle of all of them.
    """
    words, counts, _ = word_hashes(data, offsets, PUNCTUATION)
    begin = np.cumsum(counts) - counts
    number = np.maximum(counts - SHINGLE + 1, (counts > 0).astype(np.int64))
    text = np.repeat(np.arange(len(counts)), number)
    first = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number) + begin[text]
    last = (begin + counts)[text]
    total = np.zeros(len(first), np.uint64)
    for i, step in enumerate(_STEPS):
        at = first + i
        total += np.where(at < last, words[np.minimum(at, len(words) - 1)], np.uint64(0)) * step
    key = np.sort((text.astype(np.uint64) << np.uint64(44)) | (mix(total) >> np.uint64(20)))
    new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.empty(0, int)
    key, times = key[new], np.diff(np.append(new, len(key)))
    return (key >> np.uint64(44)).astype(np.int64), key & np.uint64((1 << 44) - 1), times


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int,
               registers: int = BANDS * ROWS, slack: float = 3.0) -> np.ndarray:
    """ProbMinHash registers of each text (rows of zeros for texts without shingles)."""
    first = np.full(texts * registers, np.inf)
    kept = np.zeros(texts * registers, np.uint64)
    total = np.bincount(text, weight, minlength=texts)
    limit = registers * (np.log(registers) + slack) / np.maximum(total, 1e-9)
    own, value, rate = text, shingle, weight
    time, drawn, width = np.zeros(len(own)), 0, 1
    while len(own):
        draws = mix(value[:, None] * np.uint64(0x2545F4914F6CDD1D)
                    + np.arange(drawn + 1, drawn + width + 1, dtype=np.uint64))
        wait = -np.log(((draws >> np.uint64(11)).astype(float) + 0.5) / 2.0**53)
        at = time[:, None] + np.cumsum(wait / rate[:, None], 1)
        row, column = np.nonzero(at <= limit[own][:, None])
        place = own[row] * registers + (mix(draws[row, column]) % np.uint64(registers)).astype(np.int64)
        arrival = at[row, column]
        np.minimum.at(first, place, arrival)
        won = first[place] == arrival
        kept[place[won]] = value[row[won]]
        going = at[:, -1] <= limit[own]
        own, value, rate, time = own[going], value[going], rate[going], at[going, -1]
        drawn += width
        width = min(max(width, 2) * 2, 64) if len(own) < 20_000 else 1
    kept = kept.reshape(texts, registers)
    gaps = np.isinf(first.reshape(texts, registers)).any(1) & (total > 0)
    if gaps.any():
        some = gaps[text]
        kept[gaps] = signatures((np.cumsum(gaps) - 1)[text[some]], shingle[some], weight[some],
                                int(gaps.sum()), registers, slack * 2 + 2)
    return kept


def _band_hashes(registers: np.ndarray) -> np.ndarray:
    """One hash for each band of each text's registers (texts x bands)."""
    registers = registers.reshape(-1, BANDS, ROWS)
    band = np.zeros((len(registers), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for row in range(ROWS):
        band = mix(band * np.uint64(0x9E3779B97F4A7C15) + registers[:, :, row])
    return band


@F.arrow_udf(ArrayType(LongType()))
def _bands(texts: pa.Array) -> pa.Array:
    """Distinct hashes of the bands of a text's registers; none for a text without words.

    Without repeated shingles all weights are 1, and both sets of registers are the same.
    """
    values, lengths = [], []
    for _, _, data, offsets in text_blocks(texts):
        text, shingle, times = shingles(data, offsets)
        count = len(offsets) - 1
        even = _band_hashes(signatures(text, shingle, np.ones(len(text)), count))
        some = np.bincount(text, minlength=count) > 0
        repeats = np.bincount(text, times > 1, minlength=count) > 0
        own = repeats[text]
        weighted = _band_hashes(signatures((np.cumsum(repeats) - 1)[text[own]], shingle[own],
                                           1 + np.log(times[own]), int(repeats.sum())))
        both = np.concatenate([even, even], 1)
        both[repeats, BANDS:] = weighted
        used = np.repeat(some[:, None], 2 * BANDS, 1)
        used[:, BANDS:] &= both[:, BANDS:] != even
        values.append(both[used].view(np.int64))
        lengths.append(used.sum(1))
    ends = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(values)))


@F.arrow_udf(ArrayType(IntegerType()))
def _shingle_set(texts: pa.Array) -> pa.Array:
    """Distinct shingles of a text as 32-bit hashes."""
    values, lengths = [], []
    for _, _, data, offsets in text_blocks(texts):
        text, shingle, _ = shingles(data, offsets)
        values.append((shingle & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32))
        lengths.append(np.bincount(text, minlength=len(offsets) - 1))
    ends = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(values)))


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """`pairs` (`node`, `leader`) with the shingle sets of both, `own` and `other`."""
    return (pairs.join(sets.withColumnRenamed("set", "own"), "node")
            .join(sets.select(F.col("node").alias("leader"), F.col("set").alias("other")), "leader"))


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (`node`, `leader`) and whether they are `alike`."""
    common = F.size(F.array_intersect("own", "other"))
    return (_with_sets(pairs, sets)
            .select("node", "leader", common.alias("common"), (F.size("own") + F.size("other")).alias("sizes"))
            .select("node", "leader", (F.col("common") >= SIMILAR * (F.col("sizes") - F.col("common"))).alias("alike")))


def _differences(compared: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Shingles in which texts differ from their `leader`, if others differ in them too.

    Only leaders of texts outside their class (`classes`) are looked at. `left` is the number
    of differences of the text (`node`, of class `root`) from this one on, the rarest
    first; `size` is that of its shingle set and `apart` the number of all its differences.
    """
    def class_of(name: str) -> DataFrame:
        return classes.select(F.col("node").alias(name), F.col("root").alias(f"{name}_root"))

    members = stored(compared.join(class_of("node"), "node", "left").join(class_of("leader"), "leader", "left")
                     .select("leader", "node", F.coalesce("node_root", "node").alias("root"),
                             (F.coalesce("node_root", "node") != F.coalesce("leader_root", "leader"))
                             .alias("outside")), "members")
    mixed = (members.groupBy("leader").agg(F.count("*").alias("texts"), F.max("outside").alias("any"))
             .where("any and texts > 1").select("leader"))
    apart = (_with_sets(members.join(mixed, "leader", "left_semi"), sets)
             .select("leader", "node", "root", "outside", F.size("own").alias("size"),
                     F.size("other").alias("leader_size"),
                     F.concat(F.array_except("own", "other"), F.array_except("other", "own")).alias("shingles"))
             .withColumn("apart", F.size("shingles")))
    shingles = apart.select("*", F.explode("shingles").alias("shingle")).drop("shingles")
    texts = F.count("*").over(Window.partitionBy("leader", "shingle"))
    common_first = Window.partitionBy("leader", "node").orderBy(F.desc("texts"), "shingle")
    # What a text shares at least with any text that it can be linked to; one of both is outside.
    least = F.when(F.col("outside"), F.col("apart") - F.col("size") * (1 - SIMILAR) / SIMILAR).otherwise(
        (F.col("apart") + (F.col("leader_size") - F.col("size")) * APART) / 2)
    return (shingles.withColumn("texts", texts).where("texts > 1")
            .withColumn("left", F.row_number().over(common_first)).where(F.col("left") >= least - ROUNDING)
            .select("leader", "shingle", "node", "root", "size", "apart", "left"))


def _missed_links(compared: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (`node`, `leader`) between texts of different classes that have a leader in common."""
    ours = stored(_differences(compared, classes, sets), "differences")
    if ours.isEmpty():
        return ours.select("node", "leader")
    # Texts of the main class of a shingle are not paired with each other.
    main = (ours.groupBy("leader", "shingle", "root").agg(F.count("*").alias("texts"))
            .groupBy("leader", "shingle")
            .agg(F.max(F.struct("texts", "root"))["root"].alias("main"), F.count("*").alias("classes"))
            .where("classes > 1").drop("classes"))
    others = ours.join(main, ["leader", "shingle"]).where("root <> main").drop("main")
    theirs = ours.select("leader", "shingle", *(F.col(c).alias(f"their_{c}")
                                                for c in ("node", "root", "size", "apart", "left")))
    shared = (F.col("apart") + F.col("their_apart") - (F.col("size") + F.col("their_size")) * APART) / 2
    pairs = (others.join(theirs, ["leader", "shingle"])
             .where((F.col("root") != F.col("their_root"))
                    & (F.least("left", "their_left") >= shared - ROUNDING))
             .select(F.greatest("node", "their_node").alias("node"), F.least("node", "their_node").alias("leader"))
             .distinct())
    return _compared(stored(pairs, "pairs"), sets).where("alike").select("node", "leader")


def _only_stars(edges: DataFrame) -> bool:
    """Whether each `a` has one edge and is no other node's `b`."""
    ends = (edges.select(F.col("a").alias("node"), F.lit(1).alias("upper"), F.lit(0).alias("lower"))
            .union(edges.select("b", F.lit(0), F.lit(1))))
    most = (ends.groupBy("node").agg((F.sum("upper") + F.max("lower")).alias("roles"))
            .agg(F.max("roles")).first()[0])
    return most is None or most == 1


def connected(edges: DataFrame) -> DataFrame:
    """Class of each node of a graph (`a`, `b`): `node` and its smallest linked node `root`.

    Each round links every node's larger, then its smaller neighbours to its smallest
    one, until only stars are left; long chains take few rounds.
    """
    edges = stored(edges.where("a <> b").distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.where("a <> b").distinct(), "links")
        # Now each edge leads from a larger node to a smaller one.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))))
        edges = stored(small.where("a <> b").distinct(), "links")
        if _only_stars(edges):
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
                    .union(edges.select("b", "b").distinct()))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Class of each document among texts that share 0.8 or more of their shingles.

    Returns `doc_id`, `digest` of the text, `group_id` (smallest `doc_id` of the class,
    which stays), `group_size`, `links` (texts found alike to this one) and `kept`. Equal
    texts are always in one class. Letter case (A-Z) and signs don't count. Texts without a
    word (null, empty, signs only) are alike only to equal ones. A null `doc_id` ranks last,
    and of rows that repeat both text and `doc_id` one is kept.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("node"),
        text_digest(text).alias("digest"), F.monotonically_increasing_id().alias("row"),
        _bands(text).alias("bands")), "bands")
    nodes = rows.groupBy("node").agg(F.min("row").alias("row"), F.any_value("bands").alias("bands"))
    members = nodes.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("texts")).where("texts > 1")
    shared = stored(members.join(stored(shared, "shared-bands"), "band"), "candidates")
    # The text with the most candidates over all its bands is likely the original.
    fame = shared.groupBy("node").agg(F.sum("texts").alias("fame"))
    leading = (shared.join(fame, "node").groupBy("band")
               .agg(F.max(F.struct("fame", "node"))["node"].alias("leader")))
    pairs = stored(shared.join(leading, "band").where("node <> leader").select("node", "leader").distinct(),
                   "pairs")

    wanted = shared.select("node").distinct()
    first = rows.groupBy("node").agg(F.min(F.struct("row", "doc_id")).alias("first"))
    first = wanted.join(first, "node").select("node", F.coalesce("first.doc_id", F.lit(-1)).alias("id"))
    texts = documents.select(F.xxhash64(text).alias("node"), text.alias("text"),
                             F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"))
    sets = stored(texts.join(first, ["node", "id"], "left_semi")
                  .select("node", _shingle_set("text").alias("set")).dropDuplicates(["node"]), "shingles")

    compared = stored(_compared(pairs, sets), "compared")

    def ordered(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.greatest("node", "leader").alias("a"), F.least("node", "leader").alias("b"))

    links = ordered(compared.where("alike")).distinct()
    classes = stored(connected(links), "classes")
    missed = stored(ordered(_missed_links(compared, classes, sets)), "missed-links")
    if not missed.isEmpty():
        links = links.union(missed)
        classes = connected(classes.select(F.col("node").alias("a"), F.col("root").alias("b")).union(missed))
    degree = (links.select(F.explode(F.array("a", "b")).alias("node"))
              .groupBy("node").agg(F.count("*").alias("links")))
    roots = stored(classes.join(degree, "node", "left"), "classes")
    placed = stored(rows.drop("bands").join(roots, "node", "left")
                    .withColumn("root", F.coalesce("root", "node")), "placed-documents")
    groups = stored(placed.groupBy("root").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("top")), "groups")
    return placed.join(groups, "root").select(
        "doc_id", "digest", F.col("top.doc_id").alias("group_id"), "group_size",
        F.coalesce("links", F.lit(0)).alias("links"), (F.col("row") == F.col("top.row")).alias("kept"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """`documents`, all columns, with one document of each class of near duplicates."""
    return keep_rows(documents, near_duplicates(documents).where("kept"))
