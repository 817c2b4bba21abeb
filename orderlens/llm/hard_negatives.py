"""Hard negatives: for an anchor and a row like it, rows of other labels almost as like it.

All rows are stored in the order of a Hilbert curve through the vector space, so that
a block of the Parquet files holds vectors of one region. Each block's smallest and largest
value in every dimension bound the inner product of an anchor with any of its rows. An anchor
is sent only to blocks whose bounds reach into a range of scores that it looks for.

The work grows with the number of anchors times the rows of the blocks they need. It is cut
into pieces of at most `SLICE` rows and `STRIP` anchors, so no task holds more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from orderlens.llm.storage import stored

#: Powers of two: rows of a block, and rows of neighbouring blocks that are read together.
BLOCK, SLICE = 10, 14
STRIP = 1 << 14
_AT_ONCE = 64
_LEVELS = np.array([-0.67, 0.0, 0.67])  # quarters of a normal distribution


def _matrix(vectors: pa.ChunkedArray | pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows, shorter ones with zeros at the end."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), width or int(lengths.max(initial=0))))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Place on the Hilbert curve of each row of `cells` (whole numbers below 2 ** `bits`)."""
    x = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            high = (x[i] >> bit) & 1 == 1
            swapped = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swapped)
            x[i] ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turned
    planes = np.concatenate([(x >> bit) & 1 for bit in range(bits - 1, -1, -1)]).astype(np.uint8)
    return [row.tobytes() for row in np.packbits(planes.T, axis=1)]


@F.arrow_udf(BinaryType())
def _curve_key(vectors: pa.Array) -> pa.Array:
    """Place of a vector's direction on the curve, with four cells a dimension."""
    rows = _matrix(vectors)
    if not rows.shape[1]:
        return pa.array([b""] * len(rows), pa.binary())
    spread = np.sqrt(np.mean(rows**2, axis=1, keepdims=True))
    cells = np.searchsorted(_LEVELS, rows / np.maximum(spread, 1e-300))
    return pa.array(hilbert_keys(cells, 2), pa.binary())


def _zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Smallest and largest values of each block; one that spans two batches has two rows."""
    for batch in batches:
        if not batch.num_rows:
            continue
        blocks = batch["block"].to_numpy(zero_copy_only=False)
        rows = _matrix(batch["vector"])
        first = np.flatnonzero(np.diff(blocks, prepend=blocks[0] - 1))
        yield pa.RecordBatch.from_pydict({
            "block": blocks[first],
            "low": list(np.minimum.reduceat(rows, first)),
            "high": list(np.maximum.reduceat(rows, first))})


def _blocks_in_reach(anchors: pa.Table, zones: pa.Table) -> pa.Table:
    """The anchors, once for each slice with a block whose bounds reach into their ranges."""
    low, high = _matrix(zones["low"]), _matrix(zones["high"])
    width = max(low.shape[1], *pc.list_value_length(anchors["vector"]).to_pylist(), 0)
    low, high = (np.pad(side, ((0, 0), (0, width - side.shape[1]))) for side in (low, high))
    blocks = zones["block"].to_numpy()
    chosen, slices, lists = [], [], []
    for at in range(0, anchors.num_rows, _AT_ONCE):
        part = anchors.slice(at, _AT_ONCE)
        vectors = _matrix(part["vector"], width)
        up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
        most, least = up @ high.T + down @ low.T, up @ low.T + down @ high.T
        floors, tops = part["floors"].to_pylist(), part["tops"].to_pylist()
        for i in range(part.num_rows):
            reached = np.zeros(len(blocks), bool)
            for floor, top in zip(floors[i], tops[i]):
                reached |= (most[i] >= floor) & (least[i] <= top)
            wanted = np.unique(blocks[reached])
            for number in np.unique(wanted >> (SLICE - BLOCK)):
                chosen.append(at + i)
                slices.append(number)
                lists.append(wanted[wanted >> (SLICE - BLOCK) == number])
    return (anchors.drop_columns(["strip", "zone_strip"]).take(pa.array(chosen, pa.int64()))
            .append_column("slice", pa.array(slices, pa.int64()))
            .append_column("blocks", pa.array(lists, pa.list_(pa.int64()))))


def _best_rows(same_label: bool, count: int):
    """Search of a slice for the `count` best rows in each range of each anchor."""
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            rows = rows.sort_by("vec_id")
            vectors, anchor_vectors = _matrix(rows["vector"]), _matrix(anchors["vector"])
            width = max(vectors.shape[1], anchor_vectors.shape[1])
            vectors, anchor_vectors = (np.pad(side, ((0, 0), (0, width - side.shape[1])))
                                       for side in (vectors, anchor_vectors))
            ids, labels, blocks = (rows[name].to_numpy() for name in ("vec_id", "label", "block"))
            for at in range(0, anchors.num_rows, _AT_ONCE):
                part = anchors.slice(at, _AT_ONCE)
                read = np.flatnonzero(np.isin(blocks, part["blocks"].combine_chunks().flatten().to_numpy()))
                own, own_labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
                scores = anchor_vectors[at:at + _AT_ONCE] @ vectors[read].T
                fits = (own_labels[:, None] == labels[read]) == same_label
                fits &= own[:, None] != ids[read]
                floors, tops = part["floors"].to_pylist(), part["tops"].to_pylist()
                for number in range(max(map(len, floors))):
                    floor, top = (np.array([side[number] if number < len(side) else np.nan for side in sides])
                                  for sides in (floors, tops))
                    inside = fits & (scores >= floor[:, None]) & (scores <= top[:, None])
                    kept = np.where(inside, scores, -np.inf)
                    if len(read) > count:
                        least = np.partition(kept, -count, axis=1)[:, -count]
                        inside &= scores >= least[:, None]
                    anchor, row = np.nonzero(inside)
                    order = np.lexsort((row, -scores[anchor, row], anchor))
                    anchor, row = anchor[order], row[order]
                    first = np.searchsorted(anchor, anchor)
                    best = np.arange(len(anchor)) - first < count
                    anchor, row = anchor[best], row[best]
                    found.append(pa.table({"anchor_id": own[anchor], "range": np.full(len(row), number),
                                           "vec_id": ids[read][row],
                                           "score": scores[anchor, row].astype(np.int64)}))
        return pa.concat_tables(found) if found else pa.table(
            {name: pa.array([], pa.int64()) for name in ("anchor_id", "range", "vec_id", "score")})

    return search


def _search(anchors: DataFrame, rows: DataFrame, same_label: bool, count: int) -> DataFrame:
    """The `count` best rows in each range of scores of each anchor: `anchor_id`, `range`, `place`
    (from 1), `vec_id` and `score`. `anchors` name the `slice` and the `blocks` they read."""
    strips = anchors.agg(F.max("strip")).first()[0] or 0
    every = F.explode(F.sequence(F.lit(0), F.lit(strips)))
    found = (anchors.groupBy("slice", "strip")
             .cogroup(rows.withColumn("strip", every).groupBy("slice", "strip"))
             .applyInArrow(_best_rows(same_label, count), "anchor_id long, range long, vec_id long, score long"))
    order = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def _in_reach(anchors: DataFrame, zones: DataFrame, strip: Column) -> DataFrame:
    """`anchors`, with the blocks to read for their ranges between `floors` and `tops`."""
    zone_strips = zones.count() // STRIP
    sent = anchors.withColumn("strip", strip).withColumn(
        "zone_strip", F.explode(F.sequence(F.lit(0), F.lit(zone_strips))))
    strips = sent.agg(F.max("strip")).first()[0] or 0
    # Blocks that are read together stay together, so an anchor comes to a slice only once.
    together = F.hash(F.shiftright("block", SLICE - BLOCK))
    bounds = zones.withColumn("zone_strip", F.pmod(together, F.lit(zone_strips + 1))).withColumn(
        "strip", F.explode(F.sequence(F.lit(0), F.lit(strips))))
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in anchors.schema.fields)
    found = (sent.groupBy("zone_strip", "strip").cogroup(bounds.groupBy("zone_strip", "strip"))
             .applyInArrow(_blocks_in_reach, f"{kept}, slice long, blocks array<long>"))
    return stored(found.withColumn("strip", strip), "anchors-by-slice")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least: int = 80, most: int = 100) -> DataFrame:
    """Hard negatives of the rows of `vectors` (`vec_id`, `label`, `vector` of whole numbers) that
    are anchors.

    Rows are scored by their inner product with the anchor; of equal scores the smaller `vec_id`
    comes first. The positives of an anchor are the `positives` best other rows of its label. For
    each of them the `negatives` best rows of other labels are returned whose score is between
    `least` and `most` percent of the positive's: `anchor_id`, `positive_id`, `rank` (from 1),
    `negative_id`, `positive_score`, `negative_score`.

    Rows with a null `vec_id`, `label`, vector or component take no part. Of rows that repeat a
    `vec_id` the one with the greatest label and vector does. Shorter vectors count as filled up
    with zeros. An anchor without positives or fitting negatives has no rows. Scores are exact
    below 2 ** 53.
    """
    whole = F.transform("vector", lambda x: x.cast("double"))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
              & F.forall("vector", lambda x: x.isNotNull()))
    rows = (vectors.where(usable).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
            .agg(F.max(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("row"))
            .select("vec_id", "row.*").withColumn("key", _curve_key("vector")))
    # Equal vectors, however many, are spread over tasks by their ids.
    rows = stored(rows.repartitionByRange("key", "vec_id").sortWithinPartitions("key", "vec_id").drop("key")
                  .withColumn("place", F.monotonically_increasing_id())
                  .withColumn("block", F.shiftright("place", BLOCK))
                  .withColumn("slice", F.shiftright("place", SLICE)).drop("place"), "blocks-by-curve")
    zones = stored(rows.select("block", "vector").mapInArrow(
        _zones, "block long, low array<double>, high array<double>"), "zone-maps")

    anchors = stored(rows.where(is_anchor), "anchors")
    strip = F.pmod(F.hash("vec_id"), F.lit(anchors.count() // STRIP + 1))

    def ranged(floors: Column, tops: Column) -> list[Column]:
        return [F.col(c) for c in ("vec_id", "label", "vector")] + [floors.alias("floors"), tops.alias("tops")]

    # The anchor's own block shows how good its positives are at least.
    endless = F.array(F.lit(float("inf")))
    own = anchors.select(*ranged(F.array(F.lit(float("-inf"))), endless), "slice",
                         F.array("block").alias("blocks"), strip.alias("strip"))
    near = _search(own, rows, True, positives).where(F.col("place") == positives).select(
        F.col("anchor_id").alias("vec_id"), F.col("score").cast("double").alias("floor"))
    floor = F.array(F.coalesce("floor", F.lit(float("-inf"))))
    wide = stored(anchors.join(near, "vec_id", "left").select(*ranged(floor, endless)), "anchors")
    best = stored(_search(_in_reach(wide, zones, strip), rows, True, positives), "positives")

    pairs = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(
        F.struct("place", F.col("score").cast("double").alias("score")))).alias("found"))
    floors = F.transform("found", lambda p: F.ceil(p["score"] * least / 100).cast("double"))
    tops = F.transform("found", lambda p: F.floor(p["score"] * most / 100).cast("double"))
    windows = stored(anchors.join(pairs, "vec_id").select(*ranged(floors, tops)), "anchors")
    mined = _search(_in_reach(windows, zones, strip), rows, False, negatives)
    of = best.select("anchor_id", (F.col("place") - 1).cast("long").alias("range"),
                     F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return mined.join(of, ["anchor_id", "range"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
