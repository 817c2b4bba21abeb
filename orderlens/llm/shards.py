"""Even shards by longest-processing-time scheduling.

Documents of one group (equal texts) stay together. The groups, sorted by size,
go to the least-loaded shard, which a heap keeps on top. So that the schedule
stays small however many documents there are, groups below a fixed share of all
bytes are first put into packs by the hash of their text; a pack is scheduled
like a group. A schedule thus never has more than twice `items` entries.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import stored


def schedule(sizes: list[int], shards: int) -> list[int]:
    """Shard of each item: the largest first, each to the least-loaded shard.

    Equal sizes keep their order and equal loads go to the lower shard number.
    """
    loads = [(0, shard) for shard in range(shards)]
    chosen = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        load, shard = loads[0]
        chosen[item] = shard
        heapq.heapreplace(loads, (load + sizes[item], shard))
    return chosen


def assign_shards(documents: DataFrame, shards: int = 16, items: int = 32768) -> DataFrame:
    """Give every document a shard and a gapless position (`slot`) in it.

    Returns `doc_id`, `size` (UTF-8 bytes of the text plus 1), `text_crc32`,
    `shard` and `slot`. Shards are near equal in bytes, as far as the largest
    group allows. A null text counts as empty and groups with empty ones; repeated
    rows each get a slot; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(documents.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text, F.sha2(text, 256)).alias("group"),
        F.monotonically_increasing_id().alias("row")), "sized-documents")
    total = rows.agg(F.sum("size")).first()[0] or 0

    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    alone = F.col("size") * items >= total
    item = (groups.groupBy(alone.alias("alone"),
                           F.when(alone, F.col("group"))
                           .otherwise(F.pmod("group", F.lit(items))).alias("item"))
            .agg(F.sum("size").alias("size")).orderBy("item", "alone").collect())
    chosen = schedule([r["size"] for r in item], shards)
    plan = spark.createDataFrame([(r["alone"], r["item"], s) for r, s in zip(item, chosen)],
                                 "alone boolean, item long, shard int")
    single = plan.where("alone").select(F.col("item").alias("group"), F.col("shard").alias("own"))
    packed = plan.where("not alone").select(F.col("item").alias("pack"), "shard")
    placed = (rows.withColumn("pack", F.pmod("group", F.lit(items)))
              .join(F.broadcast(single), "group", "left")
              .join(F.broadcast(packed), "pack", "left")
              .select("doc_id", "size", "text_crc32", "row",
                      F.coalesce("own", "shard").alias("shard")))
    return _number(stored(placed, "placed-documents"), "shard", "row").drop("row")


def _number(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Add `slot`: 0, 1, 2, ... within each `key`, without one task for a whole key.

    Rows are numbered within even buckets of each key, and the sizes of the
    buckets before are added.
    """
    from pyspark.sql import Window

    buckets = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(order), F.lit(buckets)))
    before = (Window.partitionBy(key).orderBy("bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    counts = rows.groupBy(key, "bucket").agg(F.count("*").alias("n"))
    starts = counts.select(key, "bucket", F.coalesce(F.sum("n").over(before), F.lit(0))
                           .alias("start"))
    within = Window.partitionBy(key, "bucket").orderBy(order)
    return (rows.withColumn("number", F.row_number().over(within) - 1)
            .join(starts, [key, "bucket"])
            .withColumn("slot", F.col("start") + F.col("number"))
            .drop("bucket", "start", "number"))
