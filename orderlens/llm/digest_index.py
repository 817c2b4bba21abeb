"""Exact duplicates through a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. New documents are
reduced to one row per digest, anti-joined with the index by sort-merge (the
index side needs no shuffle: its buckets already lie by digest) and the digests
that it lacked are appended. The document that brought a digest first owns it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import keep_rows, stored, text_digest
from orderlens.session import new_run_dir


class DigestIndex:
    """The digests seen so far, each with the `doc_id` that owns it.

    `path` holds the table; an existing one is opened with the same number of
    `buckets`. Choose the buckets so that one holds some 100 MB of digests.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.buckets = buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {self.table} (digest BINARY, doc_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
                  f"LOCATION '{path}'")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, documents: DataFrame) -> None:
        """Append the digests of `documents` (`digest`, `doc_id`) that the index lacks.

        Among equal texts of one batch the largest `doc_id` owns the digest.
        """
        batch = documents.groupBy("digest").agg(F.max("doc_id").alias("doc_id"))
        new = batch.join(self.read().select("digest").hint("merge"), "digest", "left_anti")
        # The rows are written first: a table can't be appended to while it is read.
        new = stored(new, "new-digests")
        (new.repartition(self.buckets, "digest").write.format("parquet").mode("append")
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table))


def exact_duplicates(documents: DataFrame, index_path: str | None = None,
                     buckets: int = 64) -> DataFrame:
    """For each document: the one that stays of its equal texts.

    Returns `doc_id`, `digest`, `keep_id`, `group_size` (rows with this text) and
    `kept`. The largest `doc_id` stays; documents are loaded in two batches, the
    upper half of the ids first, so what is in the index always outranks what
    comes later. A null text counts as empty, a null `doc_id` ranks below all others, and
    of rows that repeat both text and `doc_id` one is kept. An empty table gives
    an empty result. Other columns are ignored.
    """
    spark = documents.sparkSession
    rows = stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                                   text_digest(F.col("text")).alias("digest"),
                                   F.monotonically_increasing_id().alias("row")), "digests")
    middle = rows.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    index = DigestIndex(spark, index_path or new_run_dir(spark, "digest-index"), buckets)
    upper = F.coalesce(F.col("doc_id") >= F.lit(middle), F.lit(False))
    index.add(rows.where(upper))
    index.add(rows.where(~upper))
    groups = (rows.groupBy("digest")
              .agg(F.count("*").alias("group_size"),
                   F.max(F.struct("doc_id", "row")).alias("top"))
              .join(index.read().withColumnRenamed("doc_id", "keep_id"), "digest"))
    # A digest may hold a third of all rows. With the groups stored, both sides of
    # the join are plain scans, and adaptive execution can split a large partition.
    return (rows.join(stored(groups, "digest-groups"), "digest")
            .select("doc_id", "digest", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id"))
                     & (F.col("row") == F.col("top.row"))).alias("kept")))


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """`documents`, all columns, without the rows that `exact_duplicates` drops."""
    return keep_rows(documents, exact_duplicates(documents).where("kept"))
