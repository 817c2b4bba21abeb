"""Rows that the source has deleted, found by comparing keys.

An extract sees only rows that exist, so deletions go unnoticed. Here the keys of the staged
log and of the live table are compared as bitmaps, one for each range of 32,768 ids. Repeated
versions set the same bit, so each task sends one small bitmap for a range through the
shuffle. Only ranges in which the log has a key that the table lacks are joined row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _bitmaps(rows: DataFrame, key: str, live: bool) -> DataFrame:
    return (rows.where(F.col(key).isNotNull()).groupBy(F.bitmap_bucket_number(key).alias("id_range"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias("keys"))
            .withColumn("live", F.lit(live)))


def ranges_with_deletes(staged: DataFrame, live: DataFrame, key: str) -> DataFrame:
    """Numbers of the id ranges in which ``staged`` has a key that ``live`` lacks."""
    both = _bitmaps(staged, key, False).union(_bitmaps(live, key, True))
    return (both.groupBy("id_range").agg(F.bitmap_or_agg("keys").alias("either"),
                                         F.max(F.when(F.col("live"), F.col("keys"))).alias("live"))
            .where(~F.col("either").eqNullSafe(F.col("live"))).select("id_range"))


def deleted_keys(staged: DataFrame, live: DataFrame, key: str) -> DataFrame:
    """Keys of the log that the live table lacks: ``id``, ``last_updated_at``, ``last_extract``.

    An empty live table counts as a failed read, and nothing as deleted.
    """
    if live.isEmpty():
        live = staged
    ranges = ranges_with_deletes(staged, live, key).persist()
    rows, table = (df.withColumn("id_range", F.bitmap_bucket_number(key)).join(ranges, "id_range", "left_semi")
                   for df in (staged, live.select(key)))
    return (rows.join(table, key, "left_anti").groupBy(F.col(key).alias("id"))
            .agg(F.max("updated_at").alias("last_updated_at"), F.max("extract_timestamp").alias("last_extract")))


def without_deleted(log: DataFrame, markers: DataFrame, key: str) -> DataFrame:
    """The log without the versions that were loaded before their key was marked as deleted.

    A key that is extracted again after that has only its new versions.
    """
    gone = markers.groupBy(F.col("id").alias(key)).agg(F.max("deleted_at").alias("deleted_at"))
    return (log.join(gone, key, "left")
            .where(F.col("deleted_at").isNull() | (F.col("extract_timestamp") > F.col("deleted_at")))
            .select(log.columns))
