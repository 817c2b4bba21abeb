"""Intermediate tables in the shared folder, and rows picked by their keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage: what is read again is on storage that every executor
    reaches, so a lost executor costs only its running tasks.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def for_join(table: DataFrame, rows: int = 1 << 18) -> DataFrame:
    """A stored table as one side of a join: sent whole to every task if it has few rows."""
    return F.broadcast(table) if table.count() <= rows else table


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8 as 32 bytes; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def keep_rows(documents: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of `documents`, all columns, whose `doc_id` and text digest are in `kept`.

    Of rows that repeat both, one stays.
    """
    keys = kept.select(F.col("doc_id").alias("kept_id"), F.col("digest").alias("kept_digest"))
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"),
                            text_digest(F.col("text")).alias("digest"))
    found = rows.join(keys, F.col("id").eqNullSafe(F.col("kept_id"))
                      & (F.col("digest") == F.col("kept_digest")), "left_semi")
    # Repeated ids are rare: only they are looked at for repeated rows.
    repeated = stored(documents.groupBy(F.col("doc_id").cast("long").alias("repeated_id"))
                      .count().where("count > 1").select("repeated_id"), "repeated-ids")
    if repeated.isEmpty():
        return found.select("row.*")
    again = F.col("id").eqNullSafe(F.col("repeated_id"))
    return (found.join(repeated, again, "left_anti")
            .union(found.join(repeated, again, "left_semi").dropDuplicates(["id", "digest"]))
            .select("row.*"))
