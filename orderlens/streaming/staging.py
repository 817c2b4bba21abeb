"""Streaming into the staging layer and keeping current items fresh.

* :func:`stream_to_staging` continuously appends arriving row versions to a
  staged log, stamped with the micro-batch's processing time. The file sink
  commits each batch atomically with the checkpoint, so a restart neither
  loses nor repeats rows.
* :func:`stream_latest_items` keeps the current version of every order item
  in the streaming state store (``max`` of a version struct per item) and
  writes the items each batch changed; readers fold those batches with the
  same newest-version rule as the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderlens.functions.versions import ITEM_VERSION_ORDER
from orderlens.operators.versions import newest_per_key
from orderlens.sources.tables import SnapshotTable
from orderlens.streaming.common import ChangeBatches, file_stream, start

EVERY_30_SECONDS = {"processingTime": "30 seconds"}


def stream_to_staging(spark: SparkSession, source_path: str, schema: StructType, log_path: str,
                      checkpoint: str, trigger: dict = EVERY_30_SECONDS,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append arriving versions to ``log_path`` with ``extract_timestamp`` = batch time."""
    stamped = (file_stream(spark, source_path, schema, max_files_per_trigger)
               .withColumn("extract_timestamp", F.localtimestamp()))
    writer = (stamped.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", log_path))
    return start(writer, trigger)


def read_staged_log(spark: SparkSession, log_path: str, schema: StructType) -> DataFrame:
    """Rows a stream has committed to a staged log (the sink's log lists committed files)."""
    return spark.read.schema(schema).parquet(log_path)


def _item_version(columns: list[str]) -> F.Column:
    """A struct whose natural ordering is the newest-version order for items:
    a NULL ``updated_at`` first marks the newest; NULLs sort lowest elsewhere."""
    ties = [c for c in ITEM_VERSION_ORDER if c in columns]
    return F.struct(F.col("updated_at").isNull().alias("__undated"), F.col("updated_at"),
                    *[F.col(c) for c in ties])


def _newest_items(rows: DataFrame) -> DataFrame:
    return newest_per_key(rows, "order_item_id", "updated_at", ITEM_VERSION_ORDER)


def stream_latest_items(spark: SparkSession, source_path: str, schema: StructType,
                        table: SnapshotTable, checkpoint: str,
                        trigger: dict = EVERY_30_SECONDS,
                        max_files_per_trigger: int | None = None,
                        compact_every: int = 100) -> StreamingQuery:
    """Maintain the current version per order item from a staged item log stream.

    The state store holds one struct per item; an older version arriving
    after a newer one cannot win the ``max``. Each batch writes the items it
    touched as version ``batch_id + 1`` of ``table`` (rewritten on retry), and
    every ``compact_every`` batches the batches so far are folded into one
    compacted version so that reads stay bounded.
    """
    stream = file_stream(spark, source_path, schema, max_files_per_trigger)
    newest = (stream.groupBy("order_item_id")
              .agg(F.max(_item_version(stream.columns)).alias("v"))
              .select("order_item_id", "v.*").drop("__undated"))

    changes = ChangeBatches(table, _newest_items)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.write_version(batch, batch_id + 1)
        if compact_every and (batch_id + 1) % compact_every == 0:
            changes.compact(batch_id + 1)

    writer = (newest.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return start(writer, trigger)


def read_latest_items(spark: SparkSession, table: SnapshotTable) -> DataFrame:
    """Current items: the newest version per item over the compaction and later batches."""
    current = ChangeBatches(table, _newest_items).read()
    if current is None:
        raise FileNotFoundError(f"no batches under {table.root}")
    return current
