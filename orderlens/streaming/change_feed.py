"""Streaming consumers of change feeds.

One job, :func:`stream_change_events`, appends arriving events to a stored table. It needs
no stream state: copies of an event are merged when the table is read, and every so many
batches in storage, so a copy counts as one however late it comes. From the stored events
follow the deduplicated feed, current rows (with a snapshot to start from) and the number of
changes per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderlens import schemas
from orderlens.functions.time import hour_start
from orderlens.operators import merge
from orderlens.sources.tables import SnapshotTable
from orderlens.streaming.common import ChangeBatches, file_stream, start

EVERY_MINUTE = {"processingTime": "60 seconds"}


def event_batches(events: SnapshotTable) -> ChangeBatches:
    return ChangeBatches(events, merge.first_copies)


def stream_change_events(spark: SparkSession, feed_path: str, events: SnapshotTable, checkpoint: str,
                         schema: StructType = schemas.ORDER_CHANGE_FEED, trigger: dict = EVERY_MINUTE,
                         max_files_per_trigger: int | None = None,
                         compact_every: int = 100) -> StreamingQuery:
    """Append the events of a change feed to ``events``, one version per micro-batch.

    A retried batch writes the same version again, of which readers take one.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        events.write_version(merge.first_copies(batch), batch_id + 1)
        if compact_every and (batch_id + 1) % compact_every == 0:
            event_batches(events).compact(batch_id + 1)

    writer = (file_stream(spark, feed_path, schema, max_files_per_trigger).writeStream
              .foreachBatch(write_batch).option("checkpointLocation", checkpoint))
    return start(writer, trigger)


def stored_events(events: SnapshotTable, schema: StructType = schemas.ORDER_CHANGE_FEED,
                  upto: int | None = None) -> DataFrame:
    """Every stored event once, whole, as the copy that was received first."""
    found = event_batches(events).read(upto)
    return events.spark.createDataFrame([], schema) if found is None else found


def current_rows(snapshot: DataFrame, events: DataFrame, key: str = "order_id") -> DataFrame:
    """The rows of a snapshot after the changes in ``events``; deleted ones are left out."""
    state = merge.snapshot_state(snapshot, key, merge.image_columns(events, key))
    return merge.live_rows(merge.fold_changes(state, events, key))


def commits_per_hour(events: DataFrame) -> DataFrame:
    """Changes per hour of commit and operation."""
    return (events.groupBy(hour_start("commit_ts").alias("window_start"), "op")
            .agg(F.count(F.lit(1)).alias("changes")))
