"""Keeping the pending_items report current from two streams: item versions and order changes.

An item counts through its newest version among those on pending orders, so a change of an
order can bring in versions that arrived long before, or take them back. Both streams are
stored: of the item versions the newest per item and order, of the changes every event.
A batch works only on the items it can affect: those with new versions, and those with a
version on an order that a new event names. Their counts before the batch are subtracted
from the report and their counts after it added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from orderlens import schemas
from orderlens.functions.versions import ITEM_VERSION_ORDER
from orderlens.operators import merge, reports
from orderlens.operators.versions import newest_per_key
from orderlens.sources.tables import SnapshotTable, Warehouse
from orderlens.streaming.change_feed import EVERY_MINUTE, current_rows, event_batches, stored_events
from orderlens.streaming.common import ChangeBatches, file_stream, paired, previous_version, read_latest, start

REPORT_SCHEMA = StructType([StructField("product_id", LongType()), StructField("count", LongType())])
VERSION_COLUMNS = ["order_item_id", "order_id", "product_id", "updated_at", "extract_timestamp"]


def newest_per_order(versions: DataFrame) -> DataFrame:
    """Of each item, the newest version on each order; versions without an order never count."""
    return newest_per_key(versions.where(F.col("order_id").isNotNull()).select(*VERSION_COLUMNS),
                          ["order_item_id", "order_id"], "updated_at", ITEM_VERSION_ORDER)


class PendingItems:
    """The report ``pending_items`` and the two stored streams behind it."""

    def __init__(self, warehouse: Warehouse, live_orders: DataFrame):
        self.live_orders = live_orders
        self.report: SnapshotTable = warehouse.analytics("order_items_pending_agg")
        self.events = warehouse.state_table("pending_items_order_changes")
        self._version_table = warehouse.state_table("pending_items_versions")
        self.versions = ChangeBatches(self._version_table, newest_per_order)

    def _orders(self, upto: int) -> DataFrame:
        events = stored_events(self.events, upto=upto)
        return current_rows(self.live_orders, events).select("order_id", "status")

    def _affected(self, number: int) -> DataFrame:
        """Ids of the items whose counted version may differ after batch ``number``."""
        spark = self.live_orders.sparkSession
        new_events = spark.read.schema(schemas.ORDER_CHANGE_FEED).parquet(self.events.version_path(number))
        # A new copy may replace one that named another order.
        named = new_events.select("order_id").union(
            stored_events(self.events, upto=number - 1).join(new_events, "seq", "left_semi").select("order_id"))
        moved = self.versions.read(number).join(named, "order_id", "left_semi").select("order_item_id")
        new = spark.read.parquet(self._version_table.version_path(number)).select("order_item_id")
        return moved.union(new).distinct()

    def _counts(self, upto: int, items: DataFrame | None) -> DataFrame:
        versions = self.versions.read(upto)
        if items is not None:
            versions = versions.join(items, "order_item_id", "left_semi")
        return reports.order_items_pending_agg(versions, self._orders(upto))

    def apply(self, versions: DataFrame, events: DataFrame, number: int) -> None:
        """Store the rows of batch ``number`` (from 1) and bring the report up to date.

        Everything is worked out from the batches before, so a batch can be repeated.
        """
        self._version_table.write_version(newest_per_order(versions), number)
        self.events.write_version(merge.first_copies(events), number)
        before = previous_version(self.report, number - 1, REPORT_SCHEMA)
        if before is None:
            self.report.write_version(self._counts(number, None), number)
            return
        items = self._affected(number).persist()
        try:
            taken = self._counts(number - 1, items).select("product_id", (-F.col("count")).alias("count"))
            changed = before.union(taken).union(self._counts(number, items))
            self.report.write_version(changed.groupBy("product_id").agg(F.sum("count").alias("count"))
                                      .where(F.col("count") != 0), number)
        finally:
            items.unpersist()

    def compact(self, number: int) -> None:
        self.versions.compact(number)
        event_batches(self.events).compact(number)

    def read(self) -> DataFrame:
        return read_latest(self.report, REPORT_SCHEMA)


def stream_pending_items(spark: SparkSession, items_path: str, feed_path: str, table: PendingItems,
                         checkpoint: str, trigger: dict = EVERY_MINUTE,
                         max_files_per_trigger: int | None = None,
                         compact_every: int = 100) -> StreamingQuery:
    """Keep ``table`` current while staged item versions and order changes arrive."""
    items = file_stream(spark, items_path, schemas.STAGED_ORDER_ITEMS, max_files_per_trigger)
    feed = file_stream(spark, feed_path, schemas.ORDER_CHANGE_FEED, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch.where("left is not null").select("left.*"),
                    batch.where("right is not null").select("right.*"), batch_id + 1)
        if compact_every and (batch_id + 1) % compact_every == 0:
            table.compact(batch_id + 1)

    return start(paired(items, feed).writeStream.foreachBatch(write_batch)
                 .option("checkpointLocation", checkpoint), trigger)
