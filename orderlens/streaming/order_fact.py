"""Keeping the order fact current from the change feeds of orders and items.

The fact starts as that of the live tables. Every event is stored, so copies, late events and
deletes are settled whenever they come. A batch writes anew only the orders it can affect:
those that its order events name, and those that its items have ever been on.
Readers take each order's rows from the newest batch that has it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens import schemas
from orderlens.operators import merge
from orderlens.operators.star import FACT_COLUMNS, fact_of_current
from orderlens.sources.tables import SnapshotTable, Warehouse
from orderlens.streaming.change_feed import EVERY_MINUTE, current_rows, event_batches
from orderlens.streaming.common import ChangeBatches, file_stream, paired, start


def newest_rows(rows: DataFrame) -> DataFrame:
    """Of each order, the rows written by the newest batch."""
    return (rows.withColumn("newest", F.max("batch").over(Window.partitionBy("order_id")))
            .where(F.col("batch") == F.col("newest")).drop("newest"))


class _ChangedTable:
    """A live table as it was read once, and the stored events since."""

    def __init__(self, live: DataFrame, events: SnapshotTable, schema, key: str):
        self.live, self.events, self.schema, self.key = live, events, schema, key

    def add(self, events: DataFrame, number: int) -> None:
        self.events.write_version(merge.first_copies(events), number)

    def copies(self, upto: int) -> DataFrame:
        """The stored events up to batch ``upto``, with copies that came in different batches."""
        return event_batches(self.events).unfolded(upto)

    def named(self, number: int) -> DataFrame:
        """Ids that the events of batch ``number`` name, or that earlier copies of them named."""
        new = self.live.sparkSession.read.schema(self.schema).parquet(self.events.version_path(number))
        return self.copies(number).join(new.select("seq"), "seq", "left_semi").select(self.key).distinct()

    def rows(self, upto: int, ids: DataFrame, column: str | None = None) -> DataFrame:
        """Live rows after the batches up to ``upto`` whose key (or ``column``) is in ``ids``."""
        column = column or self.key
        live = self.live.join(ids, column, "left_semi")
        return current_rows(live, self.copies(upto), self.key).join(ids, column, "left_semi")


class StreamedOrderFact:
    """The stored order fact and the events behind it."""

    def __init__(self, warehouse: Warehouse, live_orders: DataFrame, live_items: DataFrame):
        self.orders = _ChangedTable(live_orders, warehouse.state_table("fact_order_events"),
                                    schemas.ORDER_CHANGE_FEED, "order_id")
        self.items = _ChangedTable(live_items, warehouse.state_table("fact_item_events"),
                                   schemas.ORDER_ITEM_CHANGE_FEED, "order_item_id")
        self.warehouse = warehouse
        self.table = warehouse.analytics("streamed_fact_orders")
        self.batches = ChangeBatches(self.table, newest_rows)

    def begin(self) -> None:
        """Store the fact of the live tables as version 1, if that hasn't been done."""
        if not self.table.exists():
            self._write(fact_of_current(self.orders.live, self.items.live).withColumn("live", F.lit(True)), 1)

    def _write(self, rows: DataFrame, number: int) -> None:
        self.table.write_version(rows.select(*FACT_COLUMNS, "live", F.lit(number).alias("batch")), number)

    def apply(self, order_events: DataFrame, item_events: DataFrame, number: int) -> None:
        """Store the events of batch ``number`` (from 2) and the new rows of the orders they affect.

        Everything is worked out from the live tables and stored events, so a batch can be repeated.
        """
        self.orders.add(order_events, number)
        self.items.add(item_events, number)
        # Ids are stored between the steps: in one plan they would be worked out again for each
        # use, with hundreds of shuffles to keep in the driver.
        items = self._ids("fact_changed_items", self.items.named(number), number)
        moved = (self.items.live.join(items, "order_item_id", "left_semi").select("order_id")
                 .union(self.items.copies(number).join(items, "order_item_id", "left_semi").select("after.order_id")))
        affected = self._ids("fact_affected_orders", self.orders.named(number).union(
            moved.where("order_id is not null")).distinct(), number)
        fact = fact_of_current(self.orders.rows(number, affected),
                               self.items.rows(number, affected, "order_id"))
        # An order without rows is deleted or unknown: its marker hides what was stored before.
        self._write(affected.join(fact.withColumn("live", F.lit(True)), "order_id", "left")
                    .withColumn("live", F.col("live").isNotNull()), number)

    def _ids(self, name: str, ids: DataFrame, number: int) -> DataFrame:
        path = self.warehouse.state_table(name).write_version(ids, number)
        return ids.sparkSession.read.schema(ids.schema).parquet(path)

    def compact(self, number: int) -> None:
        self.batches.compact(number)
        event_batches(self.orders.events).compact(number)
        event_batches(self.items.events).compact(number)

    def read(self) -> DataFrame:
        return self.batches.read().where("live").select(*FACT_COLUMNS)


def stream_order_fact(spark: SparkSession, orders_path: str, items_path: str, fact: StreamedOrderFact,
                      checkpoint: str, trigger: dict = EVERY_MINUTE, max_files_per_trigger: int | None = None,
                      compact_every: int = 100) -> StreamingQuery:
    """Keep ``fact`` current while changes of orders and items arrive."""
    fact.begin()
    orders = file_stream(spark, orders_path, schemas.ORDER_CHANGE_FEED, max_files_per_trigger)
    items = file_stream(spark, items_path, schemas.ORDER_ITEM_CHANGE_FEED, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        number = batch_id + 2  # version 1 is the fact before any event
        fact.apply(batch.where("left is not null").select("left.*"),
                   batch.where("right is not null").select("right.*"), number)
        if compact_every and (batch_id + 1) % compact_every == 0:
            fact.compact(number)

    return start(paired(orders, items).writeStream.foreachBatch(write_batch)
                 .option("checkpointLocation", checkpoint), trigger)
