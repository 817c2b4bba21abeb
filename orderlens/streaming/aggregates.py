"""Keeping report aggregates current while order versions stream into staging.

Counts can go *down*: when an order's current version changes, the order
leaves its old (delivery date, status) group and joins a new one. The state
store keeps each order's current version (a map state keyed by order inside
hash buckets of orders, updated by ``transformWithStateInPandas``); whenever
a newer version arrives the step emits ``-1`` for the old group and ``+1``
for the new one. Each micro-batch adds its
deltas to the previous version of the stored aggregates, drops groups that
reach zero, and writes the result as the version numbered by the batch, so a
retried batch recomputes the same version. Orders never expire from state:
an old open order still counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from orderlens import schemas
from orderlens.functions.time import hour_start, seconds_between
from orderlens.sources.tables import SnapshotTable
from orderlens.streaming.common import (
    file_stream,
    previous_version,
    read_latest,
    start,
    state_buckets,
)

EVERY_MINUTE = {"processingTime": "60 seconds"}
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Version fields in tie-break order. Timestamps and dates travel as their
# ISO text (fraction digits without trailing zeros), whose text order is their
# time order and which does not depend on the session time zone.
VERSION_FIELDS = ["updated_at", "extract_timestamp", "status", "delivery_date", "customer_id",
                  "order_date", "updated_by", "created_at", "created_by"]
ORDER_KEY_SCHEMA = StructType([StructField("order_id", LongType())])
VERSION_STATE_SCHEMA = StructType([
    StructField("updated_at", StringType()), StructField("extract_timestamp", StringType()),
    StructField("status", StringType()), StructField("delivery_date", StringType()),
    StructField("customer_id", LongType()), StructField("order_date", StringType()),
    StructField("updated_by", LongType()), StructField("created_at", StringType()),
    StructField("created_by", LongType())])
DELTA_SCHEMA = "delivery_date string, status string, customer_id long, delta int"

OPEN_SCHEMA = StructType([
    StructField("delivery_date", DateType()), StructField("status", StringType()),
    StructField("order_count", LongType()), StructField("total_open", DoubleType())])
CUSTOMER_SCHEMA = StructType([
    StructField("customer_id", LongType()), StructField("customer_name", StringType()),
    StructField("count", LongType())])


#: Ids reach pandas as text, since a column with a missing number would become floats.
ID_FIELDS = [f for f in VERSION_FIELDS if f == "customer_id" or f.endswith("_by")]


def _missing(value) -> bool:
    return value is None or (not isinstance(value, str) and pd.isna(value))


def _version_key(values) -> tuple:
    """Sort key of a version: NULL ``updated_at`` is newest; NULLs lowest elsewhere."""
    parts = [1 if _missing(values[0]) else 0]
    for value in values:
        parts.append((0, 0) if _missing(value) else (1, value))
    return tuple(parts)


def _clean(value):
    return None if _missing(value) else value


def _newest_per_order(batch: pd.DataFrame) -> pd.DataFrame:
    """The newest version of each order within one batch (vectorized)."""
    ordered = batch.assign(__undated=batch["updated_at"].isna()).sort_values(
        ["order_id", "__undated"] + VERSION_FIELDS, na_position="first", kind="mergesort")
    return ordered.drop_duplicates("order_id", keep="last")[["order_id"] + VERSION_FIELDS]


class CurrentVersionTracker(StatefulProcessor):
    """Keeps each order's current version in a map state per hash bucket.

    Grouping by bucket lets one call handle all of a bucket's new versions
    with vectorized pandas; the map state is read and written per changed
    order only, so a batch costs in proportion to its size, not to the state.
    Emits -1 for the group an order leaves and +1 for the group it joins.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.current = handle.getMapState("current", ORDER_KEY_SCHEMA, VERSION_STATE_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for frame in rows:
            if len(frame):
                yield from self._apply(frame)

    def _apply(self, frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
        """Compare one frame's newest versions with the state, however many frames follow."""
        for field in ID_FIELDS:
            frame[field] = pd.Series([None if _missing(v) else int(v) for v in frame[field]],
                                     index=frame.index, dtype=object)
        newest = _newest_per_order(frame)
        known = self.current.exists()
        out = []
        for record in newest.itertuples(index=False, name=None):
            order_id, new = (int(record[0]),), record[1:]
            old = None
            if known and self.current.containsKey(order_id):
                old = tuple(self.current.getValue(order_id))
                if _version_key(old) >= _version_key(new):
                    continue
                out.append((old[3], old[2], old[4], -1))
            new = tuple(_clean(v) for v in new)
            out.append((new[3], new[2], new[4], 1))
            self.current.updateValue(order_id, new)
        if out:
            # As objects: a missing id would otherwise turn the others into floats.
            yield pd.DataFrame(out, columns=["delivery_date", "status", "customer_id", "delta"],
                               dtype=object)

    def close(self) -> None:
        pass


def order_group_deltas(stream: DataFrame, buckets: int) -> DataFrame:
    """+1/-1 group changes as order versions stream in (state kept per order).

    ``buckets`` hash buckets of orders are the grouping keys: each call
    handles a bucket's share of a micro-batch. The streaming job takes the
    number from :func:`~orderlens.streaming.common.state_buckets`, which keeps
    it fixed for a checkpoint.
    """
    text = {
        "updated_at": F.col("updated_at").cast("string"),
        "extract_timestamp": F.col("extract_timestamp").cast("string"),
        "delivery_date": F.col("delivery_date").cast("string"),
        "order_date": F.col("order_date").cast("string"),
        "created_at": F.col("created_at").cast("string"),
    } | {field: F.col(field).cast("string") for field in ID_FIELDS}
    prepared = stream.select(
        F.pmod(F.xxhash64("order_id"), F.lit(buckets)).alias("bucket"), "order_id",
        *[text.get(c, F.col(c)).alias(c) for c in VERSION_FIELDS])
    return prepared.groupBy("bucket").transformWithStateInPandas(
        statefulProcessor=CurrentVersionTracker(), outputStructType=DELTA_SCHEMA,
        outputMode="Append", timeMode="None")


def apply_open_deltas(previous: DataFrame | None, deltas: DataFrame) -> DataFrame:
    """Open-order counts after adding a batch's deltas; empty groups disappear."""
    changes = (deltas.where(F.col("status") != "COMPLETED")
               .select(F.col("delivery_date").cast("date").alias("delivery_date"), "status",
                       F.col("delta").cast("bigint").alias("order_count")))
    base = changes if previous is None else previous.select(
        "delivery_date", "status", "order_count").unionByName(changes)
    counts = (base.groupBy("delivery_date", "status").agg(F.sum("order_count").alias("order_count"))
              .where(F.col("order_count") != 0))
    return counts.withColumn(
        "total_open", F.sum("order_count").over(Window.partitionBy("delivery_date")).cast("double"))


def apply_pending_deltas(previous: DataFrame | None, deltas: DataFrame,
                         customers: DataFrame) -> DataFrame:
    """Pending orders per customer after a batch's deltas, with names attached."""
    changes = (deltas.where(F.col("status") == "PENDING")
               .select("customer_id", F.col("delta").cast("bigint").alias("count")))
    base = changes if previous is None else previous.select("customer_id", "count").unionByName(changes)
    counts = (base.groupBy("customer_id").agg(F.sum("count").alias("count"))
              .where(F.col("count") != 0))
    return (counts.join(customers.select("customer_id", "customer_name"), "customer_id", "left")
            .select("customer_id", "customer_name", "count"))


def stream_refresh_aggregates(spark: SparkSession, staged_path: str, customers: DataFrame,
                              open_orders: SnapshotTable, top_customers: SnapshotTable,
                              checkpoint: str, trigger: dict = EVERY_MINUTE,
                              max_files_per_trigger: int | None = None,
                              buckets: int | None = None) -> StreamingQuery:
    """Keep ``open_orders_agg`` and ``customer_pending_orders_agg`` current."""
    # The per-order state lives in a map state, which needs the RocksDB store.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    stream = file_stream(spark, staged_path, schemas.STAGED_ORDERS, max_files_per_trigger)
    deltas = order_group_deltas(stream, state_buckets(spark, checkpoint, buckets))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            open_orders.write_version(
                apply_open_deltas(previous_version(open_orders, batch_id, OPEN_SCHEMA), batch),
                batch_id + 1)
            top_customers.write_version(
                apply_pending_deltas(previous_version(top_customers, batch_id, CUSTOMER_SCHEMA),
                                     batch, customers),
                batch_id + 1)
        finally:
            batch.unpersist()

    writer = (deltas.writeStream.outputMode("append").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return start(writer, trigger)


def read_open_orders(table: SnapshotTable) -> DataFrame:
    return read_latest(table, OPEN_SCHEMA).select("delivery_date", "status", "order_count",
                                                  "total_open")


def read_top_customers(table: SnapshotTable) -> DataFrame:
    return read_latest(table, CUSTOMER_SCHEMA)


LAG_SCHEMA = StructType([
    StructField("window_start", TimestampNTZType()), StructField("versions", LongType()),
    StructField("late_versions", LongType()), StructField("max_lag_seconds", DoubleType())])


def stream_extract_lag(spark: SparkSession, staged_path: str, table: SnapshotTable,
                       checkpoint: str, late_after_seconds: float = 300.0,
                       trigger: dict = EVERY_MINUTE,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per load hour: versions arrived, how many later than the threshold, the largest lag."""
    stream = file_stream(spark, staged_path, schemas.STAGED_ORDERS, max_files_per_trigger)
    lag = seconds_between("extract_timestamp", "updated_at")
    hourly = (stream.select(hour_start("extract_timestamp").alias("window_start"), lag.alias("lag"))
              .groupBy("window_start")
              .agg(F.count(F.lit(1)).alias("versions"),
                   F.count_if(F.col("lag") > late_after_seconds).alias("late_versions"),
                   F.max("lag").alias("max_lag_seconds")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        previous = previous_version(table, batch_id, LAG_SCHEMA)
        merged = batch if previous is None else (
            previous.join(batch.select("window_start"), "window_start", "left_anti")
            .unionByName(batch))
        table.write_version(merged, batch_id + 1)

    writer = (hourly.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return start(writer, trigger)


def read_extract_lag(table: SnapshotTable) -> DataFrame:
    return read_latest(table, LAG_SCHEMA)
