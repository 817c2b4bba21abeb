"""Jobs that maintain stored tables: merges, change-feed folding, compaction,
incrementally maintained current state, quarantine and the validation run.

Every job writes its result as a new version of a snapshot table
(:class:`~orderlens.sources.tables.SnapshotTable`): the input being read is
never overwritten, and readers switch to the new version only after Spark
has committed it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions.time import ntz
from orderlens.operators import deletes, merge, quality
from orderlens.operators.versions import (
    compact_version_log,
    latest_order_items,
    latest_orders,
    merge_current,
    split_at,
)
from orderlens.plans.concurrency import run_together
from orderlens.sources.tables import KeyedLog, SnapshotTable, VersionLog
from orderlens.streaming.change_feed import current_rows, event_batches


def write_and_read(table: SnapshotTable, df: DataFrame) -> DataFrame:
    """Write ``df`` as the table's next version and return the stored rows."""
    table.write(df)
    return table.read()


def apply_change_feed(snapshot: DataFrame, feed: DataFrame, state: SnapshotTable) -> DataFrame:
    """Fold a change feed into the state table and return the live rows.

    The stored state keeps delete markers and the deciding ``seq`` per order;
    if the table already has a version it is the starting point, otherwise
    ``snapshot`` is.
    """
    base = state.read() if state.exists() else merge.snapshot_state(snapshot)
    stored = write_and_read(state, merge.fold_changes(base, feed))
    return merge.live_rows(stored).select(*merge.IMAGE_COLUMNS)


def stage_item_changes(feed: DataFrame, events: SnapshotTable) -> int:
    """Store the events of an item change feed, deletes included, and return how many are new.

    An event that is stored already, or a later copy of it, is left out, so a load can be
    repeated. A copy that was received before the stored one is added and counts from then on.
    """
    new = merge.first_copies(feed)
    known = event_batches(events).read()
    if known is not None:
        new = new.join(known.select("seq", F.col("received_at").alias("known_at")), "seq", "left").where(
            F.col("known_at").isNull() | (F.col("received_at") < F.col("known_at"))).drop("known_at")
    new = new.persist()
    try:
        count = new.count()
        if count:
            events.write(new)
    finally:
        new.unpersist()
    return count


def current_items(staged_items: DataFrame, events: DataFrame) -> DataFrame:
    """Current items of the staged log after the staged changes: deleted items are gone."""
    columns = ["order_item_id", *merge.image_columns(events, "order_item_id")]
    return current_rows(latest_order_items(staged_items, columns), events, "order_item_id")


MARKER_SCHEMA = "table_name string, id bigint, last_updated_at timestamp_ntz, deleted_at timestamp_ntz"


def delete_markers(markers: SnapshotTable) -> DataFrame:
    """All stored delete markers."""
    paths = list(markers.paths_after(0).values())
    if not paths:
        return markers.spark.createDataFrame([], MARKER_SCHEMA)
    return markers.spark.read.schema(MARKER_SCHEMA).parquet(*paths)


def stage_source_deletes(tables: dict[str, tuple[DataFrame, DataFrame, str]], markers: SnapshotTable,
                         now) -> DataFrame:
    """Mark the keys that the source has deleted, and return all that are deleted now.

    ``tables`` has the staged log, the live table and the key of each table name. A key that is
    marked already gets a second marker only if it was extracted again in between.
    """
    found = None
    for name, (staged, live, key) in tables.items():
        gone = deletes.deleted_keys(staged, live, key).withColumn("table_name", F.lit(name))
        found = gone if found is None else found.union(gone)
    found = found.persist()
    try:
        known = delete_markers(markers).groupBy("table_name", "id").agg(F.max("deleted_at").alias("known_at"))
        new = (found.join(known, ["table_name", "id"], "left")
               .where(F.col("known_at").isNull() | (F.col("last_extract") > F.col("known_at")))
               .select("table_name", "id", "last_updated_at", ntz(now).alias("deleted_at")))
        if not new.isEmpty():
            markers.write(new)
    finally:
        found.unpersist()
    return found.select("table_name", "id", "last_updated_at")


def store_logs_by_key(logs: dict[str, tuple[DataFrame, str]], root: str, parts: int) -> DataFrame:
    """Store logs in parts by key; returns ``table_name`` with its stored ``rows`` and ``keys``."""
    counts = []
    for name, (rows, key) in logs.items():
        with KeyedLog(rows.sparkSession, f"{root}/{name}", rows.schema, key, parts) as log:
            log.append(rows)
            counts.append((name, *log.read().groupBy(key).count()
                           .agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()))
    return rows.sparkSession.createDataFrame(counts, "table_name string, rows bigint, keys bigint")


def replay_daily_customer_updates(spark: SparkSession, customers: DataFrame, changes: DataFrame,
                                  table: SnapshotTable) -> DataFrame:
    """Apply customer changes one day at a time, each day's table a new snapshot.

    Days are taken in date order from the change batch itself (one small
    distinct-dates query); each day's batch is merged into the previous day's
    stored table. The final table equals merging all changes at once.
    """
    days = [r["day"] for r in changes.select(F.to_date("requested_at").alias("day"))
            .distinct().orderBy("day").collect()]
    current = customers.select(*merge.CUSTOMER_COLUMNS)
    for day in days:
        # Bounds on the column itself let the scan skip the files of other days.
        batch = changes.where((F.col("requested_at") >= ntz(day))
                              & (F.col("requested_at") < ntz(day + dt.timedelta(days=1))))
        current = write_and_read(table, merge.upsert_customers(current, batch))
    if not days:
        current = write_and_read(table, current)
    return current


def build_current_state(staged_orders: DataFrame, cut, table: SnapshotTable) -> DataFrame:
    """Store the current orders among versions loaded before ``cut``."""
    before = staged_orders.where(F.col("extract_timestamp") < ntz(cut))
    return write_and_read(table, latest_orders(before))


def merge_delta_into_current(staged_orders: DataFrame, cut, table: SnapshotTable) -> DataFrame:
    """Merge versions loaded at or after ``cut`` into the stored state.

    Reads the stored state instead of rescanning the log before the cut, then
    writes the merged state as the table's next version.
    """
    state = table.read(schemas.STAGED_ORDERS)
    delta = staged_orders.where(F.col("extract_timestamp") >= ntz(cut))
    return write_and_read(table, merge_current(state, delta))


def historic_current_union(staged_orders: DataFrame, as_of, history: SnapshotTable) -> DataFrame:
    """Current orders from a stored history-before-``as_of`` state plus newer versions.

    The history side is stored once and reused; an order changed after the cut
    appears once because the union is ranked again.
    """
    before, after = split_at(staged_orders, ntz(as_of))
    stored = write_and_read(history, latest_orders(before))
    return merge_current(stored, after)


def compact_log(log: VersionLog) -> DataFrame:
    """Compact an order log, switch its readers to the result and return what they see."""
    log.compact(compact_version_log)
    return log.read()


def quarantine_versions(staged_items: DataFrame, root: str) -> tuple[str, str]:
    """Split the item log into a clean log and a quarantine table.

    Clean rows keep exactly their columns, the others gain a ``reason``; either
    side may be empty. Returns the folders of the two.
    """
    reason = quality.version_reason()
    clean, bad = f"{root}/clean", f"{root}/quarantined"
    run_together([
        lambda: staged_items.where(reason.isNull()).write.parquet(clean),
        lambda: staged_items.withColumn("reason", reason).where("reason is not null")
        .write.parquet(bad)])
    return clean, bad


def validate_and_store(rules, report: SnapshotTable, quarantine: SnapshotTable) -> DataFrame:
    """Write the violating rows, then the report counted from them; return the stored report.

    The tables are read and joined once.
    """
    violations = write_and_read(quarantine, quality.violating_rows(rules))
    return write_and_read(report, quality.data_quality_report(violations, rules))
