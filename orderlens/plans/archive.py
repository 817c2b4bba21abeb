"""Moving long-finished orders and their items from the staged logs to an archive.

All rows that stay and all rows that move are written to new folders first. One small
table then names these folders as what the logs and the archives consist of, for both logs
in one step. A run that breaks off before leaves everything as it was, apart from unused
folders; a run that breaks off after it has done its work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.status import COMPLETED
from orderlens.functions.time import ntz
from orderlens.operators.versions import latest_orders
from orderlens.plans.concurrency import run_together
from orderlens.sources.tables import VersionLog, Warehouse


def write_rows(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def finished_orders(log: VersionLog, before) -> DataFrame:
    """Ids of the orders whose current version is COMPLETED and older than ``before``.

    Streamed rows can't be moved, so orders with any of them wait.
    """
    current = latest_orders(log.read(), ["order_id", "status", "updated_at"])
    done = current.where((F.col("status") == COMPLETED) & (F.col("updated_at") < ntz(before)))
    return done.select("order_id").join(log.streamed(), "order_id", "left_anti")


def finished_items(log: VersionLog, finished: DataFrame) -> DataFrame:
    """Ids of the items of which every row names a finished order."""
    marked = log.read().select("order_item_id", "order_id").join(
        finished.withColumn("finished", F.lit(True)), "order_id", "left")
    return (marked.groupBy("order_item_id").agg(F.min(F.coalesce("finished", F.lit(False))).alias("all"))
            .where("all").select("order_item_id").join(log.streamed(), "order_item_id", "left_anti"))


def archive_finished_orders(warehouse: Warehouse, orders: VersionLog, items: VersionLog,
                            before) -> DataFrame:
    """Move orders finished before a moment, and items that name only such orders.

    Returns ``order_id`` with its moved ``order_rows``, and ``item_rows``, the moved item rows
    that name it.
    """
    # The cursors must know the rows that leave.
    orders.watermark(), items.watermark()
    number, entries = orders.bases.read()
    folder = f"{warehouse.root}/staging/archive_runs/{uuid.uuid4().hex}"
    done = write_rows(finished_orders(orders, before), f"{folder}/finished_orders")
    done_items = write_rows(finished_items(items, done), f"{folder}/finished_items")

    parts, last = {}, {}
    for name, log, key, moved in (("orders", orders, "order_id", done),
                                  ("order_items", items, "order_item_id", done_items)):
        rows, last[name] = log.stored(entries)
        parts[f"{name}/moved"] = rows.join(moved, key, "left_semi").select(rows.columns)
        parts[f"{name}/kept"] = rows.join(moved, key, "left_anti").select(rows.columns)
    written = dict(zip(parts, run_together([
        lambda name=name, df=df: write_rows(df, f"{folder}/{name}") for name, df in parts.items()])))

    if not done.isEmpty():
        for name, log in (("orders", orders), ("order_items", items)):
            archive = warehouse.archive(name).root
            entries[log.root] = [f"{folder}/{name}/kept"], last[name]
            entries[archive] = [*entries.get(archive, ([], 0))[0], f"{folder}/{name}/moved"], 0
        orders.bases.replace(number, entries)
    moved_items = written["order_items/moved"].groupBy("order_id").agg(F.count(F.lit(1)).alias("item_rows"))
    return (written["orders/moved"].groupBy("order_id").agg(F.count(F.lit(1)).alias("order_rows"))
            .join(moved_items, "order_id", "left")
            .select("order_id", "order_rows", F.coalesce("item_rows", F.lit(0)).alias("item_rows")))
