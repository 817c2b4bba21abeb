"""Star-schema jobs: load the dimensions, write the partitioned fact, refresh the views.

The fact is stored partitioned by delivery year (``delivery_year=2022`` ...
``delivery_year=2025``, everything else in ``delivery_year=default``). Rows are
dealt to tasks by year, delivery date and eight groups of orders, so a busy
year or date is split over many tasks, and sorted within each task by status
and delivery date, so Parquet row-group statistics serve the views' status
and date filters.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlens.operators import star
from orderlens.plans.concurrency import run_together
from orderlens.functions.time import ntz
from orderlens.sources import fs
from orderlens.sources.tables import LogBases, SnapshotTable, Warehouse

PARTITION = "delivery_year"

VIEWS = ["open_orders_by_date_status", "top3_delivery_dates", "pending_items_by_product",
         "top3_customers_pending_orders"]


def _count_write(df: DataFrame, write, name: str) -> int:
    """Run ``write(df)`` (which returns the written folder) and count the stored
    rows from the Parquet footers; ``name`` labels the table in errors."""
    path = write(df)
    if path is None:
        raise RuntimeError(f"writing {name} returned no path")
    return df.sparkSession.read.parquet(path).count()


def fact_schema(fact: DataFrame) -> StructType:
    return StructType(list(fact.schema.fields) + [StructField(PARTITION, StringType())])


def write_partitioned_fact(fact: DataFrame, table: SnapshotTable,
                           first_year: int = 2022, last_year: int = 2025) -> str:
    """Write the fact partitioned by delivery year with a 'default' partition."""
    routed = fact.withColumn(PARTITION, star.delivery_partition("delivery_date", first_year, last_year))
    return table.write(routed, partition_by=[PARTITION], cluster_by=["delivery_date", F.pmod(F.hash("order_id"), F.lit(8))],
                       sort_within=["status", "delivery_date"])


def read_fact(spark: SparkSession, path: str, schema: StructType, years: list[str] | None = None
              ) -> DataFrame:
    """Read a stored fact; ``years`` (partition names) prune the scan to those folders."""
    df = spark.read.schema(schema).parquet(path)
    if years is not None:
        df = df.where(F.col(PARTITION).isin(*years))
    return df


def partition_counts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows stored in each non-empty partition: ``(partition, rows)``."""
    return (read_fact(spark, path, schema).groupBy(PARTITION)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col(PARTITION).alias("partition"), "rows"))


def materialize_views(spark: SparkSession, fact: DataFrame, customers_dim: DataFrame,
                      warehouse: Warehouse) -> DataFrame:
    """Compute and store the four views from one fact; returns ``(view_name, rows)``.

    The fact is cached once and the four writes are submitted together. Each
    view is written as a new version of its table, so a rebuild replaces it
    and never appends.
    """
    # All four views count in-flight rows only.
    fact = star.filter_in_flight(fact).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fact.count()  # fill the cache once before the four views read it together
        built = {
            "open_orders_by_date_status": star.open_orders_by_date_status(fact),
            "top3_delivery_dates": star.top3_delivery_dates(fact),
            "pending_items_by_product": star.pending_items_by_product(fact),
            "top3_customers_pending_orders": star.top3_customers_pending_orders(fact, customers_dim),
        }
        rows = run_together([
            (lambda name=name, df=df: (name, _count_write(df, warehouse.analytics(name).write, name)))
            for name, df in built.items()])
    finally:
        fact.unpersist()
    return spark.createDataFrame(rows, "view_name string, rows bigint")


def build_star_schema(spark: SparkSession, customers: DataFrame, products: DataFrame,
                      staged_orders: DataFrame, staged_items: DataFrame,
                      warehouse: Warehouse) -> DataFrame:
    """Load both dimensions and the partitioned fact, then refresh the views.

    The views are computed from the fact as written (read back), so they
    always match the stored fact. Returns ``(table_name, rows)``.
    """
    dim_c = star.dim_customers(customers)
    dim_p = star.dim_products(products)
    fact = star.fact_orders(staged_orders, staged_items)
    fact_table = warehouse.analytics("fact_orders")

    def write_fact():
        path = write_partitioned_fact(fact, fact_table)
        return "fact_orders", read_fact(spark, path, fact_schema(fact)).count()

    rows = run_together([
        lambda: ("dim_customers", _count_write(dim_c, warehouse.analytics("dim_customers").write,
                                               "dim_customers")),
        lambda: ("dim_products", _count_write(dim_p, warehouse.analytics("dim_products").write,
                                              "dim_products")),
        write_fact,
    ])
    stored_fact = read_fact(spark, fact_table.current_path(), fact_schema(fact)).drop(PARTITION)
    stored_dim = warehouse.analytics("dim_customers").read()
    materialize_views(spark, stored_fact, stored_dim, warehouse)
    return spark.createDataFrame(rows, "table_name string, rows bigint")


class PartitionedFact:
    """The order fact with each partition in a folder of its own.

    A small table names the folder of every partition. An update writes folders only for the
    partitions that changed and then names them all anew, so readers see it as a whole.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._folders = LogBases(spark, f"{root}/partitions")

    def read(self, schema: StructType, names: list[str] | None = None) -> DataFrame:
        """The stored rows, or those of some partitions."""
        paths = [path for name, (found, _) in self._folders.read()[1].items() for path in found
                 if names is None or name in names]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def replace(self, rows: DataFrame, names: list[str] | None = None) -> None:
        """Store `rows` in place of the partitions `names` (default: of all)."""
        number, entries = self._folders.read()
        folder = f"{self.root}/rows-{uuid.uuid4().hex}"
        (rows.withColumn(PARTITION, star.delivery_partition())
         .repartition(PARTITION, "delivery_date", F.pmod(F.hash("order_id"), F.lit(8)))
         .sortWithinPartitions(PARTITION, "status", "delivery_date")
         .write.partitionBy(PARTITION).parquet(folder))
        kept = {name: entry for name, entry in entries.items() if names is not None and name not in names}
        new = [name for name in fs.list_names(self.spark, folder) if name.startswith(f"{PARTITION}=")]
        self._folders.replace(number, kept | {
            name.split("=", 1)[1]: ([f"{folder}/{name}"], 0) for name in new})


def _fact_of(orders: DataFrame, staged_orders: DataFrame, staged_items: DataFrame) -> DataFrame:
    """Fact rows of some `orders` (`order_id`), from their versions and those of all items that
    ever named one of them."""
    items = staged_items.join(orders, "order_id", "left_semi").select("order_item_id").distinct()
    return star.fact_orders(staged_orders.join(orders, "order_id", "left_semi"),
                            staged_items.join(items, "order_item_id", "left_semi"))


def refresh_star_schema(spark: SparkSession, staged_orders: DataFrame, staged_items: DataFrame,
                        customers: DataFrame, fact: PartitionedFact, warehouse: Warehouse,
                        cut) -> DataFrame:
    """Bring a fact stored before the loads since ``cut`` up to date, and the four views with it.

    Only orders that a new version can touch are worked out again: those with new versions, and
    those that an item with new versions has ever named. Partitions in which none of their
    rows differs aren't written. Returns for each other one its name as ``partition``, the
    ``rows_removed`` and ``rows_added``, and the ``rows`` it holds now.
    """
    new = F.col("extract_timestamp") >= ntz(cut)
    moved = staged_items.join(staged_items.where(new).select("order_item_id").distinct(), "order_item_id", "left_semi")
    touched = (staged_orders.where(new).select("order_id").union(moved.select("order_id"))
               .where("order_id is not null").distinct().persist(StorageLevel.MEMORY_AND_DISK))
    now = _fact_of(touched, staged_orders, staged_items).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        before = fact.read(now.schema)
        columns = now.columns
        differing = (before.join(touched, "order_id", "left_semi").select(*columns, F.lit(-1).alias("sign"))
                     .union(now.select(*columns, F.lit(1).alias("sign")))
                     .groupBy(*columns).agg(F.sum("sign").alias("sign")).where("sign <> 0"))
        changes = {r["partition"]: (r["removed"], r["added"]) for r in differing.groupBy(
            star.delivery_partition().alias("partition")).agg(
            F.count_if(F.col("sign") < 0).alias("removed"), F.count_if(F.col("sign") > 0).alias("added")).collect()}
        names = list(changes)
        if names:
            added = now.where(star.delivery_partition().isin(*names))
            fact.replace(fact.read(now.schema, names).join(touched, "order_id", "left_anti")
                         .select(*columns).union(added.select(*columns)), names)
    finally:
        now.unpersist()
        touched.unpersist()
    materialize_views(spark, fact.read(now.schema), star.dim_customers(customers), warehouse)
    return spark.createDataFrame(
        [(name, *counts, fact.read(now.schema, [name]).count()) for name, counts in changes.items()],
        "partition string, rows_removed bigint, rows_added bigint, rows bigint")
