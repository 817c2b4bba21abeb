"""Forecasting demand and scoring open orders from the order history.

* :func:`product_demand_forecast`: a seasonal-average forecast of daily units
  per product. For each product and weekday it averages the units ordered on
  that weekday over the last ``history_weeks`` weeks (days without orders
  count as zero) and projects that onto the next ``horizon_days`` days.
* :func:`order_completion_model`: a logistic regression (Spark ML, trained
  on the cluster) of whether an open order completes within the next ten days,
  learned from the open orders of several past moments and applied to the
  current state of all open orders.

Both build their inputs with joins and aggregations over the current orders
and items; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.status import is_open
from orderlens.functions.time import seconds_between
from orderlens.functions.versions import ITEM_VERSION_ORDER
from orderlens.operators.versions import ITEM_DECIDING, latest_order_items, latest_orders, newest_per_key


def daily_units(staged_orders: DataFrame, staged_items: DataFrame) -> DataFrame:
    """Units ordered per product and order date, from current items of current orders."""
    orders = latest_orders(staged_orders, ["order_id", "order_date"])
    items = latest_order_items(staged_items, ["order_item_id", "order_id", "product_id", "quanity"])
    return (items.where(F.col("product_id").isNotNull() & F.col("quanity").isNotNull())
            .join(orders.where(F.col("order_date").isNotNull()), "order_id")
            .groupBy("product_id", F.col("order_date").alias("day"))
            .agg(F.sum("quanity").alias("units")))


def product_demand_forecast(staged_orders: DataFrame, staged_items: DataFrame, as_of,
                            horizon_days: int = 14, history_weeks: int = 8) -> DataFrame:
    """Forecast units per product for each of the ``horizon_days`` days after ``as_of``."""
    as_of_date = F.lit(str(as_of)).cast("date")
    start = F.date_sub(as_of_date, 7 * history_weeks - 1)
    history = daily_units(staged_orders, staged_items).where(
        (F.col("day") >= start) & (F.col("day") <= as_of_date))
    weekday_mean = (history.groupBy("product_id", F.dayofweek("day").alias("weekday"))
                    .agg((F.sum("units") / F.lit(float(history_weeks))).alias("forecast_units")))
    horizon = F.sequence(F.date_add(as_of_date, 1), F.date_add(as_of_date, horizon_days))
    # Every product ever ordered has a forecast; one without recent orders has zeros.
    days = (staged_items.where(F.col("product_id").isNotNull()).select("product_id").distinct()
            .select("product_id", F.explode(horizon).alias("forecast_date"))
            .withColumn("weekday", F.dayofweek("forecast_date")))
    return (days.join(weekday_mean, ["product_id", "weekday"], "left")
            .select("product_id", "forecast_date",
                    F.coalesce(F.col("forecast_units"), F.lit(0.0)).alias("forecast_units")))


# Days before the outcome is known at which orders are observed for training:
# open orders of every age, as they are when scored.
LOOK_BACKS = [0, 30, 90, 180, 360, 540]
FEATURES = ["log_age", "age_unknown", "log_idle", "versions", "is_pending", "is_processing",
            "is_reprocessing", "lines", "units"]


def _baskets(staged_items: DataFrame, moments: Column | None = None) -> DataFrame:
    """Lines and units of each order's current items, or of those at each of some `moments`."""
    if moments is None:
        items = latest_order_items(staged_items, ["order_item_id", "order_id", "quanity"])
    else:
        known = (staged_items.select(*ITEM_DECIDING, F.explode(moments).alias("moment"))
                 .where(F.col("updated_at") <= F.col("moment")))
        items = newest_per_key(known, ["order_item_id", "moment"], "updated_at", ITEM_VERSION_ORDER)
    keys = ["order_id"] + (["moment"] if moments is not None else [])
    return items.where(F.col("order_id").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).cast("double").alias("lines"),
        F.coalesce(F.sum("quanity"), F.lit(0)).cast("double").alias("units"))


def _features(orders: DataFrame, baskets: DataFrame, *keep: str | Column) -> DataFrame:
    """Features of open orders at their ``moment``; unknown times count as age 0, marked."""
    def days_since(time: str) -> Column:
        days = seconds_between(F.col("moment"), F.col(time)) / F.lit(86400.0)
        return F.log1p(F.greatest(F.coalesce(days, F.lit(0.0)), F.lit(0.0)))

    def status_is(value: str) -> Column:
        return F.coalesce(F.col("status") == value, F.lit(False)).cast("double")

    keys = [c for c in ("order_id", "moment") if c in baskets.columns]
    return (orders.join(baskets, keys, "left").fillna(0.0, ["lines", "units"])
            .select("order_id", *keep, days_since("created_at").alias("log_age"),
                    F.col("created_at").isNull().cast("double").alias("age_unknown"),
                    days_since("changed_at").alias("log_idle"),
                    F.coalesce("versions", F.lit(0)).cast("double").alias("versions"),
                    status_is("PENDING").alias("is_pending"),
                    status_is("PROCESSING").alias("is_processing"),
                    status_is("REPROCESSING").alias("is_reprocessing"), "lines", "units"))


def completion_training_set(staged_orders: DataFrame, staged_items: DataFrame, as_of,
                            within_days: int = 10) -> DataFrame:
    """Orders as they stood at past moments, and whether they completed soon after.

    Each order is observed at the moments of ``LOOK_BACKS`` at which it existed and
    was open, with the items it had then. The label is 1 when it completed within
    ``within_days`` of that moment, for the first time or again; all moments lie at least
    so long before ``as_of``.
    """
    latest = _dt.datetime.fromisoformat(str(as_of)) - _dt.timedelta(days=within_days)
    moments = F.array(*[F.lit(str(latest - _dt.timedelta(days=d))).cast("timestamp_ntz")
                        for d in LOOK_BACKS])
    past = F.col("updated_at") <= F.col("moment")
    soon = ~past & (F.col("updated_at") <= F.col("moment") + F.make_dt_interval(F.lit(within_days)))
    seen = (staged_orders.where(F.col("updated_at").isNotNull())
            .select("order_id", "updated_at", "extract_timestamp", "status", "created_at",
                    F.explode(moments).alias("moment"))
            .groupBy("order_id", "moment")
            .agg(F.max_by("status", F.when(past, F.struct("updated_at", "extract_timestamp"))).alias("status"),
                 F.min(F.when(past, F.col("created_at"))).alias("created_at"),
                 F.max(F.when(past, F.col("updated_at"))).alias("changed_at"),
                 F.count_distinct(F.when(past, F.col("updated_at"))).alias("versions"),
                 F.count_if(soon & (F.col("status") == "COMPLETED")).alias("completions"))
            .where(is_open() & (F.col("versions") > 0)))
    label = (F.col("completions") > 0).cast("double").alias("label")
    return _features(seen, _baskets(staged_items, moments), "moment", label)


def fit_completion_model(training: DataFrame):
    """Fit scaler + logistic regression on the cluster; returns the fitted pipeline."""
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="error"),
              StandardScaler(inputCol="raw", outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                                 regParam=0.001)]
    training = training.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return Pipeline(stages=stages).fit(training)
    finally:
        training.unpersist()


def order_completion_model(staged_orders: DataFrame, staged_items: DataFrame, as_of,
                           within_days: int = 10) -> DataFrame:
    """Score every current open order: the probability that it completes within
    ``within_days`` of ``as_of``, from its status, versions, age and basket.

    Returns ``order_id, status, created_at, p_complete``.
    """
    model = fit_completion_model(
        completion_training_set(staged_orders, staged_items, as_of, within_days))
    current = latest_orders(staged_orders, ["order_id", "status"]).where(is_open())
    history = staged_orders.groupBy("order_id").agg(
        F.min("created_at").alias("created_at"), F.max("updated_at").alias("changed_at"),
        F.count_distinct("updated_at").alias("versions"))
    orders = (current.join(history, "order_id")
              .withColumn("moment", F.lit(str(as_of)).cast("timestamp_ntz")))
    scored = model.transform(_features(orders, _baskets(staged_items), "status", "created_at"))
    return scored.select("order_id", "status", "created_at",
                         vector_to_array("probability")[1].alias("p_complete"))
