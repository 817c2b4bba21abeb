"""Approximate answers, samples and models against brute force or held-out data."""

import math

import pytest
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.operators import approx, history, models, reports
from orderlens.operators.versions import latest_order_items, latest_orders
from orderlens.sources.tables import TableSource
from tests.helpers import ts


@pytest.fixture(params=["small", "odd"])
def tables(request, spark, small_dir, odd_dir):
    return TableSource(spark, small_dir if request.param == "small" else odd_dir)


def test_distinct_customers_within_five_percent_and_exact_when_small(tables):
    staged = tables.staged_orders
    got = {r[0]: r[1] for r in approx.distinct_customers_by_month(staged).collect()}
    exact = {r[0]: r[1] for r in
             staged.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
             .groupBy(F.trunc("order_date", "month")).agg(F.count_distinct("customer_id")).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        if n < 100:
            assert got[month] == n
        else:
            assert abs(got[month] - n) <= 0.05 * n


def test_frequent_products_match_brute_force(tables):
    current = latest_order_items(tables.staged_order_items, ["order_item_id", "product_id"])
    got = {r[0]: r[1] for r in approx.frequent_products(current).collect()}
    counts = {r[0]: r[1] for r in current.where(F.col("product_id").isNotNull())
              .groupBy("product_id").count().collect()}
    n = sum(counts.values())
    for product, lines in counts.items():
        if lines >= 0.01 * n:
            assert product in got and abs(got[product] - lines) <= 0.001 * n
        if lines < 0.005 * n:
            assert product not in got


def test_audit_sample_is_reproducible_and_sized(tables):
    current = latest_orders(tables.staged_orders, ["order_id", "status", "delivery_date"])
    a = approx.audit_sample(current, 0.1, 3)
    b = approx.audit_sample(current.repartition(7), 0.1, 3)
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    sizes = dict(a.groupBy("status").count().collect())
    for status, n in current.groupBy("status").count().collect():
        k = sizes.get(status, 0)
        assert abs(k - n * 0.1) <= 4 * math.sqrt(n * 0.1) + 1


def test_quantiles_are_within_one_percent_rank(tables):
    ful = history.order_fulfilment_time(tables.staged_orders)
    got = {r["month"]: r for r in history.fulfilment_time_quantiles(ful).collect()}
    by_month = {}
    for r in ful.where(F.col("created_at").isNotNull()).collect():
        by_month.setdefault(r["completed_at"].date().replace(day=1), []).append(r["hours_to_complete"])
    assert set(got) == set(by_month)
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        assert got[month]["orders"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[month][name]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_forecast_beats_last_period_on_held_out_weeks(spark, data_root):
    t = TableSource(spark, f"{data_root}/sf0.01")
    as_of = "2025-11-30"
    fc = models.product_demand_forecast(t.staged_orders, t.staged_order_items, as_of, 14, 8)
    assert fc.groupBy("product_id").count().where(F.col("count") != 14).count() == 0
    daily = models.daily_units(t.staged_orders, t.staged_order_items)
    cut = F.lit(as_of).cast("date")
    actual = (daily.where((F.col("day") > cut) & (F.col("day") <= F.date_add(cut, 14)))
              .groupBy("product_id").agg(F.sum("units").alias("actual")))
    naive = (daily.where((F.col("day") > F.date_sub(cut, 14)) & (F.col("day") <= cut))
             .groupBy("product_id").agg(F.sum("units").alias("naive")))
    predicted = fc.groupBy("product_id").agg(F.sum("forecast_units").alias("predicted"))
    scores = (predicted.join(actual, "product_id", "full").join(naive, "product_id", "full")
              .fillna(0).agg(F.sum(F.abs(F.col("predicted") - F.col("actual"))).alias("model"),
                             F.sum(F.abs(F.col("naive") - F.col("actual"))).alias("naive"),
                             F.sum("predicted").alias("total"), F.sum("actual").alias("truth"))
              .first())
    assert scores["model"] < scores["naive"]
    assert abs(scores["total"] - scores["truth"]) <= 0.25 * scores["truth"]


def test_completion_model_beats_chance_on_held_out_orders(spark, data_root):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import vector_to_array
    t = TableSource(spark, f"{data_root}/sf0.01")
    data = models.completion_training_set(t.staged_orders, t.staged_order_items,
                                          "2026-01-01 00:00:00").cache()
    held = F.crc32(F.col("order_id").cast("string")) % 10 < 3  # an order is on one side only
    scored = models.fit_completion_model(data.where(~held)).transform(data.where(held))
    # The simple rival: the share that completed, per status and age.
    group = ["is_pending", "is_processing", "is_reprocessing", F.floor("log_age").alias("age")]
    rates = data.where(~held).groupBy(*group).agg(F.avg("label").alias("rate"))
    rival = data.where(held).withColumn("age", F.floor("log_age")).join(rates, ["age", *group[:3]], "left")
    log_loss = -F.avg(F.log(F.greatest(F.when(F.col("label") == 1, F.col("p"))
                                       .otherwise(1 - F.col("p")), F.lit(1e-6))))
    own = scored.select("label", vector_to_array("probability")[1].alias("p")).agg(log_loss).first()[0]
    simple = rival.select("label", F.coalesce("rate", F.lit(0.5)).alias("p")).agg(log_loss).first()[0]
    assert own < 1.1 * simple
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
    assert auc > 0.7
    scored = models.order_completion_model(t.staged_orders, t.staged_order_items,
                                           "2026-01-01 00:00:00")
    assert scored.where((F.col("p_complete") < 0) | (F.col("p_complete") > 1)).count() == 0
    open_orders = reports.filter_open(t.staged_orders)
    assert scored.count() == open_orders.count()


def test_a_reopened_order_is_labelled_by_its_next_completion(spark):
    """Moments: ten days before 2025-03-11 and earlier; the order completes on Jan 2 and again on Mar 5."""
    def version(schema, **values):
        return tuple(values.get(f.name) for f in schema.fields)

    orders = [version(schemas.STAGED_ORDERS, order_id=1, status=status, created_at=ts("2025-01-01"),
                      updated_at=ts(at), extract_timestamp=ts(at))
              for status, at in [("PENDING", "2025-01-01"), ("COMPLETED", "2025-01-02"),
                                 ("PROCESSING", "2025-01-20"), ("COMPLETED", "2025-03-05")]]
    items = [version(schemas.STAGED_ORDER_ITEMS, order_item_id=1, order_id=1, quanity=quantity,
                     updated_at=ts(at), extract_timestamp=ts(at))
             for quantity, at in [(3, "2025-01-01"), (8, "2025-02-20")]]
    data = models.completion_training_set(spark.createDataFrame(orders, schemas.STAGED_ORDERS),
                                          spark.createDataFrame(items, schemas.STAGED_ORDER_ITEMS), "2025-03-11")
    # Open on Mar 1 (completed within ten days) and on Jan 30 (not); with the quantity of each moment.
    assert sorted((r.moment.date().isoformat(), r.label, r.units) for r in data.collect()) \
        == [("2025-01-30", 0.0, 3.0), ("2025-03-01", 1.0, 8.0)]


def test_every_product_has_a_forecast(spark, data_root):
    t = TableSource(spark, f"{data_root}/sf0.01")
    forecast = models.product_demand_forecast(t.staged_orders, t.staged_order_items, "2025-12-31")
    ordered = t.staged_order_items.where("product_id is not null").select("product_id").distinct()
    assert forecast.select("product_id").distinct().count() == ordered.count()
    assert forecast.count() == 14 * ordered.count()
