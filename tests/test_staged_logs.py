"""Version logs, stored reports and quality jobs in cases worked out by hand."""

import datetime as dt

import pytest

from orderlens import schemas
from orderlens.operators.history import status_durations
from orderlens.operators.reports import open_orders_agg
from orderlens.plans import archive, maintenance
from orderlens.plans.runs import run_full_refresh_load
from orderlens.sources import fs
from orderlens.sources.export import export_csv, read_csv_export
from orderlens.sources.loads import append_load
from orderlens.sources.tables import LogBases, SnapshotTable, Warehouse
from orderlens.streaming.aggregates import order_group_deltas
from orderlens.streaming.change_feed import stored_events, stream_change_events
from orderlens.streaming.staging import stream_to_staging


def at(hour, minute=0):
    return dt.datetime(2025, 3, 1, hour, minute)


def order(order_id, status, updated, loaded=None):
    values = {"order_id": order_id, "status": status, "updated_at": updated, "extract_timestamp": loaded}
    return tuple(values.get(f.name) for f in schemas.DECLARED["staged_orders"].fields)


def orders(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.DECLARED["staged_orders"])


def test_streamed_rows_are_part_of_the_log(spark, scratch):
    log = Warehouse(spark, f"{scratch}/wh").log("orders")
    log.append(orders(spark, order(1, "PENDING", at(1), at(2))))
    source = orders(spark, order(2, "PENDING", at(5))).drop("extract_timestamp")
    source.write.parquet(f"{scratch}/source")
    stream_to_staging(spark, f"{scratch}/source", source.schema, log.stream_path, f"{scratch}/checkpoint",
                      {"availableNow": True}).awaitTermination()
    assert sorted(r.order_id for r in log.read().collect()) == [1, 2]
    assert log.watermark() == at(5)


def test_readers_switch_to_a_compaction_and_see_later_batches(spark, scratch):
    log = Warehouse(spark, f"{scratch}/wh").log("orders")
    twice = order(1, "PENDING", at(1), at(2)), order(1, "PENDING", at(1), at(3))
    log.append(orders(spark, *twice))
    assert log.read().count() == 2
    assert [r.extract_timestamp for r in maintenance.compact_log(log).collect()] == [at(2)]
    append_load(orders(spark, order(1, "COMPLETED", at(4))).drop("extract_timestamp"), log, "2025-03-01 05:00:00")
    assert sorted(r.status for r in log.read().collect()) == ["COMPLETED", "PENDING"]
    assert maintenance.compact_log(log).count() == 2
    assert log.watermark() == at(4)


@pytest.mark.parametrize("versions", [10, 100])
def test_finding_a_version_takes_few_checks(spark, scratch, monkeypatch, versions):
    table = SnapshotTable(spark, f"{scratch}/table")
    for number in range(1, versions + 1):
        fs.write_text(spark, f"{table.root}/version-{number:06d}/_SUCCESS", "")
    checks = []
    exists = fs.exists
    monkeypatch.setattr(fs, "exists", lambda s, path: checks.append(path) or exists(s, path))
    assert table.current_path().endswith(f"{versions:06d}")
    assert table.latest_before(versions).endswith(f"{versions - 1:06d}")
    assert len(checks) == 2


@pytest.mark.parametrize("batches", [3, 12])
def test_a_load_makes_a_fixed_number_of_file_checks(spark, scratch, monkeypatch, batches):
    log = Warehouse(spark, f"{scratch}/wh").log("orders")
    for number in range(batches):
        log.append(orders(spark, order(number, "PENDING", at(1, number))))
    checks, exists = [], fs.exists
    monkeypatch.setattr(fs, "exists", lambda s, path: checks.append(path) or exists(s, path))
    assert log.watermark() == at(1, batches - 1)
    log.append(orders(spark, order(99, "PENDING", at(2))))
    assert len(checks) == 7
    assert log.watermark() == at(2)


def test_a_batch_that_arrives_during_a_compaction_is_read_once(spark, scratch):
    log = Warehouse(spark, f"{scratch}/wh").log("orders")
    log.append(orders(spark, order(1, "PENDING", at(1))))

    def reduce(rows):
        log.append(orders(spark, order(2, "PENDING", at(2))))
        return rows

    log.compact(reduce)
    assert sorted(r.order_id for r in log.read().collect()) == [1, 2]


def test_of_two_changes_prepared_together_the_second_fails(spark, scratch):
    log = Warehouse(spark, f"{scratch}/wh").log("orders")
    log.append(orders(spark, order(1, "PENDING", at(1))))
    with pytest.raises(Exception, match="already exists"):
        log.compact(lambda rows: log.compact(lambda same: same) or rows)
    assert log.read().count() == 1


def log_rows(*logs):
    return sorted((tuple(r) for log in logs for r in log.read().collect()), key=str)


def test_archiving_survives_a_stop_at_each_step(spark, scratch, small_dir, monkeypatch):
    wh, before = Warehouse(spark, f"{scratch}/wh"), "2024-01-01 00:00:00"
    names = ["orders", "order_items"]
    logs = {name: wh.log(name, [f"{small_dir}/staged_{name}.parquet"]) for name in names}
    logs["orders"].append(orders(spark, order(-1, "COMPLETED", at(1)), order(-2, "PENDING", None)))
    rows = {name: log_rows(log) for name, log in logs.items()}
    report = sorted(map(str, open_orders_agg(logs["orders"].read()).collect()))
    cursors = [log.watermark() for log in logs.values()]
    write, replace, steps = archive.write_rows, LogBases.replace, []

    def stops_at(last, action):
        def step(*args):
            steps.append(1)
            if len(steps) == last:
                raise RuntimeError("stopped for the test")
            return action(*args)
        return step

    for last in range(1, 8):  # six folders and the switch
        steps.clear()
        monkeypatch.setattr(archive, "write_rows", stops_at(last, write))
        monkeypatch.setattr(LogBases, "replace", stops_at(last, replace))
        with pytest.raises(RuntimeError):
            archive.archive_finished_orders(wh, *logs.values(), before)
        assert wh.archive("orders").read().count() == 0
        assert {name: log_rows(log) for name, log in logs.items()} == rows
    monkeypatch.undo()

    moved = archive.archive_finished_orders(wh, *logs.values(), before).collect()
    assert 0 < sum(r.order_rows for r in moved) == wh.archive("orders").read().count() < len(rows["orders"])
    assert sum(r.item_rows for r in moved) == wh.archive("order_items").read().count() > 0
    assert archive.archive_finished_orders(wh, *logs.values(), before).count() == 0
    later = archive.archive_finished_orders(wh, *logs.values(), "2025-06-01 00:00:00").count()
    assert later > 0
    for name, log in logs.items():
        assert log_rows(log, wh.archive(name)) == rows[name]
    assert sorted(map(str, open_orders_agg(logs["orders"].read()).collect())) == report
    assert [log.watermark() for log in logs.values()] == cursors


def test_quarantine_without_a_bad_row(spark, scratch):
    items = spark.createDataFrame([], schemas.DECLARED["staged_order_items"])
    clean, bad = maintenance.quarantine_versions(items, f"{scratch}/checked")
    assert spark.read.parquet(clean).columns == items.columns
    assert spark.read.parquet(bad).count() == 0


def test_refresh_from_an_empty_source_is_empty(spark, scratch):
    spark.createDataFrame([], schemas.DECLARED["src_customers"]).write.parquet(f"{scratch}/src_customers.parquet")
    assert run_full_refresh_load(spark, scratch).count() == 0


def test_a_line_break_survives_the_export(spark, scratch):
    report = spark.createDataFrame([("two\nlines", 1), ("one", 2)], "status string, n int")
    path = export_csv(report, "lines", scratch, "2025-03-01 00:00:00")
    assert sorted(read_csv_export(spark, path, report.schema).collect()) == sorted(report.collect())


def test_no_time_in_a_status_does_not_count(spark):
    log = orders(spark, order(1, "PENDING", at(1)), order(1, "PROCESSING", at(1)), order(1, "COMPLETED", at(3)),
                 order(2, "PROCESSING", at(1)), order(2, "COMPLETED", at(5)))
    assert [tuple(r) for r in status_durations(log).collect()] == [("PROCESSING", 2, 6.0, 3.0)]


def test_large_ids_beside_a_missing_one_stay_exact(spark, scratch):
    large = 9007199254740993  # a float cannot hold it
    fields = [f.name for f in schemas.DECLARED["staged_orders"].fields]
    rows = [list(order(i, "PENDING", at(1))) for i in (1, 2, 3)]
    rows[0][fields.index("customer_id")] = large
    rows[1][fields.index("customer_id")] = 5
    orders(spark, *map(tuple, rows)).write.parquet(f"{scratch}/in")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    stream = spark.readStream.schema(schemas.DECLARED["staged_orders"]).parquet(f"{scratch}/in")
    (order_group_deltas(stream, 1).writeStream.format("parquet").option("path", f"{scratch}/out")
     .option("checkpointLocation", f"{scratch}/state").trigger(availableNow=True).start().awaitTermination())
    assert {r.customer_id for r in spark.read.parquet(f"{scratch}/out").collect()} == {large, 5, None}


def test_change_images_keep_microseconds(spark, scratch):
    moment = dt.datetime(2025, 3, 1, 1, 2, 3, 456789)
    image = tuple(moment if f.name == "updated_at" else 7 if f.name == "order_id" else None
                  for f in schemas.ORDER_IMAGE.fields)
    event = {"seq": 1, "op": "I", "order_id": 7, "commit_ts": moment, "received_at": moment, "after": image}
    row = tuple(event.get(f.name) for f in schemas.ORDER_CHANGE_FEED.fields)
    spark.createDataFrame([row], schemas.ORDER_CHANGE_FEED).write.parquet(f"{scratch}/in")
    events = SnapshotTable(spark, f"{scratch}/events")
    stream_change_events(spark, f"{scratch}/in", events, f"{scratch}/state",
                         trigger={"availableNow": True}).awaitTermination()
    assert stored_events(events).first().after.updated_at == moment
