"""Snapshot tables, version logs, stream change batches and run folders."""

import os

import pytest
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.operators.versions import newest_per_key
from orderlens.session import ensure_checkpoint_dir, new_run_dir
from orderlens.sources.tables import SnapshotTable, VersionLog
from orderlens.streaming.common import ChangeBatches
from tests.helpers import rows


def test_snapshot_versions_replace_without_overwriting(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/t")
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    first = table.write(spark.createDataFrame([(1,)], "x long"))
    second = table.write(spark.createDataFrame([(2,), (3,)], "x long"))
    assert first != second and os.path.exists(first)
    assert table.versions() == [1, 2]
    assert sorted(r[0] for r in table.read().collect()) == [2, 3]


def test_unfinished_version_is_invisible(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/t")
    table.write(spark.createDataFrame([(1,)], "x long"))
    os.makedirs(table.version_path(2))  # a write that never committed
    assert table.versions() == [1]
    assert rows(table.read()) == [(1,)]
    assert table.write(spark.createDataFrame([(5,)], "x long")).endswith("version-000003")


def test_write_version_retries_add_attempts_without_overwriting(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/t")
    first = table.write_version(spark.createDataFrame([(1,)], "x long"), 4)
    second = table.write_version(spark.createDataFrame([(1,)], "x long"), 4)
    assert first != second and os.path.exists(first) and os.path.exists(second)
    assert table.versions() == [4] and rows(table.read()) == [(1,)]
    assert table.latest_before(4) is None and "version-000004" in table.latest_before(5)


def test_version_log_reads_segments_in_place_and_appends_batches(spark, scratch, small_dir):
    base = f"{small_dir}/staged_orders.parquet"
    log = VersionLog(spark, f"{scratch}/log", schemas.STAGED_ORDERS, [base])
    before = log.read().count()
    extra = log.read().limit(5)
    log.append(extra)
    assert log.read().count() == before + 5
    assert len(log.batch_paths()) == 1
    assert VersionLog(spark, f"{scratch}/empty", schemas.STAGED_ORDERS).read().count() == 0


def test_change_batches_fold_and_compact(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/c")

    def fold(df):
        return newest_per_key(df, "k", "v", [], undated_newest=False)

    batches = ChangeBatches(table, fold)
    assert batches.read() is None
    table.write_version(spark.createDataFrame([(1, 1), (2, 5)], "k long, v long"), 1)
    table.write_version(spark.createDataFrame([(1, 3)], "k long, v long"), 2)
    batches.compact(2)
    table.write_version(spark.createDataFrame([(2, 4), (3, 1)], "k long, v long"), 3)
    assert batches.compactions() == [2]
    assert sorted(rows(batches.read())) == [(1, 3), (2, 5), (3, 1)]


def test_run_folders_live_under_the_checkpoint_folder(spark):
    root = ensure_checkpoint_dir(spark)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/") + "/orderlens/job-")


def test_newest_per_key_breaks_every_tie_the_same_way(spark):
    df = spark.createDataFrame(
        [(1, None, "b"), (1, None, "a"), (2, 5, "z"), (2, 7, "a"), (3, 1, None), (3, 1, "a")],
        "k long, v long, s string")
    got = sorted(rows(newest_per_key(df, "k", "v", ["s"])))
    assert got == [(1, None, "b"), (2, 7, "a"), (3, 1, "a")]
    shuffled = df.repartition(3).orderBy(F.rand(1))
    assert sorted(rows(newest_per_key(shuffled, "k", "v", ["s"]))) == got


def test_log_cursor_is_kept_per_batch(spark, scratch, small_dir):
    import datetime as dt
    base = f"{small_dir}/staged_orders.parquet"
    log = VersionLog(spark, f"{scratch}/log", schemas.STAGED_ORDERS, [base])
    expected = spark.read.parquet(base).agg(F.max("updated_at")).first()[0]
    assert log.watermark() == expected
    later = log.read().limit(1).withColumn("updated_at", F.lit("2030-01-01 00:00:00").cast("timestamp_ntz"))
    batch = log.append(later)
    assert log.watermark() == dt.datetime(2030, 1, 1)
    # A batch whose cursor was never written (a crash in between) gets one on demand.
    lost = log._batches.write(later.withColumn("updated_at", F.lit("2031-01-01 00:00:00")
                                               .cast("timestamp_ntz")))
    assert lost in log.batch_paths()
    assert log.watermark() == dt.datetime(2031, 1, 1)
    assert batch in log.batch_paths()
    assert VersionLog(spark, f"{scratch}/none", schemas.STAGED_ORDERS).watermark() == dt.datetime(1970, 1, 1)


def test_state_buckets_are_fixed_by_the_first_start(spark, scratch):
    from orderlens.streaming.common import state_buckets
    ckpt = f"{scratch}/ckpt"
    first = state_buckets(spark, ckpt)
    assert first == 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert state_buckets(spark, ckpt) == first
        assert state_buckets(spark, ckpt, requested=7) == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
