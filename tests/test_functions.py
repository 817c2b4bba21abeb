"""Column helpers: status sets and time arithmetic independent of the session time zone."""

import datetime as dt

from pyspark.sql import functions as F

from orderlens.functions import hour_start, hours_between, in_flight, is_open, is_pending, month_start


def test_status_sets_are_exact(spark):
    df = spark.createDataFrame([("PENDING",), ("Pending",), ("PENDING ",), ("PROCESSING",),
                                ("REPROCESSING",), ("COMPLETED",), (None,)], "status string")
    got = {r[0]: (r[1], r[2], r[3]) for r in
           df.select("status", is_open(), is_pending(), in_flight()).collect()}
    assert got["PENDING"] == (True, True, True)
    assert got["Pending"] == (True, False, False) and got["PENDING "] == (True, False, False)
    assert got["REPROCESSING"] == (True, False, False)
    assert got["COMPLETED"] == (False, False, False)
    assert got[None] == (None, None, None)


def test_time_helpers_ignore_a_daylight_saving_session_zone(spark):
    # 2025-03-09 02:00 does not exist in America/New_York; NTZ values must not care.
    rows = [(dt.datetime(2025, 3, 9, 1, 30), dt.datetime(2025, 3, 9, 3, 30))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    expr = [hours_between("b", "a").alias("h"), hour_start("b").alias("s"),
            month_start("b").alias("m")]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = df.select(*expr).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    plain = df.select(*expr).first()
    assert shifted == plain
    assert plain["h"] == 2.0 and plain["s"] == dt.datetime(2025, 3, 9, 3, 0)
    assert plain["m"] == dt.date(2025, 3, 1)
    assert df.select(F.col("a").cast("string")).first()[0] == "2025-03-09 01:30:00"
