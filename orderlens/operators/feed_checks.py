"""Checks of change feeds: are events missing, and do they lead to the live tables?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.time import ntz
from orderlens.operators.merge import first_copies


def verify_change_feed(feed: DataFrame, live: DataFrame, key: str, as_of) -> DataFrame:
    """Rows whose events don't fit together, or don't lead to the live row of ``as_of``.

    An event is broken if its image from before differs from the image that the event
    before it left. ``live_row`` is ``missing``, ``unexpected`` or ``differs`` if the live
    table disagrees with the last event committed by ``as_of``, else ``same``.
    """
    in_order = Window.partitionBy(key).orderBy("seq")
    chain = first_copies(feed).select(
        key, "seq", "op", "after", (F.col("commit_ts") <= ntz(as_of)).alias("known"),
        ((F.row_number().over(in_order) > 1)
         & ~F.col("before").eqNullSafe(F.lag("after").over(in_order))).alias("broken"))
    left = F.when(F.col("op") != "D", F.col("after"))
    keys = chain.groupBy(key).agg(
        F.count_if("broken").alias("broken_events"),
        F.min(F.when(F.col("broken"), F.col("seq"))).alias("first_broken_seq"),
        F.max_by(F.struct(left.alias("row")), F.when(F.col("known"), F.col("seq"))).alias("last"))
    image = feed.schema["after"].dataType
    rows = live.select(key, F.struct(*image.names).cast(image).alias("live"))
    expected = F.col("last.row")
    state = (F.when(F.col("last").isNull() | expected.eqNullSafe(F.col("live")), "same")
             .when(F.col("live").isNull(), "missing").when(expected.isNull(), "unexpected").otherwise("differs"))
    return (keys.join(rows, key, "left")
            .select(F.col(key).alias("id"), "broken_events", "first_broken_seq", state.alias("live_row"))
            .where((F.col("broken_events") > 0) | (F.col("live_row") != "same")))
