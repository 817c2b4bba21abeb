"""Incremental extraction from operational tables.

The staged version logs carry their own cursor: the largest ``updated_at``
already staged. A cycle reads source rows changed or created strictly after
it. The cursor is fetched once (a one-row aggregate) and then used as a
literal, so the predicate reaches the Parquet scan (row groups whose
statistics lie at or below the cursor are skipped) or the JDBC query.

The plain cursor misses deletes, intermediate states between polls, late
commits at or before the cursor and rows with both timestamps NULL; the
look-back variants trade a bounded re-read for catching late commits.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.time import ntz

EPOCH = "1970-01-01 00:00:00"


def watermark_column(log: DataFrame) -> F.Column:
    """Aggregate expression for a log's cursor: largest non-NULL ``updated_at`` or the epoch."""
    return F.coalesce(F.max("updated_at"), ntz(EPOCH))


def high_watermark(log: DataFrame) -> _dt.datetime:
    """The cursor of one staged log, fetched as a single value."""
    return log.agg(watermark_column(log).alias("w")).first()["w"]


def high_watermarks(logs: dict[str, DataFrame]) -> DataFrame:
    """One row per log: ``table_name`` and its ``watermark``."""
    frames = [log.agg(watermark_column(log).alias("watermark"))
              .select(F.lit(name).alias("table_name"), "watermark")
              for name, log in logs.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def changed_since(source: DataFrame, cursor) -> DataFrame:
    """Rows whose ``updated_at`` or ``created_at`` is strictly after ``cursor``.

    A NULL timestamp satisfies nothing, so rows with both NULL never qualify.
    """
    c = ntz(cursor)
    return source.where((F.col("updated_at") > c) | (F.col("created_at") > c))


def incremental_extract(source: DataFrame, staged_log: DataFrame) -> DataFrame:
    """Source rows changed or created after the staged log's cursor."""
    return changed_since(source, high_watermark(staged_log))


def _minus_minutes(value, minutes: int) -> _dt.datetime:
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    return value - _dt.timedelta(minutes=minutes)


def lookback_extract(source: DataFrame, staged_log: DataFrame, key: str = "order_id",
                     lookback_minutes: int = 5) -> DataFrame:
    """An incremental extract with the cursor moved back, skipping versions that are already staged.

    Re-reading the last minutes catches commits that landed late near the
    cursor; a null-safe anti-join on (key, ``updated_at``) drops candidates
    whose exact version is already in the log. The log side is first reduced
    to the candidates' keys, so only the recent slice of the log is joined.
    """
    cursor = _minus_minutes(high_watermark(staged_log), lookback_minutes)
    candidates = changed_since(source, cursor)
    staged_keys = (staged_log.select(key, "updated_at")
                   .join(candidates.select(key), key, "left_semi")
                   .distinct())
    cond = [candidates[key] == staged_keys[key],
            candidates["updated_at"].eqNullSafe(staged_keys["updated_at"])]
    return candidates.join(staged_keys, cond, "left_anti")


def ingest_time_extract(source: DataFrame, staged_log: DataFrame, now,
                        lookback_minutes: int = 5) -> DataFrame:
    """Extract by load time: cursor = last ``extract_timestamp`` (or ``now`` - 1 hour)
    moved back ``lookback_minutes``."""
    default = _minus_minutes(now, 60)
    last = staged_log.agg(F.max("extract_timestamp").alias("e")).first()["e"]
    cursor = _minus_minutes(last if last is not None else default, lookback_minutes)
    return changed_since(source, cursor)


def stamp_extract_time(batch: DataFrame, now) -> DataFrame:
    """Add one load timestamp (``timestamp_ntz``) to every row of a batch."""
    return batch.withColumn("extract_timestamp", ntz(now))
