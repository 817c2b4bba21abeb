"""Loading batches into the staging layer.

Snapshots (customers, products) are replaced as a whole; version logs
(orders, order items) only ever grow. Rows loaded are counted from the
written Parquet files, whose footers hold the row counts, so counting does
not re-read the data or re-run the extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.sources.extract import stamp_extract_time
from orderlens.sources.tables import SnapshotTable, VersionLog


def _write_counted(df: DataFrame, write) -> int:
    """Run ``write(df)`` (which returns the written folder) and count the stored rows."""
    path = write(df)
    return df.sparkSession.read.parquet(path).count()


def full_refresh_load(source: DataFrame, target: SnapshotTable, now) -> int:
    """Replace a staged snapshot with the whole source, stamped with ``now``.

    An empty source leaves the previous snapshot untouched and returns 0.
    """
    if source.isEmpty():
        return 0
    return _write_counted(stamp_extract_time(source, now), target.write)


def append_load(delta: DataFrame, log: VersionLog, now) -> int:
    """Append a stamped delta to a version log as one new batch folder, without
    merging or deduplicating. An empty delta writes nothing at all."""
    if delta.isEmpty():
        return 0
    return _write_counted(stamp_extract_time(delta, now), log.append)
