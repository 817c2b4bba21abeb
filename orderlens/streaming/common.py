"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderlens.sources import fs
from orderlens.sources.tables import SnapshotTable


#: Files that a batch of a stream takes unless its caller says otherwise, so that the first
#: batch over a long log isn't the whole log.
FILES_PER_BATCH = 1000


def file_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder or glob, with a declared schema."""
    limit = str(max_files_per_trigger or FILES_PER_BATCH)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", limit).parquet(path)


def paired(left: DataFrame, right: DataFrame) -> DataFrame:
    """Two streams as one: each row is a struct in `left` or in `right`, the other is NULL."""
    sides = {"left": left, "right": right}
    parts = [rows.select(*[(F.struct(*rows.columns) if name == own else F.lit(None).cast(other.schema)).alias(name)
                           for name, other in sides.items()]) for own, rows in sides.items()]
    return parts[0].union(parts[1])


def start(writer, trigger: dict) -> StreamingQuery:
    """Start a stream writer with a trigger given as keyword arguments
    (``{"processingTime": "60 seconds"}`` or ``{"availableNow": True}``)."""
    return writer.trigger(**trigger).start()


def previous_version(table: SnapshotTable, batch_id: int, schema: StructType) -> DataFrame | None:
    """The table as left by the batches before ``batch_id`` (None if none yet)."""
    path = table.latest_before(batch_id + 1)
    if path is None:
        return None
    return table.spark.read.schema(schema).parquet(path)


def read_latest(table: SnapshotTable, schema: StructType) -> DataFrame:
    """The newest version of a stream-maintained table, or an empty frame."""
    path = table.current_path()
    if path is None:
        return table.spark.createDataFrame([], schema)
    return table.spark.read.schema(schema).parquet(path)


_COMPACTED = re.compile(r"^compacted-(\d{6,})(?:-([0-9a-f]{8,}))?$")


class ChangeBatches:
    """Per-batch change folders of a stream, read by folding them per key.

    Each micro-batch writes the keys it changed as version ``batch_id + 1`` of
    ``table``. Readers fold the newest compaction (``compacted-<n>``, all
    batches up to ``n`` folded into one row per key) with the batches after
    it, so reads stay bounded as long as the stream compacts now and then.
    ``fold`` picks one row per key from any set of such rows.
    """

    def __init__(self, table: SnapshotTable, fold: Callable[[DataFrame], DataFrame]):
        self.table = table
        self.fold = fold

    def _committed(self) -> dict[int, str]:
        chosen: dict[int, str] = {}
        for name in fs.list_names(self.table.spark, self.table.root):
            match = _COMPACTED.match(name)
            if match and fs.exists(self.table.spark, f"{self.table.root}/{name}/_SUCCESS"):
                number = int(match.group(1))
                if number not in chosen or name > chosen[number]:
                    chosen[number] = name
        return chosen

    def _compaction_path(self, number: int) -> str:
        return f"{self.table.root}/{self._committed()[number]}"

    def compactions(self) -> list[int]:
        return sorted(self._committed())

    def _paths(self, upto: int | None = None) -> list[str]:
        done = [n for n in self.compactions() if upto is None or n <= upto]
        base = done[-1] if done else 0
        paths = [self._compaction_path(base)] if base else []
        paths += [path for n, path in self.table.paths_after(base).items()
                  if upto is None or n <= upto]
        return paths

    def unfolded(self, upto: int | None = None) -> DataFrame | None:
        """The stored rows that :meth:`read` folds (None if there are none)."""
        paths = self._paths(upto)
        return self.table.spark.read.parquet(*paths) if paths else None

    def read(self, upto: int | None = None) -> DataFrame | None:
        """One row per key over all batches committed so far, or over those up to ``upto``
        (None if there are none)."""
        rows = self.unfolded(upto)
        return None if rows is None else self.fold(rows)

    def compact(self, upto: int) -> str:
        """Fold the batches up to ``upto`` into a new ``compacted-<upto>-<id>``
        folder; a rerun for the same ``upto`` writes an equal second attempt."""
        path = f"{self.table.root}/compacted-{upto:06d}-{uuid.uuid4().hex[:12]}"
        self.fold(self.table.spark.read.parquet(*self._paths(upto))) \
            .write.mode("errorifexists").parquet(path)
        return path


def state_buckets(spark: SparkSession, checkpoint: str, requested: int | None = None) -> int:
    """Number of hash buckets grouping per-key stream state, fixed per checkpoint.

    On the first start it is ``requested`` or four per shuffle partition (so
    every state partition gets work at cluster scale); it is recorded in the
    checkpoint folder and reused on every restart, because regrouping keys
    would separate them from their stored state.
    """
    marker = f"{checkpoint.rstrip('/')}/orderlens_state_buckets"
    if fs.exists(spark, marker):
        return int(fs.read_text(spark, marker).strip())
    count = requested or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    fs.write_text(spark, marker, str(count))
    return count
