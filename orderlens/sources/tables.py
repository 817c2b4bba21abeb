"""Declared-schema reads, snapshot tables and the warehouse layout.

A *snapshot table* is a folder of numbered versions (``version-000001``, ...).
A writer always writes a new version next to the old ones and readers take the
newest version whose Spark commit marker (``_SUCCESS``) exists, so replacing a
table never overwrites the data a running job may still be reading, and a
failed write leaves the previous version in place.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from orderlens import schemas
from orderlens.sources import fs


# Cursor of a log that holds no dated version.
EPOCH = "1970-01-01 00:00:00"


class SchemaMismatch(ValueError):
    """A stored table's column types differ from its declaration."""


def _type_map(schema: StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def check_schema(found: StructType, declared: StructType, what: str) -> None:
    """Raise :class:`SchemaMismatch` unless ``found`` carries every declared column with its type."""
    have = _type_map(found)
    problems = []
    for name, dtype in _type_map(declared).items():
        if name not in have:
            problems.append(f"{name}: missing")
        elif have[name] != dtype:
            problems.append(f"{name}: {have[name]} where {dtype} is declared")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str | list[str], schema: StructType,
                  fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with ``schema``, rejecting files whose column types differ.

    The footer schema is checked first (a metadata read), so a file written
    with, say, ``int`` ids fails loudly instead of being widened or cast.
    Only the declared columns are returned, in declared order.
    """
    paths = [path] if isinstance(path, str) else list(path)
    for p in paths:
        check_schema(spark.read.format(fmt).load(p).schema, schema, p)
    return spark.read.format(fmt).schema(schema).load(paths).select(
        *[F.col(f.name) for f in schema.fields])


class TableSource:
    """The operational and staging tables kept as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def stream_path(self, name: str) -> str:
        """A path a file-stream source accepts for the table (a glob, since a
        stream source needs a folder or a pattern rather than a single file)."""
        path = self.path(name)
        return path[:-1] + "[" + path[-1] + "]"

    def read(self, name: str) -> DataFrame:
        return read_declared(self.spark, self.path(name), schemas.DECLARED[name])

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.DECLARED:
            return self.read(name)
        raise AttributeError(name)


_VERSION = re.compile(r"^version-(\d{6,})(?:-([0-9a-f]{8,}))?$")


class SnapshotTable:
    """A replaceable table stored as numbered, immutable versions.

    Nothing is ever overwritten or deleted. A version written again under
    the same number (a retried streaming micro-batch) goes to a new attempt
    folder ``version-<n>-<id>``; readers take one committed attempt per
    number, and since a retry recomputes the same rows from the same inputs,
    any committed attempt is the version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _attempts(self) -> list[tuple[int, str]]:
        """Version numbers and folder names, newest first, committed or not."""
        found = [(int(match.group(1)), name) for name in fs.list_names(self.spark, self.root)
                 if (match := _VERSION.match(name))]
        return sorted(found, reverse=True)

    def _committed(self, name: str) -> bool:
        return fs.exists(self.spark, f"{self.root}/{name}/_SUCCESS")

    def _newest(self, wanted: Callable[[int], bool] = lambda number: True) -> str | None:
        """Path of the newest committed version whose number is ``wanted``; versions
        older than the one found are not looked at."""
        return next((f"{self.root}/{name}" for number, name in self._attempts()
                     if wanted(number) and self._committed(name)), None)

    def paths_after(self, number: int) -> dict[int, str]:
        """Paths of the committed versions above ``number``, oldest first."""
        paths: dict[int, str] = {}
        for own, name in self._attempts():
            if own > number and own not in paths and self._committed(name):
                paths[own] = f"{self.root}/{name}"
        return dict(sorted(paths.items()))

    def versions(self) -> list[int]:
        """Committed version numbers, oldest first."""
        return list(self.paths_after(0))

    def version_path(self, number: int) -> str:
        """Folder of committed version ``number`` (or where a first write of it goes)."""
        return self._newest(lambda own: own == number) or f"{self.root}/version-{number:06d}"

    @staticmethod
    def number_of(path: str) -> int:
        return int(_VERSION.match(path.rsplit("/", 1)[-1]).group(1))

    def current_number(self) -> int:
        """Number of the newest committed version, 0 if there is none."""
        path = self.current_path()
        return self.number_of(path) if path else 0

    def next_number(self) -> int:
        """The number after all versions written so far, committed or not."""
        return max((number for number, _ in self._attempts()), default=0) + 1

    def current_path(self) -> str | None:
        return self._newest()

    def exists(self) -> bool:
        return self.current_path() is not None

    def read(self, schema: StructType | None = None) -> DataFrame:
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def write(self, df: DataFrame, partition_by: list[str] | None = None,
              sort_within: list[str] | None = None, cluster_by: list[Column | str] | None = None) -> str:
        """Write ``df`` as the next version and return its path.

        With ``partition_by`` the rows are dealt to tasks by the partition
        columns and ``cluster_by``, so a partition value holding many
        rows is still spread over many write tasks. The new version becomes visible to readers only
        once Spark has committed it.
        """
        path = f"{self.root}/version-{self.next_number():06d}"
        out = df
        if partition_by:
            out = out.repartition(*partition_by, *(cluster_by or []))
        if sort_within:
            out = out.sortWithinPartitions(*((partition_by or []) + sort_within))
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def write_version(self, df: DataFrame, number: int) -> str:
        """Write ``df`` as version ``number`` in a new attempt folder; used by
        streaming micro-batches, whose retries must give the same version
        rather than a new one. Earlier attempts are left as they are."""
        path = f"{self.root}/version-{number:06d}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def latest_before(self, number: int) -> str | None:
        """Path of the newest committed version numbered below ``number``."""
        return self._newest(lambda own: own < number)


class LogBases:
    """The stored files that each log starts from, and the last batch that they cover.

    Several logs share the table. A change writes all entries anew as one version, so
    readers see a change of several logs as a whole or not at all. It takes the number after
    the newest version known when it was prepared: of two changes prepared at the same time
    the second fails and has to be prepared again.
    """

    SCHEMA = StructType([StructField("log", StringType()), StructField("path", StringType()),
                         StructField("batch", LongType())])

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._table = SnapshotTable(spark, root)

    def read(self) -> tuple[int, dict[str, tuple[list[str], int]]]:
        """The number for the next change, and paths and last batch by log."""
        entries: dict[str, tuple[list[str], int]] = {}
        number = self._table.next_number()
        if self._table.exists():
            for row in self._table.read(self.SCHEMA).orderBy("path").collect():
                entries.setdefault(row["log"], ([], row["batch"]))[0].append(row["path"])
        return number, entries

    def replace(self, number: int, entries: dict[str, tuple[list[str], int]]) -> None:
        """Make ``entries`` the present state, as version ``number`` from :meth:`read`."""
        rows = [(log, path, batch) for log, (paths, batch) in entries.items() for path in paths]
        (self.spark.createDataFrame(rows, self.SCHEMA).coalesce(1)
         .write.mode("errorifexists").parquet(f"{self._table.root}/version-{number:06d}"))


class VersionLog:
    """An append-only version log: existing segments, batch folders and streamed rows.

    Each load appends one immutable, numbered folder under ``root/batches``;
    a stream appends to ``root/stream``. Readers see the existing segments,
    every committed batch and all that the stream has committed. An existing log
    elsewhere is used in place as the first segment, never copied.
    :meth:`compact` rewrites the segments and the batches so far; ``bases`` then names its
    result as what readers take in their place.

    The extract cursor (largest ``updated_at``) is kept as a running maximum, one
    small table for each batch, so an extract cycle reads only the newest of them,
    however many batches there are. It never moves back when rows leave the log. Maxima
    missing after a crash, or after other segments are named, are worked out from the rows.
    """

    CURSOR_SCHEMA = StructType([StructField("max_updated_at", TimestampNTZType()),
                                StructField("segments", StringType())])

    def __init__(self, spark: SparkSession, root: str, schema: StructType,
                 segments: list[str] | None = None, bases: LogBases | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.segments = list(segments or [])
        self.stream_path = f"{self.root}/stream"
        self.bases = bases or LogBases(spark, f"{self.root}/bases")
        self._batches = SnapshotTable(spark, f"{self.root}/batches")
        # Version n + 1 has the maximum of the segments and the batches up to n.
        self._cursors = SnapshotTable(spark, f"{self.root}/cursors")

    def batch_paths(self) -> list[str]:
        return list(self._batches.paths_after(0).values())

    def _rows(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return read_declared(self.spark, paths, self.schema)

    def streamed(self) -> DataFrame:
        """Rows that a stream has committed (its sink keeps a list of them)."""
        if not fs.exists(self.spark, f"{self.stream_path}/_spark_metadata"):
            return self._rows([])
        return self.spark.read.schema(self.schema).parquet(self.stream_path)

    def stored(self, entries: dict[str, tuple[list[str], int]] | None = None) -> tuple[DataFrame, int]:
        """All rows but the streamed ones, and the number of the last batch among them."""
        entries = self.bases.read()[1] if entries is None else entries
        paths, last = entries.get(self.root, (self.segments, 0))
        batches = self._batches.paths_after(last)
        return self._rows([*paths, *batches.values()]), max(batches, default=last)

    def read(self) -> DataFrame:
        rows = self.stored()[0]
        if not fs.exists(self.spark, f"{self.stream_path}/_spark_metadata"):
            return rows
        return rows.unionByName(self.streamed())

    def compact(self, reduce: Callable[[DataFrame], DataFrame]) -> None:
        """Store ``reduce`` of the segments and batches so far and switch readers to it.

        Batches that arrive meanwhile are read beside it.
        """
        number, entries = self.bases.read()
        rows, last = self.stored(entries)
        path = f"{self.root}/compacted/{uuid.uuid4().hex}"
        reduce(rows).write.mode("errorifexists").parquet(path)
        self.bases.replace(number, entries | {self.root: ([path], last)})

    def append(self, df: DataFrame) -> str:
        """Write ``df`` as the next batch folder (and its cursor); return the batch path."""
        path = self._batches.write(df)
        self._stored_cursor()
        return path

    def _stored_cursor(self) -> _dt.datetime | None:
        """Largest ``updated_at`` of the segments and batches, brought up to date if need be."""
        segments, last, covered, largest = "|".join(self.segments), self._batches.current_number(), -1, None
        newest = self._cursors.current_path()
        if newest is not None:
            found = self.spark.read.schema(self.CURSOR_SCHEMA).parquet(newest).first()
            if found["segments"] == segments:
                covered, largest = self._cursors.number_of(newest) - 1, found["max_updated_at"]
        if covered >= last:
            return largest
        paths = list(self._batches.paths_after(max(covered, 0)).values())
        paths += self.segments if covered < 0 else []
        if paths:
            new = self._rows(paths).agg(F.max("updated_at")).first()[0]
            largest = max((t for t in (largest, new) if t is not None), default=None)
        self._cursors.write_version(self.spark.createDataFrame(
            [(largest, segments)], self.CURSOR_SCHEMA).coalesce(1), last + 1)
        return largest

    def watermark(self, default=EPOCH):
        """Largest non-NULL ``updated_at`` that the log has had (``default`` if none)."""
        values = [self._stored_cursor() if self.segments or self._batches.exists() else None]
        if fs.exists(self.spark, f"{self.stream_path}/_spark_metadata"):
            values.append(self.streamed().agg(F.max("updated_at")).first()[0])
        return max((v for v in values if v is not None), default=_dt.datetime.fromisoformat(default))


class KeyedLog:
    """A version log stored in parts by key, so that grouping by the key needs no shuffle.

    All rows of a key lie in one of ``parts`` buckets, those of later loads too. The table is
    declared in the session's catalog while it is open; closing it keeps the files. A log has
    to be opened with the number of parts that it was first stored with. Choose it so that a
    part fits into a task.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, parts: int = 64):
        self.spark, self.key, self.parts = spark, key, parts
        self._table = f"keyed_log_{uuid.uuid4().hex}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE {self._table} ({columns}) USING parquet "
                  f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {parts} BUCKETS LOCATION '{path}'")

    def __enter__(self) -> KeyedLog:
        return self

    def __exit__(self, *_) -> None:
        self.spark.sql(f"DROP TABLE {self._table}")

    def append(self, rows: DataFrame) -> None:
        (rows.repartition(self.parts, self.key).write.format("parquet").mode("append")
         .bucketBy(self.parts, self.key).sortBy(self.key).saveAsTable(self._table))

    def read(self) -> DataFrame:
        return self.spark.table(self._table)


class Warehouse:
    """Folder layout for one deployment: ``staging/``, ``analytics/``, ``exports/``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def staging(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.root}/staging/{name}")

    def analytics(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.root}/analytics/{name}")

    def log_path(self, name: str) -> str:
        """Folder of an append-only staged version log."""
        return f"{self.root}/staging/{name}_log"

    def log(self, name: str, segments: list[str] | None = None) -> VersionLog:
        """The staged version log ``name`` (``orders`` or ``order_items``);
        ``segments`` are existing log files read in place before its batches."""
        return VersionLog(self.spark, self.log_path(name), schemas.DECLARED[f"staged_{name}"],
                          segments, LogBases(self.spark, f"{self.root}/staging/log_bases"))

    def archive(self, name: str) -> VersionLog:
        """Rows that were moved out of the staged log ``name``."""
        return VersionLog(self.spark, f"{self.root}/staging/{name}_archive",
                          schemas.DECLARED[f"staged_{name}"],
                          bases=LogBases(self.spark, f"{self.root}/staging/log_bases"))

    def exports(self) -> str:
        return f"{self.root}/exports"

    def state(self, name: str) -> str:
        """Folder for job state (checkpoints, routed outputs)."""
        return f"{self.root}/state/{name}"

    def state_table(self, name: str) -> SnapshotTable:
        """A snapshot table holding maintained state (current orders, change-feed state)."""
        return SnapshotTable(self.spark, self.state(name))
