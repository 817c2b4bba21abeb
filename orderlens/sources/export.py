"""CSV export of reports.

A report is exported to ``<folder>/<report>_result_<YYYYMMDD_HHMMSS>``: a
comma-separated file set with a header line and no index column. Spark writes
a folder of part files so that large reports are written in parallel; small
reports can ask for one part. NULL is written as an empty field, an empty
string as ``""`` (Spark's default), and blanks are kept (Spark's writer trims them by default).
An empty report still gets a header-only file.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


# Reading back: an unquoted empty field is NULL and a quoted one ("") is the
# empty string. The parser only tells them apart when the NULL marker differs
# from the empty string, so reads use a marker that never occurs in text.
READ_OPTIONS = dict(CSV_OPTIONS, nullValue="\u0000", emptyValue="", multiLine="true")


def export_name(report: str, now) -> str:
    """``<report>_result_<YYYYMMDD_HHMMSS>`` for the export time ``now``."""
    if isinstance(now, str):
        now = _dt.datetime.fromisoformat(now)
    return f"{report}_result_{now.strftime('%Y%m%d_%H%M%S')}"


def export_csv(df: DataFrame, report: str, folder: str, now, single_part: bool = False) -> str:
    """Write ``df`` as the CSV export of ``report`` and return its path."""
    path = f"{folder.rstrip('/')}/{export_name(report, now)}"
    out = df.coalesce(1) if single_part else df
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export back with the report's schema."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
