"""Read and write exports as RFC 4180 CSV or JSON Lines. An export is a folder of part files.

An overwritable export is a folder of numbered versions, and readers use the latest complete one. This ensures that
readers never see a partial export and that files written by earlier runs or other writers are never deleted.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col
from pyspark.sql.types import StructType

from shopsift.functions.numbers import decimal_text
from shopsift.sources import files

FORMATS = ("csv", "json")

_VERSION_PREFIX = "edition-"
_VERSION_GLOB = _VERSION_PREFIX + "[0-9]" * 8

# Spark's defaults would trim values, escape with backslashes and misread line breaks inside values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Without charToEscapeQuoteEscaping, the reader treats NUL characters as escapes and drops them.
_CSV_READ_OPTIONS = {
    "multiLine": True,
    "positiveInf": "inf",
    "negativeInf": "-inf",
    "charToEscapeQuoteEscaping": '"',
}


def check_format(file_format: str) -> None:
    """Raise ``ValueError`` unless the format is one of ``FORMATS``."""
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown export format {file_format!r}; use one of {', '.join(FORMATS)}"
        )


def create_version_folder(spark: SparkSession, path: str) -> files.ManagedFolder:
    """Create an empty folder for the next version of the export at ``path``."""
    latest_version = max(
        (int(folder[-8:]) for folder in files.glob_paths(spark, path, _VERSION_GLOB)),
        default=0,
    )
    return files.ManagedFolder(
        spark, f"{path}/{_VERSION_PREFIX}{latest_version + 1:08d}"
    )


def get_current_export_folder(spark: SparkSession, path: str) -> str:
    """Return the folder of the export's latest complete version, or ``path`` itself if there is none."""
    return max(
        map(
            posixpath.dirname,
            files.glob_paths(spark, path, f"{_VERSION_GLOB}/_SUCCESS"),
        ),
        default=path,
    )


def write_export(
    df: DataFrame, folder: str | files.ManagedFolder, file_format: str
) -> None:
    """Write ``df`` to a new folder, preserving row order. Nulls become empty fields in CSV and stay null in JSON."""
    check_format(file_format)
    path, mode = (
        (folder.path, "append")
        if isinstance(folder, files.ManagedFolder)
        else (folder, "error")
    )
    if file_format == "csv":
        formatted_doubles = {
            name: decimal_text(col(name))
            for name, dtype in df.dtypes
            if dtype == "double"
        }
        df.withColumns(formatted_doubles).write.csv(
            path, mode, emptyValue="", **_CSV_OPTIONS
        )
    else:
        df.write.json(path, mode, ignoreNullFields=False)


def read_export(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read an export. An empty export has no folder, so a missing path returns an empty DataFrame."""
    check_format(file_format)
    if not files.exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    path = get_current_export_folder(spark, path)
    return (
        reader.csv(path, **_CSV_OPTIONS, **_CSV_READ_OPTIONS)
        if file_format == "csv"
        else reader.json(path)
    )


def read_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON objects from a file or folder. The files must be either all JSON arrays or all JSON Lines.

    A file that does not match the schema fails the job that reads it.
    """
    path = get_current_export_folder(spark, path)
    is_array = bool_or(col("value").rlike(r"\A\uFEFF?\s*\[")).alias("is_array")
    lines = spark.read.text(path).filter(col("value").rlike(r"\S"))
    layouts = (
        lines.groupBy("_metadata.file_path")
        .agg(is_array)
        .select("is_array")
        .distinct()
        .collect()
    )
    if len(layouts) > 1:
        raise ValueError(f"{path} mixes JSON arrays with other files")
    return spark.read.json(
        path,
        schema,
        mode="FAILFAST",
        multiLine=any(layout.is_array for layout in layouts),
    )
