"""Readers and writers for text files: saved pages, per-shop selector configurations and URL lists."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    md5,
    raise_error,
    regexp_replace,
    sort_array,
    substring_index,
    to_json,
    when,
)

from shopsift.functions.text import strip
from shopsift.session import get_shuffle_partitions
from shopsift.sources import files
from shopsift.sources.scratch import materialize

HOME_FILE = "index.html"
SELECTOR_FILE = "selectors.yaml"

_FILES_PER_BATCH = 64


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's ``content`` as UTF-8 to its relative ``path`` in a new folder, on the executors.

    Each file is written under a temporary name and renamed once complete, so task retries are safe.
    """
    spark = files_df.sparkSession
    files.make_folder(spark, folder)
    uri = _arrow_uri(spark, folder)

    def write_partition(rows: Iterator[Row]) -> None:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for path, content in rows:
            parent = posixpath.dirname(f"{root}/{path}")
            temp_path = f"{parent}/_draft-{uuid.uuid4().hex}"
            filesystem.create_dir(parent)
            with filesystem.open_output_stream(temp_path) as stream:
                stream.write(content)
            filesystem.move(temp_path, f"{root}/{path}")

    files_df.select("path", col("content").cast("binary")).foreachPartition(
        write_partition
    )


def read_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Recursively read the files whose names end in ``suffix``, returning their relative ``path`` and ``content``.

    The executors list the folders breadth-first and read the files, because Spark's built-in file sources
    skip names that start with '_' or '.'.
    """
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"there is no folder {folder}")
    uri = _arrow_uri(spark, folder)
    num_partitions = get_shuffle_partitions(spark)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            if entries := filesystem.get_file_info(
                fs.FileSelector(posixpath.join(root, path))
            ):
                paths = [posixpath.join(path, entry.base_name) for entry in entries]
                is_folder = [entry.type == fs.FileType.Directory for entry in entries]
                yield pa.record_batch({"path": paths, "is_folder": is_folder})

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)

        def read_bytes(path: str) -> bytes:
            with filesystem.open_input_stream(
                f"{root}/{path}", compression=None
            ) as stream:
                return stream.readall()

        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                paths = batch["path"][start : start + _FILES_PER_BATCH]
                yield pa.record_batch(
                    {"path": paths, "content": list(map(read_bytes, paths.to_pylist()))}
                )

    all_entries = level = spark.range(1).selectExpr("'' AS path", "true AS is_folder")
    while folder_count := level.filter("is_folder").count():
        folders = level.filter("is_folder").repartition(
            min(folder_count, num_partitions)
        )
        level = materialize(
            folders.mapInArrow(list_folders, "path string, is_folder boolean")
        )
        all_entries = all_entries.union(level)
    matches = all_entries.filter(
        ~col("is_folder") & col("path").endswith(suffix)
    ).repartition(num_partitions)
    return matches.mapInArrow(read_batches, "path string, content binary").withColumn(
        "content", col("content").cast("string")
    )


def site_id_from_path() -> Column:
    """Extract the site ID from the first segment of the relative ``path`` column."""
    invalid_path_error = raise_error(concat("path", lit(" is in no shop's folder")))
    return coalesce(
        substring_index("path", "/", 1).try_cast("bigint"), invalid_path_error
    )


def read_saved_pages(
    spark: SparkSession, folder: str, site_id: int | None = None
) -> DataFrame:
    """Read a folder's ``.html`` files as ``site_id``, ``file_name``, ``page_type`` and ``html``.

    The folder has one subfolder per shop, named by its ID, or holds a single shop if ``site_id`` is given. In a
    shop's folder, index.html is the home page, other top-level files are listings, and nested files are products.
    """
    if site_id is None:
        site = site_id_from_path()
        name = regexp_replace("path", "^[^/]*/", "")
    else:
        site = lit(site_id).cast("bigint")
        name = col("path")
    page_type = (
        when(name == HOME_FILE, "home")
        .when(name.contains("/"), "product")
        .otherwise("listing")
    )
    return read_files(spark, folder, ".html").select(
        site.alias("site_id"),
        name.alias("file_name"),
        page_type.alias("page_type"),
        col("content").alias("html"),
    )


def build_page_inventory(saved_pages: DataFrame) -> DataFrame:
    """Build an inventory of saved pages, replacing each file's content with its length and checksum."""
    return saved_pages.withColumns(
        {"chars": length("html"), "content_md5": md5("html")}
    ).drop("html")


def write_shop_selectors(selectors_df: DataFrame, folder: str) -> None:
    """Write ``<site_id>/selectors.yaml`` from rows of ``site_id``, ``page_type``, ``field_name`` and ``selectors``."""
    line = format_string("  %s: %s\n", "field_name", to_json("selectors"))
    section = concat_ws("", "page_type", lit(":\n"), sort_array(collect_list(line)))
    sections = selectors_df.groupBy("site_id", "page_type").agg(
        section.alias("section")
    )
    path = format_string(f"%d/{SELECTOR_FILE}", "site_id").alias("path")
    content = array_join(sort_array(collect_list("section")), "").alias("content")
    write_files(sections.groupBy(path).agg(content), folder)


def write_url_list(df: DataFrame, path: str) -> None:
    """Write the ``url`` column as text files, one URL per line."""
    df.select("url").write.text(path)


def read_url_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct URLs from a text file or folder, stripping whitespace and skipping blank lines."""
    return (
        spark.read.text(path)
        .select(strip("value").alias("url"))
        .filter(col("url") != "")
        .distinct()
    )


def _arrow_uri(spark: SparkSession, folder: str) -> str:
    return quote(files.qualify_path(spark, folder), safe="/:@").replace(
        "s3a:", "s3:", 1
    )
