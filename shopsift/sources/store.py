"""Parquet tables with atomic multi-table commits.

Data is written to new, unreferenced folders. A commit then publishes a versioned manifest that lists every
table's folders, along with metadata (``notes``) such as job progress. Changes are merge-on-read: each writes only
its new rows and tombstones for the keys it replaces, and a single anti-join drops the superseded rows at read
time. Files are never deleted, so a reader keeps a consistent snapshot for as long as it runs.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from shopsift.sources import files

# A table with tombstones is checked every FOLDERS_PER_WEIGHING folders and compacted if its deltas are larger than
# its base, so compaction costs no more than writing the deltas did. Any table is compacted at MAX_FOLDERS.
FOLDERS_PER_WEIGHING = 32
MAX_FOLDERS = 1024


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``. ``folder`` is set if :meth:`Store.stage` has already written them."""

    rows: DataFrame
    folder: str | None = None


@dataclass(frozen=True)
class Append:
    """Append ``rows``. They are not rewritten if :meth:`Store.route` has already written them to ``folder``."""

    rows: DataFrame
    folder: str | None = None


@dataclass(frozen=True)
class DeleteInsert:
    """Delete the stored rows that match one of the distinct ``keys`` on all key columns, then insert ``rows``.

    Every subsequent read joins on these columns, so the keys should not be heavily skewed.
    """

    keys: DataFrame
    rows: DataFrame


def upsert(df: DataFrame, *key: str) -> DeleteInsert:
    """Build a change that inserts the rows, replacing any stored rows with the same unique key."""
    return DeleteInsert(df.select(*key), sort_by_lookup_key(df))


def sort_by_lookup_key(df: DataFrame) -> DataFrame:
    """Sort within partitions by ``url`` or ``product_id`` to enable data skipping for selective reads."""
    sort_columns = [name for name in ("url", "product_id") if name in df.columns]
    return df.sortWithinPartitions(*sort_columns) if sort_columns else df


@dataclass(frozen=True)
class ShallowClone:
    """Initialize the table from Parquet files or another store's same-named table, without copying or changing them."""

    source: str | Store
    schema: StructType


Change = Replace | Append | DeleteInsert | ShallowClone


class Store:
    """A snapshot of the tables at a location, as of when this instance was opened or last committed."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.version = self._latest_version()
        manifest = (
            json.loads(files.read_text(spark, self._manifest_path(self.version)))
            if self.version
            else {}
        )
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def read(self, table: str, like: DataFrame | None = None) -> DataFrame:
        """Read a table. If it does not exist and ``like`` is given, return an empty DataFrame with that schema."""
        if table in self:
            return self._read(self._tables[table])
        if like is None:
            raise LookupError(f"there is no table {table} at {self.location}")
        return like.limit(0)

    def changed_at(self, table: str) -> int:
        """Return the version of the last commit that changed the table, or 0 if the table does not exist."""
        return self._tables[table].get("version", self.version) if table in self else 0

    def stage(self, table: str, df: DataFrame) -> Replace:
        """Write a table's new contents without committing, so that a job can read them before the commit."""
        entry = self._write_whole(table, df)
        return Replace(self._read(entry), *entry["folders"])

    def route(
        self, df: DataFrame, columns: Mapping[str, Sequence[str]]
    ) -> dict[str, Change]:
        """Write the rows in one pass, partitioned by the ``table`` column, and return each table's append to commit."""
        parent_folder = self._write(next(iter(columns)), df, "table")
        folders = {table: f"{parent_folder}/table={table}" for table in columns}
        return {
            table: (
                Append(df.select(*columns[table]), folder)
                if files.exists(self.spark, f"{self.location}/{folder}")
                else Append(df.select(*columns[table]).limit(0))
            )
            for table, folder in folders.items()
        }

    def commit(
        self,
        changes: Mapping[str, Change],
        notes: Mapping[str, Any] | None = None,
        forget: tuple[str, ...] = (),
    ) -> None:
        """Atomically commit the changes and notes, dropping other tables and notes with a prefix in ``forget``.

        Raises ``FileExistsError``, leaving the store unchanged, if another writer has committed concurrently.
        """
        with ThreadPoolExecutor() as pool:
            futures = {
                table: pool.submit(
                    inheritable_thread_target(self.spark)(self._prepare), table, change
                )
                for table, change in changes.items()
            }
        tables, all_notes = (
            {
                name: value
                for name, value in mapping.items()
                if not name.startswith(forget)
            }
            for mapping in (self._tables, self.notes)
        )
        tables |= {
            table: {**future.result(), "version": self.version + 1}
            for table, future in futures.items()
        }
        all_notes |= notes or {}
        manifest = json.dumps({"tables": tables, "notes": all_notes})
        files.publish_text(self.spark, self._manifest_path(self.version + 1), manifest)
        self.version, self._tables, self.notes = self.version + 1, tables, all_notes

    def unused_folders(self) -> list[str]:
        """List data folders from earlier versions and failed commits, safe to delete once older readers finish."""
        referenced = {
            path.partition("/table=")[0]
            for entry in self._tables.values()
            for path in self._paths(entry)
        }
        all_paths = files.glob_paths(self.spark, self.location, "[a-z]*/[0-9]*-*")
        return [
            path
            for path in all_paths
            if path not in referenced
            and int(path.rpartition("/")[2][:8]) <= self.version
        ]

    def _prepare(self, table: str, change: Change) -> dict[str, Any]:
        """Write a change's files and return the table's entry for the next manifest."""
        if isinstance(change, ShallowClone):
            return self._adopt(table, change)
        base_entry = {} if isinstance(change, Replace) else self._tables.get(table, {})
        if (
            isinstance(change, Append | Replace)
            and change.folder
            and not base_entry.get("key")
        ):
            entry = base_entry or {
                "schema": change.rows.schema.jsonValue(),
                "key": [],
                "folders": [],
            }
            return {**entry, "folders": [*entry["folders"], change.folder]}
        if isinstance(change, Replace) or table not in self:
            return self._write_whole(table, change.rows)
        entry = self._tables[table]
        key = change.keys.columns if isinstance(change, DeleteInsert) else entry["key"]
        if entry["key"] not in ([], key) or self._is_overgrown(entry):
            entry = self._write_whole(
                table,
                sort_by_lookup_key(self._read(entry)) if key else self._read(entry),
            )
        df = change.rows.to(StructType.fromJson(entry["schema"]).toNullable())
        if isinstance(change, DeleteInsert):
            df = df.unionByName(
                change.keys.selectExpr("*", "true AS _hides"), allowMissingColumns=True
            )
        folder = self._write(
            table, df.withColumn("_change_no", lit(len(entry["folders"])))
        )
        return {**entry, "key": key, "folders": [*entry["folders"], folder]}

    def _is_overgrown(self, entry: dict[str, Any]) -> bool:
        if entry["key"] and len(entry["folders"]) % FOLDERS_PER_WEIGHING == 0:
            base_size, *delta_sizes = (
                files.size(self.spark, path) for path in self._paths(entry)
            )
            if sum(delta_sizes) > base_size:
                return True
        return len(entry["folders"]) >= MAX_FOLDERS

    def _adopt(self, table: str, change: ShallowClone) -> dict[str, Any]:
        if isinstance(change.source, Store):
            entry = change.source._tables[table]
            return {**entry, "folders": change.source._paths(entry)}
        return {
            "schema": change.schema.jsonValue(),
            "key": [],
            "folders": [files.qualify_path(self.spark, change.source)],
        }

    def _write_whole(self, table: str, df: DataFrame) -> dict[str, Any]:
        return {
            "schema": df.schema.jsonValue(),
            "key": [],
            "folders": [self._write(table, df)],
        }

    def _write(self, table: str, df: DataFrame, partition_by: str | None = None) -> str:
        folder = f"{table}/{self.version + 1:08d}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.location}/{folder}", partitionBy=partition_by)
        return folder

    def _read(self, entry: dict[str, Any]) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        key = entry["key"]
        base_path, *delta_paths = self._paths(entry)
        if not key:
            return self.spark.read.schema(schema).parquet(base_path, *delta_paths)
        reader = self.spark.read.schema(
            StructType(list(schema))
            .add("_change_no", "integer")
            .add("_hides", "boolean")
        )
        key_expr = key[0] if len(key) == 1 else f"struct({', '.join(key)})"
        tombstones = (
            reader.parquet(*delta_paths)
            .filter("_hides")
            .selectExpr(f"{key_expr} AS _key", "_change_no AS _hidden_at")
        )
        is_deleted = expr(f"{key_expr} = _key AND coalesce(_change_no, 0) < _hidden_at")
        df = reader.parquet(base_path, *delta_paths).filter("_hides IS NULL")
        return df.join(tombstones, is_deleted, "left_anti").drop("_change_no", "_hides")

    def _paths(self, entry: dict[str, Any]) -> list[str]:
        """Resolve an entry's folders. The store's own are relative so it can be moved; cloned ones are full URIs."""
        return [
            folder if ":" in folder else f"{self.location}/{folder}"
            for folder in entry["folders"]
        ]

    def _manifest_path(self, version: int) -> str:
        return f"{self.location}/_versions/{version:08d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by binary search. Versions are contiguous, so they need not be listed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
