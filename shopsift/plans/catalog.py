"""Create and maintain the catalog: merge records, record prices, and categorize and purge products."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull

from shopsift.operators import duplicates, filing, hierarchy, logs, merge, prices
from shopsift.operators.groups import lookup
from shopsift.sources.schemas import CATALOG_TABLES, FOREIGN_KEYS, schema_of
from shopsift.sources.scratch import materialize, scratch_path
from shopsift.sources.store import (
    ShallowClone,
    Append,
    Change,
    Replace,
    Store,
    DeleteInsert,
    sort_by_lookup_key,
    upsert,
)
from shopsift.sources.tables import (
    create_empty_table,
    read_with_schema_check,
    table_path,
)

log = logging.getLogger(__name__)

PRODUCT_TABLES = ("products", *merge.CHILD_TABLES.values())
# Prefixes of the tables and commit metadata that track merge progress for crawls and the page stream.
_PROGRESS_PREFIXES = ("crawl", "stream_catalog")
_FREE_IDS = "free_ids"
# Maps the ``id`` and ``url`` of each merged duplicate product to the ``keep_id`` that replaces it.
MERGED_PRODUCTS = "merged_products"


def init_catalog(
    spark: SparkSession,
    location: str,
    load_from: str | None = None,
    reset: bool = False,
) -> Store:
    """Create any missing catalog tables, or recreate all six if ``reset`` is set, in one commit.

    New tables are empty or loaded from the data directory ``load_from``. Existing tables change only on reset.
    A reset also clears crawl and page stream progress, but preserves other data at the location, such as a page store.
    """

    def load_initial_data(table: str) -> DataFrame:
        if load_from is None:
            return create_empty_table(spark, table)
        df = read_with_schema_check(spark, table_path(load_from, table), table)
        if table in PRODUCT_TABLES:
            return sort_by_lookup_key(df)
        return df.distinct() if table == "crawl_logs" else df

    catalog = Store(spark, location)
    changes = {
        table: Replace(load_initial_data(table))
        for table in CATALOG_TABLES
        if reset or table not in catalog
    }
    if changes:
        catalog.commit(changes, forget=_PROGRESS_PREFIXES if reset else ())
    log.info("created %d tables at %s", len(changes), location)
    return catalog


def create_temp_catalog(spark: SparkSession, data_dir: str, *tables: str) -> Store:
    """Create a temporary catalog by shallow-cloning tables from ``data_dir``. Writes go to scratch space only."""
    source_store = Store(spark, data_dir)
    catalog = Store(spark, scratch_path(spark, "catalog"))
    sources = {
        table: source_store if table in source_store else table_path(data_dir, table)
        for table in tables
    }
    catalog.commit(
        {
            table: ShallowClone(source, schema_of(table))
            for table, source in sources.items()
        }
    )
    return catalog


def read_with_referencing_tables(catalog: Store, table: str) -> dict[str, DataFrame]:
    """Read a table and all catalog tables that reference it by foreign key."""
    referencing_tables = [
        name
        for name, (_, target) in FOREIGN_KEYS.items()
        if target == table and name in catalog
    ]
    return {name: catalog.read(name) for name in (table, *referencing_tables)}


@dataclass(frozen=True)
class PreparedMerge:
    """An uncommitted merge: the ``rows`` from ``merge.apply_updates`` and the ``replaced`` child rows per list column.

    Commit ``changes`` together with ``notes`` to persist it.
    """

    rows: DataFrame
    replaced: dict[str, DataFrame]
    free_ids: dict[str, range]

    @property
    def changes(self) -> dict[str, Change]:
        """The changes to the products table and its child tables."""
        changes: dict[str, Change] = {"products": upsert(self.rows, "id")}
        for name, old_rows in self.replaced.items():
            new_rows = sort_by_lookup_key(
                merge.build_child_rows(self.rows, name, old_rows)
            )
            changes[merge.CHILD_TABLES[name]] = DeleteInsert(
                old_rows.select("id"), new_rows
            )
        return changes

    def notes(self, catalog: Store) -> dict[str, Any]:
        """Return commit metadata with the free ID ranges for the next merge. Assumes this is the catalog's next commit."""
        ranges = {name: [ids.start, ids.stop] for name, ids in self.free_ids.items()}
        return {_FREE_IDS: {"version": catalog.version + 1, "ranges": ranges}}

    def pruned(self) -> PreparedMerge:
        """Return the same merge with child table scans pruned to the ID ranges of the updated products.

        This runs an extra Spark job, which is worthwhile for small batches. Inserted products have no stored rows.
        """
        id_filter = merge.build_product_id_filter(
            self.rows.filter("action = 'updated'")
        )
        return PreparedMerge(
            self.rows,
            {name: df.filter(id_filter) for name, df in self.replaced.items()},
            self.free_ids,
        )

    def sorted_by(self, col_name: str, sort_expr: Column) -> PreparedMerge:
        """Add a column and materialize the merge sorted by it within partitions, so :meth:`part` is cheap."""
        sorted_rows = materialize(
            self.rows.withColumn(col_name, sort_expr).sortWithinPartitions(col_name)
        )
        sort_keys = sorted_rows.selectExpr("id AS product_id", col_name)
        keyed_children = {
            key: lookup(df, sort_keys, "product_id")
            for key, df in self.replaced.items()
        }
        replaced = {
            key: materialize(df.sortWithinPartitions(col_name))
            for key, df in keyed_children.items()
        }
        return PreparedMerge(sorted_rows, replaced, self.free_ids)

    def part(self, condition: Column) -> PreparedMerge:
        """Filter the merge to the products matching a condition on the column added by :meth:`sorted_by`."""
        replaced = {key: df.filter(condition) for key, df in self.replaced.items()}
        return PreparedMerge(self.rows.filter(condition), replaced, self.free_ids)

    @cached_property
    def counts(self) -> dict[str, int]:
        """The number of inserted and updated products."""
        action_counts = [
            count_if(col("action") == action).alias(action)
            for action in ("inserted", "updated")
        ]
        return self.rows.agg(*action_counts).first().asDict()


def prepare_merge(
    catalog: Store, updates: DataFrame, matched_products: DataFrame | None = None
) -> PreparedMerge:
    """Compute the merge for reduced ``updates``, so the caller can commit it together with its own progress.

    The tables are scanned for free IDs only if another job has changed them since the last merge.
    Callers that can cheaply look up the stored products for the updates' URLs pass them as ``matched_products``.
    """
    tables = read_with_referencing_tables(catalog, "products")
    id_metadata = catalog.notes.get(_FREE_IDS)
    is_current = id_metadata and id_metadata["version"] >= max(
        map(catalog.changed_at, tables)
    )
    free_ids = (
        {name: range(*bounds) for name, bounds in id_metadata["ranges"].items()}
        if is_current
        else {}
    )
    matched_products = (
        merge.filter_by_urls(tables["products"], updates)
        if matched_products is None
        else matched_products
    )
    merged, remaining_ids = merge.apply_updates(
        updates, matched_products, tables, free_ids
    )
    child_tables = {
        name: tables[table]
        for name, table in merge.CHILD_TABLES.items()
        if name in updates.columns
    }
    replaced = {
        name: merge.get_stored_child_ids(df, merged.filter(isnotnull(name)))
        for name, df in child_tables.items()
    }
    return PreparedMerge(merged, replaced, free_ids | remaining_ids)


def merge_records(catalog: Store, records: DataFrame) -> PreparedMerge:
    """Upsert records into the products table by URL, replacing specifications and images where provided."""
    prepared = prepare_merge(catalog, merge.reduce_to_updates(records))
    catalog.commit(prepared.changes, prepared.notes(catalog))
    log.info("merged records: %s", prepared.counts)
    return prepared


def record_prices(catalog: Store, records: DataFrame) -> int:
    """Append new price observations from merged records to the price history. Returns the number appended."""
    new_observations = prices.get_new_observations(
        records, catalog.read("products"), catalog.read("price_history")
    )
    count = new_observations.count()
    if count:
        catalog.commit({"price_history": Append(new_observations)})
    log.info("recorded %d prices", count)
    return count


def fill_category_paths(catalog: Store) -> int:
    """Set each product's ``category_path`` from the category tree. Returns the number of products changed.

    Crawls assign only the category ID. Products whose category is unknown or has no root keep their existing path.
    """
    paths = hierarchy.build_category_paths(
        catalog.read("categories")
    ).withColumnRenamed("id", "category_id")
    stale_products = lookup(catalog.read("products"), paths, "category_id").filter(
        "category_path IS DISTINCT FROM path"
    )
    updates = materialize(stale_products.withColumn("category_path", col("path")))
    count = updates.count()
    if count:
        catalog.commit({"products": upsert(updates, "id")})
    log.info("changed the category path of %d products", count)
    return count


def purge_gone_products(catalog: Store, crawl_logs: DataFrame) -> int:
    """Delete products whose pages were last logged as gone, cascading to child rows. Returns the product count."""
    gone_ids = materialize(
        catalog.read("products")
        .join(logs.find_gone_urls(crawl_logs), "url", "left_semi")
        .select("id")
    )
    count = gone_ids.count()
    if count:
        child_ids = {
            table: merge.get_stored_child_ids(catalog.read(table), gone_ids)
            for table in merge.CHILD_TABLES.values()
        }
        deletes = {"products": gone_ids, **child_ids}.items()
        catalog.commit(
            {
                table: DeleteInsert(
                    df.select("id"), create_empty_table(catalog.spark, table)
                )
                for table, df in deletes
            }
        )
    log.info("purged %d products", count)
    return count


def merge_duplicate_products(catalog: Store) -> int:
    """Deduplicate products by normalized URL, keeping the oldest in each group. Returns the number deleted.

    The surviving product inherits the group's time range and price history, plus any specifications and images
    it lacks. ``MERGED_PRODUCTS`` records the ID mapping for downstream systems.
    """
    products = catalog.read("products")
    group_members = materialize(duplicates.find_duplicate_products(products))
    to_delete = group_members.filter("id != keep_id")
    count = to_delete.count()
    timestamps = {
        "first_seen_at": col("group_first_seen"),
        "last_seen_at": col("group_last_seen"),
    }
    survivors = products.join(group_members.filter("id = keep_id"), "id").withColumns(
        timestamps
    )
    changes: dict[str, Change] = {
        "products": DeleteInsert(group_members.select("id"), survivors),
        MERGED_PRODUCTS: Append(
            products.join(to_delete, "id").select("id", "url", "keep_id")
        ),
    }
    id_mapping = group_members.selectExpr("id AS product_id", "keep_id")
    for table, dedup_key in {
        "price_history": None,
        "product_specs": "spec_key",
        "product_images": "image_url",
    }.items():
        child_rows = materialize(lookup(catalog.read(table), id_mapping, "product_id"))
        reassigned = duplicates.get_reassigned_child_rows(
            child_rows, dedup_key
        ).withColumn("product_id", col("keep_id"))
        changes[table] = DeleteInsert(
            child_rows.filter("product_id != keep_id").select("id"), reassigned
        )
    if count or MERGED_PRODUCTS not in catalog:
        catalog.commit(changes)
    log.info("deleted %d duplicate products", count)
    return count


def recategorize_products(
    catalog: Store, pages: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Assign each product to the category named in its page's breadcrumb.

    Returns each product's category and verdict (unknown, filed, confirmed or moved), and the count per verdict.
    """
    products = catalog.read("products")
    assignments = materialize(
        filing.reassign_categories(
            products,
            filing.extract_breadcrumb_categories(pages, catalog.read("categories")),
        )
    )
    updates = assignments.filter("is_changed").select(
        "id", "category_id", "category_path"
    )
    if not updates.isEmpty():
        catalog.commit(
            {
                "products": upsert(
                    products.drop("category_id", "category_path").join(updates, "id"),
                    "id",
                )
            }
        )
    counts = dict.fromkeys(filing.VERDICTS, 0) | dict(
        assignments.groupBy("verdict").count().collect()
    )
    log.info("refiled products: %s", counts)
    return assignments.drop("is_changed"), counts
