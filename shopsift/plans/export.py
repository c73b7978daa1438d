"""Export jobs for the catalogue's products and categories."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last
from pyspark.sql.types import StructType

from shopsift.operators import catalog as views
from shopsift.operators.groups import lookup
from shopsift.sources import exports
from shopsift.sources.files import ManagedFolder
from shopsift.sources.scratch import materialize
from shopsift.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Export:
    """Result of an export. If ``count`` is 0, nothing was written unless the export is versioned (``edition`` is set)."""

    path: str
    file_format: str
    schema: StructType
    count: int
    edition: ManagedFolder | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the exported files back into a DataFrame."""
        return exports.read_export(spark, self.path, self.file_format, self.schema)


def export_products(
    catalog: Store,
    path: str,
    file_format: str = "csv",
    limit: int = 0,
    category: str | None = None,
    overwrite: bool = False,
) -> Export:
    """Export products with their category, specifications and images, most recently crawled first.

    CSV output is flat and JSON is nested. ``category`` filters by a substring of the category name, and a positive
    ``limit`` caps the row count. With ``overwrite``, this export supersedes any existing output at ``path``.
    """
    exports.check_format(file_format)
    products = catalog.read("products")
    categories = catalog.read("categories")
    child_tables = [catalog.read("product_specs"), catalog.read("product_images")]
    if category:
        products = views.filter_by_category_name(products, categories, category)
    if limit > 0:
        products = views.get_latest_products(products, limit)
    if category or limit > 0:
        products = materialize(products)
        product_ids = products.select(col("id").alias("product_id"))
        child_tables = [
            lookup(df, product_ids, "product_id", "left_semi") for df in child_tables
        ]

    enriched = views.with_details(products, categories, *child_tables).orderBy(
        desc_nulls_last("crawled_at"), "url"
    )
    export_df = (
        views.to_flat_export(enriched)
        if file_format == "csv"
        else views.to_nested_export(enriched)
    )
    return _write(export_df, products.count(), path, file_format, overwrite)


def export_categories(
    catalog: Store, path: str, file_format: str = "csv", overwrite: bool = False
) -> Export:
    """Export all categories, ordered by level and name. See :func:`export_products` for ``overwrite``."""
    exports.check_format(file_format)
    categories = catalog.read("categories")
    return _write(
        views.to_category_export(categories),
        categories.count(),
        path,
        file_format,
        overwrite,
    )


def _write(
    df: DataFrame, count: int, path: str, file_format: str, overwrite: bool
) -> Export:
    version_folder = (
        exports.create_version_folder(df.sparkSession, path) if overwrite else None
    )
    if count or version_folder:
        exports.write_export(df, version_folder or path, file_format)
    log.info(
        "exported %d rows to %s", count, version_folder.path if version_folder else path
    )
    return Export(path, file_format, df.schema, count, version_folder)
