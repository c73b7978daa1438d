"""Nightly refresh job: update the catalogue from worker records and the request log, then export it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from shopsift.operators.constraints import with_violations
from shopsift.plans import intake
from shopsift.plans.catalog import merge_records, purge_gone_products
from shopsift.plans.export import Export, export_products
from shopsift.sources import exports, files
from shopsift.sources.store import Store
from shopsift.sources.tables import read_with_schema_check


def refresh_catalog(
    catalog: Store,
    input_path: str,
    crawl_logs: DataFrame,
    output_path: str,
    file_format: str = "csv",
    overwrite: bool = False,
) -> tuple[Export, dict[str, int]]:
    """Quarantine invalid records, merge valid ones, purge products whose pages are gone and export the catalogue.

    Returns the export result and the row counts for each step. The whole job is safe to rerun after a failure.
    """
    exports.check_format(file_format)
    if files.exists(catalog.spark, output_path) and not overwrite:
        raise FileExistsError(f"{output_path} exists already")
    intake.validate_records(catalog, input_path)
    records = with_violations(
        read_with_schema_check(catalog.spark, input_path, intake.RECORDS)
    )
    is_valid = size("problems") == 0
    counts = {
        "rejected": records.filter(~is_valid).select("record_id").distinct().count(),
        **merge_records(catalog, records.filter(is_valid)).counts,
        "deleted": purge_gone_products(catalog, crawl_logs),
    }
    export = export_products(catalog, output_path, file_format, overwrite=overwrite)
    return export, {**counts, "exported": export.count}
