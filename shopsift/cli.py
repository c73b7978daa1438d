"""Turn crawled shop pages into a product catalogue."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

import yaml
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from shopsift.operators import catalog as views
from shopsift.operators import constraints, links, products
from shopsift.operators.crawl import CrawlOptions
from shopsift.plans import catalog, crawl, export, imports, intake, refresh, selectors
from shopsift.plans.crawl import Crawler, NothingToCrawl, Pacing, Progress
from shopsift.queries import get_named_queries
from shopsift.session import build_session
from shopsift.sources.exports import FORMATS
from shopsift.sources.schemas import CATALOG_TABLES
from shopsift.sources.scope_config import read_scopes
from shopsift.sources.selector_config import format_selectors, load_selectors
from shopsift.sources.store import Store
from shopsift.sources.tables import (
    read_with_schema_check,
    read_table,
    read_tables,
    stream_table,
)
from shopsift.sources.text_files import read_saved_pages, read_url_list
from shopsift.streaming import logs as log_streams
from shopsift.streaming.bodies import start_missing_bodies_stream
from shopsift.streaming.catalog import start_catalog_stream
from shopsift.streaming.prices import start_price_changes_stream

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], None]

MAX_DISPLAY_ROWS = 50


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


OPTIONS = {
    "--catalog": dict(required=True, help="location of the catalogue"),
    "--store": dict(
        required=True, help="location of a store, which may be the catalogue"
    ),
    "--data": dict(required=True, help="folder of <table>.parquet inputs, or a store"),
    "--output": dict(required=True, help="new folder to write"),
    "--overwrite": dict(
        action="store_true", help="supersede the export at --output by a new edition"
    ),
    "--export": dict(required=True, help="JSON file or folder of exported products"),
    "--scopes": dict(
        required=True, help="folder with a <site_id>/scope.yaml for each shop"
    ),
    "--delivery": dict(required=True, help="Parquet file or folder to take in"),
    "--records": dict(
        help="Parquet file or folder of records (default: those accepted into the catalogue's store)"
    ),
    "--pages": dict(help="data folder whose product pages are read instead of records"),
    "--load-from": dict(help="data folder whose rows fill the new tables"),
    "--reset": dict(action="store_true", help="start the six tables afresh"),
    "--selectors": dict(help="selector configuration file (default: the standard one)"),
    "--ignore-robots": dict(action="store_true", help="disregard robots.txt"),
    "--max-products": dict(
        type=int, help="products per run, 0 for all (default: each shop's setting)"
    ),
    "--max-pages": dict(
        type=int,
        help="listing pages per category, 0 for all (default: each shop's setting)",
    ),
    "--max-level": dict(
        type=int, default=1, help="depth of subcategories to follow (default: 1, none)"
    ),
    "--category-url": dict(help="crawl only this category, stored or not"),
    "--category-urls": dict(
        help="crawl only the categories in this text file or folder, one url per line"
    ),
    "--urls": dict(
        required=True, help="text file or folder with one product url per line"
    ),
    "--resume": dict(action="store_true", help="go on with the saved crawl"),
    "--checkpoint-interval": dict(
        type=int, help="records per commit (default: all in one)"
    ),
    "--max-commits": dict(
        type=int, help="stop after this many commits, to resume later"
    ),
    "--format": dict(choices=FORMATS, default="csv"),
    "--limit": dict(
        type=int,
        default=0,
        help="only the most recently crawled products (default: all)",
    ),
    "--category": dict(
        help="only categories whose name contains this; %% and _ are wildcards"
    ),
    "--folder": dict(required=True, help="saved pages, in one subfolder per shop id"),
    "--site-id": dict(
        type=int, help="just this shop; a folder of saved pages is then its own"
    ),
    "--inbox": dict(required=True, help="folder in which Parquet files arrive"),
    "--page-inbox": dict(
        required=True, help="folder in which the fetched pages arrive"
    ),
    "--every": dict(
        type=_seconds,
        help="seconds between looks for new files (default: catch up and stop)",
    ),
    "--files-per-batch": dict(type=int, help="the most files in one batch"),
    "--lateness": dict(
        type=_seconds, help="seconds after which late rows are ignored (default: never)"
    ),
    "--save": dict(
        help="new folder for the result as Parquet (default: print the first rows)"
    ),
    "--set": dict(
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    ),
    "table": dict(metavar="TABLE"),
    "figures": dict(choices=("hourly", "alerts", "bursts")),
    "name": dict(
        choices=get_named_queries(), metavar="NAME", help="one of: %(choices)s"
    ),
}
_CRAWL_OPTIONS = "--catalog --data --site-id --selectors --ignore-robots"
_LIMIT_OPTIONS = "--max-products --max-pages"
_CHECKPOINT_OPTIONS = "--resume --checkpoint-interval --max-commits"
_STREAM_OPTIONS = "--inbox --every --files-per-batch"

COMMANDS: dict[str, tuple[Handler, list[str]]] = {}


def register_command(options: str) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand of the same name, accepting the given ``OPTIONS`` entries."""

    def register(handler: Handler) -> Handler:
        COMMANDS[handler.__name__.replace("_", "-")] = (handler, options.split())
        return handler

    return register


@register_command("--catalog --load-from --reset")
def init(spark: SparkSession, args: Arguments) -> None:
    """Create any missing catalogue tables."""
    _print_row_counts(
        catalog.init_catalog(spark, args.catalog, args.load_from, args.reset),
        *CATALOG_TABLES,
    )


@register_command("--catalog")
def status(spark: SparkSession, args: Arguments) -> None:
    """Show product and category counts and the most recently crawled products."""
    summary = views.summarize_catalog(
        *read_tables(spark, args.catalog, "products", "categories")
    ).first()
    _print_metrics(
        {"products": summary.total_products, "categories": summary.total_categories}
    )
    for name, url in zip(summary.recent_names, summary.recent_urls):
        print(f"  {name} {url}")


@register_command("--catalog")
def check(spark: SparkSession, args: Arguments) -> None:
    """Count the rows that violate catalogue constraints."""
    _show(
        constraints.build_constraint_report(
            dict(zip(CATALOG_TABLES, read_tables(spark, args.catalog, *CATALOG_TABLES)))
        )
    )


@register_command("--store table --save")
def show(spark: SparkSession, args: Arguments) -> None:
    """Print or save a table from a store, such as crawl errors or streaming metrics."""
    _save_or_show(Store(spark, args.store).read(args.table), args)


@register_command("--store")
def unused_folders(spark: SparkSession, args: Arguments) -> None:
    """List store directories that are no longer referenced by any table. Nothing is deleted."""
    for folder in Store(spark, args.store).unused_folders():
        print(folder)


@register_command("--selectors")
def config(spark: SparkSession, args: Arguments) -> None:
    """Print the effective selector configuration."""
    print(format_selectors(load_selectors(spark, args.selectors)))


@register_command(f"{_CRAWL_OPTIONS} --max-level")
def crawl_categories(spark: SparkSession, args: Arguments) -> None:
    """Insert the categories linked from home pages, optionally including subcategories."""
    _print_metrics(
        {
            "categories found": _build_crawler(spark, args)
            .crawl_categories(args.max_level)
            .categories_found
        }
    )


@register_command(
    f"{_CRAWL_OPTIONS} --category-url --category-urls {_LIMIT_OPTIONS} {_CHECKPOINT_OPTIONS}"
)
def crawl_products(spark: SparkSession, args: Arguments) -> None:
    """Crawl the active categories, or those specified by URL, and merge their products."""
    crawler = _build_crawler(spark, args)
    checkpoint_options = _build_checkpoint_config(args)
    if args.category_url:
        _report_progress(crawler.crawl_category(args.category_url, checkpoint_options))
    elif args.category_urls:
        _report_progress(
            crawler.crawl_category_urls(
                read_url_list(spark, args.category_urls), checkpoint_options
            )
        )
    else:
        _report_progress(crawler.crawl_products(checkpoint_options))


@register_command(f"{_CRAWL_OPTIONS} {_LIMIT_OPTIONS} {_CHECKPOINT_OPTIONS}")
def crawl_all(spark: SparkSession, args: Arguments) -> None:
    """Crawl the categories and then their products."""
    progress = _build_crawler(spark, args).crawl_all(_build_checkpoint_config(args))
    _print_metrics({"categories found": progress.categories_found})
    _report_progress(progress)


@register_command(f"{_CRAWL_OPTIONS} --urls {_CHECKPOINT_OPTIONS}")
def crawl_urls(spark: SparkSession, args: Arguments) -> None:
    """Refresh products from a list of URLs."""
    _report_progress(
        _build_crawler(spark, args).crawl_urls(
            read_url_list(spark, args.urls), _build_checkpoint_config(args)
        )
    )


@register_command("--catalog --checkpoint-interval --max-commits")
def resume(spark: SparkSession, args: Arguments) -> None:
    """Resume an interrupted crawl of any type from the catalogue's checkpoint."""
    _report_progress(
        crawl.resume(
            Store(spark, args.catalog),
            Pacing(True, args.checkpoint_interval, args.max_commits),
        )
    )


@register_command("--catalog --output --overwrite --format --limit --category")
def export_products(spark: SparkSession, args: Arguments) -> None:
    """Export products with their category, specifications and images."""
    store = Store(spark, args.catalog)
    export_result = export.export_products(
        store, args.output, args.format, args.limit, args.category, args.overwrite
    )
    _print_export_summary({"products exported": export_result.count}, export_result)


@register_command("--catalog --output --overwrite --format")
def export_categories(spark: SparkSession, args: Arguments) -> None:
    """Export all categories."""
    export_result = export.export_categories(
        Store(spark, args.catalog), args.output, args.format, args.overwrite
    )
    _print_export_summary({"categories exported": export_result.count}, export_result)


@register_command("--catalog --export")
def import_products(spark: SparkSession, args: Arguments) -> None:
    """Load a JSON export of products, with their categories, specifications and images."""
    _print_metrics(imports.import_products(Store(spark, args.catalog), args.export))


@register_command("--catalog --delivery --data --output --overwrite --format")
def refresh_catalog(spark: SparkSession, args: Arguments) -> None:
    """Merge incoming records, delete products the crawl log reports as removed, and export the catalogue."""
    store = Store(spark, args.catalog)
    logs = read_table(spark, args.data, "crawl_logs")
    export_result, counts = refresh.refresh_catalog(
        store, args.delivery, logs, args.output, args.format, args.overwrite
    )
    _print_export_summary(counts, export_result)


@register_command("--store --delivery")
def ingest_pages(spark: SparkSession, args: Arguments) -> None:
    """Ingest pages into a store, dropping duplicates and quarantining invalid pages."""
    store = Store(spark, args.store)
    intake.ingest_pages(store, args.delivery)
    _print_row_counts(store, intake.PAGES, intake.REFUSED_PAGES)


@register_command("--store --delivery")
def validate_records(spark: SparkSession, args: Arguments) -> None:
    """Ingest scraped records into a store, quarantining those that violate constraints."""
    store = Store(spark, args.store)
    intake.validate_records(store, args.delivery)
    _print_row_counts(store, intake.RECORDS, intake.REFUSED_RECORDS)


@register_command("--catalog --records")
def merge_records(spark: SparkSession, args: Arguments) -> None:
    """Merge scraped records into the product, specification and image tables."""
    store = Store(spark, args.catalog)
    _print_metrics(catalog.merge_records(store, _read_records(store, args)).counts)


@register_command("--catalog --records --pages --selectors")
def record_prices(spark: SparkSession, args: Arguments) -> None:
    """Add prices from merged records or crawled pages to the price history."""
    store = Store(spark, args.catalog)
    if args.pages:
        pages = read_table(spark, args.pages, "fetched_pages")
        records = products.parse_product_pages(
            pages, load_selectors(spark, args.selectors)
        ).filter(products.is_product_record())
    else:
        records = _read_records(store, args)
    _print_metrics({"prices recorded": catalog.record_prices(store, records)})


@register_command("--catalog")
def fill_category_paths(spark: SparkSession, args: Arguments) -> None:
    """Populate product category paths from the category tree."""
    _print_metrics(
        {"products changed": catalog.fill_category_paths(Store(spark, args.catalog))}
    )


@register_command("--catalog --data")
def purge(spark: SparkSession, args: Arguments) -> None:
    """Delete products whose pages were last reported as removed in the crawl log."""
    deleted_count = catalog.purge_gone_products(
        Store(spark, args.catalog), read_table(spark, args.data, "crawl_logs")
    )
    _print_metrics({"products deleted": deleted_count})


@register_command("--catalog")
def merge_duplicates(spark: SparkSession, args: Arguments) -> None:
    """Merge duplicate products stored under variants of the same URL."""
    _print_metrics(
        {
            "products deleted": catalog.merge_duplicate_products(
                Store(spark, args.catalog)
            )
        }
    )


@register_command("--catalog --data")
def refile_products(spark: SparkSession, args: Arguments) -> None:
    """Recategorise products based on their page breadcrumbs."""
    _print_metrics(
        catalog.recategorize_products(
            Store(spark, args.catalog), read_table(spark, args.data, "fetched_pages")
        )[1]
    )


@register_command("--data --scopes --save")
def scope_coverage(spark: SparkSession, args: Arguments) -> None:
    """Show the number of links and fetches affected by each include and exclude pattern, per shop."""
    pages = read_table(spark, args.data, "fetched_pages")
    _save_or_show(
        links.compute_scope_pattern_coverage(pages, read_scopes(spark, args.scopes)),
        args,
    )


@register_command("--data --output")
def publish_rules(spark: SparkSession, args: Arguments) -> None:
    """Validate the selector rules and write each rule set as a configuration file."""
    validation_results = selectors.publish_rules(
        read_table(spark, args.data, "selector_rules"), args.output
    )
    _show(validation_results.groupBy("verdict").count())


@register_command("--folder --site-id --output --selectors")
def analyze_pages(spark: SparkSession, args: Arguments) -> None:
    """Generate each shop's selector configuration from its saved pages."""
    saved_pages = read_saved_pages(spark, args.folder, args.site_id)
    _show(
        selectors.analyze_saved_pages(
            saved_pages, args.output, load_selectors(spark, args.selectors)
        )
    )


@register_command("--catalog --data --output")
def induce_selectors(spark: SparkSession, args: Arguments) -> None:
    """Infer each shop's selectors by matching its stored products against newly fetched pages."""
    pages = read_table(spark, args.data, "fetched_pages")
    stored_products = read_table(spark, args.catalog, "products")
    _show(selectors.induce_selectors(pages, stored_products, args.output))


@register_command(f"--catalog --selectors {_STREAM_OPTIONS}")
def stream_catalog(spark: SparkSession, args: Arguments) -> None:
    """Merge a stream of product pages into the catalogue."""
    pages = _read_inbox_stream(spark, args, "fetched_pages")
    start_catalog_stream(
        pages, args.catalog, args.every, load_selectors(spark, args.selectors)
    ).awaitTermination()


@register_command(f"--store {_STREAM_OPTIONS}")
def stream_new_urls(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate URLs in the crawl log stream per session and write them to a plain Parquet table."""
    log_streams.pass_on_new_urls(
        _read_inbox_stream(spark, args, "crawl_logs"), args.store, args.every
    ).awaitTermination()


@register_command(f"figures --store --lateness {_STREAM_OPTIONS}")
def stream_log(spark: SparkSession, args: Arguments) -> None:
    """Aggregate the crawl log stream into hourly metrics, error alerts or activity bursts."""
    start_stream = {
        "hourly": log_streams.keep_hourly_figures,
        "alerts": log_streams.keep_error_alerts,
        "bursts": log_streams.keep_crawl_bursts,
    }[args.figures]
    start_stream(
        _read_inbox_stream(spark, args, "crawl_logs"),
        args.store,
        args.every,
        args.lateness,
    ).awaitTermination()


@register_command(f"--catalog --store {_STREAM_OPTIONS}")
def stream_price_changes(spark: SparkSession, args: Arguments) -> None:
    """Track price changes in a stream of records, using catalogue prices as the baseline."""
    records = _read_inbox_stream(spark, args, "scraped_products")
    stored_products = read_table(spark, args.catalog, "products")
    start_price_changes_stream(
        records, stored_products, args.store, args.every
    ).awaitTermination()


@register_command(f"--store --page-inbox {_STREAM_OPTIONS}")
def stream_missing_bodies(spark: SparkSession, args: Arguments) -> None:
    """Report successful requests in the crawl log stream that have no matching fetched page."""
    pages = stream_table(spark, args.page_inbox, "fetched_pages", args.files_per_batch)
    start_missing_bodies_stream(
        _read_inbox_stream(spark, args, "crawl_logs"), pages, args.store, args.every
    ).awaitTermination()


@register_command("name --data --set --save")
def query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined read-only query."""
    query_fn = get_named_queries()[args.name]
    params = {
        name: yaml.safe_load(value)
        for name, _, value in (setting.partition("=") for setting in args.set)
    }
    allowed_params = list(inspect.signature(query_fn).parameters)[2:]
    if params.keys() - allowed_params:
        raise ValueError(
            f"{args.name} takes these parameters: {', '.join(allowed_params) or 'none'}"
        )
    _save_or_show(query_fn(spark, args.data, **params), args)


def _build_crawler(spark: SparkSession, args: Arguments) -> Crawler:
    options = CrawlOptions(
        max_products=getattr(args, "max_products", None),
        max_pages=getattr(args, "max_pages", None),
        ignore_robots=args.ignore_robots,
        selectors=load_selectors(spark, args.selectors),
    )
    crawler = Crawler.over(Store(spark, args.catalog), args.data, options)
    return crawler if args.site_id is None else crawler.for_site(args.site_id)


def _build_checkpoint_config(args: Arguments) -> Pacing:
    return Pacing(args.resume, args.checkpoint_interval, args.max_commits)


def _read_records(store: Store, args: Arguments) -> DataFrame:
    return (
        read_with_schema_check(store.spark, args.records, intake.RECORDS)
        if args.records
        else store.read(intake.RECORDS)
    )


def _read_inbox_stream(spark: SparkSession, args: Arguments, table: str) -> DataFrame:
    return stream_table(spark, args.inbox, table, args.files_per_batch)


def _report_progress(progress: Progress) -> None:
    _print_metrics(
        {
            "products crawled": progress.products_crawled,
            "blocked": progress.blocked,
            "errors": progress.errors,
        }
    )
    if progress.has_work_left:
        print("stopped before all were merged; go on with --resume")


def _print_metrics(metrics: Mapping[str, int]) -> None:
    for label, value in metrics.items():
        print(f"{label}: {value}")


def _print_export_summary(
    metrics: Mapping[str, int], export_result: export.Export
) -> None:
    _print_metrics(metrics)
    if export_result.edition:
        print(
            f"the export is now {export_result.edition.path}; all else in {export_result.path} is superseded and can be removed"
        )


def _print_row_counts(store: Store, *tables: str) -> None:
    _print_metrics({table: store.read(table).count() for table in tables})


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=80)


def _save_or_show(df: DataFrame, args: Arguments) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        _show(df)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered subcommands."""
    parser = argparse.ArgumentParser(prog="shopsift", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master (default: as set by spark-submit, else local)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shopsift").setLevel(logging.INFO)
    try:
        args.handler(build_session(args.master), args)
    except (
        NothingToCrawl,
        LookupError,
        OSError,
        ValueError,
        PySparkException,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
