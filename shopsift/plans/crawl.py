"""End-to-end crawl jobs that load fetched pages into the catalogue.

Pages are scanned and parsed once. The queue built from them deduplicates URLs and enforces crawl limits, and the
queued records are then merged. A checkpointed crawl first persists the queue and records in the catalogue. Products,
child rows and progress are committed atomically, so it resumes from the catalogue alone with exactly-once semantics.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from shopsift.operators import crawl, links, merge, products
from shopsift.operators.categories import find_new_categories, find_unusable_home_pages
from shopsift.operators.crawl import RUN_KEY, CrawlOptions, CrawlPolicy
from shopsift.operators.groups import lookup, prefilter_by_keys, union_all
from shopsift.operators.ids import get_used_ids
from shopsift.plans.catalog import (
    PreparedMerge,
    prepare_merge,
    read_with_referencing_tables,
)
from shopsift.sources.scratch import materialize, scratch_scope
from shopsift.sources.store import Append, Change, Replace, Store
from shopsift.sources.tables import read_tables

log = logging.getLogger(__name__)

# Tables in the catalogue that describe its latest crawl.
FOUND_CATEGORIES = "crawl_found_categories"
HOME_ERRORS = "crawl_home_errors"
WALKED_PAGES = "crawl_walked_pages"
QUEUE = "crawl_queue"
ERRORS = "crawl_errors"
RECORDS = "crawl_records"
APPLIED = "crawl_applied"

# Records are sharded by URL hash and merged by shard range, so all records for a URL are in the same commit.
NUM_SHARDS = 1 << 30


class NothingToCrawl(RuntimeError):
    """Raised when the catalogue has no category to crawl or no crawl to resume."""


@dataclass(frozen=True)
class Progress:
    """Counters and checkpoint state of a crawl. ``next_shard`` is None until its products are queued."""

    job: str
    categories_found: int = 0
    products_crawled: int = 0
    blocked: int = 0
    errors: int = 0
    next_shard: int | None = None

    @classmethod
    def saved_in(cls, catalog: Store) -> Progress:
        """Load the progress of the catalogue's latest crawl. ``job`` is '' if no crawl has run."""
        return cls(**catalog.notes.get("crawl", {"job": ""}))

    @property
    def is_queued(self) -> bool:
        """Whether the products are queued, so the crawl no longer needs the fetched pages."""
        return self.next_shard is not None

    @property
    def has_work_left(self) -> bool:
        """Whether checkpointed records remain to be merged."""
        return self.is_queued and self.next_shard < NUM_SHARDS


@dataclass(frozen=True)
class Pacing:
    """Options to commit in batches of about ``checkpoint_interval`` records and stop after ``max_commits``.

    The default is a single commit. ``resume`` continues the saved crawl of the same job type, if there is one.
    """

    resume: bool = False
    checkpoint_interval: int | None = None
    max_commits: int | None = None


@dataclass
class Crawler:
    """Runs crawls over fetched pages and writes the results to a catalogue."""

    catalog: Store
    pages: DataFrame
    sites: DataFrame
    robots_files: DataFrame
    options: CrawlOptions = CrawlOptions()

    @classmethod
    def over(
        cls, catalog: Store, data_dir: str, options: CrawlOptions = CrawlOptions()
    ) -> Crawler:
        """Create a crawler from the pages, site settings and robots files in ``data_dir``."""
        return cls(
            catalog,
            *read_tables(
                catalog.spark, data_dir, "fetched_pages", "sites", "robots_files"
            ),
            options,
        )

    def for_site(self, site_id: int) -> Crawler:
        """Return a crawler restricted to one site, e.g. a site that needs custom selectors."""
        site_filter = col("site_id") == site_id
        return replace(
            self,
            pages=self.pages.filter(site_filter),
            sites=self.sites.filter(site_filter),
        )

    def crawl_categories(self, max_level: int = 1) -> Progress:
        """Insert new categories found on home pages, including subcategories down to ``max_level``."""
        parsed = materialize(
            links.extract_category_menus(
                self.pages, max_level > 1, self.options.selectors
            )
        )
        return self._find_categories(Progress("categories"), parsed, max_level)

    def crawl_products(self, checkpoint: Pacing = Pacing()) -> Progress:
        """Crawl all active categories and merge their products."""
        if self._resumes("products", checkpoint):
            return resume(self.catalog, checkpoint)
        categories = crawl.filter_active_categories(self.catalog.read("categories"))
        if categories.isEmpty():
            raise NothingToCrawl("no category is active; crawl the categories first")
        return self._walk(
            Progress("products"),
            self._parse(self.pages, "listing", "product"),
            categories,
            checkpoint,
        )

    def crawl_all(self, checkpoint: Pacing = Pacing()) -> Progress:
        """Crawl categories, then crawl products using the updated category table."""
        should_resume = self._resumes("all", checkpoint)
        saved_progress = Progress.saved_in(self.catalog)
        if should_resume and saved_progress.is_queued:
            return resume(self.catalog, checkpoint)
        parsed = self._parse(self.pages, "home", "listing", "product")
        progress = (
            saved_progress
            if should_resume
            else self._find_categories(Progress("all"), parsed)
        )
        new_urls = self.catalog.read(FOUND_CATEGORIES).selectExpr(
            "url", "true AS is_new"
        )
        categories = (
            crawl.filter_active_categories(self.catalog.read("categories"))
            .join(new_urls, "url", "left")
            .fillna(False, "is_new")
        )
        return self._walk(progress, parsed, categories, checkpoint)

    def crawl_category(
        self, category_url: str, checkpoint: Pacing = Pacing()
    ) -> Progress:
        """Crawl one category, even if it is inactive or not stored. Only its listing and product pages are parsed."""
        category_urls = self.catalog.spark.range(1).select(
            lit(category_url).alias("url")
        )
        return self._walk_urls(
            f"category {category_url}",
            category_urls,
            col("url").startswith(category_url),
            checkpoint,
        )

    def crawl_category_urls(
        self, category_urls: DataFrame, checkpoint: Pacing = Pacing()
    ) -> Progress:
        """Run :meth:`crawl_category` for all distinct ``url`` values in one job, each with its own visited set and limit.

        If a category is not stored, its products keep their current category. The category table is not modified.
        """
        return self._walk_urls("category urls", category_urls, lit(True), checkpoint)

    def crawl_each_category(self, checkpoint: Pacing = Pacing()) -> Progress:
        """Run :meth:`crawl_category` for all categories in one job, each with its own visited set and limit."""
        if self._resumes("each category", checkpoint):
            return resume(self.catalog, checkpoint)
        parsed = self._parse(self.pages, "listing", "product")
        return self._walk(
            Progress("each category"),
            parsed,
            self.catalog.read("categories"),
            checkpoint,
            per_category=True,
        )

    def crawl_urls(
        self, product_urls: DataFrame, checkpoint: Pacing = Pacing()
    ) -> Progress:
        """Refresh the products at the distinct URLs in ``product_urls`` without crawling categories."""
        if self._resumes("urls", checkpoint):
            return resume(self.catalog, checkpoint)
        product_urls = materialize(product_urls)
        parsed = self._parse(
            prefilter_by_keys(self.pages, product_urls, "url"), "product"
        )
        return self._process(
            Progress("urls"),
            crawl.build_url_queue(product_urls, parsed, self._policy),
            parsed,
            checkpoint,
        )

    def run_summary(self) -> DataFrame:
        """Return category, product and error counts per run for the latest :meth:`crawl_all`."""
        read, one = self.catalog.read, lit(1)
        events = [
            self.pages.select(*RUN_KEY),
            read(FOUND_CATEGORIES).select(*RUN_KEY, one.alias("category")),
            read(QUEUE).select(*RUN_KEY, "outcome"),
            read(APPLIED).filter("is_new").select(*RUN_KEY, one.alias("new_product")),
        ]
        discovery_aggs = [
            count("category").alias("categories_found"),
            count("new_product").alias("products_new"),
        ]
        counts = (
            union_all(events)
            .groupBy(*RUN_KEY)
            .agg(*discovery_aggs, *crawl.outcome_counts())
        )
        return counts.select(
            *RUN_KEY, "categories_found", "products_crawled", "products_new", "errors"
        )

    def category_summary(self) -> DataFrame:
        """Return page and queue outcome counts per run and category for the latest :meth:`crawl_each_category`."""
        pages = self.catalog.read(WALKED_PAGES).select(*crawl.PAGINATION_KEY, "page_no")
        events = union_all(
            [pages, self.catalog.read(QUEUE).select(*crawl.PAGINATION_KEY, "outcome")]
        )
        count_aggs = [count("page_no").alias("pages"), count("outcome").alias("queued")]
        return events.groupBy(*crawl.PAGINATION_KEY).agg(
            *count_aggs, *crawl.outcome_counts()
        )

    def category_url_summary(self) -> DataFrame:
        """Return the queue entries of the latest :meth:`crawl_category_urls`, joined to current products on URL."""
        entries = self.catalog.read(QUEUE).select(
            *RUN_KEY, "category_url", "url", "queue_no", "outcome", "fetch_id"
        )
        current_products = self.catalog.read("products").select(
            "url", "name", "category_id", "price_regular", "last_seen_at"
        )
        return lookup(entries, current_products, "url", "left")

    def queue_summary(self) -> DataFrame:
        """Return the queue entries and outcomes of the latest crawl, joined to current products on URL."""
        current_products = self.catalog.read("products").select(
            "url", "name", "price_regular", "price_promo", "last_seen_at"
        )
        return lookup(
            self.catalog.read(QUEUE).select("url", "outcome", "fetch_id"),
            current_products,
            "url",
            "left",
        )

    @cached_property
    def _policy(self) -> CrawlPolicy:
        return CrawlPolicy(self.sites, self.robots_files, self.options)

    def _resumes(self, job: str, checkpoint: Pacing) -> bool:
        saved_progress = Progress.saved_in(self.catalog)
        should_resume = checkpoint.resume and saved_progress.job == job
        if saved_progress.has_work_left and not should_resume:
            log.warning("abandoning the unfinished crawl '%s'", saved_progress.job)
        return should_resume

    def _parse(self, pages: DataFrame, *page_types: str) -> DataFrame:
        return materialize(
            crawl.parse_crawl_pages(pages, page_types, self.options.selectors)
        )

    def _find_categories(
        self, progress: Progress, parsed: DataFrame, max_level: int = 1
    ) -> Progress:
        assessed = self._policy.assess(parsed)
        tables = read_with_referencing_tables(self.catalog, "categories")
        new_categories = find_new_categories(
            assessed,
            tables["categories"],
            get_used_ids(tables, "categories"),
            max_level,
        )
        changes = {
            "categories": Append(new_categories),
            FOUND_CATEGORIES: Replace(new_categories.select(*RUN_KEY, "url")),
            HOME_ERRORS: Replace(find_unusable_home_pages(assessed, self.sites)),
        }
        return _commit_with_progress(
            self.catalog,
            changes,
            replace(progress, categories_found=new_categories.count()),
        )

    def _walk(
        self,
        progress: Progress,
        parsed: DataFrame,
        categories: DataFrame,
        checkpoint: Pacing,
        per_category: bool = False,
    ) -> Progress:
        listing_pages = crawl.paginate_listings(parsed, categories, self._policy)
        queue = crawl.build_product_queue(
            listing_pages, parsed, self._policy, per_category
        )
        return self._process(progress, queue, parsed, checkpoint, listing_pages)

    def _walk_urls(
        self,
        job: str,
        category_urls: DataFrame,
        page_filter: Column,
        checkpoint: Pacing,
    ) -> Progress:
        if self._resumes(job, checkpoint):
            return resume(self.catalog, checkpoint)
        # Identify each category by a temporary surrogate key, then map back to the stored IDs after crawling.
        stored_ids = self.catalog.read("categories").selectExpr(
            "url", "id AS stored_id"
        )
        categories = (
            category_urls.select("url").distinct().join(stored_ids, "url", "left")
        )
        categories = materialize(
            categories.withColumn("id", monotonically_increasing_id())
        )

        def with_stored_ids(df: DataFrame) -> DataFrame:
            id_mapping = categories.selectExpr(
                "id AS category_id", "url AS category_url", "stored_id"
            )
            return (
                lookup(df, id_mapping, "category_id")
                .withColumn("category_id", col("stored_id"))
                .drop("stored_id")
            )

        listing_pages = crawl.paginate_listings(
            self._parse(self.pages.filter(page_filter), "listing"),
            categories,
            self._policy,
        )
        parsed = self._parse(
            prefilter_by_keys(
                self.pages, listing_pages.select(explode("links").alias("url")), "url"
            ),
            "product",
        )
        queue = crawl.build_product_queue(
            listing_pages, parsed, self._policy, per_category=True
        )
        return self._process(
            Progress(job),
            with_stored_ids(queue),
            parsed,
            checkpoint,
            with_stored_ids(listing_pages),
        )

    def _process(
        self,
        progress: Progress,
        queue: DataFrame,
        parsed: DataFrame,
        checkpoint: Pacing,
        listing_pages: DataFrame | None = None,
    ) -> Progress:
        observation = Observation()
        staged = self.catalog.stage(
            QUEUE, queue.observe(observation, *crawl.outcome_counts())
        )
        queue = staged.rows
        progress = replace(progress, **observation.get)
        records = crawl.get_queued_records(
            queue,
            products.to_product_records(parsed.filter(col("page_type") == "product")),
        )
        reports = {QUEUE: staged, ERRORS: Replace(crawl.get_failed_entries(queue))}
        if listing_pages is not None:
            reports[WALKED_PAGES] = Replace(listing_pages.drop("links", "is_new"))
        if checkpoint.checkpoint_interval is None and checkpoint.max_commits is None:
            parsed_entries = queue.filter("outcome = 'parsed'").select(
                *RUN_KEY, "url", "fetch_id"
            )
            affected_products = merge.filter_by_urls(
                self.catalog.read("products"), parsed_entries.select("url").distinct()
            )
            prepared = _prepare(self.catalog, records, affected_products)
            changes = {
                **prepared.changes,
                **reports,
                APPLIED: Replace(
                    _get_applied_records(parsed_entries.distinct(), prepared)
                ),
            }
            return _commit_with_progress(
                self.catalog,
                changes,
                replace(progress, next_shard=NUM_SHARDS),
                **prepared.notes(self.catalog),
            )

        # Sort files by shard so that each batch reads only its own shard range.
        sharded = records.withColumn("shard", _shard_id()).sortWithinPartitions("shard")
        empty_applied = queue.select(
            *RUN_KEY, "url", "fetch_id", lit(False).alias("is_new")
        ).limit(0)
        changes = {
            **reports,
            RECORDS: Replace(sharded),
            APPLIED: Replace(empty_applied),
        }
        _commit_with_progress(self.catalog, changes, replace(progress, next_shard=0))
        return resume(self.catalog, checkpoint)


def resume(catalog: Store, checkpoint: Pacing = Pacing()) -> Progress:
    """Merge the pending records checkpointed by the catalogue's latest crawl. Fetched pages are not required.

    Batches cover disjoint sets of products, so the catalogue is read once to prepare all of them. Each commit then
    reads and writes only its own batch.
    """
    progress = Progress.saved_in(catalog)
    if not progress.is_queued:
        raise NothingToCrawl(f"no product crawl is saved at {catalog.location}")
    interval = checkpoint.checkpoint_interval or progress.products_crawled
    shards_per_batch = (
        NUM_SHARDS * max(interval, 1) // max(progress.products_crawled, 1) + 1
    )
    if not (
        batch_starts := range(progress.next_shard, NUM_SHARDS, shards_per_batch)[
            : checkpoint.max_commits
        ]
    ):
        return progress
    records = catalog.read(RECORDS).filter(
        col("shard").between(batch_starts[0], batch_starts[-1] + shards_per_batch - 1)
    )
    with scratch_scope(catalog.spark):
        prepared = _prepare(catalog, records)
        prepared = (
            prepared.sorted_by("shard", _shard_id())
            if len(batch_starts) > 1
            else prepared
        )
        for start in batch_starts:
            in_batch = col("shard").between(start, start + shards_per_batch - 1)
            batch = prepared.part(in_batch) if len(batch_starts) > 1 else prepared
            changes = {
                **batch.changes,
                APPLIED: Append(_get_applied_records(records.filter(in_batch), batch)),
            }
            next_progress = replace(
                progress, next_shard=min(start + shards_per_batch, NUM_SHARDS)
            )
            progress = _commit_with_progress(
                catalog, changes, next_progress, **batch.notes(catalog)
            )
    return progress


def _shard_id() -> Column:
    return pmod(xxhash64("url"), lit(NUM_SHARDS))


def _prepare(
    catalog: Store, records: DataFrame, affected_products: DataFrame | None = None
) -> PreparedMerge:
    return prepare_merge(
        catalog,
        merge.reduce_to_updates(records.withColumn("record_id", col("fetch_id"))),
        affected_products,
    )


def _get_applied_records(records: DataFrame, prepared: PreparedMerge) -> DataFrame:
    """Return one row per merged record, with ``is_new`` set if it inserted a product."""
    inserted = prepared.rows.filter("action = 'inserted'")
    insert_flags = inserted.selectExpr(
        "first_record.record_id AS fetch_id", "true AS is_new"
    )
    return (
        records.select(*RUN_KEY, "url", "fetch_id")
        .join(insert_flags, "fetch_id", "left")
        .fillna(False)
    )


def _commit_with_progress(
    catalog: Store, changes: dict[str, Change], progress: Progress, **notes: Any
) -> Progress:
    catalog.commit(changes, notes={"crawl": asdict(progress), **notes})
    log.info("committed %s", progress)
    return progress
