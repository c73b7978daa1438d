"""Brute-force reference implementations of the catalog maintenance jobs."""

from __future__ import annotations

from datetime import datetime

from shopsift.queries import get_sql_statements
from tests.bruteforce import (
    crawl,
    first,
    group_by,
    sort_by_time,
    latest_by_key,
    pages,
    select_columns,
    urls,
)
from tests.helpers import load, run_sql


def merge_duplicate_products(data):
    specs, images, history = (
        group_by(load(data, table), "product_id")
        for table in ("product_specs", "product_images", "price_history")
    )
    products = [
        dict(product, plain_url=urls.normalize(product["url"]))
        for product in load(data, "products")
    ]
    for group in group_by(products, "plain_url").values():
        canonical, *duplicates = sorted(
            group,
            key=lambda product: (
                product["first_seen_at"] or datetime.max,
                product["id"],
            ),
        )

        def count_merged_rows(
            children, dedup_key, canonical=canonical, duplicates=duplicates
        ):
            candidate_keys = {
                row[dedup_key]
                for duplicate in duplicates
                for row in children[duplicate["id"]]
            }
            return len(children[canonical["id"]]) + len(
                candidate_keys - {row[dedup_key] for row in children[canonical["id"]]}
            )

        yield {
            **select_columns(canonical, "id url"),
            "first_seen_at": canonical["first_seen_at"],
            "last_seen_at": max(
                filter(None, (product["last_seen_at"] for product in group)),
                default=None,
            ),
            "merged_urls": sorted(duplicate["url"] for duplicate in duplicates),
            "spec_count": count_merged_rows(specs, "spec_key"),
            "image_count": count_merged_rows(images, "image_url"),
            "history_count": sum(len(history[product["id"]]) for product in group),
        }


def refile_products(data):
    categories = {category["url"]: category for category in load(data, "categories")}
    breadcrumbs_by_url = {}
    for page in sort_by_time(pages.load_fetched_pages(data, "product")):
        if category_links := group_by(
            pages.anchors(page, [".breadcrumb a[href]"], categories.__contains__), "url"
        ):
            breadcrumbs_by_url[page["url"]] = page["fetch_id"], [
                categories[url] for url in category_links
            ]
    for product in load(data, "products"):
        old_id = product["category_id"]
        row = dict(
            select_columns(product, "id category_id category_path"),
            verdict="unknown",
            fetch_id=None,
            old_category_id=old_id,
        )
        if product["url"] in breadcrumbs_by_url:
            row["fetch_id"], breadcrumbs = breadcrumbs_by_url[product["url"]]
            row |= dict(
                category_id=breadcrumbs[-1]["id"],
                category_path=" > ".join(category["name"] for category in breadcrumbs),
            )
            row["verdict"] = (
                "filed"
                if old_id is None
                else "confirmed" if old_id == row["category_id"] else "moved"
            )
        yield row


def refresh_catalog(data):
    """Yield the expected product rows after a catalog refresh. New products have no ID."""
    accepted_ids = {
        row["record_id"]
        for row in run_sql(data, get_sql_statements()["validate_records"])
        if row["accepted"]
    }
    records = [
        record
        for record in load(data, "scraped_products")
        if record["record_id"] in accepted_ids
    ]
    latest_requests = latest_by_key(
        load(data, "crawl_logs"), "url", time="crawled_at", row_id="id"
    )
    category_names = {
        category["id"]: category["name"] for category in load(data, "categories")
    }

    def sort_by_position(children):
        return sorted(
            children,
            key=lambda row: (
                first([row.get("position")], float("inf")),
                row.get("id", 0),
            ),
        )

    for url, product in crawl.merged(data, records, "record_id").items():
        if url not in latest_requests or latest_requests[url]["status_code"] not in (
            404,
            410,
        ):
            text_fields = select_columns(
                product, "name brand model product_code url category_path"
            )
            text_fields |= select_columns(
                product, "availability warranty_info short_desc"
            )
            specs = (
                f"{row['spec_key']}: {row['spec_value'] or ''}"
                for row in sort_by_position(product["specifications"])
            )
            yield {
                **select_columns(
                    product,
                    "id price_regular price_promo discount_percent rating_avg review_count",
                ),
                **{name: text or "" for name, text in text_fields.items()},
                "category_name": category_names.get(product["category_id"], ""),
                "specifications": "; ".join(specs),
                "image_urls": "; ".join(
                    row["image_url"] for row in sort_by_position(product["images"])
                ),
                "crawled_at": (
                    product["crawled_at"].isoformat() if product["crawled_at"] else ""
                ),
            }
