"""Reference implementations of crawls and merges, processing one page and one record at a time."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import count, pairwise

from shopsift.sources.schemas import schema_of
from tests.bruteforce import (
    first,
    group_by,
    sort_by_time,
    latest_by_key,
    pages,
    select_columns,
    urls,
)
from tests.helpers import load

RUN = ("site_id", "session_id")
WALK = ("site_id", "session_id", "category_id")


def _get_site_limit(data, site_id, setting, default):
    limit = first(
        (site[setting] for site in load(data, "sites") if site["site_id"] == site_id),
        default,
    )
    return limit if limit > 0 else float("inf")


def _is_allowed(data, site_id, url):
    return urls.robots_verdict(data, site_id, url)["allowed"]


def _get_listing_walks(data, categories=None):
    """Return the listing pages traversed for each run and category, with categories ordered by ID."""
    if categories is None:
        categories = [
            category for category in load(data, "categories") if category["is_active"]
        ]
    walks = defaultdict(list)
    for (site_id, session_id), fetches in group_by(
        pages.load_fetched_pages(data, "listing"), *RUN
    ).items():
        latest_pages = latest_by_key(fetches, "url")
        max_pages = _get_site_limit(data, site_id, "max_pages_per_category", 50)
        for category in sorted(categories, key=lambda category: category["id"]):
            for page_no in count(1):
                page = latest_pages.get(
                    category["url"] + f"?page={page_no}" * (page_no > 1)
                )
                if not (
                    page
                    and _is_allowed(data, site_id, page["url"])
                    and pages.extract_product_urls(page)
                ):
                    break
                walks[site_id, session_id, category["id"]].append(page)
                if (
                    not pages.extract_pagination(page)["has_next"]
                    or page_no >= max_pages
                ):
                    break
    return walks


def _distinct_product_urls(listing_pages):
    return list(
        dict.fromkeys(
            url for page in listing_pages for url in pages.extract_product_urls(page)
        )
    )


def listing_walk(data):
    for key, listing_pages in _get_listing_walks(data).items():
        for page_no, page in enumerate(listing_pages, 1):
            yield dict(
                zip(WALK, key),
                page_no=page_no,
                fetch_id=page["fetch_id"],
                links=len(pages.extract_product_urls(page)),
            )


def product_queue(data, categories=None, scope=len(RUN)):
    latest_records = latest_by_key(pages.records(data).values(), *RUN, "url")
    visited = defaultdict(set)
    parsed_counts = Counter()
    for key, listing_pages in _get_listing_walks(data, categories).items():
        for url in _distinct_product_urls(listing_pages):
            if url not in visited[key[:scope]] and parsed_counts[
                key[:scope]
            ] < _get_site_limit(data, key[0], "max_products", 1000):
                record = latest_records.get((*key[:2], url), {})
                outcome = (
                    "parsed"
                    if record.get("name")
                    else "unparsed" if record else "missing"
                )
                if not _is_allowed(data, key[0], url):
                    outcome, record = "blocked", {}
                visited[key[:scope]].add(url)
                parsed_counts[key[:scope]] += outcome == "parsed"
                queue_no = len(visited[key[:scope]])
                yield dict(
                    zip(WALK, key),
                    url=url,
                    queue_no=queue_no,
                    outcome=outcome,
                    fetch_id=record.get("fetch_id"),
                )


def next_requests(data):
    category_urls = {
        category["id"]: category["url"]
        for category in load(data, "categories")
        if category["is_active"]
    }
    candidates = {
        (page["site_id"], page["session_id"], link["url"])
        for page in pages.load_fetched_pages(data, "home")
        + pages.load_fetched_pages(data, "listing")
        for link in pages.categories_of(page)
        if link["url"] in category_urls.values()
        and _is_allowed(data, page["site_id"], page["url"])
    }
    for (site_id, session_id, category_id), listing_pages in _get_listing_walks(
        data
    ).items():
        has_next = pages.extract_pagination(listing_pages[-1])["has_next"]
        if has_next and len(listing_pages) < _get_site_limit(
            data, site_id, "max_pages_per_category", 50
        ):
            candidates.add(
                (
                    site_id,
                    session_id,
                    f"{category_urls[category_id]}?page={len(listing_pages) + 1}",
                )
            )
    for site_id, session_id, url in (
        candidates
        - group_by(pages.load_fetched_pages(data, "listing"), *RUN, "url").keys()
    ):
        if _is_allowed(data, site_id, url):
            yield dict(
                site_id=site_id, session_id=session_id, url=url, page_type="listing"
            )
    for entry in product_queue(data):
        if entry["outcome"] == "missing":
            yield dict(
                select_columns(entry, "site_id session_id url"), page_type="product"
            )


def listing_coverage(data):
    parsed_records = group_by(pages.named_records(data), *RUN, "url")
    for key, listing_pages in _get_listing_walks(data).items():
        advertised_count = pages.extract_advertised_count(listing_pages[0])
        parsed_count = sum(
            (*key[:2], url) in parsed_records
            for url in _distinct_product_urls(listing_pages)
        )
        yield dict(
            zip(WALK, key),
            advertised=advertised_count,
            pages=len(listing_pages),
            linked=len(_distinct_product_urls(listing_pages)),
            parsed=parsed_count,
            cut_short=pages.extract_pagination(listing_pages[-1])["has_next"],
            shortfall=advertised_count and max(advertised_count - parsed_count, 0),
        )


def listing_diff(data):
    snapshots = defaultdict(list)
    for (site_id, session_id, category_id), listing_pages in _get_listing_walks(
        data
    ).items():
        snapshots[site_id, category_id].append(
            (
                listing_pages[0]["fetched_at"],
                session_id,
                dict(zip(_distinct_product_urls(listing_pages), count(1))),
            )
        )
    for (site_id, category_id), history in snapshots.items():
        for (_, _, old), (_, session_id, new) in pairwise(sorted(history)):
            for url in {url for url, _ in old.items() ^ new.items()}:
                movement = (
                    "entered"
                    if url not in old
                    else "left" if url not in new else "moved"
                )
                change = {
                    "url": url,
                    "movement": movement,
                    "old_place": old.get(url),
                    "new_place": new.get(url),
                }
                yield {
                    "site_id": site_id,
                    "category_id": category_id,
                    "session_id": session_id,
                    **change,
                }


def _discover_categories(data):
    stored_urls = {category["url"] for category in load(data, "categories")}
    discovered = {}
    for page in sort_by_time(pages.load_fetched_pages(data, "home")):
        for link in (
            pages.categories_of(page)
            if _is_allowed(data, page["site_id"], page["url"])
            else []
        ):
            if link["url"] not in stored_urls:
                discovered.setdefault(link["url"], page | link)
    return sorted(
        discovered.values(), key=lambda link: (link["fetched_at"], link["url"])
    )


def crawl_categories(data):
    for category in load(data, "categories"):
        yield {**category, "is_new": False}
    for link in _discover_categories(data):
        url = link["url"]
        name = link["name"]
        fetched_at = link["fetched_at"]
        identity = dict(
            url=url,
            name=name,
            canonical_url=urls.normalize(url),
            slug=urls.slug(url),
            breadcrumb_path=name,
        )
        hierarchy = dict(id=None, parent_id=None, level=1)
        yield dict(
            identity | hierarchy,
            is_active=True,
            created_at=fetched_at,
            updated_at=fetched_at,
            is_new=True,
        )


def crawl_category_tree(data, max_level=3):
    categories = {
        category["url"]: dict(category, is_new=False)
        for category in load(data, "categories")
    }
    new_ids = count(
        max(
            (
                row[name] or 0
                for row in categories.values()
                for name in ("id", "parent_id")
            ),
            default=0,
        )
        + 1
    )
    allowed_pages = [
        page
        for page in sort_by_time(pages.load_fetched_pages(data))
        if _is_allowed(data, page["site_id"], page["url"])
    ]
    sources = [(page, {}) for page in allowed_pages if page["page_type"] == "home"]
    seen = set()
    for level in range(1, max_level + 1):
        links = {}
        for page, parent in sources:
            for link in pages.categories_of(page):
                links.setdefault(
                    link["url"], (page["fetched_at"], link["url"], link["name"], parent)
                )
        for fetched_at, url, name, parent in sorted(
            links[url] for url in links.keys() - categories.keys()
        ):
            path = (
                f"{first([parent['breadcrumb_path'], parent['name']])} > {name}"
                if parent
                else name
            )
            identity = dict(
                url=url,
                name=name,
                canonical_url=urls.normalize(url),
                slug=urls.slug(url),
            )
            hierarchy = dict(
                id=next(new_ids),
                parent_id=parent.get("id"),
                level=level,
                breadcrumb_path=path,
            )
            categories[url] = dict(
                identity | hierarchy,
                is_active=True,
                created_at=fetched_at,
                updated_at=fetched_at,
                is_new=True,
            )
        frontier, seen = links.keys() - seen, seen | links.keys()
        sources = [
            (p, categories[p["url"]])
            for p in allowed_pages
            if p["page_type"] == "listing" and p["url"] in frontier
        ]
    return categories.values()


def merged(data, records, record_id="fetch_id"):
    """Upsert the records in crawl order and return the products keyed by URL. New products have no ID."""
    specs, images = (
        group_by(load(data, table), "product_id")
        for table in ("product_specs", "product_images")
    )
    catalog = {
        row["url"]: dict(
            row,
            action="kept",
            times_applied=0,
            specifications=specs[row["id"]],
            images=images[row["id"]],
        )
        for row in load(data, "products")
    }
    defaults = dict.fromkeys(schema_of("products").names)
    defaults |= dict(rating_count=0, review_count=0, specifications=[], images=[])
    for record in sort_by_time(records, "crawled_at", record_id):
        new_product = dict(
            defaults,
            action="inserted",
            times_applied=0,
            first_seen_at=record["crawled_at"],
            created_by=record,
        )
        product = catalog.setdefault(record["url"], new_product)
        product |= {
            field: value for field, value in record.items() if value is not None
        }
        product |= dict(
            last_seen_at=record["crawled_at"], slug=urls.slug(record["url"])
        )
        product |= dict(hash_content=pages.content_hash(record))
        product |= dict(
            action=product["action"].replace("kept", "updated"),
            times_applied=product["times_applied"] + 1,
        )
    for product in catalog.values():
        product |= dict(
            spec_count=len(
                group_by(filter(None, product["specifications"]), "spec_key")
            )
        )
        product |= dict(image_count=len(product["images"]))
    return catalog


def upsert_products(data):
    columns = " ".join(["action", *schema_of("products").names])
    return [
        select_columns(product, columns)
        for product in merged(
            data, load(data, "scraped_products"), "record_id"
        ).values()
    ]


def _merge_crawled_products(data, queue):
    parsed_entries = [entry for entry in queue if entry["outcome"] == "parsed"]
    return merged(
        data,
        [pages.records(data)[entry["fetch_id"]] | entry for entry in parsed_entries],
    ).values()


def crawl_products(data):
    columns = "url action name brand product_code category_id price_regular price_promo hash_content spec_count"
    return [
        select_columns(p, f"{columns} image_count first_seen_at last_seen_at")
        for p in _merge_crawled_products(data, product_queue(data))
    ]


def crawl_resume(data):
    columns = "url name price_regular price_promo hash_content spec_count first_seen_at last_seen_at times_applied"
    return [
        select_columns(product, columns)
        for product in _merge_crawled_products(data, product_queue(data))
    ]


def _count_outcomes(entries):
    counts = Counter(entry["outcome"] for entry in entries)
    errors = counts["missing"] + counts["unparsed"]
    return dict(
        products_crawled=counts["parsed"], blocked=counts["blocked"], errors=errors
    )


def crawl_category_products(data):
    categories = load(data, "categories")
    queues = group_by(product_queue(data, categories, scope=len(WALK)), *WALK)
    for key, listing_pages in _get_listing_walks(data, categories).items():
        yield dict(
            zip(WALK, key),
            pages=len(listing_pages),
            queued=len(queues[key]),
            **_count_outcomes(queues[key]),
        )


def crawl_category_urls(data):
    listing_urls = {
        page["url"]
        for page in pages.load_fetched_pages(data, "listing")
        if "?page=" not in page["url"]
    }
    unknown_categories = [
        {"id": url, "url": url}
        for url in listing_urls - group_by(load(data, "categories"), "url").keys()
    ]
    queue = list(product_queue(data, unknown_categories, scope=len(WALK)))
    catalog = merged(
        data,
        [
            pages.records(data)[entry["fetch_id"]]
            for entry in queue
            if entry["outcome"] == "parsed"
        ],
    )
    for entry in queue:
        product = defaultdict(type(None), catalog.get(entry["url"], {}))
        stored_fields = select_columns(
            product, "name category_id price_regular last_seen_at"
        )
        yield entry | stored_fields | {"category_url": entry["category_id"]}


def crawl_all(data):
    discovered = _discover_categories(data)
    new_categories = [
        {"id": 2**70 + index, "url": link["url"]}
        for index, link in enumerate(discovered)
    ]
    active_categories = [
        category for category in load(data, "categories") if category["is_active"]
    ]
    queue = list(product_queue(data, active_categories + new_categories))
    inserted_records = [
        product["created_by"]
        for product in _merge_crawled_products(data, queue)
        if product["action"] == "inserted"
    ]
    discovered, queue, inserted_records = (
        group_by(rows, *RUN) for rows in (discovered, queue, inserted_records)
    )
    for run in group_by(pages.load_fetched_pages(data), *RUN):
        outcomes = select_columns(
            _count_outcomes(queue[run]), "products_crawled errors"
        )
        yield dict(
            zip(RUN, run),
            categories_found=len(discovered[run]),
            products_new=len(inserted_records[run]),
            **outcomes,
        )


def get_refresh_outcomes(data, product_urls):
    """Yield the outcome of recrawling each of the given stored product URLs."""
    latest_records = latest_by_key(pages.records(data).values(), "url")
    outcomes = dict.fromkeys(product_urls, "missing")
    for url in latest_records.keys() & outcomes.keys():
        allowed = _is_allowed(data, latest_records[url]["site_id"], url)
        outcomes[url] = (
            "blocked"
            if not allowed
            else "parsed" if latest_records[url]["name"] else "unparsed"
        )
    catalog = merged(
        data, [latest_records[url] for url in product_urls if outcomes[url] == "parsed"]
    )
    for url, outcome in outcomes.items():
        stored_fields = select_columns(
            catalog[url], "url name price_regular price_promo last_seen_at"
        )
        yield dict(
            stored_fields,
            outcome=outcome,
            fetch_id=latest_records.get(url, {}).get("fetch_id"),
        )


def politeness_audit(data):
    timestamped_logs = [
        dict(row, host=urls.split(row["url"]).host)
        for row in load(data, "crawl_logs")
        if row["crawled_at"]
    ]
    logs_by_host = group_by(timestamped_logs, "host")
    for site, robots in zip(load(data, "sites"), urls.robots_rules(data)):
        required_delay = float(
            max(first([site["min_delay"]], 1), robots["crawl_delay"] or 0)
        )
        timestamps = sorted(
            row["crawled_at"] for row in logs_by_host[urls.split(site["base_url"]).host]
        )
        gaps_by_day = defaultdict(list)
        for previous, current in pairwise([None, *timestamps]):
            gaps_by_day[current.date()].append(
                previous and (current - previous).total_seconds()
            )
        for day, request_gaps in gaps_by_day.items():
            gaps = [gap for gap in request_gaps if gap is not None]
            violation_count = sum(gap < required_delay for gap in gaps)
            metrics = dict(
                requests=len(request_gaps),
                too_fast=violation_count,
                min_gap=min(gaps, default=None),
            )
            yield dict(
                metrics,
                site_id=site["site_id"],
                crawl_date=day,
                required_delay=required_delay,
            )
