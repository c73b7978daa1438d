"""Reference implementations of the per-page extraction queries."""

from __future__ import annotations

import hashlib
import json
import re
from decimal import Decimal
from functools import cache

from shopsift.markup import css
from shopsift.operators.links import MENU_LABELS
from shopsift.sources.selector_config import BUILT_IN_SELECTORS, load_standard_selectors
from tests.bruteforce import first, group_by, latest_by_key, select_columns, urls
from tests.bruteforce.dom import document
from tests.helpers import load

HOME, LISTING, PRODUCT = map(
    load_standard_selectors().get, ("home", "listing", "product")
)


def load_fetched_pages(data, page_type=None):
    return [
        page
        for page in load(data, "fetched_pages")
        if page_type in (None, page["page_type"])
    ]


def _flat_map_pages(data, page_type, extract_rows):
    pages = load_fetched_pages(data, page_type)
    return [
        {"fetch_id": p["fetch_id"], "position": i, **row}
        for p in pages
        for i, row in enumerate(extract_rows(p))
    ]


def _texts(page, selectors):
    return [node.text() for node in document(page["html"]).firsts(selectors)]


def _first_long_text(page, selectors, length_threshold, default=""):
    return first(
        (text for text in _texts(page, selectors) if len(text) > length_threshold),
        default,
    )


def _parse_number(pattern, text, kind, limit=float("inf")):
    return first(
        kind(digits) for digits in re.findall(pattern, text)[:1] if kind(digits) < limit
    )


def shred_elements(data):
    for page in load_fetched_pages(data):
        preorder = {
            node: index for index, node in enumerate(document(page["html"]).inside())
        }
        for node, index in preorder.items():
            hierarchy = dict(
                parent=preorder.get(node.parent),
                depth=len(node.lineage()) - 1,
                descendants=len(node.inside()),
            )
            properties = {
                "tag": node.tag,
                "classes": (node.get("class") or "").split(),
                "href": node.get("href"),
            }
            yield {
                "fetch_id": page["fetch_id"],
                "pre": index,
                **hierarchy,
                **properties,
            }


def describe(node):
    return {"tag": node.tag, "raw_text": node.text(str), "text": node.text()}


def element_texts(data):
    return _flat_map_pages(
        data,
        None,
        lambda page: map(
            describe, document(page["html"]).inside("title", "h1", "h2", "h3")
        ),
    )


def load_selector_rules(data):
    for rules in group_by(
        load(data, "selector_rules"), "rule_set", "page_type", "field_name"
    ).values():
        accepted = []
        for rule in sorted(
            rules,
            key=lambda rule: (first([rule["priority"]], float("inf")), rule["rule_id"]),
        ):
            try:
                css.chains(rule["selector"] or "")
                verdict = "repeat" if rule["selector"] in accepted else "ok"
            except ValueError:
                verdict = "unsupported"
            rank_no = len(accepted) if verdict == "ok" else None
            accepted += [rule["selector"]] * (verdict == "ok")
            yield dict(
                select_columns(rule, "rule_id rule_set page_type field_name selector"),
                verdict=verdict,
                rank_no=rank_no,
            )


@cache
def _rule_matches(data):
    rules = [rule for rule in load_selector_rules(data) if rule["verdict"] == "ok"]
    rule_page_pairs = [
        (rule, page)
        for rule in rules
        for page in load_fetched_pages(data, rule["page_type"])
    ]
    return [
        (rule, page, document(page["html"]).select(rule["selector"]))
        for rule, page in rule_page_pairs
    ]


def match_selectors(data):
    for rule, page, nodes in _rule_matches(data):
        for match_no, node in enumerate(nodes):
            yield {
                **select_columns(page | rule, "fetch_id rule_id"),
                "match_no": match_no,
                "tag": node.tag,
                "text": node.text(),
            }


def first_match_fields(data):
    candidates = [
        {
            **select_columns(page | rule, "fetch_id rule_set field_name rule_id"),
            "field_value": nodes[0].text(),
        }
        for rule, page, nodes in _rule_matches(data)
        if nodes and nodes[0].text()
    ]
    return [
        rows[0]
        for rows in group_by(candidates, "fetch_id", "rule_set", "field_name").values()
    ]


def compare_rule_sets(data):
    values = {
        (r["fetch_id"], r["field_name"], r["rule_set"]): r["field_value"]
        for r in first_match_fields(data)
    }
    valid_rules = [
        rule for rule in load_selector_rules(data) if rule["verdict"] == "ok"
    ]
    compared_rules = [
        rule for rule in valid_rules if rule["rule_set"] in ("current", "trial")
    ]
    for page_type, field in group_by(compared_rules, "page_type", "field_name"):
        for site_id, fetches in group_by(
            load_fetched_pages(data, page_type), "site_id"
        ).items():
            ids_by_outcome = {
                outcome: []
                for outcome in ("same", "changed", "gained", "lost", "neither")
            }
            for page in fetches:
                old, new = (
                    values.get((page["fetch_id"], field, rule_set))
                    for rule_set in ("current", "trial")
                )
                if old and new:
                    outcome = "same" if old == new else "changed"
                else:
                    outcome = "lost" if old else "gained" if new else "neither"
                ids_by_outcome[outcome].append(page["fetch_id"])
            counts = {outcome: len(ids) for outcome, ids in ids_by_outcome.items()} | {
                "pages": len(fetches)
            }
            example_id = min(
                ids_by_outcome["changed"] + ids_by_outcome["lost"], default=None
            )
            yield dict(
                counts,
                site_id=site_id,
                page_type=page_type,
                field_name=field,
                example_fetch_id=example_id,
            )


def selector_coverage(data):
    first_matches = group_by(first_match_fields(data), "rule_id")
    for rule in (rule for rule in load_selector_rules(data) if rule["verdict"] == "ok"):
        matches = [
            (page["site_id"], len(nodes))
            for candidate, page, nodes in _rule_matches(data)
            if nodes and candidate == rule
        ]
        yield {
            "rule_id": rule["rule_id"],
            "pages": len(load_fetched_pages(data, rule["page_type"])),
            "pages_matched": len(matches),
            "sites_matched": len(dict(matches)),
            "elements": sum(count for _, count in matches),
            "pages_won": len(first_matches[rule["rule_id"]]),
        }


def anchors(page, selectors=("a",), url_filter=bool):
    matches = [
        (selector, node)
        for selector in selectors
        for node in document(page["html"]).select(selector)
    ]
    resolved = [
        {"url": urls.target(page["url"], node.get("href")), "node": node, "selector": s}
        for s, node in matches
    ]
    return [link for link in resolved if link["url"] and url_filter(link["url"])]


def links_of(page):
    for link in anchors(page):
        same_host = urls.split(link["url"]).host == urls.split(page["url"]).host
        yield {
            "url": link["url"],
            "anchor_text": link["node"].text(),
            "same_host": same_host,
        }


def _candidate_names(node):
    if (
        len(node.text()) > 2
        and re.sub(r"\s+", " ", node.text()).lower() not in MENU_LABELS
    ):
        yield re.sub(r"\s+", " ", node.text())
    labels = [
        node.get("title"),
        *(image.get("alt") for image in node.inside("img")[:1]),
    ]
    yield from (label.strip() for label in labels if len(label or "") > 2)


def categories_of(page, selectors=tuple(HOME["category_links"])):
    unique_links = [
        group[0]
        for group in group_by(
            anchors(page, selectors, urls.is_category), "url"
        ).values()
    ]
    named_links = [
        {
            **select_columns(link, "url selector"),
            "name": first(_candidate_names(link["node"]), ""),
        }
        for link in unique_links
    ]
    return [
        group[0]
        for name, group in group_by(named_links, "name").items()
        if len(name) > 2
    ]


def extract_product_urls(page):
    return list(
        group_by(anchors(page, LISTING["product_links"], urls.is_product), "url")
    )


def extract_links(data):
    return _flat_map_pages(data, None, links_of)


def category_links(data):
    return _flat_map_pages(data, "home", categories_of)


def category_links_fallback(data):
    for page in load(data, "pages"):
        for position, link in enumerate(
            categories_of(page, BUILT_IN_SELECTORS["home"]["category_links"])
        ):
            yield {"page_id": page["page_id"], "position": position, **link}


def featured_products(data):
    def extract_featured(page):
        for link in anchors(page, HOME["featured_products"], urls.is_featured):
            yield {
                "url": link["url"],
                "name": link["node"].text() or "Featured Product",
            }

    return _flat_map_pages(data, "home", extract_featured)


def product_links(data):
    return _flat_map_pages(
        data,
        "listing",
        lambda page: [{"url": url} for url in extract_product_urls(page)],
    )


def extract_pagination(page):
    root = document(page["html"])
    hrefs = [
        node.get("href")
        for node in root.firsts(LISTING["next_page"])
        if node.get("href") not in (None, "", "#")
    ]
    page_links = [
        node
        for node in root.select(".pagination a, .paging a")
        if re.fullmatch("[0-9]+", node.text())
    ]
    current_page = first(
        int(node.text())
        for node in page_links[::-1]
        if "active" in (node.get("class") or "")
    )
    max_page = max((int(node.text()) for node in page_links), default=None)
    return {
        "has_next": bool(hrefs) or 0 < (current_page or 0) < (max_page or 0),
        "next_url": first(urls.target(page["url"], href) for href in hrefs),
        "current_page": _parse_number("[0-9]+", str(current_page), int, 2**31),
        "max_page": _parse_number("[0-9]+", str(max_page), int, 2**31),
    }


def listing_pagination(data):
    return [
        {"fetch_id": page["fetch_id"], **extract_pagination(page)}
        for page in load_fetched_pages(data, "listing")
    ]


def extract_advertised_count(page):
    return first(
        _parse_number("[0-9]+", text, int, 2**63)
        for text in _texts(page, LISTING["product_count"])
    )


def category_info(data):
    for page in load_fetched_pages(data, "listing"):
        breadcrumbs = [
            [
                node.text()
                for node in container.inside("li", "a", "span")
                if node.text() not in ("", "Home", "Trang chủ", ">")
            ]
            for container in document(page["html"]).firsts(LISTING["breadcrumb"])
        ]
        yield {
            "fetch_id": page["fetch_id"],
            "title": _first_long_text(page, LISTING["title"], 2),
            "product_count": extract_advertised_count(page),
            "breadcrumb": first(filter(None, breadcrumbs), []),
        }


def _candidate_codes(page):
    root = document(page["html"])
    for script in root.select("script[type='application/ld+json']"):
        try:
            values = list(
                map(
                    json.loads(script.text(str), parse_constant=int).get,
                    ("sku", "productID", "mpn"),
                )
            )
        except (ValueError, AttributeError):
            values = []
        yield from (
            (str(value), "json_ld")
            for value in values
            if value and type(value) in (str, int)
        )
    assignment_pattern = (
        r"""(?i)(productid|product_id|sku|itemid)['"]?\s*[=:]\s*['"]?(\w+)"""
    )
    yield from (
        (value, "pattern")
        for _, value in re.findall(assignment_pattern, page["html"] or "")
    )
    contents = [node.get("content") for node in root.firsts(PRODUCT["product_code"])]
    yield from ((content.strip(), "meta") for content in contents if content)
    yield "", "none"


def _extract_specifications(root):
    def parse_key_value(item):
        cells = [cell.text() for cell in item.inside("td", "th")[:2]]
        candidates = [cells, re.split(r"\s*:\s*", item.text(), maxsplit=1)]
        return first(parts for parts in candidates if len(parts) == 2 and all(parts))

    candidate_specs = (
        [
            parse_key_value(item)
            for item in root.select(selector)
            if container in item.lineage() and parse_key_value(item)
        ]
        for container in root.firsts(PRODUCT["specifications"])
        for selector in PRODUCT["specs_kv"]
    )
    return [
        dict(spec_key=key, spec_value=value, spec_group="")
        for key, value in first(filter(None, candidate_specs), [])
    ]


def _extract_images(page, selector):
    for position, node in enumerate(document(page["html"]).select(selector)):
        if source := node.get("src") or node.get("data-src"):
            url = urls.resolve(page["url"], source)
            yield {
                "image_url": url,
                "alt": node.get("alt") or "",
                "position": position,
                "is_primary": not position,
            }


def format_decimal(number):
    return format(Decimal(repr(number)), "f") if abs(number) < 1 else repr(number)


def content_hash(record):
    values = select_columns(
        record, "name price_regular price_promo short_desc"
    ).values()
    texts = [
        format_decimal(value) if isinstance(value, float) else value or ""
        for value in values
    ]
    return hashlib.md5("".join(texts).encode()).hexdigest()


def parse_product_record(page):
    root = document(page["html"])

    def extract_price(field):
        digit_strings = [
            "".join(re.findall("[0-9]", text)) for text in _texts(page, PRODUCT[field])
        ]
        return first(
            _parse_number(".+", digits, float) or None for digits in digit_strings
        )

    def extract_brand(node):
        return (
            node.get("data-brand").strip()
            if node.get("data-brand")
            else node.text() if node.text()[1:] else None
        )

    decimal_pattern = r"([0-9]+(?:\.[0-9]+)?)"
    rating_text = first(_texts(page, PRODUCT["rating"]), "")
    discount_texts = _texts(page, PRODUCT["discount_percent"])
    record = {
        **select_columns(page, "fetch_id site_id session_id url fetched_at"),
        **{
            field: extract_price(field)
            for field in ("price_regular", "price_promo", "price_old")
        },
        **dict(zip(("product_code", "origin"), next(_candidate_codes(page)))),
        "name": _first_long_text(page, PRODUCT["name"], 3),
        "brand": first(map(extract_brand, root.firsts(PRODUCT["brand"])), ""),
        "canonical_url": first(
            node.get("href") for node in root.firsts(["link[rel=canonical]"])
        )
        or page["url"],
        "slug": urls.slug(page["url"]),
        "meta_title": first(_texts(page, ["title"])),
        "meta_desc": first(
            node.get("content") or ""
            for node in root.firsts(["meta[name=description]"])
        ),
        "discount_percent": first(
            _parse_number(decimal_pattern, text, float) or None
            for text in discount_texts
        ),
        "short_desc": _first_long_text(page, PRODUCT["short_desc"], 10, None),
        "full_desc_text": first(_texts(page, PRODUCT["full_desc"])),
        "availability": _first_long_text(page, PRODUCT["availability"], 0),
        "warranty_info": _first_long_text(page, PRODUCT["warranty_info"], 5),
        "shipping_info": _first_long_text(page, PRODUCT["shipping_info"], 5),
        "rating_avg": _parse_number(
            decimal_pattern + r"\s*(?:★|/\s*5)", rating_text, float
        ),
        "review_count": _parse_number(
            r"([0-9]+)\s*(?:đánh giá|review|bình luận)", rating_text, int, 2**31
        ),
        "specifications": _extract_specifications(root),
        "images": first(
            filter(
                None,
                (
                    list(_extract_images(page, selector))
                    for selector in PRODUCT["gallery_images"]
                ),
            ),
            [],
        ),
        "crawled_at": page["fetched_at"],
    }
    return {**record, "hash_content": content_hash(record)}


@cache
def records(data):
    """Return the parsed record of every product fetch keyed by fetch ID, including records without a name."""
    return {
        page["fetch_id"]: parse_product_record(page)
        for page in load_fetched_pages(data, "product")
    }


def named_records(data):
    return [record for record in records(data).values() if record["name"]]


def _make_projection_query(columns):
    return lambda data: [
        select_columns(record, f"fetch_id {columns}")
        for record in records(data).values()
    ]


product_identity = _make_projection_query(
    "name brand canonical_url slug meta_title meta_desc"
)
product_pricing = _make_projection_query(
    "price_regular price_promo price_old discount_percent"
)
product_codes = _make_projection_query("product_code origin")
product_texts = _make_projection_query(
    "short_desc full_desc_text availability warranty_info shipping_info"
)
product_rating = _make_projection_query("rating_avg review_count")


def product_spec_rows(data):
    return _flat_map_pages(
        data, "product", lambda page: records(data)[page["fetch_id"]]["specifications"]
    )


def product_image_rows(data):
    return _flat_map_pages(
        data, "product", lambda page: records(data)[page["fetch_id"]]["images"]
    )


def parse_products(data):
    excluded_fields = (
        "site_id",
        "session_id",
        "fetched_at",
        "origin",
        "full_desc_text",
    )
    return [
        {name: value for name, value in record.items() if name not in excluded_fields}
        for record in named_records(data)
    ]


def extraction_drift(data):
    runs = group_by(records(data).values(), "site_id", "session_id")
    rates = {}
    for started_at, (site_id, session_id) in sorted(
        (min(r["fetched_at"] for r in runs[run]), run) for run in runs
    ):
        run = runs[site_id, session_id]
        fields = {
            "name": "name",
            "price": "price_regular",
            "specs": "specifications",
            "images": "images",
        }
        counts = {
            f"with_{label}": sum(bool(r["name"] and r[field]) for r in run)
            for label, field in fields.items()
        }
        previous_rate, rates[site_id] = rates.get(site_id), counts["with_price"] / len(
            run
        )
        trend = {
            "price_rate": rates[site_id],
            "previous_rate": previous_rate,
            "drifted": rates[site_id] < (previous_rate or 0) / 2,
        }
        yield dict(
            counts | trend,
            site_id=site_id,
            session_id=session_id,
            started_at=started_at,
            pages=len(run),
        )


def discount_audit(data):
    for url, record in latest_by_key(named_records(data), "url").items():
        if (claimed := record["discount_percent"]) is not None:
            old_price, new_price = (
                record[name] or record["price_regular"]
                for name in ("price_old", "price_promo")
            )
            implied = (
                100 * (old_price - new_price) / old_price
                if old_price and new_price
                else None
            )
            mismatch_type = "overstated" if claimed > (implied or 0) else "understated"
            verdict = (
                "unknown"
                if implied is None
                else "fair" if abs(claimed - implied) <= 1 else mismatch_type
            )
            yield dict(
                url=url,
                claimed=claimed,
                before_price=old_price,
                now_price=new_price,
                implied=implied,
                verdict=verdict,
            )


def change_detect(data):
    latest_records = latest_by_key(named_records(data), "url")
    stored_products = {row["url"]: row for row in load(data, "products")}
    for url in latest_records.keys() | stored_products.keys():
        new, old = latest_records.get(url, {}), stored_products.get(url, {})
        hashes = {
            "old_hash": old.get("hash_content"),
            "new_hash": new.get("hash_content"),
        }
        verdict = (
            "new"
            if not old
            else (
                "gone"
                if not new
                else "changed" if len({*hashes.values()}) > 1 else "unchanged"
            )
        )
        fields = ("name", "price_regular", "price_promo", "short_desc")
        changed_fields = [
            field for field in fields if new and old and new[field] != old[field]
        ]
        yield {
            "url": url,
            "verdict": verdict,
            **hashes,
            "changed_fields": changed_fields,
        }
