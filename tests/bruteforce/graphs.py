"""Reference implementations of graph queries over pages and products."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime

from tests.bruteforce import group_by, sort_by_time, latest_by_key, pages, urls
from tests.helpers import load


def _links(fetches):
    return [
        dict(link, site_id=page["site_id"], page=page["url"])
        for page in fetches
        for link in pages.links_of(page)
    ]


def admit_urls(data):
    sites = group_by(load(data, "sites"), "site_id")
    for site_id, url in group_by(
        _links(pages.load_fetched_pages(data)), "site_id", "url"
    ):
        for site in sites[site_id]:
            is_download = url.endswith(
                (".pdf", ".doc", ".docx", ".xls", ".xlsx", ".zip", ".rar")
            )
            excluded = is_download or any(
                pattern in url for pattern in ("/search", "/ajax", "/api/")
            )
            included = site["site_domain"] in url
            same_host = urls.split(url).host == urls.split(site["base_url"]).host
            flags = dict(
                same_domain=same_host,
                included=included,
                excluded=excluded,
                admitted=included and not excluded,
            )
            yield dict(flags, site_id=site_id, url=url)


def broken_links(data):
    latest_logs = latest_by_key(
        load(data, "crawl_logs"), "url", time="crawled_at", row_id="id"
    )
    latest_pages = latest_by_key(
        pages.load_fetched_pages(data), "site_id", "url"
    ).values()
    for (site_id, url), links in group_by(
        _links(latest_pages), "site_id", "url"
    ).items():
        if url in latest_logs and latest_logs[url]["status_code"] in (404, 410):
            referrers = {link["page"] for link in links}
            status = dict(
                status_code=latest_logs[url]["status_code"],
                checked_at=latest_logs[url]["crawled_at"],
            )
            yield dict(
                status,
                site_id=site_id,
                url=url,
                pages=len(referrers),
                links=len(links),
                first_page=min(referrers),
            )


def frontier_expand(data, max_depth=4):
    fetched = group_by(pages.load_fetched_pages(data), "site_id", "url")
    links = sorted(
        (link for link in _links(pages.load_fetched_pages(data)) if link["same_host"]),
        key=lambda link: link["page"],
    )
    links = [
        link
        for link in links
        if urls.is_category(link["url"]) or urls.is_product(link["url"])
    ]
    visited = {
        (seed["site_id"], seed["url"]): (0, None) for seed in urls.start_urls(data)
    }
    for depth in range(max_depth):
        for link in links:
            if visited.get((link["site_id"], link["page"]), [None])[0] == depth:
                visited.setdefault(
                    (link["site_id"], link["url"]), (depth + 1, link["page"])
                )
    for (site_id, url), (depth, parent) in visited.items():
        yield dict(
            site_id=site_id,
            url=url,
            depth=depth,
            parent_url=parent,
            fetched=(site_id, url) in fetched,
        )


def discover_subcategories(data, max_level=2):
    discovered = {}
    for level in range(1, max_level + 1):
        for page in sort_by_time(
            pages.load_fetched_pages(data, "listing" if level > 1 else "home")
        ):
            site_id = page["site_id"]
            parent = page["url"] if level > 1 else None
            if (
                level == 1
                or discovered.get((site_id, parent), {}).get("level") == level - 1
            ):
                for link in pages.categories_of(page):
                    row = dict(
                        site_id=site_id,
                        url=link["url"],
                        level=level,
                        name=link["name"],
                        parent_url=parent,
                    )
                    discovered.setdefault((site_id, link["url"]), row)
    return discovered.values()


def page_rank(edges, iterations=20, damping=0.85):
    scores = {node: 1 / len(edges) for node in edges}
    for _ in range(iterations):
        dangling_mass = sum(
            scores[node] for node, targets in edges.items() if not targets
        )
        next_scores = {
            node: (1 - damping + damping * dangling_mass) / len(edges) for node in edges
        }
        for node, targets in edges.items():
            for target in targets:
                next_scores[target] += damping * scores[node] / len(targets)
        scores = next_scores
    return scores


def link_rank(data):
    latest_pages = latest_by_key(pages.load_fetched_pages(data), "url")
    out_links = {
        url: {link["url"] for link in pages.anchors(page)}
        for url, page in latest_pages.items()
    }
    edges = {
        url: (targets & latest_pages.keys()) - {url}
        for url, targets in out_links.items()
    }
    in_degrees = Counter(target for targets in edges.values() for target in targets)
    for url, score in page_rank(edges).items():
        yield dict(
            url=url, score=score, in_links=in_degrees[url], out_links=len(edges[url])
        )


def duplicate_products(data):
    keyed_products = [
        dict(product, key=urls.normalize(product["url"]))
        for product in load(data, "products")
    ]
    for key, group in group_by(keyed_products, "key").items():
        oldest = min(
            group,
            key=lambda product: (
                product["first_seen_at"] or datetime.max,
                product["id"],
            ),
        )
        last_seen = max(
            filter(None, (product["last_seen_at"] for product in group)), default=None
        )
        summary = dict(
            keep_id=oldest["id"],
            group_first_seen=oldest["first_seen_at"],
            group_last_seen=last_seen,
        )
        yield from (
            dict(summary, id=p["id"], normalized_url=key, group_size=len(group))
            for p in group
            if len(group) > 1
        )


def connected_components(nodes, groups):
    """Map each node to the smallest node in its component, treating all members of a group as connected."""
    labels, previous_labels = {node: node for node in nodes}, None
    while labels != previous_labels:
        previous_labels = dict(labels)
        for group in groups:
            labels |= dict.fromkeys(group, min(labels[node] for node in group))
    return labels


def product_clusters(data):
    products = load(data, "products")
    groups = defaultdict(list)
    ids_by_url = {product["url"]: product["id"] for product in products}
    for product in products:
        groups[urls.normalize(product["url"])].append(product["id"])
        if all(
            brand_code_key := tuple(
                (product[name] or "").strip().lower()
                for name in ("brand", "product_code")
            )
        ):
            groups[brand_code_key].append(product["id"])
        groups[product["id"]] = [
            product["id"],
            ids_by_url.get(product["canonical_url"], product["id"]),
        ]
    labels = connected_components(ids_by_url.values(), groups.values())
    for cluster_id, members in group_by(
        [dict(p, label=labels[p["id"]]) for p in products], "label"
    ).items():
        shop_count = len({urls.split(member["url"]).host for member in members})
        yield from (
            dict(
                id=m["id"],
                cluster_id=cluster_id,
                cluster_size=len(members),
                shops=shop_count,
            )
            for m in members
        )


def _tokenize_name(name):
    return set(re.findall(r"[^\W_]+", unicodedata.normalize("NFC", name).lower()))


def find_name_matches(products):
    """Return ``{product_id: {match_id: Jaccard similarity}}`` for products with a name match in another shop."""
    tokenized = [
        (
            product["id"],
            urls.split(product["url"]).host,
            _tokenize_name(product["name"]),
        )
        for product in products
    ]
    matches = defaultdict(dict)
    for product_id, host, tokens in tokenized:
        for other_id, other_host, other_tokens in tokenized:
            if (
                tokens
                and host != other_host
                and 10 * len(tokens & other_tokens) >= 7 * len(tokens | other_tokens)
            ):
                matches[product_id][other_id] = len(tokens & other_tokens) / len(
                    tokens | other_tokens
                )
    return dict(matches)
