"""Generate fuzzed copies of the input tables. All injected values, including HTML, are synthetic test data."""

from __future__ import annotations

import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import load

# Non-nullable columns by table. Each table's first column is its ID and is never fuzzed.
REQUIRED_COLUMNS = {
    "sites": "base_url site_domain",
    "selector_rules": "rule_set page_type field_name",
    "robots_files": "site_id fetched_at",
    "fetched_pages": "site_id session_id url page_type fetched_at",
    "pages": "",
    "scraped_products": "session_id url name crawled_at",
    "categories": "name url",
    "products": "name url",
    "product_specs": "product_id spec_key",
    "product_images": "product_id image_url",
    "price_history": "product_id",
    "crawl_logs": "session_id url",
}
UNIQUE_KEYS = {
    "categories": "url",
    "products": "url",
    "product_specs": "product_id spec_key",
}
ABSOLUTE_URL_COLUMNS = {"sites": "base_url", "fetched_pages": "url"}
TABLES_WITH_DUPLICATES = ("fetched_pages", "scraped_products", "crawl_logs")

EDGE_CASE_STRINGS = [
    "",
    " ",
    "\xa0x\N{EM SPACE}",
    'a,"b"\\',
    "one\r\ntwo\rthree\n",
    "ĐÈN 🙂",
]
EDGE_CASE_STRINGS += ["null", "#1", "%zz+%C3", "//;a?b#c", "x" * 600]
EDGE_CASE_NUMBERS = [0.0, -5.0, 0.1, 12.5, 1e-7, 1e16, 1.5e22]
# The first timestamp falls in the daylight saving time gap in America/Los_Angeles.
EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 18),
    datetime(2024, 3, 20, 12, 0, 0, 500000),
]

TAGS = "div p li ul ol table tr td th span a A b h1 H3 nav img br title meta link main article".split()
CLASSES = (
    "price price-sale box-price-present percent brand rating vote-txt gallery item-img specs parameter spec-item "
    "parameter__list description short-desc availability x-warranty listproduct item pagination paging next active "
    "breadcrumb product-count list-cates cate-item hot-products owl-carousel buy menu main-menu"
).split()
ATTRIBUTES = [
    *[
        f"href='{url}'"
        for url in [
            "/a/b",
            "/abc",
            "/x/../sp-1",
            "//cdn.example/y/./z",
            "#",
            "",
            "rel",
            "/q?a=1&amp;b",
        ]
    ],
    *"href HREF=http://other.example/c/d src=/i.png src data-src='j.png' rel=next rel=canonical name=sku".split(),
    *[
        'alt=" Alt text "',
        "title='A > B'",
        "data-brand=' '",
        "data-brand=Acme",
        "name=description",
        "content=' c1 '",
    ],
]
SNIPPETS = [
    *[
        "1.990.000₫",
        "0",
        "2",
        "17",
        "-12.5%",
        "4,5/5",
        "4.2 ★ 1.234 đánh giá",
        "Key: a:b",
        ": x",
        "Long enough text",
    ],
    *[
        "Menu",
        "Trang chủ",
        " \n ",
        "&nbsp;Two  words&nbsp;",
        "&lt;b&gt;",
        "1 < 2",
        "a & b",
        "<!-- <h1>no</h1> -->",
    ],
    "<script>var s='</p><a href=/no/no>'; SKU : \"é_1\"</script>",
    '<script type="application/ld+json">{"sku": 0, "mpn": "M-1"}</script>',
    '<script type="application/ld+json">{"sku": "broken",}</script>',
]


def generate_malformed_html(rng: random.Random, num_fragments: int = 60) -> str:
    """Generate improperly nested HTML from the tags, classes and text that the extractors match."""

    def generate_start_tag():
        classes = (
            [f'class="{" ".join(rng.sample(CLASSES, rng.randint(1, 4)))}"']
            if rng.random() < 0.8
            else []
        )
        return (
            "<"
            + " ".join(
                [rng.choice(TAGS), *classes, *rng.sample(ATTRIBUTES, rng.randint(0, 3))]
            )
            + ">"
        )

    factories = [
        generate_start_tag,
        lambda: f"</{rng.choice(TAGS)}>",
        lambda: rng.choice(SNIPPETS),
    ]
    return "".join(
        factory() for factory in rng.choices(factories, [3, 4, 3], k=num_fragments)
    )


def write_fuzzed_tables(source_dir: str, output_dir, seed: int = 7) -> str:
    rng = random.Random(seed)
    for table_name in REQUIRED_COLUMNS:
        schema = pq.read_schema(f"{source_dir}/{table_name}.parquet")
        rows = [dict(row) for row in load(source_dir, table_name)]
        for field in list(schema)[1:]:
            if field.name not in UNIQUE_KEYS.get(table_name, "").split():
                _fuzz_column(rng, table_name, field, rows)
        if table_name in TABLES_WITH_DUPLICATES:
            rows += rng.sample(rows, 30) + rows[:1] * 40
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)


def _fuzz_column(rng, table_name, field, rows):
    """Inject nulls, values from other rows, a hot value and type-specific edge cases into a column in place."""
    original_values = [row[field.name] for row in rows]
    edge_cases = {
        "string": EDGE_CASE_STRINGS,
        "double": EDGE_CASE_NUMBERS,
        "timestamp[us]": EDGE_CASE_TIMESTAMPS,
        "int32": [0, -1, 2],
        "int64": [0, -5],
    }
    for row in rows:
        candidates = [rng.choice(original_values), original_values[0]]
        if field.name not in REQUIRED_COLUMNS[table_name].split():
            candidates.append(None)
        if (
            field.name != ABSOLUTE_URL_COLUMNS.get(table_name)
            and str(field.type) in edge_cases
        ):
            candidates.append(rng.choice(edge_cases[str(field.type)]))
        if rng.random() < (0.04 if table_name == "fetched_pages" else 0.15):
            row[field.name] = rng.choice(candidates)
        if field.name == "html" and rng.random() < 0.4:
            retained_length = rng.choice([0, len(row["html"] or "")])
            row["html"] = (
                generate_malformed_html(rng) + (row["html"] or "")[:retained_length]
            )
