"""Test data for a small synthetic shop: pages, site settings and robots.txt."""

from __future__ import annotations

from tests.helpers import SHOP_URL, write_tables


def listing(path, *product_names, has_next=False, menu=""):
    cards = "".join(
        f"<h3><a href=/goods/{name}>{name}</a></h3>" for name in product_names
    )
    return {
        "page_type": "listing",
        "url": SHOP_URL + path,
        "html": menu + cards + "<a class=next href=more>" * has_next,
    }


def product(name, price=10, **columns):
    html = f"""<h1>The {name}</h1><b class=price>{price}</b><p class=gallery><img src=/{name}.png></p>
        <table class=specs><tr><th>Price<td>{price}</table>"""
    return {"url": f"{SHOP_URL}/goods/{name}", "html": html, **columns}


def menu_html(*category_names):
    return (
        "<p class=list-cates>"
        + "".join(f"<a href=/{name}>{name.title()}</a>" for name in category_names)
        + "</p>"
    )


PAGES = [
    {"page_type": "home", "url": SHOP_URL, "html": menu_html("fans", "lamps")},
    listing(
        "/fans",
        "secret",
        "lost",
        "blank",
        "a",
        has_next=True,
        menu=menu_html("fans", "quiet"),
    ),
    listing("/fans?page=2", "a", "b", has_next=True),
    listing("/fans?page=4", "beyond"),
    listing("/lamps", "b", "c", "d", "e"),
    *map(product, ["a", "b", "c", "d", "e", "secret", "beyond"]),
    product("blank", html="Try again later"),
]


def write_shop(output_dir, **tables):
    """Write a data directory containing the test shop and a second site with no fetched pages."""
    robots_row = {"status_code": 200, "body": "User-agent: *\nDisallow: /goods/secret"}
    return write_tables(
        output_dir,
        fetched_pages=PAGES,
        sites=[{}, {}],
        robots_files=[robots_row],
        **tables,
    )
