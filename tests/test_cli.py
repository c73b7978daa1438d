"""End-to-end CLI tests, from initializing a catalog to exporting it."""

from __future__ import annotations

import shlex

import pytest

from shopsift import cli
from shopsift.sources.exports import get_current_export_folder
from shopsift.sources.schemas import CATALOG_TABLES
from tests.helpers import SHOP_URL, at, collect_tuples, write_tables
from tests.shop import menu_html, product, write_shop


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command, assert its exit status and return its output. '@' expands to the test's temp directory."""

    def run_command(command, status=0):
        assert (
            cli.main([arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command)])
            == status
        )
        return "".join(capsys.readouterr())

    return run_command


def test_end_to_end_ingest_crawl_and_export(run, tmp_path):
    write_shop(
        tmp_path / "data",
        crawl_logs=[{"url": f"{SHOP_URL}/goods/a", "status_code": 404}],
    )
    assert "products: 0" in run("init --catalog @catalog")
    assert "no category is active" in run(
        "crawl-products --catalog @catalog --data @data", status=1
    )
    assert "page_quarantine: 1" in run(
        "ingest-pages --store @data --delivery @data/fetched_pages.parquet"
    )
    assert "categories found: 0" in run(
        "crawl-categories --catalog @catalog --data @data --site-id 2"
    )
    assert "go on with" in run(
        "crawl-all --catalog @catalog --data @data --max-products 3 --max-commits 0"
    )
    assert "products crawled: 3" in run("resume --catalog @catalog")
    assert f"{SHOP_URL}/goods/lost" in run("show --store @catalog crawl_errors")
    assert "prices recorded: 3" in run("record-prices --catalog @catalog --pages @data")
    assert "products changed: 3" in run("fill-category-paths --catalog @catalog")
    assert "products deleted: 1" in run("purge --catalog @catalog --data @data")
    assert "products: 2\ncategories: 2\n  The b..." in run("status --catalog @catalog")
    assert "exported: 1" in run(
        "export-products --catalog @catalog --output @out --format json --category FAN"
    )
    assert "categories exported: 2" in run(
        "export-categories --catalog @catalog --output @categories"
    )
    assert "already exists" in run(
        "export-categories --catalog @catalog --output @categories", status=1
    )
    assert "categories exported: 2" in run(
        "export-categories --catalog @catalog --output @categories --overwrite"
    )
    assert "products: 0" in run("init --catalog @catalog --reset")
    assert "categories: 1\nproducts: 1\nproduct_specs: 1" in run(
        "import-products --catalog @catalog --export @out"
    )
    assert "categories: 0\nproducts: 0" in run(
        "import-products --catalog @catalog --export @out"
    )
    assert "products crawled: 4" in run(
        f"crawl-products --catalog @catalog --data @data --category-url {SHOP_URL}/lamps"
    )
    assert "/crawl_errors/" in run("unused-folders --store @catalog")


def test_batch_and_streaming_ingestion(run, tmp_path):
    write_tables(tmp_path / "records", scraped_products=[{}, {"brand": "x" * 101}])
    write_tables(tmp_path / "pages", fetched_pages=[product("a")])
    write_tables(tmp_path / "log", crawl_logs=[{"crawled_at": at()}])
    assert "there is no table products" in run("status --catalog @catalog", status=1)
    run("init --catalog @catalog")
    assert "record_quarantine: 1" in run(
        "validate-records --store @catalog --delivery @records"
    )
    assert "inserted: 1" in run("merge-records --catalog @catalog")
    run("stream-catalog --catalog @catalog --inbox @pages")
    assert "products: 2" in run("status --catalog @catalog")
    run("stream-log hourly --store @figures --inbox @log --files-per-batch 1")
    assert "shop.example" in run("show --store @figures hourly_host_figures")


def test_streams_new_urls_price_changes_and_missing_bodies(spark, run, tmp_path):
    write_tables(
        tmp_path / "log",
        crawl_logs=[{"url": "/unanswered", "status_code": 200, "crawled_at": at()}],
    )
    write_tables(tmp_path / "pages", fetched_pages=[product("a")])
    write_tables(tmp_path / "records", scraped_products=[{"price_regular": 12.5}])
    write_tables(tmp_path / "catalog", products=[{"price_regular": 17.5}])
    run("stream-new-urls --store @urls --inbox @log")
    assert collect_tuples(spark.read.parquet(str(tmp_path / "urls")), "url") == [
        ("/unanswered",)
    ]
    run("stream-price-changes --catalog @catalog --store @kept --inbox @records")
    run("stream-missing-bodies --store @kept --inbox @log --page-inbox @pages")
    assert "17.5" in run("show --store @kept price_changes")
    assert "/unanswered" in run("show --store @kept missing_bodies")


def test_generates_selector_files_and_crawls_with_them(run, tmp_path):
    known_products = [
        {"url": f"{SHOP_URL}/goods/{name}", "name": f"The {name}"} for name in "ab"
    ]
    write_shop(
        tmp_path / "data",
        products=known_products,
        selector_rules=[{"field_name": "name", "selector": "h5"}],
    )
    run("publish-rules --data @data --output @rules")
    assert "- h5" in run("config --selectors @rules/current.yaml")

    (tmp_path / "saved/1").mkdir(parents=True)
    (tmp_path / "saved/1/index.html").write_text(menu_html("fans"))
    assert "category_links" in run("analyze-pages --folder @saved --output @analyzed")

    run("induce-selectors --catalog @data --data @data --output @induced")
    (tmp_path / "urls.txt").write_text(f"{SHOP_URL}/goods/c")
    run("init --catalog @catalog")
    crawl_command = "crawl-urls --catalog @catalog --data @data --urls @urls.txt --selectors @induced/1/selectors.yaml"
    assert "products crawled: 1" in run(crawl_command)
    assert "violations" in run("check --catalog @catalog")


def test_nightly_maintenance(spark, run, tmp_path):
    page = {
        "url": f"{SHOP_URL}/a",
        "html": "<p class=breadcrumb><a href=/fans>Fans</a>",
    }
    tables = dict.fromkeys(CATALOG_TABLES, ()) | {
        "categories": [{"url": f"{SHOP_URL}/fans"}],
        "fetched_pages": [page],
    }
    tables["products"] = [
        {"url": f"{SHOP_URL}/{path}"} for path in ("a", "a?ref=x", "gone")
    ]
    write_tables(
        tmp_path / "data",
        **tables | {"crawl_logs": [{"url": f"{SHOP_URL}/gone", "status_code": 410}]},
    )
    write_tables(tmp_path / "records", scraped_products=[{}, {"brand": "x" * 101}])
    run("init --catalog @catalog --load-from @data")
    refresh_command = "refresh-catalog --catalog @catalog --delivery @records --data @data --output @out"
    for first_run in (1, 0):
        assert f"products deleted: {first_run}" in run(
            "merge-duplicates --catalog @catalog"
        )
        assert f"filed: {first_run}" in run(
            "refile-products --catalog @catalog --data @data"
        )
        expected_counts = f"rejected: 1\ninserted: {first_run}\nupdated: {1 - first_run}\ndeleted: {first_run}\nexported: 2"
        assert expected_counts in run(f"{refresh_command} --overwrite")
    assert "exists already" in run(refresh_command, status=1)
    assert get_current_export_folder(spark, str(tmp_path / "out")).endswith(
        "/out/edition-00000002"
    )


def test_crawl_scopes_come_from_parameters_or_per_shop_files(spark, run, tmp_path):
    def get_in_scope_urls(output_name, settings):
        run(
            f"query admit_urls --data @data --save @{output_name} --set exclude=lamps --set {settings}"
        )
        rows = collect_tuples(
            spark.read.parquet(str(tmp_path / output_name)).filter("admitted"),
            "site_id",
            "url",
        )
        return [(site_id, url.removeprefix(SHOP_URL)) for site_id, url in rows]

    pages = [
        {"site_id": site_id, "html": menu_html("fans", "lamps")} for site_id in (1, 2)
    ]
    write_tables(tmp_path / "data", fetched_pages=pages, sites=[{}, {}])
    (tmp_path / "scopes/2").mkdir(parents=True)
    (tmp_path / "scopes/2/scope.yaml").write_text("include_patterns: [fans, .*/lamps]")
    assert get_in_scope_urls("one", "include=[fans,lamps]") == [
        (1, "/fans"),
        (2, "/fans"),
    ]
    assert get_in_scope_urls("two", "scope_folder=@scopes") == [
        (1, "/fans"),
        (2, "/lamps"),
    ]
    run("scope-coverage --data @data --scopes @scopes --save @coverage")
    assert collect_tuples(spark.read.parquet(str(tmp_path / "coverage"))) == [
        (2, "include", i, i, i, 0) for i in (0, 1)
    ]
    for content, error in {
        "exclude_patterns: ['a)(']": "shop 2 has the malformed",
        "- a": "shop 2 must hold",
    }.items():
        (tmp_path / "scopes/2/scope.yaml").write_text(content)
        assert error in run("scope-coverage --data @data --scopes @scopes", status=1)


def test_queries_accept_parameters(spark, run, tmp_path):
    write_tables(tmp_path / "data", crawl_logs=[{"url": "/a/"}])
    run("query normalize_urls --data @data --set base=http://other.example --save @out")
    assert collect_tuples(spark.read.parquet(str(tmp_path / "out"))) == [
        ("/a/", "http://other.example/a", 1)
    ]
    assert "takes these parameters: base" in run(
        "query normalize_urls --data @data --set depth=1", status=1
    )


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert f"usage: shopsift {name}" in capsys.readouterr().out
