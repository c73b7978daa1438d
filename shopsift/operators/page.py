"""Extract columns from pages. An extractor queries a :class:`Page` for elements and converts them to columns.

Each page remains a single row from the scan to its extracted values, and is parsed once for all extractors.
Extraction therefore needs no shuffle of the HTML, and works on both streaming and batch DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode, when

from shopsift.functions import urls
from shopsift.markup import css
from shopsift.markup.picks import POOL_FIELD, ElementQuery, cut, select_elements
from shopsift.session import BATCH_SETTINGS, set_defaults
from shopsift.sources.selector_config import Selectors, load_standard_selectors

Fields = Mapping[str, Sequence[str]]


class Page:
    """The page in the current row. ``fields`` maps field names to their configured selectors.

    Elements are structs of the requested properties. See :class:`~shopsift.markup.picks.ElementQuery` for the list.
    """

    def __init__(self, html: Column, fields: Fields, results_column: str) -> None:
        self.html = html
        self.fields = fields
        self.answers = results_column
        self.url = col("url")
        self.origin = col("_origin")
        self.pool = col(f"{results_column}.{POOL_FIELD}")
        self.picks: dict[str, ElementQuery] = {}

    def all(
        self,
        selectors: Sequence[str],
        *properties: str,
        inner: ElementQuery | None = None,
    ) -> Column:
        """Return all matches, in selector order and then document order."""
        return col(
            self._ask(
                ElementQuery(list(map(css.chains, selectors)), properties, inner=inner)
            )
        )

    def firsts(
        self,
        selectors: Sequence[str],
        *properties: str,
        inner: ElementQuery | None = None,
    ) -> Column:
        """Return the first match of each selector, skipping selectors with no match."""
        return col(
            self._ask(
                ElementQuery(list(map(css.chains, selectors)), properties, 1, inner)
            )
        )

    def values(self, selectors: Sequence[str], name: str) -> Column:
        """Return the property ``name`` of each element in :meth:`firsts`."""
        return col(
            f"{self._ask(ElementQuery(list(map(css.chains, selectors)), [name], 1))}.`{name}`"
        )

    def texts(self, field: str) -> Column:
        """Return a field's candidate values in priority order: the text of each selector's first match."""
        return self.values(self.fields[field], "text")

    def text(self, element: Column) -> Column:
        """Return an element's text from its ``span``. To defer this, keep the ``pool`` as a column."""
        return cut(self.pool, element["span"])

    def elements(self, *properties: str) -> Column:
        """Return all elements in document order."""
        return col(self._ask(ElementQuery([css.UNIVERSAL_SELECTOR], properties)))

    def _ask(self, query: ElementQuery) -> str:
        name = f"pick_{len(self.picks)}"
        self.picks[name] = query
        return f"{self.answers}.{name}"


Extractor = Callable[[Page], dict[str, Column]]


def inside(selector: str, *properties: str, first: int | None = None) -> ElementQuery:
    """Build a query for an element's ``inner`` field: its matching descendants, optionally limited to ``first`` matches."""
    return ElementQuery([css.chains(selector)], properties, first)


def parse(
    pages: DataFrame, *extractors: Extractor, fields: Fields | None = None
) -> DataFrame:
    """Replace ``html`` with the extractors' columns. Extractors that resolve links also require a ``url`` column."""
    page = Page(col("html"), fields or {}, "_answers")
    return _with_extracted_columns(
        pages, [page], _build_extractor_columns(page, extractors)
    )


def extract(
    pages: DataFrame, *extractors: Extractor, fields: Fields | None = None
) -> DataFrame:
    """Run :func:`parse` on pages read directly from files, repartitioning first if cores would be left idle."""
    return parse(spread(pages), *extractors, fields=fields)


def extract_for_page_type(
    pages: DataFrame,
    page_type: str,
    *extractors: Extractor,
    selectors: Selectors | None = None,
) -> DataFrame:
    """Run :func:`extract` on the pages of one type, using the selectors configured for that type."""
    fields = (selectors or load_standard_selectors())[page_type]
    return extract(
        pages.filter(col("page_type") == page_type), *extractors, fields=fields
    )


def extract_by_type(
    pages: DataFrame,
    extractors: Mapping[str, Sequence[Extractor]],
    selectors: Selectors | None = None,
) -> DataFrame:
    """Like :func:`extract_for_page_type`, but for several types in one scan. A column is null for types that lack it."""
    selectors = selectors or load_standard_selectors()
    page_contexts: list[Page] = []
    case_exprs: dict[str, Column] = {}
    for page_type, type_extractors in extractors.items():
        matches_type = col("page_type") == page_type
        page_contexts.append(
            Page(
                when(matches_type, col("html")),
                selectors.get(page_type, {}),
                f"_answers_{len(page_contexts)}",
            )
        )
        for name, column in _build_extractor_columns(
            page_contexts[-1], type_extractors
        ).items():
            case_exprs[name] = (
                case_exprs[name].when(matches_type, column)
                if name in case_exprs
                else when(matches_type, column)
            )
    return _with_extracted_columns(
        spread(pages.filter(col("page_type").isin(*extractors))),
        page_contexts,
        case_exprs,
    )


def _build_extractor_columns(
    page: Page, extractors: Sequence[Extractor]
) -> dict[str, Column]:
    return {
        name: column
        for extractor in extractors
        for name, column in extractor(page).items()
    }


def _with_extracted_columns(
    pages: DataFrame, page_contexts: Sequence[Page], columns: dict[str, Column]
) -> DataFrame:
    set_defaults(pages.sparkSession, BATCH_SETTINGS)
    temp_columns = {
        page.answers: select_elements(page.html, page.picks) for page in page_contexts
    }
    if "url" in pages.columns:
        temp_columns["_origin"] = urls.origin("url")
    return (
        pages.withColumns(temp_columns).withColumns(columns).drop("html", *temp_columns)
    )


def deduplicate_fetches(extracted: DataFrame) -> DataFrame:
    """Deduplicate by ``fetch_id``. Doing so after extraction keeps page bodies out of the shuffle."""
    return extracted.dropDuplicates(["fetch_id"])


def explode_per_fetch(extracted: DataFrame, array_column: str) -> DataFrame:
    """Return one row per fetch and struct in ``array_column``, with its zero-based ``position`` and the page's ``pool``."""
    exploded = deduplicate_fetches(extracted).select(
        "fetch_id", POOL_FIELD, posexplode(array_column).alias("position", "entry")
    )
    return exploded.select("fetch_id", POOL_FIELD, "position", "entry.*")


def text_from_pool(span: str) -> Column:
    """Return the text referenced by the given span column. The row must include its page's ``pool``."""
    return cut(POOL_FIELD, col(span))


def spread(df: DataFrame) -> DataFrame:
    """Repartition an input with too few partitions to use every core. Large and streaming inputs are left unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism)
