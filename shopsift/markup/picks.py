"""Column function for selecting elements from HTML pages with CSS selectors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8, substr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from shopsift.markup.css import SelectorChains, CompoundSelector
from shopsift.markup.tree import Slices, Tree, ranges, trim_overlaps

# Approximate amount of HTML parsed at a time, which bounds worker memory.
CHUNK_BYTES = 2 << 20
# Result field holding the page's string pool: the bytes that its spans point into.
POOL_FIELD = "pool"

_INTEGER_PROPERTIES = (
    "selector_no",
    "match_no",
    "matches",
    "pre",
    "parent",
    "depth",
    "descendants",
)
_SPAN_PROPERTIES = {"span": "text", "raw_span": "raw_text", "html_span": "outer_html"}
_PROPERTY_TYPES = {
    **dict.fromkeys(_INTEGER_PROPERTIES, IntegerType()),
    **dict.fromkeys(
        _SPAN_PROPERTIES,
        StructType().add("start", IntegerType()).add("size", IntegerType()),
    ),
    "classes": ArrayType(StringType()),
}


class ElementQuery(NamedTuple):
    """A query that returns an array of structs, one per match, ordered by selector and then by document order.

    ``first`` limits the number of matches per selector. The ``properties`` become the struct fields:

    * ``text`` (each text node stripped), ``raw_text``, ``outer_html``, ``tag`` and ``classes``;
    * ``span``, ``raw_span`` and ``html_span``: locations of the first three in the page's pool, for :func:`cut`.
      Nested matches duplicate their text but the pool stores it once, so prefer spans when there can be many;
    * ``@name``: an attribute, '' if it has no value and null if it is absent;
    * ``pre`` (0-based preorder index in the page), ``parent`` (the parent's ``pre``), ``depth`` and ``descendants``;
    * ``selector_no`` and ``match_no`` (both 0-based), and ``matches`` (the selector's total match count).

    ``inner`` adds a field of that name, holding a nested query's matches among the element's descendants.
    """

    selectors: Sequence[SelectorChains]
    properties: Sequence[str]
    first: int | None = None
    inner: ElementQuery | None = None


def cut(pool: Column | str, span: Column) -> Column:
    """Extract a span's text from its page's pool."""
    return substr(pool, span["start"], span["size"]).cast("string")


def select_elements(html: Column, queries: Mapping[str, ElementQuery]) -> Column:
    """Return a struct with each query's result and the span pool in ``POOL_FIELD``. Null HTML is treated as empty."""

    def evaluate_chunk(chunk: pa.Array) -> pa.StructArray:
        # Dictionary-encode the HTML so duplicate pages are parsed only once per chunk.
        bodies = chunk.fill_null("").cast("binary").dictionary_encode()
        tree = Tree(np.array(bodies.dictionary).tolist())
        evaluator = _ElementQueryEvaluator(tree)
        starts = tree.page_bounds[:-1]
        stops = tree.page_bounds[1:]
        results = [evaluator.answer(query, starts, stops) for query in queries.values()]
        return pa.StructArray.from_arrays(
            [*results, evaluator.pool], [*queries, POOL_FIELD]
        ).take(bodies.indices)

    def evaluate_batch(batch: pa.Array) -> pa.Array:
        # Arrow's allocator retains memory freed by earlier batches, so worker memory would grow during a task.
        pa.default_memory_pool().release_unused()
        # Batch size depends on the session config, so slice first and copy only one chunk at a time.
        chunk_ids = np.cumsum(pc.binary_length(batch).fill_null(0)) // CHUNK_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(batch)]
        return pa.concat_arrays(
            [evaluate_chunk(batch[start:stop]) for start, stop in pairwise(bounds)]
        )

    result_schema = StructType(
        [
            StructField(name, _build_result_type(query))
            for name, query in queries.items()
        ]
    )
    result_schema.add(POOL_FIELD, BinaryType())
    # Marked nondeterministic so that the optimiser never copies the call into a filter and parses twice.
    return arrow_udf(evaluate_batch, result_schema).asNondeterministic()(
        make_valid_utf8(html)
    )


def _build_result_type(query: ElementQuery) -> ArrayType:
    element_type = StructType(
        [
            StructField(name, _PROPERTY_TYPES.get(name, StringType()))
            for name in query.properties
        ]
    )
    return ArrayType(
        element_type.add("inner", _build_result_type(query.inner))
        if query.inner
        else element_type
    )


class _ElementQueryEvaluator:
    """Evaluates queries against one tree. Element sets are represented as sorted arrays of element indices."""

    def __init__(self, tree: Tree) -> None:
        self.tree = tree
        self.pool = pa.repeat(b"", len(tree.page_bounds) - 1)
        class_attrs = tree.attribute("class").fill_null("").dictionary_encode()
        class_lists = pa.array(
            [value.split() for value in class_attrs.dictionary.to_pylist()],
            pa.list_(pa.string()),
        )
        self.classes = class_lists.take(class_attrs.indices)
        self.class_words, self.class_owners = self.classes.flatten(), np.array(
            self.classes.value_parent_indices()
        )

    def answer(
        self, query: ElementQuery, starts: np.ndarray, stops: np.ndarray
    ) -> pa.ListArray:
        """Evaluate the query and return one list of matches per element range."""
        stride = len(self.tree.after) + 1
        # Shift each selector's matches into a disjoint index range so one binary search covers all selectors.
        shifts = np.arange(len(query.selectors)) * stride
        matches = np.concatenate(
            [shifts[:0], *map(np.add, map(self._matches, query.selectors), shifts)]
        )
        low, high = (
            np.searchsorted(matches, np.add.outer(bounds, shifts).ravel())
            for bounds in (starts, stops)
        )
        match_indices, bounds = ranges(
            low, np.minimum(high, low + (query.first or stride))
        )
        selector_indices, elements = np.divmod(matches[match_indices], stride)
        metadata = {
            "selector_no": selector_indices,
            "match_no": match_indices - np.repeat(low, np.diff(bounds)),
            "matches": np.repeat(high - low, np.diff(bounds)),
        }
        fields = {
            name: metadata[name] if name in metadata else self._read(elements, name)
            for name in query.properties
        }
        fields |= {
            name: pa.array(fields[name], "int32")
            for name in fields
            if name in _INTEGER_PROPERTIES
        }
        if query.inner:
            fields["inner"] = self.answer(
                query.inner, elements + 1, self.tree.after[elements]
            )
        structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(
            bounds[np.arange(len(starts) + 1) * len(shifts)], structs
        )

    def _matches(self, selector: SelectorChains) -> np.ndarray:
        return reduce(
            np.union1d,
            [reduce(self._inside, map(self._fitting, chain)) for chain in selector],
        )

    def _inside(self, ancestors: np.ndarray, elements: np.ndarray) -> np.ndarray:
        """Filter to descendants of ``ancestors``: elements that start before an earlier ancestor ends."""
        max_ends = np.maximum.accumulate(np.append(0, self.tree.after[ancestors]))
        return elements[elements < max_ends[np.searchsorted(ancestors, elements)]]

    def _fitting(self, compound: CompoundSelector) -> np.ndarray:
        """Return the elements matching ``compound``. Predicates run once per distinct tag, not per element."""
        names = self.tree.names
        mask = (
            np.array(pc.equal(names, compound.tag))
            if compound.tag
            else np.ones(len(names), bool)
        )
        for class_name in compound.classes:
            tag_indices = self.class_owners[
                np.array(pc.equal(self.class_words, class_name))
            ]
            mask &= np.bincount(tag_indices, minlength=len(names)) > 0
        for name, operator, value in compound.attribute_tests:
            # Presence is checked as a substring match on '', but in CSS [a*=''] must match nothing.
            predicate = pc.equal if operator == "=" else pc.match_substring
            attribute_mask = np.array(
                predicate(self.tree.attribute(name), value).fill_null(False)
            )
            mask &= attribute_mask & ((operator, value) != ("*=", ""))
        return np.flatnonzero(mask.take(self.tree.tag_nos) if mask.any() else mask)

    def _read(self, elements: np.ndarray, name: str) -> pa.Array | np.ndarray:
        tree = self.tree
        descendant_counts = tree.after[elements] - elements - 1
        tag_indices = tree.tag_nos[elements]
        match name:
            case "text" | "raw_text" | "outer_html":
                return _slices_to_array(self._slices(elements, name)).cast("string")
            case _ if name in _SPAN_PROPERTIES:
                return self._pooled(
                    elements, self._slices(elements, _SPAN_PROPERTIES[name])
                )
            case "tag":
                return tree.names.take(tag_indices)
            case "classes":
                return self.classes.take(tag_indices)
            case "pre":
                return elements - tree.page_start(elements)
            case "parent":
                return tree.parent(elements) - tree.page_start(elements)
            case "depth":
                return tree.depths()[elements]
            case "descendants":
                return descendant_counts
            case _ if name.startswith("@"):
                return tree.attribute(name[1:]).take(tag_indices)
        raise ValueError(f"elements have no property {name!r}")

    def _slices(self, elements: np.ndarray, name: str) -> Slices:
        return (
            self.tree.outer_html(elements)
            if name == "outer_html"
            else self.tree.text(elements, name == "text")
        )

    def _pooled(self, elements: np.ndarray, slices: Slices) -> pa.StructArray:
        """Append the sliced bytes to their pages' pools and return the spans. Offsets are 1-based, as in Spark."""
        page_indices = np.searchsorted(self.tree.page_bounds, elements, "right") - 1
        order, starts, ends = trim_overlaps(slices.starts, slices.ends)
        offsets = np.empty(len(elements), np.int64)
        offsets[order] = np.cumsum(ends - starts) - (ends - slices.starts[order])
        page_ends = np.cumsum(
            np.bincount(page_indices[order], ends - starts, len(self.pool))
        )
        bounds = np.append(0, page_ends).astype(np.int32)
        offsets += (np.array(pc.binary_length(self.pool)) - bounds[:-1] + 1)[
            page_indices
        ]

        new_bytes = b"".join(
            [
                slices.source[start:end]
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
        )
        self.pool = pc.binary_join_element_wise(
            self.pool, _slices_to_array(Slices(new_bytes, bounds[:-1], bounds[1:])), b""
        )
        sizes = slices.ends - slices.starts
        return pa.StructArray.from_arrays(
            [offsets.astype(np.int32), sizes.astype(np.int32)], ["start", "size"]
        )


def _slices_to_array(slices: Slices) -> pa.Array:
    bounds = zip(slices.starts.tolist(), slices.ends.tolist())
    return pa.array([slices.source[start:end] for start, end in bounds], "binary")
