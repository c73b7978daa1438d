"""Parse a batch of HTML pages into arrays with one entry per element, in linear time and without recursion.

Malformed markup is repaired with a few rules, and no implicit elements are inserted. Void elements have no children.
An open ``li`` ends at its list's next item, a cell at its table's next cell or row, a row at the next row, and a ``p``
where a block starts. An end tag closes everything opened inside its element, unmatched end tags are
ignored, and elements still open at the end of the page are closed there.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from html import unescape
from html.entities import html5
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopsift.functions.text import WHITESPACE_CHARS

# Element names from the HTML standard.
VOID_TAGS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = ["script", "style"]
BLOCK_TAGS = (
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul"
).split()

# Maps a start tag to its rules: an element it implicitly closes, followed by the containers that limit the scope.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(BLOCK_TAGS, [["p"]]),
    "li": [["li", "ul", "ol", "menu"], ["p"]],
    "td": [["td", "table"], ["th", "table"]],
    "th": [["td", "table"], ["th", "table"]],
    "tr": [["tr", "table"], ["td", "table"], ["th", "table"]],
}

_TAG_TAIL_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+>"""
# The capturing group holds the markup itself. The rest of the match is raw text.
_MARKUP_PATTERN = re.compile(
    rf"""  (<script(?=[\s/>]){_TAG_TAIL_PATTERN})(?:[^<]++|<(?!/script[\s/>]))*+
         | (<style(?=[\s/>]){_TAG_TAIL_PATTERN})(?:[^<]++|<(?!/style[\s/>]))*+
         | (</?[a-z]{_TAG_TAIL_PATTERN})
         | (?P<no_tag></?[a-z].* | <!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?/][^>]*+>?)""".encode(),
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Matches a tag in which every quote delimits a value, so its '>' is guaranteed to end the tag.
_SIMPLE_TAG_PATTERN = r"""^</?[a-zA-Z](?:[^="']|="[^"]*"|='[^']*'|=[^[:space:]"']+\s)*(?:=[^[:space:]"']*)?>$"""
# Patterns for the parts of a tag before and after an attribute name.
_ATTRIBUTE_PREFIX_PATTERN = r"""<[^\s/>]*+(?:[\s/=]*+[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+)*?[\s/=]*+"""
_ATTRIBUTE_VALUE_PATTERN = (
    r"""(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+))|(?=[\s/>])())"""
)
_ENTITY_PATTERN = re.compile(r"&(?:#[xX]?[0-9a-fA-F]+;?|([a-zA-Z0-9]+[;=]?))")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class _Tokens(NamedTuple):
    """Byte offsets of all tags, comments and declarations. Each is followed by a possibly empty text node."""

    starts: np.ndarray
    ends: np.ndarray
    text_ends: np.ndarray
    is_tag: np.ndarray


class Slices(NamedTuple):
    """Byte ranges in ``source``, one per element. The ranges of nested elements overlap."""

    source: bytes
    starts: np.ndarray
    ends: np.ndarray


class Tree:
    """The elements of a batch of pages, indexed in document order across the batch.

    Page ``p`` holds the elements in ``[page_bounds[p], page_bounds[p + 1])``, and the descendants of element ``e``
    are in ``[e + 1, after[e])``. Pages repeat the same tags, so ``names`` and attributes are parsed once per
    distinct tag, and ``tag_nos[e]`` is the index of the element's start tag among them.
    """

    def __init__(self, bodies: list[bytes]) -> None:
        self._source = source = b"".join(bodies)
        page_starts = np.cumsum([0, *map(len, bodies)])
        self._tokens = starts, ends, text_ends, is_tag = _tokenize(source, page_starts)
        self._texts = _split_ranges_and_gaps(source, ends, text_ends)

        tags = _split_ranges_and_gaps(source, starts, np.where(is_tag, ends, starts))[
            ::2
        ].dictionary_encode()
        self._tags, self._attributes = tags.dictionary, {}
        self.names = pc.ascii_lower(
            pc.extract_regex(self._tags, "^<?(?P<name>/?[^[:space:]/>]*)").field(0)
        )
        token_names = self.names.dictionary_encode().take(tags.indices)
        self._has_entities = _build_name_mask(
            token_names, lambda name: name not in RAW_TEXT_TAGS
        )

        first_tokens = np.searchsorted(starts, page_starts)
        is_start = _build_name_mask(token_names, lambda name: name[:1].isalpha())
        elements_before = np.append(0, np.cumsum(is_start))
        self._first = np.flatnonzero(is_start)
        self._last, self._is_unclosed = (
            values[is_start] for values in _find_element_ends(token_names, first_tokens)
        )
        self.page_bounds = elements_before[first_tokens]
        self.after = elements_before[self._last + 1]
        self.tag_nos = np.array(tags.indices, np.intp)[is_start]

    def page_start(self, elements: np.ndarray) -> np.ndarray:
        """Return the index of the first element on each element's page."""
        return self.page_bounds[
            np.searchsorted(self.page_bounds, elements, "right") - 1
        ]

    def depths(self) -> np.ndarray:
        """Return every element's depth: the number of earlier elements that are still open."""
        size = len(self.after)
        return (
            np.arange(size) - np.cumsum(np.bincount(self.after, minlength=size))[:size]
        )

    def parent(self, elements: np.ndarray) -> np.ma.MaskedArray:
        """Return each element's parent (the nearest preceding element one level up), masked for root elements."""
        size, depths = len(self.after), self.depths()
        sort_keys = depths * size + np.arange(size)
        level_order = np.argsort(sort_keys)
        parents = level_order[
            np.searchsorted(sort_keys[level_order], sort_keys[elements] - size) - 1
        ]
        return np.ma.array(parents, mask=depths[elements] == 0)

    def attribute(self, name: str) -> pa.Array:
        """Return the entity-decoded attribute of each distinct tag: '' if it has no value, null if it is absent."""
        if name not in self._attributes:
            matcher = re.compile(
                _ATTRIBUTE_PREFIX_PATTERN + re.escape(name) + _ATTRIBUTE_VALUE_PATTERN,
                re.ASCII | re.IGNORECASE,
            ).match
            has_name = pc.match_substring(self._tags, name, ignore_case=True)
            values = [
                match and match[match.lastindex]
                for match in map(matcher, _to_list(self._tags.filter(has_name)))
            ]
            raw_values = pc.replace_with_mask(
                pa.nulls(len(has_name), "string"), has_name, pa.array(values, "string")
            )
            self._attributes[name] = _decode_entities(raw_values, _decode_attribute)
        return self._attributes[name]

    def text(self, elements: np.ndarray, strip: bool) -> Slices:
        """Return the text nodes inside each element, concatenated without a separator."""
        starts = self._first[elements]
        stops = self._last[elements] + self._is_unclosed[elements]
        # Nested elements share text nodes. Decode each node once, then slice each element's text from the result.
        tokens, _ = ranges(*trim_overlaps(starts, stops)[1:])
        texts = _decode_entities(
            self._texts.take(2 * tokens), _decode_text, self._has_entities[tokens]
        )
        texts = pc.utf8_trim(texts, WHITESPACE_CHARS) if strip else texts
        joined = (
            pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[0]
            .as_buffer()
            .to_pybytes()
        )
        offsets = np.append(0, np.cumsum(pc.binary_length(texts)))
        return Slices(joined, *offsets[np.searchsorted(tokens, [starts, stops])])

    def outer_html(self, elements: np.ndarray) -> Slices:
        """Return each element's outer HTML exactly as it appears in the source."""
        tokens = self._tokens
        last_tokens = self._last[elements]
        ends = np.where(
            self._is_unclosed[elements],
            tokens.text_ends[last_tokens],
            tokens.ends[last_tokens],
        )
        return Slices(self._source, tokens.starts[self._first[elements]], ends)


def trim_overlaps(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort ranges by start and trim overlaps with earlier ranges. Return the sort order, starts and stops."""
    order = np.argsort(starts, kind="stable")
    max_stops = np.maximum.accumulate(np.append(0, stops[order]))
    return order, np.maximum(starts[order], max_stops[:-1]), max_stops[1:]


def ranges(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into one flat index array, and return it with the boundaries between the ranges."""
    bounds = np.append(0, np.cumsum(stops - starts))
    return (
        np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], stops - starts),
        bounds,
    )


def _tokenize(source: bytes, page_starts: np.ndarray) -> _Tokens:
    data = np.frombuffer(source + b"<", np.uint8)
    brackets = np.flatnonzero((data == ord("<")) | (data == ord(">")))
    open_indices = np.flatnonzero(data[brackets[:-1]] == ord("<"))
    starts, next_brackets = brackets[open_indices], brackets[open_indices + 1]
    page_ends = np.repeat(
        page_starts[1:], np.diff(np.searchsorted(starts, page_starts))
    )
    ends = np.minimum(next_brackets + (data[next_brackets] == ord(">")), page_ends)

    # Fast path: nearly every tag ends at the next '>'. The rest are parsed one by one and may consume later brackets.
    candidates = _split_ranges_and_gaps(source, starts, ends)[::2].dictionary_encode()
    is_raw = pc.match_substring_regex(
        candidates.dictionary, f"(?i)^<(?:{'|'.join(RAW_TEXT_TAGS)})"
    )
    is_tag = np.array(
        pc.and_not(
            pc.match_substring_regex(candidates.dictionary, _SIMPLE_TAG_PATTERN), is_raw
        )
    )[candidates.indices]
    is_markup = is_tag.copy()
    match_ends = np.zeros_like(ends)
    fallback_indices = np.flatnonzero(~is_tag)
    cursor = 0
    for i, start, page_end in zip(
        fallback_indices.tolist(),
        starts[fallback_indices].tolist(),
        page_ends[fallback_indices].tolist(),
    ):
        if start >= cursor and (
            match := _MARKUP_PATTERN.match(source, start, page_end)
        ):
            is_markup[i], is_tag[i], ends[i] = (
                True,
                not match.lastgroup,
                match.end(match.lastindex),
            )
            match_ends[i] = cursor = match.end()
    is_markup[1:] &= starts[1:] >= np.maximum.accumulate(match_ends)[:-1]
    starts, ends, page_ends, is_tag = (
        values[is_markup] for values in (starts, ends, page_ends, is_tag)
    )
    return _Tokens(
        starts, ends, np.minimum(np.append(starts, len(source))[1:], page_ends), is_tag
    )


def _find_element_ends(
    names: pa.DictionaryArray, page_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each start tag, return the index of its element's last token and whether the end tag is missing."""
    tag_names = _to_list(names.dictionary)
    codes = np.array(names.indices, np.intp)
    last_tokens = np.arange(len(codes))
    is_unclosed = np.zeros(len(codes), bool)
    tokens = np.flatnonzero(
        _build_name_mask(
            names,
            lambda name: name in _IMPLIED_END_TAGS or name not in ("", *VOID_TAGS),
        )
    )

    # Inline elements closed by the very next tag need no stack, which lets the loop skip a third of all tags.
    code_by_name = {name: code for code, name in enumerate(tag_names)}
    end_codes = np.array(
        [
            -1 if name in _IMPLIED_END_TAGS else code_by_name.get(f"/{name}", -1)
            for name in tag_names
        ],
        np.intp,
    )
    page_indices = np.repeat(np.arange(len(page_bounds) - 1), np.diff(page_bounds))
    pairs = np.flatnonzero(
        (end_codes[codes[tokens[:-1]]] == codes[tokens[1:]])
        & (np.diff(page_indices[tokens]) == 0)
    )
    last_tokens[tokens[pairs]] = tokens[pairs + 1]
    tokens = np.delete(tokens, np.append(pairs, pairs + 1))

    # ``open_by_name`` lists the open start tags per name. The stack references that list once per open element.
    open_by_name: dict[str, list[int]] = defaultdict(list)
    stack: list[list[int]] = []
    close_rules = {
        name: [[open_by_name[tag] for tag in rule] for rule in rules]
        for name, rules in _IMPLIED_END_TAGS.items()
    }
    tag_info = [
        (
            open_by_name[name.lstrip("/")],
            name[:1] == "/",
            name in VOID_TAGS,
            close_rules.get(name, ()),
        )
        for name in tag_names
    ]

    def close_innermost(next_token: int) -> None:
        start = stack.pop().pop()
        last_tokens[start], is_unclosed[start] = next_token - 1, True

    for page_tokens, stop in zip(
        np.split(tokens, np.searchsorted(tokens, page_bounds[1:])),
        page_bounds[1:].tolist(),
    ):
        for token, code in zip(page_tokens.tolist(), codes[page_tokens].tolist()):
            same_name_tags, is_end, is_void, rules = tag_info[code]
            if is_end:
                if same_name_tags:
                    while stack[-1] is not same_name_tags:
                        close_innermost(token)
                    last_tokens[stack.pop().pop()] = token
                continue
            for rule in rules:
                if (target_tags := rule[0]) and target_tags[-1] == max(
                    starts[-1] for starts in rule if starts
                ):
                    while stack[-1] is not target_tags:
                        close_innermost(token)
                    close_innermost(token)
            if not is_void:
                same_name_tags.append(token)
                stack.append(same_name_tags)
        while stack:
            close_innermost(stop)
    return last_tokens, is_unclosed


def _split_ranges_and_gaps(
    source: bytes, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return a zero-copy view of ``source`` with the ascending ranges at even indices and the gaps at odd indices."""
    offsets = np.append(np.column_stack([starts, ends]), len(source)).astype(np.int32)
    return pa.StringArray.from_buffers(
        2 * len(starts), pa.py_buffer(offsets), pa.py_buffer(source)
    )


def _build_name_mask(
    names: pa.DictionaryArray, predicate: Callable[[str], bool]
) -> np.ndarray:
    return np.fromiter(map(predicate, _to_list(names.dictionary)), bool).take(
        names.indices
    )


def _to_list(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def _decode_entities(
    texts: pa.Array, decode: Callable[[str], str], mask: np.ndarray | bool = True
) -> pa.Array:
    has_entity = pc.and_(pc.match_substring(texts, "&").fill_null(False), mask)
    encoded = texts.filter(has_entity).dictionary_encode()
    decoded = pa.array(map(decode, _to_list(encoded.dictionary)), "string")
    return pc.replace_with_mask(texts, has_entity, decoded.take(encoded.indices))


def _decode_text(text: str) -> str:
    # Python rejects integers with thousands of digits, so truncate to eight, which is still out of Unicode range.
    return unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text))


def _decode_attribute(value: str) -> str:
    """Decode entities in an attribute value. Only whole entity names match, preserving URLs like '?a=1&copy=2'."""
    return _ENTITY_PATTERN.sub(
        lambda entity: (
            html5.get(entity[1], entity[0]) if entity[1] else _decode_text(entity[0])
        ),
        value,
    )
