"""An element tree built on the standard library's tokenizer, with selectors matched by backtracking."""

from __future__ import annotations

import re
from functools import cache
from html.parser import HTMLParser

from shopsift.markup.tree import BLOCK_TAGS, VOID_TAGS


class Node:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = dict(reversed(attributes))
        self.parent = parent
        self.content = []

    def get(self, name):
        return self.attributes[name] or "" if name in self.attributes else None

    def lineage(self):
        return [self, *self.parent.lineage()] if self.parent else []

    def everything(self):
        stack = self.content[::-1]
        while stack:
            yield (item := stack.pop())
            stack += getattr(item, "content", [])[::-1]

    def inside(self, *tags):
        return [
            item
            for item in self.everything()
            if isinstance(item, Node) and (not tags or item.tag in tags)
        ]

    def text(self, clean=str.strip):
        return "".join(
            clean(item) for item in self.everything() if isinstance(item, str)
        )

    def select(self, selector):
        chains = [chain.split() for chain in selector.split(",")]
        return [
            node for node in self.inside() if any(node.fits(chain) for chain in chains)
        ]

    def firsts(self, selectors):
        return [node for selector in selectors for node in self.select(selector)[:1]]

    def fits(self, chain):
        tag, classes, conditions = _parse_compound_selector(chain[-1])
        return (
            tag in ("", self.tag)
            and classes <= set((self.get("class") or "").split())
            and all(
                self.get(name) is not None and predicate(self.get(name), value)
                for name, predicate, value in conditions
            )
            and (
                len(chain) == 1
                or any(ancestor.fits(chain[:-1]) for ancestor in self.parent.lineage())
            )
        )


@cache
def _parse_compound_selector(source):
    operators = {
        "": lambda *_: True,
        "=": str.__eq__,
        "*=": lambda actual, substring: substring != "" and substring in actual,
    }
    conditions = re.findall(r"\[([-\w]+)(\*?=|)(.*?)\]", source)
    tag, *classes = re.sub(r"\[.*?\]", "", source).split(".")
    return (
        tag.lower(),
        set(classes),
        [
            (name.lower(), operators[op], value.strip("'\""))
            for name, op, value in conditions
        ],
    )


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style")
    RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self):
        super().__init__()
        self.root = self.current = Node(None, [], None)

    def leave(self, tags, stop_at=()):
        nearest = next(
            (node for node in self.current.lineage() if node.tag in (*tags, *stop_at)),
            None,
        )
        if nearest and nearest.tag in tags:
            self.current = nearest.parent

    def handle_starttag(self, tag, attrs):
        if tag == "li":
            self.leave(["li"], ["ul", "ol", "menu"])
        if tag in ("td", "th", "tr"):
            self.leave(["td", "th"], ["table"])
        if tag == "tr":
            self.leave(["tr"], ["table"])
        if tag in BLOCK_TAGS:
            self.leave(["p"])
        self.current.content.append(node := Node(tag, attrs, self.current))
        if tag not in VOID_TAGS:
            self.current = node

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        self.current.content.append(None)
        self.leave([tag])

    def handle_comment(self, data):
        self.current.content.append(None)

    handle_decl = handle_pi = handle_comment

    def handle_data(self, data):
        content = self.current.content
        content.append(
            content.pop() + data if content and isinstance(content[-1], str) else data
        )


@cache
def document(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root
