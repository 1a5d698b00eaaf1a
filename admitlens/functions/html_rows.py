"""Lenient parsing of a stored result page into the direct rows of its first table body.

This is the one step that runs Python: Spark has no lenient HTML reader
(``xpath`` rejects ordinary HTML such as an unclosed ``<br>``).  It is a small
tag stack over the standard library's ``html.parser`` that decodes entities,
treats void elements as leaves, closes an end tag's nearest open match and
ignores stray end tags.  Everything after it (record assembly, filtering,
cut-offs) is native Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

VOID_TAGS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr", "basefont", "bgsound", "frame", "keygen",
})
# Text inside these elements is not page text.
HIDDEN_TEXT_TAGS = frozenset({"script", "style", "template"})

DEGREE_CLASS = "tw-text-gray-500"
TAG_CLASS = "tw-inline-flex"
COMMENT_CLASS = "tw-text-gray-500"

# What ``page_rows`` returns: one 'tbody' marker per page that has a
# table body (row_idx -1), then one row per direct ``tr`` of that body.  A page
# that cannot be parsed has one 'unreadable' row with the reason as its comment.
ROWS_SCHEMA = (
    "array<struct<row_idx: int, kind: string, cells: array<string>, degree: string, program: string, "
    "tags: array<string>, comment: string>>"
)


class Node:
    __slots__ = ("tag", "classes", "colspan", "children")

    def __init__(self, tag: str, attrs: list[tuple[str, str | None]]):
        self.tag = tag
        self.children: list[Node | str] = []
        self.classes: tuple[str, ...] = ()
        self.colspan: str | None = None
        for k, v in attrs:
            if k == "class" and v:
                self.classes = tuple(v.split())
            elif k == "colspan":
                self.colspan = v


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", [])
        self.stack = [self.root]
        self.in_text = False

    def handle_starttag(self, tag, attrs):
        self.in_text = False
        node = Node(tag, attrs)
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.in_text = False
        self.stack[-1].children.append(Node(tag, attrs))

    def handle_endtag(self, tag):
        self.in_text = False
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_comment(self, data):
        self.in_text = False

    def handle_data(self, data):
        # A bare "<" reaches the parser as data of its own but belongs to its text.
        siblings = self.stack[-1].children
        if self.in_text:
            siblings[-1] += data
        else:
            siblings.append(data)
        self.in_text = True


def parse(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _walk(node: Node, skipped: frozenset[str] = frozenset()) -> Iterator[Node | str]:
    """Everything under ``node`` in document order, however deeply nested, but for skipped elements."""
    ahead = node.children[::-1]
    while ahead:
        child = ahead.pop()
        if isinstance(child, Node):
            if child.tag in skipped:
                continue
            ahead.extend(reversed(child.children))
        yield child


def strings(node: Node) -> Iterator[str]:
    """Text nodes under ``node`` in document order."""
    return (child for child in _walk(node, HIDDEN_TEXT_TAGS) if isinstance(child, str))


def text_of(node: Node) -> str:
    """Each text node stripped, empty ones dropped, joined with nothing."""
    return "".join(s for s in (t.strip() for t in strings(node)) if s)


def descendants(node: Node) -> Iterator[Node]:
    return (child for child in _walk(node) if isinstance(child, Node))


def find_all(node: Node, tag: str, class_token: str | None = None) -> list[Node]:
    return [d for d in descendants(node)
            if d.tag == tag and (class_token is None or class_token in d.classes)]


def first(node: Node, tag: str, class_token: str | None = None) -> Node | None:
    for d in descendants(node):
        if d.tag == tag and (class_token is None or class_token in d.classes):
            return d
    return None


def _children(node: Node, tag: str) -> list[Node]:
    return [c for c in node.children if isinstance(c, Node) and c.tag == tag]


def table_rows(html: str) -> tuple[bool, list[dict]]:
    """(has a tbody, typed direct rows of the first tbody) for one page."""
    tbody = first(parse(html), "tbody")
    if tbody is None:
        return False, []
    out = []
    for idx, tr in enumerate(_children(tbody, "tr")):
        tds = _children(tr, "td")
        row = {"row_idx": idx, "kind": "other", "cells": None, "degree": None,
               "program": None, "tags": None, "comment": None}
        if len(tds) >= 4:
            spans = find_all(tds[1], "span", DEGREE_CLASS)
            first_text = next((s.strip() for s in strings(tds[1]) if s.strip()), "")
            row.update(kind="primary", cells=[text_of(td) for td in tds],
                       degree=text_of(spans[-1]).lower() if spans else "",
                       program=first_text.split("|", 1)[0])
        elif len(tds) == 1 and tds[0].colspan == "3":
            row.update(kind="tags", tags=[text_of(d) for d in find_all(tds[0], "div", TAG_CLASS)])
        elif len(tds) == 1 and tds[0].colspan == "100%":
            p = first(tds[0], "p", COMMENT_CLASS)
            row.update(kind="comment", comment=text_of(p) if p is not None else None)
        out.append(row)
    return True, out


def page_rows(html: str) -> list[dict]:
    """Rows of ``ROWS_SCHEMA`` for one page."""
    marker = {"row_idx": -1, "kind": "tbody", "cells": None, "degree": None, "program": None, "tags": None,
              "comment": None}
    try:
        has_tbody, rows = table_rows(html)
    except (AssertionError, ValueError) as error:
        return [marker | {"kind": "unreadable", "comment": repr(error)}]
    return [marker, *rows] if has_tbody else []
