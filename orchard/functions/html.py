"""Elements of HTML pages, read with the standard library's parser in Arrow batches.

Nesting, attribute quoting and character references follow HTML; markup in
comments, scripts and styles never counts.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements without content, which have no end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
HIDDEN = {"script", "style"}
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")


class _Elements(HTMLParser):
    """Collects text and first link of every element whose attribute has exactly the value."""

    def __init__(self, attr: str, value: str):
        super().__init__(convert_charrefs=True)
        self.attr, self.value = attr, value
        self.found: list[dict] = []
        self.open: list[tuple[str, dict | None]] = []
        self.open_tags: Counter[str] = Counter()
        self.within: list[dict] = []  # those of the open elements that are collected

    def handle_starttag(self, tag, attrs):
        element = None
        if next((v for k, v in attrs if k == self.attr), None) == self.value:
            element = {"text": [], "href": None}
            self.found.append(element)
        if tag == "a" and (href := self._href_as_written()):
            for outer in [*self.within, *([element] if element else [])]:
                outer["href"] = outer["href"] or href
        if tag not in VOID:
            self.open.append((tag, element))
            self.open_tags[tag] += 1
            if element is not None:
                self.within.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # the slash closes nothing in HTML

    def handle_endtag(self, tag):
        while self.open_tags[tag]:  # an end tag without a start closes nothing
            closed, element = self.open.pop()
            self.open_tags[closed] -= 1
            if element is not None:
                self.within.pop()
            if closed == tag:
                break

    def handle_data(self, data):
        if self.open and self.open[-1][0] not in HIDDEN:
            for element in self.within:
                element["text"].append(data)

    def _href_as_written(self) -> str | None:
        attributes = ATTRIBUTE.finditer(self.get_starttag_text(), 2)
        return next((m[2] or m[3] or m[4] for m in attributes if m[1].lower() == "href"), None)


def find_elements(page: str | None, attr: str, value: str) -> list[dict]:
    """Text and first href of each element whose ``attr`` is exactly ``value``, in document order; null has none."""
    parser = _Elements(attr, value)
    parser.feed(page or "")
    parser.close()
    return [{"text": "".join(e["text"]), "href": e["href"]} for e in parser.found]


def elements_by_attr(page: Column, attr: str, value: str) -> Column:
    """`find_elements` as a column: an array of (text, href); href is as written, NULL without a link."""

    @F.pandas_udf("array<struct<text: string, href: string>>")
    def elements(pages: pd.Series) -> pd.Series:
        return pd.Series([find_elements(p, attr, value) for p in pages], dtype=object)

    return elements(page)
