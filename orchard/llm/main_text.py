"""Main text of web pages as the best-scoring stretch of their words and tags.

Every word of a page scores positive and every tag negative, and one linear
scan finds the contiguous stretch with the largest sum.  How much a word and
each kind of tag weigh is learned from labelled pages: those that mark their
own article with an `article` or `main` element.  Tags inside such an element
have a weight of their own, learned from how many tags a word must outweigh
at the ends of articles.  Menus, adverts, forms and the like never count as
text, wherever they stand.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.sources.tables import read_table

#: Labelled pages, about, that the weights are learned from.
TRAINING_PAGES = 3000
#: Weights of a word and of a tag of unknown kind.
WORD_WEIGHT, TAG_WEIGHT = 1.0, -3.25
#: Key, and weight before any is learned, of a tag inside a marked article, as a share of a word's.
MARKED, MARKED_TAG_WEIGHT = "in article", -0.05

ARTICLE = {"article", "main"}
# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a line of text; all others begin and end a block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that never hold main text.
NO_TEXT = set("head title script style noscript template nav aside footer form button select option textarea input iframe object svg canvas audio video menu dialog math map".split())
# The other elements of HTML.
BLOCKS = set(
    "address article blockquote body caption center col colgroup dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup html "
    "legend li main ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
KINDS = {""} | VOID | INLINE | NO_TEXT | BLOCKS
# Words in class, id or role that mark such an element.
NO_TEXT_NAMES = set(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "disclaimer disqus footer form hidden login masthead menu modal nav navbar navigation newsletter notice notices outbrain pager pagination "
    "popup promo promoted promotion recommended related replies reply respond search share sharing sidebar signup skip social sponsor "
    "sponsored subscribe subscription taboola toolbar widget".split()
)
# An end tag is often left out before these: opening one closes an open element of its group.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
NAME = re.compile(r"[a-z]+", re.I)
CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


class _Element:
    """An open or closed element: whether it can hold main text, and whether it stands in an article."""

    def __init__(self, tag: str, parent: _Element | None, no_text: bool, named: bool) -> None:
        self.tag, self.parent, self.no_text, self.named = tag, parent, no_text, named
        self.inside = parent is not None and parent.text_inside
        self.text_inside = self.inside or tag in ARTICLE
        self.barred = False


class _Page(HTMLParser):
    """Reads a page into blocks of text and a list of tokens to score.

    A name like `has-sidebar` does not exclude an article, nor what is around
    the page's first `article` or `main`.  Later ones may be comments or
    teasers, so a name on what is around them still counts.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = _Element("", None, False, False)
        self.open, self.elements = [self.root], [self.root]
        self.open_tags: Counter[str] = Counter()
        self.found: list[tuple[str, int, bool, _Element]] = []  # tag kind or "", number of words, in an article, its element
        self.texts: list[tuple[int, int, str]] = []  # token, block, text
        self.tokens: list[tuple[str, int, bool, bool]] = []  # tag kind or "", number of words, in an article, without text
        self.pieces: list[tuple[int, int, str]] = []  # those of the texts that can be main text
        self.block = 0
        self.articles: set[str] = set()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CLOSES and self.open[-1].tag in CLOSES[tag]:
            self._close(len(self.open) - 1)
        above = self.open[-1]
        marks = {w.lower() for k, v in attrs if v and k in ("class", "id", "role") for w in NAME.findall(CAMEL.sub(" ", v))}
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        no_text = hidden and tag not in ("html", "body") or tag in NO_TEXT or tag == "header" and not above.text_inside
        named = tag not in ("html", "body", *ARTICLE) and not marks.isdisjoint(NO_TEXT_NAMES)
        element = _Element(tag, above, no_text, named)
        if tag in ARTICLE and tag not in self.articles:
            if above.text_inside or not self.articles:
                for around in self.open:
                    around.named = False
            self.articles.add(tag)
        self.elements.append(element)
        self._tag(tag, element)
        if tag == "br":
            self.texts.append((len(self.found) - 1, self.block, " "))
        if tag not in VOID:
            self.open.append(element)
            self.open_tags[tag] += 1

    def _close(self, at: int) -> None:
        self.open_tags.subtract(element.tag for element in self.open[at:])
        del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag]:  # looked up first, so that an end tag without a start costs no search
            self._close(next(k for k in range(len(self.open) - 1, 0, -1) if self.open[k].tag == tag))
        # The end tag counts as part of what is around the element.
        self._tag(tag, None)

    def _tag(self, tag: str, element: _Element | None) -> None:
        if tag not in INLINE and tag != "br":
            self.block += 1
        self.found.append((tag, 1, element.inside if element else self.open[-1].text_inside, element or self.open[-1]))

    def handle_data(self, data: str) -> None:
        self.texts.append((len(self.found), self.block, data))
        self.found.append(("", len(data.split()), self.open[-1].text_inside, self.open[-1]))

    def close(self) -> None:
        """Only now is known which elements hold an article."""
        super().close()
        for element in self.elements[1:]:
            element.barred = element.parent.barred or element.no_text or element.named
        self.tokens = [(kind, n, inside, element.barred) for kind, n, inside, element in self.found]
        self.pieces = [text for text in self.texts if self.tokens[text[0]][0] or not self.tokens[text[0]][3]]


def _read(html: str | None) -> _Page:
    page = _Page()
    page.feed(html or "")
    page.close()
    return page


def _marks_article(page: _Page) -> bool:
    return any(inside and not barred and not kind and n for kind, n, inside, barred in page.tokens)


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The page's main text, blocks joined by one space; empty for null, an empty page or one without text.

    `weights` holds that of a word under "" and those of tags by name.  Where
    a page marks an article, the stretch is sought in that: its words count for
    the stretch, its tags against it by the weight under MARKED times a word's,
    and what is excluded or stands between its parts counts for nothing.
    """
    page = _read(html)
    marked = _marks_article(page)
    word = weights.get("", WORD_WEIGHT)
    tag_inside = word * weights.get(MARKED, MARKED_TAG_WEIGHT)
    scores = [
        (0.0 if barred or not inside else tag_inside if kind else word * n) if marked
        else weights.get(kind, TAG_WEIGHT) if kind
        else -word * n if barred else word * n
        for kind, n, inside, barred in page.tokens
    ]
    total = np.r_[0.0, np.cumsum(scores)]
    gain = total - np.minimum.accumulate(total)
    end = int(gain.argmax())
    start = int(total[: end + 1].argmin())
    blocks: dict[int, list[str]] = {}
    for token, block, text in page.pieces:
        if start <= token < end and not (marked and not page.tokens[token][2]):
            blocks.setdefault(block, []).append(text)
    return " ".join(t for t in (" ".join("".join(parts).split()) for parts in blocks.values()) if t)


def _words_per_tag(page: _Page) -> float:
    """The fewest words for each tag, from either end of the marked article up to any of its words.

    Tags before the first word and after the last don't count.  A tag that
    weighs less than this many words never cuts text off the article.
    """
    counts = [(0, n) if not kind else (1, 0) for kind, n, inside, barred in page.tokens if inside and not barred and (kind or n)]
    tags, words = np.array(counts).reshape(-1, 2).T
    at = np.flatnonzero(words)
    tags, words = tags[at[0] : at[-1] + 1], words[at[0] : at[-1] + 1]
    ends = [np.cumsum(v[::way]) for way in (1, -1) for v in (tags, words)]
    return min(float((w / np.maximum(t, 1e-9)).min()) for t, w in zip(ends[::2], ends[1::2], strict=True))


def learn_weights(pages: DataFrame, html_col: str = "html", rows: int = TRAINING_PAGES) -> dict[str, float]:
    """Log odds of a word and of each kind of tag inside against outside the marked article, over about `rows` pages.

    The pages are drawn by a hash among those that mark an article; menus,
    adverts and the like are not counted.  Words weigh more than nothing and
    tags less, neither more than TAG_WEIGHT, whatever the counts say.  Only
    the elements of HTML get weights.  A tag inside a marked article weighs
    half of what would first cut text off one of these pages' articles.
    """
    marked = pages.select(F.col(html_col).alias("html")).where(F.col("html").rlike(r"(?i)<(article|main)\b"))
    share = min(1.0, rows / max(1, marked.count()))
    drawn = marked.where(F.pmod(F.xxhash64("html"), F.lit(1_000_003)) < share * 1_000_003)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[tuple[str, bool]] = Counter()
        least = -2 * MARKED_TAG_WEIGHT
        for batch in batches:
            for html in batch["html"]:
                page = _read(html)
                for kind, n, inside, barred in page.tokens:
                    if not barred and kind in KINDS:
                        seen[kind, inside] += n
                if _marks_article(page):
                    least = min(least, _words_per_tag(page))
        yield pd.DataFrame([(k, inside, n, least) for (k, inside), n in seen.items()], columns=["kind", "inside", "n", "least"])

    counts = drawn.mapInPandas(count, "kind string, inside boolean, n long, least double").groupBy("kind").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)), F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n"))), F.min("least")
    ).collect()
    seen = {kind: (inside, outside) for kind, inside, outside, _ in counts}
    within, outside = (sum(n[k] for n in seen.values()) for k in (0, 1))
    if not within or not outside:
        return {"": WORD_WEIGHT}
    odds = {k: float(np.log((a + 1) / (within + 1)) - np.log((b + 1) / (outside + 1))) for k, (a, b) in seen.items()}
    learned = {k: min(max(v, 0.1), -TAG_WEIGHT) if not k else max(min(v, -0.1), TAG_WEIGHT) for k, v in odds.items()}
    return learned | {MARKED: -min(least for *_, least in counts) / 2}


def extract_main_text(pages: DataFrame, weights: dict[str, float], html_col: str = "html") -> DataFrame:
    """The rows of `pages` as the struct `page`, with their `main_text`; the whole html is read."""

    @F.pandas_udf("string")
    def text(htmls: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, weights) for h in htmls], dtype=object)

    return pages.select(F.struct("*").alias("page"), text(html_col).alias("main_text"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with weights learned from the pages that mark their article."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    found = extract_main_text(pages, learn_weights(pages))
    return found.select("page.page_id", "page.url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
