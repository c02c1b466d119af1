"""Extract the main text of web pages: the article without navigation, notices, adverts, forms or comments.

The page is read once as a stream of parser events and cut into lines of text, one
per block element.  Each line has a text-to-tag ratio: its characters over the tags
around them, link text not counted.  The ratios are smoothed with a Gaussian, and
the lines above a threshold are the dense ones.  The region that holds them and the
headings of text is the main text, short lines included: the article or main element
around them, or else the smallest element with all of them.

Elements whose tag or role marks them as something else (menus, sidebars, notices,
adverts, forms, reader comments) are left out wherever they stand.  A class or id only
proposes that, since wrappers of the whole text have names like "has-sidebar" too: an
element with most of the page's dense text stays.  Adverts and reader comments can be
longer than the text beside them.  So an element with no other name stays only if no
article has text outside it, and comments only if they are all the dense text there is.
A null or empty page has an empty text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterable
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that never hold main text.
SKIPPED = frozenset("script style noscript template head nav footer aside form button select textarea iframe object "
                    "svg canvas audio video dialog menu".split())
#: Elements that start a new line of text. The others stand within a line.
BLOCKS = frozenset("address article aside blockquote body caption center dd details div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table "
                   "tbody td tfoot th thead title tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words of a class or id that mark an element as something other than main text.
MARKS = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
                  "consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter "
                  "notice notices pager pagination popup promo promoted promotion related respond share sharing "
                  "sidebar social sponsor sponsored subscribe teaser toolbar widget".split())
#: The marks of reader comments.
COMMENTS = frozenset("comment comments disqus respond".split())
#: Words that make a name tell of an element's state ("no-sidebar", "comments-open"), not of what it is.
STATES = frozenset("has no not with without is open opened closed enabled disabled allowed on off".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar toolbar".split())
#: An open element that one of these start tags ends.
ENDS = {"p": BLOCKS, "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
        "tr": frozenset(["tr", "tbody"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
        "option": frozenset(["option"])}
SIGMA = 1.5
#: A line is dense above this share of the mean smoothed ratio.
THRESHOLD = 0.5
#: An article or main element is the main region if it holds at least this share of the text in dense lines.
SHARE = 0.9
ARTICLES = frozenset(["article", "main"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that can be the main region.
REGIONS = frozenset("html body main article div section td".split())


def _is_other(tag: str, values: dict[str, str | None], in_article: bool) -> bool:
    """Whether tag, role or visibility tell that an element holds no main text."""
    return (tag in SKIPPED or tag == "header" and not in_article or "hidden" in values
            or values.get("aria-hidden") == "true" or (values.get("role") or "").lower() in ROLES)


def _marks(tag: str, values: dict[str, str | None]) -> frozenset[str]:
    """The words of class and id if one of them proposes to leave the element out, or else none."""
    if tag in ("html", "body", "main"):
        return frozenset()
    names = f"{values.get('class') or ''} {values.get('id') or ''}".split()
    words = [re.findall("[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()) for name in names]
    proposing = {w for name in words if STATES.isdisjoint(name) for w in name if w in MARKS}
    return frozenset(w for name in words for w in name) if proposing else frozenset()


OTHER, MARKED = 1, 2


class _Lines(HTMLParser):
    """Collects lines as [text parts, tags, link characters, innermost element].

    Elements are numbered in page order; 0 is the page.  Marked elements are left out, but for
    those that ``stays`` holds.  Nothing here looks at all open elements, which can be as
    many as the page has tags.
    """

    def __init__(self, stays: Container[int] = ()):
        super().__init__(convert_charrefs=True)
        self.stays = stays
        self.marked = {}  # the words of class and id of each marked element
        self.marked_chars = 0  # characters left out for marks
        self.open = []  # (tag, number, why it is left out: OTHER, MARKED or 0)
        self.count = 0
        self.tags = ["html"]
        self.parents = [0]
        self.open_tags = Counter()
        self.lines = []
        self._new_line()

    def _new_line(self):
        self.line = [[], 1, 0, None]

    def _end_line(self):
        if self.line[0]:
            self.lines.append(self.line)
        self._new_line()

    def handle_starttag(self, tag, attrs):
        if self.open and tag in ENDS.get(self.open[-1][0], ()):
            self._close(len(self.open) - 1)
        elif tag in BLOCKS:  # a block also ends a paragraph around unclosed inline elements
            at = len(self.open) - 1
            while at >= 0 and self.open[at][0] not in BLOCKS:
                at -= 1
            if at >= 0 and self.open[at][0] == "p":
                self._close(at)
        if tag in BLOCKS:
            self._end_line()
        self.line[1] += 1
        if tag == "br":
            self.line[0].append(" ")
        if tag not in VOID:
            self.count += 1
            left_out = self.open[-1][2] if self.open else 0
            in_article = self.open_tags["article"] or self.open_tags["main"]
            self.tags.append(tag)
            self.parents.append(self.open[-1][1] if self.open else 0)
            values = dict(attrs)
            if left_out != OTHER and _is_other(tag, values, in_article):
                left_out = OTHER
            elif left_out != OTHER and (marks := _marks(tag, values)):
                self.marked[self.count] = marks
                left_out = left_out if self.count in self.stays else MARKED
            self.open.append((tag, self.count, left_out))
            self.open_tags[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self.open_tags[tag]:
            self._close(next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag))

    def _close(self, at):
        if any(t in BLOCKS for t, _, _ in self.open[at:]):
            self._end_line()
        self.open_tags.subtract(t for t, _, _ in self.open[at:])
        del self.open[at:]

    def handle_data(self, data):
        if self.open and self.open[-1][2]:
            self.marked_chars += len(data.strip()) if self.open[-1][2] == MARKED else 0
            return
        if self.line[3] is None:
            self.line[3] = self.open[-1][1] if self.open else 0
        self.line[0].append(data)
        if self.open_tags["a"]:
            self.line[2] += len(data)


    def within(self, tags: Container[str]) -> list[bool]:
        """Whether each element is one of ``tags`` or stands in one."""
        flags = []
        for tag, parent in zip(self.tags, self.parents):
            flags.append(bool(flags) and (tag in tags or flags[parent]))
        return flags

    def totals(self, own: Iterable[tuple[int, int]]) -> list[int]:
        """Per element, the sum of the (element, value) pairs in it."""
        sums = [0] * len(self.tags)
        for element, value in own:
            sums[element] += value
        for element in range(self.count, 0, -1):
            sums[self.parents[element]] += sums[element]
        return sums


def _dense(lines: list[tuple]) -> np.ndarray:
    """Which lines have a smoothed text-to-tag ratio above the threshold."""
    ratio = np.array([max(len(text) - links, 0) / tags for text, tags, links, _ in lines])
    reach = np.arange(-4, 5)
    bell = np.exp(-reach ** 2 / (2 * SIGMA ** 2))
    smooth = np.convolve(np.pad(ratio, 4, mode="edge"), bell / bell.sum(), mode="valid")
    return smooth >= THRESHOLD * smooth.mean()


def _read(html: str, stays: Container[int] = ()) -> tuple[_Lines, list[tuple]]:
    """The parser after the page, and the page's lines as (text, tags, link characters, innermost element)."""
    parser = _Lines(stays)
    parser.feed(html)
    parser.close()
    parser._end_line()
    return parser, [(text, tags, links, inside or 0) for parts, tags, links, inside in parser.lines
                    if (text := " ".join("".join(parts).split()))]


def _held(parser: _Lines, lines: list[tuple], dense: np.ndarray) -> list[int]:
    """Characters of dense lines in each element."""
    return parser.totals((inside, len(text)) for (text, _, _, inside), is_dense in zip(lines, dense) if is_dense)


def _wrappers(html: str, rest: _Lines, rest_lines: list[tuple]) -> set[int]:
    """The marked elements that hold the main text all the same; ``rest`` is the page without marked elements."""
    page, lines = _read(html, range(1, rest.count + 1))
    if not lines:
        return set()
    held = _held(page, lines, _dense(lines))
    in_heading, in_article = rest.within(HEADINGS), rest.within(ARTICLES)
    has_article = any(in_article[inside] and not in_heading[inside] for _, _, _, inside in rest_lines)

    def stays(element: int, words: frozenset[str]) -> bool:
        if COMMENTS & words:
            return held[element] == held[0] and not has_article
        return not (words <= MARKS and has_article)

    return {e for e, words in page.marked.items() if 2 * held[e] > held[0] and stays(e, words)}


def _region(parser: _Lines, lines: list[tuple]) -> int:
    """The element that holds the main text; 0 is the page."""
    tags, in_heading = parser.tags, parser.within(HEADINGS)
    dense = _dense(lines)
    held = _held(parser, lines, dense)
    # a line of links beside dense lines is none of the text, nor is a heading that links follow
    prose = [*(2 * links < len(text) for text, _, links, _ in lines), False]
    needed = [inside for n, (_, _, _, inside) in enumerate(lines) if prose[n] and (
        dense[n] or prose[n + 1] and in_heading[inside])] or [inside for _, _, _, inside in lines]
    found = parser.totals((inside, 1) for inside in needed)
    around = [e for e in range(1, len(tags)) if found[e] == len(needed) and tags[e] in REGIONS]
    articles = [e for e in around if tags[e] in ARTICLES] or [
        e for e in range(1, len(tags)) if tags[e] in ARTICLES and held[e] and held[e] >= SHARE * held[0]]
    return max(articles or around, default=0)


def main_text(html: str | None) -> str:
    """The main text of one page: its blocks in page order, joined by newlines."""
    parser, lines = _read(html or "")
    if 2 * parser.marked_chars > sum(len(text) for text, _, _, _ in lines):
        if stays := _wrappers(html, parser, lines):
            parser, lines = _read(html, stays)
    if not lines:
        return ""
    region = _region(parser, lines)
    found = [False] * len(parser.tags)
    for element, parent in enumerate(parser.parents):
        found[element] = element == region or found[parent]
    return "\n".join(text for text, _, _, inside in lines if found[inside])


def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, url, text and n_chars (code points of the text)."""
    return (pages.select(id_col, url_col, F.pandas_udf(_main_texts, "string")(html_col).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
