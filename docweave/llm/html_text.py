"""Main text of web pages.

The standard-library parser reports a page as a stream of events, from which
the page's lines are built: one for each block of text, with its length and
the number of tags in it. The ratio of text to tags is smoothed along the page
by a Gaussian, and lines above a threshold are content. Article elements that
consist mostly of content, or else the region that holds most of it, are taken
as a whole, so that their headings and short paragraphs stay. Without an article element, content
and main headings outside that region are joined to it.

Parts that cannot be content by their kind (menus, footers, forms, scripts)
are left out while parsing. Parts named like adverts, notices or reader
comments are left out afterwards, unless they hold the article or most of the
text: layout wrappers carry such names too. Reader comments stay out however
long they are.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements that never hold main text.
DROPPED = frozenset((
    "head", "script", "style", "noscript", "template", "svg", "math", "iframe", "object", "canvas", "nav", "aside",
    "footer", "button", "select", "textarea", "dialog", "menu",
))
# Elements that start a new line and hold others. A form is left out of a region around it, but may hold the whole page.
CONTAINERS = frozenset((
    "article", "main", "header", "section", "div", "body", "html", "ul", "ol", "dl", "table", "blockquote", "figure", "details",
    "form",
))
# Elements that start a new line.
LINES = frozenset((
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "caption", "figcaption", "pre", "hr",
    "address", "summary", "thead", "tbody", "tfoot", "hgroup", "center",
))
# Words in an element's class, id or role that mark a part as something other than the article.
SIDE_NAMES = frozenset((
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "notices", "popup", "promo", "promotion", "related", "replies", "respond",
    "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
))
COMMENT_NAMES = frozenset(("comment", "comments", "reply", "replies", "teaser"))
# Names of reader comments, and words beside them that speak of a page's settings instead.
READER_NAMES = frozenset(("comment", "comments", "disqus", "replies", "respond"))
SETTING_WORDS = frozenset(("no", "has", "with", "without", "open", "closed", "enabled", "disabled", "allow", "count"))
SPREAD = 1.0  # standard deviation of the smoothing, in lines
MOST = 0.8  # share of a text from which a part counts as the text itself
_NAME = re.compile(r"[a-z]+")


class _Page(HTMLParser):
    """Collects lines as (text, tags, container); containers know their parent and kind."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.parents, self.kinds, self.aside, self.comments = [-1], ["page"], [False], [False]
        self.headings: set[int] = set()  # lines that are main headings
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, container, left out
        self.text: list[str] = []
        self.tags = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def finish_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.open[-1][1]))
        self.text, self.tags = [], 0

    def left_out(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in DROPPED or (tag == "header" and not any(kind == "article" for kind, _, _ in self.open)):
            return True
        return tag not in ("html", "body", "main") and any(key == "hidden" for key, _ in attrs)

    def named_aside(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ("html", "body", "main"):
            return False
        names: set[str] = set()
        for key, value in attrs:
            if key in ("class", "id", "role"):
                names.update(_NAME.findall((value or "").lower()))
        return not names.isdisjoint(COMMENT_NAMES if tag == "article" else SIDE_NAMES)

    def reader_comments(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Whether a part is named as reader comments, as in `comment-list` but not in `no-comments`."""
        names = [set(_NAME.findall(name)) for key, value in attrs if key in ("class", "id") for name in (value or "").lower().split()]
        return tag not in ("html", "body", "main") and any(name & READER_NAMES and not name & SETTING_WORDS for name in names)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        _, container, out = self.open[-1]
        if tag == "br":
            self.text.append(" ")
        if tag in CONTAINERS or tag in DROPPED or (tag in LINES and tag != "hr"):
            self.finish_line()
            if tag in LINES and self.open[-1][0] == tag:
                self.open.pop()  # an unclosed line ends where the next one starts
                _, container, out = self.open[-1]
            aside = bool(attrs) and self.named_aside(tag, attrs)
            if tag in LINES and not aside and not (attrs and self.left_out(tag, attrs)):
                return
            out = out or self.left_out(tag, attrs)
            if not out:
                self.parents.append(container)
                self.kinds.append(tag)
                self.aside.append(aside)
                self.comments.append(aside and self.reader_comments(tag, attrs))
                container = len(self.parents) - 1
            self.open.append((tag, container, out))
        elif tag == "hr":
            self.finish_line()
        else:
            self.tags += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in CONTAINERS or tag in DROPPED or tag in LINES:
            before = len(self.lines)
            self.finish_line()
            if tag == "h1":
                self.headings.update(range(before, len(self.lines)))
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] == tag:
                    del self.open[depth:]
                    break
                if tag in LINES and self.open[depth][0] not in LINES:
                    break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.text.append(data)


def _content_lines(lines: list[tuple[str, int, int]]) -> np.ndarray:
    """Which lines lie above the threshold once their text-to-tag ratios are smoothed."""
    ratio = np.array([len(text) / (1 + tags) for text, tags, _ in lines])
    reach = np.arange(-3, 4)
    kernel = np.exp(-0.5 * (reach / SPREAD) ** 2)
    smooth = np.convolve(ratio, kernel, "full")[3:-3] / np.convolve(np.ones(len(ratio)), kernel, "full")[3:-3]
    return smooth >= min(ratio.std(), smooth.max())


def _sums(page: _Page, values: np.ndarray, lines: list[tuple[str, int, int]]) -> np.ndarray:
    """For every container: the sum of the values of all lines in it."""
    total = np.zeros(len(page.parents))
    np.add.at(total, [container for _, _, container in lines], values)
    for container in range(len(total) - 1, 0, -1):
        total[page.parents[container]] += total[container]
    return total


def _side_parts(page: _Page, size: np.ndarray) -> np.ndarray:
    """Which containers are left out for their name or for that of one around them."""
    around = [0] * len(size)  # the article or page that a container belongs to
    wraps = np.zeros(len(size), bool)
    for k in range(1, len(size)):
        parent = page.parents[k]
        around[k] = parent if page.kinds[parent] in ("article", "main") else around[parent]
        if page.kinds[k] in ("article", "main") and not page.aside[k] and not around[k]:
            while parent > 0:
                wraps[parent] = True
                parent = page.parents[parent]
    side, comments = np.zeros(len(size), bool), np.zeros(len(size), bool)
    for k in range(1, len(size)):
        comments[k] = comments[page.parents[k]] or (page.comments[k] and not wraps[k])
        named = comments[k] or (page.aside[k] and not wraps[k] and size[k] < MOST * size[around[k]])
        side[k] = side[page.parents[k]] or named
    own = np.array([len(text) * (not side[container]) for text, _, container in page.lines], np.float64)
    left = _sums(page, own, page.lines)
    size = size - _sums(page, np.array([len(text) * comments[container] for text, _, container in page.lines], np.float64), page.lines)
    # Where such names are on nearly all of a text but its comments, they say nothing about its parts.
    for k in range(len(size)):
        scope = around[k] if page.kinds[k] not in ("article", "main") else k
        if not side[scope] and left[scope] < (1 - MOST) * size[scope]:
            side[k] = comments[k]
    return side


def main_text(html: str | None) -> str:
    """The main text of one page; empty for a null or empty page or one without content."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.finish_line()
    if not page.lines:
        return ""
    side = _side_parts(page, _sums(page, np.array([len(text) for text, _, _ in page.lines], np.float64), page.lines))
    kept = [k for k, (_, _, container) in enumerate(page.lines) if not side[container]]
    lines = [page.lines[k] for k in kept]
    if not lines:
        return ""
    size = np.array([len(text) for text, _, _ in lines], np.float64)
    content = _content_lines(lines)
    # A line below the threshold still counts a little, so the only region of a page with short lines is found.
    mass = _sums(page, np.where(content, size, size * 1e-3), lines)
    articles = [k for k, kind in enumerate(page.kinds) if kind == "article" and not side[k]] or [
        k for k, kind in enumerate(page.kinds) if kind == "main" and not side[k]]
    if articles:
        whole = _sums(page, size, lines)
        regions = {max(articles, key=lambda k: (mass[k], -k)), *(k for k in articles if mass[k] > whole[k] / 2)}
    else:
        regions = {min((k for k in range(len(mass)) if mass[k] >= MOST * mass[0]), key=lambda k: (mass[k], -k))}
    inside = np.zeros(len(mass), bool)
    for container in range(len(mass)):
        inside[container] = container in regions or (container > 0 and inside[page.parents[container]] and page.kinds[container] != "form")
    taken = np.array([inside[container] for _, _, container in lines])
    if not articles:
        form = np.zeros(len(mass), bool)
        for container in range(1, len(mass)):
            form[container] = form[page.parents[container]] or page.kinds[container] == "form"
        heading = np.array([k in page.headings for k in kept])
        taken |= (content | heading) & ~np.array([form[container] for _, _, container in lines])
    return " ".join(text for (text, _, _), take in zip(lines, taken, strict=True) if take)


def extract_text(html: Column) -> Column:
    """Column: the main text of a page's html.

    References are decoded, white space inside a block becomes one space, and
    blocks are joined in page order by one space. Null and empty pages give an
    empty string. The whole page is read, however long.
    """

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(html)
