"""Main text of web pages by the distribution of text over their lines.

Markup is stripped so that every block element gives one line.  Lines inside
elements that never hold an article's text (menus, footers, forms, adverts,
comments and the like, told by tag, role, class or id) count as empty.  The sums
of text length over sliding windows of lines then show where the main text is:
it begins where the sum surges and ends at the last place where it dives, and
everything between is kept, short lines included.

Where a page marks its article or main part, lines outside it count as empty
too, and any text makes a surge.  Without such a mark a surge takes ``SURGE``
characters within a window; a page that never has so many keeps all its lines.
The short lines around the text, such as headline, byline and a closing list, belong
to it as far as its container reaches and no menu, footer or the like comes between.
The container is the innermost one that holds the text and the main heading before it.
An element whose name promises no article text is kept all the same if it wraps the page:
it then holds the main heading and most of the text.
A null or empty page gives an empty text.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

WINDOW, SURGE = 3, 80

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|object|select|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-z][^>]*(?:>|\Z)", re.S | re.I)
NAMED = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements that stand within a line of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
             "small span strike strong sub sup time tt u var wbr".split())
#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no article text.
ASIDE = set("head nav header footer aside form button dialog menu".split())
MAIN = {"article", "main"}
#: Elements that hold parts of a page.
CONTAINERS = {"div", "section", "td", "th", "table", "center"}
#: Words in a class, id or role that say the same.
ASIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|"
    r"disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|notification|popup|promo\w*|"
    r"related|replies|responses|search|share|sharing|sidebar|signup|skip|social|sponsor\w*|subscribe|toolbar|"
    r"widget)(?:$|[\s_-])", re.I)
#: Names that tell what a block has or lacks, not what it is.
STATE_NAME = re.compile(r"(?<!\S)(?:has|no|not|with|without)[_-]\S+|\S+[_-](?:open|closed|enabled|disabled)(?!\S)", re.I)


class Extents:
    """Where the elements of a page end and how much text they hold, by their tags' places in ``tags``."""

    def __init__(self, tags: list[re.Match]):
        self.ends: dict[int, int] = {}
        self.written, self.headings = [0], []
        opened, at = defaultdict(list), 0
        for i, m in enumerate(tags):
            self.written.append(self.written[-1] + m.start() - at)
            at = m.end()
            name = (m[3] or "").lower()
            if name and not m[2]:
                opened[name].append(i)
                if name == "h1":
                    self.headings.append(i)
            elif opened[name]:
                self.ends[opened[name].pop()] = i

    def wraps_page(self, i: int) -> bool:
        end = self.ends.get(i, i)
        return (bisect(self.headings, end) > bisect(self.headings, i)
                and 2 * (self.written[end + 1] - self.written[i + 1]) > self.written[-1])


class Container:
    """An element by the lines that it holds, from ``first`` to before ``end`` (None: the page's end)."""

    def __init__(self, name: str, first: int, outer: Container | None):
        self.name, self.first, self.end, self.outer = name, first, None, outer


def lines_of(page: str) -> tuple[list[tuple[str, bool]], bool, list[tuple[Container, int]]]:
    """The page's lines, each with whether an article may hold it; whether the page marks its article;
    and each line's container and rank as a heading (0 for none)."""
    lines: list[tuple[str, bool, bool]] = []
    places: list[tuple[Container, int]] = []
    container, unclosed, heading = Container("", 0, None), Counter(), 0
    text: list[str] = []
    inside = 0  # open article or main elements
    marked = False
    # The outermost element without article text, how many of its kind are open, and whether it is ever closed.
    aside, depth, closed = "", 0, True
    tags = list(MARKUP.finditer(page))
    extents = Extents(tags)

    def end_line() -> None:
        line = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if line:
            lines.append((line, not aside, inside > 0))
            places.append((container, heading))

    at = 0
    for i, m in enumerate(tags):
        text.append(page[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name in INLINE and not (aside == name):
            if name == "br":
                text.append(" ")
            if m[2] or name in VOID or not _is_aside(name, m[4]):
                continue
        closes = bool(m[2])
        if name in MAIN and not closes and depth and not closed and not inside:
            end_line()
            aside, depth = "", 0  # an element left open before the article
        if aside:
            if name == aside:
                end_line()
                depth += -1 if closes else 1
                if not depth:
                    aside = ""
            elif name not in INLINE:
                end_line()
            continue
        end_line()
        if not closes and name not in VOID and _is_aside(name, m[4]) and not extents.wraps_page(i):
            aside, depth, closed = name, 1, i in extents.ends
        elif name in MAIN:
            inside = max(0, inside - 1) if closes else inside + 1
            marked = True
        elif name in CONTAINERS and not closes:
            container = Container(name, len(lines), container)
            unclosed[name] += 1
        elif name in CONTAINERS and unclosed[name]:
            found = False
            while not found:
                found = container.name == name
                unclosed[container.name] -= 1
                container.end = len(lines)
                container = container.outer
        elif len(name) == 2 and name[0] == "h" and name[1] in "123456":
            heading = 0 if closes else int(name[1])
    text.append(page[at:])
    end_line()
    return [(line, kept and (within or not marked)) for line, kept, within in lines], marked, places


def _is_aside(name: str, attributes: str) -> bool:
    return name in ASIDE or name not in ("html", "body") and any(
        ASIDE_NAME.search(STATE_NAME.sub("", "".join(v))) for v in NAMED.findall(attributes))


def _with_surroundings(lengths: list[int], start: int, end: int, places: list[tuple[Container, int]]) -> tuple[int, int]:
    """The range of lines from ``start`` to before ``end``, with the short ones around it that belong to the text."""
    longest = lambda i: max(range(i, min(i + WINDOW, len(lengths))), key=lengths.__getitem__)
    first, last = longest(start), longest(end - WINDOW)
    low, high = first, last + 1
    while low and lengths[low - 1]:
        low -= 1
    while high < len(lengths) and lengths[high]:
        high += 1
    headings = [(places[i][1], -i) for i in range(low, first) if places[i][1]]
    top = -min(headings)[1] if headings else first
    container = places[first][0]
    while container.outer and (container.first > top or container.end is not None and container.end <= last):
        container = container.outer
    return min(start, max(low, container.first)), max(end, high if container.end is None else min(high, container.end))


def main_text(page: str | None) -> str:
    """The article's blocks, joined by line feeds."""
    lines, marked, places = lines_of(page or "")
    lengths = [len(line) * kept for line, kept in lines]
    sums = [sum(lengths[i:i + WINDOW]) for i in range(len(lengths))]
    least = 1 if marked else SURGE
    surges = [i for i, n in enumerate(sums) if n >= least]
    if surges:
        start, end = surges[0], surges[-1] + WINDOW
        if not marked:
            start, end = _with_surroundings(lengths, start, end, places)
        lines = lines[start:end]
    return "\n".join(line for line, kept in lines if kept)


def with_main_text(pages: DataFrame, page: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the main text of each page."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(p) for p in batch], dtype=object)

    return pages.withColumn(out, extract(F.col(page)))


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page."""
    return with_main_text(pages.select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
