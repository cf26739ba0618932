"""The main text of web pages, by text-to-tag ratios.

The standard library's HTML parser streams a page's events.  Each block of text
(a paragraph, heading, list item, table cell ...) becomes one line with the
number of its characters and of its inline tags.  A line's text-to-tag ratio
is high in articles and low in menus and footers; Gaussian smoothing over
neighbouring lines carries short lines inside an article along, and lines whose
smoothed ratio passes a threshold are the page's content clusters.

A cluster names the part of the page that holds the article.  Its short lines
(a heading, a one-word paragraph) belong to the article too, so every line of
the article or main element around it is taken, also if other parts of the page,
such as readers' opinions, hold clusters of their own.  On pages without one, the
part around the cluster is widened to the page's heading and to the next element
that was left out; lists that are nothing but links are taken off its ends.

Elements beside an article (menus, adverts, comments ...) are left out by their
tag, role or class before any ratio is computed.  A name can mislead: a form or a
"widget" may enclose the whole page.  So while no article is in sight without it,
an element that holds most of the page's text is read like any other.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark "
                   "meter nobr output q ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements without any text of the page, and those that mostly stand beside the article.
UNREAD = frozenset("head script style template noscript button select textarea option svg math canvas iframe "
                   "object audio video title".split())
SKIPPED = frozenset("nav footer aside form menu dialog".split())
# Words in class, id or role that mark such an element.
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar "
    "navigation menu breadcrumb breadcrumbs sidebar aside complementary footer contentinfo header masthead "
    "cookie cookies consent notice notices notification alert popup modal overlay newsletter subscribe "
    "signup login search share sharing social related recommended recommendations comment comments "
    "commentlist disqus replies reply respond widget toolbar pagination pager skip hidden".split())
# Elements whose end also closes the paragraphs and inline elements left open inside them.
SECTIONS = frozenset("html body main article section div header td th table ul ol dl blockquote".split()) | SKIPPED | UNREAD
# Sections that are parts of an article, never the whole of it.
PARTS = frozenset("header td th table ul ol dl blockquote".split())
WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")
# Words in a class name behind which it only says what else stands there, such as has-sidebar.
LAYOUT_WORDS = frozenset("has with without no".split())
# An own header is part of an article.
ARTICLE_WORDS = frozenset("article entry post story content".split())
# Elements that end where the next one of their kind begins.
UNCLOSED = frozenset("p li dt dd tr td th".split())


def _marks_skipped(value: str) -> bool:
    """Whether one class, id or role says that its element holds no article text."""
    words = [w.lower() for w in WORD.findall(value)]
    words = words[:next((i for i, w in enumerate(words) if w in LAYOUT_WORDS), None)]
    found = SKIPPED_NAMES.intersection(words)
    return bool(found - {"header"} or found and ARTICLE_WORDS.isdisjoint(words))


@dataclass
class Line:
    """One block of text."""

    text: str
    tags: int                   # inline tags
    unlinked: int               # characters outside links
    section: int                # number of the innermost section around it
    titled: bool                # whether it is the page's heading


class PageLines(HTMLParser):
    """Lines of text of one page, and the tags and parents of its sections by number.

    Sections are numbered as they open, so those inside a section follow it without a gap.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.tags, self.parents = [""], [0]
        self._count: Counter = Counter()          # open sections by tag
        self.skipped: set[int] = set()            # sections that mostly stand beside the article
        self._open: list[tuple[str, int]] = []    # tag and number of each open section
        self._unread_at: int | None = None        # depth of the outermost section that is not read
        self._text: list[str] = []
        self._tags = self._unlinked = 0
        self._in_link = self._in_title = False

    def _end_line(self):
        text = " ".join("".join(self._text).split())
        if text:
            self.lines.append(Line(text, self._tags, self._unlinked, self._open[-1][1] if self._open else 0,
                                   self._in_title))
        self._text, self._tags, self._unlinked = [], 0, 0

    def _is_skipped(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in SKIPPED:
            return True
        if tag in UNREAD:
            return False
        if tag == "header":  # an article's own header holds its title
            return not (self._count["article"] or self._count["main"])
        if tag in ("html", "body", "main", "article"):
            return False
        for name, value in attrs:
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return True
            if name in ("class", "id", "role") and value:
                if any(_marks_skipped(v) for v in value.split()):
                    return True
        return False

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            if tag in ("br", "hr"):
                self._text.append(" ")
            self._tags += 1
            return
        if tag in UNCLOSED and self._open and self._open[-1][0] == tag:
            self.handle_endtag(tag)
        skipped = self._unread_at is None and self._is_skipped(tag, attrs)
        if tag in SECTIONS or skipped:
            self._end_line()
            self.parents.append(self._open[-1][1] if self._open else 0)
            self._open.append((tag, len(self.tags)))
            self._count[tag] += 1
            if skipped:
                self.skipped.add(len(self.tags))
            if tag in UNREAD and self._unread_at is None:
                self._unread_at = len(self._open)
            self.tags.append(tag)
            self._in_link = False
        elif tag in INLINE:
            self._tags += 1
            self._in_link |= tag == "a"
        else:
            self._end_line()
            self._in_link = False
        if tag not in INLINE:
            self._in_title = tag == "h1"

    def handle_endtag(self, tag):
        if tag == "a":
            self._in_link = False
        if tag in INLINE and not self._count[tag]:
            return
        self._end_line()
        self._in_title &= tag in INLINE
        if tag not in INLINE and self._open and self._open[-1][0] in INLINE:
            tag = tag if self._count[tag] else self._open[-1][0]
        closed = not self._count[tag]
        while not closed:
            closed = self._open[-1][0] == tag
            self._count[self._open.pop()[0]] -= 1
        if self._unread_at is not None and len(self._open) < self._unread_at:
            self._unread_at = None

    def handle_data(self, data):
        if self._unread_at is None:
            self._text.append(data)
            if not self._in_link:
                self._unlinked += len(data.strip())

    def close(self):
        super().close()
        self._end_line()


def smoothed(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Gaussian smoothing over neighbouring lines; weights at the ends are rescaled."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    middle = slice(reach, reach + len(ratios))
    return np.convolve(ratios, kernel)[middle] / np.convolve(np.ones(len(ratios)), kernel)[middle]


def _held(page: PageLines, lines: list[Line], sizes: list[int]) -> list[int]:
    """The sum of some lines' sizes in each section, those inside it included."""
    held = [0] * len(page.tags)
    for line, size in zip(lines, sizes):
        held[line.section] += size
    for number in range(len(held) - 1, 0, -1):
        held[page.parents[number]] += held[number]
    return held


def _within(page: PageLines, chosen: set[int]) -> list[bool]:
    """For each section whether it is one of some sections or inside one."""
    inside = [False] * len(page.tags)
    for number in range(1, len(inside)):
        inside[number] = number in chosen or inside[page.parents[number]]
    return inside


def _read_lines(page: PageLines) -> tuple[list[Line], list[int]]:
    """The lines outside skipped sections, and how many skipped lines stand before each."""
    sizes = [line.unlinked for line in page.lines]
    held = _held(page, page.lines, sizes)
    articles = _within(page, {n for n, tag in enumerate(page.tags) if tag in ("article", "main")})
    # Menus are links, so they hold little here.  Sections that hold most of the text enclose each other.
    large = sorted(n for n in page.skipped if 2 * held[n] > sum(sizes))

    def seen_without(opened: int) -> list[bool]:
        hidden = _within(page, page.skipped - set(large[:opened]))
        return [not hidden[line.section] for line in page.lines]

    def shows_article(opened: int) -> bool:
        return any(s and (line.titled or articles[line.section]) for line, s in zip(page.lines, seen_without(opened)))

    # Open as few of them as show an article.
    seen = seen_without(bisect_left(range(len(large)), True, key=shows_article))
    read = [line for line, s in zip(page.lines, seen) if s]
    return read, [i for i, s in zip(np.cumsum(np.logical_not(seen)).tolist(), seen) if s]


def _is_menu(lines: list[Line]) -> bool:
    """Whether some lines are several links and hardly anything else."""
    return (sum(line.tags for line in lines) > 1 and not any(line.titled for line in lines)
            and 5 * sum(line.unlinked for line in lines) <= sum(len(line.text) for line in lines))


def _without_menus(lines: list[Line], first: int, last: int) -> tuple[int, int]:
    """The bounds without the menus at both ends; a menu is all lines in a row of one section."""
    while first < last:
        end = next((i for i in range(first, last + 1) if lines[i].section != lines[first].section), last + 1)
        if end > last or not _is_menu(lines[first:end]):
            break
        first = end
    while first < last:
        start = next((i for i in range(last, first - 1, -1) if lines[i].section != lines[last].section), first - 1)
        if start < first or not _is_menu(lines[start + 1:last + 1]):
            break
        last = start
    return first, last


def _article_bounds(page: PageLines, lines: list[Line], before: list[int], content: np.ndarray) -> tuple[int, int]:
    """First and end line of the article whose clusters are marked in ``content``."""
    held = _held(page, lines, [len(line.text) * int(c) for line, c in zip(lines, content)])
    titles = _held(page, lines, [int(line.titled) for line in lines])
    # The innermost section that can be an article and has nine tenths of the clustered text lies inside it.
    core = max((n for n, size in enumerate(held) if n and size >= 0.9 * held[0] and page.tags[n] not in PARTS), default=0)
    around = [core]
    while page.parents[around[-1]]:
        around.append(page.parents[around[-1]])
    named = [n for tag in ("article", "main") for n in reversed(around) if page.tags[n] == tag]
    if not named:  # an article beside other texts
        named = [n for n, tag in enumerate(page.tags) if tag in ("article", "main") and 3 * held[n] >= held[0] > 0]
        named.sort(key=lambda n: -held[n])
    if not core and not named:
        first, last = _without_menus(lines, 0, len(lines) - 1)
        return first, last + 1
    titled = [n for n in around if page.tags[n] not in ("html", "body") and titles[n]]
    core = named[0] if named else titled[0] if titled else core
    belongs = _within(page, {core})
    inside = [i for i, line in enumerate(lines) if belongs[line.section]]
    first, last = inside[0], inside[-1]
    if not named:
        while first and before[first - 1] == before[first]:
            first -= 1
        while last + 1 < len(lines) and before[last + 1] == before[last]:
            last += 1
        first, last = _without_menus(lines, first, last)
    if not any(line.titled for line in lines[first:last + 1]):
        first = max((i for i in range(first) if lines[i].titled), default=first)
    return first, last + 1


def main_text(html: str | None) -> str:
    """The article of one page, its blocks joined by single blanks; empty if there is none."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    lines, before = _read_lines(page)
    if not lines:
        return ""
    ratio = smoothed(np.array([len(line.text) / max(line.tags, 1) for line in lines]))
    first, end = _article_bounds(page, lines, before, ratio >= ratio.std())
    return " ".join(line.text for line in lines[first:end])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``.

    White space inside a block becomes one blank; blocks follow in page order.
    A null or empty page, or one without an article, gives an empty text.
    Broken markup is read as far as it goes.  Repeated rows are each returned.
    """
    return pages.select("page_id", "url", "html").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")
