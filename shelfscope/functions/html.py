"""Stored product pages read into their elements.

:func:`read_page` follows the tags of one page and keeps track of the elements that
are open, so an element's text includes that of its children, however deeply prices
and labels are nested.  It runs inside a vectorized UDF (see
:mod:`shelfscope.operators.extraction`) and returns only elements the caller asks
for, so a page's markup never leaves the task that reads it.

Elements left open end with their parent; closing tags without an opening one are
ignored.  Scripts, styles and templates hold no text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from html.parser import HTMLParser

# Elements that have no closing tag.
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
             "track", "wbr"}
# Elements whose content is not text of the page.
SILENT_TAGS = {"script", "style", "template", "noscript", "title"}
# Elements that stand inside a line; all others start a line of their own.
INLINE_TAGS = {"a", "abbr", "b", "bdi", "big", "button", "cite", "code", "data", "del", "em", "font", "i",
               "ins", "label", "mark", "s", "small", "span", "strike", "strong", "sub", "sup", "time", "u"}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_LINE_BREAK = re.compile(r"[^\S\n]*\n\s*")


class Element:
    """An open or closed element; ``text`` is set when it closes."""

    __slots__ = ("tag", "names", "style", "disabled", "visible", "context", "match", "text", "start",
                 "matched_before", "silent")


def tidy(text: str) -> str:
    """Text without outer white space; hard spaces as blanks, one line break between lines."""
    return _LINE_BREAK.sub("\n", text.replace("\xa0", " ")).strip()


class _PageReader(HTMLParser):
    def __init__(self, match: Callable):
        super().__init__(convert_charrefs=True)
        self.match = match
        self.open: list[Element] = []
        self.open_tags: Counter = Counter()
        self.matched: Counter = Counter()  # elements matched so far, by group
        self.elements: list[Element] = []
        self.pieces: list[str] = []
        self.visible_pieces: list[str] = []
        self.title: list[str] = []

    def _break_line(self):
        self.pieces.append("\n")
        self.visible_pieces.append("\n")

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE_TAGS:
            self._break_line()
        if tag in VOID_TAGS:
            return
        given = dict(attrs)
        parent = self.open[-1] if self.open else None
        el = Element()
        el.tag, el.names, el.style = tag, given.get("class") or "", given.get("style") or ""
        el.disabled = "disabled" in given
        el.visible = ((parent is None or parent.visible) and "hidden" not in given
                      and not _HIDDEN_STYLE.search(el.style))
        el.silent = tag in SILENT_TAGS or (parent is not None and parent.silent)
        el.context = parent.context if parent else "main"
        if el.context == "main":
            if tag == "header":
                el.context = "header"
            elif "related-products" in el.names.split():
                el.context = "related"
        el.start = len(self.pieces)
        el.match = self.match(tag, el.names.lower(), el.style)
        if el.match:
            self.matched[el.match.group] += 1
            el.matched_before = self.matched[el.match.group]
            self.elements.append(el)
        self.open.append(el)
        self.open_tags[tag] += 1

    def handle_endtag(self, tag):
        if not self.open_tags[tag]:
            return
        while self._close().tag != tag:
            pass

    def _close(self) -> Element:
        el = self.open.pop()
        self.open_tags[el.tag] -= 1
        if el.match:
            holds_others = self.matched[el.match.group] > el.matched_before
            if el.match.innermost and holds_others:
                el.match = None  # a box around prices is not a price
            else:
                el.text = tidy("".join(self.pieces[el.start:]))
        if el.tag not in INLINE_TAGS:
            self._break_line()
        return el

    def handle_data(self, data):
        if self.open and self.open[-1].silent:
            if self.open[-1].tag == "title" and not self.title:
                self.title.append(data)
            return
        self.pieces.append(data)
        if not self.open or self.open[-1].visible:
            self.visible_pieces.append(data)


def read_page(html: str, match: Callable) -> tuple[str, str, list[Element]]:
    """Title, visible text (white space collapsed) and matching elements in document order.

    ``match(tag, class names, style)`` returns None or an object with ``group`` and
    ``innermost``; an element matched as ``innermost`` counts only if it holds no other
    match of its group.
    """
    reader = _PageReader(match)
    reader.feed(html)
    reader.close()
    while reader.open:
        reader._close()
    return (tidy("".join(reader.title)), " ".join("".join(reader.visible_pieces).split()),
            [e for e in reader.elements if e.match])
