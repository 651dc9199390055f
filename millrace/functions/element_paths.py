"""Elements of a page found by their path, and pages in several character sets.

A path is a list of steps ``(tag, attribute, value)``. Its first step fits an
element anywhere, each further step a child of the one before. The attribute must
have exactly the value; without an attribute the tag alone counts.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Sequence
from html.parser import HTMLParser
from typing import NamedTuple

from .html_text import SKIP, VOID

_CHARSET = re.compile(r"charset\s*=\s*[\"']?\s*([\w.:-]+)", re.I)
# The standard of 2005 extends both of these, and pages often use it under their names.
_WIDER = {"gb2312": "gb18030", "gbk": "gb18030"}
# A paragraph that was never closed does not reach beyond these.
_BOUNDS = frozenset("article body div li section table td th".split())


def decode_page(body: bytes, content_type: str | None) -> str:
    """Text of a stored page, by the character set its header or else the page
    itself names; UTF-8 if neither does or the name is unknown."""
    named = _CHARSET.search(content_type or "") or _CHARSET.search(body.decode("latin-1"))
    name = named[1].lower() if named else "utf-8"
    try:
        codec = codecs.lookup(_WIDER.get(name, name)).name
        return body.decode(codec, "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


class Found(NamedTuple):
    """What a path found, in page order: the attributes of each element, and each
    piece of text inside them with whether it stands directly in one."""

    elements: list[dict[str, str]]
    pieces: list[tuple[str, bool]]

    def text(self, deep: bool) -> str:
        return "".join(t for t, direct in self.pieces if deep or direct).strip()


class _Open(NamedTuple):
    tag: str
    steps: list[set[int]]  # by path, how many steps end at this element
    inside: list[bool]     # by path, whether a found element is around or here


class _Finder(HTMLParser):
    def __init__(self, paths: Sequence[Sequence[tuple]]):
        super().__init__(convert_charrefs=True)
        self.paths = [[(tag.lower(), attr and attr.lower(), value) for tag, attr, value in path]
                      for path in paths]
        self.found = [Found([], []) for _ in paths]
        self.stack = [_Open("", [set() for _ in paths], [False] * len(paths))]
        self.skipped = ""

    def handle_starttag(self, tag, attrs):
        if tag in SKIP:
            self.skipped = tag
            return
        if tag == "p":
            self._close("p", _BOUNDS)
        outer, own = self.stack[-1], {k: v or "" for k, v in reversed(attrs)}
        steps = []
        for path, before in zip(self.paths, outer.steps, strict=True):
            steps.append({n + 1 for n in {0, *before} if n < len(path) and path[n][0] == tag
                          and (path[n][1] is None or own.get(path[n][1]) == path[n][2])})
        hits = [len(path) in ends for path, ends in zip(self.paths, steps, strict=True)]
        for found, hit in zip(self.found, hits, strict=True):
            if hit:
                found.elements.append(own)
        if tag not in VOID:
            self.stack.append(_Open(tag, steps, [a or b for a, b in zip(outer.inside, hits, strict=True)]))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        self.handle_endtag(tag)

    def _close(self, tag, bounds=frozenset()):
        for place in range(len(self.stack) - 1, 0, -1):
            if self.stack[place].tag == tag:
                del self.stack[place:]
                return
            if self.stack[place].tag in bounds:
                return

    def handle_endtag(self, tag):
        if tag == self.skipped:
            self.skipped = ""
        elif tag not in VOID and tag not in SKIP:
            self._close(tag)

    def handle_data(self, data):
        if not self.skipped:
            at = self.stack[-1]
            for path, found, ends, inside in zip(self.paths, self.found, at.steps, at.inside, strict=True):
                if inside:
                    found.pieces.append((data, len(path) in ends))


def find_elements(html: str, paths: Sequence[Sequence[tuple]]) -> list[Found]:
    """What each of ``paths`` finds in a page, however badly it is formed."""
    finder = _Finder(paths)
    finder.feed(html)
    finder.close()
    return finder.found
