"""Main text of web pages by template deduction.

Pages of one host are printed from a template. Its tokens, elements at their
place and lines of text in them, occur together: equally often on each page.
Tokens with the same occurrence vector form an equivalence class; a class on
most pages of the host that holds an element belongs to the template. Classes
nest as their elements do, and what they leave open are slots. The slots with
the most text that differs from page to page hold the main text. Names of
elements and classes only help to choose among them.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import scratch_path

MIN_PAGES = 3
# A slot beside the largest is content too if it has this part of its text.
SHARE = 1 / 3

_OPENING = re.compile(r"<(?:(!--)|[!?]|/(?![a-z])|(/?)([a-z][^\s/>]*))", re.I)
# The end of a tag, or a value that may hold one.
_STOP = re.compile(r">|=\s*+([\"'])")
# Browsers, too, read these as plain text to the end of a page that never ends them.
RAW = frozenset("iframe script style textarea".split())
# Without an end tag before the next of their kind, only the tag itself goes.
UNREAD = frozenset("button noscript select svg template".split())
_NAMES = re.compile(
    r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_NUMBER = re.compile(r"\d{3,}")

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li "
    "listing main menu nav ol optgroup option p plaintext pre search section summary table tbody "
    "td tfoot th thead title tr ul xmp".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Paragraph-like elements whose end tags are often left out.
_LOOSE = HEADINGS | frozenset("dd dt hr li option p td th tr".split())
FURNITURE = frozenset("aside dialog footer head menu nav search".split())
# Class names and the like are read word by word. These words tell adverts;
ADVERTS = frozenset("ad ads advert advertisement adverts promo promoted sponsor sponsored".split())
# these mark furniture wherever they stand in a name, those below at its end.
FURNITURE_WORDS = ADVERTS | frozenset(
    "breadcrumb breadcrumbs consent cookie cookies disqus masthead newsletter related".split())
FURNITURE_ENDS = frozenset(
    "banner comment comments discussion footer menu modal nav navbar navigation notice popup "
    "replies responses share sharing sidebar signup social subscribe widget".split())
# Words that only say that something is a part, and those that deny what follows.
_PLAIN = frozenset("area bar block box buttons container holder inner item items list outer panel "
                   "section slot thread unit wrap wrapper".split())
_DENIED = frozenset("free has no with without".split())
_WORDS = re.compile(r"[a-z]+")
# The longest line taken for the name or date above a comment.
BYLINE = 60

LINE, ELEMENT, SLOT, MAIN, ARTICLE = range(5)
KINDS = {"div": SLOT, "section": SLOT, "main": MAIN, "article": ARTICLE}


def names_furniture(name: str, paragraph: bool = False) -> bool:
    """Whether a class name, id or role tells furniture. On a paragraph only
    adverts count: its text may well be about sharing or a notice."""
    words = _WORDS.findall(name)
    if not _DENIED.isdisjoint(words):
        return False
    if not (ADVERTS if paragraph else FURNITURE_WORDS).isdisjoint(words):
        return True
    while len(words) > 1 and words[-1] in _PLAIN:
        words.pop()
    return not paragraph and bool(words) and words[-1] in FURNITURE_ENDS or name == "site-header"


def read_tags(html: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start, end, whether it is an end tag, name and attributes of every tag.

    What is not text (comments, scripts, buttons and the like) comes as a tag
    without a name. Each part of the page is looked at a bounded number of
    times, however broken its tags are.
    """
    last, spent, at = html.rfind(">"), set(), 0

    def tag_end(at: int) -> int:
        """Behind the next ``>`` that stands in no quoted value."""
        first = html.index(">", at)
        while stop := _STOP.search(html, at):
            quote = stop[1]
            if not quote:
                return stop.end()
            at = stop.end()
            if quote not in spent:
                close = html.find(quote, at)
                if close < 0:
                    spent.add(quote)
                else:
                    at = close + 1
        return first + 1  # a value that never ends

    while m := _OPENING.search(html, at):
        start, name = m.start(), (m[3] or "").lower()
        if m[1]:
            close = html.find("-->", m.end())
            at = close + 3 if close >= 0 else len(html)
        elif m.end() > last:
            return  # no tag ends behind this place
        elif not name:
            at = html.index(">", start) + 1
        else:
            at = tag_end(m.end())
            if not m[2] and name in RAW:
                close = re.compile(rf"</{name}\s*+>", re.I).search(html, at)
                at, name = close.end() if close else len(html), ""
            elif name in UNREAD:
                if not m[2] and not (name == "svg" and html[at - 2] == "/"):
                    close = re.compile(rf"<(/?){name}(?:\s*+>|(?=[\s/]))", re.I).search(html, at)
                    if close and close[1]:
                        at = close.end()
                name = ""
        yield start, at, bool(m[2]), name, html[m.end():at - 1] if name else ""


def _token(place: int, text: str) -> int:
    return xxhash.xxh64_intdigest(f"{place}\n{text}") - (1 << 63)


class Element:
    """An element of a page; ``place`` names it and the elements around it."""

    __slots__ = ("number", "name", "parent", "place", "slot", "in_article", "named",
                 "furniture", "chars")

    def __init__(self, number: int, name: str, parent: Element | None, names: list[str]):
        self.number, self.name, self.parent, self.chars = number, name, parent, 0
        if parent is None:
            self.place, self.slot, self.in_article = 0, self, False
            self.named = self.furniture = False
            return
        # Numbers of single pages and the topics of an article differ within a template.
        label = names[:name != "main"] if name in ("article", "main") else sorted(names)
        self.place = _token(parent.place, _NUMBER.sub("", " ".join([name, *label])))
        self.slot = self if name in KINDS else parent.slot
        self.in_article = parent.in_article or name in ("article", "main")
        self.furniture = name in FURNITURE
        self.named = name == "form" or name == "header" and not self.in_article or (
            any(n.startswith("comment") for n in names) if name in ("article", "main") else
            any(names_furniture(n, name in _LOOSE and name != "li") for n in names))

    @property
    def kind(self) -> int:
        return KINDS.get(self.name, ELEMENT if self.parent else SLOT)


class Block(NamedTuple):
    """A line of text and the element it stands in."""

    element: Element
    text: str

    @property
    def token(self) -> int:
        return _token(self.element.place, self.text)


def read_blocks(html: str | None) -> list[Block]:
    """Split a page into lines of text, in order, each in its element.

    Unclosed and stray tags are tolerated. Character references are decoded
    and white space inside a line becomes one space.
    """
    elements = [Element(0, "", None, [])]
    stack, within = elements[:], Counter()
    blocks, held, at = [], [], 0
    html = html or ""

    def close():
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            blocks.append(Block(stack[-1], text))
            stack[-1].chars += len(text)

    for start, end, closes, name, attributes in read_tags(html):
        held.append(html[at:start])
        at = end
        if name == "br":
            held.append(" ")
        if name not in BLOCKS:
            continue
        close()
        if name in ("html", "body"):
            if name == "body":
                del stack[1:]
                within.clear()
            continue
        if closes:
            while within[name]:
                within[gone := stack.pop().name] -= 1
                if gone == name:
                    break
            continue
        while stack[-1].name in _LOOSE and name not in ("ul", "ol"):
            within[stack.pop().name] -= 1
        if name != "hr":
            names = [w for m in _NAMES.finditer(attributes)
                     for w in (m[1] or m[2] or m[3] or "").lower().split()]
            stack.append(Element(len(elements), name, stack[-1], names))
            elements.append(stack[-1])
            within[name] += 1
    held.append(html[at:])
    close()
    _mark_comments(elements, blocks)
    _mark_furniture(elements, blocks)
    return blocks


def _mark_comments(elements: list[Element], blocks: list[Block]) -> None:
    """Mark reader comments by how they are built as furniture.

    They are neighbours built alike, without headings, each a short line that is
    no sentence (who wrote it, or when) and then text; and they follow a story.
    """
    first, count = [len(blocks)] * len(elements), [0] * len(elements)
    for i, b in enumerate(blocks):
        number = b.element.number
        first[number], count[number] = min(first[number], i), count[number] + 1
    headed = [e.name in HEADINGS for e in elements]
    for e in reversed(elements[1:]):
        outer = e.parent.number
        first[outer] = min(first[outer], first[e.number])
        count[outer] += count[e.number]
        headed[outer] = headed[outer] or headed[e.number]
    story = next((i for i, b in enumerate(blocks) if len(b.text) > BYLINE), len(blocks))
    alike = defaultdict(list)
    for e in elements[1:]:
        if (e.name in ("div", "section", "article") and first[e.number] > story
                and count[e.number] > 1 and not headed[e.number]):
            line = blocks[first[e.number]].text
            if len(line) <= BYLINE and line[-1] not in ".?!:":
                alike[e.parent.number, e.place].append(e)
    for run in alike.values():
        for e in run if len(run) > 1 else ():
            e.furniture = True


def _mark_furniture(elements: list[Element], blocks: list[Block]) -> None:
    for e in reversed(elements[1:]):
        if not e.furniture:
            e.parent.chars += e.chars

    cleared = set()

    def clear(inner: Iterable[Element]) -> None:
        for e in inner:
            while (e := e.parent) and e not in cleared:
                cleared.add(e)
                e.named = False

    if any(e.named for e in elements):
        clear(e for e in elements if e.chars and (
            e.name in ("h1", "main") or e.name == "article" and e.chars * 2 > elements[0].chars))
    fixed = [e.furniture for e in elements]
    for e in elements[1:]:
        e.furniture = e.furniture or e.named or e.parent.furniture
    if blocks and all(b.element.furniture for b in blocks):
        # Names that leave no text at all stand on a wrapper of the whole page.
        clear(e for e in elements if e.name == "p" and e.chars)
        for e in elements[1:]:
            e.furniture = fixed[e.number] or e.named or e.parent.furniture


class Part(NamedTuple):
    """A token of a template, with its occurrences and text summed over pages."""

    token: int
    kind: int
    outer: int | None  # the slot around it
    times: int
    pages: int
    chars: int


def measure(blocks: list[Block]) -> list[Part]:
    """The elements around ``blocks`` by place, with the text inside them."""
    chars: dict[Element, int] = {}
    for e, text in blocks:
        chars[e] = chars.get(e, 0) + len(text)
        while (e := e.parent) and e not in chars:
            chars[e] = 0
    places: dict[int, list] = {}
    for e in sorted(chars, key=lambda e: -e.number):
        if e.parent:
            chars[e.parent] += chars[e]
        part = places.setdefault(
            e.place, [e.kind, e.parent.slot.place if e.parent else None, 0, 1, 0])
        part[2] += 1
        part[4] += chars[e]
    return [Part(place, *part) for place, part in places.items()]


def choose_slots(parts: Iterable[Part]) -> tuple[set[int], set[int]]:
    """The slots that hold the main text, and those to leave out.

    From the page inwards, follows the slot with the most text an occurrence
    that recurring lines do not account for. It stops where text stands beside
    that slot, where the slot is repeated, and at an article. Slots that hold
    nothing but recurring lines are left out, unless that is a whole article: then
    its pages are copies of one story.
    """
    slots = {p.token: p for p in parts if p.kind >= SLOT}
    chars = {token: p.chars for token, p in slots.items()}
    for p in parts:
        outer = p.outer if p.kind == LINE else None
        while outer in slots:
            chars[outer] -= p.chars
            outer = slots[outer].outer
    for p in slots.values():
        if p.kind > SLOT and not chars[p.token]:
            outer = p.token
            while outer in slots:
                chars[outer] += p.chars
                outer = slots[outer].outer
    inner = defaultdict(list)
    for p in slots.values():
        if chars[p.token] > 0:
            inner[p.outer].append(p)
    size = lambda p: chars[p.token] / p.times
    weight = lambda p: size(p) * (2 if p.kind > SLOT and p.times == p.pages else 1)
    at, left = 0, {token for token in slots if chars[token] <= 0} if chars.get(0) else set()
    while inner[at]:
        top = max(inner[at], key=weight)
        beside = chars[at] - sum(chars[p.token] for p in inner[at])
        least = weight(top) * SHARE
        if beside / slots[at].times >= least or top.times > 1.5 * top.pages:
            break
        large = {p.token for p in inner[at] if p is top or size(p) >= least}
        if large == {top.token} and top.kind == ARTICLE:
            return large, left | {0}
        left |= {p.token for p in inner[at]} - large
        if len(large) > 1:
            return large, left
        at = top.token
    return {at}, left


def count_tokens(pages: DataFrame) -> DataFrame:
    """Every token of every page, with how often it occurs and its text.

    ``pages`` has ``host``, ``page`` and ``html``. Elements are counted where
    they enclose text; the page itself counts as an element. Furniture is never
    main text, so its tokens are not needed.
    """
    names = ["host", "page", "token", "kind", "outer", "times", "chars"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for host, page, html in zip(*(batch.column(c) for c in ("host", "page", "html")),
                                        strict=True):
                blocks = [b for b in read_blocks(html.as_py()) if not b.element.furniture]
                if not blocks:
                    continue
                lines: dict[int, list] = {}
                for b in blocks:
                    line = lines.setdefault(b.token, [LINE, b.element.slot.place, 0, 0])
                    line[2] += 1
                    line[3] += len(b.text)
                rows = [(p.token, p.kind, p.outer, p.times, p.chars) for p in measure(blocks)]
                rows += [(token, *line) for token, line in lines.items()]
                token, kind, outer, times, chars = zip(*rows, strict=True)
                yield pa.record_batch(
                    [pa.array([host.as_py()] * len(rows), pa.string()),
                     pa.array([page.as_py()] * len(rows), pa.int64()),
                     pa.array(token, pa.int64()), pa.array(kind, pa.int32()),
                     pa.array(outer, pa.int64()), pa.array(times, pa.int64()),
                     pa.array(chars, pa.int64())], names=names)
    return pages.mapInArrow(scan, "host string, page long, token long, kind int, outer long, "
                                  "times long, chars long")


def deduce_templates(pages: DataFrame) -> DataFrame:
    """The template of each ``host``: its ``lines``, and slots ``kept`` and ``left`` out.

    Occurrence vectors are compared by the sum of a hash over page and count.
    All tokens of a class occur on one page and a template's classes on most
    pages, so a template is at most twice as long as a page.
    """
    vectors = (count_tokens(pages).groupBy("host", "token", "kind", "outer")
               .agg(F.count("*").alias("pages"), F.sum("times").alias("times"),
                    F.sum("chars").alias("chars"),
                    F.sum(F.xxhash64("page", "times").cast("decimal(38,0)")).alias("vector"))
               .where(F.col("pages") >= MIN_PAGES))
    classes = (vectors.groupBy("host", "vector", "pages")
               .agg(F.max("kind").alias("kind"),
                    F.collect_list(F.struct(*Part._fields)).alias("parts"))
               .where(F.col("kind") > LINE))
    sizes = pages.groupBy("host").agg(F.count("*").alias("all"))
    parts = (classes.join(sizes, "host").where(F.col("pages") * 2 > F.col("all"))
             .groupBy("host").agg(F.flatten(F.collect_list("parts")).alias("parts")))

    def nest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[Part(**p) for p in parts.as_py()] for parts in batch.column("parts")]
            chosen = [choose_slots(parts) if any(p.token == 0 for p in parts) else ((), ())
                      for parts in found]
            ids = pa.list_(pa.int64())
            yield pa.record_batch(
                [batch.column("host"),
                 pa.array([[p.token for p in parts if p.kind == LINE] for parts in found], ids),
                 pa.array([list(kept) for kept, _ in chosen], ids),
                 pa.array([list(left) for _, left in chosen], ids)],
                names=["host", "lines", "kept", "left"])
    return parts.mapInArrow(nest, "host string, lines array<long>, kept array<long>, "
                                  "left array<long>")


def _in_slots(blocks: list[Block], kept: set[int], left: set[int],
              lines: set[int]) -> list[Block]:
    """The blocks in the slots ``kept``, and those around them but not ``left`` out.

    A heading before the slots belongs to them, with what lies between. Of the
    recurring ``lines``, those between or behind others of a slot are sentences
    of its story; the rest go, unless the page has no other lines.
    """
    known: dict[Element, bool | None] = {}

    def verdict(e: Element) -> bool | None:
        path = []
        while e and e not in known and e.place not in kept and e.place not in left:
            path.append(e)
            e = e.parent
        found = None if e is None else known[e] if e in known else e.place in kept
        known.update(dict.fromkeys(path, found))
        return found

    verdicts = [verdict(b.element) for b in blocks]
    if True not in verdicts:
        return []
    first = verdicts.index(True)
    headings = [i for i, b in enumerate(blocks) if b.element.name == "h1"]
    before = [i for i in headings if i < first]
    start = before[-1] if before and not any(verdicts[i] for i in headings) else first
    found = [i for i in range(len(blocks)) if verdicts[i] is not False or start <= i < first]
    own = next((i for i in found if blocks[i].token not in lines), None)
    return [blocks[i] for i in found if own is None or blocks[i].token not in lines
            or i > own and verdicts[i] and 0 not in kept]


def main_text(html: str | None, lines: set[int], kept: set[int], left: set[int]) -> str:
    """The main text of a page, by the template of its host.

    Where the template does not tell the slots apart, or the page has no text
    in them, the slots are chosen by this page alone.
    """
    blocks = [b for b in read_blocks(html) if not b.element.furniture]
    found = 0 not in kept and _in_slots(blocks, kept, left, lines)
    if not found:
        own = [b for b in blocks if b.token not in lines] or blocks
        found = _in_slots(blocks, *choose_slots(measure(own)), lines)
    return "\n\n".join(b.text for b in found)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` (lines joined by an empty line, empty
    if there are none) and ``n_chars``, its length in characters.

    Null pages count as empty. Pages without a URL share a template of their
    own. Hosts with fewer than three pages show no recurring text, so their
    slots are chosen page by page. Repeated rows are read one by one,
    other columns are ignored, and no rows give no rows.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html",
                        host.alias("host"))
    # Written out, so that the planner knows its size when it joins the pages.
    path = scratch_path(pages.sparkSession, "page_templates")
    deduce_templates(rows.select("host", F.xxhash64("page_id", "url").alias("page"), "html")
                     ).write.parquet(path)
    templates = pages.sparkSession.read.parquet(path)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), *(set(ids.as_py() or ()) for ids in template))
                     for html, *template in zip(*(batch.column(c) for c in (
                         "html", "lines", "kept", "left")), strict=True)]
            yield pa.record_batch(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])
    return (rows.join(templates, "host", "left")
            .select("page_id", "url", "html", "lines", "kept", "left")
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))
