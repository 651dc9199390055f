"""Text of selected elements of a stored HTML page.

Selectors are data, not a language: an element is chosen by tag name and,
optionally, one attribute whose whole value must equal a given string. Text
is either *direct* (text nodes that are children of the selected element or
of its immediate children, so paragraph text counts but text inside inline
markup such as ``<span>`` does not) or *deep* (all descendant text).

Pages are often malformed (unclosed ``<p>``, ``</p>`` inside scripts, missing
end tags). The standard library tokenizer copes with those; an open ``<p>``
is closed by the next block-level start tag as browsers do, and script and
style content is never text.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link",
        "meta", "param", "source", "track", "wbr"}
CLOSES_P = {"address", "article", "aside", "blockquote", "div", "dl",
            "fieldset", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
            "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section",
            "table", "td", "tr", "ul"}
SKIP = {"script", "style"}


class _Collector(HTMLParser):
    """Collects the text of every element matching a set of selectors."""

    def __init__(self, selectors):
        super().__init__(convert_charrefs=True)
        # selector: (tag, attr or None, value or None)
        self.selectors = selectors
        self.stack = []          # open elements: [tag, matched selector ids]
        self.found = {i: [] for i in range(len(selectors))}
        self.skip_depth = 0
        self.seq = 0

    def _matches(self, tag, attrs):
        out = []
        for i, (t, a, v) in enumerate(self.selectors):
            if t != tag:
                continue
            if a is None or any(k == a and (val or "") == v for k, val in attrs):
                out.append(i)
        return out

    def handle_starttag(self, tag, attrs):
        if tag in SKIP:
            self.skip_depth += 1
            return
        if tag in VOID:
            return
        if tag in CLOSES_P and self.stack and self.stack[-1][0] == "p":
            self.stack.pop()
        hits = self._matches(tag, attrs)
        for i in hits:
            # each match starts a new element: (document position, pieces)
            self.found[i].append((self.seq, []))
        self.seq += 1
        self.stack.append([tag, hits])

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in SKIP and self.stack:
            self.stack.pop()

    def handle_endtag(self, tag):
        if tag in SKIP:
            self.skip_depth = max(0, self.skip_depth - 1)
            return
        for k in range(len(self.stack) - 1, -1, -1):
            if self.stack[k][0] == tag:
                del self.stack[k:]
                return

    def handle_data(self, data):
        if self.skip_depth:
            return
        depth = len(self.stack)
        for pos, (_, hits) in enumerate(self.stack):
            for i in hits:
                # relative depth: 1 = child text node of the element itself
                self.found[i][-1][1].append((depth - pos, data))


def select_texts(html: str | None, selectors):
    """For each selector, the matched elements in document order, each as
    ``(document position, [(relative depth, text), ...])``."""
    parser = _Collector(selectors)
    try:
        parser.feed(html or "")
        parser.close()
    except Exception:  # a tokenizer error leaves what was parsed so far
        pass
    return [parser.found[i] for i in range(len(selectors))]


def element_text(pieces, mode: str) -> str:
    """Concatenated text of one element, ``direct`` or ``deep``."""
    if mode == "direct":
        return "".join(t for d, t in pieces if d <= 2)
    return "".join(t for _, t in pieces)


def strip_text(text: str) -> str:
    """Strip leading and trailing white space, Unicode spaces included."""
    return text.strip()


def extract(html, body_tag, body_attr, body_value, body_mode, title_rule,
            title_tags):
    """Title and body text of one page by its site's rule.

    Returns ``(title, content, title_error, content_error)``: ``first`` takes
    the first element among the title tags (error when there is none);
    ``joined`` joins all of them (possibly empty); ``concat`` joins the first
    element of each title tag in order (error when one is missing). Newlines
    inside a title are removed.
    """
    tags = [] if title_tags is None else list(title_tags)
    selectors = [(body_tag, body_attr, body_value)] + [(t, None, None) for t in tags]
    found = select_texts(html, selectors)
    body = found[0]
    content = strip_text(element_text(body[0][1], body_mode)) if body else None
    titles = found[1:]
    title = None
    if title_rule == "first":
        candidates = [el for els in titles for el in els[:1]]
        if candidates:
            title = strip_text(element_text(min(candidates)[1], "deep"))
    elif title_rule == "joined":
        elements = sorted(el for els in titles for el in els)
        title = strip_text("".join(element_text(el[1], "deep") for el in elements))
    elif title_rule == "concat":
        parts = [els[0] if els else None for els in titles]
        if parts and all(p is not None for p in parts):
            title = "".join(strip_text(element_text(p[1], "deep")) for p in parts)
    if title is not None:
        title = title.replace("\r", "").replace("\n", "")
    return title, content, title is None, content is None
