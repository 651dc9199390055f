"""Plain-Python statements of the article rules, used only as test oracles."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter

PATTERNS = {
    "iso": r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})",
    "cjk": r"([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})",
    "cjk_day": r"([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日",
    "slash": r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})",
    "minute": r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2})",
}


def publish_time(html, style):
    m = re.search(PATTERNS[style], html)
    if not m:
        return None, None
    parts = [int(g) for g in m.groups()] + [0, 0, 0]
    try:
        return dt.datetime(*parts[:6]), m
    except ValueError:
        return None, m


def byline(html, m, rule, start, end, source):
    seg = html[m.end():].split("<", 1)[0]
    if rule == "fixed":
        return source, None
    if rule == "after_once":
        if start and seg.count(start) == 1:
            v = re.split(r"\s", seg.split(start, 1)[1], maxsplit=1)[0]
            return (v or source), None
        return source, None
    if rule in ("between", "after"):
        if not start or start not in seg:
            return None, 9
        rest = seg.split(start, 1)[1]
        if rule == "between":
            v = (rest.split(end, 1)[0] if end and end in rest else rest).strip()
        else:
            v = re.split(r"\s", rest, maxsplit=1)[0]
        return (v or source), None
    if rule == "joined":
        return (seg or source), None
    if rule == "token":
        toks = seg.split()
        if len(toks) < 2:
            return None, 9
        return toks[1], None
    raise ValueError(rule)


def weights(texts: dict[int, str]):
    toks = {d: [t.lower() for t in re.findall(r"[^\W\d_]+", t or "")] for d, t in texts.items()}
    n = len(texts)
    df = Counter(t for ts in toks.values() for t in set(ts))
    out = {}
    for d, ts in toks.items():
        c = Counter(ts)
        out[d] = {t: k / len(ts) * math.log(n / df[t]) for t, k in c.items()}
    return out


def sig(x):
    return float(f"{x:.11e}")


def summary(text, w, n=3):
    parts = re.split(r"(?<=[.!?])(?=\s|$)", text or "")
    sents = [(i, p.strip()) for i, p in enumerate(parts) if p.strip()]
    scored = []
    for i, s in sents:
        score = sum(w.get(t.lower(), 0.0) for t in re.findall(r"[^\W\d_]+", s))
        scored.append((-sig(score), i, s))
    best = sorted(scored)[:n]
    return " ".join(s for _, i, s in sorted(best, key=lambda x: x[1]))
