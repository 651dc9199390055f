"""The corpus jobs over whole tables, against plain-Python statements of their rules."""

import re
import zlib
from base64 import b32encode
from collections import defaultdict
from hashlib import sha1, sha256
from html import unescape

import pytest

from millrace.llm import queries
from millrace.sources.tables import scan_table

from .test_near_duplicates import groups_by_brute_force, slow_fingerprint
from .test_similar_sets import by_brute_force


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    return {r.doc_id: r.text or "" for r in scan_table(spark, sf0001, "documents").collect()}


@pytest.fixture(scope="module")
def pages(spark, sf0001):
    return {r.page_id: r for r in scan_table(spark, sf0001, "pages").collect()}


def test_url_rules(spark, sf0001, pages):
    got = {r.page_id: r for r in queries.url_verdicts(spark, sf0001).collect()}
    assert got.keys() == pages.keys()
    for number, page in pages.items():
        host, path = re.match(r"[^:]*://([^/?#]*)([^?#]*)", page.url).groups()
        host, row = host.lower(), got[number]
        fits = [r for r in queries.URL_RULES for site, start in [r.site.split("/", 1)]
                if f".{host}".endswith(f".{site}") and path.startswith(f"/{start}")]
        assert (row.host, row.path) == (host, path) and row.verdict in ("allow", "block")
        if fits:
            best = max(fits, key=lambda r: len(r.site))
            assert (row.rule, row.verdict) == (best.site, best.verdict)
        else:
            assert row.rule is None


def test_exact_duplicates(spark, sf0001, texts):
    groups = defaultdict(list)
    lower = lambda t: "".join(c.lower() if c < "\x80" else c for c in t)
    for number, text in texts.items():
        groups[lower(text)].append(number)
    want = {(i, max(ids), len(ids), i == max(ids), sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in queries.exact_duplicates(spark, sf0001).collect()} == want


def test_archived_pages(spark, sf0001, pages):
    bodies = {i: (p.html or "").encode() for i, p in pages.items()}
    first = {}
    for number in sorted(bodies):
        first.setdefault(bodies[number], number)
    got = {r.page_id: r for r in queries.archived_pages(spark, sf0001).collect()}
    assert got.keys() == bodies.keys()
    for number, body in bodies.items():
        row, origin = got[number], first[body]
        assert row.intact and row.payload_bytes == len(body)
        assert row.payload_digest == b32encode(sha1(body).digest()).decode()
        assert (row.record_type, row.refers_to) == (
            ("response", None) if origin == number else ("revisit", origin))


def test_page_texts_are_the_articles(spark, sf0001, pages):
    for row in queries.page_texts(spark, sf0001).collect():
        article = re.search("(?s)<article>(.*?)</article>", pages[row.page_id].html)[1]
        blocks = [" ".join(unescape(re.sub("<[^>]+>", "", b.replace("<br>", " "))).split())
                  for b in re.split("</?(?:p|h1)>", article)]
        assert row.text == "\n\n".join(b for b in blocks if b) and row.n_chars == len(row.text)


def test_near_duplicates_and_similar_sets(spark, sf0001, texts):
    prints = {i: slow_fingerprint(t) for i, t in texts.items()}
    group = groups_by_brute_force(prints, 4)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id)
           for r in queries.simhash_groups(spark, sf0001).collect()}
    assert got == {i: (prints[i], min(k for k in group if group[k] == group[i])) for i in texts}
    assert {tuple(r) for r in queries.similar_documents(spark, sf0001).collect()} == by_brute_force(texts, 90)


def test_shards_take_equal_shares(spark, sf0001, texts):
    shards = defaultdict(list)
    for row in queries.sharded_documents(spark, sf0001).collect():
        body = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (len(body) + 16, zlib.crc32(body))
        shards[row.shard].append(row.slot)
    assert sorted(shards) == list(range(queries.SHARDS))
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert sum(map(len, shards.values())) == len(texts)


def test_mixing_repeats_no_document_too_often(spark, sf0001, texts):
    times = defaultdict(int)
    for row in queries.mixed_sources(spark, sf0001).collect():
        times[row.doc_id] += 1
    assert times.keys() == texts.keys() and max(times.values()) <= queries.MAX_PASSES
