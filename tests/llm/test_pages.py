"""WARC round trips and main text of pages."""

import gzip
import tempfile
import time
from base64 import b32encode
from hashlib import sha1

import pytest

from millrace.llm.main_text import extract_main_text, main_text, read_blocks
from millrace.llm.warc import (decode_chunks, encode_chunks, read_archives,
                               read_warc_files, write_archives)
from millrace.session import scratch_path

# Made-up pages, one of which quotes an archive record.
PAGES = [(1, "http://a.b/ü\r\nX: y", "<p>é" * 30_000), (2, "http://a.b/2", "same"),
         (3, None, "same"), (4, "http://a.b/4", None), (5, "http://a.b/5", ""),
         (6, "http://a.b/6", "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n0\r\n\r\n"),
         (2, "http://a.b/2", "same"), (None, "http://a.b/7", "alone")]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string")


@pytest.mark.parametrize(("least", "revisits"), [(0, {3: 2, 5: 4}), (1, {3: 2}), (5, {})])
def test_archives_give_back_every_page(spark, pages, least, revisits):
    path = scratch_path(spark, "archive")
    name = write_archives(pages, path, min_revisit_bytes=least, segment=1000)
    got = read_archives(spark, path, name).collect()
    assert sorted(str(r.page_id) for r in got) == sorted(str(p[0]) for p in PAGES)
    html = {p[0]: (p[2] or "").encode() for p in PAGES}
    for r in got:
        body = html[r.page_id]
        assert r.intact and r.payload_bytes == len(body)
        assert r.payload_digest == b32encode(sha1(body).digest()).decode()
        assert r.refers_to == revisits.get(r.page_id)
        assert r.record_type == ("revisit" if r.page_id in revisits else "response")
        assert r.payload == (None if r.page_id in revisits else body)


def test_missing_segments_are_noticed(spark, pages):
    path, rest = scratch_path(spark, "archive"), scratch_path(spark, "broken")
    name = write_archives(pages.where("page_id = 1"), path, segment=50_000)
    opening = f"WARC/1.1\r\nWARC-Warcinfo-ID: {name}\r\n"
    records = spark.read.option("lineSep", opening).text(path).where("value <> ''")
    (records.where("value not like '%Segment-Number: 2%'").selectExpr("rtrim('\r\n', value)")
     .coalesce(1).write.option("lineSep", "\r\n\r\n" + opening).text(rest))
    assert [r.intact for r in read_archives(spark, rest, name).collect()] == [False]


@pytest.mark.parametrize("packed", [False, True])
def test_archives_of_other_tools_are_read(spark, packed):
    """Made-up records with headers in another order and case, one in two segments."""
    page, body = b"<p>WARC/1.0</p>\r\n\r\n" * 3, b"HTTP/1.1 200 OK\r\n\r\n"
    framed = b"HTTP/1.1 200 OK\r\ntransfer-encoding: gzip, chunked\r\n\r\n" + encode_chunks(page, 7)

    def record(kind, block, **more):
        head = {"Content-Length": len(block), "warc-type": kind, "WARC-Target-URI": "http://a.b/", **more}
        return "WARC/1.0\r\n{}\r\n\r\n".format("\r\n".join(
            f"{k.replace('_', '-')}: {v}" for k, v in head.items())).encode() + block + b"\r\n\r\n"

    records = [record("warcinfo", b"software: x"), record("response", body + page, WARC_Record_ID="<1>"),
               record("continuation", framed[40:], WARC_Record_ID="<3>", WARC_Segment_Origin_ID="<2>",
                      WARC_Segment_Number=2, WARC_Segment_Total_Length=len(framed)),
               record("response", framed[:40], WARC_Record_ID="<2>", WARC_Segment_Number=1,
                      WARC_Payload_Digest="sha1:" + b32encode(sha1(page).digest()).decode()),
               record("revisit", b"", WARC_Record_ID="<4>")]
    folder = tempfile.mkdtemp(prefix="millrace-warc-")
    with open(folder + "/x.warc", "wb") as out:
        out.write(b"".join(map(gzip.compress, records) if packed else records))
    got = read_warc_files(spark, folder).collect()
    assert all(r.intact and r.url == "http://a.b/" for r in got)
    assert sorted((r.record_type, r.payload, r.payload_bytes) for r in got) == [
        ("response", page, len(page)), ("response", page, len(page)), ("revisit", None, None)]


def test_no_pages_give_an_empty_archive(spark, pages):
    path = scratch_path(spark, "archive")
    name = write_archives(pages.limit(0), path)
    assert read_archives(spark, path, name).count() == 0


def test_chunks():
    for body in (b"", b"a", b"\r\n0\r\n" * 50):
        assert decode_chunks(encode_chunks(body, 7)) == body
    with pytest.raises(ValueError):
        decode_chunks(b"5\r\nabc")


def test_lines_of_a_page():
    lines = lambda html: [b.text for b in read_blocks(html)]
    assert lines("<p><b>One&amp;\n two<br>three<p>four</b><div>a<i>b</i>") == [
        "One& two three", "four", "ab"]
    assert lines("a < b <!-- c --><script>var p='</p>';</script> d") == ["a < b d"]
    assert lines("a<svg/>b<svg><title>x</title></svg><svg-icon>c</svg-icon>") == ["abc"]
    assert lines("<button-group>a</button-group><p>b<button>c<p>d<button>x</button>e") == [
        "a", "bc", "de"]
    assert lines("a<select><option>x</select>b<select>c<script>x") == ["abc"]
    assert lines(None) == lines("") == lines("<br>&nbsp;") == []


def page(body, number):  # a made-up site layout without an article element
    return (f"<html><head><title>T{number}</title></head><body><nav><a>Home</a></nav>"
            f"<div><p>Weekly letters</p>{body}</div><div class='reader-comments'><p>c{number}</p>"
            f"</div><aside>more</aside><footer>f</footer></body></html>")


def test_template_lines_go_and_the_slots_stay(spark):
    rows = [(i, "http://site.org/%d" % i, page(f"<h1>Head {i}</h1><p>Body {i}</p>", i))
            for i in range(6)]
    rows += [(10, "http://lone.org/1", page("<p>Only</p>", 10)), (11, None, None),
             (12, "http://site.org/x", "<header>H</header><article><header><h1>A</h1></header>"
                                       "<p>Weekly letters<form>F</form></article><p>after")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows],
                                  "page_id int, url string, html string, host string")
    got = {r.page_id: r for r in extract_main_text(pages).collect()}
    assert all(got[i].text == f"Head {i}\n\nBody {i}" for i in range(6))
    assert got[10].text == "Weekly letters\n\nOnly"  # one page shows no template
    assert (got[11].text, got[11].n_chars) == ("", 0)
    assert got[12].text == "A\n\nWeekly letters"
    assert extract_main_text(pages.limit(0)).count() == 0


def texts(spark, **hosts):  # pages of made-up hosts
    rows = [(i, f"http://{host}/{i}", html) for host, pages in hosts.items()
            for i, html in enumerate(pages)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    found = {(r.url.split("/")[2], r.page_id): r.text for r in got.collect()}
    return {host: [found[host, i] for i in range(len(pages))] for host, pages in hosts.items()}


STORIES = [f"Story {i} " + f"tells of town {i}. " * 9 + "End" for i in range(5)]


def test_recurring_lines_in_an_article_go_but_copies_stay(spark):
    notice = "<article><p>{}<div><p>Get our app</div><p>Bye {}</article><p>Outside"
    got = texts(spark, notices=[notice.format(s, i) for i, s in enumerate(STORIES)],
                copies=[f"<article><p>{STORIES[0]}<p>More</article>"] * 4)
    assert got["notices"] == [f"{s}\n\nBye {i}" for i, s in enumerate(STORIES)]
    assert got["copies"] == [f"{STORIES[0]}\n\nMore"] * 4


def test_the_story_is_found_beside_teasers_in_articles(spark):
    cards = "".join(f"<article class='card'><p>Teaser {{0}}{c}</article>" for c in "abc")
    plain = "<body><div class='top'><h1>Head {0}</h1></div><div class='text'><p>{1}</div>"
    pages = [(plain + f"<div>{cards}</div>").format(i, s) for i, s in enumerate(STORIES)]
    got = texts(spark, many=pages, one=pages[:1],
                flat=[("<main><div>{1}</div>" + cards).format(i, s) for i, s in enumerate(STORIES)])
    assert got["many"] == [f"Head {i}\n\n{s}" for i, s in enumerate(STORIES)]
    assert got["one"] == got["many"][:1]
    assert got["flat"] == STORIES


def test_names_do_not_hide_the_story(spark):
    layouts = {"body": "<body class='right-sidebar'><div>{}</div>",
               "part": "<div class='content-sidebar-wrap'><p>{}</div>",
               "article": "<article id='share-prices' class='share'><p>{}</article>",
               "around": "<form><div class='widget'><article><p>{}</article></div></form><p>x",
               "wrapper": "<div class='sidebar'><div><p>{}</div></div>"}
    ad = "<div class='wide ad'>Buy {}</div>"
    got = texts(spark, **{name: [(layout + ad).format(s, i) for i, s in enumerate(STORIES)]
                          for name, layout in layouts.items()})
    assert got == dict.fromkeys(layouts, STORIES)


@pytest.mark.parametrize("part", ["a <b ", "<a title=\"x>", "<a b='", "</", "<!", "<p class=\"", "<svg ",
                                  "<button>", "<select><svg>", "<!--", "<div>", "</div><p>", "<a =   "])
def test_broken_pages_take_linear_time(part):
    html = "<h1>Head</h1>" + part * (1_000_000 // len(part))
    start = time.process_time()
    main_text(html, set(), set(), set())
    assert time.process_time() - start < 6  # the quadratic way takes hours


def test_tags_end_behind_their_values():
    lines = lambda html: [b.text for b in read_blocks(html)]
    assert lines("<p title='a > b'>one<p title=\"c>two<p>three") == ["one", "two", "three"]
    assert lines("<center>Alpha</center><center>Beta</center><p x=\"'\">it's") == ["Alpha", "Beta", "it's"]
    assert lines("</3 you > a < b <p>c") == ["a < b", "c"]


REMARKS = "".join(f"<div class='c'><b>Reader {k}</b><p>{'I say so. ' * 9}{{0}}{k}</div>" for k in "abc")


def test_reader_comments_go_by_name_or_build(spark):
    story = "<article><h1>Head {0}</h1><p>{1}</p>"
    layouts = {"named": story + "<div class='reader-comments'><p>{0} " + "so. " * 90 + "</div></article>",
               "beside": story + "</article><div id='discussion'><p>{0} " + "so. " * 90 + "</div>",
               "built": story + "</article><div id='x'>" + REMARKS + "</div>",
               "inside": story + REMARKS + "</article>",
               "article": story + "</article><article class='comment'><p>{0} so.</article>"}
    pages = {name: [layout.format(i, s) for i, s in enumerate(STORIES)]
             for name, layout in layouts.items()}
    want = [f"Head {i}\n\n{s}" for i, s in enumerate(STORIES)]
    assert texts(spark, **pages) == dict.fromkeys(layouts, want)
    assert texts(spark, **{name: p[:1] for name, p in pages.items()}) == dict.fromkeys(layouts, want[:1])


def test_menus_and_adverts_go_but_words_about_them_stay(spark):
    html = ("<article><h1>Head {0}</h1><menu><li>Print {0}</menu><div class='ad-box'>Buy {0}</div>"
            "<p class='share'>Shares of firm {0} rose.</p><p class='advert'>Sale {0}</p>"
            "<div class='no-ads'><p>{1}</p></div><p>This is the last sentence.</p></article>")
    got = texts(spark, many=[html.format(i, s) for i, s in enumerate(STORIES)],
                one=[html.format(0, STORIES[0])])
    want = [f"Head {i}\n\nShares of firm {i} rose.\n\n{s}\n\nThis is the last sentence."
            for i, s in enumerate(STORIES)]
    assert got == {"many": want, "one": want[:1]}


def test_sections_and_interviews_are_no_comments():
    parts = "".join(f"<div class='part'><h2>Part {k}</h2><p>Text {k}.</div>" for k in "ab")
    talk = "".join(f"<div class='qa'><p>Why {k}?<p>Because of {k}.</div>" for k in "ab")
    got = main_text(f"<article><p>{STORIES[0]}{parts}{talk}</article>", set(), set(), set())
    assert got.split("\n\n")[1:] == ["Part a", "Text a.", "Part b", "Text b.", "Why a?", "Because of a.",
                                     "Why b?", "Because of b."]
