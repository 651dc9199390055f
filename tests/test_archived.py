"""Element paths, character sets and newest issues on hand-made pages."""

import datetime as dt

from pyspark.sql import Row

from millrace.functions.element_paths import decode_page, find_elements
from millrace.operators import archived as P

STORY = "正文" * 30


def test_paths_follow_children_and_tell_direct_text():
    html = ("<DIV ID='ozoom'><p>caption</p><div><span><p>one<b>two</b><p>three &amp;<br>four"
            "</span><p>outside</p></div></div><div id=other><div><span><p>no</span></div></div>"
            "<!-- <div id='ozoom'><div><span><p>gone --><script>'<p>'</script>")
    path = [("div", "id", "ozoom"), ("div", None, None), ("span", None, None), ("P", None, None)]
    found, any_p, nested = find_elements(html, [path, [("p", None, None)], [("div", None, None)]])
    assert found.text(deep=True) == "onetwothree &four" and found.text(deep=False) == "onethree &four"
    assert len(found.elements) == 2 and len(any_p.elements) == 5
    assert nested.text(deep=True).count("caption") == 1 and len(nested.elements) == 4
    assert find_elements("", [path])[0].text(True) == ""


def test_pages_are_decoded_by_header_then_page():
    text = "漢字𠀀"
    in_page = lambda name: f"<meta charset='{name}'>{text}"
    assert decode_page(text.encode("gb18030"), "text/html; charset=GB2312") == text
    assert decode_page(in_page("gbk").encode("gb18030"), "text/html") == in_page("gbk")
    assert decode_page(in_page("gbk").encode(), "text/html; charset=\"utf-8\"") == in_page("gbk")
    assert decode_page(text.encode(), None) == text
    assert decode_page(text.encode(), "text/html; charset=nonsense") == text


def rules(spark):
    step = lambda tag, attr=None, value=None: Row(tag=tag, attr=attr, value=value)
    base = dict(title_path=[step("h1")], body_path=[step("td", "class", "text"), step("p")],
                body_mode="deep", link_keep=None, folder_from=None, folder_to=None, link_root=None)
    schema = ("site string, source string, index_url string, link_root string, link_keep string, "
              "folder_from string, folder_to string, "
              "title_path array<struct<tag: string, attr: string, value: string>>, "
              "body_path array<struct<tag: string, attr: string, value: string>>, body_mode string")
    rows = [base | dict(site="a", source="A", index_url="http://a/i/x.htm", link_root="http://a/", link_keep="c/"),
            base | dict(site="b", source="B", index_url="http://b/lay/x.htm", folder_from="lay", folder_to="c")]
    names = [f.split(":")[0].split()[0] for f in ("site", "source", "index_url", "link_root", "link_keep",
                                                  "folder_from", "folder_to", "title_path", "body_path", "body_mode")]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema)


def pages(spark, rows):
    day = dt.datetime(2020, 1, 1)
    return spark.createDataFrame(
        [(i, site, url, status, day + dt.timedelta(hours=i), "text/html; charset=gbk",
          bytearray(html.encode("gb18030"))) for i, site, url, status, html in rows],
        "page_id long, site string, url string, status int, fetched_at timestamp, "
        "content_type string, body binary")


def test_articles_and_pages_without_title(spark):
    body = f"<table><tr><td class='text'><p>{STORY}<p>末"
    got = P.archived_articles(pages(spark, [
        (1, "a", "u1", 200, "<h1> \n題<i>x</i></h1>" + body), (2, "a", "u2", 200, body),
        (3, "a", "u3", 200, "<h1>題</h1>"), (4, "a", "u4", 404, "<h1>題</h1>" + body),
        (5, "a", "u5", 200, "")]), rules(spark)).collect()
    assert sorted((r.page_id, r.title, r.content, r.error) for r in got) == [
        (1, "題", STORY + "末", None), (2, None, STORY + "末", 6)]


def test_the_newest_issue_is_the_last_in_the_index(spark):
    index = "<td><a href='1/p.htm'>1</a></td><td><a href='2/p.htm'>2</a></td><p><a href='about'>"
    issue = "<area href='../../c/n1.htm'><AREA HREF='../../c/n2.htm'><area href='../../c/n1.htm'><area href='d/x'>"
    rows = [(1, "a", "http://a/i/x.htm", 200, index), (2, "a", "http://a/i/2/p.htm", 200, "<area href='c/old'>"),
            (3, "a", "http://a/i/2/p.htm", 200, issue), (4, "a", "http://a/i/2/p.htm", 500, ""),
            (5, "a", "http://a/c/n1.htm", 200, "x"), (6, "a", "http://a/c/n2.htm", 404, ""),
            (7, "b", "http://b/lay/x.htm", 200, index), (8, "b", "http://b/lay/2/p.htm", 200, issue),
            (9, "b", "http://b/lay/x.htm", 200, "<td><a href='3/p.htm'>")]
    got = P.newest_issue_articles(pages(spark, rows), rules(spark)).collect()
    assert sorted(tuple(r) for r in got if r.article_url) == [
        (1, "a", "http://a/i/2/p.htm", "http://a/c/n1.htm", True),
        (1, "a", "http://a/i/2/p.htm", "http://a/c/n2.htm", False),
        (7, "b", "http://b/lay/2/p.htm", "http://b/c/2/n1.htm", False),
        (7, "b", "http://b/lay/2/p.htm", "http://b/c/2/n2.htm", False),
        (7, "b", "http://b/lay/2/p.htm", "http://b/c/2/x", False)]
    assert [tuple(r) for r in got if not r.article_url] == [(9, "b", "http://b/lay/3/p.htm", None, None)]
