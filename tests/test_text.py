"""Page text extraction, cutting and stamping."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

import html_reference
from storylens.functions.html import main_text, page_text
from storylens.functions.text import canonical_url, url_host
from storylens.operators.crawl import extract_text, finalize_text

CASES = [
    ("<main>M</main><article><h1>T</h1><p>a <b>b</b></p></article>", "T\na\nb"),
    ("<article>one</article><article>two</article>", "one"),
    ("<article> </article><main>M</main>", "M"),
    ("<p>a <b>b</b> c</p><p>d</p><p>e</p>", "abc\n\nd\n\ne"),
    ("<p>a</p><p>b</p>", ""),
    ("<p></p><p></p><p></p>", "\n\n\n\n"),
    ('<article><script>var t="</p>"</script><!-- c -->x &amp; y</article>', "x & y"),
    ("<article>x&amp<br>&amp;lt;</article>", "x&\n&lt;"),
    ("<ARTICLE class='a>b'>Up &#8217;s &#x1F600; &lt;tag&gt;</ARTICLE>", "Up ’s \U0001F600 <tag>"),
    ("<div><p>one<p>two<div>x</div><p>three</div>", "one\n\ntwo\n\nthree"),
    ("<p>a<!-- c -->b</p><p>c</p><p>d</p>", "ab\n\nc\n\nd"),
    ("<article>  text  </article>", "text"),
    ("<main><style>p{}</style><p>m1</p><p>m2</p></main>", "m1\nm2"),
    ("no tags at all", ""),
    ("<article>unclosed article <b>bold", "unclosed article\nbold"),
    ("<article>a\r\nb\rc\x00d</article>", "a\nb\ncd"),
]


@pytest.mark.parametrize("html,expected", CASES)
def test_cascade(spark, html, expected):
    got = spark.createDataFrame([(html,)], "html string").select(main_text(F.col("html"))).first()[0]
    assert got == expected
    assert html_reference.main_text(html) == expected


def test_matches_independent_parser_on_stored_pages(spark, data_dir):
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.01", "web_pages.parquet"))
    got = {(r.url, r.fetched_at): r.text for r in extract_text(pages).collect()}
    src = pages.filter("http_status = 200 AND html IS NOT NULL").collect()
    assert len(got) == len({(r.url, r.fetched_at) for r in src})
    for r in src:
        assert got[(r.url, r.fetched_at)] == html_reference.main_text(r.html), r.url


@pytest.mark.parametrize("html,expected", [
    ("<article><img src=" + "x" * 100_000 + ">a</article>", "a"),
    ("<article><img " + "a=1 " * 30_000 + ">a</article>", "a"),
    ("<article>a" + " " * 100_000 + "b</article>", "a" + " " * 100_000 + "b"),
    ("<article>" + "<b" * 50_000, ""),
    ("<article>" + "<div>" * 5_000 + "deep</article>", "deep"),
    ("<article>&mdash;&rsquo;&eacute;&hellip;&#146;&copy</article>", "\u2014\u2019\u00e9\u2026\u2019\u00a9"),
    ("<article>a<article>b</article>c</article>d", "a\nb\nc"),
    ("<table><tr><td><p>a<td>b</table><p>c<p>d", "a\n\nc\n\nd"),
    # an ignored tag leaves one text node, a comment makes two
    ("<article>foo</span>bar</article>", "foobar"),
    ("<article>a</>b</3>c</article>", "ab\nc"),
    ("<article><textarea>x<b>y</b></textarea> z<title>q<i></title></article>", "x<b>y</b>\nz\nq<i>"),
    # text directly in a table stands before it
    ("<article>x<table>y<tr><td>z</td></tr>w</table></article>", "xyw\nz"),
    # formatting goes on after its paragraph, so its end parts the text
    ("<article><p><b>x</p>y</b>z</article>", "x\ny\nz"),
    ("<article><ul><li>a<li>b<ul><li>c</ul>d</ul></article>", "a\nb\nc\nd"),
    ("<article><a href=x>1<a href=y>2</a>3</article>", "1\n2\n3"),
    # without a doctype a table stays in its paragraph
    ("<p>1<table><tr><td><p>2</table>3<p>4", "123\n\n2\n\n4"),
    ("<!doctype html><p>1<table><tr><td><p>2</table>3<p>4", "1\n\n2\n\n4"),
])
def test_unusual_pages(html, expected):
    began = time.monotonic()
    assert page_text(html) == expected
    assert time.monotonic() - began < 5


@pytest.mark.parametrize("unit", ["<div>a", "<li><b>", "<p><button>a", "<table><tr><td>", "<font color=1>a<p>", "<object>x</b>", "<table>a"])
def test_unclosed_tags_take_linear_time(unit):
    began = time.monotonic()
    page_text("<article>" + unit * 100_000)
    assert time.monotonic() - began < 30


def test_finalize_cuts_and_stamps(spark):
    emoji = "\U0001F600"
    long_text = emoji + "a" * 100_000
    rows = [(1, "u1", f"<article>{long_text}</article>", None),
            (2, "u2", None, "HTTP 404"),
            (3, "u3", "<p>x</p>", None)]
    df = spark.createDataFrame(rows, "id bigint, url string, html string, scrape_error string")
    run = dt.datetime(2026, 1, 5, 0, 0, 0, tzinfo=dt.timezone.utc)
    got = {r.id: r for r in finalize_text(df, run).collect()}
    assert got[1].text_length == 100_000 and got[1].text == long_text[:100_000]
    assert got[1].scraped_at == "2026-01-05T00:00:00" and got[1].scrape_error is None
    assert (got[2].text, got[2].text_length, got[2].scraped_at, got[2].scrape_error) == ("", 0, None, "HTTP 404")
    assert got[3].text == "" and got[3].text_length == 0
    frac = finalize_text(df, dt.datetime(2026, 1, 5, 1, 2, 3, 4500)).filter("id = 1").first()
    assert frac.scraped_at == "2026-01-05T01:02:03.004500"


def test_hosts_and_canonical_urls(spark):
    urls = ["https://Blog.Example/a?x=1", "HTTP://blog.example:8080/a/", "http://blog.example/a#f",
            "https://blog.example/A/", "ftp-less text", "https:///nohost", None]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = df.select(url_host(F.col("url")).alias("h"), canonical_url(F.col("url")).alias("c")).collect()
    assert [r.h for r in got] == ["blog.example", "blog.example", "blog.example", "blog.example", None, None, None]
    assert [r.c for r in got] == ["https://blog.example/a", "https://blog.example:8080/a", "https://blog.example/a",
                                  "https://blog.example/A", "ftp-less text", "https:///nohost", None]
