"""Links of pages, against the standard library's parser and URL joining."""

from html.parser import HTMLParser
from urllib.parse import urldefrag, urljoin

import pytest
from pyspark.sql import functions as F

from leadforge.operators.links import decode_link, find_section_pages, hrefs, resolved

PAGE = """<!-- <a href="/hidden/about"> --><script>'<a href="/code/about">'</script><noscript><a href=/none/about></a></noscript>
<a class="x > y" href=" /About-us#team ">A</a><A HREF='services/?a=1&amp;b=2'>S</A><a xhref="/wrong/about" data-a=1 href=products>P</a>
<a name=top>no link</a><a href>empty</a><abbr href="/abbr/about">x</abbr><a title='href="/wrong/about"'href="https://WWW.site.test:443/contact/products">C</a>
<a href="http://other.test/about">O</a><a href="mailto:about@site.test">M</a><a href="//site.test/x/../contact">D</a><a href="/caf&eacute;/about">E</a>"""


class Links(HTMLParser):
    def __init__(self):
        super().__init__()
        self.found, self.skipped = [], 0

    def handle_starttag(self, tag, attrs):
        self.skipped += tag == "noscript"
        if tag == "a" and not self.skipped:
            self.found += [v.strip() for k, v in attrs if k == "href" and v is not None]

    def handle_endtag(self, tag):
        self.skipped -= tag == "noscript"


def test_hrefs_are_those_of_the_standard_parser(spark):
    parser = Links()
    parser.feed(PAGE)
    found = spark.createDataFrame([(PAGE,)], "html string").select(F.transform(hrefs(F.col("html")), decode_link)).first()[0]
    assert found == parser.found and len(found) == 8


def test_names_of_query_values_are_no_references(spark):
    found = spark.createDataFrame([("?a=1&copy=2&amp;c=&eacute;",)], "v string").select(decode_link(F.col("v"))).first()[0]
    assert found == "?a=1&copy=2&c=é"


@pytest.mark.parametrize("base", ["https://site.test", "http://site.test/a/b/c?q=1", "https://site.test/a/"])
def test_links_resolve_like_the_standard_library(spark, base):
    links = ["", "g", "./g", "g/", "/g", "//h", "?y", "g?y", "#s", "g#s", "..", "../", "../g", "../..", "../../../g", "/./g", "/../g", "g.",
             "..g", "./g/.", "g/./h", "g/../h", "http://x.test", "g;x=1/../y", "?a/../b"]
    got = resolved(spark.createDataFrame([(link, base) for link in links], "link string, base string"), "link", "base")
    assert {r.link: r.url for r in got.collect()} == {link: urldefrag(urljoin(base, link)).url for link in links}


def test_links_keep_empty_steps_and_resolve_dots_after_a_host(spark):
    # urljoin departs from RFC 3986 in both.
    got = resolved(spark.createDataFrame([("a//b", "http://s.test/x"), ("http://x.test/a/../b", "http://s.test")], "link string, base string"), "link", "base")
    assert [r.url for r in got.collect()] == ["http://s.test/a//b", "http://x.test/b"]


def test_section_pages_of_a_site(spark):
    rows = [
        (1, 1, "site.test", 1, " https://www.site.test ", 200, "text/html", PAGE, None, None),
        (2, 2, "down.test", 1, "https://down.test", 500, "text/html", PAGE, None, None),
        (3, 3, "bare.test", 1, "https://bare.test", 200, "text/html", None, None, None),
    ]
    schema = ("attempt_id bigint, crawl_id bigint, domain string, rank int, url string, status_code int, "
              "content_type string, html string, error_kind string, error_message string")
    found = find_section_pages(spark.createDataFrame(rows, schema).withColumn("fetched_at", F.current_timestamp()))
    assert sorted((r.section, r.url) for r in found.collect()) == [
        ("about", "https://www.site.test/About-us"), ("about", "https://www.site.test/café/about"),
        ("contact", "https://WWW.site.test:443/contact/products"), ("contact", "https://site.test/contact"),
        ("products", "https://WWW.site.test:443/contact/products"), ("products", "https://www.site.test/products"),
        ("services", "https://www.site.test/services/?a=1&b=2"),
    ]
