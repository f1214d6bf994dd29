"""Hosts of URLs as crawls hold them, valid or not."""

from __future__ import annotations

from orderlens.llm import url_lists


def test_hosts_of_urls_that_are_not_valid(spark):
    # URLs made up for the test.
    cases = {
        "http://bad.org/a b|c": "bad.org",
        "http://my_shop.bad.org/": "my_shop.bad.org",
        "HTTPS://Bücher.example:8080?q=//x.org/": "bücher.example",
        "http://user:pw@bad.org.:80#@other.org": "bad.org",
        "http://bad.org?to=me@other.org": "bad.org",
        "//bad.org/x": "bad.org",
        "http://[::1]:80/": "[::1]",
        "http:///path": None,
        "bad.org/path": None,
        "/path//bad.org": None,
        "": None,
    }
    urls = spark.createDataFrame([(u,) for u in [*cases, None]], "url string")
    assert {r.url: r.host for r in urls.select("url", url_lists.host_of("url").alias("host")).collect()} == cases | {None: None}
