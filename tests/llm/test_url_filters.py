import re

from stellate.llm.url_filters import PATTERN_RULES, filter_urls, pattern_regex

#: Made-up URLs.
URLS = [None, "", "no scheme.com/x", "http://Example.COM/en/a?b=/c", "https://www.example.com/en/", "http://sub.www.example.com/en/x",
        "http://shop.net/es/x", "http://shop.net/esx", "http://net/fr/", "http://org.example/login", "http://org.example/login?x=1",
        "http://org.example/logins", "http://ads.site.org/", "http://uploads.site.org/", "http://a.org/tag/red/page/2", "http://a.org#/ads/",
        "http://a.org/calendar/2020/day/3", "http://com", "http://com/", "http://mycom/", "http://a.b.com?x://y.net/es/", "://", "http:///path",
        "http://a.org/?page=3&ref=x", "HTTP://A.ORG/WP-LOGIN.PHP?x", "http://a.org/x\ny/print/z"]


def judged(spark, urls, **rules):
    rows = filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), **rules).collect()
    assert len(rows) == len(urls)
    return {urls[r.page_id]: r for r in rows}


def test_host_rules(spark):
    found = judged(spark, URLS)
    wanted = {"http://Example.COM/en/a?b=/c": ("example.com", "/en/a", "example.com/en/", "block"),
              "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
              "http://sub.www.example.com/en/x": ("sub.www.example.com", "/en/x", "www.example.com/en/", "allow"),
              "http://shop.net/es/x": ("shop.net", "/es/x", "net/es/", "block"),
              "http://shop.net/esx": ("shop.net", "/esx", None, "allow"), "http://net/fr/": ("net", "/fr/", "net/fr/", "block"),
              "http://com": ("com", "", None, "allow"), "http://com/": ("com", "/", "com/", "allow"),
              "http://mycom/": ("mycom", "/", None, "allow"), "http://a.b.com?x://y.net/es/": ("a.b.com", "", None, "allow"),
              None: ("", "", None, "allow"), "no scheme.com/x": ("", "", None, "allow"), "http:///path": ("", "/path", None, "allow")}
    assert {u: (found[u].host, found[u].path, found[u].rule, found[u].verdict) for u in wanted} == wanted


def test_index_finds_what_trying_every_pattern_finds(spark):
    for patterns in (PATTERN_RULES, (*PATTERN_RULES, "ogin", "*", "")):
        for url, r in judged(spark, URLS, patterns=patterns).items():
            fits = [p for p in patterns if url and re.search(pattern_regex(p), url.lower(), re.DOTALL)]
            assert r.pattern == (None if r.rule else min(fits, default=None))
            assert r.rule or r.verdict == ("block" if fits else "allow")


def test_empty_table(spark):
    assert judged(spark, []) == {}
