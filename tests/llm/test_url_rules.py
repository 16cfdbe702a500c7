import re

from tillroll.llm import url_rules

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("a.b.example.com", "/", "block"),
    ("net", "/es/", "block"),
    ("net", "/es/ok/", "allow"),
]
URLS = [
    None,
    "",
    "no scheme",
    "http://",
    "http://com",
    "http://com/",
    "https://EXAMPLE.com/en/x?y#z",
    "https://example.com/EN/x",
    "https://www.example.com/en/",
    "https://www.example.com/en",
    "https://m.www.example.com/en/a",
    "https://notexample.com/en/",
    "https://example.comm/en/",
    "https://example-x.com/en/",
    "https://b.example.com/en/q",
    "https://a.b.example.com/q",
    "https://c.a.b.example.com/en/q",
    "https://shop.net/es/1",
    "https://shop.net/es/ok/1",
    "https://net/es/1?x=://a.com/",
    "ftp://user@host.net:80/es/",
    "http://é.com/ü",
    "http://x.com?q/en/",
    "http://x.com#f",
    "http://.com/a",
    "http://x..com./a",
    "http://x.org/\x00/\n?b",
    "a\nb://x.com/p\nq",
]


def expected(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_against_each_rule(spark):
    pages = [(i, u) for i, u in enumerate(URLS * 40)] + [(None, URLS[6]), (3, URLS[3])]
    df = spark.createDataFrame(pages, "page_id bigint, url string").repartition(6).selectExpr("*", "1 as host", "2 as key")
    rules = spark.createDataFrame(RULES + RULES[:1], "host string, path string, verdict string")
    got = url_rules.match_urls(df, rules).collect()
    found = sorted((tuple(r) for r in got), key=str)
    assert found == sorted(((i, *expected(u, RULES)) for i, u in pages), key=str)


def test_no_rules_and_no_pages(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id bigint, url string")
    assert [tuple(r) for r in url_rules.match_urls(pages, rules).collect()] == [(1, "a.com", "/", None, "allow")]
    assert url_rules.match_urls(pages.limit(0), rules).count() == 0
