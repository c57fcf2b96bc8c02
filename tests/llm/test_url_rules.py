from ordertide.llm.url_rules import url_verdicts

RULES = [
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "WWW.example.com", "/en/"), ("block", "net", "/es/"),
    ("block", "a.org", ""), ("allow", "a.org", ""), ("allow", "a.org", "/x"), ("block", "org", "/x/yz"), ("block", None, "/"),
]
URLS = [
    None, "", "no scheme.com/en/", "http://", "://", "http://Example.COM/en/1", "http://www.example.com/en/1?x=/es/",
    "http://m.www.example.com/en/", "http://notexample.com/en/", "https://example.com", "https://example.com#/en/",
    "http://x.net/es/a://b.com/en/", "http://net/es/", "http://x.net/es", "http://a.org", "http://b.a.org/x", "http://a.org/x/yz",
    "http://" + "a." * 20000 + "com/" + "en/" * 20000, "http://exa\nmple.com/en/\n", "http://ÄÖ.com/ß", "http://user@example.com:80/en/",
]


def judged(url):
    """Every rule against one URL, read from their definition."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    rest = rest.split("?")[0].split("#")[0]
    host, slash, path = rest.partition("/")
    host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fitting = [
        (len(h + p), len(h), v, h.lower() + p) for v, h, p in RULES
        if h and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)
    ]
    best = max(fitting, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def test_every_url_gets_the_verdict_of_its_longest_rule(spark):
    rows = [(i, u, "x") for i, u in enumerate(URLS)]
    pages = spark.createDataFrame([*rows, rows[5], rows[5], (None, URLS[5], "y")], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    got = sorted((tuple(r) for r in url_verdicts(pages, rules).collect()), key=str)
    want = [(i, *judged(u)) for i, u, _ in [*rows, rows[5], rows[5], (None, URLS[5], "y")]]
    assert got == sorted(want, key=str)


def test_without_rules_or_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    none = spark.createDataFrame([], "verdict string, host string, path string")
    assert [tuple(r) for r in url_verdicts(pages, none, default="block").collect()] == [(1, "a.com", "/", None, "block")]
    assert url_verdicts(pages.where("page_id = 2"), none).collect() == []
