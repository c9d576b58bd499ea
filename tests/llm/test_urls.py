import random
import re

from carestar.llm import urls

SITES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/fr", "block"), ("b.net/f", "allow")]


def expected(url):
    """Host, path, rule and verdict by trying every site on the URL."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest)[0]
    path, host = re.match("[^?#]*", rest[len(host):])[0], "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(r), r, v) for r, v in SITES for site, _, p in [r.partition("/")]
            if (host == site or host.endswith("." + site)) and path.startswith("/" + p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_sites_equal_trying_every_rule(spark):
    pick = random.Random(4)
    made = ["".join(pick.choice(["http://", "://", "www.", "WWW.", "example.com", "xexample.com", "b.net", "É.net", "com", "/", "/en/", "/EN/", "/fr", "/fx", "?a=/en/", "#", " \n", "%20"])
                    for _ in range(pick.randint(0, 7))) for _ in range(3000)]
    made += [None, "", "://", "http://example.com", "http://com/", "http://user@www.example.com:80/en/?q"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(made)], "page_id long, url string, Verdict string")
    found = urls.judge(pages, [urls.Rule(t, v, True) for t, v in SITES])
    assert found.columns == ["page_id", "url", "host", "path", "rule", "pattern", "verdict"]
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert rows == {i: expected(u) for i, u in enumerate(made)}


def test_patterns_decide_where_no_site_does(spark):
    rules = [urls.Rule("^casino^", "block"), urls.Rule("/Jobs/*.html^", "allow"), urls.Rule("track", "block"), urls.Rule("a.com/", "allow", True)]
    assert [r.tokens for r in rules] == [["casino"], ["jobs", "html"], [], ["a", "com"]]
    made = {"http://casino.org": "block", "http://casinos.org": "allow", "http://x.org/jobs/casino.HTML": "allow", "http://x.org/jobs/casino.htm": "block",
            "http://backtracks.org/": "block", "http://casino.a.com/": "allow", "casino": "allow"}
    pages = spark.createDataFrame([(u,) for u in made], "url string")
    assert {r.url: r.verdict for r in urls.judge(pages, rules).collect()} == made


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([("http://a.com/",)], "url string")
    assert [r.verdict for r in urls.judge(pages, []).collect()] == ["allow"]
    assert urls.judge(pages.limit(0), urls.UNWANTED).count() == 0
