import re

from toxlake.llm.url_rules import with_url_verdict

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("Example.com", "/de/", "block"), ("org", "/fr/", "allow"),
         ("a.example.org", "/x", "block"), (None, "/", "block")]
URLS = [None, "", "no scheme", "http://", "http://net", "http://net/", "HTTP://WWW.Example.NET/en/1?x=/de/", "http://example.net/EN/", "ftp://a.b.example.com/de/",
        "http://example.com/de", "http://notexample.com/de/", "http://a.example.org/xyz#top", "http://b.a.example.org/x", "http://example.org/fr/?q=://net/",
        "http://x.org?/fr/", "http://a.b.c.d.e.f.g.net//", "http://line\nbreak.net/\nx", "http://user@h.net:80/", "http://" + "a." * 3000 + "net/" + "p/" * 3000]


def plain(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [(len(h) + len(p), h.lower() + p, v) for h, p, v in RULES if h and path.startswith(p) and ("." + host).endswith("." + h.lower())]
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_verdicts_match_a_plain_rule_scan(spark):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS + URLS[:8])], "page_id long, url string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in with_url_verdict(pages, rules).collect()}
    assert got == {i: plain(u) for i, u in enumerate(URLS + URLS[:8])}


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert [r["verdict"] for r in with_url_verdict(pages, rules, "block").collect()] == ["block"]
    assert with_url_verdict(pages.where("false"), rules).count() == 0
