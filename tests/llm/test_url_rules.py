"""Address rules against trying every rule on every address."""

from urllib.parse import urlsplit

import pytest

from orchard.llm.url_rules import JUNK_RULES, SITE_RULES, RuleIndex, UrlRule, host_and_path, judge_urls, page_verdicts
from orchard.sources.tables import read_table

# Addresses made up for the test.
URLS = [
    "https://a.example.com/en/1", "https://www.example.com/en/1", "https://x.www.example.com/en/", "https://example.com/en", "https://notexample.com/en/1",
    "HTTP://Shop.NET/es/1?x=/fr/", "https://net/fr/", "https://net", "https://COM/", "https://com", "https://best-casino.org/", "https://casinoroyale.org/",
    "https://example.org/casino/", "https://com.org/es/", "https://a.net/ES/1", "no address", "", None, "://", "https://user@a.com:80/x", "x://y://z.com/",
    "https://a.com#frag/en/", "https://a.net\n/es/", "https://example.com/en/" + "a/" * 50_000, "https://é.net/fr/ü",
]


def test_index_equals_trying_all_rules():
    rules = SITE_RULES + JUNK_RULES + [UrlRule("block", "*.org/*/x"), UrlRule("allow", "a*.com/e*"), UrlRule("block", "*"), UrlRule("block", "shop")]
    places = [u.split("://", 1)[-1].lower() for u in URLS if u] + ["shop", "a.shop/x", "a.org/b/x", "abc.com/ex", "a.com/e"]
    for counts in ({}, {"com": 5, "example": 1, "en": 9}, {"com": 1, "en": 2, "example": 3, "casino": 4}):
        index = RuleIndex(rules, counts)
        for place in places:
            fits = [k for k, r in enumerate(index.rules) if r.expression().match(place)]
            assert index.best(place) == (fits[0] if fits else None), place
    assert len(index.candidates("a.example.org/page")) < 6


@pytest.mark.parametrize(("url", "rule", "verdict"), [
    (0, "example.com/en/", "block"), (1, "www.example.com/en/", "allow"), (2, "www.example.com/en/", "allow"), (3, "com/", "allow"), (4, "com/", "allow"),
    (5, "net/es/", "block"), (6, "net/fr/", "block"), (7, None, "allow"), (8, "com/", "allow"), (9, None, "allow"), (10, "*^casino^*", "block"),
    (11, None, "allow"), (12, None, "allow"), (13, None, "allow"), (14, None, "allow"), (17, None, "allow"), (21, None, "allow"),
])
def test_site_rules(url, rule, verdict):
    rest = (URLS[url] or "").partition("://")[2].partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    index = RuleIndex(SITE_RULES + JUNK_RULES, {})
    best = index.best(host.lower() + slash + path)
    assert (None if best is None else index.rules[best].pattern, "allow" if best is None else index.rules[best].verdict) == (rule, verdict)


def test_odd_addresses(spark):
    table = spark.createDataFrame([(k, u, "x") for k, u in enumerate(URLS)] + [(0, URLS[0], "y")], "page_id long, url string, host string")
    found = judge_urls(table, SITE_RULES)
    assert found.count() == len(URLS) + 1
    by_id = {r["id"]: r for r in found.collect()}
    assert (by_id[5]["host"], by_id[5]["path"]) == ("shop.net", "/es/1")
    assert all((by_id[k]["host"], by_id[k]["path"], by_id[k]["verdict"]) == ("", "", "allow") for k in (15, 16, 17, 18))
    assert by_id[19]["host"] == "user@a.com:80" and by_id[20]["host"] == "y:" and by_id[23]["pattern"] == "example.com/en/"
    assert judge_urls(table.limit(0), SITE_RULES).count() == 0 and judge_urls(table, []).where("verdict = 'allow'").count() == len(URLS) + 1


def test_pages_equal_plain_rules(spark, sf001):
    pages = read_table(spark, sf001, "pages").select("page_id", "url")
    found = {r["page_id"]: r for r in page_verdicts(spark, sf001).collect()}
    junk = ("spam-", "-pills", "casino-", "ads-")
    for page_id, url in pages.collect():
        parts, rules = urlsplit(url), []
        for rule in SITE_RULES:
            host, slash, path = rule.pattern.partition("/")
            if (parts.hostname == host or parts.hostname.endswith("." + host)) and parts.path.startswith(slash + path):
                rules.append((len(rule.pattern), rule.pattern, rule.verdict))
        row = found[page_id]
        assert (row["host"], row["path"]) == (parts.hostname, parts.path)
        assert row["rule"] == (max(rules)[1] if rules else None)
        assert row["verdict"] == (max(rules)[2] if rules else "block" if any(word in parts.hostname for word in junk) else "allow")
    assert len(found) == pages.count()
    assert pages.select(*host_and_path(pages.url)).count() == pages.count()
