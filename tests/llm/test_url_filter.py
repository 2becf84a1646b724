"""URL rules and vocabulary against a plain statement of both. All URLs are made up for the test."""

import re

from repopulse.llm.url_filter import SOFT, STRICT, Rule, judge_urls

RULES = [
    Rule("allow", "com"),
    Rule("block", "shop.com", "/en/"),
    Rule("allow", "www.shop.com", "/en/"),
    Rule("block", "net", "/es/"),
]
URLS = [
    None,
    "",
    "no scheme/en/",
    "https://Casino.COM/en/1",
    "https://www.shop.com/en/1?a=b",
    "https://m.shop.com/en/1",
    "https://m.shop.com/de/1",
    "https://workshop.com/en/1",
    "https://shop.com",
    "https://shop.com?/en/",
    "http://news.net/es/4#top",
    "http://news.net/en/poker/4",
    "http://news.net/en/pokerface/4",
    "http://essex.net/en/",
    "http://free.net/en/free",
    "http://free.net/en/bets",
    "http://free.net/en/%62ets",
    "http://bet.net/en/bets",
    "http://xn--é.net/é",
    "http://" + "a" * 100_000 + ".net/x?free=bonus",
    "http://news.net/en/poker/4",
]


def _plain(url):
    """The same verdict, by trying every rule and every term one by one."""
    url = url or ""
    after = url.split("://", 1)[1] if "://" in url else None
    host = re.split("[/?#]", after, maxsplit=1)[0] if after is not None else ""
    path = re.split("[?#]", after[len(host) :], maxsplit=1)[0] if after is not None else ""
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    if fits:
        rule = max(fits, key=lambda r: len(r.host + r.path))
        return host, path, rule.host + rule.path, rule.verdict
    text = url.replace("%62", "b").lower()
    has = lambda term: re.search(rf"(?<![^\W\d_]){term}(?![^\W\d_])", text)
    return host, path, None, "block" if any(map(has, STRICT)) or sum(map(bool, map(has, SOFT))) > 1 else "allow"


def test_verdicts_equal_the_plain_ones(spark):
    pages = spark.createDataFrame([(k, url, "x", "y") for k, url in enumerate(URLS)], "page_id long, url string, host string, verdict string")
    found = judge_urls(pages, RULES).collect()
    assert {r.page_id: tuple(r)[1:5] for r in found} == dict(enumerate(map(_plain, URLS)))
    assert {r.verdict for r in found} == {"allow", "block"}
    assert judge_urls(pages.limit(0), RULES).collect() == []


def test_without_rules_or_terms_everything_is_allowed(spark):
    pages = spark.createDataFrame([(1, "http://casino.net/")], "page_id long, url string")
    assert judge_urls(pages, strict=(), soft=()).first().verdict == "allow"
    assert judge_urls(pages).first().terms == ["casino"]
