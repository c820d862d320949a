"""Verdicts on urls against every rule tried on every url."""

import re

import pytest

from emberflow.llm import url_filter
from emberflow.llm.url_filter import ALLOW, BLOCK, PATTERNS, SITES

# Made-up urls with odd forms.
URLS = [None, "", "no scheme", "http://", "http://example.com", "http://example.com/", "HTTP://WWW.Example.COM/en/1", "x://www.example.com/EN/",
        "https://a.b.example.com/en/?q=://net/es/", "https://example.com/en", "http://notexample.com/en/", "http://net/es/", "http://a.net/fr/x#y",
        "http://a.net/french/", "http://a.net/de/", "http://a.net:80/es/", "http://casino.org/", "http://casinos.org/", "http://a.org/?x=Casino",
        "http://casino.org/good/", "http://süß.org/é/a+b(c)", "http://a.org/free/now/download", "http://a.org/line\nbreak/spam\n",
        "http://a.org/" + "x/" * 20_000 + "pills", "http://.com/", "http://example.com/en/1"]
MORE_SITES = SITES | {"süß.org/é/a+b(c": BLOCK, "org": ALLOW, "casino.org": BLOCK}
MORE_PATTERNS = PATTERNS | {"/good/": ALLOW, "free*load": BLOCK, "line\nbreak": BLOCK, "+b(": ALLOW}


def expected(url, sites, patterns):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].translate(url_filter.LOWER), found[2]) if found else ("", "")
    fits = []
    for site, verdict in sites.items() if url is not None else ():
        site_host, slash, site_path = site.partition("/")
        if (host == site_host or host.endswith("." + site_host)) and path.startswith(slash + site_path):
            fits.append((len(site), site, verdict))
    if fits:
        return host, path, max(fits)[1], None, max(fits)[2]
    for pattern, verdict in patterns.items() if url is not None else ():
        regex = "".join({"*": ".*", "^": r"(?:\A|[^a-z0-9]|\Z)"}.get(c) or re.escape(c) for c in pattern)
        if re.search(regex, url.translate(url_filter.LOWER), re.S):
            fits.append((verdict == ALLOW, len(pattern), pattern, verdict))
    return (host, path, None, max(fits)[2], max(fits)[3]) if fits else (host, path, None, None, ALLOW)


@pytest.mark.parametrize("sites,patterns", [(SITES, PATTERNS), (MORE_SITES, MORE_PATTERNS), ({"org": BLOCK}, {}), ({}, {})])
def test_equals_trying_every_rule(spark, sites, patterns):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS + URLS[:8])], "page_id long, url string, rule string")
    got = url_filter.judge(pages, sites, patterns).select("row.page_id", "row.url", "host", "path", "rule", "pattern", "verdict").collect()
    assert len(got) == len(URLS) + 8
    for page_id, url, *found in got:
        assert tuple(found) == expected(url, sites, patterns), (page_id, (url or "")[:60])


def test_files_rules_under_their_rarest_word(spark):
    urls = spark.createDataFrame([("http://a.com/en/1",), ("http://b.com/de/2",), ("http://b.com/de/3",)], "url string")
    index = {r.rule: r.word for r in url_filter.rule_index(urls, {"com/en/": BLOCK, "b.com/de": BLOCK}, {"free": BLOCK, "^b^com^": BLOCK}).collect()}
    assert index == {"com/en/": "en", "b.com/de": "b", "free": "", "^b^com^": "b"}


def test_keeps_allowed_rows_whole(spark):
    pages = spark.createDataFrame([(1, "http://a.net/es/", "x"), (2, "http://a.com/", "y"), (2, "http://a.com/", "y"), (None, None, None)],
                                  "page_id long, url string, verdict string")
    kept = url_filter.keep_allowed(pages)
    assert kept.columns == pages.columns and sorted(map(str, kept.collect())) == sorted(map(str, pages.collect()[1:]))
    assert url_filter.keep_allowed(pages.limit(0)).count() == 0


def test_page_verdicts(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        rows = url_filter.page_verdicts(spark, folder)
        pages = {}
        for page_id, url in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect():
            pages.setdefault(page_id, []).append(expected(url, SITES, PATTERNS))
        found = {}
        for r in rows.collect():
            found.setdefault(r.page_id, []).append((r.host, r.path, r.rule, r.pattern, r.verdict))
        key = lambda v: sorted(map(str, v))
        assert {k: key(v) for k, v in found.items()} == {k: key(v) for k, v in pages.items()}
