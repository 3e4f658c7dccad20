"""Address rules against trying every rule on every address."""

from __future__ import annotations

import random

from tapflow.llm import url_rules
from tapflow.llm.jobs import URL_RULES
from tapflow.llm.url_rules import judge_urls

RULE = "host string, path string, verdict string"


def expected(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, path = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:].split("?")[0].split("#")[0]
    fits = [
        (len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def check(pages, rules):
    table = pages.sparkSession.createDataFrame(rules, RULE)
    rows = judge_urls(pages, table, into="seen").collect()
    assert len(rows) == pages.count()
    for r in rows:
        assert tuple(r.seen) == expected(r.url, rules)
    return rows


def test_stored_pages(pages):
    assert {r.seen.verdict for r in check(pages, URL_RULES)} == {"allow", "block"}


def test_made_up_addresses(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "SWEEP_ROWS", 7)  # many sweeps for few addresses
    r = random.Random(1)
    hosts = ["net", "a.net", "b.a.net", "ba.net", "A.Net", "org", "x.org", "", "net.", "a..net"]
    paths = ["", "/", "/a", "/a/", "/a/b", "/ab", "/a/b/c?x=/q", "#/a", "?a"]
    urls = [f"{r.choice(['http', 'x://y', ''])}://{r.choice(hosts)}{r.choice(paths)}" for _ in range(300)]
    urls += [None, "", "no scheme", "http:/a.net/", "://a.net/a", "http://a\n.net/a\nb"]
    pages = spark.createDataFrame([(i, u, "h", "p") for i, u in enumerate(urls + urls[:5])], "page_id long, url string, host string, path string")
    rules = [(h, p, r.choice(["allow", "block"])) for h in ("net", "a.net", "b.a.net", "x.org", "a..net") for p in ("/", "/a", "/a/", "/a/b")]
    check(pages, rules)
    check(pages, [])
    assert judge_urls(pages.limit(0), spark.createDataFrame(rules, RULE)).count() == 0


def test_null_rules_are_defined(spark):
    pages = spark.createDataFrame([("http://a.net/x",)], "url string")
    rules = spark.createDataFrame([("a.net", None, "block"), ("a.net", "/x", None), (None, None, "allow")], RULE)
    assert judge_urls(pages, rules).first().judged.rule == "a.net"


def test_any_other_column_names(spark):
    pages = spark.createDataFrame([("http://a.net/x", 1, 2, 3, 4)], "url string, judged_ int, url_host_ int, url_won int, `a.b``c` int")
    out = judge_urls(pages, spark.createDataFrame([("a.net", "/", "block")], RULE))
    assert out.columns == [*pages.columns, "judged"] and out.first().judged.verdict == "block"
