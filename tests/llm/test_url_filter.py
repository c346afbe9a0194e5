"""Address verdicts against a plain search through all rules."""

from __future__ import annotations

from collections import Counter

import numpy as np

from carepulse.llm import url_filter
from carepulse.llm.batches import text_slabs

RULES = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("org", "/fr/", "allow"), ("b.org", "/é", "block"), ("B.org", "/é", "allow"), ("c.org", "", "block"), ("x.c.org", "/q", "allow")]
BLOCKED = ["http://spam.org/", "http://d.org/page", "no scheme", None]
# Made up for the test: addresses with every odd part that a crawl may hold.
URLS = [None, "", "net/", "http://net", "http://A.NET/en/x?y#z", "ftp://b.a.net/en", "http://xa.net/en/", "http://a.net?/en/", "http://u@b.org:80/é", "http://b.org/éa", "http://b.org/\u00c3",
        "a://b://c.org/q", "http://x.c.org/q1", "http://y.x.c.org/", "http://spam.org/fr/", "http://m.spam.org/de/", "http://d.org/pages", "http://d.org/pag", "http://..net/", "http://" + "a." * 3_000 + "net/" + "p" * 9_000]


def plain_verdict(url: str | None) -> tuple:
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    covers = lambda h, p: host and (host == h or host.endswith("." + h)) and path.startswith(p)
    # "block" comes after "allow", so that it wins between two rules for one address.
    fits = [(len((h + p).encode()), len(h), h.lower() + p, v) for h, p, v in RULES if covers(h.lower(), p)]
    listed = bool(covers("spam.org", "/") or covers("d.org", "/page"))
    best = max(fits, default=None)
    return host, path, best and best[2], best[3] if best else "block" if listed else "allow", listed


def judged(spark, pages, folder):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(pages, rules, spark.createDataFrame([(u,) for u in BLOCKED], "url string"), folder)


def test_verdicts_equal_a_search_through_all_rules(spark, folder):
    rows = [(k if k else None, url, "other", 5) for k, url in enumerate(URLS)] + [(3, URLS[3], "again", 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, key string, row int")
    got = Counter(tuple(r) for r in judged(spark, pages, folder).collect())
    assert got == Counter((k, *plain_verdict(url)) for k, url, *_ in rows)


def test_a_long_list_is_joined_by_shuffle_with_the_same_result(spark, folder, monkeypatch):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    want = Counter(judged(spark, pages, folder + "-1").collect())
    monkeypatch.setattr(url_filter, "BROADCAST_BYTES", -1)
    assert Counter(judged(spark, pages, folder + "-2").collect()) == want


def test_without_pages_or_without_rules(spark, folder):
    none = spark.createDataFrame([], "page_id long, url string")
    assert judged(spark, none, folder + "-1").count() == 0
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    free = url_filter.judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string"), none, folder + "-2")
    assert {(r.rule, r.verdict) for r in free.collect()} == {(None, "allow")}


def test_filter_lets_every_listed_key_through_and_few_others(spark):
    listed = spark.range(40_000).selectExpr("concat('site', id, '.org/') AS key")
    words = url_filter.build_filter(listed, 40_000)
    import pyarrow as pa

    def passed(first: int) -> int:
        (_, _, text, offsets), = text_slabs(pa.array([f"site{k}.org/" for k in range(first, first + 20_000)]))
        return len(url_filter.possible_hits(words, np.array([1]), 2, text, offsets, np.diff(offsets) - 1)[0])
    assert passed(0) == 20_000 and passed(40_000) < 600
