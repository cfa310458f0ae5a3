"""URL filter: rules against a plain version, and the classifier on held-out URLs, all made up for the tests."""

from __future__ import annotations

import random
import re

from treeline.llm.url_filter import SITE_RULES, judge_urls

SCHEMA = "page_id long, url string, host string, verdict int"
URLS = [
    None, "", "no scheme", "http://", "http://NET", "HTTP://Shop.Example.NET/en/x?y#z", "https://a.example.net/fr/", "x://net/", "x://bnet/",
    "http://example.com/de/1", "http://sub.example.com/de", "http://badexample.com/de/1", "http://a.org/fr/?q", "http://a.org?/fr/", "http://a.org#://net/",
    "http://example.net/en/" + "long/" * 20_000, "http://" + "a." * 20_000 + "net/", "http://näh.org/fr/ü", "a\nb://c.org/fr/\nd",
]


def plain(url):
    """Host, path and rule of one URL."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in SITE_RULES if (host + "/").endswith(r.split("/")[0] + "/") and path.startswith(r[r.index("/") :])]
    fits = [r for r in fits if host == r.split("/")[0] or host.endswith("." + r.split("/")[0])]
    return host, path, max(fits, key=len, default=None)


def rules(spark):
    return spark.createDataFrame(list(SITE_RULES.items()), "rule string, verdict string")


def test_longest_rule_decides(spark):
    rows = [(i, u, "x", 1) for i, u in enumerate(URLS)] + [(0, None, None, None), (None, URLS[5], None, None)]
    got = judge_urls(spark.createDataFrame(rows, SCHEMA), rules(spark)).collect()
    assert len(got) == len(rows)
    for r in got:
        host, path, rule = plain(URLS[5 if r.page_id is None else r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == SITE_RULES[rule] if rule else r.verdict in ("allow", "block")


def test_nothing_to_learn_from_allows_all(spark):
    none = spark.createDataFrame([], "rule string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.net/b", "", 0)], SCHEMA)
    assert [r.verdict for r in judge_urls(pages, none).collect()] == ["allow"]
    assert judge_urls(spark.createDataFrame([], SCHEMA), rules(spark)).count() == 0


def test_classifier_tells_held_out_urls_apart(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(6))
    bad = lambda: f"http://{word()}-{rng.choice(['casino', 'pills'])}.test/{rng.choice(['win', 'buy-now'])}/{word()}"
    good = lambda: f"http://{word()}-{rng.choice(['museum', 'school'])}.test/{rng.choice(['article', 'history'])}/{word()}"
    labelled = [(f(), v) for _ in range(200) for f, v in ((bad, "block"), (good, "allow"))]
    held_out = [(i, (bad, good)[i % 2](), "", 0) for i in range(400)]
    none = spark.createDataFrame([], "rule string, verdict string")
    got = judge_urls(spark.createDataFrame(held_out, SCHEMA), none, spark.createDataFrame(labelled, "url string, verdict string"))
    right = sum(r.verdict == ("block", "allow")[r.page_id % 2] for r in got.collect())
    assert right >= 390
