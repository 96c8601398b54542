from __future__ import annotations

import pytest

from cashlane.llm.url_filter import BLOCK_FROM, RULES, fit_classifier, judge, judged_pages, labelled_examples


@pytest.fixture(scope="module")
def model(spark):
    return fit_classifier(labelled_examples(spark))


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path


def rule_for(host, path):
    fits = [(len(rule), rule, verdict) for verdict, rule in RULES
            if f".{host}".endswith("." + rule.split("/", 1)[0]) and path.startswith("/" + rule.split("/", 1)[1])]
    return max(fits)[1:] if fits else (None, None)


def test_rules_and_parts(spark, model):
    urls = ["http://a.ORG/x", "http://example.org/es/1", "https://www.example.org/en/12?x=1", "http://notexample.org/es/1", "http://org/",
            "http://a.com/fr/", "http://a.com/fr", "http://b.com/de/9#top", "ftp://u?q=http://a.com/de/", "no scheme", "", None,
            "http://É.com\n/de/", "http://x.net", "http://forg/", "://com/de/"]
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string").selectExpr("*", "'x' AS host")
    for r in judge(rows, model).collect():
        host, path = parts(urls[r.page_id])
        assert (r.host, r.path) == (host, path)
        rule, verdict = rule_for(host, path)
        assert r.rule == rule and r.verdict == (verdict or ("block" if r.unwanted >= BLOCK_FROM else "allow"))


def test_unseen_addresses(spark, model):
    """Invented for the test."""
    unwanted = ["http://casino-royal.test/", "http://cheap-pills.test/a", "http://adult-pages.test/", "http://spam-site.test/"]
    wanted = ["http://blog.mountains.test/en/3", "https://www.kindergarten.test/de/1", "http://press.test/fr/20", "http://history-club.test/es/7"]
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(unwanted + wanted)], "page_id long, url string")
    verdicts = [r.verdict for r in judge(rows, model).orderBy("page_id").collect()]
    assert verdicts == ["block"] * 4 + ["allow"] * 4


def test_without_rules_the_model_judges(spark, model):
    rows = spark.createDataFrame([(1, "http://casino-bets.test/"), (2, None)], "page_id long, url string")
    assert [(r.rule, r.verdict) for r in judge(rows, model, rules=()).orderBy("page_id").collect()] == [(None, "block"), (None, "allow")]


def test_sample_pages(spark, odd_dir):
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()}
    rows = judged_pages(spark, odd_dir).collect()
    assert len(rows) == len(pages)
    for r in rows:
        assert (r.host, r.path) == parts(pages[r.page_id]) and r.rule == rule_for(r.host, r.path)[0]
