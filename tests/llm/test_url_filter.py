"""Verdicts on addresses against a plain check of every rule, and against DuckDB."""

import pytest

from marketlens.llm import url_filter
from marketlens.llm.url_filter import PAGE_VERDICTS_SQL, SITE_RULES, judge_addresses, rule_table
from tests.compare import duck_rows, spark_rows
from tests.conftest import data_dir

# Addresses made up for the test.
URLS = [
    None, "", "no scheme.org/x", "http://", "http://org", "http://org/", "http://ORG/x", "https://a.b.example.org/es/", "https://example.org/es?x=/de/",
    "http://notexample.org/es/1", "http://example.org/en/17#top", "http://example.org/en/2", "http://example.com/fr/", "http://com/de/x?y",
    "http://x.com/en/", "http://x.com.net/fr/", "ftp://u@x.ORG:21/en/1", "http://.org/a", "http://org./a", "a://b://c.org/", "http:///fr/",
    "http://\u00c9.com/fr/", "x\ny://z.org/a\nb#c", "http://" + "a." * 200 + "org/" + "p/" * 500,
]


def plain_verdict(url, rules, default="allow"):
    rest = url.partition("://")[2] if url else ""
    rest = min((rest.partition(c)[0] for c in "?#"), key=len)
    host, slash, path = rest.partition("/")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in rules if None not in r and ("." + host).endswith("." + r[0]) and (slash + path).startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[0] + r[1], r[2]), default=None)
    return (host, slash + path, best[0] + best[1], best[2]) if best else (host, slash + path, None, default)


@pytest.mark.parametrize("broadcast_rules", [100, 0])
def test_equals_plain_check(spark, broadcast_rules):
    rules = [*SITE_RULES, ("org", "/", "block"), ("b.example.org", "", "allow"), ("c.org", "/", "block"), (None, "/", "block")]
    pages = [(i, u) for i, u in enumerate(URLS)] + [(None, URLS[7]), (5, URLS[5]), (5, URLS[5])]
    df = spark.createDataFrame([(i, u, "clash") for i, u in pages], "page_id long, url string, rule string")
    got = judge_addresses(df, spark.createDataFrame(rules, "host string, path string, verdict string"), broadcast_rules=broadcast_rules).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, got), key=key) == sorted(((i, *plain_verdict(u, rules)) for i, u in pages), key=key)


def test_without_rules_or_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    rules = rule_table(spark, SITE_RULES)
    assert judge_addresses(pages.limit(0), rules).count() == 0
    assert [tuple(r) for r in judge_addresses(pages, rules.limit(0), "block").collect()] == [(1, "a.org", "/", None, "block")]


def test_pages_match_duckdb(spark):
    import duckdb

    root = data_dir("sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM '{root}/pages.parquet'")
    assert spark_rows(url_filter.run_url_filter(spark, root)) == duck_rows(con, PAGE_VERDICTS_SQL)
