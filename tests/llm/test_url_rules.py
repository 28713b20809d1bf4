from supplywise.llm.url_rules import RULES, judge_urls


def by_hand(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, rest = rest[:end], rest[end:]
        path = rest[: min([rest.find(c) for c in "?#" if c in rest], default=len(rest))]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    rule, verdict = max(fits)[1:] if fits else (None, "allow")
    return host, path, rule, verdict


def test_matches_every_rule_against_every_url(spark, data_dir):
    urls = [
        None, "", "no scheme", "http://", "http://com/", "HTTP://WWW.Example.COM/en/x?q=/fr/", "http://example.com/en", "http://example.com/en/",
        "http://notexample.com/en/1", "http://a.net/es/", "http://a.net/x/es/", "http://a.net/es", "https://a.net?/es/", "x://y.net/fr/#a://b",
        "http://example.com\n/en/", "http://a.com//en/", "http://example.com/en/\n", "http://com.org/", "http://É.com/",
    ]
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").select("url").union(spark.read.parquet(f"{data_dir}/odd/pages.parquet").select("url"))
    pages = pages.union(spark.createDataFrame([(u,) for u in urls + urls], "url string"))
    rows = judge_urls(pages).collect()
    assert len(rows) == pages.count()
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == by_hand(r.url), r.url
    assert judge_urls(pages.limit(0)).count() == 0


def test_columns_with_the_names_of_results_are_replaced(spark):
    df = spark.createDataFrame([("http://example.com/en/a", "x", 1, "y")], "host string, Verdict string, n int, rule string")
    row = judge_urls(df, url_col="host").first().asDict()
    assert row == {"n": 1, "host": "example.com", "path": "/en/a", "rule": "example.com/en/", "verdict": "block"}


def test_only_rules_are_sent_to_every_task(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").select("page_id", "url")
    plan = judge_urls(pages)._jdf.queryExecution().executedPlan().toString()
    # URLs are on the left of every join with rules.
    assert "BroadcastHashJoin" in plan and "BuildLeft" not in plan
    assert "SortMergeJoin [host" in plan
