"""URL rules against a plain scan of the rule list; URLs and rules are made up for the tests."""

import random

from pyspark.sql import functions as F

from expworks.llm.url_filter import BloomCascade, judge_urls


def test_cascade_is_exact_for_every_key_of_the_corpus(spark):
    keys = spark.range(60000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = keys.filter(F.expr("cast(substr(key, 2) as int) % 50 = 7"))
    cascade = BloomCascade.build(listed, keys, 60000)
    assert len(cascade.levels) > 1
    told = keys.filter(cascade.contains(F.col("key")))
    assert told.count() == listed.count() == told.intersect(listed).count()


def brute_force(url, rules):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fit = []
    for rule, verdict in rules:
        h, p = rule[:rule.index("/")], rule[rule.index("/"):]
        if (host == h or host.endswith("." + h)) and path.startswith(p):
            fit.append((len(rule), len(h), verdict, rule))
    best = max(fit, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def test_rules_equal_brute_force(spark):
    pick = random.Random(3).choice
    rules = [("net/", "block"), ("a.net/en/", "allow"), ("a.b.org/", "block"), ("org/fr/", "allow"), ("x.org/e", "block"), ("x.org/e", "allow")]
    urls = [None, "", "no scheme", "http://", "http://NET", "http://a.net/en", "http://a.net/en/", "ftp://É.net/?q=://b.org/"]
    urls += [f"{pick(['http', 'https'])}://{pick(['', 'w.', 'A.'])}{pick(['a.net', 'bnet', 'a.b.org', 'x.org', 'net', 'x.org:80'])}"
             f"{pick(['', '/', '/en/', '/fr/q', '/e', '/E'])}{pick(['', '?a=/en/', '#top'])}" for _ in range(300)]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, key string")
    got = judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string")).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [brute_force(u, rules) for u in urls]
    assert all(r.key == "own" for r in got)


def test_empty_tables(spark):
    rules = spark.createDataFrame([], "rule string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert [(r.rule, r.verdict) for r in judge_urls(pages, rules).collect()] == [(None, "allow")]
    some = spark.createDataFrame([("net/", "block")], "rule string, verdict string")
    assert judge_urls(pages.limit(0), some).collect() == []
