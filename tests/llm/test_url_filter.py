from pyspark.sql import functions as F

from headway.llm.url_filter import build_filter, canonical, filter_urls
from tests.llm.helpers import same_rows

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("shop.example.org", "/es/x", "allow")]


def test_longest_rule_wins_then_the_list(spark):
    listed = ["http://www.bad.net:80/a/?utm_source=x&q=2&b=1#top", None, "nothing"]
    cases = [
        ("https://A.Example.org/es/1", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("https://shop.example.org/es/x?y", "shop.example.org", "/es/x", "shop.example.org/es/x", "allow"),
        ("https://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("https://example.org", "example.org", "", None, "allow"),
        ("https://bad.net/a?b=1&q=2", "bad.net", "/a", None, "block"),
        ("https://bad.net/b", "bad.net", "/b", None, "allow"),
        ("x://y://z/p\nq?r", "y:", "//z/p\nq", None, "allow"),
        ("nothing", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], "h") for i, c in enumerate(cases)] * 2, "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = filter_urls(pages, rules, spark.createDataFrame([(u,) for u in listed], "url string"))
    same_rows(found.select("row.page_id", "host", "path", "rule", "verdict"), [(i, *c[1:]) for i, c in enumerate(cases)] * 2)
    nothing = filter_urls(pages, rules.limit(0), spark.createDataFrame([], "url string"))
    assert nothing.filter("verdict <> 'allow' or rule is not null").isEmpty() and nothing.count() == pages.count()
    assert filter_urls(pages.limit(0), rules, pages).count() == 0


def test_filter_knows_every_key_and_few_others(spark):
    import numpy as np

    from headway.llm.url_filter import _place

    words = build_filter(spark.range(20_000).select(F.col("id").cast("string").alias("key")))
    hashes = spark.range(40_000).select(F.xxhash64(F.col("id").cast("string")).alias("h")).toArrow().column("h").to_numpy()
    block, bits = _place(hashes.view(np.uint64), len(words))
    known = ((words[block] & bits) == bits).all(axis=1)
    assert known[:20_000].all()
    assert known[20_000:].mean() < 0.03


def test_canonical_form(spark):
    urls = spark.createDataFrame([("HTTPS://WWW.a.com:443/X/?ref=1#f",), ("http://a.com/X",)], "url string")
    assert [r[0] for r in urls.select(canonical(F.col("url"))).collect()] == ["a.com/X", "a.com/X"]


def brute_force(url, rules):
    """Host, path, and rule and verdict of the longest rule that fits."""
    before, found, rest = (url or "").partition("://")
    cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut]) if found else ""
    path = rest[cut : min((rest.find(c, cut) for c in "?#" if c in rest[cut:]), default=len(rest))] if found else ""
    fits = [r for r in rules if found and (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, best and best[0] + best[1], best and best[2]


def test_pages_equal_a_search_through_all_rules(spark, folder):
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    rules = [*RULES, ("com", "/fr/", "allow"), ("com", "/de/", "block"), ("net", "", "block")]
    listed = pages.filter("page_id % 7 = 0").select("url")
    found = filter_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), listed)
    unruly = {canonical_url for (canonical_url,) in listed.select(canonical(F.col("url"))).collect()}
    expected = []
    for page_id, url, form in pages.select("page_id", "url", canonical(F.col("url"))).collect():
        host, path, rule, verdict = brute_force(url, rules)
        expected.append((page_id, host, path, rule, verdict or ("block" if host and form in unruly else "allow")))
    same_rows(found.select("row.page_id", "host", "path", "rule", "verdict"), expected)


def test_very_long_hosts_and_paths(spark):
    # Made-up URLs with far more labels and folders than any rule.
    host, path = "a." * 20_000 + "example.org", "/es/" + "x/" * 20_000
    pages = spark.createDataFrame([(1, f"https://{host}{path}"), (2, f"https://{'.' * 20_000}"), (3, "https://b" * 9_000)], "page_id long, url string")
    found = filter_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"), pages.filter("page_id = 2"))
    same_rows(found.select("row.page_id", F.length("host"), F.length("path"), "rule", "verdict"), [
        (1, len(host), len(path), "example.org/es/", "block"), (2, 20_000, 0, None, "block"), (3, len("bhttps:"), 9_000 * 9 - len("https://bhttps:"), None, "allow"),
    ])
