import random

from txnscope.llm.url_rules import UrlRule, judge_urls


def plain_verdict(url, rules):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, tail = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:]
    path = tail[:min([tail.find(c) for c in "?#" if c in tail], default=len(tail))]
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (len(r.host + r.path), len(r.host)), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_verdicts_equal_a_plain_search(spark):
    rng = random.Random(1)
    labels, paths = ["a", "b", "ab", "org", "com"], ["/", "/x/", "/x/y", "/é", ""]
    rules = [UrlRule(".".join(h), p, rng.choice(["allow", "block"])) for h, p in
             {(tuple(rng.choices(labels, k=rng.randint(1, 3))), rng.choice(paths)) for _ in range(60)}]
    urls = [f"http://{'.'.join(rng.choices(labels + ['B', 'a-b'], k=rng.randint(1, 4)))}{rng.choice(paths)}{rng.choice(['', 'z', '?q=://c', '#f'])}"
            for _ in range(600)]
    urls += [None, "", "no scheme", "://", "http://", "http://a\n.org/x/", "x://y://z/p"] + ["http://a.org/x/1"] * 300
    pages = spark.createDataFrame([(i, u, "block") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, spark.createDataFrame(rules)).collect()}
    assert found == {i: plain_verdict(u, rules) for i, u in enumerate(urls)}
    assert judge_urls(pages.where("false"), spark.createDataFrame(rules)).count() == 0
