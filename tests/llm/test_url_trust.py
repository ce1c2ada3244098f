import pytest

from liftrank.llm.url_trust import Rule, judge_urls, spread_trust

RULES = [Rule("allow", "good.org/"), Rule("block", "good.org/bad/"), Rule("block", "evil.net/")]
SCHEMA = "page_id long, url string, html string, host string, rule string"


def judge(spark, pages, rules=RULES):
    rows = [(i, url, page, "other", "") for i, (url, page) in enumerate(pages)]
    return [r for r in sorted(judge_urls(spark.createDataFrame(rows, SCHEMA), rules).collect(), key=lambda r: r.page_id)]


def test_rules_hosts_and_paths(spark):
    # Made-up addresses.
    got = judge(
        spark,
        [
            ("http://A.Good.ORG/x?y#z", None),
            ("https://good.org/bad/1", ""),
            ("https://notgood.org/", None),
            ("ftp://good.org", None),
            ("evil.net/a", None),
            (None, None),
            ("x://É.evil.net/?u=http://good.org/", None),
        ],
    )
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [
        ("a.good.org", "/x", "good.org/", "allow"),
        ("good.org", "/bad/1", "good.org/bad/", "block"),
        ("notgood.org", "/", None, "allow"),
        ("good.org", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("É.evil.net", "/", "evil.net/", "block"),
    ]


def test_links_carry_trust_and_distrust(spark):
    got = judge(
        spark,
        [
            ("http://good.org/", '<a href="http://friend.com/a">f</a><a href="/own">o</a>'),
            ("http://evil.net/", "<a href='//victim.com'>v</a>"),
            ("http://friend.com/", None),
            ("http://victim.com/", None),
            ("http://farm.com/", '<A class=x HREF=http://evil.net/1>e</A> <a href="http://evil.net/2">'),
        ],
    )
    assert [r.verdict for r in got] == ["allow", "block", "allow", "allow", "block"]
    assert got[2].trust > 0 == got[2].distrust and got[4].distrust > 0 == got[3].distrust


def test_few_blocked_pages_make_a_host_distrusted(spark):
    # Made-up addresses: mostly pages without a rule, and far more allowed pages than blocked ones.
    rules = [Rule("block", "shop.com/ads/"), Rule("block", "news.com/ads/"), Rule("allow", "news.com/en/"), Rule("allow", "good.org/")]
    urls = ["shop.com/ads/1", *["shop.com/x"] * 5, "news.com/ads/1", *["news.com/en/1"] * 2, "news.com/x", *["good.org/"] * 20]
    got = judge(spark, [(f"http://{url}", None) for url in urls], rules)
    assert {r.verdict for r in got if r.host == "shop.com"} == {"block"}
    assert [r.verdict for r in got if r.host == "news.com"] == ["block", "allow", "allow", "allow"]
    assert all(r.distrust > r.trust for r in got if r.host == "shop.com")


def test_scores_match_plain_iteration(spark):
    links = {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1, ("c", "a"): 3, ("d", "c"): 1}
    trust = {"a": 1.0}
    for _ in range(5):
        sent = {h: sum(n for (s, _), n in links.items() if s == h) for h in "abcd"}
        trust = {
            h: 0.85 * sum(trust.get(s, 0) * n / sent[s] for (s, t), n in links.items() if t == h) + 0.15 * (h == "a") for h in "abcd"
        }
    table = spark.createDataFrame([(*k, n) for k, n in links.items()], "host string, to_host string, links long")
    seeds = spark.createDataFrame([("a", 4, 0)], "host string, trust long, distrust long")
    got = {r.host: r.trust for r in spread_trust(seeds, table, rounds=5).collect()}
    assert got == pytest.approx({h: t for h, t in trust.items() if t})


def test_empty_table(spark):
    assert judge(spark, []) == []
