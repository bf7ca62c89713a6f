"""URL filter on small sets of urls, all made up for the test."""

from tessera.llm.url_filter import filter_urls
from tessera.session import work_root

RULES = [("block", "net/"), ("allow", "good.net/en/"), ("block", "shop.com/tag/a"), ("block", "shop.com/offers/a"),
         ("allow", "shop.com/news/a")]


def _judge(spark, urls):
    work_root(spark)
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {r.page_id: r for r in filter_urls(pages, RULES).collect()}


def test_hosts_paths_and_longest_rules(spark):
    urls = ["https://WWW.Good.NET/en/1?x=/de/", "http://good.net/EN/1", "x://bad.net/#a/b", "http://bad.net", None, "",
            "bad.net/en/", "a://b.net/c://d", "http://notnet/a", "http://net/a\nb?c", "http:///x", "http://ÄB.org:80/ä"]
    got = _judge(spark, urls)
    want = [("www.good.net", "/en/1", "good.net/en/", "allow"), ("good.net", "/EN/1", "net/", "block"),
            ("bad.net", "/", "net/", "block"), ("bad.net", "", None, "allow"), ("", "", None, "allow"),
            ("", "", None, "allow"), ("", "", None, "allow"), ("b.net", "/c://d", "net/", "block"),
            ("notnet", "/a", None, "allow"), ("net", "/a\nb", "net/", "block"), ("", "/x", None, "allow"),
            ("Äb.org:80", "/ä", None, "allow")]
    assert [(r.host, r.path, r.rule, r.verdict) for _, r in sorted(got.items())] == want


def test_templates_extend_the_rules(spark):
    """Half of each branch is judged by a rule, the rest by its template."""
    urls = [f"http://www.shop.com/{branch}/{kind}{i}/page" for branch in ("tag", "offers", "news", "help")
            for kind in "ab" for i in range(40)]
    got = _judge(spark, urls + [None, *urls[:3]])
    assert len(got) == len(urls) + 4
    for i, url in enumerate(urls):
        assert got[i].verdict == ("block" if "/tag/" in url or "/offers/" in url else "allow"), url
    # Branches that are blocked alike are one template, and single pages a wildcard.
    assert got[0].template == got[80].template == "/offers|tag/*/page"
    assert {got[i].rule for i in range(40, 80)} == {None}


def test_empty_tables_give_empty_results(spark):
    assert _judge(spark, []) == {}
