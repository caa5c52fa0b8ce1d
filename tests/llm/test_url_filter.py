"""Rules and vocabulary of the url filter."""

from __future__ import annotations

from nutrispark.llm.url_filter import judge_urls


def test_verdicts(spark):
    urls = {
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"),
        "http://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://badexample.org/es/1": ("badexample.org", "/es/1", "org/", "allow"),
        "http://porn.example.org/x": ("porn.example.org", "/x", "org/", "allow"),
        "http://x.org": ("x.org", "", None, "allow"), "http://x.com/de/#/fr/": ("x.com", "/de/", "com/de/", "block"),
        "http://x.com/DE/": ("x.com", "/DE/", None, "allow"), "http://com/fr/": ("com", "/fr/", "com/fr/", "allow"),
        "http://xxx.net/": ("xxx.net", "/", None, "block"), "http://xxxl.net/": ("xxxl.net", "/", None, "allow"),
        "http://essex.net/sex": ("essex.net", "/sex", None, "allow"), "http://sex.net/sex": ("sex.net", "/sex", None, "allow"),
        "http://poker.net/free?a": ("poker.net", "/free", None, "block"), "x://h?q/r": ("h", "", None, "allow"),
        "http://a.net/\nb?c": ("a.net", "/\nb", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id bigint, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert got == dict(enumerate(urls.values()))
    assert judge_urls(pages.limit(0)).count() == 0


def test_vocabulary(spark):
    blocked = ["jackpot-slots.net/", "a.net/gambling/bonuses", "cheapest-meds.net", "a.net/buy/cialis?x", "b.net/nudes-webcams", "c.net/pornography",
               "winners.net/lotto", "d.net/discount_pharmacy"]
    allowed = ["loan.net/loans", "bets.net/betting/bet", "a.net/stop-spam", "alphabet.net/winter", "pharmacy.net/opening-hours", "spillsite.net/between",
               "farm.net/cheap"]
    pages = spark.createDataFrame([(i, f"http://{u}") for i, u in enumerate(blocked + allowed)], "page_id bigint, url string")
    got = {r.page_id: r.verdict for r in judge_urls(pages).collect()}
    assert [got[i] for i in range(len(got))] == ["block"] * len(blocked) + ["allow"] * len(allowed)
