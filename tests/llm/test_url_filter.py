"""Judging web pages by rules and by combinations of words in their addresses."""

from __future__ import annotations

from ledgerflow.llm import url_filter

RULES = {"org/": "allow", "bad.org/": "block", "ok.bad.org/x/": "allow", "net/ads/": "block"}


def test_hosts_paths_and_the_longest_rule(spark):
    expected = {
        "http://A.Bad.ORG/Q?x=/y": ("a.bad.org", "/Q", "bad.org/", "block"),
        "https://ok.bad.org/x/1#top": ("ok.bad.org", "/x/1", "ok.bad.org/x/", "allow"),
        "https://notbad.org/": ("notbad.org", "/", "org/", "allow"),
        "https://bad.org": ("bad.org", "", None, "allow"),
        "http://É.net/ads/a\nb": ("É.net", "/ads/a\nb", "net/ads/", "block"),
        "http://x.net?u=http://bad.org/": ("x.net", "", None, "allow"),
        "bad.org/no-scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "a", "b") for i, url in enumerate(expected)], "page_id long, url string, Host string, words string")
    judged = url_filter.judge_pages(pages, RULES)
    assert judged.columns == ["page_id", "url", "words", "host", "path", "rule", "verdict"]
    assert {row["url"]: tuple(row)[3:] for row in judged.collect()} == expected
    assert url_filter.judge_pages(pages.limit(0), RULES).count() == 0


def test_mined_combinations_block_pages_without_a_rule(spark):
    urls = [f"http://casino{i % 9}.win.net/ads/{i}" for i in range(90)] + [f"http://news{i % 9}.win.net/play/{i}" for i in range(90)]
    urls += [f"http://site{i}.org/play/{i}" for i in range(90)]
    new = ["http://casino3.win.net/play/1", "http://news3.win.net/play/1", "http://casino3.win.net/play/1"]
    pages = spark.createDataFrame(list(enumerate(urls + new)), "page_id long, url string")
    verdicts = [row["verdict"] for row in url_filter.judge_pages(pages, RULES, min_support=0.02).orderBy("page_id").collect()]
    assert verdicts[:90] == ["block"] * 90 and verdicts[90:270] == ["allow"] * 180
    assert verdicts[270:] == ["block", "allow", "block"]
    words = url_filter.address_words(url_filter.host_of("url"), url_filter.path_of("url"))
    mined = url_filter.mine_blocked_words(pages.distinct().select(words.alias("words"), (url_filter.path_of("url").startswith("/ads/")).alias("blocked")), 0.02, 0.8)
    assert (["path ads"], 1.0) in mined and all(confidence >= 0.8 for _, confidence in mined)
    assert not any("path ads" in combination and len(combination) > 1 for combination, _ in mined)


def test_words_far_into_long_addresses_count(spark):
    # Addresses made up for the test: 24 folders that all pages share, then the telling pair.
    deep = "/".join(f"folder{chr(97 + i)}" for i in range(24))
    telling = [("casino", "bonus", "net/ads"), ("casino", "rules", "org"), ("travel", "bonus", "org")]
    urls = [f"http://site.{start}/{deep}/{a}/{b}/{i}" for a, b, start in telling for i in range(40)]
    new = [f"http://site.com/{deep}/{a}/{b}/1" for a, b in (("casino", "bonus"), ("casino", "rules"), ("travel", "bonus"))]
    pages = spark.createDataFrame(list(enumerate(urls + new)), "page_id long, url string")
    verdicts = [row["verdict"] for row in url_filter.judge_pages(pages, RULES, min_support=0.1).orderBy("page_id").collect()]
    assert verdicts == ["block"] * 40 + ["allow"] * 80 + ["block", "allow", "allow"]
