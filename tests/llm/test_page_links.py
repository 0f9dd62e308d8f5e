"""Which addresses canonical links and redirects connect; pages and links are made up."""

from __future__ import annotations

from salesflow.llm import url_filter

RULES = [url_filter.Rule("block", "bad.example/"), url_filter.Rule("allow", "good.example/")]


def verdicts(spark, pages: list[tuple[str, str | None]]) -> list[str]:
    rows = [(k, url, html) for k, (url, html) in enumerate(pages)]
    found = url_filter.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), RULES).collect()
    return [row["verdict"] for row in sorted(found, key=lambda row: row["page_id"])]


def test_query_strings_tell_pages_apart(spark):
    pages = [
        ("http://a.example/view?id=1", '<link rel="canonical" href="http://bad.example/1">'),
        ("http://a.example/view?id=2", None),
        ("http://a.example/view", None),
        ("http://a.example/view?id=1#top", None),
    ]
    assert verdicts(spark, pages) == ["block", "allow", "allow", "block"]


def test_relative_links_and_refresh_tags_in_any_order(spark):
    bad = '<link rel="canonical" href="http://bad.example/1">'
    pages = [
        ("http://a.example/en/next.html", bad),
        ("http://a.example/en/this.html?id=1", "<link href=next.html rel=canonical>"),
        ("http://a.example/fr/x", """<meta content="0; URL='../en/next.html'" http-equiv="Refresh">"""),
        ("http://b.example/view?id=2&n=1", bad),
        ("http://b.example/view?id=1", '<link rel="canonical" href="?id=2&amp;n=1">'),
        ("http://c.example/", '<base href="http://a.example/en/"><link rel="canonical" href="next.html">'),
        ("http://d.example/", '<meta http-equiv="refresh" content="30"><link rel="next" href="http://bad.example/2">'),
        ("http://e.example/", '<link rel="canonical" href="http://[broken">'),
    ]
    assert verdicts(spark, pages) == ["block"] * 6 + ["allow"] * 2
