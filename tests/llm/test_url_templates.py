"""Explicit URL rules take precedence, and the template tree generalises labels to unmatched URLs."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedloom.llm.queries import URL_RULES, url_verdicts
from feedloom.llm.url_templates import classify_urls
from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_df, read_sample_rows


def reference_rule_match(url: str | None) -> tuple[str, str, str | None, str | None]:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    longest_match = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return (
        host,
        path,
        longest_match and longest_match.name,
        longest_match and longest_match.verdict,
    )


def make_labelled_df(spark, rows):
    urls, labels = ([row[i] for row in rows] for i in (0, 1))
    conflicting_columns = {
        name: pa.array([name] * len(rows), pa.string())
        for name in ("HOST", "segments", "others", "a.b")
    }
    return make_df(
        spark,
        url=pa.array(urls, pa.string()),
        bad=pa.array(labels, pa.bool_()),
        **conflicting_columns,
    )


def test_sample_verdicts_follow_rules_and_block_spam_hosts(spark, sample_dir):
    verdicts = {row.page_id: row for row in url_verdicts(spark, sample_dir).collect()}
    pages = read_sample_rows(sample_dir, "pages")
    assert len(verdicts) == len(pages)
    for page in pages:
        row, (*match_fields, verdict) = verdicts[page["page_id"]], reference_rule_match(
            page["url"]
        )
        assert [row.host, row.path, row.rule] == match_fields
        assert row.verdict == (verdict or ("block" if row.purity >= 0.8 else "allow"))
        assert (
            row.purity > 0.1
            if "casino" in row.host
            else row.purity < 0.1 or "-" in row.host
        )


def test_classifies_edge_case_urls(spark):
    urls = [
        None,
        "",
        "no scheme/net/",
        "://",
        "http://net",
        "http://net/",
        "http://planet/",
        "ftp://a.net?x=/en/",
    ]
    urls += [
        "HTTP://WWW.Example.NET/en/x#y",
        "http://example.net/EN/",
        "http://É.org/fr/a\nb?u=http://c.net/",
    ] * 2
    classified_df = classify_urls(
        make_labelled_df(spark, [(url, None) for url in urls]), F.col("bad"), URL_RULES
    )
    assert classified_df.columns[:5] == ["url", "bad", "segments", "others", "a.b"]
    rows = classified_df.collect()
    assert len(rows) == len(urls)
    for row in rows:
        *match_fields, verdict = reference_rule_match(row.url)
        assert [row.host, row.path, row.rule, row.verdict, row.segments] == [
            *match_fields,
            verdict or "allow",
            "segments",
        ]


def test_merges_similar_branches_and_blocks_high_purity_templates(spark):
    sections = ("news", "sport", "arts")
    rows = [
        (f"http://a.example/{section}/{n}.html", n == 0)
        for section in sections
        for n in range(20)
    ]
    rows += [(f"http://a.example/tag/word{n}/page", True) for n in range(30)]
    rows += [("http://b.example/tag/once", True)]
    unseen_paths = ["tag/unseen/page", "weather/7", "a/b/c/d/e/f"]
    classified_df = classify_urls(
        make_labelled_df(
            spark, rows + [(f"http://a.example/{path}", None) for path in unseen_paths]
        ),
        F.col("bad"),
    )

    assert collect_sorted_rows(
        classified_df.filter("bad IS NULL OR host = 'b.example'"),
        "path",
        "template",
        "verdict",
    ) == [
        ("/a/b/c/d/e/f", "/*/*/*/*/*/*", "allow"),
        ("/tag/once", "/*/*", "allow"),
        ("/tag/unseen/page", "/tag/*/page", "block"),
        ("/weather/7", "/*/{number}", "allow"),
    ]
    assert set(
        collect_sorted_rows(classified_df.filter("path LIKE '%.html'"), "template")
    ) == {("/*/{number}",)}
    host_rate = (33 + 4 * 0.1) / (90 + 4)
    assert classified_df.filter(
        "path = '/tag/unseen/page'"
    ).first().purity == pytest.approx((30 + 4 * host_rate) / 34)


def test_splits_branches_at_any_depth(spark):
    rows = [
        (f"http://a.example/a/b/c/d/{section}/{n}", section == "spam")
        for section in ("spam", "docs")
        for n in range(30)
    ]
    rows += [
        ("http://a.example/", False),
        ("http://a.example/a/b", False),
        ("http://b.example" + "/x" * 500, False),
    ]
    classified_df = classify_urls(make_labelled_df(spark, rows), F.col("bad"))
    assert collect_sorted_rows(
        classified_df.groupBy("template", "verdict").count()
    ) == [
        ("/", "allow", 1),
        ("/*" * 500, "allow", 1),
        ("/a/b", "allow", 1),
        ("/a/b/c/d/*/{number}", "allow", 30),
        ("/a/b/c/d/spam/{number}", "block", 30),
    ]


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(make_labelled_df(spark, []), F.col("bad")).count() == 0
