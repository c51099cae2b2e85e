"""All URLs in this module are synthetic test data."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import rows
from tillroll.llm.bloom import bloom_semi_join, split_by_bloom_filter, bloom_anti_join
from tillroll.llm.urls import ALLOW, BLOCK, UrlRule, canonical_url, with_url_verdicts


def make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark):
    rules = [
        UrlRule(ALLOW, "com"),
        UrlRule(BLOCK, "example.com", "/en/"),
        UrlRule(ALLOW, "www.example.com", "/en/"),
    ]
    rules += [UrlRule(ALLOW, "a.test", "/"), UrlRule(BLOCK, "test", "/xy")]
    cases = {
        "https://Blog.EXAMPLE.com/en/1?to=http://x/#f": (
            "blog.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        "https://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "https://example.com/EN/listed": ("example.com", "/EN/listed", "com/", ALLOW),
        "https://example.com?/en/": ("example.com", "", None, ALLOW),
        "https://example.com:8080/en/": ("example.com:8080", "/en/", None, ALLOW),
        "https://a.test/xy": ("a.test", "/xy", "test/xy", BLOCK),
        "https://É.example.org/listed\nline": (
            "É.example.org",
            "/listed\nline",
            None,
            BLOCK,
        ),
        f"x://example.org/{'a/' * 200_000}": (
            "example.org",
            f"/{'a/' * 200_000}",
            None,
            ALLOW,
        ),
        **dict.fromkeys([None, "", "example.com/en/listed"], ("", "", None, ALLOW)),
    }
    blocklist_df = make_pages_df(
        spark, [None, "", *(url for url in cases if url and "listed" in url)] * 2
    )
    verdict_rows = collect_sorted(
        with_url_verdicts(make_pages_df(spark, cases), blocklist_df, rules), "page_id"
    )
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in verdict_rows
    ] == list(cases.values())


def test_equivalent_urls_have_same_canonical_form(spark):
    url_variants = [
        "http://example.org/a?x=1&y=2",
        " HTTPS://me@WWW.Example.org.:443/a/?y=2&utm_source=feed&x=1#top ",
        "https://example.org//a/index.html?&x=1&ref=z&y=2",
    ]
    actual = rows(
        make_pages_df(spark, url_variants).select(canonical_url(F.col("url")))
    )
    assert actual == [("example.org/a?x=1&y=2",)] * 3


@pytest.mark.parametrize(
    ("bits_per_key", "fewest", "most"), [(16, 0, 200), (2, 5000, 45_000)]
)
def test_bloom_filter_has_no_false_negatives_and_join_removes_false_positives(
    spark, bits_per_key, fewest, most
):
    pages_df = spark.range(50_000).selectExpr(
        "id", "concat('https://example.org/', id) AS url"
    )
    blocklist_df = pages_df.filter("id % 10 = 0")
    candidates_df, unmatched_df = split_by_bloom_filter(
        pages_df, blocklist_df, "url", bits_per_key
    )
    assert (
        unmatched_df.filter("id % 10 = 0").isEmpty()
        and fewest <= candidates_df.count() - 5000 <= most
    )
    blocked_df = with_url_verdicts(
        pages_df, blocklist_df, bits_per_key=bits_per_key
    ).filter(F.col("verdict") == BLOCK)
    assert rows(blocked_df, "id") == rows(blocklist_df, "id")


def test_join_keys_match_across_integer_types(spark):
    long_keys_df = spark.range(10)
    int_keys_df = spark.range(3).selectExpr("INT(id) AS id")
    assert (
        bloom_semi_join(long_keys_df, int_keys_df, "id").count(),
        bloom_anti_join(long_keys_df, int_keys_df, "id").count(),
    ) == (3, 7)


def test_handles_duplicate_urls_conflicting_columns_and_empty_input(spark):
    pages_df = make_pages_df(spark, ["http://example.org/"] * 3)
    empty_df = make_pages_df(spark, [])
    verdicts_df = with_url_verdicts(
        with_conflicting_columns(pages_df), with_conflicting_columns(pages_df)
    )
    assert rows(verdicts_df, "verdict") == [(BLOCK,)] * 3
    assert_conflicting_columns_preserved(
        verdicts_df, "host", "rule", "verdict", "canonical_url", "listed"
    )
    assert rows(with_url_verdicts(pages_df, empty_df), "verdict") == [(ALLOW,)] * 3
    assert with_url_verdicts(empty_df, pages_df).collect() == []
