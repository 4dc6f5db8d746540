from collections import Counter

import pytest

from barsignals.llm.bloom import BlockedBloomFilter
from barsignals.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from barsignals.llm.urls import canonicalize_url
from tests.llm.corpora import create_df, with_conflicting_columns


def create_urls_df(spark, urls):
    return with_conflicting_columns(
        create_df(spark, [(url,) for url in urls], "url STRING")
    )


def test_canonical_urls(spark):
    # These URLs and their embedded credentials are synthetic test data.
    expected = {
        "HTTPS://user:secret@WWW.A.test.:443/x//y/./z/../": "a.test/x/y",
        "http://a.test/x?b=2&utm_id=7&a=1#top": "a.test/x?a=1&b=2",
        "http://a.test": "a.test/",
        "http://a.test:8080/../%41%2f%7e%?ref=x": "a.test:8080/A%2F~%",
        "http://awww.test?referee=http://b.test/": "awww.test/?referee=http://b.test/",
        "http:///path": None,
        "a.test/x": None,
        None: None,
    }
    assert (
        dict(
            create_urls_df(spark, expected)
            .selectExpr("url", canonicalize_url("url"))
            .collect()
        )
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(40_000).selectExpr("id", "concat('key', id) AS key")
    bloom = BlockedBloomFilter.of(
        keys.filter("id < 10000"), "key", 10_000, bits_per_key=12
    )
    hits = bloom.probe(keys, "key").filter("possible_hit")
    true_positives, false_positives = hits.selectExpr(
        "count_if(id < 10000)", "count_if(id >= 10000)"
    ).first()
    assert true_positives == 10_000 and 0 < false_positives < 300


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_exact_join_removes_all_false_positives(request, session):
    spark = request.getfixturevalue(session)
    urls = [f"https://a.test/{page_id}" for page_id in [*range(3000), *[0] * 1500]]
    blocklist = [
        f"http://www.a.test/{page_id}/#x" for page_id in [0, *range(0, 6000, 3)]
    ]
    result = classify_urls(
        create_urls_df(spark, urls),
        create_urls_df(spark, [*blocklist, None]),
        bits_per_key=2,
    )
    assert Counter((row.url, row.verdict) for row in result.collect()) == Counter(
        (url, ALLOW if int(url.rpartition("/")[2]) % 3 else BLOCK) for url in urls
    )


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    rules = [
        UrlRule(ALLOW, "org"),
        UrlRule(BLOCK, "a.org", "/es/"),
        UrlRule(ALLOW, "a.org", "/es/"),
    ]
    long_path = "/x" * 5000
    expected = {
        "http://M.A.org/es/1?x#y": ("m.a.org", "/es/1", "a.org/es/", BLOCK),
        "http://a.org/ES/": ("a.org", "/ES/", "org/", ALLOW),
        "http://ba.org/es/": ("ba.org", "/es/", "org/", ALLOW),
        "http://a.org?/es/": ("a.org", "", None, ALLOW),
        "://É.borg/x://a.org/": ("É.borg", "/x://a.org/", None, ALLOW),
        f"http://b.net{long_path}": ("b.net", long_path, None, BLOCK),
        "a.org/es/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    blocklist = create_urls_df(
        spark, ["http://ba.org/es/", f"http://b.net{long_path}", "a.org/es/", None]
    )
    result = classify_urls(create_urls_df(spark, expected), blocklist, rules).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in result
    } == expected


def test_empty_tables(spark):
    single_url_df = create_urls_df(spark, ["http://a.test/"])
    empty_df = create_urls_df(spark, [])
    assert classify_urls(empty_df, single_url_df).collect() == []
    assert [
        row.verdict for row in classify_urls(single_url_df, empty_df).collect()
    ] == [ALLOW]
