import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import create_df, with_conflicting_columns
from tillbook.llm.bloom import BlockedBloomFilter
from tillbook.llm.url_filter import canonical_url, classify_urls

RULES = [
    ("com", "/", "allow"),
    ("Example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/es/", "block"),
    ("a.test", "/bc", "block"),
    ("test", "/bcde", "allow"),
    ("torn.test", "", "allow"),
    ("torn.test", "", "block"),
    (None, "/", "block"),
]
BLOCKLIST = [
    "http://spam.example.org/buy?b=2&a=1",
    "https://listed.com/x",
    "no scheme",
    None,
]
# The username and password below are dummy test values.
CASES = [
    ("https://x.com/", "x.com", "/", "com/", "allow"),
    ("https://x.com", "x.com", "", None, "allow"),
    ("https://x.com?to=/en/", "x.com", "", None, "allow"),
    (
        "http://M.EXAMPLE.com/en/a#b?c",
        "m.example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("x://É.net/es/y://z.com/", "É.net", "/es/y://z.com/", "net/es/", "block"),
    ("http://x.net:80/es/", "x.net:80", "/es/", None, "allow"),
    ("http://a.test/bcdef", "a.test", "/bcdef", "a.test/bc", "block"),
    ("http://torn.test", "torn.test", "", "torn.test", "block"),
    ("https://listed.com/x", "listed.com", "/x", "com/", "allow"),
    (
        "ftp://u:p@spam.example.org/buy/?a=1&b=2",
        "u:p@spam.example.org",
        "/buy/",
        None,
        "block",
    ),
    ("http://spam.example.org/buy?a=1", "spam.example.org", "/buy", None, "allow"),
    (
        "://net/es/\n" + "x" * 100_000,
        "net",
        "/es/\n" + "x" * 100_000,
        "net/es/",
        "block",
    ),
    ("no scheme", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def create_url_df(spark, urls):
    return create_df(spark, enumerate(urls), "page_id long, url string")


@pytest.fixture
def rules(spark):
    return create_df(spark, RULES, "host string, path string, verdict string")


def test_classification_matches_expected_verdicts(spark, rules):
    pages = with_conflicting_columns(
        create_url_df(spark, [case[0] for case in CASES] * 2),
        "host",
        "verdict",
        "entry",
    )
    rows = (
        classify_urls(pages, rules, create_url_df(spark, BLOCKLIST * 2))
        .orderBy("page_id")
        .collect()
    )
    assert [
        (row.url, row.host, row.path, row.rule, row.verdict) for row in rows
    ] == CASES * 2
    assert {(row.entry, row["a.b c"]) for row in rows} == {("mine", "mine")}
    assert [row.page_id for row in rows[: len(CASES)] if row.listed] == [11, 12]


@pytest.mark.parametrize("max_filter_bytes", [64, 1 << 20])
def test_join_removes_false_positives_regardless_of_bloom_filter_saturation(
    spark, rules, max_filter_bytes
):
    pages = create_url_df(spark, (f"http://hot.example.org/{n}" for n in range(6000)))
    classified_df = classify_urls(
        pages, rules, pages.filter("page_id % 3 = 0"), max_filter_bytes
    )
    blocked_ids = [
        row.page_id for row in classified_df.filter("verdict = 'block'").collect()
    ]
    assert sorted(blocked_ids) == list(range(0, 6000, 3))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.of(spark.range(20_000), col("id"), 20_000, 1 << 20)
    candidates_df = spark.range(220_000).filter(bloom.might_contain(col("id")))
    assert candidates_df.filter("id < 20000").count() == 20_000
    assert candidates_df.filter("id >= 20000").count() < 0.002 * 200_000


def test_canonicalizes_urls(spark):
    expected_by_url = {
        "HTTPS://WWW.Example.org.:443/A/?utm_source=x&z=1&&gclid=2&b#top": "example.org/A?b&z=1",
        "http://example.org:8080/?utmost=1": "example.org:8080?utmost=1",
        "http://example.org?": "example.org",
        "example.org": None,
    }
    result_df = create_url_df(spark, expected_by_url).select(
        "url", canonical_url(col("url"))
    )
    assert dict(result_df.collect()) == expected_by_url


def test_empty_tables(spark, rules):
    assert (
        classify_urls(
            create_url_df(spark, []), rules, create_url_df(spark, BLOCKLIST)
        ).collect()
        == []
    )
    classified_df = classify_urls(
        create_url_df(spark, BLOCKLIST), rules.limit(0), create_url_df(spark, [])
    )
    assert [(row.rule, row.verdict) for row in classified_df.collect()] == [
        (None, "allow")
    ] * 4
