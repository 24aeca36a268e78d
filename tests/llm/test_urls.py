"""URL filtering tests. All URLs are synthetic."""

import itertools
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from blotter.llm.bloom import BloomFilter
from blotter.llm.urls import canonical_url, apply_url_rules
from tests.llm.support import documents, plan, with_conflicting_columns
from tests.support import evaluate_expression, create_dataframe, rows

RULES = [
    ("test", "/", "allow"),
    ("shop.test", "/es/", "block"),
    ("shop.test", "/es/é", "allow"),
    ("a.shop.test", "/e", "allow"),
    ("invalid", "", "block"),
]
HOSTS = [
    "shop.test",
    "A.Shop.TEST",
    "b.a.shop.test",
    "myshop.test",
    "test",
    "shop.test:80",
    "É.invalid",
    "",
    "..test",
]
PATHS = [
    "",
    "/",
    "/es",
    "/es/",
    "/es/é1",
    "/ES/",
    "/en?to=/es/",
    "#/es/",
    "?x=http://shop.test/es/",
    "/es/\n" * 3000,
]
URLS = [f"https://{host}{path}" for host, path in itertools.product(HOSTS, PATHS)] + [
    None,
    "",
    "shop.test/es/",
    "://",
]


def pages(spark, urls, ids=None):
    return documents(spark, urls, ids).toDF("page_id", "url")


def make_rules_df(spark, rules):
    return spark.createDataFrame(rules, "host string, path string, verdict string")


def plain_verdict(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    host_rules = [rule for rule in RULES if f".{host}".endswith(f".{rule[0]}")]
    matches = [
        (rule_host + prefix, verdict)
        for rule_host, prefix, verdict in host_rules
        if path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(
            matches, key=lambda rule: (len(rule[0]), rule[1]), default=(None, "allow")
        ),
        False,
    )


def test_longest_matching_rule_applies_and_ties_resolve_to_block(spark, monkeypatch):
    """Disable lineage truncation so that the query plan shows every step."""
    monkeypatch.setattr("blotter.llm.urls.cut_lineage", lambda df: df)
    verdicts_df = apply_url_rules(
        with_conflicting_columns(pages(spark, URLS), "host", "rule", "key", "page"),
        make_rules_df(spark, RULES * 2),
    )
    assert rows(verdicts_df) == [
        (page_id, *plain_verdict(url)) for page_id, url in enumerate(URLS)
    ]
    assert plain_verdict("http://a.shop.test/es/")[2:4] == ("shop.test/es/", "block")
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan(verdicts_df))


def test_exact_join_removes_false_positives_from_saturated_bloom_filter(
    spark, tiny_limits
):
    urls = [
        f"http://www.site.example/{page_id}/?utm_source=feed" for page_id in range(400)
    ] + URLS
    blocklist_df = spark.range(0, 20_000, 2).selectExpr(
        "concat('https://site.example/', id) AS url"
    )
    verdicts = rows(
        apply_url_rules(
            pages(spark, urls),
            make_rules_df(spark, RULES),
            blocklist_df,
            bits_per_key=0.1,
        )
    )
    assert [row[3:] for row in verdicts[:400]] == [
        (None, "block", True),
        (None, "allow", False),
    ] * 200
    assert [row[1:] for row in verdicts[400:]] == list(map(plain_verdict, URLS))


def test_hot_urls_get_verdicts_via_broadcast_join(spark, tiny_limits):
    urls = ["http://shop.test/es/hot", None] * 50 + URLS
    verdicts_df = apply_url_rules(pages(spark, urls), make_rules_df(spark, RULES))
    assert rows(verdicts_df) == [
        (page_id, *plain_verdict(url)) for page_id, url in enumerate(urls)
    ]
    assert "BroadcastHashJoin" in plan(verdicts_df) and "SortMergeJoin" in plan(
        verdicts_df
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BloomFilter.of(spark.range(20_000), "id")
    hit_counts = (
        bloom.possible_hits(spark.range(220_000), "id")
        .agg(F.count_if(F.col("id") < 20_000), F.count("*"))
        .first()
    )
    assert hit_counts[0] == 20_000 and hit_counts[1] < 20_000 + 0.003 * 200_000


def test_equivalent_urls_share_canonical_form(spark):
    equivalent_urls = [
        "http://WWW.Site.example:80/a/?b=2&utm_x=1&a=1#top",
        "https://me@site.example./a?a=1&&b=2",
    ]
    distinct_urls = [
        "http://site.example/A?a=1&b=2",
        "http://site.example:8080/a?a=1&b=2",
        "http://site.example/a",
        None,
    ]
    canonical = evaluate_expression(
        spark, canonical_url(F.col("text")), equivalent_urls + distinct_urls
    )
    assert {canonical[url] for url in equivalent_urls} == {
        "site.example/a?a=1&b=2"
    } and len(set(canonical.values())) == 5


def test_rules_override_blocklist_and_edge_case_rows_get_verdicts(spark):
    urls = [
        "http://shop.test/x",
        "http://shop.test/x",
        "http://a.invalid",
        "http://a.invalid",
    ]
    rules_df = make_rules_df(
        spark,
        [
            RULES[0],
            ("INVALID", None, "block"),
            ("invalid", "", "allow"),
            (None, "/", "block"),
        ],
    )
    verdicts_df = apply_url_rules(
        pages(spark, urls, [1, 1, 1, None]),
        rules_df,
        create_dataframe(spark, url=[urls[0], None, ""]),
    )
    allowed = ("test/", "allow", True)
    blocked = ("invalid", "block", False)
    assert rows(verdicts_df.drop("host", "path")) == [
        (None, *blocked),
        (1, *blocked),
        (1, *allowed),
        (1, *allowed),
    ]


def test_handles_empty_tables_and_rejects_unknown_verdict(spark):
    assert rows(apply_url_rules(pages(spark, []), make_rules_df(spark, RULES))) == []
    assert rows(
        apply_url_rules(pages(spark, URLS[:1]), make_rules_df(spark, [])),
        "rule",
        "verdict",
    ) == [(None, "allow")]
    with pytest.raises(PySparkException, match="allow or block"):
        apply_url_rules(
            pages(spark, URLS), make_rules_df(spark, [("test", "/", "maybe")])
        )
