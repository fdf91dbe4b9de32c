"""Tests for URL filtering. All URLs are synthetic."""

import math
from collections import Counter

import pytest

from hirelake.llm import queries
from hirelake.llm.queries import URL_RULES
from hirelake.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    filter_urls,
    fit_url_model,
    score_urls,
)
from tests.comparing import assert_same_rows, make_df, get_physical_plan, collect_tuples
from tests.llm.corpus import collect_records, read_sample_table

RULES = [Rule(ALLOW, "good.test", ""), Rule(BLOCK, "bad.test", "")]
ACCEPTED_URLS = [
    f"https://library{number}.good.test/articles/{7 * number}" for number in range(40)
]
REJECTED_URLS = [
    f"http://casino{number}.bad.test/win-cash?bonus={7 * number}"
    for number in range(40)
]


def make_pages_df(spark, urls):
    return make_df(spark, list(enumerate(urls)), "page_id BIGINT, url STRING")


def log_likelihood(url: str, ngrams: Counter, order: int) -> float:
    padded = "\x02" * (order - 1) + url + "\x03"
    total = 0.0
    for end in range(order, len(padded) + 1):
        prob = 1 / 256
        for ngram in (padded[end - length : end] for length in range(1, order + 1)):
            if successor_counts := [
                count
                for seen, count in ngrams.items()
                if seen[:-1] == ngram[:-1] and count
            ]:
                prob = (ngrams[ngram] + len(successor_counts) * prob) / (
                    sum(successor_counts) + len(successor_counts)
                )
        total += math.log(prob)
    return total / (len(url) + 1)


def test_applies_longest_rule_matching_host_and_path(spark):
    expected = [
        (
            "HTTP://WWW.Example.ORG/es/1?a=/b#c",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("x://com/de/y://z\n", "com", "/de/y://z\n", "com/de/", "block"),
        ("https://example.org?x=/", "example.org", "", None, None),
        ("https://É.org:80/", "É.org:80", "/", None, None),
        ("https://cyborg/", "cyborg", "/", None, None),
        ("example.org/es/", "", "", None, None),
        (None, "", "", None, None),
    ]
    assert_same_rows(
        apply_rules(
            make_df(spark, [row[:1] for row in expected], "url STRING"), URL_RULES
        ),
        expected,
    )


def test_scores_match_reference_on_pruned_ngram_counts(spark):
    examples = [(url, ALLOW) for url in ACCEPTED_URLS] + [
        (url, BLOCK) for url in REJECTED_URLS
    ]
    model = fit_url_model(
        make_df(spark, examples, "url STRING, verdict STRING"), order=3, max_grams=150
    )
    ngrams = collect_tuples(model.grams.select("gram", ALLOW, BLOCK))
    allow_counts, block_counts = (
        Counter({row[0]: row[i] for row in ngrams}) for i in (1, 2)
    )
    urls = [
        "",
        "http://casino.test/\n😀",
        "https://library.test/" + "articles/é😀" * 70,
    ]
    expected = {
        url: log_likelihood(url, block_counts, 3) - log_likelihood(url, allow_counts, 3)
        for url in urls
    }
    scored = score_urls(make_pages_df(spark, urls).select("url"), model)
    assert len(ngrams) == 150
    assert dict(collect_tuples(scored.select("url", "log_ratio"))) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    ("max_broadcast_grams", "large_lengths"), [(10_000, set()), (60, {2, 3})]
)
def test_model_keeps_all_ngrams_with_or_without_broadcast(
    spark, set_conf, max_broadcast_grams, large_lengths
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [(url, ALLOW) for url in ACCEPTED_URLS] + [
        (url, BLOCK) for url in REJECTED_URLS
    ]
    examples = make_df(spark, rows, "url STRING, verdict STRING")
    model = fit_url_model(
        examples, order=3, min_count=1, max_broadcast_grams=max_broadcast_grams
    )

    ngrams = {ALLOW: Counter(), BLOCK: Counter()}
    for url, verdict in collect_tuples(examples.where("pmod(xxhash64(url), 5) != 0")):
        padded = f"\x02\x02{url}\x03"
        ngrams[verdict].update(
            padded[end - length : end]
            for end in range(3, len(padded) + 1)
            for length in (1, 2, 3)
        )
    urls = [
        "",
        "http://casino.test/\n😀",
        "https://library.test/" + "articles/é😀" * 70,
    ]
    expected = {
        url: log_likelihood(url, ngrams[BLOCK], 3)
        - log_likelihood(url, ngrams[ALLOW], 3)
        for url in urls
    }
    scored = score_urls(make_pages_df(spark, urls).select("url"), model)
    assert model.large_lengths == large_lengths
    assert dict(collect_tuples(scored.select("url", "log_ratio"))) == pytest.approx(
        expected
    )


def test_urls_without_matching_rule_are_classified_by_model(spark):
    unmatched_urls = [
        "https://library.other.test/articles/3",
        "http://casino.other.test/win-cash?bonus=3",
    ]
    edge_cases = [
        unmatched_urls[1],
        None,
        "",
        "http://casino.other.test/" + "win-cash?bonus=" * 20_000,
    ]
    df = make_pages_df(
        spark, unmatched_urls + edge_cases + ACCEPTED_URLS + REJECTED_URLS
    ).selectExpr("*", "1 AS verdict", "2 AS window")
    results = collect_records(filter_urls(df, RULES), "page_id")
    library, casino, duplicate, null, empty, long = (
        row["verdict"] for row in results[:6]
    )
    assert (library, casino, duplicate, long) == (ALLOW, BLOCK, BLOCK, BLOCK)
    assert null == empty and results[3]["url"] is None and results[0]["window"] == 2
    assert [row["verdict"] for row in results[6:]] == [ALLOW] * 40 + [BLOCK] * 40


@pytest.mark.parametrize("known", [[], REJECTED_URLS])
def test_allows_unmatched_urls_when_a_class_has_no_examples(spark, known):
    results = collect_records(
        filter_urls(make_pages_df(spark, ["http://casino.test/", *known]), RULES),
        "page_id",
    )
    assert results[0]["verdict"] == ALLOW


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(make_pages_df(spark, []), RULES).count() == 0


def test_report_classifies_every_page_without_python_udfs(spark, medium_export):
    report = queries.url_filter_results(spark, medium_export)
    rows = collect_records(report, "page_id")
    assert [row["page_id"] for row in rows] == sorted(
        row["page_id"] for row in read_sample_table(medium_export, "pages")
    )
    assert {row["verdict"] for row in rows if row["rule"] is None} == {ALLOW, BLOCK}
    assert not any(
        word in get_physical_plan(report)
        for word in ("Python", "Arrow", "Pandas", "ExistingRDD", "html")
    )
