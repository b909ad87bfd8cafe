"""Tests for URL filtering with rules and boosted trees. All hosts here are synthetic."""

from collections import Counter
from math import log2
from random import Random

import pytest
from pyspark.sql.functions import col, when

from rowtide.llm.plans import URL_RULES
from rowtide.llm.url_filter import BoostingConfig, filter_urls, lexical_features
from rowtide.llm.urls import extract_host, extract_path
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import WORDS
from tests.llm.frames import make_df_with_extra_columns

PAGE_SCHEMA = "page_id bigint, url string"
SMALL_BOOSTING_CONFIG = BoostingConfig(trees=3)
URL_CASES = [
    (
        "https://WWW.Example.com/en/1?x#y",
        "www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    (
        "https://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "https://awww.example.com/en/",
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("x://net/fr/://com/", "net", "/fr/://com/", "net/fr/", "block"),
    ("http://Ä.net/es/\n", "Ä.net", "/es/\n", "net/es/", "block"),
    ("http://example.com?a=/en/", "example.com", "", None, None),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, None),
    ("example.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
    ("http://long.org/" + "ab/" * 50_000, "long.org", "/" + "ab/" * 50_000, None, None),
]


def test_applies_longest_matching_rule_and_falls_back_to_classifier(spark):
    rows = [
        *enumerate(case[0] for case in URL_CASES),
        (0, URL_CASES[0][0]),
        (None, URL_CASES[0][0]),
    ]
    actual = collect_sorted_rows(
        filter_urls(
            make_df_with_extra_columns(spark, PAGE_SCHEMA, rows),
            URL_RULES,
            boosting=SMALL_BOOSTING_CONFIG,
        )
    )
    assert len(actual) == len(rows)
    for page_id, host, path, rule, verdict, probability, _ in actual:
        case = URL_CASES[page_id or 0]
        assert (host, path, rule) == case[1:4]
        assert verdict == (case[4] or ("block" if probability >= 0.5 else "allow"))


def test_classifier_detects_held_out_spam_from_lexical_features(spark):
    rng = Random(1)

    def make_url(is_spam):
        domain = rng.choice(WORDS)
        path_segment = rng.choice(WORDS)
        tld = rng.choices(["com", "org", "top"], [3, 1, 4] if is_spam else [5, 4, 1])[0]
        if is_spam and rng.random() < 0.6:
            return f"http://{domain}-{rng.randrange(10**5)}.{tld}/{path_segment}"
        n_parameters = rng.randrange(3, 6) if is_spam else rng.randrange(2)
        query = "&".join(
            f"{rng.choice(WORDS)}={rng.randrange(99)}" for _ in range(n_parameters)
        )
        return f"http://{domain}.{tld}/{path_segment}/{rng.randrange(999)}.html?{query}"

    urls_df = make_df(
        spark,
        PAGE_SCHEMA,
        [(page_id, make_url(page_id % 3 == 0)) for page_id in range(900)],
    )
    blocked_label = when(col("page_id") < 600, col("page_id") % 3 == 0)
    predictions_df = filter_urls(
        urls_df,
        blocked=blocked_label,
        boosting=BoostingConfig(trees=5, max_training_rows=400),
    )
    held_out = collect_sorted_rows(
        predictions_df.where("page_id >= 600"), "page_id", "verdict"
    )
    assert (
        sum((verdict == "block") == (page_id % 3 == 0) for page_id, verdict in held_out)
        >= 0.95 * 300
    )


def test_lexical_features(spark):
    url = "http://a-1.b.org/x/y2.html?p=1&q=%20"
    parsed_df = make_df(spark, "url string", [(url,)]).withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    features = parsed_df.withColumns(lexical_features()).first()
    char_probabilities = [count / len(url) for count in Counter(url).values()]
    assert features["entropy"] == pytest.approx(
        -sum(p * log2(p) for p in char_probabilities)
    )
    assert features["digit_ratio"] == pytest.approx(5 / len(url))
    assert [
        features[name] for name in ("host_depth", "path_depth", "parameters", "escapes")
    ] == [3, 2, 2, 1]


def test_allows_all_urls_when_there_are_no_labels(spark):
    assert collect_sorted_rows(
        filter_urls(make_df(spark, PAGE_SCHEMA, [(1, "http://a.org/")])), "verdict"
    ) == [("allow",)]
    assert filter_urls(make_df(spark, PAGE_SCHEMA, []), URL_RULES).isEmpty()
