"""Tests for URL rule matching against a brute-force reference. All hosts are synthetic."""

import random

from pyspark.sql import functions as F

from marketlens.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from tests.llm import plain
from tests.llm.samples import CLASHING_NAMES, make_df, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string"


def test_hash_prefix_collisions_do_not_cause_false_matches(spark, any_join):
    rng = random.Random(3)

    def generate_host_and_path(max_labels, max_chars):
        host = ".".join(
            [*rng.choices(["a", "b", "ab"], k=rng.randint(0, max_labels)), "test"]
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_chars)))

    rules = [
        (*generate_host_and_path(3, 4), rng.choice([ALLOW, BLOCK])) for _ in range(300)
    ]
    rules = [rule for rule in rules if len(rule[0] + rule[1]) > 8]
    urls = ["https://" + "".join(generate_host_and_path(4, 6)) for _ in range(600)] + [
        "http://a.b.test/xy"
    ] * 300
    pages_df = with_clashing_columns(make_df(spark, enumerate(urls), PAGES_SCHEMA))
    result_df = apply_url_rules(
        pages_df, make_df(spark, rules, RULE_SCHEMA), prefix_bytes=1
    )
    rows = result_df.orderBy("page_id").collect()
    assert [row[-4:] for row in rows] == [plain.url_verdict(url, rules) for url in urls]
    assert all(rows[0][name] == 7 for name in CLASHING_NAMES)


def test_handles_duplicate_conflicting_and_incomplete_rules(spark):
    rules = [
        *[("A.Test", None, ALLOW), ("a.test", "/tie", ALLOW), ("a.test", "/tie", BLOCK)]
        * 2,
        *[(None, "/", ALLOW), ("", "", ALLOW), ("b.test", "/", None)],
    ]
    urls = ["http://x.a.test", "http://a.test/tied", "http://b.test/", None]
    pages_df = make_df(spark, enumerate(urls), PAGES_SCHEMA).withColumn(
        "rule", F.lit(5)
    )
    result_df = apply_url_rules(
        pages_df, make_df(spark, rules, RULE_SCHEMA), default="review"
    )
    assert result_df.orderBy("page_id").select("rule", "verdict").collect() == [
        ("a.test", ALLOW),
        ("a.test/tie", BLOCK),
        (None, "review"),
        (None, "review"),
    ]


def test_empty_rules_return_default_verdict(spark):
    result_df = apply_url_rules(
        make_df(spark, [(1, "http://a.test/")], PAGES_SCHEMA),
        make_df(spark, [], RULE_SCHEMA),
    )
    assert result_df.collect() == [(1, "http://a.test/", "a.test", "/", None, ALLOW)]
