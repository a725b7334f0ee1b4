"""Test trie-based URL filtering against a linear scan of the rules."""

from __future__ import annotations

import random

import pytest

from storyhour.llm import queries, url_filter
from storyhour.llm.url_filter import ALLOW, BLOCK, Rule
from tests.llm.support import (
    write_data_folder,
    make_dataframe,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, values

EXPECTED_VERDICTS = {
    "https://a.example.net/en/1?x=/de/": ALLOW,
    "HTTP://A.EXAMPLE.NET/EN/1": BLOCK,
    "http://notexample.net/en/": BLOCK,
    "http://example.net/en": BLOCK,
    "http://example.com/de/#x": BLOCK,
    "http://example.com/de": ALLOW,
    "http://example.com?/de/": ALLOW,
    "x://NET/a://b.org/fr/": BLOCK,
    "http://İ.internet/": ALLOW,
    "http://a.org/fr/\nb": ALLOW,
    "http://a.net": BLOCK,
    "http://me@a.net.:8080/": BLOCK,
    "http://example.net:80/en/": ALLOW,
    "http://" + "a." * 5000 + "net" + "/b" * 5000: BLOCK,
    "example.net/": ALLOW,
    "://": ALLOW,
    "": ALLOW,
    None: ALLOW,
}


def test_rules_match_sql_and_return_expected_verdicts(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, "pages", enumerate(EXPECTED_VERDICTS))
    verdicts_df = queries.url_verdicts(spark, data_dir)
    assert_same_rows(
        verdicts_df.drop("verdict"), run_sql(data_dir, "pages", queries.URL_RULES_SQL)
    )
    assert values(verdicts_df, "page_id", "verdict") == list(
        enumerate(EXPECTED_VERDICTS.values())
    )


def test_longest_matching_rule_takes_precedence(spark):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, "".join(
            rng.choices(["/", "/a", "/ab", "/.a"], k=rng.randint(0, 3))
        )

    def reference_match(host, path):
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        matching_rules.sort(
            key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == BLOCK)
        )
        best_rule = matching_rules[-1] if matching_rules else Rule(BLOCK, "")
        return best_rule.host + best_rule.path or None, best_rule.verdict

    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), *generate_host_and_path()) for _ in range(80)
    ]
    url_parts = [
        (host, path or "/")
        for host, path in (generate_host_and_path() for _ in range(1000))
    ]
    pages_df = make_dataframe(
        spark, "pages", enumerate(f"http://{host}{path}" for host, path in url_parts)
    )
    verdicts_df = url_filter.apply_url_rules(
        with_conflicting_columns(pages_df.union(pages_df)), rules, default=BLOCK
    )
    expected = [
        (page_id, *reference_match(*parts), "mine")
        for page_id, parts in enumerate(url_parts)
        for _ in range(2)
    ]
    assert values(verdicts_df, "page_id", "rule", "verdict", "result") == expected


@pytest.mark.parametrize(
    "rule",
    [
        ("deny", "a"),
        (BLOCK, ""),
        (BLOCK, "a/b"),
        (BLOCK, "a", "b"),
        (BLOCK, "a" * 2**26),
    ],
    ids=["verdict", "no host", "path in host", "relative path", "too large"],
)
def test_rejects_invalid_rules(rule):
    with pytest.raises(ValueError):
        url_filter.build_trie([Rule(*rule)])
