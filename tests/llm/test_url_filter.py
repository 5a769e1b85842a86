"""Tests for URL filtering and rule mining. All URLs are synthetic."""

import random
from itertools import combinations

from dayweave.llm.queries import URL_RULES
from dayweave.llm.url_filter import MinedRule, ManualRule, classify_urls, mine_rules
from tests.llm.corpus import create_df, with_conflicting_columns
from tests.support import assert_rows_equal

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def run_url_filter(spark, urls, manual_rules, mined_rules=()):
    return classify_urls(
        with_conflicting_columns(
            create_df(spark, [(url,) for url in urls], "url string")
        ),
        manual_rules,
        mined_rules,
    )


def test_longest_matching_manual_rule_takes_precedence(spark):
    long_path = "/de/" + "x" * 200_000
    cases = [
        (
            "HTTP://M.Example.ORG/es/7?q=/x#y",
            "m.example.org",
            "/es/7",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("://com/de/\n://org/", "com", "/de/\n://org/", "com/de/", "block"),
        ("http://ÉX.com/fr/", "Éx.com", "/fr/", "com/fr/", "allow"),
        (f"http://a.com{long_path}", "a.com", long_path, "com/de/", "block"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    verdicts = run_url_filter(spark, [case[0] for case in cases], URL_RULES)
    assert_rows_equal(verdicts.select("url", "host", "path", "rule", "verdict"), cases)


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [ManualRule("allow", "test", "/"), ManualRule("block", "test", "/")]
    assert run_url_filter(spark, ["http://a.test/"], rules).first().verdict == "block"


def test_mines_jointly_predictive_token_pair_and_blocks_unseen_urls(spark):
    rows = [
        (f"http://{host}.test/{topic}/{i}", (host, topic) == ("casino", "bonus"))
        for host in ("casino", "news")
        for topic in ("bonus", "history")
        for i in range(25)
    ]
    rules = mine_rules(
        create_df(
            spark, [*rows, ("http://casino.test/bonus", None)], LABELLED_URLS_SCHEMA
        ),
        min_support=0.05,
    )
    assert rules == [MinedRule(("host:casino", "path:bonus"), 1.0, 0.25)]

    urls = [
        "http://big-casino7.example/x/BONUS",
        "http://casino.test/other",
        "http://casino.org/bonus",
    ]
    verdicts = (
        run_url_filter(spark, urls, URL_RULES, rules)
        .select("mined_rule", "verdict")
        .collect()
    )
    assert verdicts == [
        ("host:casino path:bonus", "block"),
        (None, "allow"),
        (None, "allow"),
    ]


def test_avoids_combinatorial_explosion_on_frequent_url_with_many_tokens(spark):
    spam_url = "http://spam.test/" + "/".join(map(str, range(60)))
    rules = mine_rules(
        create_df(
            spark,
            [(spam_url, True)] * 40 + [("http://fine.test/", False), (None, True)] * 40,
            LABELLED_URLS_SCHEMA,
        )
    )
    verdicts = run_url_filter(
        spark, [spam_url, "http://fine.test/"], [], rules
    ).collect()
    assert [row.verdict for row in verdicts] == ["block", "allow"]


def test_mines_token_pair_despite_long_template_of_shared_tokens(spark):
    template = "&".join(map(str, range(40)))
    pages = [("hot", "free/spins", True)] * 2 + [
        ("hot", "free", False),
        ("hot", "spins", False),
    ]
    rows = [
        (f"http://{host}.test/{path}?{template}", blocked)
        for host, path, blocked in pages
    ] * 10
    rows += [
        (f"http://calm.test/{path}?{i}", False)
        for path in ("free", "spins")
        for i in range(40)
    ]
    rules = mine_rules(create_df(spark, rows, LABELLED_URLS_SCHEMA))
    assert rules == [MinedRule(("path:free", "path:spins"), 1.0, 20 / 120)]
    assert [
        row.verdict
        for row in run_url_filter(spark, [rows[0][0], rows[2][0]], [], rules).collect()
    ] == ["block", "allow"]


def test_mines_over_a_thousand_single_token_rules(spark):
    spam_url = "http://a.test/" + "/".join(map(str, range(1_100)))
    rules = mine_rules(
        create_df(
            spark,
            [(spam_url, True), ("http://a.test/", False)] * 10,
            LABELLED_URLS_SCHEMA,
        )
    )
    assert rules == sorted(MinedRule((f"path:{i}",), 1.0, 0.5) for i in range(1_100))


def test_mined_rules_match_brute_force(spark):
    rng, examples = random.Random(1), []
    for _ in range(300):
        transaction = {
            item
            for item_group in ["ab", "cde", *"fghijkl"]
            if rng.random() < 0.75
            for item in item_group
        }
        examples.append(
            (
                transaction,
                set("acf") <= transaction
                or set("ghij") <= transaction
                or rng.random() < 0.2,
            )
        )
    expected = {}
    for itemset in (
        frozenset(items)
        for size in range(1, 13)
        for items in combinations("abcdefghijkl", size)
    ):
        labels = [
            blocked for transaction, blocked in examples if itemset <= transaction
        ]
        if (
            sum(labels) >= 10
            and sum(labels) / len(labels) >= 0.95
            and not any(subset < itemset for subset in expected)
        ):
            tokens = tuple(f"path:{item}" for item in sorted(itemset))
            expected[itemset] = MinedRule(
                tokens, sum(labels) / len(labels), sum(labels) / len(examples)
            )
    rows = [
        ("http://a.test/" + "/".join(sorted(transaction)), blocked)
        for transaction, blocked in examples
    ]
    assert max(map(len, expected)) >= 4
    assert sorted(mine_rules(create_df(spark, rows, LABELLED_URLS_SCHEMA))) == sorted(
        expected.values()
    )


def test_empty_input_or_insufficient_support_returns_no_results(spark):
    assert (
        mine_rules(
            create_df(spark, [("http://rare.test/", True)] * 9, LABELLED_URLS_SCHEMA)
        )
        == []
    )
    assert mine_rules(create_df(spark, [], LABELLED_URLS_SCHEMA)) == []
    assert run_url_filter(spark, [], URL_RULES).collect() == []
