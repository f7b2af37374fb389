"""Tests for URL filtering and rule mining. All hosts and labels are synthetic."""

import random
from itertools import combinations, product

import pytest

from tests.builders import make_df, collect_sorted
from vacancyflow.llm.url_filter import HostRule, MinedRule, filter_urls, mine_rules

LABELLED_SCHEMA = "url string, blocked boolean"
MANY_WORDS = [first + second for first, second in product("abcdefgh", repeat=2)]
HOST_RULES = [
    HostRule("allow", "com"),
    HostRule("block", "example.com", "/en/"),
    HostRule("allow", "www.example.com", "/en/"),
]


def pages(spark, urls):
    return make_df(spark, enumerate(urls), "page_id long, url string").selectExpr(
        "*", "'x' AS host", "'x' AS tokens"
    )


def test_longest_host_rule_takes_precedence_with_mined_rules_as_fallback(spark):
    cases = {
        "https://A.Example.COM/en/1?x=/#y": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/casino": (
            "badexample.com",
            "/en/casino",
            "com/",
            "allow",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=http://b/c": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "x://É.org/\nCasino#z": ("É.org", "/\nCasino", None, "block"),
        "http://a.org/" + "b/" * 50_000: ("a.org", "/" + "b/" * 50_000, None, "allow"),
        "example.com/en/casino": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = filter_urls(
        pages(spark, cases), HOST_RULES, [MinedRule(("path:casino",), 1, 1)]
    ).orderBy("page_id")
    assert [
        (row.host, row.path, row.rule, row.verdict) for row in result_df.collect()
    ] == list(cases.values())
    assert filter_urls(pages(spark, []), [], []).isEmpty()


def test_mining_finds_token_combination_and_generalizes_to_unseen_urls(spark):
    def generate_examples(numbers):
        for host, section, number in product(
            ["free", "news", "casino"], ["pills", "sport", "maps"], numbers
        ):
            yield f"http://{host}.org/{section}/{number}", host == "casino" or (
                host,
                section,
            ) == ("free", "pills")

    rare_rows = [("http://rare.org/", True)] * 9
    null_rows = [(None, True), ("http://news.org/x", None)]
    rules = mine_rules(
        make_df(
            spark,
            [*generate_examples(range(10)), *rare_rows, *null_rows],
            LABELLED_SCHEMA,
        )
    )
    assert [rule[:2] for rule in rules] == [
        (("host:casino",), 1),
        (("host:free", "path:pills"), 1),
    ]
    holdout_df = make_df(spark, list(generate_examples(range(10, 13))), LABELLED_SCHEMA)
    assert set(
        collect_sorted(filter_urls(holdout_df, [], rules), "blocked", "verdict")
    ) == {(True, "block"), (False, "allow")}


def test_mining_matches_brute_force_search(spark):
    rng, vocabulary = random.Random(0), "abcdefghijk"
    token_sets = [
        {token for token in vocabulary if rng.random() < 0.7} for _ in range(150)
    ]
    labels = [
        {"a", "b", "c"} <= token_set or {"j", "k"} <= token_set or rng.random() < 0.1
        for token_set in token_sets
    ]
    expected = {}
    for size in range(1, len(vocabulary) + 1):
        for itemset in map(frozenset, combinations(vocabulary, size)):
            matched = [
                label
                for token_set, label in zip(token_sets, labels)
                if itemset <= token_set
            ]
            if (
                sum(matched) >= 15
                and sum(matched) / len(matched) >= 0.9
                and not any(map(itemset.issuperset, expected))
            ):
                expected[itemset] = (
                    sum(matched) / len(matched),
                    sum(matched) / len(token_sets),
                )

    urls = [
        f"http://site.org/{'/'.join(sorted(token_set))}/{n}"
        for n, token_set in enumerate(token_sets)
    ]
    rules = mine_rules(
        make_df(spark, zip(urls, labels), LABELLED_SCHEMA), min_support=0.1
    )
    assert frozenset("abc") in expected and frozenset("jk") in expected
    assert {
        frozenset(token.removeprefix("path:") for token in rule.tokens): rule[1:]
        for rule in rules
    } == expected


def test_mining_finds_combination_among_many_higher_confidence_tokens(spark):
    blocked = [
        (f"http://free.org/{'/'.join(MANY_WORDS)}/pills/{n}", True) for n in range(5)
    ]
    allowed = [
        (f"http://{prefix}/{n}", False)
        for prefix in ("free.org/maps", "news.org/pills")
        for n in range(5)
    ]
    rules = mine_rules(make_df(spark, blocked + allowed, LABELLED_SCHEMA))
    assert {rule.tokens for rule in rules} == {
        ("host:free", "path:pills"),
        *((f"path:{w}",) for w in MANY_WORDS),
    }


def test_always_cooccurring_tokens_are_merged_into_one_rule(spark):
    first_half = "/".join(MANY_WORDS[:32])
    second_half = "/".join(MANY_WORDS[32:])
    path_labels = {
        f"{first_half}/{second_half}": True,
        first_half: False,
        second_half: False,
    }
    examples = [
        (f"http://a.org/{path}/{n}", label)
        for path, label in path_labels.items()
        for n in range(5)
    ]
    # The two token groups and the label form seven itemsets. The host, alone and with the label, adds two more.
    rules = mine_rules(make_df(spark, examples, LABELLED_SCHEMA), max_combinations=9)
    token_groups = (
        "|".join(f"path:{word}" for word in words)
        for words in (MANY_WORDS[:32], MANY_WORDS[32:])
    )
    assert rules == [MinedRule(tuple(token_groups), 1, 1 / 3)]


def test_rule_matches_any_token_in_cooccurring_group(spark):
    prefix_labels = {
        "free.org/cheap-pills": True,
        "free.org/maps": False,
        "news.org/cheap-pills": False,
    }
    examples = [
        (f"http://{prefix}/{n}", label)
        for prefix, label in prefix_labels.items()
        for n in range(5)
    ]
    cases = {
        "free.org/pills/1": "block",
        "free.org/cheap": "block",
        "news.org/cheap/pills": "allow",
    }
    pages_df = pages(spark, [f"http://{host_path}" for host_path in [*cases] * 2])
    result_df = filter_urls(
        pages_df, [], mine_rules(make_df(spark, examples, LABELLED_SCHEMA))
    ).orderBy("page_id")
    assert [row.verdict for row in result_df.collect()] == [*cases.values()] * 2


def test_block_takes_precedence_among_equal_length_host_rules(spark):
    rules = [HostRule("allow", "a.org", "/"), HostRule("block", "org", "/x/")]
    for ordered_rules in (rules, rules[::-1]):
        assert collect_sorted(
            filter_urls(pages(spark, ["http://a.org/x/"]), ordered_rules, []), "verdict"
        ) == [("block",)]


def test_exceeding_max_combinations_raises_instead_of_truncating(spark):
    paths = ["/".join(MANY_WORDS[:length]) for length in range(1, 50)]
    examples = [
        (f"http://a.org/{path}/{int(label)}", label)
        for path in paths
        for label in (False, True)
    ]
    with pytest.raises(ValueError, match="raise min_support"):
        mine_rules(make_df(spark, examples, LABELLED_SCHEMA), max_combinations=1000)


def test_mining_returns_no_rules_without_positive_labels(spark):
    assert mine_rules(make_df(spark, [], LABELLED_SCHEMA)) == []
    assert (
        mine_rules(
            make_df(
                spark, [(f"http://a.org/{n}", False) for n in range(5)], LABELLED_SCHEMA
            )
        )
        == []
    )
