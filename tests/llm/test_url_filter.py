"""All URLs in this module are fake test data."""

import random
import re
from collections import Counter
from itertools import combinations

from passagemill.llm.queries import SITE_LIST
from passagemill.llm.url_filter import apply_url_rules, apply_site_list, mine_url_rules
from tests.llm.corpora import create_documents_df, sort_rows
from tests.support import create_df, collect_sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string"
SITES_SCHEMA = "host string, path string, verdict string"
LABELS_SCHEMA = "url string, verdict string"


def create_sites_df(spark, *extra_entries):
    return create_df(
        spark,
        [*(tuple(entry.values()) for entry in SITE_LIST), *extra_entries],
        SITES_SCHEMA,
    )


def test_site_list_uses_longest_match(spark):
    long_host = "a." * 50_000 + "com"
    cases = [
        ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", "block"),
        (
            "https://M.Example.COM/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "://a.www.example.com/en/?q",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/#/en/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, None),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, None),
        ("://net/es/\nx://com/", "net", "/es/\nx://com/", "net/es/", "block"),
        ("http://É.net/fr", "É.net", "/fr", None, None),
        (f"http://{long_host}/", long_host, "/", "com/", "allow"),
        ("http://tie.test", "tie.test", "", "tie.test", "block"),
        ("example.com/en/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    expected = [(i, *case) for i, case in enumerate(cases)]
    expected += [expected[0], (None, *cases[1]), (0, *cases[2])]
    entries = [
        ("TIE.test", None, "allow"),
        ("tie.test", "", "block"),
        (None, "/", "block"),
    ]
    pages_df = create_documents_df(spark, [row[:2] for row in expected], PAGES_SCHEMA)
    assert collect_sorted_tuples(
        apply_site_list(pages_df, create_sites_df(spark, *entries))
    ) == sort_rows(expected)


def test_mined_rules_are_minimal_high_confidence_itemsets(spark):
    rng, labels = random.Random(0), []
    for i in range(600):
        host, path = rng.sample(["win", "news", "shop", "free"], 2), rng.choice(
            ["cash", "help"]
        )
        should_block = ("win" in host and path == "cash") or {"free", "shop"} == set(
            host
        )
        verdict = "block" if should_block != (rng.random() < 0.03) else "allow"
        labels.append((f"http://{'-'.join(host)}.test/{path}/{i}", verdict))

    total_counts = Counter()
    blocked_counts = Counter()
    for url, verdict in labels:
        *host, path = re.findall("[a-z]+", url)[1:]
        tokens = sorted([*(f"host:{word}" for word in host), f"path:{path}"])
        subsets = [
            subset for size in (1, 2, 3) for subset in combinations(tokens, size)
        ]
        total_counts.update(subsets)
        blocked_counts.update(subsets if verdict == "block" else [])
    confident_rules = [
        rule
        for rule, n in blocked_counts.items()
        if n >= 5 and n / total_counts[rule] >= 0.9
    ]
    minimal_rules = [
        rule
        for rule in confident_rules
        if not any(set(other) < set(rule) for other in confident_rules)
    ]

    edge_case_labels = [labels[0]] * 300 + [
        (None, "block"),
        ("http://win.test/cash", None),
    ]
    rules_df = mine_url_rules(
        create_df(spark, labels + edge_case_labels, LABELS_SCHEMA)
    )
    assert len(minimal_rules) == 2
    assert collect_sorted_tuples(rules_df, "tokens", "support", "confidence") == sorted(
        (list(rule), blocked_counts[rule], blocked_counts[rule] / total_counts[rule])
        for rule in minimal_rules
    )

    urls = ["http://win.org/cash", "http://win.org/help", "http://win.com/cash", None]
    urls.append(f"http://win.org/{'/'.join(chr(0x4E00 + i) for i in range(5000))}/cash")
    site_verdicts_df = apply_site_list(
        create_documents_df(spark, list(enumerate(urls)) * 2, PAGES_SCHEMA),
        create_sites_df(spark),
    )
    assert collect_sorted_tuples(
        apply_url_rules(site_verdicts_df, rules_df), "page_id", "verdict", "mined_rule"
    )[::2] == [
        (0, "block", "host:win path:cash"),
        (1, "allow", None),
        (2, "allow", None),
        (3, "allow", None),
        (4, "block", "host:win path:cash"),
    ]


def test_mining_includes_last_token_of_long_frequent_url(spark):
    words = [chr(0x4E00 + i) for i in range(40)]
    labels = [(f"http://a.test/{'/'.join(words)}/{i}", "block") for i in range(6)]
    labels += [(f"http://a.test/{'/'.join(words[:-1])}/{i}", "allow") for i in range(6)]
    rules_df = mine_url_rules(create_df(spark, labels, LABELS_SCHEMA))
    assert collect_sorted_tuples(rules_df, "tokens") == [([f"path:{words[-1]}"],)]


def test_distant_tokens_form_rule_with_support_from_short_and_long_urls(spark):
    filler = "/".join(chr(0x4E00 + i) for i in range(11))

    def make_labeled_urls(words, n_short, n_long, verdict):
        paths = ["/".join(words)] * n_short + [f"/{filler}/".join(words)] * n_long
        return [(f"http://a.test/{path}/{i}", verdict) for i, path in enumerate(paths)]

    labels = []
    for words, n_short, n_long in [
        ("abc", 0, 5),
        ("de", 2, 3),
        ("fg", 3, 2),
        ("hi", 1, 3),
    ]:
        labels += make_labeled_urls(words, n_short, n_long, "block")
        for subset in combinations(words, len(words) - 1):
            labels += make_labeled_urls([*subset, "z"], 2, 2, "allow")
    assert collect_sorted_tuples(
        mine_url_rules(create_df(spark, labels, LABELS_SCHEMA)), "tokens", "support"
    ) == [([f"path:{word}" for word in words], 5) for words in ("abc", "de", "fg")]


def test_empty_site_list_and_rules_allow_all_pages(spark):
    pages_df = create_documents_df(spark, [(1, "http://example.com/en/")], PAGES_SCHEMA)
    site_verdicts_df = apply_site_list(pages_df, create_df(spark, [], SITES_SCHEMA))
    rules_df = mine_url_rules(site_verdicts_df)
    assert collect_sorted_tuples(
        apply_url_rules(site_verdicts_df, rules_df), "rule", "verdict"
    ) == [(None, "allow")]
    assert (
        apply_url_rules(
            apply_site_list(pages_df.limit(0), create_sites_df(spark)), rules_df
        ).count()
        == 0
    )
