"""Test site rules against a Python reference and mined rules against brute-force itemset counts."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linernotes.llm import queries
from linernotes.llm.url_filter import SiteRule, filter_urls
from linernotes.llm.url_rules import RuleIndex, TokenRule, mine_url_rules, url_tokens
from tests.helpers import to_multiset
from tests.llm.made_up_corpus import (
    ascii_lower,
    table,
    with_conflicting_columns,
    write_corpus,
)

LABELLED_URL_SCHEMA = "url string, verdict string"


def match_site_rule(url):
    parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        rule
        for rule in queries.SITE_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        max(matching_rules, key=lambda rule: len(rule.name), default=None),
    )


def assert_site_rules_match_reference(spark, data_dir):
    pages = pq.read_table(f"{data_dir}/pages.parquet").to_pydict()
    urls = dict(zip(pages["page_id"], pages["url"]))
    verdicts = queries.url_verdicts(spark, data_dir).collect()
    assert sorted(row.page_id for row in verdicts) == sorted(urls)
    for row in verdicts:
        host, path, rule = match_site_rule(urls[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule and rule.name)
        assert row.verdict == (rule.verdict if rule else row.mined_verdict or "allow")


def generate_labelled_urls(seed, n_urls):
    """Yield (url, verdict) pairs, blocking only URLs with both a "free" host and a "prize" path."""
    rng = random.Random(seed)
    for n in range(n_urls):
        host = rng.choice(["free", "news", "shop"])
        path = rng.choice(["prize", "faq", "blog"])
        verdict = "block" if (host, path) == ("free", "prize") else "allow"
        yield f"https://{host}.site{rng.randrange(10**6)}.test/{path}/{n}", verdict


def assert_rules_match_brute_force(labelled_df, **options):
    """Assert that mined rules match brute-force itemset counting and return confidence by rule."""
    examples_df = labelled_df.dropna(subset="verdict").select(
        url_tokens(F.col("url")), "verdict"
    )
    rows = examples_df.collect()
    row_indices_by_token = defaultdict(list)
    for row_index, (tokens, _) in enumerate(rows):
        for token in tokens:
            row_indices_by_token[token].append(row_index)

    def generate_itemsets(tokens):
        # Tokens that always co-occur are redundant in a rule, so pick at most one per group.
        token_groups = defaultdict(lambda: [None])
        for token in tokens:
            token_groups[tuple(row_indices_by_token[token])].append(token)
        return (
            tuple(sorted(filter(None, selection)))
            for selection in product(*token_groups.values())
        )

    counts = Counter(
        (itemset, verdict)
        for tokens, verdict in rows
        for itemset in generate_itemsets(tokens)
        if itemset
    )
    confident_rules = {
        (itemset, verdict): n / (counts[itemset, "allow"] + counts[itemset, "block"])
        for (itemset, verdict), n in counts.items()
        if n >= 20 and n >= 0.9 * (counts[itemset, "allow"] + counts[itemset, "block"])
    }
    minimal_rules = {
        (itemset, verdict): confidence
        for (itemset, verdict), confidence in confident_rules.items()
        if not any(
            set(other_itemset) < set(itemset)
            and other_verdict == verdict
            and other_confidence >= confidence
            for (
                other_itemset,
                other_verdict,
            ), other_confidence in confident_rules.items()
        )
    }
    mined_rules = {
        (rule.tokens, rule.verdict): rule
        for rule in mine_url_rules(labelled_df, **options)
    }
    assert {key: rule.confidence for key, rule in mined_rules.items()} == pytest.approx(
        minimal_rules
    )
    n_examples = examples_df.count()
    assert all(
        round(rule.support * n_examples) == counts[key]
        for key, rule in mined_rules.items()
    )
    return minimal_rules


def test_longest_matching_site_rule_determines_verdict(spark, any_corpus):
    assert_site_rules_match_reference(spark, any_corpus)


def test_site_rules_match_whole_domain_labels_and_path_prefixes(spark, tmp_path):
    hosts = [
        "com",
        "a.com",
        "xcom",
        "example.com",
        "badexample.com",
        "a.WWW.example.com",
        "É.net",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "/es/x?y=/en/",
        "?/fr/",
        "#/en/",
        "/fr/\ns://a.com/",
    ]
    urls = [f"s://{host}{path}" for host in hosts for path in paths] + [
        "s://com/" + "x/" * 50_000
    ]
    assert_site_rules_match_reference(
        spark, write_corpus(tmp_path, pages=enumerate(urls))
    )


def test_mined_rules_are_minimal_high_confidence_itemsets(spark):
    labelled_df = table(
        spark,
        [*generate_labelled_urls(1, 600), (None, "block"), ("a://b", None)],
        LABELLED_URL_SCHEMA,
    )
    assert (("host:free", "path:prize"), "block") in assert_rules_match_brute_force(
        labelled_df
    )


def test_mining_uses_all_tokens_of_long_urls(spark):
    suffix = "/".join(f"part{n}" for n in range(20))
    long_urls = [
        (f"{url}/{suffix}", verdict) for url, verdict in generate_labelled_urls(5, 200)
    ]
    rules = assert_rules_match_brute_force(
        table(spark, [*long_urls, *generate_labelled_urls(8, 100)], LABELLED_URL_SCHEMA)
    )
    assert (("host:free", "path:prize"), "block") in rules


def test_basket_size_does_not_affect_mined_rules(spark):
    rng, urls = random.Random(6), []
    for _ in range(500):
        words = rng.sample("abcdefgh", rng.randrange(7))
        is_blocked = (
            set("abc") <= set(words) or set("fgh") <= set(words) or rng.random() < 0.02
        )
        urls.append((f"s://site/{'/'.join(words)}", "block" if is_blocked else "allow"))
    rules = assert_rules_match_brute_force(
        table(spark, urls, LABELLED_URL_SCHEMA), basket_tokens=5
    )
    assert (("path:a", "path:b", "path:c"), "block") in rules


@pytest.mark.parametrize("words, basket_tokens", [("abcd", 12), ("abcde", 3)])
def test_mines_rules_of_any_length(spark, words, basket_tokens):
    paths = [
        (words, "block"),
        *((subset, "allow") for subset in combinations(words, len(words) - 1)),
    ]
    urls = [(f"s://site/{'/'.join(path)}", verdict) for path, verdict in paths] * 25
    rules = assert_rules_match_brute_force(
        table(spark, urls, LABELLED_URL_SCHEMA), basket_tokens=basket_tokens
    )
    assert (tuple(f"path:{word}" for word in words), "block") in rules


def test_prunes_rule_subsumed_by_much_shorter_rule(spark):
    counts = {("a", "block"): 900, ("a/b/c", "block"): 46, ("a/b/c", "allow"): 4}
    counts |= {(path, "allow"): 10 for path in ("a/b", "a/c", "b/c")}
    urls = [(f"s:///{path}", verdict) for path, verdict in Counter(counts).elements()]
    rules = assert_rules_match_brute_force(
        table(spark, urls, LABELLED_URL_SCHEMA), max_rules=1
    )
    assert list(rules) == [(("path:a",), "block")]


def test_exceeding_max_rules_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="max_rules"):
        mine_url_rules(
            table(spark, generate_labelled_urls(7, 300), LABELLED_URL_SCHEMA),
            max_rules=2,
        )


def test_rules_mined_from_document_labels_classify_unlabelled_pages(spark, tmp_path):
    urls = list(generate_labelled_urls(2, 900))
    labels = [
        (n, int(verdict == "allow"), 0) for n, (_, verdict) in enumerate(urls[:450])
    ]
    data_dir = write_corpus(
        tmp_path, pages=enumerate(url for url, _ in urls), labels=labels
    )
    verdicts_df = queries.url_verdicts(spark, data_dir).select("page_id", "verdict")
    assert to_multiset(verdicts_df) == to_multiset(
        enumerate(verdict for _, verdict in urls)
    )


def test_frequent_long_url_does_not_cause_combinatorial_explosion(spark):
    frequent_url = "https://spam.test/" + "/".join(f"part{n}" for n in range(60))
    rules = mine_url_rules(
        table(
            spark,
            [*generate_labelled_urls(3, 200), *[(frequent_url, "block")] * 100],
            LABELLED_URL_SCHEMA,
        )
    )
    assert (
        filter_urls(table(spark, [(frequent_url,)], "url string"), [], rules)
        .first()
        .verdict
        == "block"
    )


def test_rule_index_matches_linear_scan():
    rng = random.Random(4)
    token_sets = sorted(
        {tuple(rng.sample("abcdefghijkl", 1 + n % 3)) for n in range(1, 30)}
    )
    rules = [
        TokenRule(tokens, "block", rng.choice([0.9, 1.0]), 0.1) for tokens in token_sets
    ]
    ranked_rules = sorted(rules, key=lambda rule: rule.precedence)
    for n in range(300):
        query_tokens = rng.sample("abcdefghijklmn", n % 7)
        matching_rules = (
            rule for rule in ranked_rules if set(rule.tokens) <= set(query_tokens)
        )
        assert RuleIndex(rules).best(query_tokens) == next(matching_rules, None)


def test_site_rule_overrides_mined_rule_and_all_rows_are_preserved(spark):
    rows = [(None, "x://good.test/bet"), *[(1, "x://other.test/bet")] * 2, (2, None)]
    pages_df = with_conflicting_columns(
        table(spark, rows, "page_id long, url string"), "host", "verdict"
    )
    mined_rules = [TokenRule(("path:bet",), "block", 1.0, 0.5)]
    site_rules = [SiteRule("allow", "good.test"), SiteRule("block", "good.test")]
    verdicts_df = filter_urls(pages_df, site_rules, mined_rules).select(
        "page_id", "verdict", "record"
    )
    expected = [(None, "allow"), (1, "block"), (1, "block"), (2, "allow")]
    assert to_multiset(verdicts_df) == to_multiset(
        (*row, "my record") for row in expected
    )
