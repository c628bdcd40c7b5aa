"""Test URL rules on known cases and score propagation against matrix powers. All hosts and pages are synthetic."""

import re

import numpy as np
from pyspark.sql import functions as F

from gridcast.llm import queries, url_filter
from gridcast.llm.url_filter import ALLOW, BLOCK, Rule
from gridcast.operators.reshape import from_records
from tests.compare import assert_same_rows, to_tuples
from tests.llm.texts import get_executed_plan

SEEDS_SCHEMA = "host string, verdict string"


def make_pages_df(spark, records):
    return from_records(
        spark, records, "page_id long, url string, html string"
    ).repartition(3)


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.NET/en/1?x=/#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("http://plain.net?to=/en/", "plain.net", "", None, ALLOW),
        ("http://org/fr/x://y", "org", "/fr/x://y", "org/fr/", ALLOW),
        ("x://example.com/de/\n", "example.com", "/de/\n", "example.com/de/", BLOCK),
        ("://É.net:80/", "É.net:80", "/", None, ALLOW),
        ("http://tie.io/ab", "tie.io", "/ab", "tie.io/a", BLOCK),
        ("example.net/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        *[(None, "", "", None, ALLOW)] * 2,
    ]
    rules = [
        *queries.URL_RULES,
        Rule(ALLOW, "tie.io", "/a"),
        Rule(BLOCK, "tie.io", "/a"),
    ]
    df = make_pages_df(spark, [(None, url, None) for url, *_ in cases]).withColumns(
        {"host": F.lit(1), "verdict": F.lit(2)}
    )
    result = url_filter.classify_pages(df, rules).select(
        "host", "path", "rule", "verdict"
    )
    assert_same_rows(to_tuples(result), [tuple(expected) for _, *expected in cases])
    assert url_filter.classify_pages(make_pages_df(spark, []), []).isEmpty()


def test_extracts_only_anchor_links_to_external_hosts(spark):
    html = """<A class=x HREF = 'HTTPS://One.Test/a'><a href=//two.test><a href="/relative"><a href="//own.test/">
        <link href="//style.test"><a data-href="//not.test"><a href="mailto:a@mail.test"><a href="http://one.test?b">"""
    df = from_records(
        spark,
        [("own.test", "<p>long</p>" * 200_000 + html), ("", html)],
        "host string, html string",
    )
    assert_same_rows(
        to_tuples(url_filter.extract_host_links(df)),
        [("own.test", "one.test"), ("own.test", "two.test")],
    )


def test_propagated_scores_match_power_series_on_graph_with_hub(spark):
    num_hosts, hops, damping = 40, 6, 0.85
    adjacency = np.random.default_rng(3).random((num_hosts, num_hosts)) < 0.04
    adjacency[10:, 5] = True
    np.fill_diagonal(adjacency, False)

    def compute_scores(matrix, seeds):
        transition = damping * matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        return (1 - damping) * sum(
            np.linalg.matrix_power(transition, hop)[seeds].sum(axis=0)
            for hop in range(hops + 1)
        )

    links = from_records(
        spark, np.argwhere(adjacency).astype(str).tolist(), "host string, target string"
    )
    seeds = from_records(
        spark, [("0", ALLOW), ("1", ALLOW), ("5", BLOCK)], SEEDS_SCHEMA
    )
    expected = zip(
        map(str, range(num_hosts)),
        compute_scores(adjacency, [0, 1]).tolist(),
        compute_scores(adjacency.T, [5]).tolist(),
    )
    result = url_filter.propagate(links, seeds, damping, hops)
    assert_same_rows(to_tuples(result), [row for row in expected if any(row[1:])])


def test_blocks_hosts_linking_to_blocked_hosts_unless_trust_is_higher(spark):
    links = {
        "big-casino.test": ["victim.test"],
        "farm.test": ["big-casino.test"],
        "feeder.test": ["farm.test"],
        "news.test": ["big-casino.test"],
        "library.test": ["news.test"],
        "victim.test": [],
        "casinos-history.test": [],
        "spam.research.test": [],
        "both.test": [],
    }
    rows = [
        (0, f"http://{host}/", "".join(f'<a href="//{target}/">' for target in targets))
        for host, targets in links.items()
    ]
    seeds = [
        ("Library.test", ALLOW),
        ("spam.research.test", ALLOW),
        ("both.test", ALLOW),
        ("both.test", BLOCK),
    ]
    result = url_filter.classify_pages(
        make_pages_df(spark, rows),
        [],
        from_records(spark, [*seeds, (None, BLOCK)], SEEDS_SCHEMA),
    )
    blocked = {row.host for row in result.collect() if row.verdict == BLOCK}
    assert blocked == {"big-casino.test", "farm.test", "feeder.test", "both.test"}


def test_page_verdicts_query_classifies_all_pages_without_python_udfs(spark, data_dir):
    def compute_expected_match(url):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        host_rules = [
            rule
            for rule in queries.URL_RULES
            if host == rule.host or host.endswith(f".{rule.host}")
        ]
        matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
        return (
            host,
            path,
            max(
                (rule.host + rule.path for rule in matching_rules),
                key=len,
                default=None,
            ),
        )

    result = queries.page_verdicts(spark, data_dir)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_executed_plan(result))
    expected = [
        (row.page_id, *compute_expected_match(row.url))
        for row in queries.read_table(spark, data_dir, "pages").collect()
    ]
    assert_same_rows(
        to_tuples(result.select("page_id", "host", "path", "rule")), expected
    )
