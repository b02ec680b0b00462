"""Tests for URL rules and link-based trust propagation. All URLs and pages are synthetic."""

import random

import numpy as np
import pytest

from shelfwatch.llm.queries import URL_RULES
from shelfwatch.llm.url_filter import (
    PropagationConfig,
    extract_host_links,
    compute_host_scores,
    classify_urls,
    create_rules_df,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import table

PAGES_SCHEMA = "page_id bigint, url string, html string"
LINKS_SCHEMA = "origin string, target string"
TWO_STEP_PROPAGATION = PropagationConfig(steps=2)


def test_applies_longest_matching_rule_and_falls_back_to_host_score(spark):
    cases = {
        "HTTP://WWW.Example.ORG/es/Á?x=/#y": (
            "www.example.org",
            "/es/Á",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "https://example.org?/es/": ("example.org", "", None, "block"),
        "https://É.com/de/a://b": ("É.com", "/de/a://b", "com/de/", "block"),
        "https://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "https://a.com/DE/": ("a.com", "/DE/", None, "allow"),
        "://"
        + "a." * 50_000
        + "com/fr/": ("a." * 50_000 + "com", "/fr/", "com/fr/", "allow"),
        "https://tie.net/": ("tie.net", "/", "tie.net/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = table(spark, PAGES_SCHEMA, [(None, url, None) for url in cases] * 2)
    rules_df = create_rules_df(
        spark,
        [
            *URL_RULES,
            ("allow", "tie.net", "/"),
            ("block", "tie.net", "/"),
            ("block", None, ""),
        ],
    )
    result_df = classify_urls(
        pages_df,
        rules_df,
        extract_host_links(pages_df),
        propagation=TWO_STEP_PROPAGATION,
    )
    assert_same_rows(
        result_df.select("host", "path", "rule", "verdict"), [*cases.values()] * 2
    )


def test_extracts_only_visible_links_with_a_host(spark):
    html = (
        '<a href="HTTPS://One.net/x"><A class=x HREF=//two.net?q><a href=\'http://one.net\'><a href="/own">'
        '<!-- <a href="//no.net"> --><script>"<a href=//no.net>"</script><a data-href="//no.net"><area href="//no.net">'
    )
    links_df = extract_host_links(
        table(spark, PAGES_SCHEMA, [(1, "http://a.net/", html), (2, None, None)])
    )
    assert_same_rows(links_df.distinct(), [("a.net", "one.net"), ("a.net", "two.net")])


def test_blocks_hosts_linking_to_blocked_hosts_unless_trust_is_higher(spark):
    outlinks = {
        "good.org/": ["friend.net"],
        "friend.net/": ["broker.net"],
        "broker.net/": ["spam.com"],
        "feeder.net/": ["broker.net"],
        "spam.com/de/": ["victim.net"],
        "spam.com/en/": [],
        "victim.net/": [],
        "alone.net/": [],
    }
    rows = [
        (0, f"http://{url}", "".join(f'<a href="//{host}">' for host in hosts))
        for url, hosts in outlinks.items()
    ]
    pages_df = table(spark, PAGES_SCHEMA, rows)
    result_df = classify_urls(
        pages_df,
        create_rules_df(spark, URL_RULES),
        extract_host_links(pages_df),
        propagation=PropagationConfig(steps=5),
    )
    blocked = {
        row.host + row.path for row in result_df.filter("verdict = 'block'").collect()
    }
    assert blocked == {"spam.com/de/", "spam.com/en/", "broker.net/", "feeder.net/"}


def test_scores_match_personalized_pagerank(spark, as_if_large):
    rng = random.Random(4)
    num_hosts = 30
    damping = 0.2
    links = [
        (rng.randrange(num_hosts), rng.choice([0, rng.randrange(num_hosts)]))
        for _ in range(120)
    ]
    seeds = {True: [1, 2, 3], False: [0, 4]}
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*links, strict=True))] = 1
    np.fill_diagonal(adjacency, 0)

    def solve_pagerank(edges, seed_hosts):
        restart = np.bincount(seed_hosts, minlength=num_hosts) / len(seed_hosts)
        transition = np.array(
            [row / row.sum() if row.any() else restart for row in edges]
        )
        return np.linalg.solve(
            np.eye(num_hosts) - damping * transition.T, (1 - damping) * restart
        )

    link_rows = [(str(src), str(dst)) for src, dst in links] + [(None, "1"), ("1", "")]
    seed_rows = [
        (str(host), trusted) for trusted, hosts in seeds.items() for host in hosts
    ] * 2 + [("5", None)]
    scores_df = compute_host_scores(
        table(spark, LINKS_SCHEMA, link_rows),
        table(spark, "host string, trusted boolean", seed_rows),
        PropagationConfig(damping, 9),
    )
    actual = np.zeros((num_hosts, 2))
    for host, *values in scores_df.collect():
        actual[int(host)] = values
    assert np.allclose(
        actual.T,
        [
            solve_pagerank(adjacency, seeds[True]),
            solve_pagerank(adjacency.T, seeds[False]),
        ],
        atol=1e-6,
    )


def test_distrust_propagates_to_end_of_long_chain(spark):
    hosts = [f"h{i}.net" for i in range(27)]
    pages_df = table(
        spark, PAGES_SCHEMA, [(0, f"http://{host}/", None) for host in hosts]
    )
    links_df = table(spark, LINKS_SCHEMA, list(zip(hosts[1:], hosts[:-1], strict=True)))
    result_df = classify_urls(
        pages_df, create_rules_df(spark, [("block", hosts[0], "/")]), links_df
    )
    assert_same_rows(
        result_df.select("host", "verdict"), [(host, "block") for host in hosts]
    )


def test_oscillating_scores_converge_on_two_host_cycle(spark):
    links_df = table(spark, LINKS_SCHEMA, [("a", "b"), ("b", "a")])
    seeds = [("a", True)]
    scores_df = compute_host_scores(
        links_df,
        table(spark, "host string, trusted boolean", seeds),
        PropagationConfig(damping=0.7),
    )
    assert dict(scores_df.select("host", "trust").collect()) == pytest.approx(
        {"a": 1 / 1.7, "b": 0.7 / 1.7}, rel=1e-6
    )


@pytest.mark.parametrize("settings", [{"damping": 1.0}, {"tolerance": 0.0}])
def test_rejects_non_converging_config(settings):
    with pytest.raises(ValueError, match="settle"):
        PropagationConfig(**settings)


def test_empty_input_returns_no_rows(spark):
    pages_df = table(spark, PAGES_SCHEMA, [])
    links_df = table(spark, LINKS_SCHEMA, [])
    assert not classify_urls(
        pages_df, create_rules_df(spark, []), links_df, propagation=TWO_STEP_PROPAGATION
    ).collect()
