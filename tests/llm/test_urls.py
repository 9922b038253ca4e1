"""Test URL filtering rules, host link extraction and reputation propagation."""

from random import Random

import numpy as np
import pytest

from ledgerhouse.llm.recipe import URL_RULES
from ledgerhouse.llm.reputation import (
    filter_urls,
    propagate_reputation,
    find_seed_hosts,
    apply_seed_overrides,
)
from ledgerhouse.llm.urls import infer_republication_links, extract_host_links
from tests.comparing import sorted_rows
from tests.llm.corpus import with_conflicting_columns

# All URLs and pages in this module are synthetic test data.
PAGES_SCHEMA = "page_id bigint, url string, html string"
SEEDS_SCHEMA = "host string, trust double, distrust double"
LINKS_SCHEMA = "source string, target string, weight bigint"


def make_page(page_id, host, *target_hosts):
    return (
        page_id,
        f"http://{host}/page",
        "".join(f'<a href="https://{target}/x">text</a>' for target in target_hosts),
    )


def test_longest_matching_rule_applies_and_malformed_urls_are_allowed(frame):
    cases = {
        "HTTP://WWW.Example.ORG/es/1?a=/en/1": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/15#top": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.org?/es/": ("example.org", "", None, "allow"),
        "x://com/de/://example.org/": (
            "com",
            "/de/://example.org/",
            "com/de/",
            "block",
        ),
        "http://É.example.com:80/de/\n": ("É.example.com:80", "/de/\n", None, "allow"),
        "http://a.com/fr/"
        + "x" * 100_000: ("a.com", "/fr/" + "x" * 100_000, "com/fr/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_conflicting_columns(
        frame(
            PAGES_SCHEMA,
            [(page_id, url, None) for page_id, url in enumerate(cases)] * 2,
        )
    )
    verdicts_df = filter_urls(pages_df, URL_RULES, frame(SEEDS_SCHEMA, [])).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in sorted_rows(verdicts_df)] == [
        expected for expected in cases.values() for _ in range(2)
    ]


def test_extracts_only_anchor_links_to_external_hosts(frame):
    html = """<A class=x HREF='//B.test/1'><a href=http://b.test?x><a href="/own"><a href="http://a.test/">
              <!-- <a href="http://comment.test"> --><script>s = '<a href="http://script.test">'</script>
              <a data-href="http://data.test"><img src="http://image.test"><a\nhref = "https://c.test#f">"""
    pages = [
        (1, "http://a.test/", html),
        make_page(2, "a.test", "b.test"),
        (3, None, html),
        (4, "http://d.test/", None),
    ]
    pages.append((5, "http://e.test/", "<a " * 50_000 + "<!--" * 50_000))
    assert sorted_rows(extract_host_links(frame(PAGES_SCHEMA, pages))) == [
        ("a.test", "b.test", 2),
        ("a.test", "c.test", 1),
    ]


def test_republishing_hosts_link_to_original_publisher(scattered):
    article = "a long story " * 20_000
    other_article = "another story " * 20
    pages = [
        (
            5,
            "http://origin.test/",
            f"<nav>own menu</nav><article><p>{article}</p></article>",
        ),
        (6, "http://origin.test/again", f"<article>{article}</article>"),
        *[
            (
                7,
                "http://Mirror.test/",
                f"<MAIN id=x><b>{article}</b></MAIN><footer>own footer</footer>",
            )
        ]
        * 2,
        (None, "http://a-late.test/", f"<article>{article}"),
        (1, None, f"<article>{article}</article>"),
        (2, "http://changed.test/", f"<article>{article}!</article>"),
        (3, "http://plain.test/", f"<main-menu>{article}</main-menu>"),
        *(
            (8, f"http://tied-{name}.test/", f"<article>{other_article}</article>")
            for name in "ba"
        ),
        *(
            (9, f"http://short-{name}.test/", "<article>Not found</article>")
            for name in "ab"
        ),
        *((10, f"http://blank-{name}.test/", None) for name in "ab"),
        (11, "http://broken.test/", "<article " * 50_000 + "<main>" + "<" * 50_000),
    ]
    assert sorted_rows(
        infer_republication_links(
            with_conflicting_columns(scattered(PAGES_SCHEMA, pages))
        )
    ) == [
        ("a-late.test", "origin.test", 1),
        ("mirror.test", "origin.test", 2),
        ("tied-b.test", "tied-a.test", 1),
    ]


def test_scores_match_exact_personalised_pagerank(scattered):
    rng, num_hosts = Random(2), 30
    targets = [rng.choice([0, rng.randrange(num_hosts)]) for _ in range(70)]
    links = [
        (rng.randrange(num_hosts), target, rng.randint(1, 5)) for target in targets
    ]
    weights = np.zeros((num_hosts, num_hosts))
    for source, target, weight in links:
        weights[source, target] += weight * (source != target)
    link_rows = [(str(source), str(target), weight) for source, target, weight in links]
    link_rows += [(None, "1", 1), ("1", None, 1), ("1", "2", None), ("1", "3", 0)]
    seed_rows = [
        ("1", 0.5, None),
        ("1", 0.5, 0.0),
        ("2", 1.0, 0.0),
        ("0", 0.0, 1.0),
        (None, 1.0, 1.0),
    ]
    actual_df = propagate_reputation(
        scattered(LINKS_SCHEMA, link_rows),
        scattered(SEEDS_SCHEMA, seed_rows),
        damping=0.5,
        tolerance=1e-4,
    )
    scores = np.zeros((num_hosts, 2))
    for host, *host_scores in sorted_rows(actual_df):
        scores[int(host)] = host_scores
    for score_index, (adjacency, seed_hosts) in enumerate(
        [(weights, [1, 2]), (weights.T, [0])]
    ):
        transition_matrix = adjacency / np.maximum(
            adjacency.sum(axis=1, keepdims=True), 1
        )
        expected = np.linalg.solve(
            np.eye(num_hosts) - 0.5 * transition_matrix.T,
            np.isin(range(num_hosts), seed_hosts),
        )
        assert scores[:, score_index] == pytest.approx(expected, abs=3e-4)


def test_hosts_linking_to_blocked_host_are_blocked_unless_trusted(frame):
    graph = {
        "library.org": ["news.test"],
        "news.test": ["my-casino.test"],
        "farm.test": ["my-casino.test"],
        "feeder.test": ["farm.test"],
        "my-casino.test": ["victim.test"],
        "victim.test": [],
        "casinos.test": [],
    }
    pages_df = with_conflicting_columns(
        frame(
            PAGES_SCHEMA,
            [make_page(None, host, *targets) for host, targets in graph.items()],
        )
    )
    reputation_df = propagate_reputation(
        extract_host_links(pages_df), find_seed_hosts(pages_df, URL_RULES, ["casino"])
    )
    blocked_df = (
        filter_urls(pages_df, URL_RULES, reputation_df)
        .filter("verdict = 'block'")
        .select("host")
    )
    assert sorted_rows(blocked_df) == [
        ("farm.test",),
        ("feeder.test",),
        ("my-casino.test",),
    ]


def test_seed_overrides_take_precedence_over_propagated_reputation(frame):
    links = [
        ("good-1", "bad-1", 1),
        ("good-2", "bad-1", 1),
        ("good-3", "bad-2", 1),
        ("good-3", "bad-3", 1),
    ]
    seed_rows = [(f"good-{n}", 1.0, None) for n in (1, 2, 3)] + [
        (f"bad-{n}", 0.0, 1.0) for n in (1, 2, 3)
    ]
    seeds_df = frame(SEEDS_SCHEMA, [*seed_rows, ("bad-3", 2.0, 0.0), (None, 1.0, 1.0)])
    pages_df = frame(PAGES_SCHEMA, [make_page(None, host) for host, *_ in seed_rows])

    def get_blocked_hosts(reputation_df):
        return {
            row.host
            for row in filter_urls(pages_df, [], reputation_df)
            .filter("verdict = 'block'")
            .collect()
        }

    propagated_df = propagate_reputation(frame(LINKS_SCHEMA, links), seeds_df)
    assert get_blocked_hosts(propagated_df) == {"bad-2", "good-3"}
    assert get_blocked_hosts(apply_seed_overrides(propagated_df, seeds_df)) == {
        "bad-1",
        "bad-2",
        "bad-3",
    }


def test_handles_empty_input(frame):
    pages_df = frame(PAGES_SCHEMA, [])
    assert infer_republication_links(pages_df).count() == 0
    assert (
        filter_urls(
            pages_df,
            [],
            propagate_reputation(
                extract_host_links(pages_df), find_seed_hosts(pages_df, [])
            ),
        ).count()
        == 0
    )
