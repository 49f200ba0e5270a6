"""Graph algorithms over links, redirects, categories and templates."""

import random

import numpy as np
import pytest

from factatlas.operators import graph, links, templates
from tests.support.build import make_df, infobox
from tests.support.compare import assert_rows_equal, collect_rows

PAGES_SCHEMA = "page_id BIGINT, title STRING, wikitext STRING, redirect_title STRING"


def solve_page_rank(adjacency):
    """Compute exact PageRank scores by solving the linear system."""
    num_nodes = len(adjacency)
    transition_matrix = np.zeros((num_nodes, num_nodes))
    for node, outlinks in adjacency.items():
        targets = list(outlinks or range(num_nodes))
        transition_matrix[targets, node] = 1 / len(targets)
    return np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix, np.full(num_nodes, 0.15)
    )


def test_page_rank_matches_exact_solution_within_tolerance(spark):
    rng = random.Random(2)
    raw_links = {
        n: rng.choices([0, 0, *range(60)], k=rng.randrange(4)) for n in range(40)
    }
    # A long chain ending in a two-node cycle is the slowest case to converge.
    raw_links |= {n: [n + 1] for n in range(40, 59)} | {59: [58]}
    pages = [
        (n, f"P{n}", "[[Nowhere]]" + "".join(f"[[p{target}|x]]" for target in outlinks))
        for n, outlinks in raw_links.items()
    ]
    adjacency = {n: set(outlinks) - {n} for n, outlinks in raw_links.items()}
    actual = sorted(
        collect_rows(links.link_importance(make_df(spark, pages * 2, PAGES_SCHEMA)))
    )
    assert [row[:4] for row in actual] == [
        (
            n,
            f"P{n}",
            sum(n in outlinks for outlinks in adjacency.values()),
            len(adjacency[n]),
        )
        for n in adjacency
    ]
    assert [row[4] for row in actual] == pytest.approx(
        solve_page_rank(adjacency), rel=1e-3
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_resolves_redirect_chains_of_any_length(spark):
    chain = [(n, f"R{n}", None, f"R{n + 1}") for n in range(70)]
    other_pages = [
        (70, "R70", "the end", None),
        (71, "R70", None, "R0"),
        (80, "Self", None, "Self"),
        (81, None, None, "Self"),
        (82, "Broken", None, "r1"),
    ]
    assert_rows_equal(
        links.redirect_targets(make_df(spark, chain + other_pages, PAGES_SCHEMA)),
        [
            *((n, "resolved", 70, "R70", 70 - n) for n in range(70)),
            (71, "resolved", 70, "R70", 71),
            (80, "loop", None, None, None),
            (81, "loop", None, None, None),
            (82, "broken", None, None, None),
        ],
    )


@pytest.mark.usefixtures("either_plans")
def test_bfs_finds_minimum_depths_with_cycles_and_shortcuts(spark, monkeypatch):
    monkeypatch.setattr(graph, "SEARCH_SAVES_PER_MERGE", 2)
    chain_edges = [(f"c{n}", f"c{n + 1}") for n in range(14)]
    leaf_edges = [("c1", f"leaf{n}") for n in range(20)]
    edges = [*chain_edges, *leaf_edges, ("c14", "c0"), ("c2", "c5"), ("apart", "c3")]
    assert_rows_equal(
        graph.compute_bfs_depths(
            make_df(spark, edges, "parent STRING, child STRING"), "c0"
        ),
        [
            *((f"c{n}", n if n < 5 else n - 2) for n in range(15)),
            *((leaf, 2) for _, leaf in leaf_edges),
        ],
    )


def test_template_expansion_extracts_additional_countries_and_facts(spark):
    wrapper = "{{Infobox country\n| capital = {{{seat}}}\n}}<noinclude>| capital = Docs</noinclude>"
    pages = [
        (1, "Template:Realm", wrapper, None),
        (2, "Template:Kingdom", "#REDIRECT [[Template:Realm]]", "Template:Realm"),
        (3, "Template:Census", "{{Thousands|{{{1}}}}}", None),
        (4, "Template:Thousands", "{{{1}}},000", None),
        (5, "Template:Increase", "an arrow", None),
        (6, "Template:Echo", "{{Echo}}", None),
        (10, "Alder", "{{kingdom|seat=[[Port Mira]]}}", None),
        (11, "Birch", infobox(population_census="{{increase}} {{Census|7}}"), None),
        (12, "Cedar", infobox(capital="Tar") + "{{Echo}}", None),
        (13, "Prose", "No infobox here.", None),
    ]
    records_df = templates.extract_expanded_records(
        make_df(spark, pages * 2, PAGES_SCHEMA)
    )
    assert_rows_equal(
        records_df.select(
            "title",
            "outcome",
            "found_by_expansion",
            "facts_gained",
            "capital",
            "population",
        ),
        [
            ("Alder", "complete", True, 1, "Port Mira", None),
            ("Birch", "complete", False, 1, None, 7000.0),
            ("Cedar", "loop", False, 0, "Tar", None),
        ],
    )


def test_deeply_nested_or_oversized_templates_do_not_drop_pages(spark):
    def make_template_call(name):
        return "{{" + name + "}}"

    bodies = {f"Wrap{n}": make_template_call(f"Wrap{n + 1}") for n in range(70)}
    bodies |= {f"Boom{n}": make_template_call(f"Boom{n + 1}") * 2 for n in range(12)}
    bodies |= {"Wrap70": infobox(capital="Deep"), "Boom12": "x" * 50_000}
    bodies["Seat"] = (
        "doc text <onlyinclude>Mi</onlyinclude>, <onlyinclude>ra</onlyinclude>"
    )
    texts = {f"Template:{name}": body for name, body in bodies.items()} | {
        "Alder": make_template_call("Wrap0"),
        "Birch": make_template_call("Boom0"),
        "Cedar": infobox(capital=make_template_call("Seat")),
        "Dogwood": infobox(capital=make_template_call("#if:x|Tar")),
    }
    pages_df = make_df(
        spark, [(n, *page, None) for n, page in enumerate(texts.items())], PAGES_SCHEMA
    )
    assert_rows_equal(
        templates.extract_expanded_records(pages_df).select(
            "title", "outcome", "capital"
        ),
        [
            ("Alder", "complete", "Deep"),
            ("Birch", "too_large", None),
            ("Cedar", "complete", "Mira"),
            ("Dogwood", "unevaluated", None),
        ],
    )
