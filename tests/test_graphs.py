"""Tests for connected components (households) and lineage on chain, star and cyclic graphs."""

from itertools import pairwise
from random import Random

from quilate.core.graph import connected_components
from quilate.operators import lineage
from quilate.sources.tables import LINEAGE_SCHEMA
from tests.support import to_multiset, table


def test_connected_components_on_shuffled_chains_and_star(spark):
    nodes = Random(1).sample(range(1000), 600)
    components = chain, single_edge, star = nodes[:300], nodes[300:302], nodes[302:]
    edges = [*pairwise(chain), single_edge, *((star[0], node) for node in star[1:])]
    edges_df = table(
        spark, "node int, smaller int", [(max(edge), min(edge)) for edge in edges]
    )
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert to_multiset(connected_components(edges_df)) == to_multiset(expected)


def test_lineage_finds_shortest_paths_in_cyclic_graph(spark):
    edges = [
        ("t", "a"),
        ("a", "b"),
        ("b", "c"),
        ("t", "c"),
        ("c", "t"),
        (None, "t"),
        ("x", "y"),
    ]
    impact_df = lineage.trace_lineage_impact(table(spark, LINEAGE_SCHEMA, edges), "t")
    downstream = [
        ("downstream", "a", 1),
        ("downstream", "b", 2),
        ("downstream", "c", 1),
    ]
    upstream = [("upstream", "c", 1), ("upstream", "b", 2), ("upstream", "a", 3)]
    assert to_multiset(impact_df) == to_multiset(downstream + upstream)


def test_lineage_on_long_chain_converges_quickly_and_uses_shortest_path(
    spark, monkeypatch
):
    calls, original_extended = [], lineage._extended
    monkeypatch.setattr(
        lineage, "_extended", lambda *args: calls.append(1) or original_extended(*args)
    )
    chain = [f"t{n}" for n in range(2000)]
    shortcut = ["t0", *(f"z{n}" for n in range(1, 9)), "t20"]
    edges_df = table(spark, LINEAGE_SCHEMA, [*pairwise(chain), *pairwise(shortcut)])

    impact_df = lineage.trace_lineage_impact(edges_df, "t0").drop("direction")

    chain_distances = [(f"t{n}", n if n < 20 else n - 11) for n in range(1, 2000)]
    assert to_multiset(impact_df) == to_multiset(
        chain_distances + [(f"z{n}", n) for n in range(1, 9)]
    )
    assert len(calls) < 40


def test_lineage_converges_quickly_with_side_inputs_and_outputs(spark, monkeypatch):
    calls, original_extended = [], lineage._extended
    monkeypatch.setattr(
        lineage, "_extended", lambda *args: calls.append(1) or original_extended(*args)
    )
    chain = [f"t{n}" for n in range(500)]
    dimensions = [f"dim{n}" for n in range(5)]
    edges = [*pairwise(chain), *(("raw", dimension) for dimension in dimensions)]
    edges += [
        (side_input, name)
        for name in chain
        for side_input in (*dimensions, f"input of {name}")
    ]
    edges += [(name, "audit") for name in chain]

    impact_df = lineage.trace_lineage_impact(
        table(spark, LINEAGE_SCHEMA, edges), "t200"
    )

    chain_impact_df = impact_df.filter("table_name LIKE 't%'").drop("direction")
    assert to_multiset(chain_impact_df) == to_multiset(
        (f"t{n}", abs(n - 200)) for n in range(500) if n != 200
    )
    assert len(calls) < 40
