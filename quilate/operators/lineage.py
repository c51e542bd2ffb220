"""Traverse the lineage graph to find a table's upstream and downstream dependencies."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    dense_rank,
    explode,
    expr,
    lit,
    when,
)

from quilate.core.parallel import run_concurrently
from quilate.core.rows import union_all
from quilate.core.scratch import materialize, materialize_counting
from quilate.core.skew import skew_safe_join

# The scope identifies one of several independent graphs that are traversed together.
_NODE_KEY = ["scope", "table_name"]
_SHORTCUTS_PER_TABLE = 3


def trace_lineage_impact(logs: DataFrame, table: str) -> DataFrame:
    """Return all tables upstream or downstream of ``table``, with the minimum ``hops`` to each."""
    links = _extract_edges(logs).selectExpr(
        "stack(2, 'downstream', up, down, 'upstream', down, up) AS (scope, table_name, next)"
    )
    return _compute_shortest_paths(links, table).withColumnRenamed("scope", "direction")


def check_declared_lineage(
    logs: DataFrame, table: str, declared: Sequence[str]
) -> DataFrame:
    """Compare actual and declared upstream tables for each run that wrote ``table``.

    A declared table is ``confirmed`` if the run's own edges form a path from it to ``table``, and
    ``missing`` otherwise. Any other upstream table is ``indirect`` if all its paths pass through a
    declared table, and ``undeclared`` otherwise. A run conforms if none are missing or undeclared.
    """
    name = col("table_name")
    declared_names = lit(list(declared)).cast("array<string>")
    bypass_flags = when(array_contains(declared_names, col("down")), lit([False]))
    links = (
        _extract_edges(logs, "run_id")
        .withColumn("bypass", explode(bypass_flags.otherwise(lit([False, True]))))
        .selectExpr(
            "struct(run_id, bypass) AS scope", "down AS table_name", "up AS next"
        )
    )
    upstream = _compute_shortest_paths(links, table).select("scope.*", name, "hops")
    writer_runs = (
        logs.filter(col("downstream_table") == table).select("run_id").distinct()
    )
    expected = writer_runs.withColumn("table_name", explode(declared_names)).filter(
        name != table
    )
    finding = (
        when(F.min("hops").isNull(), "missing")
        .when(array_contains(declared_names, name), "confirmed")
        .when(bool_or("bypass"), "undeclared")
        .otherwise("indirect")
    )
    per_table = union_all([upstream, expected]).groupBy("run_id", name)
    findings = materialize(
        per_table.agg(F.min("hops").alias("hops"), finding.alias("finding"))
    )
    conforms = expr("bool_and(finding IN ('confirmed', 'indirect')) AS run_conforms")
    runs = findings.groupBy("run_id").agg(conforms)
    return skew_safe_join(findings, runs, ["run_id"], "inner", spread_by=["table_name"])


def _extract_edges(logs: DataFrame, *per: str) -> DataFrame:
    edges = logs.selectExpr(*per, "upstream_table AS up", "downstream_table AS down")
    return edges.filter("up <> down").distinct()


def _compute_shortest_paths(links: DataFrame, start: str) -> DataFrame:
    """Return ``(scope, table_name, hops)`` for every table reachable from ``start``.

    ``links`` holds the edges as ``(scope, table_name, next)``. Each iteration relaxes the outgoing
    edges of tables whose distance just improved, until convergence. Each table also has a few
    shortcut edges from its ancestors, which double in length every iteration and then reset, so a
    chain of a thousand tables takes tens of iterations. Every shortcut represents a real path, so
    the choice of shortcuts never affects the final distances.
    """
    links = materialize(links.withColumn("length", lit(1).cast("long")), "links")
    num_levels = max(links.count().bit_length(), 1)
    shortcuts = [_select_initial_shortcuts(links)]
    reached = links.filter(col("table_name") == start).selectExpr(
        "scope", "next AS table_name", "length AS hops", "true AS new"
    )
    for iteration in count():
        edges = links.unionByName(shortcuts[iteration % num_levels].drop("rank"))
        actions = [partial(materialize_counting, _extended(reached, edges), "new")]
        if len(shortcuts) < num_levels:
            actions.append(
                partial(materialize, _double_shortcuts(shortcuts[-1]), "shortcuts")
            )
        (reached, num_updated), *next_shortcuts = run_concurrently(
            links.sparkSession, *actions
        )
        if not num_updated:
            other_tables = reached.filter(col("table_name") != start)
            return other_tables.selectExpr(*_NODE_KEY, "int(hops) AS hops")
        shortcuts += next_shortcuts


def _extended(reached: DataFrame, ways: DataFrame) -> DataFrame:
    """Run one edge relaxation step; ``new`` flags distances that were added or reduced."""
    expanded = skew_safe_join(
        ways, reached.filter("new"), _NODE_KEY, "inner", spread_by=["next"]
    )
    candidate_distances = expanded.selectExpr("scope", "next", "hops + length", "NULL")
    return (
        reached.selectExpr(*_NODE_KEY, "hops", "hops AS known")
        .union(candidate_distances)
        .groupBy(_NODE_KEY)
        .agg(
            F.min("hops").alias("hops"),
            expr("min(hops) IS DISTINCT FROM min(known) AS new"),
        )
    )


def _select_initial_shortcuts(links: DataFrame) -> DataFrame:
    """Select the edges most likely to be part of a chain.

    Edges from likely side inputs (tables with no parent or a high out-degree) rank last.
    """
    endpoints = links.selectExpr(
        "scope", "stack(2, table_name, true, next, false) AS (table_name, out)"
    )
    rank = expr("struct(bool_and(out) AS is_source, count_if(out) AS children) AS rank")
    ranked = skew_safe_join(
        links, endpoints.groupBy(_NODE_KEY).agg(rank), _NODE_KEY, "inner", ["next"]
    )
    return materialize(_keep_top_shortcuts(ranked), "shortcuts")


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Double each shortcut's length by joining it to its predecessors, dropping those with none."""
    incoming = shortcuts.selectExpr(
        "scope", "table_name AS origin", "next AS table_name", "rank"
    )
    joined = skew_safe_join(
        shortcuts.drop("rank"), incoming, _NODE_KEY, "inner", spread_by=["next"]
    )
    doubled = joined.selectExpr(
        "scope", "origin AS table_name", "next", "length * 2 AS length", "rank"
    )
    return _keep_top_shortcuts(doubled)


def _keep_top_shortcuts(shortcuts: DataFrame) -> DataFrame:
    target_window = Window.partitionBy("scope", "next").orderBy("rank", "table_name")
    ranked = shortcuts.withColumn("place", dense_rank().over(target_window))
    return ranked.filter(col("place") <= _SHORTCUTS_PER_TABLE).drop("place").distinct()
