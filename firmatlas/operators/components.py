"""Connected and strongly connected components for graphs of any size and depth."""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, struct, xxhash64

from firmatlas.operators import kernels
from firmatlas.operators.joins import skew_safe_join, union_by_name
from firmatlas.sources.workspace import Workspace, save, workspace

MAX_EDGES_PER_TASK = 2_000_000

# Keep trimming while each iteration retains at most this fraction of the edges.
_TRIM_THRESHOLD = 0.75


def _with_random_rank(node_col: str, seed: int) -> Column:
    """Return a ``(rank, node)`` struct with a pseudo-random rank, so that key order cannot slow convergence."""
    return struct(
        xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("node")
    )


def connected_components(
    edges: DataFrame, edges_at_once: int = MAX_EDGES_PER_TASK, folder: str | None = None
) -> DataFrame:
    """Map each ``node`` of the edges ``(a, b)`` to its component's ``root`` and save the result to ``folder``.

    Each task contracts bounded chunks of edges into star graphs, like a map-side combiner. A node
    that appears in several stars links their roots, and those links form the next, smaller graph.
    This repeats until the remaining edges fit in one chunk. The edges of a high-degree node may be
    spread over any number of tasks.
    """
    contract_to_stars = partial(kernels.local_roots, edges_at_once=edges_at_once)
    node_type = edges.schema["a"].dataType.simpleString()
    with workspace(edges.sparkSession, "components") as work:
        edges, edge_count = work.save_measured(edges.select("a", "b"), F.count("*"))
        levels = []
        for seed in count():
            is_last_level = edge_count <= edges_at_once
            partitioned = (
                edges.coalesce(1) if is_last_level else edges.hint("rebalance", "a")
            )
            ranked = partitioned.withColumns(
                {
                    f"{endpoint}_rank": _with_random_rank(endpoint, seed)["rank"]
                    for endpoint in ("a", "b")
                }
            )
            roots = ranked.mapInArrow(
                contract_to_stars, f"node {node_type}, root {node_type}"
            )
            if is_last_level:
                break
            stars = work.save(roots)
            parents = stars.groupBy("node").agg(
                F.min(_with_random_rank("root", seed))["node"].alias("parent")
            )
            levels.append(parents)
            root_edges = (
                skew_safe_join(stars, parents, "node")
                .filter("root != parent")
                .selectExpr("parent AS a", "root AS b")
            )
            edges, edge_count = work.save_measured(root_edges.distinct(), F.count("*"))

        while levels:
            resolved = skew_safe_join(
                levels.pop(), work.save(roots), {"parent": "node"}
            )
            roots = resolved.select("node", coalesce("root", "parent").alias("root"))
        return save(roots, folder)


def cyclic_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` on a cycle of the directed edges ``(a, b)`` to its strongly connected component's ``root``.

    Self-loops are ignored. Each iteration trims sources and sinks, then labels every node with its
    lowest-ranked ancestor and its lowest-ranked descendant. Nodes whose two labels are equal form a
    resolved component. An edge between differently labelled nodes cannot be on a cycle, so the rest
    of the graph is partitioned around random pivots, as in quicksort.
    """
    with workspace(edges.sparkSession, "cycles") as work:
        edges = edges.filter("a != b")
        resolved = [edges.selectExpr("a AS node", "a AS root").limit(0)]
        for seed in count():
            edges, edge_count = _trim_sources_and_sinks(edges, work)
            if not edge_count:
                break
            labels = _propagate_min_labels(edges, seed, work)
            resolved.append(
                labels.filter("above = below").selectExpr("node", "above AS root")
            )
            unresolved = labels.filter("above != below").select(
                "node", struct("above", "below").alias("part")
            )
            for endpoint in ("a", "b"):
                edges = skew_safe_join(
                    edges,
                    unresolved.withColumnRenamed("part", f"{endpoint}_part"),
                    {endpoint: "node"},
                    "inner",
                )
            edges, edge_count = work.save_measured(
                edges.filter("a_part = b_part").select("a", "b"), F.count("*")
            )
            if not edge_count:
                break

        members = union_by_name(resolved)
        cyclic_roots = (
            members.groupBy("root").count().filter("count > 1").select("root")
        )
        return save(skew_safe_join(members, cyclic_roots, "root", "semi"))


def _trim_sources_and_sinks(edges: DataFrame, work: Workspace) -> tuple[DataFrame, int]:
    """Repeatedly drop edges that start at a source or end at a sink, until an iteration removes too few."""
    previous_count = float("inf")
    while True:
        endpoints = edges.selectExpr("stack(2, a, true, b, false) AS (node, leaves)")
        internal_nodes = (
            endpoints.groupBy("node")
            .agg(expr("bool_or(leaves) AND bool_or(NOT leaves) AS passed"))
            .filter("passed")
        )
        for endpoint in ("a", "b"):
            edges = skew_safe_join(
                edges, internal_nodes.select("node"), {endpoint: "node"}, "semi"
            )
        edges, edge_count = work.save_measured(edges, F.count("*"))
        if not edge_count or edge_count > _TRIM_THRESHOLD * previous_count:
            return edges, edge_count
        previous_count = edge_count


def _propagate_min_labels(edges: DataFrame, seed: int, work: Workspace) -> DataFrame:
    """Label each node with its lowest-ranked ancestor (``above``) and descendant (``below``), itself included.

    In addition to its neighbours' labels, a node receives the label of its own label. This pointer
    jumping propagates a label along a long chain in a logarithmic number of iterations.
    """
    keys = ("downward", "node")
    bidirectional_edges = edges.selectExpr(
        "stack(2, true, a, b, false, b, a) AS (downward, sender, node)"
    )
    # The first step needs no join: each node starts with the minimum of itself and its neighbours.
    initial_candidates = bidirectional_edges.selectExpr(
        "downward",
        "stack(3, node, sender, node, node, sender, sender) AS (node, known)",
    )
    labels = initial_candidates.groupBy(*keys).agg(
        F.min(_with_random_rank("known", seed)).alias("label")
    )
    changed = True
    while changed:
        shortcuts = labels.selectExpr("downward", "label.node AS sender", "node")
        messages = skew_safe_join(
            bidirectional_edges.unionByName(shortcuts),
            labels,
            {"downward": "downward", "sender": "node"},
            "inner",
        )
        candidates = union_by_name(
            [messages.drop("sender"), labels.withColumn("own", col("label"))]
        )
        min_labels = candidates.groupBy(*keys).agg(
            F.min("label").alias("label"), F.min("own").alias("own")
        )
        min_labels = min_labels.selectExpr(*keys, "label", "label != own AS changed")
        labels, changed = work.save_measured(min_labels, count_if("changed"))
        labels = labels.drop("changed")
    return labels.groupBy("node").agg(
        expr("max(CASE WHEN downward THEN label.node END) AS above"),
        expr("max(CASE WHEN NOT downward THEN label.node END) AS below"),
    )
