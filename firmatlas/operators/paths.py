"""Graph traversal: reachability from sources and seeds, nearest-seed search, and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, lit, struct

from firmatlas.operators.joins import skew_safe_join, union_by_name
from firmatlas.sources.tables import create_empty_df, read_table
from firmatlas.sources.workspace import Workspace, save, workspace

_STEPS_PER_JOB = 4


def find_reachable_from_sources(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with every ``source`` that reaches it and the ``depth`` of the shortest path.

    ``edges`` holds distinct directed edges ``(a, b)`` without self-loops. A source has in-degree 0.
    Chains of nodes with in-degree 1 are first compressed by pointer doubling, in a logarithmic
    number of iterations. Only junctions (in-degree above 1) are traversed one step at a time.
    """
    with workspace(edges.sparkSession, "sources") as work:
        links = _compress_chains(edges, work)
        from_source = links.filter("kind = 'source'").selectExpr(
            "node", "up AS source", "depth", "single"
        )
        from_junction = links.filter("kind = 'junction'").selectExpr(
            "node", "up", "depth AS length", "single"
        )

        def extend_paths(next_links: DataFrame, reached: DataFrame) -> DataFrame:
            joined = skew_safe_join(
                next_links,
                reached.select("node", "source", "depth"),
                {"up": "node"},
                "inner",
            )
            return joined.selectExpr("node", "source", "depth + length AS depth")

        # Each iteration appends its frontier: the pairs that are new or were reached by a shorter path.
        reached_path = f"{work.folder}/reached"
        keys = ["node", "source"]
        candidates = from_source.filter("NOT single").select(*keys, "depth")
        reached = create_empty_df(edges.sparkSession, candidates.schema)
        while True:
            candidates = work.save(
                candidates.groupBy(*keys).agg(F.min("depth").alias("depth"))
            )
            known_depths = (
                reached.join(candidates, keys, "semi")
                .groupBy(*keys)
                .agg(F.min("depth").alias("known"))
            )
            improved = (
                candidates.join(known_depths, keys, "left")
                .filter("known IS NULL OR depth < known")
                .drop("known")
            )
            frontier, frontier_size = work.save_measured(improved, count("*"))
            if not frontier_size:
                break
            frontier.write.mode("append").parquet(reached_path)
            reached = read_table(edges.sparkSession, reached_path, frontier.schema)
            candidates = extend_paths(from_junction.filter("NOT single"), frontier)
        reached = reached.groupBy(*keys).agg(F.min("depth").alias("depth"))

        chain_paths = [
            from_source.filter("single").drop("single"),
            extend_paths(from_junction.filter("single"), reached),
        ]
        return save(union_by_name([reached, *chain_paths]))


def _compress_chains(edges: DataFrame, work: Workspace) -> DataFrame:
    """Repoint each edge's start node (``up``) to the nearest upstream source or junction, accumulating ``depth``.

    An edge whose ``kind`` remains ``chain`` is on or downstream of a cycle that no source reaches.
    """
    fan_in = edges.groupBy(col("b").alias("node")).agg(
        (count("*") == 1).alias("single")
    )
    links = skew_safe_join(edges.selectExpr("b AS node", "a AS up"), fan_in, "node")
    links = skew_safe_join(
        links, fan_in.withColumnRenamed("single", "up_single"), {"up": "node"}
    ).selectExpr(
        "node",
        "single",
        "up",
        "1L AS depth",
        "CASE WHEN up_single THEN 'chain' WHEN NOT up_single THEN 'junction' ELSE 'source' END AS kind",
    )
    previous_count = None
    while True:
        links, chain_count = work.save_measured(links, count_if(col("kind") == "chain"))
        if chain_count in (0, previous_count):
            return links
        previous_count = chain_count
        parent_links = links.filter("single").selectExpr(
            "node", "up AS next_up", "depth AS next_depth", "kind AS next_kind"
        )
        compressed = skew_safe_join(
            links.filter("kind = 'chain'"), parent_links, {"up": "node"}, "inner"
        ).selectExpr(
            "node",
            "single",
            "next_up AS up",
            "depth + next_depth AS depth",
            "next_kind AS kind",
        )
        links = links.filter("kind != 'chain'").unionByName(compressed)


def reachable(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each distinct ``node`` in ``seeds`` or reachable from them along the directed edges ``(a, b)``.

    Pointer doubling on one outgoing edge per node builds shortcuts of 2, 4, 8... hops, so the search
    crosses a long chain in a logarithmic number of iterations. Each iteration writes only its frontier.
    """
    with workspace(edges.sparkSession, "reachable") as work:
        edges = work.save(edges.filter("a != b").select("a", "b"))
        all_edges, shortcuts, previous_count = (
            [edges],
            edges.groupBy("a").agg(F.min("b").alias("b")),
            None,
        )
        while True:
            doubled = skew_safe_join(
                shortcuts,
                shortcuts.selectExpr("a AS via", "b AS end"),
                {"b": "via"},
                "inner",
            )
            shortcuts, shortcut_count = work.save_measured(
                doubled.selectExpr("a", "end AS b"), count("*")
            )
            all_edges.append(shortcuts)
            if shortcut_count in (0, previous_count):
                break
            previous_count = shortcut_count
        all_edges = work.save(union_by_name(all_edges))

        frontiers, added = [work.save(seeds.select("node").distinct())], True
        while added:
            successors = (
                skew_safe_join(all_edges, frontiers[-1], {"a": "node"}, "semi")
                .selectExpr("b AS node")
                .distinct()
            )
            frontier, added = work.save_measured(
                successors.join(union_by_name(frontiers), "node", "anti"), count("*")
            )
            frontiers.append(frontier)
        return save(union_by_name(frontiers))


def find_nearest_seeds(
    members: DataFrame, seeds: DataFrame, max_steps: int
) -> DataFrame:
    """Return each ``node`` within ``max_steps`` of a seed, with its nearest ``seed`` and the ``distance`` to it.

    Ties go to the smallest seed. ``members`` pairs a ``node`` with a ``hub``, and nodes that share a
    hub are one step apart. Messages are aggregated per hub, which avoids a self-join of its members.
    """
    with workspace(members.sparkSession, "seeds") as work:
        members = work.save(members)
        reached = seeds.select(
            "node", lit(0).alias("distance"), col("node").alias("seed")
        ).distinct()
        for step in range(1, max_steps + 1):
            reached = work.save(reached)
            frontier = reached.filter(col("distance") == step - 1).select(
                "node", "seed"
            )
            hubs = (
                skew_safe_join(members, frontier, "node", "inner")
                .groupBy("hub")
                .agg(F.min("seed").alias("seed"))
            )
            messages = skew_safe_join(members, hubs, "hub", "inner").select(
                "node", lit(step).alias("distance"), "seed"
            )
            nearest = (
                reached.unionByName(messages)
                .groupBy("node")
                .agg(F.min(struct("distance", "seed")).alias("near"))
            )
            reached = nearest.select("node", "near.*")
        return save(reached)


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return the PageRank ``score`` and in-degree (``fan_in``) of each ``node`` in the distinct edges ``(a, b)``.

    Scores start uniform and flow from ``a`` to ``b``; dangling nodes distribute their score over
    all nodes. The uniform term in each iteration is a scalar, so the result is a weighted sum of
    the uniform vector propagated 0, 1, 2, ... steps. Nodes without long incoming paths drop out
    of these vectors, which makes later steps much cheaper than full iterations.
    """
    with workspace(edges.sparkSession, "page-rank") as work:
        fan_out = edges.groupBy("a").agg(count("*").alias("fan_out"))
        edges = work.save(skew_safe_join(edges, fan_out, "a"))
        endpoints = union_by_name(
            [
                edges.selectExpr("a AS node", "0 AS fan_in"),
                edges.selectExpr("b AS node", "1 AS fan_in"),
            ]
        )
        initial_vector = (
            endpoints.groupBy("node")
            .agg(F.sum("fan_in").alias("fan_in"))
            .selectExpr("*", "0 AS step", "1D AS mass")
        )
        vector, node_count = work.save_measured(initial_vector, count("*"))
        vectors, totals = [vector], [float(node_count)]

        while len(totals) <= iterations and totals[-1]:
            steps = range(
                len(totals), min(len(totals) + _STEPS_PER_JOB, iterations + 1)
            )
            batch = []
            for step in steps:
                contributions = skew_safe_join(
                    edges, vector.select("node", "mass"), {"a": "node"}, "inner"
                )
                vector = contributions.groupBy(col("b").alias("node")).agg(
                    expr("sum(mass / fan_out) AS mass")
                )
                batch.append(vector.withColumn("step", lit(step)))
            mass_per_step = array(
                *(expr(f"sum(CASE WHEN step = {step} THEN mass END)") for step in steps)
            )
            saved_batch, batch_totals = work.save_measured(
                union_by_name(batch), mass_per_step
            )
            vectors.append(saved_batch)
            totals.extend(total or 0.0 for total in batch_totals)
            vector = saved_batch.filter(col("step") == steps[-1])

        weight = lit(_step_weights(totals, iterations, damping))[col("step")]
        scores = union_by_name(vectors).groupBy("node")
        return save(
            scores.agg(
                F.sum(col("mass") * weight).alias("score"),
                F.max("fan_in").alias("fan_in"),
            )
        )


def _step_weights(totals: list[float], iterations: int, damping: float) -> list[float]:
    """Compute the weight of each step's vector in the final scores, given each vector's total mass."""
    node_count = totals[0] or 1.0
    lost_mass = [before - after for before, after in zip(totals, [*totals[1:], 0.0])]
    weights = [1 / node_count]
    for _ in range(iterations):
        dangling_mass = sum(weight * mass for weight, mass in zip(weights, lost_mass))
        weights = [
            (1 - damping + damping * dangling_mass) / node_count,
            *(damping * weight for weight in weights),
        ]
    return weights
