"""Iterative graph algorithms on edge tables.

Each iteration is a join and an aggregation with map-side combining; a node's neighbours are never
collected into a single row. Results are checkpointed to shared storage every few iterations, so
losing an executor only requires recomputing from the last checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.operators.skew import Salting, is_small, salted_join, shuffle_partitions
from cinefold.scratch import Snapshot, materialize, snapshot

# Recompute every node's label while more than this fraction of nodes has not converged.
RECOUNT_SHARE = 1 / 32

Send = Callable[[DataFrame], DataFrame]


@contextmanager
def sender(edges: DataFrame, source: str, target: str) -> Iterator[Send]:
    """Yield a function that joins ``edges`` to a table of node values on ``source``.

    The edges are partitioned, sorted and cached once, with hot source keys salted, so each call
    shuffles only the node values. Small graphs skip this preparation.
    """
    if is_small(edges):
        yield lambda values: edges.join(values, source)
        return
    salting = Salting.measure(edges, source)
    join_keys = salting.join_keys
    partitioned_edges = salting.scatter(edges, target).repartition(
        shuffle_partitions(edges), *join_keys
    )
    partitioned_edges = partitioned_edges.sortWithinPartitions(*join_keys).persist()
    try:
        partitioned_edges.count()
        yield lambda values: partitioned_edges.join(
            salting.replicate(values).hint("merge"), join_keys
        )
    finally:
        partitioned_edges.unpersist()


def iterate(
    start: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    iterations: int,
    store_every: int = 1,
) -> DataFrame:
    """Apply ``step`` a fixed number of times and return the checkpointed result."""
    state, checkpoint = start, None
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % store_every == 0 or iteration == iterations:
            checkpoint = _replace_snapshot(checkpoint, snapshot(state))
            state = checkpoint.data
    return state


def _replace_snapshot(old: Snapshot | None, new: Snapshot) -> Snapshot:
    if old:
        old.release()
    return new


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge ``a, b`` and its reverse in a single pass over ``edges``."""
    attribute_cols = [name for name in edges.columns if name not in ("a", "b")]
    return edges.selectExpr("stack(2, a, b, b, a) AS (a, b)", *attribute_cols)


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank as ``node, degree, score`` from distinct undirected edges ``a, b, weight``."""
    symmetric_edges = materialize(symmetrize_edges(edges))
    n_nodes = max(symmetric_edges.select("a").distinct().count(), 1)
    # Edges are symmetric, so a node's incoming edges also give its degree and strength.
    node_aggs = [F.count("*").alias("degree"), F.sum("weight").alias("strength")]
    initial_ranks = symmetric_edges.groupBy("a").agg(
        *node_aggs, F.lit(1 / n_nodes).alias("score")
    )
    contribution_sum = F.expr("sum(share * weight)")
    score = ((1 - damping) / n_nodes + damping * contribution_sum).alias("score")
    target_node = F.col("b").alias("a")

    with sender(symmetric_edges, "a", "b") as send:

        def update_ranks(nodes: DataFrame) -> DataFrame:
            contributions = send(nodes.selectExpr("a", "score / strength AS share"))
            return contributions.groupBy(target_node).agg(*node_aggs, score)

        ranks = iterate(initial_ranks, update_ranks, iterations, store_every=2)
    return ranks.selectExpr("a AS node", "degree", "score")


def hop_distances(
    memberships: DataFrame, member_col: str, group_col: str, start: DataFrame
) -> DataFrame:
    """Compute the minimum hop count from the members in ``start`` to every reachable member.

    Members that share a group are one hop apart. Returns ``member_col, hops``. The breadth-first
    search alternates between members and groups, so it never generates the member pairs within a
    group. It stops when no new member is found.
    """
    layers = [materialize(start.select(member_col, F.lit(0).alias("hops")))]
    with sender(memberships, member_col, group_col) as to_groups, sender(
        memberships, group_col, member_col
    ) as to_members:
        for hops in count(1):
            frontier_groups = to_groups(layers[-1]).select(group_col).distinct()
            neighbours = to_members(frontier_groups).select(member_col).distinct()
            # Any previously visited neighbour of the frontier must be in one of the last two layers.
            visited = reduce(DataFrame.union, layers[-2:])
            layer = snapshot(
                neighbours.join(visited, member_col, "left_anti").withColumn(
                    "hops", F.lit(hops)
                )
            )
            if not layer.rows:
                return reduce(DataFrame.union, layers)
            layers.append(layer.data)


def bipartite_k_core(edges: DataFrame, min_degree: int) -> DataFrame:
    """Find the largest subgraph of a bipartite graph in which all degrees are at least ``min_degree``.

    ``edges`` must have distinct rows and two columns, one per node type. Returns ``kind`` (the
    source column name), ``node`` and ``degree``. Low-degree nodes are pruned by decrementing their
    neighbours' degrees. Once a quarter of the checkpointed edges are obsolete, the rest are
    checkpointed again, so each iteration reads little more than the remaining graph.
    """
    (left, right), edge_snapshot, node_snapshot = edges.columns, snapshot(edges), None
    saltings = dict(
        zip(edges.columns, Salting.measure_each(edge_snapshot.data, left, right))
    )
    is_low_degree = F.col("degree") < min_degree
    directions = ((left, right), (right, left))
    retained_degree = F.when(~is_low_degree, F.col("degree"))
    degree_sums = {
        kind: F.sum(F.when(F.col("kind") == kind, retained_degree))
        for kind in edges.columns
    }

    def unpivot_endpoints(edges_df: DataFrame) -> DataFrame:
        return edges_df.unpivot([], [left, right], "kind", "node").selectExpr(
            "*", "1 AS degree"
        )

    def get_incident_edges(
        edges_df: DataFrame, nodes: DataFrame, kind: str, other_kind: str
    ) -> DataFrame:
        node_ids = nodes.filter(F.col("kind") == kind).selectExpr(f"node AS {kind}")
        return saltings[kind].join(edges_df, node_ids, other_kind, "left_semi")

    degree_updates = unpivot_endpoints(edge_snapshot.data)
    while True:
        # Previously pruned nodes receive only negative updates, so they remain excluded.
        nodes = degree_updates.groupBy("kind", "node").agg(
            F.sum("degree").alias("degree"), F.expr("max(degree) > 0 AS present")
        )
        remaining_nodes = nodes.filter("present").drop("present")
        node_snapshot = _replace_snapshot(
            node_snapshot,
            snapshot(remaining_nodes, _weak=F.count_if(is_low_degree), **degree_sums),
        )
        if not node_snapshot.figures["_weak"]:
            return node_snapshot.data
        degree_updates = retained_nodes = node_snapshot.data.filter(~is_low_degree)
        if (
            min(node_snapshot.figures[kind] or 0 for kind in degree_sums)
            <= 0.75 * edge_snapshot.rows
        ):
            retained_edges = get_incident_edges(
                get_incident_edges(edge_snapshot.data, retained_nodes, left, right),
                retained_nodes,
                right,
                left,
            )
            edge_snapshot = _replace_snapshot(edge_snapshot, snapshot(retained_edges))
            degree_updates = unpivot_endpoints(edge_snapshot.data)
            continue
        for kind, other_kind in directions:
            pruned_edges = get_incident_edges(
                edge_snapshot.data,
                node_snapshot.data.filter(is_low_degree),
                kind,
                other_kind,
            )
            degree_updates = degree_updates.union(
                pruned_edges.select(F.lit(other_kind), other_kind, F.lit(-1))
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for the edges ``a, b``, using the smallest node as the component ID.

    The smallest node of each component is omitted from the output. Uses the alternating algorithm
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014), which reduces
    even a long path to a star in a logarithmic number of iterations.
    """
    oriented_edges = edges.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").filter(
        "a != b"
    )
    edge_snapshot = snapshot(oriented_edges.distinct())
    while not _is_star_forest(edge_snapshot.data):
        large_star_snapshot = snapshot(_large_star(edge_snapshot.data))
        edge_snapshot = _replace_snapshot(
            edge_snapshot, snapshot(_small_star(large_star_snapshot.data))
        )
        large_star_snapshot.release()
    return edge_snapshot.data.toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes = (
        symmetrize_edges(edges)
        .groupBy("a")
        .agg(F.expr("count(1) > 1 AND min(b) < a AS inner"))
    )
    return nodes.filter("`inner`").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = symmetrize_edges(edges)
    min_neighbours = symmetric_edges.groupBy("a").agg(
        F.expr("least(a, min(b)) AS lowest")
    )
    reversed_edges = edges.selectExpr("b AS a", "a AS b")
    joined_df = salted_join(reversed_edges, min_neighbours, "a", by="b")
    return joined_df.selectExpr("b AS a", "lowest AS b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("a").agg(F.min("b").alias("lowest"))
    joined_df = salted_join(edges, min_neighbours, "a", by="b")
    return joined_df.selectExpr("if(b = lowest, a, b) AS a", "lowest AS b").distinct()


def label_propagation(edges: DataFrame, sync_iterations: int = 8) -> DataFrame:
    """Detect communities as ``node, community`` from distinct undirected edges ``a, b, weight``.

    Until convergence, each node adopts the label with the highest total weight among its
    neighbours, breaking ties by smallest label. It also votes for its own label through a self-loop
    with its maximum edge weight. If no neighbour shares that label, the self-vote is ignored about
    half the time.

    A label change increases intra-community weight unless a neighbour changes simultaneously, so
    only synchronous updates can oscillate forever. To prevent this, after ``sync_iterations`` each
    node applies its update only about half the time. The result does not depend on partitioning.

    Most iterations involve only a few unconverged nodes. A converged node is stable until a
    neighbour changes label, so those iterations count votes only for active nodes and checkpoint
    only the delta from the last full pass.
    """
    symmetric_edges = symmetrize_edges(edges)
    self_loops = symmetric_edges.groupBy("a").agg(
        F.col("a").alias("b"), F.max("weight").alias("weight")
    )
    labels = self_loops.selectExpr("a", "a AS label")
    checkpoint = None
    iterations = count()
    n_unconverged = F.count_if("unsettled")
    with sender(materialize(symmetric_edges.unionByName(self_loops)), "a", "b") as send:
        while (
            not checkpoint
            or checkpoint.figures["unsettled"] > RECOUNT_SHARE * checkpoint.rows
        ):
            updates = _choose_labels(send(labels), next(iterations), sync_iterations)
            checkpoint = _replace_snapshot(
                checkpoint, snapshot(updates, unsettled=n_unconverged)
            )
            labels = checkpoint.data.select("a", "label")

        base_labels, latest, delta = labels, checkpoint, None
        while latest.figures["unsettled"]:
            active_edges = send(
                latest.data.filter("unsettled").select("a", "moved")
            ).filter("moved OR a = b")
            # Materialize these so Spark knows they are the small side of their joins.
            active_nodes = snapshot(active_edges.selectExpr("b AS a").distinct())
            incoming_edges = snapshot(
                send(active_nodes.data).selectExpr("b AS a", "a AS b", "weight")
            )
            updates = _choose_labels(
                salted_join(incoming_edges.data, labels, "a", by="b"),
                next(iterations),
                sync_iterations,
            )
            updates = updates.filter("unsettled")
            if delta:
                updates = updates.join(
                    delta.data.selectExpr("a", "label AS held"), "a", "full"
                )
                updates = updates.withColumn("label", F.coalesce("label", "held")).drop(
                    "held"
                )
            latest = delta = _replace_snapshot(
                delta, snapshot(updates, unsettled=n_unconverged)
            )
            labels = base_labels.join(delta.data, "a", "left_anti").union(
                delta.data.select("a", "label")
            )
            active_nodes.release()
            incoming_edges.release()
    return labels.toDF("node", "community")


def _choose_labels(
    labelled_edges: DataFrame, iteration: int, sync_iterations: int
) -> DataFrame:
    """Return ``a, label, unsettled, moved`` for each node ``b``, given all its edges and the labels of ``a``."""
    is_sampled = f"hash(b, '{iteration}') >= 0"
    vote_aggs = (
        "sum(weight) AS votes",
        "bool_or(a = b) AS own",
        "bool_and(a = b) AS alone",
    )
    votes = labelled_edges.groupBy("b", "label").agg(*map(F.expr, vote_aggs))
    best_expr = f"min(struct(alone AND {is_sampled}, -votes, label, alone OR NOT own AS unsettled)) AS best"
    candidates = votes.groupBy("b").agg(
        F.expr(best_expr), F.expr("max(if(own, label, NULL)) AS held")
    )
    label_expr = f"if({iteration < sync_iterations} OR {is_sampled}, best.label, held)"
    return candidates.selectExpr(
        "b AS a",
        f"{label_expr} AS label",
        "best.unsettled",
        f"{label_expr} != held AS moved",
    )
