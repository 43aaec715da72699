"""Join-based graph algorithms, checkpointed so that a lost executor costs only one iteration."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.operators.joins import hash_lookup_join, lookup_join
from tillbook.storage.workspace import IterationCheckpointer, materialize

_UNHASHED_PASSES = 3


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge between `source` and `target` in both directions."""
    forward = F.struct("source", "target")
    reverse = F.struct(F.col("target").alias("source"), F.col("source").alias("target"))
    other_cols = [name for name in edges.columns if name not in ("source", "target")]
    return edges.select(F.inline(F.array(forward, reverse)), *other_cols)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the output of `component_labels` with the `size` of each node's component."""
    labels = materialize(component_labels(edges))
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return lookup_join(labels, sizes, ["component"]).select("node", "component", "size")


def component_labels(edges: DataFrame) -> DataFrame:
    """Label each `node` linked to another with its `component`, the minimum reachable node id.

    Each iteration contracts every node into the minimum of itself and its neighbours. The first
    iterations compare node ids, which immediately collapses a star centred on its minimum node.
    Later ones compare reseeded hashes, which removes a constant fraction of the nodes of any graph
    (Bögeholz, Brand and Todor, 2020), so even a long chain needs only O(log n) iterations.
    """
    mappings = []
    checkpointer = IterationCheckpointer()
    while not (edges := checkpointer.store(_deduplicate_edges(edges))).isEmpty():
        mappings.append(_find_min_neighbours(edges, pass_no=len(mappings)))
        edges = _moved(_moved(edges, "source", mappings[-1]), "target", mappings[-1])
    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    for mapping in reversed(mappings):
        labels = checkpointer.store(_moved(mapping, "label", labels))
    if len(mappings) < _UNHASHED_PASSES:
        return labels.toDF("node", "component")
    components = labels.groupBy("label").agg(F.min("node").alias("component"))
    return lookup_join(labels, components, ["label"]).drop("label")


def page_rank(
    nodes: DataFrame,
    cliques: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
) -> DataFrame:
    """Compute the PageRank `score` of each `node` in the graph formed by `cliques`.

    Each clique has a `clique` id and distinct `nodes`; two nodes have one edge per shared clique.
    Edges are never materialized: a node receives the clique's total minus its own contribution.
    Scores sum to 1, and each has a relative error of at most `tolerance`.

    Scores are proportional to the solution of `rank = 1 + damping * incoming rank`. If no node's
    absolute residual exceeds e, every rank has a relative error of at most e, and normalising the
    ranks to sum to 1 at most doubles that error.
    """
    members = cliques.filter(F.size("nodes") > 1).select(
        "clique",
        (F.size("nodes") - 1).alias("others"),
        F.explode("nodes").alias("node"),
    )
    ranks = _solve_ranks(members, damping, tolerance / (2 + tolerance))
    ranked = nodes.join(ranks, "node", "left").fillna({"rank": 1.0})
    score = F.try_divide("rank", F.lit(ranked.agg(total("rank")).first()[0]))
    return ranked.select("node", score.alias("score"))


def _solve_ranks(members: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Solve the rank equations by the conjugate gradient method (Chronopoulos and Gear, 1989).

    The system is symmetric in terms of rank divided by weighted degree. This lets the method
    converge in a few iterations, whereas power iteration takes dozens on chains and stars.
    """
    rank = F.col("rank")
    residual = F.col("residual")
    degree = F.col("strength")
    checkpointer = IterationCheckpointer()
    clique_window = Window.partitionBy("clique")
    initial_cols = {
        "residual": F.lit(1.0),
        **dict.fromkeys(["rank", "move", "effect"], F.lit(0.0)),
    }
    state = checkpointer.store(
        members.groupBy("node").agg(F.sum("others").alias("strength"))
    )
    state = state.withColumns(initial_cols)
    prev_norm, step, max_residual = math.inf, 1.0, 1.0
    while max_residual > tolerance:
        contributions = state.select("node", (residual / degree).alias("offer"))
        incoming = (
            hash_lookup_join(members, contributions, ["node"])
            .withColumn(
                "from_others", F.sum("offer").over(clique_window) - F.col("offer")
            )
            .groupBy("node")
            .agg(F.sum("from_others").alias("incoming"))
        )
        state = checkpointer.store(state.join(incoming, "node"))
        residual_matvec = residual - damping * F.col("incoming")
        norm, curvature = state.agg(
            total(residual * residual / degree),
            total(residual_matvec * residual / degree),
        ).first()
        if not norm:
            break
        beta = norm / prev_norm
        prev_norm = norm
        step = norm / (curvature - beta * norm / step)
        direction = residual + beta * F.col("move")
        direction_matvec = residual_matvec + beta * F.col("effect")
        updates = {
            "rank": rank + step * direction,
            "residual": residual - step * direction_matvec,
        }
        state = state.withColumns(
            {"move": direction, "effect": direction_matvec, **updates}
        ).drop("incoming")
        max_residual = state.agg(F.max(F.abs(residual))).first()[0]
    return state.select("node", "rank")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("source", "target")
    ordered = edges.select(
        F.least(*endpoints).alias("source"), F.greatest(*endpoints).alias("target")
    )
    return ordered.filter(F.col("source") != F.col("target")).distinct()


def _find_min_neighbours(edges: DataFrame, pass_no: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        priority = (
            F.xxhash64(F.lit(pass_no), node_col)
            if pass_no >= _UNHASHED_PASSES
            else F.lit(0)
        )
        return F.struct(priority.alias("lot"), F.col(node_col).alias("node"))

    min_node = F.min(F.least(sort_key("source"), sort_key("target")))["node"]
    edges_by_node = symmetrize_edges(edges).groupBy(F.col("source").alias("node"))
    return materialize(edges_by_node.agg(min_node.alias("label")))


def _moved(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its label in `mapping`, if it has one."""
    labels = mapping.toDF(column, "_moved")
    joined = lookup_join(df, labels, [column], how="left")
    return joined.withColumn(column, F.coalesce("_moved", column)).select(df.columns)
