"""Pointer chain resolution and connected components in a logarithmic number of joins.

Each iteration is materialized to the shared scratch directory. This truncates the lineage and
limits recomputation after an executor failure to one iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, zeroifnull

from tidebook.operators.joins import join_null_safe
from tidebook.sources.scratch import materialize


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Follow each ``node``'s single ``target`` to a terminal node using pointer jumping.

    Returns each node's final ``target``, the ``hops`` to it, and whether the chain ``ends``. The
    first two are undefined for a chain that enters a cycle.

    Each iteration quadruples the distance covered. If a finite chain is longer than that, one of
    its nodes resolves in the next iteration. Once no new node resolves, only cycles remain.
    """
    paths = pointers.selectExpr("node", "target", "1L AS hops", "false AS ends")
    previous_count = None
    while True:
        paths = materialize(reduce(_extend_paths, [paths] * 4), "paths")
        unresolved_count = paths.filter("NOT ends").count()
        if unresolved_count in (0, previous_count):
            return paths
        previous_count = unresolved_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of undirected edges ``(node, other)`` with its component's minimum node.

    Each node points to the minimum of its smaller neighbours. The resulting trees are contracted,
    and the process repeats on the edges between them. The number of trees that still have edges
    at least halves every two iterations. A component's minimum node is its own label and is
    omitted from the output.
    """
    active_edges = _canonicalize_edges(edges)
    labels = active_edges.limit(0)
    while not active_edges.isEmpty():
        min_neighbours = active_edges.groupBy("node").agg(
            F.min("target").alias("target")
        )
        roots = resolve_pointer_chains(min_neighbours).select("node", "target")
        labels = _relabel(labels, "target", roots).unionByName(roots)
        edges = active_edges.toDF("node", "other")
        active_edges = _canonicalize_edges(
            _relabel(_relabel(edges, "node", roots), "other", roots)
        )
    return materialize(labels.toDF("node", "component"), "components")


def _extend_paths(paths: DataFrame, onward: DataFrame) -> DataFrame:
    """Extend each path with the one starting at its target, or mark it ended if there is none."""
    onward = onward.toDF("target", "onward_target", "onward_hops", "onward_ends")
    return join_null_safe(paths, onward, ["target"], "left").select(
        "node",
        coalesce("onward_target", "target").alias("target"),
        (col("hops") + zeroifnull("onward_hops")).alias("hops"),
        coalesce("onward_ends", lit(True)).alias("ends"),
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from larger ``node`` to smaller ``target``; drop duplicates and self-loops."""
    oriented_edges = edges.filter(col("node") != col("other")).select(
        greatest("node", "other").alias("node"), least("node", "other").alias("target")
    )
    return materialize(oriented_edges.distinct(), "links")


def _relabel(edges: DataFrame, endpoint: str, roots: DataFrame) -> DataFrame:
    joined = join_null_safe(edges, roots.toDF(endpoint, "root"), [endpoint], "left")
    return joined.withColumn(endpoint, coalesce("root", endpoint)).drop("root")
