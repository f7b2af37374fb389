"""Compute connected components and ancestor lists in a logarithmic number of iterations."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancyflow.operators.skew import Lookup, join_lookup
from vacancyflow.storage import Passes, materialize


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for the edge list (`a`, `b`), labelling each component with one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is mapped to the neighbour with the
    smallest hash, which shrinks any graph, including long chains, by a constant factor in expectation.
    """
    edges = materialize(_to_undirected_edges(edges))
    mappings, checkpoints = [], Passes("links")
    for seed in count():
        endpoints = edges.selectExpr("explode(array(a, b)) AS node", "a", "b")
        min_hash_endpoint = F.expr(
            f"IF(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b)"
        )
        target = F.min_by(
            min_hash_endpoint, F.xxhash64(F.lit(seed), min_hash_endpoint)
        ).alias("target")
        contraction = Lookup.of(endpoints.groupBy("node").agg(target))
        if mappings and not contraction.row_count:
            break
        mappings.append(contraction.table)
        remapped = contraction.renamed("b", "to_b").attach_to(
            contraction.renamed("a", "to_a").attach_to(edges, ["a"]), ["b"]
        )
        edges = checkpoints.store(
            _to_undirected_edges(remapped.selectExpr("to_a AS a", "to_b AS b"))
        )

    components = mappings.pop().toDF("node", "component")
    for mapping in reversed(mappings):
        joined = join_lookup(
            mapping, components.toDF("target", "component"), ["target"], "left"
        )
        components = joined.selectExpr(
            "node", "coalesce(component, target) AS component"
        )
    return components


def collect_ancestors(tree: DataFrame) -> DataFrame:
    """Return (`node`, `ancestors`) for unique (`node`, `parent`) rows. `ancestors` includes the node itself.

    Traversal stops at a null parent, an unknown parent or a cycle. Each iteration doubles the depth (pointer jumping).
    """
    paths = Lookup.of(
        tree.selectExpr("node", "array(node) AS ancestors", "parent AS next")
    )
    while True:
        joined = paths.renamed("next", "further", "beyond").attach_to(
            paths.table, ["next"], "left"
        )
        extended_paths = joined.selectExpr(
            "node",
            "array_union(ancestors, coalesce(further, array())) AS ancestors",
            "beyond AS next",
        )
        next_node_sql = "IF(array_contains(ancestors, next), NULL, next) AS next"
        paths = Lookup.of(extended_paths.selectExpr("node", "ancestors", next_node_sql))
        if paths.table.where("next IS NOT NULL").isEmpty():
            return paths.table.drop("next")
