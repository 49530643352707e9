"""Graph algorithms that traverse paths of any length in a logarithmic number of joins.

Every iteration is materialized, so query plans stay short and a lost executor costs at most one
iteration. Both sides of each join come directly from a shuffle, which lets adaptive query
execution split the skewed partitions of high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from makeready.workspace import materialize


def find_roots(parent_links: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``node`` and the number of ``steps`` to reach it.

    ``parent_links`` must be acyclic, with one row per node and its ``parent`` (null for a root).
    Uses pointer jumping: each iteration advances to the ancestor's ancestor, and only unresolved
    nodes are rewritten.
    """
    has_parent = col("parent").isNotNull()
    current = materialize(
        parent_links.select(
            "node",
            coalesce("parent", "node").alias("root"),
            has_parent.cast("bigint").alias("steps"),
            (~has_parent).alias("settled"),
        )
    )
    resolved = current.filter("settled")
    while not (unresolved := current.filter("not settled")).isEmpty():
        ancestors = resolved.union(unresolved).toDF(
            "root", "next_root", "more_steps", "settled"
        )
        current = materialize(
            unresolved.drop("settled")
            .join(ancestors, "root")
            .selectExpr(
                "node", "next_root AS root", "steps + more_steps AS steps", "settled"
            )
        )
        resolved = resolved.union(current.filter("settled"))
    return resolved.drop("settled")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node it is connected to.

    ``edges`` has the columns ``one`` and ``other``. The smallest node of each component is omitted
    from the result. Each iteration contracts every node into its smallest neighbour and relabels
    the remaining edges. The number of nodes halves at least every two iterations.
    """
    edges = materialize(_canonicalise_edges(edges))
    labels = edges.limit(0).toDF("node", "component")
    while not edges.isEmpty():
        adjacency = edges.union(edges.select("other", lit(None))).toDF(
            "node", "neighbour"
        )
        parent_links = adjacency.groupBy("node").agg(F.min("neighbour").alias("parent"))
        roots = find_roots(parent_links).filter("steps > 0").select("node", "root")
        labels = materialize(_relabel_nodes(labels, "component", roots).union(roots))
        edges = materialize(
            _canonicalise_edges(
                _relabel_nodes(_relabel_nodes(edges, "one", labels), "other", labels)
            )
        )
    return labels


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger to its smaller node, and deduplicate."""
    endpoints = (
        greatest("one", "other").alias("one"),
        least("one", "other").alias("other"),
    )
    return edges.filter("one != other").select(*endpoints).distinct()


def _relabel_nodes(df: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    joined = df.join(label_mapping.toDF(column, "new_name"), column, "left")
    return joined.withColumn(column, coalesce("new_name", column)).select(*df.columns)
