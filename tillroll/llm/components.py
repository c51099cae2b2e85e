"""Connected components by iterative graph contraction, with every step materialized in the shared checkpoint folder.

A labels table maps each ``node`` to its ``component``, the smallest reachable node. Nodes that would map to
themselves are omitted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their component labels."""
    mapping_df = labels.select(
        F.col("node").alias(column), F.col("component").alias("target")
    )
    return (
        df.join(mapping_df, column, "left")
        .withColumn(column, F.coalesce("target", column))
        .select(df.columns)
    )


def merge_components(labels: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``new_edges`` (node columns ``a`` and ``b``) and return the updated labels.

    Each iteration attaches every component to its smallest neighbour, so about log(nodes) are needed at worst.
    """
    edges = _cross_component_edges(new_edges, labels)
    while not edges.isEmpty():
        roots = _find_roots(
            edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("component"))
        )
        labels = materialize(
            relabel(labels, "component", roots).unionByName(roots), "components"
        )
        edges = _cross_component_edges(edges, roots)
    return labels


def _cross_component_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled_df = relabel(
        relabel(edges.select("a", "b"), "a", labels), "b", labels
    ).filter("a != b")
    return materialize(
        relabelled_df.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct(),
        "edges",
    )


def _find_roots(parents: DataFrame) -> DataFrame:
    """Resolve each node to its root by pointer jumping, which doubles the distance covered in each iteration."""
    parents = materialize(parents, "parents")
    while True:
        grandparents = materialize(
            relabel(
                parents.withColumn("before", F.col("component")), "component", parents
            ),
            "parents",
        )
        if grandparents.filter("component != before").isEmpty():
            return parents
        parents = grandparents.drop("before")
