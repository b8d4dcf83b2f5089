"""Connected components of a document graph, computed entirely in Spark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.workspace import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each document in the (doc_id, other_id) pairs with the minimum id in its component.

    The minimum id itself gets no row. Each iteration attaches a node's smaller neighbours to the
    smallest of them and then applies one step of pointer jumping, until only star graphs remain.
    This halves long chains and never increases the edge count. Minima are pre-aggregated, and both
    sides of each join are materialized, which lets Spark split a skewed node's edges across tasks.
    """
    node = F.col("doc_id")
    lower = F.col("lower")
    parent = F.col("parent")
    edges_df = pairs_df.select(
        F.greatest("doc_id", "other_id"), F.least("doc_id", "other_id")
    )
    while True:
        edges_df = materialize(
            edges_df.toDF("doc_id", "lower").filter(node != lower).distinct()
        )
        endpoints_df = edges_df.select(
            F.explode(F.array(node, lower)).alias("doc_id"), lower
        )
        nodes_df = endpoints_df.groupBy(node).agg(
            F.min(lower).alias("parent"), F.count("*").alias("degree")
        )
        children_df = materialize(nodes_df.filter(parent < node))
        parents_df = children_df.select(node, parent)
        if children_df.filter(F.col("degree") > 1).isEmpty():
            return parents_df.toDF("doc_id", "component_id")
        reparented_df = edges_df.join(parents_df, "doc_id").select(
            F.when(lower == parent, node).otherwise(lower).alias("doc_id"),
            parent.alias("lower"),
        )
        grandparents_df = reparented_df.join(
            parents_df.toDF("lower", "parent"), "lower", "left"
        )
        edges_df = grandparents_df.select(node, F.coalesce(parent, lower))
