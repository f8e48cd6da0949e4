"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from panelspark.sources.workspace import materialize


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each id to the minimum id of its component, given edges from ``id`` to a smaller ``root``.

    The minimum ids themselves are omitted from the result. Each iteration hooks all of a node's
    parents onto the smallest one, then points the node at that parent's own parent (pointer
    jumping), which halves path lengths.
    """
    while True:
        nodes_df = edges_df.groupBy("id").agg(
            F.min("root").alias("least"), F.max("root").alias("most")
        )
        nodes_df = materialize(nodes_df, "nodes")
        # Both join sides read directly from a table, so Spark can split skewed root keys.
        parents_df = nodes_df.select(
            col("id").alias("least"), col("least").alias("above")
        )
        ancestors_df = nodes_df.join(parents_df, "least", "left")
        has_multiple_parents = col("least") < col("most")
        if ancestors_df.filter(
            has_multiple_parents | col("above").isNotNull()
        ).isEmpty():
            return nodes_df.select("id", col("least").alias("root"))
        shortcut_edges_df = ancestors_df.select(
            "id", coalesce("above", "least").alias("root")
        )
        other_parents_df = edges_df.join(
            nodes_df.filter(has_multiple_parents), "id"
        ).filter(col("root") > col("least"))
        hook_edges_df = other_parents_df.select(
            col("root").alias("id"), col("least").alias("root")
        ).distinct()
        edges_df = materialize(shortcut_edges_df.unionByName(hook_edges_df), "links")
