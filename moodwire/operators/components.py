"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain of n nodes takes
about log n iterations, and no step increases the edge count. Each node's minimum neighbour is found
by partial aggregation and joined back, so no single task gets all edges of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from moodwire.operators.lookups import join_lookup
from moodwire.operators.sizing import drop_size_estimate
from moodwire.workspace import checkpoint_dataframe


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Compute ``(node, root)`` assignments from undirected ``(node, neighbour)`` edges.

    The root is the smallest node in its component. Roots have no row of their own.
    """
    edges = checkpoint_dataframe(
        input_edges.filter(col("node") != col("neighbour"))
        .select(
            greatest("node", "neighbour").alias("node"),
            least("node", "neighbour").alias("neighbour"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint_dataframe(
            _small_star(checkpoint_dataframe(_large_star(drop_size_estimate(edges))))
        )
    return edges.withColumnRenamed("neighbour", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    return edges.select(inline(array(struct("node", "neighbour"), reversed_edge)))


def _with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add ``least``, the minimum of each ``endpoint``'s smaller neighbours, or null if none."""
    min_neighbours = edges.groupBy(col("node").alias(endpoint)).agg(
        F.min("neighbour").alias("least")
    )
    return join_lookup(
        edges,
        checkpoint_dataframe(min_neighbours),
        endpoint,
        struct("node", "neighbour"),
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    target = coalesce("least", "neighbour").alias("neighbour")
    return _with_min_neighbour(edges, "neighbour").select("node", target)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    is_min_neighbour = col("neighbour") == col("least")
    source = when(is_min_neighbour, col("node")).otherwise(col("neighbour"))
    return (
        _with_min_neighbour(edges, "node")
        .select(source.alias("node"), col("least").alias("neighbour"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            count("*").alias("degree"),
            bool_or(col("neighbour") < col("node")).alias("is_leaf"),
        )
    )
    return degrees.filter(col("is_leaf") & (col("degree") > 1)).isEmpty()
