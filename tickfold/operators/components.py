"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never grows, and the number of iterations is logarithmic in component size, even for
one long chain. The joins are salted to handle skew, so a single node may have any fraction of the
edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from tickfold.operators.salting import join_salted, salt_bitmask
from tickfold.storage.files import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to the minimum node of its component, `least`.

    The minimum nodes themselves have no output row.
    """
    endpoint_cols = edges_df.columns
    graph_df = edges_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("least")
    )
    graph_df = graph_df.filter(col("node") != col("least"))
    while True:
        graph_df = materialize(_small_star(_large_star(graph_df)), "components")
        if _is_star_forest(graph_df):
            return graph_df


def _symmetrize_edges(graph_df: DataFrame) -> DataFrame:
    directed_edges = (
        struct(col(src).alias("centre"), col(dst).alias("neighbour"))
        for src, dst in (("node", "least"), ("least", "node"))
    )
    return graph_df.select(inline(array(*directed_edges)))


def _large_star(graph_df: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of that node and its neighbours."""
    neighbourhoods = _symmetrize_edges(graph_df).groupBy(col("centre").alias("least"))
    min_neighbour_df = neighbourhoods.agg(
        F.min("neighbour").alias("lowest"), salt_bitmask("neighbour")
    )
    smaller_neighbour_df = min_neighbour_df.filter(col("lowest") < col("least"))
    joined_df = join_salted(graph_df, smaller_neighbour_df, "least", "node", "left")
    return joined_df.select("node", coalesce("lowest", "least").alias("least"))


def _small_star(graph_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    min_neighbour_df = graph_df.groupBy("node").agg(
        F.min("least").alias("lowest"), salt_bitmask("least")
    )
    neighbour = col("least")
    node_to_relink = when(neighbour == col("lowest"), col("node")).otherwise(neighbour)
    relinked_df = join_salted(graph_df, min_neighbour_df, "node", "least").select(
        node_to_relink.alias("node"), "lowest"
    )
    return relinked_df.withColumnRenamed("lowest", "least").distinct()


def _is_star_forest(graph_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    neighbourhoods = _symmetrize_edges(graph_df).groupBy("centre")
    degrees_df = neighbourhoods.agg(
        F.min("neighbour").alias("lowest"), count("*").alias("degree")
    )
    return degrees_df.filter(
        (col("lowest") < col("centre")) & (col("degree") > 1)
    ).isEmpty()
