"""Compute connected components with iterative joins, checkpointing to truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from wardledger.operators.joins import join_skewed, prevent_broadcast
from wardledger.workspace import checkpoint


def group_by_shared_tokens(tokens_df: DataFrame) -> DataFrame:
    """Group each `node` with the nodes it shares a `token` with, directly or transitively.

    Returns `node` and `root`, the smallest node in its component, for every non-root node. Nodes
    that share a token are linked to the smallest of them instead of pairwise, so a token shared
    by a million nodes produces only a million edges.
    """
    shared_tokens_df = (
        tokens_df.groupBy("token")
        .agg(F.min("node").alias("root"), F.max("node").alias("largest"))
        .filter("root < largest")
        .drop("largest")
    )
    edges = join_skewed(tokens_df, prevent_broadcast(shared_tokens_df), ["token"])
    return connected_components(edges.select("node", "root"))


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `input_edges` has two columns. This alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014): the number of iterations is
    logarithmic in the length of the longest path, and the number of edges never grows.
    """
    endpoints = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    edges = checkpoint(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_large_star(_small_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, outward)")
    degrees = endpoints.groupBy("node").agg(
        F.max("outward").alias("outward"), count("*").alias("all")
    )
    return degrees.filter("outward = 1 AND all > 1").isEmpty()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "root")
    return (
        join_skewed(edges, min_neighbours, ["root"], "left")
        .select("node", coalesce("smallest", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    return join_skewed(edges, _smallest_neighbours(edges), ["node"]).selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )
