"""Connected components by alternating large-star and small-star contraction.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It needs about
log n iterations even for one long chain, and the edge count never grows. Neighbours are reduced by
``min`` aggregates and joined back as lookups, so no task collects a high-degree node's edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.joins import lookup_join
from quotemill.runtime import iterate_until


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node; a root is its component's smallest node.

    ``edges`` has two columns holding the endpoints of each edge, in either order.
    """
    stars = iterate_until(
        _canonicalize_edges(edges),
        lambda links: _small_star(_large_star(links)),
        _is_star_forest,
    )
    return stars.toDF("node", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoint_cols = edges.columns
    links = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    return links.filter(F.col("high") != F.col("low")).distinct()


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(links).toDF("low", "least")
    joined = lookup_join(links, min_neighbours, ["low"], spread_by="high", how="left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = _find_min_neighbours(links).toDF("high", "least")
    joined = lookup_join(links, min_neighbours, ["high"], spread_by="low")
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = links.select(F.posexplode(F.array("high", "low")).alias("end", "node"))
    has_extra_edges = (F.min("end") == 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(has_extra_edges.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
