"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxfines.llm.storage import stored


def _nearest_root(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with the smallest node among u and all its v.

    The minimum is taken before the shuffle and joined back, so a node with very many
    neighbours is never gathered in one task.
    """
    roots = edges.groupBy("u").agg(F.min("v").alias("root"))
    return edges.join(roots, "u").withColumn("root", F.least("u", "root"))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node``, ``component`` (its smallest node).

    ``links`` has two columns of node ids in any order; repeated links and links from a node to
    itself are harmless, links with a null end are left out. Large-star and small-star steps
    alternate until the links form stars around the smallest node of each component. That takes
    about log2(nodes) rounds even for long chains.
    """
    a, b = links.columns
    links = links.dropna().select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = stored(links.where("u != v").distinct(), "links")
    before = None
    while True:
        # Large star: hang every larger neighbour of a node on the node's smallest neighbour.
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _nearest_root(both).where("v > u").select(F.col("v").alias("u"), F.col("root").alias("v")).distinct()
        # Small star: hang a node and its smaller neighbours on the smallest of them.
        smaller = _nearest_root(larger)
        edges = smaller.select(F.explode(F.array(F.struct("u", F.col("root").alias("v")), F.struct(F.col("v").alias("u"), F.col("root").alias("v")))).alias("e"))
        edges = stored(edges.select("e.u", "e.v").where("u != v").distinct(), "stars")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))"), F.expr("bit_xor(xxhash64(v, u, 1))")).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
