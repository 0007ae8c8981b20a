"""Spelling groups: connected components of address keys one edit apart.

Pairs at Levenshtein distance exactly 1 are found without comparing all pairs:

* one key is the other with one character deleted: join each key's single-character
  deletions to the keys themselves (at most ``len(key)`` matches per key);
* the keys have equal length and differ in one position: every key is written once per
  position with that character masked; keys sharing a masked form are all pairwise one edit
  apart, so each is linked to the smallest of them (a star), never to every other member.

Components are then found by iterated minimum-label propagation with pointer jumping over
these links, with the labels checkpointed each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxfines.operators.joins import join_dimension
from wxfines.session import materialize

# Stands in for the masked character; address keys hold ASCII letters only.
MASK = "*"


def _variants(nodes: DataFrame, masked: bool) -> DataFrame:
    """(key, variant) for every position of every key: the key with that character deleted,
    or replaced by the mask. Positions are exploded first, so the variants are plain
    (generated-code) string expressions."""
    k = F.col("address_key")
    at = nodes.select(k, F.explode(F.sequence(F.lit(1), F.length(k))).alias("_i"))
    head = F.substring(k, F.lit(1), F.col("_i") - 1)
    tail = F.substring(k, F.col("_i") + 1, F.length(k))
    middle = [F.lit(MASK)] if masked else []
    return at.select(k.alias("key"), F.concat(head, *middle, tail).alias("variant"))


def one_edit_links(nodes: DataFrame) -> DataFrame:
    """Undirected links (src, dst) between keys of ``nodes`` (address_key) one edit apart."""
    n_nodes = nodes.count()
    deletions = _variants(nodes, masked=False).select(
        F.col("key").alias("src"), F.col("variant").alias("dst")
    ).distinct()
    del_links = join_dimension(
        deletions, nodes.select(F.col("address_key").alias("dst")), "dst", "inner", dim_rows=n_nodes
    )
    masked = _variants(nodes, masked=True).select(F.col("key").alias("node"), F.col("variant").alias("_mask"))
    hubs = masked.groupBy("_mask").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("_n"))
    star = masked.join(hubs.where(F.col("_n") >= 2), "_mask").where(F.col("node") != F.col("hub"))
    sub_links = star.select(F.col("node").alias("src"), F.col("hub").alias("dst"))
    one_way = del_links.unionByName(sub_links)
    both = one_way.unionByName(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.distinct()


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node of each connected component.

    Each round every node takes the smallest label among itself and its neighbours, then
    jumps to its label's label (labels are always nodes of the same component), which roughly
    halves the remaining distance to the component's minimum; rounds stop when nothing changes.
    """
    labels = materialize(nodes.select(F.col("address_key").alias("node"), F.col("address_key").alias("label")))
    links = materialize(links)
    n_nodes = labels.count()
    while True:
        sent = join_dimension(
            links, labels.select(F.col("node").alias("src"), F.col("label").alias("_l")), "src",
            "inner", dim_rows=n_nodes,
        )
        best = sent.groupBy(F.col("dst").alias("node")).agg(F.min("_l").alias("_in"))
        spread = labels.join(best, "node", "left").select(
            "node", F.least("label", F.coalesce("_in", "label")).alias("label"),
            F.col("label").alias("_old"),
        )
        parents = spread.select(F.col("node").alias("label"), F.col("label").alias("_up"))
        jumped = join_dimension(spread, parents, "label", "left", dim_rows=n_nodes).select(
            "node", F.least("label", F.coalesce("_up", "label")).alias("label"), "_old",
        )
        updated = materialize(jumped.withColumn("_changed", F.col("label") != F.col("_old")))
        changed = updated.where("_changed").limit(1).count()
        labels = updated.select("node", "label")
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))


def address_spelling_groups(normalized: DataFrame, min_length: int = 5) -> DataFrame:
    """One row per address key of at least ``min_length`` characters: its group (smallest key
    of its component), the group's size and the key's fine count."""
    counts = normalized.groupBy("address_key").agg(F.count(F.lit(1)).alias("fines"))
    nodes = materialize(counts.where(F.length("address_key") >= min_length))
    comps = connected_components(nodes, one_edit_links(nodes.select("address_key")))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        comps.join(sizes, "component")
        .join(nodes, comps["node"] == nodes["address_key"])
        .select("address_key", F.col("component").alias("group_id"), "group_size", "fines")
    )
