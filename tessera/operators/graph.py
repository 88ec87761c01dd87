"""Connected components, and suppliers grouped by the skus they share.

Components are found by alternating two steps over the links until they stop changing. First
every node tells its larger neighbours of the smallest node it knows, then its smaller ones.
Each component ends as a star around its smallest node. The rounds grow with the logarithm of
the longest chain, not with its length, and no group of nodes is ever gathered in one task: a
step is an aggregate, which is combined before its shuffle, and a join, whose large partitions
adaptive execution splits. Each round's links are checkpointed to the shared checkpoint folder,
which cuts the lineage and lets a lost executor be replaced without repeating earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def _to_smallest(links: DataFrame) -> DataFrame:
    """``larger, smaller`` links with each node's neighbours moved to the smallest node it knows."""
    both = links.select(F.col("larger").alias("node"), F.col("smaller").alias("other")).unionByName(
        links.select(F.col("smaller").alias("node"), F.col("larger").alias("other"))
    )
    known = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    upward = (
        both.join(known, "node")
        .where("other > node")
        .select(F.col("other").alias("larger"), F.col("least").alias("smaller"))
        .distinct()
    )
    least = upward.groupBy("larger").agg(F.min("smaller").alias("least"))
    downward = upward.join(least, "larger").where("smaller > least").select(F.col("smaller").alias("larger"), "least")
    return downward.unionByName(least).distinct().withColumnRenamed("least", "smaller")


def components(links: DataFrame) -> DataFrame:
    """The component, named by its smallest node, of every node that ``links`` joins to another.

    ``links`` has two columns of one ordered type. Links with null or from a node to itself
    say nothing, so their nodes may be missing from the result ``node, component``.
    """
    ensure_checkpoint_dir(links.sparkSession)
    one, other = (F.col(f"`{name}`") for name in links.columns)
    links = (
        links.where(one != other)
        .select(F.greatest(one, other).alias("larger"), F.least(one, other).alias("smaller"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("larger", "smaller"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = _to_smallest(links).checkpoint()
    stars = links.select(F.col("larger").alias("node"), F.col("smaller").alias("component"))
    return stars.unionByName(links.select(F.col("smaller").alias("node"), F.col("smaller").alias("component")).distinct())


def connected_components(edges: DataFrame, node: str, via: str) -> DataFrame:
    """Components of the ``node`` values linked through shared non-null ``via`` values.

    Returns ``(node, component, component_size)`` with ``component`` the smallest
    node of the group in binary string order. Nodes with no shared link are
    groups of one.
    """
    pairs = edges.where(F.col(node).isNotNull()).select(F.col(node).alias("node"), F.col(via).alias("via")).distinct()
    first = pairs.where(F.col("via").isNotNull()).groupBy("via").agg(F.min("node").alias("first"))
    found = components(pairs.join(first, "via").select("node", "first"))
    labels = (
        pairs.select("node").distinct().join(found, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias(node), "component", "component_size")


def sku_supplier_components(lookup: DataFrame) -> DataFrame:
    """Suppliers grouped by the skus they share, to see who competes for the same products."""
    return connected_components(lookup.select("supplier_id", "sku"), "supplier_id", "sku")
