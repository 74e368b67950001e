"""Record linkage: connected components of links, and groups of records that share a key.

Components are found by alternating two star operations.  In each, every node
learns the smallest node among its neighbours (a grouped ``min``, combined
map-side) and the neighbours are linked to that smallest node instead.  The
links of a component shrink to a star around its smallest node in a number of
rounds that grows at worst with the squared logarithm of the component's size,
whatever the order of ids along a chain, so there is no cap on rounds.

No pairs of records are formed from a shared key: each record is linked to the
key's smallest record only.  Lineage is cut each round with ``checkpoint()``
into the session's shared checkpoint folder, so a lost executor recomputes at
most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir


def _with_smallest(links: DataFrame) -> DataFrame:
    """Add ``low``, the smallest of a node and its neighbours, to links ``(node, near)``."""
    lows = links.groupBy("node").agg(F.min("near").alias("low"))
    return links.join(lows.select("node", F.least("node", "low").alias("low")), "node")


def _links(near: str, low: str) -> list:
    return [F.col(near).alias("node"), F.col(low).alias("near")]


def link_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """``(node, component)`` for every linked node; component is the smallest node reachable.

    ``links`` holds undirected links in two columns of one orderable type.
    Null ends and links of a node to itself are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = (links.where(F.col(left) != F.col(right))
             .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("near"))
             .distinct().checkpoint())
    before = None
    while True:
        # Larger neighbours of every node move to the smallest node around it ...
        both = links.unionByName(links.select(*_links("near", "node")))
        large = _with_smallest(both).where("near > node").select(*_links("near", "low")).distinct()
        # ... then every node and its smaller neighbours do.
        small = _with_smallest(large)
        links = (small.select(*_links("near", "low")).unionByName(small.select("node", F.col("low").alias("near")))
                 .where("node > near").distinct().checkpoint())
        after = links.agg(F.count("*"), F.sum(F.hash("node", "near")), F.bit_xor(F.xxhash64("node", "near"))).first()
        if after == before:
            roots = links.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
            return links.select("node", F.col("near").alias("component")).unionByName(roots)
        before = after


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """``(node, component)`` where component is the smallest node id linked to it.

    ``nodes`` has the column ``node``; ``edges`` has ``(node, key)``, and nodes
    sharing a key are linked.  A node without edges is its own component.
    """
    edges = edges.select(node, key).where(F.col(key).isNotNull())
    firsts = edges.groupBy(key).agg(F.min(node).alias("_first"))
    found = link_components(edges.join(firsts, key), node, "_first").withColumnRenamed("node", node)
    return (nodes.select(node).distinct().join(found, node, "left")
            .select(node, F.coalesce("component", node).alias("component")))
