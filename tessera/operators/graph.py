"""Connected components, and those of the address-login graph.

Components are found by hooking and contraction, all as DataFrame joins and
aggregates.  Each round

1. lets every node that has a smaller neighbour point to the smallest one,
2. follows those pointers to their ends by doubling (``p(u) = p(p(u))``), so a
   chain of any length collapses in a logarithmic number of small joins, and
3. replaces both ends of every link by the end of their pointers and drops the
   links that now lie within one tree.

Rounds go on until no link is left; there is no round limit, and only nodes
that still have links take part.  Pointers always lead to smaller nodes, so a
component's last root is its smallest node.  Each round's tables are written
below the shared checkpoint folder, which cuts the lineage: a lost executor
costs one round, not all of them.  Hot nodes appear only in map-side combined
minima and as join keys that AQE's skew handling can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.cleaning import first_word
from tessera.session import materialize

LOGIN_PREFIX = "0"
IP_PREFIX = "1"


def _follow(pointers: DataFrame) -> DataFrame:
    """Replace every ``root`` by the last node its chain of pointers reaches."""
    while True:
        onward = pointers.select(F.col("node").alias("root"), F.col("root").alias("next"))
        pointers = materialize(
            pointers.select("node", "root").join(onward, "root", "left").select(
                "node", F.coalesce("next", "root").alias("root"),
                F.col("next").isNotNull().alias("moved")), "graph-pointers")
        if pointers.where("moved").isEmpty():
            return pointers.select("node", "root")


def component_roots(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)`` that is not its component's smallest.

    Links are undirected; repeated links, self links and links with a NULL end
    are harmless.  Nodes absent from the result are their own root.
    """
    def tidy(frame: DataFrame) -> DataFrame:
        return frame.where("a != b").select(F.least("a", "b").alias("a"),
                                            F.greatest("a", "b").alias("b")).distinct()

    links = materialize(tidy(links), "graph-links")
    settled = None
    while not links.isEmpty():
        hooks = _follow(links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root")))
        if settled is None:
            settled = hooks
        else:
            moved = hooks.select(F.col("node").alias("root"), F.col("root").alias("next"))
            settled = materialize(
                settled.join(moved, "root", "left")
                .select("node", F.coalesce("next", "root").alias("root"))
                .unionByName(hooks), "graph-roots")
        for end in ("a", "b"):
            to = hooks.select(F.col("node").alias(end), F.col("root").alias("to"))
            links = links.join(to, end, "left").withColumn(end, F.coalesce("to", end)).drop("to")
        links = materialize(tidy(links), "graph-links")
    if settled is None:
        settled = links.select(F.col("b").alias("node"), F.col("a").alias("root"))
    return settled


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label every node with the smallest node key of its component.

    ``edges`` has columns ``(a, b)`` (undirected) and ``nodes`` column
    ``node``; returns ``(node, label)``, one row per distinct node.
    """
    return nodes.select("node").distinct().join(component_roots(edges), "node", "left").select(
        "node", F.coalesce("root", "node").alias("label"))


def ip_login_components(raw: DataFrame) -> DataFrame:
    """``(node_type, node, component)`` for every address and login of the log.

    ``component`` is the smallest login of the node's connected component.
    Addresses seen only without a login form no component with a login and
    are left out; logins seen only without an address are their own component.
    """
    rows = raw.select(first_word("ip").alias("ip"), "login")
    edges = rows.where(F.col("ip").isNotNull() & F.col("login").isNotNull()).distinct() \
        .select(F.concat(F.lit(IP_PREFIX), "ip").alias("a"),
                F.concat(F.lit(LOGIN_PREFIX), "login").alias("b"))
    nodes = edges.select(F.col("a").alias("node")).unionByName(
        rows.where(F.col("login").isNotNull())
        .select(F.concat(F.lit(LOGIN_PREFIX), "login").alias("node")))
    labels = connected_components(edges, nodes)
    node_type = F.when(F.substring("node", 1, 1) == LOGIN_PREFIX, F.lit("login")) \
        .otherwise(F.lit("ip"))
    return labels.select(node_type.alias("node_type"), F.expr("substring(node, 2)").alias("node"),
                         F.expr("substring(label, 2)").alias("component"))
