"""Graph walks expressed as iterated joins: ancestor closure and connected components.

Both iterate until nothing changes, so they hold for any depth or diameter. Each
round's result is staged as Parquet in the shared checkpoint folder, which keeps the
plan small and lets a lost executor recompute only the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxgrid.session import stage

# Spark judges edges by the size of their compressed file, and would broadcast millions of them through
# its driver. Components of more edges than this are found by merge joins.
BROADCAST_EDGES = 100_000


def ancestor_closure(nodes: DataFrame) -> DataFrame:
    """(location_id, ancestor_id, depth) for every ancestor reachable by parent links.

    ``nodes`` has ``location_id`` and ``parent_location``. Links to ids that name no node
    are dropped. Frontier rows extend by one parent per round; an ancestor already found
    at a smaller depth is not re-added, so cycles terminate and each pair appears once.
    Paths double in length each round (closure joined with itself), so the number of
    rounds is logarithmic in the depth.
    """
    ids = nodes.select(F.col("location_id").alias("_nid"))
    edges = (nodes.filter(F.col("parent_location").isNotNull())
             .join(ids, nodes.parent_location == ids._nid, "left_semi")
             .select("location_id", F.col("parent_location").alias("ancestor_id"), F.lit(1).alias("depth"))
             .filter(F.col("location_id") != F.col("ancestor_id")))
    closure = stage(edges, "closure")
    while True:
        a = closure.alias("a")
        b = closure.alias("b")
        longer = (a.join(b, F.col("a.ancestor_id") == F.col("b.location_id"))
                  .select(F.col("a.location_id"), F.col("b.ancestor_id"),
                          (F.col("a.depth") + F.col("b.depth")).alias("depth"))
                  .filter(F.col("location_id") != F.col("ancestor_id")))
        merged = stage(closure.unionByName(longer).groupBy("location_id", "ancestor_id")
                       .agg(F.min("depth").alias("depth")), "closure")
        changed = merged.join(closure, ["location_id", "ancestor_id", "depth"], "left_anti").limit(1).count()
        closure = merged
        if changed == 0:
            break
    return closure.select("location_id", "ancestor_id", F.col("depth").cast("int"))


def _hinted(side: DataFrame, edges: int) -> DataFrame:
    return side.hint("merge") if edges > BROADCAST_EDGES else side


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in an undirected edge list; component is the smallest node reachable.

    Alternates two steps until the edges stay as they are: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours and itself (large-star and
    small-star, Kiveris et al., 2014). The edges end up as one star per component after a
    number of rounds that grows with the logarithm of the size, whatever the numbering.
    A node whose only edge leads to itself is a component. NULL ends are ignored.
    """
    given = stage(edges.select("src", "dst").filter("src IS NOT NULL AND dst IS NOT NULL").distinct(), "edges")
    down = given.filter("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    before = None
    while True:
        down = stage(down, "stars")
        now = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        both = down.unionByName(down.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.min("dst").alias("m")).select("src", F.least("src", "m").alias("m"))
        down = (both.filter("dst > src").join(_hinted(least, now[0]), "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
                .distinct())
        least = down.groupBy("src").agg(F.min("dst").alias("m"))
        down = (down.join(_hinted(least, now[0]), "src").select(F.col("dst").alias("src"), F.col("m").alias("dst")).filter("src <> dst")
                .unionByName(least.select("src", F.col("m").alias("dst"))).distinct())
    nodes = given.select(F.col("src").alias("node")).union(given.select("dst")).distinct()
    return nodes.join(_hinted(down, now[0]), nodes.node == down.src, "left").select("node", F.coalesce("dst", "node").alias("component"))
