"""Connected components of an undirected graph held as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import require_checkpoint_dir


def _to_smallest(edges: DataFrame, larger_ends: bool) -> DataFrame:
    """Tie ends of every vertex's edges to the smallest end around that vertex.

    ``edges`` has columns ``hi`` > ``lo``.  With ``larger_ends`` the
    neighbours above a vertex move to the smallest of its neighbours and
    itself; otherwise the vertex and its neighbours below do.  The smallest
    end is a map-side combined aggregate joined back, so a vertex with a large
    share of all edges is never gathered in one task.
    """
    if larger_ends:
        around = edges.select(F.col("hi").alias("at"), F.col("lo").alias("end")).union(
            edges.select(F.col("lo").alias("at"), F.col("hi").alias("end"))
        )
    else:
        around = edges.select(F.col("hi").alias("at"), F.col("lo").alias("end"))
    smallest = around.groupBy(F.col("at").alias("centre")).agg(F.min("end").alias("least"))
    joined = around.join(smallest, F.col("at") == F.col("centre")).withColumn("least", F.least("least", "centre"))
    if larger_ends:
        moved = joined.filter(F.col("end") > F.col("at")).select(F.col("end").alias("hi"), F.col("least").alias("lo"))
    else:
        moved = joined.select(F.col("end").alias("hi"), F.col("least").alias("lo")).union(
            smallest.select(F.col("centre").alias("hi"), F.col("least").alias("lo"))
        )
    return moved.filter(F.col("hi") > F.col("lo")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    ``vertices`` has one column ``v``; ``edges`` has columns ``src`` and
    ``dst`` (undirected, both ends should be vertices).  Each round ties the
    larger neighbours of every vertex, then the smaller ones, to the smallest
    vertex around it, until every component is a star around its smallest
    vertex.  The number of rounds grows with the logarithm of the longest
    chain, whatever the order of its ids; there is no limit on it.  Edges are
    checkpointed each round (session's checkpoint folder), so the plan does
    not grow and a lost executor recomputes one round only.  Null ends are
    ignored.  Returns columns ``v`` and ``label``.
    """
    require_checkpoint_dir(vertices.sparkSession)
    links = (
        edges.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        .filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("hi") > F.col("lo")))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        # A graph that a round leaves as it was is made of stars only.
        seen = links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("lo", "hi"))
        ).first()
        if seen == state or not seen[0]:
            break
        state = seen
        links = _to_smallest(_to_smallest(links, True), False).checkpoint()
    return vertices.select("v").distinct().join(links, F.col("v") == F.col("hi"), "left").select(
        "v", F.coalesce("lo", "v").alias("label")
    )
