"""Route network measures: weighted PageRank and fewest legs between
airports.

Both are iterative. The driver only builds one plan per step and reads back
a scalar (the change or the frontier size); every step is a distributed join
of the current state with the edge list and an aggregate. Lineage is cut
with reliable checkpoints in the shared checkpoint folder, so a lost
executor recomputes one step, not the whole history of steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import checkpoint_root

DAMPING = 0.85

# Stop when the L1 change of the rank vector falls below this.
PAGERANK_TOLERANCE = 1e-12
PAGERANK_MAX_STEPS = 500

# Checkpoint every this many steps.
CHECKPOINT_EVERY = 5


def route_counts(flights: DataFrame) -> DataFrame:
    """Each ordered pair of codes in the history with its flown rows
    (cancelled = 0), counted with repeats; 0 where none was flown."""
    return (flights.groupBy(F.col("origin").alias("src"), F.col("dest").alias("dst"))
            .agg(F.count_if(F.col("cancelled") == 0).alias("w")))


def flown_edges(routes: DataFrame) -> DataFrame:
    """Weighted directed edges: routes flown to a different destination."""
    return routes.where((F.col("w") > 0) & (F.col("src") != F.col("dst")))


def airport_nodes(routes: DataFrame) -> DataFrame:
    """Every code seen as an origin or a destination."""
    return (routes.select(F.inline(F.array(F.struct(F.col("src").alias("node")),
                                           F.struct(F.col("dst").alias("node")))))
            .distinct())


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING,
             tol: float = PAGERANK_TOLERANCE, max_steps: int = PAGERANK_MAX_STEPS) -> DataFrame:
    """Weighted PageRank with teleport ``(1 - damping) / N`` and the rank of
    nodes without out-weight spread evenly over all nodes. Returns
    ``(node, rank)`` with ranks summing to 1.

    Each step is one join of the ranks with the transition weights and one
    aggregate by node: the weighted contributions are unioned with one row
    per node carrying its previous rank, so the new rank, the change and
    the rank held by nodes without out-weight come out of the same pass.
    One small action per step reads the change and that dangling rank."""
    checkpoint_root(nodes.sparkSession)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    trans = (edges.join(out_w, "src")
             .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
             .checkpoint())
    flagged = (nodes.join(out_w.select(F.col("src").alias("node"), F.lit(False).alias("has_out")),
                          "node", "left")
               .select("node", F.col("has_out").isNull().alias("is_sink"))
               .checkpoint())
    n = flagged.count()
    if not n:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    ranks = flagged.withColumn("rank", F.lit(1.0 / n))
    dangling = flagged.agg(F.count_if("is_sink")).first()[0] / n
    held = None
    for step in range(1, max_steps + 1):
        flow = (trans.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                .select(F.col("dst").alias("node"), (F.col("rank") * F.col("p")).alias("in_r"),
                        F.lit(None).cast("double").alias("old"), F.lit(None).cast("boolean").alias("is_sink")))
        own = ranks.select("node", F.lit(0.0).alias("in_r"), F.col("rank").alias("old"), "is_sink")
        teleport = (1 - damping) / n + damping * dangling / n
        new = (flow.unionByName(own).groupBy("node")
               .agg(F.sum("in_r").alias("in_r"), F.max("old").alias("old"), F.max("is_sink").alias("is_sink"))
               .select("node", "is_sink", "old",
                       (F.lit(teleport) + F.lit(damping) * F.col("in_r")).alias("rank")))
        new = new.checkpoint() if step % CHECKPOINT_EVERY == 0 else new.cache()
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
                        F.sum(F.when(F.col("is_sink"), F.col("rank")).otherwise(0.0)).alias("dangling")).first()
        if held is not None:
            held.unpersist()
        held = new
        ranks, dangling = new.select("node", "is_sink", "rank"), stats["dangling"] or 0.0
        if stats["delta"] < tol:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still change by {stats['delta']} after {max_steps} steps")


def fewest_legs(edges: DataFrame, max_steps: int | None = None) -> DataFrame:
    """Breadth-first search from every node at once: ``(origin, dest,
    legs)`` for every ordered pair of different nodes where dest is
    reachable. Each step extends the newly reached pairs by one edge and
    stores only the pairs not reached before."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    links = edges.select("src", "dst").distinct().checkpoint()
    frontier = links.select(F.col("src").alias("origin"), F.col("dst").alias("dest"))
    reached = frontier.withColumn("legs", F.lit(1)).checkpoint()
    frontier = reached.select("origin", "dest")
    legs = 1
    while max_steps is None or legs < max_steps:
        legs += 1
        step = (frontier.join(links, frontier["dest"] == links["src"])
                .select(frontier["origin"], links["dst"].alias("dest"))
                .where(F.col("origin") != F.col("dest")).distinct())
        new = (step.join(reached.select("origin", "dest"), ["origin", "dest"], "left_anti")
               .withColumn("legs", F.lit(legs)).checkpoint())
        if new.isEmpty():
            break
        reached = reached.unionByName(new)
        frontier = new.select("origin", "dest")
    return reached.select("origin", "dest", F.col("legs").cast("int"))
