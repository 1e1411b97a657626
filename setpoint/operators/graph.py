"""Graph algorithms as iterative DataFrame steps.

Each iteration's result is checkpointed to the session's shared checkpoint
folder, which cuts the lineage and lets a lost executor recompute only the
last step.  Joins carry no broadcast hint: adaptive execution picks the join
from the sizes it measures and splits the partitions of heavily linked vertices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setpoint.session import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as (a, b) pairs of any orderable type.

    Alternates two star steps until an iteration changes nothing.  The first
    hangs every larger neighbour of a vertex onto the vertex's smallest
    neighbour; the second does the same with the smaller neighbours.  Paths
    shrink geometrically, so a chain of n vertices needs about log n rounds,
    and the edge list never grows.  Returns (vertex, component) for every
    vertex that has a link to another one; component is its smallest member.
    Pairs with a NULL end and loops link nothing.
    """
    links = cut(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct()
    )
    moved = not links.isEmpty()
    while moved:
        both = links.select(F.col("hi").alias("v"), F.col("lo").alias("w")).unionByName(
            links.select(F.col("lo").alias("v"), F.col("hi").alias("w"))
        )
        lowest = cut(both.groupBy("v").agg(F.min("w").alias("m")).select("v", F.least("v", "m").alias("m")))
        larger = both.where(F.col("w") > F.col("v")).join(lowest, "v").groupBy(
            F.col("w").alias("hi"), F.col("m").alias("lo")
        ).agg(F.max(F.col("m") != F.col("v")).alias("moved"))
        larger = cut(larger)
        parents = cut(larger.groupBy("hi").agg(F.min("lo").alias("m")))
        rehung = larger.join(parents, "hi").select(
            F.explode(F.array(
                F.struct(F.col("hi"), F.col("m").alias("lo"), F.col("moved")),
                F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo"), F.lit(True).alias("moved")),
            )).alias("e")
        ).select("e.*").where(F.col("hi") != F.col("lo"))
        rehung = cut(rehung.groupBy("hi", "lo").agg(F.max("moved").alias("moved")))
        moved = not rehung.where("moved").isEmpty()
        links = rehung.select("hi", "lo")
    members = links.select(F.col("hi").alias("vertex"), F.col("lo").alias("component"))
    roots = links.select(F.col("lo").alias("vertex"), F.col("lo").alias("component")).distinct()
    return members.unionByName(roots)


def connected_groups(edges: DataFrame) -> DataFrame:
    """Groups of teams linked directly or through others, from (a, b) name pairs.

    A pair naming one team twice makes that team a group of its own.
    Returns (Team, Group_Team, Group_Size); Group_Team is the group's smallest name.
    """
    pairs = cut(edges.select("a", "b").distinct())
    names = pairs.select(F.explode(F.array("a", "b")).alias("Team")).distinct()
    labels = cut(
        names.join(connected_components(pairs).withColumnRenamed("vertex", "Team"), "Team", "left")
        .select("Team", F.coalesce("component", "Team").alias("Group_Team"))
    )
    sizes = labels.groupBy("Group_Team").agg(F.count(F.lit(1)).cast("bigint").alias("Group_Size"))
    return labels.join(sizes, "Group_Team").select("Team", "Group_Team", "Group_Size")


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10, steps_per_check: int = 10) -> DataFrame:
    """PageRank over weighted directed edges (src, dst, weight).

    A vertex passes its score to its out-neighbours in proportion to edge
    weight; a vertex without out-edges spreads its score evenly over all
    vertices.  Scores sum to 1.  Returns (Team, Score), empty without edges.

    With the even spread of dangling vertices equal to the teleport
    distribution, PageRank is the solution z of z = (1 - d)/n + d * P^T z
    (dangling rows of P left empty) scaled to sum 1.  Each step reads the
    previous scores once, so ``steps_per_check`` steps are chained between
    checkpoints.  The total change shrinks by the damping factor or more in
    every step, so iteration runs until it is below ``tolerance`` relative to
    the total; a change that stops shrinking raises an error.
    """
    weights = edges.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("w"))
    out_weight = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    shares = cut(weights.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("share")))
    vertices = cut(shares.select(F.explode(F.array("src", "dst")).alias("v")).distinct())
    n = vertices.count()
    if n == 0:
        return vertices.select(F.col("v").alias("Team"), F.lit(0.0).alias("Score"))
    teleport = (1.0 - damping) / n

    def step(current: DataFrame) -> DataFrame:
        passed = (
            shares.join(current.select(F.col("v").alias("src"), "z"), "src")
            .groupBy(F.col("dst").alias("v"))
            .agg(F.sum(F.col("z") * F.col("share")).alias("inflow"))
        )
        return vertices.join(passed, "v", "left").select(
            "v", (F.lit(teleport) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("z")
        )

    scores, last_change = vertices.withColumn("z", F.lit(1.0 / n)), float("inf")
    while True:
        for _ in range(steps_per_check - 1):
            scores = step(scores)
        before = cut(scores)
        scores = cut(step(before))
        change, total = (
            scores.join(before.withColumnRenamed("z", "previous"), "v")
            .agg(F.sum(F.abs(F.col("z") - F.col("previous"))), F.sum("z"))
            .first()
        )
        if change <= tolerance * total:
            return scores.select(F.col("v").alias("Team"), (F.col("z") / total).alias("Score"))
        if change >= last_change:
            raise ArithmeticError(f"the scores stopped converging at a change of {change}")
        last_change = change
