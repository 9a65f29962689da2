"""Weakly connected components by alternating large-star and small-star rounds.

The method (Kiveris et al., "Connected Components in MapReduce and Beyond",
SoCC 2014) rewires edges towards the smallest label of each neighbourhood until
every component is a star around its smallest vertex.  Each round is a few
aggregates and joins over the edge table and needs O(log n) rounds in practice;
no vertex list or component ever passes through the driver.  The edge table is
written to the shared checkpoint folder every round, so the plan stays short
and a lost executor costs one round at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import materialize, remove_scratch, scratch_path


def _normalize(edges: DataFrame) -> DataFrame:
    """Undirected edges as ``(hi, lo)`` with hi > lo, self-loops dropped, distinct."""
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct()
    )


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest vertex of u's neighbourhood."""
    sym = _both_ways(e)
    smallest = sym.groupBy("u").agg(F.min("v").alias("m"))
    m = smallest.select("u", F.least("u", "m").alias("m"))
    larger = sym.where(F.col("v") > F.col("u"))
    return _normalize(larger.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(e: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    smaller = e.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    m = smaller.groupBy("u").agg(F.min("v").alias("m"))
    to_min = smaller.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    self_to_min = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _normalize(to_min.unionByName(self_to_min))


def _is_star_forest(e: DataFrame) -> bool:
    """True when every child has one parent and no parent is itself a child."""
    parents = e.groupBy("hi").agg(F.count(F.lit(1)).alias("n"))
    multi = parents.where(F.col("n") > 1).limit(1).count()
    if multi:
        return False
    chained = e.select(F.col("lo").alias("hi")).distinct().join(parents.select("hi"), "hi").limit(1).count()
    return chained == 0


def weak_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label every vertex with the smallest vertex of its weak component.

    ``vertices`` has a column ``node``; ``edges`` has ``src`` and ``dst`` of the
    same type (direction and repeats are ignored).  Output ``(node, component)``;
    a vertex without edges is its own component.
    """
    spark = vertices.sparkSession
    work = scratch_path(spark, "components")
    e = materialize(_normalize(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))), os.path.join(work, "0"))
    for i in range(1, max_rounds + 1):
        e = materialize(_small_star(_large_star(e)), os.path.join(work, str(i)))
        remove_scratch(spark, os.path.join(work, str(i - 1)))
        if _is_star_forest(e):
            break
    else:
        raise RuntimeError("components did not converge")
    parent = e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return vertices.select("node").join(parent, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )


def component_summary(labels: DataFrame) -> DataFrame:
    """Number of components, size of the largest and number of vertices."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return sizes.agg(
        F.count(F.lit(1)).cast("long").alias("n_components"),
        F.max("size").cast("long").alias("largest"),
        F.sum("size").cast("long").alias("n_vertices"),
    )
