"""Personalized and global PageRank as iterated joins and aggregates.

Multi-source personalized PageRank keeps sparse ranks ``(run_id, source, node,
rank)``: a row exists only where the rank is positive, and every source has its
own vector.  One step with jump probability ``alpha``:

    m(v)    = sum of r(u) / outdeg(u) over edges u->v, for declared v
    missing = max(0, 1 - sum of m)
    r'(v)   = (1 - alpha) m(v) + [v = s] (alpha + (1 - alpha) missing)

Mass is lost at nodes without out-edges and on edges to undeclared nodes, which
still count in the out-degree; the jump and all lost mass return to the source.
The edge table is built once with its weights, partitioned by source node and
cached; each step is one join, one aggregate and a small per-source total that is
never collected.  Steps are materialized (stored or checkpointed) so the plan does
not grow with the number of steps.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import materialize, remove_scratch, scratch_path

ALPHA = 0.15


def weighted_edges(nodes: DataFrame) -> DataFrame:
    """``(src, dst, w)``: repeated entries merged, ``w = count / outdeg(src)``, only
    declared targets kept (mass sent elsewhere is lost)."""
    entries = nodes.select(
        F.col("node").alias("src"), F.size("neighbors").alias("outdeg"), F.explode("neighbors").alias("dst")
    )
    merged = entries.groupBy("src", "dst", "outdeg").agg(F.count(F.lit(1)).alias("c"))
    declared = merged.join(nodes.select(F.col("node").alias("dst")), "dst", "left_semi")
    return declared.select("src", "dst", (F.col("c") / F.col("outdeg")).alias("w"))


def init_ranks(sources: DataFrame, keys: Sequence[str] = ("run_id", "source")) -> DataFrame:
    """Rank 1 at each source: ``(*keys, node, rank)``."""
    return sources.select(*keys, F.col("source").alias("node"), F.lit(1.0).alias("rank"))


def spread(ranks: DataFrame, wedges: DataFrame, keys: Sequence[str] = ("run_id", "source")) -> DataFrame:
    """Mass arriving at each declared node: ``(*keys, node, m)``."""
    sent = ranks.join(wedges, ranks["node"] == wedges["src"]).select(
        *keys, F.col("dst").alias("node"), (F.col("rank") * F.col("w")).alias("m")
    )
    return sent.groupBy(*keys, "node").agg(F.sum("m").alias("m"))


def missing_mass(mass: DataFrame, sources: DataFrame, keys: Sequence[str] = ("run_id", "source")) -> DataFrame:
    """Lost mass per vector; a source that received nothing has missing 1."""
    totals = mass.groupBy(*keys).agg(F.sum("m").alias("total"))
    return sources.select(*keys).join(totals, list(keys), "left").select(
        *keys, F.greatest(F.lit(0.0), F.lit(1.0) - F.coalesce(F.col("total"), F.lit(0.0))).alias("missing")
    )


def teleport(
    mass: DataFrame, missing: DataFrame, alpha: float = ALPHA, keys: Sequence[str] = ("run_id", "source")
) -> DataFrame:
    """New ranks from spread mass and lost mass: ``(*keys, node, rank)``, rank > 0."""
    kept = mass.select(*keys, "node", ((1.0 - alpha) * F.col("m")).alias("rank"))
    jump = missing.select(
        *keys, F.col("source").alias("node"), (alpha + (1.0 - alpha) * F.col("missing")).alias("rank")
    )
    summed = kept.unionByName(jump).groupBy(*keys, "node").agg(F.sum("rank").alias("rank"))
    return summed.where(F.col("rank") > 0)


def step(
    ranks: DataFrame,
    wedges: DataFrame,
    sources: DataFrame,
    alpha: float = ALPHA,
    keys: Sequence[str] = ("run_id", "source"),
) -> tuple[DataFrame, DataFrame]:
    """One step for the given vectors: ``(new ranks, missing)``."""
    mass = spread(ranks, wedges, keys)
    missing = missing_mass(mass, sources, keys)
    return teleport(mass, missing, alpha, keys), missing


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _step_path(store: str, k: int) -> str:
    return os.path.join(store, f"step={k:04d}")


def last_stored_step(spark: SparkSession, store: str, max_steps: int) -> int:
    """The highest step whose output was completely written (0 if none)."""
    last = 0
    for k in range(1, max_steps + 1):
        if _exists(spark, os.path.join(_step_path(store, k), "_SUCCESS")):
            last = k
        else:
            break
    return last


KEYS = ("run_id", "source", "iterations")


def _pack(ranks: DataFrame, missing: DataFrame, k: int) -> DataFrame:
    """Ranks and missing mass of step ``k`` in one table, so one write stores both."""
    r = ranks.select(*KEYS, "node", "rank", F.lit(None).cast("double").alias("missing"))
    m = missing.select(
        *KEYS, F.lit(None).cast("long").alias("node"), F.lit(None).cast("double").alias("rank"), "missing"
    )
    return r.unionByName(m).withColumn("step", F.lit(k))


def _missing_rows(state: DataFrame) -> DataFrame:
    return state.where(F.col("node").isNull()).select(
        "run_id", "source", F.col("step").cast("int").alias("step"), "missing"
    )


def step_edges(nodes: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Edges of the fused step: ``(src, dst, w, kind)``.

    ``kind`` 'edge': ``(1 - alpha) * count / outdeg`` to a declared target.
    ``kind`` 'source': ``alpha + (1 - alpha) * loss`` to the source of whichever
    vector is being moved, where ``loss`` is the share of the node's out-entries
    that reach no declared node (1 for a node without out-edges).  While a vector
    sums to 1, its lost mass ``1 - sum of m`` equals the sum of ``r(u) * loss(u)``,
    so this edge carries the jump and the lost mass together.  ``kind`` 'lost':
    ``loss`` to no node, so the same aggregate also totals the lost mass.
    """
    declared_w = weighted_edges(nodes)
    kept = declared_w.groupBy("src").agg(F.sum("w").alias("_kept"))
    real = declared_w.select("src", "dst", ((1.0 - alpha) * F.col("w")).alias("w"), F.lit("edge").alias("kind"))
    loss = F.greatest(F.lit(0.0), F.lit(1.0) - F.coalesce(F.col("_kept"), F.lit(0.0)))
    per_node = nodes.select(F.col("node").alias("src")).join(kept, "src", "left")
    to_source = per_node.select(
        "src", F.lit(None).cast("long").alias("dst"), (alpha + (1.0 - alpha) * loss).alias("w"), F.lit("source").alias("kind")
    )
    lost = per_node.select("src", F.lit(None).cast("long").alias("dst"), loss.alias("w"), F.lit("lost").alias("kind"))
    return real.unionByName(to_source).unionByName(lost)


def _fused_totals(ranks: DataFrame, sedges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One join and one aggregate: ``(*keys, node, total)``; ``node`` null holds the lost mass."""
    sent = ranks.join(sedges, ranks["node"] == sedges["src"]).select(
        *keys,
        F.when(F.col("kind") == "edge", F.col("dst"))
        .when(F.col("kind") == "source", F.col("source"))
        .alias("node"),
        (F.col("rank") * F.col("w")).alias("m"),
    )
    return sent.groupBy(*keys, "node").agg(F.sum("m").alias("total"))


def fused_step(
    ranks: DataFrame, sedges: DataFrame, keys: Sequence[str] = ("run_id", "source")
) -> tuple[DataFrame, DataFrame]:
    """One step for every vector: ``(new ranks, missing)``, equal to :func:`step`."""
    totals = _fused_totals(ranks, sedges, keys)
    new = totals.where(F.col("node").isNotNull() & (F.col("total") > 0)).select(*keys, "node", F.col("total").alias("rank"))
    lost = totals.where(F.col("node").isNull()).select(*keys, F.greatest(F.lit(0.0), F.col("total")).alias("missing"))
    return new, lost


def _fused_packed(ranks: DataFrame, sedges: DataFrame) -> DataFrame:
    """A step's ranks and lost mass as one table, straight from the single aggregate
    (a row with null ``node`` carries a vector's ``missing``)."""
    totals = _fused_totals(ranks, sedges, KEYS)
    is_lost = F.col("node").isNull()
    return totals.select(
        *KEYS,
        "node",
        F.when(~is_lost, F.col("total")).alias("rank"),
        F.when(is_lost, F.greatest(F.lit(0.0), F.col("total"))).alias("missing"),
    ).where(is_lost | (F.col("rank") > 0))


def _inputs_name(nodes: DataFrame, vectors: DataFrame, alpha: float) -> str:
    """A name that equal graphs, sources, step counts and jump shares have in common, in any row order."""
    parts = [repr(alpha)]
    for rows, columns in ((nodes, ["node", F.array_sort("neighbors")]), (vectors, list(KEYS))):
        hashes = rows.select(F.xxhash64(*columns).cast("decimal(20,0)").alias("h"))
        parts += map(str, hashes.agg(F.count("*"), F.sum("h")).first())
    return "run-" + hashlib.sha256(" ".join(parts).encode()).hexdigest()[:16]


def run_personalized_pagerank(
    nodes: DataFrame,
    sources: DataFrame,
    alpha: float = ALPHA,
    store: str | None = None,
    stop_after: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Run every (run, source) for its run's number of steps.

    ``sources`` is ``(run_id, source, iterations)``.  Returns ``(ranks, missing)``:
    final ``(run_id, source, node, rank)`` with rank > 0, and ``(run_id, source,
    step, missing)`` for every step of every run.  Rank rows carry their run's
    step count, so runs that are already done are set aside by a filter.

    Every step is written once as Parquet (ranks and missing mass together), which
    ends the lineage there: a step reads the previous state more than once, and an
    unmaterialized chain would grow the plan with every step.  With ``store`` the
    steps go to ``store/run-HASH/step=NNNN`` and a later call resumes after the last
    complete step, so a stopped run loses at most one step.  The hash stands for the
    graph, the sources and ``alpha``: a call with others starts from its own first
    step.  Without ``store`` they go to
    a fresh folder under the session's shared checkpoint folder.  ``stop_after``
    ends the loop early, leaving a stored step to resume from.

    A step is one join of the ranks with the step edges (written once,
    hash-partitioned by source node and kept in memory, so each step shuffles
    only the rank rows) and one aggregate, which also totals the lost mass
    (:func:`step_edges`).
    """
    spark = nodes.sparkSession
    work = scratch_path(spark, "ppr")
    vectors = materialize(sources.select(*KEYS), os.path.join(work, "vectors"))
    max_steps = vectors.agg(F.max("iterations")).first()[0] or 0
    end = min(max_steps, stop_after) if stop_after is not None else max_steps
    stored_edges = materialize(step_edges(nodes, alpha), os.path.join(work, "edges"))
    sedges = stored_edges.repartition("src").persist()
    steps = os.path.join(store, _inputs_name(nodes, vectors, alpha)) if store else os.path.join(work, "steps")
    start = last_stored_step(spark, steps, end) if store else 0
    if start:
        state = spark.read.parquet(_step_path(steps, start))
    else:
        state = _pack(init_ranks(vectors, KEYS), vectors.limit(0).withColumn("missing", F.lit(0.0)), 0).drop("step")
    for k in range(start + 1, end + 1):
        ranks = state.where(F.col("node").isNotNull()).select(*KEYS, "node", "rank")
        moving = ranks.where(F.col("iterations") >= k)
        frozen = ranks.where(F.col("iterations") < k)
        frozen_rows = frozen.select(*KEYS, "node", "rank", F.lit(None).cast("double").alias("missing"))
        state = materialize(_fused_packed(moving, sedges).unionByName(frozen_rows), _step_path(steps, k))
    sedges.unpersist()
    ranks = state.where(F.col("node").isNotNull()).select("run_id", "source", "node", "rank")
    if end == 0:
        return ranks, vectors.limit(0).select("run_id", "source", F.lit(0).alias("step"), F.lit(0.0).alias("missing"))
    return ranks, _missing_rows(spark.read.parquet(steps).where(F.col("step") <= end))


def _iterate_to_convergence(first: DataFrame, advance, tol: float, max_iter: int, check_every: int) -> DataFrame:
    """Apply ``advance`` until the summed absolute change of ``(node, rank)`` between
    two successive iterations is below ``tol``.

    Each iteration is written once to a fresh folder under the shared checkpoint
    folder (an iteration reads the previous ranks more than once, so an
    unmaterialized chain would grow the plan); the folder of an iteration is
    removed once the next two exist.  Measuring the change is a job of its own, so
    it is not done every iteration: the change shrinks geometrically, and after
    two measurements the next one is scheduled where the observed rate predicts
    the change to fall below ``tol`` (at most 50 iterations ahead, at least one).
    """
    spark = first.sparkSession
    work = scratch_path(spark, "iterate")
    ranks = materialize(first, os.path.join(work, "0"))
    next_check, last = check_every, None
    for i in range(1, max_iter + 1):
        previous = ranks
        ranks = materialize(advance(ranks), os.path.join(work, str(i)))
        if i >= 2:
            remove_scratch(spark, os.path.join(work, str(i - 2)))
        if i < next_check and i != max_iter:
            continue
        delta = (
            ranks.join(previous.withColumnRenamed("rank", "old"), "node", "full")
            .agg(F.sum(F.abs(F.coalesce(F.col("rank"), F.lit(0.0)) - F.coalesce(F.col("old"), F.lit(0.0)))))
            .first()[0]
        )
        if delta is None or delta < tol:
            break
        step = check_every
        if last is not None and 0 < delta < last[1]:
            rate = (delta / last[1]) ** (1.0 / (i - last[0]))
            if 0 < rate < 1:
                step = max(1, min(50, math.ceil(math.log(tol / delta) / math.log(rate))))
        next_check, last = i + step, (i, delta)
    else:
        raise RuntimeError(f"ranks did not converge to {tol} within {max_iter} steps")
    return ranks


def _link_weights(links: DataFrame) -> DataFrame:
    out = links.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    return links.join(out, "src").select("src", "dst", (1.0 / F.col("outdeg")).alias("w"))


def _link_inputs(vertices: DataFrame, links: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """Weighted edges, hash-partitioned by source and kept in memory, and vertices
    flagged by whether they have out-edges; both written once under ``work``."""
    wedges = materialize(_link_weights(links), os.path.join(work, "edges")).repartition("src").persist()
    has_out = links.select(F.col("src").alias("node")).distinct().withColumn("has_out", F.lit(True))
    flagged = vertices.select("node").join(has_out, "node", "left").select(
        "node", F.coalesce(F.col("has_out"), F.lit(False)).alias("has_out")
    )
    return wedges, materialize(flagged, os.path.join(work, "vertices"))


def _spread(ranks: DataFrame, wedges: DataFrame) -> DataFrame:
    """Rank passed along edges to each target: ``(node, c)``."""
    moving = ranks.where(F.col("has_out"))
    return moving.join(wedges, moving["node"] == wedges["src"]).groupBy(F.col("dst").alias("node")).agg(
        F.sum(F.col("rank") * F.col("w")).alias("c")
    )


def _dangling(ranks: DataFrame) -> DataFrame:
    """One row: ``d``, the rank held by vertices without out-edges."""
    return ranks.agg(F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)).alias("d"))


def global_pagerank(
    vertices: DataFrame,
    links: DataFrame,
    alpha: float = ALPHA,
    tol: float = 1e-10,
    max_iter: int = 1000,
    check_every: int = 5,
) -> DataFrame:
    """Global PageRank with a uniform jump: ``(node, rank)``.

    ``r(v) = alpha/N + (1 - alpha) (D/N + sum of r(u)/outdeg(u) over u->v)`` where
    ``D`` is the rank held by vertices without out-edges.  ``links`` are distinct
    ``(src, dst)``.  Each step is one join of the ranks with the cached edges, one
    aggregate by target and a join back to the vertex table; ``D`` is a one-row
    aggregate of the previous step's stored table.  Iterates until the summed
    absolute change is below ``tol``.
    """
    spark = vertices.sparkSession
    work = scratch_path(spark, "pagerank")
    wedges, verts = _link_inputs(vertices, links, work)
    n = verts.count()

    def advance(ranks: DataFrame) -> DataFrame:
        return (
            verts.join(_spread(ranks, wedges), "node", "left")
            .crossJoin(F.broadcast(_dangling(ranks)))
            .select(
                "node",
                "has_out",
                (alpha / n + (1.0 - alpha) * (F.col("d") / n + F.coalesce(F.col("c"), F.lit(0.0)))).alias("rank"),
            )
        )

    first = verts.select("node", "has_out", F.lit(1.0 / n).alias("rank"))
    ranks = _iterate_to_convergence(first, advance, tol, max_iter, check_every)
    wedges.unpersist()
    return ranks.select("node", "rank")


def converged_personalized_pagerank(
    vertices: DataFrame,
    links: DataFrame,
    source,
    alpha: float = ALPHA,
    tol: float = 1e-10,
    max_iter: int = 1000,
    check_every: int = 5,
) -> DataFrame:
    """Personalized PageRank from one source vertex, run to convergence: ``(node, rank)``.

    ``r(v) = (1 - alpha) sum of r(u)/outdeg(u) + [v = source](alpha + (1 - alpha) D)``
    with ``D`` the rank held by vertices without out-edges.  Ranks stay sparse:
    only vertices with positive rank have rows.  An unknown source raises
    ``ValueError``.
    """
    spark = vertices.sparkSession
    if vertices.where(F.col("node") == F.lit(source)).limit(1).count() == 0:
        raise ValueError(f"source {source!r} is not a vertex of the graph")
    work = scratch_path(spark, "ppr-converged")
    wedges, verts = _link_inputs(vertices, links, work)
    flags = verts.where(F.col("node") == F.lit(source)).select("has_out")

    def advance(ranks: DataFrame) -> DataFrame:
        mass = _spread(ranks, wedges).select("node", ((1.0 - alpha) * F.col("c")).alias("rank"))
        jump = _dangling(ranks).select(F.lit(source).alias("node"), (alpha + (1.0 - alpha) * F.col("d")).alias("rank"))
        summed = mass.unionByName(jump).groupBy("node").agg(F.sum("rank").alias("rank")).where(F.col("rank") > 0)
        return summed.join(verts, "node").select("node", "has_out", "rank")

    first = flags.select(F.lit(source).alias("node"), "has_out", F.lit(1.0).alias("rank"))
    ranks = _iterate_to_convergence(first, advance, tol, max_iter, check_every)
    wedges.unpersist()
    return ranks.select("node", "rank")
