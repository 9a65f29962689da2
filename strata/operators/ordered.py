"""Order-dependent values (previous row, next row, rank, running sum) inside groups
that may be very large.

A plain ``Window.partitionBy(group)`` puts a whole group in one task, so a file
or a term holding a third of all rows would run on one core.  These helpers add a
block column that is monotone in the order (for example ``offset div 4 MiB``),
compute the value inside each ``(group, block)`` — a small, balanced window — and
then repair the first or last row of every block from a table of block summaries.
That table has one row per block, so its own per-group window is small even for
the hottest group.  Results equal the plain window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import materialize, scratch_path


def _with_block(df: DataFrame, block: Column) -> DataFrame:
    return df.withColumn("_block", block)


def previous_and_rank(
    df: DataFrame, group: Sequence[str], order: str, block: Column, prev: str = "prev", rank: str = "ordinal"
) -> DataFrame:
    """Add the previous ``order`` value within ``group`` (null for the first row) and
    the 1-based rank of each row within ``group``.  ``order`` must be unique per group.
    """
    keyed = list(group) + ["_block"]
    b = _with_block(df, block)
    local = Window.partitionBy(*keyed).orderBy(order)
    inner = b.withColumn("_lprev", F.lag(order).over(local)).withColumn("_lrank", F.row_number().over(local))
    blocks = b.groupBy(*keyed).agg(F.max(order).alias("_last"), F.count(F.lit(1)).alias("_n"))
    across = Window.partitionBy(*group).orderBy("_block")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    summary = blocks.select(
        *keyed,
        F.lag("_last").over(across).alias("_blast"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    joined = inner.join(summary, keyed)
    return joined.withColumn(prev, F.coalesce(F.col("_lprev"), F.col("_blast"))).withColumn(
        rank, (F.col("_lrank") + F.col("_before")).cast("long")
    ).drop("_block", "_lprev", "_lrank", "_blast", "_before")


def next_in_order(df: DataFrame, group: Sequence[str], order: str, block: Column, nxt: str = "next") -> DataFrame:
    """Add the next ``order`` value within ``group`` (null for the last row)."""
    keyed = list(group) + ["_block"]
    b = _with_block(df, block)
    local = Window.partitionBy(*keyed).orderBy(order)
    inner = b.withColumn("_lnext", F.lead(order).over(local))
    blocks = b.groupBy(*keyed).agg(F.min(order).alias("_first"))
    across = Window.partitionBy(*group).orderBy("_block")
    summary = blocks.select(*keyed, F.lead("_first").over(across).alias("_bnext"))
    joined = inner.join(summary, keyed)
    return joined.withColumn(nxt, F.coalesce(F.col("_lnext"), F.col("_bnext"))).drop(
        "_block", "_lnext", "_bnext"
    )


def running_sum(
    df: DataFrame, group: Sequence[str], order: str, value: str, block: Column, out: str = "running"
) -> DataFrame:
    """Add the sum of ``value`` over the rows of ``group`` up to and including this one."""
    keyed = list(group) + ["_block"]
    b = _with_block(df, block)
    local = Window.partitionBy(*keyed).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = b.withColumn("_lsum", F.sum(value).over(local))
    blocks = b.groupBy(*keyed).agg(F.sum(value).alias("_bsum"))
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    summary = blocks.select(*keyed, F.coalesce(F.sum("_bsum").over(earlier), F.lit(0)).alias("_before"))
    joined = inner.join(summary, keyed)
    return joined.withColumn(out, F.col("_lsum") + F.col("_before")).drop("_block", "_lsum", "_before")


# Block widths: 4 MiB of file bytes for byte offsets, 4096 entries for ordinals.
OFFSET_BLOCK_BYTES = 1 << 22
ORDINAL_BLOCK_ROWS = 4096


def offset_block(offset: str = "offset") -> Column:
    """Block of a byte offset."""
    return F.floor(F.col(offset) / F.lit(OFFSET_BLOCK_BYTES)).cast("long")


def ordinal_block(ordinal: str = "ordinal") -> Column:
    """Block of a 1-based ordinal."""
    return F.floor((F.col(ordinal) - F.lit(1)) / F.lit(ORDINAL_BLOCK_ROWS)).cast("long")


# Block width for per-recording sample numbers.
SAMPLE_BLOCK_ROWS = 1 << 16


def sample_block(sample_no: str = "sample_no") -> Column:
    """Block of a sample number."""
    return F.floor(F.col(sample_no) / F.lit(SAMPLE_BLOCK_ROWS)).cast("long")


def with_neighbor_values(
    df: DataFrame, group: Sequence[str], order: str, block: Column, columns: Sequence[str],
    prev: str | None = None, nxt: str | None = None,
) -> DataFrame:
    """Add the ``columns`` of the previous row of each group in ``order``, named ``prev +
    column``, and of the next row, named ``nxt + column``; null at the group's edge.

    Inside a block the neighbour's values come from one window.  Rows at the edge of a
    block take them from the first or last row of the block beside it.
    """
    keyed = [*group, "_block"]
    b = _with_block(df, block).withColumn("_row", F.struct(*columns))
    local = Window.partitionBy(*keyed).orderBy(order)
    across = Window.partitionBy(*group).orderBy("_block")
    blocks = b.groupBy(*keyed).agg(F.min_by("_row", order).alias("_first"), F.max_by("_row", order).alias("_last"))
    beside = blocks.select(*keyed, F.lag("_last").over(across).alias("_before"), F.lead("_first").over(across).alias("_after"))
    inner = b.select("*", F.lag("_row").over(local).alias("_prev"), F.lead("_row").over(local).alias("_next"))
    added = [
        F.coalesce(near, far)[c].alias(f"{prefix}{c}")
        for prefix, near, far in ((prev, "_prev", "_before"), (nxt, "_next", "_after")) if prefix is not None for c in columns
    ]
    return inner.join(beside, keyed).select(*df.columns, *added)


def with_positions(df: DataFrame, order: Sequence[str], group: Sequence[str] = (), name: str = "position") -> DataFrame:
    """Add each row's place, from 0, among the rows of its ``group`` (or of the whole table) under ``order``.

    The table is split into ranges of ``(group, order)`` and stored, so a row's number in
    its range stands still.  Adding the rows of the earlier ranges, of which there is one
    number per range and group, gives its place.  No task holds a whole group, and rows
    equal in all of ``order`` are numbered in any order.  Nulls come first.
    """
    spark = df.sparkSession
    keys = [*group, *order]
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    part = F.shiftright("_at", 33)  # Spark keeps the number of the partition in the upper bits
    table = materialize(ranged, scratch_path(spark, "positions")).withColumn("_part", part)
    parts = table.groupBy(*group, "_part").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    if group:
        earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        parts = parts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    else:
        counts = sorted(parts.collect())  # one row per range
        before = accumulate((n for _, n, _ in counts), initial=0)
        rows = [(p, first, b) for (p, _, first), b in zip(counts, before)]
        parts = spark.createDataFrame(rows, "_part long, _first long, _before long")
    starts = parts.select(*[F.col(g).alias(f"_of_{g}") for g in group], F.col("_part").alias("_of"), (F.col("_before") - F.col("_first")).alias("_shift"))
    same = reduce(and_, [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in group], F.col("_part") == F.col("_of"))
    return table.join(starts, same).select(*df.columns, (F.col("_at") + F.col("_shift")).alias(name))
