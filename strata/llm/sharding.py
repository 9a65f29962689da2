"""Even shards of a document table by consistent hashing with bounded loads.

The hash space is a ring of equal slots.  Every shard owns many of them through its
virtual nodes, and a document belongs to the next virtual node clockwise from the
hash of its text, so equal texts stay together.  Shards have a capacity.  What a full
shard cannot take continues clockwise to the next shard with room.  With no slack the
capacities add up to the number of documents, so shard sizes differ by at most one
row, and only the overflow leaves its place on the ring.

A group of equal texts of any size is no hot spot: documents are ranked along the ring
by a range sort on (slot, hash, id), so such a group spreads over many tasks and, past
a shard's capacity, over several shards.  Only counts per ring slot, a table of fixed
size, take part in the placement.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import documents, stored

SHARDS = 40
VIRTUAL_NODES = 64
#: The ring has two to this power slots.
RING_BITS = 14
#: Bytes that a stored document takes besides its text.
ROW_BYTES = 16


def ring_owners(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> np.ndarray:
    """Shard of the next virtual node clockwise, for each slot of the ring."""
    size = 1 << RING_BITS
    owners = np.full(size, -1)
    for shard in reversed(range(shards)):  # where two nodes share a slot, the lower shard has it
        for node in range(virtual_nodes):
            owners[xxhash.xxh64_intdigest(f"{shard}/{node}") % size] = shard
    taken = np.flatnonzero(owners >= 0)
    return owners[taken[np.searchsorted(taken, np.arange(size)) % len(taken)]]


def capacities(total: int, shards: int, slack: float = 0.0) -> list[int]:
    """Rows that each shard may hold: its even share, plus ``slack`` as a part of it."""
    if slack:
        return [-int(-(1 + slack) * total // shards)] * shards
    return [total // shards + (shard < total % shards) for shard in range(shards)]


def place(runs: Iterable[tuple[int, int]], owners: np.ndarray, room: list[int]) -> list[tuple[int, int, int]]:
    """Where each run of ``(ring slot, rows)`` goes, as ``(run, shard, rows)``.

    Every run fills its own shard first, in ring order; the overflow then continues
    clockwise past full shards.
    """
    room, placed, overflow = list(room), [], []
    for run, (slot, rows) in enumerate(runs):
        shard = int(owners[slot])
        taken = min(rows, room[shard])
        room[shard] -= taken
        if taken:
            placed.append((run, shard, taken))
        if rows > taken:
            overflow.append((run, slot, rows - taken))
    for run, slot, rows in overflow:
        # shards in the order in which the walk around the ring first meets them
        around = np.roll(owners, -slot)
        _, first = np.unique(around, return_index=True)
        for shard in map(int, around[np.sort(first)]):
            taken = min(rows, room[shard])
            if taken:
                room[shard] -= taken
                rows -= taken
                placed.append((run, shard, taken))
            if not rows:
                break
    return placed


def assign_shards(
    docs: DataFrame, shards: int = SHARDS, slack: float = 0.0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, size long, text_crc32 long, shard int, slot long)``, one row per input row.

    ``size`` is the length of the text in UTF-8 plus ``ROW_BYTES``; ``slot`` numbers the
    rows of a shard from 0 without gaps.  A null text counts as empty.  Repeated rows are
    placed one by one.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = stored(
        docs.select(
            F.col(id_col).alias("id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("hash"),
        ).withColumn("ring", F.shiftrightunsigned("hash", 64 - RING_BITS).cast("int")),
        "shard-keys",
    )
    # the position in the stored order: the partition in the upper bits, the row in the lower 33
    ranked = stored(
        keyed.repartitionByRange("ring", "hash", "id").sortWithinPartitions("ring", "hash", "id")
        .withColumn("at", F.monotonically_increasing_id()),
        "shard-order",
    )
    part = F.shiftright("at", 33)
    runs = ranked.groupBy("ring", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    runs = runs.orderBy("ring", "part").collect()  # at most one run for each ring slot and each task
    placed = place([(r.ring, r.rows) for r in runs], ring_owners(shards), capacities(sum(r.rows for r in runs), shards, slack))
    begun, filled, spans = [r.first for r in runs], [0] * shards, []
    for run, shard, rows in placed:
        spans.append((runs[run].ring, runs[run].part, begun[run], begun[run] + rows, shard, filled[shard]))
        begun[run] += rows
        filled[shard] += rows
    names = ["ring", "part", "first", "end", "shard", "filled"]
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    columns = list(zip(*spans, strict=True)) or [[] for _ in names]
    table = pa.table({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds, strict=True)})
    spans = spark.createDataFrame(table)
    inside = (ranked["ring"] == spans["ring"]) & (part == spans["part"]) & (F.col("at") >= F.col("first")) & (F.col("at") < F.col("end"))
    # as few rows as the runs, whatever the number of documents
    return ranked.join(F.broadcast(spans), inside).select(
        "id", "size", "text_crc32", "shard", (F.col("filled") + F.col("at") - F.col("first")).alias("slot")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole document table in 40 shards whose row counts differ by at most one."""
    return assign_shards(documents(spark, tables_dir)).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
