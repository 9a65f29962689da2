"""Frequency tables in long form: counts per event, conditional counts, marginals,
relative frequencies, ordered listings and change logs applied to count tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from strata.operators.ordered import with_neighbor_values, with_positions
from strata.operators.ranking import top_k, top_k_per_group
from strata.session import materialize, scratch_path


def frequency_table(df: DataFrame, event: str, weight: str | None = None) -> DataFrame:
    """Count (or summed weight) per event, with the number of events and the total.

    Output ``(event, cnt, n_events, total)``; the two totals are one-row aggregates
    joined to every row.
    """
    amount = F.col(weight) if weight else F.lit(1)
    counts = df.groupBy(F.col(event).alias("event")).agg(F.sum(amount).cast("long").alias("cnt"))
    totals = counts.agg(F.count(F.lit(1)).alias("n_events"), F.sum("cnt").cast("long").alias("total"))
    return counts.crossJoin(F.broadcast(totals))


def relative_frequency(freq: DataFrame, event: str = "term", count: str = "cnt") -> DataFrame:
    """Share and log share of every event: ``(event, cnt, freq, log_freq)``.

    A zero count has a null log share; a zero total gives null shares.
    """
    total = freq.agg(F.sum(count).cast("double").alias("_total"))
    joined = freq.crossJoin(F.broadcast(total))
    cnt = F.col(count).cast("double")
    return joined.select(
        event,
        count,
        F.try_divide(cnt, F.when(F.col("_total") != 0, F.col("_total"))).alias("freq"),
        F.when((F.col(count) > 0) & (F.col("_total") > 0), F.ln(cnt) - F.ln(F.col("_total"))).alias("log_freq"),
    )


def frequency_marginals(cfd: DataFrame, cond: str, event: str, count: str) -> DataFrame:
    """Totals per event, per condition and overall of a conditional frequency table.

    One grouping-sets aggregate computes the three levels in a single pass.
    Output ``(level, <cond>, <event>, total)`` with ``level`` in 'event',
    'condition' and 'all'.
    """
    agg = cfd.groupingSets([[event], [cond], []], cond, event).agg(
        F.sum(count).cast("long").alias("total"), F.grouping_id().alias("_gid")
    )
    # grouping_id bits: cond is the high bit, event the low bit (1 = aggregated away)
    level = (
        F.when(F.col("_gid") == 2, F.lit("event"))
        .when(F.col("_gid") == 1, F.lit("condition"))
        .otherwise(F.lit("all"))
    )
    return agg.select(level.alias("level"), cond, event, "total")


CHANGE_OPS = ["inc", "dec", "set", "remove"]


def distinct_changes(changes: DataFrame, key: str = "update_id") -> DataFrame:
    """One row per change id; repeated deliveries are exact copies."""
    return changes.dropDuplicates([key])


def change_rejections(changes: DataFrame) -> DataFrame:
    """Changes rejected on their own, before any state is known.

    Output ``(update_id, term, ts, op, amount, reason)``: an unknown operation, or
    a missing or negative amount for inc, dec and set.
    """
    op = F.col("op")
    amount = F.col("amount")
    reason = (
        F.when(~op.isin(*CHANGE_OPS), F.lit("unknown_op"))
        .when(op.isin("inc", "dec", "set") & amount.isNull(), F.lit("missing_amount"))
        .when(op.isin("inc", "dec", "set") & (amount < 0), F.lit("negative_amount"))
    )
    return changes.withColumn("reason", reason)


_STATE_OUT = StructType(
    [
        StructField("term", StringType()),
        StructField("seg", LongType()),
        StructField("update_id", LongType()),
        StructField("cnt", LongType()),
        StructField("reason", StringType()),
        StructField("kind", StringType()),
    ]
)

# Hour of a change: the block unit that spreads one term's changes over many tasks.
BLOCK_SECONDS = 3600


def applied(value: int | None, op: str, amount: int) -> tuple[int | None, str | None]:
    """A count after one change, and why the change is refused if it is; null stands for an absent term."""
    if op == "inc":
        return (value or 0) + amount, None
    if op == "set":
        return amount, None
    if op == "remove":
        return None, None
    if value is None:
        return value, "dec_absent"
    if value < amount:
        return value, "below_zero"
    return value - amount or None, None


def _fold_sorted_changes(batches):
    """Apply changes streamed in (term, segment, ts, update_id) order.

    Only the current segment's value is held, so memory stays constant however
    many changes a term has.  Emits one 'final' row per segment (``cnt`` null when
    the term is absent at the segment's end) and one 'rejected' row per decrement
    the state refuses.
    """
    import pandas as pd

    key = None
    value = None  # None: absent
    rows = {"term": [], "seg": [], "update_id": [], "cnt": [], "reason": [], "kind": []}

    def emit(term, seg, uid, cnt, reason, kind):
        rows["term"].append(term)
        rows["seg"].append(seg)
        rows["update_id"].append(uid)
        rows["cnt"].append(cnt)
        rows["reason"].append(reason)
        rows["kind"].append(kind)

    def frame():
        # object columns keep None as null; Arrow casts them to the declared types
        return pd.DataFrame({k: pd.Series(v, dtype=object) for k, v in rows.items()})

    for pdf in batches:
        for t, seg, uid, op, a in zip(
            pdf["term"].tolist(), pdf["seg"].tolist(), pdf["update_id"].tolist(), pdf["op"].tolist(),
            pdf["amount"].tolist(),
        ):
            if (t, seg) != key:
                if key is not None:
                    emit(key[0], key[1], None, value, None, "final")
                key, value = (t, seg), None
            value, reason = applied(value, op, int(a))
            if reason:
                emit(t, seg, uid, None, reason, "rejected")
        if len(rows["term"]) >= 65536:
            yield frame()
            rows = {k: [] for k in rows}
    if key is not None:
        emit(key[0], key[1], None, value, None, "final")
    if rows["term"]:
        yield frame()


def reset_segments(valid: DataFrame) -> DataFrame:
    """Add ``seg``: the number of the segment of each change within its term.

    A ``set`` or ``remove`` fixes the state whatever came before, so it starts a
    new segment, and segments can be folded independently.  ``seg`` is the
    ``update_id`` of the latest set or remove at or before the change in (ts,
    update_id) order, -1 before the first; it orders segments together with
    ``seg_ts``, that change's time.

    The "latest reset so far" is a running maximum.  A term holding a third of all
    changes must not become one window task, so it is computed per (term, hour)
    block and the blocks are stitched together from a table of one row per block.
    """
    reset = F.when(F.col("op").isin("set", "remove"), F.struct(F.col("ts").alias("t"), F.col("update_id").alias("u")))
    blocked = valid.withColumn("_block", F.floor(F.unix_micros("ts") / F.lit(BLOCK_SECONDS * 1_000_000)).cast("long"))
    local = Window.partitionBy("term", "_block").orderBy("ts", "update_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    inner = blocked.withColumn("_lreset", F.max(reset).over(local))
    blocks = blocked.groupBy("term", "_block").agg(F.max(reset).alias("_breset"))
    earlier = Window.partitionBy("term").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    summary = blocks.select("term", "_block", F.max("_breset").over(earlier).alias("_before"))
    joined = inner.join(summary, ["term", "_block"])
    latest = F.coalesce(F.col("_lreset"), F.col("_before"))
    return joined.select(
        *valid.columns,
        F.coalesce(latest["u"], F.lit(-1)).cast("long").alias("seg"),
        latest["t"].alias("seg_ts"),
    )


def _in_segment_order(segmented: DataFrame) -> DataFrame:
    """Changes partitioned by segment and sorted within it, with 0 for a missing amount."""
    n = int(segmented.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = segmented.repartition(n, "term", "seg").sortWithinPartitions("term", "seg", "ts", "update_id")
    # a removal has no amount; a null would turn the batch's amounts into floats
    return ordered.withColumn("amount", F.coalesce("amount", F.lit(0)))


def apply_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply a change log to an empty count table; return ``(counts, rejected)``.

    Changes are de-duplicated by id and checked on their own.  Whether a
    decrement is refused depends on every earlier change of its term since the
    last set or remove, so the fold is sequential within such a segment: the
    changes are hash-partitioned by (term, segment) and sorted by (term, segment,
    ts, update_id) inside each partition, and each partition streams through its
    sorted rows with constant memory in an Arrow-batched Python helper.  A term's
    final count is the end state of its last segment.  ``counts`` is ``(term,
    cnt)``; ``rejected`` is ``(update_id, term, ts, op, amount, reason)``.
    """
    checked = change_rejections(distinct_changes(changes))
    invalid = checked.where(F.col("reason").isNotNull())
    valid = checked.where(F.col("reason").isNull()).select("term", "ts", "update_id", "op", "amount")
    segmented = reset_segments(valid)
    ordered = _in_segment_order(segmented).select("term", "seg", "update_id", "op", "amount")
    folded = ordered.mapInPandas(_fold_sorted_changes, _STATE_OUT)
    ends = folded.where(F.col("kind") == "final").join(
        segmented.select("term", "seg", "seg_ts").dropDuplicates(["term", "seg"]), ["term", "seg"]
    )
    last = ends.groupBy("term").agg(
        F.max_by(F.col("cnt"), F.struct("seg_ts", "seg")).alias("cnt")
    )
    counts = last.where(F.col("cnt").isNotNull()).select("term", "cnt")
    refused = folded.where(F.col("kind") == "rejected").select("update_id", "reason")
    state_rejected = refused.join(valid, "update_id")
    rejected = invalid.select("update_id", "term", "ts", "op", "amount", "reason").unionByName(
        state_rejected.select("update_id", "term", "ts", "op", "amount", "reason")
    )
    return counts, rejected


def _counts_after_changes(batches):
    """The count of its term after each change, from changes in (term, segment, ts, update_id) order."""
    import pandas as pd

    key, value = None, None
    for pdf in batches:
        counts = []
        for term, seg, op, amount in zip(pdf["term"], pdf["seg"], pdf["op"], pdf["amount"]):
            if (term, seg) != key:
                key, value = (term, seg), None
            value, _ = applied(value, op, int(amount))
            counts.append(value)
        yield pdf[["term", "ts", "update_id"]].assign(cnt=pd.Series(counts, dtype=object, index=pdf.index))


def count_history(changes: DataFrame) -> DataFrame:
    """Periods in which a term is present with the same count: ``(term, cnt, valid_from, valid_to)``.

    ``valid_to`` is null for the period that still lasts.  A term's count at a time is the
    one after all changes of that time, so states between changes of equal time are left out.
    """
    checked = change_rejections(distinct_changes(changes)).where(F.col("reason").isNull())
    segmented = reset_segments(checked.select("term", "ts", "update_id", "op", "amount"))
    ordered = _in_segment_order(segmented).select("term", "seg", F.unix_micros("ts").alias("ts"), "update_id", "op", "amount")
    after = ordered.mapInPandas(_counts_after_changes, "term string, ts long, update_id long, cnt long")
    by_time = after.groupBy("term", "ts").agg(F.max_by("cnt", "update_id").alias("cnt"))
    states = materialize(by_time, scratch_path(changes.sparkSession, "counts-by-time"))
    block = F.floor(F.col("ts") / F.lit(BLOCK_SECONDS * 1_000_000)).cast("long")
    began = with_neighbor_values(states, ["term"], "ts", block, ["cnt"], prev="earlier_").where(
        ~F.col("cnt").eqNullSafe(F.col("earlier_cnt"))
    )
    periods = with_neighbor_values(began, ["term"], "ts", block, ["ts"], nxt="next_").where(F.col("cnt").isNotNull())
    return periods.select(
        "term", "cnt", F.timestamp_micros("ts").alias("valid_from"), F.timestamp_micros("next_ts").alias("valid_to")
    )


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The row with the largest ``order`` tuple for every key (``max_by`` of a struct)."""
    others = [c for c in df.columns if c != key]
    order_struct = F.struct(*[F.col(c) for c in order])
    packed = F.max_by(F.struct(*[F.col(c) for c in others]), order_struct)
    return df.groupBy(key).agg(packed.alias("_r")).select(key, *[F.col(f"_r.{c}").alias(c) for c in others])



def conditional_frequency(df: DataFrame, cond: str, event: str, weight: str | None = None) -> DataFrame:
    """Count (or summed weight) per (condition, event): ``(cond, event, cnt)``.

    An absent cell reads as 0 and has no row.
    """
    amount = F.col(weight) if weight else F.lit(1)
    return df.groupBy(cond, event).agg(F.sum(amount).cast("long").alias("cnt"))


def distinctive_events(cfd: DataFrame, cond: str, event: str, count: str, k: int) -> DataFrame:
    """The ``k`` events that each condition has more often than the others, by log-likelihood ratio.

    Output ``(cond, position, event, count, score)``.  The score compares an event's counts
    inside and outside the condition with those expected if its share were the same in both.
    """
    per_event = cfd.groupBy(event).agg(F.sum(count).alias("_of_event"))
    per_cond = cfd.groupBy(cond).agg(F.sum(count).alias("_inside"))
    total = cfd.agg(F.sum(count).alias("_all"))
    cells = cfd.join(per_event, event).join(per_cond, cond).crossJoin(F.broadcast(total))
    a, b = F.col(count), F.col("_of_event") - F.col(count)
    c, d = F.col("_inside"), F.col("_all") - F.col("_inside")

    def exact(x: Column) -> Column:  # products of two counts may exceed 64 bits
        return x.cast("decimal(19,0)")

    def part(seen: Column, size: Column) -> Column:
        expected = size.cast("double") * F.col("_of_event") / F.col("_all")
        return F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0.0)

    scored = cells.where(exact(a) * exact(d) > exact(b) * exact(c)).select(
        cond, event, count, F.round(2 * (part(a, c) + part(b, d)), 6).alias("score")
    )
    top = top_k_per_group(scored, [cond], [F.col("score").desc(), F.col(event).asc()], k)
    return top.select(cond, "position", event, count, "score")


# The four listing orders of a frequency table; count ties go to the smaller event.
FREQUENCY_ORDERS = {
    "event_asc": lambda e, c: [F.col(e).asc()],
    "event_desc": lambda e, c: [F.col(e).desc()],
    "count_asc": lambda e, c: [F.col(c).asc(), F.col(e).asc()],
    "count_desc": lambda e, c: [F.col(c).desc(), F.col(e).asc()],
}


def frequency_listing(freq: DataFrame, order: str = "count_desc", n: int | None = None,
                      event: str = "event", count: str = "cnt") -> DataFrame:
    """Events in one of four orders with their position, the first ``n`` or all.

    With ``n`` the listing is a distributed top-n.  Without it positions come from sorted
    ranges of the table, so no task sorts all events, and the rows are in any order.
    """
    if n is not None:
        return top_k(freq, FREQUENCY_ORDERS[order](event, count), n)
    if order == "event_desc":
        listed = with_positions(freq, [event])
        return listed.withColumn("position", F.lit(listed.count()) - F.col("position"))
    keys = {"event_asc": [event], "count_asc": [count, event], "count_desc": ["_less", event]}[order]
    listed = with_positions(freq.withColumn("_less", -F.col(count)), keys).drop("_less")
    return listed.withColumn("position", F.col("position") + 1)


def listing_places(freq: DataFrame, event: str = "event", count: str = "cnt") -> DataFrame:
    """``freq`` with each event's place in all four orders: ``{event}_up``, ``{event}_down``, ``{count}_up``, ``{count}_down``."""
    placed = frequency_listing(freq, "event_asc", event=event, count=count).withColumnRenamed("position", f"{event}_up")
    for order, name in (("count_asc", f"{count}_up"), ("count_desc", f"{count}_down")):
        placed = frequency_listing(placed, order, event=event, count=count).withColumnRenamed("position", name)
    down = (F.lit(placed.count() + 1) - F.col(f"{event}_up")).alias(f"{event}_down")
    return placed.select(event, count, f"{event}_up", down, f"{count}_up", f"{count}_down")
