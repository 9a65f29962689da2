"""Keyed lists in long form ``(key, pos, member)``: intersection, merge, append of
unseen members and positional slices.

A list is the rows sharing a key, ordered by ``pos``.  Operations are joins and
aggregates on (key, member), and positions come from sorted ranges of all lists, so a
long list is spread over many tasks and never sits in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.ordered import with_positions


def keyed_intersection(left: DataFrame, right: DataFrame, key: str = "key", member: str = "member") -> DataFrame:
    """Members common to the two lists of each key: ``(key, member)``.

    Repeats of the shorter list survive (the right list's when the lengths are
    equal): each of its entries is kept if the other list holds that member.
    """
    sizes = (
        left.groupBy(key).agg(F.count(F.lit(1)).alias("_nl"))
        .join(right.groupBy(key).agg(F.count(F.lit(1)).alias("_nr")), key)
    )
    left_shorter = sizes.where(F.col("_nl") < F.col("_nr")).select(key)
    right_shorter = sizes.where(F.col("_nl") >= F.col("_nr")).select(key)
    from_left = left.join(left_shorter, key, "left_semi").join(
        right.select(key, member).distinct(), [key, member], "left_semi"
    )
    from_right = right.join(right_shorter, key, "left_semi").join(
        left.select(key, member).distinct(), [key, member], "left_semi"
    )
    return from_left.select(key, member).unionByName(from_right.select(key, member))


def keyed_merge(left: DataFrame, right: DataFrame, key: str = "key", member: str = "member",
                distinct: bool = False) -> DataFrame:
    """Sorted merge of the two lists of each key: ``(key, pos, member)``, pos from 0."""
    both = left.select(key, member).unionByName(right.select(key, member))
    if distinct:
        both = both.distinct()
    return with_positions(both, [member], [key], "pos").select(key, "pos", member)


def keyed_append_unique(base: DataFrame, new: DataFrame, key: str = "key", member: str = "member",
                        pos: str = "pos") -> DataFrame:
    """Append to each base list the members of ``new`` it does not hold, in arrival order.

    ``new`` carries ``pos`` for its arrival order; a member arriving twice is
    appended once, at its first arrival.  Output ``(key, pos, member)``.
    """
    first = new.groupBy(key, member).agg(F.min(pos).alias("_arrival"))
    unseen = first.join(base.select(key, member), [key, member], "left_anti")
    offsets = base.groupBy(key).agg((F.max(pos) + 1).alias("_next"))
    appended = with_positions(unseen, ["_arrival"], [key], "_place").join(offsets, key, "left").select(
        key, (F.coalesce(F.col("_next"), F.lit(0)) + F.col("_place")).cast("long").alias(pos), member
    )
    return base.select(key, pos, member).unionByName(appended)


def keyed_slice(df: DataFrame, key: str = "key", pos: str = "pos", start: int | None = None,
                end: int | None = None, last_n: int | None = None) -> DataFrame:
    """Entries at positions ``start..end`` (end inclusive) of each list, or its last ``last_n``."""
    if last_n is not None:
        w = Window.partitionBy(key).orderBy(F.col(pos).desc())
        return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= last_n).drop("_r")
    return df.where(F.col(pos).between(start, end))


def lookup(rows: DataFrame, key: str, table: DataFrame, table_key: str, value: str, share: float = 1e-4) -> DataFrame:
    """``rows`` with the ``value`` that ``table`` has for their ``key``; rows without one are dropped.

    Keys with at least ``share`` of all rows would crowd single tasks of a join.  There are
    at most ``1 / share`` of them, so their part of the table is sent to every task.
    """
    counts = rows.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    total = rows.count()
    crowded = F.broadcast(counts.where(F.col("_n") >= F.lit(share * total)).select("_key"))
    entries = table.select(F.col(table_key).alias("_key"), value)
    near = F.broadcast(entries.join(crowded, "_key", "left_semi"))
    keyed = rows.withColumn("_key", F.col(key))
    return keyed.join(near, "_key").unionByName(keyed.join(crowded, "_key", "left_anti").join(entries, "_key")).drop("_key")
