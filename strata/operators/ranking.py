"""Best-k selection by score, per group or overall.

Per-group top-k filters ``row_number`` by a literal bound, which Spark turns into
a ``WindowGroupLimit`` before the shuffle: every task keeps at most k rows per
group, so a hot group never sends more than k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, position: str = "position"
) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order`` and number them from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k).withColumn(
        position, F.col(position).cast("int")
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """Keep the first ``k`` rows of the whole table under ``order``, numbered from 1.

    ``orderBy().limit()`` runs as a per-partition top-k and a merge of k rows per
    partition; the numbering then works on at most k rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_scored(df: DataFrame, id_col: str, score_col: str, k: int, group: Sequence[str] = ()) -> DataFrame:
    """Best ``k`` by score with ties to the larger id, overall or per group."""
    order = [F.col(score_col).desc(), F.col(id_col).desc()]
    if group:
        return top_k_per_group(df, group, order, k)
    return top_k(df, order, k)
