"""Count-table jobs over the change log ``count_updates(update_id, ts, term, op, amount)``.

A change increments, decrements, sets or removes the count of a term.  Applying
the log in (ts, update_id) order to an empty table gives the final count table,
from which shares and leaders are derived.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import frequency
from strata.operators.ranking import top_k
from strata.session import read_table
from strata.sources.sinks import write_records


def changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw change log."""
    return read_table(spark, tables_dir, "count_updates")


def final_counts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(counts, rejected)`` after applying the whole log."""
    return frequency.apply_changes(changes(spark, tables_dir))


def update_counts(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Term counts after applying every distinct change in (ts, update_id) order.

    With ``output``, the counts go to ``output/counts`` and the rejected changes,
    with their update_id and reason, to ``output/rejected``.
    """
    counts, rejected = final_counts(spark, tables_dir)
    if output:
        write_records(counts, os.path.join(output, "counts"))
        write_records(rejected, os.path.join(output, "rejected"))
    return counts


def count_history_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every term's count over time, so that the count table of any past moment can be read.

    The table at a time T is made of the rows with ``valid_from <= T`` and ``valid_to`` null
    or later.  With ``output``, the history is stored there as records.
    """
    history = frequency.count_history(changes(spark, tables_dir))
    if output:
        write_records(history, output)
        return spark.read.parquet(output)
    return history


def rejected_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes refused on their own or by the state: ``(update_id, term, ts, op, amount, reason)``."""
    _, rejected = final_counts(spark, tables_dir)
    return rejected


def relative_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share and log share of every term of the final count table."""
    counts, _ = final_counts(spark, tables_dir)
    return frequency.relative_frequency(counts, "term", "cnt")


def frequency_top(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most counted terms of the final table, ties to the smaller term."""
    counts, _ = final_counts(spark, tables_dir)
    return top_k(counts, [F.col("cnt").desc(), F.col("term").asc()], n).select("position", "term", "cnt")


def change_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct changes per term, with the number of terms and of changes."""
    distinct = frequency.distinct_changes(changes(spark, tables_dir))
    table = frequency.frequency_table(distinct, "term")
    return table.select(F.col("event").alias("term"), "cnt", F.col("n_events").cast("long"), "total")


CHANGE_FREQUENCY_SQL = """WITH d AS (SELECT DISTINCT * FROM count_updates),
c AS (SELECT term, count(*) AS cnt FROM d GROUP BY term)
SELECT term, cnt, (SELECT count(*) FROM c) AS n_events, (SELECT sum(cnt) FROM c)::BIGINT AS total FROM c"""


def latest_change_per_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent change of every term (largest ts, then largest update_id)."""
    return frequency.latest_per_key(changes(spark, tables_dir), "term", ["ts", "update_id"]).select(
        "term", "update_id", "ts", "op", "amount"
    )


LATEST_CHANGE_PER_TERM_SQL = """SELECT term, update_id, ts, op, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY term ORDER BY ts DESC, update_id DESC) AS rn FROM count_updates
) WHERE rn = 1"""
