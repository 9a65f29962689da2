"""Streaming jobs over ``corpus_lines`` and ``count_updates``.

Each job streams its table, runs until everything that has arrived is processed
(``availableNow``), and returns the settled result.  Given ``output``, the sink
and checkpoint live there and a second call resumes where the first stopped;
otherwise a fresh folder under the session's checkpoint folder is used.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from strata.session import scratch_path
from strata.sources.streams import table_stream
from strata.streaming import running


def _folders(spark: SparkSession, output: str | None, name: str) -> tuple[str, str]:
    base = output or scratch_path(spark, name)
    return os.path.join(base, "result"), os.path.join(base, "checkpoint")


def streaming_word_count(
    spark: SparkSession, tables_dir: str, output: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running trimmed word count of the line stream; settled, it equals the batch count."""
    sink, checkpoint = _folders(spark, output, "word-count-stream")
    stream = table_stream(spark, tables_dir, "corpus_lines", max_files_per_trigger)
    running.running_word_count(stream, sink, checkpoint).awaitTermination()
    return running.settled_word_count(spark, sink)


def streaming_postings(
    spark: SparkSession, tables_dir: str, output: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Flat postings maintained from the line stream; settled, they equal the batch postings."""
    sink, checkpoint = _folders(spark, output, "postings-stream")
    stream = table_stream(spark, tables_dir, "corpus_lines", max_files_per_trigger)
    running.running_postings(stream, sink, checkpoint).awaitTermination()
    return running.settled_postings(spark, sink)


def streaming_update_counts(
    spark: SparkSession, tables_dir: str, output: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Count table kept current from the change stream; settled, it equals the ordered batch result.

    The rejected changes are under ``<output>/result/rejected`` and readable with
    :func:`strata.streaming.running.settled_update_counts`.
    """
    sink, checkpoint = _folders(spark, output, "update-counts-stream")
    stream = table_stream(spark, tables_dir, "count_updates", max_files_per_trigger)
    running.running_update_counts(stream, sink, checkpoint).awaitTermination()
    counts, _ = running.settled_update_counts(spark, sink)
    return counts
