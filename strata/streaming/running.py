"""Structured Streaming versions of word count, postings and the count-table change log.

Every job has the same shape.  Repeated deliveries are dropped by a streaming
``dropDuplicates`` on the record key, whose state lives in the query's checkpoint
folder.  Each micro-batch is written by ``foreachBatch`` into its own folder
``<sink>/batch=<id>`` with overwrite, so a batch replayed after a failure replaces
its earlier partial output instead of adding to it.  Together with the checkpoint,
a stopped query restarts without losing or repeating records.  The settled table
is read back from the batch folders by a small aggregate.

Deduplication state grows with the number of distinct keys; on a cluster use the
RocksDB state store provider so it lives on local disk rather than in memory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.text import term_array
from strata.operators import frequency, search


def _batch_path(sink: str, batch_id: int) -> str:
    return os.path.join(sink, f"batch={batch_id:010d}")


def _start(df: DataFrame, handler, checkpoint: str, output_mode: str, once: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def distinct_lines(stream: DataFrame) -> DataFrame:
    """Stream of lines, each (path, offset) once however often it is delivered."""
    return stream.select("path", "offset", F.coalesce(F.col("line"), F.lit("")).alias("line")).dropDuplicates(
        ["path", "offset"]
    )


def running_word_count(stream: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep term counts of a stream of ``(path, offset, line)`` current.

    The counts are a streaming aggregate in update mode: each micro-batch writes
    the new totals of the terms it changed.
    """
    counts = distinct_lines(stream).select(F.explode(term_array(F.col("line"))).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("cnt")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(sink, batch_id))

    return _start(counts, write, checkpoint, "update", once)


def settled_word_count(spark: SparkSession, sink: str) -> DataFrame:
    """The current counts: for each term its total from the latest batch that changed it."""
    written = spark.read.parquet(sink)
    return written.groupBy("term").agg(F.max_by("cnt", "batch").alias("cnt"))


def running_postings(stream: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Maintain flat postings ``(term, path, offset, tf)`` of a stream of lines.

    A line's postings depend on that line only, so each new distinct line's
    postings are computed in its micro-batch and appended.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        search.postings(batch).write.mode("overwrite").parquet(_batch_path(sink, batch_id))

    return _start(distinct_lines(stream), write, checkpoint, "append", once)


def settled_postings(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select("term", "path", "offset", "tf")


# Term buckets of the streamed change log: a micro-batch reads only the buckets it touches.
LOG_BUCKETS = 64
#: Columns of the stored change log; named because the log of an empty stream has no files.
LOG_SCHEMA = "update_id long, ts timestamp, term string, op string, amount long, batch long, bucket int"


def running_update_counts(stream: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep the count table of a change stream current, late changes included.

    Changes are applied in (ts, update_id) order, so a late change can alter every
    later result of its term.  Each micro-batch appends its distinct changes to a
    change log split by term bucket, refolds the whole log of the terms it touched
    (reading only their buckets) and writes their new state (null ``cnt`` for a
    term that is absent) and their rejected changes.  Terms not touched keep their
    earlier state.
    """
    log_path = os.path.join(sink, "log")
    state_path = os.path.join(sink, "state")
    rejected_path = os.path.join(sink, "rejected")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # the micro-batch is read several times below; keep it instead of recomputing it
        batch = batch.persist()
        bucketed = batch.withColumn("bucket", search.term_bucket(F.col("term"), LOG_BUCKETS))
        bucketed.write.mode("overwrite").partitionBy("bucket").parquet(_batch_path(log_path, batch_id))
        # at most LOG_BUCKETS small integers
        buckets = [r[0] for r in bucketed.select("bucket").distinct().collect()]
        touched = batch.select("term").distinct()
        log = spark.read.schema(LOG_SCHEMA).parquet(log_path).where((F.col("batch") <= batch_id) & F.col("bucket").isin(buckets))
        history = log.drop("batch", "bucket").join(touched, "term", "left_semi")
        counts, rejected = frequency.apply_changes(history)
        state = touched.join(counts, "term", "left").select("term", "cnt")
        state.write.mode("overwrite").parquet(_batch_path(state_path, batch_id))
        marker = touched.select("term", F.lit(None).cast("long").alias("update_id"), F.lit(None).cast("string").alias("reason"))
        rejected.select("term", "update_id", "reason").unionByName(marker).write.mode("overwrite").parquet(
            _batch_path(rejected_path, batch_id)
        )
        batch.unpersist()

    changes = stream.select("update_id", "ts", "term", "op", "amount").dropDuplicates(["update_id"])
    return _start(changes, write, checkpoint, "append", once)


def settled_update_counts(spark: SparkSession, sink: str) -> tuple[DataFrame, DataFrame]:
    """``(counts, rejected)`` as of the latest batch that touched each term."""
    state = spark.read.parquet(os.path.join(sink, "state"))
    latest = state.groupBy("term").agg(F.max_by("cnt", "batch").alias("cnt"))
    counts = latest.where(F.col("cnt").isNotNull())
    rejected_all = spark.read.parquet(os.path.join(sink, "rejected"))
    last_batch = state.groupBy("term").agg(F.max("batch").alias("batch"))
    rejected = rejected_all.join(last_batch, ["term", "batch"]).where(F.col("update_id").isNotNull()).select(
        "update_id", "term", "reason"
    )
    return counts, rejected
