"""Jobs whose input is a folder of files instead of a table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.corpus import path_below, text_lines
from strata.sources.sinks import read_records, write_records


def read_text_files_job(spark: SparkSession, folder: str, tables_dir: str | None = None) -> DataFrame:
    """The lines of all text files below ``folder``: ``(path, offset, line)``, with paths relative to it.

    With ``tables_dir``, the lines are stored there as ``corpus_lines``, the table that the
    counting, pairing, indexing and search jobs read; each of them then runs on the files.
    """
    lines = text_lines(spark, folder).withColumn("path", path_below("path", folder, spark))
    if tables_dir:
        stored = os.path.join(tables_dir, "corpus_lines.parquet")
        write_records(lines, stored)
        lines = spark.read.parquet(stored)
    return lines


def merge_record_files_job(spark: SparkSession, folder: str, key: str = "term", value: str = "cnt") -> DataFrame:
    """One row per key of a folder of record files: ``(key, value, n_records)``.

    The last record of a key wins: the one in the file with the largest name, and the
    lowest one there.  Files whose names start with an underscore or a dot are not read.
    """
    records = read_records(spark, folder, [key, value], with_place=True)
    return records.groupBy(key).agg(F.max_by(value, "place").alias(value), F.count(F.lit(1)).alias("n_records"))
