"""Tables read as streams of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` as a stream: every file is a new arrival.

    A table stored as a folder streams its files (``max_files_per_trigger`` bounds
    a micro-batch); a table stored as one file streams that file, named through a
    one-file glob because the file source watches folders.
    """
    path = os.path.join(tables_dir, f"{name}.parquet")
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("basePath", tables_dir).parquet(f"{path[:-1]}[{path[-1]}]")
