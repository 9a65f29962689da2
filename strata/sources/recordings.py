"""Sensor recordings stored as ``<root>/<name>/processed/data.csv`` files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.ordered import with_positions
from strata.operators.sensors import MEASUREMENTS
from strata.session import materialize, scratch_path
from strata.sources.corpus import text_lines

#: Columns that a recording file must have, in any order.
COLUMNS = ["time", *MEASUREMENTS]


def recording_files(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """All recordings under ``root`` as ``(headers, samples)``.

    ``headers`` is ``(sequence, missing_columns, n_samples)``, one row per file.  ``samples``
    is ``(sequence, sample_no, time, <17 measurements>)``; a column that a file's own header
    lacks is null in all its rows, and so is a cell that is no number.  Samples are
    numbered from 0 in file order.  Files are read by split, so a long recording is no
    single row, and a broken file has no effect on others.
    """
    lines = text_lines(spark, f"{root.rstrip('/')}/*/processed/data.csv").select(
        F.regexp_extract("path", r"/([^/]+)/processed/data\.csv$", 1).alias("sequence"), "offset", "line"
    )
    lines = materialize(lines, scratch_path(spark, "recording-lines"))
    names = F.transform(F.split("line", ","), lambda c: F.trim(c))
    headers = lines.where("offset = 0").select("sequence", names.alias("header"))
    rows = with_positions(lines.where("offset > 0 and line <> ''"), ["offset"], ["sequence"], "sample_no")
    counts = rows.groupBy("sequence").agg(F.count(F.lit(1)).alias("n_samples"))
    missing = F.array_sort(F.array_except(F.array(*map(F.lit, COLUMNS)), "header")).alias("missing_columns")
    summary = headers.join(counts, "sequence", "left").select("sequence", missing, F.coalesce("n_samples", F.lit(0)).cast("long").alias("n_samples"))

    def column(name: str, kind: str) -> Column:
        at = F.array_position("header", F.lit(name)).cast("int")
        return F.when(at > 0, F.get("cells", at - 1)).try_cast(kind).alias(name)

    cells = rows.join(headers, "sequence").select("sequence", "sample_no", "header", F.split("line", ",").alias("cells"))
    return summary, cells.select("sequence", "sample_no", column("time", "long"), *[column(c, "double") for c in MEASUREMENTS])


def read_recordings(spark: SparkSession, root: str) -> DataFrame:
    """The samples of all recordings under ``root``; see :func:`recording_files`."""
    return recording_files(spark, root)[1]
