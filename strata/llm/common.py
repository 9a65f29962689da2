"""Small helpers shared by the document operators."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import materialize, read_table, scratch_path

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
#: The same separators as a regular expression for Spark.
BLANK_RUN = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document table ``(doc_id, text, ...)``."""
    return read_table(spark, tables_dir, "documents")


def id_fold(doc_id: str, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds`` (a null id counts as empty)."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % F.lit(folds)


def with_row_key(docs: DataFrame, id_col: str = "doc_id", as_read: bool = False) -> DataFrame:
    """``(row_key, row)``: every row as a struct, so its columns clash with no other, under a key of its own.

    Keys differ also where ids repeat or are null, and are ordered by id, nulls last.  They
    are stored with the rows, as numbering a table again may give other numbers.  A table
    just ``as_read`` from files needs no copy: the place of a row in its file is its number.
    """
    columns = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")

    def key(*number: Column) -> Column:
        return F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), *number).alias("row_key")

    if as_read:
        try:
            return docs.select(key(F.col("_metadata.row_index").alias("row"), F.xxhash64("_metadata.file_path").alias("file")), columns)
        except AnalysisException:  # not read from files, or from some that don't number their rows
            pass
    return stored(docs.select(key(F.monotonically_increasing_id().alias("row")), columns), "keyed-rows")


def without_rows(keyed: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of :func:`with_row_key` whose key is not in the column ``id`` of ``rejected``, with their own columns."""
    return keyed.join(rejected.select(F.col("id").alias("row_key")), "row_key", "left_anti").select("row.*")


def stored(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and return the table read back.

    With ``folder``, a scratch folder of the caller, the table lies in it and lasts as long.

    Later steps then read files that every executor can reach, so a lost executor
    costs a re-read and never the work before it.  The shuffle files of the write are
    deleted when it ends, as nothing reads them again.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting, "false")
    conf.set(setting, "true")
    try:
        return materialize(df, os.path.join(folder, name) if folder else scratch_path(df.sparkSession, name))
    finally:
        conf.set(setting, before)
