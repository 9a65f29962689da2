"""Sinks: key-sorted text parts, Parquet record tables and JSON reports.

Every writer replaces earlier output at its path (``mode('overwrite')``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def pair_text(a: Column, b: Column) -> Column:
    """A pair key printed as ``(a, b)``."""
    return F.concat(F.lit("("), a.cast("string"), F.lit(", "), b.cast("string"), F.lit(")"))


def map_text(m: Column) -> Column:
    """A map printed as ``{k=v, k=v}`` in key order."""
    entries = F.transform(
        F.array_sort(F.map_entries(m)), lambda e: F.concat(e["key"].cast("string"), F.lit("="), e["value"].cast("string"))
    )
    return F.concat(F.lit("{"), F.array_join(entries, ", "), F.lit("}"))


def write_kv_text(
    df: DataFrame,
    path: str,
    key: Sequence[str],
    key_text: Column,
    value_text: Column,
    partitions: int | None = None,
) -> None:
    """Write ``key<TAB>value`` lines, hash-split by key and key-sorted in each part.

    ``partitions`` fixes the number of output files; by default the session's
    shuffle partition count is used, so the write scales with the cluster.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = df.repartition(n, *key).sortWithinPartitions(*key)
    laid_out.select(F.concat_ws("\t", key_text, value_text).alias("value")).write.mode("overwrite").text(path)


def write_records(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a typed record table as Parquet, optionally split into folders by columns."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_records(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None, limit: int | None = None, with_place: bool = False
) -> DataFrame:
    """Read a file of typed records, or a folder of them without those named with a leading underscore or dot.

    ``columns`` may name the keys or the values alone, and ``limit`` asks for the first
    records in the order of files and rows.  ``with_place`` adds that order as ``place``.
    """
    place = F.struct(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    df = spark.read.parquet(path)
    df = df.select(*(columns or df.columns), place.alias("place"))
    if limit is not None:
        df = df.orderBy("place").limit(limit)
    return df if with_place else df.drop("place")


def last_value_per_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Collapse records to one per key; the record with the largest ``order`` wins."""
    others = [c for c in df.columns if c not in key and c != order]
    packed = F.max_by(F.struct(*[F.col(c) for c in others + [order]]), F.col(order))
    return df.groupBy(*key).agg(packed.alias("_r")).select(*key, *[F.col(f"_r.{c}").alias(c) for c in others + [order]])


def write_json_sections(sections: dict[str, DataFrame], path: str) -> None:
    """Write a JSON report: one folder of JSON lines per named section."""
    for name, section in sections.items():
        section.coalesce(1).write.mode("overwrite").json(f"{path}/{name}")
