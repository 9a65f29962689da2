"""Text sources: line tables and text files read with byte offsets.

A line is identified by ``(path, offset)``: the file it comes from and the byte
offset of its first character.  Offsets of different files overlap, so the path
is always part of the key.  A line delivered twice is the same line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.ordered import running_sum

LINE_KEY = ["path", "offset"]


def distinct_lines(corpus: DataFrame) -> DataFrame:
    """One row per (path, offset), the line text with null read as empty.

    Repeated deliveries of a line are exact copies, so any copy serves.  The
    de-duplication is a hash aggregate on the line key: partial aggregation drops
    copies inside each input partition before the shuffle.
    """
    return (
        corpus.select("path", "offset", F.coalesce(F.col("line"), F.lit("")).alias("line"))
        .dropDuplicates(LINE_KEY)
    )


def text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files line by line as ``(path, offset, line)``; folders are read with all below them.

    ``offset`` is the number of bytes before the line in its file.  LF, CR and CR LF end a
    line and are no part of it; the last one starts no further line.  Large files are read
    in several splits: bytes are summed inside each, and a file's earlier splits are added,
    so the offsets don't depend on how it was divided.  A file without LF is one split.
    """
    encoded = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))  # Spark leaves a plus sign as it is
    pieces = spark.read.option("recursiveFileLookup", "true").text(paths, lineSep="\n").select(
        F.url_decode(encoded).alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("piece"), "value",
    )
    # a CR right before the LF, or before the end of the file, ends the piece's last line
    ended = F.col("value").endswith("\r")
    body = F.when(ended, F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
    lines = pieces.select("path", "split", "piece", ended.alias("ended"), F.split(body, "\r").alias("lines")).select(
        "path", "split", "piece", "ended", F.size("lines").alias("n"), F.posexplode("lines").alias("i", "line")
    )
    ends = F.when(F.col("ended") & (F.col("i") == F.col("n") - 1), 2).otherwise(1)
    sized = lines.select("path", "split", F.struct("piece", "i").alias("place"), "line", (F.octet_length("line") + ends).cast("long").alias("bytes"))
    summed = running_sum(sized, ["path"], "place", "bytes", F.col("split"), "upto")
    return summed.select("path", (F.col("upto") - F.col("bytes")).alias("offset"), "line")


def path_below(path: str, folder: str, spark: SparkSession) -> Column:
    """The part of a file's path below ``folder``."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).resolvePath(root).toUri().getPath()
    inner = F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.substr(inner, F.lit(len(found.rstrip("/")) + 2))
