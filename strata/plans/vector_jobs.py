"""Line vectors over ``corpus_lines``: each line is the sparse vector of its term
frequencies, compared with the next line of its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import search, vectors
from strata.operators.ordered import next_in_order, offset_block
from strata.plans.text_jobs import LINES_SQL, corpus

LINE = ["path", "offset"]


def line_vector_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-length term-frequency vector of every line, with its norm."""
    whole = search.line_vectors(corpus(spark, tables_dir))
    return vectors.vector_normalize(whole, LINE, "term", "tf", entries="entries").select("path", "offset", "term", F.col("tf").alias("value"), "norm")


LINE_VECTOR_NORMALIZE_SQL = f"""WITH {LINES_SQL}, p AS (SELECT term, path, "offset", count(*) AS tf FROM flat GROUP BY ALL),
n AS (SELECT path, "offset", sqrt(sum(tf * tf)) AS norm FROM p GROUP BY ALL)
SELECT p.path, p."offset", p.term, p.tf / n.norm AS value, n.norm FROM p JOIN n USING (path, "offset")"""


def file_vector_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of the unit-length line vectors of each file, with the number of lines that hold each term."""
    return line_vector_normalize(spark, tables_dir).groupBy("path", "term").agg(
        F.sum("value").alias("value"), F.count(F.lit(1)).alias("n_lines")
    )


FILE_VECTOR_SUM_SQL = f"""WITH v AS ({LINE_VECTOR_NORMALIZE_SQL})
SELECT path, term, sum(value) AS value, count(*) AS n_lines FROM v GROUP BY ALL"""


def next_lines(lines: DataFrame) -> DataFrame:
    """Every line with the offset of the next line of its file: ``(path, offset, next_offset)``.

    The next line is found blockwise by offset, so one very large file is split
    over many tasks; lines without a next line are dropped.
    """
    return (
        next_in_order(lines.select(*LINE), ["path"], "offset", offset_block(), "next_offset")
        .where(F.col("next_offset").isNotNull())
        .select("path", "offset", "next_offset")
    )


def _dots(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = corpus(spark, tables_dir)
    whole = search.line_vectors(lines)
    return vectors.vector_dot(
        whole, whole, next_lines(lines), ["offset"], ["next_offset"], shared=["path"], key="term", value="tf", entries="entries"
    )


def adjacent_line_dot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dot product of each line's term-frequency vector with the next line's."""
    return _dots(spark, tables_dir).select("path", "offset", "next_offset", "dot")


ADJACENT_PAIRS_SQL = f"""{LINES_SQL},
p AS (SELECT term, path, "offset", count(*) AS tf FROM flat GROUP BY ALL),
nx AS (
  SELECT path, "offset", lead("offset") OVER (PARTITION BY path ORDER BY "offset") AS next_offset FROM lines
),
pairs AS (SELECT * FROM nx WHERE next_offset IS NOT NULL),
dots AS (
  SELECT pairs.path, pairs."offset", pairs.next_offset, coalesce(sum(a.tf * b.tf), 0)::BIGINT AS dot
  FROM pairs
  LEFT JOIN p a ON a.path = pairs.path AND a."offset" = pairs."offset"
  LEFT JOIN p b ON b.path = pairs.path AND b."offset" = pairs.next_offset AND b.term = a.term
  GROUP BY ALL
),
norms AS (SELECT path, "offset", sqrt(sum(tf * tf)) AS norm FROM p GROUP BY ALL)"""

ADJACENT_LINE_DOT_SQL = f"WITH {ADJACENT_PAIRS_SQL} SELECT path, \"offset\", next_offset, dot FROM dots"


def adjacent_line_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine similarity of each line and the next line of its file; null when
    either line has no tokens."""
    dots = _dots(spark, tables_dir)
    cosine = F.col("dot") / (F.col("left_norm") * F.col("right_norm"))
    # rounding can lift the cosine of equal lines just above one
    return dots.select("path", "offset", "next_offset", F.when(cosine > 1, 1.0).otherwise(cosine).alias("cosine"))


ADJACENT_LINE_SIMILARITY_SQL = f"""WITH {ADJACENT_PAIRS_SQL}
SELECT d.path, d."offset", d.next_offset, d.dot / (a.norm * b.norm) AS cosine
FROM dots d LEFT JOIN norms a ON a.path = d.path AND a."offset" = d."offset"
LEFT JOIN norms b ON b.path = d.path AND b."offset" = d.next_offset"""
