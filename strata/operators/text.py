"""Tokens and counts over a line table ``(path, offset, line)``.

Input lines are expected to be distinct on ``(path, offset)``; see
:func:`strata.sources.corpus.distinct_lines`.  Every count is a hash aggregate
with partial aggregation, so only one row per (partition, key) crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import capped_head, capped_pieces, capped_terms, is_letters_only, term_array


def line_tokens(lines: DataFrame) -> DataFrame:
    """One row per kept token: ``(path, offset, pos, term)``, pos from 0."""
    return lines.select(
        "path", "offset", F.posexplode(term_array(F.col("line"))).alias("pos", "term")
    ).select("path", "offset", F.col("pos").cast("long").alias("pos"), "term")


def line_terms(lines: DataFrame) -> DataFrame:
    """One row per line with its token array: ``(path, offset, terms)``."""
    return lines.select("path", "offset", term_array(F.col("line")).alias("terms"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of every trimmed term: ``(term, cnt)``."""
    terms = lines.select(F.explode(term_array(F.col("line"))).alias("term"))
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_alpha(lines: DataFrame) -> DataFrame:
    """Occurrences of every term made only of a-z: ``(term, cnt)``."""
    terms = lines.select(F.explode(F.filter(term_array(F.col("line")), is_letters_only)).alias("term"))
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("cnt"))


def vocabulary_size(lines: DataFrame) -> DataFrame:
    """Distinct terms under the 'trim' and the 'alpha' rule: ``(mode, n_terms)``.

    One distinct-term aggregate feeds both counts; the letters-only count is a
    conditional count over the same distinct terms.
    """
    distinct_terms = lines.select(F.explode(term_array(F.col("line"))).alias("term")).distinct()
    totals = distinct_terms.agg(
        F.count(F.lit(1)).alias("trim"), F.count_if(is_letters_only(F.col("term"))).alias("alpha")
    )
    return totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("trim").alias("mode"), F.col("trim").alias("n_terms")),
                F.struct(F.lit("alpha").alias("mode"), F.col("alpha").alias("n_terms")),
            )
        ).alias("r")
    ).select("r.mode", F.col("r.n_terms").cast("long").alias("n_terms"))


def approx_vocabulary_size(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct trimmed terms: ``(n_terms_estimate)``.

    Each task keeps a fixed-size sketch and the sketches merge in one small final
    stage, so the cost does not grow with the vocabulary.  ``rsd`` is the relative
    standard deviation; 0.01 keeps the estimate well within 5% of the exact count.
    """
    terms = lines.select(F.explode(term_array(F.col("line"))).alias("term"))
    return terms.agg(F.approx_count_distinct("term", rsd).cast("long").alias("n_terms_estimate"))


def capped_line_terms(lines: DataFrame, cap: int = 100) -> DataFrame:
    """The kept terms of each line under the early-term cap: ``(path, offset, terms)``.

    Built in stages so each intermediate array is computed once per line.
    """
    trimmed = lines.select("path", "offset", capped_pieces(F.col("line")).alias("trimmed"))
    headed = trimmed.select("path", "offset", "trimmed", capped_head(F.col("trimmed"), cap).alias("head"))
    return headed.select("path", "offset", capped_terms(F.col("trimmed"), F.col("head"), cap).alias("terms"))


def line_frequency(lines: DataFrame, cap: int = 100) -> DataFrame:
    """Lines in which each term is kept under the cap: ``(term, n_lines, total_lines)``.

    ``total_lines`` counts lines with at least one character, including those with
    no terms; it is a one-row aggregate joined to every term row.
    """
    kept = capped_line_terms(lines, cap).select(F.explode("terms").alias("term"))
    per_term = kept.groupBy("term").agg(F.count(F.lit(1)).alias("n_lines"))
    total = lines.agg(F.count_if(F.length("line") > 0).alias("total_lines"))
    return per_term.crossJoin(F.broadcast(total)).select(
        "term", "n_lines", F.col("total_lines").cast("long").alias("total_lines")
    )


def term_frequency_per_file(lines: DataFrame) -> DataFrame:
    """Conditional frequency of terms given their file: ``(path, term, cnt)``."""
    terms = lines.select("path", F.explode(term_array(F.col("line"))).alias("term"))
    return terms.groupBy("path", "term").agg(F.count(F.lit(1)).alias("cnt"))


def file_token_counts(lines: DataFrame) -> DataFrame:
    """Number of kept tokens in every file: ``(path, score)``."""
    sizes = lines.select("path", F.size(term_array(F.col("line"))).alias("n"))
    return sizes.groupBy("path").agg(F.sum("n").cast("long").alias("score"))


def tokens(lines: DataFrame, mode: str = "trim") -> DataFrame:
    """Positioned tokens ``(path, offset, pos, term)`` under one of three rules.

    ``trim``: the shared tokenizer; ``alpha``: only its terms made of a-z, numbered
    after the others are dropped; ``raw``: white-space pieces as written (case and
    punctuation kept), empty pieces dropped.
    """
    if mode == "trim":
        arr = term_array(F.col("line"))
    elif mode == "alpha":
        arr = F.filter(term_array(F.col("line")), is_letters_only)
    elif mode == "raw":
        arr = F.filter(F.split(F.coalesce(F.col("line"), F.lit("")), r"[ \t\n\r\f]+"), lambda t: t != F.lit(""))
    else:
        raise ValueError(f"unknown token mode {mode!r}")
    return lines.select("path", "offset", F.posexplode(arr).alias("pos", "term")).select(
        "path", "offset", F.col("pos").cast("long").alias("pos"), "term"
    )
