"""Text jobs over ``corpus_lines(path, offset, line)``: tokens, counts, pairs and PMI.

Each job takes the session and the folder holding the tables, returns the result
as a DataFrame and, when given an ``output`` folder, also writes it there.  The
``*_SQL`` constants state the same results in plain SQL over the raw tables; the
tests run them on DuckDB and compare.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import association, frequency, text, vectors
from strata.operators.ranking import top_k, top_k_per_group, top_scored
from strata.session import materialize, read_table, scratch_path
from strata.sources.corpus import distinct_lines
from strata.sources.sinks import map_text, pair_text, write_kv_text, write_records


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct lines of ``corpus_lines``; null text reads as empty."""
    return distinct_lines(read_table(spark, tables_dir, "corpus_lines"))


# Shared SQL prelude: distinct lines and their token arrays.
LINES_SQL = r"""
lines AS (
  SELECT path, "offset", coalesce(any_value(line), '') AS line
  FROM corpus_lines GROUP BY path, "offset"
),
toks AS (
  SELECT path, "offset", line,
         list_filter(list_transform(string_split_regex(line, '[ \t\n\r\f]+'),
                     lambda x: regexp_replace(lower(x), '^[^a-z]+|[^a-z]+$', '', 'g')),
                     lambda x: x <> '') AS terms
  FROM lines
),
flat AS (
  SELECT path, "offset", unnest(terms) AS term, generate_subscripts(terms, 1) - 1 AS pos FROM toks
)"""


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line as positioned tokens ``(path, offset, pos, term)``: the first step of
    counting, pairing and indexing."""
    return text.line_tokens(corpus(spark, tables_dir))


LINE_TOKENS_SQL = f"WITH {LINES_SQL} SELECT path, \"offset\", pos::BIGINT AS pos, term FROM flat"


def word_count_trim_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Occurrences of every trimmed term (inner punctuation and accents kept).

    With ``output``, writes ``term<TAB>count`` lines sorted by term in each file.
    """
    counts = text.word_count(corpus(spark, tables_dir))
    if output:
        write_kv_text(counts, output, ["term"], F.col("term"), F.col("cnt").cast("string"))
    return counts


WORD_COUNT_TRIM_SQL = f"WITH {LINES_SQL} SELECT term, count(*) AS cnt FROM flat GROUP BY term"


def word_count_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The default word count: occurrences of letters-only terms.

    With ``output``, writes ``term<TAB>count`` lines sorted by term in each file.
    """
    counts = text.word_count_alpha(corpus(spark, tables_dir))
    if output:
        write_kv_text(counts, output, ["term"], F.col("term"), F.col("cnt").cast("string"))
    return counts


WORD_COUNT_ALPHA_SQL = (
    f"WITH {LINES_SQL} SELECT term, count(*) AS cnt FROM flat "
    "WHERE regexp_full_match(term, '[a-z]+') GROUP BY term"
)


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct terms under the trimmed rule and under the letters-only rule."""
    return text.vocabulary_size(corpus(spark, tables_dir))


VOCABULARY_SIZE_SQL = f"""WITH {LINES_SQL}, d AS (SELECT DISTINCT term FROM flat)
SELECT 'trim' AS mode, count(*) AS n_terms FROM d
UNION ALL SELECT 'alpha', count(*) FROM d WHERE regexp_full_match(term, '[a-z]+')"""


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based estimate of the distinct trimmed terms, for very large collections."""
    return text.approx_vocabulary_size(corpus(spark, tables_dir))


def line_frequency(spark: SparkSession, tables_dir: str, cap: int = 100) -> DataFrame:
    """Lines holding each term under the early-term cap, and the number of non-empty lines."""
    return text.line_frequency(corpus(spark, tables_dir), cap)


# Capped terms: distinct terms at raw numbers 1..99 plus the first new term at 100+.
CAPPED_SQL = r"""
raw AS (
  SELECT path, "offset", line,
         list_filter(string_split_regex(line, '[ \t\n\r\f]+'), lambda x: x <> '') AS pieces
  FROM lines
),
rawt AS (
  SELECT path, "offset", line, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS rn FROM raw
),
firsts AS (
  SELECT path, "offset", term, min(rn) AS rn FROM (
    SELECT path, "offset", regexp_replace(lower(piece), '^[^a-z]+|[^a-z]+$', '', 'g') AS term, rn FROM rawt
  ) WHERE term <> '' GROUP BY ALL
),
late AS (
  SELECT path, "offset", min(rn) AS rn FROM firsts WHERE rn >= 100 GROUP BY ALL
),
kept AS (
  SELECT f.path, f."offset", f.term FROM firsts f
  LEFT JOIN late l ON f.path = l.path AND f."offset" = l."offset"
  WHERE f.rn < 100 OR f.rn = l.rn
)"""

LINE_FREQUENCY_SQL = f"""WITH {LINES_SQL}, {CAPPED_SQL}
SELECT term, count(*) AS n_lines,
       (SELECT count(*) FROM lines WHERE length(line) > 0) AS total_lines
FROM kept GROUP BY term"""


def term_frequency_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of every term in every file (the file is the condition)."""
    return text.term_frequency_per_file(corpus(spark, tables_dir))


TERM_FREQUENCY_PER_FILE_SQL = f"WITH {LINES_SQL} SELECT path, term, count(*) AS cnt FROM flat GROUP BY ALL"


def frequency_marginals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-term, per-file and overall totals of the term-per-file table.

    One grouping-sets aggregate over ``(path, term)`` produces all three levels in
    a single pass; ``grouping_id`` tells them apart.
    """
    from strata.operators.frequency import frequency_marginals as marginals

    return marginals(text.term_frequency_per_file(corpus(spark, tables_dir)), "path", "term", "cnt")


FREQUENCY_MARGINALS_SQL = f"""WITH {LINES_SQL}, tf AS (SELECT path, term, count(*) AS cnt FROM flat GROUP BY ALL)
SELECT 'event' AS level, NULL::VARCHAR AS path, term, sum(cnt)::BIGINT AS total FROM tf GROUP BY term
UNION ALL SELECT 'condition', path, NULL::VARCHAR, sum(cnt)::BIGINT FROM tf GROUP BY path
UNION ALL SELECT 'all', NULL::VARCHAR, NULL::VARCHAR, sum(cnt)::BIGINT FROM tf"""


def file_top_terms(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` most frequent terms of each file, ties to the smaller term."""
    tf = text.term_frequency_per_file(corpus(spark, tables_dir))
    top = top_k_per_group(tf, ["path"], [F.col("cnt").desc(), F.col("term").asc()], n)
    return top.select("path", "position", "term", "cnt")


FILE_TOP_TERMS_SQL = f"""WITH {LINES_SQL}, tf AS (SELECT path, term, count(*) AS cnt FROM flat GROUP BY ALL)
SELECT path, position::INT AS position, term, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY cnt DESC, term) AS position FROM tf
) WHERE position <= 5"""


def file_token_leaders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` files holding the most tokens, ties to the larger path."""
    scores = text.file_token_counts(corpus(spark, tables_dir))
    return top_scored(scores, "path", "score", k).select("position", "path", "score")


FILE_TOKEN_LEADERS_SQL = f"""WITH {LINES_SQL}, s AS (SELECT path, sum(len(terms))::BIGINT AS score FROM toks GROUP BY path)
SELECT position::INT AS position, path, score FROM (
  SELECT *, row_number() OVER (ORDER BY score DESC, path DESC) AS position FROM s
) WHERE position <= 10"""


def frequency_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trimmed term with its count and its place in the listings by term and by count, up and down."""
    return frequency.listing_places(text.word_count(corpus(spark, tables_dir)), "term", "cnt")


FREQUENCY_LISTING_SQL = f"""WITH {LINES_SQL}, c AS (SELECT term, count(*) AS cnt FROM flat GROUP BY term)
SELECT term, cnt, row_number() OVER (ORDER BY term) AS term_up, row_number() OVER (ORDER BY term DESC) AS term_down,
       row_number() OVER (ORDER BY cnt, term) AS cnt_up, row_number() OVER (ORDER BY cnt DESC, term) AS cnt_down
FROM c"""


def similar_files_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For every file, the ``k`` other files whose term counts have the largest cosine."""
    counts = text.term_frequency_per_file(corpus(spark, tables_dir))
    return vectors.most_similar(counts, k, "path", "term", "cnt").select(
        F.col("id").alias("path"), "position", F.col("other").alias("other_path"), "cosine"
    )


SIMILAR_FILES_SQL = f"""WITH {LINES_SQL}, tf AS (SELECT path, term, count(*)::DOUBLE AS cnt FROM flat GROUP BY ALL),
n AS (SELECT path, sqrt(sum(cnt * cnt)) AS norm FROM tf GROUP BY path),
p AS (
  SELECT a.path, b.path AS other_path, sum(a.cnt * b.cnt) AS dot
  FROM tf a JOIN tf b ON a.term = b.term AND a.path <> b.path GROUP BY ALL
),
c AS (
  SELECT p.path, other_path, dot / (x.norm * y.norm) AS cosine
  FROM p JOIN n x ON x.path = p.path JOIN n y ON y.path = other_path
)
SELECT path, position::INT AS position, other_path, cosine FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY cosine DESC, other_path DESC) AS position FROM c
) WHERE position <= 5"""


def distinctive_terms_job(spark: SparkSession, tables_dir: str, output: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` terms that set each file apart from the rest of the collection.

    With ``output``, the terms are stored there as records.
    """
    counts = materialize(term_frequency_per_file(spark, tables_dir), scratch_path(spark, "file-terms"))
    terms = frequency.distinctive_events(counts, "path", "term", "cnt", k)
    if output:
        write_records(terms, output)
        return spark.read.parquet(output)
    return terms


DISTINCTIVE_TERMS_SQL = f"""WITH {LINES_SQL}, tf AS (SELECT path, term, count(*) AS a FROM flat GROUP BY ALL),
t AS (
  SELECT path, term, a, sum(a) OVER (PARTITION BY term) - a AS b, sum(a) OVER (PARTITION BY path) AS c,
         sum(a) OVER () - sum(a) OVER (PARTITION BY path) AS d
  FROM tf
),
s AS (
  SELECT path, term, a::BIGINT AS cnt, round(2 * (
    a * ln(a / (c::DOUBLE * (a + b) / (c + d)))
    + CASE WHEN b = 0 THEN 0 ELSE b * ln(greatest(b, 1) / (d::DOUBLE * (a + b) / (c + d))) END
  ), 6) AS score
  FROM t WHERE a * d > b * c
)
SELECT path, position::INT AS position, term, cnt, score FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY score DESC, term) AS position FROM s
) WHERE position <= 10"""


def cooccurrence_pairs_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Ordered pairs of terms at most two positions apart in a line, with counts.

    With ``output``, writes ``(a, b)<TAB>count`` lines sorted by pair in each file.
    """
    pairs = association.cooccurrence_pairs(corpus(spark, tables_dir), window=2)
    if output:
        write_kv_text(
            pairs, output, ["term_a", "term_b"], pair_text(F.col("term_a"), F.col("term_b")), F.col("cnt").cast("string")
        )
    return pairs


COOCCURRENCE_PAIRS_SQL = f"""WITH {LINES_SQL}
SELECT a.term AS term_a, b.term AS term_b, count(*) AS cnt
FROM flat a JOIN flat b ON a.path = b.path AND a."offset" = b."offset"
 AND a.pos <> b.pos AND abs(a.pos - b.pos) <= 2
GROUP BY ALL"""


def cooccurrence_stripes_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The windowed co-occurrence counts as one neighbour map per term.

    With ``output``, writes ``term<TAB>{k=v, k=v}`` lines.
    """
    stripes = association.cooccurrence_stripes(corpus(spark, tables_dir), window=2)
    if output:
        write_kv_text(stripes, output, ["term"], F.col("term"), map_text(F.col("neighbors")))
    return stripes


def line_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines containing both terms of every unordered pair (a < b)."""
    return association.line_pair_counts(corpus(spark, tables_dir), min_count=1)


LINE_PAIR_COUNTS_SQL = f"""WITH {LINES_SQL}, d AS (SELECT DISTINCT path, "offset", term FROM flat)
SELECT a.term AS term_a, b.term AS term_b, count(*) AS cnt
FROM d a JOIN d b ON a.path = b.path AND a."offset" = b."offset" AND a.term < b.term
GROUP BY ALL"""


def pmi_from_corpus(
    spark: SparkSession, tables_dir: str, min_count: int = 10, term_counts: DataFrame | None = None,
    wanted: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The pairs-PMI table and the term counts it used.

    ``wanted`` picks terms from the counts; then only pairs with one of them are built.

    The token arrays of the distinct lines are written once (under the session's
    checkpoint folder) and feed both the token counts and the line sets.
    """
    lines = corpus(spark, tables_dir)
    work = scratch_path(spark, "pairs-pmi")
    terms = association.line_term_table(lines, os.path.join(work, "terms"))
    counts = term_counts
    if counts is None:
        # stored, so that Spark knows their size and need not shuffle the pairs to join a few terms
        each = terms.select(F.explode("terms").alias("term"))
        counts = materialize(each.groupBy("term").agg(F.count(F.lit(1)).alias("cnt")), os.path.join(work, "counts"))
    sets = terms.select("path", "offset", F.array_distinct("terms").alias("terms"))
    pairs = association.id_line_pair_counts(sets, min_count, work, wanted(counts) if wanted else None)
    return association.pmi_pairs(pairs, counts, min_count), counts


def pairs_pmi_job(spark: SparkSession, tables_dir: str, output: str | None = None, min_count: int = 10) -> DataFrame:
    """PMI of term pairs sharing at least ``min_count`` lines, in two stages.

    Stage one counts terms; with ``output`` it is stored under ``output/term_counts``
    and the second stage reads it back, so the counts are computed once.  Stage two
    writes ``(a, b)<TAB>pmi`` lines under ``output/pmi``.
    """
    term_counts = None
    if output:
        lines = corpus(spark, tables_dir)
        stage_one = os.path.join(output, "term_counts")
        write_records(text.word_count(lines), stage_one)
        term_counts = spark.read.parquet(stage_one)
    pmi, _ = pmi_from_corpus(spark, tables_dir, min_count, term_counts)
    if output:
        write_kv_text(
            pmi, os.path.join(output, "pmi"), ["term_a", "term_b"],
            pair_text(F.col("term_a"), F.col("term_b")), F.col("pmi").cast("string"),
        )
    return pmi


PAIRS_PMI_SQL = f"""WITH {LINES_SQL},
wc AS (SELECT term, count(*) AS c FROM flat GROUP BY term),
n AS (SELECT sum(c)::DOUBLE AS n FROM wc),
d AS (SELECT DISTINCT path, "offset", term FROM flat),
df AS (SELECT term FROM d GROUP BY term HAVING count(*) >= 10),
dd AS (SELECT * FROM d WHERE term IN (SELECT term FROM df)),
p AS (
  SELECT a.term AS term_a, b.term AS term_b, count(*) AS cab
  FROM dd a JOIN dd b ON a.path = b.path AND a."offset" = b."offset" AND a.term < b.term
  GROUP BY ALL HAVING count(*) >= 10
)
SELECT term_a, term_b, ln(cab * (SELECT n FROM n) / (wa.c * wb.c)) AS pmi
FROM p JOIN wc wa ON wa.term = p.term_a JOIN wc wb ON wb.term = p.term_b"""


def pmi_top_pairs(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    """The highest-PMI pair, ties to the smaller terms, with the number of scored pairs."""
    pmi, _ = pmi_from_corpus(spark, tables_dir)
    return association.top_pairs(pmi, k)


PMI_TOP_PAIRS_SQL = f"""WITH pmi AS ({PAIRS_PMI_SQL})
SELECT position::INT AS position, term_a, term_b, pmi, (SELECT count(*) FROM pmi) AS n_pairs FROM (
  SELECT *, row_number() OVER (ORDER BY pmi DESC, term_a, term_b) AS position FROM pmi
) WHERE position <= 1"""


def pmi_top_partners(spark: SparkSession, tables_dir: str, n_terms: int = 20, k: int = 3) -> DataFrame:
    """Best ``k`` partners (sorting after the term) of the ``n_terms`` most frequent terms."""
    def frequent(counts: DataFrame) -> DataFrame:
        return top_k(counts, [F.col("cnt").desc(), F.col("term").asc()], n_terms).select("term")

    pmi, counts = pmi_from_corpus(spark, tables_dir, wanted=frequent)
    partners = pmi.join(F.broadcast(frequent(counts).withColumnRenamed("term", "term_a")), "term_a", "left_semi")
    top = top_k_per_group(partners, ["term_a"], [F.col("pmi").desc(), F.col("term_b").asc()], k, "rank")
    return top.select(F.col("term_a").alias("term"), "rank", F.col("term_b").alias("partner"), "pmi")


PMI_TOP_PARTNERS_SQL = f"""WITH pmi AS ({PAIRS_PMI_SQL}),
wc AS (
  WITH {LINES_SQL} SELECT term, count(*) AS cnt FROM flat GROUP BY term
),
q AS (SELECT term FROM wc ORDER BY cnt DESC, term LIMIT 20)
SELECT term, rank::INT AS rank, partner, pmi FROM (
  SELECT term_a AS term, term_b AS partner, pmi,
         row_number() OVER (PARTITION BY term_a ORDER BY pmi DESC, term_b) AS rank
  FROM pmi WHERE term_a IN (SELECT term FROM q)
) WHERE rank <= 3"""


def pmi_lines(spark: SparkSession, tables_dir: str, cap: int = 100, min_count: int = 10) -> DataFrame:
    """Line-based PMI under the early-term cap, in both orientations."""
    lines = corpus(spark, tables_dir)
    freq = materialize(text.line_frequency(lines, cap), scratch_path(spark, "line-frequency"))  # its size is then known
    return association.pmi_lines(lines, freq, cap, min_count)


PMI_LINES_SQL = f"""WITH {LINES_SQL}, {CAPPED_SQL},
lf AS (SELECT term, count(*) AS l FROM kept GROUP BY term),
tl AS (SELECT count(*)::DOUBLE AS n FROM lines WHERE length(line) > 0),
p AS (
  SELECT a.term AS term_a, b.term AS term_b, count(*) AS lab
  FROM kept a JOIN kept b ON a.path = b.path AND a."offset" = b."offset" AND a.term <> b.term
  GROUP BY ALL HAVING count(*) >= 10
)
SELECT term_a, term_b, log10(lab * (SELECT n FROM tl) / (la.l * lb.l)) AS pmi
FROM p JOIN lf la ON la.term = p.term_a JOIN lf lb ON lb.term = p.term_b"""


def pmi_stripes(spark: SparkSession, tables_dir: str, cap: int = 100, min_count: int = 10) -> DataFrame:
    """The line-based PMI as one partner map per term; terms without partners are absent."""
    return association.pmi_stripes(pmi_lines(spark, tables_dir, cap, min_count))
