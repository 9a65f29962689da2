"""Inverted index and Boolean retrieval over a line table ``(path, offset, line)``.

The stored form of the index is flat postings ``(term, path, offset, tf)``, written
split by a hash bucket of the term and sorted by ``(term, path, offset)``, so a
lookup of one term reads one folder.  Nested per-term views are derived from it.

A Boolean request is a postfix string of terms and the operators ``AND`` and
``OR``.  All requests are evaluated together: each requested term is joined to
its postings, the terms present are gathered per (request, line), and the postfix
program is run on that small set by a higher-order ``aggregate`` with a stack of
booleans, inside the JVM.  AND and OR are monotone, so a line holding none of a
request's terms can never match, and only lines holding at least one are visited.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import term_array, term_counts
from strata.operators.ordered import offset_block, ordinal_block, previous_and_rank, running_sum
from strata.operators.ranking import top_k_per_group

OPERATORS = ["AND", "OR"]


def line_vectors(lines: DataFrame) -> DataFrame:
    """The term frequencies of each line in one row: ``(path, offset, entries array<struct<term, tf>>)``, null without terms."""
    ordered = lines.select("path", "offset", F.sort_array(term_array(F.col("line"))).alias("terms"))
    return ordered.select("path", "offset", term_counts("terms").alias("entries"))


def postings(lines: DataFrame) -> DataFrame:
    """Frequency of each term in each line: ``(term, path, offset, tf)``.

    Lines arrive distinct, so terms are counted inside each line: no task holds the
    postings of more than one line at a time.
    """
    # a plain inline would have Spark count every line's terms once more, to filter out lines without any
    flat = line_vectors(lines).select("path", "offset", F.inline_outer("entries")).where(F.col("term").isNotNull())
    return flat.select("term", "path", "offset", "tf")


def inverted_index(flat: DataFrame) -> DataFrame:
    """Per term, its document frequency and postings in ascending (path, offset).

    Output ``(term, df, postings array<struct<path, offset, tf>>)``.  This nested
    view puts all postings of a term in one row; the flat table is the form to
    store and query at scale.
    """
    return flat.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"),
        F.array_sort(F.collect_list(F.struct("path", "offset", "tf"))).alias("postings"),
    )


def term_bucket(term: Column, buckets: int) -> Column:
    """Storage bucket of a term: ``pmod(xxhash64(term), buckets)``."""
    return F.pmod(F.xxhash64(term), F.lit(buckets)).cast("int")


def write_index(flat: DataFrame, path: str, buckets: int = 64) -> None:
    """Store flat postings split by term bucket, sorted by (term, path, offset).

    Each bucket folder holds one sorted file; earlier output is replaced.
    """
    laid = flat.withColumn("bucket", term_bucket(F.col("term"), buckets)).repartition(buckets, "bucket")
    laid.sortWithinPartitions("term", "path", "offset").write.mode("overwrite").partitionBy("bucket").parquet(path)


def read_index_terms(spark, path: str, terms: list[str], buckets: int = 64) -> DataFrame:
    """Postings of a few given terms from a stored index, reading only their buckets.

    The bucket predicate prunes folders; the term predicate is pushed to the scan.
    """
    wanted = sorted(set(terms))
    bucket_ids = _buckets_of(spark, wanted, buckets)
    stored = spark.read.parquet(path)
    return stored.where(F.col("bucket").isin(bucket_ids) & F.col("term").isin(wanted)).drop("bucket")


def _buckets_of(spark, terms: list[str], buckets: int) -> list[int]:
    """Bucket ids of a few literal terms, computed by the same expression as the writer."""
    if not terms:
        return []
    probe = spark.createDataFrame([(t,) for t in terms], "term string")
    return [r[0] for r in probe.select(term_bucket(F.col("term"), buckets)).distinct().collect()]


def posting_gaps(flat: DataFrame) -> DataFrame:
    """Gap form of postings: ``(term, path, ordinal, gap, tf)`` within each (term, path).

    ``gap`` is the distance from the previous posting's offset; the first gap is
    the offset itself.  Computed blockwise, so a term in most lines of a huge file
    spreads over many tasks.
    """
    ranked = previous_and_rank(flat, ["term", "path"], "offset", offset_block())
    return ranked.select(
        "term", "path", "ordinal", (F.col("offset") - F.coalesce(F.col("prev"), F.lit(0))).alias("gap"), "tf"
    )


def postings_from_gaps(gaps: DataFrame) -> DataFrame:
    """Absolute postings from gap form: offset is the running sum of gaps by ordinal."""
    summed = running_sum(gaps, ["term", "path"], "ordinal", "gap", ordinal_block(), "offset")
    return summed.select("term", "path", F.col("offset").cast("long").alias("offset"), "tf")


def request_fields(requests: DataFrame) -> DataFrame:
    """Fields of each request: split on runs of spaces, empty fields dropped."""
    return requests.select(
        "request_id", F.filter(F.split(F.col("query"), " +"), lambda f: f != F.lit("")).alias("fields")
    )


def check_requests(fields: DataFrame) -> DataFrame:
    """Validate postfix programs: ``(request_id, fields, reason)``, reason null if valid.

    The stack depth is simulated with ``aggregate``: an operator needs two sets on
    the stack, and exactly one set must remain.
    """
    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("underflow"))

    def step(acc, f):
        is_op = f.isin(*OPERATORS)
        return F.struct(
            F.when(is_op, acc["depth"] - 1).otherwise(acc["depth"] + 1).alias("depth"),
            F.when(is_op & (acc["depth"] < 2), acc["underflow"] + 1).otherwise(acc["underflow"]).alias("underflow"),
        )

    state = F.aggregate(F.col("fields"), start, step)
    reason = (
        F.when(F.size("fields") == 0, F.lit("empty query"))
        .when(state["underflow"] > 0, F.lit("operator without two operands"))
        .when(state["depth"] != 1, F.lit("query leaves more than one result"))
    )
    return fields.withColumn("reason", reason)


def requested_terms(fields: DataFrame) -> DataFrame:
    """Distinct (request_id, term) of every field that is not an operator."""
    return fields.select(
        "request_id", F.explode(F.array_distinct(F.filter("fields", lambda f: ~f.isin(*OPERATORS)))).alias("term")
    )


def evaluate_postfix(fields: Column, present: Column) -> Column:
    """Run a valid postfix program on the set of terms present in one line."""
    empty = F.array().cast("array<boolean>")

    def step(stack, f):
        n = F.size(stack)
        left = F.get(stack, n - 2)
        right = F.get(stack, n - 1)
        rest = F.slice(stack, 1, F.greatest(n - 2, F.lit(0)))
        return (
            F.when(f == F.lit("AND"), F.concat(rest, F.array(left & right)))
            .when(f == F.lit("OR"), F.concat(rest, F.array(left | right)))
            .otherwise(F.concat(stack, F.array(F.array_contains(present, f))))
        )

    return F.get(F.aggregate(fields, empty, step), 0)


def boolean_hits(flat: DataFrame, checked: DataFrame) -> DataFrame:
    """Lines matching each valid request: ``(request_id, path, offset)``.

    Query terms are matched exactly as written (no normalization).
    """
    valid = checked.where(F.col("reason").isNull()).select("request_id", "fields")
    wanted = requested_terms(valid)
    matched = wanted.join(flat.select("term", "path", "offset"), "term")
    present = matched.groupBy("request_id", "path", "offset").agg(F.collect_set("term").alias("present"))
    with_program = present.join(valid, "request_id")
    return with_program.where(evaluate_postfix(F.col("fields"), F.col("present"))).select(
        "request_id", "path", "offset"
    )


def ranked_hits(lines: DataFrame, checked: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most relevant hits of each valid request: ``(request_id, position, path, offset, score)``.

    The score is BM25 over the request's terms that the line holds, with line lengths in
    tokens; equal scores are ordered by ``(path, offset)``.
    """
    sized = lines.select("path", "offset", term_array(F.col("line")).alias("terms")).withColumn("length", F.size("terms"))
    total = sized.where("length > 0").agg(F.count("*").alias("n_lines"), F.avg("length").alias("mean_length"))
    wanted = requested_terms(checked.where(F.col("reason").isNull()))
    tokens = sized.select("path", "offset", "length", F.explode("terms").alias("term"))
    flat = tokens.join(wanted.select("term").distinct(), "term", "left_semi").groupBy("path", "offset", "length", "term").agg(
        F.count("*").alias("tf")
    )
    found = flat.groupBy("term").agg(F.count("*").alias("df"))
    rarity = F.ln(1 + (F.col("n_lines") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weights = wanted.join(found, "term").crossJoin(F.broadcast(total)).select("request_id", "term", rarity.alias("weight"), "mean_length")
    share = 2.2 * F.col("tf") / (F.col("tf") + 0.3 + 0.9 * F.col("length") / F.col("mean_length"))
    scored = boolean_hits(flat, checked).join(flat, ["path", "offset"]).join(weights, ["request_id", "term"]).groupBy(
        "request_id", "path", "offset"
    ).agg(F.round(F.sum(F.col("weight") * share), 6).alias("score"))
    top = top_k_per_group(scored, ["request_id"], [F.col("score").desc(), F.col("path").asc(), F.col("offset").asc()], k)
    return top.select("request_id", "position", "path", "offset", "score")


def snippet(line: Column, width: int = 80) -> Column:
    """The line cut to ``width`` code points plus '...' when longer."""
    return F.when(F.char_length(line) > width, F.concat(F.substring(line, 1, width), F.lit("..."))).otherwise(line)


def hit_snippets(hits: DataFrame, lines: DataFrame, width: int = 80) -> DataFrame:
    """Hits with a snippet of their line: ``(request_id, path, offset, snippet)``."""
    return hits.join(lines, ["path", "offset"]).select(
        "request_id", "path", "offset", snippet(F.col("line"), width).alias("snippet")
    )


def hit_counts(hits: DataFrame, checked: DataFrame) -> DataFrame:
    """Hits per valid request, 0 for an empty result: ``(request_id, n_hits)``."""
    valid = checked.where(F.col("reason").isNull()).select("request_id")
    counts = hits.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_hits"))
    return valid.join(counts, "request_id", "left").select(
        "request_id", F.coalesce(F.col("n_hits"), F.lit(0)).cast("long").alias("n_hits")
    )


def all_requested_terms(requests: DataFrame) -> DataFrame:
    """Distinct non-operator fields of all requests, exactly as written: ``(term)``."""
    return requested_terms(request_fields(requests)).select("term").distinct()


def lookup_postings(flat: DataFrame, terms: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Postings of the given terms, with each line's text when ``lines`` is given."""
    found = flat.join(terms, "term", "left_semi")
    if lines is None:
        return found
    return found.join(lines, ["path", "offset"]).select("term", "path", "offset", "tf", "line")


def tf_histogram(flat: DataFrame, terms: DataFrame) -> DataFrame:
    """Lines per (term, tf) for the given terms: ``(term, tf, n_lines)``."""
    found = flat.join(terms, "term", "left_semi")
    return found.groupBy("term", "tf").agg(F.count(F.lit(1)).alias("n_lines"))


def missing_terms(flat: DataFrame, terms: DataFrame) -> DataFrame:
    """Given terms that the index does not hold: ``(term)``.

    The postings are cut down to the given terms first, so no frequent term is gathered in a task.
    """
    held = flat.select("term").join(terms, "term", "left_semi").distinct()
    return terms.join(held, "term", "left_anti")


def term_lines(flat: DataFrame, term: str) -> DataFrame:
    """Lines whose postings hold ``term`` exactly as written: ``(path, offset)``."""
    return flat.where(F.col("term") == F.lit(term)).select("path", "offset")


def search_and(left: DataFrame, right: DataFrame) -> DataFrame:
    """Lines in both result sets."""
    return left.select("path", "offset").intersect(right.select("path", "offset"))


def search_or(left: DataFrame, right: DataFrame) -> DataFrame:
    """Lines in either result set."""
    return left.select("path", "offset").union(right.select("path", "offset")).distinct()
