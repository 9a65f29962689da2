"""Hand-worked cases for tokens, counts, pairs, PMI and the early-term cap."""

import math

import pytest

from strata.operators import search
from strata.plans import text_jobs
from strata.sources.corpus import text_lines
from tests.helpers import write_corpus, write_table

LINES = ["The cat, the hat.", "A cat's hat!", "", "123 -- cat", "the cat"]


@pytest.fixture
def corpus(spark, workdir):
    write_corpus(spark, workdir, LINES)
    write_table(spark, workdir, "search_requests", [(1, "the hat AND"), (2, "the hat OR"), (3, "the hat OR cat AND"),
                                                   (4, "The"), (5, "the AND")], "request_id long, query string")
    return workdir


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_word_counts(spark, corpus):
    trim = as_dict(text_jobs.word_count_trim_job(spark, corpus), "term", "cnt")
    assert trim == {"the": 3, "cat": 3, "hat": 2, "a": 1, "cat's": 1}
    alpha = as_dict(text_jobs.word_count_job(spark, corpus), "term", "cnt")
    assert alpha == {"the": 3, "cat": 3, "hat": 2, "a": 1}


def test_word_count_writes_sorted_text(spark, corpus, workdir):
    out = f"{workdir}/wc"
    text_jobs.word_count_job(spark, corpus, output=out)
    written = [r.value for r in spark.read.text(out).collect()]
    assert sorted(written) == sorted(["the\t3", "cat\t3", "hat\t2", "a\t1"])


def test_line_frequency_counts_nonempty_lines(spark, corpus):
    rows = {r.term: (r.n_lines, r.total_lines) for r in text_jobs.line_frequency(spark, corpus).collect()}
    assert rows == {"cat": (3, 4), "the": (2, 4), "hat": (2, 4), "a": (1, 4), "cat's": (1, 4)}


def test_cooccurrence_symmetric_and_stripes_equal_pairs(spark, corpus):
    pairs = text_jobs.cooccurrence_pairs_job(spark, corpus)
    got = {(r.term_a, r.term_b): r.cnt for r in pairs.collect()}
    assert sum(got.values()) == 18
    assert all(got[(a, b)] == got[(b, a)] for a, b in got)
    stripes = {r.term: dict(r.neighbors) for r in text_jobs.cooccurrence_stripes_job(spark, corpus).collect()}
    assert stripes["the"] == {"cat": 3, "hat": 1, "the": 2}
    exploded = {(t, b): c for t, m in stripes.items() for b, c in m.items()}
    assert exploded == got


def test_lone_term_gets_empty_stripe(spark, workdir):
    write_corpus(spark, workdir, ["solo"])
    assert text_jobs.cooccurrence_pairs_job(spark, workdir).count() == 0
    rows = text_jobs.cooccurrence_stripes_job(spark, workdir).collect()
    assert [(r.term, dict(r.neighbors)) for r in rows] == [("solo", {})]


def test_pmi_threshold_two(spark, corpus):
    pmi, _ = text_jobs.pmi_from_corpus(spark, corpus, min_count=2)
    rows = [(r.term_a, r.term_b, round(r.pmi, 6)) for r in pmi.collect()]
    assert rows == [("cat", "the", round(math.log(20 / 9), 6))]
    lines = text_jobs.pmi_lines(spark, corpus, min_count=2)
    got = sorted((r.term_a, r.term_b, round(r.pmi, 6)) for r in lines.collect())
    assert got == [("cat", "the", round(math.log10(8 / 6), 6)), ("the", "cat", round(math.log10(8 / 6), 6))]


def test_pair_threshold_is_inclusive(spark, workdir):
    write_corpus(spark, workdir, ["x y"] * 10 + ["u v"] * 9)
    pmi = text_jobs.pairs_pmi_job(spark, workdir)
    assert [(r.term_a, r.term_b) for r in pmi.collect()] == [("x", "y")]


def test_edge_trimming_keeps_inner_characters(spark, workdir):
    write_corpus(spark, workdir, ["café elías 42", "(word) --word word's"])
    terms = [r.term for r in text_jobs.line_tokens(spark, workdir).orderBy("offset", "pos").collect()]
    assert terms == ["caf", "elías", "word", "word", "word's"]


def test_cap_keeps_first_new_term_after_limit(spark, workdir):
    write_corpus(spark, workdir, [" ".join(["x"] * 120 + ["y", "z"])])
    rows = {r.term for r in text_jobs.line_frequency(spark, workdir).collect()}
    assert rows == {"x", "y"}


def test_repeated_and_null_lines(spark, workdir):
    # made-up rows: one line delivered twice and one null line
    rows = [("a.txt", 0, "w w"), ("a.txt", 0, "w w"), ("a.txt", 4, None), ("b.txt", 0, "w")]
    write_table(spark, workdir, "corpus_lines", rows, "path string, offset long, line string")
    assert as_dict(text_jobs.word_count_trim_job(spark, workdir), "term", "cnt") == {"w": 3}
    totals = {r.term: r.total_lines for r in text_jobs.line_frequency(spark, workdir).collect()}
    assert totals == {"w": 2}


def test_text_file_offsets(spark, workdir):
    path = f"{workdir}/doc.txt"
    with open(path, "wb") as f:
        f.write("é a\r\nb\n\nc".encode("utf-8"))
    rows = [(r.offset, r.line) for r in text_lines(spark, path).orderBy("offset").collect()]
    assert rows == [(0, "é a"), (6, "b"), (8, ""), (9, "c")]


def test_postings_are_counted_inside_each_line(spark):
    rows = [("f", 0, "b a b c b"), ("f", 10, ""), ("f", 11, None), ("g", 0, "a")]
    lines = spark.createDataFrame(rows, "path string, offset long, line string")
    flat = search.postings(lines)
    assert sorted(map(tuple, flat.collect())) == [("a", "f", 0, 1), ("a", "g", 0, 1), ("b", "f", 0, 3), ("c", "f", 0, 1)]
    assert "Aggregate" not in flat._jdf.queryExecution().executedPlan().toString()


def test_missing_terms_shuffle_no_postings(spark):
    rows = [("a", 0, "The cat saw the dog"), ("a", 20, "the the"), ("b", 0, ""), ("b", 1, None)]
    lines = spark.createDataFrame(rows, "path string, offset long, line string")
    terms = spark.createDataFrame([("the",), ("The",), ("bird",)], "term string")
    found = search.missing_terms(search.postings(lines), terms)
    assert sorted(r.term for r in found.collect()) == ["The", "bird"]
    # the postings meet the given terms before anything gathers them by term
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan


def test_postings_count_each_line_once(spark):
    lines = spark.createDataFrame([("a", 0, "b a b"), ("a", 6, "--"), ("a", 9, None)], "path string, offset long, line string")
    flat = search.postings(lines)
    assert sorted(map(tuple, flat.collect())) == [("a", "a", 0, 1), ("b", "a", 0, 2)]
    assert flat._jdf.queryExecution().optimizedPlan().toString().count("zip_with(") == 1


def test_pairs_meet_stored_term_counts(spark, corpus):
    # counted again beside the pairs, the terms would have no known size, and large pair tables be shuffled to join them
    for job in (text_jobs.pairs_pmi_job, text_jobs.pmi_lines):
        assert "Generate" not in job(spark, corpus)._jdf.queryExecution().optimizedPlan().toString()
