"""Document quality by weak supervision.

Each rule looks at one statistic of a text and votes good or bad, or abstains.  No
rule decides alone: expectation-maximization over the vote patterns of the whole
corpus estimates how often every rule votes each way on good and on bad documents,
and a document is kept when its posterior probability of being good is high enough.

Everything runs as DataFrame expressions.  Only the counts of vote patterns, at most
three to the power of the number of rules, reach the estimation loop.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import BLANK_RUN, documents, stored

WINDOW_WORDS = 3
MIN_WORDS = 50
MAX_REPEATED = 0.5
KEEP_FROM = 0.5
GOOD, ABSTAIN, BAD = 1, 0, -1


class Rule(NamedTuple):
    """Votes good up to ``good``, bad from ``bad`` on, and abstains between the two."""

    name: str
    value: Column
    good: float
    bad: float


def share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def rules() -> list[Rule]:
    """The production rules, over the columns of ``text_statistics``."""
    return [
        Rule("symbols", share("n_symbols", "n_words"), 0.01, 0.1),
        Rule("other_characters", 1 - share("n_letters", "word_chars"), 0.08, 0.2),
        Rule("repeated_words", share("n_repeat_words", "n_words"), 0.1, 0.4),
        Rule("repeated_lines", share("n_dup_lines", "n_lines"), 0.1, 0.4),
        Rule("capitals", share("n_capitals", "n_letters"), 0.1, 0.5),
        Rule("word_length", share("word_chars", "n_words"), 8.0, 12.0),
    ]


#: Share of good documents, and shares of the votes that rules cast on good and on bad ones,
#: as assumed before any document is seen.  A bad vote is rare on good documents.
GOOD_SHARE = 0.8
VOTES_ON_GOOD = {GOOD: 0.99, BAD: 0.01}
VOTES_ON_BAD = {GOOD: 0.75, BAD: 0.25}
#: Documents that the assumptions weigh as much as.
ASSUMED_DOCUMENTS = 20.0


def _removed(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, ""))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts per document: words, characters in words, symbols, lines and repeats."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.col(id_col).alias("id"),
        F.array_remove(F.split(text, BLANK_RUN), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        _removed(text, BLANK_RUN).alias("word_chars"),
        (F.length(text) - _removed(text, r"[#*$%&|<>]+")).alias("n_symbols"),
        _removed(text, r"\P{L}+").alias("n_letters"),
        _removed(text, r"\P{Lu}+").alias("n_capitals"),
    )
    # a window of three words is known by its hash; the last two words start none
    windows = split.withColumn(
        "windows",
        F.slice(
            F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))),
            F.lit(1), F.greatest(F.size("words") - (WINDOW_WORDS - 1), F.lit(0)),
        ),
    )
    ordered = windows.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
        ).otherwise(F.array().cast("array<struct<hash:bigint,at:int>>")),
    )

    def repeated(entry: Column, i: Column) -> Column:
        before, behind = F.get("ordered", i - 1)["hash"], F.get("ordered", i + 1)["hash"]
        return before.eqNullSafe(entry["hash"]) | behind.eqNullSafe(entry["hash"])

    starts = F.array_sort(F.transform(F.filter("ordered", repeated), lambda entry: entry["at"]))
    # windows overlap: each adds the words that the one before it has not covered
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda seen, at: F.struct(
            (at + WINDOW_WORDS).alias("end"),
            (seen["n"] + F.least(F.lit(WINDOW_WORDS), at + WINDOW_WORDS - seen["end"])).alias("n"),
        ),
        lambda seen: seen["n"],
    )
    return ordered.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"), "n_letters", "n_capitals",
    )


def estimate(
    patterns: list[tuple[tuple[int, ...], int]], max_steps: int = 200, tolerance: float = 1e-9
) -> list[dict[int, float]]:
    """Weights of the votes by expectation-maximization over ``(votes, number of documents)``.

    Returns, for every rule, the log-odds for a good document that each vote adds; an
    abstention adds nothing.  The last entry holds the log-odds before any vote.
    """
    n_rules = len(patterns[0][0]) if patterns else 0
    assumed_good, assumed_bad = GOOD_SHARE * ASSUMED_DOCUMENTS, (1 - GOOD_SHARE) * ASSUMED_DOCUMENTS
    good_total, bad_total = assumed_good, assumed_bad
    good, bad = [VOTES_ON_GOOD] * n_rules, [VOTES_ON_BAD] * n_rules
    now: list[dict[int, float]] = []
    for _ in range(max_steps):
        before, now = now, [
            {v: math.log(g[v] / sum(g.values())) - math.log(b[v] / sum(b.values())) for v in g} | {ABSTAIN: 0.0}
            for g, b in zip(good, bad, strict=True)
        ] + [{ABSTAIN: math.log(good_total / bad_total)}]
        if before and all(abs(a[v] - b[v]) < tolerance for a, b in zip(before, now, strict=True) for v in a):
            break
        good_total, bad_total = assumed_good, assumed_bad
        good = [{v: p * assumed_good for v, p in VOTES_ON_GOOD.items()} for _ in range(n_rules)]
        bad = [{v: p * assumed_bad for v, p in VOTES_ON_BAD.items()} for _ in range(n_rules)]
        for votes, n in patterns:
            odds = now[-1][ABSTAIN] + sum(w[v] for w, v in zip(now, votes, strict=False))
            p = 1 / (1 + math.exp(-odds))
            good_total, bad_total = good_total + n * p, bad_total + n * (1 - p)
            for rule, vote in enumerate(votes):
                if vote != ABSTAIN:
                    good[rule][vote] += n * p
                    bad[rule][vote] += n * (1 - p)
    return now


def quality_posteriors(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics, votes and verdict of every document.

    ``base_failed`` marks documents that are too short to judge or repeat themselves in
    over half of their words; these are never kept.  ``posterior`` is the probability
    that the document is good, and ``kept`` is the verdict.  A null or blank text has no
    words and fails the base check.  Repeated rows stay and count as often as they
    occur.  An empty table gives no rows.
    """
    used = rules()
    statistics = stored(text_statistics(docs, id_col, text_col), "text-statistics")
    voted = statistics.withColumns(
        {f"vote_{r.name}": F.when(r.value <= r.good, GOOD).when(r.value >= r.bad, BAD).otherwise(ABSTAIN) for r in used}
    )
    votes = [f"vote_{r.name}" for r in used]
    seen = voted.where("n_words > 0").groupBy(*votes).count().orderBy(*votes).collect()
    *weights, start = estimate([(tuple(row[:-1]), row[-1]) for row in seen]) if seen else [{ABSTAIN: 0.0}]
    odds = F.lit(start[ABSTAIN])
    for vote, weight in zip(votes, weights, strict=False):
        odds += F.when(F.col(vote) == GOOD, weight[GOOD]).when(F.col(vote) == BAD, weight[BAD]).otherwise(0.0)
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return voted.withColumn("posterior", 1 / (1 + F.exp(-odds))).select(
        "id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("posterior") >= KEEP_FROM)).alias("kept"), "posterior", *votes,
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weakly supervised quality verdict on the whole document table."""
    return quality_posteriors(documents(spark, tables_dir)).withColumnRenamed("id", "doc_id")
