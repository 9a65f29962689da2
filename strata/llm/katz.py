"""Language-model scores of texts under a Katz backoff model.

Training counts every word and every n-gram of the corpus; words are named by 64-bit
hashes.  Counts are Good-Turing discounted, and every context gets the backoff weight
that makes its distribution sum to exactly one, with the mass of unseen words held back.

Counts, probabilities and weights are stored tables that grow with the corpus.  Texts are
scored by joining their n-grams to them.  Only the frequent entries, which would make
some tasks of such a join much longer than others, are sent to every task instead; they
are those above a fixed share of all tokens, and so a limited number.  Which way an entry
is found does not change a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import documents, id_fold, stored
from strata.session import remove_scratch, scratch_path

ORDER = 2
FOLDS = 10
#: Entries that hold at least this share of all tokens are sent to every task: those that joins look up, and the longest n-grams.
WORD_SHARE, NGRAM_SHARE = 1e-5, 1e-6
#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Added to every count by the unigram baseline.
BASE_ADDED = 0.1
#: Stands for the end of a text, which is also what precedes its first word.
END = 1
#: Tokens that a task collects before it passes their counts on.
FLUSH_AT = 4_000_000


def text_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII blanks, with A-Z in lower case."""
    return (text or b"").lower().split()


def discounts(counts_of_counts: dict[int, int]) -> np.ndarray:
    """Factor for the counts 0 to ``DISCOUNTED`` by Katz's form of Good-Turing.

    Where the counts of counts are too few or too uneven for a factor between 0 and 1,
    half an occurrence is taken off instead.
    """
    n = [0, *(counts_of_counts.get(r, 0) for r in range(1, DISCOUNTED + 2))]
    r = np.arange(1, DISCOUNTED + 1)
    if min(n[1:]) > 0:
        above = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        if above < 1:
            adjusted = np.array([(i + 1) * n[i + 1] / (i * n[i]) for i in r])
            factors = (adjusted - above) / (1 - above)
            if ((factors > 0) & (factors < 1)).all():
                return np.append(1.0, factors)
    return np.append(1.0, (r - 0.5) / r)


def _discounted(n: Column, factors: np.ndarray) -> Column:
    return F.coalesce(F.get(F.array(*map(F.lit, factors.tolist())), n.cast("int")), F.lit(1.0)) * n


def _counts_of_counts(table: DataFrame) -> dict[int, int]:
    return dict(table.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect())


def token_hashes(text: bytes | None, order: int) -> np.ndarray:
    """Hashes of a text's tokens, after the ``order - 1`` boundary marks that precede them."""
    digest = xxhash.xxh64_intdigest
    return np.array([END] * (order - 1) + [digest(w) for w in text_words(text)] + [END], dtype=np.uint64).view(np.int64)


def ngrams(hashes: np.ndarray, order: int, length: int) -> np.ndarray:
    """The n-gram of the given length that ends at each token: one row per word of it."""
    n = len(hashes)
    return np.stack([hashes[order - 1 - back : n - back] for back in range(length - 1, -1, -1)])


def ngram_keys(grams: np.ndarray) -> np.ndarray:
    """One number for each n-gram."""
    return reduce(lambda key, word: key * np.int64(6364136223846793005) + word, grams)


def _words(length: int) -> list[str]:
    return [f"w{i}" for i in range(1, length + 1)]


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """``(length, w1 .., n)`` of every n-gram up to ``order`` over a table with one binary text column.

    Shorter n-grams have zeros behind their last word.
    """
    names = ["length", *_words(order), "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def flush() -> Iterator[pa.RecordBatch]:
            for length in range(1, order + 1):
                grams = np.concatenate([ngrams(x, order, length) for x in waiting], axis=1)
                _, first, n = np.unique(ngram_keys(grams), return_index=True, return_counts=True)
                words = [*grams[:, first], *np.zeros((order - length, len(first)), dtype=np.int64)]
                columns = [np.full(len(first), length, dtype=np.int32), *words, n]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)
            waiting.clear()

        size = 0
        for batch in batches:
            for text in batch.column(0):
                waiting.append(token_hashes(text.as_py(), order))
                size += len(waiting[-1])
                if size > FLUSH_AT:
                    yield from flush()
                    size = 0
        if waiting:
            yield from flush()

    schema = ", ".join(["length int", *[f"{w} long" for w in _words(order)], "n long"])
    return texts.mapInArrow(run, schema).groupBy(*names[:-1]).agg(F.sum("n").alias("n"))


class KatzModel(NamedTuple):
    """A trained model.  Its tables are keyed by the words ``w1 ..`` of an n-gram and mark ``frequent`` entries."""

    probabilities: list[DataFrame]  # by length: log_p, and the occurrences n_last of the last word
    weights: list[DataFrame]  # by length of the context: log_weight
    at_hand: tuple[np.ndarray, np.ndarray, np.ndarray]  # frequent longest n-grams: sorted keys, log_p, n_last
    log_unseen: float  # log10 probability of all unseen words
    tokens: int
    types: int


def _part(table: DataFrame, keys: list[str], value: str) -> DataFrame:
    return table.select(*[F.col(k[1:]).alias(k) for k in keys], F.col(value).alias("_value"))


def joined(rows: DataFrame, table: DataFrame, at: list[str], value: str) -> DataFrame:
    """As :func:`looked_up`, for a table without frequent entries."""
    keys = [f"_{w}" for w in _words(len(at))]
    # rows without an n-gram are spread over all tasks
    spread = rows.withColumn("_first", F.coalesce(F.col(at[0]), F.xxhash64(*rows.columns)))
    same = reduce(and_, [F.col("_first") == F.col(keys[0]), *[F.col(a) == F.col(k) for a, k in zip(at, keys, strict=True)]])
    found = spread.join(_part(table, keys, value), same, "left")
    return found.select(*rows.columns, F.col("_value").alias(value))


def looked_up(rows: DataFrame, table: DataFrame, at: list[str], value: str) -> DataFrame:
    """``rows`` with the column ``value`` of the entry whose words are in the columns ``at``, or null.

    Only rows that no frequent entry answers are shuffled.
    """
    keys = [f"_{w}" for w in _words(len(at))]
    same = reduce(and_, [F.col(a) == F.col(k) for a, k in zip(at, keys, strict=True)])
    near = rows.join(F.broadcast(_part(table.where("frequent"), keys, value)), same, "left")
    found = near.where(F.col("_value").isNotNull()).select(*rows.columns, F.col("_value").alias(value))
    rest = near.where(F.col("_value").isNull()).select(*rows.columns)
    return found.unionByName(joined(rest, table.where(~F.col("frequent")), at, value))


def train_katz(docs: DataFrame, text_col: str = "text", order: int = ORDER) -> KatzModel:
    """Count the whole table and build the model; null texts count as empty."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "ngrams")
    counted = count_ngrams(docs.select(F.col(text_col).cast("binary").alias("text")), order)
    # equal contexts lie together, which makes the files smaller
    counted.sortWithinPartitions("length", *_words(order)).write.partitionBy("length").parquet(folder)
    schema = ", ".join([*[f"{w} long" for w in _words(order)], "n long", "length int"])
    counts = spark.read.schema(schema).parquet(folder)

    words = counts.where("length = 1").select("w1", "n")
    tokens, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # one more occurrence than counted leaves mass for unseen words even if no count is discounted
    p = _discounted(F.col("n"), discounts(_counts_of_counts(words))) / F.lit(float(tokens + 1))
    frequent = F.col("n") >= WORD_SHARE * tokens
    probabilities = [stored(words.select("w1", F.log10(p).alias("log_p"), F.col("n").alias("n_last"), frequent.alias("frequent")), "word-scores")]
    log_unseen = float(np.log10(1 - words.agg(F.coalesce(F.sum(p), F.lit(0.0))).first()[0]))
    weights = []
    for length in range(2, order + 1):
        names = _words(length)
        context, shorter = names[:-1], names[1:]
        grams = counts.where(F.col("length") == length).select(*names, "n")
        totals = stored(
            grams.groupBy(*context).agg(F.sum("n").alias("total")).withColumn("frequent", F.col("total") >= WORD_SHARE * tokens), "contexts"
        )
        factors = discounts(_counts_of_counts(grams))
        lower = probabilities[-1].withColumn("lower", F.struct("log_p", "n_last"))
        p = _discounted(F.col("n"), factors) / (F.col("total") + 1)
        table = stored(
            looked_up(looked_up(grams, totals, context, "total"), lower, shorter, "lower").select(
                *names, F.log10(p).alias("log_p"), "lower.n_last", F.col("lower.log_p").alias("log_lower"),
                (F.col("n") >= (NGRAM_SHARE if length == order else WORD_SHARE) * tokens).alias("frequent"),
            ), "ngram-scores",
        )
        left, free = (1 - F.sum(F.pow(F.lit(10.0), F.col(c))) for c in ("log_p", "log_lower"))
        weight = F.log10(left / F.greatest(free, F.lit(1e-12)))  # unseen words always leave something free
        of_context = table.groupBy(*context).agg(weight.alias("log_weight"), F.count("*").alias("n"))
        weights.append(stored(of_context.withColumn("frequent", F.col("n") >= WORD_SHARE * tokens), "backoff-weights"))
        probabilities.append(table)
    remove_scratch(spark, folder)
    near = probabilities[-1].where("frequent").select(*_words(order), "log_p", "n_last").toPandas()
    keys = ngram_keys(near[_words(order)].to_numpy(dtype=np.int64).T)
    by_key = np.argsort(keys)
    at_hand = keys[by_key], near["log_p"].to_numpy(dtype=float)[by_key], near["n_last"].to_numpy(dtype=np.int64)[by_key]
    return KatzModel(probabilities, weights, at_hand, log_unseen, tokens, types)


def score_texts(docs: DataFrame, model: KatzModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens long, n_known long, base_score double, score double)``, one row per input row.

    Both scores are log10 probabilities of the whole text and its end.  ``base_score`` is
    that of single words with ``BASE_ADDED`` added to each count.  A null text counts as
    empty and has one token, its end.  An empty table gives no rows.
    """
    order, total = len(model.probabilities), model.tokens + BASE_ADDED * (model.types + 1)
    shared = docs.sparkSession.sparkContext.broadcast(model.at_hand)
    names = _words(order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, log_p, n_last = shared.value
        for batch in batches:
            for row, doc, text in zip(*batch.columns, strict=True):
                grams = ngrams(token_hashes(text.as_py(), order), order, order)
                keys = ngram_keys(grams)
                at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
                near = known[at] == keys if len(known) else np.zeros(len(keys), dtype=bool)
                n, far = n_last[at[near]], grams[:, ~near]
                # the first row has what is known of the text, the others one n-gram each
                rest = far.shape[1]
                sums = [len(keys), len(n), float(np.log10((n + BASE_ADDED) / total).sum()), float(log_p[at[near]].sum())]
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
                columns = [pa.array(np.full(rest + 1, row.as_py())), pa.array([doc.as_py()] + [None] * rest, doc.type)]
                columns += [pa.array([x] + [None] * rest, k) for x, k in zip(sums, kinds, strict=True)]
                mask = np.arange(rest + 1) == 0
                columns += [pa.array(np.append(0, w), mask=mask) for w in far]
                yield pa.RecordBatch.from_arrays(columns, ["row", "id", "n_tokens", "n_known", "base_score", "score", *names])

    numbered = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")
    )
    kind = numbered.schema["id"].dataType.simpleString()
    schema = f"row long, id {kind}, n_tokens long, n_known long, base_score double, score double, "
    events = numbered.mapInArrow(run, schema + ", ".join(f"{w} long" for w in names))

    def base(n: Column) -> Column:
        return F.log10((n + BASE_ADDED) / total)

    settled, waiting = [], events
    for length in range(order, 0, -1):
        table = model.probabilities[length - 1].withColumn("entry", F.struct("log_p", "n_last"))
        if length == order:  # frequent entries are at hand
            found = joined(waiting, table.where(~F.col("frequent")), names, "entry")
        else:
            found = looked_up(waiting, table, names[order - length :], "entry")
        found = stored(found, "ngrams-found")
        seen = F.col("entry").isNotNull()
        settled.append(found.where(seen | F.col("w1").isNull()).select(
            "row", "id", "n_tokens", F.when(seen, 1).otherwise(F.col("n_known")).alias("n_known"),
            F.when(seen, base(F.col("entry.n_last"))).otherwise(F.col("base_score")).alias("base_score"),
            F.when(seen, F.coalesce("score", F.lit(0.0)) + F.col("entry.log_p")).otherwise(F.col("score")).alias("score"),
        ))
        waiting = found.where(~seen & F.col("w1").isNotNull()).drop("entry")
        if length > 1:
            weighted = looked_up(waiting, model.weights[length - 2], names[order - length : -1], "log_weight")
            waiting = weighted.withColumn("score", F.coalesce("score", F.lit(0.0)) + F.coalesce("log_weight", F.lit(0.0))).drop("log_weight")
    settled.append(waiting.select(
        "row", "id", "n_tokens", F.lit(0).cast("long").alias("n_known"), base(F.lit(0)).alias("base_score"),
        (F.coalesce("score", F.lit(0.0)) + model.log_unseen).alias("score"),
    ))
    return reduce(DataFrame.unionByName, settled).groupBy("row").agg(
        F.max_by("id", "n_tokens").alias("id"), F.max("n_tokens").alias("n_tokens"),
        *[F.sum(c).alias(c) for c in ("n_known", "base_score", "score")],
    ).drop("row")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Katz and baseline scores of the whole document table.

    ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)``.  The
    model learns from nine of ten folds of the ids; ``held_out`` marks the tenth.
    """
    docs = documents(spark, tables_dir)
    model = train_katz(docs.where(id_fold("doc_id", FOLDS) != 0))
    return score_texts(docs, model).select(
        F.col("id").alias("doc_id"), (id_fold("id", FOLDS) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
