"""Language of a document by error-correcting output codes.

Every language has a codeword.  Each bit of it is predicted by one binary classifier
over hashed character n-grams, which tells the languages whose codeword has the bit
from those whose codeword lacks it.  Decoding weighs every bit by the loss of its
margin and takes the codeword with the least total loss, so a few weak or wrong bits
do not change the answer.  When two codewords are nearly as close, the document is
flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import documents, id_fold

UNDETERMINED = "und"
BUCKETS = 1 << 14
#: Occurrences added to every n-gram bucket of a language.
SMOOTHING = 0.5
#: A best codeword less certain than this is ambiguous.
CERTAIN_FROM = 0.6
FOLDS, HELD_OUT_FOLD = 4, 2
#: Up to this many languages, the code has every useful split of the languages as a bit.
EXHAUSTIVE_LANGUAGES = 6

_LETTER = regex.compile(r"\p{L}").search
#: ASCII characters that are no letters, all read as a blank.
_TO_BLANK = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
_BLANKS = regex.compile(rb" {2,}")


def ngram_counts(text: str) -> np.ndarray:
    """Occurrences of the two- and three-byte sequences of a text's letters, by hash bucket."""
    letters = _BLANKS.sub(b" ", b" " + text.lower().encode().translate(_TO_BLANK) + b" ")
    b = np.frombuffer(letters, dtype=np.uint8).astype(np.uint32)
    pairs = (b[:-1] << 8) | b[1:]
    triples = (pairs[:-1] << 8) | b[2:]
    # multiplicative hashing: the upper bits of the product name the bucket
    buckets = np.concatenate([(pairs + 1) * np.uint32(2654435761), triples * np.uint32(2246822519)]) >> 18
    return np.bincount(buckets, minlength=BUCKETS)


def codewords(n: int) -> np.ndarray:
    """One row of +1 and -1 per language; rows are far apart and no column is constant."""
    if n <= EXHAUSTIVE_LANGUAGES:
        columns = [(1, *rest) for rest in product((1, -1), repeat=n - 1) if -1 in rest]
        return np.array(columns, dtype=np.int8).reshape(-1, n).T
    rng, bits = np.random.default_rng(0), int(np.ceil(12 * np.log2(n)))
    codes = (rng.choice(np.array([-1, 1], dtype=np.int8), size=(n, bits)) for _ in range(200))
    usable = (c for c in codes if (abs(c.sum(axis=0, dtype=int)) < n).all())
    return max(usable, key=lambda c: -np.max(c.astype(int) @ c.T - 2 * bits * np.eye(n, dtype=int)))


class LanguageModel:
    """Languages, their codewords and the n-gram weights of every bit."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        self.codes = codewords(len(self.languages)) if counts else np.zeros((0, 0), dtype=np.int8)
        rates = [(counts[x] + SMOOTHING) / (counts[x].sum() + SMOOTHING * BUCKETS) for x in self.languages]
        rates = np.array(rates).reshape(-1, BUCKETS)
        sides = [[np.log(rates[code == side].mean(axis=0)) for side in (1, -1)] for code in self.codes.T]
        self.weights = np.array([a - b for a, b in sides], dtype=np.float32).reshape(-1, BUCKETS).T

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """``(language, certainty from 0 to 1, ambiguous)``."""
        if not text or not self.languages or not _LETTER(text):
            return UNDETERMINED, 0.0, True
        counts = ngram_counts(text)
        # n-grams overlap and repeat, so evidence grows with the root of their number
        margins = counts @ self.weights / np.sqrt(counts.sum())
        losses = np.logaddexp(0, -self.codes * margins).sum(axis=1)
        best = int(losses.argmin())
        certainty = float(1 / np.exp(losses[best] - losses).sum())
        return self.languages[best], certainty, certainty < CERTAIN_FROM


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the n-grams of every language over all rows that have a text and a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1), strict=True):
                if lang.as_py() not in totals:
                    totals[lang.as_py()] = np.zeros(BUCKETS, dtype=np.int64)
                totals[lang.as_py()] += ngram_counts(text.as_py())
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(counts[used])],
                ["lang", "bucket", "n"],
            )

    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counted = rows.mapInArrow(run, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    counts: dict[str, np.ndarray] = {}
    # one row per language and bucket, whatever the number of documents
    for lang, bucket, n in counted.collect():
        counts.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))[bucket] = n
    return LanguageModel(counts)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lang_pred string, score double, ambiguous boolean)``, one row per input row.

    A text that is null or has no letter is ``und`` with score 0, and ambiguous; so is
    every text when no language was learned.  An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = shared.value.predict
        for batch in batches:
            found = [predict(t.as_py()) for t in batch.column(1)]
            columns = [pa.array([x[i] for x in found], k) for i, k in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "lang_pred", "score", "ambiguous"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of the whole document table: ``(doc_id, held_out, lang_pred, score, ambiguous)``.

    The classifiers learn from three of four folds of the ids; ``held_out`` marks the fourth.
    """
    docs = documents(spark, tables_dir)
    model = learn_languages(docs.where(id_fold("doc_id", FOLDS) != HELD_OUT_FOLD))
    found = identify_languages(docs, model).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", (id_fold("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out"), "lang_pred", "score", "ambiguous")
