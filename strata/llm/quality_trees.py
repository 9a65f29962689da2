"""Quality classifier: histogram gradient-boosted trees over document statistics.

Statistics of the whole text are computed for every document by DataFrame expressions.
The trees are fitted on a bounded sample of labelled documents, whose statistics are
first put into histogram bins, and are stored as flat arrays.  Scoring walks all rows
of a batch down each tree at once by indexing these arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import documents, id_fold, stored
from strata.llm.quality_rules import share, text_statistics
from strata.session import read_table

FOLDS = 5
GOOD_FROM = 0.3
#: Labelled documents that the trees are fitted on, at most.
TRAINING_ROWS = 20_000
TREES, DEPTH, LEARNING_RATE, BINS = 60, 4, 0.2, 64
#: Weight of the pull of leaf values towards zero, and the least weight of documents in a leaf.
RIDGE, LEAST_WEIGHT = 1.0, 1.0


def features() -> dict[str, Column]:
    """What the trees look at, over the columns of ``text_statistics``."""
    return {
        "n_words": F.col("n_words"),
        "word_length": share("word_chars", "n_words"),
        "symbols": share("n_symbols", "n_words"),
        "letters": share("n_letters", "word_chars"),
        "capitals": share("n_capitals", "n_letters"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "line_length": share("n_words", "n_lines"),
    }


class BoostedTrees:
    """A sum of complete binary trees, flattened: node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        """Fit to the rows ``x`` (documents by statistics) and their labels ``y`` (0 or 1)."""
        n, width = x.shape
        self.start = float(np.log((y.sum() + 1) / (n - y.sum() + 1)))
        self.feature = np.zeros((TREES, 2**DEPTH - 1), dtype=np.int64)
        self.limit = np.full((TREES, 2**DEPTH - 1), np.inf)
        self.leaf = np.zeros((TREES, 2**DEPTH))
        if not 0 < y.sum() < n:
            return  # one class, or no rows: the share of good documents is all there is to learn
        edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(width)]
        binned = np.stack([np.searchsorted(edges[f], x[:, f]) for f in range(width)], axis=1)
        total = np.full(n, self.start)
        for tree in range(TREES):
            p = 1 / (1 + np.exp(-total))
            total += self._grow(tree, edges, binned, y - p, p * (1 - p))

    def _grow(self, tree: int, edges: list[np.ndarray], binned: np.ndarray, slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Fit one tree to the slopes of the loss, level by level; returns what it adds to each row."""
        rows, node = np.arange(len(binned)), np.zeros(len(binned), dtype=np.int64)
        for level in range(DEPTH):
            first, count = 2**level - 1, 2**level
            best = np.full(count, 1e-9)
            for f, limits in enumerate(edges):
                cells = (node - first) * BINS + binned[:, f]
                g, h = (np.bincount(cells, v, count * BINS).reshape(count, BINS).cumsum(axis=1) for v in (slope, weight))
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + RIDGE) + (g_all - g) ** 2 / (h_all - h + RIDGE) - g_all**2 / (h_all + RIDGE)
                gain = np.where((h >= LEAST_WEIGHT) & (h_all - h >= LEAST_WEIGHT), gain, 0)[:, : len(limits)]
                if gain.shape[1]:
                    at = gain.argmax(axis=1)
                    better = np.flatnonzero(gain[np.arange(count), at] > best)
                    best[better] = gain[better, at[better]]
                    self.feature[tree, first + better], self.limit[tree, first + better] = f, limits[at[better]]
            # a value at a limit lies in the bin below it
            values = np.array([np.append(e, np.inf)[np.minimum(binned[:, f], len(e))] for f, e in enumerate(edges)])
            node = 2 * node + 1 + (values[self.feature[tree, node], rows] > self.limit[tree, node])
        leaf = node - (2**DEPTH - 1)
        g, h = (np.bincount(leaf, v, 2**DEPTH) for v in (slope, weight))
        self.leaf[tree] = LEARNING_RATE * g / (h + RIDGE)
        return self.leaf[tree, leaf]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that each row of ``x`` has label 1."""
        rows, total = np.arange(len(x)), np.full(len(x), self.start)
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += leaf[node - (2**DEPTH - 1)]
        return 1 / (1 + np.exp(-total))


def fit_trees(described: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Fit on at most ``rows`` documents of ``described (id, statistics...)`` that ``labels (id, label)`` has.

    The rows are picked by a hash of their id, so the choice is stable and even.  A
    document with contradicting labels counts as 0.
    """
    names = list(features())
    known = labels.dropna().groupBy("id").agg(F.min("label").cast("double").alias("label"))
    picked = described.join(known, "id").orderBy(F.xxhash64("id"), "id").limit(rows).select(*names, "label").toPandas()
    return BoostedTrees(picked[names].to_numpy(dtype=float), picked["label"].to_numpy(dtype=float))


def score_quality(described: DataFrame, trees: BoostedTrees) -> DataFrame:
    """``(id, score double)`` for every row of ``described``."""
    shared = described.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns[1:]], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.score(x))], ["id", "score"])

    return described.mapInArrow(run, f"id {described.schema['id'].dataType.simpleString()}, score double")


def describe(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, statistics...)`` of every document, computed once; a null text counts as empty."""
    statistics = text_statistics(docs, id_col, text_col)
    return stored(statistics.select("id", *[c.cast("double").alias(n) for n, c in features().items()]), "described")


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of the whole document table: ``(doc_id, held_out, score, predicted)``.

    The trees learn from the labels of four of five folds of the ids; ``held_out`` marks
    the fifth.  A null text is scored like an empty one.
    """
    described = describe(documents(spark, tables_dir))
    labels = read_table(spark, tables_dir, "labels").where(id_fold("doc_id", FOLDS) != 0)
    trees = fit_trees(described, labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")))
    return score_quality(described, trees).select(
        F.col("id").alias("doc_id"), (id_fold("id", FOLDS) == 0).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
