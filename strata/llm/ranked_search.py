"""Ranked search of a corpus for many items at once, through bit-sliced Bloom signatures.

Documents are read once and indexed in rows of a few thousand.  Every distinct term of a
document sets two bits of its signature, and the signatures are stored by bit position:
one bitmap over the documents for each.  The documents that may hold a term are then the
intersection of two bitmaps, which never misses one.  Weighted and summed over an item's
terms they give an upper bound of every document's score.

A document whose bound is below the item's worst kept score is excluded, all others are
scored exactly.  The kept scores only rise from row to row, so fewer and fewer are left.
Each task returns its best documents per item, and the best of these are the answer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import documents
from strata.operators.ranking import top_k_per_group
from strata.session import read_table

TOP = 50
#: Documents and words under one set of bitmaps; both bound the memory of a task.
ROW_DOCUMENTS, ROW_WORDS = 4096, 4_000_000
#: Items whose terms are sent to every task at once; more are searched in parts.
ITEMS_AT_ONCE = 5_000
#: Before items are ranked, their results are cut to the best of each of so many shares.
SHARES = 64
#: Puts A-Z in lower case and turns ASCII characters other than letters and digits into blanks.
FOLDED = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters."""
    return (text or b"").translate(FOLDED).split()


class Query(NamedTuple):
    """A part of the items, with what scoring needs to know of the corpus."""

    numbers: dict[bytes, int]  # of the items' terms
    items: list[np.ndarray]  # sorted term numbers of each item
    weights: np.ndarray  # by term number
    documents: int  # that hold a term
    tokens: int


def term_weight(n: int, df: int) -> int:
    return math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))


def term_statistics(texts: DataFrame, numbers: dict[bytes, int]) -> tuple[np.ndarray, int, int]:
    """Documents holding each term, documents holding any, and all tokens of a table with one binary text column."""
    shared = texts.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        n = np.zeros(len(number) + 2, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                words = terms(text.as_py())
                n[-2:] += bool(words), len(words)
                n[[number[w] for w in number.keys() & set(words)]] += 1
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n[used])], ["term", "n"])

    n = np.zeros(len(numbers) + 2, dtype=np.int64)
    for term, count in texts.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        n[term] = count
    return n[:-2], int(n[-2]), int(n[-1])


class SlicedRow:
    """Signatures by bit position, and the occurrences of the items' terms, of some thousand documents."""

    def __init__(self, words: list[list[bytes]], query: Query):
        n = np.array([len(w) for w in words], dtype=np.int64)
        self.size = len(words)
        self.dampers = 50 + 50 * n * query.documents // max(query.tokens, 1)
        distinct = [set(w) for w in words]
        sizes = [len(d) for d in distinct]
        #: a power of two; nearly all documents set less than half of their bits, the longest ones may set all
        self.width = 1 << max(int(np.percentile(sizes, 99)) * 3, 64).bit_length()
        bits = np.zeros((self.width, -(-self.size // 8) * 8), dtype=bool)
        hashes = np.fromiter((xxhash.xxh64_intdigest(w) for d in distinct for w in d), dtype=np.uint64, count=sum(sizes))
        of = np.repeat(np.arange(self.size), sizes)
        for positions in self.positions(hashes):
            bits[positions, of] = True
        self.slices = np.packbits(bits, axis=1)

        number = query.numbers.get
        known = [[x for x in map(number, w) if x is not None] for w in words]
        doc = np.repeat(np.arange(self.size), [len(k) for k in known])
        pairs, tf = np.unique(np.concatenate([np.array(k, dtype=np.int64) for k in known]) * self.size + doc, return_counts=True)
        self.terms, self.docs = np.divmod(pairs, self.size)
        self.parts = 1_000_000_000 * tf // (1000 * tf + 20 * self.dampers[self.docs])
        most = np.zeros(self.size, dtype=np.int64)
        np.maximum.at(most, self.docs, self.parts)
        self.most = most  # no term adds more than this times its weight

    def positions(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mask = np.uint64(self.width - 1)
        return (hashes & mask).astype(np.int64), (hashes >> np.uint64(32) & mask).astype(np.int64)

    def bounds(self, item: np.ndarray, positions: tuple[np.ndarray, np.ndarray], weights: np.ndarray) -> np.ndarray:
        """Upper bound of every document's score for the item."""
        held = np.unpackbits(self.slices[positions[0][item]] & self.slices[positions[1][item]], axis=1, count=self.size)
        # sums of weights are far below 2 ** 53, so they are exact
        return (weights[item].astype(float) @ held).astype(np.int64) * self.most

    def scores(self, item: np.ndarray, chosen: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores for the item, of the chosen documents only."""
        result = np.zeros(self.size, dtype=np.int64)
        for term, start, end in zip(item, np.searchsorted(self.terms, item), np.searchsorted(self.terms, item, "right"), strict=True):
            docs = self.docs[start:end]
            keep = chosen[docs]
            result[docs[keep]] += weights[term] * self.parts[start:end][keep]
        return result


def _order(entry: tuple) -> tuple:
    """Best score first, then the smaller id, null last."""
    score, doc = entry
    return -score, doc is None, doc


def best_documents(row: SlicedRow, ids: list, query: Query, positions: tuple, best: list[list[tuple]], top: int) -> None:
    """Merge a row's documents into the lists of the ``top`` best ``(score, id)`` of every item."""
    for i, item in enumerate(query.items):
        bounds = row.bounds(item, positions, query.weights)
        least = best[i][-1][0] if len(best[i]) == top else 1
        if np.count_nonzero(bounds >= least) > top:
            # the most promising ones usually raise what the others have to reach
            first = np.zeros(row.size, dtype=bool)
            first[np.argpartition(bounds, -top)[-top:]] = True
            least = max(least, int(row.scores(item, first, query.weights)[first].min()))
        chosen = bounds >= least
        if chosen.any():
            scores = row.scores(item, chosen, query.weights)
            found = np.flatnonzero(scores >= least)
            best[i] = sorted([*best[i], *((int(scores[d]), ids[d]) for d in found)], key=_order)[:top]


def search_part(rows: DataFrame, texts: dict, top: int) -> DataFrame:
    """``(item_id, id, score)`` of each task's best documents for the items ``{id: texts}``."""
    found = {item: {w for t in own for w in terms(t.encode())} for item, own in texts.items()}
    numbers = {w: i for i, w in enumerate(sorted(set().union(*found.values())))}
    df, n, tokens = term_statistics(rows.select("text"), numbers)
    items = [np.array(sorted(numbers[w] for w in own), dtype=np.int64) for own in found.values()]
    weights = np.array([term_weight(n, int(x)) for x in df], dtype=np.int64)
    shared = rows.sparkSession.sparkContext.broadcast(Query(numbers, items, weights, n, tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query = shared.value
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, query.numbers), dtype=np.uint64, count=len(query.numbers))
        best: list[list[tuple]] = [[] for _ in query.items]
        words: list[list[bytes]] = []
        ids: list = []

        def index() -> None:
            row = SlicedRow(words, query)
            best_documents(row, ids, query, row.positions(hashes), best, top)
            words.clear()
            ids.clear()

        size, kind = 0, None
        for batch in batches:
            kind = batch.column(0).type
            for doc, text in zip(*batch.columns, strict=True):
                words.append(terms(text.as_py()))
                ids.append(doc.as_py())
                size += len(words[-1])
                if len(words) == ROW_DOCUMENTS or size > ROW_WORDS:
                    index()
                    size = 0
        if words:
            index()
        flat = [(i, doc, score) for i, own in enumerate(best) for score, doc in own]
        if flat:
            item, doc, score = zip(*flat, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(doc, kind), pa.array(score, pa.int64())], ["item", "id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"item int, id {kind}, score long")


def ranked_documents(
    docs: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """``(item_id, rank int, id, score long)``: the ``top`` documents with a score above 0 for every item.

    Equal scores are ranked by id, a null one last.  Rows that repeat an item's id count
    as one item with the terms of all; document rows are ranked one by one.  Null and empty
    texts have no terms, so such items have no documents and such documents no rank.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    wanted = items.where(F.col(text_col).isNotNull()).select(F.col(item_col).alias("item_id"), F.col(text_col).alias("text"))
    n_parts = wanted.count() // ITEMS_AT_ONCE + 1
    kind = wanted.schema["item_id"].dataType
    found = None
    for part in range(n_parts):
        texts: dict = {}
        for item, text in wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(n_parts)) == part).collect():
            texts.setdefault(item, []).append(text)
        names = F.array(*[F.lit(item).cast(kind) for item in texts]) if texts else F.array(F.lit(None).cast(kind))
        own = search_part(rows, texts, top).select(F.get(names, F.col("item")).alias("item_id"), "id", "score")
        found = own if found is None else found.unionByName(own)
    order = [F.col("score").desc(), F.col("id").asc_nulls_last()]
    # in two steps, as a large corpus has many tasks
    shares = found.withColumn("share", F.spark_partition_id() % SHARES)
    return top_k_per_group(top_k_per_group(shares, ["item_id", "share"], order, top), ["item_id"], order, top, "rank").select(
        "item_id", "rank", "id", "score"
    )


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents most like each benchmark item: ``(item_id, rank, doc_id, score)``."""
    ranked = ranked_documents(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return ranked.withColumnRenamed("id", "doc_id")
