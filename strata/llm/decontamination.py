"""Training documents that contain benchmark items.

The test items form an inverted index with BM25 impacts.  Every passage of every training
document is a query against it.  Block-max WAND skips items that cannot reach the
threshold: it adds up the best impacts of the passage's terms, first over whole posting
lists and then over blocks of them, and scores only what may still qualify.  Passages on
which the less common terms alone rule out every item are set aside in bulk before.  Scores are
parts of the score that an item reaches on its own text, so one threshold fits short and
long items.  What is retrieved is verified by the share of the word shingles of its
question and answer that the passage holds.

Passages overlap by half and are twice as long as the longest item, so an item lies whole
in one of them wherever it starts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import documents, with_row_key, without_rows
from strata.session import read_table

SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
#: Part of its own BM25 score that an item must reach on a passage to be verified.
MIN_SCORE = 0.5
K1, B = 1.2, 0.75
BLOCK_ITEMS = 64
#: Items in one index, which every task holds; larger benchmarks are searched part by part.
INDEX_ITEMS = 50_000
#: Words whose passages are bounded at once; limits the memory of a task.
BATCH_WORDS = 2_000_000

#: ASCII characters that are neither letters nor digits, all read as a blank.
_TO_BLANK = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return (text or "").lower().encode().translate(_TO_BLANK).split()


def shingles(words: list[int]) -> set[tuple[int, ...]]:
    """Runs of ``SHINGLE_WORDS`` words; a shorter text is one run, an empty one has none."""
    if len(words) < SHINGLE_WORDS:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(SHINGLE_WORDS)), strict=False))


class Posting(NamedTuple):
    """Items that hold a term, in order, with their impacts and the best impact of each block."""

    items: list[int]
    impacts: list[float]
    best: float
    block_best: list[float]


class ItemIndex:
    """BM25 inverted index of test items ``(item_id, question, answer)``; items without words are left out."""

    def __init__(self, items: list[tuple[object, str | None, str | None]]):
        parts = [(item, plain_words(q), plain_words(a)) for item, q, a in items]
        parts = [x for x in parts if x[1] or x[2]]
        self.terms: dict[bytes, int] = {}
        number = lambda words: [self.terms.setdefault(w, len(self.terms) + 1) for w in words]  # 0: in no item
        self.parts = [(item, number(q), number(a)) for item, q, a in parts]
        self.longest = max((len(q) + len(a) for _, q, a in self.parts), default=0)
        mean = sum(len(q) + len(a) for _, q, a in self.parts) / max(len(self.parts), 1)
        holders = Counter(t for _, q, a in self.parts for t in {*q, *a})
        lists: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for i, (_, q, a) in enumerate(self.parts):
            n = len(q) + len(a)
            impacts = {
                t: log(1 + (len(parts) - holders[t] + 0.5) / (holders[t] + 0.5)) * f * (K1 + 1) / (f + K1 * (1 - B + B * n / mean))
                for t, f in Counter(q + a).items()
            }
            own = sum(impacts.values())
            for t, impact in impacts.items():
                lists[t].append((i, impact / own))
        self.postings: dict[int, Posting] = {}
        for t, entries in lists.items():
            impacts = [x for _, x in entries]
            blocks = [max(impacts[k : k + BLOCK_ITEMS]) for k in range(0, len(impacts), BLOCK_ITEMS)]
            self.postings[t] = Posting([i for i, _ in entries], impacts, max(impacts), blocks)
        self._select_telling(lists)

    def _select_telling(self, lists: dict[int, list[tuple[int, float]]]) -> None:
        """Set the telling terms apart: all but the most common ones, which give no item over half the threshold."""
        common = np.zeros(len(self.parts))
        order = sorted(lists, key=lambda t: -len(lists[t]))
        for rank, t in enumerate(order):
            items, impacts = map(list, zip(*lists[t], strict=True))
            common[items] += impacts
            if common.max() >= MIN_SCORE / 2:
                order = order[rank:]
                break
        else:
            order = []
        # their postings end to end; ``held[t]`` of them from ``begin[t]`` on belong to term t
        self.held, self.begin = np.zeros((2, len(self.terms) + 1), dtype=np.int64)
        self.held[order] = [len(lists[t]) for t in order]
        self.begin[order] = np.cumsum(self.held[order]) - self.held[order]
        self.item = np.array([i for t in order for i, _ in lists[t]], dtype=np.int64)
        self.impact = np.array([x for t in order for _, x in lists[t]])

    def promising(self, passages: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Passages on which an item gets half the threshold from telling terms, as every hit must.

        The arguments are the different pairs of a passage and a telling term in it.
        """
        n = self.held[terms]
        at = np.repeat(self.begin[terms] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        pairs, own = np.unique(np.repeat(passages, n) * len(self.parts) + self.item[at], return_inverse=True)
        return np.unique(pairs[np.bincount(own, self.impact[at], len(pairs)) >= MIN_SCORE / 2 - 1e-9] // len(self.parts))

    def search(self, terms: list[int], threshold: float = MIN_SCORE) -> list[tuple[int, float]]:
        """``(item, score)`` of every item that reaches the threshold on the different terms of a passage."""
        cursors = [[self.postings[t], 0] for t in terms]  # a posting list and the place reached in it
        found = []
        while cursors:
            cursors.sort(key=lambda c: c[0].items[c[1]])
            bound, pivot = 0.0, -1
            for k, (posting, _) in enumerate(cursors):
                bound += posting.best
                if bound >= threshold:
                    pivot = k
                    break
            if pivot < 0:
                break  # not even all lists together reach the threshold
            item = cursors[pivot][0].items[cursors[pivot][1]]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0].items[cursors[pivot + 1][1]] == item:
                pivot += 1
            moving = cursors[: pivot + 1]
            for c in moving:  # items before the pivot's cannot reach the threshold
                while c[1] < len(c[0].items) and c[0].items[c[1]] < item:
                    c[1] += 1
            moving = [c for c in moving if c[1] < len(c[0].items)]
            here = [c for c in moving if c[0].items[c[1]] == item]
            if sum(p.block_best[at // BLOCK_ITEMS] for p, at in here) >= threshold:
                score = sum(p.impacts[at] for p, at in here)
                if score >= threshold:
                    found.append((item, score))
            for c in here:
                c[1] += 1
            cursors = [c for c in cursors if c[1] < len(c[0].items)]
        return found

    def overlap(self, item: int, passage: set[tuple[int, ...]], words: list[int]) -> tuple[float, float, float]:
        """Shares of the shingles of question and answer together, question, and answer that a passage holds."""
        held = []
        for part in self.parts[item][1:]:
            own = shingles(part)
            if len(part) < SHINGLE_WORDS:  # too short for the passage's shingles: look for the run itself
                n = len(part)
                hits = sum(any(words[k : k + n] == part for k in range(len(words) - n + 1)) for _ in own)
            else:
                hits = len(own & passage)
            held.append((hits, len(own)))
        (q, n_q), (a, n_a) = held
        return (q + a) / (n_q + n_a), q / n_q if n_q else 1.0, a / n_a if n_a else 1.0


def matches(texts: list[str | None], index: ItemIndex) -> Iterator[tuple[int, object, float, float, float]]:
    """``(text, item_id, score, question overlap, answer overlap)`` of every item found, once per text."""
    step, get = index.longest, index.terms.get
    ids = [np.array([get(w, 0) for w in plain_words(t)], dtype=np.int64) for t in texts]
    # passage j of a text covers the words of steps j and j + 1
    telling = [np.flatnonzero(index.held[x]) for x in ids]
    first = np.cumsum([0, *(len(x) // step + 1 for x in ids)])
    own_step = np.concatenate([at // step + f for at, f in zip(telling, first, strict=False)])
    term = np.concatenate([x[at] for x, at in zip(ids, telling, strict=True)])
    inside = np.concatenate([at >= step for at in telling])
    passage = np.concatenate([own_step, own_step[inside] - 1])
    pairs = np.unique(passage * len(index.held) + np.concatenate([term, term[inside]]))
    best: dict[tuple[int, int], tuple] = {}
    for j in index.promising(*np.divmod(pairs, len(index.held))):
        text = int(np.searchsorted(first, j, "right")) - 1
        at = int(j - first[text]) * step
        words = ids[text][at : at + 2 * step].tolist()
        if hits := index.search([t for t in set(words) if t]):
            held = shingles(words)
            for item, score in hits:
                both, question, answer = index.overlap(item, held, words)
                if both >= MIN_OVERLAP:
                    best[text, item] = max(best.get((text, item), ()), (score, question, answer))
    for (text, item), found in best.items():
        yield text, index.parts[item][0], *found


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, item_id, score, question_overlap, answer_overlap)``: one row per document and item found in it.

    ``items`` has ``(item_id, question, answer)``.  Null questions, answers and texts
    count as empty; items without a word are never found.  Repeated rows are searched one
    by one.  An empty table on either side gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type, item_type = rows.schema["id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    schema = f"id {id_type}, item_id {item_type}, score double, question_overlap double, answer_overlap double"
    parts = -(-items.count() // INDEX_ITEMS)
    found = spark.createDataFrame([], schema)
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).select("item_id", "question", "answer")
        index = spark.sparkContext.broadcast(ItemIndex([tuple(r) for r in own.collect()]))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            names = ["id", "item_id", "score", "question_overlap", "answer_overlap"]
            for batch in batches:
                ids, texts, start, size = batch.column(0), batch.column(1).to_pylist(), 0, 0
                for end, text in enumerate(texts, 1):
                    size += len(text or "") // 5
                    if index.value.longest and (size > BATCH_WORDS or end == len(texts)):
                        hits = list(zip(*matches(texts[start:end], index.value), strict=True))
                        if hits:
                            own = ids.take(pa.array([start + i for i in hits[0]]))
                            yield pa.RecordBatch.from_arrays([own, *map(pa.array, hits[1:])], names)
                        start, size = end, 0

        found = found.unionByName(rows.mapInArrow(run, schema)) if part else rows.mapInArrow(run, schema)
    return found


def question_and_answer(benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``(item_id, question, answer)`` of items kept as one text: its last sentence is the answer."""
    last = r"(?s)^(.*[.?!:])\s+(\S.*)$"
    whole = F.coalesce(F.col(text_col), F.lit(""))
    return benchmark.select(
        "item_id", F.when(whole.rlike(last), F.regexp_extract(whole, last, 1)).otherwise(whole).alias("question"),
        F.regexp_extract(whole, last, 2).alias("answer"),
    )


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows in which no benchmark item was found; all columns stay.

    Rows are judged one by one, also where ids repeat or are null.  Null texts stay.
    """
    keyed = with_row_key(docs)
    return without_rows(keyed, contaminated(keyed, question_and_answer(benchmark), "row_key", "row.text"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the whole document table.

    ``(doc_id, item_id, score, question_overlap, answer_overlap)``.
    """
    items = question_and_answer(read_table(spark, tables_dir, "benchmark"))
    return contaminated(documents(spark, tables_dir), items).withColumnRenamed("id", "doc_id")
