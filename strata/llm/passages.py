"""Removal of passages that stand earlier in the corpus, found by repeated-phrase automata.

A passage repeats where ``WINDOW`` consecutive words stand in an earlier place too.

Documents are dealt into blocks of bounded size.  To confirm which windows recur, a block
reports each of its phrases at most once, so text that is in every document costs one row
per block and no task ever holds all its copies.  Not every window is reported: two equal
windows have the same anchor, the least of the shorter phrases inside, and neighbouring
windows mostly share theirs.  Anchors are compared first, and only windows whose anchor is
in several blocks are compared themselves.

A block then compiles the anchors of its recurring windows into Aho-Corasick automata,
sharded so that each has a bounded number of phrases, and streams the text of its
documents through them.  Around every phrase that they find, the windows which recur are
told apart by their hashes; all but the first occurrence in the corpus are taken out.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import documents

#: Words in a window.
WINDOW = 20
#: Words in the phrases that anchors are chosen from.
PHRASE = 10
#: Bytes of text in a block, on average.
BLOCK_BYTES = 1 << 20
#: Phrases in one automaton; bounds its memory.
PATTERNS = 20_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def joined_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive entries."""
    if len(hashes) < length:
        return hashes[:0]
    result = np.zeros(len(hashes) - length + 1, dtype=np.uint64)
    for i in range(length):
        result = result * FACTOR + hashes[i : i + len(result)]
    return result ^ result >> np.uint64(29)


def phrase_hashes(words: list[bytes], window: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window and of every phrase of a text that has a window at all."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    windows = joined_hashes(hashes, window)
    return windows, joined_hashes(hashes, phrase)[: len(windows) + window - phrase] * FACTOR if len(windows) else windows


class Block:
    """The documents of one block in corpus order: by id, a null one last, and equal ids by text."""

    def __init__(self, table: pa.Table, window: int, phrase: int):
        self.table, self.window, self.phrase = table.sort_by([("id", "ascending"), ("text", "ascending")]), window, phrase
        self.words = [(t.as_py() or b"").split() for t in self.table["text"]]
        found = [phrase_hashes(w, window, phrase) for w in self.words]
        #: hash of every window, its document, and the place of its first word there
        self.windows = np.concatenate([w for w, _ in found]).view(np.int64)
        self.sizes = np.array([len(w) for w, _ in found])
        self.doc = np.repeat(np.arange(len(found)), self.sizes)
        self.start = np.arange(len(self.doc)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        self.inside = window - phrase  # phrases in a window, less one
        self.phrases = np.concatenate([p for _, p in found])
        #: place of a window's first phrase among all phrases, as each document has a few more of them than windows
        self.at = np.arange(len(self.doc)) + self.inside * (np.cumsum(self.sizes > 0) - 1)[self.doc]
        anchors = self.phrases[self.at]
        for i in range(1, self.inside + 1):
            anchors = np.minimum(anchors, self.phrases[self.at + i])
        self.anchors = anchors.view(np.int64)

    def anchor_texts(self, places: np.ndarray) -> list[str]:
        """The different anchors of the windows at the given places, with a blank on both sides."""
        _, first = np.unique(self.anchors[places], return_index=True)
        places = places[first]
        anchors = self.anchors[places].view(np.uint64)
        skipped = np.argmax(np.stack([self.phrases[self.at[places] + i] == anchors for i in range(self.inside + 1)]), axis=0)
        starts = (self.start[places] + skipped).tolist()
        return [as_text(self.words[d][s : s + self.phrase]) for d, s in zip(self.doc[places].tolist(), starts, strict=True)]


def as_text(words: list[bytes]) -> str:
    return f" {b' '.join(words).decode(errors='surrogateescape')} "


def located(texts: list[str], phrases: list[str]) -> list[list[int]]:
    """For every text, where one of the phrases ends."""
    ends: list[list[int]] = [[] for _ in texts]
    for i in range(0, len(phrases), PATTERNS):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for phrase in phrases[i : i + PATTERNS]:
            automaton.add_word(phrase)
        automaton.make_automaton()
        for text, own in zip(texts, ends, strict=True):
            own += [end for end, _ in automaton.iter(text)]
    return ends


def repeated_words(block: Block, elsewhere: np.ndarray) -> list[np.ndarray]:
    """For every document of the block, which words are in a window that stands earlier, also in documents ``elsewhere``."""
    distinct, first, number, n = np.unique(block.windows, return_index=True, return_inverse=True, return_counts=True)
    earlier = np.isin(distinct, elsewhere)
    recurring = earlier | (n > 1)
    stays = np.zeros(len(number), dtype=bool)
    stays[first[~earlier]] = True
    repeated = recurring[number] & ~stays

    texts = [as_text(words) for words in block.words]
    result = []
    base = np.cumsum(block.sizes) - block.sizes
    for i, ends in enumerate(located(texts, block.anchor_texts(first[recurring]) if len(first) else [])):
        n_words = len(block.words[i])
        edges = np.zeros(n_words + 1, dtype=np.int32)
        if ends:
            blanks = np.flatnonzero(np.frombuffer(texts[i].encode("utf-32-le", "surrogatepass"), dtype=np.uint32) == 32)
            last = np.searchsorted(blanks, np.array(ends)) - 1  # the last word of each phrase
            near = np.zeros(n_words + 2, dtype=np.int32)
            np.add.at(near, np.maximum(last + 1 - block.window, 0), 1)
            np.add.at(near, last + 2 - block.phrase, -1)
            own = repeated[base[i] : base[i] + block.sizes[i]] & (np.cumsum(near)[: block.sizes[i]] > 0)
            starts = np.flatnonzero(own)
            edges[starts] += 1
            edges[starts + block.window] -= 1
        result.append(np.cumsum(edges[:-1]) > 0)
    return result


def without_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, phrase: int = PHRASE
) -> DataFrame:
    """``(id, n_words long, n_removed long, kept string)``, one row per input row.

    ``kept`` has the words that are in no window standing earlier in the corpus, with
    single spaces between them.  Windows are judged on the input, not on what is left.
    Words lie between ASCII blanks.  Documents are ordered by id, a null id comes last, and
    rows that repeat an id are ordered by text.  A null or empty text has no words.
    """
    spark = docs.sparkSession
    n_bytes = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n_blocks = max(n_bytes // BLOCK_BYTES, 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))) + 1
    blocks = docs.select(
        F.pmod(F.xxhash64(id_col), F.lit(n_blocks)).alias("block"), F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")
    )
    kind = blocks.schema["id"].dataType.simpleString()

    def anchors(table: pa.Table) -> pa.Table:
        found = np.unique(Block(table, window, phrase).anchors)
        return pa.table({"hash": found, "block": np.full(len(found), table["block"][0].as_py())})

    def windows(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(table) or not len(shared):
            return pa.table({"hash": pa.array([], pa.int64()), "block": pa.array([], pa.int64()), "id": table["id"][:0]})
        block = Block(table, window, phrase)
        chosen = np.flatnonzero(np.isin(block.anchors, shared["hash"].to_numpy()))
        found, first = np.unique(block.windows[chosen], return_index=True)
        ids = block.table["id"].take(pa.array(block.doc[chosen[first]]))
        return pa.table({"hash": found, "block": np.full(len(found), table["block"][0].as_py()), "id": ids})

    def clean(table: pa.Table, elsewhere: pa.Table) -> pa.Table:
        block = Block(table, window, phrase)
        repeated = repeated_words(block, elsewhere["hash"].to_numpy())
        kept = [b" ".join([w for w, r in zip(words, gone.tolist(), strict=True) if not r]) if gone.any() else b" ".join(words)
                for words, gone in zip(block.words, repeated, strict=True)]
        return pa.table({
            "id": block.table["id"], "n_words": pa.array(map(len, block.words), pa.int64()),
            "n_removed": pa.array([int(r.sum()) for r in repeated], pa.int64()), "kept": pa.array(kept, pa.binary()).cast(pa.string()),
        })

    by_hash = Window.partitionBy("hash")
    grouped = blocks.groupBy("block")
    shared = grouped.applyInArrow(anchors, "hash long, block long").withColumn("n", F.count("*").over(by_hash)).where("n > 1")
    candidates = grouped.cogroup(shared.select("block", "hash").groupBy("block")).applyInArrow(windows, f"hash long, block long, id {kind}")
    # documents without an id share a block and come last
    earlier = candidates.withColumn("first", F.min("id").over(by_hash)).where("first < id or id is null and first is not null")
    return grouped.cogroup(earlier.select("block", "hash").groupBy("block")).applyInArrow(
        clean, f"id {kind}, n_words long, n_removed long, kept string"
    )


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document: ``(doc_id, n_words, n_removed, kept_sha256)``."""
    left = without_repeated_passages(documents(spark, tables_dir))
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
