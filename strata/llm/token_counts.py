"""Token counts of whole texts by byte-pair merging, without producing any token.

The tokenizer file says how a text is split into words and in which order adjacent
symbols merge.  For a word, a heap holds the adjacent pairs by merge rank and a
doubly linked list holds the symbols.  The lowest-ranked pair is popped and merged
until none is left; the token count is the number of initial symbols minus the
number of merges.

Counts equal those of the tokenizers library for files of the supported kind:
NFC and lower-case normalization, a split pattern, byte-level symbols and an
end-of-word suffix.  Other kinds are refused with an error.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import documents

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
#: Pieces of text whose counts a Python worker remembers; the memory is emptied when full.
REMEMBERED_PIECES = 1_000_000


class Merges:
    """The merge table of a vocabulary: rank and result of every pair of symbols that merges."""

    def __init__(self, pairs: list[tuple[str, str]]):
        self.ids: dict[str, int] = {}
        self.ranks = {self.id(a) << 32 | self.id(b): rank for rank, (a, b) in enumerate(pairs)}
        self.results = [self.id(a + b) for a, b in pairs]

    def id(self, symbol: str) -> int:
        return self.ids.setdefault(symbol, len(self.ids))

    def length(self, symbols: list[str]) -> int:
        """Number of symbols left after all merges, lowest rank first, leftmost among equals."""
        rank_of, results, pop, push = self.ranks.get, self.results, heapq.heappop, heapq.heappush
        n = left = len(symbols)
        at = [*map(self.id, symbols), -1]  # a symbol that is gone, or the end, is -1 and pairs with nothing
        after, before = list(range(1, n + 2)), list(range(-1, n))
        heap = [r << 32 | i for i in range(n - 1) if (r := rank_of(at[i] << 32 | at[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            entry = pop(heap)
            i, rank = entry & 0xFFFFFFFF, entry >> 32
            j = after[i]
            if at[i] < 0 or at[j] < 0 or rank_of(at[i] << 32 | at[j]) != rank:
                continue  # one of the two has merged with another symbol meanwhile
            at[i], at[j] = results[rank], -1
            after[i] = k = after[j]
            before[k] = i
            left -= 1
            if at[k] >= 0 and (r := rank_of(at[i] << 32 | at[k])) is not None:
                push(heap, r << 32 | i)
            if i and (r := rank_of(at[h := before[i]] << 32 | at[i])) is not None:
                push(heap, r << 32 | h)
        return left


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies use for each byte value."""
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


class Remembered(dict):
    """Token count by piece of text, computed on first use."""

    def __init__(self, count: Callable[[str], int]):
        self.count = count

    def __missing__(self, piece: str) -> int:
        n = self.count(piece)
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        self[piece] = n
        return n


class TokenCounter:
    """Counts the tokens of texts under one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        steps = [x["type"] for x in spec["normalizer"]["normalizers"]]
        split, symbols = spec["pre_tokenizer"]["pretokenizers"]
        kind = (steps, split["type"], split["behavior"], symbols["type"], symbols["use_regex"], spec["model"]["type"])
        if kind != (["NFC", "Replace", "Lowercase"], "Split", "Removed", "ByteLevel", False, "BPE"):
            raise ValueError(f"{path}: unsupported kind of tokenizer {kind}")
        self.merges = Merges([tuple(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]])
        self.suffix, self.symbols = spec["model"]["end_of_word_suffix"] or "", byte_symbols()
        # White_Space is what the library's \s stands for; Python's also takes four control characters
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"[^\s", r"[^\p{White_Space}")).findall
        self.marks = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.split_marks = regex.compile("|".join(map(regex.escape, self.marks))).split
        self.word_lengths, self.piece_lengths = Remembered(self.count_word), Remembered(self.count_piece)

    def count_word(self, word: str) -> int:
        symbols = [self.symbols[b] for b in word.encode()]
        symbols[-1] += self.suffix
        return self.merges.length(symbols)

    def count_piece(self, piece: str) -> int:
        if not piece.isascii():
            # the library lowers characters one by one, so a final capital sigma is no exception
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ")
        return sum(map(self.word_lengths.__getitem__, self.words(piece.lower())))

    def count(self, text: str) -> int:
        """Tokens of one text; special strings inside it are one token each."""
        parts = self.split_marks(text) if any(m in text for m in self.marks) else [text]
        # no word spans a blank, so the pieces between blanks can be counted, and remembered, on their own
        pieces = (piece for part in parts for piece in part.replace("\n", " ").split(" "))
        return len(parts) - 1 + sum(map(self.piece_lengths.__getitem__, pieces))


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """The counter of a file, kept with its remembered words for the life of a Python worker."""
    return TokenCounter(path)


def token_counts(
    docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, n_bytes long, n_tokens long, over_limit boolean)``, one row per input row.

    ``tokenizer`` is the path of the tokenizer file on every executor.  A null text
    counts as empty: no bytes and no tokens.  An empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(tokenizer).count
        for batch in batches:
            n = np.fromiter((count(t.as_py() or "") for t in batch.column(2)), dtype=np.int64, count=batch.num_rows)
            columns = [batch.column(0), batch.column(1), pa.array(n), pa.array(n > limit)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_col).alias("text"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the whole document table: ``(doc_id, n_bytes, n_tokens, over_limit)``.

    The tokenizer file is looked up in the folder named by ``TOKENIZER_DIR``.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return token_counts(documents(spark, tables_dir), path).withColumnRenamed("id", "doc_id")
