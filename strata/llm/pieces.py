"""Encoding and decoding with a SentencePiece model, run by the tokenizers library.

The model file is a protocol buffer.  Its pieces, scores and normalizer settings are
read here and rebuilt as a tokenizers pipeline: the normalizer, the metaspace marker
in place of spaces, the piece scores (a unigram lattice, or for a merge model the
merge order that the scores stand for) and byte fallback for unknown characters.
Batches are encoded on several threads.  Where no piece continues past the end of a word,
only words that are new to a worker go through the merges, and the ids of the others are
remembered.  Every text is also encoded by the sentencepiece library, and a row where the
two differ is marked.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from strata.llm.common import documents

MODEL_FILE = "piece_bpe_32k.model"
MARKER = "▁"
#: Texts given to the encoder at once; bounds the memory of a task.
BATCH_TEXTS = 256
#: Characters of the words whose ids a Python worker remembers; the memory is emptied when full.
REMEMBERED_CHARACTERS = 10_000_000
UNIGRAM, MERGES = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a protocol buffer message."""

    def varint(i: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = message[i]
            value |= (byte & 0x7F) << shift
            i, shift = i + 1, shift + 7
            if byte < 0x80:
                return value, i

    i = 0
    while i < len(message):
        key, i = varint(i)
        if key & 7 == 0:
            value, i = varint(i)
        else:
            size, i = varint(i) if key & 7 == 2 else ({1: 8, 5: 4}[key & 7], i)
            value, i = message[i : i + size], i + size
        yield key >> 3, value


class PieceModel(NamedTuple):
    """What a SentencePiece model file holds, as far as encoding needs it."""

    pieces: list[tuple[str, float, int]]  # text, score, kind
    algorithm: int
    byte_fallback: bool
    charsmap: bytes
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool


def read_model(path: str) -> PieceModel:
    with open(path, "rb") as f:
        top = list(fields(f.read()))
    pieces = []
    for piece in (dict(fields(value)) for number, value in top if number == 1):
        pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
    training, text = (dict(fields(dict(top).get(number, b""))) for number in (2, 3))
    return PieceModel(
        pieces, training.get(3, UNIGRAM), bool(training.get(35, 0)), text.get(2, b""), bool(text.get(3, 1)),
        bool(text.get(4, 1)),
    )


def merge_order(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """Pairs of pieces whose union is a piece, best score first."""
    usable = {text: (-score, i) for i, (text, score, kind) in enumerate(pieces) if kind in (NORMAL, USER_DEFINED)}
    splits = (
        (usable[text], usable[text[:k]], usable[text[k:]], text[:k], text[k:])
        for text in usable for k in range(1, len(text)) if text[:k] in usable and text[k:] in usable
    )
    return [(a, b) for *_, a, b in sorted(splits)]


#: A word with the markers before it.
WORDS = f"{MARKER}*[^{MARKER}]+|{MARKER}+"


def encodes_by_word(model: PieceModel) -> bool:
    """Whether no piece continues past the end of a word, so words can be encoded on their own."""
    return not any(regex.search(f"[^{MARKER}]{MARKER}", text) for text, _, kind in model.pieces if kind == NORMAL)


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """The tokenizers pipeline that answers like the model."""
    unknown = next(i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN)
    if model.algorithm == UNIGRAM:
        scores = [(text, score) for text, score, _ in model.pieces]
        core = models.Unigram(scores, unk_id=unknown, byte_fallback=model.byte_fallback)
    elif model.algorithm == MERGES:
        core = models.BPE(
            {text: i for i, (text, _, _) in enumerate(model.pieces)}, merge_order(model.pieces),
            unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback,
        )
    else:
        raise ValueError(f"unsupported kind of SentencePiece model: {model.algorithm}")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.add_dummy_prefix:
        steps.append(normalizers.Prepend(MARKER))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    if encodes_by_word(model):
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(WORDS), "isolated")
    tokenizer.decoder = decoders.Sequence(
        [decoders.ByteFallback(), decoders.Fuse(), decoders.Replace(MARKER, " ")]
        + [decoders.Strip(" ", 1, 0)] * model.add_dummy_prefix
    )
    own = [AddedToken(text, normalized=False) for text, _, kind in model.pieces if kind == USER_DEFINED]
    if own:
        tokenizer.add_tokens(own)
    return tokenizer


def decode_pieces(tokenizer: Tokenizer, ids: list[list[int]]) -> list[str]:
    """The texts that lists of piece ids stand for."""
    return tokenizer.decode_batch(ids, skip_special_tokens=False)


def plain_text(piece: str, kind: int) -> str | None:
    """What a piece stands for wherever it occurs; null if that depends on its neighbours."""
    if kind == BYTE:  # written as <0x0A>
        value = int(piece[3:5], 16)
        return chr(value) if value < 128 else None
    return piece.replace(MARKER, " ") if kind in (NORMAL, USER_DEFINED) else None


class PieceEncoder:
    """Encodes batches of texts with the rebuilt tokenizer."""

    def __init__(self, model: PieceModel):
        self.tokenizer, self.words = build_tokenizer(model), build_tokenizer(model)
        self.words.normalizer = normalizers.Sequence([])  # words are taken from normalized texts
        # user-defined pieces are cut out before words are
        self.by_word = encodes_by_word(model) and not any(kind == USER_DEFINED for *_, kind in model.pieces)
        self.remembered: dict[str, bytes] = {}
        self.characters = 0
        self.only_marks = not model.charsmap and not model.remove_extra_whitespaces
        self.prefix = MARKER * model.add_dummy_prefix
        self.texts = [plain_text(text, kind) for text, _, kind in model.pieces]

    def normalized(self, text: str) -> str:
        if self.only_marks:  # much faster than the normalizer, which does the same
            return (self.prefix + text).replace(" ", MARKER) if text else text
        return self.tokenizer.normalizer.normalize_str(text)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of every text."""
        if not self.by_word:
            return [np.array(e.ids, dtype=np.int32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if self.characters > REMEMBERED_CHARACTERS:
            self.remembered.clear()
            self.characters = 0
        split = [re.findall(WORDS, self.normalized(text)) for text in texts]
        new = list(set().union(*split).difference(self.remembered))
        self.characters += sum(map(len, new))
        encoded = self.words.encode_batch_fast(new, add_special_tokens=False)
        self.remembered.update((word, array("i", e.ids).tobytes()) for word, e in zip(new, encoded, strict=True))
        return [np.frombuffer(b"".join(map(self.remembered.__getitem__, words)), dtype=np.int32) for words in split]


    def decode(self, ids: list[list[int]]) -> list[str]:
        """The texts that lists of piece ids stand for.

        The pieces' own texts are joined; lists with other pieces, such as parts of a
        character, go through the tokenizer.
        """
        decoded = []
        for own in ids:
            try:
                text = "".join(map(self.texts.__getitem__, own))
                decoded.append(text[1:] if self.prefix and text.startswith(" ") else text)
            except TypeError:  # one of the pieces has no text
                decoded += decode_pieces(self.tokenizer, [own])
        return decoded


@lru_cache(maxsize=2)
def loaded(path: str) -> tuple[PieceEncoder, SentencePieceProcessor]:
    """Both encoders of a model file, kept for the life of a Python worker."""
    return PieceEncoder(read_model(path)), SentencePieceProcessor(model_file=path)


def encode_pieces(
    docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", threads: int = 2
) -> DataFrame:
    """``(id, ids array<int>, n_tokens int, round_trip boolean, same_as_library boolean)``, one row per input row.

    ``model`` is the path of the model file on every executor.  ``ids`` has no begin
    or end token.  ``round_trip`` tells whether decoding the ids gives the text back,
    which a normalizer may prevent.  A null or empty text has no ids and decodes to
    the empty text.  An empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"], os.environ["RAYON_NUM_THREADS"] = "true", str(threads)
        encoder, library = loaded(model)
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_TEXTS):
                batch = whole.slice(start, BATCH_TEXTS)
                texts = [t or "" for t in batch.column(1).to_pylist()]
                own = encoder.encode(texts)
                expected = library.encode(texts, num_threads=threads)
                same = [np.array_equal(a, b) for a, b in zip(own, expected, strict=True)]
                # equal ids need not be turned into a list a second time
                decoded = encoder.decode([b if s else a.tolist() for a, b, s in zip(own, expected, same, strict=True)])
                sizes = np.array([len(a) for a in own], dtype=np.int32)
                ids = pa.ListArray.from_arrays(np.append(np.int32(0), np.cumsum(sizes, dtype=np.int32)), np.concatenate(own))
                round_trip = [a == b for a, b in zip(decoded, texts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), ids, pa.array(sizes), pa.array(round_trip, pa.bool_()), pa.array(same, pa.bool_())],
                    ["id", "ids", "n_tokens", "round_trip", "same_as_library"],
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"id {kind}, ids array<int>, n_tokens int, round_trip boolean, same_as_library boolean"
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of the whole document table: ``(doc_id, ids, n_tokens, round_trip, same_as_library)``.

    The model file is looked up in the folder named by ``TOKENIZER_DIR``.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode_pieces(documents(spark, tables_dir), path).withColumnRenamed("id", "doc_id")
