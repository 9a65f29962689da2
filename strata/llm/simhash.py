"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint summarizes the word shingles of a text.  Two documents are linked
when their fingerprints differ in at most ``max_bits`` bits, and every connected
group of linked documents gets one component id.

Links are found with an inverted index over the positional bytes of a
fingerprint (byte 0 has some value, byte 1 has some value, and so on) and a count
filter.  ``max_bits`` differing bits touch at most ``max_bits`` of the eight bytes,
so a linked pair is guaranteed to share at least ``8 - max_bits`` positional
bytes.  A posting list for a single byte value would hold one in 256 documents
of the corpus, so the postings are kept for combinations of that many positions
instead: two fingerprints meet in a list exactly when their tally of shared bytes
reaches the guaranteed minimum.  Each meeting pair is then verified by its exact
bit distance.

Equal fingerprints are merged before the index is built, so a group of exact
copies is one entry however large it is, and a posting list is bounded by the
values of its free bytes, not by the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import documents, stored
from strata.operators.components import weak_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Shingles whose bits are tallied at once; bounds the memory of very long texts.
TALLY_ROWS = 1 << 17


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one UTF-8 text: a bit is set if it is set in over half of the shingle hashes."""
    words = text.lower().split()  # on bytes: only A-Z change, only ASCII blanks separate
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(run), HASH_SEED) for run in runs), dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), TALLY_ROWS):
        bits = np.unpackbits(hashes[i : i + TALLY_ROWS].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``(id, fingerprint long)``, one row per input row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)]
            bits = pa.array(np.array(values, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), bits], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(src, dst)`` of different fingerprints at most ``max_bits`` bits apart.

    ``distinct`` has one row per fingerprint.  A pair sharing more bytes than the
    minimum meets in several posting lists and may appear more than once.  The postings
    are many times larger than the table they are made from, by whose size Spark would
    choose to send them all through the driver, so the join is told to shuffle them.
    """
    byte = [0xFF << (8 * i) for i in range(8)]
    masks = [sum(byte[i] for i in kept) for kept in combinations(range(8), 8 - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    postings = distinct.select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("positions", "bytes"),
    )
    a, b = postings.alias("a"), postings.alias("b")
    distance = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint")))
    return a.join(
        b.hint("merge"),
        (F.col("a.bytes") == F.col("b.bytes")) & (F.col("a.positions") == F.col("b.positions"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint")) & (distance <= max_bits),
    ).select(F.col("a.fingerprint").alias("src"), F.col("b.fingerprint").alias("dst"))


def simhash_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """``(id, fingerprint long, component_id)``: the connected group of every document.

    ``component_id`` is the smallest id reachable over links, the document itself
    included.  Texts that are null, empty or blank have fingerprint zero and are
    linked like any other.  Repeated rows stay; rows with a null id are kept and
    never name a group that has another id.  An empty table gives no rows.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    classes = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash-classes")
    labels = weak_components(
        classes.select(F.col("fingerprint").alias("node")), linked_fingerprints(classes, max_bits)
    )
    named = classes.join(labels, classes["fingerprint"] == labels["node"]).select("fingerprint", "component", "first_id")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = named.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("id", "fingerprint", "component_id")


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash groups of the whole document table: ``(doc_id, fingerprint, component_id)``.

    ``fingerprint`` is printed as 16 lowercase hex digits.
    """
    groups = simhash_components(documents(spark, tables_dir))
    return groups.select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
