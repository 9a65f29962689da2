"""Passages, ranked search and the manifest on small tables that the tests make up, against plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from strata.llm import merkle, passages, ranked_search
from strata.llm.common import BLANKS

WORDS = [f"word{i}" for i in range(60)] + ["été", "Ñandú", "ΑΒΓ", "x-y", "a.b"]


@pytest.fixture(scope="module")
def texts():
    """Invented texts that share passages, with copies, repeats inside a text and odd rows."""
    rng = np.random.default_rng(7)
    made = [" ".join(rng.choice(WORDS, n)) for n in rng.integers(1, 90, 60)]
    shared = " ".join(rng.choice(WORDS, 33))
    made[5:8] = [f"{made[5]}\n{shared}", f"{shared}\t{made[6]} {shared}", shared[: len(shared) // 2] + " other " + shared]
    made[11] = made[50]
    return [*made, None, "", " \t\n", "same " * 500, "..."]


def test_passages_against_all_windows(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(5)
    got = {r.id: (r.n_words, r.n_removed, r.kept) for r in passages.without_repeated_passages(docs).collect()}
    seen = set()
    for i, text in enumerate(texts):
        words = [w for w in re.split(f"[{BLANKS}]+", text or "") if w]
        gone = set()
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            gone |= set(range(start, start + 20)) if window in seen else set()
            seen.add(window)
        assert got[i] == (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert sum(n for _, n, _ in got.values()) > 500


def test_passages_of_rows_without_or_with_repeated_ids(spark):
    text = " ".join(WORDS[:25])
    rows = [(None, text, 1), (3, text, 1), (3, text, 1), (1, "short", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block int")
    got = sorted((r.id is None, r.id, r.n_removed) for r in passages.without_repeated_passages(docs).collect())
    assert got == [(False, 1, 0), (False, 3, 0), (False, 3, 25), (True, None, 25)]
    assert passages.without_repeated_passages(docs.limit(0)).collect() == []


def ranked(texts, items, top):
    """Every item's best texts by scoring all of them."""

    def terms(text):
        found = re.findall("[0-9A-Za-z\u0080-\U0010ffff]+", text or "")
        return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in found]

    counts = [Counter(terms(t)) for t in texts]
    n, tokens, df = sum(map(bool, counts)), sum(c.total() for c in counts), Counter(t for c in counts for t in c)
    result = []
    for item, text in items:
        scores = []
        for i, c in enumerate(counts):
            m = 50 + 50 * c.total() * n // tokens
            weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in set(terms(text))}
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weights.items()), i))
        result += [(item, k, i, -s) for k, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("row_documents", [4096, 8])
def test_ranked_search_against_all_scores(spark, texts, monkeypatch, row_documents):
    monkeypatch.setattr(ranked_search, "ROW_DOCUMENTS", row_documents)
    items = [(0, texts[3]), (1, texts[50]), (2, "ÉTÉ été WORD7 unknown"), (3, ""), (4, None), (5, "same")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item string").coalesce(2)
    found = ranked_search.ranked_documents(docs, spark.createDataFrame(items, "item_id int, text string"), top=5)
    assert sorted(map(tuple, found.collect())) == ranked(texts, items, 5)


def test_ranked_search_in_parts_and_on_empty_tables(spark, texts, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", 2)
    items = [(i, texts[i]) for i in range(7)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id int, text string")
    assert sorted(map(tuple, ranked_search.ranked_documents(docs, table, top=3).collect())) == ranked(texts, items, 3)
    assert ranked_search.ranked_documents(docs.limit(0), table).collect() == []
    assert ranked_search.ranked_documents(docs, table.limit(0)).collect() == []


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """Root of a list of digests, and the siblings before and behind each leaf's ancestors."""
    proofs, nodes = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for i in below:
                    proofs[i].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1 :])))
        nodes = [(digest(*[d for d, _ in run]), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], proofs


def test_manifest_against_plain_trees(spark):
    sizes = {None: 1, "": 2, "B": 3, "a": 4, "z": 28, "zz": 1, "é": 10}  # in the order of the trees
    rows = [(s, i * 7 + k, digest(str(s), str(i))) for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    table = spark.createDataFrame(rows, "source string, doc_id int, leaf string").repartition(4)
    got = {(r.source, r.doc_id): r for r in merkle.merkle_manifest(table, "source", "doc_id", "leaf").collect()}
    trees = {s: tree([leaf for source, _, leaf in rows if source == s]) for s in sizes}
    root, above = tree([trees[s][0] for s in sizes])
    for k, source in enumerate(sizes):
        own = sorted((i, leaf) for s, i, leaf in rows if s == source)
        for (i, leaf), proof in zip(own, trees[source][1], strict=True):
            row = got[source, i]
            assert (row.leaf, row.subroot, row.root) == (leaf, trees[source][0], root)
            assert [tuple(step) for step in row.proof] == proof + above[k]
    assert len(got) == len(rows)
    assert merkle.merkle_manifest(table.limit(0), "source", "doc_id", "leaf").collect() == []


def test_altered_documents_are_found(spark, tmp_path):
    rows = [(i, t, None, "en", 3) for i, t in enumerate(["a\nb", "plain", None, "c\n", "\n", ""])] + [(None, "x\ny", "s", None, None)] * 2
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    found = merkle.document_manifest(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for row in found:
        text = None if row.doc_id is None else rows[row.doc_id][1]
        altered = row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 2 == 0 and "\n" in (text or "")
        assert row.verified == (not altered)
