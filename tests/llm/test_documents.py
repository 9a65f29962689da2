"""Document operators on small tables that the tests make up, with odd rows, against plain Python."""

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import xxhash
from strata.llm import (
    common, decontamination, katz, languages, pieces, quality_rules, quality_trees, sharding, simhash, token_counts,
)

SCHEMA = "doc_id long, text string, score string, id string"  # two columns that results use as names
PLAIN = "the quick brown fox jumps over the lazy dog while nine old owls watch from a tall green tree near the river bank"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(0, None, None, None), (None, "no id here", "x", "y"), (2, "", "x", "y"), (3, " \t\n", "x", "y"),
            (4, "word " * 30_000, "x", "y"), (5, "...", "x", "y"), (6, PLAIN, "x", "y"), (6, PLAIN, "x", "y")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


NAMES = ["simhash", "lines", "languages", "tokens", "pieces", "shards", "votes", "trees", "katz", "benchmark"]


def test_simhash_fingerprint_and_groups(spark):
    words = PLAIN.split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), seed=42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(PLAIN.upper().encode()) == want
    rng = np.random.default_rng(1)
    base = [int(x) for x in rng.integers(0, 1 << 62, 30)]
    prints = sorted({b ^ (1 << int(i)) ^ (1 << int(j)) for b in base for i, j in rng.integers(0, 62, (4, 2))} | set(base))
    links = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).distinct()
    assert {tuple(r) for r in links.collect()} == {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2}


def test_postings_of_fingerprints_do_not_pass_through_the_driver(spark, workdir):
    spark.range(1000).selectExpr("xxhash64(id) as fingerprint").write.parquet(workdir + "/prints")
    links = simhash.linked_fingerprints(spark.read.parquet(workdir + "/prints"))
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_token_counts_equal_the_library(tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, token_counts.TOKENIZER_FILE)
    library, own = Tokenizer.from_file(path), token_counts.TokenCounter(path)
    for text in ["", PLAIN, "ΑΣ ΣΑΣ don't WE'LL", "a<|endoftext|>b", "é́ \x1c\x1d a\x85b 12 ²³", "😀😀!?", "ab" * 3000]:
        assert own.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_pieces_round_trip(spark, tokenizers):
    texts = [PLAIN, "  two  spaces ", "😀 中文\n\n<s>", "▁marker"]
    rows = pieces.encode_pieces(table(spark, texts), os.path.join(tokenizers, pieces.MODEL_FILE)).orderBy("id").collect()
    assert all(r.same_as_library for r in rows) and [r.round_trip for r in rows] == [True, True, True, False]


def test_shards_are_even_and_gapless(spark):
    docs = table(spark, ["same text"] * 70 + [f"text {i}" for i in range(33)])
    rows = sharding.assign_shards(docs, 7).collect()
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(7)]
    assert all(x == list(range(len(x))) for x in slots) and {len(x) for x in slots} == {14, 15}


def test_benchmark_item_is_found_anywhere(spark):
    items = [(i, f"{PLAIN} number{i} alpha{i} beta{i}", f"answer{i}") for i in range(5)]
    filler = " ".join(f"filler{i}" for i in range(200))
    docs = table(spark, [f"{filler[:n]} {items[2][1].upper()}, {items[2][2]} {filler}" for n in (0, 100, 777)] + [filler, PLAIN[:60]])
    found = decontamination.contaminated(docs, spark.createDataFrame(items, "item_id long, question string, answer string"))
    assert {(r.id, r.item_id) for r in found.collect()} >= {(0, 2), (1, 2), (2, 2)} and {r.id for r in found.collect()} == {0, 1, 2}


def test_search_equals_scoring_every_item():
    rng = np.random.default_rng(3)
    items = [(i, " ".join(f"w{x}" for x in rng.zipf(1.5, 12) % 60), "") for i in range(300)]
    index = decontamination.ItemIndex(items)
    for _ in range(40):
        terms = sorted(rng.choice(np.arange(1, len(index.terms) + 1), 12, replace=False).tolist())
        scores = np.zeros(len(items))
        for t in terms:
            scores[index.postings[t].items] += index.postings[t].impacts
        assert sorted(i for i, _ in index.search(terms, 0.4)) == np.flatnonzero(scores >= 0.4).tolist()


def katz_in_python(texts, order):
    """Probability of an n-gram's last word, given the others, with every count kept."""
    counts = [Counter() for _ in range(order + 1)]
    for text in texts:
        tokens = [None] * (order - 1) + text.split() + [None]
        for end in range(order, len(tokens) + 1):
            for length in range(1, order + 1):
                counts[length][tuple(tokens[end - length : end])] += 1
    factors = [katz.discounts(Counter(c.values())) for c in counts]
    following = [{} for _ in counts]
    for length in range(1, order + 1):
        for gram in counts[length]:
            following[length].setdefault(gram[:-1], []).append(gram)

    def own(gram):
        n = counts[len(gram)][gram]
        factor = factors[len(gram)][n] if n <= katz.DISCOUNTED else 1
        return n * factor / (sum(counts[len(gram)][g] for g in following[len(gram)][gram[:-1]]) + 1)

    def probability(gram):
        if gram in counts[len(gram)]:
            return own(gram)
        seen = following[len(gram)].get(gram[:-1], [])
        left = 1 - sum(own(g) for g in seen)
        if len(gram) == 1:
            return left
        return probability(gram[1:]) * left / (1 - sum(probability(g[1:]) for g in seen))

    return probability


@pytest.mark.parametrize("order", [1, 2, 3])
def test_katz_distribution_sums_to_one_and_keeps_every_ngram(spark, monkeypatch, order):
    rng = np.random.default_rng(0)
    texts = [" ".join(f"w{x}" for x in rng.zipf(1.6, 40) % 30) for _ in range(60)]
    probability = katz_in_python(texts, order)
    words = [*sorted({w for t in texts for w in t.split()}), None, "unseen"]
    for context in ([None, None], ["w1", "w2"], ["w2", "w29"], ["unseen", "w1"]):
        assert np.isclose(sum(probability((*context[3 - order :], w)) for w in words), 1)
    asked = [*texts[:20], "", "w1 unseen w2 w29 w28 w3", "unseen unseen"]
    want = []
    for text in asked:
        tokens = [None] * (order - 1) + text.split() + [None]
        want.append(sum(np.log10(probability(tuple(tokens[i : i + order]))) for i in range(len(tokens) - order + 1)))
    for share in (1e-6, 0.02):  # what is sent to every task, or joined, has the same scores
        monkeypatch.setattr(katz, "WORD_SHARE", share)
        monkeypatch.setattr(katz, "NGRAM_SHARE", share)
        rows = katz.score_texts(table(spark, asked), katz.train_katz(table(spark, texts), order=order)).orderBy("id").collect()
        assert np.allclose([r.score for r in rows], want)
        assert [r.n_known for r in rows[20:]] == [1, 6, 1]


def test_language_codes_separate_languages():
    codes = {n: languages.codewords(n) for n in (1, 2, 4, 6, 9, 30)}
    assert all(len({tuple(r) for r in c}) == n for n, c in codes.items())


def test_votes_and_statistics(spark):
    noisy = " ".join(w + "###" for w in PLAIN.split() * 1)
    texts = [" ".join(f"{w}{chr(97 + i % 26)}{chr(97 + j)}" for j, w in enumerate(PLAIN.split() * 3)) for i in range(20)]
    rows = quality_rules.quality_posteriors(table(spark, [*texts, f"{noisy} " * 3, "a b c a b c\na b c a b c"])).orderBy("id").collect()
    assert all(r.kept for r in rows[:20]) and not rows[20].kept
    assert (rows[21].n_repeat_words, rows[21].n_dup_lines, rows[21].word_chars) == (12, 1, 12)


def test_trees_learn_a_threshold():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 3))
    y = ((x[:, 0] > 0.3) ^ (x[:, 1] > 0.8)).astype(float)
    trees = quality_trees.BoostedTrees(x[:2000], y[:2000])
    assert ((trees.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.97
