"""Near duplicates by common shingles, against comparing all pairs; all texts are made up for the test."""

import numpy as np

from railpulse.llm import minhash


def plain_sets(texts):
    found = []
    for text in texts:
        words = (text or "").encode().lower().split()
        found.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    return found


def plain_classes(keys, sets, percent=85):
    low = list(range(len(sets)))

    def root(i):
        while low[i] != i:
            i = low[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low[root(i)] = root(j)
    classes = {}
    for i, k in enumerate(keys):
        classes.setdefault(root(i), []).append(k)
    return [min((k for k in classes[root(i)] if k is not None), default=None) for i in range(len(sets))]


def edited(rng, words, edits):
    words = list(words)
    for place in rng.integers(0, len(words), edits):
        words[place] = f"new{rng.integers(1e6)}"
    return " ".join(words)


def test_classes_equal_comparing_all_pairs(spark, monkeypatch):
    """Also for chains of copies, and for groups that are cut into many pieces."""
    rng, texts = np.random.default_rng(5), ["a", "A", "a b", "b a", "a b c", "", None, " \n ", "a b c d", "a b c d"]
    for size, edits in ((60, 2), (40, 6), (30, 1), (150, 3)):
        base = [f"w{i}" for i in rng.integers(0, 5000, size * 2)]
        chain = base
        for _ in range(size):
            texts.append(edited(rng, base, edits))
            chain = edited(rng, chain, 1).split()
            texts.append(" ".join(chain))
    keys = [None if i == 4 else int(k) for i, k in enumerate(rng.permutation(len(texts)))]
    want = {(k, len(s), c) for k, s, c in zip(keys, plain_sets(texts), plain_classes(keys, plain_sets(texts)))}
    docs = spark.createDataFrame(list(zip(keys, texts)), "doc_id long, text string")
    assert {tuple(r) for r in minhash.near_duplicates(docs).collect()} == want
    monkeypatch.setattr(minhash, "CHUNK_SHINGLES", 2000)
    assert {tuple(r) for r in minhash.near_duplicates(docs).collect()} == want


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 4000).astype(np.uint64)
    for size, common in ((3, 2), (40, 20), (2000, 1500)):
        agree = []
        for _ in range(60):
            drawn = rng.choice(pool, 2 * size - common, False)
            a, b = minhash.sketches([drawn[:size], drawn[-size:]])
            assert not (a == 2**64 - 1).any()
            agree.append((a == b).mean())
        assert abs(np.mean(agree) - common / (2 * size - common)) < 0.03


def test_odd_tables(spark, odd_documents, no_documents):
    clash = odd_documents.selectExpr("*", "1 as row", "2 as key", "3 as same", "4 as n_shingles")
    found = {r.doc_id: r for r in minhash.near_duplicates(clash.union(clash)).collect()}
    texts = [r.text for r in odd_documents.orderBy("doc_id").collect()]
    assert [found[i].component_id for i in range(len(texts))] == plain_classes(range(len(texts)), plain_sets(texts))
    assert minhash.near_duplicates(no_documents).count() == 0
