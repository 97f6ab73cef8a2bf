"""Operators over whole tables, against plain Python versions on made-up rows."""

import datetime as dt
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from railpulse.llm import byte_bpe, range_coder, simhash, source_mix, token_files, toxicity, url_filters, vector_search
from railpulse.session import scratch_path


def test_mix_reaches_targets(spark):
    rng = np.random.default_rng(3)
    rows = [(i, None if s == 4 else f"s{s}", int(n)) for i, (s, n) in enumerate(zip(
        rng.choice(5, 4000, p=[.6, .2, .1, .08, .02]), rng.integers(0, 300, 4000)))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = source_mix.mix_sources(docs).collect()
    assert sorted((r.doc_id, r.copies) for r in mixed) == sorted(
        (r.doc_id, r.copies) for r in source_mix.mix_sources(docs.repartition(7)).collect())
    total, sources = sum(r[2] for r in rows), {r.source: r for r in mixed}
    assert abs(sum(r.target for r in sources.values()) - total) < 1e-6 * total
    for name, r in sources.items():
        taken = sum(x.size * x.copies for x in mixed if x.source == name)
        assert r.target <= 3 * r.source_size and abs(taken - r.target) < 0.03 * r.target + 300
    assert max(r.copies for r in mixed) <= 3


def test_mix_of_odd_rows(spark, odd_documents, no_documents):
    assert source_mix.mix_sources(odd_documents).count() == odd_documents.count()
    assert source_mix.sample_mix(spark, odd_documents, "").columns == odd_documents.columns
    assert source_mix.sample_mix(spark, no_documents, "").count() == 0


@pytest.mark.parametrize("ids", [[], [0], [5] * 5000, list(range(50000)), [1, 2, 3, 131072, 2**32 - 1] * 900])
def test_range_coder_round_trip(ids):
    blocks = range_coder.encode_blocks(np.array(ids, np.int64))
    assert range_coder.decode_blocks(blocks).tolist() == ids
    if ids:
        broken = [blocks[0][:8] + bytes([blocks[0][8] ^ 64]) + blocks[0][9:], *blocks[1:]]
        with pytest.raises(ValueError):
            range_coder.decode_blocks(broken)


def test_range_coder_beats_plain_compression():
    rng = np.random.default_rng(5)
    ids = np.minimum(rng.zipf(1.3, 40000), 50000)
    size = range_coder.BLOCK_IDS
    plain = sum(len(zlib.compress(ids[i:i + size].astype("<u2").tobytes())) for i in range(0, len(ids), size))
    assert sum(map(len, range_coder.encode_blocks(ids))) < plain
    with pytest.raises(ValueError):
        range_coder.encode_blocks(np.array([2**32]))


def test_blocks_share_what_they_have_learned():
    # made-up ids: every block repeats the same rare ones, each at another place
    ids = np.random.default_rng(8).integers(0, 50000, range_coder.BLOCK_IDS)
    repeated = np.concatenate([np.roll(ids, 16 * n) for n in range(64)])
    blocks = range_coder.encode_blocks(repeated)
    assert (range_coder.decode_blocks(blocks) == repeated).all()
    assert sum(map(len, blocks)) < 16 * len(range_coder.encode_blocks(ids)[0])


def test_token_files_of_an_empty_table(spark, no_documents):
    path = scratch_path(spark, "token-files-empty")
    token_files.write_token_files(no_documents, path, byte_bpe.read_vocabulary(token_files.VOCABULARY))
    assert token_files.read_token_files(spark, path).count() == 0


def test_token_files_round_trip(spark, odd_documents):
    path, content = scratch_path(spark, "token-files-test"), byte_bpe.read_vocabulary(token_files.VOCABULARY)
    token_files.write_token_files(odd_documents.repartition(3), path, content)
    tokenizer, start = Tokenizer.from_str(content.decode()), 0
    rows = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    for doc in odd_documents.orderBy("doc_id").collect():
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [0]
        assert rows[doc.doc_id].ids == ids and rows[doc.doc_id].start == start
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == rows[doc.doc_id].ids_crc32
        start += len(ids)


def test_nearest_vectors_are_exact(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 150)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 5)
    rng = np.random.default_rng(9)
    points = np.vstack([rng.normal(size=(500, 8)), np.tile(rng.normal(size=8), (100, 1))]).round(2)
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, []), (None, [9.0] * 8)]
    ids = np.arange(600)
    ids[[7, 8, 51, 52, 101]] = [50, 50, 100, 3, 100]  # repeated ids, also of queries
    table = spark.createDataFrame([*((int(i), p.tolist()) for i, p in zip(ids, points)), *odd], "vec_id long, embedding array<double>")
    vectors, whole, want = vector_search.settle(vector_search.scaled_vectors(table)), np.floor(points * 1024).astype(int), []
    for q in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:10]
        want += [(int(ids[q]), n + 1, int(ids[i]), int(scores[i])) for n, i in enumerate(order)]
    found = vector_search.nearest_vectors(vectors, vectors.filter("id % 50 = 0"))
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)
    assert vector_search.nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


def test_toxicity_of_neighbours():
    """Block-max search returns what comparing with every example returns, and skips blocks."""
    rng, shared = np.random.default_rng(2), [f"common{i}" for i in range(12)]
    idf = {t: 1.0 for t in shared} | {f"t{i}": 1 + i / 10 for i in range(60)}
    examples = []
    for i in range(600):
        topic = i % 6
        counts = {f"t{t}": int(n) for t, n in zip(rng.choice(60, 3, False), rng.integers(1, 4, 3))}
        examples.append((i, i % 2, counts | {t: int(rng.integers(5, 9)) for t in shared[2 * topic:2 * topic + 2]}))
    model, skipped = toxicity.Neighbours.build(idf, examples, 0.1), []
    for _, _, query in examples[::7]:
        weights = toxicity.weigh(query, idf)
        every = sorted((-round(sum(w * toxicity.weigh(c, idf).get(t, 0) for t, w in weights.items()), 9), n) for n, (_, _, c) in enumerate(examples))
        assert [(round(s, 9), n) for s, n in model.nearest(query)] == [(-s, n) for s, n in every[:10]]
        skipped.append(1 - model.similarities([query])[1].mean())
    assert np.mean(skipped) > 0.5
    assert model.score(None) == (0.1, [])


def test_labels_that_are_missing_or_disagree(spark, no_documents):
    """All texts are made up for the test."""
    none = toxicity.learn(no_documents.selectExpr("doc_id", "text", "1 as toxic"))
    assert none.score("any text") == (0.0, [])
    rows = [(1, "same words", 0), (2, "same words", 1), (3, None, 0), (4, "other text", 0)]
    model = toxicity.learn(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert dict(zip(model.ids.tolist(), model.toxic.tolist())) == {1: 1, 3: 0, 4: 0}
    assert toxicity.score_toxicity(no_documents, model).count() == 0


def test_a_copy_of_an_example_finds_it(spark):
    """Also when its words are in no other example; all texts are made up for the test."""
    rows = [(i, f"you wretched fool number{chr(97 + i)}", 1) for i in range(20)]
    rows += [(20 + i, f"a calm day by the sea {chr(97 + i) * 3}", 0) for i in range(20)]
    rows += [(50, "quaint zeppelin vermin", 1), (51, "harmless marmalade", 0)]
    model = toxicity.learn(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    for doc_id, text, toxic in rows:
        score, evidence = model.score(text)
        assert (evidence[0]["doc_id"], round(evidence[0]["similarity"], 9)) == (doc_id, 1) and (score > 0.5) == toxic


def test_toxicity_on_held_out_labels(spark, data_root):
    from railpulse.sources.tables import read_table

    folder = f"{data_root}/sf0.1"
    rows = toxicity.toxicity_report(spark, folder).filter("held_out").join(read_table(spark, folder, "labels"), "doc_id")
    found = {(r.toxic, r.predicted): r["count"] for r in rows.groupBy("toxic", "predicted").count().collect()}
    assert found[1, 1] >= 0.9 * (found[1, 1] + found.get((1, 0), 0))
    assert found.get((0, 1), 0) <= 0.02 * found[0, 0]
    print(found)


def test_urls_meet_the_entries_of_their_time(spark):
    def day(n):
        return dt.datetime(2024, 1, n)

    entries = spark.createDataFrame([
        ("bad.example", "spam", True, day(5)), ("bad.example", "spam", False, day(10)), ("bad.example", "spam", True, day(20)),
        ("ok.example/ads", "ads", True, day(1)), (None, "spam", True, day(1))],
        "pattern string, category string, listed boolean, changed_at timestamp")
    pages = spark.createDataFrame([
        (1, "http://www.BAD.example:80/x", day(4)), (2, "http://www.bad.example/x", day(5)), (3, "https://bad.example", day(10)),
        (4, "https://u@bad.example/?q", day(25)), (5, "http://ok.example/ads/1?x", day(2)), (6, "http://ok.example/adsense", day(2)),
        (7, None, day(25)), (8, "not a url", day(25)), (9, "http://notbad.example/", day(25)), (10, "http://bad.example/", None)],
        "page_id long, url string, fetched_at timestamp")
    found = {r.page_id: r.categories for r in url_filters.filter_urls(pages, entries).collect()}
    assert {k for k, v in found.items() if v} == {2, 4, 5} and found[5] == ["ads"] and len(found) == 10


def test_urls_with_long_paths_capitals_and_no_id(spark):
    time = dt.datetime(2024, 1, 2)
    entries = spark.createDataFrame([(p, c, True, dt.datetime(2024, 1, 1)) for p, c in (
        ("deep.example/a/b/c/d/e", "deep"), ("Case.Example/Ads/Top", "case"), ("bad.example", "bad"))],
        "pattern string, category string, listed boolean, changed_at timestamp")
    pages = spark.createDataFrame([
        (1, "http://deep.example/a/b/c/d/e/f", time), (2, "http://case.example/Ads/Top/1", time), (3, "http://case.example/ads/top", time),
        (None, "http://bad.example/", time), (None, "http://good.example/", time)], "page_id long, url string, fetched_at timestamp")
    found = {r.url: r.categories for r in url_filters.filter_urls(pages, entries).collect()}
    assert list(map(found.get, [r.url for r in pages.collect()])) == [["deep"], ["case"], [], ["bad"], []]


def test_columns_may_be_named_like_helpers(spark, odd_documents):
    names = ["_row", "_hash", "_id", "_key", "_at", "_url", "_text", "_low", "fingerprint", "component_id", "root", "first", "count",
             "source_size", "target", "copies", "_size", "_class", "_slot", "_rank", "pattern", "categories", "blocked", "doc", "rows"]
    docs = odd_documents.withColumns({name: F.col("doc_id") + 100 for name in names})
    for stage in (simhash.keep_one_of_each, source_mix.sample_mix):
        few, many = stage(spark, odd_documents, ""), stage(spark, docs, "")
        assert many.columns == docs.columns and many.where("_row <> doc_id + 100 OR copies <> doc_id + 100").isEmpty()
        assert sorted(r.doc_id for r in few.collect()) == sorted(r.doc_id for r in many.collect())
    mixed = source_mix.mix_sources(docs)
    assert len(set(mixed.columns)) == len(mixed.columns) and mixed.where("copies > 3").isEmpty()
    captures = docs.withColumns({"url": F.lit("http://bad.example/"), "fetched_at": F.lit(dt.datetime(2024, 1, 2))})
    entries = spark.createDataFrame([("bad.example", "spam", True, dt.datetime(2024, 1, 1))],
                                    "pattern string, category string, listed boolean, changed_at timestamp")
    found = url_filters.filter_urls(captures, entries, key="doc_id")
    assert found.where("blocked AND _key = doc_id + 100").count() == docs.count() and set(found.columns) == set(captures.columns)
    assert url_filters.filter_urls(captures.limit(0), entries, key="doc_id").count() == 0
