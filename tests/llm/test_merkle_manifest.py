"""The manifest against a plain Python tree, on made-up rows."""

import hashlib
import zlib

import pytest

from railpulse.llm import merkle_manifest


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, columns=merkle_manifest.LEAF_COLUMNS):
    values = [None if row[c] is None else str(row[c]) for c in columns]
    return digest("-" if v is None else f"{len(v.encode())}:{v}" for v in values)


def tree(nodes):
    """The top of a list of nodes and each node's siblings by level, as (left, right)."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for n, place in enumerate(places):
            run = nodes[place // 8 * 8:place // 8 * 8 + 8]
            paths[n].append((run[:place % 8], run[place % 8 + 1:]))
        nodes = [digest(nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        places = [p // 8 for p in places]
    return nodes[0], paths


def expected(rows):
    langs = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r["lang"] == g), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r))) for g in langs]
    tops = [tree([leaf(r) for r in g]) for g in groups]
    root, upper = tree([t[0] for t in tops])
    found = []
    for group, (subroot, paths), above in zip(groups, tops, upper):
        for row, path in zip(group, paths):
            path, seen = path + above, dict(row)
            if row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0 and row["text"]:
                seen["text"] = "".join(c.lower() if c.isascii() else c for c in row["text"])
            node = leaf(seen)
            for left, right in path:
                node = digest([*left, node, *right])
            proof = digest(x for left, right in path for x in left + right)
            found.append((row["doc_id"], leaf(row), subroot, root, proof, node, node == root))
    return found


@pytest.mark.parametrize("sizes", [[1], [2, 1], [9, 8, 64, 65], [700, 1, 513] + [3] * 9])
def test_manifest_equals_a_plain_tree(spark, tmp_path, sizes):
    names = [None, "", "en", "de", "Ünder", "z"] + [f"g{i}" for i in range(20)]
    rows, doc_id = [], 0
    for size, name in zip(sizes, names):
        for i in range(size):
            doc_id += 1
            text = [None, "", "Été à PARIS\n", f"Text {i}", "plain"][i % 5]
            rows.append({"doc_id": doc_id * 7 % 10007, "text": text, "lang": name, "source": None if i % 4 else "web", "n_chars": len(text or "")})
    rows += rows[-1:] + [{"doc_id": None, "text": "Odd", "lang": rows[0]["lang"], "source": "", "n_chars": None}]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame(rows, schema).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = merkle_manifest.tamper_report(spark, str(tmp_path)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected(rows)))


def test_manifest_of_an_empty_table_and_clashing_names(spark, odd_documents, no_documents):
    assert merkle_manifest.manifest(no_documents).count() == 0
    clash = odd_documents.withColumnsRenamed({"size": "path"}).selectExpr("*", "1 as root", "2 as pos", "3 as grp", "4 as digest")
    rows = merkle_manifest.manifest(clash)
    assert rows.columns == ["doc_id", "leaf", "path", "subroot", "root"]
    assert rows.count() == odd_documents.count() and rows.select("root").distinct().count() == 1
