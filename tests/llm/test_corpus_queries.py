"""Queries on whole tables against plain Python, on small tables with odd rows.

All rows are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re

import pytest

from probelens.llm import fingerprints, line_dedup, mixing, near_duplicates, nearest

DOCUMENTS = "doc_id long, text string, source string, size double, key string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, n):
    found = words(text)
    return {tuple(found[i:i + n]) for i in range(max(len(found) - n + 1, min(len(found), 1)))}


@pytest.fixture(scope="module")
def rows():
    r = random.Random(8)
    base = [f"w{i}" for i in range(14)]
    table = [(40, None), (7, ""), (3, " \n\t"), (12, "one two"), (12, "one two"), (5, "é\U0001F600" * 7 + " end"),
             (90, " ".join(base)), (91, " ".join(base[:-1] + ["x"])), (92, " ".join(base)), (2, "one  two\x0b")]
    table += [(100 + i, " ".join(r.choices(base, k=r.randint(1, 15)))) for i in range(150)]
    return [(i, text, r.choice(["b", "B", "é", "a", None]), 99.5, "own") for i, text in table]


@pytest.fixture(scope="module")
def tables(spark, rows, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    docs = spark.createDataFrame(rows, DOCUMENTS)
    docs.repartition(5).write.parquet(f"{folder}/documents.parquet")
    docs.limit(0).write.parquet(f"{folder}/none/documents.parquet")
    return str(folder)


def test_edited_documents_equal_plain_python(spark, tables, rows):
    ring = sorted({(i, text or "") for i, text, *_ in rows})
    following = dict(zip(ring, ring[1:] + ring[:1], strict=True))

    def likeness(a, b):
        a, b = shingles(a, 5), shingles(b, 5)
        return len(a & b) / len(a | b) if a or b else 1.0

    want = []
    for doc_id, text, *_ in rows:
        text = text or ""
        other = following[doc_id, text][1]
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + other[:quarter]
        want.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(),
                     pytest.approx(likeness(text, edited)), pytest.approx(likeness(text, other))))
    found = fingerprints.edited_documents(spark, tables).collect()
    by_id = lambda row: row[:3]
    assert sorted(((r.doc_id, r.n_chars, r.edited_sha256, r.near_edited, r.near_next) for r in found),
                  key=by_id) == sorted(want, key=by_id)
    prints = {r.doc_id: r.fingerprint for r in found}
    assert prints[90] == prints[92] != prints[91]
    assert fingerprints.edited_documents(spark, f"{tables}/none").count() == 0


def test_mix_has_the_targets_of_repeated_sharing(spark, tables, rows):
    sizes = {}
    for _, text, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len(words(text))
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), (5, 2, 1, 5, 2), strict=True))
    left, open_, target = 1.5 * sum(sizes.values()), set(sizes), {}
    while open_:
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        above = {s for s in open_ if share[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] for s in above} or share
        left -= sum(2 * sizes[s] for s in above)
        open_ = open_ - above if above else set()
    source_of = {row[0]: row[2] for row in rows if row[0] != 12}
    found = mixing.document_mix(spark, tables).collect()
    assert len(found) == len(rows) and sorted(found) == sorted(mixing.document_mix(spark, tables).collect())
    text_of = {row[0]: row[1] for row in rows}
    taken = dict.fromkeys(sizes, 0)
    for r in found:
        assert r.size == len(words(text_of[r.doc_id]))
        assert 0 <= r.taken <= 2 * r.size and r.taken % max(r.size, 1) == 0
        if r.doc_id in source_of:
            source = source_of[r.doc_id]
            assert (r.source_size, r.target) == (sizes[source], pytest.approx(target[source]))
            taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 20 for s in sizes)
    assert mixing.document_mix(spark, f"{tables}/none").count() == 0


def test_shingle_components_equal_all_pairs(spark, tables, rows):
    sets = {row[0]: shingles((row[1] or "").lower(), 3) for row in rows}
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 90 * len(x | y) and least[b] < least[a]:
                    least[a], changed = least[b], True
    found = near_duplicates.shingle_components(spark, tables).collect()
    assert sorted(found) == sorted((row[0], len(sets[row[0]]), least[row[0]]) for row in rows)
    assert near_duplicates.shingle_components(spark, f"{tables}/none").count() == 0


def test_repeated_lines_of_a_table(spark, tmp_path):
    passage = "\n".join(" ".join(f"p{i}w{j}" for j in range(12)) for i in range(5))
    table = [(9, f"intro\n{passage}\nend"), (4, f"{passage}\n\nother"), (5, None), (6, ""), (7, "intro\nend")]
    spark.createDataFrame(table, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.deduplicated_lines(spark, str(tmp_path)).collect()}
    assert found == {9: ("intro\nend", 5), 4: (table[1][1], 0), 5: (None, 0), 6: ("", 0), 7: ("intro\nend", 0)}


def test_nearest_embeddings_equal_all_products(spark, tmp_path):
    r = random.Random(3)
    table = [(i, [r.uniform(-1, 1) for _ in range(4)]) for i in range(1, 160)]
    table += [(200, None), (250, [1.0, None, 0.0, 0.0]), (300, [math.nan, 0.0, 0.0, 0.0]),
              (350, [math.inf, 0.0, 0.0, 0.0]), (400, table[6][1]), (401, table[6][1])]
    spark.createDataFrame(table, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    stored = spark.read.parquet(f"{tmp_path}/embeddings.parquet").collect()
    whole = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in stored
             if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)}
    want = []
    for query in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v, strict=True)), i)
                        for i, v in whole.items() if i != query)
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    found = nearest.nearest_embeddings(spark, str(tmp_path)).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, found)) == sorted(want)
