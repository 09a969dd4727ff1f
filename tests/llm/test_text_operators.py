"""Text operators against brute force on small tables with odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from probelens.llm import (fingerprints, language_id, line_dedup, mixing, near_duplicates,
                           sentencepiece_bpe)

SCHEMA = "doc_id long, text string, lang string, source string, copies string"


def letters(r, n):
    return " ".join("".join(r.choice("abcdefgh") for _ in range(4)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    r = random.Random(4)
    base = letters(r, 80).split()
    docs = [(1, " ".join(base), "en", "a", "x"), (2, " ".join(base), "en", "a", "x"),
            (3, " ".join(base[:-1] + ["zz"]), "en", "b", None), (4, None, None, None, None),
            (5, "", "en", "b", "x"), (6, " \n\t ", "en", None, "x"), (7, "one two", None, "a", "x"),
            (8, "One\ttwo", "en", "a", "x"), (9, letters(r, 9000), "en", "c", "x")]
    for i in range(10, 60):
        words = base[:] if i % 3 else letters(r, 60).split()
        for _ in range(i % 5):
            words[r.randrange(len(words))] = "q" + str(r.randrange(99))
        docs.append((i, " ".join(words), "en", r.choice("abc"), "x"))
    return docs


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, n):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()) if w]
    return {tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_near_duplicate_groups_equal_all_pairs(docs, rows, n, percent):
    sets = {r[0]: shingles(r[1], n) for r in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    found = near_duplicates.near_duplicate_groups(docs, n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_in_blocks_equal_one_group(docs, monkeypatch):
    whole = near_duplicates.near_duplicate_groups(docs).collect()
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    monkeypatch.setattr(near_duplicates, "BROADCAST_IDS", 0)
    assert sorted(near_duplicates.near_duplicate_groups(docs).collect()) == sorted(whole)


def test_combined_keys_connect_the_same_nodes():
    keys, nodes = np.array([5, 5, 5, 7, 7, 9, 9, 9]), np.array([1, 2, 3, 2, 3, 8, 8, 8])
    found = near_duplicates.combined_keys(keys, nodes)
    groups = {}
    for key, node in zip(*(column.tolist() for column in found), strict=True):
        groups.setdefault(key, set()).add(node)
    assert sorted(map(sorted, groups.values())) == [[1], [1, 2], [1, 3], [2], [2, 3], [8]]
    assert len(near_duplicates.combined_keys(keys[:0], nodes[:0])[0]) == 0


@pytest.mark.parametrize(("common", "own"), [(4, 1), (80, 10), (800, 100), (8000, 1000)])
def test_sketches_of_linked_sets_agree_in_a_quarter_of_their_keys(common, own):
    rng, shares, apart = np.random.default_rng(common), [], []
    for _ in range(40):
        hashes = rng.integers(-2**63, 2**63 - 1, common + 2 * own)
        first, second = hashes[:common + own], np.append(hashes[:common], hashes[common + own:])
        if own == 1:  # one set within the other: 4 of 5
            second = hashes[:common]
        other = np.append(hashes[:len(first) // 5], rng.integers(-2**63, 2**63 - 1, len(first)))
        sets = [first, second, other]
        keys, owners = near_duplicates.sketch_keys(
            np.concatenate(sets), np.array([len(x) for x in sets]), 80)
        keys = [set(keys[owners == i].tolist()) for i in range(3)]
        shares.append(len(keys[0] & keys[1]) / near_duplicates.BANDS)
        apart.append(len(keys[0] & keys[2]))
    assert min(shares) > 0.05
    assert 0.2 < np.mean(shares) < 0.32
    assert np.mean(apart) < 0.2


def test_one_document_of_each_group_stays(docs):
    kept = {r.doc_id for r in near_duplicates.first_of_each_group(docs).collect()}
    assert {1, 4, 5, 6, 7, 9} <= kept and not {2, 3, 8} & kept


def test_mix_comes_near_its_targets(docs):
    found = mixing.mix_sources(docs).collect()
    assert len(found) == docs.count()
    total = sum(r["size"] for r in found)
    targets = {r.source: r.target for r in found}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r for r in found if r.source == source]
        assert target <= 2 * sum(r["size"] for r in own)
        longest = max(r["size"] for r in own if r["size"] < 0.1 * target or r["size"] == 0) if target else 0
        taken = sum(r["size"] * r["copies"] for r in own)
        assert abs(taken - target) <= max(longest * 2, 0.1 * target, 9000 if source == "c" else 0)
    assert all(0 <= r["copies"] <= 2 for r in found)
    assert sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect())) == sorted(map(str, found))


def test_sources_share_what_is_above_the_limit(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 1000), (None, 90)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    # 1650 words by 5, 2, 1: a stops at 20, null at 180, b gets the rest
    assert found == {"a": 20.0, "b": pytest.approx(1450.0), None: 180.0}


def test_sampled_mix_repeats_documents(docs):
    expected = {r.doc_id: r.copies for r in mixing.mix_sources(docs).collect() if r.copies}
    assert Counter(r.doc_id for r in mixing.sampled_mix(docs).collect()) == expected


def test_later_copies_of_passages_go(spark):
    a, b, c = ("w1 w2 w3", "w4 w5 w6", "w7 w8")
    table = [(1, f"{a}\n{b}\n{c}\nown"), (2, f"new\n{a}\n\n {b} \n{c}"), (3, f"{b}\nelse"), (4, f"{c}\n{a}\n{b}"),
             (5, None), (6, ""), (7, f"{a}\n{b}\n{a}\n{b}\n{a}\n{b}")]
    docs = spark.createDataFrame(table, "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs, min_words=5).collect()}
    assert found == {1: table[0][1], 2: "new\n", 3: table[2][1], 4: c, 5: None, 6: "", 7: ""}


def test_shortened_documents_have_their_new_length_and_a_word(spark):
    passage = "\n".join(" ".join(f"w{i}x{j}" for j in range(10)) for i in range(4))
    table = [(1, passage), (2, f"own\n{passage}"), (3, f"\t\n\n{passage}\n\n"), (4, " \n"), (5, None)]
    docs = spark.createDataFrame([(i, t, t and len(t)) for i, t in table], "doc_id long, text string, n_chars int")
    found = corpus_pipeline.without_repeated_lines(spark, docs, "")
    assert found.schema == docs.schema
    rows = {r.doc_id: r for r in found.collect()}
    assert set(rows) == {1, 2, 4, 5} and rows[2].text.strip() == "own"
    assert all(r.n_chars == (r.text and len(r.text)) for r in rows.values())


def test_line_runs_equal_brute_force(spark):
    r = random.Random(8)
    lines = ["a b", "c", "d e f", "g h", "i"]
    table = [(i, [r.choice(lines) for _ in range(r.randint(1, 7))]) for i in range(40)]
    seen, expected = set(), {}
    for i, own in table:
        cut = set()
        for s in range(len(own)):
            for e in range(s + 1, len(own) + 1):
                run = tuple(own[s:e])
                if sum(len(x.split()) for x in run) >= 6:
                    if run in seen:
                        cut |= set(range(s, e))
                    seen.add(run)
        expected[i] = len(cut)
    docs = spark.createDataFrame([(i, "\n".join(x)) for i, x in table], "doc_id long, text string")
    assert {x.doc_id: x.n_removed for x in line_dedup.drop_repeated_lines(docs, 6).collect()} == expected


def test_sketches_estimate_likeness(spark):
    r = random.Random(2)
    words = letters(r, 4000).split()
    table = [(" ".join(words), " ".join(words[:3000])), (" ".join(words), letters(r, 50)), ("a b", "a b"),
             ("", None), ("a b", ""), (" ".join(words[:12]), " ".join(words[:10]))]
    pairs = spark.createDataFrame(table, "a string, b string")
    for side in "ab":
        pairs = fingerprints.with_sketch(pairs, F.col(side), f"s{side}")
    found = pairs.select(fingerprints.resemblance(F.col("sa"), F.col("sb")).alias("like"),
                         fingerprints.containment(F.col("sb"), F.col("sa")).alias("inside")).collect()
    assert found[0].like == pytest.approx(0.75, abs=0.08) and found[0].inside == pytest.approx(1, abs=0.01)
    assert [f.like for f in found[1:]] == [0, 1, 1, 0, 0.75]


def test_predecessors_form_a_ring(spark):
    keys = spark.createDataFrame([(i * 7 % 50, i) for i in range(50)], "doc_id long, key long")
    found = {r.doc_id: r.previous.doc_id for r in fingerprints.predecessors(keys.repartition(6)).collect()}
    assert found == {i: (i - 1) % 50 for i in range(50)}


def test_encoding_equals_the_library(spark):
    from sentencepiece import SentencePieceProcessor
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, r = SentencePieceProcessor(model_file=model), random.Random(1)
    parts = (" ", "  ", "\n", "\t", "the", "tion", "ü", "▁", "漢", "🙂", "<0x41>", "<s>", "　", "\0")
    texts = ["".join(r.choice(parts) for _ in range(r.randint(0, 30))) for _ in range(400)]
    texts += [None, "", "ab" * 20000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in sentencepiece_bpe.with_tokens(docs, model).collect():
        ids = library.encode(row.text or "", add_eos=True)
        assert (row.token_ids, row.decoded) == (ids, library.decode(ids))


def test_wrong_ids_of_a_line_break_are_noticed(monkeypatch):
    with open(sentencepiece_bpe.default_model(), "rb") as file:
        vocabulary = sentencepiece_bpe.MergeVocabulary(file.read())
    merge = vocabulary.merge
    monkeypatch.setattr(vocabulary, "merge", lambda chunk: b"" if chunk == "\n" else merge(chunk))
    with pytest.raises(ValueError, match="otherwise"):
        vocabulary.encode(["one\ntwo"])


def test_last_stage_keeps_the_decoded_text(spark):
    docs = spark.createDataFrame([(1, "One\ttwo\n three"), (2, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in corpus_pipeline.encoded(spark, docs, "").collect()}
    assert found[1].decoded == "One\ttwo\n three" and found[2].decoded == "" and len(found[2].token_ids) == 1


def test_words_are_labelled_where_the_language_changes(spark):
    r = random.Random(5)
    word = {"aa": lambda: "".join(r.choice("abcd") for _ in range(5)),
            "zz": lambda: "".join(r.choice("wxyz") for _ in range(5))}
    table = [(i, " ".join(word[k]() for _ in range(60)), k) for i, k in enumerate(["aa", "zz"] * 20)]
    field = language_id.fit_language_field(spark.createDataFrame(table, "doc_id long, text string, lang string"))
    mixed = " ".join([*(word["aa"]() for _ in range(30)), *(word["zz"]() for _ in range(12))])
    asked = spark.createDataFrame([(1, mixed), (2, None), (3, "12 ?!"), (4, "")], "doc_id long, text string")
    found = {x.doc_id: x for x in language_id.detect_languages(asked, field).collect()}
    assert [(x.lang, x.n_words) for x in found[1].runs] == [("aa", 30), ("zz", 12)]
    assert found[1].lang_pred == "aa" and found[1].score == pytest.approx(30 / 42, abs=0.05)
    assert [(found[i].lang_pred, found[i].score, found[i].runs) for i in (2, 3, 4)] == [("und", 0, [])] * 3


def test_copies_of_a_text_count_once_in_learning(spark, monkeypatch):
    taught = []
    monkeypatch.setattr(language_id.LanguageField, "fit", lambda self, texts, labels: taught.extend(texts))
    table = [(f"copy {i % 2}", "aa") for i in range(4000)] + [(f"own {i}", "aa") for i in range(15)]
    language_id.fit_language_field(spark.createDataFrame(table, "text string, lang string"), limit=20)
    assert sorted(taught) == sorted({t for t, _ in table})


def test_documents_in_several_known_languages_stay(spark):
    r = random.Random(6)

    def words(alphabet, n):
        return " ".join("".join(r.choice(alphabet) for _ in range(5)) for _ in range(n))

    known = {"aa": "abcd", "mm": "klmn", "zz": "wxyz"}
    table = [(i, words(known[k], 60), k) for i, k in enumerate([*known] * 20)]
    table += [(100, f"{words('abcd', 40)} {words('klmn', 30)} {words('wxyz', 30)}", None),
              (101, f"{words('abcd', 50)} {words('wxyz', 50)}", None),
              (102, " ".join(words(known[k], 1) for k in [*known] * 20), None),
              (103, words("αβγδ", 60), None), (104, "12 ?!", None), (105, None, None)]
    docs = spark.createDataFrame(table, "doc_id long, text string, lang string")
    kept = {x.doc_id for x in language_id.known_language_documents(docs).collect()}
    assert kept == {*range(60), 100, 101, 102}


def test_documents_held_out_from_learning_are_recognised(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, tables).where("held_out").join(truth, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)


def test_empty_tables_give_empty_results(empty):
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    assert mixing.mix_sources(empty).count() == 0
    assert line_dedup.drop_repeated_lines(empty).count() == 0
    field = language_id.fit_language_field(empty)
    assert language_id.detect_languages(empty, field).count() == 0
