"""Token encoding and alignment against the libraries and brute force, on made-up rows with odd ones."""

from __future__ import annotations

import hashlib
import os
import random
import struct
from collections import Counter

import pytest
from conftest import data_dir
from tokenizers import Tokenizer

from probelens.llm import prefix_bpe, token_alignment
from probelens.llm.token_alignment import Aligner

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS = f"{FOLDER}/{prefix_bpe.VOCABULARY_FILE}"
FIRST, SECOND = f"{FOLDER}/{token_alignment.FIRST_FILE}", f"{FOLDER}/{token_alignment.SECOND_FILE}"

draw = random.Random(5)
TEXTS = [None, "", " \n\t", "Don't stop 12345 times!!", "x" * 3000, "ab" * 2000, "<|endoftext|>Hi<|startoftext|> <|endoftext",
         "  two  spaces ", "Äpfel, été, ΣΑΣ, İstanbul, 東京 مرحبا 🙂", "a▁b", "\0 control \x1c\x85",
         "</s> <s>", "same text", "same text",
         *("".join(draw.choice("aeinorst  EN'\n,.9") for _ in range(draw.randint(1, 200))) for _ in range(150))]


def sha(value: bytes) -> str:
    return hashlib.sha256(value).hexdigest()


def test_word_tokens_equal_the_library(spark):
    library = Tokenizer.from_file(WORDS)
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, decoded string")
    found = {r.doc_id: r for r in prefix_bpe.with_word_tokens(docs, WORDS).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].token_ids == ids, text
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert prefix_bpe.with_word_tokens(docs.limit(0), WORDS).isEmpty()


def test_every_character_is_split_as_in_the_library():
    library = Tokenizer.from_file(WORDS)
    with open(WORDS, encoding="utf-8") as file:
        own = prefix_bpe.PrefixVocabulary(file.read())
    for start in range(0, 0x110000, 4096):
        text = " ".join(f"a{chr(c)}1" for c in range(start, start + 4096) if not 0xD800 <= c < 0xE000)
        assert own.encode([text])[0].as_py() == library.encode(text, add_special_tokens=False).ids


def brute_alignment(aligner: Aligner, text: str | None):
    """Token counts, groups and links of one text by comparing every token with every other."""
    line = f" {text}".encode() if text else b""
    sides = []
    for ids, spelled in ((aligner.first.encode(f" {text}", add_special_tokens=False).ids if text else [], aligner.first_bytes),
                         (aligner.second.encode(text or ""), aligner.second_bytes)):
        tokens, place = [], 0
        for i in ids:
            tokens.append((i, place, place + len(spelled[i].as_py())))
            place = tokens[-1][2]
        if b"".join(spelled[i].as_py() for i in ids) != line:
            return 0, 0, 0, "", Counter()
        sides.append(tokens)
    a, b = sides
    links = Counter((x, y) for x, s, e in a for y, u, v in b if s < v and u < e)
    groups, before = [], 0
    for end in sorted({e for *_, e in a} & {e for *_, e in b}):
        groups.append("|".join(",".join(str(i) for i, _, e in side if before < e <= end) for side in sides))
        before = end
    return len(a), len(b), len(groups), ";".join(groups), links


@pytest.mark.parametrize("frequent", [1 << 18, 20])
def test_alignment_equals_brute_force(spark, tmp_path, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)  # also with most pairs looked up by a join
    with open(FIRST, encoding="utf-8") as first, open(SECOND, "rb") as second:
        aligner = Aligner(first.read(), second.read())
    texts = [t[:300] if t and i != 4 else t for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in token_alignment.aligned_documents(spark, str(tmp_path)).collect()}
    expected = [brute_alignment(aligner, t) for t in texts]
    counts = Counter(pair for *_, links in expected for pair in links)
    highest = {}
    for (a, _), docs_with in counts.items():
        highest[a] = max(highest.get(a, 0), docs_with)
    assert len(found) == len(texts)
    for i, (n_a, n_b, n_groups, groups, links) in enumerate(expected):
        assert tuple(found[i]) == (
            i, n_a, n_b, n_groups, sum(links.values()),
            sum(n for pair, n in links.items() if counts[pair] == highest[pair[0]]),
            sum(n * counts[pair] for pair, n in links.items()), sha(groups.encode()) if n_a else ""), texts[i]


def test_alignment_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert token_alignment.aligned_documents(spark, str(tmp_path)).isEmpty()


def test_digests_of_all_documents(spark):
    library = Tokenizer.from_file(WORDS)
    folder = data_dir("odd")
    found = prefix_bpe.word_token_digests(spark, folder).collect()
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    ids = [library.encode(t or "", add_special_tokens=False).ids for _, t in texts]
    assert sorted(map(tuple, found), key=str) == sorted((
        (doc, len(i), sha(struct.pack(f"<{len(i)}I", *i)), sha(library.decode(i, skip_special_tokens=False).encode()))
        for (doc, _), i in zip(texts, ids)), key=str)
