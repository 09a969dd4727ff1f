"""Encode text with a merge-type word vocabulary by dynamic programming over prefixes, and decode it.

Merging pairs by rank gives every prefix of a word exactly one last token. A token that ends a prefix is
that one if it can stand beside the last token of what is left before it, so one pass from left to right
finds them all, and the tokens of the word are read off backwards.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelens.llm.storage import send_package

VOCABULARY_FILE = "word_bpe_49k.json"
#: Texts are encoded together up to about so many characters.
TOGETHER = 1_000_000
#: Bytes of encoded words, by a rough count, that a task remembers before it starts afresh.
REMEMBERED_BYTES = 32_000_000

#: Characters beyond Latin, Greek and Cyrillic letters and common punctuation, and the one letter whose lower
#: case depends on its place.
UNUSUAL = "[^\u0000-\u052f\u2010-\u2027\u20ac]|\u03a3"

NEVER = 1 << 30
#: Symbols of a word's bytes begin here, and those of its last byte behind them.
INNER, LAST = 0x100, 0x200


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: printable Latin-1 characters
    stand for themselves, the others for those from U+0100 on, in order."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(others)) for b in range(256)]


class PrefixVocabulary:
    """Tokens and merges of a vocabulary file of the tokenizers library, for byte-level words with an end sign."""

    def __init__(self, text: str):
        import ahocorasick
        import regex
        from tokenizers import Regex, Tokenizer, pre_tokenizers

        settings = json.loads(text)
        model = settings["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        pattern = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.find_words = regex.compile(pattern).findall
        self.normalize = Tokenizer.from_str(text).normalizer.normalize_str
        self.split = pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
        self.unusual = re.compile(UNUSUAL).search
        special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.special = {content: array("I", [i]).tobytes() for content, i in special.items()}
        self.apart = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.spelled = pa.array([t for t, _ in sorted({**ids, **special}.items(), key=lambda item: item[1])])

        count = len(ids)
        self.formed = [-1] * count  # when a token is merged; single symbols are there from the start
        self.left, self.right = list(range(count)), list(range(count))
        self.pair_rank: dict[int, int] = {}
        symbols = [""] * count
        for byte, letter in enumerate(byte_letters()):
            symbols[ids[letter]] = chr(INNER + byte)
            symbols[ids[letter + suffix]] = chr(LAST + byte)
        for rank, (first, second) in enumerate(model["merges"]):
            a, b, joined = ids[first], ids[second], ids[first + second]
            self.pair_rank[a << 20 | b] = rank
            self.formed[joined], self.left[joined], self.right[joined] = rank, a, b
            symbols[joined] = symbols[a] + symbols[b]
        reachable = [True] * count
        self.tokens = ahocorasick.Automaton()
        for token in sorted(range(count), key=self.formed.__getitem__):
            if self.formed[token] >= 0:
                a, b = self.left[token], self.right[token]
                reachable[token] = reachable[a] and reachable[b] and self.stay_apart(a, b, self.formed[token])
            if reachable[token]:
                self.tokens.add_word(symbols[token], (token, len(symbols[token])))
        self.tokens.make_automaton()
        self.beside: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def stay_apart(self, first: int, second: int, until: int = NEVER) -> bool:
        """Whether no merge before ``until`` joins anything across the border of two adjacent tokens.

        Their merges are undone, latest first, which gives every pair of symbols that ever met at the
        border. A pair joins if its rank comes before the merges that used up its two symbols; of equal
        ranks the leftmost is merged first.
        """
        first_used = second_used = until
        formed = self.formed
        while True:
            rank = self.pair_rank.get(first << 20 | second, NEVER)
            if rank < first_used and rank <= second_used and rank < until:
                return False
            if formed[first] > formed[second]:
                first_used, first = formed[first], self.right[first]
            elif formed[second] >= 0:
                second_used, second = formed[second], self.left[second]
            else:
                return True

    def learn(self, words: list[str]) -> None:
        """Encode new words, all in one pass: no token reaches over the last symbol of a word."""
        coded = [w.encode("utf-8") for w in words]
        sizes = [len(c) for c in coded]
        places = np.frombuffer(b"".join(coded), np.uint8).astype(np.uint32) + INNER
        ends = np.cumsum(sizes)
        places[ends - 1] += LAST - INNER
        line = places.tobytes().decode("utf-32-le")
        last, back = [-1] * len(line), [0] * len(line)
        starts = bytearray(len(line) + 1)
        starts[0] = 1
        for end in ends.tolist():
            starts[end] = 1
        fits, done = self.beside, -1
        for end, (token, size) in self.tokens.iter(line):
            if end == done:
                continue
            start = end + 1 - size
            if not starts[start]:
                pair = last[start - 1] << 20 | token
                if pair not in fits:
                    fits[pair] = self.stay_apart(last[start - 1], token)
                if not fits[pair]:
                    continue
            last[end], back[end] = token, start
            done = end
        for word, size, end in zip(words, sizes, ends.tolist()):
            ids, place, start = array("I"), end, end - size
            while place > start:
                ids.append(last[place - 1])
                place = back[place - 1]
            ids.reverse()
            self.known[word] = ids.tobytes()

    def words(self, text: str) -> list[str]:
        """The normalised words of a text without special tokens.

        Python and the library know different versions of Unicode, so texts with characters outside the
        long settled scripts are normalised and split by the library, which takes longer.
        """
        if self.unusual(text) or not is_normalized("NFC", text):
            return [word for word, _ in self.split(self.normalize(text))]
        return self.find_words(text.lower())

    def pack(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of whole texts, 4 bytes each, lowest byte first; null counts as empty."""
        split: list[list[str]] = []
        for text in texts:
            words: list[str] = []
            # The contents of special tokens are taken from the text as it stands.
            for i, part in enumerate(self.apart.split(text or "") if self.apart else [text or ""]):
                if i % 2:
                    words.append("\0" + part)
                elif part:
                    words += self.words(part)
            split.append(words)
        if self.known_bytes > REMEMBERED_BYTES:
            self.known, self.known_bytes, self.beside = {}, 0, {}
        new = {w for words in split for w in words if w not in self.known}
        self.known.update((w, self.special[w[1:]]) for w in new if w[0] == "\0" and w[1:] in self.special)
        plain = [w for w in new if w not in self.known]
        if plain:
            self.learn(plain)
        self.known_bytes += 200 * len(new) + 5 * sum(map(len, new))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def encode(self, texts: list[str | None]) -> pa.Array:
        """Token ids of whole texts as a list each."""
        return self.unpack(self.pack(texts))

    @staticmethod
    def unpack(rows: list[bytes]) -> pa.Array:
        offsets = np.cumsum([0, *(len(r) // 4 for r in rows)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), np.int32)))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Tokens of each list of ids, joined by spaces as the library does without a decoder."""
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(pa.ListArray.from_arrays(offsets, self.spelled.take(ids.flatten())), " ")


def with_word_tokens(docs: DataFrame, vocabulary_path: str, text: str = "text",
                     packed: bool = False) -> DataFrame:
    """Add ``token_ids``, without special ones at the ends, and ``decoded``, what they decode to.

    Null and empty texts have no ids and decode to an empty text. Texts of any length are encoded whole,
    repeated rows each, and an empty table stays empty. Other columns stay as they are; columns of the two
    new names are replaced. ``packed`` gives the ids of a text as one binary value, 4 bytes each, lowest byte
    first, which is compact to store. The file is read here and sent along; a task loads the vocabulary once and drops
    it at its end.
    """
    send_package(docs.sparkSession)
    with open(vocabulary_path, encoding="utf-8") as file:
        settings = file.read()

    @F.arrow_udf(f"struct<token_ids: {'binary' if packed else 'array<int>'}, decoded: string>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = PrefixVocabulary(settings)

        def tokens(texts: list[str | None]) -> pa.Array:
            rows = vocabulary.pack(texts)
            ids = vocabulary.unpack(rows)
            return pa.StructArray.from_arrays(
                [pa.array(rows, pa.binary()) if packed else ids, vocabulary.decode(ids)], ["token_ids", "decoded"])
        for texts in batches:
            done: list[pa.Array] = []
            part: list[str | None] = []
            length = 0
            for value in texts:
                part.append(value.as_py())
                length += len(part[-1] or "")
                if length >= TOGETHER:
                    done.append(tokens(part))
                    part, length = [], 0
            yield pa.concat_arrays([*done, tokens(part)])

    found = docs.withColumn("__tokens", encode.asNondeterministic()(F.col(text)))
    kept = [c for c in docs.columns if c not in ("token_ids", "decoded")]
    return found.select(*kept, "__tokens.token_ids", "__tokens.decoded")


def word_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, and digests of their ids and decoded texts."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return with_word_tokens(docs, path, packed=True).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
