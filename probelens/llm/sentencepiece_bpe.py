"""Encode text with a merge-type SentencePiece vocabulary, and decode it."""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from probelens.llm.storage import send_package

MODEL_FILE = "piece_bpe_32k.model"
#: The sign that stands for a space in the pieces.
SPACE_SIGN = "▁"
#: Bytes of encoded chunks, by a rough count, that a task remembers before it starts afresh.
REMEMBERED_BYTES = 32_000_000
#: One new chunk and one whole text in so many are compared with the sentencepiece library.
COMPARED = 16
#: Chunks up to this length are merged side by side in arrays of so many.
SHORT_CHUNK = 32
MERGED_TOGETHER = 20_000
#: Texts are encoded together up to about so many characters.
TOGETHER = 1_000_000

_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


class MergeVocabulary:
    """Pieces, scores and the encoding agenda of a merge-type model.

    No piece has a space sign after another character, so a text falls into
    chunks (spaces and the word after them) that are encoded on their own and
    remembered. In every Arrow batch a share of the new chunks and of the whole texts is
    compared with the sentencepiece library; a difference raises an error.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        ids = range(self.library.vocab_size())
        self.pieces = [self.library.id_to_piece(i) for i in ids]
        if any(re.search(f"[^{SPACE_SIGN}]{SPACE_SIGN}", p) for p in self.pieces):
            raise ValueError("the vocabulary has pieces that reach over a space")
        plain = [i for i in ids if not (self.library.is_control(i) or self.library.is_unknown(i)
                                        or self.library.is_byte(i) or self.library.is_unused(i))]
        self.id_of = {self.pieces[i]: i for i in plain}
        self.cost_of = {self.pieces[i]: -self.library.get_score(i) for i in plain}
        self.byte_ids = {int(m[1], 16): i for i in ids
                         if self.library.is_byte(i) and (m := _BYTE_PIECE.fullmatch(self.pieces[i]))}
        self.byte_of = {i: b for b, i in self.byte_ids.items()}
        self.end = array("i", [self.library.eos_id()]).tobytes()
        self.unknown_id = self.library.unk_id()
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0
        # Line breaks and tabs are in no piece, so they part chunks too.
        alone = "".join(c for c in "\n\t\r" if not any(c in p for p in self.id_of))
        self.chunk = re.compile(f"{SPACE_SIGN}*[^{SPACE_SIGN}{alone}]+|{SPACE_SIGN}+"
                                + (f"|[{alone}]" if alone else ""))
        self._pair_table()
        # A byte below 128 is a character of its own; others are joined in _with_bytes.
        self.spelled = pa.array([
            "" if self.library.is_control(i) else chr(self.byte_of[i])
            if self.byte_of.get(i, 128) < 128 else p.replace(SPACE_SIGN, " ")
            for i, p in enumerate(self.pieces)])
        self.partial = pa.array([i for i, b in self.byte_of.items() if b >= 128], pa.int32())

    def _pair_table(self) -> None:
        """For each pair of pieces that join to a piece: its rank by score, and the piece."""
        scores = sorted(set(self.cost_of.values()))
        rank_of = {score: rank for rank, score in enumerate(scores)}
        size = self.size = len(self.pieces) + 1  # the last number stands for no piece
        pairs = sorted(
            (left * size + right, rank_of[self.cost_of[piece]], i)
            for piece, i in self.id_of.items() for k in range(1, len(piece))
            if (left := self.id_of.get(piece[:k])) is not None
            and (right := self.id_of.get(piece[k:])) is not None)
        keys, ranks, joined = np.array(pairs, np.int64).reshape(-1, 3).T
        self.pair_keys = np.append(keys, np.iinfo(np.int64).max)
        self.never = len(scores)
        self.pair_ranks = np.append(ranks, self.never).astype(np.int32)
        self.pair_joined = np.append(joined, 0).astype(np.int32)
        self.letter_ids = np.full(0x110000, size - 1, np.int32)
        for piece, i in self.id_of.items():
            if len(piece) == 1:
                self.letter_ids[ord(piece)] = i

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair (``never`` if it is no piece) and the piece it joins to."""
        keys = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.pair_keys, keys)
        return (np.where(self.pair_keys[at] == keys, self.pair_ranks[at], self.never),
                self.pair_joined[at])

    def merge_side_by_side(self, chunks: list[str]) -> list[bytes]:
        """Ids of chunks whose every character is a piece.

        Each row holds the symbols of a chunk and an agenda with the rank of
        every adjacent pair. In each step all rows join their pair of best score,
        the leftmost among equals, until no row has a pair left.
        """
        width = max(map(len, chunks)) + 1  # one column stays free behind each chunk
        letters = np.array(chunks, f"U{width}").view(np.uint32).reshape(-1, width)
        nothing = self.size - 1
        symbols = np.where(letters == 0, nothing, self.letter_ids[letters])
        done = np.empty_like(symbols)
        rows = np.arange(len(chunks))
        agenda, joined = self._look_up(symbols[:, :-1], symbols[:, 1:])
        columns = np.arange(width)
        while len(rows):
            each = np.arange(len(rows))
            best = agenda.argmin(1)
            open_ = agenda[each, best] < self.never
            done[rows[~open_]] = symbols[~open_]
            rows, symbols, agenda, joined, best = (
                x[open_] for x in (rows, symbols, agenda, joined, best))
            each = np.arange(len(rows))
            symbols[each, best] = joined[each, best]
            behind = np.minimum(columns + (columns > best[:, None]), width - 1)
            symbols = np.take_along_axis(symbols, behind, 1)
            behind = np.minimum(columns[:-1] + (columns[:-1] >= best[:, None]), width - 2)
            agenda = np.take_along_axis(agenda, behind, 1)
            joined = np.take_along_axis(joined, behind, 1)
            for at in (np.maximum(best - 1, 0), np.minimum(best, width - 2)):
                agenda[each, at], joined[each, at] = self._look_up(
                    symbols[each, at], symbols[each, at + 1])
        ends = (done != nothing).sum(1) * 4
        data, step = done.astype(np.int32).tobytes(), width * 4
        return [data[i * step:i * step + end] for i, end in enumerate(ends.tolist())]

    def merge(self, chunk: str) -> bytes:
        """Ids of one chunk of any length and characters.

        The agenda is a heap, best score first and leftmost among equals.
        Symbols are linked both ways, so a merge touches its two neighbours
        only; pairs that a merge made stale are skipped when they come up.
        """
        symbols = list(chunk)
        count = len(symbols)
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        agenda: list[tuple[float, int, int, str]] = []

        def propose(left: int, right: int) -> None:
            joined = symbols[left] + symbols[right]
            cost = self.cost_of.get(joined)
            if cost is not None:
                heapq.heappush(agenda, (cost, left, right, joined))

        for i in range(count - 1):
            propose(i, i + 1)
        while agenda:
            _, left, right, joined = heapq.heappop(agenda)
            if after[left] != right or symbols[left] + symbols[right] != joined or not symbols[left]:
                continue
            symbols[left], symbols[right] = joined, ""
            after[left] = following = after[right]
            if following < count:
                before[following] = left
                propose(left, following)
            if before[left] >= 0:
                propose(before[left], left)
        ids = array("i")
        for symbol in filter(None, symbols):
            known = self.id_of.get(symbol)
            if known is not None:
                ids.append(known)
            elif self.byte_ids:
                ids.extend(self.byte_ids[b] for b in symbol.encode("utf-8"))
            else:
                ids.append(self.unknown_id)
        return ids.tobytes()

    def learn(self, chunks: Iterable[str]) -> None:
        """Encode new chunks and compare a share of them with the library."""
        classes: dict[int, list[str]] = {}
        for chunk in chunks:
            classes.setdefault(-(-len(chunk) // 8), []).append(chunk)
        for length, new in classes.items():
            for start in range(0, len(new), MERGED_TOGETHER):
                part = new[start:start + MERGED_TOGETHER]
                if length * 8 <= SHORT_CHUNK:
                    self._learn_short(part, length * 8)
                else:
                    self.known.update((c, self.merge(c)) for c in part)
                self._compare(part[::COMPARED])

    def _learn_short(self, chunks: list[str], width: int) -> None:
        text = np.array(chunks, f"U{width}").view(np.uint32).reshape(len(chunks), -1)
        pieces = ((self.letter_ids[text] != self.size - 1) | (text == 0)).all(1).tolist()
        plain = [c for c, ok in zip(chunks, pieces, strict=True) if ok and "\0" not in c]
        if plain:
            self.known.update(zip(plain, self.merge_side_by_side(plain), strict=True))
        self.known.update((c, self.merge(c)) for c in chunks if c not in self.known)

    def _compare(self, chunks: list[str]) -> None:
        """Raise an error if the library encodes one of the chunks otherwise."""
        # The library puts a space sign before a text, which such a chunk has already.
        some = [c for c in chunks if c[0] == SPACE_SIGN and len(c) > 1]
        texts = [c[1:].replace(SPACE_SIGN, " ") for c in some]
        for chunk, ids in zip(some, self.library.encode(texts, num_threads=1), strict=True):
            if array("i", ids).tobytes() != self.known[chunk]:
                raise ValueError(f"the library encodes {chunk!r} otherwise, as {ids}")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts, each with the end id, 4 bytes per id; null counts as empty."""
        find, known = self.chunk.findall, self.known
        chunks = [find(SPACE_SIGN + t.replace(" ", SPACE_SIGN)) if t else [] for t in texts]
        if self.known_bytes > REMEMBERED_BYTES:
            known.clear()
            self.known_bytes = 0
        new = {c for row in chunks for c in row if c not in known}
        self.learn(new)
        self.known_bytes += 200 * len(new) + 5 * sum(map(len, new))
        rows = [b"".join(map(known.__getitem__, row)) + self.end for row in chunks]
        some = [t or "" for t in texts[::COMPARED]]
        for text, own, ids in zip(some, rows[::COMPARED], self.library.encode(some, num_threads=1), strict=True):
            if array("i", ids).tobytes() + self.end != own:
                raise ValueError(f"the library encodes the text that starts with {text[:80]!r} otherwise")
        return rows

    def decode(self, ids: pa.Array) -> pa.Array:
        """Texts of a list array of ids: pieces joined, without the first space."""
        flat = ids.flatten()
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, self.spelled.take(flat)), "")
        places = np.flatnonzero(pc.is_in(flat, self.partial).to_numpy(zero_copy_only=False))
        if len(places):
            rows = np.unique(np.searchsorted(offsets.to_numpy(), places, side="right") - 1)
            texts = texts.to_pylist()
            for row in rows.tolist():
                texts[row] = self._with_bytes(ids[row].as_py())
            texts = pa.array(texts, pa.string())
        return pc.replace_substring_regex(texts, r"\A ", "")

    def _with_bytes(self, ids: list[int]) -> str:
        parts: list[bytes] = []
        for i in ids:
            byte = self.byte_of.get(i)
            parts.append(bytes([byte]) if byte is not None else self.spelled[i].as_py().encode())
        return b"".join(parts).decode("utf-8", "replace")


TOKENS = "struct<token_ids: array<int>, decoded: string>"


def tokens(model_path: str):
    """A function of a text column that gives its token ids, the end id last, and their text.

    The model file is read here and sent along, so executors need no copy. A task loads the
    vocabulary once and drops it at its end, so idle workers hold none.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    @F.arrow_udf(TOKENS)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = MergeVocabulary(model)
        for texts in batches:
            done: list[pa.Array] = []
            part: list[str | None] = []
            length = 0
            for text in texts:
                part.append(text.as_py())
                length += len(part[-1] or "")
                if length >= TOGETHER:
                    done.append(_tokens(vocabulary, part))
                    part, length = [], 0
            yield pa.concat_arrays([*done, _tokens(vocabulary, part)])

    return encode.asNondeterministic()  # evaluated once, however often the column is used


def _tokens(vocabulary: MergeVocabulary, texts: list[str | None]) -> pa.Array:
    rows = vocabulary.encode(texts)
    offsets = np.cumsum([0, *(len(r) // 4 for r in rows)]).astype(np.int32)
    ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), np.int32)))
    return pa.StructArray.from_arrays([ids, vocabulary.decode(ids)], ["token_ids", "decoded"])


def with_tokens(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``decoded``, the text that the ids stand for.

    Null and empty texts have the end id only and decode to an empty text. A
    text of any length is encoded whole; repeated rows are encoded each, and an
    empty table stays empty. Other columns stay as they are; columns of the two
    new names are replaced.
    """
    send_package(docs.sparkSession)
    found = docs.withColumn("__tokens", tokens(model_path)(F.col(text)))
    kept = [c for c in docs.columns if c not in ("token_ids", "decoded")]
    return found.select(*kept, "__tokens.token_ids", "__tokens.decoded")


def _ids_digest(ids: Column) -> Column:
    return F.sha2(F.array_join(ids.cast("array<string>"), " "), 256)


def token_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Number of tokens and digests of ids and decoded text of every document."""
    return with_tokens(docs.select("doc_id", "text"), model_path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        _ids_digest(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents with the default model."""
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_model())
