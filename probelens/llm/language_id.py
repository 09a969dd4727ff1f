"""Language of every word and text by a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from probelens.llm.storage import send_package

#: The model learns from at most so many documents of each language.
TRAINING_DOCUMENTS = 150
UNKNOWN = "und"

#: Weight rows for hashed character n-grams, a power of two.
BUCKETS = 1 << 18
LONGEST_GRAM = 4
#: A word is in the lexicon if the training texts have it so often.
LEXICON_COUNT = 3
#: Texts are labelled together up to about so many characters.
TOGETHER = 6_000_000

#: From this probability on a word surely belongs to one of the languages.
SURE = 0.8

RESULT = "struct<lang_pred:string,score:double,fit:double,runs:array<struct<lang:string,n_words:int>>>"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct lower-case words, the number of each word in order, and words per text.

    A word is a run of letters.
    """
    rows = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"\P{L}+")
    coded = rows.flatten().dictionary_encode()
    words, codes = coded.dictionary, coded.indices.to_numpy()
    row_of = np.repeat(np.arange(len(rows)), np.diff(rows.offsets.to_numpy()))
    blank = pc.index(words, "").as_py()
    if blank >= 0:
        keep = codes != blank
        codes, row_of = codes[keep], row_of[keep]
    return words, codes, np.bincount(row_of, minlength=len(rows))


def word_features(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed features of words, in groups of similar length.

    Yields the places of the group's words, the buckets of their character
    n-grams (``BUCKETS`` for none) and a hash of each whole word. N-grams include the word's edges,
    so those at an edge are its prefixes and suffixes.
    """
    widths = np.array([len(w) + 2 for w in words])
    classes = np.ceil(np.log2(np.maximum(widths, 8))).astype(int)
    for size in np.unique(classes):
        places = np.flatnonzero(classes == size)
        step = max(1, (1 << 19) >> int(size))
        for part in np.split(places, range(step, len(places), step)):
            width = int(widths[part].max())
            letters = np.array([f"^{words[i]}$" for i in part], f"U{width}")
            letters = letters.view(np.uint32).reshape(len(part), width)
            gram = np.zeros_like(letters)
            grams = []
            for n in range(1, LONGEST_GRAM + 1):
                gram = gram[:, :width - n + 1] * np.uint32(0x01000193) + letters[:, n - 1:]
                mixed = (gram ^ np.uint32(n)) * np.uint32(0x9E3779B1)
                bucket = (mixed >> np.uint32(32 - 18)).astype(np.int32)
                grams.append(np.where(letters[:, n - 1:] == 0, BUCKETS, bucket))
            whole = np.zeros(len(part), np.uint64)
            for column in letters.T:
                whole = np.where(column == 0, whole, whole * np.uint64(0x100000001B3) + column)
            yield part, np.hstack(grams), whole


def forward_backward(potentials: np.ndarray, lengths: np.ndarray, moves: np.ndarray,
                     ) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and expected counts of each transition.

    ``potentials`` has a row per word, sequences one after the other. All
    sequences advance together, longest first, so each step works on those that
    still have words.
    """
    order = np.argsort(-lengths, kind="stable")
    order = order[:np.count_nonzero(lengths)]
    starts = (np.cumsum(lengths) - lengths)[order]
    longest = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths[order], -np.arange(longest), side="left")
    forward, backward = np.empty_like(potentials), np.ones_like(potentials)
    state = potentials[starts]
    for t in range(longest):
        at = starts[:active[t]] + t
        if t:
            state = (state[:len(at)] @ moves) * potentials[at]
        state /= state.sum(1, keepdims=True)
        forward[at] = state
    message = np.ones((len(order), len(moves)), potentials.dtype)
    for t in range(longest - 2, -1, -1):
        at = starts[:active[t + 1]] + t
        ahead = (message[:len(at)] * potentials[at + 1]) @ moves.T
        ahead /= ahead.sum(1, keepdims=True)
        message[:len(at)] = backward[at] = ahead
    inside = np.ones(len(potentials), bool)
    inside[starts + lengths[order] - 1] = False
    here = np.flatnonzero(inside)
    joint_left, joint_right = forward[here], potentials[here + 1] * backward[here + 1]
    norm = np.einsum("ni,ij,nj->n", joint_left, moves, joint_right, optimize=True)
    counts = (joint_left / norm[:, None]).T @ joint_right * moves
    forward *= backward
    forward /= forward.sum(1, keepdims=True)
    return forward, counts


class LanguageField:
    """Weights of the random field: n-gram and lexicon features, and transitions."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.grams = np.zeros((BUCKETS + 1, len(languages)), np.float32)
        self.lexicon = np.empty(0, np.uint64)
        self.entries = np.zeros((1, len(languages)), np.float32)
        self.moves = np.zeros((len(languages), len(languages)), np.float32)

    def _entry(self, whole: np.ndarray) -> np.ndarray:
        """Row of each word in the lexicon; the last row for others."""
        at = np.searchsorted(self.lexicon, whole)
        found = np.append(self.lexicon, np.uint64(0))[at] == whole
        return np.where(found & (at < len(self.lexicon)), at, len(self.lexicon))

    def scores(self, words: list[str]) -> np.ndarray:
        """Score of each word for each language, without its neighbours."""
        result = np.zeros((len(words), len(self.languages)), np.float32)
        for places, grams, whole in word_features(words):
            result[places] = self.grams[grams].sum(1) + self.entries[self._entry(whole)]
        return result

    def fit(self, texts: list[str], labels: list[int], seed: int = 11, rounds: int = 80,
            batch: int = 256, length: int = 24, stay: float = 0.92, rate: float = 0.15) -> None:
        """Maximise the likelihood of sequences spliced from texts of known language.

        Each training sequence goes on with the same text or, with probability
        1 - ``stay``, changes to another one, so that the transitions learn to
        follow a change of language within a text.
        """
        random = np.random.default_rng(seed)
        words, codes, counts = split_words(pa.array(texts, pa.string()))
        words = words.to_pylist()
        width = max((g.shape[1] for _, g, _ in word_features(words)), default=1)
        grams = np.full((len(words), min(width, 128)), BUCKETS, np.int32)
        whole = np.zeros(len(words), np.uint64)
        for places, part, hashes in word_features(words):
            part = part[:, :grams.shape[1]]
            grams[places, :part.shape[1]] = part
            whole[places] = hashes
        frequent = np.bincount(codes, minlength=len(words)) >= LEXICON_COUNT
        self.lexicon = np.unique(whole[frequent])
        self.entries = np.zeros((len(self.lexicon) + 1, len(self.languages)), np.float32)
        entry = self._entry(whole)
        labels, starts = np.array(labels), np.cumsum(counts) - counts
        usable = [np.flatnonzero((labels == k) & (counts > 0)) for k in range(len(self.languages))]
        usable = [u for u in usable if len(u)]
        if not usable:
            return
        squares = [np.full_like(w, 1e-6) for w in (self.grams, self.entries, self.moves)]

        def pick(n: int) -> tuple[np.ndarray, np.ndarray]:
            group = random.integers(len(usable), size=n)
            text = np.array([usable[g][random.integers(len(usable[g]))] for g in group])
            return text, (random.random(n) * counts[text]).astype(np.int64)

        for _ in range(rounds):
            text, place = pick(batch)
            tokens, truth = np.empty((batch, length), np.int64), np.empty((batch, length), np.int64)
            for t in range(length):
                change = (random.random(batch) > stay) | (place >= counts[text])
                text[change], place[change] = pick(int(change.sum()))
                tokens[:, t], truth[:, t] = codes[starts[text] + place], labels[text]
                place += 1
            flat, truth = tokens.ravel(), truth.ravel()
            score = self.grams[grams[flat]].sum(1) + self.entries[entry[flat]]
            beliefs, expected = forward_backward(
                np.exp(score - score.max(1, keepdims=True)), np.full(batch, length),
                np.exp(self.moves))
            beliefs[np.arange(len(flat)), truth] -= 1
            seen = np.zeros_like(expected)
            pairs = truth.reshape(batch, length)
            np.add.at(seen, (pairs[:, :-1].ravel(), pairs[:, 1:].ravel()), 1)
            slopes = [np.zeros_like(w) for w in (self.grams, self.entries)]
            for k in range(len(self.languages)):
                spread = np.repeat(beliefs[:, k], grams.shape[1])
                slopes[0][:, k] = np.bincount(grams[flat].ravel(), spread, len(self.grams))
                slopes[1][:, k] = np.bincount(entry[flat], beliefs[:, k], len(self.entries))
            slopes[0][BUCKETS] = slopes[1][-1] = 0
            weights = (self.grams, self.entries, self.moves)
            for weight, square, slope in zip(weights, squares, [*slopes, expected - seen], strict=True):
                square += slope ** 2
                weight -= rate * slope / np.sqrt(square)

    def label(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities of every word, and the number of words per text."""
        words, codes, counts = split_words(texts)
        score = self.scores(words.to_pylist())
        score = np.exp(score - score.max(1, keepdims=True)) + np.float32(1e-8)
        return forward_backward(score[codes], counts, np.exp(self.moves))[0], counts


def fit_language_field(docs: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LanguageField:
    """Learn from the text and lang of at most ``limit`` documents of each language.

    Rows without text or lang teach nothing, and copies of a text count once. The
    documents are drawn by a hash of their text, so the same table gives the same model.
    """
    known = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
             .select("lang", "text", F.xxhash64("text").alias("h")))
    distinct = dict(known.select("lang", "h").distinct().groupBy("lang").count().collect())
    languages = sorted(distinct)
    field = LanguageField(languages)
    sample = []
    if languages:
        # One scan for all languages: about twice ``limit`` texts of each by hash, then the first of them.
        shares = F.create_map(*(F.lit(x) for language in languages
                                for x in (language, _sample_share(distinct[language], limit))))
        drawn = known.where(F.pmod("h", F.lit(1 << 20)) < F.try_element_at(shares, "lang"))
        rank = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
        rows = (drawn.groupBy("lang", "h").agg(F.min("text").alias("text"))
                .withColumn("rank", rank).where(F.col("rank") <= limit).collect())
        sample = [(r["text"], languages.index(r["lang"])) for r in sorted(rows, key=lambda r: (r["lang"], r["rank"]))]
    if sample:
        field.fit([t for t, _ in sample], [k for _, k in sample])
    return field


def language_labels(field: LanguageField, with_runs: bool):
    """A function of a text column: its language, the share of it, and runs of words by language.

    ``fit`` is the share of words that surely belong to some language each, or ``score`` if that is more.
    """

    @F.arrow_udf(RESULT)
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array(field.languages, pa.string())
        for texts in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64))
            parts = np.searchsorted(sizes, np.arange(TOGETHER, sizes[-1:].sum() + 1, TOGETHER)) + 1
            edges = np.unique([0, *parts, len(texts)]).tolist()
            chunks = [_label_part(field, names, texts[a:b], with_runs)
                      for a, b in zip(edges, edges[1:], strict=False)]
            yield pa.concat_arrays(chunks or [_label_part(field, names, texts, with_runs)])

    return label


def _label_part(field: LanguageField, names: pa.Array, texts: pa.Array, with_runs: bool) -> pa.Array:
    beliefs, counts = (field.label(texts) if len(names)
                       else (np.empty((0, 1)), np.zeros(len(texts), np.int64)))
    row_of = np.repeat(np.arange(len(texts)), counts)
    total = np.stack([np.bincount(row_of, b, len(texts)) for b in beliefs.T], 1)
    best = total.argmax(1)
    score = total.max(1) / np.maximum(counts, 1)
    sure = np.bincount(row_of, beliefs.max(1, initial=0) >= SURE, len(texts)) / np.maximum(counts, 1)
    some = counts > 0
    chosen = names.take(pa.array(best, mask=~some)) if len(names) else pa.nulls(len(texts), pa.string())
    offsets, langs, lengths = np.zeros(len(texts) + 1, np.int32), names[:0], np.empty(0, np.int32)
    if with_runs and len(row_of):
        labels = beliefs.argmax(1)
        first = np.flatnonzero(np.append(True, (np.diff(labels) != 0) | (np.diff(row_of) != 0)))
        lengths = np.diff(np.append(first, len(labels))).astype(np.int32)
        langs = names.take(pa.array(labels[first]))
        offsets = np.searchsorted(row_of[first], np.arange(len(texts) + 1)).astype(np.int32)
    runs = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(
        [langs, pa.array(lengths)], ["lang", "n_words"]))
    return pa.StructArray.from_arrays(
        [pc.fill_null(chosen, UNKNOWN), pa.array(np.clip(score, 0, 1).astype(np.float64)),
         pa.array(np.clip(np.maximum(score, sure), 0, 1).astype(np.float64)), runs],
        ["lang_pred", "score", "fit", "runs"])


def _sample_share(total: int, limit: int) -> int:
    """Of 2^20 hash values, how many keep about twice ``limit`` of ``total`` texts."""
    return min(1 << 20, max(1, round((1 << 20) * 2 * limit / max(total, 1))))


def detect_languages(docs: DataFrame, field: LanguageField, with_runs: bool = True) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``runs`` to documents.

    ``runs`` lists the languages of the text in order with the number of words
    of each run. ``lang_pred`` is the language with the largest share of the
    words, ``score`` that share by probability. Text that is null or has no
    letter is ``und`` with score 0, and so is every text if the model has seen
    no labelled document. Columns of those names in ``docs`` are replaced.
    """
    send_package(docs.sparkSession)
    found = docs.drop("lang_pred", "score", "runs").withColumn(
        "__found", language_labels(field, with_runs)(F.col("text")))
    return found.select(*(c for c in found.columns if c != "__found"),
                        "__found.lang_pred", "__found.score", "__found.runs")


def held_out(doc_id: Column) -> Column:
    """A fifth of the ids, which the model never learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, with a fifth of them held out from learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    apart = F.coalesce(held_out(F.col("doc_id")), F.lit(True))
    field = fit_language_field(docs.where(~apart))
    return (detect_languages(docs.select("doc_id", "text"), field, with_runs=False)
            .select("doc_id", apart.alias("held_out"), "lang_pred", "score"))


def known_language_documents(docs: DataFrame, least_fit: float = 0.5) -> DataFrame:
    """Keep documents written mostly in the labelled languages, in one or in several of them."""
    send_package(docs.sparkSession)
    found = language_labels(fit_language_field(docs), with_runs=False)(F.col("text"))
    return (docs.withColumn("__found", found)
            .where((F.col("__found.lang_pred") != UNKNOWN) & (F.col("__found.fit") >= least_fit))
            .select(*docs.columns))
