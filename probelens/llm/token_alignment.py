"""Align the tokens that two tokenizers make of the same texts.

Both vocabularies spell the same bytes, so the tokens of a text are two ways to cut one line of bytes.
Every place at which either tokenizer cuts ends one overlap of a token of the first (A) with one of the
second (B): joined on these places and filled backwards, the two token lists give all links. Places at
which both cut part the tokens into groups.

The links of every document are stored once. How many documents hold a pair of ids is counted by batch
first and then by Spark. The most frequent pairs, a table of fixed size, are looked up in the tasks, and
only links of rarer ones are shuffled to their counts.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelens.llm.prefix_bpe import byte_letters
from probelens.llm.storage import cut, send_package, shared_folder

FIRST_FILE = "byte_bpe_50k.json"
SECOND_FILE = "piece_bpe_32k.model"
#: Texts are aligned together up to about so many characters.
TOGETHER = 1_000_000
#: Pairs whose counts every task gets: 13 bytes each, so 3.4 MB.
FREQUENT = 1 << 18

#: How byte-level vocabularies part a text into words before they merge.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs without a gap from this length on are merged by the tokenizers library, whose time grows in proportion.
LONG_RUN = 1000

LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())])
ALIGNED = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                     ("n_links", pa.int64()), ("groups", pa.string()), ("links", pa.list_(LINK))])


class Aligner:
    """Both tokenizers, with the bytes of each of their tokens."""

    def __init__(self, first: str, second: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        settings = json.loads(first)
        model, parts = settings["model"], settings["pre_tokenizer"]
        ranked = [model["vocab"]["".join(pair)] for pair in model["merges"]]
        if ranked != sorted(ranked) or parts["type"] != "ByteLevel" or not parts["use_regex"]:
            raise ValueError("not a byte-level vocabulary whose ids follow its merges")
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.first = Tokenizer.from_str(first)
        self.first.encode_special_tokens = True
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        tokens = sorted(self.first.get_vocab(with_added_tokens=False).items(), key=lambda item: item[1])
        self.first_bytes = pa.array([bytes(map(byte_of.__getitem__, t)) for t, _ in tokens], pa.binary())
        # The same vocabulary by ranks, which is several times as fast.
        self.ranked = Encoding("first", pat_str=WORDS, special_tokens={}, mergeable_ranks={
            spelled.as_py(): i for i, spelled in enumerate(self.first_bytes)})
        self.long_run = re.compile(rf"\S{{{LONG_RUN}}}|\s{{{LONG_RUN}}}").search
        self.second = SentencePieceProcessor(model_proto=second)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        self.second_bytes = pa.array([
            bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()
            for p in pieces], pa.binary())

    def first_ids(self, lines: list[str]) -> list[list[int]]:
        rows = self.ranked.encode_ordinary_batch(["" if self.long_run(x) else x for x in lines], num_threads=1)
        for i, line in enumerate(lines):
            if line and not rows[i]:
                rows[i] = self.first.encode(line, add_special_tokens=False).ids
        return rows

    def align(self, doc_ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
        lines = [" " + t if t else "" for t in texts]
        wanted = pa.array([line.encode() for line in lines], pa.binary())
        a = _id_lists(self.first_ids(lines))
        b = _id_lists(self.second.encode([t or "" for t in texts], num_threads=1))
        same = pc.and_(pc.equal(_joined(a, self.first_bytes), wanted), pc.equal(_joined(b, self.second_bytes), wanted))
        # Texts that one of them does not spell exactly have no tokens.
        a, b = (pc.if_else(same, ids, pa.scalar([], pa.list_(pa.int32()))) for ids in (a, b))

        ends_a, ends_b = _ends(a, self.first_bytes, "a"), _ends(b, self.second_bytes, "b")
        cuts = ends_a.join(ends_b, "end", join_type="full outer", use_threads=False).sort_by("end")
        doc = pc.shift_right(cuts["end"], 32)
        shared = pc.and_(pc.is_valid(cuts["a"]), pc.is_valid(cuts["b"]))
        pairs = pa.table({"doc": doc, "a": pc.fill_null_backward(cuts["a"]), "b": pc.fill_null_backward(cuts["b"])})
        links = pairs.group_by(["doc", "a", "b"], use_threads=False).aggregate([([], "count_all")]).sort_by("doc")
        groups = cuts.filter(shared)["end"]
        count = len(texts)
        links = pa.StructArray.from_arrays(
            [_whole(links[c]).cast(pa.int32()) for c in ("a", "b", "count_all")], fields=list(LINK)), _whole(links["doc"])
        return pa.record_batch([
            doc_ids, pc.cast(pc.list_value_length(a), pa.int64()), pc.cast(pc.list_value_length(b), pa.int64()),
            _counts(pc.shift_right(groups, 32), count), _counts(doc, count),
            _spelled_groups(a, b, _whole(groups), ends_a, ends_b, count),
            pa.ListArray.from_arrays(_offsets(links[1], count), links[0])], schema=ALIGNED)


def _whole(column: pa.ChunkedArray | pa.Array) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def _id_lists(rows: list[list[int]]) -> pa.Array:
    return pa.array(rows, pa.list_(pa.int32()))


def _joined(ids: pa.Array, spelled: pa.Array) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, spelled.take(ids.values)), b"")


def _ends(ids: pa.Array, spelled: pa.Array, name: str) -> pa.Table:
    """Each token's id and its end: the text's number, times 2^32, plus bytes from the text's start."""
    flat, doc = pc.list_flatten(ids), pc.list_parent_indices(ids)
    ends = pc.cumulative_sum(pc.cast(pc.binary_length(spelled.take(flat)), pa.int64()))
    lengths = np.bincount(doc, minlength=len(ids))
    last = np.append(0, ends.to_numpy())[np.cumsum(lengths)]
    before = pa.array(np.append(0, last)[:-1])
    key = pc.add(pc.shift_left(pc.cast(doc, pa.int64()), 32), pc.subtract(ends, before.take(doc)))
    return pa.table({"end": key, name: flat})


def _counts(docs: pa.Array, count: int) -> pa.Array:
    return pa.array(np.bincount(np.asarray(docs), minlength=count).astype(np.int64))


def _offsets(docs: pa.Array, count: int) -> pa.Array:
    return pa.array(np.append(0, np.cumsum(_counts(docs, count))).astype(np.int32))


def _spelled_groups(a: pa.Array, b: pa.Array, groups: pa.Array, ends_a: pa.Table, ends_b: pa.Table,
                    count: int) -> pa.Array:
    """``a1,a2|b1;a3|b2``: the ids of each group, A before B, groups in order."""
    sides = []
    for ends, name in ((ends_a, "a"), (ends_b, "b")):
        # A group ends with the token that ends at its place.
        behind = np.searchsorted(_whole(ends["end"]), groups, side="right").astype(np.int32)
        ids = pc.cast(_whole(ends[name]), pa.string())
        sides.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(np.int32(0), behind)), ids), ","))
    each = pc.binary_join_element_wise(*sides, "|")
    return pc.binary_join(pa.ListArray.from_arrays(_offsets(pc.shift_right(groups, 32), count), each), ";")


def aligned_tokens(docs: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """The alignment of every text: token counts, ``groups``, and ``links`` with how often each pair occurs.

    ``first_path`` is a byte-level vocabulary of the tokenizers library (A), which gets the text behind one
    space; ``second_path`` is a sentencepiece model that adds this space itself (B). Strings of special tokens
    are ordinary text. ``groups`` reads ``a1,a2|b1;a3|b2``. Texts that are null or empty, or that one of the two
    doesn't spell exactly, have no tokens: counts are 0 and ``groups`` is empty. Texts of any length are aligned
    whole and repeated rows each. Other columns than ``doc_id`` and ``text`` are left out.
    """
    send_package(docs.sparkSession)
    with open(first_path, encoding="utf-8") as file:
        first = file.read()
    with open(second_path, "rb") as file:
        second = file.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(first, second)
        for batch in batches:
            sizes = np.cumsum(np.asarray(pc.fill_null(pc.utf8_length(batch["text"]), 0), np.int64))
            parts = np.searchsorted(sizes, np.arange(TOGETHER, sizes[-1:].sum() + 1, TOGETHER)) + 1
            edges = np.unique([0, *parts, len(batch)]).tolist()
            for start, end in zip(edges, edges[1:]):
                part = batch.slice(start, end - start)
                yield aligner.align(part["doc_id"], part["text"].to_pylist())
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
               "links array<struct<a:int,b:int,times:int>>")


def _pair_code(links: pa.Array) -> pa.Array:
    flat = links.flatten()
    return pc.bit_wise_or(pc.shift_left(pc.cast(flat.field("a"), pa.int64()), 32), pc.cast(flat.field("b"), pa.int64()))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many documents each pair of ids is linked: ``pair``, ``a``, ``docs``, and ``best``, whether no other
    pair of the same A id is in more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.table({"pair": _pair_code(batch["links"])}).group_by("pair", use_threads=False).aggregate(
                [([], "count_all")])
            yield from counts.rename_columns(["pair", "docs"]).to_batches()
    counts = (aligned.select("links").mapInArrow(count, "pair long, docs long")
              .groupBy("pair").agg(F.sum("docs").alias("docs"))
              .withColumn("a", F.shiftright("pair", 32)))
    counts = cut(counts)
    highest = counts.groupBy("a").agg(F.max("docs").alias("highest"))
    return cut(counts.join(highest, "a").select("pair", "docs", (F.col("docs") == F.col("highest")).alias("best")))


def with_pair_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace ``links`` by ``n_best`` and ``count_sum``: links whose pair is the most frequent of its A id, and
    the counts of all links. ``aligned`` is a stored table with a ``row_id``, as it is read twice."""
    frequent = counts.orderBy(F.desc("docs"), "pair").limit(FREQUENT).toArrow().sort_by("pair")
    pairs, docs, best = (frequent[c].to_numpy() for c in ("pair", "docs", "best"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch["links"]
            own, times = _pair_code(links).to_numpy(), links.flatten().field("times").to_numpy().astype(np.int64)
            row = pc.list_parent_indices(links).to_numpy()
            at = np.minimum(np.searchsorted(pairs, own), max(len(pairs) - 1, 0))
            found = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)

            def total(values: np.ndarray) -> pa.Array:
                sums = np.zeros(len(batch), np.int64)
                np.add.at(sums, row[found], values)
                return pa.array(sums)
            rare = pa.StructArray.from_arrays([pa.array(own[~found]), pa.array(times[~found])], ["pair", "times"])
            rows = np.bincount(row[~found], minlength=len(batch))
            yield pa.record_batch([
                batch["row_id"], total(times[found] * best[at[found]]), total(times[found] * docs[at[found]]),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(rows)).astype(np.int32)), rare)],
                ["row_id", "n_best", "count_sum", "rare"])
    seen = aligned.select("row_id", "links").mapInArrow(
        look_up, "row_id long, n_best long, count_sum long, rare array<struct<pair:long,times:long>>")
    seen = cut(seen)
    rare = (seen.select("row_id", F.inline("rare")).join(counts, "pair")
            .select("row_id", (F.col("times") * F.col("best").cast("long")).alias("n_best"),
                    (F.col("times") * F.col("docs")).alias("count_sum")))
    sums = (seen.select("row_id", "n_best", "count_sum").unionByName(rare)
            .groupBy("row_id").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return aligned.drop("links").join(sums, "row_id").drop("row_id")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of the two default tokenizers on all documents, groups as a digest."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    path = f"{shared_folder(spark)}/aligned-{uuid.uuid4().hex}"
    (aligned_tokens(docs, f"{folder}/{FIRST_FILE}", f"{folder}/{SECOND_FILE}")
     .withColumn("groups_sha256", F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256)))
     .drop("groups").withColumn("row_id", F.monotonically_increasing_id()).write.parquet(path))
    aligned = spark.read.parquet(path)
    return with_pair_counts(aligned, pair_counts(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
