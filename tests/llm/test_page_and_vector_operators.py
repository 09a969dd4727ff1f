"""Archives, page text, vectors and personal data on small tables with odd rows.

Pages, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from probelens.llm import main_text, nearest, personal_data, warc
from probelens.llm.page_samples import sample_pages
from probelens.llm.personal_samples import luhn, sample_lines


@pytest.mark.parametrize("chunk_bytes", [7, 1 << 20])
def test_archives_give_pages_back(spark, chunk_bytes):
    pages = [(1, "http://a b/\n", "x\r\n\r\n"), (2, None, "é" * 50 + "\r\n"), (6, "u", "\r"), (7, "u", "\n\r\n\r"),
             (3, "u", "\r\n\r\n\r\n\r\n" + "ü\r\n\r\nWARC/1.1\r\n" * 9), (4, "u", None), (5, "v", ""), (8, "w", "\r")]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive"
    warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, chunk_bytes)
    rows = warc.read_archives(spark, folder).orderBy("record_id", "chunk").collect()
    assert all(r.data is None or len(r.data) <= chunk_bytes for r in rows)
    last = {r.record_id: r for r in rows if r.is_last}
    for page_id, _, html in pages:
        payload, found = (html or "").encode(), last[f"urn:page:{page_id}"]
        assert found.payload_bytes == len(payload)
        assert found.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if page_id in (4, 6):
            assert (found.record_type, found.refers_to) == ("revisit", f"urn:page:{page_id + (1 if page_id == 4 else 2)}")
        else:
            assert b"".join(r.data for r in rows if r.record_id == found.record_id) == payload


def crawled(kind, record_id, block, *fields):
    """A record as crawlers write it, compressed on its own."""
    head = [b"WARC/1.0", b"WARC-Type: " + kind, b"WARC-Record-ID: <" + record_id + b">", *fields,
            b"Content-Length: %d" % len(block)]
    return gzip.compress(b"\r\n".join(head) + b"\r\n\r\n" + block + b"\r\n\r\n")


def sha1_field(payload):
    return b"WARC-Payload-Digest: sha1:" + base64.b32encode(hashlib.sha1(payload).digest())


def test_archives_of_crawlers_are_read_in_chunks(spark):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n"
    kind = b"content-type: application/http; msgtype=response"
    big = random.Random(5).randbytes(300_000) + b"\r\n\r\n" + bytes(200_000) + b"\r\n"
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/a.warc.gz", "wb") as file:
        file.write(crawled(b"warcinfo", b"urn:i", b"software: made up\r\n") +
                   crawled(b"request", b"urn:q", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", kind) +
                   crawled(b"response", b"urn:big", http + big, kind, sha1_field(big)) +
                   crawled(b"response", b"urn:none", http, kind, sha1_field(b"")) +
                   crawled(b"response", b"urn:plain", b"HTTP/1.0 200 OK\nA: b\n\nx\r\n\r\ny", kind) +
                   crawled(b"revisit", b"urn:r", http, kind, b"WARC-Refers-To: <urn:big>", sha1_field(big)))
    rows = warc.read_archives(spark, folder, chunk_bytes=65_536).collect()
    payload = lambda name: b"".join(r.data for r in rows if r.record_id == name)
    last = {r.record_id: r for r in rows if r.is_last}
    assert list(last) == ["urn:i", "urn:q", "urn:big", "urn:none", "urn:plain", "urn:r"]
    assert max(len(r.data or b"") for r in rows) == 65_536
    assert payload("urn:big") == big and last["urn:big"].payload_bytes == len(big)
    assert last["urn:big"].chunk == -(-len(big) // 65_536)
    assert last["urn:big"].http_header.startswith("HTTP/1.1 200 OK\r\nContent-Type")
    assert payload("urn:none") == payload("urn:q") == b"" and payload("urn:plain") == b"x\r\n\r\ny"
    assert (last["urn:r"].refers_to, last["urn:r"].payload_bytes) == ("urn:big", None)
    assert last["urn:r"].payload_digest == last["urn:big"].payload_digest


@pytest.mark.parametrize(("archive", "message"), [
    (crawled(b"resource", b"urn:a", b"abc", sha1_field(b"abd")), "has digest"),
    (gzip.compress(gzip.decompress(crawled(b"resource", b"urn:a", b"abcdef" * 9))[:-20]), "is cut off")],
    ids=["wrong digest", "cut off"])
def test_damaged_archives_are_an_error(spark, archive, message):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/a.warc.gz", "wb") as file:
        file.write(archive)
    with pytest.raises(Exception, match=message):
        warc.read_archives(spark, folder).collect()


def test_registered_archives_of_odd_pages(spark, tmp_path):
    rows = [(1, "u", "<p>x"), (1, "u", "<p>x"), (2, None, None), (3, "v", ""), (4, "v", "<p>x"), (5, "w", "ä" * 9)]
    schema = "page_id long, url string, html string, record_id string"
    pages = spark.createDataFrame([(*r, "own") for r in rows], schema)
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    found = sorted(tuple(r)[:2] + tuple(r)[3:5] for r in warc.archived_pages(spark, str(tmp_path)).collect())
    assert found == [(1, 4, "revisit", 4), (1, 4, "revisit", 4), (2, 0, "revisit", 3), (3, 0, "response", None),
                     (4, 4, "response", None), (5, 18, "response", None)]
    pages.limit(0).write.parquet(f"{tmp_path}/none/pages.parquet")
    assert warc.archived_pages(spark, f"{tmp_path}/none").count() == 0


@pytest.fixture(scope="module")
def page_model():
    return main_text.MainTextModel()


def test_held_out_blocks_are_told_apart(page_model):
    right = total = 0
    for page in sample_pages(150, seed=99):
        nodes = main_text.parse(page)
        keep = page_model._decode(nodes, page_model.trees.log_odds(main_text.features(nodes, page_model.tokens)))
        assert all(keep[n.parent] or not k for n, k in zip(nodes[1:], keep[1:], strict=True))
        right += sum(n.marked == k for n, k in zip(nodes, keep, strict=True) if n.text)
        total += sum(bool(n.text) for n in nodes)
    assert right >= 0.98 * total


def test_main_text_of_odd_pages(spark, page_model):
    page = ("<html><head><title>no</title></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav><article><h1>A &amp; B"
            "</h1><p>One  line\nof <b>bold<br>text.<p>Unclosed &eacute; paragraph with enough words.</article>"
            "<script>var x='<p>no</p>'</script><footer>Copyright</footer>")
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<<>< &")], "page_id long, html string")
    found = {r.page_id: r.main_text for r in main_text.with_main_text(pages, page_model).collect()}
    assert found[1] == "A & B\nOne line of bold text.\nUnclosed é paragraph with enough words."
    assert found[2] == found[3] == ""


def page_blocks(page):
    return ["".join(n.text).strip() for n in main_text.parse(page) if n.text]


@pytest.mark.parametrize(("page", "blocks"), [
    ("<div><div class=ad>Ad</div>Article text</div>", ["Ad", "Article text"]),
    ("<h2>Title</h2>Text", ["Title", "Text"]),
    ("<h2>Title</h2> <b>Bold</b> text<hr>more", ["Title", "Bold text", "more"]),
    ("<div><a href=/><p>Ad</a>Text</div>", ["Ad", "Text"])])
def test_text_after_a_block_is_a_block_of_its_own(page, blocks):
    assert page_blocks(page) == blocks


@pytest.mark.parametrize(("page", "blocks"), [
    ("<head><meta charset=utf-8><title>a <p> b</title><script>'<p>'</script><body><p>Text</p>", ["Text"]),
    ("<html><head><title>no</title><noscript><p>no</p></noscript><p>Text", ["Text"]),
    ("<head><link href=x>Text<p>More", ["Text", "More"]),
    ("<p>One <svg width='1'/>two</p><p>Three</p><svg><text>no</text></svg>four", ["One two", "Three", "four"]),
    ("<svg><path d='M0'/><p>Text</p>", ["Text"]),
    ("<svg><title>no</title><foreignObject><p>no</p></foreignObject><text>no</text></svg><p>Text", ["Text"])])
def test_hidden_elements_hide_only_their_own_content(page, blocks):
    assert page_blocks(page) == blocks


@pytest.mark.parametrize("block", [5, 16384])
def test_nearest_vectors_equal_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(nearest, "DATA_BLOCK", block)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", block)
    r = random.Random(1)
    centres = [[r.randint(-90, 90) for _ in range(6)] for _ in range(5)]
    vectors = {i: [x + r.randint(-3, 3) for x in centres[i % 5]] for i in range(200)}
    vectors |= {i: vectors[7] for i in range(200, 230)} | {230: [1], 231: [0] * 6}
    table = spark.createDataFrame([*vectors.items(), (999, None)], "vec_id long, vector array<long>")
    found = nearest.top_inner_products(table, F.col("vec_id") % 10 == 0, 4).collect()
    expected = []
    for q in (i for i in vectors if i % 10 == 0):
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:4])]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert nearest.top_inner_products(table.limit(0), F.lit(True), 4).count() == 0


def plain_search(text):
    """Each pattern as it is written down, without short cuts."""
    found = []
    for kind, pattern in enumerate((
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 14 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 10 <= len(digits) <= 15):
                found.append((kind, m.start(), m.end()))
    return sorted(found, key=lambda s: (s[1], s[0]))


def test_patterns_equal_a_plain_search():
    r = random.Random(1)
    for _ in range(20000):
        text = "".join(r.choice("a@.-+ (1234567890é%\n") for _ in range(r.randint(0, 40)))
        assert personal_data.pattern_spans(text) == plain_search(text), text


@pytest.fixture(scope="module")
def network():
    return personal_data.SpanNetwork().fit()


@pytest.mark.parametrize("address", [
    "jane [at] some-long-institute-name [dot] edu", "ann [at] mail.long-company-name.example.com",
    "a-long-name.with.many.parts (at) department-of-applied-sciences (dot) some-long-institute-name (dot) edu"])
def test_long_disguised_addresses_are_found_whole_at_any_place(network, address):
    texts = ["x" * i + f" please write to our office, {address}. We reply soon to all letters" for i in range(48)]
    for text, (_, spans) in zip(texts, personal_data.all_spans(texts, network), strict=True):
        assert [text[a:b] for _, a, b in spans] == [address]


def test_network_finds_other_spellings(spark, network):
    found = missed = false = 0
    for (text, spans), (base, both) in zip(
            lines := sample_lines(200, 400, seed=77), personal_data.all_spans([t for t, _ in lines], network), strict=True):
        assert set(base) <= set(both)
        inner = {s for s in spans if s[1] > 0 and s[2] < 400}
        found, missed = found + len(set(both) & inner), missed + len(inner - set(both))
        false += sum(not any(s[1] < b and a < s[2] for _, a, b in spans) for s in both)
    assert found >= 0.9 * (found + missed) and false <= 0.02 * found
    docs = spark.createDataFrame([(1, "x" * 500 + " write to ann.lee@mail.example.com now"), (2, None), (3, "")],
                                 "doc_id long, text string")
    rows = {r.doc_id: r.personal_data for r in personal_data.with_personal_data(docs, network).collect()}
    assert [tuple(s) for s in rows[1]] == [("email", 510, 534, True)] and rows[2] == rows[3] == []


def test_personal_data_digests_follow_from_the_texts(spark, tmp_path):
    texts = ["call +1 (559) 555-3817 or ann@mail.example.com from 10.0.0.1", None, "card 4111 1111 1111 1111", "none 2024"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in personal_data.document_personal_data(spark, str(tmp_path)).collect():
        spans = plain_search(texts[row.doc_id] or "")
        listed = ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for k, a, b in spans)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(row.spans.split(","))
        assert [row[f"n_{k}"] for k in personal_data.KINDS] == [sum(s[0] == i for s in spans) for i in range(4)]
