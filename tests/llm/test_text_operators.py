"""Operators that treat each text by itself."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from cdrflow.llm import decontamination, language, packing, quality, token_counts, tokens, warc, words

BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(BPE), reason="TOKENIZER_DIR names no tokenizers")
DOCS = "doc_id long, text string"


def test_equal_runs_have_equal_hashes_across_blocks(monkeypatch):
    monkeypatch.setattr(words, "BLOCK_BYTES", 50)
    text = [f"w{i % 7}".encode() for i in range(200)]
    hashes = words.run_hashes(text, 5)
    assert len(hashes) == 196 and len(set(hashes.tolist())) == 7
    assert (hashes[:-7] == hashes[7:]).all()
    assert len(words.run_hashes(text[:4], 5)) == 0


@needs_tokenizer
def test_ids_are_those_of_the_tokenizer():
    texts = ["a  b\n\n c", "don't <|endoftext|> I've", "é²½ ٣ 日本 \x1c z", " " * 9, "x" * 300, "", None]
    encoder, plain = tokens.TextEncoder(BPE), Tokenizer.from_file(BPE)
    for text in texts:
        assert encoder.encode(text).tolist() == plain.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("lengths", [[], [1], [8], [30, 8, 3, 3, 3, 7, 1], [5] * 40])
def test_packing_places_every_token_once_without_gaps(lengths):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for document, start, length, sequence, offset in packing.assign(lengths, 8):
        pieces[document].append((start, length))
        sequences[sequence].append((offset, length))
    for runs, ends in ((pieces, dict(enumerate(lengths))), (sequences, None)):
        for key, members in runs.items():
            at = 0
            for start, length in sorted(members):
                assert start == at and length > 0
                at += length
            assert at == ends[key] if ends else at <= 8
    assert len(sequences) == -(-sum(lengths) // 8) and len(pieces) == len(lengths)


@needs_tokenizer
def test_packed_documents_can_be_put_together_again(spark):
    texts = [(1, "some text " * 900), (2, None), (3, ""), (None, "no id"), (3, "again"), (4, "word")]
    rows = packing.pack(spark.createDataFrame(texts, DOCS).repartition(2), BPE, window_tokens=500).collect()
    encoder = tokens.TextEncoder(BPE)
    joined = b"".join(bytes(r.ids) for r in sorted((r for r in rows if r.doc_id == 1), key=lambda r: r.start))
    assert np.frombuffer(joined, "<u4").tolist() == [*encoder.encode(texts[0][1]).tolist(), 0]
    assert sum(r.length for r in rows) == sum(len(encoder.encode(text)) + 1 for _, text in texts)


def test_items_are_found_by_exact_containment(spark):
    random.seed(1)
    item = [f"i{n}" for n in range(25)]
    noise = [f"n{n}" for n in range(500)]
    damaged = item[:12] + ["other"] + item[13:]  # 5 of 21 shingles are gone
    texts = [(1, noise + item + noise), (2, noise + damaged), (3, item[:23]), (4, item[:20]), (5, [])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts] + [(6, None), (None, " ".join(item).upper())], DOCS)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "not in any"), (3, None), (4, " ".join(noise[:9]))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in decontamination.find_items(docs, benchmark, block_chars=60).collect()}
    assert found == {(1, 1): 1, (3, 1): pytest.approx(19 / 21), (None, 1): 1, (1, 4): 1, (2, 4): 1}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {4, 5, 6}
    assert decontamination.find_items(docs, benchmark.where("false")).count() == 0


def test_each_text_of_a_repeated_item_is_looked_for_by_itself(spark):
    one, other = (" ".join(f"{kind}{n}" for n in range(25)) for kind in "ab")
    docs = spark.createDataFrame([(1, one), (2, f"{other} and more"), (3, f"{one} {other}"), (4, one[:40])], DOCS)
    benchmark = spark.createDataFrame([(7, one), (7, other), (7, other)], "item_id long, text string")
    assert sorted(map(tuple, decontamination.find_items(docs, benchmark).collect())) == [(1, 7, 1), (2, 7, 1), (3, 7, 1)]
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()] == [4]


def test_quality_is_learned_from_labels(spark):
    random.seed(2)
    good = [" ".join(random.choices("the of and some words here".split(), k=40)) + "." for _ in range(60)]
    bad = [" ".join(random.choices("A$$ B%% C## D@@".split(), k=40)) for _ in range(60)]
    docs = spark.createDataFrame([*enumerate(good + bad), (500, None), (501, ""), (None, "x")], DOCS)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)] + [(1, None), (None, 1)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert all((scores[i] > 0.5) == (i < 60) for i in range(120)) and len(scores) == 123
    assert all(0 <= score <= 1 for score in scores.values())
    assert quality.keep_good(docs, model).where("doc_id BETWEEN 60 AND 119").count() == 0
    unlearned = quality.fit_quality(docs, labels.where("false"))
    assert {r.score for r in quality.score_quality(docs, unlearned).collect()} == {0.5}


def test_languages_within_and_between_families(spark):
    random.seed(4)
    parts = {"de": "ung keit sch ein", "en": "th ing wh ly", "fr": "eau oi que ment", "es": "ción ll que ado", "xx": "zz yy ww vv"}
    rows = []
    for code, syllables in parts.items():
        for _ in range(40):
            text = " ".join("".join(random.choices(syllables.split(), k=3)) for _ in range(30))
            rows.append((len(rows), text, code))
    docs = spark.createDataFrame([*rows, (900, None, "de"), (901, "12 !", "en"), (902, "thing", None)], DOCS + ", lang string")
    model = language.fit_languages(docs.where("doc_id % 2 = 0"))
    found = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert all(found[i].lang_pred == code for i, _, code in rows)
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[902].lang_pred == "en"
    nothing = language.fit_languages(docs.where("false"))
    assert {r.lang_pred for r in language.identify_languages(docs, nothing).collect()} == {"und"}


def test_every_language_is_learned_however_many_there_are(spark):
    random.seed(5)
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = []
    for n in range(130):
        syllables = ["".join(random.choices(letters, k=3)) for _ in range(6)]
        for _ in range(8 if n < 100 else 4):
            rows.append((len(rows), " ".join("".join(random.choices(syllables, k=2)) for _ in range(40)), f"made-up {n}"))
    docs = spark.createDataFrame(rows, DOCS + ", lang string")
    model = language.fit_languages(docs.where("doc_id % 2 = 0"), training_rows=100)
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, model).collect()}
    assert [found[i] for i, _, _ in rows] == [code for _, _, code in rows]


def test_piece_counts_equal_those_of_a_unigram_tokenizer():
    random.seed(6)
    vocabulary = {"▁": -3.0, "a": -4.0, "b": -4.0, "ab": -8.0, "▁a": -7.0, "ba": -5.0, "aba": -9.0, "▁▁": -5.0, "bab": -8.0}
    for extra in ({}, {"a▁b": -6.0}):  # a piece across words forbids counting word by word
        pieces = vocabulary | extra
        reference = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces.items()], 0, False))
        counter = token_counts.UnigramCounter(pieces)
        for _ in range(300):
            text = "".join(random.choices("aabb ", k=random.randrange(1, 30)))
            assert counter.count(text) == len(reference.encode("▁" + text.replace(" ", "▁")).ids)
    assert token_counts.UnigramCounter(vocabulary).count("aé\n") == 2 + 2 + 1 - 1
    assert counter.count(None) == counter.count("") == 0


def test_archives_give_the_pages_back(spark):
    html = [f"<p>page {i % 50} of some length</p>" * 20 for i in range(80)] + [None, "", "é\r\n\r\nWARC/1.1"]
    rows = [(i, None if i % 9 == 0 else f"http://example.com/{i}?a=%20 b\n", text) for i, text in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.archive_pages(pages).collect()}
    first = {}
    for page_id, url, text in rows:
        payload, row = (text or "").encode(), found[page_id]
        of = first.setdefault(payload, page_id)
        assert (row.url, row.payload_bytes, row.payload_digest) == (url, len(payload), warc.payload_digest(payload))
        assert (row.record_type, row.refers_to) == (("response", None) if of == page_id else ("revisit", of))
        assert row.payload is None if of != page_id else bytes(row.payload) == payload
    assert len(found) == len(rows) and warc.archive_pages(pages.where("false")).count() == 0


def test_damaged_archives_are_refused():
    archive = warc.encode_archive([warc.encode_record(i, "u", b"text %d" % i * 50, None) for i in range(40)])
    assert len(list(warc.decode_archive(archive))) == 40
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.decode_archive(archive[:-3]))
    record = warc.encode_record(1, None, b"payload", None)
    with pytest.raises(ValueError, match="content is not"):
        warc.decode_record(record.replace(b"\npayload", b"\nPayload"))
    with pytest.raises(ValueError, match="length"):
        warc.decode_record(record + b"x")


def test_records_of_ordinary_archives():
    def record(kind, block, more=""):  # made up, as crawlers write them
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{kind}>\r\n{more}Content-Length: {len(block)}\r\n\r\n"
        return head.encode() + block + b"\r\n\r\n"

    http = "Content-Type: application/http\r\n"
    digest = f"WARC-Payload-Digest: sha1:{warc.payload_digest(b'body')}\r\n"
    info, request, response, chunked, revisit = map(
        warc.decode_record,
        [
            record("warcinfo", b"software: x\r\n"),
            record("request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", http),
            record("response", b"HTTP/1.1 200 OK\r\n\r\nbody", http + digest + "WARC-Target-URI: http://a/\r\n"),
            record("response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Length: 9\r\n\r\nbody", http),
            record("revisit", b"HTTP/1.1 200 OK\r\nContent-Length: 4\r\n\r\n", http + digest + "WARC-Refers-To: <urn:uuid:r>\r\n"),
        ],
    )
    assert info[:5] == ("<urn:uuid:warcinfo>", None, "warcinfo", None, 13) and info[6] == b"software: x\r\n"
    assert request[2:5] == ("request", None, 0)
    assert response == ("<urn:uuid:response>", "http://a/", "response", None, 4, warc.payload_digest(b"body"), b"body")
    assert chunked[6] == b"body" and revisit[3:] == ("<urn:uuid:r>", 4, warc.payload_digest(b"body"), None)
    for damaged in (
        record("response", b"HTTP/1.1 200 OK\r\n\r\nbodY", http + digest),
        record("response", b"HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\nbody", http),
        record("warcinfo", b"x")[:-1],
        record("response", b"no header", http),
    ):
        with pytest.raises(ValueError):
            warc.decode_record(damaged)


def test_short_items_are_found_as_a_whole(spark):
    docs = spark.createDataFrame([(1, "so What is the answer then"), (2, "what is an answer"), (3, "what is the")], DOCS)
    benchmark = spark.createDataFrame([(1, "what is the answer"), (2, " "), (3, "an")], "item_id long, text string")
    assert sorted(map(tuple, decontamination.find_items(docs, benchmark).collect())) == [(1, 1, 1), (2, 3, 1)]


def test_null_and_repeated_pages(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (2, None, None), (None, "b", "x"), (3, "c", "long " * 400_000)]
    pages = spark.createDataFrame([(*row, 7) for row in rows], "page_id long, url string, html string, payload int")
    found = sorted((r.page_id, r.payload_bytes, r.record_type) for r in warc.archive_pages(pages).collect())
    assert found == [(1, 1, "response"), (1, 1, "response"), (2, 0, "response"), (3, 2_000_000, "response")]


def test_counts_of_a_table(spark):
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    rows = [(1, "some words"), (1, "some words"), (2, None), (3, ""), (None, "some words"), (4, "some words " * 30_000)]
    docs = spark.createDataFrame([(*row, 7) for row in rows], f"{DOCS}, n_tokens int")
    found = sorted(((r[0], r[1]) for r in token_counts.count_tokens(docs, path).collect()), key=str)
    one = dict(found)[1]
    assert one > 0 and found.count((1, one)) == 2 and (None, one) in found and (2, 0) in found and (3, 0) in found
    assert dict(found)[4] >= 30_000
    assert token_counts.count_tokens(docs.where("false"), path).count() == 0
