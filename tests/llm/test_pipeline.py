"""The corpus pipeline on a small corpus made up for the test."""

import os
import random

import pytest

import corpus_pipeline
from cdrflow.llm import tokens
from cdrflow.workspace import new_folder

BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(BPE), reason="TOKENIZER_DIR names no tokenizers")


def test_each_stage_drops_what_it_should_and_nothing_else(spark):
    random.seed(9)
    vocabulary = [f"word{i}" for i in range(3000)]
    good = {i: " ".join(random.choices(vocabulary, k=300)) + "." for i in range(60)}
    bad = {i: " ".join(random.choices(["$$%", "@@#", "A1!", "]]["], k=120)) for i in range(100, 160)}
    question = " ".join(random.choices(vocabulary, k=20))
    extra = {
        70: good[0],  # a copy; the larger id stays
        71: good[1].replace(".", " extra."),  # nearly a copy; the smaller id stays
        72: f"{good[2][:200]} {question} {good[3][:900]}",
    }
    rows = [(i, text, "u") for i, text in {**good, **bad, **extra}.items()]
    folder = new_folder(spark, "tables")
    for name, table, schema in (
        ("documents", rows, "doc_id long, text string, `meta.url` string"),
        ("labels", [(i, int(i < 100)) for i in [*good, *bad]], "doc_id long, quality int"),
        ("benchmark", [(1, question), (2, None)], "item_id long, text string"),
    ):
        spark.createDataFrame(table, schema).write.parquet(f"{folder}/{name}.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {piece.doc_id for piece in pieces} == {70, *range(1, 60)}
    encoder = tokens.TextEncoder(BPE)
    for doc_id in (1, 70):
        whole = b"".join(bytes(p.ids) for p in sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start))
        assert len(whole) == 4 * (len(encoder.encode(good.get(doc_id, good[0]))) + 1)


def test_empty_documents(spark):
    folder = new_folder(spark, "tables")
    for name, schema in (
        ("documents", "doc_id long, text string, lang string"),
        ("labels", "doc_id long, quality int"),
        ("benchmark", "item_id long, text string"),
    ):
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
