import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cdrflow.llm import language_model as lm

TEXTS = ["a b a b c a a b", "a b c c a b", None, "", "C a  b\tb"]


def words_of(text):
    return [*(text or "").lower().split(), ""]


def plain_probability(counts, total, kinds, history, word):
    """Log10 probability of a word after a history, straight from the counts of word tuples."""
    n = counts[(word,)]
    p = (n - lm.DISCOUNT) / total if n else lm.DISCOUNT * kinds / total
    for length in range(1, len(history) + 1):
        before = tuple(history[-length:])
        p = (counts[(*before, word)] + lm.STRENGTH * p) / (counts[before] + lm.STRENGTH)
    return math.log10(p)


def ngram_counts(texts):
    return Counter(tuple(w[i : i + n]) for w in map(words_of, texts) for n in (1, 2, 3) for i in range(len(w) - n + 1))


def test_the_probabilities_after_every_history_sum_to_one():
    counts = ngram_counts(TEXTS)
    single = {key[0]: n for key, n in counts.items() if len(key) == 1}
    total, kinds = sum(single.values()), len(single)
    for history in ([], ["a"], ["a", "b"], ["c", "c"], ["b", "new"]):
        after = [10 ** plain_probability(counts, total, kinds, history, w) for w in (*single, "new")]
        assert sum(after) == pytest.approx(1)


@pytest.mark.parametrize("batch_bytes", [10, 1000])
def test_scores_and_counts_of_small_texts(spark, batch_bytes):
    docs = spark.createDataFrame(list(enumerate([*TEXTS, "a zz", "b new a b c"])) + [(None, "a")], "doc_id long, text string")
    rows = {row.doc_id: row for row in lm.score_texts(docs, F.col("doc_id") < 5, batch_bytes=batch_bytes).collect()}
    counts = ngram_counts(TEXTS)
    single = {key[0]: n for key, n in counts.items() if len(key) == 1}
    total, kinds = sum(single.values()), len(single)
    assert len(rows) == 8
    for doc_id, text in docs.collect():
        words = words_of(text)
        row = rows[doc_id]
        assert (row.n_tokens, row.train_tokens) == (len(words), total)
        assert row.n_known == sum(word in single for word in words)
        assert row.base_score == pytest.approx(sum(math.log10((single.get(w, 0) + 1) / (total + kinds + 1)) for w in words))
        expected = sum(plain_probability(counts, total, kinds, words[max(0, i - 2) : i], w) for i, w in enumerate(words))
        assert row.score == pytest.approx(expected)


def test_counts_survive_packing_and_keys_grow_with_the_corpus():
    values = np.array([0, 1, 255, 256, 1 << 40, (1 << 64) - 1] * 30_000, np.uint64)
    for part in (values, values[:1], values[:0]):
        assert (lm._unpacked(lm._packed(part)) == part).all()
    assert [lm.key_bits(n) for n in (0, 1 << 29, 1 << 46, 1 << 60)] == [32, 46, 63, 64]
    words = np.random.default_rng(1).integers(2, 1 << 63, 1000, np.uint64)
    for (whole, _), (short, _) in zip(lm.ngrams(words, 3), lm.ngrams(words, 3, bits=40)):
        assert len(set(short.tolist())) == len(whole)


def test_no_training_texts_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = lm.score_texts(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0, 0)
    assert lm.score_texts(docs.where("false"), F.lit(True)).count() == 0


def test_words_are_hashed_alike_wherever_they_lie():
    text = "Ab\x0bc d  ab é\n" * 3
    hashes = lm.word_hashes(text)
    words = text.encode().lower().split()
    assert len(hashes) == len(words) == 12
    assert len(np.unique(hashes)) == len(set(words))
    assert (hashes[:4] == hashes[4:8]).all()


def test_the_model_predicts_unseen_texts_better_than_single_words(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = lm.score_texts(docs, ~held_out).where(held_out).agg(F.sum("score"), F.sum("base_score")).first()
    assert scores[0] > scores[1]
