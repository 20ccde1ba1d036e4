"""Scoring texts with an n-gram model that interpolates the counts of all lengths.

The model has every n-gram of the texts that it learns from, so it grows with
the corpus and is never in one place.  Texts are grouped into batches.  A batch
asks for its own n-grams, which are counted over all batches, and scores all of
its words together, one n-gram length after the other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdrflow.llm.words import mix, word_hashes

ORDER = 3
DISCOUNT = 0.5
# How many words after a history the shorter history's prediction is worth.
STRENGTH = 200.0
# Text whose n-grams are looked up together.
BATCH_BYTES = 16_000_000
# Of the n-grams that the texts do not have, at most one in 2 ** SPARE_BITS is taken for another one.
SPARE_BITS = 16
# The token after the last word of a text.
END = np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def tokens(text: str | None) -> np.ndarray:
    """Hashes of a text's words, and the end."""
    return np.append(word_hashes(text), END)


def key_bits(total: int) -> int:
    """Bits that tell the n-grams of ``total`` tokens apart; a larger corpus takes longer keys."""
    return min(64, max(32, total.bit_length() + SPARE_BITS))


def ngrams(words: np.ndarray, order: int, bits: int = 64) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``order``, a key of the n-gram that starts at each word.

    Keys are the first ``bits`` of a 64-bit hash, with zeros after them; single
    words keep all 64.  Texts lie one after the other; the second array tells
    which n-grams stay within one.
    """
    keys, inside = words, np.ones(len(words), bool)
    yield keys, inside
    cut = np.uint64(64 - bits)
    for length in range(1, order):
        inside = inside[:-1] & (words[length - 1 : -1] != END)
        keys = mix(mix(keys[:-1] + np.uint64(length)) * _STEP + words[length:])
        yield keys >> cut << cut, inside


def traverse(counts: list[np.ndarray], inside: list[np.ndarray], total: int, kinds: int) -> np.ndarray:
    """Log10 probability of each word after the words before it.

    A word seen ``n`` times after a history that was seen ``h`` times has the
    probability (n + STRENGTH * p) / (h + STRENGTH), where p is its probability
    after the history without its first word.  After an unseen history that is
    p itself.  All words are taken from the shortest history to the longest.
    """
    # All unseen words share one place in the vocabulary.
    p = np.where(counts[0] > 0, (counts[0] - DISCOUNT) / max(total, 1), DISCOUNT * kinds / total if total else 1.0)
    for length in range(1, len(counts)):
        n, history = counts[length], counts[length - 1][:-1]
        p[length:] = np.where(inside[length], (n + STRENGTH * p[length:]) / (history + STRENGTH), p[length:])
    return np.log10(p)


def _packed(values: np.ndarray) -> bytes:
    """Small numbers take few bytes: equal bytes of all numbers lie together, and each such plane is coded by itself."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    coder = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    blocks = [coder.compress(plane.tobytes()) + coder.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK) for plane in planes]
    return b"".join(blocks) + coder.flush()


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _totals(texts: DataFrame) -> tuple[int, int]:
    """Number of tokens and of different tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [np.empty(0, np.uint64)], 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                held.append(tokens(text))
                size += len(held[-1])
            if size > 4_000_000:
                yield counted(held)
                held, size = [], 0
        if held:
            yield counted(held)

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        words, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    words = texts.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return tuple(x or 0 for x in words.agg(F.sum("n"), F.count("*")).first())


def score_texts(docs: DataFrame, learned: Column, order: int = ORDER, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Log10 probabilities of whole texts under a model of the rows for which ``learned`` is true.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.
    ``base_score`` is the add-one unigram estimate, ``score`` the n-gram
    model's.  Both give all unseen words one place in the vocabulary.

    A null text counts as empty and has the end token only; null and repeated
    ``doc_id`` are scored like any other row.  Without training texts every
    token is unknown.
    """
    rows = docs.select("doc_id", "text", F.coalesce(learned, F.lit(False)).alias("learned"))
    total, kinds = _totals(rows.where("learned"))
    base, bits = math.log10(total + kinds + 1), key_bits(total)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_batches = max(1, -(-size // batch_bytes))
    batch = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_batches))
    texts = rows.withColumn("batch", batch).repartition("batch")

    def ask(table: pa.Table) -> pa.Table:
        """The n-grams of a batch with their counts in it, cut into parts by length and key."""
        found = [tokens(text) for text in table["text"].to_pylist()]
        learning = np.repeat(table["learned"].to_numpy(), [len(words) for words in found])
        rows = []
        for length, (keys, inside) in enumerate(ngrams(np.concatenate(found), order, bits)):
            known = learning[: len(keys)]
            own, n = np.unique(keys[inside & known], return_counts=True)
            keys = np.unique(np.concatenate([own, keys[inside & ~known]]))
            counts = np.zeros(len(keys), np.uint64)
            counts[np.searchsorted(keys, own)] = n
            part = ((keys >> np.uint64(32)) * np.uint64(n_batches) >> np.uint64(32)).astype(np.int64)
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            for i, x, y in zip(starts, np.split(keys, starts[1:]), np.split(counts, starts[1:])):
                rows.append((length * n_batches + int(part[i]), _packed(np.diff(x, prepend=np.uint64(0))), _packed(y)))
        parts, keys, counts = zip(*rows)
        batch = pa.array([table["batch"][0].as_py()] * len(rows), pa.int64())
        blobs = {"keys": pa.array(keys, pa.binary()), "counts": pa.array(counts, pa.binary())}
        return pa.table({"batch": batch, "part": pa.array(parts, pa.int64()), **blobs})

    def add_up(table: pa.Table) -> pa.Table:
        """For each batch, the counts over all batches of the n-grams that it asked for, in their order."""
        keys = [np.cumsum(_unpacked(x), dtype=np.uint64) for x in table["keys"].to_pylist()]
        _, at = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(at, np.concatenate([_unpacked(x) for x in table["counts"].to_pylist()])).astype(np.uint64)
        answers = np.split(totals[at], np.cumsum([len(x) for x in keys])[:-1])
        counts = pa.array([_packed(x) for x in answers], pa.binary())
        return pa.table({"batch": table["batch"], "part": table["part"], "counts": counts})

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [tokens(text) for text in left["text"].to_pylist()]
        sizes = np.array([len(words) for words in found])
        answers = right.sort_by("part")
        lengths = answers["part"].to_numpy() // n_batches
        counts, within = [], []
        for length, (keys, inside) in enumerate(ngrams(np.concatenate(found), order, bits)):
            _, at = np.unique(keys[inside], return_inverse=True)
            totals = [_unpacked(x) for x in answers["counts"].filter(pa.array(lengths == length)).to_pylist()]
            counts.append(np.zeros(len(keys)))
            if totals:
                counts[-1][inside] = np.concatenate(totals)[at]
            within.append(inside)
        starts = np.cumsum(sizes) - sizes
        return pa.table({
            "doc_id": left["doc_id"].cast(pa.int64()),
            "n_tokens": pa.array(sizes, pa.int64()),
            "n_known": pa.array(np.add.reduceat(counts[0] > 0, starts, dtype=np.int64)),
            "train_tokens": pa.array([total] * len(sizes), pa.int64()),
            "base_score": pa.array(np.add.reduceat(np.log10(counts[0] + 1), starts) - sizes * base),
            "score": pa.array(np.add.reduceat(traverse(counts, within, total, kinds), starts)),
        })

    asked = texts.groupBy("batch").applyInArrow(ask, "batch long, part long, keys binary, counts binary")
    answered = asked.groupBy("part").applyInArrow(add_up, "batch long, part long, counts binary")
    return (
        texts.groupBy("batch")
        .cogroup(answered.groupBy("batch"))
        .applyInArrow(
            score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
        )
    )
