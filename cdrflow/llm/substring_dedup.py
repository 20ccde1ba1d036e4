"""Removing passages that other documents, or earlier parts of a document, already have.

A passage is a window of consecutive words.  Two copies of a window have the
same hashes everywhere inside, so they also agree on the smallest hash of a few
words in it, the window's anchor.  Only windows whose anchor occurs more than
once can be copies, and only those are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdrflow.llm.batches import map_rows
from cdrflow.llm.words import run_hashes, split_words
from cdrflow.workspace import materialize

WINDOW_WORDS = 20
ANCHOR_WORDS = 5
# Windows that a task compares by itself before others see them.
HELD_WINDOWS = 1_500_000


def window_anchors(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each window, and the hashes that anchors are chosen from.

    An anchor is the smallest hash of ANCHOR_WORDS consecutive words in the window.
    """
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    size = min(ANCHOR_WORDS, window)
    hashes = least = run_hashes(words, size).view(np.int64)
    span, covered = window - size + 1, 1
    while covered < span:
        step = min(covered, span - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return least, hashes


def _versions(docs: DataFrame) -> DataFrame:
    """``doc_id, version, text``: the version tells different texts of one ``doc_id`` apart, and is 0 elsewhere."""
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    ids = docs.groupBy("doc_id").agg(F.min(text).alias("low"), F.max(text).alias("high")).where("low <> high")
    ids = materialize(ids.select("doc_id", F.lit(True).alias("several")), "repeated-ids")
    if ids.isEmpty():
        return docs.select("doc_id", F.lit(0).cast("long").alias("version"), "text")
    version = F.when(F.col("several"), text).otherwise(F.lit(0)).alias("version")
    return docs.join(ids, "doc_id", "left").select("doc_id", version, "text")


def _anchors(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id, version, anchor, n``: the anchors in each document and the number of places that have them."""

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, version, text in rows:
            anchors, hashes = window_anchors(split_words(text), window)
            places, n = np.unique(hashes[np.isin(hashes, anchors)], return_counts=True)
            yield from zip(repeat(doc_id), repeat(version), places.tolist(), n.tolist())

    return map_rows(docs, run, "doc_id long, version long, anchor long, n long")


def _stretches(doc_ids: np.ndarray, versions: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places and lengths of runs of consecutive starts in one document."""
    other = (doc_ids[1:] != doc_ids[:-1]) | (versions[1:] != versions[:-1])
    new = np.flatnonzero(np.append(True, other | (starts[1:] != starts[:-1] + 1)))
    return new, np.diff(np.append(new, len(starts)))


def _compare(held: list[tuple[int, int, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Windows of some documents: those with an earlier copy among them, as stretches, and all others."""
    if not held:
        return
    sizes = [len(part[2]) for part in held]
    doc_ids, versions = (np.repeat(np.array([part[i] for part in held], np.int64), sizes) for i in (0, 1))
    starts, hashes = (np.concatenate([part[i] for part in held]) for i in (2, 3))
    order = np.lexsort((starts, versions, doc_ids, hashes))
    new = np.append(True, hashes[order][1:] != hashes[order][:-1])
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = np.empty(len(order), bool)
    later[order] = np.any([x[first] != x[order] for x in (doc_ids, versions, starts)], axis=0)
    if later.any():
        at, n = _stretches(doc_ids[later], versions[later], starts[later])
        # Nothing is left to compare: a key of their own spreads them evenly.
        keys = doc_ids[later][at] * 1_000_003 + starts[later][at]
        yield _windows(doc_ids[later][at], versions[later][at], starts[later][at], n, keys, True)
    alone = doc_ids[~later], versions[~later], starts[~later]
    yield _windows(*alone, np.ones(len(alone[0])), hashes[~later].view(np.int64), False)


def _windows(
    doc_ids: np.ndarray, versions: np.ndarray, starts: np.ndarray, n: np.ndarray, keys: np.ndarray, copied: bool
) -> pa.RecordBatch:
    columns = doc_ids, versions, starts.astype(np.int32), n.astype(np.int32), keys, np.full(len(keys), copied)
    names = ["doc_id", "version", "start", "n", "key", "copied"]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS, held_windows: int = HELD_WINDOWS) -> DataFrame:
    """``doc_id, version, start, n``: stretches of ``n`` windows, from word ``start`` on, that all have an earlier copy.

    Earlier is a smaller ``doc_id``, then a smaller ``version`` of it, then a smaller start.
    Each task first settles the copies among its own documents, so that a
    passage of very many documents reaches the shuffle once per task.
    """
    anchors = _anchors(docs, window)
    several = anchors.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    marked = anchors.join(several, "anchor", "left_semi").groupBy("doc_id", "version")
    marked = marked.agg(F.collect_set("anchor").alias("anchors"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for doc_id, version, text, anchors in zip(*(column.to_pylist() for column in batch.columns)):
                words = split_words(text)
                starts = np.flatnonzero(np.isin(window_anchors(words, window)[0], np.array(anchors, np.int64)))
                held.append((doc_id, version, starts, run_hashes(words, window)[starts]))
                size += len(starts)
                if size >= held_windows:
                    yield from _compare(held)
                    held, size = [], 0
        yield from _compare(held)

    found = (
        docs.join(marked, ["doc_id", "version"])
        .select("doc_id", "version", "text", "anchors")
        .mapInArrow(run, "doc_id long, version long, start int, n int, key long, copied boolean")
    )
    # Equal rows of one document rank equally, so they aren't copies of each other.
    place = F.rank().over(Window.partitionBy("key", "copied").orderBy("doc_id", "version", "start"))
    return found.withColumn("place", place).where("copied OR place > 1").select("doc_id", "version", "start", "n")


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, held_windows: int = HELD_WINDOWS) -> DataFrame:
    """Remove every word in a window that also starts earlier: ``doc_id, n_words, n_removed, kept``.

    ``kept`` is what is left, its words joined by single spaces.  Windows are
    judged on the input, not on what is left of it.  Null texts have no words,
    and texts shorter than a window stay whole.  Documents without ``doc_id``
    have no place in the order and are left out; equal rows give equal rows.
    Different texts of one ``doc_id`` are documents of their own.
    """
    docs = _versions(docs.where("doc_id IS NOT NULL").select("doc_id", "text"))
    stretches = repeated_windows(docs, window, held_windows).groupBy("doc_id", "version")
    removed = stretches.agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("lengths"))

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, starts, lengths in rows:
            words = split_words(text)
            edges = np.zeros(len(words) + 1, np.int64)
            if starts:
                np.add.at(edges, starts, 1)
                np.add.at(edges, np.array(starts) + np.array(lengths) + window - 1, -1)
            keep = edges.cumsum()[:-1] == 0
            kept = b" ".join(word for word, stays in zip(words, keep.tolist()) if stays)
            yield doc_id, len(words), len(words) - int(keep.sum()), kept.decode("utf-8", "surrogatepass")

    joined = docs.join(removed, ["doc_id", "version"], "left").select("doc_id", "text", "starts", "lengths")
    return map_rows(joined, run, "doc_id long, n_words long, n_removed long, kept string")

