"""Finding benchmark items inside documents by MinHash containment."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrflow.llm.batches import keep_texts, map_rows
from cdrflow.llm.words import run_hashes, split_words

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# Characters of benchmark items that one pass over the documents looks for.
BLOCK_CHARS = 4_000_000


def _shingles(words: list[bytes], n: int) -> list[bytes]:
    return [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]


class ItemIndex:
    """MinHash signatures of benchmark items, partitioned by the items' size.

    An item of q distinct shingles that a document contains to the share t
    misses at most q - ceil(t * q) of them.  So of any one more than that, the
    document has at least one.  The signature is that many of the item's
    smallest hashes: its length follows from the size class of the item, not
    from the length of the document, and no contained item is missed.
    """

    def __init__(self, items: list[tuple[int, str]], shingle_words: int, containment: float):
        self.n, self.containment, self.shingles = shingle_words, containment, {}
        self.ids = [item_id for item_id, _ in items]
        classes: dict[int, list[tuple[int, np.ndarray]]] = {}
        short: dict[int, list[tuple[int, str]]] = {}
        for row, (item_id, text) in enumerate(items):
            words = split_words(text, lower=True)
            if 0 < len(words) < shingle_words:
                short.setdefault(len(words), []).append((item_id, text))
            elif words:
                self.shingles[row] = frozenset(_shingles(words, shingle_words))
                hashes = np.unique(run_hashes(words, shingle_words))
                classes.setdefault(len(hashes), []).append((row, hashes))
        # An item with fewer words than a shingle is one shingle of all its words.
        self.short = [ItemIndex(group, length, containment) for length, group in short.items()]
        signatures = []
        for q, members in classes.items():
            k = q - math.ceil(containment * q - 1e-9) + 1
            signatures += [(int(h), row) for row, hashes in members for h in hashes[:k]]
        signatures.sort()
        self.hashes = np.array([h for h, _ in signatures], dtype=np.uint64)
        self.rows = [row for _, row in signatures]
        self.seen = np.zeros(1 << 20, dtype=bool)
        self.seen[self.hashes >> np.uint64(44)] = True

    def contained(self, text: str | None) -> list[tuple[int, float]]:
        """Items in a text with the share of their shingles that it has, checked on the words themselves."""
        words = split_words(text, lower=True)
        shares: dict[int, float] = {}
        for index in (self, *self.short):
            for item_id, share in index._shares(words):
                shares[item_id] = max(share, shares.get(item_id, 0))
        return list(shares.items())

    def _shares(self, words: list[bytes]) -> Iterator[tuple[int, float]]:
        hashes = run_hashes(words, self.n)
        hashes = np.unique(hashes[self.seen[hashes >> np.uint64(44)]])
        low, high = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, side="right")
        candidates = sorted({self.rows[i] for a, b in zip(low, high) for i in range(a, b)})
        present = set(_shingles(words, self.n)) if candidates else set()
        for row in candidates:
            share = len(self.shingles[row] & present) / len(self.shingles[row])
            if share >= self.containment - 1e-9:
                yield self.ids[row], share


def _blocks(benchmark: DataFrame, shingle_words: int, containment: float, block_chars: int) -> Iterator[ItemIndex]:
    """Indexes of the whole benchmark, each over about ``block_chars`` of it."""
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-chars // block_chars)
    for block in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n)) == block).orderBy("item_id", "text").collect()
        yield ItemIndex([tuple(row) for row in rows], shingle_words, containment)


def find_items(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    containment: float = CONTAINMENT,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``doc_id, item_id, containment``: every benchmark item that a document contains.

    An item is contained if the document has at least the share
    ``containment`` of its distinct word shingles; A-Z count as a-z.  Documents
    are only scanned, once for each block of the benchmark, and never
    shuffled, and texts of any length are read whole.  An item with fewer words
    than a shingle is one shingle of all its words.  Null and empty items are
    not looked for; null and empty documents contain nothing.  Each text of a
    repeated ``item_id`` is looked for by itself; the highest share counts.
    """
    found = None
    for index in _blocks(benchmark, shingle_words, containment, block_chars):

        def run(rows: Iterator[tuple], index: ItemIndex = index) -> Iterator[tuple]:
            return ((doc_id, item, share) for doc_id, text in rows for item, share in index.contained(text))

        part = map_rows(docs.select("doc_id", "text"), run, "doc_id long, item_id long, containment double")
        found = part if found is None else found.union(part)
    return found if found is not None else docs.sparkSession.createDataFrame([], "doc_id long, item_id long, containment double")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    containment: float = CONTAINMENT,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """The documents, in their own columns, that contain no benchmark item (see ``find_items``)."""
    for index in _blocks(benchmark, shingle_words, containment, block_chars):
        docs = keep_texts(docs, lambda texts, index=index: [not index.contained(text) for text in texts])
    return docs
