"""Packing documents into training sequences of balanced attention cost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cdrflow.llm.batches import map_rows
from cdrflow.llm.tokens import load_encoder

SEQUENCE_TOKENS = 1024
END_ID = 0
# Tokens that are packed together, held in a task's memory at 4 bytes each.
WINDOW_TOKENS = 1 << 22
# A piece of n tokens costs n * LINEAR + n * n: attention within the piece
# grows with its square, everything else with its length.
LINEAR = 2048

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def assign(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> Iterator[tuple[int, int, int, int, int]]:
    """Place documents of the given lengths: ``document, start, length, sequence, offset`` of each piece.

    Whole sequences are first cut from the front of long documents.  What is
    left of each document is placed in descending order of length, in the
    sequence of the lowest cost so far that has room for it.  Where none has,
    the piece is cut to fill the cheapest ones.  There are as few sequences as
    the tokens need, so padding is less than one sequence altogether.
    """
    sequence, rests = 0, []
    for document, length in enumerate(lengths):
        for start in range(0, length - capacity + 1, capacity):
            yield document, start, capacity, sequence, 0
            sequence += 1
        if length % capacity:
            rests.append((length % capacity, document))
    rests.sort(key=lambda rest: (-rest[0], rest[1]))
    n = -(-sum(length for length, _ in rests) // capacity)
    cost, room = np.zeros(n), np.full(n, capacity)
    for length, document in rests:
        start = lengths[document] - length
        while length:
            fits = room >= length
            open_to = fits if fits.any() else room > 0
            chosen = int(np.where(open_to, cost, np.inf).argmin())
            part = min(length, int(room[chosen]))
            yield document, start, part, sequence + chosen, capacity - int(room[chosen])
            cost[chosen] += part * (LINEAR + part)
            room[chosen] -= part
            start, length = start + part, length - part


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    window_tokens: int = WINDOW_TOKENS,
) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most ``capacity`` tokens.

    One row per piece: the document, the number of its ids before the piece,
    the piece's length and ids (little-endian 32-bit), the document's ids in
    all (with the closing ``end_id``), the sequence and the place in it.

    Each partition is packed by itself in windows of ``window_tokens``, with no
    shuffle; a sequence never spans two partitions, and a window leaves less
    than one sequence of padding.  Null and empty texts hold ``end_id`` alone.
    Rows with a repeated or null ``doc_id`` are packed like any other.
    """

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = load_encoder(tokenizer_path)
        base = TaskContext.get().partitionId() << 36
        held, size = [], 0

        def packed() -> Iterator[tuple]:
            nonlocal base
            last = base
            for i, start, length, sequence, offset in assign([len(ids) for _, ids in held], capacity):
                doc_id, ids = held[i]
                last = max(last, base + sequence + 1)
                yield doc_id, start, length, ids[start : start + length].tobytes(), len(ids), base + sequence, offset
            base = last

        for doc_id, text in rows:
            ids = np.append(encoder.encode(text), np.uint32(end_id)).astype("<u4", copy=False)
            held.append((doc_id, ids))
            size += len(ids)
            if size >= window_tokens:
                yield from packed()
                held, size = [], 0
        yield from packed()

    return map_rows(docs.select("doc_id", "text"), run, PIECES)
