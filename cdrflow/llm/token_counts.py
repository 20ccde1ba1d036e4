"""Token counts of unigram tokenizers without producing the tokens."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from heapq import merge
from operator import itemgetter

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame

from cdrflow.llm.batches import map_rows

SPACE = "▁"
# An unknown character scores this much below the lowest piece.
UNKNOWN_PENALTY = 10.0
KEPT_SEGMENTS = 300_000


class UnigramCounter:
    """Counts the pieces of the best segmentation under a unigram vocabulary.

    An Aho-Corasick automaton finds all pieces in a text in one pass.  For
    each end of a piece, the best score so far and the number of pieces that
    it takes are carried on, and nothing else.  On equal scores the path whose
    last piece starts first stays, as tokenizers do it.  A character that is
    not a piece by itself may stand alone as its UTF-8 bytes.
    """

    def __init__(self, pieces: dict[str, float]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score, 1))
        self.automaton.make_automaton()
        self.single = {piece for piece in pieces if len(piece) == 1}
        self.unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        # Where no piece has a space after another character, no piece crosses
        # the start of a word, and words can be counted one by one.
        crossing = any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self.segments = re.compile("(?s).+" if crossing else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        self.counts: dict[str, int] = {}

    def _unknown(self, segment: str) -> Iterator[tuple[int, tuple[int, float, int]]]:
        """Characters that aren't pieces, in the form of the automaton's matches."""
        for i, character in enumerate(segment):
            if character not in self.single:
                yield i, (1, self.unknown, len(character.encode("utf-8", "surrogatepass")))

    def _count(self, segment: str) -> int:
        best, pieces = [0.0] + [float("-inf")] * len(segment), [0] * (len(segment) + 1)
        # The matches come by their ends, and of one end the longest first, so a later one must be better.
        matches = self.automaton.iter(segment)
        if not self.single.issuperset(segment):
            matches = merge(matches, self._unknown(segment), key=itemgetter(0))
        for end, (size, score, n) in matches:
            end += 1
            total = best[end - size] + score
            if total > best[end]:
                best[end], pieces[end] = total, pieces[end - size] + n
        return pieces[-1]

    def count(self, text: str | None) -> int:
        """Pieces of a text, which starts with a space as tokenizers put it; 0 for null and empty texts."""
        if not text:
            return 0
        total, counts = 0, self.counts
        for segment in self.segments.findall(SPACE + text.replace(" ", SPACE)):
            n = counts.get(segment)
            if n is None:
                n = self._count(segment)
                if len(segment) <= 64:
                    if len(counts) >= KEPT_SEGMENTS:
                        counts.clear()
                    counts[segment] = n
            total += n
        return total


def read_pieces(path: str) -> dict[str, float]:
    """Pieces and scores of a SentencePiece model, without control, unknown and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return {model.id_to_piece(i): model.get_score(i) for i in ids}


@functools.lru_cache(maxsize=2)
def load_counter(path: str) -> UnigramCounter:
    """The counter of a model file, shared by the tasks of a Python worker."""
    return UnigramCounter(read_pieces(path))


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, n_tokens, n_chars`` of every row's whole text.

    Null and empty texts have no tokens; null and repeated ``doc_id`` are
    passed on.
    """

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        counter = load_counter(model_path)
        return ((doc_id, counter.count(text), len(text or "")) for doc_id, text in rows)

    return map_rows(docs.select("doc_id", "text"), run, "doc_id long, n_tokens long, n_chars long")
