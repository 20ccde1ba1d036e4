"""Document quality by a generalised additive model with pairwise interactions.

The model is a set of lookup tables: one per text feature and one per chosen
pair of features.  Shallow trees, boosted one table after the other, fill them;
a score is the sum of one entry from each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrflow.llm.batches import keep_texts, lowest_hashes, map_rows
from cdrflow.llm.words import split_words

# Labelled documents that the model is fitted on at most.
TRAINING_ROWS = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
PAIR_ROUNDS = 50
LEARNING_RATE = 0.15
SMOOTHING = 5.0
# A document is good if its score reaches this.
THRESHOLD = 0.3

FEATURES = (
    "log_words", "word_length", "distinct_words", "distinct_lines", "line_words", "one_byte_words",
    "upper", "digits", "stops", "marks", "other_marks", "non_ascii",
)


def _byte_classes() -> np.ndarray:
    """One row per byte value: upper case, digit, sentence mark, emphasis mark, other mark, beyond ASCII."""
    table = np.zeros((256, 6))
    for column, members in enumerate((range(65, 91), range(48, 58), b".,;:'\"-()", b"!?", b"#$%&*+/<=>@[\\]^_`{|}~", range(128, 256))):
        table[list(members), column] = 1
    return table


_CLASSES = _byte_classes()


def features(text: str | None) -> list[float]:
    """The values of FEATURES for a whole text; all zero without words."""
    words = split_words(text)
    if not words:
        return [0.0] * len(FEATURES)
    data, n = text.encode("utf-8", "surrogatepass"), len(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    size = sum(map(len, words))
    upper, digits, stops, marks, other, high = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES / size
    return [
        np.log1p(n), size / n, len(set(words)) / n, len(set(lines)) / len(lines), np.log1p(n / len(lines)),
        sum(len(word) == 1 for word in words) / n, upper, digits, stops, marks, other, high,
    ]


def _leaves(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """A tree over ordered bins: the value of each bin's leaf after up to ``depth`` levels of cuts."""
    g, w = gradient.cumsum(), weight.cumsum()
    value = np.full(len(g), g[-1] / (w[-1] + SMOOTHING))
    if depth and len(g) > 1:
        gain = g[:-1] ** 2 / (w[:-1] + SMOOTHING) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + SMOOTHING)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > g[-1] ** 2 / (w[-1] + SMOOTHING) + 1e-9:
            value[:cut] = _leaves(gradient[:cut], weight[:cut], depth - 1)
            value[cut:] = _leaves(gradient[cut:], weight[cut:], depth - 1)
    return value


def _pair_leaves(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best tree with one cut on each of two features: its values over the grid, and its gain."""
    g, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))

    def quarters(sums: np.ndarray) -> np.ndarray:
        low, rows, columns = sums[1:-1, 1:-1], sums[1:-1, -1:], sums[-1:, 1:-1]
        return np.stack([low, rows - low, columns - low, sums[-1, -1] - rows - columns + low])

    gs, ws = quarters(g), quarters(w) + SMOOTHING
    gain = (gs * gs / ws).sum(0)
    row, column = np.unravel_index(int(gain.argmax()), gain.shape)
    leaf = (gs / ws)[:, row, column]
    values = np.empty_like(gradient, dtype=float)
    values[: row + 1, : column + 1], values[: row + 1, column + 1 :] = leaf[0], leaf[1]
    values[row + 1 :, : column + 1], values[row + 1 :, column + 1 :] = leaf[2], leaf[3]
    return values, float(gain[row, column])


@dataclass
class QualityModel:
    """Lookup tables over binned features; their sum is the log odds of a good document."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of a good document for each row of features."""
        odds = np.full(len(x), self.base)
        for f, table in enumerate(self.tables):
            odds += table[np.searchsorted(self.edges[f], x[:, f])]
        coarse = [np.searchsorted(edges, x[:, f]) for f, edges in enumerate(self.pair_edges)]
        for a, b, table in self.pairs:
            odds += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-odds))

    def score_texts(self, texts: list[str | None]) -> np.ndarray:
        return self.score(np.array([features(text) for text in texts]).reshape(-1, len(FEATURES)))


def _cuts(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins)) if len(values) else np.empty(0)


def boost(x: np.ndarray, y: np.ndarray) -> QualityModel:
    """Fit the tables to features ``x`` and labels ``y`` (0 or 1).  Without rows every score is a half."""
    base = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    edges, pair_edges = ([_cuts(column, n) for column in x.T] for n in (BINS, PAIR_BINS))
    model = QualityModel(base, edges, [np.zeros(len(e) + 1) for e in edges], pair_edges, [])
    if not 0 < y.sum() < len(y):
        return model
    fine = [np.searchsorted(e, column) for e, column in zip(edges, x.T)]
    coarse = [np.searchsorted(e, column) for e, column in zip(pair_edges, x.T)]
    odds = np.full(len(y), base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for f, table in enumerate(model.tables):
            g, h = (np.bincount(fine[f], s, len(table)) for s in slopes())
            step = LEARNING_RATE * _leaves(g, h, depth=2)
            table += step
            odds += step[fine[f]]

    def grid(a: int, b: int, s: np.ndarray) -> np.ndarray:
        shape = len(pair_edges[a]) + 1, len(pair_edges[b]) + 1
        return np.bincount(coarse[a] * shape[1] + coarse[b], s, shape[0] * shape[1]).reshape(shape)

    able = [f for f, e in enumerate(pair_edges) if len(e)]
    gains = []
    for a, b in combinations(able, 2):
        g, h = (grid(a, b, s) for s in slopes())
        gains.append((-_pair_leaves(g, h)[1], a, b))
    model.pairs = [(a, b, np.zeros((len(pair_edges[a]) + 1, len(pair_edges[b]) + 1))) for _, a, b in sorted(gains)[:PAIRS]]
    for _ in range(PAIR_ROUNDS):
        for a, b, table in model.pairs:
            g, h = (grid(a, b, s) for s in slopes())
            step = LEARNING_RATE * _pair_leaves(g, h)[0]
            table += step
            odds += step[coarse[a], coarse[b]]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from the texts of labelled documents (``labels``: ``doc_id, quality``).

    At most ``training_rows`` labels take part, chosen by a hash of the
    ``doc_id``; features are computed where the documents are, and only those
    numbers come to the driver.  Null labels are skipped.
    """
    chosen = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality")
    # About twice the rows that are wanted are put in order, however many labels there are.
    chosen = chosen.where(lowest_hashes(F.lit((2 * training_rows + 50) / max(1, chosen.count()))))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(training_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((doc_id, quality, features(text)) for doc_id, quality, text in rows)

    # Sorted, so that the model does not depend on how the rows arrive.
    rows = sorted(map(tuple, map_rows(texts, run, "doc_id long, quality int, features array<double>").collect()))
    x = np.array([row[2] for row in rows]).reshape(-1, len(FEATURES))
    return boost(x, np.array([row[1] for row in rows], dtype=float))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` of every row: the probability that the whole text is good.

    Null and empty texts are scored as texts without words; null and repeated
    ``doc_id`` are passed on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.score_texts(batch.column(1).to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), scores], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents, in their own columns, whose score reaches the threshold."""
    return keep_texts(docs, lambda texts: model.score_texts(texts) >= threshold)
