"""Language identification in two steps: the language family, then the language within it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdrflow.llm.batches import lowest_hashes, map_rows

UNKNOWN = "und"
# Labelled texts that the model is fitted on, shared evenly by the languages.
# With very many languages there are more, so that each has at least LEAST_ROWS.
TRAINING_ROWS = 4_000
LEAST_ROWS = 20
DIMENSIONS = 4096
EPOCHS = 12
SOFTNESS = 1.0
_BYTES_AT_ONCE = 1 << 20

# Families by ISO 639-1 code.  A language that isn't listed is a family by itself.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "baltic": ("lt", "lv"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"),
    "semitic": ("am", "ar", "he", "mt"),
}

_letter = regex.compile(r"\p{L}")
# ASCII letters in lower case, bytes of other characters as they are, all else as a space.
_BYTES = np.array([b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint32)


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def trigram_profile(text: str) -> np.ndarray:
    """Hashed counts of all byte trigrams of a text, damped and scaled to length 1, and a constant."""
    data = np.frombuffer(f" {text} ".encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.zeros(DIMENSIONS)
    for start in range(0, len(data) - 2, _BYTES_AT_ONCE):
        a = _BYTES[data[start : start + _BYTES_AT_ONCE + 2]]
        codes = (a[:-2] << np.uint32(16) | a[1:-1] << np.uint32(8) | a[2:]) * np.uint32(2654435761)
        counts += np.bincount(codes >> np.uint32(20), minlength=DIMENSIONS)
    profile = np.sqrt(counts)
    return np.append(profile / max(np.linalg.norm(profile), 1e-12), 0.1).astype(np.float32)


def fit_svm(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a linear support vector machine for labels +1 and -1, by dual coordinate descent."""
    weights, alpha = np.zeros(x.shape[1], np.float32), np.zeros(len(x))
    norms = (x * x).sum(1)
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(x)):
            slope = y[i] * float(x[i] @ weights) - 1
            moved = min(max(alpha[i] - slope / norms[i], 0), SOFTNESS * 10)
            if moved != alpha[i]:
                weights += np.float32((moved - alpha[i]) * y[i]) * x[i]
                alpha[i] = moved
    return weights


@dataclass
class Duel:
    """Support vector machines for every two of some classes; the class that wins most of them is chosen."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> Duel:
        classes = sorted(set(labels))
        weights = []
        for a, b in combinations(classes, 2):
            rows = (labels == a) | (labels == b)
            weights.append(fit_svm(x[rows], np.where(labels[rows] == a, 1, -1)))
        return cls(classes, np.array(weights, np.float32).reshape(-1, x.shape[1]))

    def choose(self, profile: np.ndarray) -> tuple[str, float]:
        """The winner, ties going to the larger margins, and a confidence between 0 and 1."""
        margins = np.zeros((len(self.classes), len(self.classes)))
        for (a, b), margin in zip(combinations(range(len(self.classes)), 2), self.weights @ profile):
            margins[a, b], margins[b, a] = margin, -margin
        won = (margins > 0).sum(1) + np.tanh(margins.sum(1)) / 2
        best = int(won.argmax())
        least = min((m for i, m in enumerate(margins[best]) if i != best), default=np.inf)
        return self.classes[best], float(1 / (1 + np.exp(-2 * least)))


@dataclass
class Families:
    """One support vector machine for each family against all others; their number is that of the families."""

    names: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> Families:
        names = sorted(set(labels))
        weights = [fit_svm(x, np.where(labels == name, 1, -1)) for name in names]
        return cls(names, np.array(weights, np.float32).reshape(-1, x.shape[1]))

    def choose(self, profile: np.ndarray) -> tuple[str, float]:
        """The family with the largest margin, and a confidence from its lead over the next."""
        margins = self.weights @ profile
        best = int(margins.argmax())
        lead = margins[best] - np.delete(margins, best).max(initial=-np.inf)
        return self.names[best], float(1 / (1 + np.exp(-lead)))


@dataclass
class LanguageModel:
    families: Families
    members: dict[str, Duel]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and confidence; unknown with 0 for a text without letters, or if nothing was learned."""
        if not text or not self.members or not _letter.search(text):
            return UNKNOWN, 0.0
        profile = trigram_profile(text)
        family, sure = self.families.choose(profile)
        language, also = self.members[family].choose(profile)
        return language, sure * also


def fit_languages(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from documents with a ``lang``; rows without one, without text or without letters are skipped.

    Every language is learned.  About ``training_rows`` documents take part at
    most, or LEAST_ROWS of each language if that is more, chosen by a hash of
    the ``doc_id``.  Their profiles are computed where the documents are; only
    those come to the driver.
    """
    usable = docs.where("doc_id IS NOT NULL AND lang IS NOT NULL").where(F.col("text").rlike(r"\p{L}"))
    sizes = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    share = max(LEAST_ROWS, training_rows // max(1, len(sizes)))
    # Only a few times the rows that are wanted of a language are ranked, however many it has.
    ranked = {UNKNOWN: 0.0} | {lang: (4 * share + 50) / n for lang, n in sizes.items()}
    ranked = F.create_map(*(F.lit(x) for pair in ranked.items() for x in pair))
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        usable.where(lowest_hashes(ranked[F.col("lang")]))
        .select("doc_id", "lang")
        .withColumn("place", F.row_number().over(by_hash))
        .where(F.col("place") <= share)
        .select("doc_id", "lang")
    )

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((doc_id, lang, trigram_profile(text).tobytes()) for doc_id, lang, text in rows)

    texts = usable.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
    rows = sorted(tuple(row) for row in map_rows(texts, run, "doc_id long, lang string, profile binary").collect())
    x = np.array([np.frombuffer(row[2], np.float32) for row in rows]).reshape(-1, DIMENSIONS + 1)
    labels = np.array([row[1] for row in rows], dtype=object)
    families = np.array([family_of(label) for label in labels], dtype=object)
    members = {name: Duel.fit(x[families == name], labels[families == name]) for name in sorted(set(families))}
    return LanguageModel(Families.fit(x, families), members)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row, from its whole text alone.

    Null texts and texts without a letter are ``und``; null and repeated
    ``doc_id`` are passed on.  Texts can have any length.
    """

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((doc_id, *model.predict(text)) for doc_id, text in rows)

    return map_rows(docs.select("doc_id", "text"), run, "doc_id long, lang_pred string, score double")
