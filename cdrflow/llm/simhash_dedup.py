"""Near duplicates by SimHash fingerprints, searched through deletion-variant signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdrflow.llm.batches import map_rows
from cdrflow.llm.components import connected_components
from cdrflow.llm.rows import keep_chosen, text_digest
from cdrflow.llm.words import split_words
from cdrflow.workspace import materialize

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 2
# Fingerprints under one signature that are compared pair by pair; a larger
# group goes by finer signatures, which link it without pairs.  These are not
# used throughout because there are 2,016 of them for each fingerprint, against 64.
PAIRED_GROUP = 64
# Signatures that one task makes.
SIGNATURES_PER_TASK = 640_000
_HASHES_AT_ONCE = 1 << 17


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text; 0 without words.

    A bit is 1 if it is set in over half of the hashes of the word shingles,
    repeats included.  A text shorter than a shingle is one shingle.
    """
    words = split_words(text, lower=True)
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, n, _HASHES_AT_ONCE):
        part = words[start : min(start + _HASHES_AT_ONCE, n) + shingle_words - 1]
        runs = zip(*(part[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (a signed long) of every document."""

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((doc_id, fingerprint(text, shingle_words)) for doc_id, text in rows)

    return map_rows(docs.select("doc_id", "text"), run, "doc_id long, fingerprint long")


def _without_bit(value: Column, bit: Column) -> Column:
    return value.bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(1).cast("long"), bit)))


def _signatures(prints: DataFrame) -> DataFrame:
    """Each fingerprint under its 64 signatures.

    Of two fingerprints with at most two differing bits, one 32-bit half
    differs by at most one bit.  So they share the signature made of that half
    without that bit.
    """
    bit = F.col("bit")
    half = F.when(bit < 32, F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))).otherwise(
        F.shiftrightunsigned("fingerprint", 32)
    )
    return prints.select("*", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")).select(
        "fingerprint", "first_id", "bit", _without_bit(half, bit % 32).alias("rest")
    )


def _dealt(prints: DataFrame, signatures: int) -> DataFrame:
    """The fingerprints, over as many tasks as making so many signatures of each needs.

    Fingerprints are small and their signatures are not, so the tasks are set by number.
    """
    tasks = -(-max(1, prints.count() * signatures) // SIGNATURES_PER_TASK)
    return prints.repartition(tasks, "fingerprint")


def _links(prints: DataFrame, paired_group: int) -> DataFrame:
    """Links ``a, b`` between the first documents of fingerprints with at most two differing bits.

    Groups of up to ``paired_group`` fingerprints are verified pair by pair.
    Larger ones are not paired: their fingerprints are grouped by what is left
    without any two bits.  The members of such a group all lie within two bits
    of each other, so links to one of them say the same as all pairs.
    """
    signatures = _signatures(_dealt(prints, 64))
    sizes = signatures.groupBy("bit", "rest").count().where("count > 1")
    # Spark takes the signatures for as few as the fingerprints, so it must not choose to broadcast them.
    shared = signatures.hint("shuffle_merge").join(sizes, ["bit", "rest"])
    shared = materialize(shared, "simhash-signatures")

    small = shared.where(F.col("count") <= paired_group)
    left, right = small.alias("l"), small.alias("r")
    differing = F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))
    pairs = left.join(
        right,
        (F.col("l.bit") == F.col("r.bit"))
        & (F.col("l.rest") == F.col("r.rest"))
        & (F.col("l.first_id") < F.col("r.first_id"))
        & (F.bit_count(differing) <= MAX_BITS),
    ).select(F.col("l.first_id").alias("a"), F.col("r.first_id").alias("b"))

    large = shared.where(F.col("count") > paired_group).select("fingerprint", "first_id").distinct()
    finer = (
        _dealt(materialize(large, "simhash-crowded"), 2016)
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(62))).alias("low"))
        .select("*", F.explode(F.sequence(F.col("low") + 1, F.lit(63))).alias("high"))
        .select(
            "first_id",
            (F.col("low") * 64 + F.col("high")).alias("bits"),
            _without_bit(_without_bit(F.col("fingerprint"), F.col("low")), F.col("high")).alias("rest"),
        )
    )
    # At most four fingerprints are equal but for two bits, so each group is small.  Nothing is joined: Spark
    # takes the finer signatures for as few as the fingerprints, and would send them all to every task.
    least = F.min("first_id").over(Window.partitionBy("bits", "rest"))
    stars = finer.withColumn("b", least).where("first_id > b").select(F.col("first_id").alias("a"), "b")
    return pairs.union(stars).distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, paired_group: int = PAIRED_GROUP
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents are linked if their fingerprints differ in at most two bits; a
    component is named by the smallest ``doc_id`` that links lead to.  Equal
    fingerprints are folded before the search, so copies are never paired.
    Null and empty texts have fingerprint 0 and are linked like any other; texts can have any length.
    Documents without ``doc_id`` are left out; repeated rows give equal rows.
    """
    known = docs.where("doc_id IS NOT NULL")
    found = materialize(fingerprints(known, shingle_words), "simhash")
    prints = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    prints = materialize(prints, "simhash-prints")
    merged = connected_components(_links(prints, paired_group))
    classes = prints.join(merged, F.col("first_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return found.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents, in their own columns, with one row of each component: that of the smallest ``doc_id``.

    Each row is judged by its own text, also where a ``doc_id`` repeats.  Rows
    without ``doc_id`` stay only if their component has no other row.
    """

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((doc_id, digest, fingerprint(text, shingle_words)) for doc_id, digest, text in rows)

    texts = docs.select("doc_id", text_digest().alias("digest"), "text")
    found = materialize(map_rows(texts, run, "doc_id long, digest string, fingerprint long"), "simhash-rows")
    # The fingerprints themselves are linked: rows of one doc_id can have several.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "digest")
    prints = found.groupBy("fingerprint").agg(F.min(order).alias("first")).withColumn("first_id", F.col("fingerprint"))
    prints = materialize(prints, "simhash-prints")
    merged = connected_components(_links(prints.select("fingerprint", "first_id"), PAIRED_GROUP))
    chosen = (
        prints.join(merged, F.col("fingerprint") == F.col("node"), "left")
        .groupBy(F.coalesce("component", "fingerprint"))
        .agg(F.min("first").alias("first"))
        .select("first.doc_id", "first.digest")
    )
    return keep_chosen(docs, found, chosen)
