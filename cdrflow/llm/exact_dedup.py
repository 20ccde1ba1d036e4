"""Exact duplicates by progressive refinement: length and prefix hash first, then full hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrflow.llm.rows import keep_chosen, text_digest
from cdrflow.workspace import materialize

PREFIX_CHARS = 256


def _keys(docs: DataFrame, prefix_chars: int) -> DataFrame:
    """``doc_id, n_bytes, prefix, digest`` of every document, all taken while its text is being read."""
    body = F.coalesce("text", F.lit(""))
    prefix = F.xxhash64(F.substring(body, 1, prefix_chars)).alias("prefix")
    keys = docs.select("doc_id", F.octet_length(body).alias("n_bytes"), prefix, text_digest().alias("digest"))
    return materialize(keys, "dedup-keys")


def _suspects(keys: DataFrame) -> DataFrame:
    """The documents that share their length and prefix with another; nothing else can be a copy.

    Both count together, so that a length which very many texts have is spread over many tasks.
    """
    alike = keys.groupBy("n_bytes", "prefix").count().where("count > 1").select("n_bytes", "prefix")
    # Written first, so that Spark can split the join where very many texts are copies of one.
    return keys.join(materialize(alike, "dedup-lengths"), ["n_bytes", "prefix"], "left_semi")


def duplicate_groups(docs: DataFrame, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Groups of identical texts: ``doc_id, keep_id, group_size, kept, digest``, one row per document.

    The largest ``doc_id`` of a group stays.  Texts that share their length and
    prefix hash with no other are settled by that; only the others' full hashes
    are compared.  Each text is read once and never moved: all steps work on a
    few bytes per document, and groupings combine before the shuffle, so a text
    with very many copies is no burden.  Texts can have any length.

    A null text counts as empty.  A document without ``doc_id`` cannot be
    referred to and is left out.  Each row of a repeated ``doc_id`` goes by its
    own text.  ``digest`` is the text's SHA-256.
    """
    keys = _keys(docs.where("doc_id IS NOT NULL"), prefix_chars)
    groups = (
        _suspects(keys)
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    return (
        keys.join(materialize(groups, "dedup-groups"), "digest", "left")
        .select(
            "doc_id",
            F.coalesce("keep_id", "doc_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            "digest",
        )
        .withColumn("kept", F.col("keep_id") == F.col("doc_id"))
    )


def drop_duplicates(docs: DataFrame, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """The documents, in their own columns, with one row of each text: that of the largest ``doc_id``.

    Each row is judged by its own text, also where a ``doc_id`` repeats.  Rows
    without ``doc_id`` stay only if no other row has their text.  The copies are
    found as in ``duplicate_groups``; texts move at most once, to be told apart from them.
    """
    suspects = _suspects(_keys(docs, prefix_chars))
    return keep_chosen(docs, suspects, suspects.groupBy("digest").agg(F.max("doc_id").alias("doc_id")), many=True)
