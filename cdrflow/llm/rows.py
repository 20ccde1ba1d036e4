"""Telling the rows of documents apart by ``doc_id`` and text, where a ``doc_id`` repeats or is missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdrflow.workspace import materialize


def text_digest(text: str = "text") -> Column:
    """SHA-256 of a text; a null text counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def keep_chosen(docs: DataFrame, judged: DataFrame, chosen: DataFrame, many: bool = False) -> DataFrame:
    """The documents without the ``judged`` rows that are not ``chosen``, and one row of each chosen one.

    ``judged`` and ``chosen`` have ``doc_id, digest``; rows of ``docs`` that
    are not judged stay.  Where ``many`` rows go, they are never sent to every
    task, so the plan and its cost per document are the same at every size.
    """
    same_id = F.col("l.doc_id").eqNullSafe(F.col("r.doc_id"))
    counted = judged.groupBy("doc_id", "digest").count()
    fates = counted.alias("l").join(
        chosen.select("doc_id", "digest").alias("r"), same_id & (F.col("l.digest") == F.col("r.digest")), "left"
    )
    stays = F.col("r.digest").isNotNull()
    fates = fates.where(~stays | (F.col("count") > 1)).select("l.doc_id", "l.digest", stays.alias("stays"))
    fates = materialize(fates, "row-fates")

    same = same_id & (text_digest("l.text") == F.col("r.digest"))
    # A left anti join keeps the columns of the documents, whatever their names.
    gone = fates.hint("shuffle_merge") if many else fates
    rest = docs.alias("l").join(gone.alias("r"), same, "left_anti")
    repeated = fates.where("stays")
    if repeated.isEmpty():
        return rest
    once = (
        docs.alias("l")
        .join(repeated.alias("r"), same)
        .groupBy("r.doc_id", "r.digest")
        .agg(F.first(F.struct("l.*")).alias("row"))
        .select("row.*")
    )
    return rest.unionByName(once)
