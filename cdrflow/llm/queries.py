"""The operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrflow.llm import clustering, decontamination, exact_dedup, language, language_model, licences, packing, quality, simhash_dedup, substring_dedup, token_counts, warc
from cdrflow.workspace import table_path

TOKENIZER = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def fold(n: int) -> Column:
    """The part, 0 to n - 1, that a document belongs to when data are set aside for tests."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the component of near duplicates that it is in."""
    found = simhash_dedup.near_duplicates(read(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, and the text's digest."""
    groups = exact_dedup.duplicate_groups(read(spark, tables_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """The model learned from four fifths of the labels; the last fifth is for testing it."""
    return quality.fit_quality(docs, labels.where(fold(5) != 0))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, and whether its label was set aside."""
    docs = read(spark, tables_dir, "documents")
    scored = quality.score_quality(docs, quality_model(docs, read(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id",
        (fold(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return decontamination.find_items(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of a document in the packed training sequences, with a checksum of its ids."""
    pieces = packing.pack(read(spark, tables_dir, "documents"), tokenizer_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability under an n-gram model learned from six sevenths of the documents."""
    docs = read(spark, tables_dir, "documents")
    scored = language_model.score_texts(docs, fold(7) != 2)
    return scored.select("doc_id", (fold(7) == 2).alias("held_out"), *scored.columns[1:])


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the web archives written from all pages say of each page when read back."""
    records = warc.archive_pages(read(spark, tables_dir, "pages"), payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of the documents."""
    docs = read(spark, tables_dir, "documents")
    found = language.identify_languages(docs, language.fit_languages(docs.where(fold(3) != 1)))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens under the unigram vocabulary."""
    return token_counts.count_tokens(read(spark, tables_dir, "documents"), tokenizer_path(PIECES))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words, how many of them lie in passages seen earlier, and a digest of the rest."""
    found = substring_dedup.remove_repeats(read(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's cluster, how far it is from the centroid, and a digest of that centroid."""
    found = clustering.cluster(read(spark, tables_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")


# Notices that are also reported by themselves.
MAIN_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's licences, with the places of the main notices and how much the licences restrict its use."""
    found = licences.find_licences(read(spark, tables_dir, "documents"))
    main = F.filter("notices", lambda notice: notice["phrase"].isin(*MAIN_NOTICES))
    label = F.create_map(*[F.lit(value) for phrase in MAIN_NOTICES for value in (phrase, licences.PHRASES[phrase])])
    labels = F.array_sort(F.array_distinct(F.transform("main.phrase", lambda phrase: label[phrase])))
    return found.withColumn("main", main).select(
        "doc_id",
        "n_words",
        F.size("main").cast("long").alias("n_base"),
        F.array_min("main.word").alias("first_word"),
        F.array_max("main.word").alias("last_word"),
        F.array_join(labels, ",").alias("base_labels"),
        F.array_join("licences", ",").alias("labels"),
        F.col("restriction").alias("score"),
    )
