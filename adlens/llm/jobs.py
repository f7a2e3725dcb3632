"""Jobs over the text tables of a folder: each applies one operator to a whole table.

Every job takes a session and the folder of ``<table>.parquet`` and returns one
row per document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import (
    contamination,
    exact_copies,
    fingerprints,
    line_chunks,
    near_duplicates,
    phrases,
    pieces,
    repeated_spans,
    token_counts,
    token_files,
    toxicity,
    whitening,
)
from adlens.session import new_run_folder, small_batches
from adlens.sources.tables import read_table


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents of which at least a twentieth of the words comes from benchmark passages."""
    found = contamination.find_contamination(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def is_contaminated(n_hit, n_words):
    return (n_hit > 0) & (20 * n_hit >= n_words)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded with the piece model, and the text that decoding gives back."""
    model = tokenizer_path("piece_bpe_32k.model")
    encoded = read_table(spark, root, "documents").select(
        "doc_id", pieces.encode_pieces(F.col("text"), model).alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(pieces.decode_pieces(F.col("ids"), model), 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, root: str, limit: int = 512) -> DataFrame:
    """Bytes and byte-level BPE tokens of each document, and whether it exceeds a context of ``limit``."""
    tokens = token_counts.count_tokens(F.col("text"), tokenizer_path("byte_bpe_50k.json"))
    return (
        read_table(spark, root, "documents")
        .select(
            "doc_id",
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
            tokens.alias("n_tokens"),
        )
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """A model learned from the labelled documents that are not held out for tests."""
    labels = read_table(spark, root, "labels").where(~_held_out(F.col("doc_id")))
    texts = read_table(spark, root, "documents").select("doc_id", "text")
    return toxicity.fit(texts.join(labels.select("doc_id", "toxic"), "doc_id"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, by a model learned from the labelled ones."""
    score = toxicity_model(spark, root).score(F.col("text"))
    return (
        read_table(spark, root, "documents")
        .select("doc_id", F.coalesce(_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    with small_batches(spark):  # texts are only read in here
        return near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without runs of lines that an earlier document or place has."""
    found = line_chunks.remove_repeated_chunks(read_table(spark, root, "documents"))
    return found.select("document.doc_id", "document.text", "n_removed", "emptied")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edit of it, with their likeness."""
    return fingerprints.edited_fingerprints(read_table(spark, root, "documents"))


def token_file_index(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write every document's ids to token files and list what the files hold."""
    path = path or new_run_folder(spark, "token-files")
    documents = read_table(spark, root, "documents")
    token_files.write_token_files(documents, path, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(spark, path, token_files.checksum).withColumnRenamed("summary", "ids_crc32")


def documents_without_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one has."""
    return repeated_spans.remove_repeated_strings(read_table(spark, root, "documents")).drop("kept")


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Each language's 2,000 phrases of two or three words that keep together most."""
    return phrases.mine_phrases(read_table(spark, root, "documents"), longest=3, least=10, most=2000)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding on the four leading components of all different ones."""
    return whitening.whiten(read_table(spark, root, "embeddings"), components=4)


def exact_document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents have the same text but for the case of A-Z, and which one of them stays."""
    return exact_copies.exact_copies(read_table(spark, root, "documents"))
