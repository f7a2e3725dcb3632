"""Prepares a document corpus for training a language model, stage by stage.

Each stage takes the session, the documents that the stage before kept, and the
folder of the source tables.  All but the last return the columns of the
documents; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import contamination, jobs, line_chunks, near_duplicates, pieces
from adlens.session import new_run_folder
from adlens.sources.tables import read_table


# Texts of any length travel to Python workers in batches of so many bytes (or one text).
# By rows alone, as Spark counts by default, a batch may take many times that.
BATCH_BYTES = "4m"


def _bound_batches(spark: SparkSession) -> None:
    """Keep the memory of Python workers small; the setting holds for the session."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    _bound_batches(spark)
    return docs.where(jobs.toxicity_model(spark, sf_dir).score(F.col("text")) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without runs of lines that came earlier; documents made of such runs alone go."""
    found = line_chunks.remove_repeated_chunks(docs)
    return found.where("not emptied").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates.

    Of rows that repeat an id one stays.  Rows without an id get one made from their text,
    larger than any given one, so that they take part as well.
    """
    _bound_batches(spark)
    made = F.pmod(F.xxhash64("text"), F.lit(1 << 61)) + F.lit(1 << 62)
    rows = docs.select(F.struct("*").alias("document"), F.coalesce("doc_id", made).alias("doc_id"), "text")
    groups = near_duplicates.near_duplicate_groups(rows.select("doc_id", "text"))
    kept = rows.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti")
    repeated = rows.groupBy("doc_id").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_anti")
    one_of_many = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.union(one_of_many).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is taken from benchmark passages."""
    _bound_batches(spark)
    found = contamination.find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    taken = found.where(jobs.is_contaminated(F.col("n_hit"), F.col("n_words")))
    return docs.join(taken.select("doc_id"), "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back."""
    _bound_batches(spark)
    model = jobs.tokenizer_path("piece_bpe_32k.model")
    ids = docs.select("doc_id", "text", pieces.encode_pieces(F.col("text"), model).alias("ids"))
    restored = pieces.decode_pieces(F.col("ids"), model) == F.coalesce("text", F.lit(""))
    return ids.select("doc_id", "ids", F.size("ids").alias("n_tokens"), restored.alias("restored"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is written and read again."""
    folder = new_run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for i, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{i}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
