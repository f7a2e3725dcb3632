"""Removal of repeated runs of lines.

Texts are cut into chunks of lines where a hash that rolls over the lines' hashes says
so.  Such boundaries depend on the lines around them alone, so a line put in or taken
out moves no boundary further down, and copied passages fall into the same chunks.
Chunks whose hash occurs more than once are compared with the first of them byte by
byte, and equal ones are removed.  The first is the one with the smallest document id,
then the smallest place.

What is copied without filling whole chunks is found by short chunks of two lines, one
from every line that isn't inside a repeated chunk.  They overlap, so they cover any
repeated run of two or more whole lines, wherever it stands.

Everything runs in DataFrame expressions.  Chunks meet in joins on their hash,
where a chunk that very many documents share can be split over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.session import new_run_folder


BOUNDARY = 4  # one of so many places between lines is a boundary, on average


def cut_chunks(marks: Column) -> Column:
    """Chunks of two lines and more as ``at``, ``size`` and ``mark``, from the lines' hashes."""
    last = F.size(marks) - 1

    def is_end(i: Column) -> Column:
        rolled = F.xxhash64(F.get(marks, i - 1), F.get(marks, i))
        return (i == last) | ((i > 0) & (F.pmod(rolled, F.lit(BOUNDARY)) == 0))

    ends = F.filter(F.sequence(F.lit(0), last), is_end)
    begins = F.concat(F.array(F.lit(0)), F.transform(ends, lambda end: end + 1))
    spans = F.arrays_zip(F.slice(begins, 1, F.size(ends)).alias("at"), ends.alias("end"))
    chunks = F.transform(spans, lambda c: F.struct(c["at"].alias("at"), (c["end"] - c["at"] + 1).alias("size")))
    return F.transform(
        F.filter(chunks, lambda c: c["size"] > 1), lambda c: c.withField("mark", F.xxhash64(F.slice(marks, c["at"] + 1, c["size"])))
    )


def _repeated(chunks: DataFrame) -> DataFrame:
    """The chunks whose hash occurs more than once, and whether each is the first of them."""
    place = F.struct("id", "version", "at")
    shared = (
        chunks.groupBy("mark")
        .agg(F.count(F.lit(1)).alias("times"), F.min(place).alias("first"))
        .where("times > 1")
        .select("mark", "first")
    )
    return chunks.join(shared, "mark").select("id", "version", "at", "size", "mark", place.eqNullSafe(F.col("first")).alias("is_first"))


def _find_chunks(texts: DataFrame, folder: str) -> DataFrame:
    """All chunks that may be repeated: long ones, and those of two lines beside them."""
    spark = texts.sparkSession
    marks = F.transform(F.split("body", "\n", -1), lambda line: F.xxhash64(line))
    texts.select("id", "version", marks.alias("marks")).write.parquet(f"{folder}/marks")
    lines = spark.read.parquet(f"{folder}/marks")
    long = lines.select("id", "version", F.explode(cut_chunks(F.col("marks"))).alias("chunk")).select("id", "version", "chunk.*")
    _repeated(long).write.parquet(f"{folder}/long")
    long = spark.read.parquet(f"{folder}/long")

    inside = (
        long.where("not is_first")
        .groupBy(F.col("id").alias("r_id"), F.col("version").alias("r_version"))
        .agg(F.flatten(F.collect_set(F.sequence(F.col("at"), F.col("at") + F.col("size") - 2))).alias("inside"))
    )
    same = F.col("id").eqNullSafe(F.col("r_id")) & (F.col("version") == F.col("r_version"))
    places = F.when(F.size("marks") > 1, F.sequence(F.lit(0), F.size("marks") - 2))
    short = (
        lines.join(inside, same, "left")
        .select("id", "version", "marks", F.explode(F.array_except(places, F.coalesce("inside", F.array().cast("array<int>")))).alias("at"))
        .select("id", "version", "at", F.lit(2).alias("size"), F.xxhash64(F.get("marks", F.col("at")), F.get("marks", F.col("at") + 1)).alias("mark"))
    )
    return long.union(_repeated(short))


def remove_repeated_chunks(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents without the runs of two or more lines that occur earlier.

    Returns ``document`` (all columns of the input, its text shortened), ``n_removed``
    (lines) and ``emptied`` (whether lines were removed and only white space is left).
    The first occurrence of every line stays, and so do texts of one line, null texts
    and runs of blank lines outside repeated chunks.  Rows that are equal in id and text are treated alike.
    """
    rows = documents.select(
        F.struct("*").alias("document"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("version"),
    )
    body = F.col("document").getField(text_column)
    texts = rows.select("id", "version", body.alias("body"))
    folder = new_run_folder(documents.sparkSession, "line-chunks")
    # Only chunks with a repeated hash are shipped with their text.
    hits = (
        _find_chunks(texts, folder)
        .groupBy(F.col("id").alias("r_id"), F.col("version").alias("r_version"))
        .agg(F.collect_set(F.struct("at", "size", "mark", "is_first")).alias("hits"))
    )
    same = F.col("id").eqNullSafe(F.col("r_id")) & (F.col("version") == F.col("r_version"))
    with_text = F.transform(
        "hits", lambda hit: hit.withField("body", F.array_join(F.slice("_lines", hit["at"] + 1, hit["size"]), "\n"))
    )
    (
        texts.join(hits, same)
        .withColumn("_lines", F.split("body", "\n", -1))
        .select("id", "version", F.explode_outer(with_text).alias("hit"))
        .select("id", "version", "hit.*")
        .where(F.col("body").rlike(r"\S"))
        .write.parquet(f"{folder}/texts")
    )
    found = documents.sparkSession.read.parquet(f"{folder}/texts")
    first = found.where("is_first").select("mark", F.col("body").alias("first_body")).dropDuplicates(["mark"])
    removed = (
        found.where("not is_first")
        .join(first, "mark")
        .where("body = first_body")
        .groupBy(F.col("id").alias("r_id"), F.col("version").alias("r_version"))
        # Lines of one document.
        .agg(F.array_distinct(F.flatten(F.collect_set(F.sequence(F.col("at"), F.col("at") + F.col("size") - 1)))).alias("removed"))
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "removed")
    text = F.when(F.col("removed").isNull(), body).otherwise(
        F.array_join(F.transform(kept, lambda at: F.get("_lines", at)), "\n")
    )
    return (
        rows.join(removed, same, "left")
        .withColumn("_lines", F.split(body, "\n", -1))
        .withColumn("_text", text)
        .select(
            F.col("document").withField(text_column, F.col("_text")).alias("document"),
            F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
            (F.col("removed").isNotNull() & ~F.col("_text").rlike(r"\S")).alias("emptied"),
        )
    )
