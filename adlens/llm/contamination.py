"""Benchmark passages inside documents, found by a prefix-filtered join.

An item's words are cut into windows of ``window`` words (a shorter item is one
window).  A document contains a window only if it contains every shingle of it,
so looking for one necessary shingle is enough: the window's rarest, counted
over all documents.  The join then works as follows.

* A bitmap of fixed size marks the shingles looked for.  Documents are scanned
  once for counts and once for places where a marked shingle starts.
* Places join windows on the shingle.  Its position within the window gives the
  only possible start; starts before the document or ends behind it are dropped
  (position and length bounds).
* The words of the place are compared with the window's words themselves.

Nothing that grows with the documents or the benchmark is broadcast.  A
document without words has no hits; items without words are never found.
Repeated document ids are told apart by row, so equal rows each get a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.llm.marks import looker, marked
from adlens.llm.words import NOT_ALPHANUMERIC, WordHasher, row_slices, shingles, text_buffer
from adlens.session import new_run_folder

SHINGLE_WORDS = 3


def _hashed(batches, column: int) -> Iterator[tuple]:
    """For slices of batches: the slice, the text bytes and the words found in them."""
    hasher = WordHasher(NOT_ALPHANUMERIC)
    for batch in batches:
        for at, end in row_slices(batch.column(column)):
            part = batch.slice(at, end - at)
            data, offsets = text_buffer(part.column(column))
            yield part, data, *hasher.words(data, offsets)


def _phrase(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> str:
    """Words joined by single spaces, A-Z lower-cased."""
    return b" ".join(
        data[a:b].tobytes().lower() for a, b in zip(starts, ends, strict=True)
    ).decode("utf-8", "replace")


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """Each item's windows: their words, and every shingle with its place in the window."""

    def cut(batches):
        for part, data, starts, ends, hashes, first in _hashed(batches, 1):
            rows = []
            for i, item in enumerate(part.column(0).to_pylist()):
                s, e, h = (x[first[i] : first[i + 1]] for x in (starts, ends, hashes))
                if not len(h):
                    continue
                size, width = min(window, len(h)), min(SHINGLE_WORDS, len(h))
                marks = shingles(h, width).view(np.int64)
                for at in range(len(h) - size + 1):
                    phrase = _phrase(data, s[at : at + size], e[at : at + size])
                    held = marks[at : at + size - width + 1].tolist()
                    rows.append((item, phrase, size, width, held))
            names = ("item_id", "phrase", "size", "width", "shingles")
            types = (part.schema.field(0).type, pa.string(), pa.int32(), pa.int32(), pa.list_(pa.int64()))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names
            )

    kind = items.schema[0].dataType.simpleString()
    schema = f"item_id {kind}, phrase string, size int, width int, shingles array<bigint>"
    return items.mapInArrow(cut, schema)


def _shingle_counts(documents: DataFrame, packed: np.ndarray, widths: list[int]) -> DataFrame:
    """How often each marked shingle occurs in all documents."""

    def count(batches):
        looked = looker(packed)
        for _, _, _, _, hashes, first in _hashed(batches, 0):
            for width in widths:
                marks = shingles(hashes, width)
                at = looked(marks)
                document = np.searchsorted(first, at, side="right")
                found, times = np.unique(marks[at[at + width <= first[document]]], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(times.astype(np.int64))],
                    ["shingle", "times"],
                )

    found = documents.mapInArrow(count, "shingle bigint, times bigint")
    return found.groupBy("shingle").agg(F.sum("times").alias("times"))


def _places(documents: DataFrame, packed: np.ndarray, widths: list[int], window: int) -> DataFrame:
    """A row per document: its number of words, and the places of marked shingles.

    A place holds the words around it that a window with that shingle can cover.
    """
    place = pa.struct(
        [("shingle", pa.int64()), ("at", pa.int64()), ("from", pa.int64()), ("words", pa.string())]
    )

    def find(batches):
        looked = looker(packed)
        for part, data, starts, ends, hashes, first in _hashed(batches, 1):
            held: list[list] = [[] for _ in range(part.num_rows)]
            for width in widths:
                marks = shingles(hashes, width)
                for at in looked(marks).tolist():
                    row = int(np.searchsorted(first, at, side="right")) - 1
                    low, high = int(first[row]), int(first[row + 1])
                    if at + width > high:
                        continue
                    a, b = max(low, at - window + width), min(high, at + window)
                    held[row].append(
                        (int(marks[at].view(np.int64)), at - low, a - low, _phrase(data, starts[a:b], ends[a:b]))
                    )
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.diff(first)), pa.array(held, pa.list_(place))],
                ["doc_id", "n_words", "places"],
            )

    kind = documents.schema[0].dataType.simpleString()
    return documents.mapInArrow(
        find,
        f"doc_id {kind}, n_words bigint, "
        "places array<struct<shingle:bigint,at:bigint,from:bigint,words:string>>",
    )


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = 13,
) -> DataFrame:
    """Words of each document that lie in an occurrence of a benchmark window.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence) and
    ``items`` (ids of the items found, as sorted strings), one row per document.
    Words are runs of ASCII letters, digits and non-ASCII characters; A-Z and
    a-z are equal.
    """
    spark: SparkSession = documents.sparkSession
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    benchmark = items.select(F.col(item_column), F.col(item_text_column)).distinct()
    folder = new_run_folder(spark, "contamination")

    item_windows(benchmark, window).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    widths = [r[0] for r in windows.select("width").distinct().sort("width").collect()]
    every = windows.select("item_id", "phrase", "size", "width", F.posexplode("shingles").alias("offset", "shingle"))
    counts = _shingle_counts(texts.select("text"), marked(every, "shingle"), widths)
    rarest = F.min_by(F.struct("shingle", "offset"), F.struct(F.coalesce("times", F.lit(0)), "shingle", "offset"))
    (
        every.join(counts, "shingle", "left")
        .groupBy("phrase", "size", "width")
        .agg(rarest.alias("rarest"), F.collect_set(F.col("item_id").cast("string")).alias("items"))
        .select("phrase", "size", "items", "rarest.shingle", "rarest.offset")
        .write.parquet(f"{folder}/prefixes")
    )
    prefixes = spark.read.parquet(f"{folder}/prefixes")

    _places(texts, marked(prefixes, "shingle"), widths, window).withColumn(
        "row", F.monotonically_increasing_id()
    ).write.parquet(f"{folder}/places")
    scanned = spark.read.parquet(f"{folder}/places")
    place = scanned.select("row", "n_words", F.explode("places").alias("p")).select("row", "n_words", "p.*")
    begin = F.col("at") - F.col("offset")
    covered = F.slice(F.split("words", " "), (begin - F.col("from") + 1).cast("int"), F.col("size"))
    hits = (
        place.join(prefixes, "shingle")
        .where((begin >= F.col("from")) & (begin + F.col("size") <= F.col("n_words")))
        .where(F.array_join(covered, " ") == F.col("phrase"))
        .select("row", begin.alias("begin"), (begin + F.col("size")).alias("end"), "items")
    )
    # Words covered by overlapping occurrences count once.
    earlier = Window.partitionBy("row").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("begin", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    found = (
        hits.withColumn("fresh", F.greatest(F.col("end") - reached, F.lit(0)))
        .groupBy("row")
        .agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    )
    return scanned.join(found, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
