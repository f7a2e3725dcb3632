"""Removal of byte strings that already start in an earlier document.

Two suffixes repeat a string of ``length`` bytes exactly if they are equal down
to that depth.  Suffixes are brought together digit by digit, and a group is
followed only while it can still hold a repeat.

* First digit: the smallest hash among the 20-byte strings within a suffix's first
  ``length`` bytes.  Neighbouring suffixes mostly share it, so they travel as one run.
* Second digit: the text of the whole run.  A run whose text an earlier document has
  too is repeated as a whole.
* Last pass: where runs share the first digit but differ in text, their suffixes are
  compared byte by byte, down to ``length`` bytes.

The number of runs is about a fifteenth of the number of bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.marks import looker, marked
from adlens.llm.words import mix, row_slices, text_buffer
from adlens.session import new_run_folder

LENGTH = 50
_GRAM = 20
_MOST_SUFFIXES = 256  # of a run; longer ones are cut
_BLOCK = 1 << 14  # bytes cut together; their hashes fit in a processor's cache
_FILTER_BITS = 1 << 26
_BASE = np.uint64(0x9E3779B97F4A7C15)
_CODES = mix(np.arange(1, 257, dtype=np.uint64))


class _Runs:
    """Cuts text into runs of suffixes with the same first digit."""

    def __init__(self, length: int):
        self.length = length
        self.powers = np.cumprod(np.full(_BLOCK + length, _BASE, np.uint64))
        self.inverses = np.cumprod(np.full(_BLOCK + length, np.uint64(pow(int(_BASE), -1, 1 << 64)), np.uint64))

    def _digits(self, sums: np.ndarray) -> np.ndarray:
        """The first digit of the suffix at each byte from which ``length`` bytes follow."""
        count = len(sums) - _GRAM
        least = mix((sums[_GRAM:] - sums[:count]) * self.inverses[:count])
        width, wanted = 1, self.length - _GRAM + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        return least

    def find(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Begin, number of suffixes, first digit, text hash and document of runs, block by block."""
        owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
        for at in range(0, len(data), _BLOCK):
            block = data[at : at + _BLOCK + self.length - 1]
            if len(block) < self.length:
                return
            sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(_CODES[block] * self.powers[: len(block)], out=sums[1:])
            digits = self._digits(sums)
            places = np.arange(at, at + len(digits))
            document = owner[at : at + len(digits)]
            whole = places + self.length <= offsets[document + 1]
            opens = np.ones(len(digits), bool)
            opens[1:] = (digits[1:] != digits[:-1]) | (document[1:] != document[:-1]) | ~whole[:-1]
            begin = np.flatnonzero(opens & whole)
            ends = np.flatnonzero(whole & np.append(opens[1:] | ~whole[1:], True)) + 1
            if (ends - begin > _MOST_SUFFIXES).any():
                cuts = [np.arange(a, b, _MOST_SUFFIXES) for a, b in zip(begin, ends, strict=True)]
                ends = np.concatenate([np.append(c[1:], b) for c, b in zip(cuts, ends, strict=True)])
                begin = np.concatenate(cuts)
            if len(begin):
                text = mix((sums[ends + self.length - 1] - sums[begin]) * self.inverses[begin])
                yield begin + at, ends - begin, digits[begin], text, document[begin]


def _runs(documents: DataFrame, length: int, packed: np.ndarray | None = None) -> DataFrame:
    """All runs, or those whose first digit is marked, the latter with their text."""
    names = ["doc_id", "at", "size", "digit", "text_hash", *(["body"] if packed is not None else [])]

    def cut(batches):
        runs, looked = _Runs(length), looker(packed) if packed is not None else None
        for batch in batches:
            for low, high in row_slices(batch.column(1)):
                ids = batch.column(0).slice(low, high - low)
                data, offsets = text_buffer(batch.column(1).slice(low, high - low))
                for found in runs.find(data, offsets):
                    if looked:
                        held = looked(found[2])
                        found = tuple(x[held] for x in found)
                    begin, size, digit, text, document = found
                    columns = [
                        ids.take(pa.array(document)),
                        pa.array(begin - offsets[document]),
                        pa.array(size.astype(np.int32)),
                        pa.array(digit.view(np.int64)),
                        pa.array(text.view(np.int64)),
                    ]
                    if looked:
                        bodies = (data[a : a + n + length - 1].tobytes() for a, n in zip(begin, size, strict=True))
                        columns.append(pa.array(list(bodies), pa.binary()))
                    yield pa.RecordBatch.from_arrays(columns, names)

    ddl = "doc_id bigint, at bigint, size int, digit bigint, text_hash bigint"
    return documents.mapInArrow(cut, ddl + (", body binary" if packed is not None else ""))


def _cut_out(joined: DataFrame) -> DataFrame:
    """Remove the listed spans from each text and describe what is left."""

    def cut(batches):
        for batch in batches:
            for low, high in row_slices(batch.column(1)):
                part = batch.slice(low, high - low)
                rows = []
                for text, spans in zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True):
                    data = np.frombuffer((text or "").encode(), np.uint8)
                    edges = np.zeros(len(data) + 1, np.int64)
                    if spans:
                        flat = np.array([(s["begin"], s["end"]) for s in spans])
                        np.add.at(edges, flat[:, 0], 1)
                        np.add.at(edges, flat[:, 1], -1)
                    gone = np.cumsum(edges)[:-1] > 0
                    starts = gone.copy()
                    starts[1:] &= ~gone[:-1]
                    kept = data[~gone].tobytes()
                    rows.append((len(data), int(gone.sum()), int(starts.sum()), hashlib.sha256(kept).hexdigest(), kept))
                columns = list(zip(*rows, strict=True))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True))],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
                )

    return joined.mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    )


def remove_repeated_strings(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH
) -> DataFrame:
    """Documents without the bytes of any string of ``length`` bytes that starts in one with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes),
    ``kept_sha256`` and ``kept``, the remaining bytes, which may end within a character.
    A null text counts as empty.  Rows without an id are neither searched nor shortened.
    """
    spark = documents.sparkSession
    folder = new_run_folder(spark, "repeated-strings")
    texts = documents.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    named = texts.where("doc_id is not null")

    digit = Window.partitionBy("digit")
    (
        _runs(named, length)
        .withColumn("first", F.min("doc_id").over(Window.partitionBy("digit", "text_hash")))
        .withColumn("earliest", F.min("doc_id").over(digit))
        .withColumn("mixed", F.min("text_hash").over(digit) != F.max("text_hash").over(digit))
        # Runs repeated as a whole, and those that may be so in part.
        .where("doc_id > first or (mixed and doc_id > earliest)")
        .select("doc_id", "at", "size", "digit", (F.col("doc_id") > F.col("first")).alias("whole"))
        .write.parquet(f"{folder}/runs")
    )
    runs = spark.read.parquet(f"{folder}/runs")
    open_digits = runs.where("not whole").select("digit").distinct()
    suffixes = (
        _runs(named, length, marked(open_digits, "digit", _FILTER_BITS))
        .join(open_digits, "digit", "left_semi")
        # In later documents the same run is repeated as a whole.
        .withColumn("first", F.min("doc_id").over(Window.partitionBy("digit", "text_hash")))
        .where("doc_id = first")
        .select("digit", "doc_id", "at", "body", F.explode(F.sequence(F.lit(0), F.octet_length("body") - length)).alias("i"))
        .select("digit", "doc_id", (F.col("at") + F.col("i")).alias("begin"), F.substring("body", F.col("i") + 1, F.lit(length)).alias("suffix"))
    )
    parts = (
        suffixes.withColumn("first", F.min("doc_id").over(Window.partitionBy("digit", "suffix")))
        .where("doc_id > first")
        .select("doc_id", "begin", (F.col("begin") + length).alias("end"))
    )
    spans = runs.where("whole").select("doc_id", F.col("at").alias("begin"), (F.col("at") + F.col("size") + length - 1).alias("end"))
    spans = spans.union(parts).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    return _cut_out(texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans"))
