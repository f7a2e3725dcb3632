"""Exact copies of documents, by polynomial fingerprints that can be put together.

A text is read in blocks.  Each block's bytes are the coefficients of a polynomial
whose value, modulo a prime, is the block's hash, found without knowing the others.
The hash of a whole text is the sum of its blocks' hashes, each shifted by the bytes
before it (multiplied by that power of the base).  So blocks of huge texts need no
order, and a block may as well hold thousands of short texts.

Equal fingerprints only make texts likely to be equal.  Texts of each group are
compared piece by piece: pieces at the same place are brought together as rows, in
which equal ones fall into one before they are sent, so a text that a third of all
documents have travels once for each task.  No task holds a whole group.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.marks import looker, marked
from adlens.llm.words import LOWER, row_slices, text_buffer
from adlens.session import new_run_folder

PRIME = (1 << 31) - 1  # products of two remainders fit into 64 bits
BASES = (1_000_003, 1_299_709_021)
BLOCK_BYTES = 1 << 20
PIECE_BYTES = 1 << 16


class Fingerprints:
    """Hashes of many texts at once, 31 bits for each base."""

    def __init__(self, bases: tuple[int, ...] = BASES, block: int = BLOCK_BYTES):
        self.bases, self.block = bases, block
        self.powers = [_powers(base, block) for base in bases]
        self.inverses = [_powers(pow(base, -1, PRIME), block) for base in bases]

    def of(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The fingerprint of each text of a buffer; that of an empty text is 0."""
        sums = np.zeros((len(self.bases), len(offsets) - 1), np.uint64)
        for at in range(0, len(data), self.block):
            codes = data[at : at + self.block].astype(np.uint64) + np.uint64(1)
            # Texts with bytes in this block, where these begin, and how many came before.
            first = int(np.searchsorted(offsets, at, side="right")) - 1
            last = int(np.searchsorted(offsets, at + len(codes)))
            texts = first + np.flatnonzero(np.diff(offsets[first : last + 1]))
            begins = np.maximum(offsets[texts] - at, 0)
            for i, base in enumerate(self.bases):
                found = np.add.reduceat(codes * self.powers[i][: len(codes)], begins) % PRIME
                found = found * self.inverses[i][begins] % PRIME
                before = max(0, at - int(offsets[texts[0]]))
                found[0] = int(found[0]) * pow(base, before, PRIME) % PRIME
                sums[i, texts] = (sums[i, texts] + found) % PRIME
        out = sums[0]
        for more in sums[1:]:
            out = out << np.uint64(31) | more
        return out.view(np.int64)


def _powers(base: int, size: int) -> np.ndarray:
    out = np.ones(size, np.uint64)
    filled = 1
    while filled < size:
        more = min(filled, size - filled)
        out[filled : filled + more] = out[:more] * np.uint64(pow(base, filled, PRIME)) % PRIME
        filled += more
    return out


def _fingerprinted(texts: DataFrame, bases: tuple[int, ...]) -> DataFrame:
    """``row`` (a number of its own), ``id``, ``mark``, ``n_bytes`` and ``digest`` of every text."""

    def read(batches):
        fingerprints = Fingerprints(bases)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for low, high in row_slices(batch.column(1)):
                data, offsets = text_buffer(batch.column(1).slice(low, high - low))
                data = LOWER[data]
                ends = offsets.tolist()
                digests = [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(ends, ends[1:], strict=False)]
                columns = [
                    pa.array(np.arange(row, row + high - low)),
                    batch.column(0).slice(low, high - low),
                    pa.array(fingerprints.of(data, offsets)),
                    pa.array(np.diff(offsets)),
                    pa.array(digests, pa.string()),
                ]
                row += high - low
                yield pa.RecordBatch.from_arrays(columns, ["row", "id", "mark", "n_bytes", "digest"])

    kind = dict(texts.dtypes)["id"]
    return texts.mapInArrow(read, f"row bigint, id {kind}, mark bigint, n_bytes bigint, digest string")


def _pieces(texts: DataFrame, bases: tuple[int, ...], packed: np.ndarray) -> DataFrame:
    """Pieces of the texts whose fingerprint is marked: ``mark``, ``n_bytes``, place ``at``, ``piece``."""

    def read(batches):
        fingerprints, look = Fingerprints(bases), looker(packed)
        for batch in batches:
            for low, high in row_slices(batch.column(0)):
                data, offsets = text_buffer(batch.column(0).slice(low, high - low))
                data = LOWER[data]
                marks, sizes = fingerprints.of(data, offsets), np.diff(offsets)
                texts = look(marks)
                counts = -(-sizes[texts] // PIECE_BYTES)
                owner = np.repeat(texts, counts)
                at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                begins = offsets[owner] + at * PIECE_BYTES
                ends = np.minimum(begins + PIECE_BYTES, offsets[owner + 1])
                pieces = [data[a:b].tobytes() for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(marks[owner]), pa.array(sizes[owner]), pa.array(at), pa.array(pieces, pa.binary())],
                    ["mark", "n_bytes", "at", "piece"],
                )

    return texts.select("text").mapInArrow(read, "mark bigint, n_bytes bigint, at bigint, piece binary")


def exact_copies(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", bases: tuple[int, ...] = BASES
) -> DataFrame:
    """Which documents have the same text, but for the case of A-Z, and which of them stays.

    Returns a row for every row: the id, ``keep_id`` (the largest id with this text),
    ``group_size``, ``kept`` and ``text_sha256``, of the text with small letters.  Exactly
    one row of each group is kept, also where rows repeat an id or have none; a null id
    counts as the smallest.  Null texts are equal to empty ones.
    """
    spark = documents.sparkSession
    folder = new_run_folder(spark, "exact-copies")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    _fingerprinted(texts, bases).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    same = ["mark", "n_bytes"]
    shared = rows.groupBy(*same).agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    pieces = _pieces(texts, bases, marked(shared, "mark"))
    # Where texts of one fingerprint differ in some piece, their digests tell them apart.
    different = (
        pieces.groupBy(*same, "at", "piece").agg(F.lit(1).alias("one"))
        .groupBy(*same, "at").agg(F.count(F.lit(1)).alias("versions"))
        .where("versions > 1").select(*same).distinct()
    )
    different.write.parquet(f"{folder}/different")
    different = spark.read.parquet(f"{folder}/different").withColumn("differs", F.lit(True))
    split = F.when(F.col("differs"), F.col("digest")).otherwise("")
    rows = rows.join(different, same, "left").withColumn("version", split).drop("differs")

    group = [*same, "version"]
    rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("group_size"), F.max(F.struct("id", "row")).alias("keep")
    ).where("group_size > 1").write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    alone = F.col("group_size").isNull()
    return rows.join(groups, group, "left").select(
        F.col("id").alias(id_column),
        F.when(alone, F.col("id")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (alone | (F.col("row") == F.col("keep.row"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
