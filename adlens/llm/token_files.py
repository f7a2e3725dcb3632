"""Token-id files: documents as range-coded ids, in order of their ids.

A file holds segments of up to four million ids.  A segment lists its documents
and their lengths, and carries the ids in independent, checksummed blocks.
Spark writes the files, so a lost executor's part is written again.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adlens.llm import range_coder
from adlens.llm.words import row_slices

SEGMENT_IDS = 1 << 22
_REMEMBERED_WORDS = 200_000
_LONG = 40  # characters; longer words are not remembered
_TOGETHER = 1_000  # words that are encoded in one call
_MARK = "\x01"
_BETWEEN = f" {_MARK} "  # stands between them, a token that no word without this character has
_PART = 1 << 16  # characters of a long word that are encoded in one call, and up to the next digit
_LONG_PARTS = re.compile(f"(?s).{{{_PART}}}[^0-9]*[0-9]?|.+")
_SEGMENT = pa.schema(
    [
        ("shard", pa.int32()),
        ("offset", pa.int64()),
        ("n_ids", pa.int64()),
        ("documents", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("block_bytes", pa.list_(pa.int32())),
        ("checksums", pa.list_(pa.int64())),
        ("data", pa.binary()),
    ]
)
_SEGMENT_DDL = (
    "shard int, offset bigint, n_ids bigint, documents array<bigint>, lengths array<bigint>, "
    "block_bytes array<int>, checksums array<bigint>, data binary"
)


class WordTokenizer:
    """Ids of texts for tokenizers that drop white space, word by word, remembering words.

    What it remembers is bounded in bytes: short words only, and a number of them.  Long
    runs without a space are encoded in parts, cut after digits, which always are tokens
    of their own.  Only a single run of letters is ever encoded as a whole.
    """

    def __init__(self, tokenizer: str):
        self.library = Tokenizer.from_str(tokenizer)
        self.library.no_padding()
        self.library.no_truncation()
        if self._ids("a b 1c" + _BETWEEN) != [i for w in ("a", "b", "1", "c", _BETWEEN) for i in self._ids(w)]:
            raise ValueError("only tokenizers that drop white space and split digits from letters are supported")
        (self.between,) = self._ids(_BETWEEN)
        self.words: dict[str, bytes] = {}

    def _ids(self, text: str) -> list[int]:
        return self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _long(self, word: str) -> bytes:
        parts = _LONG_PARTS.findall(word) if len(word) > _PART else [word]
        return b"".join(np.array(self._ids(part), np.uint16).tobytes() for part in parts)

    def _together(self, words: list[str]) -> list[bytes]:
        ids = np.array(self._ids(_BETWEEN.join(words)), np.uint16)
        ends = [*np.flatnonzero(ids == self.between).tolist(), len(ids)]
        return [ids[a:b].tobytes() for a, b in zip([0, *(e + 1 for e in ends)], ends, strict=False)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as 16-bit integers; null counts as empty."""
        cut = [(t or "").split(" ") for t in texts]
        new = {w for words in cut for w in words}.difference(self.words)
        if len(self.words) + len(new) > _REMEMBERED_WORDS:
            self.words = {w: self.words[w] for words in cut for w in words if w in self.words}
        long = [w for w in new if len(w) > _LONG or _MARK in w]
        short = list(new.difference(long))
        for at in range(0, len(short), _TOGETHER):
            group = short[at : at + _TOGETHER]
            self.words.update(zip(group, self._together(group), strict=True))
        self.words.update((w, self._long(w)) for w in long)
        found = [b"".join(map(self.words.__getitem__, words)) for words in cut]
        for word in long:
            del self.words[word]
        return found


@lru_cache(maxsize=1)
def _word_tokenizer(tokenizer: str) -> WordTokenizer:
    """One for all tasks of a worker, so that words are learned once."""
    return WordTokenizer(tokenizer)


def write_token_files(
    documents: DataFrame, path: str, tokenizer_path: str, end_id: int, *, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode documents, each followed by ``end_id``, and write them in order of their ids.

    Null texts count as empty; null ids come first.  Ids above 65,534 are refused.
    """
    tokenizer = Path(tokenizer_path).read_text(encoding="utf-8")

    def segments(batches):
        encoder, end = _word_tokenizer(tokenizer), np.uint16(end_id).tobytes()
        shard, written = TaskContext.get().partitionId(), 0
        names: list[int | None] = []
        held: list[bytes] = []

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), np.uint16)
            data, sizes, sums = range_coder.encode(ids)
            row = (shard, written, len(ids), names, [len(h) // 2 for h in held], sizes, sums, data)
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _SEGMENT, strict=True)], schema=_SEGMENT)

        size = 0
        for batch in batches:
            for at, to in row_slices(batch.column(1)):
                encoded = encoder.encode(batch.column(1)[at:to].to_pylist())
                for name, ids in zip(batch.column(0)[at:to].to_pylist(), encoded, strict=True):
                    names.append(name)
                    held.append(ids + end)
                    size += len(held[-1]) // 2
                    if size >= SEGMENT_IDS:
                        yield segment()
                        written += size
                        names, held, size = [], [], 0
        if held:
            yield segment()

    texts = documents.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    # Ranges without a number, so that Spark may join small neighbours; their order stays.
    ordered = texts.repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(
        F.col("doc_id").asc_nulls_first(), "text"
    )
    ordered.mapInArrow(segments, _SEGMENT_DDL).write.option("compression", "none").parquet(path)


def read_token_files(
    spark: SparkSession, path: str, summarize: Callable[[np.ndarray], int] | None = None
) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens``, ``ids``.

    With ``summarize``, a number made from each document's ids takes the place of ``ids``.
    """
    files = spark.read.schema(_SEGMENT_DDL).parquet(path)
    # One row for each shard, which one task wrote.
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    kind, name = (pa.int64(), "summary") if summarize else (pa.list_(pa.int32()), "ids")

    def read(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = range_coder.decode(row["data"], row["block_bytes"], row["checksums"], row["n_ids"])
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                texts = [ids[a:b] for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["documents"], pa.int64()),
                        pa.array(starts + row["offset"] + row["base"]),
                        pa.array(row["lengths"], pa.int64()),
                        pa.array([summarize(t) if summarize else t for t in texts], kind),
                    ],
                    ["doc_id", "start", "n_tokens", name],
                )

    ddl = f"doc_id bigint, start bigint, n_tokens bigint, {name} {'bigint' if summarize else 'array<int>'}"
    return files.join(F.broadcast(shards), "shard").mapInArrow(read, ddl)


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
