"""Phrases whose words keep together, by dynamic itemset counting.

Texts are dealt into shards, which are scanned in turns.  A scan counts phrases of
all lengths at once: words from the start, and a longer phrase as soon as the two
phrases it is made of (without its last and without its first word) have both reached
the threshold.  Such a phrase is counted in every shard once, so each runs through one
full cycle from where it began.  Scans end when no shard is left that was last read
before some phrase reached the threshold.

The threshold holds for a shard: its share of the occurrences wanted in all.  A phrase
that has these has its share in at least one shard, so none is missed, and counts of
earlier shards need not be added up again after each scan.

Scans count phrases by hash only.  Nearly every phrase occurs once, so its text would
take far more room than all else.  Which hashes reached the threshold is kept as bits, of
a fixed size.  Phrases that share a bit with such a one may be counted without need, never
left out: whether a shard has counted a phrase follows from the bits that it was read with.
In the end texts are read once more, to count by text the phrases whose bits are set.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.marks import looker
from adlens.llm.words import WordHasher, mix, row_slices
from adlens.session import new_run_folder

FILTER_BITS = 1 << 26
_RANGE_BITS = 1 << 16  # of the filter, whose hashes are counted together
_TEXT_BYTES = 8 << 20  # counted together
_UNKNOWN = "und"
_DEALT = 64  # groups in which phrases are ranked before the best of all are
_BASE = np.uint64(0x9E3779B97F4A7C15)

# Bytes as phrases have them: small letters, and one mark for all that ends a piece.
_BREAK = b"."
_BREAKS = b".,;:!?\n\v\f\r"
_NORMAL = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + _BREAKS, b"abcdefghijklmnopqrstuvwxyz" + len(_BREAKS) * _BREAK)
_IS_BREAK = np.isin(np.arange(256), list(_BREAKS))

_COUNTS = "lang string, size int, phrase string, a bigint"


class _Sent:
    """Bits on their way to the tasks: mostly zeros, so they are sent compressed."""

    def __init__(self, packed: np.ndarray):
        self.data = zlib.compress(packed, 1)

    def bits(self) -> np.ndarray:
        return np.frombuffer(zlib.decompress(self.data), np.uint8)


_hasher = lru_cache(maxsize=1)(lambda: WordHasher((9, 32, *_BREAKS)))


def _word_marks(language: str, text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of all words; places follow each other within a piece only."""
    data = np.frombuffer(text, np.uint8)
    starts, _, marks, _ = _hasher().words(data, np.array([0, len(data)]))
    places = np.arange(len(starts)) + np.searchsorted(np.flatnonzero(_IS_BREAK[data]), starts)
    return places, marks ^ np.uint64(zlib.crc32(language.encode()))


def _active(places: np.ndarray, marks: np.ndarray, longest: int, now: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Length, places and hashes of the phrases whose parts are marked, and which of them are marked themselves."""
    look = looker(now)
    last = np.zeros(places[-1] + 1 if len(places) else 0, np.uint64)
    last[places] = marks
    for size in range(1, longest + 1):
        often = look(marks)
        yield size, places, marks, often
        places, marks = places[often], marks[often]
        # Both parts are marked: the phrase that starts here, and the one that starts at the next word.
        pairs = np.flatnonzero(places[1:] == places[:-1] + 1)
        places, marks = places[pairs], marks[pairs]
        marks = mix(marks * _BASE + last[places + size])


def new_marks(language: str, texts: list[bytes], longest: int, now: np.ndarray, before: np.ndarray | None) -> np.ndarray:
    """Hashes of all occurrences in ``texts`` of phrases active now but not ``before``.

    ``before`` is None where the texts haven't been read yet.
    """
    words = _word_marks(language, _BREAK.join(texts))
    if before is None:
        return np.concatenate([marks for _, _, marks, _ in _active(*words, longest, now)])
    both = zip(_active(*words, longest, now), _active(*words, longest, before), strict=True)
    return np.concatenate([marks[~np.isin(places, done, assume_unique=True)] for (_, places, marks, _), (_, done, _, _) in both])


def count_phrases(language: str, texts: list[bytes], longest: int, often: np.ndarray) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """Length, phrases and their counts in ``texts``, of marked phrases; first, as length 0, the number of words."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    breaks = numbers[_BREAK]
    tokens = _BREAK.join(texts).translate(_NORMAL).replace(_BREAK, b" . ").split()
    words = np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))
    del tokens
    vocabulary = pa.array(list(numbers), pa.binary())
    _, marks = _word_marks(language, b" ".join(numbers))  # of all but the break, which comes first
    first = np.flatnonzero(words != breaks)
    yield 0, pa.array([b""], pa.binary()), np.array([len(first)])
    names, phrase = vocabulary, words
    for size, places, _, held in _active(first, marks[words[first] - 1], longest, often):
        places = places[held]
        if not len(places):
            return
        found = phrase[places]
        if size > 1:
            found = found * len(vocabulary) + words[places + size - 1]
        found, inverse, counts = np.unique(found, return_inverse=True, return_counts=True)
        if size > 1:
            heads, ends = np.divmod(found, len(vocabulary))
            names = pc.binary_join_element_wise(names.take(pa.array(heads)), vocabulary.take(pa.array(ends)), b" ")
        else:
            names = names.take(pa.array(found))
        phrase = np.full(len(words), -1)
        phrase[places] = inverse
        yield size, names, counts


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Texts that are counted together."""
    for batch in batches:
        for low, high in row_slices(batch.column(1), _TEXT_BYTES):
            texts: dict[str, list[bytes]] = {}
            part = batch.slice(low, high - low)
            for language, text in zip(part.column(0).to_pylist(), part.column(1).cast(pa.binary()).to_pylist(), strict=True):
                texts.setdefault(language, []).append(text)
            yield from texts.items()


def _reaching(shard: DataFrame, longest: int, now: np.ndarray, before: np.ndarray | None, least: int) -> np.ndarray:
    """Bits of the phrases that became active since the shard was last read, and occur ``least`` times in it.

    Hashes travel in ranges, as 32 bits each: 16 for the bit within the range, and 16 that
    tell apart most phrases with the same bit.
    """
    sent = _Sent(now), None if before is None else _Sent(before)

    def scan(batches):
        now, before = (x and x.bits() for x in sent)
        for language, texts in _by_language(batches):
            marks = new_marks(language, texts, longest, now, before)
            codes = np.sort((marks % np.uint64(FILTER_BITS)) << np.uint64(16) | marks >> np.uint64(48))
            if len(codes) > least:  # more occurrences than wanted tell nothing new
                codes = codes[np.append(np.ones(least, bool), codes[least:] != codes[:-least])]
            ranges, begin = np.unique(codes >> np.uint64(32), return_index=True)
            parts = np.split(codes.astype(np.uint32), begin[1:]) if len(begin) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(ranges.astype(np.int32)), pa.array([part.tobytes() for part in parts], pa.binary())], ["range", "codes"]
            )

    def reach(batches):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for number, parts in groupby(rows, itemgetter(0)):
            codes = np.sort(np.frombuffer(b"".join(part for _, part in parts), np.uint32))
            last = codes[least - 1 :]
            flags = np.zeros(_RANGE_BITS, bool)
            flags[last[last == codes[: len(last)]] >> 16] = True
            if flags.any():
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([np.packbits(flags).tobytes()])], ["range", "bits"])

    scanned = shard.mapInArrow(scan, "range int, codes binary").repartition("range").sortWithinPartitions("range")
    packed = np.zeros((FILTER_BITS // _RANGE_BITS, _RANGE_BITS // 8), np.uint8)
    for number, bits in scanned.mapInArrow(reach, "range int, bits binary").collect():  # FILTER_BITS / 8 bytes at most
        packed[number] = np.frombuffer(bytes(bits), np.uint8)
    return packed.ravel()


def phrase_counts(texts: DataFrame, folder: str, longest: int, least: int, shards: int) -> DataFrame:
    """``lang``, ``size``, ``phrase`` and count ``a`` of the phrases found at least ``least`` times.

    Column ``n`` is the number of words of the language.
    """
    spark = texts.sparkSession
    dealt = texts.withColumn("shard", F.monotonically_increasing_id() % shards)
    dealt.write.partitionBy("shard").parquet(f"{folder}/texts")
    stored = spark.read.schema("lang string, text string, shard int").parquet(f"{folder}/texts")

    now = np.zeros(FILTER_BITS // 8, np.uint8)
    read_with: list[np.ndarray | None] = [None] * shards
    for turn in count():
        shard = turn % shards
        if read_with[shard] is not now:
            rows = stored.where(F.col("shard") == shard).select("lang", "text")
            more = now | _reaching(rows, longest, now, read_with[shard], -(-least // shards))
            read_with[shard] = now
            now = more if (more != now).any() else now
        if all(bits is now for bits in read_with):
            break
    often = _Sent(now)

    def tally(batches):
        bits = often.bits()
        for language, bodies in _by_language(batches):
            for size, names, counts in count_phrases(language, bodies, longest, bits):
                columns = [
                    pa.repeat(language, len(names)),
                    pa.repeat(pa.scalar(size, pa.int32()), len(names)),
                    names.cast(pa.string()),
                    pa.array(counts),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "size", "phrase", "a"])

    counted = stored.select("lang", "text").mapInArrow(tally, _COUNTS).groupBy("lang", "size", "phrase").agg(F.sum("a").alias("a"))
    counted.where((F.col("a") >= least) | (F.col("size") == 0)).write.parquet(f"{folder}/counts")
    counts = spark.read.schema(_COUNTS).parquet(f"{folder}/counts")
    sizes = counts.where("size = 0").select("lang", F.col("a").alias("n"))
    return counts.where("size > 0").join(sizes, "lang")


def _part(words, begin, size):
    return F.array_join(F.slice(words, begin, size), " ")


def scored_phrases(totals: DataFrame) -> DataFrame:
    """Phrases of two words and more that no longer one covers, with their weakest ``cut``."""
    found = totals.where(F.col("size") > 1).withColumn("words", F.split("phrase", " "))
    cuts = found.select("lang", "phrase", "size", "a", "n", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    left = totals.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l"))
    right = totals.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r"))
    exact = {x: F.col(x).cast("decimal(15,0)") for x in "alr"}
    scored = (
        cuts.withColumn("head", _part(F.col("words"), F.lit(1), F.col("k")))
        .withColumn("tail", _part(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k")))
        .join(left, ["lang", "head"])
        .join(right, ["lang", "tail"])
        .withColumn("above", exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)"))
        .withColumn("below", exact["l"] * exact["r"])
        .withColumn("score", F.expr("above div below"))
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("size") - 1),
            lambda n: F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: _part(F.col("words"), i, n)),
        )
    )
    around = (
        found.where("size > 2")
        .select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("around"))
        .groupBy("lang", "phrase")
        .agg(F.max("around").alias("around"))
    )
    return scored.join(around, ["lang", "phrase"], "left").where("around is null or 100 * around < 50 * a")


def mine_phrases(
    documents: DataFrame,
    *,
    text_column: str = "text",
    language_column: str = "lang",
    longest: int = 3,
    least: int = 10,
    most: int = 2000,
    shards: int = 4,
) -> DataFrame:
    """Each language's phrases of 2 to ``longest`` words that are more common than their parts suggest.

    Words are lower-cased (A-Z) and end at spaces and tabs; phrases don't reach across
    ``.,;:!?`` and line ends.  A phrase found ``a`` times is cut in two where
    ``a * a / (l * r)`` is smallest, with ``l`` and ``r`` the counts of its parts;
    ``score`` is a million times that, rounded down.  A phrase is left out if a longer one
    that contains it has at least half its count.  ``n`` is the number of words of the language.

    Null texts count as empty, a null language as ``und``.  Without texts the result is empty.
    """
    folder = new_run_folder(documents.sparkSession, "phrases")
    texts = documents.select(
        F.coalesce(F.col(language_column).cast("string"), F.lit(_UNKNOWN)).alias("lang"), F.col(text_column).alias("text")
    ).where("text is not null")
    counts = phrase_counts(texts, folder, longest, least, shards)
    counts.write.parquet(f"{folder}/totals")
    totals = documents.sparkSession.read.parquet(f"{folder}/totals")

    best = scored_phrases(totals)
    order = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    ranked = (
        best.select("lang", "phrase", "a", "n", "cut.l", "cut.r", "cut.score")
        .withColumn("group", F.pmod(F.xxhash64("phrase"), F.lit(_DEALT)))
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "group").orderBy(*order)))
        .where(F.col("rank") <= most)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
        .where(F.col("rank") <= most)
    )
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
