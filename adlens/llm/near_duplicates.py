"""Groups of near-duplicate documents, by a multi-index join of MinHash signatures.

A document's signature has 14 components of 16 bits, two of which agree with a
probability equal to the Jaccard similarity of the documents' shingles.  The
signature is split into two chunks of seven.  If two signatures differ in nine
components or fewer, one chunk has at most four that differ (pigeonhole), so
some three components of that chunk agree.  Every choice of three is a join
key, which finds all pairs within distance nine; at a similarity of 0.75 a pair
lies beyond it, and may be missed, with a probability of about 0.0003.

Pairs are not listed within a group.  Documents with equal sets of shingles
are one node.  In each round every key names one of its nodes, and each node is
compared with the most alike of those its keys name outside its own group; this
ties together the bulk of every group.  When a round adds little, the keys that
still hold several groups are taken: nodes outside a key's largest group are
compared with all its nodes of other groups.  A pair comes from the first key it
shares in a chunk only, and not at all if bitmaps of the shingles' hashes already
show too many that one of the two lacks.  Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.components import connected_components
from adlens.llm.marks import looker, marked
from adlens.llm.words import WHITE_SPACE, WordHasher, mix, row_slices, shingles, text_buffer
from adlens.session import new_run_folder

SHINGLE_WORDS = 5
_TOGETHER = (1 << 20, 1000)  # bytes and rows of text that are hashed together
COMPONENTS, CHUNKS, AGREEING = 14, 2, 3
SKETCH = 256  # further components, two bits each, which rule out most unlike pairs
SKETCH_DISTANCE = 76  # exceeded with a probability of about 0.00001 at a similarity of 0.75
_SKETCH = [f"sketch{i}" for i in range(SKETCH // 32)]  # columns of 32 components each

_FLAGS = [f"flags{i}" for i in range(16)]  # columns of 64 bits each: which hashes a set has

# The components of each join key, and their bits in a mask of agreeing components.
_WIDTH = COMPONENTS // CHUNKS
_KEYS = [c for i in range(CHUNKS) for c in combinations(range(i * _WIDTH, (i + 1) * _WIDTH), AGREEING)]

_FACTORS = mix(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)


def _sets(hasher: WordHasher, column: pa.Array) -> list[np.ndarray]:
    """The set of shingles of each text: five words each, or all words if there are fewer."""
    data, offsets = text_buffer(column)
    _, _, words, first = hasher.words(data, offsets)
    runs = shingles(words, SHINGLE_WORDS)
    out = []
    for a, b in zip(first.tolist(), first[1:].tolist(), strict=False):
        if b - a >= SHINGLE_WORDS:
            out.append(np.unique(runs[a : b - SHINGLE_WORDS + 1]))
        else:
            out.append(shingles(words[a:b], b - a) if b > a else words[:0])
    return out


def _signatures(documents: DataFrame) -> DataFrame:
    """Size, 128-bit hash and MinHash components of every document's set."""
    names = ["doc_id", "size", "hash0", "hash1", "signature", *_SKETCH]

    def sign(batches):
        hasher = WordHasher(WHITE_SPACE)
        pairs = np.uint64(2) * np.arange(32, dtype=np.uint64)
        for batch in batches:
            for at, end in row_slices(batch.column(1), *_TOGETHER):
                part = batch.slice(at, end - at)
                sets = _sets(hasher, part.column(1))
                sizes = np.array([len(s) for s in sets], np.int32)
                held = np.flatnonzero(sizes)
                least = np.zeros((SKETCH, len(sets)), np.uint64)
                hashes = np.zeros((2, len(sets)), np.uint64)
                if len(held):
                    values = np.concatenate(sets)
                    begin = np.cumsum(sizes)[held] - sizes[held]
                    for i, factor in enumerate(_FACTORS):
                        least[i, held] = np.minimum.reduceat(values * factor, begin)
                    hashes[0, held] = np.add.reduceat(mix(values), begin)
                    hashes[1, held] = np.add.reduceat(mix(values ^ _FACTORS[0]), begin)
                least = mix(least)
                signature = (least[:COMPONENTS] & np.uint64(0xFFFF)).T.astype(np.int32)
                bits = (least >> np.uint64(62)).reshape(len(_SKETCH), 32, -1)
                sketch = np.bitwise_or.reduce(bits << pairs[None, :, None], axis=1)
                ends = np.arange(len(sets) + 1, dtype=np.int32) * COMPONENTS
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(sizes),
                        *(pa.array(h.view(np.int64)) for h in hashes),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(signature.ravel())),
                        *(pa.array(s.view(np.int64)) for s in sketch),
                    ],
                    names,
                )

    return documents.mapInArrow(
        sign,
        "doc_id bigint, size int, hash0 bigint, hash1 bigint, signature array<int>, "
        + ", ".join(f"{name} bigint" for name in _SKETCH),
    )


def _keys():
    """Join keys of a signature: each choice of agreeing components of each chunk."""
    return F.array(*(F.xxhash64(F.lit(i), *(f"c{at}" for at in c)) for i, c in enumerate(_KEYS)))


def _with_masks(members: DataFrame) -> DataFrame:
    """Adds the ``chosen`` components of the key numbered ``way``, and those of its chunk ``until`` its last."""
    masks = {
        "chosen": [sum(1 << at for at in c) for c in _KEYS],
        "until": [(2 << c[-1]) - (1 << c[0] // _WIDTH * _WIDTH) for c in _KEYS],
    }
    return members.withColumns({name: F.array(*map(F.lit, m))[F.col("way")] for name, m in masks.items()})


def _first_shared(a: str, b: str):
    """Whether a key is the first of its chunk that two nodes share."""
    agree = F.lit(0)
    for i in range(COMPONENTS):
        agree = agree + (F.col(f"{a}.c{i}") == F.col(f"{b}.c{i}")).cast("int") * (1 << i)
    return agree.bitwiseAND(F.col(f"{a}.until")) == F.col(f"{a}.chosen")


def _distance(a: str, b: str):
    """Number of sketch components that differ between two nodes."""
    differ = F.lit(0)
    for part in _SKETCH:
        x = F.col(f"{a}.{part}").bitwiseXOR(F.col(f"{b}.{part}"))
        either = x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555))
        differ = differ + F.bit_count(either)
    return differ


def _alike(a: str, b: str, similarity: float):
    """Whether two nodes of different groups may have the similarity, by sizes and sketches."""
    small, large = F.least(f"{a}.size", f"{b}.size"), F.greatest(f"{a}.size", f"{b}.size")
    apart = F.col(f"{a}.group") != F.col(f"{b}.group")
    return apart & (small >= similarity * large) & (_distance(a, b) <= SKETCH_DISTANCE)


def _from_sets(nodes: DataFrame, documents: DataFrame, make: Callable[[list[np.ndarray]], list[pa.Array]], columns: str) -> DataFrame:
    """The ``columns`` made from the full set of shingles of each ``node`` listed (and of a few others).

    They are made where texts are hashed, so that a task needs one Python worker only.
    """
    packed = marked(nodes, "node")
    names = ["node", *(column.split()[0] for column in columns.split(", "))]

    def of_marked(batches):
        hasher, looked = WordHasher(WHITE_SPACE), looker(packed)
        for batch in batches:
            ids = batch.column(0).fill_null(0).to_numpy()
            part = batch.take(pa.array(looked(ids)))
            for at, end in row_slices(part.column(1), *_TOGETHER):
                some = part.slice(at, end - at)
                yield pa.RecordBatch.from_arrays([some.column(0), *make(_sets(hasher, some.column(1)))], names)

    return documents.mapInArrow(of_marked, f"node bigint, {columns}")


def _listed(sets: list[np.ndarray]) -> list[pa.Array]:
    ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))]


def _flagged(sets: list[np.ndarray]) -> list[pa.Array]:
    bits = np.zeros((len(sets), 64 * len(_FLAGS)), bool)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    bits[owner, np.concatenate(sets) % np.uint64(bits.shape[1])] = True
    return [pa.array(flags) for flags in np.packbits(bits, axis=1).view(np.int64).T]


def _sets_of(nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """The full set of shingles, ``held``, of each listed node."""
    return _from_sets(nodes, documents, _listed, "held array<bigint>")


def _flags_of(nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """A bitmap of the hashes of each listed node's shingles."""
    return _from_sets(nodes, documents, _flagged, ", ".join(f"{f} bigint" for f in _FLAGS))


def _may_share(a: str, b: str, percent: int):
    """Whether the bitmaps leave room for the similarity: a bit that only one has is a shingle the other lacks."""
    fits = F.lit(True)
    for one, other in ((a, b), (b, a)):
        common = F.col(f"{one}.size")
        for f in _FLAGS:
            common = common - F.bit_count(F.col(f"{one}.{f}").bitwiseAND(F.bitwise_not(f"{other}.{f}")))
        fits = fits & ((100 + percent) * common >= percent * (F.col(f"{a}.size") + F.col(f"{b}.size")))
    return fits


def _confirmed(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose full sets are at least ``percent`` alike."""
    sets = _sets_of(pairs.select(F.explode(F.array("u", "v")).alias("node")), documents)
    both = F.size(F.array_intersect("held_u", "held_v"))
    return (
        pairs.join(sets.select(F.col("node").alias("u"), F.col("held").alias("held_u")), "u")
        .join(sets.select(F.col("node").alias("v"), F.col("held").alias("held_v")), "v")
        .where(100 * both >= percent * (F.size("held_u") + F.size("held_v") - both))
        .select("u", "v")
    )


def near_duplicate_groups(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", percent: int = 75
) -> DataFrame:
    """The group of every document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked when their sets of five-word shingles are at least
    ``percent`` alike; ``component_id`` is the smallest id reachable over links.  A
    document without words, or without an id, is linked with nothing and kept.
    Ids must be whole numbers; rows that repeat an id belong to the same group.
    """
    spark = documents.sparkSession
    folder = new_run_folder(spark, "near-duplicates")
    texts = documents.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = stored("signatures", _signatures(texts))
    same = ["size", "hash0", "hash1"]
    classes = (
        signed.where("size > 0 and doc_id is not null")
        .groupBy(*same)  # equal sets have equal sketches and signatures
        .agg(
            F.min("doc_id").alias("node"),
            *(F.first(name).alias(name) for name in _SKETCH),
            *(F.first(F.col("signature")[i]).alias(f"c{i}") for i in range(COMPONENTS)),
        )
    )
    signature = [f"c{i}" for i in range(COMPONENTS)]
    nodes = stored("nodes", classes.select("node", *same, *signature, *_SKETCH))

    entries = nodes.select("node", F.posexplode(_keys()).alias("way", "key"))
    repeated = entries.groupBy("key").count().where("count > 1").select("key")
    shared = stored("shared", entries.join(repeated, "key").select("key", "way", "node"))
    about = nodes.select("node", "size", *_SKETCH)

    def placed(groups: DataFrame) -> DataFrame:
        """Every key's nodes with their group and what comparing them needs."""
        group = F.coalesce("component", "node").alias("group")
        return shared.join(about.join(groups, "node", "left").select(*about.columns, group), "node")

    def joined(groups: DataFrame, found: DataFrame, name: str) -> DataFrame:
        """Groups that further links tie together; a known group takes part as the links to its smallest node."""
        known = groups.select(F.col("node").alias("u"), F.col("component").alias("v"))
        return connected_components(known.union(found), f"{folder}/{name}")

    groups = spark.createDataFrame([], "node bigint, component bigint")
    turn, added, enough = 0, 1, 0.0
    while added > enough:
        members = placed(groups)
        named = members.groupBy("key").agg(
            F.min_by(F.struct(*about.columns, "group"), F.xxhash64("node", F.lit(turn))).alias("b")
        )
        nearest = (
            members.alias("a")
            .join(named, "key")
            .where(_alike("a", "b", percent / 100))
            .groupBy("a.node")
            .agg(F.min(F.struct(_distance("a", "b"), F.col("b.node").alias("v"))).alias("best"))
            .select(F.greatest("node", "best.v").alias("u"), F.least("node", "best.v").alias("v"))
            .distinct()
        )
        found = stored(f"links-{turn}", _confirmed(stored(f"nearest-{turn}", nearest), texts, percent))
        added, enough = found.count(), 0.003 * nodes.count()
        groups = joined(groups, found, f"groups-{turn}") if added else groups
        turn += 1

    members = stored("members", placed(groups))
    sizes = members.groupBy("key", "group").count()
    largest = sizes.groupBy("key").agg(F.max_by("group", F.struct("count", "group")).alias("main"), F.count(F.lit(1)).alias("n"))
    mixed = stored("mixed", members.join(largest.where("n > 1"), "key"))
    remaining = mixed.select("node").distinct()
    flags = _flags_of(remaining, texts).join(nodes.select("node", *signature), "node")
    mixed = _with_masks(mixed.join(flags, "node"))
    # Columns that can't be null keep the condition below small enough to be compiled.
    mixed = mixed.select(*(F.coalesce(c, F.lit(0)).alias(c) for c in mixed.columns))
    across = (
        mixed.where("group != main")
        .alias("a")
        .join(mixed.alias("b"), "key")
        .where((F.col("b.group") == F.col("b.main")) | (F.col("a.node") > F.col("b.node")))
        .where(_alike("a", "b", percent / 100))
        .where(_may_share("a", "b", percent))
        .where(_first_shared("a", "b"))
        .select(F.greatest("a.node", "b.node").alias("u"), F.least("a.node", "b.node").alias("v"))
        .distinct()
    )
    more = stored("more-links", _confirmed(stored("across", across), texts, percent))
    groups = groups if more.isEmpty() else joined(groups, more, "groups")

    component = nodes.join(groups, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    found = F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("component")), F.col("doc_id"))
    return signed.join(component, same, "left").select(
        "doc_id",
        F.col("size").cast("bigint").alias("n_shingles"),
        found.alias("component_id"),
        F.coalesce(F.col("doc_id") == found, F.lit(True)).alias("kept"),
    )
