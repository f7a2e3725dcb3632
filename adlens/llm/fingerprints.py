"""Document fingerprints by consistent weighted sampling.

A document is a set of words weighted by how often they occur.  For each of the
samples every word draws two gamma variables and a uniform one from its hash;
from them and its weight follow a level and a value, and the word with the
smallest value is the sample, together with its level.  Two documents draw the
same sample with a probability equal to their generalised Jaccard similarity:
the sum of the smaller weights over the sum of the larger ones.

All of it is DataFrame expressions.  Documents are dealt once into ranges of
ids; everything after that is grouped within a range, without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLES = 32
_ID_BITS = 20  # of a sample's identity; the value is kept in the bits above


def _sample(word: str, log_weight: str, i: int) -> Column:
    """The value of a word for sample ``i``, with the word and level's identity below it."""
    one, two = F.xxhash64(word, F.lit(i)), F.xxhash64(word, F.lit(i), F.lit(1))

    def uniform(bits: Column, shift: int, width: int) -> Column:
        return (F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << width) - 1)) + 0.5) / (1 << width)

    rate = -F.log(uniform(one, 0, 24) * uniform(one, 24, 24))  # Gamma(2, 1), as is the next
    scale = -F.log(uniform(two, 0, 24) * uniform(two, 24, 24))
    offset = uniform(two, 48, 16)
    level = F.floor(F.col(log_weight) / rate + offset)
    value = F.log(scale) - rate * (level - offset + 1)
    identity = F.xxhash64(one, level).bitwiseAND(F.lit((1 << _ID_BITS) - 1))
    return F.shiftleft(((value + 128) * (1 << 32)).cast("bigint"), _ID_BITS).bitwiseOR(identity)


def _likeness(a: str, b: str) -> Column:
    equal = F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)
    return F.size(equal) / SAMPLES


def _text_of(signature: str) -> Column:
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.lower(F.hex(x)), _ID_BITS // 4, "0")), "")


def _with_next(documents: DataFrame, ranges: int) -> tuple[DataFrame, Window]:
    """Documents dealt into ranges of ids, with copies that show each range its successor."""
    shares = [i / ranges for i in range(1, ranges)]
    least, cuts = documents.agg(F.min("doc_id"), F.percentile_approx("doc_id", shares, 10_000)).first()
    cuts = sorted({c for c in cuts or [] if c > least})
    part = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= F.col("doc_id"))) if cuts else F.lit(0)
    opens = F.col("doc_id").isin(cuts) if cuts else F.lit(False)
    before = F.when(opens, part - 1)
    unnamed = documents.where("doc_id is null").limit(1).count() > 0  # these come first
    first = F.col("doc_id").isNull() if unnamed else F.col("doc_id") == F.lit(least)
    around = F.when(first, F.lit(len(cuts)))
    places = F.array(
        F.struct(part.alias("part"), F.lit(0).alias("copy")),
        F.struct(before.alias("part"), F.lit(1).alias("copy")),
        F.struct(around.alias("part"), F.lit(1).alias("copy")),
    )
    dealt = documents.withColumn("place", F.explode(places)).where("place.part is not null")
    order = Window.partitionBy("part").orderBy("copy", F.col("doc_id").asc_nulls_first(), "text")
    return dealt.select("doc_id", "text", "place.*"), order


def edited_fingerprints(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of documents and of their edits, and how alike they are.

    The edited text has the second half of its characters replaced by the first ones
    of the next document, in order of ids (equal ids by text, null ids first; the first
    follows the last).  Null texts count as empty; texts without words have equal
    fingerprints.  Words are separated by white space.
    """
    spark = documents.sparkSession
    texts = documents.select(
        F.col(id_column).cast("bigint").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text")
    )
    dealt, order = _with_next(texts, 8 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")),
        F.substring(F.coalesce("next", F.lit("")), F.lit(1), half),
    )
    rows = (
        dealt.withColumn("next", F.lead("text").over(order))
        .withColumn("at", F.row_number().over(order))
        .withColumn("n_chars", F.char_length("text").cast("bigint"))
        .withColumn("edited", edited)
        .withColumn("sha", F.sha2("edited", 256))
    )
    # The hash travels as four numbers, since grouping by numbers is far cheaper than by strings.
    digest = [F.conv(F.substring("sha", 1 + 16 * i, 16), 16, -10).cast("bigint").alias(f"sha{i}") for i in range(4)]
    key = ["part", "at", "copy", "doc_id", "n_chars", *(f"sha{i}" for i in range(4))]
    words = (
        rows.select(
            "part", "at", "copy", "doc_id", "n_chars", *digest,
            F.posexplode(F.array("text", "edited")).alias("side", "body"),
        )
        .select(*key, "side", F.explode(F.split("body", r"\s+")).alias("word"))
        .groupBy(*key, F.xxhash64("word").alias("word"), (F.col("word") == "").alias("blank"))
        .agg(F.sum(1 - F.col("side")).alias("n0"), F.sum("side").alias("n1"))
        .select(*key, "word", *(F.when(~F.col("blank") & (F.col(n) > 0), F.log(n)).alias(n) for n in ("n0", "n1")))
    )
    least = [F.min(_sample("word", n, i)).alias(f"{n}_{i}") for n in ("n0", "n1") for i in range(SAMPLES)]

    def signature(n: str) -> Column:
        ids = (F.coalesce(F.col(f"{n}_{i}").bitwiseAND(F.lit((1 << _ID_BITS) - 1)), F.lit(0)) for i in range(SAMPLES))
        return F.array(*ids)

    signed = words.groupBy(*key).agg(*least).select(*key, signature("n0").alias("own"), signature("n1").alias("edit"))
    follows = Window.partitionBy("part").orderBy("at")
    sha = F.concat(*(F.lpad(F.lower(F.hex(f"sha{i}")), 16, "0") for i in range(4)))
    return (
        signed.withColumn("next", F.lead("own").over(follows))
        .where("copy = 0")
        .select(
            "doc_id",
            "n_chars",
            sha.alias("edited_sha256"),
            _text_of("own").alias("fingerprint"),
            _text_of("edit").alias("edited_fingerprint"),
            _likeness("own", "edit").alias("near_edited"),
            F.coalesce(_likeness("own", "next"), F.lit(0.0)).alias("near_next"),
        )
    )
