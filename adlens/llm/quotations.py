"""Conversations rebuilt from messages that quote one another.

Lines that start with ``>`` are quoted, once for each ``>``.  A run of lines of one
level is a passage.  Quoted passages, and all that a message quotes at one level, are
matched with what messages wrote themselves, by a hash of the normalised text.  A
message answers the one it quotes at the lowest level that is known.  Linked messages
form a conversation, whose turns are in order of sending and hold only what their
sender wrote.

Many messages may have written the same text, such as short thanks.  Then the one
meant is the one that itself quotes what stands at the deeper levels of the quotation:
the more levels agree, the better, and the latest before the quoting message of those
that agree equally far.

Such texts are matched by a running look-back over each hash, never in pairs.  A
text that very many messages have is dealt into several ranges of time; each range
takes over the latest message of the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.components import connected_components
from adlens.session import new_run_folder

_QUOTE = r"^(?:\s?>)+ ?"


def _plain(text: Column) -> Column:
    """A text in lower case with single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _joined(passages: Column) -> Column:
    return F.array_join(F.transform(passages, lambda p: p["text"]), "\n")


def _marks(texts: Column) -> Column:
    return F.transform(texts, lambda t: F.struct(t["level"].alias("level"), F.xxhash64(t["text"]).alias("mark")))


def with_passages(messages: DataFrame, text: str, name: str = "passages") -> DataFrame:
    """``messages`` and each text's passages in order: their quote ``level`` and ``text`` without quote marks."""
    # Each step is a column of its own, so that it is computed once for a row.
    rows = messages.withColumn("_lines", F.split(text, "\n", -1))
    level = F.transform(
        "_lines", lambda line: F.length(F.regexp_replace(F.regexp_extract(line, _QUOTE, 0), "[^>]", ""))
    )
    rows = rows.withColumn("_levels", level)
    opens = F.filter(
        F.sequence(F.lit(0), F.size("_levels") - 1),
        lambda i: (i == 0) | (F.get("_levels", i) != F.get("_levels", i - 1)),
    )
    rows = rows.withColumn("_opens", opens)

    def passage(at: Column, i: Column) -> Column:
        end = F.coalesce(F.get("_opens", i + 1), F.size("_levels"))
        lines = F.transform(F.slice("_lines", at + 1, end - at), lambda line: F.regexp_replace(line, _QUOTE, ""))
        return F.struct(F.get("_levels", at).alias("level"), F.array_join(lines, "\n").alias("text"))

    passages = F.when(F.col(text).isNotNull(), F.transform("_opens", passage))
    return rows.withColumn(name, passages).drop("_lines", "_levels", "_opens")


def _known_quotes(marks: DataFrame) -> DataFrame:
    """What each message quotes at its lowest level that an earlier message wrote; ``sole`` is the only writer, if there is one."""
    writers = (
        marks.where("level = 0")
        .groupBy("mark")
        .agg(F.min(F.struct("sent", "message_id")).alias("earliest"), F.min("message_id").alias("a"), F.max("message_id").alias("b"))
        .select("mark", "earliest", F.when(F.col("a") == F.col("b"), F.col("a")).alias("sole"))
    )
    known = (
        marks.where("level > 0")
        .join(writers, "mark")
        .where((F.col("earliest") < F.struct("sent", "message_id")) & (F.col("sole").isNull() | (F.col("sole") != F.col("message_id"))))
        .groupBy("message_id")
        .agg(F.min("level").alias("lowest"), F.collect_list(F.struct("level", "sent", "mark", "deeper", "sole")).alias("quotes"))
    )
    return known.select("message_id", "lowest", F.explode("quotes").alias("q")).where("q.level = lowest").select("message_id", "q.*")


def _best_sources(marks: DataFrame, quotes: DataFrame, folder: str) -> DataFrame:
    """For each quote of a text with several writers, the latest earlier one (``source``) at each ``depth`` of agreement."""

    def keys(rows: DataFrame, writes: bool) -> DataFrame:
        # A key for the text alone, one for it with the next level, and so on.
        grown = F.aggregate(
            "deeper", F.array("mark"), lambda so_far, mark: F.concat(so_far, F.array(F.xxhash64(F.element_at(so_far, -1), mark)))
        )
        return rows.select("message_id", "sent", F.lit(writes).alias("writes"), F.posexplode(grown).alias("depth", "key"))

    written = marks.where("level = 0").join(quotes.select("mark").distinct(), "mark", "left_semi")
    keys(quotes, False).union(keys(written, True)).repartitionByRange("key", "sent", "message_id").withColumn(
        "range", F.spark_partition_id()
    ).write.parquet(folder)
    rows = marks.sparkSession.read.parquet(folder)
    # What a message quotes comes before what it writes, so that it can't be its own source.
    before = Window.partitionBy("key", "range").orderBy("sent", "message_id", "writes").rowsBetween(Window.unboundedPreceding, -1)
    latest = rows.groupBy("key", "range").agg(
        F.max_by("message_id", F.when(F.col("writes"), F.struct("sent", "message_id"))).alias("latest")
    )
    ranges = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = latest.select("key", "range", F.last("latest", ignorenulls=True).over(ranges).alias("earlier"))
    writer = F.when(F.col("writes"), F.col("message_id"))
    return (
        rows.withColumn("source", F.last(writer, ignorenulls=True).over(before))
        .where("not writes")
        .join(earlier.where("earlier is not null"), ["key", "range"], "left")
        .select("message_id", "depth", F.coalesce("source", "earlier").alias("source"))
        .where("source is not null and source != message_id")
    )


def rebuild_conversations(
    messages: DataFrame, *, id_column: str = "message_id", order_column: str = "sent_at", text_column: str = "text"
) -> DataFrame:
    """Turns of conversations: ``conversation_id``, ``turn``, ``message_id``, ``reply_to``, ``text``.

    ``conversation_id`` is the smallest message id of a conversation.  A message that
    quotes nothing known, or has no id, is a conversation of its own or goes on one that
    quotes it.  Null texts stay null; ids must be whole numbers, and equal ids are one message.
    """
    spark = messages.sparkSession
    folder = new_run_folder(spark, "conversations")
    rows = messages.select(
        F.col(id_column).cast("bigint").alias("message_id"),
        F.col(order_column).alias("sent"),
        F.col(text_column).alias("body"),
    )
    own = F.trim(_joined(F.filter("passages", lambda p: p["level"] == 0)))
    levels = F.array_sort(F.array_distinct(F.transform("passages", lambda p: p["level"])))
    by_level = F.transform(
        levels,
        lambda level: F.struct(
            level.alias("level"), _plain(_joined(F.filter("passages", lambda p: p["level"] == level))).alias("text")
        ),
    )
    single = F.transform("passages", lambda p: F.struct(p["level"].alias("level"), _plain(p["text"]).alias("text")))
    (
        with_passages(rows, "body")
        .withColumn("by_level", F.filter(by_level, lambda t: t["text"] != ""))
        .withColumn("texts", F.array_distinct(F.concat("by_level", F.filter(single, lambda t: t["text"] != ""))))
        .select(
            "message_id",
            "sent",
            F.when(F.col("body").isNotNull(), own).alias("own"),
            _marks(F.col("by_level")).alias("levels"),
            _marks(F.col("texts")).alias("marks"),
        )
        .write.parquet(f"{folder}/messages")
    )
    parsed = spark.read.parquet(f"{folder}/messages")
    marks = (
        parsed.where("message_id is not null")
        .select("message_id", "sent", "levels", F.explode("marks").alias("m"))
        .select("message_id", "sent", "m.*", F.expr("transform(filter(levels, l -> l.level > m.level), l -> l.mark)").alias("deeper"))
    )
    _known_quotes(marks).write.parquet(f"{folder}/quotes")
    quotes = spark.read.parquet(f"{folder}/quotes")
    replies = (
        quotes.where("sole is not null")
        .select("message_id", F.lit(None).cast("int").alias("depth"), F.col("sole").alias("source"))
        .union(_best_sources(marks, quotes.where("sole is null"), f"{folder}/marks"))
        .groupBy("message_id")
        .agg(F.max_by("source", F.struct(F.col("depth").isNull(), "depth", "source")).alias("reply_to"))
    )
    replies.write.parquet(f"{folder}/replies")
    replies = spark.read.parquet(f"{folder}/replies")
    links = replies.select(F.col("message_id").alias("u"), F.col("reply_to").alias("v"))
    groups = connected_components(links, f"{folder}/groups").withColumnRenamed("node", "message_id")
    turns = Window.partitionBy("conversation_id").orderBy("sent", "message_id")
    return (
        parsed.join(replies, "message_id", "left")
        .join(groups, "message_id", "left")
        .withColumn("conversation_id", F.coalesce("component", "message_id"))
        .select("conversation_id", F.row_number().over(turns).alias("turn"), "message_id", "reply_to", F.col("own").alias("text"))
    )
