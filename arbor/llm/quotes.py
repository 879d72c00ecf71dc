"""Build conversations from messages that quote each other.

Replies carry earlier messages as quoted lines (``> text``, ``> > older text``).  Each
message is split into its own text and its quoted passages by level.  A passage is
normalised and hashed together with the older levels it carries, and joined to the latest
earlier message that consists of the same texts.  So a reply to the second "Yes." finds the
right one by what that one quoted.  Of several matches the lowest quote level counts, then
the one that agrees on most levels.  Following the replies gives the conversations, listed
in order without the quotes.

Where only a part of a message is quoted, its single lines are looked up in the same way,
and the message with most of them counts.  A lookup returns one message, so a phrase that
everybody uses does not join all its writers to all its quotes.

Only DataFrame functions run here.  Defined cases: a null text is a message without text; a
quote of an unknown message falls back to the next older level, then to none, which starts a
conversation; a message never answers itself or a later one; messages of one scope with
equal order are ordered by id; very long texts are one row of lines; an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arbor.llm.storage import stored
from arbor.operators.ranking import consecutive_positions

_MARK = r"^(?:[ \t]*>)+"
_ROW_BITS = 33


def _hashed(text: Column) -> Column:
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(text), r"\s+", " ")))


def parse_messages(messages: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, own, quoted): the own text, and the quoted lines that are not blank with their levels."""
    lines = F.transform(F.split(text_col, "\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, _MARK, 0), "[^>]", "")).alias("level"), line.alias("line")))
    own = F.array_join(F.transform(F.filter("lines", lambda q: q["level"] == 0), lambda q: q["line"]), "\n")
    quoted = F.transform(F.filter("lines", lambda q: q["level"] > 0), lambda q: F.struct(
        q["level"].alias("level"), F.trim(F.regexp_replace(F.regexp_replace(q["line"], _MARK, ""), r"\s+", " ")).alias("line")))
    return (messages.select(F.col(id_col).alias("id"), lines.alias("lines"))
                    .select("id", F.btrim(own, F.lit("\n")).alias("own"),
                            F.coalesce(F.filter(quoted, lambda q: q["line"] != ""), F.array()).alias("quoted")))


def _passages(parsed: DataFrame) -> DataFrame:
    """(id, own, levels, texts): hash of the own text; quote levels in order and a hash of the text on each."""
    levels = F.array_sort(F.array_distinct("quoted.level"))
    text = F.transform("levels", lambda n: _hashed(F.array_join(
        F.transform(F.filter("quoted", lambda q: q["level"] == n), lambda q: q["line"]), " ")))
    return (parsed.withColumn("levels", levels)
                  .select("id", F.when(F.trim(F.regexp_replace("own", r"\s+", " ")) != "", _hashed(F.col("own"))).alias("own"),
                          "levels", text.alias("texts")))


def latest_writers(written: DataFrame, quoted: DataFrame) -> DataFrame:
    """``quoted`` with ``writer``, the latest row of ``written`` before it with the same scope and key.

    Both have scope, key and place.  Rows are sorted over all tasks by key and place, so a key
    that a third of all messages share is spread too; what a task needs from the tasks before
    it is one writer for the key it starts with.
    """
    rows = written.select("scope", "key", "place", F.col("place").alias("written")).unionByName(quoted, allowMissingColumns=True)
    # A message's quotes come before its own text, so it never finds itself.
    ordered = rows.orderBy("scope", "key", "place", F.col("written").isNotNull()).withColumn("row", F.monotonically_increasing_id())
    ordered = stored(ordered.withColumn("part", F.shiftright("row", _ROW_BITS)), "ordered-passages")
    before = Window.partitionBy("scope", "key", "part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    parts = Window.partitionBy("scope", "key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ordered.groupBy("scope", "key", "part").agg(F.max("written").alias("last"))
                      .withColumn("carried", F.last("last", True).over(parts)).where("carried is not null").drop("last"))
    return (ordered.withColumn("near", F.last("written", True).over(before)).where("written is null")
                   .join(carried, ["scope", "key", "part"], "left")
                   .withColumn("writer", F.coalesce("near", "carried")).where("writer is not null")
                   .select(*quoted.columns, "writer"))


def link_replies(messages: DataFrame, parsed: DataFrame) -> DataFrame:
    """(id, parent) of every message that quotes an earlier one."""
    placed = messages.select("id", "scope", F.struct("order", "id").alias("place"))
    passages = stored(_passages(parsed).join(placed, "id"), "passages")

    def chain(texts: Column, first: Column, n: Column) -> Column:
        return F.xxhash64(F.slice(texts, first, n))

    every = F.concat(F.array("own"), "texts")
    written = (passages.where("own is not null")
                       .select("scope", "place", F.explode(F.transform(F.sequence(F.lit(1), F.size(every)),
                                                                       lambda n: chain(every, F.lit(1), n))).alias("key")))
    # From the lowest level: with any number of older levels.  From each other one: alone, and with all older ones.
    depth = F.size("levels")
    spans = F.array_distinct(F.concat(
        F.transform(F.sequence(F.lit(1), depth), lambda n: F.struct(F.lit(1).alias("first"), n.alias("n"))),
        F.transform(F.sequence(F.lit(1), depth), lambda k: F.struct(k.alias("first"), F.lit(1).alias("n"))),
        F.transform(F.sequence(F.lit(1), depth), lambda k: F.struct(k.alias("first"), (depth - k + 1).alias("n")))))
    quoted = (passages.where(depth > 0).select("id", "scope", "place", "levels", "texts", F.explode(spans).alias("span"))
                      .select("id", "scope", "place", F.element_at("levels", F.col("span.first")).alias("level"),
                              F.col("span.n").alias("agreed"), (F.col("span.first") == 1).alias("lowest"),
                              chain(F.col("texts"), F.col("span.first"), F.col("span.n")).alias("key")))
    whole = stored(latest_writers(written, quoted), "whole-quotes")

    # Messages whose lowest level is no whole message: look for its lines.
    partial = parsed.where(F.size("quoted") > 0).join(whole.where("lowest").select("id"), "id", "left_anti")
    lines = stored(partial.select("id", F.explode("quoted").alias("q")).select("id", "q.level", _hashed(F.col("q.line")).alias("key"))
                          .distinct().join(placed, "id"), "partial-quotes")
    own_lines = (parsed.select("id", F.explode(F.split("own", "\n")).alias("line")).select("id", _hashed(F.col("line")).alias("key"))
                       .join(lines.select("key").distinct(), "key", "left_semi").join(placed, "id"))
    parts = latest_writers(own_lines, lines).groupBy("id", "level", "writer").agg(F.count("*").alias("agreed"))

    found = (whole.select("id", "level", "writer", "agreed", F.lit(True).alias("whole"))
                  .unionByName(parts.withColumn("whole", F.lit(False))))
    best = F.max_by("writer.id", F.struct(-F.col("level"), "whole", "agreed", "writer"))
    return found.groupBy("id").agg(best.alias("parent"))


def _conversations(parents: DataFrame) -> DataFrame:
    """(id, start, depth): follow replies by doubling the distance in each round.

    Messages that have reached their start leave the join, so a few long conversations
    do not make all others go through their rounds.
    """
    state = stored(parents.select("id", F.coalesce("parent", "id").alias("start"),
                                  F.col("parent").isNotNull().cast("int").alias("depth"),
                                  F.col("parent").isNull().alias("done")), "replies")
    while not state.where("not done").isEmpty():
        ahead = state.select(F.col("id").alias("start"), F.col("start").alias("next"), F.col("depth").alias("more"),
                             F.col("done").alias("arrived"))
        moved = (state.where("not done").join(ahead, "start")
                      .select("id", F.col("next").alias("start"), (F.col("depth") + F.col("more")).alias("depth"),
                              F.col("arrived").alias("done")))
        state = stored(state.where("done").unionByName(moved), "replies")
    return state.drop("done")


def conversations(messages: DataFrame, id_col: str = "message_id", scope_col: str | None = None,
                  order_col: str = "sent", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Per message: ``conversation`` (its first message), ``position``, ``reply_to``, ``depth``, role and own text.

    ``id_col`` must be unique.  Quotes are looked up among the messages with the same
    ``scope_col`` value (a mailbox or list), or among all without one.
    """
    scope = F.lit(None).cast("string") if scope_col is None else F.col(scope_col).cast("string")
    held = messages.select(F.col(id_col).alias("id"), F.coalesce(scope, F.lit("")).alias("scope"),
                           F.col(order_col).alias("order"), F.col(role_col).alias("role"))
    parsed = stored(parse_messages(messages, id_col, text_col), "parsed-messages")
    replies = stored(held.select("id").join(link_replies(held, parsed), "id", "left"), "reply-links")
    rows = (held.join(parsed.select("id", "own"), "id").join(replies, "id").join(_conversations(replies), "id")
                .select(F.col("start").alias("conversation"), F.col("id").alias(id_col), F.col("parent").alias("reply_to"),
                        "depth", "role", F.col("own").alias("text"), F.col("order").alias("_order")))
    return consecutive_positions(rows, ["conversation"], [F.col("_order"), F.col(id_col)]).drop("_order")
