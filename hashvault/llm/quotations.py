"""Rebuilding conversations from messages that quote each other.

Replies by mail or in forums repeat what they answer in lines that start with `>`, once for
every level. Mail programs wrap these lines anew, so the lines of a passage are joined and cut
into sentences. Each quoted sentence or line is hashed and looked up among those that earlier
messages of the same conversation hold one level higher. The message that most of a reply's
first-level quotes come from is the one it answers; deeper levels decide if those lead
nowhere. The result is every message without its quotes and
with its place in the thread. Only built-in functions, joins and windows are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashvault.llm.rows import saved

_MARKS = r"^((?:[ \t]*>)+)"
_HEADER = r"(?i)^\s*(on .{1,200} wrote:|.{1,80} schrieb:|-+ ?original message ?-+)\s*$"


def quoted_lines(text: str) -> Column:
    """The lines of a text as (level, body): level 0 is the writer's own text. Lines that only
    announce a quotation have level -1."""

    def parse(line: Column) -> Column:
        marks = F.regexp_extract(line, _MARKS, 1)
        level = F.length(F.translate(marks, " \t", ""))
        own = F.when(line.rlike(_HEADER), -1).otherwise(0)
        return F.struct(F.when(level > 0, level).otherwise(own).alias("level"), F.when(level > 0, F.regexp_replace(line, _MARKS + " ?", "")).otherwise(line).alias("body"))

    return F.transform(F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), "\r?\n"), parse)


def _normal(body: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(body), r"[\s\p{Punct}]+", " "))


def _passages(lines: str) -> Column:
    """Every sentence and every line as (level, body). A sentence may go over several lines of
    one level; an empty line or one of another level ends it."""

    def joined(level: Column) -> Column:
        def piece(line: Column, place: Column) -> Column:
            before = F.when(place > 0, F.get(F.col(lines), place - 1))
            goes_on = (before["level"] == level) & (F.trim(before["body"]) != "") & (F.trim(line["body"]) != "")
            return F.when(line["level"] == level, F.concat(F.when(goes_on, " ").otherwise("\n"), line["body"])).otherwise("")

        return F.array_join(F.transform(F.col(lines), piece), "")

    levels = F.array_distinct(F.transform(F.col(lines), lambda line: line["level"]))
    sentence = lambda level: F.transform(F.split(joined(level), r"(?<=[.!?])\s+|\n"), lambda body: F.struct(level.alias("level"), body.alias("body")))
    return F.concat(F.flatten(F.transform(levels, sentence)), F.col(lines))


def _answered(messages: DataFrame) -> DataFrame:
    """conv_id, turn and parent (the turn it answers) of every message that quotes another."""
    lines = messages.select("conv_id", "turn", F.explode(_passages("lines")).alias("line")).where("line.level >= 0")
    hashed = lines.select("conv_id", "turn", "line.level", _normal(F.col("line.body")).alias("body"))
    # Those without a word say nothing about where they come from.
    marks = hashed.where("body <> ''").groupBy("conv_id", "turn", "level", F.xxhash64("body").alias("line")).agg(F.length(F.first("body")).alias("size"))
    # A line is held at its level and sought one level higher, where the answered message has
    # it. A deeper quote that no message passed on is also sought where it was written.
    use = lambda held, at, rank: F.struct(F.lit(held).alias("held"), at.alias("at"), rank.alias("rank"))
    level, written = F.col("level"), F.lit(0).cast("int")
    uses = F.array(use(True, level, written), F.when(level > 0, use(False, level - 1, -level)), F.when(level > 1, use(False, written, F.lit(-(1 << 30)) - level)))
    marks = marks.select("conv_id", "turn", "line", "size", F.explode(F.array_compact(uses)).alias("use")).select("conv_id", "turn", "line", "size", "use.*")
    # At the same turn quotes sort first, so they see earlier turns only.
    earlier = Window.partitionBy("conv_id", "line", "at").orderBy("turn", "held").rowsBetween(Window.unboundedPreceding, -1)
    linked = marks.withColumn("parent", F.last(F.when(F.col("held"), F.col("turn")), ignorenulls=True).over(earlier))
    votes = linked.where("NOT held AND parent IS NOT NULL").groupBy("conv_id", "turn", "rank", "parent").agg(F.sum("size").alias("size"))
    return votes.groupBy("conv_id", "turn").agg(F.max(F.struct("rank", "size", "parent"))["parent"].alias("parent"))


def _threads(parents: DataFrame) -> DataFrame:
    """conv_id, turn, thread (the turn that starts the thread) and depth of every reply. The
    distance looked up doubles each round; replies that have reached the start leave."""
    moving = saved(parents.select("conv_id", "turn", F.col("parent").alias("thread"), F.lit(1).cast("long").alias("depth")))
    done = moving.limit(0)
    while True:
        above = moving.union(done).select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("higher"), F.col("depth").alias("more"))
        joined = moving.join(above, ["conv_id", "thread"], "left")
        moved = saved(joined.select("conv_id", "turn", F.coalesce("higher", "thread").alias("thread"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("higher").isNotNull().alias("moved")))
        done = done.union(moved.where("NOT moved").drop("moved"))
        moving = moved.where("moved").drop("moved")
        if moving.isEmpty():
            return done


def link_quotations(messages: DataFrame) -> DataFrame:
    """Every message of `messages` (conv_id, turn, role, text) without quotations.

    Returns conv_id, turn, role, text, parent (the turn it answers, null if it quotes no
    earlier message), thread (the turn that starts its thread) and depth, in reply order:
    sorted by conversation, thread and turn, which puts every message after the one it
    answers. A null text stays null. Rows that share conv_id and turn are parts of one
    message for linking and keep a row each; rows with a null conv_id or turn are not
    linked. Other columns are not used.
    """
    rows = messages.select("conv_id", "turn", "role", "text", quoted_lines("text").alias("lines"))
    parents = saved(_answered(rows.where("conv_id IS NOT NULL AND turn IS NOT NULL")))
    own = F.filter("lines", lambda line: line["level"] == 0)
    text = F.when(F.col("text").isNotNull(), F.trim(F.array_join(F.transform(own, lambda line: line["body"]), "\n"), F.lit(" \t\r\n")))
    placed = (
        rows.select("conv_id", "turn", "role", text.alias("text"))
        .join(parents.join(_threads(parents), ["conv_id", "turn"]), ["conv_id", "turn"], "left")
        .select("conv_id", "turn", "role", "text", "parent", F.coalesce("thread", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"))
    )
    order = ["conv_id", "thread", "turn"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order)
