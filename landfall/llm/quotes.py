"""Linking replies to the messages they quote.

Leading ``>`` signs give a line's quote level.  The lines of a message without
any are its own; its quoted lines repeat what others wrote.  Sentences are hashed
after normalising their case, spaces and punctuation, and the author of a quoted one
is the latest earlier message that wrote it.  Sentences are read twice, within each
line and across the joined lines of a paragraph, so a quotation is found whether or not
it was wrapped anew.  A reply's parent is the
earlier message that wrote most of what the reply quotes at the first level;
deeper levels quote the parent's own ancestors and only decide when the first
level matches nothing.  A message that quotes nothing known begins a thread.

Threads are resolved by pointer doubling, so a chain of any length takes only
as many steps as its length has binary digits.  Ordering a conversation by ``thread``,
``depth`` and ``turn`` puts every message after the one it answers.

All steps are DataFrame operations.  Authors are sought by conversation, hash and
span of turns, so a very long conversation or a very common sentence is spread.  Null texts are messages without lines; rows whose
conversation or turn is null are returned without links.  Repeated rows of one turn are read as
one message when links are sought, and each is returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from landfall.llm.tables import stored

MARKS = r"^(\s*>)+ ?"
#: Introductions of a quotation, such as "On Monday, Ada wrote:".
INTRODUCTION = r"(?i)^.{0,200}\b(wrote|schrieb|a écrit|escribió)\s*:\s*$"

#: White space after the end of a sentence.
SENTENCE_END = r"(?<=[.!?…])\s+|(?<=[。！？])"
#: Turns among which one task seeks the author of a sentence.
SPAN = 1000


def quote_level(line: Column) -> Column:
    """How many ``>`` signs open the line."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), r"\s", ""))


def normalised(line: Column) -> Column:
    """The line's letters and digits in lower case, with single spaces between words."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, MARKS, "")), r"[^\p{L}\p{N}]+", " "))


def paragraphs(lines: Column) -> Column:
    """Neighbouring lines of one quote level joined by spaces, up to a blank line."""
    words = lambda line: F.regexp_replace(line, MARKS, "")
    joined = F.zip_with(lines, F.concat(F.array(F.lit("")), lines), lambda line, before: F.when(
        (quote_level(line) == quote_level(before)) & words(before).rlike(r"\S"), F.concat(F.lit(" "), words(line)))
        .otherwise(F.concat(F.lit("\n"), line)))
    return F.split(F.array_join(joined, ""), "\n")


def _authors(passages: DataFrame) -> DataFrame:
    """Quoted ``passages`` with their ``author``, the latest earlier turn that wrote the same."""
    key = ["conv_id", "passage", "span"]
    passages = passages.withColumn("span", F.floor(F.col("turn") / SPAN))
    own = F.when(F.col("level") == 0, F.col("turn"))
    # What a turn quotes comes before what it writes.
    within = Window.partitionBy(*key).orderBy("turn", F.desc("level"))
    earlier = Window.partitionBy("conv_id", "passage").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = passages.groupBy(*key).agg(F.max(own).alias("last")).withColumn("before", F.max("last").over(earlier))
    return (passages.withColumn("author", F.max(own).over(within)).where("level > 0")
            .join(spans.where("before IS NOT NULL").select(*key, "before"), key, "left")
            .withColumn("author", F.coalesce("author", "before")).where("author IS NOT NULL"))


def own_text(text: Column) -> Column:
    """The message without quoted lines, and without an introduction right before them."""
    lines = F.split(text, r"\r?\n")
    kept = F.filter(lines, lambda line, i: (quote_level(line) == 0) & ~(
        line.rlike(INTRODUCTION) & (quote_level(F.coalesce(F.get(lines, i + 1), F.lit(""))) > 0)))
    return F.trim(F.array_join(kept, "\n"))


def link_quotes(messages: DataFrame) -> DataFrame:
    """Messages (``conv_id``, ``turn``, ``role``, ``text``) without quotations, linked to what they answer.

    Adds ``parent_turn`` (null at the start of a thread), ``thread`` (its first turn), ``depth``
    and ``quoted_levels``.
    """
    messages = stored(messages.select("conv_id", "turn", "role", "text"))
    lines = messages.where("conv_id IS NOT NULL AND turn IS NOT NULL").select(
        "conv_id", "turn", F.split("text", r"\r?\n").alias("lines"))
    read = lambda part, joined: lines.select("conv_id", "turn", F.explode(part).alias("line"), F.lit(joined).alias("joined"))
    sentences = read(F.col("lines"), False).unionByName(read(paragraphs(F.col("lines")), True)).select(
        "conv_id", "turn", "joined", quote_level(F.col("line")).alias("level"),
        F.explode(F.split(F.regexp_replace("line", MARKS, ""), SENTENCE_END)).alias("sentence"))
    passages = stored(sentences.withColumn("words", normalised(F.col("sentence"))).where("words <> ''")
                      .groupBy("conv_id", "turn", "level", F.xxhash64("words").alias("passage"))
                      .agg(F.max(F.length("words")).alias("size"), F.bool_or(~F.col("joined")).alias("in_line"),
                           F.bool_or("joined").alias("in_paragraph")))
    # A text found by both readings counts once.
    size = lambda found: F.coalesce(F.sum(F.when(F.col(found), F.col("size"))), F.lit(0))
    matched = _authors(passages).groupBy("conv_id", "turn", "level", "author").agg(
        F.greatest(size("in_line"), size("in_paragraph")).alias("size"))
    parents = matched.groupBy("conv_id", "turn").agg(
        F.max(F.struct(-F.col("level"), "size", "author"))["author"].alias("parent"))
    levels = passages.groupBy("conv_id", "turn").agg(F.max("level").alias("quoted_levels"))

    # Each reply points to an ancestor, ``depth`` steps up.  It takes over where that one points, until
    # that one answers nothing; then it is finished and takes no further step.
    unfinished = stored(parents.select("conv_id", "turn", "parent", F.col("parent").alias("thread"), F.lit(1).alias("depth")))
    finished = unfinished.limit(0)
    while not unfinished.isEmpty():
        higher = finished.unionByName(unfinished).select(
            "conv_id", F.col("turn").alias("thread"), F.col("thread").alias("above"), F.col("depth").alias("more"))
        stepped = stored(unfinished.join(higher, ["conv_id", "thread"], "left"))
        finished = finished.unionByName(stepped.where("above IS NULL").drop("above", "more"))
        unfinished = stepped.where("above IS NOT NULL").select(
            "conv_id", "turn", "parent", F.col("above").alias("thread"), (F.col("depth") + F.col("more")).alias("depth"))
    return (messages.join(finished, ["conv_id", "turn"], "left").join(levels, ["conv_id", "turn"], "left").select(
        "conv_id", "turn", "role", own_text(F.col("text")).alias("text"), F.col("parent").alias("parent_turn"),
        F.coalesce("thread", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"),
        F.coalesce("quoted_levels", F.lit(0)).alias("quoted_levels")))
