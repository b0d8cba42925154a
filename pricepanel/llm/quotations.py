"""Reply links and quote-free texts of conversations whose messages quote each other.

Lines that begin with ``>`` signs are quotations, one level per sign.  Each
quoted line is matched, by a hash of its words, with the message of the same
conversation that wrote it first.  A message answers the one that most of its
outermost quoted lines come from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.session import checkpoint_dir

QUOTE = r"^(?:[ \t]*>)+"
MESSAGE = ["conv_id", "turn"]


def _lines(text: Column) -> Column:
    """Each line with its quote level and its content."""
    return F.transform(
        F.split(F.coalesce(text, F.lit("")), r"\r?\n"),
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 0), "[^>]", "")).alias("level"),
            F.regexp_replace(line, QUOTE, "").alias("content")))


def without_quotations(text: Column) -> Column:
    """The text without its quoted lines, and without blank lines around the rest."""
    own = F.filter(_lines(text), lambda line: line["level"] == 0)
    return F.regexp_replace(F.array_join(F.transform(own, lambda line: line["content"]), "\n"), r"^\s+|\s+$", "")


def passage_lines(messages: DataFrame) -> DataFrame:
    """One row per message, quote level and distinct line; lines without a letter or digit are left out.

    Lines are compared without regard to case, spacing and punctuation.
    """
    words = F.trim(F.regexp_replace(F.lower("line.content"), r"[^\p{L}\p{N}]+", " "))
    return (messages.where("conv_id is not null and turn is not null")
            .select(*MESSAGE, F.explode(_lines(F.col("text"))).alias("line"))
            .select(*MESSAGE, "line.level", words.alias("words")).where("words != ''")
            .select(*MESSAGE, "level", F.xxhash64("words").alias("passage")))


def reply_links(messages: DataFrame) -> DataFrame:
    """The message that each quoting message answers: ``conv_id``, ``turn``, ``parent_turn`` and ``n_quoted`` lines."""
    lines = passage_lines(messages)
    written = lines.where("level = 0").groupBy("conv_id", "passage").agg(F.min("turn").alias("source"))
    quoted = lines.where("level > 0").groupBy(*MESSAGE, "passage").agg(F.min("level").alias("level"))
    found = quoted.join(written, ["conv_id", "passage"]).where("source < turn")
    by_source = found.groupBy(*MESSAGE, "level", "source").agg(F.count("*").alias("lines"))
    # the outermost level first, then the most lines, then the later message
    best = F.max_by("source", F.struct(-F.col("level"), "lines", "source"))
    return by_source.groupBy(*MESSAGE).agg(best.alias("parent_turn"), F.sum("lines").alias("n_quoted"))


def thread_roots(links: DataFrame) -> DataFrame:
    """First message and number of replies up to it, for every message with a parent.

    Every round doubles the distance that a message looks back, so a thread of
    n replies takes about log2(n) rounds.
    """
    checkpoint_dir(links.sparkSession)
    known = links.select(*MESSAGE, F.col("parent_turn").alias("thread_turn"), F.lit(1).cast("long").alias("depth"),
                         F.lit(True).alias("moving")).checkpoint()
    while not known.where("moving").isEmpty():
        above = known.select("conv_id", F.col("turn").alias("thread_turn"), F.col("thread_turn").alias("higher"),
                             F.col("depth").alias("more"))
        # messages that have reached the first one of their thread are left out
        longer = known.where("moving").join(above, ["conv_id", "thread_turn"], "left").select(
            *MESSAGE, F.coalesce("higher", "thread_turn").alias("thread_turn"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("higher").isNotNull().alias("moving"))
        known = known.where("not moving").union(longer).checkpoint()
    return known.drop("moving")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Conversations in reply order, without quotations.

    Takes messages with ``conv_id``, ``turn``, ``role`` and ``text`` and returns
    one row for each: ``conv_id``, ``thread_turn`` (first message of its
    thread), ``turn``, ``parent_turn`` (the message it answers, or NULL),
    ``depth`` (replies from the thread's first message), ``n_quoted`` (quoted
    lines whose author was found), ``role``, ``text`` without quotations, and
    ``formatted``, the text under its role's mark.  Sorted by ``conv_id``,
    ``thread_turn`` and ``turn``, every message follows the one it answers.

    A NULL text counts as empty.  A message that quotes nothing known, or has no
    conversation or turn, begins a thread of its own.  Repeated rows stay.
    """
    links = reply_links(messages)
    checkpoint_dir(messages.sparkSession)
    links = links.checkpoint()
    text = without_quotations(F.col("text"))
    return (messages.select(*MESSAGE, "role", text.alias("text"))
            .join(links, MESSAGE, "left").join(thread_roots(links), MESSAGE, "left")
            .select("conv_id", F.coalesce("thread_turn", "turn").alias("thread_turn"), "turn", "parent_turn",
                    F.coalesce("depth", F.lit(0)).alias("depth"), F.coalesce("n_quoted", F.lit(0)).alias("n_quoted"),
                    "role", "text",
                    F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), "text").alias("formatted")))
