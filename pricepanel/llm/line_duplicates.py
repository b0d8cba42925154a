"""Removes lines that an earlier document already holds.

Every line becomes a 128-bit hash, and only hashes are shuffled.  They are
partitioned by range and sorted by document and position, so that a window over
each hash meets its first holder first and streams past the others.  A hash that
very many documents hold is dealt over several ranges: every range keeps its own
first holder, and a second, much smaller pass compares those.  What comes back
per document is a bitmap of the lines to keep, not text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.session import checkpoint_dir, new_run_folder

# Shorter lines, in code points without surrounding white space, are never removed.
LINE_LENGTH = 10
WHITE_SPACE = " \t\n\x0b\f\r"
# Lines per number of a bitmap.
WORD_BITS = 62
ALL_KEPT = (1 << WORD_BITS) - 1


def text_lines() -> Column:
    """The lines of ``text``; a NULL or empty text is one empty line."""
    return F.split(F.coalesce("text", F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """The line without white space around it, A to Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    # lower() also changes letters beyond A to Z, which only longer encodings hold
    return (F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare))
            .otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)))


def hashed_lines(documents: DataFrame) -> DataFrame:
    """``high`` and ``low`` (hash), ``doc_id``, ``text_key`` and ``line`` (from 0) of every line that is long enough."""
    key = line_key(F.col("content"))
    return (documents.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_key"),
                                                         F.posexplode(text_lines()).alias("line", "content"))
            .select("doc_id", "text_key", "line", key.alias("key")).where(F.char_length("key") >= LINE_LENGTH)
            .select(F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"), "doc_id", "text_key", "line"))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and ``line`` of every line that a document with a smaller id holds too."""
    spark = documents.sparkSession
    folder = new_run_folder(spark, "hashed-lines")
    hashed_lines(documents).write.parquet(folder)
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = ["high", "low", "share"]
    lines = (spark.read.schema("high long, low long, doc_id long, text_key long, line int").parquet(folder)
             .withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(shares)).cast("int"))
             .repartitionByRange(*ranges).sortWithinPartitions(*ranges, "doc_id", "line"))

    def first_holder(keys: list[str]) -> Column:
        return F.first("doc_id").over(Window.partitionBy(*keys).orderBy("doc_id", "line"))

    stored = new_run_folder(spark, "first-lines")
    lines.withColumn("later", F.col("doc_id") > first_holder(ranges)).drop("share").write.partitionBy("later").parquet(stored)
    streamed = spark.read.schema("high long, low long, doc_id long, text_key long, line int, later boolean").parquet(stored)
    firsts = streamed.where("not later").withColumn("later", F.col("doc_id") > first_holder(["high", "low"])).where("later")
    return streamed.where("later").unionByName(firsts).select("doc_id", "text_key", "line")


def line_bitmaps(documents: DataFrame) -> DataFrame:
    """Which lines of each document to keep: ``doc_id``, ``text_key``, ``n_dropped`` and ``kept``.

    A line is dropped when, without white space around it and with A to Z in
    lower case, it has at least ten characters and a document with a smaller id
    holds it too; repeats within the first document stay.  ``kept`` is a sorted
    array of ``(word, bits)``, with bit i of word w standing for line 62 w + i.
    Words whose lines all stay are left out, and so are documents that lose
    nothing.  ``text_key`` (a hash of the text) tells different texts of one id
    apart; repeated rows share one bitmap.  Documents without an id lose nothing
    and count as no one's earlier document.
    """
    checkpoint_dir(documents.sparkSession)
    bit = F.expr(f"shiftleft(1L, line % {WORD_BITS})")
    words = (repeated_lines(documents).groupBy("doc_id", "text_key", F.floor(F.col("line") / WORD_BITS).cast("int").alias("word"))
             .agg(F.bit_or(bit).alias("dropped")))
    entry = F.struct("word", F.lit(ALL_KEPT).bitwiseXOR(F.col("dropped")).alias("bits"))
    return words.groupBy("doc_id", "text_key").agg(
        F.sum(F.bit_count("dropped")).alias("n_dropped"), F.array_sort(F.collect_list(entry)).alias("kept"))


def kept_lines(lines: Column, kept: Column) -> Column:
    """The lines whose bits are set.

    The lines between two listed words are taken over whole, so the work grows
    with the number of lines.
    """
    size = F.size(kept)
    after = lambda place: (F.element_at(kept, place)["word"] + 1) * WORD_BITS

    def piece(place: Column) -> Column:
        # the untouched lines before the word at this place, then those of the word that stay
        begin = F.when(place == 1, F.lit(0)).otherwise(after(F.greatest(place - 1, F.lit(1))))
        word = F.element_at(kept, place)
        first = word["word"] * WORD_BITS
        chosen = F.filter(F.slice(lines, first + 1, F.lit(WORD_BITS)),
                          lambda line, i: F.getbit(word["bits"], i) == 1)
        return F.concat(F.slice(lines, begin + 1, first - begin), chosen)

    rest = F.slice(lines, after(size) + 1, F.size(lines))
    return (F.when(kept.isNull() | (size == 0), lines)
            .otherwise(F.concat(F.flatten(F.transform(F.sequence(F.lit(1), size), piece)), rest)))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without lines that earlier ones hold, with ``n_lines`` (before dropping) and ``n_dropped``.

    The other columns stay as they are; a column of the documents that is named
    ``n_lines`` or ``n_dropped`` is replaced.  A text that loses nothing comes
    back unchanged, also when it is NULL.
    """
    bitmaps = line_bitmaps(documents).select(F.struct("doc_id", "text_key").alias("changed"), "n_dropped", "kept")
    row = F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("row")
    key = F.struct("doc_id", F.xxhash64("text").alias("text_key"))
    joined = documents.select(row, key.alias("key")).join(bitmaps, F.col("key") == F.col("changed"), "left")
    lines = F.split(F.coalesce("row.text", F.lit("")), "\n")
    text = F.when(F.col("kept").isNull(), F.col("row.text")).otherwise(F.array_join(kept_lines(lines, F.col("kept")), "\n"))
    others = [name for name in documents.columns if name not in ("n_lines", "n_dropped")]
    return joined.select(*[text.alias("text") if name == "text" else F.col(f"row.`{name}`").alias(name) for name in others],
                         F.size(lines).cast("long").alias("n_lines"),
                         F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"))
