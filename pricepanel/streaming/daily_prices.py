"""The daily price append as a Structured Streaming query over landed feed files.

Each micro-batch keeps usable payloads of tracked cards (a stream-static
semi-join on card id), turns price entries into ``(id, variant, date)`` rows
and splits off late landings: a row is late when it landed 4 days or more
after 00:00 UTC of its run date.  Late rows go to a quarantine table; the
others go to the output table, of which the earliest landing per key counts
(ties to the lower price).

Restart safety: a batch writes only its own partition of either table, so a
crash can leave no more than that partition half-written, and the replay of the
batch writes it again.  Readers take the earliest landing over all batches.  The
output folder is the stream's own, apart from batch appends.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricepanel.functions.columns import time_then_price
from pricepanel.sources import schemas, sinks
from pricepanel.sources.feed import parse_feed

LATE_AFTER_DAYS = 4
# Landed files per micro-batch, so a first run over a long feed takes many small batches.
FILES_PER_BATCH = 1000


def price_events(feed_stream: DataFrame, registry: DataFrame) -> DataFrame:
    """Priced entries of tracked cards with their landing time and a ``late`` flag."""
    ids = registry.select(F.col("id").alias("_tracked")).distinct()
    parsed = parse_feed(feed_stream)
    tracked = parsed.join(ids, F.col("card.id") == F.col("_tracked"), "left_semi")
    rows = tracked.select("run_date", "fetched_at", F.col("card.id").alias("id"),
                          F.explode(F.col("card.tcgplayer.prices")).alias("variant", "px"))
    rows = rows.filter(F.col("px.market").isNotNull() & (F.col("px.market") != 0))
    # seconds since the epoch, so the session's time zone has no say
    deadline = (F.unix_date("run_date") + LATE_AFTER_DAYS) * 86_400
    return rows.select("id", "variant", F.col("px.market").alias("market_price"),
                       F.col("run_date").alias("date"), "fetched_at",
                       (F.col("fetched_at").cast("double") >= deadline).alias("late"))


def earliest_per_key(rows: DataFrame) -> DataFrame:
    """One row per ``(id, variant, date)``: the earliest landing, ties to the lower price."""
    return (rows.groupBy("id", "variant", "date")
            .agg(F.min_by("market_price", time_then_price("fetched_at", "market_price")).alias("market_price"),
                 F.min("fetched_at").alias("fetched_at"))
            .select("id", "variant", "market_price", "date", "fetched_at"))


OUTPUT_SCHEMA = "id string, variant string, market_price double, date date, fetched_at timestamp"
BATCH_SCHEMA = f"{OUTPUT_SCHEMA}, batch_id long"


def store_batch(batch: DataFrame, batch_id: int, output: str, quarantine: str) -> None:
    """Write the batch's late rows to the quarantine and its on-time rows to the output, each as its own partition."""
    batch = batch.persist()
    for rows, path in ((batch.filter("late").drop("late"), quarantine),
                       (earliest_per_key(batch.filter(~F.col("late")).drop("late")), output)):
        (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))
    batch.unpersist()


def source_path(spark: SparkSession, path: str) -> str:
    """Stream source path: a landing folder as is; a single file as a glob matching only it.

    The file source treats a plain path as the partition base folder, which
    must be a directory; a glob path avoids that for a one-file table.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def start(spark: SparkSession, feed_path: str, registry: DataFrame, output: str, quarantine: str,
          checkpoint: str, available_now: bool = True, max_files_per_trigger: int = FILES_PER_BATCH,
          after_batch: Callable[[int], None] | None = None) -> StreamingQuery:
    """Start the stream over the landed feed files at ``feed_path`` (declared schema).

    ``after_batch`` is called with the number of each batch once its rows are
    stored, and again if the batch is replayed.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, batch_id, output, quarantine)
        if after_batch:
            after_batch(batch_id)

    reader = spark.readStream.schema(schemas.CARD_FEED).option("maxFilesPerTrigger", max_files_per_trigger)
    events = price_events(reader.parquet(feed_path), registry)
    writer = (events.writeStream.foreachBatch(store)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows that the stream has written to a table, none before its first batch."""
    if not sinks.path_exists(spark, path):
        return spark.createDataFrame([], BATCH_SCHEMA)
    return spark.read.schema(BATCH_SCHEMA).parquet(path)


def read_output(spark: SparkSession, output: str) -> DataFrame:
    """Final rows of the stream: ``id, variant, market_price, date``."""
    return earliest_per_key(read_batches(spark, output)).select("id", "variant", "market_price", "date")


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Late rows the stream set aside, one row per quarantined price entry, with the batch that saw it."""
    return read_batches(spark, quarantine)


def late_landings(late: DataFrame, output: DataFrame) -> DataFrame:
    """Per run date: what was quarantined as late and which series still lack an on-time price.

    ``late_rows`` counts quarantined price entries as landed (repeated
    landings included), ``late_series`` the distinct ``(id, variant)`` among
    them, and ``uncovered_series`` those with no on-time row for that date in
    the stream's output -- the keys a batch catch-up has to fill.  The output
    table is only semi-joined with the late keys, so it is never shuffled
    against the (much smaller) quarantine as a whole; adaptive execution
    broadcasts the late keys when they are small.
    """
    keys = ["id", "variant", "date"]
    late_keys = late.select(*keys).distinct()
    covered = (output.select(*keys).join(late_keys, keys, "left_semi")
               .withColumn("_covered", F.lit(True)))
    flagged = late.join(covered, keys, "left")
    series = F.struct("id", "variant")
    return (flagged.groupBy("date")
            .agg(F.count(F.lit(1)).alias("late_rows"),
                 F.count_distinct(series).alias("late_series"),
                 F.count_distinct(F.when(F.col("_covered").isNull(), series)).alias("uncovered_series"),
                 F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at")))
