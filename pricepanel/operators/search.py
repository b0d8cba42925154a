"""Catalog search documents and prefix search over them.

Matching uses an inverted index on word prefixes: a query's rarest word is an
equi-join key into it, and the documents found are checked for the other words.
Identical queries are answered once and fanned back out to their query ids, so
a popular query costs one evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.sources.registry import registry_by_key

PAGE_SIZE = 10
# Hash buckets a query's matches are spread over before the per-query ranking.
RANK_BUCKETS = 64
WHITESPACE = r"\s+"


def search_documents(registry: DataFrame) -> DataFrame:
    """One document per registered ``(card_id, variant)`` with object id ``{card_id}_{variant}``.

    Repeated registry keys give one document, from the same row the catalog
    shows (highest market price first).
    """
    keyed = registry_by_key(registry)
    return keyed.select(F.concat_ws("_", "card_id", "variant").alias("object_id"), "card_id", "name", "variant",
                        "rarity", "set_id", "set_name", "image_small")


def words(text) -> F.Column:
    """Lower-cased words of a text split on white space, empty pieces dropped."""
    return F.filter(F.split(F.lower(text), WHITESPACE), lambda w: w != "")


def document_words(documents: DataFrame) -> DataFrame:
    """``object_id`` and the distinct words of each document."""
    text = F.concat_ws(" ", "name", "set_name", "variant", "rarity")
    return documents.select("object_id", F.array_distinct(words(text)).alias("doc_words"))


def word_prefixes(doc_words: DataFrame) -> DataFrame:
    """``(prefix, object_id)``: every distinct prefix of the words of each document."""
    prefixes = F.flatten(F.transform("doc_words", lambda w: F.transform(
        F.sequence(F.lit(1), F.length(w)), lambda n: F.substring(w, F.lit(1), n))))
    return doc_words.select(F.explode(F.array_distinct(prefixes)).alias("prefix"), "object_id")


def matching_documents(queries: DataFrame, documents: DataFrame) -> DataFrame:
    """Documents that hold every word of a query as a word prefix: ``qkey, max_page, object_id, exact_hits``.

    The query's rarest word finds the candidates; its other words are checked
    on the candidates' own words.  So common words never fetch documents.
    """
    docs = document_words(documents)
    prefixes = word_prefixes(docs)
    frequency = prefixes.groupBy("prefix").agg(F.count(F.lit(1)).alias("documents"))
    asked = queries.select("qkey", F.explode(F.array_distinct("qwords")).alias("prefix"))
    rarest = (asked.join(frequency, "prefix", "left").groupBy("qkey")
              .agg(F.min_by("prefix", F.struct(F.coalesce("documents", F.lit(0)), "prefix")).alias("prefix")))
    found = rarest.join(prefixes, "prefix").join(docs, "object_id").join(queries, "qkey")
    held = F.forall("qwords", lambda q: F.exists("doc_words", lambda w: F.startswith(w, q)))
    exact = F.size(F.filter("qwords", lambda q: F.array_contains("doc_words", q)))
    return found.filter(held).select("qkey", "max_page", "object_id", exact.cast("long").alias("exact_hits"))


def ranked_page_candidates(matches: DataFrame, page_size: int = PAGE_SIZE,
                           buckets: int = RANK_BUCKETS) -> DataFrame:
    """Per query, its matches that can reach its deepest requested page, with their 1-based rank.

    Order: exact word hits descending, then object id.  A query matching a
    large share of the catalog must not be ranked in one task, so the top-N
    (N = rows up to the deepest page) is taken twice: first within each
    ``(query, bucket)``, the bucket a hash of the object id, then over the
    at most ``buckets * N`` survivors of each query.  The order is total, so
    the overall top N is contained in the union of the per-bucket top Ns.
    """
    order = [F.col("exact_hits").desc(), F.col("object_id").asc()]
    limit = (F.col("max_page") + 1) * page_size
    bucketed = matches.withColumn("_bucket", F.pmod(F.xxhash64("object_id"), F.lit(buckets)))
    local = (bucketed.withColumn("_r", F.row_number().over(Window.partitionBy("qkey", "_bucket").orderBy(*order)))
             .filter(F.col("_r") <= limit))
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("qkey").orderBy(*order)).cast("long"))
    return ranked.filter(F.col("rank") <= limit).drop("_bucket", "_r")


def search_catalog(documents: DataFrame, queries: DataFrame, page_size: int = PAGE_SIZE,
                   rank_buckets: int = RANK_BUCKETS) -> DataFrame:
    """Each query's requested page of matching documents, ranked by exact word hits, then object id.

    Every query word must be a prefix of some document word.  Output
    ``query_id, rank, object_id, exact_hits``.
    """
    q = queries.select("query_id", "page", words("query").alias("qwords"))
    q = q.filter(F.size("qwords") > 0).withColumn("qkey", F.array_join(F.array_sort("qwords"), " "))
    distinct_q = q.groupBy("qkey").agg(F.first("qwords").alias("qwords"), F.max("page").alias("max_page"))
    matches = matching_documents(distinct_q, documents)
    ranked = ranked_page_candidates(matches, page_size, rank_buckets).withColumn(
        "page", ((F.col("rank") - 1) / page_size).cast("int"))
    out = q.select("query_id", "page", "qkey").join(ranked, ["qkey", "page"])
    return out.select("query_id", "rank", "object_id", "exact_hits")
