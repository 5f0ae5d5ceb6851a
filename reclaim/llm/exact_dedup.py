"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  New documents are reduced to one
per digest, anti-joined with the index and appended to it, so each batch costs one
shuffle of narrow rows and a merge with the stored buckets; texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reclaim.llm.text import GAP
from reclaim.sources.stages import Stages


def digest(text: Column) -> Column:
    """SHA-256 in hex of a text without its white space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), GAP, ""), 256)


class DigestIndex:
    """The digests seen so far: (digest, keep_id, group_size) in the table ``name``.

    ``keep_id`` is the document that stands for the text, ``group_size`` the number of
    rows with it in the batch that brought it.  ``buckets`` counts when the table is
    first written and should suit its final size.
    """

    def __init__(self, spark: SparkSession, name: str, buckets: int = 64):
        self.spark, self.name, self.buckets = spark, name, buckets

    def add(self, docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
        """Append the texts that are new and say for every document which one stays.

        Of equal texts in a batch the one with the most characters stays, then the one
        with the smallest key; a text that the index already had keeps its document.
        Returns (``key``, digest, keep_id, group_size, kept), one row per input row; of
        rows that share the staying key all are kept.
        """
        stages = Stages(self.spark, "digests")
        seen = stages.keep(docs.select(F.col(key), digest(F.col(text)).alias("digest"),
                                       F.length(F.coalesce(F.col(text), F.lit(""))).alias("length")), "digests")
        first = F.min(F.struct(-F.col("length"), F.col(key).alias("key")))["key"]
        texts = seen.groupBy("digest").agg(first.alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        if self.spark.catalog.tableExists(self.name):
            texts = texts.join(self.spark.table(self.name).select("digest"), "digest", "left_anti")
        (stages.keep(texts, "new").repartition(self.buckets, "digest").write.mode("append")
         .bucketBy(self.buckets, "digest").sortBy("digest").format("parquet").saveAsTable(self.name))
        # The join reads the index as plain rows: both sides are shuffled, and a text with
        # very many copies is then split over tasks.
        index = stages.keep(self.spark.table(self.name).join(seen.select("digest").distinct(), "digest", "left_semi"), "matches")
        joined = seen.join(index, "digest")
        return joined.select(key, "digest", "keep_id", "group_size", (F.col(key) == F.col("keep_id")).alias("kept"))
