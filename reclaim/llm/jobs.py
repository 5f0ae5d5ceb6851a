"""The operators applied to the tables of a data folder, one function per job.

``documents`` has (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html).
Every job reads its whole table and returns one row per document, page or piece, with
checksums in place of long contents, so results are small and can be compared.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reclaim.llm import html_text, line_dedup, mixing, packing, pii, quality, simhash, substring_dedup, token_files, warc, whitening
from reclaim.llm.exact_dedup import DigestIndex
from reclaim.llm.tokens import tokenizer_file
from reclaim.sources.stages import Stages

TOKENIZER = "word_bpe_49k.json"


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of four-word shingles differ in at most four bits."""
    found = simhash.near_duplicates(_read(spark, folder, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents, each ended by id 0, into sequences of at most 2048 tokens."""
    pieces = packing.pieces(_read(spark, folder, "documents"), tokenizer_file(TOKENIZER), capacity=2048, end_id=0)
    placed = packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find the personal data of every document; spans read kind:start:end."""
    found = pii.find(_read(spark, folder, "documents"))
    sure = F.filter("spans", lambda s: s["certain"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(sure, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(listed(sure), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record and read the archives back."""
    target = Stages(spark, "archives").folder
    found = warc.read(warc.write(_read(spark, folder, "pages"), target), target)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_output(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of every document, each ended by id 1, and read the files back."""
    target = Stages(spark, "token-ids").folder
    files = token_files.write(_read(spark, folder, "documents"), target, tokenizer_file(TOKENIZER), end_id=1)
    found = token_files.read(files, target)
    return found.select(F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                        F.crc32("ids").alias("ids_crc32"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Add all documents to a new digest index and say which one of each text stays."""
    found = DigestIndex(spark, f"digests_{uuid.uuid4().hex}").add(_read(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the quality rules."""
    judged = quality.judge(_read(spark, folder, "documents"))
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")])


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract(_read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of fifty or more words that an earlier place has."""
    found = line_dedup.remove_repeats(_read(spark, folder, "documents"))
    return found.select("doc_id", "text", F.col("repeats.passages").alias("removed_passages"), F.col("repeats.words").alias("removed_words"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents with the source weights 5, 2 and 1 in turn."""
    mixed = mixing.mix(_read(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all embeddings, in steps of 1/64, on up to 32 axes; one row per vector and axis."""
    rows = whitening.usable(_read(spark, folder, "embeddings"), "embedding").select("vec_id", F.transform(
        "embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000).alias("steps"))
    fitted = whitening.fit(rows, "steps", components=32)
    sums = F.array(*[F.lit(int(s)) for s in fitted.sums]).cast("array<bigint>")
    apart = F.zip_with("steps", sums, lambda x, s: fitted.count * x - s)
    shares = F.array(*[F.lit(float(v / fitted.total)) for v in fitted.variances]).cast("array<double>")
    white = whitening.whiten(rows, fitted, "steps").select(
        "vec_id", F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, d: total + d * d).alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return white.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.count).cast("bigint").alias("n"), "deviation", "whitened",
                        F.get(shares, F.col("place")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))


def without_repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of 35 or more words that stand anywhere else."""
    found = substring_dedup.remove_repeats(_read(spark, folder, "documents").select("doc_id", "text"), size=35)
    return found.select("doc_id", F.col("repeats.words").alias("n_words"), F.col("repeats.removed").alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))
