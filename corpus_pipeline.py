"""Turn a table of documents into packed training sequences, stage by stage.

``STAGES`` lists the stages in order.  Each takes (spark, docs, folder) and returns the
rows the next one works on; ``run`` writes every stage's rows before the next reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reclaim.llm import line_dedup, mixing, packing, quality, simhash
from reclaim.llm.jobs import TOKENIZER
from reclaim.llm.text import words
from reclaim.llm.tokens import tokenizer_file
from reclaim.sources.stages import Stages

#: Words that a document must have left once its repeated passages are gone, as the quality rules ask of every document.
MIN_WORDS = 10


def _counted(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` as their text now is."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, and failing lines from the others."""
    return _counted(quality.keep_good(docs))


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out passages that an earlier document has, and documents of which hardly anything else is left."""
    left = line_dedup.remove_repeats(docs).where((F.col("repeats.passages") == 0) | (F.size(words(F.col("text"))) >= MIN_WORDS))
    return _counted(left.select(*docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one(docs, shingle=4, distance=4)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return mixing.take(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where the tokens of each document go in sequences of 2048."""
    pieces = packing.pieces(docs, tokenizer_file(TOKENIZER), capacity=2048, end_id=0)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeats),
    ("near-duplicate removal", one_of_each),
    ("source mixing", mixed),
    ("sequence packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    stages = Stages(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stages.keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
