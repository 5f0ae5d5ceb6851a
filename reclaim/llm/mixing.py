"""Mix sources to target weights by systematic sampling.

Every document of a source is expected to be taken equally often.  Within the source
the expected copies are summed up document by document, one random offset is added,
and a document is taken once for every whole number that the running sum crosses.
Documents are summed in order of size, so the copies taken are spread evenly over
short and long ones and a source's words come within about one document of its target.
Built-in expressions only; a source of any size is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reclaim.llm.numbering import rank_in_groups
from reclaim.llm.text import words
from reclaim.sources.stages import Stages


def targets(sizes: DataFrame, stages: Stages, weights: Sequence[int] = (5, 2, 1), most: int = 3) -> DataFrame:
    """Add ``target`` to a table of (source, source_size).

    Sources in code-point order, null last, get the weights in turn and share the total
    size by them.  A source gets at most ``most`` times its own size; what is over goes
    to the others by weight, until none is above.
    """
    # One row per source.
    place = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(place) - 1) % len(weights) + 1)
    rows = stages.keep(sizes.withColumn("weight", weight), "weights")
    limit = most * F.col("source_size")
    total = rows.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, -1
    while True:
        capped = limit <= share * F.col("weight")
        held, free, n = rows.agg(F.sum(F.when(capped, limit)), F.sum(F.when(~capped, F.col("weight"))),
                                 F.count_if(capped)).first()
        if n == full or not free:
            break
        share, full = (total - (held or 0)) / free, n
    return rows.select("source", "source_size", F.least(limit.cast("double"), share * F.col("weight")).alias("target"))


def mix(docs: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id",
        weights: Sequence[int] = (5, 2, 1), most: int = 3, seed: int = 42) -> DataFrame:
    """How often the mix takes each document.

    Returns (``key``, source, size, source_size, target, copies), one row per input row.
    A document's size is its number of words.  ``copies`` is at most ``most``; a
    document without words is taken as often as others of its source and adds nothing.
    ``seed`` fixes the offset of each source, so reruns agree.
    """
    rows = docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("id"), F.col(source).alias("source"), F.col(text).alias("text"))
    return _mixed(rows, Stages(docs.sparkSession, "mix"), weights, most, seed).select(
        F.col("key").alias(key), "source", "size", "source_size", "target", "copies")


def _mixed(rows: DataFrame, stages: Stages, weights: Sequence[int], most: int, seed: int) -> DataFrame:
    """The mix of (key, id, source, text), where ``id`` tells rows with equal keys apart."""
    sized = stages.keep(rows.select("key", "id", "source", F.size(words(F.col("text"))).cast("bigint").alias("size")), "sizes")
    sources = stages.keep(targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), stages, weights, most), "targets")
    ranked = stages.keep(rank_in_groups(sized, ["source"], ["size", F.xxhash64(F.lit(seed), F.col("key")), "key", "id"], stages), "ranks")
    joined = ranked.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    return joined.select("key", "id", "source", "size", "source_size", "target", _copies(most, seed).alias("copies"))


def _copies(most: int, seed: int) -> Column:
    """Whole numbers crossed between the running sums before and after a document."""
    expected = F.when(F.col("source_size") == 0, F.lit(0.0)).otherwise(F.col("target") / F.col("source_size"))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit(""))), F.lit(65536)) / 65536.0
    crossed = F.floor((F.col("rank") + 1) * expected + offset) - F.floor(F.col("rank") * expected + offset)
    return F.least(crossed, F.lit(most)).cast("bigint")


def take(docs: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id",
         weights: Sequence[int] = (5, 2, 1), most: int = 3, seed: int = 42) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with its own columns.

    Keys may repeat or be null; every row is taken on its own.
    """
    stages = Stages(docs.sparkSession, "take")
    rows = stages.keep(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.monotonically_increasing_id().alias("id")), "rows")
    fields = [F.col(f"row.`{c}`").alias(name) for c, name in ((key, "key"), (source, "source"), (text, "text"))]
    copies = _mixed(rows.select("id", *fields), stages, weights, most, seed).where("copies > 0").select(
        "id", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    # The copies grow with the corpus, so they are merged and never broadcast.
    return rows.join(copies.hint("merge"), "id").select("row.*")
