"""Near-duplicate detection by SimHash fingerprints.

A document's 64-bit fingerprint has a bit set where more than half of its word
shingles' hashes have it set.  Two fingerprints within ``distance`` bits share at least
``SHARED`` of ``distance + SHARED`` bit blocks, so every choice of ``SHARED`` blocks is
a bucket key: close pairs meet in some bucket, and the Hamming distance is verified
there.

Only distinct fingerprints are compared.  A bucket of any size is cut into cells of at
most ``2 * CELL`` fingerprints that together hold each pair, and a cell reports links
that join its close fingerprints without listing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reclaim.operators.components import connected_components
from reclaim.sources.stages import Stages

SHARED = 2
CELL = 1024
#: Shingles whose bits are counted at once, which bounds the memory a long text takes.
BLOCK = 1 << 16
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle: int) -> int:
    """The fingerprint of one text, as an unsigned number; 0 without words."""
    word = (text or "").encode().translate(_LOWER).split()
    if not word:
        return 0
    n = max(1, len(word) - shingle + 1)
    ones = np.zeros(64, np.int64)
    hashed = xxhash.xxh64_intdigest
    for at in range(0, n, BLOCK):
        some = word[at:min(at + BLOCK, n) + shingle - 1]
        runs = map(b" ".join, zip(*[some[k:] for k in range(shingle)])) if len(word) >= shingle else [b" ".join(word)]
        hashes = np.array([hashed(run, 42) for run in runs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 5) -> DataFrame:
    """(``key``, fingerprint), the fingerprint as a signed 64-bit number."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(bits.view(np.int64))], ["key", "fingerprint"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, fingerprint bigint").withColumnRenamed("key", key)


def _buckets(distance: int) -> list[int]:
    """One bit mask for every choice of ``SHARED`` of the blocks."""
    n = distance + SHARED
    edge = [64 * i // n for i in range(n + 1)]
    block = [((1 << edge[i + 1]) - 1) & ~((1 << edge[i]) - 1) for i in range(n)]
    masks = [sum(some) for some in combinations(block, SHARED)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _links(fp: np.ndarray, distance: int) -> np.ndarray:
    """Pairs of places that connect all close fingerprints of one cell.

    Each fingerprint reached is compared with all not reached yet, so the work is at
    most quadratic in the cell and the pairs are fewer than its fingerprints.
    """
    left, pairs = np.arange(len(fp)), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(fp[left] ^ fp[at]) <= distance
            if near.any():
                found = left[near]
                pairs.append(np.stack([np.full(len(found), at), found], 1))
                queue.extend(found)
                left = left[~near]
    return np.concatenate(pairs) if pairs else np.empty((0, 2), np.int64)


def close_pairs(prints: DataFrame, distance: int, stages: Stages) -> DataFrame:
    """(a, b): links between distinct fingerprints that connect all close ones."""
    masks = F.array(*[F.lit(m) for m in _buckets(distance)])
    keyed = prints.select("fingerprint", F.posexplode(masks).alias("choice", "mask")).select(
        "fingerprint", "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits"))
    sizes = keyed.groupBy("choice", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = keyed.join(stages.keep(sizes, "buckets"), ["choice", "bits"])
    # A bucket of more than CELL fingerprints is dealt into parts, and every two parts meet in a cell.
    parts = F.ceil(F.col("n") / CELL)
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    dealt = shared.select("fingerprint", "choice", "bits", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    cells = dealt.select("fingerprint", "choice", "bits", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    cell = ["choice", "bits", "i", "j"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in [*cell, "fingerprint"]], 1)
            rows = rows if held is None else np.concatenate([held, rows])
            cut = np.flatnonzero((rows[1:, :4] != rows[:-1, :4]).any(1)) + 1
            edge = [0, *cut]
            for a, b in zip(edge, edge[1:]):
                yield from linked(rows[a:b, 4])
            held = rows[edge[-1]:]
        if held is not None and len(held):
            yield from linked(held[:, 4])

    def linked(signed: np.ndarray) -> Iterator[pa.RecordBatch]:
        pairs = _links(signed.view(np.uint64), distance) if len(signed) > 1 else ()
        if len(pairs):
            yield pa.RecordBatch.from_arrays([pa.array(signed[pairs[:, k]]) for k in (0, 1)], ["a", "b"])

    return cells.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 5,
                    distance: int = 3) -> DataFrame:
    """(``key``, fingerprint, component_id), one row per input row.

    Documents whose fingerprints differ in at most ``distance`` bits are linked, over any
    number of links; ``component_id`` is the smallest key reachable.  Texts without words
    have fingerprint zero and are linked like any other.
    """
    stages = Stages(docs.sparkSession, "simhash")
    prints = stages.keep(fingerprints(docs, text, key, shingle), "fingerprints")
    distinct = stages.keep(prints.groupBy("fingerprint").agg(F.min(key).alias("least")), "distinct")
    groups = connected_components(close_pairs(distinct, distance, stages), stages)
    labelled = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    labelled = stages.keep(labelled, "labelled")
    least = stages.keep(labelled.groupBy("component").agg(F.min("least").alias("component_id")), "least")
    named = stages.keep(labelled.join(least, "component").select("fingerprint", "component_id"), "named")
    return prints.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def keep_one(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 5, distance: int = 3) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest key, null last.

    Rows are told apart by a number of their own, so keys may repeat.
    """
    stages = Stages(docs.sparkSession, "keep-one")
    rows = stages.keep(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.monotonically_increasing_id().alias("id")), "rows")
    own = F.col(f"row.`{key}`")
    places = rows.select(F.struct(own.isNull().alias("none"), own.alias("key"), "id").alias("place"), F.col(f"row.`{text}`").alias("text"))
    groups = near_duplicates(places, "text", "place", shingle, distance).where(F.col("place.id") == F.col("component_id.id"))
    # The kept rows grow with the corpus, so they are merged and never broadcast.
    return rows.join(groups.select("place.id").hint("merge"), "id", "left_semi").select("row.*")
