"""Removal of word runs that stand more than once in a corpus, wherever they start.

A window is ``size`` consecutive words.  A first pass over the texts fills a count-min sketch:
every task counts in a sketch of its own, and the tasks' sketches are added up.  Its counts are
never too low, so a window that it counts once stands once.  A second pass gives out only the
windows that may be repeated, and these are grouped exactly: first whole stretches of them, then
single windows where a stretch is not repeated as a whole.

The sketch counts a window by one short run of words inside it, the one with the smallest hash.
Equal windows choose the same run, so a window is never more frequent than its run, and
neighbouring windows mostly share one: the sketch takes in about one run for every dozen words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reclaim.sources.stages import Stages

#: The sketch has two rows of cells.  They grow with the corpus up to this many bits each, which
#: bounds what is broadcast; in a fuller sketch more windows pass to the exact grouping.
MOST_CELLS = 1 << 29
#: Cells are added up in this many parts of the sketch, each in one task.
PARTS = 256
#: Runs that a task holds before it gives out its sketch.
HELD = 1 << 23


def _mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of each number spread over all of its bits (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A hash of every run of ``size`` words, made from those of two shorter runs that cover it."""
    if len(words) < size:
        return words[:0]
    found, span = _mixed(words + np.uint64(seed)), 1
    while span < size:
        step = min(span, size - span)
        found = _mixed(found[:-step] * np.uint64(0x9E3779B97F4A7C15) + found[step:])
        span += step
    return found


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbouring values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = best(values[:-step], values[step:])
        span += step
    return values


def chosen_runs(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the short run that each window is counted by, and those runs, once for each place."""
    short = max(1, size // 3)
    runs, width = run_hashes(words, short), size - short + 1
    if len(words) < size:
        return runs[:0], runs[:0]
    least = _sliding(runs, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    return least, runs[_sliding(np.concatenate([edge, least, edge]), width, np.maximum) == runs]


def _cells(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each run in both rows of the widest sketch."""
    return (runs & np.uint64(0xFFFFFFFF)).astype(np.uint32), (runs >> np.uint64(32)).astype(np.uint32)


class Sketch:
    """For each cell of both rows, whether it was counted twice or more."""

    def __init__(self, cells: int, rows: list[bytes]):
        self.cells, self.rows = cells, rows

    def repeated(self, runs: np.ndarray) -> np.ndarray:
        """Whether each run may stand more than once."""
        found = np.ones(len(runs), bool)
        for bits, cell in zip(self.rows, _cells(runs)):
            # The parts lie one after the other.
            cell = cell & np.uint32(self.cells - 1)
            place = (cell % PARTS).astype(np.int64) * (self.cells // PARTS) + cell // PARTS
            found &= (np.frombuffer(bits, np.uint8)[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
        return found


def sketch(texts: DataFrame, size: int, stages: Stages) -> Sketch:
    """The count-min sketch of the column ``text``, from one sketch for each task.

    A task gives out the cells that it counted, those counted more than once twice.  Narrowing a
    sketch means adding up cells, so the width is chosen once the number of runs is known.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for text in batch["text"]:
                held.append(chosen_runs(word_hashes((text.as_py() or "").encode().split()), size)[1])
                n += len(held[-1])
            if n >= HELD:
                yield given_out(held)
                held, n = [], 0
        yield given_out(held)

    def given_out(held: list[np.ndarray]) -> pa.RecordBatch:
        found = []
        for row, cells in enumerate(_cells(np.concatenate([*held, np.empty(0, np.uint64)]))):
            cells, times = np.unique(cells, return_counts=True)
            cells = np.repeat(cells, np.minimum(times, 2))
            cells = cells[np.argsort(cells % PARTS, kind="stable")]
            edges = np.searchsorted(cells % PARTS, np.arange(PARTS + 1))
            found += [{"row": row, "part": k, "n": b - a, "cells": cells[a:b].tobytes()} for k, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
        return pa.RecordBatch.from_pylist(found, pa.schema({"row": pa.int32(), "part": pa.int32(), "n": pa.int64(), "cells": pa.binary()}))

    counted = stages.keep(texts.select("text").mapInArrow(count, "row int, part int, n bigint, cells binary"), "sketches")
    runs = (counted.where("row = 0").agg(F.sum("n")).first()[0]) or 0
    width = min(MOST_CELLS, max(8 * PARTS, 1 << (4 * runs).bit_length()))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, times = None, None
        for batch in batches:
            for row, part, cells in zip(*(batch[c].to_pylist() for c in ("row", "part", "cells"))):
                if own != (row, part):
                    if own:
                        yield bits(own, times)
                    own, times = (row, part), np.zeros(width // PARTS, np.uint8)
                places = (np.frombuffer(cells, np.uint32) & np.uint32(width - 1)) // PARTS
                places, more = np.unique(places, return_counts=True)
                times[places] = np.minimum(times[places] + more, 2)
        if own:
            yield bits(own, times)

    def bits(own: tuple[int, int], times: np.ndarray) -> pa.RecordBatch:
        packed = np.packbits(times > 1, bitorder="little").tobytes()
        return pa.RecordBatch.from_pylist([{"row": own[0], "part": own[1], "bits": packed}], pa.schema({"row": pa.int32(), "part": pa.int32(), "bits": pa.binary()}))

    parts = counted.select("row", "part", "cells").repartition("row", "part").sortWithinPartitions("row", "part")
    rows = [[bytes(width // PARTS // 8)] * PARTS for _ in range(2)]
    for r in parts.mapInArrow(add_up, "row int, part int, bits binary").toLocalIterator():
        rows[r["row"]][r["part"]] = bytes(r["bits"])
    stages.drop(counted)
    return Sketch(width, [b"".join(row) for row in rows])


def _stretches(words: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Stretches of neighbouring windows that are counted by the same run: first window, number of windows, run."""
    least = chosen_runs(words, size)[0]
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(least)), bool), least[1:] != least[:-1]]))
    return first, np.diff(np.append(first, len(least))), least[first]


def _summed_up(windows: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """One hash for all windows of each stretch, in order."""
    place = np.arange(len(windows)) - np.repeat(first, length)
    return np.add.reduceat(_mixed(windows + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), first)


#: Two hashes of 64 bits stand for the words of a window, and two for those of a stretch.
_STRETCH = "struct<at: int, n: int, run: bigint, a: bigint, b: bigint>"


def _suspected(texts: DataFrame, size: int, stages: Stages) -> DataFrame:
    """``texts`` with ``stretches``: the stretches of windows that may be repeated, if any."""
    found = texts.sparkSession.sparkContext.broadcast(sketch(texts, size, stages))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, fields = [], []
            for text in batch["text"]:
                words = word_hashes((text.as_py() or "").encode().split())
                first, length, runs = _stretches(words, size)
                some = found.value.repeated(runs)
                rows.append(int(some.sum()))
                if rows[-1]:
                    a, b = (_summed_up(run_hashes(words, size, seed), first, length) for seed in (1, 2))
                    fields.append(np.stack([first.astype(np.uint64), length.astype(np.uint64), runs, a, b])[:, some])
            at, n, *hashes = np.concatenate([*fields, np.empty((5, 0), np.uint64)], 1)
            struct = pa.StructArray.from_arrays([pa.array(at.astype(np.int32)), pa.array(n.astype(np.int32)), *[pa.array(h.view(np.int64)) for h in hashes]], ["at", "n", "run", "a", "b"])
            edges = pa.array(np.concatenate([[0], np.cumsum(rows)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(edges, struct)], [*batch.schema.names, "stretches"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema.fields)
    return texts.mapInArrow(run, f"{fields}, stretches array<{_STRETCH}>")


def repeated_windows(suspects: DataFrame, size: int, stages: Stages) -> DataFrame:
    """(id, at, n): every window whose words also start at another place, as its place in the text and that of the n - 1 after it.

    ``suspects`` has (id, text, stretches).  Whole stretches are grouped first: those that stand
    more than once need no closer look.  Of the others each window is grouped, together with the
    windows of one stretch of each repeated kind that has the same run, as those may hold it too.
    """
    stretches = stages.keep(suspects.select("id", F.inline("stretches")), "stretches")
    kinds = stages.keep(stretches.groupBy("a", "b").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("id", "at", "n", "run")).alias("one"))
                        .where("times > 1").drop("times"), "kinds")
    judged = stages.keep(stretches.join(kinds.select("a", "b", F.lit(True).alias("whole")), ["a", "b"], "left").select("id", "at", "n", "run", "whole"), "judged")
    open_ones = judged.where("whole IS NULL")
    examples = kinds.select("one.*").join(open_ones.select("run").distinct(), "run", "left_semi")
    ranges = open_ones.withColumn("asked", F.lit(True)).unionByName(examples.withColumn("asked", F.lit(False)), allowMissingColumns=True)
    ranges = stages.keep(ranges.groupBy("id").agg(F.collect_list(F.struct("at", "n", "asked")).alias("ranges")), "ranges")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, some in zip(batch["id"].to_pylist(), batch["text"], batch["ranges"]):
                words = word_hashes(text.as_py().encode().split())
                first, length, asked = (some.values.field(k).to_numpy(zero_copy_only=False) for k in range(3))
                at = np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())
                a, b = (run_hashes(words, size, seed)[at].view(np.int64) for seed in (1, 2))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), key)), pa.array(at.astype(np.int32)), pa.array(np.repeat(asked, length)), pa.array(a), pa.array(b)],
                                                 ["id", "at", "asked", "a", "b"])

    texts = suspects.select("id", "text").join(ranges, "id").select("id", "text", "ranges")
    windows = stages.keep(texts.mapInArrow(run, "id bigint, at int, asked boolean, a bigint, b bigint"), "windows")
    twice = stages.keep(windows.groupBy("a", "b").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("a", "b"), "repeated")
    single = stages.keep(windows.where("asked").join(twice, ["a", "b"], "left_semi").select("id", "at", F.lit(1).alias("n")), "places")
    for done in (stretches, kinds, ranges, windows, twice):
        stages.drop(done)
    return judged.where("whole").select("id", "at", "n").unionByName(single)


def remove_repeats(docs: DataFrame, text: str = "text", size: int = 35, output: str = "repeats") -> DataFrame:
    """Take out each word that a repeated window covers, in all places where the window stands.

    Windows are judged on the texts as they come in.  ``text`` then has the words that stay,
    joined by one space, and is empty for a null text.  ``output`` is a struct of ``words``, the
    number of words before, and ``removed``, how many of them went.  Words are separated by
    ASCII white space.  All other columns stay; rows are told apart by a number of their own, so
    keys may repeat or be null, and a repeated row of ``size`` or more words loses them all.
    """
    stages = Stages(docs.sparkSession, "substrings")
    names = [c for c in docs.columns if c != output]
    own = {c: f"c{i}" for i, c in enumerate(names) if c != text}
    rows = docs.select(F.monotonically_increasing_id().alias("id"), F.col(f"`{text}`").alias("text"), *[F.col(f"`{c}`").alias(short) for c, short in own.items()])
    rows = stages.keep(_suspected(rows, size, stages), "rows")
    # Most texts have no suspect; they are never shuffled.
    suspects = rows.where(F.size("stretches") > 0)
    found = repeated_windows(suspects, size, stages).groupBy("id").agg(F.collect_list(F.struct("at", "n")).alias("found"))
    joined = suspects.drop("stretches").join(found, "id", "left").unionByName(rows.where(F.size("stretches") == 0).drop("stretches"), allowMissingColumns=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, removed = [], [], []
            for whole, some in zip(batch["text"], batch["found"]):
                words = (whole.as_py() or "").encode().split()
                gone = 0
                if some.is_valid:
                    edges = np.zeros(len(words) + 1, np.int32)
                    first, length = (some.values.field(k).to_numpy() for k in range(2))
                    np.add.at(edges, first, 1)
                    np.add.at(edges, first + length + size - 1, -1)
                    covered = np.cumsum(edges[:-1]) > 0
                    gone = int(covered.sum())
                before.append(len(words))
                removed.append(gone)
                texts.append(b" ".join([words[i] for i in np.flatnonzero(~covered)] if gone else words).decode())
            kept = [batch[c] for c in own.values()]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pa.array(before, pa.int64()), pa.array(removed, pa.int64()), *kept], ["text", "before", "removed", *own.values()])

    kinds = ", ".join(["text string, before bigint, removed bigint", *[f"{c} {joined.schema[c].dataType.simpleString()}" for c in own.values()]])
    done = joined.mapInArrow(cut, kinds)
    return done.select(*[F.col(own.get(c, "text")).alias(c) for c in names], F.struct(F.col("before").alias("words"), "removed").alias(output))
