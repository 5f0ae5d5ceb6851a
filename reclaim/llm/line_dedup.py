"""Remove passages that an earlier document, or an earlier place, already has.

Passages repeat across line breaks and inside lines, so texts are compared word by word.
Only runs of at least ``min_words`` words count; shorter phrases recur by nature.  Winnowing
picks the fingerprints: of the hashes of neighbouring word runs, half as long as a passage, the
smallest is selected, close enough together that every passage holds one.  Places with equal
fingerprints are joined with the first of them and extended both ways over the words around
it, and the later place is cut where the whole match is long enough.  Passages around a
fingerprint that its first place does not have are hashed whole and compared with each other,
so a shorter quotation in an earlier text hides nothing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StringType, StructType

from reclaim.sources.stages import Stages

#: Bytes of text that are worked on at once, so that the arrays over them stay in the processor's cache.
_PORTION = 1 << 19
_IS_GAP = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
#: An odd factor that gives every place in a run its own weight, modulo 2**64.
_BASE = np.uint64(0x9E3779B97F4A7C15)


def portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about ``_PORTION`` bytes of text."""
    size = pa.compute.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(size, dtype=np.int64) // _PORTION)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(size)]):
        if a < b:
            yield batch.slice(a, b - a)


def laid_out(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts or binary values end to end, and where each begins, with the end of the last."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    edges = np.frombuffer(values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(values.buffers()[2] or b"", np.uint8)[edges[0]:edges[-1]], edges - edges[0]


def word_places(body: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end in texts laid end to end, which begin and end at ``edges``."""
    gap = _IS_GAP[body]
    before, after = np.ones((2, len(body) + 1), bool)
    before[1:], after[:-1] = gap, gap
    before[edges] = after[edges] = True
    return np.flatnonzero(before[:-1] & ~gap), np.flatnonzero(after[1:] & ~gap) + 1


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """``_BASE`` to the power of 0, 1, 2 and so on, and the factors that undo them, modulo 2**64."""
    factors = np.ones((2, size), np.uint64)
    factors[0, 1:], factors[1, 1:] = _BASE, np.uint64(pow(int(_BASE), -1, 1 << 64))
    return tuple(np.cumprod(factors, axis=1, dtype=np.uint64))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some texts, and the number of the first word of each text, with that of all words.

    The bytes of a word are the digits of a number.  Sums over all bytes give these numbers for
    all words at once; then their bits are mixed, as the high ones stand for the word elsewhere.
    """
    body, edges = laid_out(texts)
    starts, ends = word_places(body, edges)
    word = np.empty(len(starts), np.uint64)
    # Long texts are summed piece by piece, so that sums and powers stay short.
    cuts = (np.flatnonzero(np.diff(starts // _PORTION)) + 1).tolist()
    for a, b in zip([0, *cuts], [*cuts, len(starts)]):
        if a < b:
            begin, piece = starts[a], body[starts[a]:ends[b - 1]]
            power, undo = _powers(1 << len(piece).bit_length())
            total = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum((piece + np.uint64(1)) * power[:len(piece)], out=total[1:])
            word[a:b] = (total[ends[a:b] - begin] - total[starts[a:b] - begin]) * undo[starts[a:b] - begin]
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (32, 0xD6E8FEB86659FD93), (32, 1)):
        word = (word ^ word >> np.uint64(shift)) * np.uint64(factor)
    return word, np.searchsorted(starts, edges)


def _sliding(best: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The smallest or largest of every ``size`` neighbouring values."""
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        values = best(values[:-step], values[step:])
        covered += step
    return values


def fingerprints(word: np.ndarray, left: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the selected runs of ``min_words - min_words // 2`` words.

    ``left`` has the number of words from each one to the end of its text.
    """
    reach = min_words // 2
    run = min_words - reach
    if len(word) < min_words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    # The hash of a run is that of its first half and, shifted, that of its second; odd rests are added word by word.
    runs, covered = word, 1
    for bit in f"{run:b}"[1:]:
        runs, covered = runs[:-covered] * np.uint64(pow(int(_BASE), covered, 1 << 64)) + runs[covered:], 2 * covered
        if bit == "1":
            runs, covered = runs[:-1] * _BASE + word[covered:], covered + 1
    # A run is selected when it is the smallest of any window that holds it and lies in one text.
    least = np.zeros(len(runs) + reach, np.uint64)
    least[reach:len(runs)] = np.where(left[:len(word) - min_words + 1] >= min_words, _sliding(np.minimum, runs, reach + 1), 0)
    chosen = np.flatnonzero(_sliding(np.maximum, least, reach + 1) == runs)
    return chosen, runs[chosen].view(np.int64)


def packed(word: np.ndarray, at: np.ndarray, step: int, size: np.ndarray) -> pa.Array:
    """``size`` words from each place on, two bytes each, going forwards or, with a ``step`` of -1, backwards."""
    steps = np.arange(size.max(initial=0))
    has = steps < size[:, None]
    near = (word >> np.uint64(48)).astype("<u2")[(at[:, None] + step * steps)[has]]
    edges = np.concatenate([[0], np.cumsum(2 * size)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(edges), pa.py_buffer(near)])


def unpacked(words: pa.Array, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Packed words as rows of ``reach`` columns, with zeros after the last, and their numbers."""
    body, edges = laid_out(words)
    size = np.diff(edges) // 2
    near = np.zeros((len(size), reach), "<u2")
    near[np.arange(reach) < size[:, None]] = body.view("<u2")
    return near, size


def shared(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How many words two lots of unpacked words have in common from their start."""
    differ = a[0] != b[0]
    same = np.where(differ.any(axis=1), differ.argmax(axis=1), differ.shape[1])
    return np.minimum(same, np.minimum(a[1], b[1]))


def _weights(reach: int) -> np.ndarray:
    """An odd factor for every place before and after a run."""
    return np.random.default_rng(1).integers(1 << 63, size=(2, reach), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def passages(hashes: np.ndarray, before: pa.Array, after: pa.Array, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the passages that hold each run and ``reach`` words beside it, and which of them the text has.

    Column ``a`` is the passage with ``a`` words before the run and the others after it.
    """
    weight = _weights(reach)
    size = np.arange(reach + 1, dtype=np.uint64)
    total, has = hashes.view(np.uint64)[:, None] + size * _BASE, np.ones((len(hashes), reach + 1), bool)
    for words, factor, used in ((before, weight[0], size), (after, weight[1], size[::-1])):
        near, held = unpacked(words, reach)
        sums = np.zeros(has.shape, np.uint64)
        np.cumsum(near * factor, axis=1, dtype=np.uint64, out=sums[:, 1:])
        total = total + sums[:, used.astype(np.int64)]
        has &= used <= held[:, None].astype(np.uint64)
    return total.view(np.int64), has


def text_id(docs: DataFrame, text: str, key: str) -> Column:
    """A number for each pair of key and text."""
    return F.xxhash64(docs[key], docs[text])


def further(hashes: np.ndarray, around: tuple[np.ndarray, np.ndarray], same: np.ndarray) -> pa.Array:
    """A hash of each run and the words on one side of it, up to the first that differs from the first place.

    None where a passage cannot go further on this side.  Places that agree on more words than
    the first place has in common with them also agree on this hash.
    """
    near, size = around
    reach = near.shape[1]
    used = np.where(np.arange(reach) <= same[:, None], near * _weights(reach)[0], 0)
    total = hashes.view(np.uint64) + used.sum(axis=1, dtype=np.uint64) + same.astype(np.uint64) * _BASE
    return pa.array(total.view(np.int64), mask=(same >= reach) | (size <= same))


def repeated_runs(docs: DataFrame, stages: Stages, text: str = "text", key: str = "doc_id", min_words: int = 50) -> DataFrame:
    """(key, copy, start, end): runs of words, end exclusive, that are found earlier, by key and then by place.

    Every passage of ``min_words`` words that an earlier place has is in one of the runs.  An
    earlier place that overlaps the passage does not count, so a text that repeats one line over
    and over keeps about one passage of it.  ``copy`` is ``text_id``, which tells rows with the
    same key and different texts apart.
    """
    rows = docs.select(F.col(key).alias("key"), text_id(docs, text, key).alias("copy"), F.col(text).alias("text")).where("key is not null")
    kind = rows.schema["key"].dataType
    reach = min_words // 2
    run = min_words - reach

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in (part for batch in batches for part in portions(batch)):
            word, first = word_hashes(some["text"])
            row = np.repeat(np.arange(len(some)), np.diff(first))
            at, hashes = fingerprints(word, first[row + 1] - np.arange(len(word)), min_words)
            yield pa.RecordBatch.from_arrays([some["copy"].take(pa.array(row[at])), pa.array(at - first[row[at]]), pa.array(hashes)], ["copy", "place", "hash"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in (part for batch in batches for part in portions(batch)):
            word, first = word_hashes(some["text"])
            row = np.repeat(np.arange(len(some)), pa.compute.list_value_length(some["marks"]).to_numpy(zero_copy_only=False))
            places, hashes = some["marks"].flatten().flatten()
            place = places.to_numpy()
            at, which = first[row] + place, pa.array(row)
            yield pa.RecordBatch.from_arrays([
                some["key"].take(which), some["copy"].take(which), places, hashes, packed(word, at - 1, -1, np.minimum(place, reach)),
                packed(word, at + run, 1, np.minimum(first[row + 1] - at - run, reach))], ["key", "copy", "place", "hash", "before", "after"])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, hashes, n, apart = (batch[c].to_numpy(zero_copy_only=False) for c in ("place", "hash", "n", "apart"))
            before, after = (unpacked(batch[c], reach) for c in ("before", "after"))
            left, right = (shared(own, unpacked(batch[first], reach)) for own, first in ((before, "first_before"), (after, "first_after")))
            long = (left + right >= reach) & ((apart < 0) | (apart >= min_words))
            # What the first place lacks can only be in a third one, which then lacks it in common with the first too.
            sides = [further(hashes, around, np.where(n > 2, same, reach)) for around, same in ((before, left), (after, right))]
            more = pa.compute.or_(sides[0].is_valid(), sides[1].is_valid())
            none = pa.scalar(None, pa.binary())
            out = pa.RecordBatch.from_arrays([
                batch["key"], batch["copy"], batch["place"], batch["hash"], pa.array(left), pa.array(right), pa.array(long), *sides,
                *[pa.compute.if_else(more, batch[c], none) for c in ("before", "after")]],
                ["key", "copy", "place", "hash", "left", "right", "long", "further_left", "further_right", "before", "after"])
            yield out.filter(pa.compute.or_(more, pa.array(long)))

    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = np.arange(reach + 1)
        for batch in batches:
            place, hashes, left, right, sides = (batch[c].to_numpy(zero_copy_only=False) for c in ("place", "hash", "left", "right", "sides"))
            passage, has = passages(hashes, batch["before"], batch["after"], reach)
            beyond_left, beyond_right = size > left[:, None], reach - size > right[:, None]
            has &= (beyond_left | beyond_right) & (~beyond_left | (sides & 1 > 0)[:, None]) & (~beyond_right | (sides & 2 > 0)[:, None])
            row, a = np.nonzero(has)
            which = pa.array(row)
            yield pa.RecordBatch.from_arrays([batch["key"].take(which), batch["copy"].take(which), pa.array(place[row] - a), pa.array(passage[row, a])],
                                             ["key", "copy", "start", "passage"])

    name = kind.simpleString()
    # Tables of what occurs more than once have one short row for each value, so joins hash them and sort neither side.
    marks = stages.keep(rows.select("copy", "text").mapInArrow(select, "copy bigint, place bigint, hash bigint"), "fingerprints")
    often = stages.keep(marks.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"), "shared")
    # Only texts that share something are read again, for the words around what they share.
    sharing = stages.keep(marks.join(often.hint("shuffle_hash"), "hash", "left_semi").groupBy("copy").agg(F.collect_set(F.struct("place", "hash")).alias("marks")), "sharing")
    repeated = stages.keep(rows.join(sharing.hint("merge"), "copy").mapInArrow(
        describe, f"key {name}, copy bigint, place bigint, hash bigint, before binary, after binary").withColumn(
            "context", F.xxhash64("hash", "before", "after")), "repeated")
    for done in (marks, often, sharing):
        stages.drop(done)
    # Places with the same words all around have nothing to find beyond the first of them, so only that one is compared further.
    contexts = stages.keep(repeated.groupBy("context").agg(
        F.min(F.struct("key", "copy", "place")).alias("first"), *[F.first(c).alias(c) for c in ("hash", "before", "after")]), "contexts")
    same_text = F.col("copy") == F.col("first.copy")
    # An overlapping place is no earlier copy; such places are compared further too.
    overlaps = same_text & (F.col("place") - F.col("first.place") < min_words)
    copies = stages.keep(repeated.select("key", "copy", "place", "context").join(contexts, "context").where(
        ~same_text | (F.col("place") != F.col("first.place"))).select(
            "key", "copy", "place", (F.octet_length("before") / 2).cast("bigint").alias("left"), (F.octet_length("after") / 2).cast("bigint").alias("right"),
            *[F.when(overlaps, F.col(c)).alias(c) for c in ("hash", "before", "after")]), "copies")
    stages.drop(repeated)
    different = contexts.select("first.*", "hash", "before", "after").unionByName(
        copies.where("hash is not null").select("key", "copy", "place", "hash", "before", "after"))
    firsts = stages.keep(different.groupBy("hash").agg(
        F.min(F.struct("key", "copy", "place", "before", "after")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), "firsts")
    later = different.join(firsts, "hash").where((F.col("copy") != F.col("first.copy")) | (F.col("place") != F.col("first.place")))
    # Words between the two places, or -1 where they are in different documents.
    apart = F.when(F.col("copy") == F.col("first.copy"), F.col("place") - F.col("first.place")).otherwise(-1)
    matches = stages.keep(later.select(
        "key", "copy", "place", "hash", "n", "before", "after", F.col("first.before").alias("first_before"), F.col("first.after").alias("first_after"),
        apart.cast("bigint").alias("apart")).mapInArrow(
            extend, f"key {name}, copy bigint, place bigint, hash bigint, left bigint, right bigint, long boolean, "
                    "further_left bigint, further_right bigint, before binary, after binary"), "matches")
    for done in (contexts, firsts):
        stages.drop(done)
    # Most places go on in words of their own: only those that go on like another one are looked at passage by passage.
    sides = matches.select("copy", "place", F.inline(F.array(*[
        F.struct(F.lit(bit).alias("side"), F.col(c).alias("words")) for bit, c in ((1, "further_left"), (2, "further_right"))]))).where("words is not null")
    alike = stages.keep(sides.groupBy("side", "words").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("side", "words"), "alike")
    going_on = stages.keep(sides.join(alike.hint("shuffle_hash"), ["side", "words"]).groupBy("copy", "place").agg(F.bit_or("side").alias("sides")), "going-on")
    others = stages.keep(matches.join(going_on, ["copy", "place"]).select(
        "key", "copy", "place", "hash", "left", "right", "sides", "before", "after").mapInArrow(
            spell_out, f"key {name}, copy bigint, start bigint, passage bigint"), "passages")
    origin = others.groupBy("passage").agg(F.min(F.struct("key", "copy", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
    again = others.join(origin.where("n > 1").select("passage", "first").hint("shuffle_hash"), "passage").where(
        (F.col("copy") != F.col("first.copy")) | (F.col("start") - F.col("first.start") >= min_words))
    whole = copies.where("hash is null").select("key", "copy", "place", "left", "right").unionByName(
        matches.where("long").select("key", "copy", "place", "left", "right"))
    return whole.select("key", "copy", (F.col("place") - F.col("left")).alias("start"), (F.col("place") + run + F.col("right")).alias("end")).unionByName(
        again.select("key", "copy", "start", (F.col("start") + min_words).alias("end")))


def without_words(text: str, runs: Sequence[tuple[int, int]] | np.ndarray) -> tuple[str, int, int]:
    """A text without the given runs of words, the number of passages cut and their words.

    White space goes with a passage on one side, so what was around it stays apart.
    """
    body = text.encode()
    begins, ends = word_places(np.frombuffer(body, np.uint8), np.array([0, len(body)]))
    runs, n = np.minimum(np.asarray(runs), len(begins)), len(begins) + 1
    edge = np.bincount(runs[:, 0], minlength=n) - np.bincount(runs[:, 1], minlength=n)
    gone = np.concatenate([[0], (np.cumsum(edge)[:-1] > 0).astype(np.int64), [0]])
    first, beyond = np.flatnonzero(np.diff(gone) > 0), np.flatnonzero(np.diff(gone) < 0)
    kept, at = [], 0
    for s, e in zip(first.tolist(), beyond.tolist()):
        before, after = int(ends[s - 1]) if s else 0, int(begins[e]) if e < len(begins) else len(body)
        if s == 0 or b"\n" in body[before:begins[s]]:
            kept.append(body[at:begins[s]])
            at = after
        else:
            kept.append(body[at:before])
            at = int(ends[e - 1])
    return b"".join([*kept, body[at:]]).decode(), len(first), int(gone.sum())


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", min_words: int = 50) -> DataFrame:
    """The documents with later copies of repeated passages taken out of ``text``.

    Adds the struct ``repeats`` with the ``passages`` and ``words`` removed, both 0 for an
    untouched text.  Rows that share key and text count as one place; of rows that share only
    the key each has its own cuts.  Rows with a null key are left as they are.  A null text stays null.
    """
    stages = Stages(docs.sparkSession, "line-dedup")
    cuts = repeated_runs(docs, stages, text, key, min_words).groupBy("key", "copy").agg(
        F.collect_set(F.struct("start", "end")).alias("cuts"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(key).alias("key"),
                       text_id(docs, text, key).alias("copy"))
    # The cuts grow with the corpus, so they are merged and never broadcast.
    rows = rows.join(stages.keep(cuts, "cuts").hint("merge"), ["key", "copy"], "left").select(
        "row", F.when(F.col("cuts").isNotNull(), F.col(f"row.`{text}`")).alias("text"), "cuts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = np.cumsum([0, *pa.compute.list_value_length(batch["cuts"]).fill_null(0).to_pylist()]).tolist()
            runs = np.stack([side.to_numpy() for side in batch["cuts"].flatten().flatten()], axis=1)
            done = [without_words(t.as_py(), runs[a:b]) if a < b else (None, 0, 0) for t, a, b in zip(batch["text"], edges, edges[1:])]
            arrays = [pa.array(c, t) for c, t in zip(zip(*done), (pa.string(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch["row"], *arrays], ["row", "text", "passages", "words"])

    schema = StructType([rows.schema["row"]]).add("text", StringType()).add("passages", LongType()).add("words", LongType())
    cleaned = rows.mapInArrow(run, schema)
    touched = F.when(F.col("passages") > 0, F.col("text")).otherwise(F.col(f"row.`{text}`"))
    own = [touched.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns]
    return cleaned.select(*own, F.struct("passages", "words").alias("repeats"))
