"""Spelling variants: rare words that differ from a frequent one by a single letter.

All words form two tries, one read forwards and one backwards, whose nodes are numbered.  A
pair of numbers (node of a beginning, node of an ending) then stands for a whole word cut in
two, or for a word with one letter left out, whatever their length.  Words are neighbours

* by replacement, where both leave out a letter and have the same pair;
* by insertion or deletion, where one word's pair with a letter left out is the other's cut.

So neighbours meet in one equality join on two integers.  Besides one cut word, the words that
share a pair differ only in the letter left out: a group is never larger than the alphabet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reclaim.sources.stages import Stages

#: Words are runs of these letters; only A to Z are lower-cased.
LETTERS = "A-Za-zÀ-ÿ"
#: Different words that a task counts before it gives out what it has.
HELD = 1 << 20
_TASK = 33
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def word_counts(docs: DataFrame, text: str = "text", letters: str = LETTERS, min_length: int = 7) -> DataFrame:
    """(word, n): how often every word of at least ``min_length`` letters occurs in all texts; null texts have none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, held = re.compile(f"[{letters}]{{{min_length},}}").findall, Counter()
        for batch in batches:
            for value in batch["text"]:
                held.update(find((value.as_py() or "").encode().translate(_LOWER).decode()))
                if len(held) >= HELD:
                    yield given_out(held)
                    held = Counter()
        yield given_out(held)

    def given_out(held: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])

    parts = docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(run, "word string, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def _shared(a: str, b: str) -> int:
    """Length of the common beginning."""
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def trie_nodes(words: DataFrame, stages: Stages) -> DataFrame:
    """(id, nodes): for each word of (id, word) the numbers of the trie nodes that it passes, the root left out.

    In sorted order a word shares its first nodes with the word before it and opens the rest.
    Every task numbers the nodes of its own stretch of the order.  Where a stretch begins inside a
    branch of the one before, the nodes of its first word that belong to that branch take over
    their numbers from there; that is one short list for each task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        before, path, opened, place = "", [], task << _TASK, 0
        for batch in batches:
            rows = []
            for word in batch["word"].to_pylist():
                same = _shared(before, word)
                fresh = len(word) - same
                path = path[:same] + list(range(opened + 1, opened + fresh + 1))
                before, opened = word, opened + fresh
                rows.append(path)
            places = pa.array(range(place, place + len(rows)), pa.int64())
            place += len(rows)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["word"], pa.array([task] * len(rows), pa.int64()), places,
                                              pa.array(rows, pa.list_(pa.int64()))], ["id", "word", "task", "place", "nodes"])

    order = words.select("id", "word").repartitionByRange("word").sortWithinPartitions("word")
    kept = stages.keep(order.mapInArrow(run, "id bigint, word string, task bigint, place bigint, nodes array<bigint>"), "nodes")
    ends = kept.groupBy("task").agg(F.min_by("word", "place").alias("first"), F.max_by(F.struct("word", "nodes"), "place").alias("last")).orderBy("task").collect()
    taken, last, path = [], "", []
    for end in ends:
        own = path[:_shared(last, end["first"])]
        start = (end["task"] << _TASK) + 1
        last, path = end["last"]["word"], [own[n - start] if 0 <= n - start < len(own) else n for n in end["last"]["nodes"]]
        taken.append((end["task"], own))
    taken = words.sparkSession.createDataFrame(taken, "task bigint, taken array<bigint>")
    start = F.shiftleft("task", _TASK)
    return kept.join(taken, "task").select("id", F.transform("nodes", lambda n: F.coalesce(
        F.when((n > start) & (n - start <= F.size("taken")), F.get("taken", (n - start - 1).cast("int"))), n)).alias("nodes"))


#: What a pair of nodes stands for: a word cut in two, a word without one letter, and the same
#: where the letter is the first of several equal ones, so that each shorter word is met once.
CUT, WITHOUT, WITHOUT_FIRST = 0, 1, 2


def node_pairs(words: DataFrame, stages: Stages) -> DataFrame:
    """(id, start, end, kind): every pair of nodes of each word of (id, word)."""
    back = trie_nodes(words.select("id", F.reverse("word").alias("word")), stages).withColumnRenamed("nodes", "back")
    both = words.select("id", "word").join(trie_nodes(words, stages), "id").join(back, "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            letters = np.frombuffer("".join(batch["word"].to_pylist()).encode("utf-32-le"), np.uint32)
            ahead, behind = (batch[c].flatten().to_numpy() for c in ("nodes", "back"))
            size = np.diff(batch["nodes"].offsets.to_numpy())
            first = np.repeat(np.cumsum(size) - size, size)
            at, long = np.arange(len(letters)) - first, np.repeat(size, size)
            every = np.repeat(batch["id"].to_numpy(), size)
            # What comes before and after each letter; the root, 0, stands for nothing.
            start = np.where(at > 0, np.roll(ahead, 1), 0)
            end = np.where(at < long - 1, behind[first + np.maximum(long - at - 2, 0)], 0)
            new = (at == 0) | (letters != np.roll(letters, 1))
            whole = behind[np.cumsum(size) - 1]
            columns = (np.concatenate([every, every, batch["id"].to_numpy()]), np.concatenate([start, ahead, np.zeros(len(size), np.int64)]),
                       np.concatenate([end, end, whole]),
                       np.concatenate([np.where(new, WITHOUT_FIRST, WITHOUT), np.full(len(letters) + len(size), CUT)]).astype(np.int8))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "start", "end", "kind"])

    return both.select("id", "word", "nodes", "back").mapInArrow(run, "id bigint, start bigint, end bigint, kind tinyint")


def neighbours(words: DataFrame, stages: Stages) -> DataFrame:
    """(id, n_near, least): how many words are one letter away from each that has any, and the smallest id among them and itself."""
    group = Window.partitionBy("start", "end")
    kind, own = F.col("kind"), F.col("id")
    shorter = F.max(F.when(kind == CUT, own)).over(group)
    met = node_pairs(words, stages).select(
        "id", "kind", shorter.alias("shorter"),
        F.count(F.when(kind != CUT, own)).over(group).alias("n_without"), F.min(F.when(kind != CUT, own)).over(group).alias("without"),
        F.count(F.when(kind == WITHOUT_FIRST, own)).over(group).alias("n_longer"), F.min(F.when(kind == WITHOUT_FIRST, own)).over(group).alias("longer"))
    n = (F.when(kind == CUT, F.col("n_longer")).when(kind == WITHOUT, F.col("n_without") - 1)
         .otherwise(F.col("n_without") - 1 + F.col("shorter").isNotNull().cast("int")))
    least = (F.when(kind == CUT, F.col("longer")).when(kind == WITHOUT, F.col("without")).otherwise(F.least("without", "shorter")))
    return met.select("id", n.alias("n"), least.alias("least")).where("n > 0").groupBy("id").agg(F.sum("n").alias("n_near"), F.min("least").alias("least"))


def variants(counts: DataFrame, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for every word of (word, n) that occurs at least ``min_count`` times.

    Two words are near if one inserted, deleted or replaced letter turns one into the other;
    ``n_near`` counts them.  ``form`` is the most frequent near word, of equal ones the first in
    code-point order, if it occurs at least ``ratio`` times as often; else null.  ``root`` is where
    the forms lead from word to word, or the word itself.  Empty and null words are left out.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, so that forms lead to ever more frequent words")
    stages = Stages(counts.sparkSession, "spelling")
    known = stages.keep(counts.where((F.col("n") >= min_count) & (F.length("word") > 0)).select("word", "n"), "counts")
    # Ids follow the order in which a word is preferred as a form.
    order = [F.col("n").desc(), F.col("word").asc()]
    words = stages.keep(known.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id()), "words")
    near = stages.keep(neighbours(words, stages), "near")
    named = words.select(F.col("id").alias("least"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    found = words.join(near, "id", "left").join(named, "least", "left")
    is_form = F.col("form_n") >= ratio * F.col("n")
    found = stages.keep(found.select("id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                     *[F.when(is_form, F.col(c)).alias(c) for c in ("least", "form", "form_n")]), "forms")
    # Each round doubles the number of forms followed.  Every form is several times as frequent, so chains are short.
    links = found.where("least IS NOT NULL").select("id", F.col("least").alias("to"))
    while True:
        ahead = links.select(F.col("id").alias("to"), F.col("to").alias("further"))
        links = stages.keep(links.join(ahead, "to", "left").select("id", F.coalesce("further", "to").alias("to"), F.col("further").isNotNull().alias("moved")), "links")
        if not links.where("moved").limit(1).count():
            break
        links = links.drop("moved")
    roots = links.select("id", "to").join(words.select(F.col("id").alias("to"), F.col("word").alias("root")), "to").select("id", "root")
    return found.join(roots, "id", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
