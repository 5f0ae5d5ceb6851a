"""Pack token pieces into as few fixed-size sequences as possible.

Only the histogram of piece lengths decides how to pack.  A configuration says how many
pieces of each length share a sequence; the linear program over configurations, with
the histogram as demand, is solved by multiplicative weights: lengths that are short of
their demand gain weight, and a knapsack over the weights prices the best configuration
around each length.  The fractional solution is rounded to whole sequences, and what it
leaves over is packed by best fit.  The pieces then look up their place in the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StructType

from reclaim.llm.numbering import rank_in_groups
from reclaim.llm.tokens import encoder, in_batches
from reclaim.sources.stages import Stages

#: Rounds of weight updates for each rounding, and how strongly a round moves the weights.
ROUNDS, STEP = 60, 0.03
_BATCH_BYTES = 8 << 20


def pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, text: str = "text",
           key: str = "doc_id") -> DataFrame:
    """The ids of every document with ``end_id`` behind them, cut where longer than ``capacity``.

    Returns (``key``, piece, start, length, ids), ids as little-endian unsigned 32-bit numbers.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            texts = (t.as_py() for t in batch["text"])
            for k, ids in zip(batch["key"].to_pylist(), encode(texts)):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for n, at in enumerate(range(0, len(ids), capacity)):
                    part = ids[at:at + capacity]
                    yield k, n, at, len(part), part.tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in in_batches(cut(batches), lambda row: len(row[4]) + 64, _BATCH_BYTES):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), kinds)], names)

    kind = rows.schema["key"].dataType
    kinds = (to_arrow_type(kind), pa.int32(), pa.int64(), pa.int64(), pa.binary())
    names = ["key", "piece", "start", "length", "ids"]
    return rows.mapInArrow(run, f"key {kind.simpleString()}, piece int, start bigint, length bigint, ids binary").withColumnRenamed("key", key)


def _best_fills(value: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The best value that fits into each room up to ``capacity``, and a length that ends it (0: none)."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        total = best[room - 1::-1] + value[1:room + 1]
        at = int(total.argmax())
        if total[at] > best[room - 1]:
            best[room], last[room] = total[at], at + 1
        else:
            best[room], last[room] = best[room - 1], -1
    return best, last


def _configuration(last: np.ndarray, length: int, capacity: int) -> tuple[int, ...]:
    """A sequence with a piece of ``length`` and the best fill of the room beside it."""
    held, room = [length], capacity - length
    while room > 0 and last[room]:
        if last[room] < 0:
            room -= 1
        else:
            held.append(int(last[room]))
            room -= held[-1]
    return tuple(sorted(held, reverse=True))


def solve(demand: np.ndarray, capacity: int) -> Counter:
    """A fractional packing of the histogram: sequences of each configuration.

    Every round raises the part of the demand to be covered.  Lengths that are short of it
    get their best configuration, longest first.  Then the weight of each length, at first
    its share of a sequence, is multiplied down where it is covered beyond its part and up
    where only its own configurations cover it.
    """
    length = np.flatnonzero(demand)
    weight = length / capacity
    covered, chosen = np.zeros(capacity + 1), Counter()
    for n in range(1, ROUNDS + 1) if len(length) else ():
        value = np.zeros(capacity + 1)
        value[length] = weight
        last = _best_fills(value, capacity)[1]
        due = demand * (n / ROUNDS)
        for one in length[::-1].tolist():
            if covered[one] < due[one]:
                held = _configuration(last, one, capacity)
                much = (due[one] - covered[one]) / held.count(one)
                chosen[held] += much
                for x in held:
                    covered[x] += much
        weight = weight * np.exp(-STEP * np.clip(covered[length] / due[length] - 1, 0, 1))
        weight *= (length @ demand[length]) / capacity / (weight @ demand[length])
    return chosen


def plan(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Configurations and how many sequences each fills; every piece is placed once."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    made: Counter = Counter()
    made[(capacity,)], left[capacity] = int(left[capacity]), 0
    for held, x in sorted(solve(left, capacity).items(), key=lambda item: (-sum(item[0]), -item[1], item[0])):
        need = Counter(held)
        n = min(int(x), *(int(left[k]) // m for k, m in need.items()))
        made[held] += n
        for k, m in need.items():
            left[k] -= n * m
    for held, n in _best_fit(left, capacity).items():
        made[held] += n
    return [(held, n) for held, n in sorted(made.items()) if n]


def _best_fit(left: np.ndarray, capacity: int) -> Counter:
    """Longest pieces first, each into the fullest sequence that has room."""
    rooms: list[list[tuple[int, ...]]] = [[] for _ in range(capacity + 1)]
    open_rooms = np.zeros(capacity + 1, bool)
    for length in np.flatnonzero(left)[::-1].tolist():
        for _ in range(int(left[length])):
            fit = int(open_rooms[length:].argmax()) + length
            held = rooms[fit].pop() if open_rooms[fit] else ()
            if held:
                open_rooms[fit] = bool(rooms[fit])
            room = (fit if held else capacity) - length
            rooms[room].append((*held, length))
            open_rooms[room] = True
    return Counter(held for some in rooms for held in some)


def pack(rows: DataFrame, capacity: int = 2048, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    The rows of a sequence fill it without gaps from offset 0.  ``order`` only decides
    which of equally long rows goes where.  The plan is made on the driver from the
    histogram, whose size ``capacity`` bounds, and so is the plan's.
    """
    stages = Stages(rows.sparkSession, "packing")
    stored = stages.keep(rows, "pieces")
    histogram = {r["length"]: r["n"] for r in stored.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots, first_sequence, used = [], 0, Counter()
    for held, n in plan(histogram, capacity):
        offset = 0
        for length, m in Counter(held).items():
            # Pieces of this length from rank `used` on: m in each of n sequences.
            slots.append((length, used[length], m, first_sequence, offset))
            used[length] += n * m
            offset += length * m
        first_sequence += n
    table = np.array(sorted(slots), np.int64).reshape(-1, 5)
    ranked = rank_in_groups(stored, ["length"], list(order), stages)
    names = ranked.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = int(table[:, 1].max()) + 1
        starts = table[:, 0] * span + table[:, 1]
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            _, first, m, sequence, offset = table[np.searchsorted(starts, length * span + np.minimum(rank, span - 1), "right") - 1].T
            there, place = np.divmod(rank - first, m)
            arrays = [*(batch[c] for c in names if c != "rank"), pa.array(sequence + there), pa.array(offset + place * length)]
            yield pa.RecordBatch.from_arrays(arrays, [*(c for c in names if c != "rank"), "sequence_id", "offset"])

    schema = StructType([f for f in ranked.schema if f.name != "rank"]).add("sequence_id", LongType()).add("offset", LongType())
    return ranked.mapInArrow(run, schema)
