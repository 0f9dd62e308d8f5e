"""Pack token sequences of fixed length by cutting-stock column generation.

A training sequence is a stock of `capacity` tokens, and documents are cut from
such stocks.  Longer documents give full sequences first; of what remains, the
largest power of two is one item and the rest another, so that there are short
items for every gap.  Each item has a length class.  A linear program over patterns (how
many items of each class share a sequence) finds the fewest sequences: a
knapsack dynamic program prices new patterns until none would help.  Rounded
down, the pattern counts place nearly all items; a greedy pass places the few
that are left, whose number depends on the classes, not on the corpus.

Only the class histogram reaches the driver.  Items are ranked within their
class by the tasks that write them, so no class, however common, meets in one
task, and a rank alone tells an item's sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.storage import written
from salesflow.llm.tokens import text_encoder

CAPACITY = 2048
#: Word stretches that a worker remembers here: fewer than for token files, since packing shares workers with other stages.
CACHE_STRETCHES = 400_000
#: Item lengths are rounded up to a multiple of this many tokens, and to about 2% of their length.
UNIT = 8
#: Pricing stops when no pattern set can be better by more than this share.
GAP = 0.002
MAX_PATTERNS = 4000
#: Remainders of up to this many tokens stay whole.
MIN_CUT = 256


class Slots(NamedTuple):
    """Where the items of each class go, in runs sorted by class and first rank.

    Item `rank` of a run goes to sequence `sequence + (rank - first) // per_sequence`.
    """

    keys: np.ndarray  # class << 40 | first rank
    per_sequence: np.ndarray
    sequence: np.ndarray


def length_classes(capacity: int = CAPACITY) -> np.ndarray:
    """Upper bounds of the item length classes, in tokens."""
    bounds, size = [], 0
    while size < capacity:
        size = min(capacity, size + max(UNIT, size // 50 // UNIT * UNIT))
        bounds.append(size)
    return np.array(bounds)


def cuts(length: int, capacity: int = CAPACITY) -> list[int]:
    """Where a document of `length` ids is cut, both ends included."""
    places = [*range(0, length, capacity), length]
    rest = length - places[-2]
    head = 1 << (rest.bit_length() - 1)
    if MIN_CUT < rest < capacity and head < rest:
        places.insert(-1, places[-2] + head)
    return places


def best_pattern(sizes: np.ndarray, values: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the most valuable multiset of classes within `room`, by dynamic programming."""
    best, choice = np.zeros(room + 1), np.full(room + 1, -1)
    order = np.argsort(sizes)
    sizes_up, values_up = sizes[order], values[order]
    fits = np.searchsorted(sizes_up, np.arange(room + 1), "right")
    for space in range(1, room + 1):
        best[space], choice[space] = best[space - 1], -1
        if fits[space]:
            totals = best[space - sizes_up[: fits[space]]] + values_up[: fits[space]]
            k = int(totals.argmax())
            if totals[k] > best[space] + 1e-12:
                best[space], choice[space] = totals[k], k
    pattern, space = np.zeros(len(sizes), np.int64), room
    while space > 0:
        if choice[space] < 0:
            space -= 1
        else:
            pattern[order[choice[space]]] += 1
            space -= sizes_up[choice[space]]
    return best[room], pattern


def solve_patterns(sizes: np.ndarray, counts: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often each is used, so that every item has a place.

    Revised simplex on `minimise sum(x) with patterns @ x = counts`, whose
    columns come from `best_pattern`; then the rounding described above.
    """
    most = room // sizes
    patterns = np.diag(most).astype(float)
    inverse, used = np.diag(1 / most), counts / most
    for _ in range(MAX_PATTERNS):
        prices = inverse.sum(axis=0)
        value, pattern = best_pattern(sizes, prices, room)
        if value <= 1 + GAP:
            break
        step = inverse @ pattern
        ratios = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratios.argmin())
        used = np.maximum(used - ratios[out] * step, 0)
        used[out] = ratios[out]
        patterns[:, out] = pattern
        inverse[out] /= step[out]
        others = np.arange(len(sizes)) != out
        inverse[others] -= np.outer(step[others], inverse[out])
    times = np.floor(used + 1e-9).astype(np.int64)
    plan = [(patterns[:, k].astype(np.int64), int(times[k])) for k in np.flatnonzero(times)]
    left = counts - sum((pattern * n for pattern, n in plan), np.zeros(len(sizes), np.int64))
    while (left < 0).any():  # rounding errors of the simplex steps: give back whole sequences
        short = int(np.flatnonzero(left < 0)[0])
        k = next(k for k, (pattern, n) in enumerate(plan) if pattern[short] and n)
        plan[k] = (plan[k][0], plan[k][1] - 1)
        left += plan[k][0]
    while left.any():
        pattern, space = np.zeros(len(sizes), np.int64), room
        for k in np.argsort(-sizes):
            pattern[k] = min(left[k], space // sizes[k])
            space -= pattern[k] * sizes[k]
        n = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((pattern, n))
        left -= pattern * n
    return [(pattern, n) for pattern, n in plan if n]


def item_slots(classes: np.ndarray, counts: dict[int, int], capacity: int) -> Slots:
    """Solve the packing of `counts` items per class number and lay the patterns out as rank runs."""
    present = np.array(sorted(counts), np.int64)
    if not len(present):
        return Slots(*(np.zeros(0, np.int64) for _ in range(3)))
    sizes = np.minimum(-(-classes[present] // UNIT), capacity // UNIT)
    plan = solve_patterns(sizes, np.array([counts[k] for k in present.tolist()]), capacity // UNIT)
    runs, placed, sequence = [], np.zeros(len(present), np.int64), 0
    for pattern, times in plan:
        for k in np.flatnonzero(pattern):
            runs.append((int(present[k]) << 40 | int(placed[k]), int(pattern[k]), sequence))
            placed[k] += pattern[k] * times
        sequence += times
    return Slots(*(np.array(column, np.int64) for column in zip(*sorted(runs), strict=True)))


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Encode each document, add `end_id`, and cut it into full sequences and up to two shorter pieces.

    Columns: `doc_id`, `start` and `length` (ids before the piece and in it),
    `ids` (4 little-endian bytes each), `doc_tokens`, and the item's place for
    packing: its length class, the task that wrote it and its rank there.
    """
    classes = length_classes(capacity)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer_path, CACHE_STRETCHES), np.array([end_id], "<u4").tobytes()
        task, seen = TaskContext.get().partitionId(), np.zeros(len(classes), np.int64)
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encoder.encode(text.as_py()) + end
                for start, stop in pairwise(cuts(len(ids) // 4, capacity)):
                    piece = ids[4 * start : 4 * stop]
                    k = int(np.searchsorted(classes, stop - start))
                    rows.append((doc_id, start, stop - start, piece, len(ids) // 4, k, task, int(seen[k])))
                    seen[k] += 1
                size += len(ids)
                if size > 1 << 23:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, PIECES)


PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, length_class int, task int, task_rank long"
_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), _TYPES, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names=[field.split()[0] for field in PIECES.split(", ")])


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every row of `token_pieces` its `sequence_id` and its `offset` there, from 0 without gaps.

    All other columns of `pieces` stay, so a caller packs the ids themselves or
    only a digest of them.  Sequences are to be padded to `capacity`.
    """
    pieces = written(pieces, "pieces")
    by_task = pieces.groupBy("length_class", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length_class").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    firsts = written(by_task.withColumn("before", F.coalesce(before, F.lit(0))), "piece-counts")
    counts = {row["length_class"]: row["n"] for row in firsts.groupBy("length_class").agg(F.sum("n").alias("n")).collect()}
    slots = item_slots(length_classes(capacity), counts, capacity)

    @F.pandas_udf("long")
    def sequence(length_class: pd.Series, rank: pd.Series) -> pd.Series:
        keys = (length_class.to_numpy().astype(np.int64) << 40) | rank.to_numpy()
        run = np.searchsorted(slots.keys, keys, "right") - 1
        return pd.Series(slots.sequence[run] + (keys - slots.keys[run]) // slots.per_sequence[run])

    placed = pieces.join(firsts.drop("n"), ["length_class", "task"]).withColumn(
        "sequence_id", sequence("length_class", F.col("before") + F.col("task_rank"))
    )
    ahead = Window.partitionBy("sequence_id").orderBy("doc_id", "start", "task", "task_rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0))).drop(
        "length_class", "task", "task_rank", "before"
    )
