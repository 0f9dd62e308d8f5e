"""Short codes for vectors: each part of a vector becomes the number of its codebook's nearest entry.

Space is cut into coarse cells.  When a cell is first met, its box is compared
with the whole codebook: an entry whose least distance to the box exceeds some
other entry's greatest distance is never the nearest one there.  The remaining
entries are remembered for the cell, and only they are measured exactly for
the points in it.  Components x count as floor(256 x), so all distances are
whole numbers and results don't depend on how rows are split over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.llm.vectors import floored, matrix_of, usable
from salesflow.llm.words import mixed

SCALE = 256
#: Largest component whose squared distances fit 64-bit numbers.
MAX_COMPONENT = 1e6
PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Width of a cell as a share of the entries' standard deviation.
CELL_WIDTH = 0.5
#: Cells that a task remembers for each codebook.
CACHE_CELLS = 100_000
#: Distances are measured for about this many numbers at a time.
SLICE_NUMBERS = 1 << 21


class CellCache:
    """One codebook, with the entries that can be nearest to a point of each cell met so far."""

    def __init__(self, book: np.ndarray):
        self.book = book
        self.width = max(1, int(CELL_WIDTH * book.std(axis=0).mean()))
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.cells = np.empty((1024, self.book.shape[1]), np.int64)
        self.possible = np.empty((1024, len(self.book)), bool)

    def undominated(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries no other entry beats at every point of its box."""
        low = (cells * self.width)[:, None]
        below, above = low - self.book, self.book - (low + self.width - 1)
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        most = (np.minimum(below, above) ** 2).sum(axis=2)
        return least <= most.min(axis=1, keepdims=True)

    def _rows(self, keys: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Where each cell is remembered; `keys` are distinct."""
        if len(self.known) + len(keys) > CACHE_CELLS:
            self._forget()
        rows = np.array([self.known.get(key, -1) for key in keys.tolist()], np.int64)
        new = np.flatnonzero(rows < 0)
        rows[new] = len(self.known) + np.arange(len(new))
        self.known.update(zip(keys[new].tolist(), rows[new].tolist(), strict=True))
        while len(self.known) > len(self.cells):
            self.cells = np.concatenate([self.cells, np.empty_like(self.cells)])
            self.possible = np.concatenate([self.possible, np.empty_like(self.possible)])
        self.cells[rows[new]] = cells[new]
        step = max(1, SLICE_NUMBERS // self.book.size)
        for k in range(0, len(new), step):
            self.possible[rows[new[k : k + step]]] = self.undominated(cells[new[k : k + step]])
        return rows

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each point's nearest entry, ties to the lower number."""
        cells = points // self.width
        keys = np.zeros(len(points), np.uint64)
        for column in cells.T:
            keys = mixed(keys + column.astype(np.uint64))
        distinct, at, inverse = np.unique(keys, return_index=True, return_inverse=True)
        rows = self._rows(distinct, cells[at])[inverse]
        possible = self.possible[rows]
        # Another cell with the same key says nothing about this one.
        possible[(self.cells[rows] != cells).any(axis=1)] = True
        point, entry = np.nonzero(possible)
        first = np.flatnonzero(np.diff(point, prepend=-1))
        distance = ((points[point] - self.book[entry]) ** 2).sum(axis=1)
        least = np.minimum.reduceat(distance, first)
        return np.minimum.reduceat(np.where(distance == least[point], entry, len(self.book)), first), least


class _Encoder:
    """Nearest entries of all parts of many vectors."""

    def __init__(self, books: np.ndarray):
        self.caches = [CellCache(book) for book in books]
        self.step = max(1, SLICE_NUMBERS // books[0].size)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes and squared distances, one column per part; `vectors` is (vector, part, component)."""
        codes, errors = np.empty(vectors.shape[:2], np.int64), np.empty(vectors.shape[:2], np.int64)
        for k in range(0, len(vectors), self.step):
            rows = slice(k, k + self.step)
            for part, cache in enumerate(self.caches):
                codes[rows, part], errors[rows, part] = cache.nearest(vectors[rows, part])
        return codes, errors


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    vectors = floored(matrix_of(column), SCALE, MAX_COMPONENT)
    if vectors.shape[1] % parts:
        raise ValueError(f"vectors of {vectors.shape[1]} components can't be cut into {parts} equal parts")
    return vectors.reshape(len(vectors), parts, -1)


def fit_codebooks(table: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks of `table` (`vec_id`, `embedding`) as whole numbers: (part, entry, component).

    They start as the parts of the vectors with the smallest ids; each round
    replaces every entry by the floored mean of the parts nearest to it, over
    all vectors.  Unusable vectors take no part; with fewer vectors than
    `entries` there are fewer entries, and none for an empty table.
    """
    vectors = usable(table).select("vec_id", "embedding")
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).toArrow()
    if not first.num_rows:
        return np.zeros((parts, 0, 0), np.int64)
    books = _parts(first["embedding"].combine_chunks(), parts).transpose(1, 0, 2)
    count, size = books.shape[1:]
    fields = ["slot long", "used long", *[f"c{k} long" for k in range(size)]]
    for _ in range(rounds):
        shared = table.sparkSession.sparkContext.broadcast(books)

        def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder, sums = _Encoder(shared.value), np.zeros((parts * count, 1 + size), np.int64)
            for batch in batches:
                rows = _parts(batch.column("embedding"), parts)
                slots = (encoder.encode(rows)[0] + np.arange(parts) * count).ravel()
                sums[:, 0] += np.bincount(slots, minlength=len(sums))
                for k in range(size):  # exact: a batch's sums stay far below 2**53
                    sums[:, 1 + k] += np.bincount(slots, rows[:, :, k].ravel(), len(sums)).astype(np.int64)
            used = np.flatnonzero(sums[:, 0])
            names = [field.split()[0] for field in fields]
            yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(column) for column in sums[used].T]], names=names)

        partial = vectors.select("embedding").mapInArrow(totals, ", ".join(fields))
        found = partial.groupBy("slot").agg(F.sum("used").alias("used"), *[F.sum(f"c{k}").alias(f"c{k}") for k in range(size)])
        rows = np.array([list(row) for row in found.collect()], np.int64)
        books = books.reshape(parts * count, size).copy()
        books[rows[:, 0]] = rows[:, 2:] // rows[:, 1:2]
        books = books.reshape(parts, count, size)
    return books


def encode_vectors(table: DataFrame, books: np.ndarray) -> DataFrame:
    """The usable rows of `table` with `code` and `error` instead of `embedding`.

    `code` holds each part's entry number as two hexadecimal digits (more for
    codebooks of over 256 entries), `error` the squared distance to those
    entries.  Columns of `table` with these names are replaced.
    """
    rows = usable(table).drop("code", "error")
    digits = max(2, len(f"{max(0, books.shape[1] - 1):x}"))
    shared = table.sparkSession.sparkContext.broadcast(books)
    kept = [name for name in rows.columns if name != "embedding"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not shared.value.size:
            return
        encoder, names = _Encoder(shared.value), np.array([f"{k:0{digits}x}" for k in range(shared.value.shape[1])])
        for batch in batches:
            codes, errors = encoder.encode(_parts(batch.column("embedding"), len(shared.value)))
            text = np.ascontiguousarray(names[codes]).view(f"<U{digits * codes.shape[1]}").ravel()
            columns = [*[batch.column(name) for name in kept], pa.array(text, pa.string()), pa.array(errors.sum(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "code", "error"])

    fields = [rows.schema[name] for name in kept]
    return rows.mapInArrow(encode, T.StructType([*fields, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]))
