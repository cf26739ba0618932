"""Short codes for vectors: each part of a vector is named by the nearest entry of a codebook.

A codebook has at most 64 entries, so any set of them is one unsigned 64-bit mask.  For
each coordinate the entries stand in sorted order with the mask of all entries before each
place; the entries within a range of that coordinate are the difference of two such masks.
A vector part gets a first radius from an entry that is near in one coordinate; no nearer
entry can lie outside that radius in any coordinate.  The masks of all coordinates'
ranges, intersected, leave few candidates, and those are compared exactly.

Codebooks are refined over all vectors: tasks add up the parts assigned to each entry, and
only these sums (one number per entry and coordinate) leave them.  Whole-number arithmetic
makes the result independent of how rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.frames import free_name
from shelfscope.session import checked_broadcast, cut_lineage

PARTS = 16
ENTRIES = 64
SCALE = 256
CHUNK_VALUES = 1 << 20  # components looked at together
MAX_BROADCAST_LABELS = 100_000


class Codebook:
    """The entries of one part position (whole numbers, one row each)."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, self.order, axis=0)
        bits = np.uint64(1) << self.order.astype(np.uint64)
        self.before = np.zeros((len(entries) + 1, entries.shape[1]), np.uint64)
        np.bitwise_or.accumulate(bits, axis=0, out=self.before[1:])

    def _squares(self, x: np.ndarray, entry) -> np.ndarray:
        return np.square(x - self.entries[entry]).sum(axis=1)

    def candidates(self, x: np.ndarray) -> np.ndarray:
        """For each row a mask of entries, among them all that are nearest."""
        bound = np.full(len(x), np.iinfo(np.int64).max)
        for j in range(x.shape[1]):
            above = np.searchsorted(self.sorted[:, j], x[:, j])
            for place in (above - 1, above):
                near = self.order[place.clip(0, len(self.entries) - 1), j]
                np.minimum(bound, self._squares(x, near), out=bound)
        radius = np.sqrt(bound).astype(np.int64) + 1
        mask = np.full(len(x), ~np.uint64(0))
        for j in range(x.shape[1]):
            low = np.searchsorted(self.sorted[:, j], x[:, j] - radius, side="left")
            high = np.searchsorted(self.sorted[:, j], x[:, j] + radius, side="right")
            mask &= self.before[high, j] ^ self.before[low, j]
        return mask

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entry, squared distance) of each row; ties go to the lower entry."""
        mask = self.candidates(x)
        best, found = np.full(len(x), np.iinfo(np.int64).max), np.zeros(len(x), np.int64)
        for entry in range(len(self.entries)):
            rows = np.flatnonzero(mask & (np.uint64(1) << np.uint64(entry)))
            squares = self._squares(x[rows], entry)
            closer = squares < best[rows]
            best[rows[closer]], found[rows[closer]] = squares[closer], entry
        return found, best


def whole_numbers(values: np.ndarray) -> np.ndarray:
    return np.floor(values.astype(np.float64) * SCALE).astype(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows in larger portions, with their vectors cut into parts: (rows, parts, components)."""
    held, rows = [], 0

    def portion():
        table = pa.Table.from_batches(held)
        flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table["_vector"].chunks])
        return table, whole_numbers(flat).reshape(table.num_rows, PARTS, length // PARTS)

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
        if rows * length >= CHUNK_VALUES:
            yield portion()
            held, rows = [], 0
    if held:
        yield portion()


def _refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry becomes the floored mean of the parts nearest to it; unused ones stay."""
    parts, entries, width = books.shape

    def add_up(batches):
        indexes, sums = [Codebook(b) for b in books], np.zeros((parts, entries, width + 1), np.int64)
        for _, x in _chunks(batches, parts * width):
            for p, book in enumerate(indexes):
                found, _ = book.nearest(x[:, p])
                np.add.at(sums[p, :, :width], found, x[:, p])
                sums[p, :, width] += np.bincount(found, minlength=entries)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used])], names=["slot", "total"])

    rows = (vectors.select("_vector").mapInArrow(add_up, "slot long, total long")
            .groupBy("slot").agg(F.sum("total").alias("total")).collect())
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for slot, total in rows:
        sums[slot] = total
    sums = sums.reshape(parts, entries, width + 1)
    counts = sums[:, :, width:]
    return np.where(counts > 0, sums[:, :, :width] // np.maximum(counts, 1), books)


def _usable(vector: Column) -> Column:
    fine = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & fine


def compress_vectors(embeddings: DataFrame, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """(rows, codebooks) for the ``embedding`` column, read as whole numbers floor(256 x).

    Rows keep their other columns and get ``code`` (the entries' numbers, one byte each, as
    hex) and ``error`` (squared distance between the vector and what its code stands for).
    Vectors that are null, empty or hold null or non-finite components are left out, as are
    those of another length than the vector with the smallest ``vec_id``; that length must be
    a multiple of 16.  Components up to 2**19 in size are exact.  Repeated rows count each.

    Codebooks (part, entry, component) start from the 64 smallest ``vec_id`` and are refined
    ``rounds`` times.  Without any usable vector there are no rows and no entries.
    """
    code, error = free_name(embeddings, "code"), free_name(embeddings, "error")
    vectors = (embeddings.withColumn("_vector", F.col("embedding").cast("array<double>"))
               .where(_usable(F.col("_vector"))).drop("embedding"))
    first = (vectors.orderBy(F.col("vec_id").asc_nulls_last(), "_vector").limit(ENTRIES)
             .select("_vector").collect())
    length = len(first[0][0]) if first else PARTS
    if length % PARTS:
        raise ValueError(f"vectors of {length} components cannot be cut into {PARTS} equal parts")
    vectors = vectors.where(F.size("_vector") == length)
    start = np.array([r[0] for r in first if len(r[0]) == length], np.float64).reshape(-1, PARTS, length // PARTS)
    books = whole_numbers(start).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        books = _refined(vectors, books)

    kept = vectors.drop("_vector")

    def encode(batches):
        indexes = [Codebook(b) for b in books]
        for table, x in _chunks(batches, length):
            found, squares = zip(*(book.nearest(x[:, p]) for p, book in enumerate(indexes)))
            codes = np.stack(found, axis=1).astype(np.uint8).tobytes().hex()
            width = 2 * PARTS
            out = table.drop_columns(["_vector"])
            out = out.append_column(code, pa.array([codes[i:i + width] for i in range(0, len(codes), width)]))
            out = out.append_column(error, pa.array(np.sum(squares, axis=0)))
            yield from out.to_batches()

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return vectors.mapInArrow(encode, f"{fields}, `{code}` string, `{error}` long"), books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal text, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_label_error(coded: DataFrame) -> DataFrame:
    """Add ``label_error``: ``error`` summed over all rows with the same label, nulls together."""
    coded = cut_lineage(coded)
    sums = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(checked_broadcast(sums, MAX_BROADCAST_LABELS),
                      F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
