"""Compresses vectors into one byte per part, with codebooks learned in whole numbers.

Components are scaled to integers, so sums, means and distances are exact and the same on every
cluster. A part's nearest codebook entry is found through the grid cell that it lies in: the distances from
an entry to the nearest and to the farthest point of the cell bound its distance to anything inside.
An entry whose nearest point lies farther than another's farthest point can't be the nearest there.
The entries left are remembered per cell, and only those are compared exactly.
"""

from __future__ import annotations

import hashlib
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.sources.tables import new_output_path, write_table

SCALE = 1024


class CellCache:
    """Finds the nearest of a part's codebook entries (rows of integers); ties go to the first."""

    def __init__(self, entries: np.ndarray, step: int = 32, cells: int = 1 << 17):
        self.entries, self.step, self.limit, self.known = entries, step, cells, {}

    def _learn(self, cells: np.ndarray) -> None:
        for chunk in np.array_split(cells, -(-len(cells) // 1024)):
            near = far = 0
            # Cells share their few coordinates on an axis, so its share of the bounds is worked out once for each.
            for axis, entry in zip(chunk.T, self.entries.T):
                at, cell = np.unique(axis, return_inverse=True)
                below = entry - at[:, None] * self.step
                above = below - (self.step - 1)
                near = near + (np.maximum(np.maximum(-below, above), 0) ** 2)[cell]
                far = far + (np.maximum(np.abs(below), np.abs(above)) ** 2)[cell]
            left = np.packbits(near <= far.min(axis=1, keepdims=True), axis=1)
            self.known.update(zip(map(bytes, chunk), left))

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of and squared distance to each part's nearest entry."""
        cells, cell_of = np.unique(parts // self.step, axis=0, return_inverse=True)
        if len(self.known) > self.limit:
            self.known.clear()
        new = np.array([bytes(c) not in self.known for c in cells], bool)
        if new.any():
            self._learn(cells[new])
        left = np.unpackbits(np.array([self.known[bytes(c)] for c in cells]), axis=1, count=len(self.entries))
        row, entry = np.nonzero(left[cell_of.ravel()])
        apart = parts[row] - self.entries[entry]
        apart = np.einsum("ij,ij->i", apart, apart)
        starts = np.searchsorted(row, np.arange(len(parts)))
        least = np.minimum.reduceat(apart, starts)
        first = np.flatnonzero(apart == least[row])
        return entry[first[np.searchsorted(row[first], np.arange(len(parts)))]], least


def _integers(batch: pa.RecordBatch, size: int, limit: int) -> np.ndarray:
    """The batch's vectors as integers, a row each. Shorter ones end in zeros."""
    values = batch.column("embedding")
    lengths = values.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(lengths), size))
    rows[np.arange(size) < lengths[:, None]] = values.flatten().to_numpy()
    return np.clip(np.floor(rows * SCALE), -limit, limit).astype(np.int64)


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """Codes of all vectors: (vec_id, embedding, label) -> vec_id, code, error, label_error, codebooks_sha256.

    A component x becomes the integer floor(1024 * x), and vectors are cut into ``parts`` equal parts. Each part has a
    codebook of ``entries`` entries, at most 256, which starts with the vectors of the smallest ids. Every
    round assigns all parts to their nearest entries, ties to the first, and moves each entry to the mean
    of its parts, rounded down; unused ones stay. code has two hex digits per part; error is the squared
    distance to what the code stands for; label_error sums it over the rows of a label (null is one).

    Vectors that are null or hold a null or non-finite component are dropped. Where lengths differ or don't
    divide by ``parts``, vectors end in zeros. Components too large for exact sums (over 200,000 for 64 of
    them) are cut to that bound. Fewer vectors than entries make smaller codebooks. Repeated rows count
    each; a null vec_id comes last. Other columns are ignored; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding")).where(sound)
    size = max(1, kept.agg(F.max(F.size("embedding"))).first()[0] or 0)
    width = -(-size // parts)
    size, limit = width * parts, isqrt(2**62 // (width * parts)) // 2
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").toArrow()
    books = _integers(first.combine_chunks().to_batches()[0], size, limit) if first.num_rows else np.zeros((0, size), np.int64)
    books = books.reshape(len(books), parts, width).transpose(1, 0, 2)

    def assigned(batches, books):
        caches = [CellCache(book) for book in books]
        for batch in batches:
            if batch.num_rows:
                own = _integers(batch, size, limit).reshape(-1, parts, width)
                yield batch, own, [cache.nearest(own[:, i]) for i, cache in enumerate(caches)]

    def sums(books):
        def run(batches):
            total = np.zeros((*books.shape[:2], width + 1), np.int64)
            for _, own, found in assigned(batches, books):
                for i, (entry, _) in enumerate(found):
                    np.add.at(total[i], entry, np.insert(own[:, i], width, 1, axis=1))
            total = total.ravel()
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "total"])

        return run

    def codes(batches):
        for batch, _, found in assigned(batches, books):
            code = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            error = sum(least for _, least in found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([bytes(c).hex() for c in code]), pa.array(error)],
                ["vec_id", "label", "code", "error"],
            )

    for _ in range(rounds if len(first) else 0):
        # One number per place in the codebooks comes back, whatever the number of vectors.
        found = kept.mapInArrow(sums(books), "at long, total long").groupBy("at").agg(F.sum("total").alias("total")).toArrow()
        total = np.zeros((*books.shape[:2], width + 1), np.int64)
        total.ravel()[found["at"].to_numpy()] = found["total"].to_numpy()
        used = total[:, :, -1:]
        books = np.where(used > 0, total[:, :, :-1] // np.maximum(used, 1), books)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    schema = kept.select("vec_id", "label").schema.add("code", "string").add("error", "long")
    coded = write_table(kept.mapInArrow(codes, schema), new_output_path(spark, "vector_codes"))
    most = F.lit(2**63 - 1)
    per_label = coded.groupBy(F.col("label").alias("_label")).agg(
        F.least(F.sum(F.col("error").cast("decimal(38,0)")), most).cast("long").alias("label_error"))
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
