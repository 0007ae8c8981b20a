"""Compress vectors to short codes: each part of a vector is replaced by the number of its nearest codebook entry.

Vectors are scaled to integers, and all distances are exact, so codes do not depend on how the rows are dealt. The
dot products run as float64 matrix products, which are exact below 2**53. Larger integers are split into limbs whose
products stay below that, and the products are put together again in 64-bit integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """``values`` as a sum of limb i times 2**(i * bits); all limbs but the last lie in 0..2**bits - 1."""
    limbs = []
    while values.size and max(int(values.max()), -int(values.min())) >= 1 << bits:
        limbs.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*limbs, values.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` for int64 matrices. The result must fit in 64 bits."""
    bits = (53 - max(a.shape[1] - 1, 1).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(_limbs(b, bits)):
            total += (x @ y.T).astype(np.int64) << ((i + j) * bits)
    return total


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point the first of its nearest entries, and their squared distance."""
    squares = np.einsum("ij,ij->i", entries, entries)
    beyond = squares - 2 * exact_products(points, entries)
    which = np.argmin(beyond, axis=1)
    return which, beyond[np.arange(len(points)), which] + np.einsum("ij,ij->i", points, points)


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry]`` holds integer components. ``scale`` turns a vector's components into such integers."""

    entries: np.ndarray
    scale: int

    def integers(self, column: pa.Array) -> np.ndarray:
        """Vectors as rows [vector, part, component]."""
        return _integers(column, self.entries.shape[0], self.entries.shape[2], self.scale)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry of each part, and the squared distance summed over all parts."""
        found = [nearest(vectors[:, part], entries) for part, entries in enumerate(self.entries)]
        return np.stack([which for which, _ in found], axis=1), sum(distance for _, distance in found)


def _integers(column: pa.Array, parts: int, width: int, scale: int) -> np.ndarray:
    size = parts * width
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    # Beyond this, squared distances would not fit in 64 bits.
    most = math.isqrt(((1 << 63) - 1) // size) // 2
    out = np.zeros((len(lengths), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = np.clip(values, -most, most).astype(np.int64)
    return out.reshape(len(lengths), parts, width)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is there, and all its components finite."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & ~bad)


def learn_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> Codebooks:
    """Codebooks for usable vectors (``vec_id``, ``embedding``), one for each of ``parts`` equal parts.

    They begin as the ``entries`` vectors with the smallest ids. Each round replaces every entry by the mean of the parts nearest to
    it, rounded down. An entry that no part is nearest to stays. Fewer vectors make smaller codebooks, none make empty ones.
    """
    width = max(1, math.ceil((vectors.agg(F.max(F.size("embedding"))).first()[0] or 0) / parts))
    first = vectors.select("vec_id", "embedding").orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).collect()
    start = _integers(pa.array([r.embedding for r in first], pa.list_(pa.float64())), parts, width, scale)
    books = Codebooks(np.ascontiguousarray(start.transpose(1, 0, 2)), scale)
    for _ in range(rounds if first else 0):
        books = _improved(vectors, books)
    return books


def _improved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books.entries), np.zeros(books.entries.shape[:2], np.int64)
        for batch in batches:
            points = books.integers(batch.column("embedding"))
            codes, _ = books.encode(points)
            for part in range(len(sums)):
                np.add.at(sums[part], codes[:, part], points[:, part])
                counts[part] += np.bincount(codes[:, part], minlength=counts.shape[1])
        used = np.argwhere(np.repeat(counts[:, :, None], sums.shape[2], axis=2))
        part, entry, place = used.T
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, (part, entry, place, sums[part, entry, place], counts[part, entry]))], ["part", "entry", "place", "total", "n"]
        )

    parts = vectors.select("embedding").mapInArrow(summed, "part long, entry long, place long, total long, n long")
    entries = books.entries.copy()
    for row in parts.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        entries[row.part, row.entry, row.place] = row.total // row.n
    return Codebooks(entries, books.scale)


def encode_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """The code of each usable vector: all columns but ``embedding``, ``codes`` (an entry for each part) and ``error`` (squared distance).

    Shorter vectors than the longest are filled up with zeros. Components too large for exact 64-bit distances count as the
    largest that are not (some 740,000 for 64 components and a scale of 256). Rows that repeat an id are coded each by itself.
    """
    others = [c for c in vectors.columns if c not in ("embedding", "codes", "error")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                codes, errors = books.encode(books.integers(batch.column("embedding")))
                cuts = pa.array(np.arange(len(codes) + 1, dtype=np.int32) * codes.shape[1])
                lists = pa.ListArray.from_arrays(cuts, pa.array(codes.astype(np.int32).ravel()))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), lists, pa.array(errors)], [*others, "codes", "error"])

    rows = vectors.select(*others, "embedding")
    schema = rows.drop("embedding").schema.add("codes", ArrayType(IntegerType())).add("error", LongType())
    return rows.mapInArrow(encode, schema)
