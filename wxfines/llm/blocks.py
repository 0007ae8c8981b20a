"""Corpus-wide lookups for blocks of documents.

Some steps need, for every byte string or n-gram of a document, a fact about the whole corpus: how often
it occurs, or where first. One row per occurrence would be many times larger than the texts. Instead,
documents are dealt into blocks of bounded size. A block sends the sorted hashes of what it
holds, each once and packed, to the tasks that own the hash ranges. Those answer every block with one value for
each hash, in the order sent. No task ever sees more than a block or a hash range, however
often a string is repeated. A message holds at least one hash, so there are never more messages than hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20

# One packed message: from or to a block, about the hashes of one range; ``kind`` tells steps apart.
MESSAGE = "block int, range int, kind int, keys binary, notes binary, values binary"
MESSAGE_NAMES = ["block", "range", "kind", "keys", "notes", "values"]


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``docs`` (doc_id, text and others) with a column ``block``, and the number of blocks.

    Rows with the same doc_id share a block. Small inputs get smaller blocks, so that all cores work.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cores = docs.sparkSession.sparkContext.defaultParallelism
    n = max(1, math.ceil(size / block_bytes), min(2 * cores, math.ceil(size / (1 << 20))))
    spread = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    return docs.select(F.pmod(spread, F.lit(n)).cast("int").alias("block"), *docs.columns), n


def compressed(dealt: DataFrame) -> DataFrame:
    """Rows with a ``block`` as (block, rows): the rows that a batch has for a block are sent together, compressed.

    Shuffles compress texts lightly, and a block's texts are read once for each step.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_rows = pa.Table.from_batches([batch]).sort_by("block").combine_chunks()
            blocks, starts = np.unique(sorted_rows["block"].to_numpy(), return_index=True)
            for block, a, b in zip(blocks, starts, [*starts[1:], len(batch)]):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, sorted_rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_table(sorted_rows.slice(a, b - a))
                rows = pa.array([sink.getvalue().to_pybytes()], pa.binary())
                yield pa.record_batch([pa.array([block], pa.int32()), rows], names=["block", "rows"])

    return dealt.mapInArrow(pieces, "block int, rows binary")


def decompressed(group: pa.Table) -> pa.Table:
    """The rows of a block sent by ``compressed``."""
    return pa.concat_tables([pa.ipc.open_stream(rows).read_all() for rows in buffers(group, "rows")])


def in_order(group: pa.Table) -> pa.Table:
    """The rows of a block by doc_id, null last; the same order each time."""
    return group.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def pack(values: np.ndarray) -> bytes:
    """The bytes of an array: first the lowest of all values, then the next. Shuffles compress them better so."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(data: pa.Buffer, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(dtype).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as differences, whose highest bytes are mostly 0."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: pa.Buffer) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def messages(
    block: int, kind: int, ranges: int, keys: np.ndarray, *facts: np.ndarray | None, packed: Callable[[np.ndarray], bytes] = pack
) -> list[tuple]:
    """A message for each hash range, from sorted 64-bit ``keys`` and up to two arrays beside them."""
    owner = ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    cuts = [0, *(np.flatnonzero(np.diff(owner)) + 1), len(keys)] if len(keys) else [0]
    notes, values = (*facts, None, None)[:2]

    def part(array: np.ndarray | None, a: int, b: int) -> bytes | None:
        return None if array is None else packed(array[a:b])

    return [
        (block, int(owner[a]), kind, pack_keys(keys[a:b]), part(notes, a, b), part(values, a, b))
        for a, b in zip(cuts[:-1], cuts[1:])
    ]


def table(rows: list[tuple]) -> pa.Table:
    types = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    columns = list(zip(*rows)) or [[]] * len(types)
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=MESSAGE_NAMES)


def of_kind(group: pa.Table, kind: int) -> pa.Table:
    return group.filter(pc.equal(group["kind"], kind))


def buffers(group: pa.Table, name: str) -> list[pa.Buffer]:
    """The packed arrays of a column, without copies."""
    return [value.as_buffer() for value in group[name]]


def unpacked(group: pa.Table, kind: int, name: str, dtype: type) -> np.ndarray:
    """The values of one kind of message in one array, by hash range."""
    rows = of_kind(group, kind).sort_by("range")
    return np.concatenate([np.zeros(0, dtype), *(unpack(b, dtype) for b in buffers(rows, name))])
