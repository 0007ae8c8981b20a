"""Remove passages that occurred earlier in the corpus, byte for byte.

Each byte covered by a string of ``length`` bytes that also starts earlier goes. Looking at every
position alone would take many times the corpus in shuffled rows, so positions are handled in runs:

* Each start position has an anchor: of the ``length`` bytes from there, the half-length string with
  the smallest hash. Neighbouring starts mostly share their anchor and form a run. Equal
  passages have equal anchors and, inside, equal runs.
* Runs meet by anchor. A run whose bytes have occurred earlier is repeated as a whole. Of the others,
  only those whose anchor also occurs within different bytes can hold repeated starts; these are few
  (the edges of repeated passages), and each of their starts is looked up by itself.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wxfines.llm.blocks import BLOCK_BYTES, MESSAGE, buffers, in_blocks, in_order, messages, of_kind, pack, table, unpack, unpack_keys, unpacked
from wxfines.llm.textbytes import prefix_sums, span_hashes, text_bytes

CHUNK = 1 << 17
_RUNS, _STARTS = 1, 2
_FIRST_ELSEWHERE, _OTHER_BYTES = 1, 2


class Runs:
    """The runs of start positions of one block: anchor, bytes (as hashes), first start and number of starts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int):
        part = length // 2
        window = length - part + 1
        low = np.uint64((1 << 18) - 1)
        found: list[tuple[np.ndarray, ...]] = []
        for at in range(0, len(data) - length + 1, CHUNK):
            piece = data[at : at + CHUNK + length - 1]
            sums = prefix_sums(piece)
            places = np.arange(len(piece) - part + 1)
            # The place in the low bits makes the last of equal strings the smallest.
            order = (span_hashes(sums, places, places + part) & ~low) | (low - places.astype(np.uint64))
            width = 1
            while 2 * width <= window:
                order = np.minimum(order[:-width], order[width:])
                width *= 2
            if width < window:
                order = np.minimum(order[: width - window], order[window - width :])
            starts = np.arange(len(order))
            text = np.searchsorted(offsets, at, "right") - 1
            last = np.searchsorted(offsets, at + len(order), "left")
            ends = np.minimum(offsets[text + 1 : last + 1], at + len(piece) + length) - at
            begins = np.maximum(offsets[text:last] - at, 0)
            whole = np.repeat(ends, np.minimum(ends, len(order)) - np.minimum(begins, len(order)))[: len(order)] >= starts + length
            starts, order = starts[whole], order[whole]
            if not len(starts):
                continue
            new = np.ones(len(starts), bool)
            new[1:] = (order[1:] != order[:-1]) | (starts[1:] != starts[:-1] + 1)
            first = np.flatnonzero(new)
            count = np.diff(np.append(first, len(starts)))
            start = starts[first]
            anchor = (low - (order[first] & low)).astype(np.int64)
            found.append((span_hashes(sums, anchor, anchor + part), span_hashes(sums, start, start + count - 1 + length), start + at, count))
        empty = [np.zeros(0, np.uint64)] * 2 + [np.zeros(0, np.int64)] * 2
        self.anchor, self.bytes, self.start, self.count = map(np.concatenate, zip(*found)) if found else empty
        # Each different run once, by anchor; the first of equal runs comes first in the block.
        order = np.lexsort((self.bytes, self.anchor))
        a, b = self.anchor[order], self.bytes[order]
        new = np.ones(len(order), bool)
        new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        self.distinct = order[new]
        self.which = np.empty(len(order), np.int64)
        self.which[order] = np.cumsum(new) - 1

    def decided(self, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The runs repeated as a whole, and those whose starts must be looked up one by one."""
        first = np.zeros(len(self.start), bool)
        first[self.distinct] = True
        answer = answers[self.which]
        repeated = ~first | (answer & _FIRST_ELSEWHERE > 0)
        return repeated, ~repeated & (answer & _OTHER_BYTES > 0)


def _single_starts(data: np.ndarray, runs: Runs, chosen: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Every start of the chosen runs and the hash of the bytes from there."""
    starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    begin, count = runs.start[chosen], runs.count[chosen]
    for at in range(0, len(data), CHUNK):
        lo, hi = np.searchsorted(begin, (at, at + CHUNK))
        if hi > lo:
            n = count[lo:hi]
            own = np.repeat(begin[lo:hi] - (np.cumsum(n) - n), n) + np.arange(n.sum()) - at
            sums = prefix_sums(data[at : at + CHUNK + 3 * length])
            starts.append(own + at)
            hashes.append(span_hashes(sums, own, own + length))
    return np.concatenate(starts), np.concatenate(hashes)


def _owner_ids(ids: pa.ChunkedArray, offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    ids = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
    return ids[np.searchsorted(offsets, positions, "right") - 1] if len(positions) else np.zeros(0, np.int64)


def _answers(group: pa.Table, kind: int) -> pa.Table:
    """For each hash of each message: has an earlier document sent it, and did its anchor come with other bytes?

    Messages of other kinds pass unchanged.
    """
    rows = of_kind(group, kind)
    passed = group.filter(pc.not_equal(group["kind"], kind))
    if not len(rows):
        return passed
    keys = [unpack_keys(b) for b in buffers(rows, "keys")]
    sizes = [len(k) for k in keys]
    keys = np.concatenate(keys)
    ids = np.concatenate([unpack(b, np.int64) for b in buffers(rows, "values")])
    blocks = np.repeat(rows["block"].to_numpy(), sizes)
    noted = rows["notes"].null_count == 0
    detail = np.concatenate([unpack(b, np.uint64) for b in buffers(rows, "notes")]) if noted else np.zeros(len(keys), np.uint64)
    order = np.lexsort((blocks, ids, detail, keys))
    k, d = keys[order], detail[order]
    new_key = np.ones(len(order), bool)
    new_key[1:] = k[1:] != k[:-1]
    new = new_key.copy()
    new[1:] |= d[1:] != d[:-1]
    of_key = np.cumsum(new_key) - 1
    flags = np.empty(len(order), np.uint8)
    flags[order] = np.where(new, 0, _FIRST_ELSEWHERE) | np.where(np.bincount(of_key, new)[of_key] > 1, _OTHER_BYTES, 0)
    cuts = np.cumsum([0, *sizes])
    told = zip(rows["block"].to_pylist(), rows["range"].to_pylist(), cuts[:-1], cuts[1:])
    return pa.concat_tables([passed, table([(block, range_, kind, None, None, pack(flags[a:b])) for block, range_, a, b in told])])


def _whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Mark all bytes of a character if one of them is marked."""
    first = np.flatnonzero((data & 0xC0) != 0x80)
    if not len(first):
        return gone
    return np.repeat(np.logical_or.reduceat(gone, first), np.diff(np.append(first, len(data))))


def remove_repeated_passages(
    docs: DataFrame, length: int = 100, whole_characters: bool = False, others: Sequence[str] = (), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also starts earlier.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. Earlier means in a
    document with a smaller doc_id, or further ahead in the same one. Matches never cross documents,
    may overlap, and are judged on the texts as given. Returns one row per document: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes), ``kept`` (the other bytes,
    binary: a cut can fall within a character) and ``row``, a struct of the columns named in ``others``. With ``whole_characters``, a
    character of which a byte would go goes as a whole.

    A null text counts as empty. Documents without an id come after all others. Of rows with the same
    doc_id, that with the smaller text comes first; of equal rows, either.
    """
    docs, n_blocks = in_blocks(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.struct(F.lit(0).alias("_"), *others).alias("row")),
        block_bytes,
    )
    ranges = max(n_blocks, 8)
    blocks = docs.groupBy("block")

    def send_runs(group: pa.Table) -> pa.Table:
        block, group = group["block"][0].as_py(), in_order(group)
        data, offsets = text_bytes(group["text"])
        runs = Runs(data, offsets, length)
        chosen = runs.distinct
        ids = _owner_ids(group["doc_id"], offsets, runs.start[chosen])
        return table(messages(block, _RUNS, ranges, runs.anchor[chosen], runs.bytes[chosen], ids))

    def send_starts(group: pa.Table, told: pa.Table) -> pa.Table:
        if not len(group) or not len(told):
            return table([])
        block, group = group["block"][0].as_py(), in_order(group)
        data, offsets = text_bytes(group["text"])
        runs = Runs(data, offsets, length)
        answers = unpacked(told, _RUNS, "values", np.uint8)
        starts, hashes = _single_starts(data, runs, runs.decided(answers)[1], length)
        keys, first = np.unique(hashes, return_index=True)
        ids = _owner_ids(group["doc_id"], offsets, starts[first])
        return table([(block, block % ranges, _RUNS, None, None, pack(answers)), *messages(block, _STARTS, ranges, keys, None, ids)])

    def cut(group: pa.Table, told: pa.Table) -> pa.Table:
        group = in_order(group)
        data, offsets = text_bytes(group["text"])
        cover = np.zeros(len(data) + 1, np.int32)
        if len(told):
            runs = Runs(data, offsets, length)
            repeated, single = runs.decided(unpacked(told, _RUNS, "values", np.uint8))
            starts, hashes = _single_starts(data, runs, single, length)
            _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            again = np.ones(len(starts), bool)
            again[first] = False
            again |= (unpacked(told, _STARTS, "values", np.uint8)[which] & _FIRST_ELSEWHERE) > 0
            for begin, end in ((runs.start[repeated], (runs.start + runs.count - 1 + length)[repeated]), (starts[again], starts[again] + length)):
                np.add.at(cover, begin, 1)
                np.add.at(cover, end, -1)
        gone = np.cumsum(cover[:-1]) > 0
        if whole_characters:
            gone = _whole_characters(data, gone)
        removed = np.concatenate([[0], np.cumsum(gone)])
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        inner = offsets[:-1][offsets[:-1] < len(data)]
        begins[inner] = gone[inner]
        spans = np.concatenate([[0], np.cumsum(begins)])
        kept = pa.array([data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())
        return pa.table(
            [group["doc_id"], pa.array(np.diff(offsets)), pa.array(np.diff(removed[offsets])), pa.array(np.diff(spans[offsets])), kept, group["row"]],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "row"],
        )

    told = blocks.applyInArrow(send_runs, MESSAGE).groupBy("range").applyInArrow(lambda g: _answers(g, _RUNS), MESSAGE)
    told = blocks.cogroup(told.groupBy("block")).applyInArrow(send_starts, MESSAGE)
    told = told.groupBy("range").applyInArrow(lambda g: _answers(g, _STARTS), MESSAGE)
    schema = StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept binary").add(docs.schema["row"])
    return blocks.cogroup(told.groupBy("block")).applyInArrow(cut, schema)
