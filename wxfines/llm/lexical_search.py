"""Rank documents by the terms that they share with each item of a query set.

A term adds weight * saturation to a document's score: rare terms weigh more, repeats count less and less, and
long documents less than short ones. All is integer arithmetic, so ranks do not depend on how the rows are dealt.

Each task looks at its documents in slices. For an item, the documents of a slice are grouped by their presence
mask, which has a bit for each of the item's terms. The terms in a mask limit the scores of its documents. Masks are
evaluated from the highest limit down, until no mask left can reach the item's best documents so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxfines.llm.storage import stored
from wxfines.llm.textbytes import slices, text_bytes, word_hashes

# Items are handled so many bytes of text at a time: their terms go to every task. Each block reads the documents once.
BLOCK_BYTES = 4 << 20
# Tasks whose best documents meet before all of an item's do.
MERGE_GROUPS = 64

# Terms are runs of ASCII letters, digits and everything beyond ASCII.
_SEPARATOR = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_NO_ID = np.iinfo(np.int64).max

POSTINGS = "doc_id long, n long, terms array<int>, counts array<int>"


def _terms(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Term hashes of the texts from one row to another, and the number of terms of each."""
    data, offsets = text_bytes(column)
    for lo, hi in slices(offsets):
        yield lo, hi, *word_hashes(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], _SEPARATOR)


def find_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """For each document: its length ``n`` in terms, and which terms of the sorted ``vocabulary`` it has, how often."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, hashes, lengths in _terms(batch.column("text")):
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[place] == hashes
                row = np.repeat(np.arange(hi - lo), lengths)[known]
                pairs, counts = np.unique(row * len(vocabulary) + place[known], return_counts=True)
                row, term = np.divmod(pairs, len(vocabulary))
                cuts = pa.array(np.searchsorted(row, np.arange(hi - lo + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(lo, hi - lo),
                        pa.array(lengths.astype(np.int64)),
                        pa.ListArray.from_arrays(cuts, pa.array(term.astype(np.int32))),
                        pa.ListArray.from_arrays(cuts, pa.array(counts.astype(np.int32))),
                    ],
                    ["doc_id", "n", "terms", "counts"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(found, POSTINGS)


class Slice:
    """Some documents' postings, by document and by term."""

    def __init__(self, batch: pa.RecordBatch, n_docs: int, n_terms: int, vocabulary: int):
        self.ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
        length = batch.column("n").to_numpy()
        lists = batch.column("terms")
        self.sizes = lists.value_lengths().to_numpy()
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.terms = lists.flatten().to_numpy()
        counts = batch.column("counts").flatten().to_numpy().astype(np.int64)
        stretch = 50 + (50 * length * n_docs) // max(n_terms, 1)
        docs = np.repeat(np.arange(len(length)), self.sizes)
        self.parts = (1_000_000_000 * counts) // (1000 * counts + 20 * stretch[docs])
        order = np.argsort(self.terms, kind="stable")
        self.docs_by_term = docs[order]
        self.cuts = np.searchsorted(self.terms[order], np.arange(vocabulary + 1))
        self.most = np.zeros(vocabulary, np.int64)
        np.maximum.at(self.most, self.terms, self.parts)

    def masks(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The different presence masks, as rows of bits, then documents by mask and where each mask's begin."""
        masks = np.zeros((len(self.ids), -(-len(terms) // 64)), np.uint64)
        for i, term in enumerate(terms):
            masks[self.docs_by_term[self.cuts[term] : self.cuts[term + 1]], i // 64] |= np.uint64(1 << (i % 64))
        docs = np.lexsort(masks.T)
        masks = masks[docs]
        first = np.flatnonzero(np.append(True, (masks[1:] != masks[:-1]).any(axis=1)))
        bits = np.unpackbits(masks[first].astype("<u8").view(np.uint8), axis=1, count=len(terms), bitorder="little")
        return bits, docs, np.append(first, len(docs))

    def scores(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The exact scores of documents that have a term of the vocabulary each."""
        sizes = self.sizes[docs]
        begin = np.cumsum(sizes) - sizes
        at = np.repeat(self.starts[docs] - begin, sizes) + np.arange(sizes.sum())
        return np.add.reduceat(weights[self.terms[at]] * self.parts[at], begin)


class Best:
    """An item's best documents so far."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The score that a document needs at least to be among them."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        keep = scores >= self.least()
        scores, ids = np.concatenate([self.scores, scores[keep]]), np.concatenate([self.ids, ids[keep]])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]


def search_slice(part: Slice, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Add the slice's documents to an item's best; ``weights`` holds 0 for terms that the item lacks."""
    limits = weights[terms] * part.most[terms]
    if limits.sum() < best.least():
        return
    bits, docs, cuts = part.masks(terms)
    limit = bits.astype(np.int64) @ limits
    order = np.argsort(-limit, kind="stable")
    sizes = np.diff(cuts)[order]
    ends = np.cumsum(sizes)
    at, step = 0, 2 * best.k
    while at < len(order) and limit[order[at]] >= best.least():
        # Whole masks with about ``step`` documents together, none of them out of reach.
        stop = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + step)) + 1
        masks = order[at:stop]
        masks = masks[limit[masks] >= best.least()]
        chosen = np.concatenate([docs[cuts[m] : cuts[m + 1]] for m in masks])
        best.add(part.scores(chosen, weights), part.ids[chosen])
        at, step = stop, 2 * step


def _item_blocks(items: DataFrame, block_bytes: int) -> Iterator[list[tuple]]:
    """Items (id, text) in blocks of bounded size. Rows with the same id are one item."""
    whole = items.groupBy("item_id").agg(F.concat_ws(" ", F.sort_array(F.collect_list("text"))).alias("text"))
    block, size = [], 0
    for item in whole.toLocalIterator():
        block.append((item.item_id, item.text))
        size += len(item.text)
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search_block(docs: DataFrame, block: list[tuple], id_type: str, k: int) -> DataFrame:
    """The best documents for a block of items, with gaps and repeats in the order still open."""
    hashes, lengths = zip(*[(h, n) for _, _, h, n in _terms(pa.array([text for _, text in block]))])
    hashes, lengths = np.concatenate(hashes), np.concatenate(lengths)
    vocabulary, which = np.unique(hashes, return_inverse=True)
    cuts = np.cumsum([0, *lengths])
    terms = [np.unique(which[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    if not len(vocabulary):
        vocabulary = np.zeros(1, np.uint64)
    postings = stored(find_terms(docs, vocabulary), "postings")
    n_docs, n_terms = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holders], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in terms]
        own = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            part = Slice(batch, n_docs, n_terms, len(vocabulary))
            for item, found in zip(terms, best):
                if len(item):
                    own[item] = weights[item]
                    search_slice(part, item, own, found)
                    own[item] = 0
        ids = np.concatenate([b.ids for b in best])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.arange(len(best), dtype=np.int32), [len(b.ids) for b in best])),
                pa.array(ids, mask=ids == _NO_ID),
                pa.array(np.concatenate([b.scores for b in best])),
            ],
            ["item", "doc_id", "score"],
        )

    found = postings.mapInArrow(search, "item int, doc_id long, score long")
    ids = docs.sparkSession.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], f"item int, item_id {id_type}")
    return found.join(ids, "item").select("item_id", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are ignored. Terms are
    compared with A-Z in lower case. Equal scores rank by doc_id, those without an id last.

    A null or empty text has no terms: such a document is never found, such an item finds nothing. Rows that
    repeat a doc_id are ranked each by itself. Rows that repeat an item_id are one item with the terms of all of them.
    """
    id_type = items.schema["item_id"].dataType.simpleString()
    found = docs.sparkSession.createDataFrame([], f"item_id {id_type}, doc_id long, score long")
    for block in _item_blocks(items.select("item_id", "text"), block_bytes):
        found = found.unionByName(_search_block(docs, block, id_type, k))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    group = F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_GROUPS))
    for keys in (["item_id", group], ["item_id"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")
