"""Score texts with a backoff n-gram model of the corpus.

The model is a weighted automaton. A state stands for the last words read; an arc reads a word that has followed
them in training; the failure arc drops the oldest word and costs what smoothing keeps for words not seen there.
With c(h, w) occurrences of w after h, the probability is (c(h, w) + S * p(w | shorter h)) / (c(h) + S), so the failure arc
of h weighs S / (c(h) + S). Without context it is (c(w) + 1) / (N + V + 1) for N training tokens of V kinds.

The automaton of a large corpus fits in no single task. Each block of documents therefore gets only the states and arcs that its own
texts can reach: it sends its n-grams and receives their counts in the training documents of other blocks. Short ones go first. If
a part of an n-gram occurs nowhere else, neither does the whole, and the block need not ask.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxfines.llm.blocks import MESSAGE, buffers, compressed, decompressed, in_blocks, in_order, messages, of_kind, pack, table, unpack, unpack_keys
from wxfines.llm.textbytes import mix, slices, text_bytes, word_hashes

# Gives held-out texts the highest probability with contexts of two words.
SMOOTHING = 100.0
# Larger blocks than others have: they repeat fewer n-grams of each other.
BLOCK_BYTES = 8 << 20
END = np.uint64(0x5851F42D4C957F2D)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text and of an end after them, and the number of tokens of each text."""
    words, counts = word_hashes(data, offsets)
    return np.insert(words, np.cumsum(counts), END), counts + 1


class Grams:
    """The n-grams of a block: for every length, the different ones, their training counts and which one ends at each token."""

    def __init__(self, group: pa.Table, order: int):
        lines = [np.zeros(0, np.int64)]
        parts = [np.zeros(0, np.uint64)]
        data, offsets = text_bytes(group["text"])
        for lo, hi in slices(offsets):
            words, counts = tokens(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
            parts.append(words)
            lines.append(counts)
        words, self.lengths = np.concatenate(parts), np.concatenate(lines)
        train = np.repeat(group["train"].to_numpy(), self.lengths)
        place = self.place = np.arange(len(words)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        self.keys, self.counts, self.which = [], [], []
        grams = words
        for n in range(1, order + 1):
            if n > 1:
                # An n-gram is its first n-1 words and the word that ends it; at the start of a text there is none.
                grams = np.where(place >= n - 1, mix(np.concatenate([grams[:1], grams[:-1]]) * np.uint64(31) + words), np.uint64(0))
            keys, which = np.unique(grams, return_inverse=True)
            self.keys.append(keys)
            self.which.append(which)
            self.counts.append(np.bincount(which, train, len(keys)).astype(np.uint32))

    def open(self, n: int, elsewhere: list[np.ndarray]) -> np.ndarray:
        """Which n-grams may occur in other blocks: those whose first and last n-1 words do. ``elsewhere`` has the answers about all shorter ones."""
        if n == 1:
            return np.ones(len(self.keys[0]), bool)
        shared = elsewhere[n - 2][self.which[n - 2]] > 0
        found = np.zeros(len(self.keys[n - 1]), bool)
        found[self.which[n - 1][np.append(False, shared[:-1]) & shared & (self.place >= n - 1)]] = True
        return found

    def answers(self, told: pa.Table, order: int) -> list[np.ndarray]:
        """For every length up to ``order``, the answers about all n-grams of this block.

        An answer is twice the count in the training documents of other blocks, plus 1 if another block has the n-gram at all.
        """
        out: list[np.ndarray] = []
        for n in range(1, order + 1):
            answers = np.zeros(len(self.keys[n - 1]), np.uint64)
            answers[self.open(n, out)] = answers_of(told, n)
            out.append(answers)
        return out


def squeeze(numbers: np.ndarray) -> bytes:
    """Counts and answers are mostly small, and take a fraction of a byte each when compressed."""
    return len(numbers).to_bytes(4, "little") + pa.compress(pack(numbers.astype(np.uint64)), "zstd", asbytes=True)


def numbers_of(messages: pa.Table) -> list[np.ndarray]:
    """The squeezed values of each message."""
    return [
        unpack(pa.decompress(data[4:], 8 * int.from_bytes(data[:4], "little"), "zstd"), np.uint64) for data in buffers(messages, "values")
    ]


def answers_of(told: pa.Table, n: int) -> np.ndarray:
    """All answers about n-grams, by hash range."""
    return np.concatenate([np.zeros(0, np.uint64), *numbers_of(of_kind(told, n).sort_by("range"))])


def log_probabilities(grams: Grams, totals: list[np.ndarray], n_train: int, n_kinds: int) -> np.ndarray:
    """log10 of the probability of every token, given the words before it.

    The automaton's state before a token is the longest run of last words that training has. It follows from those words
    alone, so all steps of the traversal are taken at once: from short states to long ones, each adds its arc, if it has one, to the
    weight that its failure arc passes on.
    """
    seen = totals[0][grams.which[0]].astype(float)
    weight = (seen + 1) / (n_train + n_kinds + 1)
    for n in range(2, len(totals) + 1):
        # The state that a token is read from: the (n-1)-gram that ends one token earlier.
        state = np.concatenate([[0.0], totals[n - 2][grams.which[n - 2]][:-1]])
        state[grams.place < n - 1] = 0
        arc = totals[n - 1][grams.which[n - 1]]
        weight = np.where(state > 0, (arc + SMOOTHING * weight) / (state + SMOOTHING), weight)
    return np.log10(weight)


def _summed(group: pa.Table, kind: int) -> pa.Table:
    """For each n-gram of each message of a kind, the answer about all other blocks. Messages of other kinds pass unchanged."""
    rows = of_kind(group, kind)
    passed = group.filter(pc.not_equal(group["kind"], kind))
    if not len(rows):
        return passed
    keys = [unpack_keys(b) for b in buffers(rows, "keys")]
    own = np.concatenate(numbers_of(rows))
    _, which = np.unique(np.concatenate(keys), return_inverse=True)
    others = (np.bincount(which, own)[which] - own).astype(np.uint64)
    others = 2 * others + (np.bincount(which)[which] > 1)
    cuts = np.cumsum([0, *map(len, keys)])
    told = zip(rows["block"].to_pylist(), rows["range"].to_pylist(), cuts[:-1], cuts[1:])
    return pa.concat_tables([passed, table([(block, range_, kind, None, None, squeeze(others[a:b])) for block, range_, a, b in told])])


def _training_numbers(docs: DataFrame, ranges: int) -> tuple[int, int]:
    """The number of tokens in training documents, and of different ones."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, n = np.zeros(0, np.uint64), 0
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for lo, hi in slices(offsets, 1 << 23):
                words, _ = tokens(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
                kinds, n = np.union1d(kinds, words), n + len(words)
        sent = table(messages(0, 0, ranges, kinds)).select(["range", "keys"])
        yield from sent.append_column("n", pa.array([n, *[0] * (len(sent) - 1)][: len(sent)], pa.int64())).to_batches()

    def distinct(group: pa.Table) -> pa.Table:
        kinds = np.unique(np.concatenate([unpack_keys(b) for b in buffers(group, "keys")]))
        return pa.table({"n": [pc.sum(group["n"]).as_py()], "kinds": [len(kinds)]})

    sent = docs.where("train").select("text").mapInArrow(counted, "range int, keys binary, n long")
    found = sent.groupBy("range").applyInArrow(distinct, "n long, kinds long").agg(F.sum("n"), F.sum("kinds")).first()
    return found[0] or 0, found[1] or 0


def score_documents(docs: DataFrame, train: Column, order: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every document with a model of those where ``train`` is true.

    ``docs`` has ``doc_id`` and ``text``; other columns are only seen by ``train``. Tokens are words in lower case (A-Z), then an end. Returns one row per
    document: ``doc_id``, ``train``, ``n_tokens``, ``n_known`` (tokens that training has), ``train_tokens``, ``base_score`` (log10 probability with single words and
    add-one smoothing) and ``score`` (with contexts of up to ``order`` - 1 words).

    A null text is empty: its only token is the end. Rows that repeat a doc_id are scored each by itself. N-grams are told apart by 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(train, F.lit(False)).alias("train"))
    dealt, n_blocks = in_blocks(docs.select("doc_id", "text", "train"), block_bytes)
    ranges = max(n_blocks, 8)
    n_train, n_kinds = _training_numbers(docs, ranges)
    blocks = compressed(dealt).groupBy("block")

    def ask(n: int) -> Callable[..., pa.Table]:
        """A function that sends a block's n-grams, and passes on what it was told about shorter ones."""

        def send(group: pa.Table, told: pa.Table) -> pa.Table:
            block, grams = group["block"][0].as_py(), Grams(in_order(decompressed(group)), n)
            elsewhere = grams.answers(told, n - 1)
            chosen = grams.open(n, elsewhere)
            kept = [(block, block % ranges, k, None, None, squeeze(answers_of(told, k))) for k in range(1, n)]
            return table(kept + messages(block, n, ranges, grams.keys[n - 1][chosen], None, grams.counts[n - 1][chosen], packed=squeeze))

        return send

    def score(group: pa.Table, told: pa.Table) -> pa.Table:
        group = in_order(decompressed(group))
        grams = Grams(group, order)
        totals = [own + others // np.uint64(2) for own, others in zip(grams.counts, grams.answers(told, order))]
        ends = np.cumsum(grams.lengths) - grams.lengths
        known = totals[0][grams.which[0]]
        base = np.log10((known + 1.0) / (n_train + n_kinds + 1))
        columns = [np.add.reduceat(x, ends) for x in ((known > 0).astype(np.int64), base, log_probabilities(grams, totals, n_train, n_kinds))]
        return pa.table([group["doc_id"], group["train"], pa.array(grams.lengths), *map(pa.array, columns)], names=["doc_id", "train", "n_tokens", "n_known", "base_score", "score"])

    def answer(n: int) -> Callable[[pa.Table], pa.Table]:
        return lambda group: _summed(group, n)

    first = ask(1)
    asked = blocks.applyInArrow(lambda group: first(group, table([])), MESSAGE)
    told = asked.groupBy("range").applyInArrow(answer(1), MESSAGE)
    for n in range(2, order + 1):
        asked = blocks.cogroup(told.groupBy("block")).applyInArrow(ask(n), MESSAGE)
        told = asked.groupBy("range").applyInArrow(answer(n), MESSAGE)
    scored = blocks.cogroup(told.groupBy("block")).applyInArrow(
        score, "doc_id long, train boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.withColumn("train_tokens", F.lit(n_train).cast("long"))
