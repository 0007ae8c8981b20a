"""Pack tokenized documents into sequences of fixed length with hardly any padding.

Documents longer than a sequence first fill whole sequences. Their ends and the shorter documents are
matched by length: the pairs and triples of lengths that fill a sequence exactly are enumerated, and
non-negative least squares says how often to use each so that together they use up the histogram of lengths. What rounding
leaves over is laid end to end and cut where a sequence is full.

Each task packs its own documents, so nothing is shuffled.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxfines.llm.textbytes import slices, text_bytes

# Tokens packed together, which bounds a task's memory, and words whose tokens a task remembers.
BATCH_TOKENS = 1 << 22
KNOWN_WORDS = 700_000
JOINED_WORDS = 500
MARKS = tuple(".,;:!?")
# Lengths that complete a pair to a triple: the most frequent ones.
THIRDS = 24


class WordTokens:
    """Token ids of texts. White space separates tokens, so each word is encoded once and remembered."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        # Which ids end a run of letters or of other characters; none if the tokenizer does not mark ends.
        self.ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.folds = self.tokenizer.encode("ABC").ids == self.tokenizer.encode("abc").ids
        self.ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def _learn(self, words: list[str]) -> None:
        """Encode new words. Those of letters and perhaps a punctuation mark share the ids of their letters."""
        plain = {w: parts for w in words if (parts := _letters_and_mark(w, self.folds))} if self.ends.any() else {}
        self._learn_letters(list({letters for letters, _ in plain.values()} - self.known.keys()))
        self._learn_each([w for w in words if w not in plain] + [m for m in {mark for _, mark in plain.values()} if m not in self.known])
        self.known.update((w, self.known[letters] + self.known[mark]) for w, (letters, mark) in plain.items())

    def _learn_letters(self, words: list[str]) -> None:
        """Encode words of letters many at a time, which takes half as long as one by one."""
        for at in range(0, len(words), JOINED_WORDS):
            part = words[at : at + JOINED_WORDS]
            ids = np.array(self.tokenizer.encode(" ".join(part), add_special_tokens=False).ids, np.uint32)
            ends = np.flatnonzero(self.ends[ids]) + 1
            if len(ends) == len(part):
                data, cuts = ids.tobytes(), [0, *(4 * ends).tolist()]
                self.known.update(zip(part, (data[a:b] for a, b in zip(cuts[:-1], cuts[1:]))))
            else:
                self._learn_each(part)

    def _learn_each(self, words: list[str]) -> None:
        for at in range(0, len(words), JOINED_WORDS):
            part = words[at : at + JOINED_WORDS]
            for word, code in zip(part, self.tokenizer.encode_batch(part, add_special_tokens=False)):
                self.known[word] = np.array(code.ids, np.uint32).tobytes()

    def _recall(self, words: list[str]) -> list[bytes]:
        """The ids of different words. When too many are known, those not seen for long are forgotten."""
        if len(self.known) > KNOWN_WORDS:
            self.known, self.older = {}, self.known
        missing = [w for w in words if w not in self.known]
        again = [w for w in missing if w in self.older]
        self.known.update((w, self.older[w]) for w in again)
        self._learn([w for w in missing if w not in self.known] if again else missing)
        return [self.known[w] for w in words]

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end``, and the number of ids of each."""
        words = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.large_string()))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        parts = [*self._recall(distinct), np.uint32(end).tobytes()]
        flat = np.frombuffer(b"".join(parts), np.uint32)
        # A slice has far fewer than 2**31 tokens, and 32-bit places are read twice as fast.
        size = (np.fromiter(map(len, parts), np.int32, len(parts)) // 4).astype(np.int32)
        start = np.cumsum(size, dtype=np.int32) - size
        per_text = pc.fill_null(pc.list_value_length(words), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        order = np.insert(coded.indices.to_numpy(zero_copy_only=False), np.cumsum(per_text), len(distinct))
        n = size[order]
        sums = np.zeros(len(n) + 1, np.int32)
        np.cumsum(n, out=sums[1:])
        ids = flat[np.repeat(start[order] - sums[:-1], n) + np.arange(sums[-1], dtype=np.int32)]
        return ids, np.diff(sums[np.concatenate([[0], np.cumsum(per_text + 1)])]).astype(np.int64)


def _letters_and_mark(word: str, fold: bool) -> tuple[str, str] | None:
    """A word's letters and the punctuation mark after them, or '' for none; nothing for other words."""
    letters, mark = (word[:-1], word[-1]) if word[-1:] in MARKS else (word, "")
    if not letters.isalpha() or (mark and not letters[-1].isascii()):
        return None
    return (letters.lower() if fold and letters.isascii() else letters), mark


@lru_cache(maxsize=1)
def word_tokens(tokenizer_json: str) -> WordTokens:
    """The tokenizer and the words it knows, kept for the next task of the same Python process."""
    return WordTokens(tokenizer_json)


def filling_combinations(counts: np.ndarray) -> np.ndarray:
    """Rows of three lengths (0: none) that occur and add up to a full sequence. counts: by length, 0 to full."""
    full = len(counts) - 1
    present = np.flatnonzero(counts[:full] > 0)
    pairs = present[(counts[full - present] > 0) & (2 * present <= full)]
    rows = [np.stack([pairs, full - pairs, np.zeros_like(pairs)], 1)]
    for third in present[np.argsort(-counts[present], kind="stable")][:THIRDS]:
        a = present[present < full - third]
        a = a[(counts[full - third - a] > 0) & (2 * a <= full - third)]
        rows.append(np.stack([a, full - third - a, np.full_like(a, third)], 1))
    return np.unique(np.sort(np.concatenate(rows), 1), axis=0)


def repeat_counts(combinations: np.ndarray, counts: np.ndarray, steps: int = 150) -> np.ndarray:
    """Non-negative x with the least squared difference between the lengths that x combinations use and ``counts``.

    Accelerated projected gradient steps; no more than three entries of a column differ from zero.
    """
    target = counts.astype(float)
    target[0] = 0
    used = np.zeros(len(target))
    np.add.at(used, combinations.ravel(), 1)
    used[0] = 0
    # Largest sum of a column of A'A over its entries: a bound on the curvature.
    pace = 1 / max(1.0, used[combinations].sum(1).max(initial=1.0))
    x = ahead = np.zeros(len(combinations))
    speed = 1.0
    for _ in range(steps):
        made = np.bincount(combinations.ravel(), np.repeat(ahead, 3), len(target))
        made[0] = 0
        new = np.maximum(0, ahead - pace * (made - target)[combinations].sum(1))
        faster = (1 + (1 + 4 * speed * speed) ** 0.5) / 2
        ahead, x, speed = new + (speed - 1) / faster * (new - x), new, faster
    return x


def plan_sequences(lengths: np.ndarray, full: int) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of (document, first token, tokens); only the last may have room left."""
    whole = lengths // full
    sequences = [[(int(d), k * full, full)] for d in np.flatnonzero(whole) for k in range(whole[d])]
    rest = lengths % full
    waiting: dict[int, list[int]] = defaultdict(list)
    for d in np.flatnonzero(rest)[::-1]:
        waiting[int(rest[d])].append(int(d))
    counts = np.bincount(rest, minlength=full + 1)
    combinations = filling_combinations(counts)
    wanted = repeat_counts(combinations, counts) if len(combinations) else np.zeros(0)

    def take(length: int) -> tuple[int, int, int]:
        d = waiting[length].pop()
        return d, int(whole[d]) * full, length

    for i in np.argsort(-wanted, kind="stable"):
        if wanted[i] < 0.05:
            break
        parts = [int(x) for x in combinations[i] if x]
        for _ in range(max(1, round(wanted[i]))):
            if any(len(waiting[x]) < parts.count(x) for x in parts):
                break
            sequences.append([take(x) for x in parts])
    current: list[tuple[int, int, int]] = []
    room = full
    for length in sorted(waiting, reverse=True):
        while waiting[length]:
            d, start, left = take(length)
            while left:
                n = min(left, room)
                current.append((d, start, n))
                start, left, room = start + n, left - n, room - n
                if not room:
                    sequences.append(current)
                    current, room = [], full
    if current:
        sequences.append(current)
    return sequences


def pack_documents(docs: DataFrame, tokenizer_file: str, full: int = 2048, end: int = 1) -> DataFrame:
    """Tokenize documents and pack them into sequences of ``full`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Each document is its tokens and then ``end``; a null text is
    empty. Returns one row per piece of a document: ``doc_id``, ``start`` (its first token in the document), ``length``,
    ``ids`` (binary, four little-endian bytes per id), ``doc_tokens``, ``sequence_id`` and ``offset`` (its place in that
    sequence). Every token is in one piece. One sequence of each batch of a task can be shorter than ``full``.

    The tokenizer's white space must separate tokens and leave no trace in them. Rows that repeat a doc_id are packed like any others.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(vocabulary.value)
        first = TaskContext.get().partitionId() << 32
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            nonlocal first
            names = pa.concat_arrays([h[0] for h in held])
            ids, sizes = np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held])
            held.clear()
            begin = np.cumsum(sizes) - sizes
            sequences = plan_sequences(sizes, full)
            pieces = np.array([p for s in sequences for p in s], np.int64).reshape(-1, 3)
            per = np.array([len(s) for s in sequences])
            doc, start, length = pieces.T
            before = np.cumsum(length) - length
            offset = before - np.repeat(before[np.cumsum(per) - per], per)
            data = [ids[a:b].tobytes() for a, b in zip(begin[doc] + start, begin[doc] + start + length)]
            number = np.repeat(np.arange(len(per)), per) + first
            first += len(per)
            return pa.RecordBatch.from_arrays(
                [names.take(pa.array(doc)), *map(pa.array, (start, length)), pa.array(data, pa.binary()), *map(pa.array, (sizes[doc], number, offset))],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

        for batch in batches:
            _, offsets = text_bytes(batch.column("text"))
            for lo, hi in slices(offsets):
                held.append((batch.column("doc_id").slice(lo, hi - lo), *tokens.encode(batch.column("text").slice(lo, hi - lo), end)))
                if sum(len(h[1]) for h in held) >= BATCH_TOKENS:
                    yield flush()
        if held:
            yield flush()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        packed, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
