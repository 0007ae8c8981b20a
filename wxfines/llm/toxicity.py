"""Score texts for toxicity with a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other alphabets and digits or signs that stand for letters
become plain letters. One Aho-Corasick automaton then finds all lexicon entries and exception phrases at once.
Entries are beginnings of words, since insults come with many endings. The lexicon is learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wxfines.llm.storage import stored

# Letters of other alphabets that look like Latin ones, and digits and signs written for letters.
LOOK_ALIKES = "аеорсухіјѕԁԛԝһαορνικτυ"
PLAIN = "aeopcyxijsdqwhaopvikty"
WRITTEN_FOR = "0134578@$!|"
LETTERS = "oieastbasil"
_FOLD = str.maketrans(LOOK_ALIKES + WRITTEN_FOR, PLAIN + LETTERS) | dict.fromkeys([0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF])

_WORD = re.compile(r"[^\W_]+")

# Lexicon entries are beginnings of words of these lengths.
SHORTEST, LONGEST = 3, 12
# Labelled documents that the lexicon is learned from, at most.
MOST_LABELLED = 20_000
# An entry must occur in one of these shares of the toxic documents: of all, or of all but only in such that no earlier entry
# explains. The second lets in rarer words, the first synonyms.
COMMON_SHARE, NEW_SHARE = 0.05, 0.015


@dataclass(frozen=True)
class Lexicon:
    """Weighted beginnings of words, phrases in which they do not count, and the density that means toxic."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    threshold: float = 1.0


def fold(text: str | None) -> list[str]:
    """The words of a text in plain letters."""
    return _WORD.findall((text or "").lower().translate(_FOLD))


def _beginnings(words: list[str]) -> set[str]:
    return {w[:n] for w in set(words) for n in range(SHORTEST, min(len(w), LONGEST) + 1)}


def matcher(lexicon: Lexicon) -> Callable[[list[str]], list[tuple[int, str]]]:
    """A function that finds the entries in folded words, as (place in the joined text, entry), without those in exceptions."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for phrase in lexicon.exceptions:
        automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
    for entry in lexicon.weights:
        automaton.add_word(f" {entry}", (len(entry) + 1, entry))
    automaton.make_automaton()

    def find(words: list[str]) -> list[tuple[int, str]]:
        if not len(automaton):
            return []
        found, excepted = [], []
        for last, (length, entry) in automaton.iter(f" {' '.join(words)} "):
            if entry is None:
                excepted.append((last - length + 1, last))
            else:
                found.append((last - length + 1, entry))
        excepted.sort()
        begins, reach = [a for a, _ in excepted], list(accumulate((b for _, b in excepted), max))
        return [(at, entry) for at, entry in found if not (i := bisect_right(begins, at)) or reach[i - 1] <= at]

    return find


def score_texts(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``density`` and ``score`` (0 to 1) to documents; all columns of ``docs`` are kept.

    The density is the weight of all matches over a length that grows with the logarithm of the number of words. The score is
    0.5 at the lexicon's threshold. A null or empty text scores 0.
    """
    schema = StructType([f for f in docs.schema if f.name not in ("density", "score")] + [StructField("density", DoubleType()), StructField("score", DoubleType())])
    docs = docs.drop("density", "score")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = matcher(lexicon)
        for batch in batches:
            density = []
            for text in batch.column("text"):
                words = fold(text.as_py())
                density.append(sum(lexicon.weights[e] for _, e in find(words)) / (1 + math.log1p(len(words) / 100)))
            score = [d / (d + lexicon.threshold) for d in density]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(density, pa.float64()), pa.array(score, pa.float64())], [*batch.schema.names, "density", "score"])

    return docs.mapInArrow(scored, schema)


def _document_counts(labelled: DataFrame) -> DataFrame:
    """How many clean documents hold each beginning of a word, and which toxic ones."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clean: Counter[str] = Counter()
        toxic: dict[str, list[int]] = defaultdict(list)
        for batch in batches:
            for doc_id, text, label in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "toxic"))):
                for entry in _beginnings(fold(text)):
                    if label:
                        toxic[entry].append(doc_id)
                    else:
                        clean[entry] += 1
        entries = list(toxic.keys() | clean.keys())
        yield pa.RecordBatch.from_pydict(
            {"entry": entries, "clean": [clean[e] for e in entries], "toxic": pa.array([toxic.get(e, []) for e in entries], pa.list_(pa.int64()))}
        )

    return labelled.mapInArrow(counted, "entry string, clean long, toxic array<long>").groupBy("entry").agg(
        F.sum("clean").alias("clean"), F.flatten(F.collect_list("toxic")).alias("toxic")
    )


def _exceptions(labelled: DataFrame, weights: dict[str, float]) -> frozenset[str]:
    """Words and pairs of words with an entry in them that clean documents use and toxic ones hardly do."""

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = matcher(Lexicon(weights))
        for batch in batches:
            rows = []
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = fold(text)
                joined = f" {' '.join(words)} "
                for at, _ in find(words):
                    after = joined[at + 1 : at + 200].split(" ")
                    rows += [(after[0], label), (" ".join(after[:2]).strip(), label)]
            yield pa.RecordBatch.from_pydict({"phrase": pa.array([p for p, _ in rows], pa.string()), "toxic": pa.array([t for _, t in rows], pa.int32())})

    counts = labelled.mapInArrow(phrases, "phrase string, toxic int").groupBy("phrase").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
    return frozenset(r["phrase"] for r in counts.where("n - toxic >= 3 and n >= 10 * toxic").select("phrase").collect())


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn entries, their weights, exceptions and the threshold from documents with a label.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). At most MOST_LABELLED labels are used, chosen by a
    hash of the doc_id; rows with nulls are not.
    Entries are chosen one by one: each time the beginning of a word that explains most of the toxic documents left, less
    the clean ones it occurs in; then its own beginnings and continuations are out. Without toxic rows the lexicon is empty, and every text scores 0.
    """
    labels = labels.select("doc_id", "toxic").dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(MOST_LABELLED)
    labelled = stored(docs.select("doc_id", "text").dropna().join(F.broadcast(labels), "doc_id"), "labelled")
    numbers = dict(labelled.groupBy("toxic").count().collect())
    n_toxic, n_clean = numbers.get(1, 0), numbers.get(0, 0)
    least, common = max(5, NEW_SHARE * n_toxic), max(5, COMMON_SHARE * n_toxic)
    likely = _document_counts(labelled).where((F.size("toxic") >= least) & (F.col("clean") * n_toxic * 20 <= F.size("toxic") * max(n_clean, 1)))
    candidates = {r["entry"]: (r["clean"], set(r["toxic"])) for r in likely.collect()}
    weights: dict[str, float] = {}
    explained: set[int] = set()
    while candidates:
        left = {e: len(ids - explained) - clean for e, (clean, ids) in candidates.items()}
        candidates = {e: c for e, c in candidates.items() if left[e] >= least or len(c[1]) >= common}
        if not candidates:
            break
        best = max(candidates, key=lambda e: (left[e], len(candidates[e][1]), len(e), e))
        clean, ids = candidates[best]
        candidates = {e: c for e, c in candidates.items() if not e.startswith(best) and not best.startswith(e)}
        explained |= ids
        weights[best] = math.log((len(ids) + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (n_clean + 1))
    lexicon = Lexicon(weights, _exceptions(labelled, weights))
    rows = sorted((r["density"], r["toxic"]) for r in score_texts(labelled, lexicon).select("density", "toxic").collect())
    # The cut with the fewest errors, halfway between the densities beside it.
    errors = wrong = n_clean
    threshold = 1.0
    for (density, toxic), (following, _) in zip(rows, rows[1:]):
        wrong += 1 if toxic else -1
        if wrong < errors and following > density:
            errors, threshold = wrong, (density + following) / 2
    return replace(lexicon, threshold=threshold)
