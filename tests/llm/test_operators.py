"""Each corpus operator against a plain version on small rows, with nulls, empty texts, repeats and other columns."""

import hashlib
import math
import os
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wxfines.llm import similar_vectors as similar_vectors_module
from wxfines.llm.archives import archive_pages
from wxfines.llm.components import connected_components
from wxfines.llm.fingerprints import fingerprint_edits
from wxfines.llm.language_model import SMOOTHING, score_documents
from wxfines.llm.mixing import mix_sources
from wxfines.llm.near_duplicates import BAND, MINIMA, minima, near_duplicate_groups, shingle_sets
from wxfines.llm.packing import pack_documents
from wxfines.llm.queries import model_scores
from wxfines.llm.repeated_passages import remove_repeated_passages
from wxfines.llm.sharding import cheapest_flow, rebalance, with_slots
from wxfines.llm.similar_vectors import similar_vectors
from wxfines.llm.textbytes import text_bytes
from wxfines.llm.toxicity import Lexicon, learn_lexicon, matcher, score_texts

SCHEMA = "doc_id long, text string, source string, block string, size string"


@pytest.fixture(scope="module")
def rows():
    """Invented documents: shared passages, copies, near copies, an empty, a null and a long text."""
    random = np.random.default_rng(3)
    words = ["".join(random.choice(list("abcdeéñ日"), random.integers(2, 9))) for _ in range(400)]
    texts = [" ".join(random.choice(words, random.integers(1, 150))) for _ in range(30)]
    shared = " ".join(random.choice(words, 60))
    texts += [texts[0] + "\n" + shared, shared + " " + texts[1], texts[2], texts[2], texts[3] + " more", "", None, "x", "\t \n"]
    texts += ["ab" * 300, " ".join(random.choice(words, 6000)), texts[4].upper()]
    return [(i * 7, t, None if i % 5 == 0 else f"s{i % 3}", "b", "n") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words_of(text):
    return [w.decode("utf-8") for w in (text or "").encode().lower().split()]


@pytest.mark.parametrize("block_bytes", [1 << 20, 5000])
def test_repeated_passages(docs, rows, block_bytes):
    got = {r.doc_id: r for r in remove_repeated_passages(docs, block_bytes=block_bytes).collect()}
    seen = set()
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        assert bytes(got[doc_id].kept) == bytes(c for c, g in zip(data, gone) if not g)
        assert got[doc_id].n_spans == len([x for x in bytes(gone).split(b"\0") if x])


def test_near_duplicates(docs, rows):
    def shingles(text):
        w = words_of(text)
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {r[0]: shingles(r[1]) for r in rows}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = near_duplicate_groups(docs).collect()
    assert {r.doc_id: (len(sets[r.doc_id]), group[r.doc_id]) for r in got} == {r.doc_id: (r.n_shingles, r.component_id) for r in got}


def test_near_duplicates_that_share_few_keys(spark):
    """Two similar texts share only keys of late bands, and a third text leads each of those keys."""

    def signs(texts):
        return minima(*shingle_sets(*text_bytes(pa.array(texts)), 1))

    for trial in range(5000):
        common = [f"c{trial}w{i}" for i in range(80)]
        pair = [" ".join(common + [f"{side}{trial}w{i}" for i in range(10)]) for side in "ab"]
        same = np.equal(*signs(pair))
        bands = np.flatnonzero(same.reshape(-1, BAND).all(1))
        if len(bands) and bands[0] >= 10:
            break
    assert len(bands) and bands[0] >= 10
    # The words that make up a shared key have that key by themselves.
    low, words = signs(pair)[0], signs(common)
    leaders = [" ".join(common[int(np.flatnonzero(words[:, i] == low[i])[0])] for i in range(b * BAND, b * BAND + BAND)) for b in bands]
    ids = [r.id for r in spark.range(MINIMA).orderBy(F.xxhash64("id")).collect()]
    rows = [*zip(ids, leaders), *zip(ids[-2:], pair)]
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=1).collect()}
    assert got[ids[-1]] == got[ids[-2]] == min(ids[-2:])


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (5, 5), (None, 3)], "a long, b long")
    found = dict(connected_components(links).collect())
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 91: 90}


def test_fingerprints(docs, rows):
    got = {r.doc_id: r for r in fingerprint_edits(docs).collect()}
    order = sorted(rows, key=lambda r: -r[0])
    for (doc_id, text, *_), following in zip(order, [*order[1:], order[0]]):
        text, after = text or "", following[1] or ""
        cut = len(text) // 3
        assert got[doc_id].edited == text[: len(text) - cut] + after[:cut]
        data = text.encode()
        assert all(p.position < max(1, len(data)) for p in got[doc_id].fingerprint)
        # A pick lies in every window of 47 bytes.
        places = sorted(p.position for p in got[doc_id].fingerprint)
        assert (len(places) > 0) == (len(data) > 0)
        assert all(b - a <= 32 for a, b in zip(places, places[1:]))


def test_shifted_passages_without_spaces_share_picks(spark):
    passage = "".join(np.random.default_rng(6).choice(list("abcdefgh"), 200))
    docs = spark.createDataFrame([(1, passage), (2, "xyz" + passage)], "doc_id long, text string")
    a, b = ({p.hash for p in r.fingerprint} for r in fingerprint_edits(docs).collect())
    assert a & b


@pytest.mark.parametrize("order", [1, 2, 3])
def test_language_model(docs, rows, order):
    counts = Counter()
    for doc_id, text, *_ in rows:
        words = [*words_of(text), None]
        if doc_id % 2 == 0:
            counts.update(tuple(words[i : i + n]) for n in range(1, order + 1) for i in range(len(words) - n + 1))
    single = [c for gram, c in counts.items() if len(gram) == 1]
    got = {r.doc_id: r for r in score_documents(docs, docs.doc_id % 2 == 0, order, block_bytes=5000).collect()}
    for doc_id, text, *_ in rows:
        words, score = [*words_of(text), None], 0.0
        for i, word in enumerate(words):
            p = (counts[(word,)] + 1) / (sum(single) + len(single) + 1)
            for n in range(1, min(order, i + 1)):
                context = tuple(words[i - n : i])
                if counts[context]:
                    p = (counts[(*context, word)] + SMOOTHING * p) / (counts[context] + SMOOTHING)
            score += math.log10(p)
        assert got[doc_id].score == pytest.approx(score, rel=1e-9)
        assert got[doc_id].train_tokens == sum(single)
        assert got[doc_id].n_known == sum(counts[(w,)] > 0 for w in words)


def test_model_scores_read_two_words_back(spark, tmp_path):
    held_out = [i for i in range(100) if zlib.crc32(str(i).encode()) % 7 == 2][:2]
    train = [i for i in range(100) if zlib.crc32(str(i).encode()) % 7 != 2][:40]
    texts = [*zip(train, ["red big apple", "blue big pear"] * 20), *zip(held_out, ["red big apple", "red big pear"])]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in model_scores(spark, str(tmp_path)).collect()}
    assert [got[i].held_out for i in held_out] == [True, True]
    assert got[held_out[0]].score > got[held_out[1]].score + 0.01


def test_similar_vectors(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(60, 8))
    vectors[20:40] = vectors[:20] + random.normal(size=(20, 8)) * 0.2
    vectors[40] = vectors[41] = vectors[0] * 3
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    got = {r.vec_id: r for r in similar_vectors(table).collect()}
    assert [got[i].n_links for i in range(60)] == (near.sum(1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i for i, _ in odd)


def test_vectors_in_many_blocks_and_of_different_lengths(spark, monkeypatch):
    for name, value in (("BLOCK", 8), ("TILE_SIDE", 2)):
        monkeypatch.setattr(similar_vectors_module, name, value)
    random = np.random.default_rng(8)
    centres = random.normal(size=(25, 6))
    vectors = [v[: 4 if i % 7 == 0 else 6].tolist() for i, v in enumerate(np.repeat(centres, 6, axis=0) + random.normal(size=(150, 6)) * 0.15)]
    full = np.array([v + [0.0] * (6 - len(v)) for v in vectors])
    unit = full / np.linalg.norm(full, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    group = np.arange(150)
    for _ in range(150):
        group = np.where(near, group, 150).min(1)
    got = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()}
    assert [got[i].n_links for i in range(150)] == (near.sum(1) - 1).tolist()
    assert [got[i].component_id for i in range(150)] == group.tolist()


def test_equal_texts_have_equal_fingerprints(spark):
    # Invented texts. The edited version of document 3 loses its last third to an empty text, and is then document 1.
    text = " ".join(f"word{i}" for i in range(60))
    short = text[: len(text) - len(text) // 3]
    got = {r.doc_id: r for r in fingerprint_edits(spark.createDataFrame([(3, text), (2, ""), (1, short)], "doc_id long, text string")).collect()}
    assert got[3].edited == short
    assert got[3].edited_fingerprint == got[1].fingerprint


def test_exceptions_are_matched_in_one_pass():
    lexicon = Lexicon({"grum": 1.0}, frozenset(["grumpy", "grumpy cat"]))
    words = ["grumpy", "cat", "grumbaz", "a"] * 20_000
    began = time.perf_counter()
    assert [entry for _, entry in matcher(lexicon)(words)] == ["grum"] * 20_000
    assert time.perf_counter() - began < 5


def test_archives(spark):
    page = "<p>é</p>" * 30
    pages = [(5, "http://a b", page), (2, None, page), (9, "u", page), (3, "u", ""), (4, "u", None), (7, "u", "WARC/1.1\r\n\r\nx")]
    got = {r.headers["warc-record-id"]: r for r in archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert len(got) == 6
    assert {k for k, r in got.items() if r.headers["warc-type"] == "revisit"} == {"<urn:page:5>", "<urn:page:9>"}
    assert got["<urn:page:9>"].headers["warc-refers-to"] == "<urn:page:2>"
    for page_id, _, html in pages:
        record = got[f"<urn:page:{page_id}>"]
        assert record.headers["warc-payload-digest"] == "sha256:" + hashlib.sha256((html or "").encode()).hexdigest()
        if record.headers["warc-type"] == "response":
            assert bytes(record.block).partition(b"\r\n\r\n")[2] == (html or "").encode()


def test_mix_meets_its_targets(docs, rows):
    mix = mix_sources(docs, [3, 1, 2]).toPandas()
    assert len(mix) == len(rows) and mix.copies.max() <= 2
    assert mix.groupby("source", dropna=False).target.first().sum() == pytest.approx(1.5 * mix["size"].sum())
    for _, source in mix.groupby("source", dropna=False):
        assert abs((source["size"] * source.copies).sum() - source.target.iloc[0]) <= source["size"].max()


def test_shards(docs, rows):
    assert cheapest_flow([5, 1], [3, 3], [[0, 1], [1, 0]]) == {(0, 0): 3, (0, 1): 2, (1, 1): 1}
    stored = with_slots(rebalance(docs, docs.doc_id * 0, 3), "shard", ["old_shard", "block"], ["doc_id"]).toPandas()
    assert sorted(stored.doc_id) == [r[0] for r in rows]
    assert all(sorted(s.slot) == list(range(len(s))) for _, s in stored.groupby("shard"))
    assert stored["size"].sum() == sum(len((r[1] or "").encode()) + 1 for r in rows)


def test_packing_keeps_every_token(docs, rows):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    pieces = pack_documents(docs, file).toPandas().sort_values(["doc_id", "start"])
    for doc_id, text, *_ in rows:
        ids = np.frombuffer(b"".join(pieces[pieces.doc_id == doc_id].ids), "<u4")
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    assert pieces.groupby("sequence_id").length.sum().max() <= 2048


def test_toxicity_learns_disguised_words(spark):
    # Invented texts; "grumbaz" is a made-up insult.
    plain = [(i, f"you see a {'quick' if i % 2 else 'slow'} fox of kind{i}", 0) for i in range(60)]
    toxic = [(100 + i, f"you grumbaz{'o' * (i % 3)} of kind{i}", 1) for i in range(30)]
    docs = spark.createDataFrame([r[:2] for r in plain + toxic], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in plain + toxic], "doc_id long, toxic int")
    lexicon = learn_lexicon(docs, labels)
    new = spark.createDataFrame([(1, "such a GRUMB4Z"), (2, "a slow fox"), (3, None), (4, "")], "doc_id long, text string")
    assert {r.doc_id: r.score >= 0.5 for r in score_texts(new, lexicon).collect()} == {1: True, 2: False, 3: False, 4: False}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (
        remove_repeated_passages(none), near_duplicate_groups(none), fingerprint_edits(none), score_documents(none, none.doc_id > 0),
        mix_sources(none, [1]), rebalance(none, none.doc_id, 2), pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
        similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
        archive_pages(spark.createDataFrame([], "page_id long, url string, html string")),
    ):
        assert result.count() == 0
