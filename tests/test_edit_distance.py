"""Street names compared many at a time, against the plain distance."""

import random

from test_matching import _levenshtein, _random_words

from wxfines.operators.edit_distance import StreetNames


def test_near_names_have_exact_distances_and_none_is_missing():
    # Names and texts are made up for the test.
    rng = random.Random(5)
    names = [*_random_words(rng, 300, lo=0, hi=12), "A" * 300, "AB" * 40]
    texts = [*_random_words(rng, 60, alphabet="ABCDEab", lo=0, hi=16), "A" * 64, "A" * 65, "AB" * 150]
    index = StreetNames(names, set("".join(texts)))
    for limits in (None, [4] * len(texts)):
        answers = list(index.near(texts, limits))
        assert [text for text, _, _ in answers] == texts
        for text, found, distances in answers:
            every = [_levenshtein(text, name) for name in names]
            assert [every[i] for i in found] == list(distances)
            reach = min(every) if limits is None else 4
            assert {i for i, d in enumerate(every) if d <= reach} <= set(found)


def test_few_names_are_compared_in_full():
    rng = random.Random(6)
    names = _random_words(rng, 5000, alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZ ", lo=8, hi=14)
    texts = [name.replace(" ", "") for name in names[:200]]
    compared = sum(len(found) for _, found, _ in StreetNames(names, set("".join(texts))).near(texts))
    assert compared < len(names) * len(texts) / 50


def test_far_texts_are_compared_with_few_names_too():
    # Names and texts are made up for the test: a long prefix makes each text far from every name.
    rng = random.Random(7)
    names = _random_words(rng, 5000, alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZ ", lo=8, hi=14)
    texts = ["PLAZA" + name.replace(" ", "") for name in names[:200]]
    compared = sum(len(found) for _, found, _ in StreetNames(names, set("".join(texts))).near(texts))
    assert compared < len(names) * len(texts) / 50


def test_long_texts_and_many_names_are_compared_word_by_word(monkeypatch):
    # Names and texts are made up for the test.
    rng = random.Random(8)
    names = [*_random_words(rng, 1200, lo=0, hi=12), "AB" * 8, "ABCD" * 8, "ABCDE" * 12, "ABCD" * 16]
    texts = [*_random_words(rng, 3, alphabet="ABCDEab", lo=5, hi=9), "", "ABCDE" * 20]
    index = StreetNames(names, set("".join(texts)))
    # The plain distance table takes many times as long.
    monkeypatch.setattr(StreetNames, "_by_rows", None)
    for text, found, distances in index.near(texts, [200] * len(texts)):
        assert len(found) == len(names)
        assert [_levenshtein(text, names[i]) for i in found] == list(distances)
