"""Stages of the corpus pipeline on small rows."""

from corpus_pipeline import drop_near_duplicates


def test_texts_under_one_id_are_judged_one_by_one(spark):
    # Invented texts.
    first, second, third, fourth = (" ".join(f"{name}{i}" for i in range(30)) for name in "abcd")
    rows = [(5, first), (5, second), (3, second), (7, third), (7, fourth), (7, fourth), (None, first)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    left = [(r.doc_id, r.text) for r in drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted([(5, first), (3, second), (7, third), (7, fourth), (None, first)], key=str)
