"""Phrase search against a plain scan of all texts."""

import random
import re
from itertools import permutations

from lakeprep.operators import phrases
from lakeprep.operators.phrases import phrase_places, position_postings
from lakeprep.plans.search import search_phrases
from lakeprep.workspace import materialize


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def begins(phrase, text):
    own = words(text)
    return sum(own[i : i + len(phrase)] == phrase for i in range(len(own) - len(phrase) + 1))


def test_places_of_phrases_in_made_up_texts(spark):
    rng = random.Random(4)
    texts = [(i, " ".join(rng.choices("ab", k=rng.randint(0, 9))), rng.choice([None, "a-b", "a.\nA a c", "c"])) for i in range(80)]
    phrases = [rng.choices("abc", k=rng.randint(1, 4)) for _ in range(40)] + [["a", "a", "a"], ["x", "a"], []]
    docs = spark.createDataFrame(texts, "id long, head string, rest string")
    found = phrase_places(position_postings(docs, "id", ["head", "rest"]), spark.createDataFrame([(p,) for p in phrases], "phrase array<string>"))
    expected = {(tuple(p), i, f, begins(p, t)) for p in phrases if len(p) > 1 for i, *own in texts for f, t in zip(("head", "rest"), own, strict=True) if begins(p, t)}
    assert sorted((tuple(r["phrase"]), r["doc_id"], r["field"], r["n"]) for r in found.collect()) == sorted(expected)


def test_phrases_of_search_requests(spark, data_root):
    small = f"{data_root}/sf0.01"
    docs, requests = (spark.read.parquet(f"{small}/{t}.parquet").collect() for t in ("announcements", "search_requests"))
    expected = []
    for r in requests:
        phrase, scope = words(r["query_text"]), (r["faculty_scope"] or "").strip().lower()
        for d in docs if len(phrase) > 1 else []:
            found = begins(phrase, d["title"]), begins(phrase, d["body"])
            if any(found) and scope in ("", (d["faculty"] or "").strip().lower()):
                expected.append((r["request_id"], d["doc_id"], *found))
    assert expected and sorted(map(tuple, search_phrases(spark, small).collect())) == sorted(expected)


def test_places_of_single_words_are_not_stored_for_each_phrase(spark, monkeypatch):
    stored = []

    def noted(df, path):
        kept = materialize(df, path)
        stored.append(kept.count())
        return kept

    monkeypatch.setattr(phrases, "materialize", noted)
    docs = spark.createDataFrame([(i, "a b c d e f g h") for i in range(100)], "id long, text string")
    asked = spark.createDataFrame([(list(p),) for p in permutations("abcdefgh", 2)], "phrase array<string>")
    assert phrase_places(position_postings(docs, "id", ["text"]), asked).count() == 7 * 100
    assert max(stored) <= 8 * 100


def test_rows_with_the_same_id_are_one_document(spark):
    rows = [(1, "a x", "c"), (1, "y b", None), (1, "y b", None), (2, "a x b", "a b"), (2, "a x b", "a b"), (3, None, ""), (None, "a x", None), (None, "q b", "a b a b")]
    docs = spark.createDataFrame(rows, "id long, head string, rest string")
    phrases = spark.createDataFrame([(p,) for p in (["a", "b"], ["a", "b"], ["y", "x"], ["x", "b"], ["a", None], ["a"], None)], "phrase array<string>")
    found = phrase_places(position_postings(docs, "id", ["head", "rest"]), phrases)
    expected = [("a b", 1, "head", 1), ("a b", 2, "rest", 1), ("a b", None, "head", 1), ("a b", None, "rest", 2), ("x b", 2, "head", 1), ("y x", 1, "head", 1)]
    assert sorted(((" ".join(r["phrase"]), *r[1:]) for r in found.collect()), key=str) == sorted(expected, key=str)


def test_common_words_that_no_phrase_has_side_by_side_are_not_stored(spark, monkeypatch):
    stored = {}

    def noted(df, path):
        kept = materialize(df, path)
        stored[path.rpartition("/")[2]] = kept.count()
        return kept

    monkeypatch.setattr(phrases, "materialize", noted)
    docs = spark.createDataFrame([(i, "a b c d" if i else "a c") for i in range(100)], "id long, text string")
    postings = position_postings(docs, "id", ["text"])
    assert "Exchange" not in postings._jdf.queryExecution().executedPlan().toString()
    assert phrase_places(postings, spark.createDataFrame([(["a", "c"],), (["d", "b"],)], "phrase array<string>")).count() == 1
    assert max(stored.values()) == 2
