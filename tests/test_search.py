import datetime as dt
import glob
import os
import random
from fractions import Fraction
from itertools import combinations

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakeprep.operators import search as S
from lakeprep.operators.similarity import likely_pairs, near_duplicate_groups, similar_pairs
from lakeprep.plans import pages, search
from lakeprep.workspace import materialize


def _duck(sf_dir):
    con = duckdb.connect()
    for p in glob.glob(f"{sf_dir}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM '{p}'")
    return con


def test_search_announcements_matches_reference_sql(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    exp = _duck(sf).execute(search.SEARCH_ANNOUNCEMENTS_SQL).df()
    got = search.search_announcements(spark, sf).toPandas()
    key = ["request_id", "rank"]
    pd.testing.assert_frame_equal(exp.sort_values(key).reset_index(drop=True)[list(got.columns)],
                                  got.sort_values(key).reset_index(drop=True), check_dtype=False)


def test_bm25_ranks_ties_by_id_and_ignores_repeated_terms(spark):
    docs = spark.createDataFrame([(1, "alpha beta"), (2, "alpha beta"), (3, "gamma"), (4, "")], "doc_id long, t string")
    postings, stats = S.build_index(docs, "doc_id", F.col("t"))
    reqs = spark.createDataFrame([(10, "ALPHA alpha  ?"), (11, "zzz"), (12, "  ")], "request_id long, q string")
    got = S.search(postings, stats, S.request_terms(reqs, "request_id", "q"), k=5).orderBy("request_id", "rank").collect()
    assert [(r.request_id, r["rank"], r.doc_id) for r in got] == [(10, 1, 1), (10, 2, 2)]
    assert got[0].score == got[1].score > 0
    st = stats.first()
    assert st.n_docs == 4 and abs(st.avg_len - 5 / 4) < 1e-12


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(30)]
    text = lambda n: " ".join(rng.choices(words, [1 / (i + 1) for i in range(30)], k=n))
    # Some ids are repeated, in the same faculty or another.
    docs = spark.createDataFrame([(rng.randrange(280), rng.choice(["x", "y", None]), text(rng.randrange(1, 30))) for _ in range(300)], "id long, f string, t string")
    asked = spark.createDataFrame([(i % 90, rng.choice(["x", None, "none"]) if i < 90 else None, text(rng.randrange(1, 5))) for i in range(90)], "r long, scope string, q string")
    postings, stats = S.build_index(docs, "id", F.col("t"), extra=["f"])
    terms = S.request_terms(asked, "r", "q", extra=["scope"])
    n, mean = stats.first()
    part = S.bm25(F.col("tf"), F.col("df"), F.col("doc_len"), F.lit(float(n)), F.lit(mean))
    plain = terms.join(postings, "term").filter("scope is null or scope = f").groupBy("request_id", "doc_id").agg(F.round(F.sum(part), 6).alias("score"))
    best: dict = {}
    for r in sorted(plain.collect(), key=lambda r: (r["request_id"], -r["score"], r["doc_id"])):
        best.setdefault(r["request_id"], []).append((r["doc_id"], r["score"]))
    found: dict = {}
    for r in S.search(postings, stats, terms, 3, scope="scope", doc_scope="f").orderBy("request_id", "rank").collect():
        found.setdefault(r["request_id"], []).append((r["doc_id"], r["score"]))
    assert found == {r: b[:3] for r, b in best.items()}


def test_top_k_salted_equals_single_ranking(spark):
    rows = [(g, i, float((i * 7919) % 13)) for g in (1, 2) for i in range(300)]
    df = spark.createDataFrame(rows, "g long, id long, s double")
    order = [F.col("s").desc(), F.col("id").asc()]
    got = S.top_k(df, ["g"], order, 10, salt=F.xxhash64("id"), buckets=7).orderBy("g", "rank").collect()
    exp = sorted(rows, key=lambda r: (r[0], -r[2], r[1]))
    exp = [r for g in (1, 2) for r in [x for x in exp if x[0] == g][:10]]
    assert [(r.g, r.id) for r in got] == [(g, i) for g, i, _ in exp]


def _brute_groups(texts, t=0.9):
    import re
    sets = {i: set(re.findall(r"[^\W_]+", (s or "").lower())) for i, s in texts.items()}
    ids = [i for i in sets if sets[i]]
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a in ids:
        for b in ids:
            if a < b:
                inter = len(sets[a] & sets[b])
                if inter * 10 >= 9 * len(sets[a] | sets[b]):
                    ra, rb = find(a), find(b)
                    parent[max(ra, rb)] = min(ra, rb)
    comp = {i: find(i) for i in ids}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {(i, c, sizes[c]) for i, c in comp.items() if sizes[c] > 1}


def test_near_duplicates_match_brute_force_with_chains(spark):
    base = " ".join(f"w{i}" for i in range(20))
    texts = {
        1: base, 2: base + " extra", 3: base + " extra more",   # 1~2 and 2~3 but 1 vs 3 is 20/22
        4: base, 5: "Alpha beta", 6: "alpha BETA", 7: "", 8: None, 9: "completely different words here",
        10: "é", 11: "e",
    }
    df = spark.createDataFrame(list(texts.items()), "doc_id long, body string")
    got = {tuple(r) for r in near_duplicate_groups(df, "doc_id", F.col("body")).collect()}
    assert got == _brute_groups(texts)
    assert (3, 1, 4) in got


def test_duplicate_announcements_nulls_equal(spark, small):
    out = search.duplicate_announcements(spark, small)
    assert out.filter(F.col("n_copies") < 2).count() == 0
    assert out.filter(F.size("doc_ids") != F.col("n_copies")).count() == 0


def test_export_round_trip(spark, small):
    back = search.export_search_documents(spark, small)
    src = spark.read.parquet(f"{small}/announcements.parquet").select(
        F.col("doc_id").cast("string").alias("id"), "faculty", "lang", "url", "title", "body", "published_at")
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_similar_pairs_equal_comparing_each_with_each(spark):
    rng = random.Random(6)
    sets = [set(rng.sample(range(14), rng.randrange(1, 13))) for _ in range(150)]
    rows = spark.createDataFrame([(i, [f"t{x}" for x in sorted(s)]) for i, s in enumerate(sets)], "id long, toks array<string>")
    for t in (Fraction(9, 10), Fraction(4, 5), Fraction(1, 2)):
        expected = {(i, j) for j, b in enumerate(sets) for i, a in enumerate(sets[:j]) if Fraction(len(a & b), len(a | b)) >= t}
        assert {tuple(r) for r in similar_pairs(rows, t).collect()} == expected


@pytest.fixture
def stored(monkeypatch):
    """How many rows each table has that a search stores on its way."""
    rows = []

    def noted(df, path):
        kept = materialize(df, path)
        rows.append(kept.count())
        return kept

    monkeypatch.setattr(S, "materialize", noted)
    return rows


def test_common_words_are_not_stored_for_each_request(spark, stored):
    docs = spark.createDataFrame([(i, "a b c d e f g h " + "a " * (i % 7)) for i in range(200)], "id long, t string")
    asked = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(combinations("abcdefgh", 4))], "r long, q string")
    postings, stats = S.build_index(docs, "id", F.col("t"))
    assert S.search(postings, stats, S.request_terms(asked, "r", "q"), 5).count() == 5 * 70
    assert max(stored) <= 8 * 200


def _lake(tmp_path, requests=70):
    """Made-up announcements, pages and requests that all share a few words."""
    at = dt.datetime(2025, 1, 1)
    texts = ["a b c d e f g h " + "a " * (i % 7) for i in range(200)]
    asked = list(combinations("abcdefgh", 4))[:requests]
    tables = {
        "announcements": {"doc_id": range(200), "faculty": ["fst", " FST ", "fsac", None] * 50, "title": texts, "body": texts},
        "fetched_objects": {"fetch_id": range(200), "source_url": ["https://a.example/x"] * 200, "fetched_at": [at] * 200, "http_status": [200] * 200,
                            "kind": ["web"] * 200, "content": [f"<html><body><article><p>{t}</p></article></body></html>".encode() for t in texts]},
        "search_requests": {"request_id": range(requests), "query_text": [" ".join(a) for a in asked], "faculty_scope": ["fst" if i % 2 else None for i in range(requests)]},
    }
    for name, columns in tables.items():
        pd.DataFrame(columns).to_parquet(f"{tmp_path}/{name}.parquet", coerce_timestamps="us")
    return str(tmp_path)


def test_scoped_requests_are_scored_in_memory(spark, stored, tmp_path):
    found = search.scoped_search(spark, _lake(tmp_path))
    in_scope = found.filter("request_id % 2 = 1").select("doc_id").distinct().collect()
    assert found.count() == 10 * 70 and all(r["doc_id"] % 4 < 2 for r in in_scope)
    assert max(stored) <= 8 * 200


def test_sets_that_share_common_tokens_are_not_compared(spark):
    rng = random.Random(8)
    rows = [(i, [f"t{x}" for x in rng.sample(range(300), 100)]) for i in range(300)]
    rows.append((300, [*rows[0][1][:99], "other"]))
    compared = [tuple(r) for r in likely_pairs(spark.createDataFrame(rows, "id long, toks array<string>"), Fraction(9, 10)).collect()]
    assert (0, 300) in compared and len(compared) < 30


def test_requests_to_a_stored_index_are_scored_in_memory(spark, stored, tmp_path):
    assert search.search_refresh(spark, _lake(tmp_path)).count() == 10 * 70
    assert max(stored) <= 8 * 200


def test_page_requests_are_scored_in_memory(spark, stored, tmp_path):
    assert pages.page_text_search(spark, _lake(tmp_path)).count() == 10 * 70
    assert max(stored) <= 8 * 200


@pytest.fixture
def indexed(monkeypatch, capsys):
    """The plans of the postings that a search indexes."""
    plans, build = [], S.build_index

    def noted(*args, **kwargs):
        postings, stats = build(*args, **kwargs)
        capsys.readouterr()
        postings.explain()
        plans.append(capsys.readouterr().out)
        return postings, stats

    monkeypatch.setattr(S, "build_index", noted)
    return plans


def test_scoped_search_does_not_shuffle_postings_by_term(spark, indexed, tmp_path):
    assert search.scoped_search(spark, _lake(tmp_path)).count() == 10 * 70
    assert len(indexed) == 1 and "hashpartitioning(term" not in indexed[0]


def test_index_of_repeated_documents(spark):
    """Rows with the same id, length and faculty are one document."""
    docs = spark.createDataFrame([(1, "x", "b a b"), (1, "x", "b c c"), (1, "y", "a"), (2, "x", "a A é"), (None, "x", "a"), (None, "x", "b"), (3, "x", "")], "id long, f string, t string")
    postings, _ = S.build_index(docs, "id", F.col("t"), extra=["f"])
    expected = S.build_postings(docs, "id", F.col("t"), extra=["f"])
    expected = expected.join(S.document_frequencies(expected), "term").select(postings.columns)
    assert sorted(map(str, postings.collect())) == sorted(map(str, expected.collect()))


def test_page_search_does_not_shuffle_postings_by_term(spark, indexed, tmp_path):
    assert pages.page_text_search(spark, _lake(tmp_path)).count() == 10 * 70
    assert len(indexed) == 1 and "hashpartitioning(term" not in indexed[0]


def test_refreshed_index_is_not_shuffled_by_term(spark, indexed, tmp_path):
    assert search.search_refresh(spark, _lake(tmp_path)).count() == 10 * 70
    assert len(indexed) == 1 and "hashpartitioning(term" not in indexed[0]


@pytest.fixture
def tables(monkeypatch, tmp_path):
    """The tables that a search has stored, by folder, with their columns."""
    for module in (S, search, pages):
        monkeypatch.setattr(module, "run_dir", lambda _, job: f"{tmp_path}/run/{job}")
    top = tmp_path / "run"
    return lambda: {str(p.parent.relative_to(top)): pq.read_schema(p).names for p in top.rglob("part-*.parquet")}


def test_page_search_stores_counts_and_no_texts(spark, tables, tmp_path):
    assert pages.page_text_search(spark, _lake(tmp_path)).count() == 10 * 70
    assert "counts" in tables()["index/counts"] and not any("article" in columns for columns in tables().values())


def test_documents_travel_as_one_row(spark, monkeypatch, tmp_path):
    sent, crossed = [], S.crossed
    monkeypatch.setattr(S, "crossed", lambda questions, documents, *rest: (sent.append(documents.count()), crossed(questions, documents, *rest))[1])
    assert pages.page_text_search(spark, _lake(tmp_path)).count() == 10 * 70
    assert sent == [200]


def test_refreshed_index_is_stored_once(spark, tables, tmp_path):
    assert search.search_refresh(spark, _lake(tmp_path)).count() == 10 * 70
    assert [folder for folder, columns in tables().items() if "tf" in columns] == ["search_refresh/postings"]
    assert {"search_refresh/terms", "search_refresh/stats"} <= set(tables())


def test_kept_index_equals_one_for_a_single_run(spark, tmp_path):
    docs = spark.createDataFrame([(1, "b a b"), (1, "b c c"), (1, "a"), (2, "a A é"), (None, "x"), (3, ""), (4, None)], "id long, t string")
    kept, passing = (S.build_index(docs, "id", F.col("t"), out=out) for out in (f"{tmp_path}/index", None))
    for a, b in zip(kept, passing, strict=True):
        assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
