"""Texts that read like no language go, and others stay. All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from lakeprep.llm.language import fit_language_model, language_of, odd_scores


def test_broken_text_scores_oddly_and_held_out_documents_do_not(spark):
    rng = random.Random(6)
    parts = {"aa": ["tion", "the", "ing", "er", "and", "of"], "bb": ["sch", "ung", "keit", "ü", "der", "ein"],
             "none": ["#$%", "QX7", "**&&", "|", "~~~", "0_9"]}

    def text(lang, size):
        return " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(size))

    rows = [(i, text(lang, rng.randint(80, 100)), lang) for i, lang in enumerate(["aa", "bb"] * 1200)]
    # Symbols with hardly a word, and a third of all rows nearly alike.
    rows += [(3000 + i, text("none", 80) + " the", "aa") for i in range(12)]
    same = text("bb", 90)
    rows += [(4000 + i, f"{same} {i}", "bb") for i in range(1200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = table.withColumn("language", language_of(F.col("text"), fit_language_model(table.filter("doc_id < 400")), with_size=True)).cache()
    odd = {r["doc_id"] for r in found.filter(odd_scores(found)).select("doc_id").collect()}
    assert {3000 + i for i in range(12)} <= odd
    assert sum(400 <= i < 3000 for i in odd) < 0.01 * 2000 and not any(i >= 4000 for i in odd)
    few = found.filter("doc_id < 50")
    assert not few.filter(odd_scores(few)).count() and not few.filter("false").filter(odd_scores(few.filter("false"))).count()
