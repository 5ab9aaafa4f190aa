"""An index kept by updates against one built at once, on pages made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lakeprep.operators.search import build_index
from lakeprep.streaming.page_index import FETCHES, page_index, update_page_index
from lakeprep.workspace import run_dir


@pytest.mark.parametrize("merge_every", [2, 100])
def test_updates_equal_a_new_index(spark, merge_every):
    rng, out = random.Random(9), run_dir(spark, "page_index")
    present, rows = {}, []
    for i in range(120):
        url, words = f"u{rng.randrange(25)}", " ".join(rng.choices(["Été", "b", "c", "d"], k=rng.randrange(6)))
        status, kind = rng.choice([200, 200, 200, 404, 410, 500, None]), rng.choice(["web"] * 5 + ["json"])
        content = rng.choice([b"", None, *[f"<title>T{i % 3}</title><article>{words}".encode()] * 4])
        rows.append((i, url, dt.datetime(2025, 1, 1) + dt.timedelta(hours=i // 3), status, kind, content))
        if kind == "web" and status == 200 and content:
            present[url] = f"t{i % 3} {words}"
        elif kind == "web" and status in (404, 410):
            present.pop(url, None)
        if i % 20 == 19:
            spark.createDataFrame(rows, FETCHES).coalesce(1).write.mode("append").parquet(f"{out}/in")
            rows = []
            for _ in range(2 if i > 60 else 1):
                update_page_index(spark, f"{out}/in", f"{out}/index", f"{out}/checkpoint", merge_every)
            docs = spark.createDataFrame(list(present.items()), "source_url string, text string")
            expected, expected_stats = build_index(docs, "source_url", F.col("text"))
            postings, stats = page_index(spark, f"{out}/index")
            columns = ["tf", "doc_len", "df", "term"]
            assert sorted(map(tuple, postings.select(*columns, "source_url").collect())) == sorted(map(tuple, expected.select(*columns, "doc_id").collect()))
            assert stats.collect() == expected_stats.collect()
