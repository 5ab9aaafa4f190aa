"""Jobs on a small lake made up for these tests, with the results worked out by hand."""

import datetime as dt
import hashlib

import pytest

from lakeprep.plans import feed, logs, pages, search, students
from lakeprep.workspace import run_dir


def at(day, hour=9, minute=0):
    return dt.datetime(2025, 1, day, hour, minute)


DROPS = ["fst/students_v1/2025-01-06T10-00-00_1.jsonl", "ensa/students_v2/2025-01-13T10-00-00_2.jsonl"]
FEED = [
    (DROPS[0], 1, "students_v1", "fst", at(6), '{"id_etudiant": 1, "name": "A", "grade": 12.5, "enrolled_on": "2024-09-01"}'),
    (DROPS[0], 2, "students_v1", " FST ", at(4, 8), '{"id_etudiant": 1, "name": "B", "grade": 13, "enrolled_on": "2024-09-01"}'),
    (DROPS[0], 3, "students_v1", "", at(6), '{"id_etudiant": "x", "name": "C"}'),
    (DROPS[0], 4, "students_v1", "fst", at(6), "{oops"),
    *[(DROPS[1], 1, "students_v2", "ensa", at(13), '{"student_id": 2, "name": "D", "grade": null, "campus": "x"}')] * 2]
CHANGES = [
    (1, 1, "upsert", 1, "fst", "law", "active", 11.0, dt.date(2024, 9, 1), at(1)),
    (2, 1, "upsert", 3, "fst", "law", "active", None, dt.date(2024, 9, 5), at(1)),
    (3, 1, "upsert", 4, "ensa", "art", "left", 9.0, dt.date(2024, 10, 1), at(1)),
    (4, 2, "delete", 4, None, None, None, None, None, at(2)),
    (5, 3, "upsert", 3, "fst", "art", "active", 10.0, dt.date(2024, 9, 5), at(3)), (5, 3, "upsert", 3, "fst", "art", "active", 10.0, dt.date(2024, 9, 5), at(3))]
PAGE = "<title>T</title><h1>H</h1><article>green apples</article>"
FETCHES = [
    (1, "http://a.example/1", at(6), "web", "fst", "1.html", 200, None, "text/html", PAGE.encode()),
    (2, "http://a.example/2", at(7), "web", "FST", "2.html", 200, None, "text/html", b"<title>T</title><p>new layout"),
    (3, "http://a.example/3", at(13), "web", "fst", "3.html", 503, "SourceAPIHTTPError", None, None),
    (4, "http://b.example/1", at(13), "json", "ensa", "1.json", 200, None, None, b"{}"),
    (5, "http://b.example/2", at(13), "json", "ensa", "2.json", None, "SourceAPIConnectionError", None, None),
    (6, "http://b.example/3", at(13), "video", "ensa", "x", 200, None, None, b"1234")]
LISTING = [
    ("raw-web", "fst/1.html", len(PAGE), hashlib.sha256(PAGE.encode()).hexdigest(), at(6)),
    ("raw-web", "fst/2.html", 3, hashlib.sha256(b"old").hexdigest(), at(7)),
    ("raw-web", "fst/copy", 3, hashlib.sha256(b"old").hexdigest(), at(8))]
LOG = "\n".join([
    "2025-01-10 08:00:00.000 | INFO     | jobs.common.logger:setup:70 | logger started",
    "2025-01-10 08:00:02.000 | ERROR    | jobs.x:run:12 | fetch failed (D\u00e9tails: status 503)", "  SourceAPIHTTPError: fetch failed",
    "2025-01-10 08:00:30.000 | SUCCESS  | jobs.y:run:3 | done",
    "2025-01-28 09:00:00.000 | INFO     | jobs.common.logger:setup:70 | logger started",
    "2025-01-28 09:00:10.000 | SUCCESS  | jobs.y:run:3 | done"]) + "\n"
TABLES = {
    "api_payloads": (FEED, "drop_file string, line_no long, source string, faculty string, received_at timestamp_ntz, payload string"),
    "schema_contracts": ([("students", "id_etudiant", 1, "bigint", True, ["student_id"]), ("students", "name", 2, "string", False, []),
                          ("students", "grade", 3, "double", False, []), ("students", "enrolled_on", 4, "date", False, [])],
                         "contract string, field string, position int, data_type string, required boolean, aliases array<string>"),
    "enrolment_changes": (CHANGES, "change_id long, commit_id long, op string, student_id long, faculty string, program string, status string, "
                                   "grade double, enrolled_on date, changed_at timestamp_ntz"),
    "fetched_objects": (FETCHES, "fetch_id long, source_url string, fetched_at timestamp_ntz, kind string, faculty string, object_name string, "
                                 "http_status int, error_class string, content_type string, content binary"),
    "lake_listing": (LISTING, "bucket string, object_key string, size_bytes long, sha256 string, last_modified timestamp_ntz"),
    "bucket_layout": ([("web", "dev", "raw-web", True), ("json", "dev", "raw-json", True), ("logs", "dev", "raw-logs", False)],
                      "kind string, env string, bucket string, required boolean"),
    "log_files": ([(1, "h", "logs/ingestion/ingestion_run.log", at(28, 10), LOG.encode())],
                  "file_id long, host string, path string, modified_at timestamp_ntz, content binary"),
    "host_env": ([("h", "dev", "", None, "x", None), ("g", "PROD", "master", None, "x", None)],
                 "host string, app_env string, spark_mode string, airflow_home string, hostname string, pythonpath string"),
    "announcements": ([(1, "fst", "en", "u1", "Green apples", "are good", at(1)), (2, "ensa", "en", "u2", None, "Red pears", at(1))],
                      "doc_id long, faculty string, lang string, url string, title string, body string, published_at timestamp_ntz"),
    "search_requests": ([(1, at(1), None, "apples apples"), (2, at(1), "ensa", "apples"), (3, at(1), "ensa", "plums"), (4, at(1), None, " ? ")],
                        "request_id long, asked_at timestamp_ntz, faculty_scope string, query_text string")}


@pytest.fixture(scope="module")
def small_lake(spark):
    folder = run_dir(spark, "small_lake")
    for name, (rows, schema) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def day(number):
    return dt.date(2025, 1, number)


def test_dashboard_has_subtotals(spark, small_lake):
    found = {r[:4]: r[4:] for r in rows_of(pages.ingestion_dashboard(spark, small_lake), "faculty", "kind", "day", "level", "n_fetched", "n_ok",
                                           "n_http_error", "n_no_response", "n_bytes", "n_sources")}
    assert len(found) == 11 and found[None, None, None, 3] == (6, 4, 1, 1, 92, 6) and found["fst", None, None, 2] == (3, 2, 1, 0, 86, 3)
    assert found["ensa", "json", None, 1] == (2, 1, 0, 1, 2, 2) and found["fst", "web", day(6), 0] == (1, 1, 0, 0, 57, 1)


def test_log_records_in_both_layouts(spark, small_lake):
    found = rows_of(logs.format_log_records(spark, small_lake), "file_line", "console_line")
    assert [line for line, _ in found] == [line for line in LOG.splitlines() if not line.startswith(" ")]
    assert found[1][1] == "2025-01-10 08:00:02 | ERROR    | jobs.x:run:12 - fetch failed (Détails: status 503)"


def test_records_go_to_the_file_of_their_component(spark, small_lake):
    found = {r[:2]: r[2:] for r in rows_of(logs.route_log_records(spark, small_lake), "host", "level", "log_file", "to_console", "to_file")}
    for host, file, console in (("h", "ingestion/ingestion_run.log", True), ("g", "transformation/spark_etl.log", False)):
        assert found[host, "DEBUG"] == (file, console, False)
        assert all(found[host, level] == (file, True, True) for level in ("INFO", "SUCCESS", "ERROR", "CRITICAL"))
