import io
import re
import zipfile

from pyspark.sql import functions as F

from lakeprep.plans import logs as LOGS
from lakeprep.sources.logs import read_log_entries

# A made-up log file: two runs, a traceback, a blocking error and a success.
LOG = "\n".join([
    "2025-01-10 08:00:00.000 | INFO     | jobs.common.logger:setup:70 | logger started",
    "2025-01-10 08:00:01.500 | SUCCESS  | jobs.common.spark_session:get_spark_session:40 | session ready",
    "2025-01-10 08:00:02.000 | ERROR    | jobs.x:run:12 | fetch failed (Détails: status 503)",
    "Traceback (most recent call last):",
    "  SourceAPIHTTPError: fetch failed",
    "2025-01-10 09:00:00.000 | INFO     | jobs.common.logger:setup:70 | logger started",
    "2025-01-10 09:00:05.250 | SUCCESS  | jobs.y:run:3 | done | with a pipe",
]) + "\n"


def _files(spark):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("ingestion_run.log", LOG)
    return spark.createDataFrame(
        [(1, "h1", "logs/ingestion/ingestion_run.log", bytearray(LOG.encode())),
         (2, "h1", "logs/ingestion/ingestion_run.2025-01-10.log.zip", bytearray(buf.getvalue()))],
        "file_id long, host string, path string, content binary")


def test_plain_and_zipped_files_give_the_same_entries(spark):
    e = read_log_entries(_files(spark))
    a = e.filter("file_id = 1").select("pos", "text")
    b = e.filter("file_id = 2").select("pos", "text")
    assert a.count() == 5 and a.exceptAll(b).count() == 0
    tb = e.filter("file_id = 1 and pos = 3").first()
    assert tb.n_lines == 3 and "SourceAPIHTTPError" in tb.text


def test_parse_classify_and_audit(spark):
    parsed = LOGS.parse_entries(read_log_entries(_files(spark)))
    assert parsed.filter(~F.col("parsed")).count() == 0
    row = parsed.filter("file_id = 1 and pos = 5").first()
    assert row.level == "SUCCESS" and row.message == "done | with a pipe" and row.ts.microsecond == 250000
    errs = LOGS.classify_errors(parsed).filter("file_id = 1").first()
    assert (errs.error_class, errs.family, errs.text, errs.details) == (
        "SourceAPIHTTPError", "ingestion", "fetch failed", "status 503")
    audit = {(r.file_id, r.run): r.passed for r in LOGS.audit_runs(parsed).collect()}
    assert audit[(1, 1)] is False and audit[(1, 2)] is True


def test_log_review_covers_every_run(spark, small):
    runs = LOGS.split_log_runs(spark, small).select("file_id", "run").distinct().count()
    assert LOGS.log_review(spark, small).count() == runs


def test_a_files_text_does_not_go_along_with_its_entries(spark, capsys):
    """Log lines made up for the test."""
    line = b"2025-01-01 10:00:00.000 | INFO     | a:b:1 | started\n"
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as z:
        z.writestr("a.log", line * 3)
    files = spark.createDataFrame([(1, "h", "a.log", line * 2), (2, "h", "a.log.zip", archive.getvalue())], "file_id long, host string, path string, content binary")
    entries = read_log_entries(files, keep=["host"])
    assert sorted((r["file_id"], r["host"], r["pos"]) for r in entries.collect()) == [(1, "h", 1), (1, "h", 2), (2, "h", 1), (2, "h", 2), (2, "h", 3)]
    entries.explain()
    plan = capsys.readouterr().out
    carried = re.findall(r"\), \[([^\]]*)\], (?:true|false), \[__i", plan)
    assert carried and not any("text" in c for c in carried)
    assert "Exchange" not in plan


def test_a_line_is_matched_once_for_all_its_fields(spark, capsys):
    """Log lines made up for the test."""
    lines = ["2025-01-01 10:00:00.250 | INFO     | a:b:1 | 5 $1 | x\r", "\x1b[32m2025-01-01 10:00:00\x1b[0m | \x1b[1mWARN\x1b[0m | a:b:-2 - \x1b[1mslow\x1b[0m\n  \x1b[1mmore\x1b[0m\n",
             "25/01/01 10:00:00 WARN a.B - ", "2025-01-01 10:00:00 no layout", "", None]
    parsed = LOGS.parse_entries(spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "pos int, text string"))
    found = parsed.orderBy("pos").select(F.col("ts").cast("string"), "style", "level", "module", "func", "line", "message", "detail", "parsed").collect()
    none = (None,) * 8 + (False,)
    assert [tuple(r) for r in found] == [
        ("2025-01-01 10:00:00.25", "file", "INFO", "a", "b", 1, "5 $1 | x", None, True),
        ("2025-01-01 10:00:00", "console", "WARNING", "a", "b", -2, "slow", "  more\n", True),
        ("2025-01-01 10:00:00", "spark", "WARNING", "a.B", None, None, "", None, True), none, none, none]
    parsed.select("style", "ts", "level", "module", "func", "line", "message", "detail", "parsed").explain()
    plan = capsys.readouterr().out
    assert "RLIKE" not in plan and plan.count("regexp_extract(") == 1  # that of the detail
