"""Column expressions for pipeline log text: entry splitting, layout parsing, rendering.

Three layouts are understood (the first line of an entry decides):

* file:    ``YYYY-MM-DD HH:MM:SS.mmm | LEVEL    | module:func:line | message``
* console: ``YYYY-MM-DD HH:MM:SS | LEVEL    | module:func:line - message`` (ANSI colours)
* spark:   ``YY/MM/DD HH:MM:SS LEVEL logger - message`` (the JVM's log4j layout)

All of it is regular-expression work inside the JVM, so parsing stays in generated code and
needs no Python worker. The functions take and return Columns, so they also work on the
elements of an array inside ``transform``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ANSI = r"\x1b\[[0-9;]*m"
_FILE_TS = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"
_SPARK_TS = r"\d{2}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}"
# A line starts an entry when, colour codes aside, it begins with a timestamp of a known layout.
ENTRY_START = rf"(?:{ANSI})*(?:{_FILE_TS}|{_SPARK_TS})"
# Splits a file's text before every entry-start line (the newline itself is consumed).
ENTRY_SPLIT = rf"\n(?={ENTRY_START})"

FILE_LINE = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}) \| *([A-Za-z]+) *\| ([^ :|]+):([^ :|]+):(-?\d+) \| (.*)$"
CONSOLE_LINE = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) \| *([A-Za-z]+) *\| ([^ :|]+):([^ :|]+):(-?\d+) - (.*)$"
SPARK_LINE = r"^(\d{2})/(\d{2})/(\d{2}) (\d{2}:\d{2}:\d{2}) +([A-Za-z]+) +(\S+) - (.*)$"

# Log levels in rank order.
LEVELS = ["DEBUG", "INFO", "SUCCESS", "WARNING", "ERROR", "CRITICAL"]
ERROR_LEVELS = ["ERROR", "CRITICAL"]

# The pipeline's nine error classes and their families.
ERROR_FAMILIES = {
    "DataLakeConfigurationError": "infrastructure",
    "DataLakeConnectionError": "infrastructure",
    "DataLakeBucketNotFoundError": "infrastructure",
    "SourceAPIConnectionError": "ingestion",
    "SourceAPIHTTPError": "ingestion",
    "ScrapingExtractionError": "ingestion",
    "DataQualityValidationError": "quality",
    "SparkJobExecutionError": "processing",
    "CatalogMetastoreError": "processing",
}
# The two classes that fail a run.
BLOCKING_CLASSES = ["DataQualityValidationError", "SourceAPIHTTPError"]
ERROR_CLASS_RE = "(" + "|".join(ERROR_FAMILIES) + ")"
BLOCKING_RE = "(" + "|".join(BLOCKING_CLASSES) + ")"
DETAILS_RE = r"(?s)^(.*) \(Détails: (.*)\)$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ansi(col: Column | str) -> Column:
    return F.regexp_replace(_c(col), ANSI, "")


def split_entries(text: Column | str) -> Column:
    """Entries of a log text, in order: each is a start line plus its continuation lines.

    One final empty line is dropped. When the text does not begin with an entry start, the
    first element holds the lines before the first start.
    """
    t = F.regexp_replace(_c(text), r"\n\z", "")
    return F.split(t, ENTRY_SPLIT, -1)


def starts_entry(line: Column | str) -> Column:
    return _c(line).rlike("^" + ENTRY_START)


def first_line(text: Column | str) -> Column:
    return F.split_part(_c(text), F.lit("\n"), F.lit(1))


def rest_lines(text: Column | str) -> Column:
    """Lines after the first, joined by newlines; null when there are none."""
    t = _c(text)
    return F.when(F.locate("\n", t) > 0, F.regexp_extract(t, r"(?s)^[^\n]*\n(.*)$", 1))


def _head_fields(head: Column) -> Column:
    """An entry's first line, then its style, time, level, module, message and, but for Spark's, function and line number.

    Each layout is matched once and rewritten with its fields on lines of their own, as no field holds a newline. The first
    line is then empty; a line in no known layout stays as it is, the only element.
    """
    layouts = [(FILE_LINE, "\nfile\n$1\n$2\n$3\n$6\n$4\n$5"), (CONSOLE_LINE, "\nconsole\n$1\n$2\n$3\n$6\n$4\n$5"),
               (SPARK_LINE, "\nspark\n20$1-$2-$3 $4\n$5\n$6\n$7")]
    for pattern, fields in layouts:
        # ``$`` also matches before a carriage return at the end, which is no part of the message.
        head = F.regexp_replace(head, pattern + "(?s:.?)", fields)
    return F.split(head, "\n", -1)


def parse_entry(text: Column | str) -> Column:
    """Struct (style, ts, level, module, func, line, message, detail, parsed) of one entry.

    Every field names the split line once, not within a condition, so that Spark splits it once for all of them.
    """
    fields = _head_fields(strip_ansi(first_line(text)))
    style, ts, level, module, message, func, line = (F.get(fields, F.lit(i)) for i in range(1, 8))
    return F.struct(
        style.alias("style"),
        ts.try_cast("timestamp_ntz").alias("ts"),
        F.regexp_replace(F.upper(level), "^WARN$", "WARNING").alias("level"),
        module.alias("module"),
        func.alias("func"),
        line.try_cast("int").alias("line"),
        message.alias("message"),
        strip_ansi(rest_lines(text)).alias("detail"),
        style.isNotNull().alias("parsed"),
    )


def error_class(message: Column | str, detail: Column | str) -> Column:
    """The class name occurring earliest in the message, else earliest in the detail; or null."""
    def first(c: Column) -> Column:
        found = F.regexp_extract(F.coalesce(c, F.lit("")), ERROR_CLASS_RE, 1)
        return F.when(found != "", found)
    return F.coalesce(first(_c(message)), first(_c(detail)))


def error_family(cls: Column | str) -> Column:
    pairs = []
    for k, v in ERROR_FAMILIES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _c(cls))


def split_details(message: Column | str) -> tuple[Column, Column]:
    """(text, details) of an error message rendered as ``<message> (Détails: <details>)``.

    A leading ``<class>: `` is removed first. Without the details suffix the text is the whole
    rest and details is null.
    """
    rest = F.regexp_replace(_c(message), "^" + ERROR_CLASS_RE + ": ", "")
    has = rest.rlike(DETAILS_RE)
    return (F.when(has, F.regexp_extract(rest, DETAILS_RE, 1)).otherwise(rest),
            F.when(has, F.regexp_extract(rest, DETAILS_RE, 2)))


def level_rank(level: Column | str) -> Column:
    pairs = []
    for i, name in enumerate(LEVELS):
        pairs += [F.lit(name), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), _c(level))


def file_line(ts: Column, level: Column, module: Column, func: Column, line: Column, message: Column) -> Column:
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSS"), F.lit(" | "), F.rpad(level, 8, " "), F.lit(" | "),
                    module, F.lit(":"), func, F.lit(":"), line.cast("string"), F.lit(" | "), message)


def console_line(ts: Column, level: Column, module: Column, func: Column, line: Column, message: Column) -> Column:
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.lit(" | "), F.rpad(level, 8, " "), F.lit(" | "),
                    module, F.lit(":"), func, F.lit(":"), line.cast("string"), F.lit(" - "), message)
