"""Reading pipeline log files (live text and zipped rotations) into ordered entries.

Plain log files are decoded inside the JVM. Only rotated ``.zip`` files go through a Python
worker, because Spark has no zip codec for a single in-row archive; those rows are filtered
first so no other bytes cross into Python.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lakeprep.functions import logs as LG
from lakeprep.shipping import ship_by_value


def _unzipped(content: bytes | None) -> str | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            names = [n for n in z.namelist() if not n.endswith("/")]
            return z.read(names[0]).decode("utf-8", errors="replace") if names else ""
    except (zipfile.BadZipFile, OSError, ValueError, TypeError):
        return None


def _unzip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each file with the text of its archive in place of ``content``, one at a time, as texts are far larger than archives."""
    for batch in batches:
        meta = batch.drop_columns(["content"])
        for i, content in enumerate(batch["content"]):
            text = pa.array([_unzipped(content.as_py())], pa.string())
            yield pa.RecordBatch.from_arrays([*meta.slice(i, 1).columns, text], [*meta.schema.names, "text"])


def decode_log_files(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(file_id, path, keep..., text): a file's UTF-8 text, a ``.zip``'s single member unpacked.

    Invalid UTF-8 bytes become U+FFFD; an unreadable archive gives null text. A file's
    other columns go through the Python stage with it, so that no shuffle gathers the texts in a few tasks.
    """
    meta = ["file_id", "path", *(keep or [])]
    is_zip = F.lower(F.col("path")).endswith(".zip")
    plain = files.filter(~is_zip).select(*meta, F.make_valid_utf8(F.col("content").cast("string")).alias("text"))
    archives = files.filter(is_zip).select(*meta, "content")
    schema = StructType(archives.schema.fields[:-1]).add("text", StringType())
    return plain.unionByName(archives.mapInArrow(_unzip_batches, schema))


def read_log_entries(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per entry: file_id, path, pos, n_lines, text (and any ``keep`` columns).

    An entry is a line starting with a timestamp plus the lines after it that do not; lines
    before the first start form entry 0. Splitting is row-local (one file's text is split in its
    own task), so no shuffle is needed to number entries.
    """
    keep = [c for c in (keep or []) if c not in ("file_id", "path")]
    decoded = decode_log_files(files, keep)
    decoded = decoded.filter(F.col("text").isNotNull() & (F.col("text") != ""))
    offset = F.when(LG.starts_entry(F.col("text")), 1).otherwise(0)
    # A file's text must not go along with each of its entries, so all that needs it comes before they are taken apart.
    split = decoded.select("file_id", "path", *keep, offset.alias("__o"), LG.split_entries("text").alias("__entries"))
    ex = split.select("file_id", "path", *keep, "__o", F.posexplode_outer("__entries").alias("__i", "text"))
    return ex.select("file_id", "path", *keep, (F.col("__i") + F.col("__o")).cast("bigint").alias("pos"),
                     F.size(F.split("text", "\n", -1)).alias("n_lines"), "text")


ship_by_value(__name__)
