"""Reading landed JSON Lines drop files back, line by line, with their original text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.functions.json import is_json_value
from lakeprep.sinks.objects import original_key


def read_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """(object_key, faculty, line_no, payload, json_valid) for every line of every file below ``root``.

    ``object_key`` is the file's path below ``root`` and ``faculty`` its first segment. A file
    is read whole (one delivery of a few hundred lines), so lines are numbered from 1 without a
    shuffle; the text of a line is kept exactly, an empty line as ''. ``json_valid`` is true for
    one JSON value of any type with no repeated key in any object.
    """
    files = (spark.read.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
             .load(root).select("value", F.col("_metadata.file_path").alias("path")))
    base = root.split("://", 1)[-1].strip("/")
    key = original_key(F.regexp_replace(F.expr(f"substr(path, instr(path, '{base}') + {len(base) + 1})"), "^/+", ""))
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), "\n")
    ex = files.select(key.alias("object_key"), F.posexplode(lines).alias("pos", "payload"))
    return ex.select("object_key", F.split_part("object_key", F.lit("/"), F.lit(1)).alias("faculty"),
                     (F.col("pos") + 1).cast("bigint").alias("line_no"), "payload",
                     is_json_value("payload").alias("json_valid"))
