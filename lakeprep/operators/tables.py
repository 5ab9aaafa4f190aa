"""Catalog tables over Parquet: publish, replace partitions, register partitions.

Tables are ordinary partitioned Parquet tables at an explicit path, registered in the session
catalog so SQL can query them by name. Partition replacement uses dynamic partition overwrite:
only the partitions present in the new data are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.workspace import session_settings

_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def publish_table(df: DataFrame, name: str, path: str, partition_by: list[str] | None = None,
                  mode: str = "create") -> DataFrame:
    """Create, append to, or replace partitions of catalog table ``name`` stored at ``path``.

    ``mode``: ``create`` (fails if the table exists), ``refresh`` (write to ``path``, which must be
    new, then point the name at it in one step, so that readers always find a whole table), ``append``, or ``replace_partitions``
    (dynamic overwrite of the partitions present in ``df``). Returns the table read by name.
    """
    spark = df.sparkSession
    partition_by = list(partition_by or [])
    if mode == "create":
        df.write.format("parquet").partitionBy(*partition_by).option("path", path).saveAsTable(name)
    elif mode == "refresh":
        df.write.partitionBy(*partition_by).parquet(path)
        _point_at(spark, name, df, path, partition_by)
    elif mode in ("append", "replace_partitions"):
        cols = spark.table(name).columns
        w = df.select(*cols).write
        if mode == "append":
            w.insertInto(name)
        else:
            _insert_overwrite_dynamic(spark, w, name)
        spark.catalog.refreshTable(name)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return spark.table(name)


def _point_at(spark: SparkSession, name: str, df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Make the files below ``path`` the content of table ``name``. Files of its earlier states stay for those still reading them.

    The table's partitions are found by their folders, not listed in the catalog, so a new location is all that changes. A table of
    another form is made anew.
    """
    fields = [f for f in df.schema.fields if f.name not in partition_by] + [df.schema[c] for c in partition_by]
    if spark.catalog.tableExists(name):
        listed = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Partition Provider'").count()
        if not listed and spark.table(name).dtypes == [(f.name, f.dataType.simpleString()) for f in fields]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            return
        # The table is external: dropping it leaves its files.
        spark.sql(f"DROP TABLE {name}")
    # Types are stated, as a partition's folder name alone would turn the text '007' into a number.
    stated = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    with session_settings(spark, hive__manageFilesourcePartitions="false"):
        spark.sql(f"CREATE TABLE {name} ({stated}) USING parquet {parts} LOCATION '{path}'")


def _insert_overwrite_dynamic(spark: SparkSession, writer, name: str) -> None:
    """Overwrite only the partitions present in the written rows.

    The session setting decides the overwrite mode of ``insertInto``; it is switched to
    dynamic for this one statement and restored afterwards.
    """
    with session_settings(spark, sources__partitionOverwriteMode="dynamic"):
        writer.insertInto(name, overwrite=True)


def sync_partitions(spark: SparkSession, name: str) -> DataFrame:
    """Register partition folders written straight to storage, then list partitions with row counts.

    Returns one row per partition the catalog lists (first partition column and ``n_rows``),
    the null partition included. Running it twice gives the same list.
    """
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    part_col = _partition_columns(spark, name)[0]
    listed = spark.sql(f"SHOW PARTITIONS {name}").select(
        F.regexp_extract("partition", rf"^{part_col}=([^/]*)", 1).alias("__p"))
    value = F.when(F.col("__p") == _DEFAULT_PARTITION, F.lit(None)).otherwise(
        F.url_decode(F.replace("__p", F.lit("+"), F.lit("%2B"))))
    listed = listed.select(value.alias(part_col))
    counts = spark.table(name).groupBy(part_col).agg(F.count(F.lit(1)).alias("n_rows"))
    return listed.join(counts, listed[part_col].eqNullSafe(counts[part_col]), "left").select(
        listed[part_col], F.coalesce(counts["n_rows"], F.lit(0)).alias("n_rows"))


def _partition_columns(spark: SparkSession, name: str) -> list[str]:
    cols = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    if not cols:
        raise ValueError(f"table {name!r} is not partitioned")
    return cols
