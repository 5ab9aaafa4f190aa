"""Access to the lake's input tables (one Parquet dataset per table under a data folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over at least the cluster's parallelism before CPU-heavy row-local work.

    A large table is already split into many scan tasks and is returned unchanged (no shuffle).
    A table stored as a few big row groups (a single delivered file) would otherwise run its
    parsing in a handful of tasks; it is redistributed round-robin, which costs one shuffle of
    that small input.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
