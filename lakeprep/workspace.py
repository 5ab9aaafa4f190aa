"""Where jobs write their outputs and cut lineage.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir`` (every executor
and the driver can reach it, and it survives the loss of an executor). Each run gets its own
sub-folder, so a job never overwrites a path that its own plan is reading.

On a local master with no checkpoint folder configured (a laptop or a test), a private folder
is created once per session and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get(_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {_CONF} to a shared folder reachable by every executor")
    root = tempfile.mkdtemp(prefix="lakeprep-")
    spark.conf.set(_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/lakeprep/{job}/{uuid.uuid4().hex}"


def table_name(job: str) -> str:
    """A catalog table name unique to one run of ``job``."""
    return f"{job}_{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet at ``path`` and read it back, cutting the lineage.

    Used where a result feeds several outputs: the plan runs once and each consumer scans only
    the columns it needs. Unlike a local checkpoint, the files survive executor loss.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def session_settings(spark: SparkSession, **settings: str) -> Iterator[None]:
    """Spark SQL settings that hold within the block; ``__`` stands for a dot in their names."""
    named = {f"spark.sql.{k.replace('__', '.')}": v for k, v in settings.items()}
    before = {k: spark.conf.get(k, None) for k in named}
    try:
        for k, v in named.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
