"""lakeprep: PySpark jobs that take a university data lake from raw drops to trusted tables.

The package is organised by layer:

* ``lakeprep.functions`` - column expressions (JSON typing, tokens, normalisation).
* ``lakeprep.sources`` - readers for the lake's inputs (tables, JSON Lines drops, raw objects, logs).
* ``lakeprep.sinks`` - writers that land bytes and records unchanged.
* ``lakeprep.operators`` - DataFrame-to-DataFrame operators (contracts, keyed tables, logs, search...).
* ``lakeprep.plans`` - end-to-end jobs over the lake's tables, each taking ``(spark, data_dir)``.
* ``lakeprep.streaming`` - restartable Structured Streaming versions of the incremental jobs.

Every operator adds to the caller's logical plan and never collects data to the driver; only
small metadata (a schema contract, a bucket layout) is read eagerly to build expressions.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
