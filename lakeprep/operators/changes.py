"""Keyed tables kept as a change table: snapshots, upserts, deletes and net changes.

A change table holds one row per change: key, ordering columns (commit, time, change number),
an ``op`` (``upsert`` or ``delete``) and the new values. The latest change of a key decides its
state: highest ``commit_id``, then latest ``changed_at``, then highest ``change_id``. A winning
delete removes the key.

Winners are picked with ``max(struct(order..., values...))`` per key. That is a partial
aggregate: each task reduces its rows per key before the shuffle, so a key holding a large share
of all changes (a test account) costs one row per task, not one task holding all its rows.
Exact repeated rows cannot change a maximum, so no de-duplication pass is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.functions.common import norm_faculty

KEY = "student_id"
ORDER = ["commit_id", "changed_at", "change_id"]
VALUES = ["faculty", "program", "status", "grade", "enrolled_on"]
STATE_COLUMNS = [KEY, *VALUES, "last_commit", "changed_at"]


def valid_changes(changes: DataFrame, key: str = KEY) -> DataFrame:
    """Changes with a key; null-key rows are rejected (see :func:`rejected_changes`)."""
    return changes.filter(F.col(key).isNotNull())


def rejected_changes(changes: DataFrame, key: str = KEY) -> DataFrame:
    return changes.filter(F.col(key).isNull())


def latest_per_key(rows: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order`` tuple."""
    w = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("__w")
    return rows.groupBy(*keys).agg(w).select(*keys, *[F.col("__w." + c).alias(c) for c in order + values
                                                       if c not in keys])


def snapshot_as_of(changes: DataFrame, commit: int | Column | None = None, key: str = KEY) -> DataFrame:
    """State of every live key after ``commit`` (all commits when None).

    Returns ``student_id, faculty, program, status, grade, enrolled_on, last_commit, changed_at``
    plus the winner's ``change_id`` (used to order the state against later batches).
    """
    rows = valid_changes(changes, key)
    if commit is not None:
        rows = rows.filter(F.col("commit_id") <= (commit if isinstance(commit, Column) else F.lit(commit)))
    win = latest_per_key(rows, [key], ORDER, ["op", *VALUES])
    return win.filter(F.col("op") != "delete").select(
        key, norm_faculty("faculty").alias("faculty"), "program", "status", "grade", "enrolled_on",
        F.col("commit_id").alias("last_commit"), "changed_at", "change_id")


def upsert(base: DataFrame, batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Merge ``batch`` into ``base`` by key; the greatest ``order`` wins, a full tie goes to the batch.

    Both inputs share the same columns. Rows with a null key are rejected. Merging the same
    batch twice gives the same result as merging it once.
    """
    cols = base.columns
    rest = [c for c in cols if c not in keys and c not in order]
    key_ok = F.lit(True)
    for k in keys:
        key_ok = key_ok & F.col(k).isNotNull()
    both = base.select(*cols, F.lit(0).alias("__src")).unionByName(batch.select(*cols, F.lit(1).alias("__src"))) \
        .filter(key_ok)
    return latest_per_key(both, keys, [*order, "__src"], rest).select(*cols)


def delete_keys(base: DataFrame, doomed: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``base`` whose key is not in ``doomed`` (null keys in ``doomed`` have no effect).

    The doomed keys are de-duplicated first, so repeated deletes never grow the join's build side.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return base.join(doomed.select(*keys).filter(cond).distinct(), keys, "left_anti")


def changes_between(changes: DataFrame, start: int, end: int, key: str = KEY) -> DataFrame:
    """Net inserts, updates and deletes between the states after ``start`` and after ``end``.

    Only keys with a change in ``(start, end]`` can differ, so both snapshots are restricted
    to those keys (a semi-join) before the full outer join that compares them.
    """
    rows = valid_changes(changes, key)
    touched = rows.filter((F.col("commit_id") > start) & (F.col("commit_id") <= end)).select(key).distinct()
    scoped = rows.join(touched, key, "left_semi")
    before = snapshot_as_of(scoped, start, key).select(key, *[F.col(c).alias("b_" + c) for c in VALUES])
    after = snapshot_as_of(scoped, end, key).select(key, *[F.col(c).alias("a_" + c) for c in VALUES],
                                                     F.lit(True).alias("__after"))
    j = before.withColumn("__before", F.lit(True)).join(after, key, "full")
    same = F.lit(True)
    for c in VALUES:
        same = same & F.col("b_" + c).eqNullSafe(F.col("a_" + c))
    change = F.when(F.col("__before").isNull(), "insert").when(F.col("__after").isNull(), "delete") \
        .when(~same, "update")
    return j.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        key, "change", *[F.col("a_" + c).alias(c) for c in VALUES])


def live_counts_per_commit(changes: DataFrame, max_commit: int, key: str = KEY) -> DataFrame:
    """Live keys per faculty after every commit 1..``max_commit``, without rebuilding each snapshot.

    Each key's state is fixed between its commits: the winner at commit ``c`` holds until the
    key's next commit. That interval adds +1 to its faculty at ``c`` and -1 at the next commit;
    a running sum of these deltas per faculty gives the count after every commit, and each count
    is expanded over the commits until the faculty's next change.
    """
    rows = valid_changes(changes, key)
    per_commit = latest_per_key(rows, [key, "commit_id"], ["changed_at", "change_id"], ["op", "faculty", "grade"])
    w = Window.partitionBy(key).orderBy("commit_id")
    states = per_commit.withColumn("__next", F.lead("commit_id").over(w)) \
        .filter(F.col("op") != "delete") \
        .select(norm_faculty("faculty").alias("faculty"), "commit_id", "__next",
                F.col("grade").isNotNull().cast("long").alias("g"))
    deltas = states.select("faculty", F.col("commit_id").alias("c"), F.lit(1).alias("dn"), F.col("g").alias("dg")) \
        .unionByName(states.filter(F.col("__next").isNotNull()).select(
            "faculty", F.col("__next").alias("c"), F.lit(-1).alias("dn"), (-F.col("g")).alias("dg")))
    per = deltas.groupBy("faculty", "c").agg(F.sum("dn").alias("dn"), F.sum("dg").alias("dg"))
    wf = Window.partitionBy("faculty").orderBy("c")
    run = per.withColumn("n_students", F.sum("dn").over(wf.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("n_graded", F.sum("dg").over(wf.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("__until", F.coalesce(F.lead("c").over(wf) - 1, F.lit(max_commit)))
    return run.filter((F.col("n_students") > 0) & (F.col("c") <= max_commit)).select(
        F.explode(F.sequence(F.col("c"), F.col("__until"))).alias("commit_id"), "faculty",
        F.col("n_students").cast("bigint").alias("n_students"), F.col("n_graded").cast("bigint").alias("n_graded"))


def versions(changes: DataFrame, key: str = KEY) -> DataFrame:
    """(key, version, valid_from, valid_to, values): the runs of commits over which a key kept its values.

    ``valid_to`` is the first commit after the run, null while it lasts. Only a key's last change in each
    commit is sorted, so a key with very many changes takes no more rows than there are commits.
    """
    rows = valid_changes(changes, key).filter(F.col("commit_id").isNotNull())
    last = latest_per_key(rows, [key, "commit_id"], ["changed_at", "change_id"], ["op", *VALUES])
    values = F.struct(norm_faculty("faculty").alias("faculty"), *VALUES[1:])
    w = Window.partitionBy(key).orderBy("commit_id")
    states = last.select(key, "commit_id", F.when(F.col("op") != "delete", values).alias("state"))
    turns = states.withColumn("before", F.lag("state").over(w)).filter(~F.col("state").eqNullSafe(F.col("before")))
    runs = turns.withColumn("valid_to", F.lead("commit_id").over(w)).filter("state is not null")
    return runs.select(key, F.row_number().over(w).alias("version"), F.col("commit_id").alias("valid_from"), "valid_to", "state.*")
