"""Prefix trie of conversations: which openings they share, and what sharing them would save.

A conversation's path is a digest of each of its turns, in order. Paths are cut into shards at a few
splitters taken from a sample of them, and sorted within each shard. An opening whose conversations lie in several
shards must be an opening of a splitter, so the trie of the splitters, a few thousand nodes at most,
is sent to all tasks. A task goes over its sorted paths with a stack and finishes every other node by
itself. For the splitters' nodes it reports what its own shard adds; these parts are summed and
then added up from the leaves to the root.

Turns go by number, null first, then by role and text (its first 64 characters, then a digest). A role or text that is
null is empty. Rows without a conversation's key are passed over. Repeated rows are turns of their own.
Conversations with equal turns are members of the same nodes; without conversations there are no nodes.
A conversation's path takes 20 bytes a turn in a task; its texts are never gathered.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.workspace import materialize, run_dir

#: A turn in a path: 16 bytes of digest, 4 of its number of words.
_TURN = 20
#: Longest splitter in turns, and how many sampled paths stand for a shard.
_SPLITTER_TURNS, _SAMPLED = 32, 64
_SHARD = 200_000
_WORD = r"[^\x20\x09-\x0D]+"
_NODE = {"depth": pa.int64(), "conv": pa.int64(), "parent": pa.int64(), "n_convs": pa.int64(), "n_children": pa.int64(),
         "n_leaves": pa.int64(), "saved_words": pa.int64(), "ending": pa.binary(), "shared": pa.int64(), "below": pa.int64()}


def _words(unit: bytes) -> int:
    return int.from_bytes(unit[-4:], "big")


def _in_common(a: bytes, b: bytes) -> int:
    """How many turns two paths begin with in common."""
    low, high = 0, min(len(a), len(b)) // _TURN
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * _TURN : middle * _TURN] == b[low * _TURN : middle * _TURN]:
            low = middle
        else:
            high = middle - 1
    return low


def paths_of(turns: DataFrame, *, key: str, turn: str, role: str, text: str, also: DataFrame | None = None) -> DataFrame:
    """(conv, path) of every conversation; those only in ``also`` have no turns."""
    said, by = F.coalesce(text, F.lit("")), F.coalesce(role, F.lit(""))
    digest = F.md5(F.concat(F.length(by).cast("string"), F.lit(":"), by, said))
    unit = F.unhex(F.concat(digest, F.lpad(F.hex(F.regexp_count(said, F.lit(_WORD))), 8, "0")))
    entry = F.struct(F.col(turn).isNotNull().alias("numbered"), F.col(turn).alias("turn"), by.alias("role"),
                     F.substring(said, 1, 64).alias("start"), unit.alias("unit"))
    rows = turns.select(F.col(key).cast("long").alias("conv"), entry.alias("entry"))
    if also is not None:
        rows = rows.unionByName(also.select(F.col(key).cast("long").alias("conv"), F.lit(None).cast(rows.schema["entry"].dataType).alias("entry")))
    ordered = rows.filter("conv is not null").groupBy("conv").agg(F.sort_array(F.collect_list("entry")).alias("turns"))
    return ordered.select("conv", F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["unit"])), "")).alias("path"))


def _splitters(paths: DataFrame, shards: int, number: int) -> list[bytes]:
    """Up to ``shards`` - 1 paths, or the beginnings of long ones, that part the different paths evenly by size."""
    share = min(1.0, _SAMPLED * shards / max(number, 1))
    drawn = F.pmod(F.xxhash64("path"), F.lit(1 << 30)) < int(share * (1 << 30))
    start, size = F.substring("path", 1, _SPLITTER_TURNS * _TURN).alias("start"), (F.octet_length("path") + _TURN).cast("long").alias("size")
    sample = paths.filter(drawn).groupBy("path").agg(F.count(F.lit(1))).select(start, size).groupBy("start").agg(F.sum("size").alias("size")).collect()
    total, passed, found = sum(r["size"] for r in sample), 0, []
    for r in sorted(sample, key=lambda r: r["start"]):
        if passed * shards >= total * (len(found) + 1):
            found.append(bytes(r["start"]))
        passed += r["size"]
    return found


class _Open:
    """A node whose conversations are still being read."""

    __slots__ = ("unit", "shared", "ending", "convs", "least", "children", "leaves", "saved", "finished")

    def __init__(self, unit: bytes, shared: int | None) -> None:
        self.unit, self.shared, self.ending = unit, shared, None
        self.convs = self.children = self.leaves = self.saved = 0
        self.least: int | None = None
        self.finished: list[int] = []

    def take(self, convs: int, least: int) -> None:
        self.convs += convs
        self.least = least if self.least is None else min(self.least, least)


def _walk(skeleton: dict[bytes, int]):
    """Nodes of sorted paths; those in ``skeleton`` with their number in ``shared`` and only what other nodes bring them."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: dict[str, list] = {name: [] for name in _NODE}
        stack: list[_Open] = []

        def close() -> None:
            node = stack.pop()
            if node.shared is None:
                node.leaves = node.leaves or 1
                node.saved += (node.convs - 1) * _words(node.unit)
            for child in node.finished:
                done["parent"][child] = node.least
            above = stack[-1] if node.shared is None else None
            if above:
                above.take(node.convs, node.least)
                above.children += 1
                above.leaves += node.leaves
                above.saved += node.saved
                if above.shared is None:
                    above.finished.append(len(done["depth"]))
            row = (len(stack), node.least, None, node.convs, node.children, node.leaves, node.saved, node.ending, node.shared,
                   above.shared if above else None)
            for column, value in zip(done.values(), row, strict=True):
                column.append(value)

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(done.values(), _NODE.values(), strict=True)], list(_NODE))
            for column in done.values():
                column.clear()
            return batch

        before = b""
        for batch in batches:
            for path, conv, number, ending in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                common = _in_common(before, path)
                while len(stack) > common + 1:
                    close()
                # What is finished below the splitters' nodes needs nothing that is still open.
                if len(done["depth"]) >= 10_000 and (not stack or stack[-1].shared is not None):
                    yield flush()
                for depth in range(len(stack), len(path) // _TURN + 1):
                    shared = skeleton.get(path[: depth * _TURN]) if not stack or stack[-1].shared is not None else None
                    stack.append(_Open(path[(depth - 1) * _TURN : depth * _TURN] if depth else b"", shared))
                stack[-1].take(number, conv)
                stack[-1].ending = ending
                before = path
        while stack:
            close()
        yield flush()

    return walk


def _finish_skeleton(skeleton: dict[bytes, int], parts: dict[int, dict]) -> list[tuple]:
    """The splitters' nodes, from the deepest up: (shared, depth, conv, parent, n_convs, n_children, n_leaves, saved_words, ending)."""
    nodes = {path: parts.get(number) or {"conv": None, "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_words": 0, "ending": None}
             for path, number in skeleton.items()}
    for path in sorted(nodes, key=len, reverse=True):
        node = nodes[path]
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_words"] += (node["n_convs"] - 1) * _words(path[-_TURN:]) if path else 0
        if path:
            above = nodes[path[:-_TURN]]
            above["conv"] = node["conv"] if above["conv"] is None else min(above["conv"], node["conv"])
            above["n_children"] += 1
            for name in ("n_convs", "n_leaves", "saved_words"):
                above[name] += node[name]
    return [(number, len(path) // _TURN, nodes[path]["conv"], nodes[path[:-_TURN]]["conv"] if path else None,
             *(nodes[path][name] for name in ("n_convs", "n_children", "n_leaves", "saved_words", "ending")))
            for path, number in skeleton.items()]


def conversation_trie(turns: DataFrame, *, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                      also: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and at which node each conversation ends.

    A node stands for all conversations that begin with the same ``depth`` turns, and is named by the least
    of their keys (``conv_id``, a whole number): the turns are that conversation's. Columns: depth,
    conv_id, parent_conv_id (null at the root), n_convs, n_children, n_leaves (nodes below without
    children, itself included), saved_words (over all nodes from here down, the words of the last turn times the
    conversations but one: what a cache of openings need not read again) and ending, null where no conversation ends.
    The second table has conv_id and ending. ``also`` may name conversations without turns.
    """
    spark = turns.sparkSession
    paths = materialize(paths_of(turns, key=key, turn=turn, role=role, text=text, also=also), run_dir(spark, "conversation_paths"))
    number = paths.count()
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-number // _SHARD))
    splitters = _splitters(paths, shards, number)
    skeleton = {b"": 0}
    for path in splitters:
        for end in range(_TURN, len(path) + 1, _TURN):
            skeleton.setdefault(path[:end], len(skeleton))

    @F.arrow_udf("int")
    def shard_of(column: pa.Array) -> pa.Array:
        return pa.array([bisect_right(splitters, path) for path in column.to_pylist()], pa.int32())

    ending = F.unhex(F.md5("path")).alias("ending")
    different = paths.groupBy("path").agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("number"))
    dealt = different.withColumn("shard", shard_of("path")).repartition(shards, "shard").sortWithinPartitions("path")
    kinds = ", ".join(f"{name} {'binary' if kind == pa.binary() else 'long'}" for name, kind in _NODE.items())
    walked = dealt.select("path", "conv", "number", ending).mapInArrow(_walk(skeleton), kinds)
    walked = materialize(walked, run_dir(spark, "conversation_nodes"))

    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_words")]
    parts = walked.filter("shared is not null").groupBy("shared").agg(F.min("conv").alias("conv"), F.max("ending").alias("ending"), *sums)
    found = {r["shared"]: r.asDict() for r in parts.collect()}
    top = spark.createDataFrame(_finish_skeleton(skeleton, found) if number else [],
                                "shared long, depth long, conv long, parent long, n_convs long, n_children long, n_leaves long, saved_words long, ending binary")
    # The splitters' nodes are few by construction: up to 32 for each shard.
    above = F.broadcast(top.select(F.col("shared").alias("below"), F.col("conv").alias("top")))
    own = walked.filter("shared is null").join(above, "below", "left").withColumn("parent", F.coalesce("parent", "top"))
    columns = ["depth", F.col("conv").alias("conv_id"), F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_words", "ending"]
    return own.select(*columns).unionByName(top.select(*columns)), paths.select(F.col("conv").alias("conv_id"), ending)


def digest_of_lists(rows: DataFrame, group: str, value: str) -> DataFrame:
    """(``group``, sha256) of each group's values in rising order, written as decimals with commas between.

    Such a digest is made from one end to the other, so a group's values pass through one task; they are not held there.
    """
    kind = rows.schema[group].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            names, done = batch.schema.names, ([], [])
            groups, values = (c.to_pylist() for c in batch.columns)
            for name, item in zip(groups, values, strict=True):
                if state is None or name != current:
                    if state is not None:
                        done[0].append(current)
                        done[1].append(state.hexdigest())
                    current, state = name, hashlib.sha256(b"%d" % item)
                else:
                    state.update(b",%d" % item)
            yield pa.RecordBatch.from_arrays([pa.array(done[0], batch.schema.types[0]), pa.array(done[1], pa.string())], [names[0], "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.types[0]), pa.array([state.hexdigest()], pa.string())], [names[0], "sha256"])

    ordered = rows.select(group, value).repartition(group).sortWithinPartitions(group, value)
    return ordered.mapInArrow(digest, f"`{group}` {kind}, sha256 string")
