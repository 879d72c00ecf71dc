"""The trie of conversation beginnings: which first turns conversations share.

Every distinct sequence of first turns is a node.  Its members are the conversations
that start with it; the textless root has them all.  Shared beginnings need to be
processed or cached only once, and ``saved_chars`` says how much that spares.

*Truncation peeling.*  Conversations lie in the order of their turns, so the members
of every node are neighbours.  A task holds one path, the turns of the conversation
it reads.  When the next one departs from it, the path is peeled from its deepest
turn on: the last turn is stripped, and what has ended or gathered there is merged
into the node one turn shorter.  Nodes are found and summed up in that single pass,
with memory for one conversation, however many share a beginning.

*Nodes across tasks.*  Only nodes on the first and the last path of a task can go on
in another one.  Their sums so far travel as two paths per task to a last pass,
which peels them in the same way.

Defined cases: turns are ordered by their number, null first, equal
numbers by a hash of role and text; null roles and texts count as empty; repeated rows are turns of their own; no
conversation at all gives no node.  A conversation's turns (12 bytes each, without
their texts) must fit into a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbor.llm.storage import stored

# Conversation ids that one row carries to the last pass.
IDS_PER_ROW = 10_000
NODES_PER_BATCH = 20_000

_SUMS = "struct<convs: bigint, first: bigint, children: bigint, leaves: bigint, saved: bigint>"
_PATH = f"marks array<bigint>, sizes array<int>, first bigint, sums array<{_SUMS}>, ended string"
_NODE = ("node binary, parent binary, depth bigint, conv_id bigint, n_convs bigint, n_children bigint, "
         "n_leaves bigint, saved_chars bigint, ends_sha256 string")
_PATH_NAMES = ["marks", "sizes", "first", "sums", "ended"]
_PATH_TYPES = [pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64(), pa.list_(pa.struct(
    [(n, pa.int64()) for n in ("convs", "first", "children", "leaves", "saved")])), pa.string()]
_NODE_NAMES = ["node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256"]
_NODE_TYPES = [pa.binary(), pa.binary(), *[pa.int64()] * 6, pa.string()]


class _Level:
    """A node on the current path and what has been merged into it so far."""
    __slots__ = ("key", "mark", "size", "open", "convs", "first", "children", "leaves", "saved", "ended")

    def __init__(self, key: bytes, mark: int, size: int, goes_on: bool):
        self.key, self.mark, self.size, self.open = key, mark, size, goes_on
        self.convs = self.children = self.leaves = self.saved = 0
        self.first, self.ended = None, []

    def add(self, convs: int, first: int | None, children: int, leaves: int, saved: int) -> None:
        self.convs += convs
        self.children += children
        self.leaves += leaves
        self.saved += saved
        if first is not None and (self.first is None or first < self.first):
            self.first = first

    def sums(self) -> dict:
        return {"convs": self.convs, "first": self.first, "children": self.children, "leaves": self.leaves, "saved": self.saved}


class _Ids:
    """The digest of comma-joined ids, fed as they come."""

    def __init__(self):
        self.digest, self.empty = hashlib.sha256(), True

    def append(self, ids: str) -> None:
        self.digest.update(ids.encode() if self.empty else b"," + ids.encode())
        self.empty = False


def _rows(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(names)
    full = dict(zip(names, (pa.array(c, t) for c, t in zip(columns, types))))
    empty = [pa.nulls(len(rows), t) for t in _NODE_TYPES + _PATH_TYPES]
    return pa.RecordBatch.from_arrays([full.get(n, e) for n, e in zip(_NODE_NAMES + _PATH_NAMES, empty)], names=_NODE_NAMES + _PATH_NAMES)


def _peeled(last_pass: bool):
    """Nodes of sorted paths; unless this is the last pass, also the paths that may go on elsewhere."""
    def finish(level: _Level, above: _Level | None, depth: int) -> tuple:
        leaves = level.leaves if level.children else 1
        saved = level.saved + (level.convs - 1) * level.size
        if above is not None:
            above.add(level.convs, level.first, 1, leaves, saved)
        ended = level.ended.digest if last_pass else hashlib.sha256(",".join(level.ended).encode())
        return (level.key, above.key if above is not None else None, depth, level.first, level.convs,
                level.children, leaves, saved, ended.hexdigest())

    def carried(path: list[_Level | None], first_path: list[_Level]) -> Iterator[tuple]:
        marks, sizes = [x.mark for x in first_path[1:]], [x.size for x in first_path[1:]]
        none = {"convs": 0, "first": None, "children": 0, "leaves": 0, "saved": 0}
        yield marks, sizes, None, [x.sums() if x else none for x in path], None
        for depth, level in enumerate(path):
            for n in range(0, len(level.ended) if level else 0, IDS_PER_ROW):
                ids = level.ended[n:n + IDS_PER_ROW]
                yield marks[:depth], sizes[:depth], int(ids[0]), None, ",".join(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path: list[_Level] = []
        first_path: list[_Level] = []
        nodes: list[tuple] = []

        def pushed(key: bytes, mark: int, size: int) -> None:
            path.append(_Level(key, mark, size, not last_pass and not first_path))
            if last_pass:
                path[-1].ended = _Ids()

        def peel(depth: int) -> None:
            while len(path) > depth:
                level = path.pop()
                if not level.open:
                    nodes.append(finish(level, path[-1] if path else None, len(path)))

        for batch in batches:
            for marks, sizes, first, sums, ended in zip(*(batch.column(n).to_pylist() for n in _PATH_NAMES)):
                if not path:
                    pushed(b"", 0, 0)
                shared, most = 1, min(len(path), len(marks) + 1)
                while shared < most and path[shared].mark == marks[shared - 1]:
                    shared += 1
                peel(shared)
                for mark, size in zip(marks[shared - 1:], sizes[shared - 1:]):
                    pushed(hashlib.blake2b(path[-1].key + mark.to_bytes(8, "big", signed=True), digest_size=16).digest(), mark, size)
                if not first_path:
                    first_path = list(path)
                if ended is not None:
                    path[-1].ended.append(ended)
                elif sums is None:
                    path[-1].add(1, first, 0, 0, 0)
                    path[-1].ended.append(str(first))
                else:
                    for level, held in zip(path, sums):
                        level.add(**held)
                if len(nodes) >= NODES_PER_BATCH:
                    yield _rows(nodes, _NODE_NAMES, _NODE_TYPES)
                    nodes.clear()
        if path and not last_pass:
            still = len([x for x, y in zip(path, first_path) if x is y])
            rows = list(carried(path, path))
            if still < len(first_path):
                rows += carried([None] * still + first_path[still:], first_path)
            yield _rows(rows, _PATH_NAMES, _PATH_TYPES)
        elif path:
            peel(0)
        yield _rows(nodes, _NODE_NAMES, _NODE_TYPES)
    return run


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, id_col: str = "conv_id", order_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per node of the trie of conversation beginnings.

    ``members`` names conversations (by ``id_col``, integral) that count even if ``turns`` has
    no row of them.  Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes below or here),
    ``saved_chars`` (over the nodes below and here: the last turn's characters, once for each
    member but one) and ``ends_sha256`` (digest of the comma-joined ids that end here, ascending).
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    turn = F.struct(F.col(order_col).alias("order"), F.xxhash64(role, text).alias("mark"), F.length(text).alias("size"))
    paths = (turns.select(F.col(id_col).cast("bigint").alias("first"), turn.alias("turn"))
                  .groupBy("first").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
                  .select(F.col("turns.mark").alias("marks"), F.col("turns.size").alias("sizes"), "first"))
    if members is not None:
        ids = members.select(F.col(id_col).cast("bigint").alias("first")).distinct().join(paths.select("first"), "first", "left_anti")
        paths = paths.union(ids.select(F.array().cast("array<bigint>"), F.array().cast("array<int>"), "first"))
    paths = stored(paths.select("*", F.lit(None).cast(f"array<{_SUMS}>").alias("sums"), F.lit(None).cast("string").alias("ended")), "paths")

    schema = f"{_NODE}, {_PATH}"
    order = ["marks", "first"]
    inner = stored(paths.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_peeled(False), schema), "inner-nodes")
    outer = (inner.where("marks is not null").select(_PATH_NAMES).coalesce(1).sortWithinPartitions(*order)
                  .mapInArrow(_peeled(True), schema))
    nodes = stored(inner.where("node is not null").select(_NODE_NAMES).union(outer.select(_NODE_NAMES)), "nodes")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, "parent", "left")
                 .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256"))
