"""The tree of conversation beginnings that several conversations share.

Text that conversations begin with in common needs to be computed or stored once.
The conversations are sorted by their turns, so that those with the longest common
beginnings are neighbours. Edges between neighbours are taken in descending number of
common turns, and union-find joins what they connect: every time two groups meet, they
meet in the node at which their conversations branch.

Each task does this for a stretch of the sorted conversations. Only the nodes along its
first and its last conversation can continue in other stretches. The stretch is
contracted to these two, everything else is finished. The contracted conversations
are few; they are sorted and joined in the same way until one stretch holds them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palimpsest.session import work_dir

#: Bytes of a turn's digest.
WIDTH = 16
#: So many contracted conversations are joined at once.
STRETCH_ROWS = 4_000
NODE_FIELDS = ("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens")
PARTS = "array<struct<depth: bigint, conv_id: bigint, n_convs: bigint, n_children: bigint, n_leaves: bigint, saved_tokens: bigint>>"
#: What a stretch gives: finished nodes, contracted conversations (with ``path``) and ids that end on unfinished nodes (with ``ids``).
STRETCH = (
    "stretch string, node binary, parent binary, parent_conv_id bigint, conv_id bigint, depth bigint, n_convs bigint, "
    f"n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string, path binary, sizes array<bigint>, parts {PARTS}, ids string"
)
NO_ENDS = sha256(b"").hexdigest()


class Node:
    """A beginning of ``depth`` turns and the sums over what is known of its subtree."""

    __slots__ = ("children", "conv_id", "convs", "depth", "ends", "item", "leaves", "merged", "open", "parent", "saved")

    def __init__(self, item: int, depth: int):
        self.item, self.depth = item, depth
        self.conv_id, self.ends, self.parent, self.merged, self.open = None, None, None, None, False
        self.convs = self.children = self.leaves = self.saved = 0

    def add(self, conv_id: int | None, convs: int, children: int, leaves: int, saved: int) -> None:
        if conv_id is not None and (self.conv_id is None or conv_id < self.conv_id):
            self.conv_id = conv_id
        self.convs += convs
        self.children += children
        self.leaves += leaves
        self.saved += saved

    def kept(self) -> "Node":
        """The node that this one was merged into, or itself."""
        node = self
        while node.merged:
            node = node.merged
        return node


def common_turns(a: bytes, b: bytes) -> int:
    """Number of turns that two paths begin with in common."""
    low, high = 0, min(len(a), len(b)) // WIDTH
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * WIDTH : middle * WIDTH] == b[low * WIDTH : middle * WIDTH]:
            low = middle
        else:
            high = middle - 1
    return low


def prefix_keys(path: bytes) -> list[bytes]:
    """A digest of every beginning of a path, the empty one included."""
    state, keys = md5(), []
    keys.append(state.digest())
    for place in range(0, len(path), WIDTH):
        state.update(path[place : place + WIDTH])
        keys.append(state.digest())
    return keys


class Forest:
    """The tree over one stretch of different paths in ascending order, built from its deepest branches up."""

    def __init__(self, paths: list[bytes], sizes: list[list[int]], parts: list[dict[int, tuple]], ends: list, whole: bool):
        self.sizes, self.parts, self.ends, self.whole, self.last = sizes, parts, ends, whole, len(paths) - 1
        self.nodes: list[Node] = []
        self.group = list(range(len(paths)))
        self.reach = [(i, i) for i in self.group]
        self.top = [self.begun(i, len(path) // WIDTH) for i, path in enumerate(paths)]
        common = [common_turns(a, b) for a, b in zip(paths, paths[1:])]
        for left in sorted(range(self.last), key=common.__getitem__, reverse=True):
            self.join(self.find(left), self.find(left + 1), common[left])
        self.climb(self.find(0), -1)

    def begun(self, item: int, depth: int) -> Node:
        node = Node(item, depth)
        if depth in self.parts[item]:
            node.add(*self.parts[item][depth])
        if depth == len(self.sizes[item]):
            node.ends = self.ends[item]
        self.nodes.append(node)
        return node

    def find(self, item: int) -> int:
        while self.group[item] != item:
            self.group[item] = item = self.group[self.group[item]]
        return item

    def climb(self, group: int, depth: int) -> None:
        """Finish the group's nodes below ``depth`` and hand their sums up; nodes that other stretches may share stay open."""
        node, (first, last) = self.top[group], self.reach[group]
        while node.depth > depth:
            node.open = not self.whole and (first == 0 or last == self.last)
            if not node.open:
                node.leaves = node.leaves if node.children else 1
                node.saved += (node.convs - 1) * (self.sizes[node.item][node.depth - 1] if node.depth else 0)
            if not node.depth:
                break
            above = self.begun(node.item, node.depth - 1)
            node.parent = above
            if not node.open:
                above.add(node.conv_id, node.convs, 1, node.leaves, node.saved)
            node = above
        self.top[group] = node

    def join(self, a: int, b: int, depth: int) -> None:
        """Two groups meet in the node of their common beginning."""
        self.climb(a, depth)
        self.climb(b, depth)
        into, other = self.top[a], self.top[b]
        into.add(other.conv_id, other.convs, other.children, other.leaves, other.saved)
        into.ends = into.ends or other.ends
        other.merged = into
        self.group[b] = a
        self.reach[a] = (min(self.reach[a][0], self.reach[b][0]), max(self.reach[a][1], self.reach[b][1]))


def stretch_rows(rows: list[dict], name: str, whole: bool, first_round: bool) -> Iterator[dict]:
    """Finished nodes, contracted conversations and open ends of one sorted stretch."""
    paths, sizes, parts, ends = [], [], [], []
    for path, same in groupby(rows, key=lambda row: row["path"]):
        same = list(same)
        merged: dict[int, Node] = {}
        for row in same:
            for part in row["parts"]:
                merged.setdefault(part["depth"], Node(0, 0)).add(
                    part["conv_id"], part["n_convs"], part["n_children"], part["n_leaves"], part["saved_tokens"]
                )
        paths.append(path)
        sizes.append(same[0]["sizes"])
        parts.append({depth: (n.conv_id, n.convs, n.children, n.leaves, n.saved) for depth, n in merged.items()})
        ends.append(",".join(str(row["parts"][0]["conv_id"]) for row in same) if first_round else None)
    forest = Forest(paths, sizes, parts, ends, whole)
    # Keys are needed only for nodes that more than one stretch knows.
    keys = {i: prefix_keys(paths[i]) for i in (range(len(paths)) if not first_round else {0, len(paths) - 1})}
    contracted: dict[int, list[dict]] = {}
    for node in forest.nodes:
        if node.merged:
            continue
        sums = dict(zip(NODE_FIELDS, (node.conv_id, node.depth, node.convs, node.children, node.leaves, node.saved)))
        if node.open:
            spine = 0 if common_turns(paths[0], paths[node.item]) >= node.depth else len(paths) - 1
            contracted.setdefault(spine, []).append(sums)
            if node.ends:
                yield {"node": keys[spine][node.depth], "conv_id": int(node.ends.partition(",")[0]), "ids": node.ends}
            continue
        above = node.parent.kept() if node.parent else None
        row = sums | {"stretch": name, "node": None if first_round else keys[node.item][node.depth]}
        if above and above.open:
            spine = 0 if common_turns(paths[0], paths[node.item]) >= above.depth else len(paths) - 1
            row["parent"] = keys[spine][above.depth]
        elif above:
            row["parent_conv_id"] = above.conv_id
        if first_round:
            row["ends_sha256"] = sha256(node.ends.encode()).hexdigest() if node.ends else NO_ENDS
        yield row
    for item, known in contracted.items():
        yield {"path": paths[item], "sizes": sizes[item], "parts": known}


def join_stretches(items: DataFrame, whole: bool, first_round: bool) -> DataFrame:
    """Build the tree of each stretch of ``items``, which are sorted; ``whole`` if one stretch holds them all."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        stretches = [pa.Table.from_batches(found)] if whole and (found := list(batches)) else batches
        for number, stretch in enumerate(stretches):
            if stretch.num_rows:
                rows = list(stretch_rows(stretch.to_pylist(), f"{first_round} {task} {number}", whole, first_round))
                yield from pa.Table.from_pylist(rows, schema).to_batches()

    schema = _arrow_schema()
    return items.mapInArrow(build, STRETCH)


def _arrow_schema() -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    return to_arrow_schema(_parse_datatype_string(STRETCH))


def hashed_ends(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256`` of ids that several stretches hold for one node.

    The hash runs over the ids in order, so those of one node pass through one task, but never lie in memory together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            found = []
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key != node:
                    found += [(node, state.hexdigest())] if state else []
                    node, state = key, sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.binary()), pa.array([f[1] for f in found], pa.string())], names)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], names)

    names = ["node", "ends_sha256"]
    return ends.repartition("node").sortWithinPartitions("node", "conv_id").select("node", "ids").mapInArrow(run, "node binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """All beginnings of conversations as nodes of a tree, from the empty beginning on.

    ``conversations`` has ``conv_id`` and ``turns``, an array of ``role, text``; other
    columns are ignored. A null array has no turns, and null roles and texts are empty.
    Rows without an id are left out; rows that repeat an id count as conversations of
    their own. An empty table has no nodes.

    A node's members are the conversations that begin with its turns. Each row gives
    the smallest member as ``conv_id``, the node's ``depth`` in turns, the smallest
    member of the node above, the numbers of members, of nodes right below and of
    nodes without any below, and ``saved_tokens``: the UTF-8 bytes that need not be
    stored again in the node's subtree when each beginning is stored once.
    ``ends_sha256`` is a digest of the ids, ascending and joined by commas, of the
    conversations that end there.
    """
    work_dir(conversations.sparkSession)
    role = lambda turn: F.coalesce(turn["role"], F.lit(""))
    text = lambda turn: F.coalesce(turn["text"], F.lit(""))
    turns = F.coalesce("turns", F.array().cast("array<struct<role: string, text: string>>"))
    digest = lambda turn: F.md5(F.concat(F.octet_length(role(turn)).cast("string"), F.lit(" "), role(turn), text(turn)).cast("binary"))
    own = F.struct(F.size(turns).alias("depth"), F.col("conv_id"), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    items = conversations.where(F.col("conv_id").isNotNull()).select(
        F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
        F.transform(turns, lambda turn: F.octet_length(text(turn)).cast("long")).alias("sizes"),
        F.array(own).cast(PARTS).alias("parts"),
        F.col("conv_id").cast("long").alias("conv_id"),
    )
    # Equal conversations can be more than one task should hold, so their ids part them too.
    items = items.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").drop("conv_id")
    built = join_stretches(items, whole=False, first_round=True).checkpoint()
    ends = built.where("ids is not null").select("node", "conv_id", "ids")
    nodes, whole = [built.where("n_convs is not null")], False
    while not whole:
        items = built.where("path is not null").select("path", "sizes", "parts")
        stretches = items.count() // STRETCH_ROWS + 1
        whole = stretches == 1
        items = items.repartitionByRange(stretches, "path") if not whole else items.coalesce(1)
        built = join_stretches(items.sortWithinPartitions("path"), whole, first_round=False).checkpoint()
        nodes.append(built.where("n_convs is not null"))
    shared = nodes[1]
    for more in nodes[2:]:
        shared = shared.union(more)
    shared = shared.drop("ends_sha256").join(hashed_ends(ends), "node", "left").fillna(NO_ENDS, "ends_sha256")
    shared = shared.select(nodes[0].columns).checkpoint()
    every = nodes[0].union(shared)
    # A node can have very many below it; they look it up once for each stretch.
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    looked_up = every.where("parent is not null").select("stretch", "parent").distinct().join(above, "parent")
    found = every.join(looked_up, ["stretch", "parent"], "left")
    return found.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
    )
