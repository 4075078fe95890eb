"""The trie of all conversations: which openings they share, and how much text sharing them saves.

Each task puts its conversations into a z-fast trie: a compacted trie whose
nodes are found in a hash table by one prefix each, the one whose length is
divisible by the highest power of two on the node's edge. A binary search over
such lengths finds where a conversation leaves the trie in as many look-ups as
its length has bits. The edges are then expanded, and equal nodes of all tasks
are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.scratch import stored
from courtside.operators.joins import left_join

ROOT = "0" * 32
#: Turns that a task inserts before it passes its trie on.
BATCH_TURNS = 500_000
#: Conversation ids that are put into one string.
IDS_PER_CHUNK = 10_000
PATHS = "conv_id long, path array<string>, sizes array<long>"
NODES = "node string, depth long, parent string, text_bytes long, n_convs long, conv_id long"


def gather_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation of a table with one row per turn, ordered by ``turn``, null first.

    A null role or text is an empty one. Rows without a ``conv_id`` are left out.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    return grouped.withColumn("turns", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))))


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """The trie nodes that each conversation passes, named by a hash of all turns up to there, and their texts' bytes."""

    def paths(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for turns in frame["turns"]:
                path, sizes = [ROOT], [0]
                for turn in turns:
                    role, text = turn["role"].encode(), turn["text"].encode()
                    path.append(hashlib.blake2b(b"%s%d:%s%s" % (path[-1].encode(), len(role), role, text), digest_size=16).hexdigest())
                    sizes.append(len(text))
                found.append((path, sizes))
            yield pd.DataFrame({"conv_id": frame["conv_id"], "path": [p for p, _ in found], "sizes": [s for _, s in found]})

    return conversations.select("conv_id", "turns").mapInPandas(paths, PATHS)


@dataclass(eq=False)
class Node:
    """A compacted node: the edge from depth ``start`` down to it, whose steps all have the same conversations."""

    start: int
    path: list[str]
    sizes: list[int]
    count: int = 0
    least: int | None = None
    children: dict[str, Node] = field(default_factory=dict)

    @property
    def end(self) -> int:
        return self.start + len(self.path)

    @property
    def handle(self) -> str:
        return self.path[fattest(self.start, self.end) - self.start - 1]


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    return high & -1 << ((low ^ high).bit_length() - 1)


class ZFastTrie:
    """Conversations as paths of prefix hashes, each starting at the root."""

    def __init__(self) -> None:
        self.root = Node(-1, [ROOT], [0])
        self.by_handle: dict[str, Node] = {}

    def exit(self, path: list[str]) -> tuple[Node, Node | None]:
        """The deepest node that ``path`` passes whole, and the node on whose edge it leaves the trie, if any."""
        last, low, high = self.root, 0, len(path) - 1
        while low < high:
            at = fattest(low, high)
            node = self.by_handle.get(path[at])
            if node is None:
                high = at - 1
            elif node.end < len(path) and path[node.end] == node.path[-1]:
                last, low = node, node.end
            else:
                high = node.start
        return last, last.children.get(path[last.end + 1]) if last.end + 1 < len(path) else None

    def insert(self, conv_id: int, path: list[str], sizes: list[int]) -> None:
        last, edge = self.exit(path)
        if edge is not None:
            common = next((i for i, (a, b) in enumerate(zip(edge.path, path[edge.start + 1 :], strict=False)) if a != b), None)
            last = self._split(last, edge, min(len(edge.path), len(path) - edge.start - 1) if common is None else common)
        if last.end + 1 < len(path):
            rest = last.end + 1
            node = Node(last.end, path[rest:], sizes[rest:])
            last.children[path[rest]] = self.by_handle[node.handle] = node
            last = node
        last.count += 1
        last.least = conv_id if last.least is None else min(last.least, conv_id)

    def _split(self, parent: Node, edge: Node, steps: int) -> Node:
        """End ``edge`` after ``steps`` steps in a new node, which is returned."""
        del self.by_handle[edge.handle]
        upper = Node(edge.start, edge.path[:steps], edge.sizes[:steps])
        edge.start, edge.path, edge.sizes = upper.end, edge.path[steps:], edge.sizes[steps:]
        upper.children[edge.path[0]] = edge
        parent.children[upper.path[0]] = upper
        self.by_handle[upper.handle], self.by_handle[edge.handle] = upper, edge
        return upper

    def expanded(self) -> Iterator[tuple[str, int, str | None, int, int, int]]:
        """Every node of the trie, edges taken apart: hash, depth, parent, bytes of its text, conversations and their least id."""
        order, todo = [], [(self.root, None)]
        while todo:
            node, parent = todo.pop()
            order.append((node, parent))
            todo += [(child, node) for child in node.children.values()]
        for node, parent in reversed(order):
            if parent is not None:
                parent.count += node.count
                parent.least = node.least if parent.least is None else min(parent.least, node.least)
            above = [parent.path[-1] if parent else None, *node.path]
            for i, (name, size) in enumerate(zip(node.path, node.sizes, strict=True)):
                yield name, node.start + 1 + i, above[i], size, node.count, node.least


def _trie_nodes(paths: DataFrame) -> DataFrame:
    """The nodes of the trie over all ``paths``."""

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie, turns = ZFastTrie(), 0
        columns = [c.split()[0] for c in NODES.split(", ")]
        for frame in frames:
            for conv_id, path, sizes in zip(frame["conv_id"].tolist(), frame["path"], frame["sizes"], strict=True):
                trie.insert(conv_id, path.tolist(), sizes.tolist())
                turns += len(path)
                if turns > BATCH_TURNS:
                    yield pd.DataFrame(trie.expanded(), columns=columns)
                    trie, turns = ZFastTrie(), 0
        if turns:
            yield pd.DataFrame(trie.expanded(), columns=columns)

    same = [F.first(c).alias(c) for c in ("depth", "parent", "text_bytes")]
    return paths.mapInPandas(partial, NODES).groupBy("node").agg(*same, F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))


def _subtree_sums(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """(node, n_leaves, saved_tokens): sums over the subtree of every node.

    A node belongs to its least conversation, so each conversation owns the
    lower end of its path. It adds up what it owns and passes the sums to all
    nodes on its path, no more than it has turns.
    """
    saved = (F.col("n_convs") - 1) * F.col("text_bytes")
    owned = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("top"), F.sort_array(F.collect_list(F.struct("depth", saved.alias("saved")))).alias("owned"), F.count_if(F.col("n_children") == 0).alias("leaves")
    )

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            below = [np.cumsum(saved[::-1])[::-1] for saved in frame["saved"]]
            whole = [part for top, own in zip(frame["top"], below, strict=True) for part in (np.full(top, own[0]), own)]
            steps = frame["path"].str.len()
            if len(frame):
                yield pd.DataFrame({"node": np.concatenate(frame["path"]), "n_leaves": np.repeat(frame["leaves"], steps), "saved_tokens": np.concatenate(whole)})

    rows = owned.select("conv_id", "top", F.col("owned.saved").alias("saved"), "leaves").join(paths.select("conv_id", "path").hint("shuffle_merge"), "conv_id")
    each = rows.select("path", "top", "saved", "leaves").mapInPandas(sums, "node string, n_leaves long, saved_tokens long")
    return each.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def _hashed_ends(paths: DataFrame) -> DataFrame:
    """(node, ends_sha256): the hash of the ids of the conversations that end at a node.

    The ids are joined in chunks of bounded size by many tasks. The chunks of a
    node then stream through its hash one after another.
    """
    ends = paths.select(F.element_at("path", -1).alias("node"), "conv_id", F.floor(F.col("conv_id") / IDS_PER_CHUNK).alias("chunk"))
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    chunks = ends.groupBy("node", "chunk").agg(ids.alias("ids")).repartition("node").sortWithinPartitions("node", "chunk")

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for frame in frames:
            done = []
            for name, ids in zip(frame["node"], frame["ids"], strict=True):
                if name == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = name, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])

    return chunks.select("node", "ids").mapInPandas(hashed, "node string, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct opening of ``conversations`` (conv_id, turns), from the empty one on.

    ``turns`` lists role and text, neither null; it may be empty. Each
    ``conv_id`` is expected once. The row has the least conversation with that
    opening, its depth in turns, the least conversation of the opening one turn
    shorter (null for the root), the numbers of conversations and of openings
    one turn longer, the leaves below, the bytes that storing shared texts once
    saves there, and a hash of the ids that end here. No conversations give no
    rows. Other columns are ignored.
    """
    paths = stored(conversation_paths(conversations), "paths")
    found = stored(_trie_nodes(paths), "nodes")
    children = found.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(found.join(children.hint("shuffle_merge"), "node", "left").fillna(0, ["n_children"]), "nodes")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(_subtree_sums(nodes, paths).hint("shuffle_merge"), "node").join(_hashed_ends(paths).hint("shuffle_merge"), "node", "left")
    none = F.lit(hashlib.sha256(b"").hexdigest())
    return left_join(stored(whole, "nodes"), parents, "parent", broadcast_limit=0).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256")
    )
