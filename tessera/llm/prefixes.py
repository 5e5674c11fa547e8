"""The prefix trie of conversations: which openings they share, and what that saves.

A node is a distinct sequence of first turns; it belongs to every conversation that
starts with it.  A model that has read a shared opening once need not read it again, so
each node but its first reading saves the length of its last turn.

Every task keeps z-fast tries (:class:`ZFastTrie`) of its conversations, one for each
batch of bounded size, and expands them to one row per node.  Such rows are sums and
minima, so those of equal nodes add up in any order, and an opening that all conversations share costs
one row per batch.  No text is shuffled: a turn travels as a digest and a length.

The tries are built twice.  The first pass finds, for every conversation, the turn from which
on no earlier conversation has read the same.  With that known, savings and
leaves are sums over a node's members too, and the second pass needs no walk down the tree.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

BATCH_TURNS = 200_000
ROOT = bytes(16)


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the highest power of two divides."""
    return high & (-1 << (low ^ high).bit_length() - 1)


class Node:
    """A branching point or end of conversations, with the edge above it.

    ``keys`` and ``sizes`` are those of a conversation that runs through it; the edge
    holds its turns ``top + 1`` to ``end``.
    """

    __slots__ = "keys", "sizes", "top", "end", "parent", "children", "conv_id", "n", "leaves", "new_from", "deepest", "saved"

    def __init__(self, keys: list[bytes], sizes: list[int], top: int, end: int, parent: "Node | None"):
        self.keys, self.sizes, self.top, self.end, self.parent = keys, sizes, top, end, parent
        self.children: dict[bytes, Node] = {}
        self.conv_id = self.new_from = float("inf")
        self.n = self.leaves = self.deepest = self.saved = 0

    def add(self, conv_id: int, n: int, leaves: int, new_from: int, deepest: int, saved: int) -> None:
        self.conv_id, self.new_from = min(self.conv_id, conv_id), min(self.new_from, new_from)
        self.deepest, self.n = max(self.deepest, deepest), self.n + n
        self.leaves, self.saved = self.leaves + leaves, self.saved + saved


class ZFastTrie:
    """A compacted trie whose nodes are hashed by one prefix each, the handle.

    A conversation is the list of its prefixes' digests, the empty one first.  A node's handle is
    the prefix at the two-fattest depth of its edge, so a binary search over depths,
    one look-up a step, finds where a conversation leaves the trie.
    """

    def __init__(self):
        self.root = Node([ROOT], [0], -1, 0, None)
        self.handles: dict[bytes, Node] = {}
        self.nodes = [self.root]

    def exit_node(self, keys: list[bytes]) -> Node:
        """The node on whose edge, or at whose end, a conversation leaves the trie."""
        node, low, high = self.root, 0, len(keys) - 1
        while low < high:
            depth = two_fattest(low, high)
            found = self.handles.get(keys[depth])
            if found is None:
                high = depth - 1
            elif found.end < len(keys) and found.keys[found.end] == keys[found.end]:
                node, low = found, found.end
            else:
                return found
        return node.children.get(keys[node.end + 1], node) if node.end + 1 < len(keys) else node

    def _hang(self, node: Node, parent: Node) -> None:
        node.parent, node.top = parent, parent.end
        parent.children[node.keys[node.top + 1]] = node
        self.handles[node.keys[two_fattest(node.top, node.end)]] = node

    def _new(self, keys: list[bytes], sizes: list[int], end: int, parent: Node) -> Node:
        self.nodes.append(node := Node(keys, sizes, parent.end, end, parent))
        self._hang(node, parent)
        return node

    def insert(self, keys: list[bytes], sizes: list[int]) -> Node:
        """The node at which a conversation ends, made if need be."""
        node, last = self.exit_node(keys), len(keys) - 1
        shared = range(max(node.top, 0), min(node.end, last) + 1)
        depth = shared[bisect_left(shared, True, key=lambda d: node.keys[d] != keys[d]) - 1]
        if depth < node.end:  # cut the edge in two
            del self.handles[node.keys[two_fattest(node.top, node.end)]]
            upper = self._new(node.keys, node.sizes, depth, node.parent)
            self._hang(node, upper)
            node = upper
        return node if depth == last else self._new(keys, sizes, last, node)

    def expand(self) -> Iterator[tuple]:
        """One row per prefix, the deepest first: its digest, that of the prefix before it, its depth,
        and its members' smallest id, number, longest length, leaves and savings."""
        for node in sorted(self.nodes, key=lambda node: -node.end):
            saved = node.saved
            for depth in range(node.end, node.top, -1):
                saved += (node.n - (node.new_from <= depth)) * node.sizes[depth]
                yield (node.keys[depth], node.keys[depth - 1] if depth else None, depth, node.conv_id, node.n,
                       node.deepest, node.leaves, saved)
            if node.parent:
                node.parent.add(node.conv_id, node.n, node.leaves, node.new_from, node.deepest, saved)


def prefix_keys(digests: Column) -> Column:
    """``array<binary>``: a digest of the first 0, 1, 2, ... turns, from each turn's own."""
    @F.arrow_udf("array<binary>")
    def chained(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for turns in batch.to_pylist():
                rows.append(keys := [ROOT])
                for turn in turns:
                    keys.append(blake2b(keys[-1] + turn, digest_size=16).digest())
            yield pa.array(rows, pa.list_(pa.binary()))
    return chained(digests)


def _nodes(paths: DataFrame, batch_turns: int) -> DataFrame:
    """Every prefix of ``paths``, with its members' values put together."""
    names = "key", "parent", "depth", "conv_id", "n_convs", "deepest", "n_leaves", "saved"
    kinds = [pa.binary()] * 2 + [pa.int64()] * 6
    schema = pa.schema(list(zip(names, kinds)))

    def rows_of(trie: ZFastTrie) -> Iterator[pa.RecordBatch]:
        rows = list(trie.expand())
        for i in range(0, len(rows), 50_000):
            columns = zip(*rows[i:i + 50_000])
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], schema=schema)

    def expanded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, held = ZFastTrie(), 0
        for batch in batches:
            for conv_id, keys, sizes, new_from, leaf in zip(*(c.to_pylist() for c in batch.columns)):
                trie.insert(keys, sizes).add(conv_id, 1, leaf, new_from, len(keys) - 1, 0)
                held += len(keys)
                if held >= batch_turns:
                    yield from rows_of(trie)
                    trie, held = ZFastTrie(), 0
        if held:
            yield from rows_of(trie)

    local = paths.select("conv_id", "keys", "sizes", "new_from", "leaf").mapInArrow(
        expanded, "key binary, parent binary, " + ", ".join(f"{name} long" for name in names[2:]))
    return local.groupBy("key", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("deepest").alias("deepest"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_leaves", "saved")])


def _end_digests(paths: DataFrame) -> DataFrame:
    """``(key, ends_sha256)``: SHA-256 of the ascending, comma-joined ids of the conversations that end at a node.

    The ids pass by in order, so a node at which very many end takes time but no memory.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = state = None
        for batch in batches:
            done = []
            for key, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key == last:
                    state.update(b",%d" % conv_id)
                else:
                    if state:
                        done.append((last, state.hexdigest()))
                    last, state = key, sha256(b"%d" % conv_id)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["key", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([state.hexdigest()])], ["key", "ends_sha256"])

    ends = paths.select(F.element_at("keys", -1).alias("key"), "conv_id")
    return ends.repartition("key").sortWithinPartitions("key", "conv_id") \
        .mapInArrow(hashed, "key binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame, batch_turns: int = BATCH_TURNS) -> DataFrame:
    """Every node of the trie of ``conversations`` (``conv_id``, ``turns array<struct<role, text>>``).

    Returns ``conv_id`` (the smallest member) and ``depth``, which name the node;
    ``parent_conv_id``; ``n_convs``, ``n_children`` and ``n_leaves`` (childless nodes in the
    subtree, itself included); ``saved_tokens``, the bytes of turns in the subtree that an earlier
    conversation has read already; and ``ends_sha256``, of the ids of the conversations
    that end there.

    A NULL role or text is empty, and a conversation with NULL or no turns ends at the root.  Rows
    without a ``conv_id`` are left out; of rows that share one, a single one counts.
    Other columns are ignored.  An empty table gives no nodes, not even the root.
    """
    text = lambda turn, name: F.coalesce(turn[name], F.lit(""))
    turns = F.coalesce("turns", F.expr("array()").cast(conversations.schema["turns"].dataType))
    steps = F.transform(turns, lambda t: F.struct(
        # The role's length keeps "ab" + "c" apart from "a" + "bc".
        F.unhex(F.md5(F.concat_ws(":", F.length(text(t, "role")), text(t, "role"), text(t, "text")))).alias("digest"),
        F.octet_length(text(t, "text")).cast("long").alias("size")))
    single = conversations.where(F.col("conv_id").isNotNull()) \
        .select(F.col("conv_id").cast("long").alias("conv_id"), steps.alias("steps")) \
        .groupBy("conv_id").agg(F.max("steps").alias("steps"))
    paths = materialize(single.select(
        "conv_id", prefix_keys(F.col("steps.digest")).alias("keys"),
        F.concat(F.array(F.lit(0).cast("long")), F.col("steps.size")).alias("sizes")), "conversation-paths")

    first = _nodes(paths.withColumns({"new_from": F.lit(0), "leaf": F.lit(0)}), batch_turns)
    own = first.groupBy("conv_id").agg(
        F.min("depth").alias("new_from"), F.max((F.col("deepest") == F.col("depth")).cast("int")).alias("leaf"))
    known = paths.join(own, "conv_id", "left").withColumns({
        "new_from": F.coalesce("new_from", F.size("keys")), "leaf": F.coalesce("leaf", F.lit(0))})
    nodes = materialize(_nodes(known, batch_turns), "conversation-nodes")

    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("key")) \
        .agg(F.count(F.lit(1)).alias("n_children"))
    return nodes.join(parents, "parent", "left").join(children, "key", "left").join(_end_digests(paths), "key", "left") \
        .select("conv_id", "depth", "parent_conv_id", "n_convs",
                F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                F.col("saved").alias("saved_tokens"),
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
