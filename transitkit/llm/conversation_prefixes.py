"""The prefix trie of conversations: which openings they share, and what it saves.

Conversations are sorted by their turns, so that those with a common opening are
neighbours.  An edge between two neighbours is as deep as the opening they
share.  Within a block of neighbours the edges are taken from the deepest up,
and a union-find merges what they connect; each merge makes a branching node, or
gives one more child to the node of that depth.

The openings of a block's first and last conversation may go on in other
blocks.  These nodes, two chains a block, stay open: they are merged by a key
of their turns once all blocks are done, and what two blocks both counted is
taken off again.  All others are final.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitkit.session import store

#: Bytes of a turn in a path: a digest of role and text, then the text's length.
TURN_BYTES = 20

#: Different paths, and their bytes, in one block, which has to fit in memory.
BLOCK_ROWS, BLOCK_BYTES = 50_000, 8 << 20

_NODES = ("conv_id bigint, depth bigint, parent_conv_id bigint, parent_key binary, n_convs bigint, n_children bigint, n_leaves bigint, "
          "carried bigint, kept bigint, ends string, key binary, block bigint, until bigint, last_bytes bigint, on_first boolean, "
          "on_last boolean, is_last boolean")


def paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, path``: each conversation's turns as one binary value, equal
    from the start as far as the turns are."""
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    turn = F.concat(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)), F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.struct(F.col("turn").isNotNull(), "turn", turn.alias("sign")).alias("at"))
    ids = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.lit(None).cast(rows.schema["at"].dataType).alias("at"))
    signs = F.transform(F.array_sort(F.collect_list("at")), lambda at: at["sign"])
    return rows.union(ids).groupBy("conv_id").agg(F.unhex(F.array_join(signs, "")).alias("path"))


def _id_lists(longest: int):
    """Rows by path and id to the joined ids of each path, ``longest`` at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, ids = None, []

        def listed() -> tuple:
            known = [i for i in ids if i is not None]
            return path, known[0] if known else None, len(ids), ",".join(map(str, known))

        for batch in batches:
            done = []
            for one, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if ids and (one != path or len(ids) == longest):
                    done.append(listed())
                    ids = []
                path = one
                ids.append(conv)
            if done:
                yield _lists_batch(done)
        if ids:
            yield _lists_batch([listed()])
    return run


def _lists_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64(), pa.string()))],
                                      names=["path", "first", "n", "ids"])


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common from the start."""
    most = min(len(a), len(b))
    if a[:most] == b[:most]:
        return most // TURN_BYTES
    at = 0
    while a[at:at + TURN_BYTES] == b[at:at + TURN_BYTES]:
        at += TURN_BYTES
    return at // TURN_BYTES


class _Node:
    """A branching node or the end of a conversation, with the members
    ``low`` to ``high`` of its block."""
    __slots__ = ("depth", "low", "high", "first", "n", "ends", "parent", "children", "leaves", "carried", "kept")

    def __init__(self, depth: int, at: int, first: int | None, n: int, ends: str | None):
        self.depth, self.low, self.high, self.first, self.n, self.ends = depth, at, at, first, n, ends
        self.parent: _Node | None = None
        self.children = self.leaves = 0
        self.carried = self.kept = 0  # bytes below this node: once per conversation, and once per node

    def adopt(self, child: _Node, until: list[int]) -> None:
        """Takes over the members below ``child``; ``until`` has the bytes up to each depth of its opening."""
        child.parent = self
        length = until[child.depth] - until[self.depth]
        self.children += 1
        self.leaves += child.leaves or 1
        self.carried += child.carried + child.n * length
        self.kept += child.kept + length


def _merged(sequences: list[tuple]) -> tuple[list[_Node], list[list[int]]]:
    """The nodes of a block of different paths in order, and each path's bytes by depth."""
    sizes = [list(accumulate((int.from_bytes(path[k - 4:k], "big") for k in range(TURN_BYTES, len(path) + 1, TURN_BYTES)), initial=0))
             for path, *_ in sequences]
    nodes = [_Node(len(path) // TURN_BYTES, i, first, n, ends) for i, (path, first, n, ends) in enumerate(sequences)]
    root = list(range(len(nodes)))  # union-find over neighbours
    top = nodes.copy()              # of each root: its component's uppermost node

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    edges = [shared_turns(sequences[i - 1][0], sequences[i][0]) for i in range(1, len(sequences))]
    for i in sorted(range(1, len(sequences)), key=lambda i: -edges[i - 1]):
        left, right, depth = find(i - 1), find(i), edges[i - 1]
        above, below = top[left], top[right]
        if above.depth > depth:  # else the left component ends at this very node
            branch = _Node(depth, above.low, above.first, above.n, None)
            branch.high = above.high
            branch.adopt(above, sizes[above.low])
            nodes.append(branch)
            above = branch
        above.adopt(below, sizes[below.low])
        above.high = below.high
        above.n += below.n
        above.first = min((c for c in (above.first, below.first) if c is not None), default=None)
        root[right], top[left] = left, above
    return nodes, sizes


def _keys(path: bytes) -> list[bytes]:
    """A key for every opening of a path, from the empty one on."""
    digest = hashlib.md5()
    keys = [digest.digest()]
    for k in range(0, len(path), TURN_BYTES):
        digest.update(path[k:k + TURN_BYTES])
        keys.append(digest.digest())
    return keys


def _block_rows(sequences: list[tuple], block: int) -> Iterator[tuple]:
    """Rows of all nodes of a block; those between branching nodes, too."""
    nodes, sizes = _merged(sequences)
    last = len(sequences) - 1
    keys = {0: _keys(sequences[0][0]), last: _keys(sequences[-1][0])}

    def key(node: _Node, depth: int) -> bytes | None:
        return keys[0][depth] if node.low == 0 else keys[last][depth] if node.high == last else None

    for node in nodes:
        until, above = sizes[node.low], node.parent
        for depth in range(above.depth + 1 if above else 0, node.depth + 1):
            upper = node if not above or depth > above.depth + 1 else above
            bottom = depth == node.depth
            own, before = key(node, depth), until[depth - 1] if depth else 0
            parent_key = key(upper, depth - 1) if depth else None
            length = until[node.depth] - before
            yield (node.first, depth, upper.first if depth and parent_key is None else None, parent_key, node.n,
                   node.children if bottom else 1, node.leaves or 1, node.carried + node.n * length, node.kept + length,
                   node.ends if bottom else None, own, *((block, until[depth], until[depth] - before, node.low == 0, node.high == last,
                                                         bottom and node.low == last) if own else (None,) * 6))


def _node_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"bigint": pa.int64(), "binary": pa.binary(), "string": pa.string(), "boolean": pa.bool_()}
    names, kinds = zip(*(c.split() for c in _NODES.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, types[k]) for c, k in zip(zip(*rows), kinds)], names=names)


def _forests(block_rows: int):
    """Id lists by path and first id to the nodes of blocks of ``block_rows`` paths."""
    def block_of(sequences: list[tuple], number: int) -> Iterator[pa.RecordBatch]:
        rows = _block_rows(sequences, number)
        while some := list(islice(rows, 10_000)):
            yield _node_batch(some)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = digest = first = None
        total = size = block = 0
        sequences: list[tuple] = []
        for batch in batches:
            for one, start, n, ids, partition in zip(*(c.to_pylist() for c in batch.columns)):
                if one != path:
                    if path is not None:
                        sequences.append((path, first, total, digest.hexdigest()))
                        size += len(path)
                        if len(sequences) >= block_rows or size >= BLOCK_BYTES:
                            yield from block_of(sequences, block)
                            sequences, size, block = [], 0, block + 1
                    path, digest, first, total = one, hashlib.sha256(), start, 0
                    block = max(block, partition << 32)
                elif first is None:
                    first = start
                else:
                    digest.update(b",")
                total += n
                digest.update(ids.encode())
        if path is not None:
            yield from block_of([*sequences, (path, first, total, digest.hexdigest())], block)
    return run


def _merge_open(parts: DataFrame) -> DataFrame:
    """One row for each open node from those of its blocks.

    Blocks are in the order of the paths.  A block shares with earlier ones the
    start of its first path, down to the deepest node that an earlier block has,
    and its last path is no leaf if a later block has that path's node."""
    seen = parts.groupBy("key").agg(F.min("block").alias("first_block"), F.max("block").alias("last_block"))
    known = parts.join(seen, "key").withColumn("again", F.col("block") > F.col("first_block"))
    edges = known.groupBy("block").agg(
        F.max(F.when(F.col("again") & F.col("on_first"), F.struct("depth", "until"))).alias("shared"),
        F.max(F.col("is_last") & (F.col("block") < F.col("last_block"))).alias("goes_on"))
    twice = F.when(F.col("again"), F.col("shared.until") - F.col("until") + F.col("last_bytes")).otherwise(0)
    return known.join(edges, "block").groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_key").alias("parent_key"), F.sum("n_convs").alias("n_convs"),
        F.sum(F.col("n_children") - (F.col("again") & (F.col("shared.depth") > F.col("depth"))).cast("int")).alias("n_children"),
        F.sum(F.col("n_leaves") - (F.col("on_last") & F.col("goes_on")).cast("int")).alias("n_leaves"),
        F.sum("carried").alias("carried"), F.sum(F.col("kept") - twice).alias("kept"), F.max("ends").alias("ends"))


def prefix_trie(turns: DataFrame, conversations: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per distinct opening: ``conv_id, depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens, ends_sha256``.

    ``turns`` needs ``conv_id`` (whole numbers), ``turn``, ``role`` and ``text``;
    ``conversations`` lists every ``conv_id``, with or without turns.  Other
    columns are ignored.  An opening is named by its smallest ``conv_id`` and its
    depth in turns; the empty one, at depth 0, is the root.  ``n_convs`` counts
    the conversations that begin so, ``n_leaves`` the nodes without children
    below and at it.  ``saved_tokens`` is what storing each node's last text once
    instead of once per conversation saves from there on down, in bytes of
    UTF-8.  ``ends_sha256`` is the digest of the ids that end there.

    Turns are taken by ``turn``, NULL first; those of equal number in a fixed
    order of their content.  NULL roles and texts are empty.  A NULL id is one
    conversation and is left out of digests.  Without conversations there are no
    nodes.  A path has 20 bytes a turn and has to fit in one value.
    ``block_rows`` bounds the paths, and the ids of one path, that a task holds.
    """
    lists = paths(turns, conversations).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id") \
        .select("path", "conv_id").mapInArrow(_id_lists(block_rows), "path binary, first bigint, n bigint, ids string")
    ranged = store(lists, "conversation_paths").repartitionByRange("path").sortWithinPartitions("path", F.asc_nulls_first("first"))
    nodes = store(ranged.select("path", "first", "n", "ids", F.spark_partition_id().cast("bigint").alias("partition"))
                  .mapInArrow(_forests(block_rows), _NODES), "conversation_nodes")
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "carried", "kept", "ends")
    is_open = F.col("key").isNotNull()
    merged = store(_merge_open(nodes.where(is_open)), "shared_openings")
    upper = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    inner = nodes.where(~is_open)
    below_open = merged.drop("key").unionByName(inner.where("parent_key IS NOT NULL").select("parent_key", *[c for c in columns if c != "parent_conv_id"]))
    every = inner.where("parent_key IS NULL").select(*columns).union(below_open.join(upper, "parent_key", "left").select(*columns))
    return every.select(*columns[:6], (F.col("carried") - F.col("kept")).alias("saved_tokens"),
                        F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
