"""The prefix tree of conversations: which openings they share, and what sharing saves.

Each turn becomes a digest, each conversation the sequence of its turns' digests.
Sequences are dealt out in ranges, so conversations with the same opening lie next
to each other. A task numbers its turns, sorts its sequences as rows of a padded
matrix and finds where a row leaves the path of the row before: there new nodes
start. Nodes at the edges of a range may go on in the next one. Only these are put
together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from complaintlake.llm.storage import stored
from complaintlake.operators.keys import fits_broadcast

# A task holds the digests of about so many conversations.
ROWS_PER_RANGE = 200_000

# Columns of the matrix at a time; longer conversations take further passes on their own.
WIDTH = 32

DIGEST = 16

SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]

NODES = pa.schema(
    [("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64())]
    + [(c, pa.int64()) for c in SUMS]
    + [("ends_sha256", pa.string()), ("node", pa.binary()), ("parent", pa.binary()), ("first_end", pa.int64()), ("ends", pa.string())]
    + [("first", pa.binary()), ("last", pa.binary()), ("sizes", pa.list_(pa.int64()))]
)
NODES_SQL = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
    "node binary, parent binary, first_end long, ends string, first binary, last binary, sizes array<long>"
)


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation, with its turns' roles and texts in order.

    Turns are ordered by their number, those without one first, then by role and
    text. A null role or text is empty; turns without a conversation are left out.
    """
    numbered = F.struct(
        F.col("turn").isNotNull().alias("numbered"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(numbered)).alias("turns"))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def sort_sequences(ids: np.ndarray, first: np.ndarray, length: np.ndarray, conv: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorts sequences of turn ids, shorter ones before their continuations and equal ones by ``conv``.

    Returns the order and how many leading turns each sequence shares with the one before it (-1 for the first).
    """
    order = np.lexsort((conv, length > 0))
    shared = np.zeros(len(order), np.int64)
    leaves_path = np.zeros(len(order), bool)
    for start in range(0, int(length.max(initial=0)), WIDTH):
        at = np.flatnonzero(length[order] > start)
        rows = order[at]
        group = np.cumsum(leaves_path)[at]
        column = np.arange(start, start + WIDTH)
        matrix = np.where(column < length[rows, None], ids[np.minimum(first[rows, None] + column, len(ids) - 1)] + 1, 0)
        by = np.lexsort((length[rows] > start + WIDTH, *matrix.T[::-1], group))
        order[at] = rows = rows[by]
        matrix = matrix[by]
        changed = np.logical_or.accumulate(matrix[1:] != matrix[:-1], axis=1)
        same_path = group[1:] == group[:-1]
        common = np.minimum(start + WIDTH - changed.sum(axis=1), np.minimum(length[rows[1:]], length[rows[:-1]]))
        shared[at[1:][same_path]] = common[same_path]
        leaves_path[at[1:]] |= changed[:, -1]
    shared[:1] = -1
    return order, shared


def path_keys(turns: bytes, depth: int) -> list[bytes]:
    """Digests that name the nodes from the root down to ``depth`` on a sequence's path."""
    so_far = hashlib.md5(b"")
    keys = [so_far.digest()]
    for i in range(depth):
        so_far.update(turns[DIGEST * i : DIGEST * (i + 1)])
        keys.append(so_far.digest())
    return keys


def range_nodes(conv: np.ndarray, turns: list[bytes], sizes: np.ndarray) -> Iterator[dict]:
    """The nodes of one range of sequences, level by level, as columns of NODES; last the range's own edges.

    ``turns`` holds each conversation's digests, ``sizes`` the characters of all turns.
    """
    length = np.array([len(t) // DIGEST for t in turns])
    first = np.cumsum(length) - length
    _, ids = np.unique(np.frombuffer(b"".join(turns), f"S{DIGEST}"), return_inverse=True)
    order, shared = sort_sequences(ids, first, length, conv)
    conv, length, first = conv[order], length[order], first[order]
    before = np.concatenate([[0], np.cumsum(sizes)])
    leaf = np.append(shared[1:] < length[:-1], True)
    head, tail = turns[order[0]], turns[order[-1]]
    head_keys, tail_keys = path_keys(head, length[0]), path_keys(tail, length[-1])

    at = np.arange(len(order))
    above, above_conv, above_keys = np.zeros(0, int), np.zeros(0, np.int64), []
    for depth in range(int(length.max()) + 1):
        at = at[length[at] >= depth]
        starts = np.flatnonzero(shared[at] < depth)
        top = at[starts]
        ended = length[at] == depth
        n_ended = np.add.reduceat(ended.astype(np.int64), starts)
        again = shared[at] >= depth
        saved = np.where(again, before[first[at] + np.maximum(shared[at], 0)] - before[first[at] + max(depth - 1, 0)], 0)
        keys: list[bytes | None] = [None] * len(starts)
        if at[-1] == len(order) - 1:
            keys[-1] = tail_keys[depth]
        if at[0] == 0:
            keys[0] = head_keys[depth]
        least = np.minimum.reduceat(conv[at], starts)
        up = np.searchsorted(above, top, side="right") - 1
        ends = [",".join(map(str, conv[i : i + n].tolist())) for i, n in zip(top, n_ended)]
        yield {
            "conv_id": least,
            "depth": np.full(len(starts), depth),
            "parent_conv_id": above_conv[up] if depth else None,
            "n_convs": np.diff(np.append(starts, len(at))),
            "n_children": np.add.reduceat(((shared[at] <= depth) & ~ended).astype(np.int64), starts),
            "n_leaves": np.add.reduceat(leaf[at].astype(np.int64), starts),
            "saved_tokens": np.add.reduceat(saved, starts),
            "ends_sha256": [hashlib.sha256(e.encode()).hexdigest() if k is None else None for k, e in zip(keys, ends)],
            "node": keys,
            "parent": [above_keys[i] for i in up] if depth else None,
            "first_end": [int(conv[i]) if k and n else None for k, i, n in zip(keys, top, n_ended)],
            "ends": [e if k and n else None for k, e, n in zip(keys, ends, n_ended)],
        }
        above, above_conv, above_keys = top, least, keys
    yield {"conv_id": conv[:1], "first": [head], "last": [tail], "sizes": [sizes[first[0] : first[0] + length[0]]]}


def as_batch(columns: dict) -> pa.RecordBatch:
    n = len(columns["conv_id"])
    return pa.RecordBatch.from_arrays([pa.nulls(n, f.type) if columns.get(f.name) is None else pa.array(columns[f.name], f.type) for f in NODES], schema=NODES)


def nodes_of_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    whole = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
    if whole:
        sizes = np.concatenate([c.flatten().to_numpy() for c in whole["sizes"].chunks])
        for columns in range_nodes(whole["conv_id"].to_numpy(), whole["turns"].to_pylist(), sizes):
            yield as_batch(columns)


def corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a range miscounts because it doesn't see the last sequence of the range before it.

    Its first sequence shares nodes with that one: they don't start there, their turns are saved once more,
    and the earlier sequence is no leaf if the later one repeats or continues it.
    """
    for batch in batches:
        for row in batch.to_pylist():
            first, previous = row["first"], row["previous"]
            most = min(len(first), len(previous)) // DIGEST
            shared = next((i for i in range(most) if first[DIGEST * i : DIGEST * (i + 1)] != previous[DIGEST * i : DIGEST * (i + 1)]), most)
            before = np.concatenate([[0], np.cumsum(row["sizes"][:shared], dtype=np.int64)])
            depth = np.arange(shared + 1)
            yield as_batch(
                {
                    "conv_id": [None] * (shared + 1),
                    "depth": depth,
                    "n_convs": np.zeros(shared + 1, int),
                    "n_children": -(depth < shared).astype(int),
                    "n_leaves": np.full(shared + 1, -int(shared == len(previous) // DIGEST)),
                    "saved_tokens": before[shared] - before[np.maximum(depth - 1, 0)],
                    "node": path_keys(first, shared),
                }
            )


def digests_of_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the lists of each node, which come in order, without holding more than one."""
    lists = (row for batch in batches for row in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()))
    for node, parts in groupby(lists, itemgetter(0)):
        digest = hashlib.sha256(next(parts)[1].encode())
        for _, ends in parts:
            digest.update(b"," + ends.encode())
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """The nodes of the prefix tree of ``conversations`` (``conv_id`` and ``turns``, as ``gather_turns`` makes them).

    A node is a distinct sequence of first turns, compared by role and text; its members are the
    conversations that start with it. The root is the empty sequence, so conversations without
    turns are its members too. Returns for each node ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id`` (the parent's), ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes
    without children in its subtree), ``saved_tokens`` (over its subtree: characters of each node's
    last turn, for all members but one) and ``ends_sha256`` (digest of the ids of the members that
    end there, ascending, joined by commas).

    Null roles, texts and turns count as empty. Rows without an id are left out; rows that share an id
    each count. Without conversations there is no node. Other columns are ignored.
    """
    part = lambda turn, name: F.coalesce(turn[name], F.lit(""))
    digest = lambda turn: F.md5(F.concat(F.char_length(part(turn, "role")).cast("string"), F.lit(":"), part(turn, "role"), part(turn, "text")))
    turns = F.coalesce("turns", F.array())
    sequences = stored(
        conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id"),
            F.unhex(F.array_join(F.transform(turns, digest), "")).alias("turns"),
            F.transform(turns, lambda t: F.char_length(part(t, "text")).cast("long")).alias("sizes"),
        ),
        "conversation-digests",
    )
    ranges = sequences.count() // ROWS_PER_RANGE + 1
    # The id deals many copies of one conversation to several ranges.
    made = stored(sequences.repartitionByRange(ranges, "turns", "conv_id").mapInArrow(nodes_of_ranges, NODES_SQL), "conversation-nodes")

    # One row per range: its first sequence beside the last one of the range before.
    previous = F.lag("last").over(Window.orderBy("first", "conv_id")).alias("previous")
    seams = made.where("first is not null").select("first", "sizes", previous).where("previous is not null")
    nodes = made.where("first is null").drop("first", "last", "sizes")
    edge = nodes.where("node is not null")
    seen = edge.unionByName(seams.mapInArrow(corrections, NODES_SQL).select(edge.columns))
    merged = seen.groupBy("node", "depth").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in SUMS], F.max("parent").alias("parent"))
    lists = edge.where("ends is not null").select("node", "first_end", "ends").repartition("node").sortWithinPartitions("node", "first_end")
    ended = lists.select("node", "ends").mapInArrow(digests_of_ends, "node binary, ends_sha256 string")
    merged = stored(merged.join(ended, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))), "conversation-edges")

    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]
    inner = nodes.where("node is null")
    known = inner.where("parent is null").select(columns)
    # A node above is at the edge of a range itself: at most two for each range and depth.
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    above = F.broadcast(above) if fits_broadcast(above) else above
    below = inner.where("parent is not null").drop("parent_conv_id", "node", "first_end", "ends").unionByName(merged.drop("node"))
    return known.unionByName(below.join(above, "parent", "left").select(columns))
