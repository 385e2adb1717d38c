"""The trie of conversation prefixes: what conversations have in common from their start.

A node stands for a distinct sequence of first turns, and the conversations that
start with it are its members. Chat corpora repeat system prompts, templates and
whole dialogues; the trie shows where they branch off and how much text is stored
again.

A prefix is named by 128 bits: a polynomial over the digests of its turns. Such
sums can be continued from any place, so a conversation of any length is spread
over range partitions, and each partition only needs the totals of the one before.

Most prefixes have a single member. A count-min sketch over all prefix names,
with counters that stop at two, finds them: an estimate of one proves that no
other conversation has the prefix. These nodes are written where they are, and
only the others are shuffled and grouped exactly. The sketch grows with the number
of turns up to ``MOST_CELLS``. Beyond that it screens out less, so more rows are
shuffled, with the same result.

Subtrees need no walk through the tree. A conversation *adds* the nodes of which it
is the smallest member, and these are its prefixes from some depth on. The text
before that depth is what it shares with smaller conversations. A node's sums are
then sums over its members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm.text import mix
from tablework.runtime import freeze

BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
SKETCH_ROWS = 2
LEAST_CELLS, MOST_CELLS = 1 << 16, 1 << 26
IDS_PER_LIST = 4096

PREFIX = "conv_id long, depth long, a long, b long, parent_a long, parent_b long, before long, size long, last boolean"
NODE = ["depth", "a", "b"]


def turn_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, a, b, size``: every turn's digest and its length in code points.

    ``turns`` has ``conv_id, turn, role, text``. A missing role or text counts as an
    empty one. Turns without ``conv_id`` belong to no conversation and are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), text, role).alias("b"),
        F.char_length(text).cast("long").alias("size"),
    )


def _power(base: int, exponent: np.ndarray) -> np.ndarray:
    """``base ** exponent`` modulo 2**64."""
    out = np.ones(len(exponent), np.uint64)
    left = exponent.astype(np.uint64)
    while left.any():
        out = np.where(left & np.uint64(1), out * np.uint64(base), out)
        base, left = base * base % (1 << 64), left >> np.uint64(1)
    return out


def _columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch.column(name).to_numpy(zero_copy_only=False) for name in names]


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prefix names of sorted turns, counted from where each conversation starts in this partition."""
    part = TaskContext.get().partitionId()
    before: tuple = (None, 0, np.uint64(0), np.uint64(0), 0)  # conversation, turns, names and length so far
    filled = (batch for batch in batches if batch.num_rows)
    held = next(filled, None)
    for following in chain(filled, [None]):
        if held is None:
            return
        conv, size = _columns(held, "conv_id", "size")
        place = np.arange(len(conv))
        new = np.ones(len(conv), bool)
        new[1:] = conv[1:] != conv[:-1]
        last = np.append(new[1:], following is None or following.column("conv_id")[0].as_py() != conv[-1])
        new[0] = conv[0] != before[0]
        first = np.maximum.accumulate(np.where(new, place, -1))
        goes_on, first = first < 0, np.maximum(first, 0)
        depth = place - first + 1 + np.where(goes_on, before[1], 0)

        def summed(values: np.ndarray, so_far) -> np.ndarray:
            total = np.cumsum(values, dtype=values.dtype)
            return total - (total - values)[first] + np.where(goes_on, so_far, values.dtype.type(0))

        names, parents = [], []
        for lane, base, so_far in zip(("a", "b"), BASES, before[2:4]):
            term = held.column(lane).to_numpy(zero_copy_only=False).view(np.uint64) * _power(base, depth)
            names.append(summed(term, so_far))
            parents.append(names[-1] - term)
        length = summed(size, np.int64(before[4]))
        before = (conv[-1], depth[-1], names[0][-1], names[1][-1], length[-1])
        arrays = [conv, depth, *(x.view(np.int64) for x in (*names, *parents)), length - size, size, last, np.full(len(conv), part)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], ["conv_id", "depth", "a", "b", "parent_a", "parent_b", "before", "size", "last", "part"])
        held = following


class Seams:
    """What conversations that cross partitions bring along; one entry per partition."""

    def __init__(self, parts: list):
        """``parts``: per partition, in order, its first conversation and the totals of its last one."""
        size = max((p.part for p in parts), default=-1) + 1
        self.crosses, self.goes_on = np.zeros(size, bool), np.zeros(size, bool)
        self.conv, self.depth, self.length = (np.zeros(size, np.int64) for _ in range(3))
        self.names = np.zeros((2, size), np.uint64)
        open_conv, depth, names, length, previous = None, 0, [0, 0], 0, None
        for p in parts:
            if p.first == open_conv:
                self.crosses[p.part], self.goes_on[previous] = True, True
                self.conv[p.part], self.depth[p.part], self.length[p.part] = open_conv, depth, length
                self.names[:, p.part] = names
            end, carried = p.end, p.end.conv_id == open_conv
            own = [end.a % (1 << 64), end.b % (1 << 64)]
            if carried:
                own = [(old + pow(base, depth, 1 << 64) * x) % (1 << 64) for old, base, x in zip(names, BASES, own)]
            names = own
            depth, length = end.depth + carried * depth, end.length + carried * length
            open_conv, previous = end.conv_id, p.part
        self.last_conv = {p.part: p.end.conv_id for p in parts}

    def apply(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        """The columns of ``PREFIX``, counted from each conversation's first turn."""
        part, conv, depth, before, size, last = _columns(batch, "part", "conv_id", "depth", "before", "size", "last")
        on = self.crosses[part] & (self.conv[part] == conv)
        out = []
        for k, name in enumerate(("a", "b", "parent_a", "parent_b")):
            value, base = batch.column(name).to_numpy(zero_copy_only=False), BASES[k % 2]
            if on.any():
                value = value.copy()
                moved = self.names[k % 2][part[on]] + _power(base, self.depth[part[on]]) * value[on].view(np.uint64)
                value[on] = moved.view(np.int64)
            out.append(value)
        open_end = self.goes_on[part]
        if open_end.any():
            ends = np.array([self.last_conv.get(k, 0) for k in range(len(self.goes_on))])
            last = last & ~(open_end & (ends[part] == conv))
        return [conv, depth + np.where(on, self.depth[part], 0), *out, before + np.where(on, self.length[part], 0), size, last]


def _cells(a: np.ndarray, b: np.ndarray, cells: int) -> Iterator[np.ndarray]:
    """The counter of each prefix in every row of the sketch."""
    for k in range(1, SKETCH_ROWS + 1):
        yield (mix(a.view(np.uint64) + np.uint64(k) * b.view(np.uint64)) & np.uint64(cells - 1)).astype(np.int64)


def _sketch(seams: Seams, cells: int):
    """Two bits for each counter: reached one, reached two."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((SKETCH_ROWS, cells), np.uint8)
        for batch in batches:
            _, _, a, b, *_ = seams.apply(batch)
            for row, cell in zip(counts, _cells(a, b, cells)):
                cell, often = np.unique(cell, return_counts=True)
                row[cell] = np.minimum(row[cell] + np.minimum(often, 2), 2)
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(counts >= k).tobytes()], pa.binary()) for k in (1, 2)], ["once", "twice"])

    return sketch


def _add(one: tuple[bytes, bytes], other: tuple[bytes, bytes]) -> tuple[bytes, bytes]:
    """The sum of two sketches; a counter that both reached once has reached two."""
    (once, twice), (more_once, more_twice) = ([np.frombuffer(x, np.uint8) for x in s] for s in (one, other))
    return (once | more_once).tobytes(), (twice | more_twice | (once & more_once)).tobytes()


def _screened(seams: Seams, cells: int, sketch):
    """Adds whether a prefix, and the one before it, may have several members."""

    def screened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = np.frombuffer(sketch.value, np.uint8).reshape(SKETCH_ROWS, -1)

        def shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            out = np.ones(len(a), bool)
            for row, cell in zip(twice, _cells(a, b, cells)):
                out &= (row[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1
            return out

        for batch in batches:
            columns = seams.apply(batch)
            _, depth, a, b, parent_a, parent_b, *_ = columns
            columns += [shared(a, b), shared(parent_a, parent_b) | (depth == 1)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], [c.split()[0] for c in f"{PREFIX}, shared, parent_shared".split(", ")])

    return screened


def screened_prefixes(digests: DataFrame) -> DataFrame:
    """Every prefix of every conversation, with ``shared`` false where it provably has one member.

    Turns are taken in the order of ``turn``, missing ones first. Turns of one
    conversation with the same number follow in an order that their content fixes.
    """
    spark = digests.sparkSession
    order = ["conv_id", "turn", "a", "b", "__row"]
    rows = digests.withColumn("__row", F.monotonically_increasing_id())  # so that equal rows can be split as well
    stored = freeze(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "a", "b", "size")
        .mapInArrow(_prefixes, f"{PREFIX}, part long")
    )
    end = F.struct("conv_id", "depth", "a", "b", (F.col("before") + F.col("size")).alias("length"))
    parts = stored.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first"), F.max(F.when(F.col("last"), end)).alias("end"))
    parts = parts.orderBy("part").collect()
    seams, turns = Seams(parts), sum(p.n for p in parts)
    cells = min(max(LEAST_CELLS, 1 << (4 * turns).bit_length()), MOST_CELLS)
    twice = b"\0" * (SKETCH_ROWS * cells // 8)
    if turns:
        sketches = stored.mapInArrow(_sketch(seams, cells), "once binary, twice binary").rdd.map(lambda r: (bytes(r[0]), bytes(r[1])))
        twice = sketches.treeReduce(_add)[1]
    return freeze(
        stored.mapInArrow(_screened(seams, cells, spark.sparkContext.broadcast(twice)), f"{PREFIX}, shared boolean, parent_shared boolean")
    )


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node over its sorted lists of ids, read one after another."""
    node, digest, done = None, None, []
    for batch in batches:
        for *key, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if key == node:
                digest.update(b"," + ids.encode())
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], [*NODE, "ends_sha256"])
            done = []
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], [*NODE, "ends_sha256"])


def _end_digests(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of every node at which a conversation of ``ends`` ends.

    Ids are joined to lists of at most ``IDS_PER_LIST`` before they are shuffled, and
    a node's lists are streamed, so a dialogue copied without end needs no memory.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    lists = ends.groupBy(*NODE, F.floor(F.col("conv_id") / IDS_PER_LIST).alias("place")).agg(ids.alias("ids"))
    ordered = lists.repartition(*NODE).sortWithinPartitions(*NODE, "place").select(*NODE, "ids")
    return ordered.mapInArrow(_ends, "depth long, a long, b long, ends_sha256 string")


def trie_nodes(digests: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of the conversations in ``digests``, which ``turn_digests`` makes; see ``prefix_trie``."""
    prefixes = screened_prefixes(digests)
    begun = prefixes.where("depth = 1").select("conv_id")
    root = begun.withColumn("last", F.lit(False))
    if conversations is not None:
        all_ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        root = root.union(all_ids.join(begun, "conv_id", "left_anti").withColumn("last", F.lit(True)))
    zero = F.lit(0).cast("long")
    root = root.select("conv_id", *[zero.alias(c) for c in ("depth", "a", "b", "parent_a", "parent_b", "before", "size")], "last")
    grouped = freeze(prefixes.where("shared").select(*root.columns).union(root))

    # Where each conversation starts to add nodes: at a node of which it is the smallest member,
    # at its first prefix of its own, or not before its end.
    firsts = grouped.groupBy(*NODE).agg(
        F.min(F.struct("conv_id", "before")).alias("low"), (F.count(F.lit(1)) == F.count_if("last")).alias("leaf")
    )
    starts = (
        firsts.select("low.conv_id", "depth", "low.before", "leaf")
        .union(prefixes.where("not shared and parent_shared").select("conv_id", "depth", "before", F.lit(True)))
        .union(grouped.where("last").select("conv_id", F.col("depth") + 1, F.col("before") + F.col("size"), F.lit(False)))
    )
    adds = starts.groupBy("conv_id").agg(F.min(F.struct("depth", "before")).alias("adds"), F.max("leaf").alias("adds_leaf"))

    members = grouped.join(adds, "conv_id")
    nodes = freeze(
        members.groupBy(*NODE).agg(
            F.min(F.struct("conv_id", F.col("adds.depth").alias("adds_from"))).alias("low"),
            F.first("parent_a").alias("parent_a"),
            F.first("parent_b").alias("parent_b"),
            F.count(F.lit(1)).alias("n_convs"),
            F.count_if((~F.col("last")) & (F.col("adds.depth") <= F.col("depth") + 1)).alias("n_children"),
            F.count_if("adds_leaf").alias("n_leaves"),
            F.sum(F.greatest(F.col("adds.before") - F.col("before"), zero)).alias("saved_tokens"),
        )
    )
    ended = _end_digests(grouped.where("last").select(*NODE, "conv_id"))
    empty = F.sha2(F.lit(""), 256)
    several = nodes.join(ended, NODE, "left").select(
        "low.conv_id", "depth", "parent_a", "parent_b", ((F.col("low.adds_from") == F.col("depth")) & (F.col("depth") > 0)).alias("branches"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", empty).alias("ends_sha256"),
    )
    one = F.lit(1).cast("long")
    single = prefixes.where("not shared").select(
        "conv_id", "depth", "parent_a", "parent_b", F.col("parent_shared").alias("branches"),
        one.alias("n_convs"), F.when(F.col("last"), zero).otherwise(one).alias("n_children"), one.alias("n_leaves"), zero.alias("saved_tokens"),
        F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(empty).alias("ends_sha256"),
    )
    rows = several.union(single)
    out = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    # A conversation's nodes hang below each other. Only the first of them has to look up its parent.
    inner = rows.where("not branches").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("low.conv_id").alias("parent_conv_id"))
    branches = rows.where("branches").join(parents, ["depth", "parent_a", "parent_b"])
    return inner.select(*out).union(branches.select(*out))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text), from the empty one on.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    ``conversations`` may list every ``conv_id``, so that those without turns are
    members of the root too. Without any conversation there is no node.

    ``conv_id`` is the node's smallest member and ``depth`` its number of turns;
    together they name it. ``parent_conv_id`` is the parent's ``conv_id``, NULL for the
    root. ``n_convs`` counts members and ``n_children`` nodes one turn longer.
    ``n_leaves`` (nodes without children) and ``saved_tokens`` (code points that need not
    be stored again, as an earlier member has them) are sums over the node and all
    below it. ``ends_sha256`` is the SHA-256 of the ids of the members that end here,
    ascending and joined by commas.
    """
    return trie_nodes(turn_digests(turns), conversations)
