"""The tree of conversation prefixes: which openings conversations share, and what sharing them saves.

Every prefix gets a 128-bit digest that adds up turn by turn, so a long conversation may be spread over
partitions.  Each node counts once, at its smallest conversation.  Shards of conversations put these
counts into arrays by node, add them up from the deepest nodes to the top, and are summed themselves.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.columns import record_batch
from quarry.llm.exchange import stored
from quarry.llm.wordhash import mix

#: Turns of one conversation that stay in one shard, and turns of a shard.
BAND, SHARD_TURNS = 4096, 200_000
_STEPS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_ALL = (1 << 64) - 1


@dataclass
class PrefixTree:
    """nodes: one row for each distinct prefix; ends: (node, conversation), the prefix that is all of a conversation."""

    nodes: DataFrame
    ends: DataFrame


class SlotTable:
    """Numbers from 0 on, without gaps, for distinct digests.

    A digest takes a place that no other one asks for; the rest try again in the next, smaller table.
    The digests are kept by slot, so a stranger is told from a member.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.levels: list[np.ndarray] = []
        left, taken = np.arange(len(a)), []
        while len(left):
            place = self._places(a[left], b[left], len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            self.levels.append(np.where(alone, np.cumsum(alone) - 1 + sum(map(len, taken)), -1))
            chosen = alone[place]
            taken.append(left[chosen][np.argsort(place[chosen])])
            left = left[~chosen]
        order = np.concatenate(taken) if taken else np.arange(0)
        self.a, self.b = a[order], b[order]

    @staticmethod
    def _places(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(a ^ mix(b + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each digest, or -1."""
        slots = np.full(len(a), -1)
        for i, ranks in enumerate(self.levels):
            open_ = np.flatnonzero(slots < 0)
            slots[open_] = ranks[self._places(a[open_], b[open_], i, len(ranks))]
        known = slots >= 0
        known[known] = (self.a[slots[known]] == a[known]) & (self.b[slots[known]] == b[known])
        return np.where(known, slots, -1)


def powers(base: int, exponents: np.ndarray) -> np.ndarray:
    """base to each exponent, modulo 2**64."""
    result, left = np.ones(len(exponents), np.uint64), exponents.astype(np.uint64)
    while left.any():
        result = np.where(left & np.uint64(1), result * np.uint64(base), result)
        left, base = left >> np.uint64(1), base * base & _ALL
    return result


def unsigned(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    return [batch.column(x).to_numpy().view(np.uint64) for x in names]


def digest_turns(turns: DataFrame) -> DataFrame:
    """(conv, depth, a, b, up_a, up_b, words) for turns with conv, turn, x, y (hashes) and words.

    a and b are the digest of the conversation up to this turn, up_a and up_b of that before it.
    """
    kind = turns.schema["conv"].dataType.simpleString()
    order = [F.col("conv").asc_nulls_first(), F.col("turn").asc_nulls_first(), "x", "y", "tie"]
    laid = turns.withColumn("tie", F.monotonically_increasing_id())
    laid = laid.repartitionByRange(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
    fields = f"part int,seq bigint,conv {kind},begun boolean,depth bigint,a bigint,b bigint,up_a bigint,up_b bigint,words bigint"

    def scan(batches):
        part, seq, last, state = TaskContext.get().partitionId(), 0, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("conv").dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
            changes = np.diff(ids, prepend=-1) != 0
            start = np.flatnonzero(changes)[np.cumsum(changes) - 1]
            depth = np.arange(len(ids)) - start + 1
            goes_on = (start == 0) & (state is not None and batch.column("conv")[0].as_py() == last)
            # The first conversation of a partition may have begun in an earlier one.
            begun = (start == 0) if state is None else goes_on & state[1]
            depth[goes_on] += state[0][0] if state else 0
            columns = []
            for i, values in enumerate(unsigned(batch, "x", "y")):
                term = mix(values) * powers(_STEPS[i], depth)
                total = np.cumsum(term, dtype=np.uint64)
                total -= (total - term)[start]
                total[goes_on] += np.uint64(state[0][1 + i] if state else 0)
                columns.append((total, total - term))
            (a, up_a), (b, up_b) = columns
            last, state = batch.column("conv")[-1].as_py(), ((int(depth[-1]), int(a[-1]), int(b[-1])), bool(begun[-1]))
            yield record_batch(fields, [np.full(len(ids), part, np.int32), seq + np.arange(len(ids)), batch.column("conv"), begun, depth,
                                        *(x.view(np.int64) for x in (a, b, up_a, up_b)), batch.column("words")])
            seq += len(ids)

    laid = stored(laid.mapInArrow(scan, fields), "turns")
    edges = laid.groupBy("part").agg(F.min(F.struct("seq", "conv")).alias("first"), F.max(F.struct("seq", "conv", "begun", "depth", "a", "b")).alias("last"))
    earlier: dict[int, tuple[int, int, int]] = {}
    before = None
    for r in sorted(edges.collect(), key=lambda r: r.part):
        if before and before[0] == r.first.conv:
            earlier[r.part] = before[1]
        state = (r.last.depth, r.last.a & _ALL, r.last.b & _ALL)
        if r.last.begun and r.part in earlier:
            depth, *sums = earlier[r.part]
            state = (depth + state[0], *((s + pow(step, depth, 1 << 64) * x) & _ALL for s, step, x in zip(sums, _STEPS, state[1:], strict=True)))
        before = (r.last.conv, state)
    fields = f"conv {kind},depth bigint,a bigint,b bigint,up_a bigint,up_b bigint,words bigint"

    def shift(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            begun, part = batch.column("begun").to_numpy(zero_copy_only=False), batch.column("part").to_numpy()
            depth, digests = batch.column("depth").to_numpy().copy(), [x.copy() for x in unsigned(batch, "a", "b", "up_a", "up_b")]
            for p in set(part[begun].tolist()) & earlier.keys():
                rows, (n, *sums) = begun & (part == p), earlier[p]
                depth[rows] += n
                for i, x in enumerate(digests):
                    x[rows] = np.uint64(sums[i % 2]) + np.uint64(pow(_STEPS[i % 2], n, 1 << 64)) * x[rows]
            yield record_batch(fields, [batch.column("conv"), depth, *(x.view(np.int64) for x in digests), batch.column("words")])

    return laid.mapInArrow(shift, fields)


def add_up(table: pa.Table, band: int) -> pa.Table:
    """What a shard's turns have at and below each of its nodes; the first turn of a band passes nothing on."""
    a, b, up_a, up_b = unsigned(table, "a", "b", "up_a", "up_b")
    depth = table.column("depth").to_numpy()
    own = np.unique(np.stack([a, b]), axis=1)
    slots = SlotTable(*own)
    slot, n = slots.find(a, b), own.shape[1]
    parent, level = np.full(n, -1), np.zeros(n, np.int64)
    parent[slot] = np.where(depth % band > 0, slots.find(up_a, up_b), -1)
    level[slot] = depth
    totals = np.zeros((2, n), np.int64)
    for total, name in zip(totals, ("leaves", "saved"), strict=True):
        np.add.at(total, slot, table.column(name).to_numpy())
    order = np.argsort(-level, kind="stable")
    for nodes in np.split(order, np.flatnonzero(np.diff(level[order])) + 1):
        nodes = nodes[parent[nodes] >= 0]
        for total in totals:
            np.add.at(total, parent[nodes], total[nodes])
    return pa.Table.from_batches([record_batch("a bigint,b bigint,leaves bigint,saved bigint", [slots.a.view(np.int64), slots.b.view(np.int64), *totals])])


def carried_bands(turns: DataFrame, values: DataFrame) -> DataFrame:
    """For conversations of several bands: what the later bands have, to be counted at the last turn of each band."""
    band = F.expr(f"depth div {BAND}").alias("band")
    long = turns.where(F.col("depth") >= BAND).select(F.col("conv").alias("long")).distinct()
    bands = turns.join(long, F.col("conv").eqNullSafe(F.col("long")), "left_semi").select("conv", band).distinct()
    sums = values.select(F.col("conv").alias("at"), band.alias("of"), "leaves", "saved").groupBy("at", "of").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    later = Window.partitionBy("conv").orderBy(F.col("band").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (bands.join(sums, F.col("conv").eqNullSafe(F.col("at")) & (F.col("band") == F.col("of")), "left")
            .select("conv", ((F.col("band") + 1) * BAND - 1).alias("depth"), F.sum("leaves").over(later).alias("leaves"), F.sum("saved").over(later).alias("saved"))
            .where("leaves is not null"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id", order_column: str = "turn") -> PrefixTree:
    """The tree of all prefixes of conversations, over their role and text; null counts as empty.

    Turns are in the order of order_column, null first; turns that are equal there are in a fixed order
    by their content.  `conversations` adds ids without any turn.  A node has: the smallest id of its
    conversations, depth, the parent's id (null for the root), n_convs (conversations that begin like
    this), n_children, n_leaves (nodes without children at or below it) and saved_tokens, the words that
    need no further reading if every shared turn at or below it is read once.  `node` names it in `ends`.
    """
    role, text = (F.coalesce(x, F.lit("")) for x in ("role", "text"))
    hashed = turns.select(turns[id_column].alias("conv"), turns[order_column].alias("turn"), F.xxhash64(role, text).alias("x"),
                          F.xxhash64(text, role).alias("y"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    digests = digest_turns(hashed)
    ids = turns.select(turns[id_column].alias("conv"))
    ids = (ids.union(conversations.select(id_column)) if conversations is not None else ids).distinct()
    zero = F.lit(0).cast("long")
    rows = digests.union(ids.select("conv", *[zero] * 6))
    nodes = (rows.groupBy("a", "b").agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs"), *(F.max(x).alias(x) for x in ("depth", "up_a", "up_b", "words"))))
    nodes = stored(nodes, "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, ["a", "b"], "left").fillna(0, ["n_children"]), "nodes")
    values = nodes.select("conv", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    if not digests.where(F.col("depth") >= BAND).isEmpty():
        values = values.union(carried_bands(digests, values)).groupBy("conv", "depth").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    shards = max(1, math.ceil(rows.count() / SHARD_TURNS))
    placed = values.select(F.col("conv").alias("at"), F.col("depth").alias("level"), "leaves", "saved")
    dealt = (rows.join(placed, F.col("conv").eqNullSafe(F.col("at")) & (F.col("depth") == F.col("level")), "left").fillna(0, ["leaves", "saved"])
             .select("depth", "a", "b", "up_a", "up_b", "leaves", "saved", F.pmod(F.xxhash64("conv", F.expr(f"depth div {BAND}")), F.lit(shards)).alias("shard")))
    band = BAND
    totals = (dealt.groupBy("shard").applyInArrow(lambda table: add_up(table, band), "a bigint, b bigint, leaves bigint, saved bigint")
              .groupBy("a", "b").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))
    above = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv").alias(f"parent_{id_column}"), F.lit(True).alias("has_child"))
    name = F.concat_ws(":", "a", "b").alias("node")
    tree = (nodes.join(totals, ["a", "b"]).join(above, ["up_a", "up_b"], "left")
            .select(F.col("conv").alias(id_column), "depth", F.when(F.col("depth") > 0, F.col(f"parent_{id_column}")).alias(f"parent_{id_column}"),
                    "n_convs", "n_children", "n_leaves", "saved_tokens", name))
    ends = rows.groupBy("conv").agg(F.max(F.struct("depth", "a", "b")).alias("last")).select(
        F.concat_ws(":", "last.a", "last.b").alias("node"), F.col("conv").alias(id_column))
    return PrefixTree(tree, ends)
