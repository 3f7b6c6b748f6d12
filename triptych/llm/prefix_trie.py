"""The trie of conversations: every distinct run of first turns, with who shares it.

Conversations that begin alike can be stored, scored or cached once for their
common turns. A node of the trie is a distinct sequence of first turns; the root
has none. Turns travel as hashes, never as text: a conversation's first d turns
have a 128-bit digest, kept as two columns.

Most prefixes belong to one conversation only. A count-min sketch over all
digests tells: it never counts too few, so an estimate of one proves that a prefix
occurs once. The nodes below such a prefix are emitted where they are; only
prefixes that may be shared, and the first one after them, are shuffled and
grouped exactly.

The smallest member of a node stands for it. The depth from which a conversation
stands for its own nodes also tells what it repeats of smaller ones: all turns
before. So sizes of subtrees are plain sums over members, without a walk through
the levels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triptych.llm import bitmaps
from triptych.session import cut_lineage

# Cells of each of the sketch's two rows: four for each prefix, at most this many, which
# makes 64 MB in all. A fuller sketch proves fewer prefixes single, and more are grouped.
MAX_CELLS = 1 << 28
CELLS_PER_PREFIX = 4
# Turns of one conversation that are put in order together; longer ones are spread over tasks.
TURNS_TOGETHER_BITS = 12
_FLUSH = 1 << 20


class PrefixTrie(NamedTuple):
    """``nodes`` has a row per node, ``ends`` a row per conversation with the node it ends at.

    Columns ``node_1, node_2`` identify a node in both.
    """

    nodes: DataFrame
    ends: DataFrame


def _running(
    turns: DataFrame, order: list[Column], totals: dict[str, Column], total: Callable, join: Callable
) -> DataFrame:
    """``turns`` with running totals over each conversation (``name``) and whole ones (``name_all``).

    Totals are taken within blocks of turns first, so that one endless
    conversation is spread over many tasks.
    """
    block = ["conv_id", "block"]
    so_far = Window.partitionBy(*block).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.groupBy(*block).agg(*[total(c).alias(name) for name, c in totals.items()])
    blocks = blocks.select(
        *block,
        *[F.coalesce(total(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in totals],
        *[total(name).over(whole).alias(f"{name}_all") for name in totals],
    )
    inner = turns.select("*", *[total(c).over(so_far).alias(f"{name}_here") for name, c in totals.items()])
    return (
        inner.join(blocks, block)
        .withColumns({name: join(F.col(f"{name}_here"), F.col(f"{name}_before")) for name in totals})
        .drop(*[f"{name}_{part}" for name in totals for part in ("here", "before")])
    )


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every conversation's prefixes: depth, digest, the digest one turn shorter, and lengths."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.col("turn").cast("bigint")
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        turn.alias("turn"),
        F.coalesce(F.shiftright(turn, TURNS_TOGETHER_BITS), F.lit(-1 << 60)).alias("block"),
        role.alias("role"),
        *[F.xxhash64(F.lit(i), role, text).alias(f"turn_{i}") for i in (1, 2)],
        F.char_length(text).cast("bigint").alias("length"),
    )
    order = [F.asc_nulls_first("turn"), F.col("role"), F.col("turn_1"), F.col("turn_2")]
    placed = _running(rows, order, {"depth": F.lit(1), "chars": F.col("length")}, F.sum, lambda a, b: a + b)
    # The exclusive or of turns, each hashed with its place, is the digest of their sequence.
    placed = placed.withColumns({f"own_{i}": F.xxhash64(f"turn_{i}", "depth") for i in (1, 2)})
    digests = {f"node_{i}": F.col(f"own_{i}") for i in (1, 2)}
    found = _running(placed, [F.col("depth")], digests, F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    return found.select(
        "conv_id",
        "depth",
        "depth_all",
        (F.col("chars") - F.col("length")).alias("chars_before"),
        "chars_all",
        "node_1",
        "node_2",
        *[F.col(f"node_{i}").bitwiseXOR(F.col(f"own_{i}")).alias(f"up_{i}") for i in (1, 2)],
    )


def _may_be_shared(prefixes: DataFrame) -> Callable[[str, str], Column]:
    """A test of digests that fails only for prefixes of one conversation."""
    size = bitmaps.size_for(prefixes.count(), CELLS_PER_PREFIX, MAX_CELLS)

    def cells(one: np.ndarray, two: np.ndarray) -> list[np.ndarray]:
        return [bitmaps.cells_of(x.view(np.uint64), size, row) for row, x in enumerate((one, two))]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held += cells(batch.column("node_1").to_numpy(), batch.column("node_2").to_numpy())
            n += batch.num_rows
            if n >= _FLUSH:
                yield bitmaps.sent_cells(np.concatenate(held), 2)
                held, n = [], 0
        if held:
            yield bitmaps.sent_cells(np.concatenate(held), 2)

    met_again = bitmaps.gather(
        prefixes.select("node_1", "node_2").mapInArrow(sketch, bitmaps.CELLS), 2 * size, hits=2
    )
    sent = prefixes.sparkSession.sparkContext.broadcast(met_again)

    @F.pandas_udf("boolean")
    def shared(one: pd.Series, two: pd.Series) -> pd.Series:
        # The least count of all rows is the estimate, so one cell met once is proof.
        first, second = (bitmaps.holds(sent.value, c) for c in cells(one.to_numpy(), two.to_numpy()))
        return pd.Series(first & second)

    return shared


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of ``turns`` (``conv_id, turn, role, text``); conversations of equal turns share their nodes.

    ``nodes`` holds ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``,
    that of the node one turn up (null for the root); ``n_convs``, the members;
    ``n_children``; ``n_leaves``, the childless nodes at or below it; and
    ``saved_chars``, the characters of turns at or below it that need no second copy
    when each node is kept once.

    A conversation's turns go by ``turn``, null first, then by role and content, so
    repeated rows count each. A null role or text is an empty one. Rows without a
    ``conv_id`` belong to no conversation. ``conversations`` may name more ids (column
    ``conv_id``), which have no turns and end at the root. Without any conversation
    there is no node. Other columns are not read.
    """
    prefixes = cut_lineage(_prefixes(turns))
    shared = _may_be_shared(prefixes)
    marked = prefixes.withColumns(
        {"open": shared("node_1", "node_2"), "up_open": (F.col("depth") == 1) | shared("up_1", "up_2")}
    )
    groups = cut_lineage(
        marked.where("open")
        .groupBy("node_1", "node_2")
        .agg(
            F.min("conv_id").alias("conv_id"),
            *[F.any_value(c).alias(c) for c in ("depth", "chars_before", "up_1", "up_2")],
            F.every(F.col("depth") == F.col("depth_all")).alias("leaf"),
        )
    )
    # Where each conversation starts to stand for its own nodes, and what it joins there.
    at = F.struct("depth", "chars_before", "up_1", "up_2")
    own = (
        groups.select("conv_id", at.alias("at"), "leaf")
        .unionByName(marked.where("up_open AND NOT open").select("conv_id", at.alias("at"), F.lit(True).alias("leaf")))
        .groupBy("conv_id")
        .agg(F.min("at").alias("at"), F.bool_or("leaf").alias("leaf"))
        .select("conv_id", F.col("at.depth").alias("own_from"), F.col("at.chars_before").alias("repeated"), "leaf", "at.up_1", "at.up_2")
    )
    joined = groups.select(F.col("node_1").alias("up_1"), F.col("node_2").alias("up_2"), F.col("conv_id").alias("joins"))
    own = cut_lineage(own.join(joined, ["up_1", "up_2"], "left").drop("up_1", "up_2"))

    silent = None
    ends = prefixes.where("depth = depth_all").select("conv_id", "node_1", "node_2")
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
        silent = cut_lineage(ids.join(ends, "conv_id", "left_anti"))
        ends = ends.unionByName(silent.select("conv_id", *[F.lit(0).cast("bigint").alias(f"node_{i}") for i in (1, 2)]))

    member = ("depth", "chars_before", "node_1", "node_2")
    here = F.struct(*member)
    root = F.struct(*[F.lit(0).cast(prefixes.schema[c].dataType).alias(c) for c in member])
    members = (
        marked.where("open OR up_open")
        .join(own, "conv_id", "left")
        # Whoever has a first turn is a member of the root as well.
        .withColumn("at", F.explode(F.when(F.col("depth") == 1, F.array(root, here)).otherwise(F.array(here))))
        .select("conv_id", "at.*", "depth_all", "own_from", "joins", F.coalesce("repeated", "chars_all").alias("repeated"), "leaf")
    )
    if silent is not None:
        members = members.unionByName(
            silent.select("conv_id", root.alias("at"), F.lit(0).cast("bigint").alias("depth_all")).select(
                "conv_id", "at.*", "depth_all", F.lit(0).cast("bigint").alias("repeated")
            ),
            allowMissingColumns=True,
        )
    first, below = F.col("first"), F.col("depth") + 1
    smallest = F.lit(ends.agg(F.min("conv_id")).first()[0]).cast("bigint")
    shared_nodes = (
        members.groupBy("node_1", "node_2", "depth")
        .agg(
            F.min(F.struct("conv_id", "own_from", "joins")).alias("first"),
            F.count(F.lit(1)).alias("n_convs"),
            F.count_if((F.col("own_from") <= below) & (below <= F.col("depth_all"))).alias("n_children"),
            F.greatest(F.count_if("leaf"), F.lit(1)).alias("n_leaves"),
            F.sum(F.greatest(F.col("repeated") - F.col("chars_before"), F.lit(0))).alias("saved_chars"),
        )
        .select(
            "node_1",
            "node_2",
            first["conv_id"].alias("conv_id"),
            "depth",
            F.when(F.col("depth") > first["own_from"], first["conv_id"])
            .when(F.col("depth") > 0, F.coalesce(first["joins"], smallest))
            .alias("parent_conv_id"),
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_chars",
        )
    )
    one, none = (F.lit(n).cast("bigint") for n in (1, 0))
    tails = marked.where("NOT open AND NOT up_open").select(
        "node_1",
        "node_2",
        "conv_id",
        "depth",
        F.col("conv_id").alias("parent_conv_id"),
        one.alias("n_convs"),
        F.when(F.col("depth") < F.col("depth_all"), one).otherwise(none).alias("n_children"),
        one.alias("n_leaves"),
        none.alias("saved_chars"),
    )
    return PrefixTrie(shared_nodes.unionByName(tails), ends)
