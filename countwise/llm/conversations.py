"""A trie of conversation prefixes, and how many tokens are saved by storing shared prefixes once.

A node stands for the first turns that some conversations have in common.  The trie is built as a van
Emde Boas layout is: each sequence of turns is cut at half of the greatest depth, the cut prefix gets
a name, and the upper part (the prefixes, now without repeats) and the lower part (a forest whose
trees hang under the named prefixes) are cut again, both in the same step.  After a step for each
halving only single turns are left, each under the name of its prefix: the nodes.

Totals over subtrees are gathered the other way round.  Each part first has totals of its own; then
the totals of the lower trees are grafted to all nodes on the path to the cut prefix they hang
under.  So a conversation of n turns takes n log n steps, not the n * n of adding every node to all above it.

Names are 128-bit digests of a prefix, so no task has to know all prefixes to number them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.llm.tables import discard, spread, written

#: Name of the prefix without turns.
ROOT = "00" * 16
#: Conversation ids that are joined to one piece of text before it is hashed.
IDS_TOGETHER = 1 << 16


def _digest(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def _name(root: Column, turns: Column) -> Column:
    """The name of the prefix that ends with ``turns`` below ``root``."""
    return F.aggregate(turns, root, lambda name, turn: _digest(name, turn["name"]))


def _names(root: Column, turns: Column) -> Column:
    """The names of all prefixes that end in ``turns`` below ``root``, the shortest first."""
    return F.slice(F.aggregate(turns, F.array(root), lambda names, turn: F.array_append(
        names, _digest(F.element_at(names, -1), turn["name"]))), F.lit(2), F.size(turns))


def turn_sequences(conversations: DataFrame, more_ids: DataFrame | None = None) -> DataFrame:
    """Per conversation: conv_id and its turns in order, each as a digest of role and text and the
    text's number of words.  Turns come by ``turn`` (null first); equal ones by role and digest."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    words = F.size(F.filter(F.split(text, r"[ \t-\r]+"), lambda word: word != ""))
    turns = conversations.select("conv_id", F.struct(
        F.col("turn"), role.alias("role"), _digest(F.length(role).cast("string"), F.lit(":"), role, text).alias("name"),
        words.cast("long").alias("words")).alias("one"))
    if more_ids is not None:
        turns = turns.unionByName(more_ids.select("conv_id", F.lit(None).cast(turns.schema["one"].dataType).alias("one")))
    return turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("one")).alias("all")).select(
        "conv_id", F.transform("all", lambda one: F.struct(one["name"].alias("name"), one["words"].alias("words"))).alias("turns"))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by (end, conv_id): pieces of the ids of each end, comma-joined."""
    for batch in batches:
        for start in range(0, len(batch), IDS_TOGETHER):
            ends, ids = batch["end"].slice(start, IDS_TOGETHER).to_pylist(), batch["conv_id"].slice(start, IDS_TOGETHER).to_pylist()
            cuts = [0, *(k for k in range(1, len(ends)) if ends[k] != ends[k - 1]), len(ends)] if ends else [0]
            yield pa.RecordBatch.from_arrays(
                [pa.array([ends[a] for a in cuts[:-1]], pa.binary()), pa.array([ids[a] for a in cuts[:-1]], pa.int64()),
                 pa.array([",".join(map(str, ids[a:b])) for a, b in zip(cuts, cuts[1:])], pa.string())],
                names=["end", "first", "ids"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From pieces sorted by (end, first): a digest for each end, without ever holding all its ids."""
    end, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for new, ids in zip(batch["end"].to_pylist(), batch["ids"].to_pylist()):
            if new != end:
                if end is not None:
                    done.append((end, digest.hexdigest()))
                end, digest = new, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _rows(done)
    if end is not None:
        yield _rows([(end, digest.hexdigest())])


def _rows(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x for x, _ in done], pa.binary()), pa.array([x for _, x in done], pa.string())],
                                      names=["name", "ends_sha256"])


def ends(sequences: DataFrame) -> DataFrame:
    """Per prefix that is a whole conversation: name, ends_sha256, a digest of the ids of all such
    conversations.  Many ids of one prefix are joined in pieces by many tasks."""
    parts = spread(sequences.sparkSession)
    pieces = (sequences.select("end", "conv_id").repartitionByRange(parts, "end", "conv_id")
              .sortWithinPartitions("end", "conv_id").mapInArrow(_joined, "end binary, first long, ids string"))
    return (pieces.repartition(parts, "end").sortWithinPartitions("end", "first")
            .mapInArrow(_hashed, "name binary, ends_sha256 string"))


def _cut(rows: DataFrame, half: int) -> DataFrame:
    """Cut sequences of up to 2 * half turns: upper parts stay below their root, lower parts hang below the
    name of the cut prefix.  Equal parts become one row that counts their conversations."""
    upper, lower = F.slice("turns", 1, half), F.slice("turns", half + 1, half)
    below = F.when(F.size("turns") > half, F.struct(
        _name(F.col("root"), upper).alias("root"), (F.col("depth") + half).alias("depth"), lower.alias("turns")))
    parts = F.array_compact(F.array(F.struct("root", "depth", upper.alias("turns")), below))
    return (rows.select(F.explode(parts).alias("part"), "n_convs", "conv_id").select("part.*", "n_convs", "conv_id")
            .groupBy("root", "depth", "turns").agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")))


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_leaves", "saved_tokens")]


def prefix_trie(conversations: DataFrame, more_ids: DataFrame | None = None) -> DataFrame:
    """The trie's nodes: conv_id (smallest member), depth, parent_conv_id, n_convs (members), n_children,
    n_leaves (childless nodes of the subtree), saved_tokens (words of the subtree's turns that another
    conversation has said before) and ends_sha256 (digest of the conversations that end here).

    ``conversations`` has conv_id, turn, role and text; other columns are ignored.  ``more_ids`` names
    (as conv_id) conversations that may have no turn at all.  Null roles and texts count as empty, rows
    without a conv_id as one conversation, and repeated rows as repeated turns.  The digests of a
    conversation's turns are held in one row.  Without conversations there is no node.
    """
    root = F.unhex(F.lit(ROOT))
    sequences = written(turn_sequences(conversations, more_ids).withColumn("end", _name(root, F.col("turns"))), "turn-sequences")
    deepest = sequences.agg(F.max(F.size("turns"))).first()[0] or 0
    halves = [1 << k for k in range(max(deepest - 1, 0).bit_length())][::-1]

    rows = (sequences.where(F.size("turns") > 0).groupBy("turns")
            .agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
            .select(root.alias("root"), F.lit(0).alias("depth"), "turns", "n_convs", "conv_id"))
    paths = {}
    for half in halves:
        whole = written(rows, "conversation-parts")
        # The way to each cut prefix that has turns below it.
        longer = whole.where(F.size("turns") > half).select("root", F.slice("turns", 1, half).alias("turns")).distinct()
        paths[half] = written(longer.select(_names(F.col("root"), F.col("turns")).alias("path"))
                              .select(F.element_at("path", -1).alias("parent"), "path"), "conversation-paths")
        rows = written(_cut(whole, half), "conversation-parts")
        discard(whole)
    everyone = (sequences.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
                .select(root.alias("name"), F.lit(None).cast("binary").alias("parent"), F.lit(0).alias("depth"), "n_convs", "conv_id",
                        F.lit(0).cast("long").alias("words")))
    nodes = everyone.unionByName(rows.select(
        _name(F.col("root"), F.col("turns")).alias("name"), F.col("root").alias("parent"), (F.col("depth") + 1).alias("depth"),
        "n_convs", "conv_id", F.col("turns")[0]["words"].alias("words")))
    children = rows.groupBy(F.col("root").alias("name")).agg(F.count("*").alias("n_children"))
    own = written(nodes.join(children, "name", "left").select(
        "name", "parent", "depth", "n_convs", "conv_id", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), "trie-nodes")

    totals = own.select("name", "n_leaves", "saved_tokens")
    for half in reversed(halves):
        # The trees of the lower parts begin right below the cut prefixes.
        tops = own.where((F.col("depth") - 1) % (2 * half) == half).select("name", "parent")
        below = totals.join(tops, "name").groupBy("parent").agg(*_sums())
        grafted = (paths[half].join(below, "parent").select(F.explode("path").alias("name"), "n_leaves", "saved_tokens")
                   .groupBy("name").agg(*_sums()))
        totals = totals.unionByName(written(grafted, "grafted-totals"))
        discard(paths[half])
    first = own.where("depth = 1").select("name")
    totals = totals.unionByName(totals.join(first, "name").agg(*_sums()).where("n_leaves IS NOT NULL")
                                .select(root.alias("name"), "n_leaves", "saved_tokens"))

    above = own.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (own.drop("n_leaves", "saved_tokens").join(totals.groupBy("name").agg(*_sums()), "name")
            .join(above, "parent", "left").join(ends(sequences), "name", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
