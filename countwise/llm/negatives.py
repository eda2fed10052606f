"""Hard negatives for training embeddings: rows of another label that are close to an anchor, though less
close than its positives.

Rows are dealt into blocks of up to BLOCK rows, and every anchor is searched for in each block, so a
task holds one block of rows and one of anchors, however many there are.  In a block the rows form
a cover tree.  One component more gives all vectors the same norm, so the greatest inner product with
an anchor is at the smallest distance, and a node's covering radius bounds the inner products of all
rows below it.  An anchor goes down only into nodes that can hold scores in one of its windows,
takes the leaves with the best bounds first, and is done when no other can better what it has found.
Rows of the leaves it reaches are scored exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.llm.tables import written

#: Rows, and anchors, that a task holds at once; anchors that go down a tree together.
BLOCK, TOGETHER = 1 << 15, 1 << 11
#: Most children of a node, and most rows of a leaf unless they are equal.
CHILDREN, LEAF = 16, 128
#: Larger whole components could overflow an inner product.
LARGEST = 1 << 27


@dataclass
class CoverTree:
    """Nodes in levels.  ``order`` sorts the rows so that each leaf's stand together; ``below`` tells a node's
    children as a range of node numbers (empty for a leaf), ``rows`` a node's range of ``order``."""

    order: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    below: np.ndarray
    rows: np.ndarray


def cover_tree(points: np.ndarray) -> CoverTree:
    """Split rows level by level around centres that lie far apart, until the radius has halved."""
    order = np.arange(len(points))
    centre, below, rows = [0], [], [(0, len(points))]
    radius = [float(np.sqrt(((points - points[0]) ** 2).sum(1).max()))]
    node = 0
    while node < len(rows):
        start, end = rows[node]
        first = len(rows)
        if end - start > LEAF and radius[node] > 0:
            own = points[order[start:end]]
            nearest, child = ((own - points[centre[node]]) ** 2).sum(1), np.zeros(end - start, int)
            chosen = [centre[node]]
            while len(chosen) < CHILDREN and nearest.max() > radius[node] ** 2 / 4:
                chosen.append(order[start + nearest.argmax()])
                distance = ((own - points[chosen[-1]]) ** 2).sum(1)
                child[distance < nearest] = len(chosen) - 1
                nearest = np.minimum(nearest, distance)
            by_child = np.argsort(child, kind="stable")
            order[start:end] = order[start:end][by_child]
            cuts = start + np.searchsorted(child[by_child], np.arange(len(chosen) + 1))
            for k, at in enumerate(chosen):
                centre.append(at)
                rows.append((cuts[k], cuts[k + 1]))
                radius.append(float(np.sqrt(nearest[child == k].max())))
        below.append((first, len(rows)))
        node += 1
    return CoverTree(order, np.array(centre), np.array(radius), np.array(below), np.array(rows))


def _best(found: list[np.ndarray], k: int) -> np.ndarray:
    """Of rows (query, score, row's id) the first k of each query: higher scores, then smaller ids."""
    rows = np.concatenate(found, 1)
    rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
    new = np.concatenate([[True], rows[0, 1:] != rows[0, :-1]]) if rows.shape[1] else np.zeros(0, bool)
    starts = np.flatnonzero(new)
    return rows[:, np.arange(rows.shape[1]) - starts[np.cumsum(new) - 1] < k] if len(starts) else rows


def search(vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, anchor_ids: np.ndarray,
           anchor_labels: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, k: int) -> np.ndarray:
    """For each anchor and each of its windows the first k rows with a score from ``low`` to ``high`` and the
    same or another label: (anchor's place * windows + window, score, id)."""
    vectors, anchors = vectors.astype(np.float64), anchors.astype(np.float64)
    # Sums beyond 2**53 need whole numbers; they are slower.
    exact = len(vectors.T) * np.abs(vectors).max(initial=0) * np.abs(anchors).max(initial=0) < 2 ** 53
    whole = vectors if exact else vectors.astype(np.int64)
    norms, windows = (vectors ** 2).sum(1), low.shape[1]
    most = norms.max()
    tree = cover_tree(np.column_stack([vectors, np.sqrt(most - norms)]))
    is_leaf = tree.below[:, 0] == tree.below[:, 1]
    results = []
    for begin in range(0, len(anchors), TOGETHER):
        part = slice(begin, begin + TOGETHER)
        q, lo, hi = anchors[part], low[part], high[part]
        square = (q ** 2).sum(1) + most
        worst = np.full(lo.shape, -np.inf)  # the k-th best score so far
        # Twice the distance's error is far less than this.
        slack = 1 + 1e-9 * square

        def reachable(at: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Whether nodes can hold rows for anchors, and the greatest score they can hold."""
            away = np.sqrt(np.maximum(square[at] - 2 * np.einsum("ij,ij->i", q[at], vectors[tree.centre[nodes]]), 0))
            upper = (square[at] - np.maximum(away - tree.radius[nodes], 0) ** 2) / 2 + slack[at]
            lower = (square[at] - (away + tree.radius[nodes]) ** 2) / 2 - slack[at]
            return ((upper[:, None] >= lo[at]) & (lower[:, None] <= hi[at]) & (lo[at] <= hi[at])).any(1), upper

        at, nodes = np.arange(len(q)), np.zeros(len(q), int)
        leaves: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(at):
            some, upper = reachable(at, nodes)
            at, nodes, upper = at[some], nodes[some], upper[some]
            end = is_leaf[nodes]
            leaves.append((at[end], nodes[end], upper[end]))
            first, last = tree.below[nodes[~end]].T
            at = np.repeat(at[~end], last - first)
            nodes = np.arange(len(at)) + np.repeat(first - np.cumsum(last - first) + (last - first), last - first)
        at, nodes, upper = (np.concatenate(x) for x in zip(*leaves))
        by_bound = np.lexsort((-upper, at))
        at, nodes, upper = at[by_bound], nodes[by_bound], upper[by_bound]
        turn = np.arange(len(at)) - np.searchsorted(at, at)
        found, step = np.zeros((3, 0), np.int64), 2
        while len(at):
            # The best leaves of every anchor, more of them each time.
            now = turn < step
            chosen_at, chosen = at[now], nodes[now]
            by_node = np.argsort(chosen, kind="stable")
            cuts = np.flatnonzero(np.diff(chosen[by_node], prepend=-1, append=-1))
            new = [found]
            for a, b in zip(cuts[:-1], cuts[1:]):
                who, rows = chosen_at[by_node[a:b]], tree.order[slice(*tree.rows[chosen[by_node[a]]])]
                scores = q[who].astype(whole.dtype) @ whole[rows].T
                fits = (anchor_labels[part][who][:, None] == labels[rows]) == same
                fits &= anchor_ids[part][who][:, None] != ids[rows]
                for w in range(windows):
                    least = np.maximum(lo[who, w], worst[who, w])[:, None]
                    x, y = np.nonzero(fits & (scores >= least) & (scores <= hi[who, w][:, None]))
                    new.append(np.stack([who[x] * windows + w, scores[x, y].astype(np.int64), ids[rows[y]]]))
            found = _best(new, k)
            query, count = np.unique(found[0], return_counts=True)
            full = query[count == k]
            worst.reshape(-1)[full] = found[1, np.searchsorted(found[0], full, "right") - 1]
            left = ~now & (upper[:, None] >= np.maximum(worst, lo)[at]).any(1)
            at, nodes, upper, turn, step = at[left], nodes[left], upper[left], turn[left], 4 * step
        results.append(found + np.array([[begin * windows], [0], [0]]))
    return np.concatenate(results, 1)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows, shorter ones filled up with zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(lists), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return rows


def _searching(same: bool, k: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        names = ["anchor_id", "window", "score", "vec_id"]
        if not len(anchors) or not len(rows):
            return pa.table({name: pa.array([], pa.int64()) for name in names})
        width = max(int(pa.compute.max(pa.compute.list_value_length(side["vector"])).as_py()) for side in (anchors, rows))
        windows = int(pa.compute.max(pa.compute.list_value_length(anchors["low"])).as_py())
        low, high = _matrix(anchors["low"], windows), _matrix(anchors["high"], windows)
        high[np.arange(windows) >= pa.compute.list_value_length(anchors["low"]).to_numpy()[:, None]] = -1  # no such window
        ids = anchors["vec_id"].to_numpy()
        query, score, found = search(_matrix(rows["vector"], width), rows["vec_id"].to_numpy(), rows["label"].to_numpy(),
                                     _matrix(anchors["vector"], width), ids, anchors["label"].to_numpy(), low, high, same, k)
        return pa.table(dict(zip(names, (ids[query // windows], query % windows, score, found))))
    return run


def _nearest(anchors: DataFrame, rows: DataFrame, blocks: int, packs: int, same: bool, k: int) -> DataFrame:
    """The first k rows of every anchor's windows: anchor_id, window, place (from 1), score, vec_id."""
    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = anchors.withColumn("pack", dealt(packs)).withColumn("block", each(blocks)).groupBy("block", "pack")
    # Rows and anchors come from one table; new names tell Spark their columns apart.
    held = rows.select(*(F.col(name).alias(name) for name in rows.columns)).withColumn("block", dealt(blocks)).withColumn("pack", each(packs)).groupBy("block", "pack")
    found = asked.cogroup(held).applyInArrow(_searching(same, k), "anchor_id long, window long, score long, vec_id long")
    first = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k)


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90, scale: int = 256) -> DataFrame:
    """Per anchor and positive the first hard negatives: anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score.

    ``embeddings`` has vec_id, label and embedding.  Components become floor(scale * x); a score is the inner
    product with the anchor, and higher scores come first, then smaller ids.  An anchor's positives are the
    first other rows of its label.  Negatives have another label and a score of ``least_percent`` to
    ``most_percent`` of the positive's (so a positive with a negative score has none).

    Rows with a null in any of the three columns, or with a null, infinite, NaN or huge component take no part.
    Of rows with the same vec_id the smallest (by label, then vector) takes part.  Shorter vectors
    count as filled up with zeros.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    rows = (embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & fits)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))
    rows = written(rows, "whole-vectors")
    anchors = rows.where(is_anchor)
    blocks, packs = (max(1, -(-frame.count() // BLOCK)) for frame in (rows, anchors))

    widest = F.array(F.lit(np.iinfo(np.int64).min // 2)), F.array(F.lit(np.iinfo(np.int64).max // 2))
    near = _nearest(anchors.withColumn("low", widest[0]).withColumn("high", widest[1]), rows, blocks, packs, True, positives)
    near = written(near.select("anchor_id", (F.col("place") - 1).alias("window"), F.col("vec_id").alias("positive_id"),
                               F.col("score").alias("positive_score")), "positives")
    score = F.col("positive_score")
    limits = (near.withColumn("low", F.ceil(score * least_percent / 100)).withColumn("high", F.floor(score * most_percent / 100))
              .groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.array_sort(F.collect_list(F.struct("window", "low", "high"))).alias("limits"))
              .select("vec_id", F.col("limits.low").alias("low"), F.col("limits.high").alias("high")))
    found = _nearest(anchors.join(limits, "vec_id"), rows, blocks, packs, False, negatives)
    return near.join(found, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
