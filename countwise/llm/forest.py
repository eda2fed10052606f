"""Near-duplicate texts from a forest of sorted signature orders (an LSH forest).

A text's signature holds MinHash values of its word shingles; two texts agree in each value with a
probability equal to the Jaccard similarity of their sets.  The values are cut into ORDERS labels
of DEPTH values, and all texts are sorted by each label in turn, like leaves of a tree of
prefixes.  Texts that share LEAST_DEPTH values of a label form a region.

Candidates are found in two steps, both linear in the size of a region:

* every text is compared with the centre of each of its regions.  In a group of changed copies the
  original keeps the labels that most of them have, so it is the text whose labels are the most
  crowded, over all orders;
* texts that are still in different groups are compared with those next to them in each order.
  These share the longest prefixes there, so the depth at which texts meet follows the density
  of the region.

Candidates whose signatures agree often enough are confirmed on their full sets of shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.llm.shingles import confirmed, ends_of, fingerprints, named_groups, shingle_sets, signed
from countwise.llm.tables import components, discard, spread, written
from countwise.llm.words import mix

#: Sorted orders, and the MinHash values (a byte each) of an order's label.  At a similarity of 0.8
#: two texts share LEAST_DEPTH values of at least one label but for a chance of 5 in 100 million.
ORDERS, DEPTH, LEAST_DEPTH = 32, 8, 4
HASHES = ORDERS * DEPTH
#: Bits of a label after the values that a region shares.
_BEYOND = 8 * (DEPTH - LEAST_DEPTH)
#: How many places before and after a text in an order its candidates stand, from and to, in one pass after
#: another.  Each pass joins texts to groups, so that few are left for the wider ones.
PLACES = (1, 1), (2, 3), (4, 16)

_FACTORS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)


def signatures(sizes: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """A row of HASHES bytes for each set; zeros for an empty one."""
    found = np.zeros((len(sizes), HASHES), np.uint8)
    full = np.flatnonzero(sizes)
    if len(full):
        starts, values = ends_of(sizes)[full], (shingles >> np.uint64(32)).astype(np.uint32)
        for k, factor in enumerate(_FACTORS):
            # The smallest value's upper bits are mostly zero, so its bits are mixed.
            least = np.minimum.reduceat(values * factor, starts).astype(np.uint64)
            found[full, k] = (mix(least) >> np.uint64(56)).astype(np.uint8)
    return found


def _sign(size: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, n, shingles in shingle_sets(batch["text"], size):
                rows = np.ascontiguousarray(signatures(n, shingles))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(n)), pa.array(signed(fingerprints(n, shingles))),
                     pa.array(n.astype(np.int64)), pa.FixedSizeBinaryArray.from_buffers(
                         pa.binary(HASHES), len(n), [None, pa.py_buffer(rows)]).cast(pa.binary())],
                    names=["doc_id", "node", "n", "signature"])
    return scan


def _labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each order: its number, the text's label there, the text's set."""
    for batch in batches:
        for start in range(0, len(batch), 4096):
            part = batch.slice(start, 4096)
            rows = np.frombuffer(b"".join(part["signature"].to_pylist()), ">u8").astype(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.tile(np.arange(ORDERS, dtype=np.int32), len(part))), pa.array(signed(rows)),
                 pa.array(np.repeat(part["node"].to_numpy(), ORDERS))], names=["ordering", "label", "node"])


def _sorted(labels: DataFrame) -> DataFrame:
    """All orders, cut into ranges of about the same size: a crowded region is spread over several tasks."""
    keys = ["ordering", "label", "node"]
    return labels.repartitionByRange(spread(labels.sparkSession), *keys).sortWithinPartitions(*keys)


def _crowded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows that have a neighbour in their region, with the number of rows that have the same
    label.  The first and last row of a range are kept: their neighbours may lie in another."""
    held = None
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
        first = held is None
        order, label = rows["ordering"].to_numpy(), rows["label"].to_numpy()
        apart = np.ones(len(rows) + 1, bool)
        apart[1:-1] = (order[1:] != order[:-1]) | (label[1:] >> _BEYOND != label[:-1] >> _BEYOND)
        changes = np.flatnonzero(np.concatenate([[True], (order[1:] != order[:-1]) | (label[1:] != label[:-1]), [True]]))
        crowd = np.repeat(np.diff(changes), np.diff(changes))
        kept = ~(apart[:-1] & apart[1:])
        kept[0] |= first
        if not first:
            kept[0] |= before
        kept[-1] = False  # decided with the next batch
        before = not apart[-2]
        yield pa.RecordBatch.from_arrays([*(rows[name].filter(pa.array(kept)) for name in ("ordering", "label", "node")),
                                          pa.array(crowd[kept].astype(np.int64))],
                                         names=["ordering", "label", "node", "crowd"])
        held = rows.slice(len(rows) - 1)
    if held is not None:
        yield pa.RecordBatch.from_arrays([held["ordering"], held["label"], held["node"], pa.array([1], pa.int64())],
                                         names=["ordering", "label", "node", "crowd"])


def _neighbours(nearest: int, farthest: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs of sets of different groups that are near each other in a region: the more places apart, the
        longer must their common prefix be.  A pair that is cut by the edge of a range in one order
        meets in others."""
        held = None
        for batch in filter(len, batches):
            rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
            old = 0 if held is None else len(held)
            order, label, node, group = (rows[name].to_numpy() for name in ("ordering", "label", "node", "component"))
            for k in range(nearest, min(farthest, len(rows) - 1) + 1):
                prefix = label >> (8 * max(0, DEPTH - LEAST_DEPTH - k.bit_length() + 1))
                here = np.arange(max(k, old), len(rows))
                near = here[(order[here] == order[here - k]) & (prefix[here] == prefix[here - k])
                            & (group[here] != group[here - k])]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(node[near], node[near - k])),
                                                  pa.array(np.maximum(node[near], node[near - k]))], names=["a", "b"])
            held = rows.slice(max(0, len(rows) - farthest))
    return scan


def least_agreement(percent: int) -> int:
    """The values in which the signatures of similar sets agree but for a chance of one in a million."""
    share = percent / 100
    return math.floor(HASHES * share - 5 * math.sqrt(HASHES * share * (1 - share)))


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch[name].to_pylist()), np.uint8).reshape(-1, HASHES)
                for name in ("of_a", "of_b"))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array((a == b).sum(1).astype(np.int32))],
                                         names=["a", "b", "agreement"])


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    sides = [nodes.select(F.col("node").alias(side), F.col("signature").alias(f"of_{side}")) for side in "ab"]
    return (pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(_agreeing, "a long, b long, agreement int")
            .where(F.col("agreement") >= least_agreement(percent)))


def _region() -> list[Column]:
    return [F.col("ordering"), F.shiftright("label", _BEYOND).alias("region")]


def near_duplicate_texts(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id it is linked with over any
    number of links (its own if it has none).

    Documents link when their sets of ``size``-word shingles have a Jaccard similarity of ``percent`` / 100
    or more, compared without ASCII case.  Null and empty texts link with nothing.  Rows without a
    doc_id are linked only with equal sets; a group of such rows has a null component_id.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scanned = written(texts.mapInArrow(_sign(size), "doc_id long, node long, n long, signature binary"), "signatures")
    # Equal sets count as one.
    nodes = written(scanned.where("n > 0 AND doc_id IS NOT NULL").groupBy("node")
                    .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), "distinct-signatures")
    labels = nodes.select("node", "signature").mapInArrow(_labels, "ordering int, label long, node long")
    met = written(_sorted(labels).mapInArrow(_crowded, "ordering int, label long, node long, crowd long"), "regions")

    central = met.groupBy("node").agg(F.sum("crowd").alias("crowd"))
    ranked = met.select(*_region(), "node").join(central, "node")
    centres = (ranked.groupBy("ordering", "region").agg(F.max(F.struct("crowd", "node")).alias("centre"),
                                                        F.count("*").alias("texts")).where("texts > 1"))
    around = (met.select(*_region(), "node").join(centres, ["ordering", "region"])
              .where("node <> centre.node").select(F.col("node").alias("a"), F.col("centre.node").alias("b")).distinct())
    links = confirmed(_likely(around, nodes, percent), texts, nodes, size, percent)
    groups = components(links)

    for places in PLACES:
        grouped = met.join(groups, "node", "left").select("ordering", "label", "node",
                                                          F.coalesce("component", "node").alias("component"))
        apart = _sorted(grouped).mapInArrow(_neighbours(*places), "a long, b long").distinct()
        links = links.unionByName(confirmed(_likely(apart, nodes, percent), texts, nodes, size, percent))
        groups = components(links)
    discard(met, nodes)
    return named_groups(scanned, groups)
