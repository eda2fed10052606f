"""Sets of word shingles: how near-duplicate searches see a text, and the exact comparison of two sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.llm.tables import discard, sized, written
from countwise.llm.words import LOWER, find_words, mix, slices


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice of texts: its first row, the size of each text's set, and the sets' distinct
    shingle hashes, text after text and ascending.  A text with fewer words than ``size`` has
    its whole word sequence as one shingle; one without words has none."""
    for row, _, data, offsets in slices(texts):
        words = find_words(LOWER[data], offsets)
        text, _, shingles = words.shingles(words.hashes(), size)
        order = np.argsort(shingles)
        order = order[np.argsort(text[order], kind="stable")]
        text, shingles = text[order], shingles[order]
        new = np.ones(len(text), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
        yield row, np.bincount(text[new], minlength=len(offsets) - 1), shingles[new]


def signed(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.int64)


def ends_of(sizes: np.ndarray) -> np.ndarray:
    """Where each set begins in the run of all sets, and the end."""
    return np.concatenate([[0], np.cumsum(sizes)])


def fingerprints(sizes: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets; 0 for an empty one."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)))])
    ends = ends_of(sizes)
    return np.where(sizes > 0, mix(sums[ends[1:]] - sums[ends[:-1]] + sizes.astype(np.uint64)), np.uint64(0))


def _sets(size: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, n, shingles in shingle_sets(batch["text"], size):
                full = n > 0
                lists = pa.ListArray.from_arrays(pa.array(ends_of(n[full]).astype(np.int32)), pa.array(signed(shingles)))
                yield pa.RecordBatch.from_arrays([pa.array(signed(fingerprints(n, shingles))[full]), lists],
                                                 names=["node", "shingles"])
    return scan


def confirmed(pairs: DataFrame, texts: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of sets whose Jaccard similarity is ``percent`` / 100 or more, from the whole texts.

    ``nodes`` tells a text for each set: node, doc_id.
    """
    pairs = written(pairs.select("a", "b"), "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    readable = sized(nodes.join(wanted, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
                     .select("doc_id").distinct(), "pair-documents")
    # Rows that repeat a text would repeat its set.
    sets = written(texts.join(readable, "doc_id", "left_semi").select("text").mapInArrow(_sets(size), "node long, shingles array<long>")
                   .groupBy("node").agg(F.first("shingles").alias("shingles")), "pair-sets")
    joined = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
              .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    links = written(joined.where(100 * both >= percent * (F.size("of_a") + F.size("of_b") - both)).select("a", "b"),
                    "links")
    discard(pairs, sets)
    return links


def named_groups(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id of its group.

    ``documents`` has doc_id, node and n; ``groups`` a component for each node that has links.
    Documents without a shingle are groups of their own.
    """
    named = (documents.where("n > 0").join(groups, "node", "left")
             .withColumn("group", F.coalesce("component", "node")))
    least = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    linked = named.join(least, "group").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return linked.unionByName(documents.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"),
                                                              F.col("doc_id").alias("component_id")))
